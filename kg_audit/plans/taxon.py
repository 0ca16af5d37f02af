"""Taxon completeness: name feeds, the per-entity taxon profile and its metrics.

The cohort is every entity of the two name feeds (English common names and
aliases of taxon class members). Its profile carries the English label and
description from the term table, the feed values and the term-table aliases.
The whole-class variant profiles every class member instead, reading common
names from the statements directly.

Each facet is aggregated per entity before it is joined, so every join is
one-to-one on ``entity`` and the aggregated sides are already partitioned by
that key when they meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kg_audit.functions.arrays import empty_if_null
from kg_audit.functions.numbers import percent_text_sql, share_sql
from kg_audit.operators import metrics
from kg_audit.operators.graph import instances_of, item_terms, property_values, term_flags
from kg_audit.session import fresh_path
from kg_audit.sources.by_entity import graph_by_entity
from kg_audit.sources.feeds import CLEAN_FEEDS_SQL, clean_feed
from kg_audit.sources.snapshot import snapshot
from kg_audit.tables import TAXON_CLASS, TAXON_COMMON_NAME, Graph, read_table

# Flag columns and display names of the taxon fields, in alphabetical order of the names.
TAXON_FIELDS = [
    ("has_aliases", "alias(es)"),
    ("has_description", "description"),
    ("has_label", "label"),
    ("has_common_names", "taxon common name(s)"),
]

SEP = ", "


def _joined_or_null(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, F.array_join(arr, SEP))


def english_term_facets(terms: DataFrame, items: DataFrame, language: str = "en") -> DataFrame:
    """Per item of ``items`` with terms in ``language``: joined label and description texts and sorted aliases.

    ``collect_set`` deduplicates map-side, so repeated term rows and hot
    entities are collapsed before the shuffle.
    """
    en = item_terms(terms, language, types=["label", "description", "alias"]).join(items, "entity", "left_semi")

    def texts(kind: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("term_type") == kind, F.col("text"))))

    facets = en.groupBy("entity").agg(
        texts("label").alias("__labels"),
        texts("description").alias("__descriptions"),
        texts("alias").alias("term_aliases"),
    )
    return facets.select(
        "entity",
        _joined_or_null(F.col("__labels")).alias("label"),
        _joined_or_null(F.col("__descriptions")).alias("description"),
        "term_aliases",
    )


def feed_values(feed: DataFrame, value_col: str, alias: str) -> DataFrame:
    """Per entity of a cleaned feed, its distinct non-null values, binary-sorted."""
    return feed.groupBy("entity").agg(F.array_sort(F.collect_set(value_col)).alias(alias))


def cohort_feeds(tcn_feed: DataFrame, alias_feed: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """``(entity, aliases, common_names)`` for every entity of either raw feed.

    A list is null where the entity is absent from that feed and empty where
    all its values were missing. ``only (entity)`` restricts the entities first.
    """

    def values(feed: DataFrame, column: str, alias: str) -> DataFrame:
        cleaned = clean_feed(feed, column)
        return feed_values(cleaned if only is None else cleaned.join(only, "entity", "left_semi"), column, alias)

    return values(alias_feed, "alias", "aliases").join(
        values(tcn_feed, "taxon_common_name", "common_names"), "entity", "full"
    )


def taxon_profile(
    tcn_feed: DataFrame, alias_feed: DataFrame, terms: DataFrame, language: str = "en", only: DataFrame | None = None
) -> DataFrame:
    """One profile per feed entity: label, description, aliases, common_names, term_aliases.

    ``only (entity)`` restricts the entities before their terms are read.
    """
    feeds = cohort_feeds(tcn_feed, alias_feed, only)
    facets = english_term_facets(terms, cohort_entities(tcn_feed, alias_feed) if only is None else only, language)
    return feeds.join(facets, "entity", "left").select(
        "entity",
        "label",
        "description",
        empty_if_null(F.col("aliases")).alias("aliases"),
        empty_if_null(F.col("common_names")).alias("common_names"),
        empty_if_null(F.col("term_aliases")).alias("term_aliases"),
    )


def cohort_flags(tcn_feed: DataFrame, alias_feed: DataFrame, terms: DataFrame, language: str = "en") -> DataFrame:
    """``taxon_flags`` of the feed cohort, straight from the tables: no text is gathered to see whether there is one."""

    def given(feed: DataFrame, column: str, flag: str) -> DataFrame:
        return clean_feed(feed, column).groupBy("entity").agg(F.bool_or(F.col(column).isNotNull()).alias(flag))

    feeds = given(alias_feed, "alias", "has_aliases").join(
        given(tcn_feed, "taxon_common_name", "has_common_names"), "entity", "full"
    )
    kinds = {"label": "has_label", "description": "has_description"}
    return _never_null(feeds.join(term_flags(terms, cohort_entities(tcn_feed, alias_feed), language, kinds), "entity", "left"))


def whole_class_flags(graph: Graph, class_id: str = TAXON_CLASS, language: str = "en") -> DataFrame:
    """``taxon_flags`` of every class member, straight from the tables."""
    members = instances_of(graph.statements, class_id)
    kinds = {"label": "has_label", "description": "has_description", "alias": "has_aliases"}
    named = graph.statements.filter(
        (F.col("property") == TAXON_COMMON_NAME) & F.col("is_best") & (F.col("language") == language) & F.col("value").isNotNull()
    )
    named = named.select(F.col("subject").alias("entity")).distinct().withColumn("has_common_names", F.lit(True))
    return _never_null(
        members.join(term_flags(graph.terms, members, language, kinds), "entity", "left").join(named, "entity", "left")
    )


def _never_null(flags: DataFrame) -> DataFrame:
    return flags.select("entity", *[F.coalesce(flag, F.lit(False)).alias(flag) for flag, _ in TAXON_FIELDS])


def taxon_flags(profile: DataFrame, key: str = "entity") -> DataFrame:
    """The four taxon presence flags per profile; term-table aliases are not used."""
    return profile.select(
        key,
        (F.size("aliases") > 0).alias("has_aliases"),
        F.col("description").isNotNull().alias("has_description"),
        F.col("label").isNotNull().alias("has_label"),
        (F.size("common_names") > 0).alias("has_common_names"),
    )


def present_combinations(flags: DataFrame) -> DataFrame:
    """How often each combination of present taxon fields occurs."""
    return metrics.combinations(flags, TAXON_FIELDS, present=True)


def missing_combinations(flags: DataFrame) -> DataFrame:
    """How often each combination of missing taxon fields occurs among incomplete profiles."""
    return metrics.combinations(flags, TAXON_FIELDS, present=False)


def field_completeness(flags: DataFrame) -> DataFrame:
    """Per taxon field, the profiles having and lacking it."""
    return metrics.field_completeness(flags, TAXON_FIELDS, decimals=3)


def cohort_entities(tcn_feed: DataFrame, alias_feed: DataFrame) -> DataFrame:
    """Distinct entities of either cleaned feed."""
    a = clean_feed(alias_feed, "alias").select("entity")
    t = clean_feed(tcn_feed, "taxon_common_name").select("entity")
    return a.unionByName(t).distinct()


def cohort_coverage(tcn_feed: DataFrame, alias_feed: DataFrame, statements: DataFrame, class_id: str = TAXON_CLASS) -> DataFrame:
    """``(cohort, class_size, coverage, coverage_prop)``: the cohort as a share of the class."""
    return metrics.count_pair_share(
        cohort_entities(tcn_feed, alias_feed), instances_of(statements, class_id), "cohort", "class_size", 2
    )


def population_coverage(flags: DataFrame, statements: DataFrame, class_id: str = TAXON_CLASS) -> DataFrame:
    """Per field: profiles having it as a share of the whole class."""
    return metrics.population_coverage(flags, TAXON_FIELDS, instances_of(statements, class_id))


def whole_class_profile(graph: Graph, class_id: str = TAXON_CLASS, language: str = "en") -> DataFrame:
    """One profile per class member: label, description, aliases and statement common names."""
    members = instances_of(graph.statements, class_id)
    facets = english_term_facets(graph.terms, members, language)
    names = (
        property_values(graph.statements, TAXON_COMMON_NAME, [language])
        .groupBy("entity")
        .agg(F.array_sort(F.collect_set("value")).alias("common_names"))
    )
    return (
        members.join(facets, "entity", "left")
        .join(names, "entity", "left")
        .select(
            "entity",
            "label",
            "description",
            empty_if_null(F.col("term_aliases")).alias("aliases"),
            empty_if_null(F.col("common_names")).alias("common_names"),
        )
    )


def whole_class_combinations(flags: DataFrame) -> DataFrame:
    """Present-field combinations over all members; members with none form the ``''`` row."""
    return metrics.combinations(flags, TAXON_FIELDS, present=True, include_empty=True)


# -- feeds exported from the graph ------------------------------------------------------------


def common_name_feed(
    statements: DataFrame, class_id: str = TAXON_CLASS, property: str = TAXON_COMMON_NAME, language: str = "en"
) -> DataFrame:
    """Distinct ``(entity, taxon_common_name)`` of class members, from best claims in ``language``."""
    members = instances_of(statements, class_id)
    # Values of one language are already distinct per entity.
    values = property_values(statements, property, [language]).select(
        "entity", F.col("value").alias("taxon_common_name")
    )
    return values.join(members, "entity", "left_semi")


def alias_feed(statements: DataFrame, terms: DataFrame, class_id: str = TAXON_CLASS, language: str = "en") -> DataFrame:
    """Distinct ``(entity, alias)`` of class members from their item alias terms in ``language``."""
    members = instances_of(statements, class_id)
    aliases = terms.filter(
        (F.col("term_entity_type") == "item")
        & (F.col("term_type") == "alias")
        & (F.col("term_language") == language)
    ).select(F.col("term_full_entity_id").alias("entity"), F.col("term_text").alias("alias"))
    return aliases.join(members, "entity", "left_semi").distinct()


# -- the term collection: one row per entity and term type, as joined text -------------------


def term_collection(tcn_feed: DataFrame, alias_feed: DataFrame, terms: DataFrame, language: str = "en") -> DataFrame:
    """``(entity, term_type, term_texts, aliases, tcns)`` for every entity of either feed.

    An entity without terms in ``language`` keeps one row with a null type and
    ``term_texts = ''``. ``aliases`` and ``tcns`` join the feed values; they are
    null where the entity is absent from that feed.
    """
    feeds = cohort_feeds(tcn_feed, alias_feed).select(
        "entity",
        F.array_join("aliases", SEP).alias("aliases"),
        F.array_join("common_names", SEP).alias("tcns"),
    )
    en = terms.filter(
        (F.col("term_entity_type") == "item") & (F.col("term_language") == language)
    ).select(F.col("term_full_entity_id").alias("entity"), "term_type", F.col("term_text"))
    # Terms of other entities go before the grouping.
    listed = clean_feed(tcn_feed, "taxon_common_name").select("entity").unionByName(clean_feed(alias_feed, "alias").select("entity"))
    texts = en.join(listed, "entity", "left_semi").groupBy("entity", "term_type").agg(
        F.array_join(F.array_sort(F.collect_set("term_text")), SEP).alias("term_texts")
    )
    return feeds.join(texts, "entity", "left").select(
        "entity",
        "term_type",
        F.coalesce(F.col("term_texts"), F.lit("")).alias("term_texts"),
        "aliases",
        "tcns",
    )


def pivot_collection(collection: DataFrame, types: tuple[str, ...] = ("label", "description", "alias")) -> DataFrame:
    """One row per collected entity with one text column per term type (``''`` becomes null)."""
    wide = collection.groupBy("entity").agg(
        *[
            F.max(F.when(F.col("term_type") == t, F.nullif(F.col("term_texts"), F.lit("")))).alias(t)
            for t in types
        ],
        F.first("aliases", ignorenulls=True).alias("aliases"),
        F.first("tcns", ignorenulls=True).alias("tcns"),
    )
    return wide.select("entity", *types, "aliases", "tcns")


# -- jobs reading the tables from a directory -------------------------------------------------


def taxon_profile_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The taxon profile as a lazy plan, without writing a snapshot."""
    return taxon_profile(
        read_table(spark, tables_dir, "tcn_feed"),
        read_table(spark, tables_dir, "alias_feed"),
        read_table(spark, tables_dir, "terms"),
    )


def cohort_flags_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The presence flags of the feed cohort as a lazy plan."""
    return cohort_flags(
        read_table(spark, tables_dir, "tcn_feed"),
        read_table(spark, tables_dir, "alias_feed"),
        read_table(spark, tables_dir, "terms"),
    )


def taxon_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The taxon profile, saved as a compressed snapshot and read back."""
    return snapshot(spark, taxon_profile_frame(spark, tables_dir), fresh_path(spark, "taxon-profile"))


def taxon_flags_by_entity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields of every taxon, from terms and statements stored by item so that nothing is shuffled to find them."""
    return whole_class_flags(graph_by_entity(spark, Graph.from_dir(spark, tables_dir)))


def taxon_present_combinations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each combination of present English fields occurs among taxon profiles."""
    return present_combinations(cohort_flags_frame(spark, tables_dir))


def taxon_missing_combinations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each combination of missing English fields occurs among taxon profiles."""
    return missing_combinations(cohort_flags_frame(spark, tables_dir))


def taxon_field_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per English field, the taxon profiles having and lacking it."""
    return field_completeness(cohort_flags_frame(spark, tables_dir))


def taxon_cohort_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed cohort as a share of the whole taxon class."""
    return cohort_coverage(
        read_table(spark, tables_dir, "tcn_feed"),
        read_table(spark, tables_dir, "alias_feed"),
        read_table(spark, tables_dir, "statements"),
    )


def taxon_population_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per English field, the profiles having it as a share of the taxon class."""
    return population_coverage(cohort_flags_frame(spark, tables_dir), read_table(spark, tables_dir, "statements"))


def whole_class_taxon_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One English profile per taxon class member."""
    return whole_class_profile(Graph.from_dir(spark, tables_dir))


def whole_class_taxon_combinations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each combination of present English fields occurs in the whole taxon class."""
    return whole_class_combinations(whole_class_flags(Graph.from_dir(spark, tables_dir)))


def taxon_term_collection_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The term collection as a lazy plan, without the export."""
    return term_collection(
        read_table(spark, tables_dir, "tcn_feed"),
        read_table(spark, tables_dir, "alias_feed"),
        read_table(spark, tables_dir, "terms"),
    )


def pivot_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per collected entity with one text column per term type."""
    return pivot_collection(taxon_term_collection_frame(spark, tables_dir))


# -- reference SQL (DuckDB dialect) over the tables as views --------------------------------

_MEMBERS_SQL = """
members AS (
  SELECT DISTINCT subject AS entity FROM statements
  WHERE property = 'P31' AND value = '{cls}' AND is_best
)"""

PROFILE_CTES_SQL = f"""{CLEAN_FEEDS_SQL},
cohort AS (SELECT entity FROM tcn UNION SELECT entity FROM ali),
en AS (
  SELECT term_full_entity_id AS entity, term_type, term_text AS text FROM terms
  WHERE term_entity_type = 'item' AND term_language = 'en' AND term_text IS NOT NULL AND term_text <> ''
),
facets AS (
  SELECT entity,
    string_agg(DISTINCT text, ', ' ORDER BY text) FILTER (WHERE term_type = 'label') AS label,
    string_agg(DISTINCT text, ', ' ORDER BY text) FILTER (WHERE term_type = 'description') AS description,
    list_sort(array_agg(DISTINCT text) FILTER (WHERE term_type = 'alias')) AS term_aliases
  FROM en GROUP BY entity
),
a AS (SELECT entity, list_sort(array_agg(DISTINCT alias) FILTER (WHERE alias IS NOT NULL)) AS l FROM ali GROUP BY entity),
c AS (SELECT entity, list_sort(array_agg(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS l FROM tcn GROUP BY entity),
profile AS (
  SELECT cohort.entity, facets.label, facets.description,
    coalesce(a.l, []::VARCHAR[]) AS aliases,
    coalesce(c.l, []::VARCHAR[]) AS common_names,
    coalesce(facets.term_aliases, []::VARCHAR[]) AS term_aliases
  FROM cohort LEFT JOIN facets USING (entity) LEFT JOIN a USING (entity) LEFT JOIN c USING (entity)
)"""

TAXON_PROFILE_SQL = f"WITH {PROFILE_CTES_SQL} SELECT * FROM profile"

_FLAGS_SQL = """
flags AS (
  SELECT len(aliases) > 0 AS f1, description IS NOT NULL AS f2, label IS NOT NULL AS f3, len(common_names) > 0 AS f4
  FROM profile
)"""


def _combinations_sql(present: bool, keep_empty: bool) -> str:
    neg = "" if present else "NOT "
    return f"""
sig AS (
  SELECT concat_ws(', ',
      CASE WHEN {neg}f1 THEN 'alias(es)' END, CASE WHEN {neg}f2 THEN 'description' END,
      CASE WHEN {neg}f3 THEN 'label' END, CASE WHEN {neg}f4 THEN 'taxon common name(s)' END) AS has,
    ({neg}f1)::INT + ({neg}f2)::INT + ({neg}f3)::INT + ({neg}f4)::INT AS n_has
  FROM flags
),
counts AS (SELECT n_has, has, count(*) AS n FROM sig {"" if keep_empty else "WHERE n_has > 0"} GROUP BY n_has, has),
totals AS (SELECT *, (sum(n) OVER ())::BIGINT AS total FROM counts)
SELECT (row_number() OVER (ORDER BY n DESC, has))::INT AS position, n_has::INT AS n_has, has, n, total,
  {share_sql('n', 'total')} AS share, {percent_text_sql('n', 'total', 3)} AS prop
FROM totals"""


TAXON_PRESENT_COMBINATIONS_SQL = f"WITH {PROFILE_CTES_SQL}, {_FLAGS_SQL}, {_combinations_sql(True, False)}"
TAXON_MISSING_COMBINATIONS_SQL = f"WITH {PROFILE_CTES_SQL}, {_FLAGS_SQL}, {_combinations_sql(False, False)}"

TAXON_FIELD_COMPLETENESS_SQL = f"""WITH {PROFILE_CTES_SQL}, {_FLAGS_SQL},
agg AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE f1) AS p1, count(*) FILTER (WHERE f2) AS p2,
    count(*) FILTER (WHERE f3) AS p3, count(*) FILTER (WHERE f4) AS p4 FROM flags
),
long AS (
  SELECT 'alias(es)' AS field, p1 AS present, total FROM agg
  UNION ALL SELECT 'description', p2, total FROM agg
  UNION ALL SELECT 'label', p3, total FROM agg
  UNION ALL SELECT 'taxon common name(s)', p4, total FROM agg
)
SELECT field, present, total - present AS missing, total,
  {share_sql('present', 'total')} AS present_share, {share_sql('total - present', 'total')} AS missing_share,
  {percent_text_sql('present', 'total', 3)} AS present_prop, {percent_text_sql('total - present', 'total', 3)} AS missing_prop
FROM long"""

TAXON_COHORT_COVERAGE_SQL = f"""WITH {CLEAN_FEEDS_SQL}, {_MEMBERS_SQL.format(cls=TAXON_CLASS)},
cohort AS (SELECT entity FROM tcn UNION SELECT entity FROM ali),
counts AS (SELECT (SELECT count(*) FROM cohort) AS cohort, (SELECT count(*) FROM members) AS class_size)
SELECT cohort, class_size, {share_sql('cohort', 'class_size')} AS coverage,
  {percent_text_sql('cohort', 'class_size', 2)} AS coverage_prop
FROM counts"""

TAXON_POPULATION_COVERAGE_SQL = f"""WITH {PROFILE_CTES_SQL}, {_FLAGS_SQL}, {_MEMBERS_SQL.format(cls=TAXON_CLASS)},
agg AS (
  SELECT count(*) FILTER (WHERE f1) AS p1, count(*) FILTER (WHERE f2) AS p2,
    count(*) FILTER (WHERE f3) AS p3, count(*) FILTER (WHERE f4) AS p4,
    (SELECT count(*) FROM members) AS class_size FROM flags
),
long AS (
  SELECT 'alias(es)' AS field, p1 AS present, class_size FROM agg
  UNION ALL SELECT 'description', p2, class_size FROM agg
  UNION ALL SELECT 'label', p3, class_size FROM agg
  UNION ALL SELECT 'taxon common name(s)', p4, class_size FROM agg
)
SELECT field, present, class_size, {share_sql('present', 'class_size')} AS share,
  {percent_text_sql('present', 'class_size', 3)} AS prop
FROM long"""

_WHOLE_CLASS_CTES_SQL = f"""{_MEMBERS_SQL.format(cls=TAXON_CLASS)},
en AS (
  SELECT term_full_entity_id AS entity, term_type, term_text AS text FROM terms
  WHERE term_entity_type = 'item' AND term_language = 'en' AND term_text IS NOT NULL AND term_text <> ''
),
facets AS (
  SELECT entity,
    string_agg(DISTINCT text, ', ' ORDER BY text) FILTER (WHERE term_type = 'label') AS label,
    string_agg(DISTINCT text, ', ' ORDER BY text) FILTER (WHERE term_type = 'description') AS description,
    list_sort(array_agg(DISTINCT text) FILTER (WHERE term_type = 'alias')) AS aliases
  FROM en GROUP BY entity
),
names AS (
  SELECT subject AS entity, list_sort(array_agg(DISTINCT value)) AS common_names FROM statements
  WHERE property = 'P1843' AND is_best AND language = 'en' AND value IS NOT NULL GROUP BY subject
),
profile AS (
  SELECT members.entity, facets.label, facets.description,
    coalesce(facets.aliases, []::VARCHAR[]) AS aliases, coalesce(names.common_names, []::VARCHAR[]) AS common_names
  FROM members LEFT JOIN facets USING (entity) LEFT JOIN names USING (entity)
)"""

WHOLE_CLASS_TAXON_PROFILE_SQL = f"WITH {_WHOLE_CLASS_CTES_SQL} SELECT * FROM profile"
WHOLE_CLASS_TAXON_COMBINATIONS_SQL = f"WITH {_WHOLE_CLASS_CTES_SQL}, {_FLAGS_SQL}, {_combinations_sql(True, True)}"

TAXON_TERM_COLLECTION_SQL = f"""WITH {CLEAN_FEEDS_SQL},
a AS (SELECT entity, string_agg(DISTINCT alias, ', ' ORDER BY alias) AS aliases FROM ali GROUP BY entity),
c AS (SELECT entity, string_agg(DISTINCT name, ', ' ORDER BY name) AS tcns FROM tcn GROUP BY entity),
keys AS (SELECT entity FROM a UNION SELECT entity FROM c),
joined AS (
  SELECT keys.entity, t.term_type, t.term_text FROM keys
  LEFT JOIN terms t ON t.term_full_entity_id = keys.entity AND t.term_entity_type = 'item' AND t.term_language = 'en'
),
collected AS (
  SELECT entity, term_type, coalesce(string_agg(DISTINCT term_text, ', ' ORDER BY term_text), '') AS term_texts
  FROM joined GROUP BY entity, term_type
)
SELECT collected.entity, term_type, term_texts,
  CASE WHEN a.entity IS NOT NULL THEN coalesce(a.aliases, '') END AS aliases,
  CASE WHEN c.entity IS NOT NULL THEN coalesce(c.tcns, '') END AS tcns
FROM collected LEFT JOIN a USING (entity) LEFT JOIN c USING (entity)"""

TAXON_COLLECTION_READ_SQL = f"""WITH coll AS ({TAXON_TERM_COLLECTION_SQL})
SELECT entity,
  CASE WHEN term_type IN ('', 'NA', 'NULL') THEN NULL ELSE term_type END AS term_type,
  CASE WHEN term_texts IN ('', 'NA', 'NULL') THEN NULL ELSE term_texts END AS term_texts,
  CASE WHEN aliases IN ('', 'NA', 'NULL') THEN NULL ELSE aliases END AS aliases,
  CASE WHEN tcns IN ('', 'NA', 'NULL') THEN NULL ELSE tcns END AS tcns
FROM coll"""

PIVOT_TERMS_SQL = f"""WITH coll AS ({TAXON_TERM_COLLECTION_SQL})
SELECT entity,
  max(CASE WHEN term_type = 'label' AND term_texts <> '' THEN term_texts END) AS label,
  max(CASE WHEN term_type = 'description' AND term_texts <> '' THEN term_texts END) AS description,
  max(CASE WHEN term_type = 'alias' AND term_texts <> '' THEN term_texts END) AS alias,
  max(aliases) AS aliases, max(tcns) AS tcns
FROM coll GROUP BY entity"""

TAXON_COMMON_NAME_FEED_SQL = f"""WITH {_MEMBERS_SQL.format(cls=TAXON_CLASS)}
SELECT DISTINCT s.subject AS entity, s.value AS taxon_common_name FROM statements s
WHERE s.property = 'P1843' AND s.is_best AND s.language = 'en' AND s.value IS NOT NULL
  AND s.subject IN (SELECT entity FROM members)"""

TAXON_ALIAS_FEED_SQL = f"""WITH {_MEMBERS_SQL.format(cls=TAXON_CLASS)}
SELECT DISTINCT term_full_entity_id AS entity, term_text AS alias FROM terms
WHERE term_entity_type = 'item' AND term_type = 'alias' AND term_language = 'en'
  AND term_full_entity_id IN (SELECT entity FROM members)"""

TAXON_FLAGS_BY_ENTITY_SQL = f"""SELECT entity, len(aliases) > 0 AS has_aliases, description IS NOT NULL AS has_description,
  label IS NOT NULL AS has_label, len(common_names) > 0 AS has_common_names FROM ({WHOLE_CLASS_TAXON_PROFILE_SQL})"""
