"""Commons completeness: members of the class "group of organisms known by one common name".

The profile holds each member's English label, description and aliases, the
groups named by "of" qualifiers on its class claims and its "different from"
targets, each related id with a display label. Every facet is aggregated per
member before the facets are joined, so no join fans out; only the flat
``commons_facts`` table multiplies facets on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kg_audit.functions.arrays import count_non_null, empty_if_null, has_any
from kg_audit.functions.numbers import percent_text_sql, share_sql
from kg_audit.operators import metrics
from kg_audit.operators.graph import (
    instances_of,
    item_terms,
    term_flags,
    label_rows,
    labels_for,
    property_values,
    qualifier_values,
    with_labels,
)
from kg_audit.session import fresh_path
from kg_audit.sources.snapshot import snapshot
from kg_audit.tables import COMMONS_CLASS, DIFFERENT_FROM, INSTANCE_OF, OF_QUALIFIER, Graph

# Flag columns and display names of the commons fields, in declared order.
COMMONS_FIELDS = [
    ("has_label", "label"),
    ("has_description", "description"),
    ("has_aliases", "alias(es)"),
    ("has_group", 'at least one "of" qualifier'),
    ("has_different_from", 'at least one "different from" statement'),
]
# How a search index holds each field: the three texts, then the two statement fields.
COMMONS_SECTIONS = [
    "Indexed for search as text",
    "Indexed for search as text",
    "Indexed for search as text",
    "Indexed for search as statement_keywords",
    "Indexed for search as statement_keywords",
]

RECORDS = "array<struct<item:string,label:string>>"


def related(graph: Graph, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(entity, value)`` pairs of "of" groups and of "different from" targets of the members."""
    groups = qualifier_values(graph.statements, graph.qualifiers, INSTANCE_OF, OF_QUALIFIER, subjects=members)
    targets = (
        property_values(graph.statements, DIFFERENT_FROM)
        .select("entity", "value")
        .join(members, "entity", "left_semi")
        .distinct()
    )
    return groups, targets


def related_labels(groups: DataFrame, targets: DataFrame, labels: DataFrame) -> DataFrame:
    """One ``(entity, label)`` table for every group and target id, computed once for both lists."""
    ids = groups.select(F.col("value").alias("entity")).unionByName(targets.select(F.col("value").alias("entity")))
    return labels_for(ids, labels)


def _records(pairs: DataFrame, id_labels: DataFrame, alias: str) -> DataFrame:
    """Per entity, the sorted list of ``(item, label)`` records of its related ids."""
    labelled = with_labels(pairs, "value", id_labels, "label")
    record = F.struct(F.col("value").alias("item"), F.col("label").alias("label"))
    return labelled.groupBy("entity").agg(F.array_sort(F.collect_list(record)).alias(alias))


def text_facets(terms: DataFrame, items: DataFrame, language: str = "en") -> DataFrame:
    """Per item of ``items``: smallest label, smallest description and sorted distinct aliases in ``language``."""
    en = item_terms(terms, language, types=["label", "description", "alias"]).join(items, "entity", "left_semi")

    def of(kind: str) -> Column:
        return F.when(F.col("term_type") == kind, F.col("text"))

    return en.groupBy("entity").agg(
        F.min(of("label")).alias("label"),
        F.min(of("description")).alias("description"),
        F.array_sort(F.collect_set(of("alias"))).alias("aliases"),
    )


def commons_profile(
    graph: Graph, class_id: str = COMMONS_CLASS, language: str = "en", only: DataFrame | None = None
) -> DataFrame:
    """``(item, label, description, aliases, groups, different_from)``, one row per class member.

    ``only (entity)`` restricts the members before anything is read for them.
    """
    members = instances_of(graph.statements, class_id)
    if only is not None:
        members = members.join(only, "entity", "left_semi")
    texts = text_facets(graph.terms, members, language)
    groups, targets = related(graph, members)
    id_labels = related_labels(groups, targets, label_rows(graph.terms, language))
    return (
        members.join(texts, "entity", "left")
        .join(_records(groups, id_labels, "groups"), "entity", "left")
        .join(_records(targets, id_labels, "different_from"), "entity", "left")
        .select(
            F.col("entity").alias("item"),
            "label",
            "description",
            empty_if_null(F.col("aliases")).alias("aliases"),
            empty_if_null(F.col("groups"), RECORDS).alias("groups"),
            empty_if_null(F.col("different_from"), RECORDS).alias("different_from"),
        )
    )


def commons_facts(graph: Graph, class_id: str = COMMONS_CLASS, language: str = "en") -> DataFrame:
    """The flat table: one row per member, description, group and target, with labels and joined aliases.

    A facet without values contributes one null, so every member has a row.
    One aggregate over the members' terms gives their smallest labels, their
    descriptions and their aliases.
    """
    members = instances_of(graph.statements, class_id)
    en = item_terms(graph.terms, language, types=["label", "description", "alias"]).join(members, "entity", "left_semi")

    def of(kind: str) -> Column:
        return F.when(F.col("term_type") == kind, F.col("text"))

    texts = en.groupBy("entity").agg(
        F.min(of("label")).alias("label"),
        F.array_sort(F.collect_set(of("description"))).alias("descriptions"),
        F.array_sort(F.collect_set(of("alias"))).alias("alias_list"),
    )
    groups, targets = related(graph, members)
    id_labels = related_labels(groups, targets, label_rows(graph.terms, language))
    groups = with_labels(groups, "value", id_labels, "group_label").withColumnRenamed("value", "group")
    targets = with_labels(targets, "value", id_labels, "different_from_label").withColumnRenamed(
        "value", "different_from"
    )
    named = members.join(texts, "entity", "left").select(
        "entity",
        F.coalesce(F.col("label"), F.col("entity")).alias("item_label"),
        F.explode_outer("descriptions").alias("item_desc"),
        F.when(F.size("alias_list") > 0, F.array_join("alias_list", ", ")).alias("aliases"),
    )
    return (
        named.join(groups, "entity", "left")
        .join(targets, "entity", "left")
        .select(
            F.col("entity").alias("item"),
            "item_label",
            "item_desc",
            "group",
            "group_label",
            "different_from",
            "different_from_label",
            "aliases",
        )
    )


def member_flags(graph: Graph, class_id: str = COMMONS_CLASS, language: str = "en") -> DataFrame:
    """The presence flags of every class member, straight from the tables.

    The same rows as ``presence_flags(commons_profile(graph))``, but no text,
    list or label is gathered only to see whether there is one.
    """
    members = instances_of(graph.statements, class_id)
    texts = term_flags(
        graph.terms, members, language, {"label": "has_label", "description": "has_description", "alias": "has_aliases"}
    )
    of = graph.qualifiers.filter((F.col("property") == OF_QUALIFIER) & F.col("value").isNotNull())
    grouped = graph.statements.filter(F.col("property") == INSTANCE_OF).join(of, "statement_id", "left_semi")
    different = graph.statements.filter((F.col("property") == DIFFERENT_FROM) & F.col("is_best") & F.col("value").isNotNull())

    def having(claims: DataFrame, flag: str) -> DataFrame:
        return claims.select(F.col("subject").alias("entity")).distinct().withColumn(flag, F.lit(True))

    return (
        members.join(texts, "entity", "left")
        .join(having(grouped, "has_group"), "entity", "left")
        .join(having(different, "has_different_from"), "entity", "left")
        .select(F.col("entity").alias("item"), *[F.coalesce(flag, F.lit(False)).alias(flag) for flag, _ in COMMONS_FIELDS])
    )


def presence_flags(profile: DataFrame) -> DataFrame:
    """Five never-null flags per member; null, empty and all-null lists count as absent."""
    return profile.select(
        "item",
        F.col("label").isNotNull().alias("has_label"),
        F.col("description").isNotNull().alias("has_description"),
        has_any(F.col("aliases")).alias("has_aliases"),
        has_any(F.col("groups"), "item").alias("has_group"),
        has_any(F.col("different_from"), "item").alias("has_different_from"),
    )


def field_rates(flags: DataFrame) -> DataFrame:
    """Per commons field in declared order: the share of members having it, one decimal."""
    return metrics.field_rates(flags, COMMONS_FIELDS, COMMONS_SECTIONS, decimals=1)


def language_field_rates(graph: Graph, class_id: str = COMMONS_CLASS) -> DataFrame:
    """``field_rates`` for every language in which a class member has a term.

    Terms are reduced to one row of flags per language and item before they meet
    the members, so an item with very many terms weighs no more than others, then
    to one row per language; the two statement fields are the same in all languages.
    """
    members = instances_of(graph.statements, class_id)
    filled = F.coalesce(F.col("term_text") != "", F.lit(False))
    kinds = {"label": "has_label", "description": "has_description", "alias": "has_aliases"}
    per_member = (
        graph.terms.filter(F.col("term_entity_type") == "item")
        .select(F.col("term_full_entity_id").alias("entity"), F.col("term_language").alias("language"), "term_type", filled.alias("filled"))
        .groupBy("language", "entity")
        .agg(*[F.bool_or((F.col("term_type") == kind) & F.col("filled")).alias(flag) for kind, flag in kinds.items()])
        .join(members, "entity", "left_semi")
    )
    whole = member_flags(graph, class_id).agg(
        F.struct(
            F.count(F.lit(1)).alias("total"), *[F.count_if(flag).alias(flag) for flag in ("has_group", "has_different_from")]
        )
    ).scalar()
    counts = per_member.groupBy("language").agg(*[F.count_if(flag).alias(flag) for flag in kinds.values()])
    counts = counts.withColumn("whole", whole).select("language", *kinds.values(), "whole.*")
    return metrics.rates_of_counts(counts, COMMONS_FIELDS, COMMONS_SECTIONS, decimals=1, keys=["language"])


def combinations_by_depth(flags: DataFrame) -> DataFrame:
    """Present-field combinations of commons members, deepest first, two decimals."""
    return metrics.combinations(flags, COMMONS_FIELDS, decimals=2, order="depth")


def missing_combinations(flags: DataFrame) -> DataFrame:
    """Combinations of missing fields among incomplete commons members, most missing first, two decimals."""
    return metrics.combinations(flags, COMMONS_FIELDS, present=False, decimals=2, order="depth")


def field_signature(flags: DataFrame) -> DataFrame:
    """Per commons member with any field: the number and names of its present fields."""
    return metrics.field_signature(flags, "item", COMMONS_FIELDS)


def unpivot_flags(flags: DataFrame) -> DataFrame:
    """Five ``(item, has, val)`` rows per member, ``has`` being the field's display name."""
    wide = flags.select(
        "item", *[F.col(flag).alias(name) for flag, name in COMMONS_FIELDS]
    )
    values = [F.col(f"`{name}`") for _, name in COMMONS_FIELDS]
    return wide.unpivot(["item"], values, "has", "val")


def unnest_groups(profile: DataFrame) -> DataFrame:
    """One row per member and group record; an empty list keeps one row of nulls."""
    return profile.select("item", F.explode_outer("groups").alias("__g")).select(
        "item", F.col("__g.item").alias("group_item"), F.col("__g.label").alias("group_label")
    )


def count_present(profile: DataFrame) -> DataFrame:
    """Per member, the number of aliases, groups and targets actually present."""
    return profile.select(
        "item",
        count_non_null(F.col("aliases")).alias("n_aliases"),
        count_non_null(F.col("groups"), "item").alias("n_groups"),
        count_non_null(F.col("different_from"), "item").alias("n_different_from"),
    )


# -- jobs reading the tables from a directory -------------------------------------------------


def commons_profile_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commons profile as a lazy plan, without writing a snapshot."""
    return commons_profile(Graph.from_dir(spark, tables_dir))


def commons_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commons profile, saved as a compressed snapshot and read back."""
    return snapshot(spark, commons_profile_frame(spark, tables_dir), fresh_path(spark, "commons-profile"))


def profile_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commons profile saved as a compressed snapshot and read back unchanged."""
    return commons_profile_job(spark, tables_dir)


def commons_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat, fanned-out table of commons members with labels, groups and targets."""
    return commons_facts(Graph.from_dir(spark, tables_dir))


def commons_presence_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five presence flags per commons member."""
    return member_flags(Graph.from_dir(spark, tables_dir))


def commons_language_field_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every language, the share of commons members having each field."""
    return language_field_rates(Graph.from_dir(spark, tables_dir))


def commons_field_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commons field, the share of members having it."""
    return field_rates(commons_presence_flags_job(spark, tables_dir))


def commons_combinations_by_depth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each combination of present commons fields occurs, by depth."""
    return combinations_by_depth(commons_presence_flags_job(spark, tables_dir))


def commons_missing_combinations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each combination of missing English fields occurs among commons members."""
    return missing_combinations(commons_presence_flags_job(spark, tables_dir))


def field_signature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commons member, the number and names of its present fields."""
    return field_signature(commons_presence_flags_job(spark, tables_dir))


def unpivot_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commons presence flags as a long (item, field, value) table."""
    return unpivot_flags(commons_presence_flags_job(spark, tables_dir))


def unnest_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commons profiles' group lists expanded back into rows."""
    return unnest_groups(commons_profile_frame(spark, tables_dir))


def count_non_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commons member, the number of aliases, groups and targets present."""
    return count_present(commons_profile_frame(spark, tables_dir))


# -- reference SQL (DuckDB dialect) over the tables as views --------------------------------

COMMONS_CTES_SQL = f"""
members AS (
  SELECT DISTINCT subject AS entity FROM statements WHERE property = 'P31' AND value = '{COMMONS_CLASS}' AND is_best
),
en AS (
  SELECT term_full_entity_id AS entity, term_type, term_text AS text FROM terms
  WHERE term_entity_type = 'item' AND term_language = 'en' AND term_text IS NOT NULL AND term_text <> ''
),
labels AS (SELECT entity, min(text) AS label FROM en WHERE term_type = 'label' GROUP BY entity),
texts AS (
  SELECT entity, min(text) FILTER (WHERE term_type = 'label') AS label,
    min(text) FILTER (WHERE term_type = 'description') AS description,
    list_sort(array_agg(DISTINCT text) FILTER (WHERE term_type = 'alias')) AS aliases
  FROM en GROUP BY entity
),
grp AS (
  SELECT DISTINCT s.subject AS entity, q.value AS item FROM statements s JOIN qualifiers q USING (statement_id)
  WHERE s.property = 'P31' AND q.property = 'P642' AND q.value IS NOT NULL
    AND s.subject IN (SELECT entity FROM members)
),
tgt AS (
  SELECT DISTINCT subject AS entity, value AS item FROM statements
  WHERE property = 'P1889' AND is_best AND value IS NOT NULL AND subject IN (SELECT entity FROM members)
),
grp_rec AS (
  SELECT grp.entity, list_sort(array_agg(struct_pack(item := grp.item, label := coalesce(labels.label, grp.item)))) AS groups
  FROM grp LEFT JOIN labels ON labels.entity = grp.item GROUP BY grp.entity
),
tgt_rec AS (
  SELECT tgt.entity, list_sort(array_agg(struct_pack(item := tgt.item, label := coalesce(labels.label, tgt.item)))) AS different_from
  FROM tgt LEFT JOIN labels ON labels.entity = tgt.item GROUP BY tgt.entity
),
profile AS (
  SELECT members.entity AS item, texts.label, texts.description,
    coalesce(texts.aliases, []::VARCHAR[]) AS aliases,
    coalesce(grp_rec.groups, []::STRUCT(item VARCHAR, label VARCHAR)[]) AS groups,
    coalesce(tgt_rec.different_from, []::STRUCT(item VARCHAR, label VARCHAR)[]) AS different_from
  FROM members LEFT JOIN texts USING (entity) LEFT JOIN grp_rec USING (entity) LEFT JOIN tgt_rec USING (entity)
),
flags AS (
  SELECT item, label IS NOT NULL AS has_label, description IS NOT NULL AS has_description,
    coalesce(list_count(aliases) > 0, false) AS has_aliases,
    coalesce(len(list_filter(groups, lambda r: r.item IS NOT NULL)) > 0, false) AS has_group,
    coalesce(len(list_filter(different_from, lambda r: r.item IS NOT NULL)) > 0, false) AS has_different_from
  FROM profile
),
sig AS (
  SELECT item, concat_ws(', ',
      CASE WHEN has_label THEN 'label' END, CASE WHEN has_description THEN 'description' END,
      CASE WHEN has_aliases THEN 'alias(es)' END, CASE WHEN has_group THEN 'at least one "of" qualifier' END,
      CASE WHEN has_different_from THEN 'at least one "different from" statement' END) AS has,
    has_label::INT + has_description::INT + has_aliases::INT + has_group::INT + has_different_from::INT AS n_has
  FROM flags
)"""

COMMONS_PROFILE_SQL = f"WITH {COMMONS_CTES_SQL} SELECT * FROM profile"
PROFILE_SNAPSHOT_SQL = COMMONS_PROFILE_SQL
COMMONS_PRESENCE_FLAGS_SQL = f"WITH {COMMONS_CTES_SQL} SELECT * FROM flags"
FIELD_SIGNATURE_SQL = f"WITH {COMMONS_CTES_SQL} SELECT item, n_has::INT AS n_has, has FROM sig WHERE n_has > 0"

COMMONS_FIELD_RATES_SQL = f"""WITH {COMMONS_CTES_SQL},
agg AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE has_label) AS p1, count(*) FILTER (WHERE has_description) AS p2,
    count(*) FILTER (WHERE has_aliases) AS p3, count(*) FILTER (WHERE has_group) AS p4,
    count(*) FILTER (WHERE has_different_from) AS p5
  FROM flags
),
long AS (
  SELECT 1 AS position, 'label' AS field, 'Indexed for search as text' AS section, p1 AS n, total FROM agg
  UNION ALL SELECT 2, 'description', 'Indexed for search as text', p2, total FROM agg
  UNION ALL SELECT 3, 'alias(es)', 'Indexed for search as text', p3, total FROM agg
  UNION ALL SELECT 4, 'at least one "of" qualifier', 'Indexed for search as statement_keywords', p4, total FROM agg
  UNION ALL SELECT 5, 'at least one "different from" statement', 'Indexed for search as statement_keywords', p5, total FROM agg
)
SELECT position::INT AS position, field, section, n, total, {share_sql('n', 'total')} AS share,
  {percent_text_sql('n', 'total', 1)} AS prop
FROM long"""

COMMONS_COMBINATIONS_BY_DEPTH_SQL = f"""WITH {COMMONS_CTES_SQL},
counts AS (SELECT n_has, has, count(*) AS n FROM sig WHERE n_has > 0 GROUP BY n_has, has),
totals AS (SELECT *, (sum(n) OVER ())::BIGINT AS total FROM counts)
SELECT (row_number() OVER (ORDER BY n_has DESC, n DESC, has))::INT AS position, n_has::INT AS n_has, has, n, total,
  {share_sql('n', 'total')} AS share, {percent_text_sql('n', 'total', 2)} AS prop
FROM totals"""

UNPIVOT_FLAGS_SQL = f"""WITH {COMMONS_CTES_SQL}
SELECT item, 'label' AS has, has_label AS val FROM flags
UNION ALL SELECT item, 'description', has_description FROM flags
UNION ALL SELECT item, 'alias(es)', has_aliases FROM flags
UNION ALL SELECT item, 'at least one "of" qualifier', has_group FROM flags
UNION ALL SELECT item, 'at least one "different from" statement', has_different_from FROM flags"""

UNNEST_RECORDS_SQL = f"""WITH {COMMONS_CTES_SQL},
expanded AS (SELECT item, unnest(CASE WHEN len(groups) = 0 THEN [NULL] ELSE groups END) AS g FROM profile)
SELECT item, g.item AS group_item, g.label AS group_label FROM expanded"""

COUNT_NON_NULL_SQL = f"""WITH {COMMONS_CTES_SQL}
SELECT item, coalesce(list_count(aliases), 0)::INT AS n_aliases,
  coalesce(len(list_filter(groups, lambda r: r.item IS NOT NULL)), 0)::INT AS n_groups,
  coalesce(len(list_filter(different_from, lambda r: r.item IS NOT NULL)), 0)::INT AS n_different_from
FROM profile"""

COMMONS_FACTS_SQL = f"""WITH {COMMONS_CTES_SQL},
descs AS (SELECT DISTINCT entity, text AS item_desc FROM en WHERE term_type = 'description'),
al AS (SELECT entity, string_agg(DISTINCT text, ', ' ORDER BY text) AS aliases FROM en WHERE term_type = 'alias' GROUP BY entity)
SELECT DISTINCT m.entity AS item, coalesce(lm.label, m.entity) AS item_label, d.item_desc,
  g.item AS "group", CASE WHEN g.item IS NOT NULL THEN coalesce(lg.label, g.item) END AS group_label,
  t.item AS different_from, CASE WHEN t.item IS NOT NULL THEN coalesce(lt.label, t.item) END AS different_from_label,
  al.aliases
FROM members m
LEFT JOIN labels lm ON lm.entity = m.entity
LEFT JOIN descs d ON d.entity = m.entity
LEFT JOIN grp g ON g.entity = m.entity
LEFT JOIN labels lg ON lg.entity = g.item
LEFT JOIN tgt t ON t.entity = m.entity
LEFT JOIN labels lt ON lt.entity = t.item
LEFT JOIN al ON al.entity = m.entity"""

COMMONS_LANGUAGE_FIELD_RATES_SQL = f"""WITH {COMMONS_CTES_SQL},
spoken AS (
  SELECT DISTINCT term_language AS language, term_full_entity_id AS entity,
    CASE WHEN term_text <> '' THEN term_type END AS kind
  FROM terms WHERE term_entity_type = 'item' AND term_full_entity_id IN (SELECT entity FROM members)
),
counts AS (
  SELECT language, count(*) FILTER (WHERE kind = 'label') AS has_label, count(*) FILTER (WHERE kind = 'description') AS has_description,
    count(*) FILTER (WHERE kind = 'alias') AS has_aliases, (SELECT count(*) FROM flags WHERE has_group) AS has_group,
    (SELECT count(*) FROM flags WHERE has_different_from) AS has_different_from, (SELECT count(*) FROM flags) AS total
  FROM spoken GROUP BY language
)
{" UNION ALL ".join(
    f"SELECT language, {i} AS position, '{name}' AS field, '{section}' AS section, {flag} AS n, total, "
    f"{share_sql(flag, 'total')} AS share, {percent_text_sql(flag, 'total', 1)} AS prop FROM counts"
    for i, ((flag, name), section) in enumerate(zip(COMMONS_FIELDS, COMMONS_SECTIONS), 1)
)}"""
