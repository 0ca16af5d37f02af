"""Class sizes and per-language coverage of labels and other fields.

Membership and label facts are reduced to one row per entity before they
meet: each side is grouped by entity into a set of classes or languages, the
two sides are joined on the co-partitioned key without a further shuffle, and
the sets are expanded into ``(class, language, entity)`` rows that are
distinct by construction, so every count is a plain map-side-combined count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kg_audit.functions.numbers import compact_number, compact_number_sql, group_digits, percent_text, percent_text_sql, share
from kg_audit.operators.graph import class_memberships, instances_of, item_terms
from kg_audit.tables import INSTANCE_OF, TAXON_CLASS, TAXON_COMMON_NAME, Graph, read_table

# Field names of the per-language completeness table.
LANGUAGE_FIELDS = [
    ("label", "label"),
    ("description", "description"),
    ("alias", "alias(es)"),
    ("common_name", "taxon common name(s)"),
]
# Relative standard deviation asked of the approximate distinct counts.
APPROX_RSD = 0.02
# Approximate counts at or below this are replaced by exact ones.
EXACT_BELOW = 1000


def class_size(statements: DataFrame, class_id: str = TAXON_CLASS) -> DataFrame:
    """One row ``(class_id, n)``: the number of direct members; 0 for an empty class."""
    members = instances_of(statements, class_id)
    return members.agg(F.count(F.lit(1)).alias("n")).select(F.lit(class_id).alias("class_id"), "n")


def labelled_class_size(graph: Graph, class_id: str = TAXON_CLASS, language: str = "en") -> DataFrame:
    """One row ``(class_id, language, n_members, n_labelled)``."""
    members = instances_of(graph.statements, class_id)
    labelled_ids = item_terms(graph.terms, language, types=["label"]).select("entity")
    flagged = members.join(
        labelled_ids.distinct().withColumn("__l", F.lit(True)), "entity", "left"
    )
    return flagged.agg(
        F.count(F.lit(1)).alias("n_members"), F.count_if(F.col("__l").isNotNull()).alias("n_labelled")
    ).select(F.lit(class_id).alias("class_id"), F.lit(language).alias("language"), "n_members", "n_labelled")


def _label_languages(terms: DataFrame) -> DataFrame:
    """Per entity, the set of languages with a non-empty item label."""
    return (
        item_terms(terms, None, types=["label"])
        .groupBy("entity")
        .agg(F.collect_set("language").alias("languages"))
    )


def label_language_coverage(graph: Graph) -> DataFrame:
    """``(class_id, language, n_members, n_labelled, share)`` for every class and labelled language."""
    memberships = class_memberships(graph.statements)
    classes = memberships.groupBy("entity").agg(F.collect_set("class_id").alias("classes"))
    pairs = classes.join(_label_languages(graph.terms), "entity").select(
        "entity", F.explode("classes").alias("class_id"), "languages"
    )
    labelled = (
        pairs.select("class_id", F.explode("languages").alias("language"))
        .groupBy("class_id", "language")
        .agg(F.count(F.lit(1)).alias("n_labelled"))
    )
    sizes = memberships.groupBy("class_id").agg(F.count(F.lit(1)).alias("n_members"))
    return labelled.join(sizes, "class_id").select(
        "class_id", "language", "n_members", "n_labelled", share(F.col("n_labelled"), F.col("n_members")).alias("share")
    )


def approx_label_language_coverage(graph: Graph, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated member and labelled-member counts per class and language.

    The counts are HyperLogLog sketches merged map-side over the raw claims and
    label rows, with no de-duplication shuffle. Groups whose estimate is small
    are recounted exactly, so counts below ``EXACT_BELOW`` are exact.
    """
    claims = graph.statements.filter(
        (F.col("property") == INSTANCE_OF) & F.col("is_best") & F.col("value").isNotNull()
    ).select(F.col("value").alias("class_id"), F.col("subject").alias("entity"))
    labels = item_terms(graph.terms, None, types=["label"]).select("entity", "language")
    facts = claims.join(labels, "entity")

    # The sketch error bound is far below the margin, so a group whose true count is below
    # EXACT_BELOW always has an estimate below the recount threshold.
    recount_below = int(EXACT_BELOW * 1.25)
    est_members = claims.groupBy("class_id").agg(F.approx_count_distinct("entity", rsd).alias("__est"))
    est_labelled = facts.groupBy("class_id", "language").agg(
        F.approx_count_distinct("entity", rsd).alias("__est")
    )

    small_classes = est_members.filter(F.col("__est") < recount_below).select("class_id")
    exact_members = (
        claims.join(small_classes, "class_id", "left_semi")
        .distinct()
        .groupBy("class_id")
        .agg(F.count(F.lit(1)).alias("__exact"))
    )
    small_groups = est_labelled.filter(F.col("__est") < recount_below).select("class_id", "language")
    exact_labelled = (
        facts.join(small_groups, ["class_id", "language"], "left_semi")
        .distinct()
        .groupBy("class_id", "language")
        .agg(F.count(F.lit(1)).alias("__exact"))
    )
    members = est_members.join(exact_members, "class_id", "left").select(
        "class_id", F.coalesce(F.col("__exact"), F.col("__est")).cast("double").alias("n_members")
    )
    labelled = est_labelled.join(exact_labelled, ["class_id", "language"], "left").select(
        "class_id", "language", F.coalesce(F.col("__exact"), F.col("__est")).cast("double").alias("n_labelled")
    )
    return labelled.filter(F.col("n_labelled") > 0).join(members, "class_id").select(
        "class_id", "language", "n_members", "n_labelled", share(F.col("n_labelled"), F.col("n_members")).alias("share")
    )


def language_facts(graph: Graph, members: DataFrame) -> DataFrame:
    """Distinct ``(entity, language, field)`` of the members' terms and common names; the field is null for an empty text.

    Repeats go before the members are looked up, so an item with very many terms weighs no more than others.
    """
    field_of = F.when(F.col("term_type") == "label", F.lit("label")).when(
        F.col("term_type") == "description", F.lit("description")
    ).when(F.col("term_type") == "alias", F.lit("alias(es)"))
    term_langs = graph.terms.filter(F.col("term_entity_type") == "item").select(
        F.col("term_full_entity_id").alias("entity"),
        F.col("term_language").alias("language"),
        F.when(F.col("term_text").isNotNull() & (F.col("term_text") != ""), field_of).alias("field"),
    )
    names = graph.statements.filter(
        (F.col("property") == TAXON_COMMON_NAME) & F.col("is_best") & F.col("language").isNotNull()
    ).select(
        F.col("subject").alias("entity"),
        "language",
        F.when(F.col("value").isNotNull(), F.lit("taxon common name(s)")).alias("field"),
    )
    return term_langs.unionByName(names).distinct().join(members, "entity", "left_semi")


def field_grid(facts: DataFrame) -> DataFrame:
    """Every language of ``language_facts`` with every field."""
    languages = facts.select("language").distinct()
    return languages.select("language", F.explode(F.array(*[F.lit(n) for _, n in LANGUAGE_FIELDS])).alias("field"))


def language_field_completeness(graph: Graph, class_id: str = TAXON_CLASS) -> DataFrame:
    """``(language, field, present, total, share)`` for every language seen among class members."""
    members = instances_of(graph.statements, class_id)
    # A term without a language shows no field in any.
    held = F.when(F.col("language").isNotNull(), F.col("field"))
    counts = [F.struct(F.lit(n).alias("field"), F.count_if(held == n).alias("present")) for _, n in LANGUAGE_FIELDS]
    present = language_facts(graph, members).groupBy("language").agg(F.array(*counts).alias("fields"))
    total = members.agg(F.count(F.lit(1))).scalar()
    return present.select("language", F.inline("fields")).withColumn("total", total.cast("long")).withColumn(
        "share", share(F.col("present"), F.col("total"))
    )


def percent_labelled(terms: DataFrame, digits: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Per label language: items labelled there as a share of all items, as 1-, 2- and 3-decimal texts."""
    items = terms.filter(F.col("term_entity_type") == "item")
    total = items.select("term_full_entity_id").distinct().agg(F.count(F.lit(1))).scalar()
    per_language = (
        items.filter(F.col("term_type") == "label")
        .select(F.col("term_language").alias("language"), "term_full_entity_id")
        .distinct()
        .groupBy("language")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("total", total.cast("long"))
    )
    return per_language.select(
        "language",
        "n",
        "total",
        *[percent_text(F.col("n"), F.col("total"), d).alias(f"prop{d}") for d in digits],
    )


def term_counts_by_language(terms: DataFrame) -> DataFrame:
    """Per term language: row count and its short form with K, M, B or T."""
    return (
        terms.groupBy(F.col("term_language").alias("language"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("n_short", compact_number(F.col("n")))
    )


def class_sizes_text(statements: DataFrame) -> DataFrame:
    """Per class: member count and the count with thousands separators."""
    return (
        class_memberships(statements)
        .groupBy("class_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("n_text", group_digits(F.col("n")))
    )


def term_counts(terms: DataFrame) -> DataFrame:
    """Frequency of terms by entity type, language and term type, with each count's share of all rows."""
    keys = ["term_entity_type", "term_language", "term_type"]
    total = terms.agg(F.count(F.lit(1))).scalar()
    return (
        terms.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("total", total.cast("long"))
        .withColumn("share", share(F.col("n"), F.col("total")))
    )


# -- jobs reading the tables from a directory -------------------------------------------------


def class_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of direct members of the taxon class."""
    return class_size(read_table(spark, tables_dir, "statements"))


def labelled_class_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxon class members, and those with an English label."""
    return labelled_class_size(Graph.from_dir(spark, tables_dir))


def label_language_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every class and language, the members labelled in it."""
    return label_language_coverage(Graph.from_dir(spark, tables_dir))


def approx_label_language_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated member and labelled-member counts for every class and language."""
    return approx_label_language_coverage(Graph.from_dir(spark, tables_dir))


def language_field_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every language, taxon members having each of the four fields in it."""
    return language_field_completeness(Graph.from_dir(spark, tables_dir))


def percent_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language, the share of items labelled there as 1-, 2- and 3-decimal texts."""
    return percent_labelled(read_table(spark, tables_dir, "terms"))


def compact_number_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language, its number of term rows in short form."""
    return term_counts_by_language(read_table(spark, tables_dir, "terms"))


def group_digits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class, its member count with thousands separators."""
    return class_sizes_text(read_table(spark, tables_dir, "statements"))


def term_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term rows by entity type, language and term type, with shares of all rows."""
    return term_counts(read_table(spark, tables_dir, "terms"))


# -- reference SQL (DuckDB dialect) over the tables as views --------------------------------

CLASS_SIZE_SQL = f"""
SELECT '{TAXON_CLASS}' AS class_id, count(DISTINCT subject) AS n FROM statements
WHERE property = 'P31' AND value = '{TAXON_CLASS}' AND is_best"""

LABELLED_CLASS_SIZE_SQL = f"""
WITH members AS (SELECT DISTINCT subject AS entity FROM statements WHERE property = 'P31' AND value = '{TAXON_CLASS}' AND is_best),
labelled AS (
  SELECT DISTINCT term_full_entity_id AS entity FROM terms
  WHERE term_entity_type = 'item' AND term_type = 'label' AND term_language = 'en' AND term_text IS NOT NULL AND term_text <> ''
)
SELECT '{TAXON_CLASS}' AS class_id, 'en' AS language, count(*) AS n_members,
  count(*) FILTER (WHERE entity IN (SELECT entity FROM labelled)) AS n_labelled
FROM members"""

LABEL_LANGUAGE_COVERAGE_SQL = """
WITH m AS (SELECT DISTINCT value AS class_id, subject AS entity FROM statements WHERE property = 'P31' AND is_best AND value IS NOT NULL),
l AS (
  SELECT DISTINCT term_full_entity_id AS entity, term_language AS language FROM terms
  WHERE term_entity_type = 'item' AND term_type = 'label' AND term_text IS NOT NULL AND term_text <> ''
),
sizes AS (SELECT class_id, count(*) AS n_members FROM m GROUP BY class_id),
lab AS (SELECT m.class_id, l.language, count(*) AS n_labelled FROM m JOIN l USING (entity) GROUP BY m.class_id, l.language)
SELECT class_id, language, n_members, n_labelled, n_labelled::DOUBLE / n_members AS share
FROM lab JOIN sizes USING (class_id)"""

LANGUAGE_FIELD_COMPLETENESS_SQL = f"""
WITH members AS (SELECT DISTINCT subject AS entity FROM statements WHERE property = 'P31' AND value = '{TAXON_CLASS}' AND is_best),
tl AS (
  SELECT term_full_entity_id AS entity, term_language AS language, term_type, term_text FROM terms
  WHERE term_entity_type = 'item' AND term_full_entity_id IN (SELECT entity FROM members)
),
nl AS (
  SELECT subject AS entity, language, value FROM statements
  WHERE property = 'P1843' AND is_best AND language IS NOT NULL AND subject IN (SELECT entity FROM members)
),
langs AS (SELECT language FROM tl UNION SELECT language FROM nl),
facts AS (
  SELECT DISTINCT entity, language,
    CASE term_type WHEN 'label' THEN 'label' WHEN 'description' THEN 'description' WHEN 'alias' THEN 'alias(es)' END AS field
  FROM tl WHERE term_text IS NOT NULL AND term_text <> ''
  UNION
  SELECT DISTINCT entity, language, 'taxon common name(s)' FROM nl WHERE value IS NOT NULL
),
grid AS (
  SELECT language, field FROM langs,
    (VALUES ('label'), ('description'), ('alias(es)'), ('taxon common name(s)')) f(field)
)
SELECT grid.language, grid.field, count(facts.entity) AS present, (SELECT count(*) FROM members) AS total,
  count(facts.entity)::DOUBLE / (SELECT count(*) FROM members) AS share
FROM grid LEFT JOIN facts USING (language, field) GROUP BY grid.language, grid.field"""

PERCENT_TEXT_SQL = f"""
WITH items AS (SELECT count(DISTINCT term_full_entity_id) AS total FROM terms WHERE term_entity_type = 'item'),
per AS (
  SELECT term_language AS language, count(DISTINCT term_full_entity_id) AS n FROM terms
  WHERE term_entity_type = 'item' AND term_type = 'label' GROUP BY term_language
)
SELECT language, n, total, {percent_text_sql('n', 'total', 1)} AS prop1, {percent_text_sql('n', 'total', 2)} AS prop2,
  {percent_text_sql('n', 'total', 3)} AS prop3
FROM per, items"""

COMPACT_NUMBER_SQL = f"""
WITH c AS (SELECT term_language AS language, count(*) AS n FROM terms GROUP BY term_language)
SELECT language, n, {compact_number_sql('n')} AS n_short FROM c"""

GROUP_DIGITS_SQL = """
WITH c AS (
  SELECT value AS class_id, count(DISTINCT subject) AS n FROM statements
  WHERE property = 'P31' AND is_best AND value IS NOT NULL GROUP BY value
)
SELECT class_id, n, format('{:,}', n) AS n_text FROM c"""

TERM_COUNTS_SQL = """
SELECT term_entity_type, term_language, term_type, count(*) AS n, (SELECT count(*) FROM terms) AS total,
  count(*)::DOUBLE / (SELECT count(*) FROM terms) AS share
FROM terms GROUP BY term_entity_type, term_language, term_type"""
