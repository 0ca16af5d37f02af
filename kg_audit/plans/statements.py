"""Jobs over statements and qualifiers: class members, property values, qualifier paths and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kg_audit.functions.text import entity_id
from kg_audit.operators.aggregates import collect_values, concat_unique_ordered, nest_records
from kg_audit.operators.graph import (
    class_claims,
    instances_of,
    item_terms,
    property_values,
    qualifier_values,
    resolve_labels,
)
from kg_audit.tables import COMMONS_CLASS, DIFFERENT_FROM, OF_QUALIFIER, TAXON_CLASS, TAXON_COMMON_NAME, Graph, read_table

STATEMENT_COLUMNS = ["statement_id", "subject", "property", "value", "value_type", "language"]


def deprecated_claims(statements: DataFrame) -> DataFrame:
    """Claims that are not best-ranked, which class membership and property values ignore."""
    return statements.filter(~F.col("is_best")).select(*STATEMENT_COLUMNS)


def value_ids(statements: DataFrame) -> DataFrame:
    """Every statement with the item id that ends its value, null where there is none."""
    return statements.select("statement_id", "value", entity_id(F.col("value")).alias("value_id"))


def common_names_first_seen(statements: DataFrame) -> DataFrame:
    """Per item and language, its common names deduplicated in first-seen statement order."""
    names = statements.filter((F.col("property") == TAXON_COMMON_NAME) & F.col("value").isNotNull()).select(
        F.col("subject").alias("entity"), "language", "value", "statement_id"
    )
    return concat_unique_ordered(names, ["entity", "language"], "value", "statement_id", "common_names")


def common_names_in_order(statements: DataFrame) -> DataFrame:
    """Per item, every common name and its language in statement order, repeats kept."""
    names = statements.filter((F.col("property") == TAXON_COMMON_NAME) & F.col("value").isNotNull()).select(
        F.col("subject").alias("entity"), F.col("value").alias("names"), F.col("language").alias("languages"), "statement_id"
    )
    return collect_values(names, "entity", ["names", "languages"], "statement_id")


def qualifier_lists(qualifiers: DataFrame) -> DataFrame:
    """Per statement id, its qualifiers as an ordered list of ``(property, value)`` records."""
    return nest_records(qualifiers, "statement_id", ["property", "value"], "qualifiers")


def related_ids(statements: DataFrame, qualifiers: DataFrame) -> DataFrame:
    """Distinct ids of best "different from" targets and of non-null "of" qualifier values."""
    targets = property_values(statements, DIFFERENT_FROM).select(F.col("value").alias("id"))
    groups = qualifiers.filter((F.col("property") == OF_QUALIFIER) & F.col("value").isNotNull()).select(
        F.col("value").alias("id")
    )
    return targets.unionByName(groups).distinct()


def members_with_labels(graph: Graph, class_id: str = TAXON_CLASS, language: str = "en") -> DataFrame:
    """Each class member paired with each of its label rows in one language; members without one drop out."""
    members = instances_of(graph.statements, class_id)
    labels = graph.terms.filter(
        (F.col("term_entity_type") == "item") & (F.col("term_type") == "label") & (F.col("term_language") == language)
    ).select(F.col("term_full_entity_id").alias("entity"), "term_row_id", F.col("term_text").alias("label"))
    return members.join(labels, "entity")


def class_terms(graph: Graph, class_id: str = TAXON_CLASS) -> DataFrame:
    """All item terms of the members of one class, each term row once."""
    members = class_claims(graph.statements, class_id).select(F.col("entity").alias("term_full_entity_id"))
    terms = graph.terms.filter(F.col("term_entity_type") == "item")
    return terms.join(members, "term_full_entity_id", "left_semi").select(*terms.columns)


def members_with_targets(statements: DataFrame, class_id: str = COMMONS_CLASS) -> DataFrame:
    """Class members with their distinct best "different from" targets; a member without keeps a null."""
    members = instances_of(statements, class_id)
    targets = property_values(statements, DIFFERENT_FROM).select("entity", F.col("value").alias("different_from"))
    return members.join(targets, "entity", "left").select(F.col("entity").alias("item"), "different_from")


def labels_with_descriptions(graph: Graph, class_id: str = COMMONS_CLASS, languages: tuple[str, ...] = ("en", "es")) -> DataFrame:
    """Class members' labels with the descriptions of the same language only."""
    members = instances_of(graph.statements, class_id)
    terms = item_terms(graph.terms, list(languages), types=["label", "description"]).join(members, "entity", "left_semi")
    labels = terms.filter(F.col("term_type") == "label").select("entity", "language", F.col("text").alias("label")).distinct()
    descriptions = (
        terms.filter(F.col("term_type") == "description")
        .select("entity", "language", F.col("text").alias("description"))
        .distinct()
    )
    return labels.join(descriptions, ["entity", "language"], "left").select(
        F.col("entity").alias("item"), "language", "label", "description"
    )


# -- jobs reading the tables from a directory -------------------------------------------------


def instances_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The direct members of the commons class."""
    return instances_of(read_table(spark, tables_dir, "statements"), COMMONS_CLASS)


def property_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct English and Spanish taxon common names per item."""
    return property_values(read_table(spark, tables_dir, "statements"), TAXON_COMMON_NAME, ["en", "es"])


def qualifier_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items with the "of" qualifier values on their class claims."""
    return qualifier_values(read_table(spark, tables_dir, "statements"), read_table(spark, tables_dir, "qualifiers"))


def resolve_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A display label for every group and different-from id."""
    statements = read_table(spark, tables_dir, "statements")
    qualifiers = read_table(spark, tables_dir, "qualifiers")
    return resolve_labels(related_ids(statements, qualifiers), read_table(spark, tables_dir, "terms"))


def deprecated_claims_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The claims that are not best-ranked."""
    return deprecated_claims(read_table(spark, tables_dir, "statements"))


def entity_id_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statement with the item id ending its value."""
    return value_ids(read_table(spark, tables_dir, "statements"))


def concat_unique_ordered_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item and language, its common names in first-seen order."""
    return common_names_first_seen(read_table(spark, tables_dir, "statements"))


def collect_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, all its common names and their languages in statement order."""
    return common_names_in_order(read_table(spark, tables_dir, "statements"))


def nest_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per statement id, its qualifiers as an ordered list of records."""
    return qualifier_lists(read_table(spark, tables_dir, "qualifiers"))


def join_required_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxon members paired with each of their English label rows."""
    return members_with_labels(Graph.from_dir(spark, tables_dir))


def restrict_to_class_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All item terms of the taxon class members."""
    return class_terms(Graph.from_dir(spark, tables_dir))


def join_optional_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commons members with their different-from targets, keeping members without."""
    return members_with_targets(read_table(spark, tables_dir, "statements"))


def join_same_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commons members' labels with the descriptions of the same language."""
    return labels_with_descriptions(Graph.from_dir(spark, tables_dir))


# -- reference SQL (DuckDB dialect) over the tables as views --------------------------------

_MEMBERS_SQL = "SELECT DISTINCT subject AS entity FROM statements WHERE property = 'P31' AND value = '{cls}' AND is_best"

INSTANCES_OF_SQL = _MEMBERS_SQL.format(cls=COMMONS_CLASS)

PROPERTY_VALUES_SQL = """
SELECT DISTINCT subject AS entity, value, language FROM statements
WHERE property = 'P1843' AND is_best AND value IS NOT NULL AND language IN ('en', 'es')"""

QUALIFIER_VALUES_SQL = """
SELECT DISTINCT s.subject AS entity, q.value FROM statements s JOIN qualifiers q USING (statement_id)
WHERE s.property = 'P31' AND q.property = 'P642' AND q.value IS NOT NULL"""

RESOLVE_LABELS_SQL = """
WITH ids AS (
  SELECT value AS id FROM statements WHERE property = 'P1889' AND is_best AND value IS NOT NULL
  UNION SELECT value FROM qualifiers WHERE property = 'P642' AND value IS NOT NULL
),
lab AS (
  SELECT term_full_entity_id AS id, term_language AS lang, min(term_text) AS label FROM terms
  WHERE term_entity_type = 'item' AND term_type = 'label' AND term_language IN ('en', 'es')
    AND term_text IS NOT NULL AND term_text <> ''
  GROUP BY term_full_entity_id, term_language
),
best AS (
  SELECT id, arg_min(label, CASE lang WHEN 'en' THEN 1 ELSE 2 END) AS label,
    arg_min(lang, CASE lang WHEN 'en' THEN 1 ELSE 2 END) AS lang
  FROM lab GROUP BY id
)
SELECT ids.id, coalesce(best.label, ids.id) AS label, best.lang AS label_language FROM ids LEFT JOIN best USING (id)"""

DEPRECATED_CLAIMS_SQL = """
SELECT statement_id, subject, property, value, value_type, language FROM statements WHERE NOT is_best"""

ENTITY_ID_OF_SQL = """
SELECT statement_id, value, nullif(regexp_extract(value, 'Q[0-9]+$'), '') AS value_id FROM statements"""

CONCAT_UNIQUE_ORDERED_SQL = """
WITH n AS (
  SELECT subject AS entity, language, value, min(statement_id) AS first FROM statements
  WHERE property = 'P1843' AND value IS NOT NULL GROUP BY subject, language, value
)
SELECT entity, language, string_agg(value, ', ' ORDER BY first) AS common_names FROM n GROUP BY entity, language"""

COLLECT_VALUES_SQL = """
SELECT subject AS entity, array_agg(value ORDER BY statement_id) AS names,
  array_agg(language ORDER BY statement_id) AS languages
FROM statements WHERE property = 'P1843' AND value IS NOT NULL GROUP BY subject"""

NEST_RECORDS_SQL = """
SELECT statement_id,
  array_agg(struct_pack(property := property, value := value) ORDER BY property, value NULLS LAST) AS qualifiers,
  count(*) AS n
FROM qualifiers GROUP BY statement_id"""

JOIN_REQUIRED_SQL = f"""
WITH members AS ({_MEMBERS_SQL.format(cls=TAXON_CLASS)})
SELECT members.entity, t.term_row_id, t.term_text AS label FROM members
JOIN terms t ON t.term_full_entity_id = members.entity
WHERE t.term_entity_type = 'item' AND t.term_type = 'label' AND t.term_language = 'en'"""

RESTRICT_TO_CLASS_SQL = f"""
SELECT * FROM terms WHERE term_entity_type = 'item'
  AND term_full_entity_id IN ({_MEMBERS_SQL.format(cls=TAXON_CLASS)})"""

JOIN_OPTIONAL_SQL = f"""
WITH members AS ({_MEMBERS_SQL.format(cls=COMMONS_CLASS)}),
t AS (SELECT DISTINCT subject AS entity, value FROM statements WHERE property = 'P1889' AND is_best AND value IS NOT NULL)
SELECT members.entity AS item, t.value AS different_from FROM members LEFT JOIN t USING (entity)"""

JOIN_SAME_LANGUAGE_SQL = f"""
WITH members AS ({_MEMBERS_SQL.format(cls=COMMONS_CLASS)}),
t AS (
  SELECT term_full_entity_id AS entity, term_language AS language, term_type, term_text AS text FROM terms
  WHERE term_entity_type = 'item' AND term_language IN ('en', 'es') AND term_text IS NOT NULL AND term_text <> ''
    AND term_full_entity_id IN (SELECT entity FROM members)
),
l AS (SELECT DISTINCT entity, language, text AS label FROM t WHERE term_type = 'label'),
d AS (SELECT DISTINCT entity, language, text AS description FROM t WHERE term_type = 'description')
SELECT l.entity AS item, l.language, l.label, d.description FROM l LEFT JOIN d USING (entity, language)"""
