"""Jobs over the term table on its own: projections, cleaning, derived columns and joined aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kg_audit.functions.text import blank_to_null, null_placeholder_label
from kg_audit.operators.graph import select_terms
from kg_audit.session import fresh_path
from kg_audit.sources.catalog import publish_files
from kg_audit.tables import read_table

# Texts longer than this many code points count as long.
LONG_TEXT = 250

LANGUAGE_TABLE = "terms_by_language"
TERM_COMMENTS = {
    "term_row_id": "Row key",
    "term_entity_id": "Number of the entity, without its letter",
    "term_full_entity_id": "Id of the entity: Q and a number for items, P and a number for properties",
    "term_entity_type": "item or property",
    "term_language": "Language code, exactly as entered",
    "term_type": "label, description or alias",
    "term_text": "The term",
    "term_search_key": "The term as searches compare it",
    "term_weight": "Weight in search results",
    "language_part": "Partition: code- and the language code",
}


def distinct_terms(terms: DataFrame) -> DataFrame:
    """Term rows without their row id, one per distinct combination, with the number of copies."""
    cols = ["term_full_entity_id", "term_entity_type", "term_language", "term_type", "term_text"]
    return terms.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def empty_to_null(df: DataFrame) -> DataFrame:
    """``""`` becomes null in every string column; other columns and values are unchanged."""
    return df.select(
        [
            blank_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def short_form(terms: DataFrame) -> DataFrame:
    """The audits' short column names: ``term_row_id, entity, language, type, text``."""
    return terms.select(
        "term_row_id",
        F.col("term_full_entity_id").alias("entity"),
        F.col("term_language").alias("language"),
        F.col("term_type").alias("type"),
        F.col("term_text").alias("text"),
    )


def with_text_length(terms: DataFrame, long_text: int = LONG_TEXT) -> DataFrame:
    """Add the text length in code points and a flag built from it."""
    return (
        terms.withColumn("text_length", F.coalesce(F.length("term_text"), F.lit(0)).cast("int"))
        .withColumn("is_long", F.col("text_length") > long_text)
        .select("term_row_id", "term_type", "text_length", "is_long")
    )


def english_labels_without_placeholders(terms: DataFrame, language: str = "en") -> DataFrame:
    """English item label rows with ``label`` nulled where the text is only an id placeholder."""
    return terms.filter(
        (F.col("term_entity_type") == "item") & (F.col("term_type") == "label") & (F.col("term_language") == language)
    ).select(
        "term_row_id",
        F.col("term_full_entity_id").alias("entity"),
        "term_text",
        null_placeholder_label(F.col("term_text")).alias("label"),
    )


def alias_strings(terms: DataFrame) -> DataFrame:
    """Per item and language: distinct aliases binary-sorted and joined with ``", "``, and their number."""
    aliases = terms.filter((F.col("term_entity_type") == "item") & (F.col("term_type") == "alias")).select(
        F.col("term_full_entity_id").alias("entity"), F.col("term_language").alias("language"), "term_text"
    )
    distinct = aliases.distinct()
    gathered = distinct.groupBy("entity", "language").agg(F.array_sort(F.collect_list("term_text")).alias("__l"))
    return gathered.select(
        "entity",
        "language",
        F.array_join("__l", ", ").alias("aliases"),
        F.size("__l").cast("long").alias("n_aliases"),
    )


def language_part(language: Column) -> Column:
    """The partition of ``term_language_table`` that holds a language's rows.

    A catalog reads an empty partition value back as null, so every value has a prefix.
    """
    return F.concat(F.lit("code-"), language)


def term_language_table(spark: SparkSession, terms: DataFrame, name: str, target: str) -> DataFrame:
    """Publish ``terms`` as the commented external table ``name``, with one partition per language.

    Filter on ``language_part`` to read one language only; ``term_language``
    keeps the exact code. Each run writes a new folder under ``target`` and
    then points the table at it; the files outlive the table.
    """
    parted = terms.withColumn("language_part", language_part(F.col("term_language")))
    return publish_files(
        spark, parted, name, target, comments=TERM_COMMENTS, table_comment="Terms of all entities by language", partition_by="language_part"
    )


# -- jobs reading the tables from a directory -------------------------------------------------


def term_language_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The terms as read back from an external table partitioned by language."""
    terms = read_table(spark, tables_dir, "terms")
    return term_language_table(spark, terms, LANGUAGE_TABLE, fresh_path(spark, LANGUAGE_TABLE)).select(*terms.columns)


def distinct_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct term rows without their row id, with the number of copies."""
    return distinct_terms(read_table(spark, tables_dir, "terms"))


def empty_to_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The term table with empty strings turned into nulls."""
    return empty_to_null(read_table(spark, tables_dir, "terms"))


def project_rename_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The term table in the short column form."""
    return short_form(read_table(spark, tables_dir, "terms"))


def derive_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every term with its text length and a long-text flag."""
    return with_text_length(read_table(spark, tables_dir, "terms"))


def null_placeholder_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English item labels, nulled where they are only an id placeholder."""
    return english_labels_without_placeholders(read_table(spark, tables_dir, "terms"))


def alias_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item and language, its distinct aliases joined into one text."""
    return alias_strings(read_table(spark, tables_dir, "terms"))


def select_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English and Spanish item labels, descriptions and aliases."""
    return select_terms(read_table(spark, tables_dir, "terms")).select(
        "term_row_id",
        F.col("term_full_entity_id").alias("entity"),
        F.col("term_language").alias("language"),
        "term_type",
        "term_text",
    )


# -- reference SQL (DuckDB dialect) over the tables as views --------------------------------

DISTINCT_TERMS_SQL = """
SELECT term_full_entity_id, term_entity_type, term_language, term_type, term_text, count(*) AS copies
FROM terms GROUP BY term_full_entity_id, term_entity_type, term_language, term_type, term_text"""

EMPTY_TO_NULL_SQL = """
SELECT term_row_id, term_entity_id, nullif(term_full_entity_id, '') AS term_full_entity_id,
  nullif(term_entity_type, '') AS term_entity_type, nullif(term_language, '') AS term_language,
  nullif(term_type, '') AS term_type, nullif(term_text, '') AS term_text,
  nullif(term_search_key, '') AS term_search_key, term_weight
FROM terms"""

PROJECT_RENAME_SQL = """
SELECT term_row_id, term_full_entity_id AS entity, term_language AS language, term_type AS type, term_text AS text
FROM terms"""

DERIVE_COLUMNS_SQL = f"""
SELECT term_row_id, term_type, length(term_text)::INT AS text_length, length(term_text) > {LONG_TEXT} AS is_long
FROM terms"""

NULL_PLACEHOLDER_LABEL_SQL = """
SELECT term_row_id, term_full_entity_id AS entity, term_text,
  CASE WHEN regexp_matches(term_text, '^Q[0-9]') THEN NULL ELSE term_text END AS label
FROM terms WHERE term_entity_type = 'item' AND term_type = 'label' AND term_language = 'en'"""

ALIAS_STRINGS_SQL = """
SELECT term_full_entity_id AS entity, term_language AS language,
  coalesce(string_agg(DISTINCT term_text, ', ' ORDER BY term_text), '') AS aliases,
  count(DISTINCT term_text) AS n_aliases
FROM terms WHERE term_entity_type = 'item' AND term_type = 'alias'
GROUP BY term_full_entity_id, term_language"""

SELECT_TERMS_SQL = """
SELECT term_row_id, term_full_entity_id AS entity, term_language AS language, term_type, term_text FROM terms
WHERE term_entity_type = 'item' AND term_type IN ('label', 'description', 'alias') AND term_language IN ('en', 'es')"""

TERM_LANGUAGE_TABLE_SQL = "FROM terms"
