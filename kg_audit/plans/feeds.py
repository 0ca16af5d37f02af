"""The taxon name feeds: export from the graph, load back, clean, combine and collect terms.

The feeds carry English common names and aliases of taxon class members. They
are exported as quoted tab-separated files, loaded back into managed tables,
and joined with the term table into a per-entity term collection, which is
itself exported as gzipped unquoted text and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kg_audit.functions.text import split_terms
from kg_audit.operators.joins import join_key_union, join_terms, merge_facets
from kg_audit.plans.taxon import TAXON_COMMON_NAME_FEED_SQL, alias_feed, common_name_feed, taxon_term_collection_frame
from kg_audit.session import fresh_path
from kg_audit.sources.delimited import file_lines, read_raw_tsv, write_raw_tsv, write_tsv
from kg_audit.sources.snapshot import materialize
from kg_audit.sources.feeds import CLEAN_FEEDS_SQL, clean_feed, drop_header_rows, feed_entities, load_feed_table
from kg_audit.tables import read_table

# Managed tables the cleaned feeds are loaded into.
COMMON_NAME_TABLE = "taxon_common_names"
ALIAS_TABLE = "taxon_aliases"

COLLECTION_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["entity", "term_type", "term_texts", "aliases", "tcns"]]
)


def union_tagged(alias_feed_raw: DataFrame, tcn_feed_raw: DataFrame) -> DataFrame:
    """Both cleaned feeds stacked as ``(source, entity, name)``: 1 for aliases, 2 for common names."""
    aliases = clean_feed(alias_feed_raw, "alias").select(F.lit(1).alias("source"), "entity", F.col("alias").alias("name"))
    names = clean_feed(tcn_feed_raw, "taxon_common_name").select(
        F.lit(2).alias("source"), "entity", F.col("taxon_common_name").alias("name")
    )
    return aliases.unionByName(names)


def feed_membership(alias_feed_raw: DataFrame, tcn_feed_raw: DataFrame) -> DataFrame:
    """Every entity of either raw feed, with where it appears."""
    return join_key_union({"alias_feed": feed_entities(alias_feed_raw), "tcn_feed": feed_entities(tcn_feed_raw)})


def feed_entity_terms(alias_feed_raw: DataFrame, tcn_feed_raw: DataFrame, terms: DataFrame) -> DataFrame:
    """Entities of either feed left-joined with their English item terms.

    The entities are stored first: adaptive execution splits a join on an entity
    with very many terms only if neither side is aggregated in the same stage.
    """
    spark = terms.sparkSession
    keys = feed_entities(alias_feed_raw).unionByName(feed_entities(tcn_feed_raw)).distinct()
    return join_terms(materialize(spark, keys, fresh_path(spark, "feed-entities")), terms)


def facet_counts(tcn_feed_raw: DataFrame, alias_feed_raw: DataFrame, terms: DataFrame, language: str = "en") -> DataFrame:
    """Per entity of any facet: distinct common names, feed aliases and English labels."""
    names = clean_feed(tcn_feed_raw, "taxon_common_name").groupBy("entity").agg(
        F.count_distinct("taxon_common_name").alias("n_common_names")
    )
    aliases = clean_feed(alias_feed_raw, "alias").groupBy("entity").agg(F.count_distinct("alias").alias("n_feed_aliases"))
    labels = (
        terms.filter(
            (F.col("term_entity_type") == "item") & (F.col("term_type") == "label") & (F.col("term_language") == language)
        )
        .groupBy(F.col("term_full_entity_id").alias("entity"))
        .agg(F.count_distinct("term_text").alias("n_labels"))
    )
    return merge_facets([names, aliases, labels]).select("entity", "n_common_names", "n_feed_aliases", "n_labels")


def split_feed_aliases(alias_feed_raw: DataFrame) -> DataFrame:
    """The raw alias feed with each joined alias text split back into a list."""
    return alias_feed_raw.select("entity", "alias", split_terms(F.col("alias")).alias("parts"))


# -- jobs reading the tables from a directory -------------------------------------------------


def taxon_common_name_feed_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The common-name feed of all taxon members, also exported to ``target`` as quoted tab-separated part files."""
    feed = materialize(spark, common_name_feed(read_table(spark, tables_dir, "statements")), fresh_path(spark, "feed"))
    write_tsv(feed, target or fresh_path(spark, "taxon-common-names"), single_file=False)
    return feed


def taxon_alias_feed_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The alias feed of all taxon members, also exported to ``target`` as quoted tab-separated part files."""
    feed = alias_feed(read_table(spark, tables_dir, "statements"), read_table(spark, tables_dir, "terms"))
    feed = materialize(spark, feed, fresh_path(spark, "feed"))
    write_tsv(feed, target or fresh_path(spark, "taxon-aliases"), single_file=False)
    return feed


def tsv_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of the exported common-name feed file."""
    path = fresh_path(spark, "taxon-common-names")
    write_tsv(common_name_feed(read_table(spark, tables_dir, "statements")), path)
    return file_lines(spark, path, "entity\ttaxon_common_name")


def tcn_feed_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The common-name feed cleaned and loaded into its catalog table, replacing the last load."""
    return load_feed_table(spark, read_table(spark, tables_dir, "tcn_feed"), "taxon_common_name", COMMON_NAME_TABLE)


def alias_feed_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alias feed cleaned and loaded into its catalog table, replacing the last load."""
    return load_feed_table(spark, read_table(spark, tables_dir, "alias_feed"), "alias", ALIAS_TABLE)


def taxon_term_collection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The term collection, also exported as gzipped unquoted tab-separated text."""
    collection = materialize(spark, taxon_term_collection_frame(spark, tables_dir), fresh_path(spark, "collection"))
    write_raw_tsv(collection, fresh_path(spark, "taxon-term-collection"))
    return collection


def taxon_collection_read_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported term collection read back; empty, ``NA`` and ``NULL`` fields are null."""
    path = fresh_path(spark, "taxon-term-collection")
    write_raw_tsv(taxon_term_collection_frame(spark, tables_dir), path)
    return read_raw_tsv(spark, path, COLLECTION_SCHEMA)


def drop_header_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw alias feed without header lines and keyless rows."""
    return drop_header_rows(read_table(spark, tables_dir, "alias_feed"))


def split_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw alias feed with its joined alias texts split at each comma-space."""
    return split_feed_aliases(read_table(spark, tables_dir, "alias_feed"))


def union_tagged_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both cleaned feeds stacked, with the feed each row came from."""
    return union_tagged(read_table(spark, tables_dir, "alias_feed"), read_table(spark, tables_dir, "tcn_feed"))


def join_key_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entity of either feed, with the feeds it appears in."""
    return feed_membership(read_table(spark, tables_dir, "alias_feed"), read_table(spark, tables_dir, "tcn_feed"))


def join_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed entities left-joined with their English item terms."""
    return feed_entity_terms(
        read_table(spark, tables_dir, "alias_feed"), read_table(spark, tables_dir, "tcn_feed"), read_table(spark, tables_dir, "terms")
    )


def merge_facets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, its numbers of common names, feed aliases and English labels."""
    return facet_counts(
        read_table(spark, tables_dir, "tcn_feed"), read_table(spark, tables_dir, "alias_feed"), read_table(spark, tables_dir, "terms")
    )


def filter_in_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search strings typed under English interfaces."""
    return read_table(spark, tables_dir, "search_probes").filter(F.col("ui_language").isin("en", "en-gb"))


def recode_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search's interface language with its display name, null for an unknown code."""
    names = read_table(spark, tables_dir, "language_names").select(
        F.col("code").alias("ui_language"), F.col("name").alias("language_name")
    )
    probes = read_table(spark, tables_dir, "search_probes")
    return probes.join(names, "ui_language", "left").select("probe_id", "ui_language", "language_name")


# -- reference SQL (DuckDB dialect) over the tables as views --------------------------------

_FEED_KEYS_SQL = """
ak AS (SELECT DISTINCT entity FROM alias_feed WHERE entity IS NOT NULL AND entity NOT IN ('', 'entity')),
tk AS (SELECT DISTINCT entity FROM tcn_feed WHERE entity IS NOT NULL AND entity NOT IN ('', 'entity'))"""

JOIN_KEY_UNION_SQL = f"""WITH {_FEED_KEYS_SQL}
SELECT coalesce(ak.entity, tk.entity) AS entity, ak.entity IS NOT NULL AS in_alias_feed, tk.entity IS NOT NULL AS in_tcn_feed
FROM ak FULL JOIN tk ON ak.entity = tk.entity"""

JOIN_TERMS_SQL = f"""WITH {_FEED_KEYS_SQL},
keys AS (SELECT entity FROM ak UNION SELECT entity FROM tk)
SELECT keys.entity, t.term_row_id, t.term_type, t.term_text FROM keys
LEFT JOIN terms t ON t.term_full_entity_id = keys.entity AND t.term_entity_type = 'item' AND t.term_language = 'en'"""

MERGE_FACETS_SQL = f"""WITH {CLEAN_FEEDS_SQL},
c AS (SELECT entity, count(DISTINCT name) AS n_common_names FROM tcn GROUP BY entity),
a AS (SELECT entity, count(DISTINCT alias) AS n_feed_aliases FROM ali GROUP BY entity),
l AS (
  SELECT term_full_entity_id AS entity, count(DISTINCT term_text) AS n_labels FROM terms
  WHERE term_entity_type = 'item' AND term_type = 'label' AND term_language = 'en' GROUP BY term_full_entity_id
),
keys AS (SELECT entity FROM c UNION SELECT entity FROM a UNION SELECT entity FROM l)
SELECT keys.entity, c.n_common_names, a.n_feed_aliases, l.n_labels FROM keys
LEFT JOIN c USING (entity) LEFT JOIN a USING (entity) LEFT JOIN l USING (entity)"""

UNION_TAGGED_SQL = f"""WITH {CLEAN_FEEDS_SQL}
SELECT 1 AS source, entity, alias AS name FROM ali UNION ALL SELECT 2, entity, name FROM tcn"""

SPLIT_TERMS_SQL = """
WITH s AS (SELECT entity, alias, string_split(alias, ', ') AS parts FROM alias_feed)
SELECT entity, alias,
  CASE WHEN parts IS NULL THEN NULL WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS parts
FROM s"""

FILTER_IN_SQL = "SELECT * FROM search_probes WHERE ui_language IN ('en', 'en-gb')"

RECODE_LANGUAGE_SQL = """
SELECT p.probe_id, p.ui_language, n.name AS language_name FROM search_probes p
LEFT JOIN language_names n ON n.code = p.ui_language"""


def _tsv_field_sql(x: str) -> str:
    special = f"(strpos({x}, chr(9)) > 0 OR strpos({x}, '\"') > 0 OR strpos({x}, chr(10)) > 0 OR strpos({x}, chr(13)) > 0)"
    return f"(CASE WHEN {x} IS NULL THEN 'NA' WHEN {special} THEN '\"' || replace({x}, '\"', '\"\"') || '\"' ELSE {x} END)"


TSV_EXPORT_SQL = f"""WITH feed AS ({TAXON_COMMON_NAME_FEED_SQL})
SELECT true AS is_header, 'entity' || chr(9) || 'taxon_common_name' AS line
UNION ALL
SELECT false, {_tsv_field_sql('entity')} || chr(9) || {_tsv_field_sql('taxon_common_name')} FROM feed"""
