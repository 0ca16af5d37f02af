"""Name feeds exported from the graph and loaded back as raw delimited text.

A feed is a two-column table ``(entity, value)`` read without header handling
or quote processing, so its rows can hold the header line, values still
wrapped in quotes with doubled inner quotes, and ``NA`` for missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kg_audit.session import fresh_path

HEADER_KEY = "entity"
MISSING_TOKENS = ("NA", "")
# Loaded feeds are kept apart from other tables of the catalog.
FEED_DATABASE = "kg_audit_feeds"


def unquote(c: Column) -> Column:
    """Undo delimited-text quoting: a value wrapped in ``"`` loses both and ``""`` becomes ``"``.

    A value with a quote at one end only is unchanged.
    """
    wrapped = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    body = c.substr(F.lit(2), F.length(c) - F.lit(2))
    return F.when(wrapped, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(c)


def clean_value(c: Column) -> Column:
    """Unquote, then turn the missing tokens ``NA`` and ``""`` into null."""
    v = unquote(c)
    return F.when(~v.isin(list(MISSING_TOKENS)), v)


def clean_feed(feed: DataFrame, value_col: str, key_col: str = "entity") -> DataFrame:
    """Clean a raw feed: drop header and keyless rows, unquote and null missing tokens.

    Rows whose key is null, empty or the header word are dropped; repeated
    rows stay repeated; nothing is trimmed or case-folded.
    """
    key = clean_value(F.col(key_col))
    return (
        feed.select(key.alias(key_col), clean_value(F.col(value_col)).alias(value_col))
        .filter(F.col(key_col).isNotNull() & (F.col(key_col) != HEADER_KEY))
    )


def drop_header_rows(feed: DataFrame, key_col: str = "entity") -> DataFrame:
    """Remove rows whose key is null or exactly the column's own name; nothing else changes."""
    return feed.filter(F.col(key_col).isNotNull() & (F.col(key_col) != key_col))


def feed_entities(feed: DataFrame, key_col: str = "entity") -> DataFrame:
    """Distinct keys of a raw feed, leaving out null, ``""`` and the header word."""
    return (
        feed.select(F.col(key_col).alias("entity"))
        .filter(F.col("entity").isNotNull() & ~F.col("entity").isin("", HEADER_KEY))
        .distinct()
    )


def overwrite_table(spark: SparkSession, df: DataFrame, table: str, fmt: str = "parquet") -> DataFrame:
    """Replace the rows of the managed table ``table`` with ``df`` and return the table.

    The table lies in a database of its own. A catalog that has forgotten it, as
    one that lasts for a session only does, gets it anew in a fresh folder, so
    files left by an earlier session are neither in the way nor touched.
    """
    if not spark.catalog.databaseExists(FEED_DATABASE):
        folder = fresh_path(spark, FEED_DATABASE).replace("'", "\\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {FEED_DATABASE} LOCATION '{folder}'")
    df.write.mode("overwrite").format(fmt).saveAsTable(f"{FEED_DATABASE}.{table}")
    return spark.table(f"{FEED_DATABASE}.{table}")


def load_feed_table(
    spark: SparkSession, feed: DataFrame, value_col: str, table: str, key_col: str = "entity"
) -> DataFrame:
    """Overwrite a catalog table with the cleaned feed and return the table."""
    return overwrite_table(spark, clean_feed(feed, value_col, key_col), table)


# Reference SQL (DuckDB dialect) of the feed cleaning above, as common table
# expressions ``tcn (entity, name)`` and ``ali (entity, alias)``.
def _clean_sql(col: str) -> str:
    unquoted = (
        f"CASE WHEN length({col}) >= 2 AND starts_with({col}, '\"') AND ends_with({col}, '\"') "
        f"THEN replace(substr({col}, 2, length({col}) - 2), '\"\"', '\"') ELSE {col} END"
    )
    return f"CASE WHEN ({unquoted}) IN ('NA', '') THEN NULL ELSE ({unquoted}) END"


CLEAN_FEEDS_SQL = f"""
tcn_clean AS (
  SELECT {_clean_sql('entity')} AS entity, {_clean_sql('taxon_common_name')} AS name FROM tcn_feed
),
tcn AS (SELECT entity, name FROM tcn_clean WHERE entity IS NOT NULL AND entity <> 'entity'),
ali_clean AS (
  SELECT {_clean_sql('entity')} AS entity, {_clean_sql('alias')} AS alias FROM alias_feed
),
ali AS (SELECT entity, alias FROM ali_clean WHERE entity IS NOT NULL AND entity <> 'entity')
"""

TCN_FEED_LOAD_SQL = f"WITH {CLEAN_FEEDS_SQL} SELECT entity, name AS taxon_common_name FROM tcn"
ALIAS_FEED_LOAD_SQL = f"WITH {CLEAN_FEEDS_SQL} SELECT entity, alias FROM ali"
DROP_HEADER_ROWS_SQL = "SELECT entity, alias FROM alias_feed WHERE entity IS NOT NULL AND entity <> 'entity'"
