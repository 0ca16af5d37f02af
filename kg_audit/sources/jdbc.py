"""Parallel import of a database table in key ranges.

The key range is read first with one small aggregate query; the table is then
read by ``partitions`` tasks, each selecting one stride of the split column.
Spark's first range also takes keys below the lower bound and nulls, and the
last takes keys above the upper bound, so no row is lost or doubled whatever
the bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kg_audit.sources.catalog import publish_files


def key_range(spark: SparkSession, url: str, table: str, split_column: str, properties: dict[str, str]) -> tuple[int, int] | None:
    """``(min, max)`` of the split column, read by the database; ``None`` for an empty table."""
    bounds = (
        spark.read.format("jdbc")
        .options(**properties)
        .option("url", url)
        .option("dbtable", f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) bounds")
        .load()
        .first()
    )
    if bounds is None or bounds[0] is None:
        return None
    return int(bounds[0]), int(bounds[1])


def read_jdbc_split(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    partitions: int = 4,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole database table in ``partitions`` parallel ranges of ``split_column``."""
    props = dict(properties or {})
    bounds = key_range(spark, url, table, split_column, props)
    reader = spark.read.format("jdbc").options(**props).option("url", url).option("dbtable", table)
    if bounds is None:
        return reader.load()
    lo, hi = bounds
    return (
        reader.option("partitionColumn", split_column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi + 1))
        .option("numPartitions", str(max(1, partitions)))
        .load()
    )


def import_table(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    name: str,
    target: str,
    partitions: int = 4,
    properties: dict[str, str] | None = None,
    comments: dict[str, str] | None = None,
) -> DataFrame:
    """Copy a database table into files under ``target`` and expose it as the catalog table ``name``."""
    df = read_jdbc_split(spark, url, table, split_column, partitions, properties)
    return publish_files(spark, df, name, target, comments=comments)
