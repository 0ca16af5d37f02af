"""Compressed columnar snapshots of nested profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_snapshot(df: DataFrame, path: str, compression: str = "zstd") -> None:
    """Write ``df`` as compressed Parquet, replacing any earlier snapshot at ``path``."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def read_snapshot(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a snapshot back; with ``like``, its schema is declared instead of read from the files."""
    reader = spark.read
    if like is not None:
        reader = reader.schema(like.schema)
    return reader.parquet(path)


def snapshot(spark: SparkSession, df: DataFrame, path: str, compression: str = "zstd") -> DataFrame:
    """Save ``df`` and return the re-read rows, with the same columns, order and types.

    Reading the files back also cuts the lineage, so later actions start from
    the snapshot instead of recomputing the profile.
    """
    write_snapshot(df, path, compression)
    return read_snapshot(spark, path, like=df)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Compute ``df`` once into Parquet at ``path`` and return the stored rows.

    Jobs that both export a result and return it read both from this copy, so
    the plan runs once, and a lost executor later costs a re-read of the copy
    instead of a recomputation of the whole lineage.
    """
    return snapshot(spark, df, path, compression="snappy")
