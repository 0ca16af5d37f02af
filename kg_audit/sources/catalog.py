"""Catalog tables over files: external tables, partition sync and Avro copies.

An import writes each run into a new folder under its target and only then
points the catalog table at it, so a stopped run never leaves a table that
mixes two runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ddl(schema: T.StructType, comments: dict[str, str] | None) -> str:
    comments = comments or {}
    cols = []
    for f in schema.fields:
        col = f"`{f.name}` {f.dataType.simpleString()}"
        if f.name in comments:
            col += " COMMENT '" + comments[f.name].replace("'", "\\'") + "'"
        cols.append(col)
    return ", ".join(cols)


def register_external(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    fmt: str = "parquet",
    comments: dict[str, str] | None = None,
    table_comment: str | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Drop and recreate a commented table over existing files at ``location``; returns the table."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    comment = ""
    if table_comment:
        comment = " COMMENT '" + table_comment.replace("'", "\\'") + "'"
    parts = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema, comments)}) USING {fmt}{parts}{comment} LOCATION '{location}'")
    return repair_table(spark, name)


def repair_table(spark: SparkSession, name: str) -> DataFrame:
    """Sync the catalog with the table's files: recover partitions, or refresh an unpartitioned table."""
    partitioned = bool(spark.sql(f"DESCRIBE TABLE {name}").filter("col_name = '# Partition Information'").take(1))
    if partitioned:
        spark.catalog.recoverPartitions(name)
    else:
        spark.catalog.refreshTable(name)
    return spark.table(name)


def new_run_folder(target: str) -> str:
    """A fresh folder for one run under ``target``; earlier runs stay until their owner removes them."""
    return f"{target.rstrip('/')}/run-{uuid.uuid4().hex}"


def publish_files(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    target: str,
    fmt: str = "parquet",
    comments: dict[str, str] | None = None,
    table_comment: str | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``df`` into a new run folder under ``target`` and point the external table ``name`` at it.

    With ``partition_by``, rows of one value are brought together first, so a
    value has few files; adaptive execution still splits one that is very common.
    """
    folder = new_run_folder(target)
    if partition_by:
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).format(fmt).save(folder)
    else:
        df.write.format(fmt).save(folder)
    return register_external(spark, name, df.schema, folder, fmt, comments, table_comment, partition_by)


def avro_available(spark: SparkSession) -> bool:
    """Whether this session can write Avro files (the Avro data source module is on the class path)."""
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroFileFormat")
        return True
    except Exception:
        return False


def avro_table(spark: SparkSession, df: DataFrame, name: str, target: str) -> DataFrame:
    """Write ``df`` as Avro files in a new run folder and expose them as the external table ``name``.

    Raises ``RuntimeError`` in a session without the Avro data source module.
    """
    if not avro_available(spark):
        raise RuntimeError("the Avro data source module is not on this session's class path")
    return publish_files(spark, df, name, target, fmt="avro")
