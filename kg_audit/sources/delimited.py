"""Tab-separated text: quoted exports with a header, and raw unquoted files.

Two dialects are handled:

- *Quoted*: a header line, ``NA`` for null, fields holding a tab, a quote or
  a line break wrapped in double quotes with inner quotes doubled, every other
  field written verbatim (blanks and ``""`` included). Lines end in LF.
- *Raw*: no quoting at all, optionally gzip-compressed, where empty fields and
  the tokens ``NA`` and ``NULL`` stand for null on reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "NA"
RAW_NULL_TOKENS = ("", "NA", "NULL")

_QUOTED_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def _as_text(df: DataFrame) -> DataFrame:
    return df.select([F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields])


def write_tsv(df: DataFrame, path: str, single_file: bool = True, sort_by: Sequence[str] | None = None) -> None:
    """Write a quoted tab-separated file with a header, replacing ``path``.

    ``single_file`` gathers the rows into one writer task after the upstream
    plan has run in parallel, so the folder holds exactly one data file with
    one header; without it every task writes a part file with its own header.
    ``sort_by`` orders the rows inside the file.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if sort_by:
            out = out.sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in sort_by])
    elif sort_by:
        out = out.orderBy(*[F.col(c).asc_nulls_last() for c in sort_by])
    (
        _as_text(out)
        .write.mode("overwrite")
        .options(**_QUOTED_OPTIONS)
        .option("quoteAll", "false")
        .option("escapeQuotes", "true")
        .csv(path)
    )


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a quoted tab-separated file with a header; ``NA`` and empty fields are null.

    Quoted fields are unquoted exactly and nothing is trimmed.
    """
    return (
        spark.read.schema(schema)
        .options(**_QUOTED_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
        .select([F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])
    )


def write_raw_tsv(df: DataFrame, path: str, compression: str = "gzip", null_token: str = "NULL") -> None:
    """Write unquoted tab-separated text with a header, one compressed part file per task."""
    (
        _as_text(df)
        .write.mode("overwrite")
        .option("sep", "\t")
        .option("header", "true")
        .option("quote", "")
        .option("escapeQuotes", "false")
        .option("nullValue", null_token)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("lineSep", "\n")
        .option("compression", compression)
        .csv(path)
    )


def read_raw_tsv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_tokens: Sequence[str] = RAW_NULL_TOKENS,
    partitions: int | None = None,
) -> DataFrame:
    """Read unquoted tab-separated text with a header; every field equal to a null token is null.

    A gzip file cannot be split, so each file is read by one task;
    ``partitions`` spreads the rows afterwards for the work that follows.
    """
    raw = (
        spark.read.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
        .option("sep", "\t")
        .option("header", "true")
        .option("quote", "")
        .option("nullValue", "\u0000null\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("lineSep", "\n")
        .csv(path)
    )
    tokens = list(null_tokens)
    df = raw.select(
        [F.when(~F.col(f.name).isin(tokens), F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    return df.repartition(partitions) if partitions else df


def file_lines(spark: SparkSession, path: str, header: str) -> DataFrame:
    """The lines of a single written text file as ``(is_header, line)``.

    The header is the line that opens the file: it starts the file's first
    block and is the first row of its read task.
    """
    lines = spark.read.text(path, lineSep="\n")
    first_of_task = F.monotonically_increasing_id() == F.spark_partition_id().cast("long") * F.lit(1 << 33)
    is_header = (F.input_file_block_start() == 0) & first_of_task & (F.col("value") == header)
    return lines.select(is_header.alias("is_header"), F.col("value").alias("line"))
