"""Reading corpus tables, row keys and intermediate tables shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kg_audit.session import fresh_path

# White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_PATTERN = "[ \\t-\\r]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The corpus table ``name`` of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, name: str, effort: int = 3) -> DataFrame:
    """Write ``df`` once into the shared folder and return the stored rows.

    Later steps start from the files, so a lost executor costs a re-read, and a
    result that several steps need is computed once. ``effort`` is the level of the
    zstd compression: for large tables, more of it saves disk for some time.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", effort).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of ``text``: what stands between blanks; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANK_PATTERN), lambda w: w != "")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def row_key(text: Column = None, doc_id: Column = None) -> Column:
    """Identity of a document that also holds where ids are null or repeated: its id and a hash of its text.

    Rows that repeat both are one document written twice and are treated alike.
    """
    text = F.col("text") if text is None else text
    doc_id = F.col("doc_id") if doc_id is None else doc_id
    return F.struct(F.coalesce(doc_id, F.lit(-1)).alias("id"), F.xxhash64(text).alias("hash"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
