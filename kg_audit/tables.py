"""Declared schemas of the input tables and a holder for the graph tables.

Every reader passes an explicit schema, so no file is sampled for inference and
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TERMS = T.StructType(
    [
        T.StructField("term_row_id", T.LongType()),
        T.StructField("term_entity_id", T.LongType()),
        T.StructField("term_full_entity_id", T.StringType()),
        T.StructField("term_entity_type", T.StringType()),
        T.StructField("term_language", T.StringType()),
        T.StructField("term_type", T.StringType()),
        T.StructField("term_text", T.StringType()),
        T.StructField("term_search_key", T.StringType()),
        T.StructField("term_weight", T.FloatType()),
    ]
)

STATEMENTS = T.StructType(
    [
        T.StructField("statement_id", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("property", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("value_type", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("is_best", T.BooleanType()),
    ]
)

QUALIFIERS = T.StructType(
    [
        T.StructField("statement_id", T.LongType()),
        T.StructField("property", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

TCN_FEED = T.StructType(
    [T.StructField("entity", T.StringType()), T.StructField("taxon_common_name", T.StringType())]
)

ALIAS_FEED = T.StructType(
    [T.StructField("entity", T.StringType()), T.StructField("alias", T.StringType())]
)

SEARCH_PROBES = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("ui_language", T.StringType()),
        T.StructField("searched_at", T.TimestampNTZType()),
    ]
)

SEED_ENTITIES = T.StructType(
    [T.StructField("example", T.IntegerType()), T.StructField("entity", T.StringType())]
)

LANGUAGE_NAMES = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("name", T.StringType())]
)

SCHEMAS: dict[str, T.StructType] = {
    "terms": TERMS,
    "statements": STATEMENTS,
    "qualifiers": QUALIFIERS,
    "tcn_feed": TCN_FEED,
    "alias_feed": ALIAS_FEED,
    "search_probes": SEARCH_PROBES,
    "seed_entities": SEED_ENTITIES,
    "language_names": LANGUAGE_NAMES,
}

# The two classes the audits are about, and the properties they use.
TAXON_CLASS = "Q16521"
COMMONS_CLASS = "Q55983715"
INSTANCE_OF = "P31"
TAXON_COMMON_NAME = "P1843"
DIFFERENT_FROM = "P1889"
OF_QUALIFIER = "P642"
PARENT_TAXON = "P9003"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if name == "search_probes":
        # The log stores UTC wall-clock times; expose them as instants.
        tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
        df = df.withColumn(
            "searched_at",
            F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("searched_at")).cast("timestamp"),
        )
    return df


@dataclass(frozen=True)
class Graph:
    """The three graph tables: terms, statements and qualifiers."""

    terms: DataFrame
    statements: DataFrame
    qualifiers: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str) -> "Graph":
        return cls(
            terms=read_table(spark, tables_dir, "terms"),
            statements=read_table(spark, tables_dir, "statements"),
            qualifiers=read_table(spark, tables_dir, "qualifiers"),
        )
