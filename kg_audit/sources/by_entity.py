"""Terms and statements stored by entity, so that profiles need no shuffle.

Both tables are written into the same number of buckets by item id. A job that
groups or joins them by item then finds all rows of an item in one bucket of
each, and Spark plans no exchange. The shuffle is paid once, when the tables are
stored, and not by every audit.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kg_audit.session import fresh_path
from kg_audit.tables import Graph

BUCKETS = 64  # for the largest tables, about their size over 256 MB


def store_by_entity(spark: SparkSession, df: DataFrame, entity: str, name: str, buckets: int = BUCKETS) -> DataFrame:
    """A catalog table with the rows of ``df`` in ``buckets`` buckets by the column ``entity``, one sorted file each.

    Every call makes a table of its own in a fresh folder.
    """
    table = f"{name}_by_entity_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, entity).write.bucketBy(buckets, entity).sortBy(entity)
    writer.option("path", fresh_path(spark, table)).format("parquet").saveAsTable(table)
    return spark.table(table)


def graph_by_entity(spark: SparkSession, graph: Graph, buckets: int = BUCKETS) -> Graph:
    """The same graph with terms and statements stored by item id; qualifiers belong to claims and stay as they are."""
    return Graph(
        terms=store_by_entity(spark, graph.terms, "term_full_entity_id", "terms", buckets),
        statements=store_by_entity(spark, graph.statements, "subject", "statements", buckets),
        qualifiers=graph.qualifiers,
    )
