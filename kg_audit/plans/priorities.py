"""Which gaps to fill first: items without an English label, description or alias, weighed by the claims that lead to them.

An item hands 85 % of its weight on, in equal shares, to the items that its claims
name. Only what arrived in the last round is handed on in the next, so items drop
out once everything before them is settled, and the work shrinks from round to
round. What items without claims would spread over all others raises every
weight by the same factor, so it is made up for once, at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kg_audit.operators.graph import term_flags
from kg_audit.session import fresh_path
from kg_audit.sources.by_entity import store_by_entity
from kg_audit.sources.snapshot import materialize
from kg_audit.tables import Graph

HANDED_ON = 0.85
TOLERANCE = 0.005
GAP_FIELDS = {"label": "has_label", "description": "has_description", "alias": "has_alias"}


def item_links(statements: DataFrame) -> DataFrame:
    """Distinct ``(entity, value)`` of best-ranked claims that name another item."""
    claims = statements.filter((F.col("value_type") == "item") & F.col("is_best") & (F.col("subject") != F.col("value")))
    return claims.select(F.col("subject").alias("entity"), "value").distinct()


def link_weights(items: DataFrame, links: DataFrame, handed_on: float = HANDED_ON, tolerance: float = TOLERANCE) -> DataFrame:
    """``(entity, weight)`` of every row of ``items (entity)``; weights average 1.

    ``links`` holds distinct ``(entity, value)`` rows between items. Once no item gets
    more than ``tolerance / (1 + tolerance)`` in a round, every weight lies within
    ``tolerance`` of the exact solution, taken as a share of it. The links are stored
    in buckets by item, so a round shuffles only what is handed on.
    """
    spark = items.sparkSession

    def keep(df: DataFrame, name: str) -> DataFrame:
        return materialize(spark, df, fresh_path(spark, name))

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = store_by_entity(spark, links, "entity", "links", buckets)
    shares = links.groupBy("entity").agg((F.lit(handed_on) / F.count("*")).alias("share"))
    arrived = keep(items.select("entity", F.lit(1.0).alias("weight")), "link-weights")
    total = arrived
    while True:
        handed = arrived.join(shares, "entity").select("entity", (F.col("weight") * F.col("share")).alias("weight"))
        received = links.join(handed, "entity").groupBy(F.col("value").alias("entity")).agg(F.sum("weight").alias("weight"))
        arrived = keep(received, "link-weights")
        most = arrived.agg(F.max("weight")).first()[0] or 0.0
        total = total.unionByName(arrived)
        if most <= tolerance / (1 + tolerance):
            break
    weights = keep(total.groupBy("entity").agg(F.sum("weight").alias("weight")), "link-weights")
    mean = weights.agg(F.avg("weight")).first()[0] or 1.0
    return weights.select("entity", (F.col("weight") / mean).alias("weight"))


def gap_priorities(graph: Graph, language: str = "en") -> DataFrame:
    """``(entity, weight, has_label, has_description, has_alias)`` of items that lack at least one of the three.

    Items are what claims are about or name. Complete ones count in the weights only.
    """
    spark = graph.statements.sparkSession
    links = materialize(spark, item_links(graph.statements), fresh_path(spark, "item-links"))
    subjects = graph.statements.select(F.col("subject").alias("entity")).filter("entity is not null")
    items = subjects.union(links.select("value")).distinct()
    weights = link_weights(items, links)
    found = weights.join(term_flags(graph.terms, weights, language, GAP_FIELDS), "entity", "left")
    flags = [F.coalesce(F.col(flag), F.lit(False)).alias(flag) for flag in GAP_FIELDS.values()]
    return found.select("entity", "weight", *flags).filter("not (has_label and has_description and has_alias)")


def gap_priorities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items with English gaps and their weight in the network of claims."""
    return gap_priorities(Graph.from_dir(spark, tables_dir))
