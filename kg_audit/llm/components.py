"""Connected components of a link table, by repeated joins on the links alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kg_audit.llm.corpus import store


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from each node that has a link.

    ``links`` has two columns of node numbers. Each round hangs every node's
    larger neighbours, and then its smaller ones, under the smallest neighbour,
    so paths halve and only stars are left after about log(longest path)
    rounds. Every round stores its links: neither the driver nor one task ever
    holds a component, and a lost executor costs one round at most. An empty
    table has no components.
    """
    a, b = links.columns
    now = store(_larger_first(links.select(F.col(a).alias("a"), F.col(b).alias("b"))), "links")
    state = _state(now)
    while state[0]:
        now = store(_hang_smaller(_hang_larger(now)), "links")
        after = _state(now)
        if after == state:
            break
        state = after
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(now.select("b", "b").distinct())


def _larger_first(links: DataFrame) -> DataFrame:
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(mixed)).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest among the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return _larger_first(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Links a node and all its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _larger_first(moved.union(least.select("a", "least")))
