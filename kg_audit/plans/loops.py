"""Loops among parent links: items that are their own ancestors.

Items that nothing leads to, or that lead nowhere, are in no loop and go first.
From what is left, items with a single way in or out are taken out and the ways
through them closed, which keeps loops loops while a long one shrinks by a share in
every round. Then the items come back in reverse: one belongs to a loop if a way
into it and a way out of it do. No round follows a loop step by step, and none
holds a whole one in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kg_audit.session import fresh_path
from kg_audit.sources.snapshot import materialize
from kg_audit.tables import PARENT_TAXON, read_table


def parent_links(statements: DataFrame, property: str = PARENT_TAXON) -> DataFrame:
    """Distinct ``(child, parent)`` of best-ranked claims."""
    claims = statements.filter((F.col("property") == property) & F.col("is_best") & F.col("value").isNotNull())
    return claims.select(F.col("subject").alias("child"), F.col("value").alias("parent")).distinct()


def _keep(df: DataFrame, name: str) -> DataFrame:
    return materialize(df.sparkSession, df, fresh_path(df.sparkSession, name))


def _without_ends(links: DataFrame) -> DataFrame:
    """Links whose child is some item's parent and whose parent is some item's child."""
    children, parents = (links.select(F.col(a).alias(b)).distinct() for a, b in (("child", "parent"), ("parent", "child")))
    return links.join(parents, "child", "left_semi").join(children, "parent", "left_semi").select("child", "parent")


def _removable(links: DataFrame, turn: int, ways: int) -> DataFrame:
    """``(item)``: items with at most ``ways`` ways in or out, no two of them linked."""
    ins = links.groupBy(F.col("parent").alias("item")).agg(F.count("*").alias("ins"))
    outs = links.groupBy(F.col("child").alias("item")).agg(F.count("*").alias("outs"))
    free = ins.join(outs, "item").filter(F.least("ins", "outs") <= ways).select("item", F.xxhash64("item", F.lit(turn)).alias("rank"))
    child, parent = (free.select(F.col("item").alias(side), F.col("rank").alias(f"{side}_rank")) for side in ("child", "parent"))
    both = links.join(child, "child").join(parent, "parent")
    # Of two linked ones, the item with the greater rank has to wait.
    waits = both.select(F.when(F.col("child_rank") > F.col("parent_rank"), F.col("child")).otherwise(F.col("parent")).alias("item"))
    return free.select("item").join(waits, "item", "left_anti")


def loop_members(links: DataFrame) -> DataFrame:
    """``(loop, entity)`` of every item in a loop of two or more; ``loop`` is its smallest member.

    ``links`` holds distinct ``(child, parent)`` rows. Loops that share an item are one.
    """
    now, taken, turn, ways = _keep(links.filter("child <> parent"), "loop-links"), [], 0, 1
    while True:
        before, now = now.count(), _keep(_without_ends(_without_ends(now)), "loop-links")
        if now.isEmpty():
            break
        if now.count() < before / 2:
            continue
        items = _keep(_removable(now, turn, ways), "loop-items")
        turn += 1
        if items.isEmpty():  # every item has several ways in and out
            ways += 1
            continue
        into = now.join(items.withColumnRenamed("item", "parent"), "parent").select(F.col("parent").alias("item"), F.col("child").alias("before"))
        onward = now.join(items.withColumnRenamed("item", "child"), "child").select(F.col("child").alias("item"), F.col("parent").alias("after"))
        into, onward = _keep(into, "ways-in"), _keep(onward, "ways-out")
        taken.append((into, onward))
        through = into.join(onward, "item").filter("before <> after").select(F.col("before").alias("child"), F.col("after").alias("parent"))
        rest = now.join(items.withColumnRenamed("item", "child"), "child", "left_anti")
        rest = rest.join(items.withColumnRenamed("item", "parent"), "parent", "left_anti").select("child", "parent")
        now = _keep(rest.unionByName(through).distinct(), "loop-links")
    found = now.select(F.col("child").alias("entity"), F.col("parent").alias("root"))
    for into, onward in reversed(taken):
        root = F.coalesce("root", "entity").alias("root")
        ends = [
            way.withColumnRenamed(end, "entity").join(found, "entity", "left").select("item", root)
            for way, end in ((into, "before"), (onward, "after"))
        ]
        back = ends[0].join(ends[1], ["item", "root"]).select(F.col("item").alias("entity"), "root").distinct()
        found = _keep(found.unionByName(back), "loop-members")
    found = found.unionByName(found.select(F.col("root").alias("entity"), "root")).distinct()
    least = found.groupBy("root").agg(F.min("entity").alias("loop"))
    return found.join(least, "root").select("loop", "entity")


def parent_loops(links: DataFrame) -> DataFrame:
    """``(loop, entity, members)`` of every item in a loop, also of one that only names itself as parent."""
    links = _keep(links, "parent-links")
    larger = loop_members(links)
    alone = links.filter("child = parent").select(F.col("child").alias("entity")).join(larger, "entity", "left_anti")
    sizes = larger.groupBy("loop").agg(F.count("*").alias("members"))
    return larger.join(sizes, "loop").unionByName(
        alone.select(F.col("entity").alias("loop"), "entity", F.lit(1).cast("long").alias("members"))
    )


def taxon_parent_loops_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loops among parent taxons, each with its members."""
    return parent_loops(parent_links(read_table(spark, tables_dir, "statements")))


# Reference SQL (DuckDB dialect) over the tables as views: all ways are followed.
TAXON_PARENT_LOOPS_SQL = f"""WITH RECURSIVE links AS (
  SELECT DISTINCT subject AS child, value AS parent FROM statements
  WHERE property = '{PARENT_TAXON}' AND is_best AND value IS NOT NULL
),
ways AS (FROM links UNION SELECT ways.child, links.parent FROM ways JOIN links ON ways.parent = links.child),
together AS (SELECT a.child AS entity, a.parent AS other FROM ways a JOIN ways b ON a.child = b.parent AND a.parent = b.child)
SELECT min(other) AS loop, entity, count(*) AS members FROM together GROUP BY entity"""
