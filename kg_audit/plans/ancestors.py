"""The closest common ancestor of the taxons that a group lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kg_audit.operators.graph import instances_of, qualifier_values
from kg_audit.plans.loops import parent_links
from kg_audit.session import fresh_path
from kg_audit.sources.snapshot import materialize
from kg_audit.tables import COMMONS_CLASS, PARENT_TAXON, Graph


def ancestors(items: DataFrame, links: DataFrame) -> DataFrame:
    """``(item, ancestor, steps)``: everything above each of ``items``, by the least number of ``(child, parent)`` links.

    An item is its own ancestor at 0 steps. Every round climbs one link from what
    the last one reached, so loops end by themselves, and stores only that.
    """
    spark = items.sparkSession
    links = materialize(spark, links, fresh_path(spark, "parent-links"))
    start = items.select("item", F.col("item").alias("ancestor")).distinct()
    rounds = [materialize(spark, start.withColumn("steps", F.lit(0)), fresh_path(spark, "ancestors"))]
    while not rounds[-1].isEmpty():
        above = rounds[-1].select("item", F.col("ancestor").alias("child")).join(links, "child")
        known = reduce(DataFrame.unionByName, rounds).select("item", "ancestor")
        fresh = above.select("item", F.col("parent").alias("ancestor")).distinct().join(known, ["item", "ancestor"], "left_anti")
        rounds.append(materialize(spark, fresh.withColumn("steps", F.lit(len(rounds))), fresh_path(spark, "ancestors")))
    return reduce(DataFrame.unionByName, rounds)


def closest_common_ancestors(lists: DataFrame, links: DataFrame) -> DataFrame:
    """``(item, listed, ancestor, steps)`` for each ``item`` of ``lists``, which holds distinct ``(item, value)`` rows.

    The ancestor of all listed values with the smallest sum of steps, of equals the
    binary-smallest; null if they have none in common.
    """
    spark = lists.sparkSession
    lists = materialize(spark, lists, fresh_path(spark, "listed-items"))
    above = ancestors(lists.select(F.col("value").alias("item")), links).withColumnRenamed("item", "value")
    sizes = lists.groupBy("item").agg(F.count("*").alias("listed"))
    reached = lists.join(above, "value").groupBy("item", "ancestor").agg(F.count("*").alias("n"), F.sum("steps").alias("steps"))
    common = reached.join(sizes, "item").filter("n = listed")
    best = common.groupBy("item").agg(F.min(F.struct("steps", "ancestor")).alias("best"))
    return sizes.join(best, "item", "left").select("item", "listed", "best.ancestor", "best.steps")


def group_common_ancestor(graph: Graph, class_id: str = COMMONS_CLASS, parent: str = PARENT_TAXON) -> DataFrame:
    """Per member of ``class_id`` that lists taxons in its "of" qualifiers: the closest taxon above them all."""
    groups = instances_of(graph.statements, class_id)
    lists = qualifier_values(graph.statements, graph.qualifiers, subjects=groups).withColumnRenamed("entity", "item")
    return closest_common_ancestors(lists, parent_links(graph.statements, parent))


def group_common_ancestor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each group known by one common name, the closest taxon above everything it lists."""
    return group_common_ancestor(Graph.from_dir(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the tables as views.
GROUP_COMMON_ANCESTOR_SQL = f"""WITH RECURSIVE links AS (
  SELECT DISTINCT subject AS child, value AS parent FROM statements
  WHERE property = '{PARENT_TAXON}' AND is_best AND value IS NOT NULL
),
lists AS (
  SELECT DISTINCT s.subject AS item, q.value FROM statements s JOIN qualifiers q USING (statement_id)
  WHERE s.property = 'P31' AND q.property = 'P642' AND q.value IS NOT NULL
    AND s.subject IN (SELECT subject FROM statements WHERE property = 'P31' AND value = '{COMMONS_CLASS}' AND is_best)
),
ways AS (
  SELECT DISTINCT value, value AS ancestor, 0 AS steps FROM lists
  UNION SELECT value, parent, steps + 1 FROM ways JOIN links ON ancestor = child WHERE steps < 60
),
above AS (SELECT value, ancestor, min(steps) AS steps FROM ways GROUP BY ALL),
sizes AS (SELECT item, count(*) AS listed FROM lists GROUP BY item),
common AS (
  SELECT item, ancestor, sum(steps) AS steps, any_value(listed) AS listed FROM lists JOIN above USING (value) JOIN sizes USING (item)
  GROUP BY item, ancestor HAVING count(*) = any_value(listed)
)
SELECT item, listed, arg_min(ancestor, (steps, ancestor)) AS ancestor, min(steps)::BIGINT AS steps
FROM sizes LEFT JOIN common USING (item, listed) GROUP BY item, listed"""
