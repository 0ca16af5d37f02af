"""Completeness of whole taxonomic branches: every taxon with all taxons below it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kg_audit.plans.taxon import WHOLE_CLASS_TAXON_PROFILE_SQL, whole_class_flags
from kg_audit.session import fresh_path
from kg_audit.sources.snapshot import materialize
from kg_audit.tables import PARENT_TAXON, Graph


def descendants(links: DataFrame) -> DataFrame:
    """Distinct ``(above, below)`` for every pair joined by one or more links, in loops too; never a node with itself.

    Each round joins the pairs found last to all pairs so far, which doubles
    the length of the paths covered. Every round stores only its new pairs, so
    a lost executor costs one round, and no round repeats an earlier one's work.
    """
    spark = links.sparkSession
    newest = materialize(spark, links.filter("above <> below").distinct(), fresh_path(spark, "branch-pairs"))
    rounds = [newest]
    while not newest.isEmpty():
        known = reduce(DataFrame.union, rounds)
        longer = newest.withColumnRenamed("below", "middle").join(known.withColumnRenamed("above", "middle"), "middle")
        fresh = longer.select("above", "below").filter("above <> below").distinct().join(known, ["above", "below"], "left_anti")
        newest = materialize(spark, fresh, fresh_path(spark, "branch-pairs"))
        rounds.append(newest)
    return reduce(DataFrame.union, rounds)


def branch_completeness(graph: Graph, parent: str = PARENT_TAXON) -> DataFrame:
    """Per taxon with taxons below it: how many there are, and how many of them have each English field.

    A taxon counts once in a branch, by however many ways it is reached, and
    items that are no taxons lead on but are not counted.
    """
    claims = graph.statements.filter((F.col("property") == parent) & F.col("is_best") & F.col("value").isNotNull())
    pairs = descendants(claims.select(F.col("value").alias("above"), F.col("subject").alias("below")))
    taxons = whole_class_flags(graph)
    return (
        pairs.join(taxons.withColumnRenamed("entity", "below"), "below")
        .groupBy(F.col("above").alias("entity"))
        .agg(
            F.count(F.lit(1)).alias("taxons"),
            *[F.count_if(f"has_{field}").alias(f"with_{field}") for field in ("label", "description", "aliases", "common_names")],
        )
        .join(taxons, "entity", "left_semi")
    )


def taxon_branch_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per taxon with descendants, the size of its branch and the fields found there."""
    return branch_completeness(Graph.from_dir(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the tables as views.
TAXON_BRANCH_COMPLETENESS_SQL = f"""WITH RECURSIVE links AS (
  SELECT DISTINCT value AS above, subject AS below FROM statements
  WHERE property = '{PARENT_TAXON}' AND is_best AND value IS NOT NULL
),
pairs AS (
  FROM links UNION SELECT pairs.above, links.below FROM pairs JOIN links ON pairs.below = links.above
),
profile AS ({WHOLE_CLASS_TAXON_PROFILE_SQL})
SELECT above AS entity, count(*) AS taxons, count(label) AS with_label, count(description) AS with_description,
  count(*) FILTER (WHERE len(aliases) > 0) AS with_aliases, count(*) FILTER (WHERE len(common_names) > 0) AS with_common_names
FROM pairs JOIN profile ON profile.entity = below
WHERE above <> below AND above IN (SELECT entity FROM profile) GROUP BY above"""
