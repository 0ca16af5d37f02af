"""Gaps that come together: which fields the items of a class lack at the same time, across all languages.

Present fields are few where missing ones are many, so pairs are mined among the
present ones and turned round by counting: of all items, those that lack both
fields are the ones left when those with either are taken away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kg_audit.operators.graph import instances_of
from kg_audit.plans.languages import LANGUAGE_FIELD_COMPLETENESS_SQL, field_grid, language_facts
from kg_audit.session import fresh_path
from kg_audit.sources.snapshot import materialize
from kg_audit.tables import TAXON_CLASS, Graph


def pairs_of(items: F.Column) -> F.Column:
    """Every pair of different elements of a sorted array, the smaller first."""
    return F.flatten(
        F.transform(
            items,
            lambda a, i: F.transform(F.slice(items, i + 2, F.size(items)), lambda b: F.struct(a.alias("first"), b.alias("second"))),
        )
    )


def language_gap_pairs(graph: Graph, class_id: str = TAXON_CLASS) -> DataFrame:
    """For every two (language, field) gaps: how many class members have each, and how many both.

    ``lift`` is above 1 where the gaps come together more often than by chance.
    Members with the same set of fields are counted together before their pairs are listed.
    """
    spark = graph.terms.sparkSession
    members = instances_of(graph.statements, class_id)
    place = F.struct("language", "field")
    facts = materialize(spark, language_facts(graph, members), fresh_path(spark, "language-facts"))
    present = facts.filter("field IS NOT NULL").groupBy("entity").agg(F.array_sort(F.collect_set(place)).alias("held"))
    sets = materialize(spark, present.groupBy("held").agg(F.count("*").alias("n")), fresh_path(spark, "field-sets"))
    single = sets.select(F.explode("held").alias("gap"), "n").groupBy("gap").agg(F.sum("n").alias("present"))
    double = sets.select(F.explode(pairs_of(F.col("held"))).alias("pair"), "n").groupBy("pair").agg(F.sum("n").alias("both"))
    # One row with all fields of all languages, a few thousand at most.
    every = field_grid(facts).agg(F.array_sort(F.collect_set(place)).alias("places"))
    total = members.agg(F.count("*")).scalar()
    pairs = every.select(F.explode(pairs_of(F.col("places"))).alias("pair")).select("pair", "pair.*").withColumn("total", total)
    for side in ("first", "second"):
        held = single.select(F.col("gap").alias(side), F.col("present").alias(f"{side}_present"))
        pairs = pairs.join(held, side, "left").withColumn(f"{side}_present", F.coalesce(f"{side}_present", F.lit(0)))
    with_either = F.col("first_present") + F.col("second_present") - F.coalesce("both", F.lit(0))
    counted = pairs.join(double, "pair", "left").select(
        *[F.col(f"{side}.{part}").alias(f"{side}_{part}") for side in ("first", "second") for part in ("language", "field")],
        *[(F.col("total") - F.col(f"{side}_present")).alias(f"{side}_missing") for side in ("first", "second")],
        (F.col("total") - with_either).alias("both_missing"),
        "total",
    )
    chance = F.col("first_missing").cast("double") * F.col("second_missing")
    lift = F.when(chance > 0, F.col("both_missing").cast("double") * F.col("total") / chance)
    return counted.withColumn("lift", lift)


def language_gap_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields taxons lack together, for every two fields of any two languages."""
    return language_gap_pairs(Graph.from_dir(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the tables as views: gaps are listed and joined directly.
LANGUAGE_GAP_PAIRS_SQL = f"""{LANGUAGE_FIELD_COMPLETENESS_SQL[: LANGUAGE_FIELD_COMPLETENESS_SQL.rindex("SELECT grid.language")].rstrip()},
gaps AS (SELECT entity, language, field FROM members, grid EXCEPT SELECT entity, language, field FROM facts),
missing AS (SELECT grid.language, grid.field, count(entity) AS n FROM grid LEFT JOIN gaps USING (language, field) GROUP BY ALL),
together AS (
  SELECT a.language AS l1, a.field AS f1, b.language AS l2, b.field AS f2, count(*) AS n
  FROM gaps a JOIN gaps b ON a.entity = b.entity AND (a.language, a.field) < (b.language, b.field) GROUP BY ALL
)
SELECT a.language AS first_language, a.field AS first_field, b.language AS second_language, b.field AS second_field,
  a.n AS first_missing, b.n AS second_missing, coalesce(t.n, 0) AS both_missing, (SELECT count(*) FROM members) AS total,
  CASE WHEN a.n > 0 AND b.n > 0 THEN coalesce(t.n, 0)::DOUBLE * (SELECT count(*) FROM members) / (a.n::DOUBLE * b.n) END AS lift
FROM missing a JOIN missing b ON (a.language, a.field) < (b.language, b.field)
LEFT JOIN together t ON l1 = a.language AND f1 = a.field AND l2 = b.language AND f2 = b.field"""
