"""Items that look alike: pairs that share most of their names but lack a "different from" claim.

A set-similarity join with prefix filtering. If two items share at least two
names and half of all, they also share two among the rarer names of each. Items
with few names meet only where they bear the same two of those, so a name that
very many items bear brings hardly any together. Items with many names, which
would have too many twos, meet by single names of their rarer half. Names that no
other item bears are counted but take no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kg_audit.functions.text import search_key
from kg_audit.operators.graph import item_terms
from kg_audit.plans.gaps import pairs_of
from kg_audit.session import fresh_path
from kg_audit.sources.snapshot import materialize
from kg_audit.tables import DIFFERENT_FROM, Graph

SHARED_NAMES = 2  # names that two items must share at least, besides half of all
FEW_NAMES = 16  # up to so many names, an item is looked up by two of them at once


def item_names(terms: DataFrame, language: str = "en") -> DataFrame:
    """Distinct ``(item, name)`` of labels and aliases in one language, trimmed and in lower case."""
    names = item_terms(terms, language, types=["label", "alias"])
    return names.select(F.col("entity").alias("item"), search_key(F.col("text")).alias("name")).filter("name IS NOT NULL").distinct()


def shared_enough(n_first: str, n_second: str) -> tuple[Column, Column]:
    """The number of all names of a pair, and whether ``shared_names`` are enough of them."""
    all_names = F.col(n_first) + F.col(n_second) - F.col("shared_names")
    return all_names, (F.col("shared_names") >= SHARED_NAMES) & (2 * F.col("shared_names") >= all_names)


def by_two_names(ranked: DataFrame) -> DataFrame:
    """Similar pairs among items with few names, which meet by two of their rarer names at once.

    ``ranked`` has the common names of each item with their ``place`` from the
    rarest on. Every row brings all names of its item, so a pair is judged where it meets.
    """
    rarer = F.when(F.col("place") <= F.col("n_common") - F.col("needed") + 2, F.col("name"))
    lists = ranked.filter(F.col("n_names") <= FEW_NAMES).groupBy("item", "n_names")
    lists = lists.agg(F.collect_list("name").alias("names"), F.array_sort(F.collect_list(rarer)).alias("rarer"))
    met = lists.select(F.explode(pairs_of(F.col("rarer"))).alias("two"), "item", "n_names", "names").select("two.*", "item", "n_names", "names")
    sides = [
        met.select(F.col("first").alias("a"), F.col("second").alias("b"), *[F.col(c).alias(f"{c}_{side}") for c in ("item", "n_names", "names")])
        for side in (1, 2)
    ]
    pairs = sides[0].join(sides[1], ["a", "b"]).filter("item_1 < item_2")
    pairs = pairs.withColumn("shared_names", F.size(F.array_intersect("names_1", "names_2")).cast("long"))
    all_names, alike = shared_enough("n_names_1", "n_names_2")
    return pairs.filter(alike).select(F.col("item_1").alias("first"), F.col("item_2").alias("second"), "shared_names", all_names.alias("all_names"))


def by_one_name(ranked: DataFrame) -> DataFrame:
    """Similar pairs among items with many names, which meet by one of their rarer names and are counted afterwards."""
    # Half as many names as the other item has are the fewest that can do.
    many = ranked.filter(2 * F.col("n_names") > FEW_NAMES)
    rare = many.filter("place <= n_common - needed + 1").select("name", "item", "n_names")
    other = rare.select("name", F.col("item").alias("second"), F.col("n_names").alias("n_second"))
    sizes_fit = (F.col("n_first") <= 2 * F.col("n_second")) & (F.col("n_second") <= 2 * F.col("n_first"))
    pairs = (
        rare.select("name", F.col("item").alias("first"), F.col("n_names").alias("n_first"))
        .join(other, "name")
        .filter((F.col("first") < F.col("second")) & sizes_fit)
        .select("first", "second", "n_first", "n_second")
        .distinct()
    )
    both = pairs.join(many.select(F.col("item").alias("first"), "name"), "first").join(
        many.select(F.col("item").alias("second"), "name"), ["second", "name"]
    )
    counted = both.groupBy("first", "second", "n_first", "n_second").agg(F.count("*").alias("shared_names"))
    all_names, alike = shared_enough("n_first", "n_second")
    return counted.filter(alike).select("first", "second", "shared_names", all_names.alias("all_names"))


def similar_items(names: DataFrame) -> DataFrame:
    """``(first, second, shared_names, all_names)`` of pairs that share two names or more and at least half of all.

    ``names`` holds distinct ``(item, name)`` rows. Items without enough names
    that others bear go before any name of theirs is ranked.
    """
    spark = names.sparkSession
    needed = F.greatest(F.lit(SHARED_NAMES), F.ceil(F.col("n_names") / 2))
    sizes = names.groupBy("item").agg(F.count("*").alias("n_names"))
    bearers = names.groupBy("name").agg(F.count("*").alias("n_items")).filter("n_items > 1")
    common = names.join(bearers, "name").join(sizes.filter(F.col("n_names") >= SHARED_NAMES), "item").withColumn("needed", needed)
    enough = common.groupBy("item").agg(F.count("*").alias("n_common"), F.first("needed").alias("needed")).filter("n_common >= needed")
    common = common.drop("needed").join(enough, "item")
    place = F.row_number().over(Window.partitionBy("item").orderBy("n_items", "name"))
    ranked = materialize(spark, common.withColumn("place", place), fresh_path(spark, "common-names"))
    return by_two_names(ranked).unionByName(by_one_name(ranked)).distinct()


def missing_different_from(graph: Graph, language: str = "en", property: str = DIFFERENT_FROM) -> DataFrame:
    """Similar items that no best-ranked ``property`` claim tells apart, in either direction."""
    claims = graph.statements.filter((F.col("property") == property) & F.col("is_best") & F.col("value").isNotNull())
    told = claims.select(F.least("subject", "value").alias("first"), F.greatest("subject", "value").alias("second"))
    pairs = similar_items(item_names(graph.terms, language)).join(told, ["first", "second"], "left_anti")
    return pairs.withColumn("share", F.col("shared_names") / F.col("all_names"))


def missing_different_from_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of items that share most of their English names and lack a "different from" claim."""
    return missing_different_from(Graph.from_dir(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the tables as views: every pair that shares a name is counted.
MISSING_DIFFERENT_FROM_SQL = f"""
WITH names AS (
  SELECT DISTINCT term_full_entity_id AS item, lower(trim(term_text, ' ')) AS name FROM terms
  WHERE term_entity_type = 'item' AND term_language = 'en' AND term_type IN ('label', 'alias') AND trim(term_text, ' ') <> ''
),
sizes AS (SELECT item, count(*) AS n FROM names GROUP BY item),
shared AS (
  SELECT a.item AS first, b.item AS second, count(*) AS shared_names
  FROM names a JOIN names b ON a.name = b.name AND a.item < b.item GROUP BY ALL
),
pairs AS (
  SELECT first, second, shared_names, a.n + b.n - shared_names AS all_names
  FROM shared JOIN sizes a ON a.item = first JOIN sizes b ON b.item = second
)
SELECT first, second, shared_names, all_names, shared_names / all_names AS share FROM pairs
WHERE shared_names >= {SHARED_NAMES} AND 2 * shared_names >= all_names AND NOT EXISTS (
  SELECT 1 FROM statements WHERE property = '{DIFFERENT_FROM}' AND is_best
    AND ((subject = first AND value = second) OR (subject = second AND value = first)))"""
