"""Statement searches with several conditions, answered from bitmaps of the items that bear each keyword.

A search such as ``haswbstatement:P31=Q5|P31=Q6 -haswbstatement:P21`` has conditions
with alternatives, some of them excluded. For every keyword that some search names,
its items are bits in bitmaps, one for each range of 32,768 item numbers. Alternatives
are joined with OR and conditions with AND, range by range, so a keyword with
millions of items costs a few thousand small rows and no list of items is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kg_audit.functions.text import search_key
from kg_audit.plans.search import STATEMENT_KEYWORDS_SQL, keyword_rows
from kg_audit.tables import read_table

KEYWORD = "haswbstatement:"
ANY = ""  # stands for every indexed item


def parse_searches(probes: DataFrame) -> DataFrame:
    """``(search_text, searches, conditions)`` of every distinct statement search.

    A condition is ``(excluded, keywords)``. A search that only excludes gets
    one more condition, which every item meets.
    """
    texts = probes.select("probe_id", search_key(F.col("query_text")).alias("search_text"))
    texts = texts.filter(F.col("search_text").rlike(f"^-?{KEYWORD}"))
    # Each condition starts at the beginning or after a blank.
    parts = F.split("search_text", f" (?=-?{KEYWORD})")

    def condition(part: F.Column) -> F.Column:
        excluded = part.startswith("-")
        listed = F.trim(F.substring(part, F.length(F.lit(KEYWORD)) + F.when(excluded, 2).otherwise(1), F.length(part)))
        # Every keyword holds a "=", so what lacks one finds nothing.
        named = F.filter(F.array_distinct(F.split(listed, r"\|")), lambda keyword: keyword.contains("="))
        return F.struct(excluded.alias("excluded"), named.alias("keywords"))

    conditions = F.transform(parts, condition)
    everything = F.array(F.struct(F.lit(False).alias("excluded"), F.array(F.lit(ANY)).alias("keywords")))
    only_excludes = F.forall(conditions, lambda c: c["excluded"])
    found = texts.groupBy("search_text").agg(F.count_distinct("probe_id").alias("searches"))
    return found.withColumn("conditions", F.when(only_excludes, F.concat(conditions, everything)).otherwise(conditions))


def keyword_bitmaps(keywords: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(keyword, range, items)``: the items of each keyword in ``wanted``, as one bitmap per range of item numbers.

    ``keywords`` holds ``(entity, kw)`` rows; an item's number is that in its id.
    """
    number = F.substring("entity", 2, 20).cast("long")
    # All items are only kept if some search excludes without asking for anything.
    borne = F.explode(F.array(F.lower("kw"), F.lit(ANY))).alias("keyword")
    return (
        keywords.select(borne, number.alias("number"))
        .join(wanted, "keyword", "left_semi")
        .groupBy("keyword", F.bitmap_bucket_number("number").alias("range"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("items"))
    )


def statement_search(probes: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per distinct statement search: how often it was made and how many items it finds.

    An item must bear one keyword of every condition and none of an excluded one.
    """
    searches = parse_searches(probes)
    conditions = searches.select("search_text", F.posexplode("conditions").alias("condition", "c")).select(
        "search_text", "condition", "c.excluded", F.explode("c.keywords").alias("keyword")
    )
    bitmaps = keyword_bitmaps(keywords, conditions.select("keyword").distinct())
    met = (
        conditions.join(bitmaps, "keyword")
        .groupBy("search_text", "range", "condition", "excluded")
        .agg(F.bitmap_or_agg("items").alias("items"))
    )
    asked = searches.select("search_text", F.size(F.filter("conditions", lambda c: ~c["excluded"])).alias("asked"))
    plain = met.filter("NOT excluded").groupBy("search_text", "range")
    plain = plain.agg(F.bitmap_and_agg("items").alias("items"), F.count("*").alias("n_met")).join(asked, "search_text")
    # A range in which some condition has no item at all holds no result.
    plain = plain.filter("n_met = asked").select("search_text", "range", "items", F.lit(False).alias("excluded"))
    barred = met.filter("excluded").groupBy("search_text", "range").agg(F.bitmap_or_agg("items").alias("items"))
    barred = barred.withColumn("excluded", F.lit(True))
    # Items met but not barred: those of either kind, less the barred ones.
    counts = (
        plain.unionByName(barred)
        .groupBy("search_text", "range")
        .agg(
            F.bitmap_count(F.bitmap_or_agg("items")).alias("either"),
            F.sum(F.when(F.col("excluded"), F.bitmap_count("items")).otherwise(0)).alias("barred"),
        )
        .groupBy("search_text")
        .agg(F.sum(F.col("either") - F.col("barred")).alias("items"))
    )
    return searches.join(counts, "search_text", "left").select(
        "search_text", "searches", F.coalesce("items", F.lit(0)).cast("long").alias("items")
    )


def statement_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged statement search with the number of items it finds."""
    keywords = keyword_rows(read_table(spark, tables_dir, "statements"), read_table(spark, tables_dir, "qualifiers"))
    return statement_search(read_table(spark, tables_dir, "search_probes"), keywords)


# Reference SQL (DuckDB dialect) over the tables as views: each search is compared with every item's keywords.
STATEMENT_SEARCH_SQL = f"""
WITH searched AS (
  SELECT lower(trim(query_text, ' ')) AS search_text, count(DISTINCT probe_id) AS searches FROM search_probes
  WHERE regexp_matches(lower(trim(query_text, ' ')), '^-?{KEYWORD}') GROUP BY ALL
),
parts AS (SELECT *, unnest(string_split(replace(replace(search_text, ' -{KEYWORD}', chr(1) || '-'), ' {KEYWORD}', chr(1)), chr(1))) AS part FROM searched),
conditions AS (
  SELECT DISTINCT search_text, starts_with(part, '-') AS excluded,
    string_split(trim(replace(ltrim(part, '-'), '{KEYWORD}', ''), ' '), '|') AS wanted FROM parts
),
items AS (SELECT entity, list_transform(keywords, lambda k: lower(k)) AS held FROM ({STATEMENT_KEYWORDS_SQL})),
found AS (
  SELECT search_text, entity FROM conditions, items GROUP BY ALL
  HAVING bool_and(list_has_any(held, wanted) <> excluded)
)
SELECT search_text, any_value(searches) AS searches, count(entity) AS items
FROM searched LEFT JOIN found USING (search_text) GROUP BY search_text"""
