"""Names worth adding or checking: shared between taxons, searched in vain, or changed since the last feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kg_audit.functions.text import search_key
from kg_audit.operators.graph import instances_of, item_terms, qualifier_values
from kg_audit.plans.taxon import TAXON_ALIAS_FEED_SQL, TAXON_COMMON_NAME_FEED_SQL, alias_feed, common_name_feed
from kg_audit.sources.feeds import CLEAN_FEEDS_SQL, MISSING_TOKENS, clean_feed
from kg_audit.tables import COMMONS_CLASS, TAXON_CLASS, TAXON_COMMON_NAME, Graph, read_table


def shared_common_names(graph: Graph, language: str = "en") -> DataFrame:
    """``(name, taxons, group_items, listed)`` of every common name that two or more taxons bear.

    Names are compared trimmed and in lower case. ``group_items`` counts the
    items for groups known by that name, and ``listed`` the name's taxons that
    an "of" qualifier of such an item mentions.
    """
    groups = instances_of(graph.statements, COMMONS_CLASS)
    claims = graph.statements.filter(
        (F.col("property") == TAXON_COMMON_NAME) & F.col("is_best") & (F.col("language") == language)
    ).select(search_key(F.col("value")).alias("name"), F.col("subject").alias("entity"))
    bearers = (
        claims.filter(F.col("name").isNotNull())
        .join(instances_of(graph.statements, TAXON_CLASS), "entity", "left_semi")
        .distinct()
    )
    group_names = (
        item_terms(graph.terms, language, types=["label", "alias"])
        .join(groups, "entity", "left_semi")
        .select(search_key(F.col("text")).alias("name"), "entity")
        .filter(F.col("name").isNotNull())
        .distinct()
    )
    mentioned = qualifier_values(graph.statements, graph.qualifiers, subjects=groups)
    listed = (
        group_names.join(mentioned, "entity")
        .select("name", F.col("value").alias("entity"))
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    shared = (
        bearers.join(listed, ["name", "entity"], "left")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("taxons"), F.count("listed").alias("listed"))
        .filter("taxons > 1")
    )
    covered = group_names.groupBy("name").agg(F.count(F.lit(1)).alias("group_items"))
    return shared.join(covered, "name", "left").select(
        "name", "taxons", F.coalesce("group_items", F.lit(0).cast("long")).alias("group_items"), "listed"
    )


def missing_name_translations(probes: DataFrame, terms: DataFrame) -> DataFrame:
    """Searches without an equal item name in the searcher's language, but with one in another.

    Returns ``(ui_language, search_text, searches, name_languages, items)``.
    Names are narrowed to the searched texts first, and then reduced to one
    row per text, so the searches meet one row each.
    """
    searched = (
        probes.select("ui_language", search_key(F.col("query_text")).alias("search_text"), "probe_id")
        .filter(F.col("search_text").isNotNull())
        .groupBy("ui_language", "search_text")
        .agg(F.count_distinct("probe_id").alias("searches"))
    )
    names = (
        item_terms(terms, None, types=["label", "alias"])
        .select(F.lower("text").alias("search_text"), "language", "entity")
        .join(searched.select("search_text"), "search_text", "left_semi")
        .distinct()
        .groupBy("search_text")
        .agg(F.array_sort(F.collect_set("language")).alias("name_languages"), F.count_distinct("entity").alias("items"))
    )
    return (
        searched.join(names, "search_text")
        .filter(~F.array_contains("name_languages", F.col("ui_language")))
        .select("ui_language", "search_text", "searches", "name_languages", "items")
    )


def feed_changes(tcn_feed_raw: DataFrame, alias_feed_raw: DataFrame, graph: Graph) -> DataFrame:
    """``(feed, entity, name, change)``: names to add to or remove from the exported feeds.

    Old and new names are stacked and grouped once, which finds the names of
    one side only without joining the two.
    """

    def names(feed: DataFrame, column: str, is_new: bool) -> DataFrame:
        name: Column = F.col(column)
        return feed.filter(name.isNotNull() & ~name.isin(list(MISSING_TOKENS))).select(
            F.lit(column).alias("feed"), "entity", name.alias("name"), F.lit(is_new).alias("is_new")
        )

    both = (
        names(clean_feed(tcn_feed_raw, "taxon_common_name"), "taxon_common_name", False)
        .unionByName(names(clean_feed(alias_feed_raw, "alias"), "alias", False))
        .unionByName(names(common_name_feed(graph.statements), "taxon_common_name", True))
        .unionByName(names(alias_feed(graph.statements, graph.terms), "alias", True))
    )
    sides = both.groupBy("feed", "entity", "name").agg(F.min("is_new").alias("first"), F.max("is_new").alias("last"))
    return sides.filter(F.col("first") == F.col("last")).select(
        "feed", "entity", "name", F.when(F.col("first"), F.lit("added")).otherwise(F.lit("removed")).alias("change")
    )


# -- jobs reading the tables from a directory -------------------------------------------------


def shared_common_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English common names that several taxons share, and how far group items cover them."""
    return shared_common_names(Graph.from_dir(spark, tables_dir))


def missing_name_translations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searched names that items bear only in languages other than the searcher's."""
    return missing_name_translations(read_table(spark, tables_dir, "search_probes"), read_table(spark, tables_dir, "terms"))


def taxon_feed_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to add to and remove from the two name feeds."""
    return feed_changes(
        read_table(spark, tables_dir, "tcn_feed"), read_table(spark, tables_dir, "alias_feed"), Graph.from_dir(spark, tables_dir)
    )


# -- reference SQL (DuckDB dialect) over the tables as views --------------------------------

SHARED_COMMON_NAMES_SQL = f"""WITH taxons AS (
  SELECT DISTINCT subject AS entity FROM statements WHERE property = 'P31' AND value = '{TAXON_CLASS}' AND is_best
),
groups AS (
  SELECT DISTINCT subject AS entity FROM statements WHERE property = 'P31' AND value = '{COMMONS_CLASS}' AND is_best
),
bearers AS (
  SELECT DISTINCT lower(trim(value, ' ')) AS name, subject AS entity FROM statements
  WHERE property = 'P1843' AND is_best AND language = 'en' AND trim(value, ' ') <> '' AND subject IN (FROM taxons)
),
group_names AS (
  SELECT DISTINCT lower(trim(term_text, ' ')) AS name, term_full_entity_id AS entity FROM terms
  WHERE term_entity_type = 'item' AND term_language = 'en' AND term_type IN ('label', 'alias')
    AND trim(term_text, ' ') <> '' AND term_full_entity_id IN (FROM groups)
),
mentioned AS (
  SELECT g.name, q.value AS entity FROM group_names g JOIN statements s ON s.subject = g.entity AND s.property = 'P31'
  JOIN qualifiers q ON q.statement_id = s.statement_id AND q.property = 'P642'
)
SELECT name, count(*) AS taxons,
  (SELECT count(*) FROM group_names g WHERE g.name = b.name) AS group_items,
  count(*) FILTER (WHERE (name, entity) IN (SELECT (name, entity) FROM mentioned WHERE entity IS NOT NULL)) AS listed
FROM bearers b GROUP BY name HAVING count(*) > 1"""

MISSING_NAME_TRANSLATIONS_SQL = """WITH searched AS (
  SELECT ui_language, lower(trim(query_text, ' ')) AS search_text, count(DISTINCT probe_id) AS searches
  FROM search_probes WHERE trim(query_text, ' ') <> '' GROUP BY 1, 2
),
names AS (
  SELECT lower(term_text) AS name, term_language AS language, term_full_entity_id AS entity FROM terms
  WHERE term_entity_type = 'item' AND term_type IN ('label', 'alias')
)
SELECT ui_language, search_text, any_value(searches) AS searches,
  list_sort(array_agg(DISTINCT language)) AS name_languages, count(DISTINCT entity) AS items
FROM searched JOIN names ON name = search_text
GROUP BY ui_language, search_text HAVING count(*) FILTER (WHERE language = ui_language) = 0"""

TAXON_FEED_CHANGES_SQL = f"""WITH {CLEAN_FEEDS_SQL},
old AS (
  SELECT 'taxon_common_name' AS feed, entity, name FROM tcn WHERE name IS NOT NULL
  UNION SELECT 'alias', entity, alias FROM ali WHERE alias IS NOT NULL
),
new AS (
  SELECT 'taxon_common_name' AS feed, entity, taxon_common_name AS name FROM ({TAXON_COMMON_NAME_FEED_SQL})
  WHERE taxon_common_name NOT IN ('', 'NA')
  UNION SELECT 'alias', entity, alias FROM ({TAXON_ALIAS_FEED_SQL}) WHERE alias NOT IN ('', 'NA')
)
SELECT *, 'added' AS change FROM (FROM new EXCEPT FROM old)
UNION ALL SELECT *, 'removed' FROM (FROM old EXCEPT FROM new)"""
