"""Steps that keep large tables cheap: their plans, and their rows on drawn input. All rows are made up."""

from __future__ import annotations

import random

import pytest

from kg_audit.operators.graph import instances_of
from kg_audit.plans import commons, feeds, languages, lookalikes, statements
from kg_audit.tables import ALIAS_FEED, QUALIFIERS, STATEMENTS, TCN_FEED, TERMS, Graph


@pytest.fixture
def no_broadcast(spark):
    """Plans as for tables of which none is small."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def plan(df, which="executedPlan"):
    return getattr(df._jdf.queryExecution(), which)().toString()


def graph_of(spark):
    terms = [(i, 1, "Q1", "item", "en", "label", "one", None, 0.5) for i in range(3)]
    claims = [(i, "Q1", "P31", c, "item", None, True) for i, c in enumerate(("Q16521", "Q16521", "Q55983715"))]
    return Graph(spark.createDataFrame(terms, TERMS), spark.createDataFrame(claims, STATEMENTS), spark.createDataFrame([], QUALIFIERS))


def test_items_with_few_and_many_names_match_all_comparisons(spark):
    draw = random.Random(4)
    held = {f"Q{i}": {f"n{draw.randrange(size + 4)}" for _ in range(2 * size)} for i, size in enumerate([2, 5, 9, 14, 18, 25] * 6)}
    table = spark.createDataFrame([(i, n) for i, names in held.items() for n in names], "item string, name string")
    expected = {
        (a, b, len(held[a] & held[b]), len(held[a] | held[b]))
        for a in held
        for b in held
        if a < b and len(held[a] & held[b]) >= 2 and 2 * len(held[a] & held[b]) >= len(held[a] | held[b])
    }
    found = [tuple(r) for r in lookalikes.similar_items(table).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_one_shared_name_brings_few_items_together(spark):
    ranked = [(f"Q{i}", n, 2, 2, 2, place) for i in range(30) for place, n in enumerate(("elm", f"elm {i // 2}"), 1)]
    ranked = spark.createDataFrame(ranked, "item string, name string, n_names long, needed long, n_common long, place int")
    assert lookalikes.by_two_names(ranked).count() == 15
    assert lookalikes.by_one_name(ranked).count() == 0


def test_joins_on_items_with_many_terms_can_be_split(spark, no_broadcast):
    assert "Aggregate" not in plan(statements.class_terms(graph_of(spark)))


def test_joins_on_feed_entities_with_many_terms_can_be_split(spark, no_broadcast):
    graph = graph_of(spark)
    feed = spark.createDataFrame([("Q1", "one"), ("Q1", "uno")], TCN_FEED)
    found = feeds.feed_entity_terms(spark.createDataFrame([("Q2", "two")], ALIAS_FEED), feed, graph.terms)
    assert "Aggregate" not in plan(found)
    assert found.count() == 4


def test_repeated_terms_go_before_members_are_looked_up(spark, no_broadcast):
    graph = graph_of(spark)
    facts = languages.language_facts(graph, instances_of(graph.statements, "Q16521"))
    assert [tuple(r) for r in facts.collect()] == [("Q1", "en", "label")]


def test_flags_of_items_go_before_members_are_looked_up(spark, no_broadcast):
    rates = plan(commons.language_field_rates(graph_of(spark)), "optimizedPlan")
    assert rates.index("Join LeftSemi") < rates.index("max(")
