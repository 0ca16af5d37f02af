"""Searches, lookalike items, display rows and live counts on rows written out here; all of them are made up."""

from __future__ import annotations

import random

from kg_audit.plans import gaps, lookalikes, statement_search, taxon
from kg_audit.sources.by_entity import graph_by_entity
from kg_audit.streaming.live_counts import run_live_counts
from kg_audit.tables import ALIAS_FEED, SEARCH_PROBES, STATEMENTS, TCN_FEED, TERMS, Graph


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def term_rows(spark, *found):
    """Rows from (entity, language, type, text)."""
    return spark.createDataFrame(
        [(i, int(e[1:]), e, "item", lang, kind, text, None, 0.5) for i, (e, lang, kind, text) in enumerate(found)], TERMS
    )


def claim_rows(spark, *found):
    """Rows from (subject, property, value, is_best)."""
    return spark.createDataFrame([(i, s, p, v, "item", None, best) for i, (s, p, v, best) in enumerate(found)], STATEMENTS)


def probe_rows(spark, *found):
    return spark.createDataFrame([(i, text, lang, None) for i, text, lang in found], SEARCH_PROBES)


def one_edit(a: str, b: str) -> bool:
    near = {a[:i] + a[i + 1 :] for i in range(len(a))}
    near |= {a[:i] + c + a[i + k :] for i in range(len(a) + 1) for k in (0, 1) for c in set(b)}
    near |= {a[:i] + a[i + 1 : i + 2] + a[i : i + 1] + a[i + 2 :] for i in range(len(a) - 1)}
    return a != b and b in near


def test_similar_items_match_all_comparisons(spark):
    draw = random.Random(2)
    held = {f"Q{i}": {f"n{min(draw.randrange(9), draw.randrange(9))}" for _ in range(draw.randint(1, 6))} for i in range(40)}
    table = spark.createDataFrame([(i, n) for i, names in held.items() for n in names], "item string, name string")
    expected = [
        (a, b, len(held[a] & held[b]), len(held[a] | held[b]))
        for a in held
        for b in held
        if a < b and len(held[a] & held[b]) >= 2 and 2 * len(held[a] & held[b]) >= len(held[a] | held[b])
    ]
    assert rows(lookalikes.similar_items(table)) == sorted(expected, key=repr)


def test_a_claim_in_either_direction_tells_items_apart(spark):
    names = [(q, "en", kind, text) for q in ("Q1", "Q2", "Q3") for kind, text in (("label", "Elm"), ("alias", " wych elm "))]
    claims = claim_rows(spark, ("Q2", "P1889", "Q1", True), ("Q3", "P1889", "Q1", False), ("Q3", "P31", "Q2", True))
    found = rows(lookalikes.missing_different_from(Graph(term_rows(spark, *names), claims, None)))
    assert found == [("Q1", "Q3", 2, 2, 1.0), ("Q2", "Q3", 2, 2, 1.0)]


def test_statement_searches_with_conditions(spark):
    held = {"Q1": ["P31=Q5", "P21=Q6"], "Q70000": ["P31=Q5"], "Q3": ["P31=Q7[P642=Q8]", "P31=Q7"], "Q4": ["P21=Q6"]}
    keywords = spark.createDataFrame([(q, k) for q, ks in held.items() for k in ks], "entity string, kw string")
    has = "haswbstatement:"
    searches = {
        f"{has}P31=Q5": 2,
        f"{has}p31=q5|P31=Q7": 3,
        f"{has}P31=Q5|P31=Q7  {has}P21=Q6": 1,
        f"{has}P31=Q5 -{has}P21=Q6": 1,
        f"-{has}P21=Q6|P31=Q7": 1,
        f"-{has}P31=Q99": 4,
        f"{has}P31=Q7[P642=Q8]": 1,
        f"{has}P31=Q99 {has}P31=Q5": 0,
        f"{has}": 0,
        f"{has}P31=Q5 word": 0,
    }
    probes = [(i, text, "en") for i, text in enumerate(searches)] + [(50, f" {has}P31=q5 ", "de"), (51, "fern", "en"), (52, None, "en")]
    found = {r["search_text"]: (r["searches"], r["items"]) for r in statement_search.statement_search(probe_rows(spark, *probes), keywords).collect()}
    assert found == {text.lower(): (2 if text == f"{has}P31=Q5" else 1, n) for text, n in searches.items()}


def test_gaps_that_come_together(spark):
    claims = claim_rows(spark, *[(q, "P31", "Q16521", True) for q in ("Q1", "Q2", "Q3", "Q4")])
    terms = term_rows(spark, ("Q1", "en", "label", "a"), ("Q1", "en", "description", "b"), ("Q2", "en", "label", "c"), ("Q9", "fr", "label", "d"))
    found = {(r[1], r[3]): tuple(r)[4:] for r in gaps.language_gap_pairs(Graph(terms, claims, None)).collect()}
    assert len(found) == 6
    assert found["description", "label"] == (3, 2, 2, 4, 2 * 4 / 6)
    assert found["alias(es)", "taxon common name(s)"] == (4, 4, 4, 4, 1.0)


def test_live_counts_survive_a_restart_and_any_order(spark, tmp_path):
    edits = [
        (5, "Q1", "en", "label", "old"),
        (9, "Q1", "en", "label", ""),
        (7, "Q1", "en", "label", "late"),
        (8, "Q2", "en", "label", "x"),
        (1, "Q2", "en", "alias", ""),
        (2, "Q2", "en", "alias", "y"),
        (3, "Q2", "en", "alias", ""),
        (4, "Q1", "de", "description", ""),
        (6, "Q300", "en", "label", "z"),
    ]
    source, sink, checkpoint = (str(tmp_path / name) for name in ("terms", "changes", "checkpoint"))
    table = spark.createDataFrame([(i, int(q[1:]), q, "item", lang, kind, text, None, 0.0) for i, q, lang, kind, text in edits], TERMS)
    for part, expected in ((range(0, 3), {("en", "label"): 0}), (range(3, 9), None)):
        for i in part:
            table.filter(table["term_row_id"] == edits[i][0]).coalesce(1).write.mode("append").parquet(source)
        found = {(r["language"], r["field"]): r["items"] for r in run_live_counts(spark, source, sink, checkpoint, 2).collect()}
        assert expected is None or found == expected
    assert found == {("en", "label"): 2, ("en", "alias(es)"): 1, ("de", "description"): 0}
    again = run_live_counts(spark, source, sink, checkpoint, 2)
    assert {(r["language"], r["field"]): r["items"] for r in again.collect()} == found


def test_collection_has_feed_entities_only(spark):
    names = spark.createDataFrame([('"Q1"', "a"), ("Q2", "NA")], TCN_FEED)
    terms = term_rows(spark, ("Q1", "en", "label", "one"), ("Q3", "en", "label", "three"), ("Q1", "de", "label", "eins"))
    found = rows(taxon.term_collection(names, spark.createDataFrame([("Q1", None)], ALIAS_FEED), terms))
    assert found == [("Q1", "label", "one", "", "a"), ("Q2", None, "", None, "")]


def test_tables_stored_by_item_need_no_exchange(spark):
    terms = term_rows(spark, ("Q1", "en", "label", "one"), ("Q2", "en", "alias", "two"), ("Q2", "de", "label", "zwei"))
    claims = claim_rows(spark, ("Q1", "P31", "Q16521", True), ("Q2", "P31", "Q16521", True), ("Q3", "P31", "Q5", True))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flags = taxon.whole_class_flags(graph_by_entity(spark, Graph(terms, claims, None), 4))
        assert rows(flags) == [("Q1", False, False, True, False), ("Q2", True, False, False, False)]
        assert "Exchange" not in flags._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
