"""Full-text search and gap priorities, on made-up rows that are written out or drawn here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from kg_audit.plans import priorities
from kg_audit.tables import QUALIFIERS, STATEMENTS, TERMS, Graph


def graph(spark, terms, claims):
    """From (entity, language, type, text) and (subject, value, value type, language, is_best)."""
    term_rows = [(i, int(e[1:]), e, "item", lang, kind, text, None, 0.5) for i, (e, lang, kind, text) in enumerate(terms)]
    claim_rows = [(i, s, "P1", *rest) for i, (s, *rest) in enumerate(claims)]
    return Graph(
        terms=spark.createDataFrame(term_rows, TERMS),
        statements=spark.createDataFrame(claim_rows, STATEMENTS),
        qualifiers=spark.createDataFrame([], QUALIFIERS),
    )


def test_weights_match_the_solved_equations(spark):
    draw = random.Random(9)
    claims = [(f"Q{draw.randrange(60)}", f"Q{draw.randrange(12) if draw.random() < 0.5 else draw.randrange(90)}") for _ in range(150)]
    terms = [(f"Q{i}", "en", kind, "x") for i in range(0, 60, 2) for kind in ("label", "description", "alias")]
    terms += [("Q1", "en", "label", "x"), ("Q3", "de", "label", "x"), ("Q5", "en", "alias", "")]
    rows = [(s, v, "item", None, True) for s, v in claims] + [("Q700", "Q701", "item", None, False), ("Q702", "Q1", "text", None, True), ("Q702", None, "item", None, True)]
    result = {r["entity"]: r for r in priorities.gap_priorities(graph(spark, terms, rows)).collect()}

    items = sorted({s for s, *_ in rows} | {v for s, v in claims if s != v})
    place = {item: i for i, item in enumerate(items)}
    n = len(items)
    links = {(s, v) for s, v in claims if s != v}
    onward = np.zeros((n, n))
    for s, v in links:
        onward[place[v], place[s]] = 1
    out = onward.sum(axis=0)
    onward = np.where(out > 0, onward / np.maximum(out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * onward, np.full(n, 0.15))
    assert exact.mean() == pytest.approx(1)
    complete = {e for e, lang, kind, _ in terms if int(e[1:]) % 2 == 0}
    assert set(result) == set(items) - complete
    for item, row in result.items():
        assert row["weight"] == pytest.approx(exact[place[item]], rel=0.005)
        assert tuple(row)[2:] == (item == "Q1", False, False)
