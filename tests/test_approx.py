"""The sketch-based coverage against the exact one on the same tables."""

from __future__ import annotations

import os

import pytest

from kg_audit.plans import languages
from kg_audit.tables import Graph
from support import data_root


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_estimates_stay_within_bounds_of_exact_counts(spark, which):
    graph = Graph.from_dir(spark, os.path.join(data_root(), which))
    exact = {(r["class_id"], r["language"]): r for r in languages.label_language_coverage(graph).collect()}
    approx = {(r["class_id"], r["language"]): r for r in languages.approx_label_language_coverage(graph).collect()}
    assert set(approx) <= set(exact)
    assert all(exact[k]["n_labelled"] < 10 for k in set(exact) - set(approx))
    close = 0
    for key, est in approx.items():
        ex = exact[key]
        for col in ("n_members", "n_labelled"):
            if ex[col] < 1000:
                assert est[col] == ex[col], (key, col)
            assert abs(est[col] - ex[col]) <= 0.10 * ex[col], (key, col)
            close += abs(est[col] - ex[col]) <= 0.05 * ex[col]
        assert abs(est["share"] - ex["share"]) <= 0.10 * ex["share"]
    assert close >= 0.95 * 2 * len(approx)
