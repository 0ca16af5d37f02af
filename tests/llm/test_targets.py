"""Given target shares are met or refused, and rates agree with plain proportional fitting; all figures are made up."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from kg_audit.llm import mixing

TARGETS = {"source": {"a": 0.3, "b": 0.7}, "lang": {"en": 0.6, "de": 0.4}}


def cells(a_en, a_de, b_en, b_de):
    rows = [("a", "en", a_en), ("a", "de", a_de), ("b", "en", b_en), ("b", "de", b_de)]
    return pd.DataFrame(rows, columns=["source", "lang", "tokens"])


def test_rates_agree_with_plain_proportional_fitting():
    table = cells(5e6, 2e6, 3e6, 4e6)
    joint = table["tokens"].to_numpy().reshape(2, 2)
    for _ in range(200):
        joint = joint * (np.array([[0.3], [0.7]]) / joint.sum(1, keepdims=True))
        joint = joint * (np.array([[0.6, 0.4]]) / joint.sum(0, keepdims=True))
    found = mixing.calibrate(table, ("source", "lang"), TARGETS)
    sampled = (found["tokens"] * found["probability"]).to_numpy().reshape(2, 2)
    assert np.allclose(sampled.sum(1) / sampled.sum(), [0.3, 0.7], rtol=0.011)
    assert np.allclose(sampled.sum(0) / sampled.sum(), [0.6, 0.4], rtol=0.011)
    if found["probability"].max() < 1:
        assert np.allclose(sampled / sampled.sum(), joint, rtol=0.03)


def test_given_targets_are_kept_by_a_smaller_sample():
    found = mixing.calibrate(cells(5e6, 5e4, 5e4, 5e6), ("source", "lang"), TARGETS)
    sampled = (found["tokens"] * found["probability"]).to_numpy().reshape(2, 2)
    assert np.allclose(sampled.sum(1) / sampled.sum(), [0.3, 0.7], rtol=0.011)
    assert np.allclose(sampled.sum(0) / sampled.sum(), [0.6, 0.4], rtol=0.011)


def test_contradicting_targets_are_refused():
    with pytest.raises(ValueError, match="contradict"):
        mixing.calibrate(cells(5e6, 0, 0, 5e6), ("source", "lang"), TARGETS)


def test_achieved_shares_can_be_read(spark):
    rows = [(i, "word " * 50, "en" if i % 3 else "de", "ab"[i % 2]) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    rates = mixing.sampling_rates(table, TARGETS)
    assert {r["value"]: round(r["share"], 2) for r in mixing.achieved_shares(rates, "source").collect()} == {"a": 0.3, "b": 0.7}
    assert [r["share"] for r in mixing.achieved_shares(rates, "topic").collect()] == [1.0]
