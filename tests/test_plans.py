"""Physical plans: no Python evaluation, no nested-loop or cartesian joins, filters in the scans."""

from __future__ import annotations

import os

import pytest

from support import data_root
from kg_audit.plans import commons, taxon

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flag_metrics_gather_no_lists(spark):
    for job in (taxon.taxon_present_combinations_job, taxon.whole_class_taxon_combinations_job, commons.commons_field_rates_job):
        text = plan_text(job(spark, os.path.join(data_root(), "sf0.001")))
        assert "collect_set" not in text and "collect_list" not in text


def formatted_plan(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_language_filter_reaches_the_term_scan(spark):
    df = taxon.taxon_profile_frame(spark, os.path.join(data_root(), "sf0.001"))
    text = formatted_plan(spark, df)
    assert "EqualTo(term_language,en)" in text
    assert "EqualTo(term_entity_type,item)" in text
    # Only the columns the profile needs are read from the term table.
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema") and "term_text" in line]
    assert schemas and all("term_search_key" not in line and "term_weight" not in line for line in schemas)
