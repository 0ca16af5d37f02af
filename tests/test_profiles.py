"""Profiles and metrics on small graphs written out in the tests.

All ids, names and texts below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kg_audit.operators import metrics
from kg_audit.operators.aggregates import nest_records
from kg_audit.plans import commons, taxon
from kg_audit.sources.feeds import clean_feed
from kg_audit.tables import ALIAS_FEED, QUALIFIERS, STATEMENTS, TCN_FEED, TERMS, Graph


def terms_df(spark, rows):
    """Rows of (entity, language, type, text), or with a leading entity type."""
    out = []
    for i, r in enumerate(rows):
        etype, (entity, lang, ttype, text) = ("item", r) if len(r) == 4 else (r[0], r[1:])
        out.append((1000 + i, int(entity[1:]), entity, etype, lang, ttype, text, None if text is None else text.lower(), 0.0))
    return spark.createDataFrame(out, TERMS)


def statements_df(spark, rows):
    """Rows of (statement_id, subject, property, value, value_type, language, is_best)."""
    return spark.createDataFrame(rows, STATEMENTS)


def qualifiers_df(spark, rows):
    return spark.createDataFrame(rows, QUALIFIERS)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_feed_cleaning_drops_headers_unquotes_and_nulls_missing_tokens(spark):
    raw = spark.createDataFrame(
        [
            ("entity", "taxon_common_name"),
            (None, "orphan"),
            ("", "blank key"),
            ("Q1", '"giant eel, ""s.l."""'),
            ("Q1", "NA"),
            ("Q1", ""),
            ("Q1", "sea carp "),
            ("Q2", '"one-sided'),
            ("Q2", '"'),
            ("Q2", "river thistle"),
            ("Q2", "River Thistle"),
            ("Q2", "river thistle"),
        ],
        TCN_FEED,
    )
    got = sorted_rows(clean_feed(raw, "taxon_common_name"))
    assert got == sorted(
        [
            ("Q1", 'giant eel, "s.l."'),
            ("Q1", None),
            ("Q1", None),
            ("Q1", "sea carp "),
            ("Q2", '"one-sided'),
            ("Q2", '"'),
            ("Q2", "river thistle"),
            ("Q2", "River Thistle"),
            ("Q2", "river thistle"),
        ],
        key=repr,
    )


@pytest.fixture()
def taxon_inputs(spark):
    tcn = spark.createDataFrame(
        [("entity", "taxon_common_name"), ("Q1", "pipe"), ("Q1", "Pipe"), ("Q2", "NA"), ("Q3", "flor"), ("Q3", "flór")],
        TCN_FEED,
    )
    aliases = spark.createDataFrame(
        [("entity", "alias"), ("Q1", "pipe, tube"), ("Q4", "only alias"), ("Q2", None)], ALIAS_FEED
    )
    terms = terms_df(
        spark,
        [
            ("Q1", "en", "label", "Pipe plant"),
            ("Q1", "en", "label", "Pipe plant"),
            ("Q1", "en", "label", "pipe plant"),
            ("Q1", "en", "alias", "tube plant"),
            ("Q1", "en-gb", "description", "a plant"),
            ("Q2", "en", "label", "NA"),
            ("Q2", "en", "description", ""),
            ("Q3", "es", "label", "flor"),
            ("Q3", "en", "description", "a flower"),
            ("property", "P1", "en", "label", "noise"),
        ],
    )
    return tcn, aliases, terms


def test_taxon_profile_keeps_case_accents_and_real_na(spark, taxon_inputs):
    tcn, aliases, terms = taxon_inputs
    profile = {r["entity"]: r for r in taxon.taxon_profile(tcn, aliases, terms).collect()}
    assert set(profile) == {"Q1", "Q2", "Q3", "Q4"}
    q1 = profile["Q1"]
    assert q1["label"] == "Pipe plant, pipe plant"
    assert q1["description"] is None  # en-gb is not en
    assert q1["aliases"] == ["pipe, tube"]  # an alias holding ", " stays whole
    assert q1["common_names"] == ["Pipe", "pipe"]
    assert q1["term_aliases"] == ["tube plant"]
    q2 = profile["Q2"]
    assert q2["label"] == "NA" and q2["description"] is None
    assert q2["aliases"] == [] and q2["common_names"] == []
    assert profile["Q3"]["common_names"] == ["flor", "flór"]
    assert profile["Q4"]["label"] is None and profile["Q4"]["common_names"] == []


def test_taxon_metrics_agree_with_each_other(spark, taxon_inputs):
    tcn, aliases, terms = taxon_inputs
    profile = taxon.taxon_profile(tcn, aliases, terms)
    flags = taxon.taxon_flags(profile)
    assert sorted_rows(taxon.cohort_flags(tcn, aliases, terms)) == sorted_rows(flags)
    present = taxon.present_combinations(flags).collect()
    missing = taxon.missing_combinations(flags).collect()
    complete = {r["field"]: r for r in taxon.field_completeness(flags).collect()}
    n = profile.count()
    for r in complete.values():
        assert r["present"] + r["missing"] == r["total"] == n
    for field, r in complete.items():
        assert sum(p["n"] for p in present if field in p["has"].split(", ")) == r["present"]
    assert [p["position"] for p in present] == list(range(1, len(present) + 1))
    # Q2 has only a label: one field present, three missing.
    assert {(p["has"], p["n"]) for p in present} >= {("label", 1)}
    assert sum(m["n"] for m in missing) == missing[0]["total"]


def test_field_completeness_of_an_empty_cohort(spark, taxon_inputs):
    tcn, aliases, terms = taxon_inputs
    empty = taxon.taxon_profile(tcn.limit(0), aliases.limit(0), terms)
    rows = taxon.field_completeness(taxon.taxon_flags(empty)).collect()
    assert len(rows) == 4
    assert all(r["present"] == 0 and r["missing"] == 0 and r["total"] == 0 for r in rows)
    assert all(r["present_share"] is None and r["present_prop"] is None for r in rows)


def commons_graph(spark):
    statements = statements_df(
        spark,
        [
            (1, "Q10", "P31", "Q55983715", "item", None, True),
            (2, "Q10", "P31", "Q5", "item", None, True),
            (3, "Q10", "P1889", "Q11", "item", None, True),
            (4, "Q10", "P1889", "Q12", "item", None, True),
            (5, "Q11", "P31", "Q55983715", "item", None, True),
            (6, "Q12", "P31", "Q55983715", "item", None, False),
            (7, "Q13", "P31", "Q55983715", "item", None, True),
            (8, "Q13", "P31", "Q55983715", "item", None, True),
            (9, "Q11", "P9004", "12", "other", None, True),
        ],
    )
    qualifiers = qualifiers_df(
        spark,
        [
            (2, "P642", "Q2001"),
            (2, "P642", "Q2001"),
            (1, "P642", "Q2002"),
            (1, "P642", "Q2003"),
            (1, "P642", None),
            (99, "P642", "Q2004"),
        ],
    )
    terms = terms_df(
        spark,
        [
            ("Q10", "en", "label", "Q10 plant"),
            ("Q10", "en", "description", "group of plants"),
            ("Q10", "en", "alias", "b alias"),
            ("Q10", "en", "alias", "a alias"),
            ("Q2001", "en", "label", "first group"),
            ("Q2002", "es", "label", "grupo"),
            ("Q11", "en", "label", "eleven"),
            ("Q13", "en", "alias", ""),
        ],
    )
    return Graph(terms=terms, statements=statements, qualifiers=qualifiers)


def test_commons_profile_and_flags(spark):
    graph = commons_graph(spark)
    profile = {r["item"]: r for r in commons.commons_profile(graph).collect()}
    assert set(profile) == {"Q10", "Q11", "Q13"}  # Q12 only has a deprecated claim
    q10 = profile["Q10"]
    assert q10["label"] == "Q10 plant"  # a label that looks like an id stays
    assert q10["aliases"] == ["a alias", "b alias"]
    # The "of" qualifier on the other P31 claim counts too; labels fall back to the id.
    assert [tuple(g) for g in q10["groups"]] == [("Q2001", "first group"), ("Q2002", "Q2002"), ("Q2003", "Q2003")]
    assert [tuple(g) for g in q10["different_from"]] == [("Q11", "eleven"), ("Q12", "Q12")]
    assert profile["Q13"]["aliases"] == [] and profile["Q13"]["groups"] == []
    flags = {r["item"]: r for r in commons.presence_flags(commons.commons_profile(graph)).collect()}
    assert tuple(flags["Q10"])[1:] == (True, True, True, True, True)
    assert tuple(flags["Q13"])[1:] == (False, False, False, False, False)
    assert {r["item"]: r for r in commons.member_flags(graph).collect()} == flags
    depth = commons.combinations_by_depth(commons.member_flags(graph)).collect()
    assert [r["n_has"] for r in depth] == [5, 1]  # the empty member is left out
    assert depth[0]["total"] == 2


def test_commons_facts_fan_out(spark):
    graph = commons_graph(spark)
    rows = commons.commons_facts(graph).filter(F.col("item") == "Q10").collect()
    assert len(rows) == 3 * 2  # three groups times two targets
    assert {r["aliases"] for r in rows} == {"a alias, b alias"}


def test_nest_records_keeps_repeats_and_sorts_nulls_last(spark):
    quals = spark.createDataFrame([(1, "P642", None), (1, "P642", "Q2"), (1, "P1", "x"), (1, "P642", "Q2")], QUALIFIERS)
    row = nest_records(quals, "statement_id", ["property", "value"], "qualifiers").first()
    assert [tuple(x) for x in row["qualifiers"]] == [("P1", "x"), ("P642", "Q2"), ("P642", "Q2"), ("P642", None)]
    assert row["n"] == 4


def test_results_survive_repartitioning_and_repeated_rows(spark, taxon_inputs):
    tcn, aliases, terms = taxon_inputs
    base = sorted_rows(taxon.present_combinations(taxon.cohort_flags(tcn, aliases, terms)))
    shaken = taxon.present_combinations(
        taxon.cohort_flags(tcn.union(tcn).repartition(7), aliases.repartition(3), terms.union(terms).repartition(5))
    )
    assert sorted_rows(shaken) == base


def test_field_signature_uses_declared_order(spark):
    flags = spark.createDataFrame([("a", True, False, True), ("b", False, False, False)], "item string, x boolean, y boolean, z boolean")
    rows = sorted_rows(metrics.field_signature(flags, "item", [("z", "zed"), ("y", "why"), ("x", "ex")]))
    assert rows == [("a", 2, "zed, ex")]


def test_missing_combinations_over_all_entities(spark, taxon_inputs):
    tcn, aliases, terms = taxon_inputs
    flags = taxon.taxon_flags(taxon.taxon_profile(tcn, aliases, terms))
    matched = metrics.combinations(flags, taxon.TAXON_FIELDS, present=False).collect()
    everyone = metrics.combinations(flags, taxon.TAXON_FIELDS, present=False, denominator="all").collect()
    assert [r["n"] for r in matched] == [r["n"] for r in everyone]
    assert {r["total"] for r in everyone} == {flags.count()}
    assert {r["total"] for r in matched} == {sum(r["n"] for r in matched)}


def test_commons_missing_combinations_of_written_out_members(spark):
    profiles = spark.createDataFrame(
        [("Q1", "a", None, [], [], []), ("Q2", None, None, ["x"], [], []), ("Q3", "b", None, None, None, None)],
        "item string, label string, description string, aliases array<string>, "
        "groups array<struct<item:string,label:string>>, different_from array<struct<item:string,label:string>>",
    )
    rows = [tuple(r)[:5] for r in commons.missing_combinations(commons.presence_flags(profiles)).orderBy("position").collect()]
    of, different = 'at least one "of" qualifier', 'at least one "different from" statement'
    assert rows == [
        (1, 4, f"description, alias(es), {of}, {different}", 2, 3),
        (2, 4, f"label, description, {of}, {different}", 1, 3),
    ]


def test_daily_counts_use_utc_days(spark):
    from kg_audit.streaming.probes import probe_daily_counts

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        probes = spark.sql("SELECT 1L AS probe_id, 'en' AS ui_language, timestamp'2018-06-02 00:30:00Z' AS searched_at")
        assert str(probe_daily_counts(probes).first()["day"]) == "2018-06-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_tsv_export_sorts_numbers_and_keeps_carriage_returns(spark, tmp_path):
    from kg_audit.sources.delimited import file_lines, write_tsv

    path = str(tmp_path / "out")
    write_tsv(spark.range(12).selectExpr("id", "'x' AS v"), path, sort_by=["id"])
    lines = [r["line"] for r in file_lines(spark, path, "id\tv").collect() if not r["is_header"]]
    assert [int(line.split("\t")[0]) for line in lines] == list(range(12))
    (tmp_path / "cr").write_bytes(b"h\na\rb\n")
    assert [r["line"] for r in file_lines(spark, str(tmp_path / "cr"), "h").collect()] == ["h", "a\rb"]
