"""Branches with loops, the language table and name audits on rows written out here; all of them are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from kg_audit.plans import branches, names, terms
from kg_audit.tables import QUALIFIERS, SEARCH_PROBES, STATEMENTS, TERMS, Graph


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def term_rows(spark, *found):
    """Rows from (entity, language, type, text)."""
    return spark.createDataFrame(
        [(i, int(e[1:]), e, "item", lang, kind, text, None, 0.5) for i, (e, lang, kind, text) in enumerate(found)], TERMS
    )


def claim_rows(spark, *found):
    """Rows from (subject, property, value, language)."""
    return spark.createDataFrame([(i, s, p, v, "item", lang, True) for i, (s, p, v, lang) in enumerate(found)], STATEMENTS)


def probe_rows(spark, *found):
    return spark.createDataFrame([(i, text, lang, None) for i, text, lang in found], SEARCH_PROBES)


def test_descendants_over_loops_and_several_parents(spark):
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("b", "d"), ("d", "e"), ("e", "e"), ("a", "b")]
    pairs = rows(branches.descendants(spark.createDataFrame(links, "above string, below string")))
    loop = [(x, y) for x in "abc" for y in "abcde" if x != y]
    assert pairs == sorted([*loop, ("d", "e")])


def test_descendants_of_a_long_chain_and_of_nothing(spark):
    chain = spark.range(20).selectExpr("cast(id AS string) AS above", "cast(id + 1 AS string) AS below")
    assert branches.descendants(chain).count() == 21 * 20 // 2
    assert branches.descendants(chain.limit(0)).count() == 0


def test_branches_count_taxons_below_items_that_are_none(spark):
    claims = claim_rows(
        spark,
        *[(q, "P31", "Q16521", None) for q in ("Q1", "Q3", "Q4")],
        ("Q2", "P9003", "Q1", None),
        ("Q3", "P9003", "Q2", None),
        ("Q4", "P9003", "Q3", None),
        ("Q4", "P1843", "fern", "en"),
    )
    graph = Graph(term_rows(spark, ("Q3", "en", "label", "three"), ("Q4", "es", "label", "cuatro")), claims, None)
    assert rows(branches.branch_completeness(graph)) == [("Q1", 2, 1, 0, 0, 1), ("Q3", 1, 0, 0, 0, 1)]


def test_language_table_keeps_odd_codes_and_replaces_earlier_rows(spark, tmp_path):
    first = term_rows(spark, *[("Q1", code, "label", "x") for code in ("en", "", "007", "EN", " a/b=c ", "%41")])
    table = terms.term_language_table(spark, first, "odd_languages", str(tmp_path))
    assert rows(table.select(*first.columns)) == rows(first)
    assert table.filter(F.col("language_part") == terms.language_part(F.lit("en"))).count() == 1
    second = term_rows(spark, ("Q2", "de", "label", "y"))
    assert rows(terms.term_language_table(spark, second, "odd_languages", str(tmp_path)).select(*second.columns)) == rows(second)
    comments = {r["col_name"]: r["comment"] for r in spark.sql("DESCRIBE TABLE odd_languages").collect()}
    assert all(comments[c] for c in second.columns)
    spark.sql("DROP TABLE odd_languages")
    assert list(tmp_path.glob("run-*/language_part=code-de/*.parquet"))


def test_missing_translations_need_the_very_name_elsewhere(spark):
    found = term_rows(
        spark, ("Q1", "de", "label", "Farn"), ("Q2", "nl", "alias", "farn"), ("Q3", "en", "label", "Fern"), ("Q4", "de", "label", "Moos ")
    )
    probes = probe_rows(spark, (1, " FARN ", "en"), (1, " FARN ", "en"), (2, "farn", "en"), (3, "farn", "de"), (4, "fern", "en"), (5, "moos", "en"), (6, None, "en"))
    assert rows(names.missing_name_translations(probes, found)) == [("en", "farn", 2, ["de", "nl"], 2)]


def test_shared_names_and_the_taxons_their_group_lists(spark):
    claims = claim_rows(
        spark,
        *[(q, "P31", "Q16521", None) for q in ("Q1", "Q2", "Q3")],
        ("Q9", "P31", "Q55983715", None),
        ("Q1", "P1843", "Bluebell", "en"),
        ("Q2", "P1843", " bluebell ", "en"),
        ("Q2", "P1843", "Harebell", "en"),
        ("Q3", "P1843", "bluebell", "es"),
    )
    of = spark.createDataFrame([(3, "P642", "Q1"), (3, "P642", "Q1"), (3, "P642", "Q3")], QUALIFIERS)
    graph = Graph(term_rows(spark, ("Q9", "en", "alias", "BLUEBELL")), claims, of)
    assert rows(names.shared_common_names(graph)) == [("bluebell", 2, 1, 1)]
