"""Round trips through the readers and writers, each in a fresh folder.

The texts below are made up for the tests.
"""

from __future__ import annotations

import gzip
import os
import subprocess
import sys
import tempfile

from pyspark.sql import types as T

from kg_audit.sources.catalog import publish_files, register_external, repair_table
from kg_audit.sources.delimited import file_lines, read_raw_tsv, read_tsv, write_raw_tsv, write_tsv
from kg_audit.sources.feeds import load_feed_table
from kg_audit.sources.snapshot import snapshot
from kg_audit.tables import ALIAS_FEED

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
PAIR = T.StructType([T.StructField("entity", T.StringType()), T.StructField("name", T.StringType())])

ODD_VALUES = [
    ("Q1", 'short-eared beetle, "s.l."'),
    ("Q2", "tab\there"),
    ("Q3", " leading and trailing "),
    ("Q4", "non breaking"),
    ("Q5", None),
    ("Q6", "line\nbreak"),
    ("Q7", "кириллица 漢字 عربى"),
]


def fresh():
    return tempfile.mkdtemp(prefix="kg-audit-io-")


def test_quoted_tsv_round_trip_and_lines(spark):
    path = os.path.join(fresh(), "out")
    df = spark.createDataFrame(ODD_VALUES, PAIR)
    write_tsv(df, path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    text = open(os.path.join(path, parts[0]), encoding="utf-8").read()
    assert text.startswith("entity\tname\n")
    assert 'Q1\t"short-eared beetle, ""s.l."""\n' in text
    assert "Q3\t leading and trailing \n" in text
    assert "Q5\tNA\n" in text
    assert 'Q2\t"tab\there"\n' in text
    back = read_tsv(spark, path, PAIR).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(ODD_VALUES, key=repr)
    lines = file_lines(spark, path, "entity\tname").collect()
    assert sum(r["is_header"] for r in lines) == 1
    assert lines[0]["is_header"] or any(r["is_header"] and r["line"] == "entity\tname" for r in lines)


def test_raw_tsv_reads_null_tokens(spark):
    path = os.path.join(fresh(), "raw")
    rows = [("Q1", "NA"), ("Q2", ""), ("Q3", 'a "quoted" word'), ("Q4", None), ("Q5", "NULL"), ("Q6", "kept")]
    write_raw_tsv(spark.createDataFrame(rows, PAIR), path)
    part = next(f for f in os.listdir(path) if f.endswith(".gz"))
    with gzip.open(os.path.join(path, part), "rt", encoding="utf-8") as fh:
        assert fh.readline() == "entity\tname\n"
    back = dict(map(tuple, read_raw_tsv(spark, path, PAIR).collect()))
    assert back == {"Q1": None, "Q2": None, "Q3": 'a "quoted" word', "Q4": None, "Q5": None, "Q6": "kept"}


def test_snapshot_keeps_nested_values_exactly(spark):
    schema = "item string, label string, aliases array<string>, groups array<struct<item:string,label:string>>"
    rows = [("Q1", None, [], [("Q2", None)]), ("Q3", "non breaking", ["b", "a"], []), ("Q4", "x", None, None)]
    df = spark.createDataFrame(rows, schema)
    back = snapshot(spark, df, os.path.join(fresh(), "snap"))
    assert back.schema.simpleString() == df.schema.simpleString()
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_managed_feed_table_is_replaced_on_each_run(spark):
    feed = spark.createDataFrame([("entity", "alias"), ("Q1", '"a, ""b"""'), ("Q1", "NA"), ("Q2", "c")], ALIAS_FEED)
    first = load_feed_table(spark, feed, "alias", "test_feed_aliases").count()
    second = load_feed_table(spark, feed, "alias", "test_feed_aliases").collect()
    assert first == len(second) == 3
    assert ("Q1", 'a, "b"') in [tuple(r) for r in second]


def test_feed_table_is_managed_where_an_earlier_session_left_files(tmp_path):
    code = """
import sys
from pyspark.sql import SparkSession
from kg_audit.sources.feeds import FEED_DATABASE, load_feed_table
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
    .config("spark.sql.warehouse.dir", sys.argv[1] + "/tables").config("spark.checkpoint.dir", sys.argv[1] + "/shared").getOrCreate())
feed = spark.createDataFrame([("Q1", "a"), ("Q2", "b")], "entity string, alias string")
for rows in (2, 1):
    load_feed_table(spark, feed.limit(rows), "alias", "aliases")
print(spark.table(FEED_DATABASE + ".aliases").count(), spark.catalog.getTable(FEED_DATABASE + ".aliases").tableType)
"""
    for folder in ("aliases", "kg_audit_feeds.db/aliases"):
        (tmp_path / "tables" / folder).mkdir(parents=True)
        (tmp_path / "tables" / folder / "part-0.parquet").write_text("left by an earlier session")
    run = subprocess.run([sys.executable, "-c", code, str(tmp_path)], cwd=ROOT, capture_output=True, text=True, check=True)
    assert run.stdout.split() == ["1", "MANAGED"]


def test_external_table_points_at_the_newest_run(spark):
    target = fresh()
    df = spark.createDataFrame([("Q1", "a"), ("Q2", None)], PAIR)
    table = publish_files(spark, df, "test_external_terms", target, comments={"entity": "item id"})
    assert sorted(map(tuple, table.collect()), key=repr) == sorted([("Q1", "a"), ("Q2", None)], key=repr)
    table = publish_files(spark, df.limit(1), "test_external_terms", target)
    assert table.count() == 1
    runs = [register_external(spark, f"test_external_{i}", PAIR, os.path.join(target, d)) for i, d in enumerate(os.listdir(target))]
    assert sorted(run.count() for run in runs) == [1, 2]
    assert repair_table(spark, "test_external_terms").count() == 1
