"""Helpers shared by the tests: the data folder, DuckDB views and row comparison."""

from __future__ import annotations

import math
import os
from datetime import datetime

import duckdb
from pyspark.sql import Row

TABLES = [
    "terms",
    "statements",
    "qualifiers",
    "tcn_feed",
    "alias_feed",
    "search_probes",
    "seed_entities",
    "language_names",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def normalize(v):
    if isinstance(v, Row):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list:
    return sorted((normalize(r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> tuple[list[str], list]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((normalize(r) for r in rel.fetchall()), key=repr)


def assert_same(df, con, sql: str) -> None:
    cols, expected = rows_of_sql(con, sql)
    assert df.columns == cols
    got = rows_of_spark(df)
    assert len(got) == len(expected)
    diff = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not diff, diff[:5]
