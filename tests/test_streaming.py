"""The streaming daily counts over a log that grows by files, with late rows and copies.

The log rows are made up for the test.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from kg_audit.streaming.probes import probe_daily_counts, run_daily_counts
from kg_audit.tables import SEARCH_PROBES


def write_log(folder: str, name: str, rows: list[tuple]) -> None:
    table = pa.table(
        {
            "probe_id": pa.array([r[0] for r in rows], pa.int64()),
            "query_text": pa.array([r[1] for r in rows], pa.string()),
            "ui_language": pa.array([r[2] for r in rows], pa.string()),
            "searched_at": pa.array([r[3] for r in rows], pa.timestamp("us")),
        }
    )
    pq.write_table(table, os.path.join(folder, name))


def day(d: int, hour: int = 12) -> datetime:
    return datetime(2018, 6, d, hour)


def counts(df) -> dict:
    return {(r["day"].day, r["ui_language"]): r["probes"] for r in df.collect()}


def test_late_rows_count_in_their_day_until_the_watermark_passes(spark):
    base = tempfile.mkdtemp(prefix="kg-audit-stream-")
    source = os.path.join(base, "log")
    os.makedirs(source)
    sink, checkpoint = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    write_log(
        source,
        "part-1.parquet",
        [(1, "oak", "en", day(1)), (2, "eiche", "de", day(1)), (3, "oak", "en", day(3)), (3, "oak", "en", day(3)),
         (4, "pine", "en", day(4)), (5, "fir", "en", day(5)), (6, "no time", "en", None)],
    )
    first = counts(run_daily_counts(spark, f"{source}/*.parquet", sink, checkpoint))
    # The watermark is day 5 noon minus three days: only day 1 has closed.
    assert first == {(1, "en"): 1, (1, "de"): 1}

    write_log(
        source,
        "part-2.parquet",
        [(7, "late but in time", "en", day(4, 1)), (8, "too late", "en", day(1, 1)), (5, "fir", "en", day(5)),
         (9, "later", "en", day(10))],
    )
    second = counts(run_daily_counts(spark, f"{source}/*.parquet", sink, checkpoint))
    # Day 4 takes the late row, day 1 does not, and the copy of probe 5 is dropped.
    assert second == {(1, "en"): 1, (1, "de"): 1, (3, "en"): 1, (4, "en"): 2, (5, "en"): 1}

    batch = counts(probe_daily_counts(spark.read.schema(SEARCH_PROBES).parquet(f"{source}/*.parquet")))
    assert batch[(1, "en")] == 2 and batch[(4, "en")] == 2 and batch[(10, "en")] == 1
