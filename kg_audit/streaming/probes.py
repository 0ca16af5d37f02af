"""Daily search counts per interface language, as an incremental Structured Streaming job.

The search log arrives in log order, but a few rows are logged late with an
earlier time and some rows are repeated copies. The streaming job keeps a
watermark on the search time: copies of a probe id are dropped while they can
still arrive, and a day's count is emitted once the watermark has passed the
day, so late rows within the delay are counted in their own day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kg_audit.session import fresh_path
from kg_audit.tables import SEARCH_PROBES

# How long after a day ends late log rows are still counted in it.
LATE_DELAY = "3 days"


def _day_rows(probes: DataFrame) -> DataFrame:
    return probes.filter(F.col("searched_at").isNotNull()).select("probe_id", "ui_language", "searched_at")


def _utc_day(time: str) -> Column:
    """The UTC day of an instant, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(time, F.current_timezone()))


def probe_daily_counts(probes: DataFrame) -> DataFrame:
    """Batch form: per UTC day and interface language, the number of distinct probe ids with a time."""
    return (
        _day_rows(probes)
        .dropDuplicates(["probe_id"])
        .groupBy(_utc_day("searched_at").alias("day"), "ui_language")
        .agg(F.count(F.lit(1)).alias("probes"))
    )


def probe_daily_counts_stream(probes: DataFrame, delay: str = LATE_DELAY) -> DataFrame:
    """Streaming form over a streaming probe source: the same counts, emitted per closed day."""
    rows = _day_rows(probes).withWatermark("searched_at", delay).dropDuplicatesWithinWatermark(["probe_id"])
    return rows.groupBy(F.window("searched_at", "1 day").alias("w"), "ui_language").agg(
        F.count(F.lit(1)).alias("probes")
    ).select(_utc_day("w.start").alias("day"), "ui_language", "probes")


def run_daily_counts(spark: SparkSession, source: str, sink: str, checkpoint: str, delay: str = LATE_DELAY) -> DataFrame:
    """Process every probe file now under ``source`` into Parquet at ``sink`` and return the sink's rows.

    Days are appended once the watermark (latest search time seen, minus
    ``delay``) has passed their end, so the sink holds the closed days only.

    The checkpoint keeps the offsets and the aggregation state, so a rerun
    after a lost executor or a stopped job resumes where it stopped instead of
    counting a file twice.
    """
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    stream = spark.readStream.schema(SEARCH_PROBES).parquet(source)
    stream = stream.withColumn(
        "searched_at", F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("searched_at")).cast("timestamp")
    )
    query = (
        probe_daily_counts_stream(stream, delay)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(sink)


def probe_daily_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of the search log, computed by the streaming job over the log's files."""
    base = fresh_path(spark, "probe-daily-counts")
    return run_daily_counts(
        spark, f"{tables_dir.rstrip('/')}/search_probes*.parquet", f"{base}/out", f"{base}/checkpoint"
    )


# Reference SQL (DuckDB dialect) of one run over a log read in a single batch: the days that
# end before the watermark are reported.
PROBE_DAILY_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT ON (probe_id) probe_id, ui_language, searched_at FROM search_probes WHERE searched_at IS NOT NULL),
mark AS (SELECT max(searched_at) - INTERVAL 3 DAY AS watermark FROM p)
SELECT CAST(searched_at AS DATE) AS day, ui_language, count(*) AS probes FROM p, mark
WHERE CAST(searched_at AS DATE) + INTERVAL 1 DAY <= mark.watermark
GROUP BY CAST(searched_at AS DATE), ui_language"""
