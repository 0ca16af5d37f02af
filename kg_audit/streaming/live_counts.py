"""Counts of filled fields per language that stay current while term edits stream in.

A label or description can be emptied by a later edit and filled again. So the
stream keeps for every item which fields are filled and by which edit, and writes
only how the counts change. Adding up these changes gives the counts; terms that
arrived earlier are never read again. Items with neighbouring numbers share a
state, as one state for each would cost far more than the edits themselves, and
the languages are dealt over several, so that an item with very many terms is
spread out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kg_audit.session import fresh_path
from kg_audit.tables import TERMS

FIELDS = {"label": "label", "description": "description", "alias": "alias(es)"}
ITEMS_PER_STATE = 256
LANGUAGE_PARTS = 4
CHANGES = "language string, field string, change long"
# Per item, language and kind of term: its last edit, and whether the field is filled.
STATE = "entity array<string>, language array<string>, kind array<string>, edit array<long>, filled array<boolean>"
EDITS = ["term_full_entity_id", "term_language", "term_type", "term_row_id", "filled"]


def field_changes(key: tuple, edits: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """How the counts change by new edits of some items; a field's first edit always gives a row.

    The last edit decides on a label or description, whatever order edits come in; aliases add up.
    """
    known = {tuple(at): (edit, filled) for *at, edit, filled in zip(*state.get)} if state.exists else {}
    changes: Counter = Counter()
    for batch in edits:
        for entity, language, kind, edit, filled in zip(*(batch[name].tolist() for name in EDITS)):
            at = entity, language, kind
            last, before = known.get(at, (None, False))
            if last is None or edit > last or kind == "alias":
                now = filled or (before and kind == "alias")
                known[at] = edit, now
                changes[language, FIELDS[kind]] += now - before
    rows = [(*at, edit, filled) for at, (edit, filled) in known.items()]
    state.update(tuple(map(list, zip(*rows))))
    yield pd.DataFrame([(*at, change) for at, change in changes.items()], columns=["language", "field", "change"])


def live_field_changes(terms: DataFrame) -> DataFrame:
    """``(language, field, change)`` for a stream of term rows, in whatever order and batches they arrive."""
    edits = terms.filter((F.col("term_entity_type") == "item") & F.col("term_type").isin(list(FIELDS)))
    edits = edits.select(
        F.floor(F.col("term_entity_id") / ITEMS_PER_STATE).alias("items"),
        F.pmod(F.hash("term_language"), F.lit(LANGUAGE_PARTS)).alias("part"),
        *EDITS[:-1],
        F.coalesce(F.col("term_text") != "", F.lit(False)).alias("filled"),
    )
    return edits.groupBy("items", "part").applyInPandasWithState(
        field_changes, CHANGES, STATE, "append", GroupStateTimeout.NoTimeout
    )


def run_live_counts(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int = 1000) -> DataFrame:
    """Take in the term files that are new under ``source`` and return the current counts.

    The checkpoint remembers the files taken in and every item's fields, and the
    sink lists the batches it holds, so a run that follows a stop or a crash neither
    loses nor doubles an edit.
    """
    stream = spark.readStream.schema(TERMS).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        live_field_changes(stream)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    changes = spark.read.schema(CHANGES).parquet(sink)
    return changes.groupBy("language", "field").agg(F.sum("change").alias("items"))


def live_field_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items with a label, description or alias per language, kept by the stream over the term files."""
    base = fresh_path(spark, "live-field-counts")
    return run_live_counts(spark, f"{tables_dir.rstrip('/')}/terms*.parquet", f"{base}/changes", f"{base}/checkpoint")


# Reference SQL (DuckDB dialect) over the tables as views: the state after all edits, counted at once.
LIVE_FIELD_COUNTS_SQL = """
WITH fields AS (
  SELECT term_full_entity_id, term_language AS language, term_type,
    CASE WHEN term_type = 'alias' THEN bool_or(term_text <> '') ELSE arg_max(term_text, term_row_id) <> '' END AS filled
  FROM terms WHERE term_entity_type = 'item' AND term_type IN ('label', 'description', 'alias')
  GROUP BY term_full_entity_id, term_language, term_type
)
SELECT language, CASE term_type WHEN 'alias' THEN 'alias(es)' ELSE term_type END AS field, count(*) FILTER (WHERE filled) AS items
FROM fields GROUP BY language, term_type"""
