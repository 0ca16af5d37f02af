"""Per-key aggregations: distinct lists, joined texts, ordered lists and nested records.

Distinct lists are built in two steps: the ``(key, value)`` pairs are made
distinct first, which shuffles on the whole pair and so spreads a hot key over
many tasks, and only the distinct values are then gathered per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def concat_unique_ordered(
    df: DataFrame,
    keys: str | Sequence[str],
    col: str,
    order: str,
    alias: str | None = None,
    sep: str = LIST_SEPARATOR,
) -> DataFrame:
    """Per key, the distinct values in order of each value's smallest ``order``, joined with ``sep``.

    Distinctness is exact (case and blanks matter). Values are collapsed to
    their first position before the per-key gather.
    """
    k = _keys(keys)
    firsts = df.filter(F.col(col).isNotNull()).groupBy(*k, col).agg(F.min(order).alias("__first"))
    ordered = F.array_sort(F.collect_list(F.struct(F.col("__first"), F.col(col))))
    return firsts.groupBy(*k).agg(
        F.array_join(F.transform(ordered, lambda s: s[col]), sep).alias(alias or col)
    )


def collect_values(
    df: DataFrame, keys: str | Sequence[str], cols: Sequence[str], order: str
) -> DataFrame:
    """Per key, one array per column in ascending ``order``, duplicates and nulls kept.

    All arrays of a key have equal length, element ``i`` coming from the same row.
    """
    k = _keys(keys)
    rows = F.array_sort(F.collect_list(F.struct(F.col(order), *[F.col(c) for c in cols])))
    gathered = df.groupBy(*k).agg(rows.alias("__rows"))
    return gathered.select(*k, *[F.transform(F.col("__rows"), _field(c)).alias(c) for c in cols])


def _field(name: str):
    return lambda s: s[name]


def nest_records(
    df: DataFrame, key: str | Sequence[str], fields: Sequence[str], alias: str = "records"
) -> DataFrame:
    """Fold rows into one list of records per key, sorted field by field with nulls last.

    Repeated rows are kept and records with null fields survive. ``n`` is the
    list length.
    """
    k = _keys(key)
    # Each field is preceded by its null flag so that nulls sort after values.
    sort_fields: list[Column] = []
    for i, f in enumerate(fields):
        sort_fields += [F.col(f).isNull().alias(f"__null{i}"), F.col(f).alias(f)]
    rows = F.array_sort(F.collect_list(F.struct(*sort_fields)))
    records = F.transform(rows, lambda s: F.struct(*[s[f].alias(f) for f in fields]))
    return df.groupBy(*k).agg(records.alias(alias)).withColumn("n", F.size(alias).cast("long"))
