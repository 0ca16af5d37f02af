"""Join patterns of the audits beyond a single ``join`` call.

All joins are equi-joins on an entity key. Catalyst pushes constant
conditions on either side into the scans; adaptive execution picks broadcast
or sort-merge from the measured sizes and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_terms(keys: DataFrame, terms: DataFrame, language: str = "en", entity_type: str = "item") -> DataFrame:
    """Left-join entity keys with their terms in one language, keeping keys that have none.

    The term conditions apply before the join, so a key with terms only in
    other languages still keeps its one null row. An inner join and an anti
    join do the work of the left join, because adaptive execution can split an
    inner join on the side of the terms, where one entity may hold very many.
    """
    matching = terms.filter(
        (F.col("term_entity_type") == entity_type) & (F.col("term_language") == language)
    ).select(F.col("term_full_entity_id").alias("entity"), "term_row_id", "term_type", "term_text")
    keys = keys.select("entity")
    lonely = keys.join(matching, "entity", "left_anti")
    return keys.join(matching, "entity").unionByName(lonely, allowMissingColumns=True)


def join_key_union(frames: dict[str, DataFrame], key: str = "entity") -> DataFrame:
    """Distinct keys found in any of the frames, with one never-null ``in_<name>`` flag per frame.

    Each frame is reduced to its distinct keys, then the keys are folded with
    full outer joins, which coalesce the key column.
    """
    names = list(frames)
    marked = [
        frames[n].select(key).filter(F.col(key).isNotNull()).distinct().withColumn(f"__in_{n}", F.lit(True))
        for n in names
    ]
    merged = reduce(lambda a, b: a.join(b, key, "full"), marked)
    return merged.select(
        key, *[F.coalesce(F.col(f"__in_{n}"), F.lit(False)).alias(f"in_{n}") for n in names]
    )


def merge_facets(frames: Sequence[DataFrame], key: str = "entity") -> DataFrame:
    """Chain full outer joins of per-key tables; a value is null where its table lacks the key.

    Every input must hold one row per key, so the joins cannot fan out.
    """
    return reduce(lambda a, b: a.join(b, key, "full"), frames)
