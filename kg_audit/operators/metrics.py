"""Presence flags and completeness metrics over wide per-entity flag tables.

A flag table has one row per entity and one Boolean column per field. A field
list is an ordered list of ``(flag_column, display_name)`` pairs; its order is
the order of names in a combination signature.

Every metric groups the wide flags directly, so the per-entity table is
scanned once and the shuffle carries at most ``2^fields`` partial counts per
task. Windows without a partition key only ever see those few result rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kg_audit.functions.numbers import percent_text, share

Fields = Sequence[tuple[str, str]]


def signature(flags: DataFrame, fields: Fields, present: bool = True) -> DataFrame:
    """Add ``n_has`` (number of selected flags) and ``has`` (their names joined by ``", "``).

    ``present=False`` selects the false flags instead, giving the missing-field signature.
    """

    def chosen(flag: str) -> Column:
        c = F.col(flag)
        return c if present else ~c

    names = [F.when(chosen(flag), F.lit(name)) for flag, name in fields]
    count = sum((chosen(flag).cast("int") for flag, _ in fields), F.lit(0))
    return flags.withColumn("n_has", count.cast("int")).withColumn("has", F.concat_ws(", ", *names))


def field_signature(flags: DataFrame, key: str, fields: Fields) -> DataFrame:
    """Per entity with at least one true flag: ``(key, n_has, has)`` in declared field order."""
    return signature(flags, fields).filter(F.col("n_has") > 0).select(key, "n_has", "has")


def combinations(
    flags: DataFrame,
    fields: Fields,
    present: bool = True,
    include_empty: bool = False,
    decimals: int = 3,
    order: str = "n",
    denominator: str = "matched",
) -> DataFrame:
    """How often each combination of present (or missing) fields occurs.

    Returns ``(position, n_has, has, n, total, share, prop)``. Entities with no
    selected field are left out unless ``include_empty``. ``total`` sums ``n``
    over the rows kept (``denominator="matched"``) or counts every entity of
    ``flags`` (``"all"``). ``order="n"`` ranks by ``n`` descending, ``"depth"``
    by ``n_has`` descending and then ``n``; ties go to ``has`` in binary order.
    """
    if denominator not in ("matched", "all"):
        raise ValueError(f"unknown denominator {denominator!r}")
    sig = signature(flags, fields, present)
    counts = sig.groupBy("n_has", "has").agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    # At most 2^fields rows reach these windows.
    counts = counts.withColumn("__all", F.sum("n").over(everything))
    if not include_empty:
        counts = counts.filter(F.col("n_has") > 0)
    if order == "n":
        rank = [F.col("n").desc(), F.col("has").asc()]
    elif order == "depth":
        rank = [F.col("n_has").desc(), F.col("n").desc(), F.col("has").asc()]
    else:
        raise ValueError(f"unknown order {order!r}")
    total = F.sum("n").over(everything) if denominator == "matched" else F.col("__all")
    return counts.select(
        F.row_number().over(Window.orderBy(*rank)).cast("int").alias("position"),
        "n_has",
        "has",
        "n",
        total.cast("long").alias("total"),
    ).select(
        "position",
        "n_has",
        "has",
        "n",
        "total",
        share(F.col("n"), F.col("total")).alias("share"),
        percent_text(F.col("n"), F.col("total"), decimals).alias("prop"),
    )


def _long_rows(row_structs: list[Column]) -> Column:
    return F.inline(F.array(*row_structs))


def field_completeness(flags: DataFrame, fields: Fields, decimals: int = 3) -> DataFrame:
    """Per field: present and missing counts and their shares of all entities.

    One aggregate row holds every count; it is then turned into one row per
    field. Empty input gives zero counts and null shares.
    """
    aggs = [F.count_if(F.col(flag)).alias(f"__p{i}") for i, (flag, _) in enumerate(fields)]
    totals = flags.agg(F.count(F.lit(1)).alias("total"), *aggs)
    rows = [
        F.struct(
            F.lit(name).alias("field"),
            F.col(f"__p{i}").alias("present"),
            (F.col("total") - F.col(f"__p{i}")).alias("missing"),
            F.col("total").alias("total"),
        )
        for i, (_, name) in enumerate(fields)
    ]
    long = totals.select(_long_rows(rows))
    return long.select(
        "field",
        "present",
        "missing",
        "total",
        share(F.col("present"), F.col("total")).alias("present_share"),
        share(F.col("missing"), F.col("total")).alias("missing_share"),
        percent_text(F.col("present"), F.col("total"), decimals).alias("present_prop"),
        percent_text(F.col("missing"), F.col("total"), decimals).alias("missing_prop"),
    )


def field_rates(
    flags: DataFrame, fields: Fields, sections: Sequence[str], decimals: int = 1
) -> DataFrame:
    """Per field in declared order: ``(position, field, section, n, total, share, prop)``."""
    counts = flags.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(F.col(flag)).alias(flag) for flag, _ in fields])
    return rates_of_counts(counts, fields, sections, decimals)


def rates_of_counts(
    counts: DataFrame, fields: Fields, sections: Sequence[str], decimals: int = 1, keys: Sequence[str] = ()
) -> DataFrame:
    """One row per field and row of ``counts``, which holds ``total`` and, under each flag's name, a count."""
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(name).alias("field"),
            F.lit(section).alias("section"),
            F.col(flag).alias("n"),
            F.col("total").alias("total"),
        )
        for i, ((flag, name), section) in enumerate(zip(fields, sections, strict=True))
    ]
    return counts.select(*keys, _long_rows(rows)).select(
        *keys,
        "position",
        "field",
        "section",
        "n",
        "total",
        share(F.col("n"), F.col("total")).alias("share"),
        percent_text(F.col("n"), F.col("total"), decimals).alias("prop"),
    )


def population_coverage(
    flags: DataFrame, fields: Fields, population: DataFrame, decimals: int = 3
) -> DataFrame:
    """Per field: entities having it as a share of a population (such as a whole class).

    ``population`` holds one row per member. Both inputs are counted in a
    single aggregate over their union, so no join of the two counts is needed.
    """
    tagged = flags.select(
        F.lit(0).alias("__src"), *[F.col(flag).alias(f"__f{i}") for i, (flag, _) in enumerate(fields)]
    ).unionByName(
        population.select(
            F.lit(1).alias("__src"), *[F.lit(None).cast("boolean").alias(f"__f{i}") for i in range(len(fields))]
        )
    )
    aggs = [
        F.count_if((F.col("__src") == 0) & F.col(f"__f{i}")).alias(f"__p{i}") for i in range(len(fields))
    ]
    totals = tagged.agg(F.count_if(F.col("__src") == 1).alias("class_size"), *aggs)
    rows = [
        F.struct(
            F.lit(name).alias("field"),
            F.col(f"__p{i}").alias("present"),
            F.col("class_size").alias("class_size"),
        )
        for i, (_, name) in enumerate(fields)
    ]
    return totals.select(_long_rows(rows)).select(
        "field",
        "present",
        "class_size",
        share(F.col("present"), F.col("class_size")).alias("share"),
        percent_text(F.col("present"), F.col("class_size"), decimals).alias("prop"),
    )


def count_pair_share(
    part: DataFrame, whole: DataFrame, part_name: str, whole_name: str, decimals: int = 2
) -> DataFrame:
    """One row: distinct rows of ``part``, rows of ``whole``, their ratio and its percentage text.

    Both are counted in one aggregate over their tagged union.
    """
    tagged = part.select(F.lit(0).alias("__src")).unionByName(whole.select(F.lit(1).alias("__src")))
    totals = tagged.agg(
        F.count_if(F.col("__src") == 0).alias(part_name),
        F.count_if(F.col("__src") == 1).alias(whole_name),
    )
    ratio = share(F.col(part_name), F.col(whole_name))
    return totals.select(
        part_name,
        whole_name,
        ratio.alias("coverage"),
        percent_text(F.col(part_name), F.col(whole_name), decimals).alias("coverage_prop"),
    )
