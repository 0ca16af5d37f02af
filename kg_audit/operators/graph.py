"""Graph patterns answered from the statement, qualifier and term tables.

Each function is one pattern of a graph query (class membership, property
values, terms in a language, a two-hop qualifier path, label lookup), written
as filters, projections and equi-joins so that Catalyst pushes the constant
conditions into the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kg_audit.tables import INSTANCE_OF


def _non_blank(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def class_claims(statements: DataFrame, class_id: str, property: str = INSTANCE_OF) -> DataFrame:
    """``(entity)`` of every best-ranked ``P31 = class_id`` claim, repeated where an item repeats its claim.

    For semi joins, where repeats change nothing: adaptive execution splits a
    join on an item with very many rows only if neither side is aggregated first.
    """
    return statements.filter(
        (F.col("property") == property) & (F.col("value") == class_id) & F.col("is_best")
    ).select(F.col("subject").alias("entity"))


def instances_of(statements: DataFrame, class_id: str, property: str = INSTANCE_OF) -> DataFrame:
    """Direct members of a class: distinct subjects of a best-ranked ``P31 = class_id`` claim.

    Subclasses are not followed and deprecated claims do not count.
    """
    return class_claims(statements, class_id, property).distinct()


def class_memberships(statements: DataFrame, property: str = INSTANCE_OF) -> DataFrame:
    """Distinct ``(class_id, entity)`` pairs of best-ranked membership claims, for every class."""
    return (
        statements.filter((F.col("property") == property) & F.col("is_best") & F.col("value").isNotNull())
        .select(F.col("value").alias("class_id"), F.col("subject").alias("entity"))
        .distinct()
    )


def property_values(
    statements: DataFrame,
    property: str,
    languages: Sequence[str] | None = None,
    best_only: bool = True,
) -> DataFrame:
    """Distinct ``(entity, value, language)`` of one property; non-null values only.

    With ``languages``, only values tagged with one of them are kept (a null
    language never matches a list).
    """
    cond = (F.col("property") == property) & F.col("value").isNotNull()
    if best_only:
        cond = cond & F.col("is_best")
    if languages is not None:
        cond = cond & F.col("language").isin(list(languages))
    return (
        statements.filter(cond)
        .select(F.col("subject").alias("entity"), "value", "language")
        .distinct()
    )


def select_terms(
    terms: DataFrame,
    types: Sequence[str] = ("label", "description", "alias"),
    languages: Sequence[str] | None = ("en", "es"),
    entity_type: str = "item",
) -> DataFrame:
    """Term rows of one entity type, some term types and some languages, compared exactly."""
    cond = (F.col("term_entity_type") == entity_type) & F.col("term_type").isin(list(types))
    if languages is not None:
        cond = cond & F.col("term_language").isin(list(languages))
    return terms.filter(cond)


def item_terms(
    terms: DataFrame,
    language: str | Sequence[str] | None = "en",
    types: Sequence[str] | None = None,
) -> DataFrame:
    """``(entity, language, term_type, text)`` of item terms with a non-empty text.

    ``language`` is one code, a list of codes or ``None`` for every language.
    Repeated rows are kept; callers collapse them with their own aggregate.
    """
    cond = (F.col("term_entity_type") == "item") & _non_blank(F.col("term_text"))
    if isinstance(language, str):
        cond = cond & (F.col("term_language") == language)
    elif language is not None:
        cond = cond & F.col("term_language").isin(list(language))
    if types is not None:
        cond = cond & F.col("term_type").isin(list(types))
    return terms.filter(cond).select(
        F.col("term_full_entity_id").alias("entity"),
        F.col("term_language").alias("language"),
        "term_type",
        F.col("term_text").alias("text"),
    )


def term_flags(terms: DataFrame, entities: DataFrame, language: str, flags: Mapping[str, str]) -> DataFrame:
    """Per entity of ``entities`` with terms in ``language``: one Boolean per term type, named by ``flags``.

    Terms of other entities go before the grouping, and no text is gathered.
    """
    found = item_terms(terms, language, types=list(flags)).join(entities.select("entity"), "entity", "left_semi")
    return found.groupBy("entity").agg(*[F.bool_or(F.col("term_type") == t).alias(flag) for t, flag in flags.items()])


def label_rows(terms: DataFrame, language: str = "en") -> DataFrame:
    """``(entity, text)`` of the non-empty item labels in one language, repeats kept."""
    return item_terms(terms, language, types=["label"]).select("entity", "text")


def smallest_labels(labels: DataFrame) -> DataFrame:
    """``(entity, label)``: each entity's binary-smallest text among ``label_rows``."""
    return labels.groupBy("entity").agg(F.min("text").alias("label"))


def labels_for(ids: DataFrame, labels: DataFrame) -> DataFrame:
    """``(entity, label)`` for the ids in ``ids (entity)`` that have a row in ``labels (entity, text)``.

    The label rows are narrowed to the ids before the ``min``, so the
    aggregate only sees the labels that are used; a small id set is
    broadcast into the scan of the label rows.
    """
    wanted = ids.select("entity").filter(F.col("entity").isNotNull()).distinct()
    return smallest_labels(labels.join(wanted, "entity", "left_semi"))


def with_labels(df: DataFrame, id_col: str, id_labels: DataFrame, label_col: str) -> DataFrame:
    """Left-join ``id_labels (entity, label)`` on ``id_col``; a missing label falls back to the id.

    The right side holds one row per id; adaptive execution splits the left
    side where one id (such as a shared group item) repeats very often.
    """
    right = id_labels.select(F.col("entity").alias(id_col), F.col("label").alias("__label"))
    return df.join(right, id_col, "left").withColumn(
        label_col, F.coalesce(F.col("__label"), F.col(id_col))
    ).drop("__label")


def attach_labels(df: DataFrame, id_col: str, labels: DataFrame, label_col: str) -> DataFrame:
    """Add ``label_col``: the smallest of the ``labels (entity, text)`` rows of ``id_col``, else the id."""
    ids = df.select(F.col(id_col).alias("entity"))
    return with_labels(df, id_col, labels_for(ids, labels), label_col)


def resolve_labels(
    ids: DataFrame, terms: DataFrame, languages: Sequence[str] = ("en", "es"), id_col: str = "id"
) -> DataFrame:
    """A display label per id: the first listed language with a label, its smallest text; else the id.

    Returns ``(id, label, label_language)``; ``label_language`` is null for the id fallback.
    """
    langs = list(languages)
    rank = F.array_position(F.array(*[F.lit(x) for x in langs]), F.col("language"))
    distinct_ids = ids.select(id_col).filter(F.col(id_col).isNotNull()).distinct()
    best = (
        item_terms(terms, langs, types=["label"])
        .join(distinct_ids.select(F.col(id_col).alias("entity")), "entity", "left_semi")
        .groupBy("entity")
        .agg(F.min(F.struct(rank.alias("rank"), F.col("text"), F.col("language"))).alias("best"))
        .select(
            F.col("entity").alias(id_col),
            F.col("best.text").alias("__label"),
            F.col("best.language").alias("label_language"),
        )
    )
    return distinct_ids.join(best, id_col, "left").select(
        id_col,
        F.coalesce(F.col("__label"), F.col(id_col)).alias("label"),
        "label_language",
    )


def qualifier_values(
    statements: DataFrame,
    qualifiers: DataFrame,
    property: str = INSTANCE_OF,
    qualifier: str = "P642",
    subjects: DataFrame | None = None,
) -> DataFrame:
    """Distinct ``(entity, value)``: qualifier values on any statement of ``property``.

    Every statement of the property counts, whatever its rank or value, so a
    qualifier on another ``P31`` claim of the item is found too. Qualifiers of
    missing statements give nothing. ``subjects (entity)`` restricts the items.
    """
    stmts = statements.filter(F.col("property") == property).select(
        "statement_id", F.col("subject").alias("entity")
    )
    if subjects is not None:
        stmts = stmts.join(subjects.select("entity").distinct(), "entity", "left_semi")
    quals = (
        qualifiers.filter((F.col("property") == qualifier) & F.col("value").isNotNull())
        .select("statement_id", "value")
        .distinct()
    )
    return stmts.join(quals, "statement_id").select("entity", "value").distinct()


def bind_seeds(statements: DataFrame, seeds: DataFrame) -> DataFrame:
    """Statements of listed seed entities, tagged with the seed's 1-based ``example`` position.

    A seed listed twice yields its statements twice, once per position. The
    planner broadcasts the seed list when its size is under the broadcast
    threshold and shuffles both sides otherwise.
    """
    seed_keys = seeds.select("example", F.col("entity").alias("subject"))
    return statements.join(seed_keys, "subject").select(
        "example", "statement_id", "subject", "property", "value", "value_type", "language", "is_best"
    )
