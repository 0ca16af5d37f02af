"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one integer whose bit i says that rule i failed. A policy is a named,
versioned choice of rules, so changing the policy, or asking what each of its
rules removes on its own, needs the ledger only and not the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kg_audit.llm.corpus import bind, read, words

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_exclamations",
]


@dataclass(frozen=True)
class Rule:
    """``fails`` is SQL over the measurements; it is false for a text without words unless it says otherwise."""

    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document, by name."""

    version: str
    rules: tuple[str, ...]


# The position of a rule is its bit, so new rules are only ever appended.
RULES = (
    Rule("too_short", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "n_lines >= 4 and 2 * n_dup_lines > n_lines"),
    Rule("capitals", "2 * n_capitals > word_chars"),
    Rule("exclamations", "5 * n_exclamations > n_words"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
)
BASE = Policy("base", ("too_short", "repeated_phrases"))
PROSE = Policy("prose-1", tuple(rule.name for rule in RULES))


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))


def _repeat_words(found: Column) -> Column:
    """How many words lie in a three-word window that the text holds at least twice.

    Sorting (hash, position) brings equal windows together in n log n steps;
    the positions of the repeated ones, in order, then give the words covered.
    """

    def repeated(ordered: Column) -> Column:
        def has_twin(window: Column, i: Column) -> Column:
            before = F.get(ordered, i - 1)["hash"]
            after = F.get(ordered, i + 1)["hash"]
            return F.coalesce(window["hash"] == before, F.lit(False)) | F.coalesce(window["hash"] == after, F.lit(False))

        return F.sort_array(F.transform(F.filter(ordered, has_twin), lambda window: window["at"]))

    def windows(ws: Column) -> Column:
        return F.transform(
            F.slice(ws, 1, F.greatest(F.size(ws) - 2, F.lit(0))),
            lambda w, i: F.struct(F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)).alias("hash"), i.alias("at")),
        )

    def starts_of(windows: Column) -> Column:
        different = F.size(F.array_distinct(F.transform(windows, lambda window: window["hash"])))
        return F.when(different < F.size(windows), bind(F.sort_array(windows), repeated)).otherwise(
            F.array().cast("array<int>")
        )

    starts = bind(bind(found, windows), starts_of)
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda acc, at: F.struct(
            (acc["words"] + at + 3 - F.greatest(at, acc["end"])).alias("words"), (at + 3).alias("end")
        ),
    )
    return covered["words"]


def _count_words(found: Column) -> Column:
    return F.struct(
        F.size(found).alias("all"),
        F.length(F.array_join(found, "")).alias("chars"),
        _repeat_words(found).alias("repeated"),
    )


def _measured(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``row``, the whole input row, beside its measurements and failure bits."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    found = bind(words(text), _count_words)
    kept = bind(lines, lambda ls: F.struct(F.size(ls).alias("all"), F.size(F.array_distinct(ls)).alias("different")))
    measured = docs.select(
        F.struct("*").alias("row"),
        found.alias("found"),
        kept.alias("lines"),
        _count_of(text, "#*$%&|<>").alias("n_symbols"),
        _count_of(text, r"\p{Lu}").alias("n_capitals"),
        _count_of(text, "!").alias("n_exclamations"),
    ).select(
        "*",
        F.col("found.all").alias("n_words"),
        F.col("found.chars").alias("word_chars"),
        F.col("found.repeated").alias("n_repeat_words"),
        F.col("lines.all").alias("n_lines"),
        (F.col("lines.all") - F.col("lines.different")).alias("n_dup_lines"),
    )
    return measured.select("row", *(F.col(m).cast("long").alias(m) for m in MEASURES)).withColumn(
        "failed", failure_bits(rules)
    )


def ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """doc_id, every measurement and ``failed``, the bits of the rules each document fails.

    One row per row of ``docs``, repeats and null ids included. A null or empty
    text measures 0 everywhere. Columns beside doc_id and text are not read.
    """
    return _measured(docs.select("doc_id", "text"), rules).select("row.doc_id", *MEASURES, "failed")


def keep_good(docs: DataFrame, policy: Policy = PROSE, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that the policy keeps, with all their columns."""
    return _measured(docs, rules).filter(passes(policy, rules)).select("row.*")


def failure_bits(rules: Sequence[Rule] = RULES) -> Column:
    """The failure bits, from the measurement columns."""
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return bits


def mask(policy: Policy, rules: Sequence[Rule] = RULES) -> int:
    """The bits of the policy's rules."""
    at = {rule.name: i for i, rule in enumerate(rules)}
    return sum(1 << at[name] for name in policy.rules)


def passes(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Whether the policy keeps a ledger row."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy, rules)).cast("long")) == 0


def ablation(entries: DataFrame, policy: Policy, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per rule of the policy: documents failing it, and those that only it rejects.

    The ledger is first counted by bit pattern, so what is shuffled and
    compared is at most one row per pattern and task.
    """
    patterns = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy, rules)).cast("long")).alias("bits")).count()
    chosen = [(i, rule.name) for i, rule in enumerate(rules) if rule.name in policy.rules]
    each = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, n in chosen)))
    return (
        patterns.select("bits", "count", each.alias("r"))
        .groupBy(F.lit(policy.version).alias("policy"), F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this"),
        )
    )


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base and the prose policy."""
    return ledger(read(spark, tables_dir, "documents")).select(
        "doc_id",
        *MEASURES[:5],
        (~passes(BASE)).alias("base_failed"),
        passes(PROSE).alias("kept"),
        "failed",
        F.lit(PROSE.version).alias("policy"),
    )
