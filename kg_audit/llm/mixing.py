"""Sampling documents so that sources, languages and topics reach target shares of all tokens.

Tokens are summed per combination of source, language and topic. Iterative
proportional fitting then finds a factor for every source, language and topic
whose product, at most 1, is the probability with which a cell's documents are
sampled. A small cell that would have to grow stops at 1 and the others make up
for it, so it does not set how much of the corpus is kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kg_audit.llm.corpus import read, store

DIMENSIONS = ("source", "lang", "topic")
TEMPERATURE = 0.9  # target share = natural share to this power, rescaled to sum to 1
TOLERANCE = 0.01  # of each target share
LEAST_KEPT = 0.9  # of the tokens that the scarcest single source, language or topic allows
LEAST_SAMPLE = 0.001  # of the same tokens, where the caller's targets allow no more
MAX_ROUNDS = 200
SCALE_STEPS = 8
BYTES_PER_TOKEN = 4
SEED = 17

# Words that mark a topic, the first that matches; other texts are prose.
TOPICS = {
    "legal": "licen[cs]e|copyright|all rights reserved",
    "technical": "password|secret|token|api.?key|https?://",
}


def topic_of(text: Column) -> Column:
    """The topic whose marking words the text holds."""
    low = F.lower(F.coalesce(text, F.lit("")))
    found = F.lit("prose")
    for name, pattern in reversed(TOPICS.items()):
        found = F.when(low.rlike(pattern), F.lit(name)).otherwise(found)
    return found


def token_weight(text: Column) -> Column:
    """Estimated tokens, from the length in bytes; a null text has none."""
    return F.coalesce(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(0)).cast("double")


def target_shares(tokens: np.ndarray, values: Sequence[str], given: Mapping[str, float] | None, temperature: float) -> np.ndarray:
    """The given target share of each value, else its tempered natural one.

    Given shares are rescaled over the values that occur; a value without one gets nothing.
    """
    wanted = tokens**temperature if given is None else np.array([float(given.get(v, 0)) for v in values])
    return wanted / (wanted.sum() or 1)


def _factors(tokens: np.ndarray, rates: np.ndarray, of: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Per value the factor nearest to 1 for ``rates`` that brings its sampled tokens between ``low`` and ``high``.

    With its cells sorted by rate, those that reach probability 1 come first.
    """
    n = low.size
    now = np.bincount(of, tokens * np.minimum(rates, 1), n)
    goal = np.clip(now, low, high)
    order = np.lexsort((-rates, of))
    t, r, v = tokens[order], rates[order], of[order]
    first = np.searchsorted(v, np.arange(n))
    full, part = np.cumsum(t), np.cumsum(t * r)
    full -= (full - t)[first][v]
    part = np.bincount(v, t * r, n)[v] - (part - (part - t * r)[first][v])
    capped = full + part / r <= goal[v]  # the total once this cell reaches 1
    whole = np.bincount(v, t * capped, n)
    rest = np.bincount(v, t * r * ~capped, n)
    slowest = r[np.append(first[1:], v.size) - 1]
    factor = np.where(rest > 0, (goal - whole) / np.where(rest > 0, rest, 1), 1 / slowest)
    return np.where(goal == now, 1.0, factor)


def fit(tokens: np.ndarray, dimensions: Sequence[tuple[np.ndarray, np.ndarray]], total: float, tolerance: float) -> np.ndarray | None:
    """Each cell's probability, so that ``total`` tokens are sampled in the target shares; None if none are found.

    A dimension is the number of each cell's value and the target share of each
    value. Of all such samples this is the one nearest to the corpus itself.
    """
    factors = [np.ones(shares.size) for _, shares in dimensions]
    aim = 0.8 * tolerance  # fitting comes ever nearer to its aim without reaching it
    for _ in range(MAX_ROUNDS):
        for d, (of, shares) in enumerate(dimensions):
            others = np.prod([f[o] for i, (f, (o, _)) in enumerate(zip(factors, dimensions)) if i != d], axis=0) * np.ones(of.size)
            factors[d] = _factors(tokens, others, of, shares * total * (1 - aim), shares * total * (1 + aim))
            if not np.all((factors[d] > 1e-100) & (factors[d] < 1e100)):
                return None
        rates = np.minimum(np.prod([f[o] for f, (o, _) in zip(factors, dimensions)], axis=0), 1)
        sampled = tokens * rates
        off = [np.abs(np.bincount(of, sampled, shares.size) / sampled.sum() / shares - 1).max() for of, shares in dimensions]
        if max(off) <= tolerance and sampled.sum() >= total * (1 - tolerance):
            return rates
    return None


def keep_rates(
    tokens: np.ndarray, dimensions: Sequence[tuple[np.ndarray, np.ndarray]], tolerance: float = TOLERANCE, strict: bool = False
) -> tuple[np.ndarray, float]:
    """Each cell's probability in the largest sample that has the target shares, and the tolerance that it keeps.

    Targets of two dimensions can contradict each other, as where one source
    holds nearly all texts of a language. They could then be met, if at all,
    only by a sample as small as the few texts that tell the two apart. So the
    tolerance doubles until the sample has ``LEAST_KEPT`` of the tokens that
    every source, language and topic allows when looked at alone. With ``strict``
    the tolerance stays and the sample shrinks instead; a ``ValueError`` tells if
    even ``LEAST_SAMPLE`` of those tokens cannot have the target shares.
    """
    most = min(np.min(np.bincount(of, tokens, shares.size) / shares) for of, shares in dimensions)
    enough, beyond = LEAST_KEPT * most, min(tokens.sum(), most * (1 + tolerance))
    while (rates := fit(tokens, dimensions, enough, tolerance)) is None:
        if not strict:
            tolerance *= 2
            beyond = min(tokens.sum(), most * (1 + tolerance))
        elif enough < LEAST_SAMPLE * most:
            raise ValueError(f"no sample of these texts has all target shares within {tolerance:.0%}: they contradict each other")
        else:
            enough, beyond = enough / 2, enough
    for _ in range(SCALE_STEPS):
        middle = (enough + beyond) / 2
        larger = fit(tokens, dimensions, middle, tolerance)
        if larger is None:
            beyond = middle
        else:
            enough, rates = middle, larger
    return rates, tolerance


def calibrate(
    cells: pd.DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    temperature: float = TEMPERATURE,
) -> pd.DataFrame:
    """``cells`` (dimensions, tokens) with the ``probability`` of each; a cell whose target share is zero has none.

    Given ``targets`` are met within ``TOLERANCE``, by a small sample if need be, or refused.
    """
    cells = cells.assign(probability=0.0)
    left = cells[cells["tokens"] > 0]
    while len(left):
        fitted, wanted = [], np.ones(len(left), bool)
        for d in dimensions:
            of, values = pd.factorize(left[d], sort=True)
            shares = target_shares(np.bincount(of, left["tokens"]), values, (targets or {}).get(d), temperature)
            fitted.append((of, shares))
            wanted &= shares[of] > 0
        if wanted.all():
            cells.loc[left.index, "probability"] = keep_rates(left["tokens"].to_numpy(), fitted, strict=bool(targets))[0]
            break
        left = left[wanted]
    return cells


def sampling_rates(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    temperature: float = TEMPERATURE,
    topic: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """(row, topic, tokens, probability, selected) for every row of ``docs``; ``row`` holds its columns.

    The sample is the largest that has the target shares (see ``keep_rates``),
    and no document is repeated. ``achieved_shares`` reads what it comes to. A null source or language
    is a value of its own. Null and empty texts weigh nothing and are not
    selected. Whether a document is selected depends on its id and text only.
    """
    topic = topic_of(F.col("text")) if topic is None else topic
    named = docs.select(
        F.struct("*").alias("row"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        topic.alias("topic"),
        token_weight(F.col("text")).alias("tokens"),
    )
    # One row per combination that occurs reaches the driver.
    cells = named.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")).toPandas()
    fitted = calibrate(cells, DIMENSIONS, targets, temperature).drop(columns="tokens")
    schema = pa.schema([*((d, pa.string()) for d in DIMENSIONS), ("probability", pa.float64())])
    rates = store(docs.sparkSession.createDataFrame(pa.Table.from_pandas(fitted, schema, preserve_index=False)), "mixing-rates")
    draw = F.pmod(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), F.lit(1 << 40)) / float(1 << 40)
    return named.join(rates, list(DIMENSIONS), "left").select(
        "row",
        "topic",
        "tokens",
        F.coalesce("probability", F.lit(0.0)).alias("probability"),
        F.coalesce((draw < F.col("probability")) & (F.col("tokens") > 0), F.lit(False)).alias("selected"),
    )


def achieved_shares(rates: DataFrame, dimension: str) -> DataFrame:
    """(value, share): each value's share of the tokens expected in a sample by ``sampling_rates``.

    ``dimension`` is a column of the rows, or "topic".
    """
    value = F.col("topic") if dimension == "topic" else F.col(f"row.{dimension}")
    sums = rates.groupBy(value.alias("value")).agg(F.sum(F.col("tokens") * F.col("probability")).alias("expected"))
    total = rates.agg(F.sum(F.col("tokens") * F.col("probability"))).scalar()
    return sums.select("value", (F.col("expected") / total).alias("share"))


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling probability and selection of every document."""
    return sampling_rates(read(spark, tables_dir, "documents")).select(
        "row.doc_id", "row.source", "row.lang", "topic", F.col("tokens").cast("long").alias("tokens"), "probability", "selected"
    )


def sample_to_targets(docs: DataFrame, **options) -> DataFrame:
    """The sampled rows of ``docs``, with their columns unchanged."""
    return sampling_rates(docs, **options).filter("selected").select("row.*")
