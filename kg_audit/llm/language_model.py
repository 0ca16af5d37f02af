"""A hidden Markov language model of the corpus, and every text's exact likelihood under it.

Each latent state emits a word class: every frequent word is its own class, and
rare words share one by their ending. Within its class a word has its smoothed
share of all training tokens. Word counts come from one shuffle of per-block
dictionaries, so no task or driver holds the whole vocabulary. Baum-Welch runs
over all training texts; tasks return expected counts, whose size depends on
the number of states and classes only.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kg_audit.llm.corpus import read, store

STATES = 8
ROUNDS = 8
ENDINGS = 512  # classes of rare words
FREQUENT_SHARE = 2000  # a word with at least 1 in 2,000 tokens is its own class, so there are at most 2,000 of them
UNKNOWN, END_CLASS = ENDINGS, ENDINGS + 1
FIRST_FREQUENT = ENDINGS + 2
CLASSES = FIRST_FREQUENT + FREQUENT_SHARE
SEGMENT = 64  # tokens that training follows at a time
SMOOTHING = 0.1
BLOCK_CHARS = 4_000_000
END = b"\n"  # no word holds a line feed
END_HASH = xxh64_intdigest(END) - (xxh64_intdigest(END) >> 63 << 64)  # as a signed number
SEED = 3

BLOCKS = (
    "block long, doc_ids array<long>, held_out array<boolean>, lengths array<int>, codes binary, "
    "words array<long>, counts array<long>, endings array<int>"
)
SCORED = (
    "block long, doc_ids array<long>, held_out array<boolean>, lengths array<int>, known array<int>, "
    "base array<double>, within array<double>, classes binary"
)
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def is_held_out(doc_id: int | None) -> bool:
    """A tenth of the documents, chosen by id, is never learned from; nor are those without an id."""
    return crc32(b"" if doc_id is None else str(doc_id).encode()) % 10 == 0


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of documents as numbers into the block's own dictionary, with its training counts."""
    numbers = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        texts = batch["text"].fillna("").to_numpy()
        ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"].astype("Int64")]
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        for part in pd.Series(range(len(texts))).groupby(np.cumsum(size) // BLOCK_CHARS):
            known: defaultdict[bytes, int] = defaultdict(count().__next__)
            known[END]
            codes = []
            for i in part[1]:
                words = texts[i].encode().lower().split()
                codes.append(np.fromiter(map(known.__getitem__, [*words, END]), np.int32, len(words) + 1))
            held = [is_held_out(ids[i]) for i in part[1]]
            trained = [c for c, out in zip(codes, held) if not out]
            counts = np.bincount(np.concatenate(trained) if trained else [], minlength=len(known))
            words = np.fromiter(map(xxh64_intdigest, known), np.uint64, len(known)).view(np.int64)
            endings = [crc32(word.rstrip(b".,;:!?")[-2:]) % ENDINGS for word in known]
            row = (next(numbers), [ids[i] for i in part[1]], held, list(map(len, codes)), np.concatenate(codes).tobytes())
            yield pd.DataFrame([(*row, words, counts.astype(np.int64), endings)], columns=_names(BLOCKS))


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


@dataclass(frozen=True)
class Vocabulary:
    """Training totals: tokens, different words, words seen once, frequent words' classes, and each class's size."""

    tokens: int
    words: int
    once: int
    frequent: dict[int, int]
    class_tokens: np.ndarray
    class_words: np.ndarray

    @property
    def class_shares(self) -> np.ndarray:
        """Smoothed share of each class among known words."""
        size = self.class_tokens + SMOOTHING * self.class_words
        return size / max(size.sum(), 1)

    @property
    def unknown_share(self) -> float:
        """Words seen once, per token: how often the next word is a new one."""
        return min(max(self.once, 1) / max(self.tokens, 2), 0.5)


def _count_words(blocks: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """The corpus totals, and per block the total of each word of its dictionary.

    A word has one row per block, so even the commonest is a small group.
    """
    tokens = blocks.select(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    entry = F.posexplode(F.arrays_zip("words", "counts", "endings")).alias("at", "entry")
    by_word = Window.partitionBy("word")
    counted = (
        blocks.select("block", entry)
        .select("block", "at", F.col("entry.words").alias("word"), "entry.counts", F.col("entry.endings").alias("ending"))
        .select(
            "block",
            "at",
            "word",
            "ending",
            F.sum("counts").over(by_word).alias("total"),
            (F.col("block") == F.min("block").over(by_word)).alias("is_first"),
        )
    )
    is_end = F.col("at") == 0
    own_class = (F.col("total") > 0) & ((F.col("total") * FREQUENT_SHARE >= tokens) | is_end)
    counted = store(counted.withColumn("word", F.when(own_class, F.col("word"))), "word-totals")

    different = counted.filter("is_first and total > 0")
    class_tokens, class_words, once = np.zeros(CLASSES), np.zeros(CLASSES), 0
    frequent = {}
    # At most FREQUENT_SHARE words and the end reach the driver, then one row per ending.
    for row in different.filter("word is not null").select("word", "total", is_end.alias("is_end")).collect():
        place = END_CLASS if row["is_end"] else FIRST_FREQUENT + len(frequent.keys() - {END_HASH})
        frequent[row["word"]] = place
        class_tokens[place], class_words[place] = row["total"], 1
        once += row["total"] == 1
    rare = different.filter("word is null").groupBy("ending")
    for row in rare.agg(F.sum("total").alias("n"), F.count("*").alias("words"), F.count_if(F.col("total") == 1).alias("once")).collect():
        class_tokens[row["ending"]], class_words[row["ending"]] = row["n"], row["words"]
        once += row["once"]
    totals = counted.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "total"))).alias("totals"))
    vocabulary = Vocabulary(tokens, int(class_words.sum()), once, frequent, class_tokens, class_words)
    return vocabulary, totals.select("block", F.col("totals.total").alias("totals"))


def _classify(vocabulary: Vocabulary):
    """Replaces words by classes, and sums per document what depends on single words only."""
    v = vocabulary
    size = np.log10(np.maximum(v.class_tokens + SMOOTHING * v.class_words, SMOOTHING))

    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in chain.from_iterable(batch.itertuples(index=False) for batch in batches):
            totals = np.asarray(row.totals)
            classes = np.where(totals > 0, np.asarray(row.endings), UNKNOWN)
            for i in np.flatnonzero((totals > 0) & ((totals * FREQUENT_SHARE >= v.tokens) | (np.arange(totals.size) == 0))):
                classes[i] = v.frequent[int(row.words[i])]
            base = np.log10((totals + SMOOTHING) / (v.tokens + SMOOTHING * (v.words + 1)))
            within = np.where(totals > 0, np.log10(totals + SMOOTHING) - size[classes], 0.0)
            codes = np.frombuffer(row.codes, np.int32)
            starts = np.cumsum([0, *row.lengths[:-1]])
            sums = [np.add.reduceat(of[codes], starts) for of in ((totals > 0).astype(np.int32), base, within)]
            held = (row.block, row.doc_ids, row.held_out, row.lengths, *sums, classes[codes].astype(np.uint16).tobytes())
            yield pd.DataFrame([held], columns=_names(SCORED))

    return classify


@dataclass(frozen=True)
class Model:
    """Probabilities of the first state, of the next state, and of each class in each state."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray


def _model(counts: np.ndarray, vocabulary: Vocabulary) -> Model:
    """The most likely model for expected counts, smoothed towards the shares of the whole corpus."""
    start, step, emit = np.split(counts, [STATES, STATES * (1 + STATES)])
    start, step, emit = start + 1, step.reshape(STATES, -1) + 1, emit.reshape(STATES, -1)
    emit = emit + 10 * vocabulary.class_shares + 1e-12
    emit[:, UNKNOWN] = 0
    emit *= (1 - vocabulary.unknown_share) / emit.sum(axis=1, keepdims=True)
    emit[:, UNKNOWN] = vocabulary.unknown_share
    return Model(start / start.sum(), step / step.sum(axis=1, keepdims=True), emit)


def first_model(vocabulary: Vocabulary, seed: int = SEED) -> Model:
    """States that tend to last, with class shares varied at random."""
    random = np.random.default_rng(seed)
    emit = vocabulary.class_shares * random.uniform(0.2, 1.8, (STATES, CLASSES)) * max(vocabulary.tokens, 1)
    return _model(np.concatenate([np.ones(STATES), (np.eye(STATES) * 100 * STATES).ravel(), emit.ravel()]), vocabulary)


def expected_counts(classes: np.ndarray, starts: np.ndarray, model: Model) -> np.ndarray:
    """Expected uses of first states, steps and emissions in one stream of texts.

    The stream is followed in segments side by side; ``starts`` are the places
    where a text begins. Places that fill up the last segment count for nothing.
    """
    n = classes.size
    width = -(-n // SEGMENT)
    padded = np.full(width * SEGMENT, CLASSES, np.int64)
    padded[:n] = classes
    seen = padded.reshape(width, SEGMENT).T
    emit = np.vstack([model.emit.T, np.ones(STATES)]).astype(np.float32)
    step = model.step.astype(np.float32)
    forward = np.empty((SEGMENT, width, STATES), np.float32)
    now = np.full((width, STATES), 1 / STATES, np.float32)
    for t in range(SEGMENT):
        now = (now if t == 0 else now @ step) * emit[seen[t]]
        now /= now.sum(axis=1, keepdims=True)
        forward[t] = now
    after = np.ones((width, STATES), np.float32)
    steps = np.zeros((STATES, STATES))
    for t in range(SEGMENT - 1, 0, -1):
        ahead = emit[seen[t]] * after
        ahead /= ((forward[t - 1] @ step) * ahead).sum(axis=1, keepdims=True)
        steps += step * (forward[t - 1].T @ (ahead * (seen[t] < CLASSES)[:, None]))
        forward[t] *= after
        after = ahead @ step.T
    forward[0] *= after
    share = forward.transpose(1, 0, 2).reshape(-1, STATES)[:n].astype(np.float64)
    share /= share.sum(axis=1, keepdims=True)
    emitted = [np.bincount(classes, share[:, k], CLASSES) for k in range(STATES)]
    return np.concatenate([share[starts].sum(axis=0), steps.ravel(), *emitted])


def _learn(model: Model):
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(STATES * (1 + STATES + CLASSES))
        for row in chain.from_iterable(batch.itertuples(index=False) for batch in batches):
            lengths, learned = np.asarray(row.lengths), ~np.asarray(row.held_out, bool)
            if learned.any():
                classes = np.frombuffer(row.classes, np.uint16)[np.repeat(learned, lengths)].astype(np.int64)
                total += expected_counts(classes, np.cumsum(lengths[learned]) - lengths[learned], model)
        yield pd.DataFrame({"place": np.arange(total.size), "n": total})

    return learn


def train(texts: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all training texts; each round sums the tasks' expected counts."""
    model = first_model(vocabulary)
    for _ in range(rounds):
        counts = texts.select("held_out", "lengths", "classes").mapInPandas(_learn(model), "place long, n double")
        summed = counts.groupBy("place").agg(F.sum("n").alias("n")).toPandas()  # one row per number of the model
        if summed.empty:
            break
        model = _model(summed.sort_values("place")["n"].to_numpy(), vocabulary)
    return model


def log_likelihoods(classes: np.ndarray, lengths: np.ndarray, model: Model) -> np.ndarray:
    """Exact log10 likelihood of each text's classes, by the scaled forward recursion, all texts side by side."""
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = starts[order], lengths[order]
    emit = np.ascontiguousarray(model.emit.T)
    total = np.zeros(lengths.size)
    going = np.searchsorted(-sizes, -np.arange(sizes[0] if sizes.size else 0), side="left")
    now = np.tile(model.start, (lengths.size, 1))
    for t, n in enumerate(going):
        now = (now[:n] if t == 0 else now[:n] @ model.step) * emit[classes[starts[:n] + t]]
        scale = now.sum(axis=1)
        now /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(lengths.size)
    out[order] = total
    return out


def _score(model: Model):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in chain.from_iterable(batch.itertuples(index=False) for batch in batches):
            lengths = np.asarray(row.lengths, np.int64)
            likely = log_likelihoods(np.frombuffer(row.classes, np.uint16), lengths, model)
            ids = pd.array([None if pd.isna(i) else int(i) for i in row.doc_ids], "Int64")
            columns = (ids, row.held_out, lengths, row.known, row.base, likely + row.within)
            yield pd.DataFrame(dict(zip(_names(SCORES), columns)))

    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every row of ``docs``.

    ``base_score`` is the log10 probability under smoothed word counts alone,
    ``score`` that of the hidden Markov model; both learn from the documents
    that are not held out. A null or empty text is its end token alone.
    Repeated rows are learned from and scored each.
    """
    blocks = store(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(_encode, BLOCKS), "encoded-texts")
    vocabulary, totals = _count_words(blocks)
    known = blocks.drop("counts").join(totals, "block").mapInPandas(_classify(vocabulary), SCORED)
    texts = store(known, "word-classes")
    model = train(texts, vocabulary)
    return texts.mapInPandas(_score(model), SCORES).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents."""
    return score_texts(read(spark, tables_dir, "documents"))
