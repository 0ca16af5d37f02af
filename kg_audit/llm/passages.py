"""Removal of passages that other documents hold word for word, by windows whose length doubles.

Short windows are cheap to file, since a few per passage suffice: of the windows
that lie in any stretch as long as a passage, only the one with the smallest hash
is filed, and two documents that share the stretch choose the same one. Only
where it repeats can a longer window repeat, so only those stretches go on to
windows twice as long. At the full length every window that is left is compared.
Longer windows would cover no further word, so doubling ends there, or before
when no stretch survives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType
from xxhash import xxh64_intdigest

from kg_audit.llm.corpus import free_name, read, row_key, store, words

PASSAGE_WORDS = 50
SHORTEST = 16  # windows under so many words repeat by chance too often to be worth filing
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)  # odd; two make one hash of 96 bits
PLACES = "id long, hash long, at int, start int, window long, check int"
STRETCHES = "id long, hash long, at int, content binary"
KEPT = StructType().add("text", StringType()).add("n_removed", IntegerType())


def window_lengths(length: int) -> list[int]:
    """Lengths that double, the last step rounded, from about ``SHORTEST`` up to ``length``."""
    lengths = [length]
    while lengths[0] >= 2 * SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def word_hashes(content: str | bytes | None) -> np.ndarray:
    """One hash per word of a text; a stretch of a text already holds them."""
    if isinstance(content, bytes):
        return np.frombuffer(content, np.uint64)
    found = (content or "").encode().split()
    return np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))


def window_hashes(hashes: np.ndarray, length: int, factor: np.uint64) -> np.ndarray:
    """The hash of every window of ``length`` words, each put together from two halves."""
    if length == 1 or len(hashes) < length:
        return hashes[: max(len(hashes) - length + 1, 0)]
    half = length // 2
    part = window_hashes(hashes, half, factor)
    whole = part[:-half] * factor**half + part[half:]
    return whole if length % 2 == 0 else whole[:-1] * factor + hashes[length - 1 :]


def smallest(windows: np.ndarray, run: int) -> np.ndarray:
    """Where each ``run`` of windows in a row has its smallest; equal runs have it in equal places."""
    if run == 1 or len(windows) < run:
        return np.arange(len(windows) if run == 1 else 0)
    view = np.lib.stride_tricks.sliding_window_view(windows, run)
    return view.argmin(axis=1) + np.arange(len(view))


def _file(size: int, length: int):
    """Rows of the chosen windows of ``size`` words, with a second hash to tell them apart."""

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for content in batch["content"]:
                hashes = word_hashes(content)
                first = window_hashes(hashes, size, FACTORS[0])
                at = np.unique(smallest(first, length - size + 1))
                check = window_hashes(hashes, size, FACTORS[1])[at] >> np.uint64(32) if size == length else at * 0
                found.append((at.astype(np.int32), first[at], check.astype(np.uint32)))
            counts = [len(at) for at, _, _ in found]
            start, window, check = (np.concatenate(part) for part in zip(*found))
            rows = {name: batch[name].to_numpy().repeat(counts) for name in ("id", "hash", "at")}
            yield pd.DataFrame(rows | {"start": start, "window": window.view(np.int64), "check": check.view(np.int32)})

    return file


def surviving(hashes: np.ndarray, size: int, length: int, repeated: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (start, end) of words in which every ``length`` words hold a repeated window of ``size`` words."""
    least = smallest(window_hashes(hashes, size, FACTORS[0]), length - size + 1)
    alive = np.concatenate([[False], np.isin(least, repeated), [False]])
    edges = np.flatnonzero(alive[1:] != alive[:-1])
    return [(a, b + length - 1) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def _cut(size: int, length: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, at, content, repeated in batch[["id", "hash", "at", "content", "repeated"]].itertuples(index=False):
                hashes = word_hashes(content)
                for a, b in surviving(hashes, size, length, np.asarray(repeated)):
                    rows.append((doc, text, at + a, hashes[a:b].tobytes()))
            yield pd.DataFrame(rows, columns=["id", "hash", "at", "content"])

    return cut


def _later_copies(texts: DataFrame) -> DataFrame:
    """(id, hash) of documents whose whole text also stands under a smaller id."""
    keys = texts.select("id", "hash", F.hash("content").alias("check"))
    first = keys.groupBy("hash", "check").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    return keys.join(store(first, "first-copies"), ["hash", "check"]).filter("id > first").select("id", "hash").distinct()


def repeated_passages(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """(key, starts): where windows of ``length`` words begin that also begin in a document with a smaller id.

    ``starts`` is null for a later copy of a whole text, in which every window
    does. No window's occurrences are gathered: the smallest id is a minimum, and
    the others are found by joins whose small side is stored, so that Spark can
    split a window that is very common.
    """
    source = docs.select(row_key().alias("key"), F.col("text").alias("content")).select("key.*", F.lit(0).alias("at"), "content")
    copies = store(_later_copies(source), "later-copies")
    document = ["id", "hash"]
    *shorter, _ = window_lengths(length)
    for size in shorter:
        places = store(source.mapInPandas(_file(size, length), PLACES), "window-places")
        ids = places.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last"))
        repeated = places.join(store(ids.filter("first < last").select("window"), "repeated-windows"), "window")
        starts = repeated.groupBy(*document, "at").agg(F.collect_list("start").alias("repeated"))
        alive = source.join(starts.join(copies, document, "left_anti"), [*document, "at"])
        source = store(alive.mapInPandas(_cut(size, length), STRETCHES), "repeated-stretches")
    places = store(source.mapInPandas(_file(length, length), PLACES), "window-places")
    ids = places.groupBy("window", "check").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    later = places.join(store(ids.filter("first < last"), "first-places"), ["window", "check"]).filter("id > first")
    starts = later.groupBy(*document).agg(F.collect_list(F.col("at") + F.col("start")).alias("starts"))
    whole = copies.withColumn("starts", F.lit(None).cast("array<int>"))
    return starts.join(copies, document, "left_anti").unionByName(whole).select(F.struct(*document).alias("key"), "starts")


def _without(length: int):
    @F.pandas_udf(KEPT)
    def without(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        """Each text without the words its windows cover, all of them where the starts are null."""
        found = []
        for text, places in zip(texts, starts):
            if text is None:
                found.append((None, 0))
                continue
            kept = text.encode().split()
            n = len(kept)
            edges = np.zeros(n + 1, np.int64)
            places = np.arange(n - length + 1) if places is None else np.asarray(places)
            np.add.at(edges, places, 1)
            np.add.at(edges, places + length, -1)
            covered = edges.cumsum() > 0
            found.append((b" ".join([w for w, out in zip(kept, covered) if not out]).decode(), covered.sum()))
        return pd.DataFrame(found, columns=["text", "n_removed"])

    return without


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_WORDS, removed: str | None = None) -> DataFrame:
    """``docs`` without the words of any ``length``-word passage that a document with a smaller id also holds.

    Words are what stands between blanks, compared exactly. What is left of a text
    that loses words is joined by single blanks; other texts and all other columns
    are unchanged, and every row stays. With ``removed``, a column of that name
    counts the words lost. Null texts stay null. Rows with equal ids never
    take words from each other, and rows without an id come before all others.
    """
    key, found, starts, clean = (free_name(docs, n) for n in ("document_key", "found_key", "passage_starts", "clean_text"))
    passages = repeated_passages(docs, length).select(F.col("key").alias(found), F.col("starts").alias(starts))
    marked = docs.withColumn(key, row_key()).join(passages, F.col(key) == F.col(found), "left")
    hit = F.col(found).isNotNull()
    # Only texts that lose something go through Python.
    marked = marked.withColumn(clean, _without(length)(F.when(hit, F.col("text")), F.col(starts)))
    text = F.when(hit & (F.col(f"{clean}.n_removed") > 0), F.col(f"{clean}.text")).otherwise(F.col("text")).alias("text")
    out = [text if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    if removed:
        out.append(F.coalesce(F.col(f"{clean}.n_removed"), F.lit(0)).alias(removed))
    return marked.select(*out)


def passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words it has and loses, and a digest of the words that stay."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    kept = words(F.col("text"))
    return remove_repeated_passages(docs, removed="n_removed").select(
        "doc_id",
        (F.size(kept) + F.col("n_removed")).cast("long").alias("n_words"),
        F.col("n_removed").cast("long").alias("n_removed"),
        F.sha2(F.array_join(kept, " "), 256).alias("kept_sha256"),
    )
