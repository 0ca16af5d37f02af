"""Near-duplicate documents: SimHash fingerprints compared at the anchors of a covering code.

A fingerprint has 64 bits, cut into three blocks of 22, 21 and 21. If two
fingerprints differ in at most four bits, then in some two of the blocks they
differ in at most two bits together, so one word lies within one bit of both.
The anchors are pairs of codewords of the binary Golay code, whose 4,096
codewords cover every 23-bit word within three bits. Each fingerprint is
replicated to every anchor within the covering radius of a word at most one bit
from it; two that differ in up to four bits therefore meet at an anchor, where
their full distance is compared. About 30 small rows leave each different
fingerprint, and they spread over 3 x 2^24 anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from kg_audit.llm.components import components
from kg_audit.llm.corpus import free_name, read, row_key, store

SHINGLE_WORDS = 4
MAX_BITS = 4  # the anchors find pairs up to this distance
SEED = 42
BLOCKS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GOLAY_POLYNOMIAL = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text: a bit is set if over half of the shingle hashes have it.

    Words are lower-cased (A-Z only) and split at ASCII white space. A text
    shorter than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, n // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


@cache
def _golay_errors() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of all 23-bit words by the code's polynomial, and per remainder the error of up to three bits."""
    single = []
    remainder = 1
    for _ in range(23):
        single.append(remainder)
        remainder <<= 1
        if remainder >> 11:
            remainder ^= GOLAY_POLYNOMIAL
    remainders = np.zeros(1, np.uint16)
    for r in single:
        remainders = np.concatenate([remainders, remainders ^ np.uint16(r)])
    errors = np.zeros(2048, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            errors[remainders[word]] = word
    return remainders, errors


def anchors(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (anchor, position of the fingerprint) at which a fingerprint is compared."""
    remainders, errors = _golay_errors()
    near = []
    for start, width in BLOCKS:
        block = (fingerprints.astype(np.uint64) >> np.uint64(start)).astype(np.int64) & ((1 << width) - 1)
        words = block[:, None] ^ np.array([0, *(1 << b for b in range(width))])
        near.append((words ^ errors[remainders[words]]) >> 11)
    keys = []
    for pair, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2)):
        keys.append((pair << 24) | (near[i] << 12) | near[j][:, :1])
        keys.append((pair << 24) | (near[i][:, :1] << 12) | near[j])
    table = np.sort(np.concatenate(keys, axis=1), axis=1)
    first = np.ones(table.shape, bool)
    first[:, 1:] = table[:, 1:] != table[:, :-1]
    return table[first], np.nonzero(first)[0]


def _replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["fingerprint"].to_numpy()
        keys, at = anchors(prints)
        yield pd.DataFrame({"anchor": keys.astype(np.int32), "fingerprint": prints[at]})


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of one anchor that are connected by steps of up to ``max_bits`` bits.

    Each fingerprint reached is taken out of the rest, so a dense group costs
    about its size and gives one link fewer than it has members.
    """
    found, rest = [], prints
    while rest.size > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and rest.size:
            close = np.bitwise_count(rest ^ reached.pop()) <= max_bits
            if close.any():
                new, rest = rest[close], rest[~close]
                found += zip(repeat(root), new)
                reached += list(new)
    return found


def _compare(max_bits: int):
    def links_of(keys: np.ndarray, prints: np.ndarray) -> list[tuple[int, int]]:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, keys.size])
        pairs = starts[sizes == 2]  # nearly all shared anchors have two fingerprints
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
        found = list(zip(prints[pairs], prints[pairs + 1]))
        for i in np.flatnonzero(sizes > 2):
            found += spanning_links(prints[starts[i] : starts[i] + sizes[i]], max_bits)
        return found

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []  # rows of the last anchor seen, which may go on
        for batch in batches:
            last = batch["anchor"].iloc[-1] if len(batch) else None
            if last is None or (waiting and waiting[0]["anchor"].iloc[-1] == last == batch["anchor"].iloc[0]):
                waiting.append(batch)
                continue
            whole = pd.concat([*waiting, batch])
            ended = whole["anchor"].to_numpy() != last
            waiting = [whole[~ended]]
            found = links_of(whole["anchor"].to_numpy()[ended], whole["fingerprint"].to_numpy()[ended].view(np.uint64))
            yield _frame(found)
        if waiting:
            whole = pd.concat(waiting)
            yield _frame(links_of(whole["anchor"].to_numpy(), whole["fingerprint"].to_numpy().view(np.uint64)))

    return compare


def _frame(found: list[tuple[int, int]]) -> pd.DataFrame:
    table = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
    return pd.DataFrame({"a": table[:, 0], "b": table[:, 1]})


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all different fingerprints within ``max_bits`` bits of each other."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors find pairs of up to {MAX_BITS} differing bits")
    at_anchors = fingerprints.mapInPandas(_replicate, "anchor int, fingerprint long")
    met = at_anchors.repartition("anchor").sortWithinPartitions("anchor")
    return met.mapInPandas(_compare(max_bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, key, fingerprint, component_id and ``first`` (the key of the component's first document).

    One row per row of ``docs``. ``component_id`` is the smallest doc_id
    reachable over links of at most ``max_bits`` differing bits, itself
    included. Null and wordless texts have fingerprint 0 and are linked like
    any other. Rows without an id take part; their component_id is null unless
    a document with an id is reachable. Copies are collapsed to one fingerprint
    first, so a text that fills a third of the table costs one row from then on.
    """
    prints = store(
        docs.select("doc_id", row_key().alias("key"), _fingerprints("text").alias("fingerprint")), "fingerprints"
    )
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    different = prints.groupBy("fingerprint").agg(F.min(order).alias("first"))
    roots = components(fingerprint_links(different.select("fingerprint"), max_bits))
    rooted = different.join(roots, different["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    groups = rooted.select("fingerprint", "root").join(firsts, "root").select("fingerprint", "first")
    return prints.join(groups, "fingerprint").select(
        "doc_id",
        "key",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        F.col("first.key").alias("first"),
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return near_duplicates(read(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The first document of every component, with all its columns; of repeated rows one stays."""
    firsts = near_duplicates(docs, max_bits).select(F.col("first").alias("key")).distinct()
    key = free_name(docs, "document_key")
    kept = docs.withColumn(key, row_key()).join(firsts.withColumnRenamed("key", key), key)
    return kept.dropDuplicates([key]).select(*docs.columns)
