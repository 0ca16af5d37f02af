"""Token sequences in a shuffled training order, in shards that are read sequentially and resumed anywhere.

Every sequence has a number; a keyed Feistel permutation maps it to a slot, and
numbers that land beyond the last slot are mapped again until they don't
(cycle-walking). The order is therefore a true permutation that needs no
random sort key, and the slot of any sequence can be computed alone. Shards are
ranges of slots; all records have one length, so a slot's place in its shard's
file is a multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from kg_audit.llm.corpus import read, store
from kg_audit.llm.tokens import encoder, tokenizer_dir
from kg_audit.session import fresh_path

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 4096
KEY = 20_240_229
FEISTEL_ROUNDS = 6
SEQUENCES = "part int, at long, n_tokens int, ids binary"


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit hash of each number: multiplications and shifts."""
    x = (x ^ np.uint64(key)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def slots(numbers: np.ndarray, n: int, key: int = KEY) -> np.ndarray:
    """The slot of each number below ``n``: a permutation of 0 to ``n`` - 1 that depends on ``key``."""
    half = np.uint64(max(1, -(-max(n - 1, 1).bit_length() // 2)))
    low = np.uint64((1 << int(half)) - 1)

    def permute(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for i in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (_mix(right, key * FEISTEL_ROUNDS + i) & low)
        return left << half | right

    found = permute(np.asarray(numbers, np.uint64))
    while (beyond := found >= n).any():
        found[beyond] = permute(found[beyond])
    return found.astype(np.int64)


@F.pandas_udf(BinaryType())
def compressed(ids: pd.Series) -> pd.Series:
    """Each sequence on its own, smaller than the shuffle's own compression makes it."""
    return ids.map(zstandard.ZstdCompressor().compress)


@F.pandas_udf(BinaryType())
def decompressed(ids: pd.Series) -> pd.Series:
    """What ``compressed`` was given."""
    return ids.map(zstandard.ZstdDecompressor().decompress)


def _sequences(folder: str, size: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, encode, at = TaskContext.get().partitionId(), encoder(folder).ids, 0
        rest = np.empty(0, np.uint16)
        names = [field.split()[0] for field in SEQUENCES.split(", ")]
        for batch in batches:
            stream = np.concatenate([rest, *map(encode, batch["text"])])
            whole = stream.size // size
            ids = stream[: whole * size].astype("<u2").reshape(whole, size)
            yield pd.DataFrame([(part, at + i, size, row.tobytes()) for i, row in enumerate(ids)], columns=names)
            at, rest = at + whole, stream[whole * size :]
        if rest.size:
            padded = np.pad(rest, (0, size - rest.size)).astype("<u2")
            yield pd.DataFrame([(part, at, rest.size, padded.tobytes())], columns=names)

    return cut


def training_order(
    docs: DataFrame,
    folder: str | None = None,
    key: int = KEY,
    size: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
) -> DataFrame:
    """(slot, shard, n_tokens, ids): all texts as sequences of ``size`` ids, each with its slot in the training order.

    Each task joins its texts, every one closed by an end id, and cuts them;
    only a task's last sequence is padded, and ``n_tokens`` counts the rest.
    Ids are little-endian 16-bit numbers. A null or empty text is its end id. An
    empty table has no sequences. Slots run from 0 without gaps, and rows are
    ranged and sorted by them, every shard in one task.
    """
    cut = docs.select("text").mapInPandas(_sequences(folder or tokenizer_dir(), size), SEQUENCES)
    sequences = store(cut, "token-sequences", effort=9)
    parts = sequences.groupBy("part").count()  # one row per task that cut sequences
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = store(parts.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")), "sequence-offsets")
    n = sequences.count()

    @F.pandas_udf(LongType())
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(slots(numbers.to_numpy(), n, key))

    placed = sequences.join(offsets, "part").withColumn("slot", slot(F.col("first") + F.col("at")))
    shard = F.floor(F.col("slot") / shard_sequences).cast("int").alias("shard")
    placed = placed.select("slot", shard, "n_tokens", compressed("ids").alias("ids"))
    # The slots are known to be 0 to n - 1, so the ranges need no sample.
    shards = max(1, -(-n // shard_sequences))
    tasks = min(shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = placed.repartitionById(tasks, F.floor(F.col("shard") * F.lit(tasks) / shards).cast("int"))
    return ranged.withColumn("ids", decompressed("ids")).sortWithinPartitions("shard", "slot")


def write_shards(order: DataFrame, path: str) -> None:
    """One folder ``shard=N`` with one file per shard: its sequences in order, each followed by a line feed.

    Spark's own writer commits whole files on any storage it knows, so a lost
    task leaves no partial shard. A record takes twice the sequence length plus one byte.
    """
    order.select("shard", F.col("ids").cast("string").alias("value")).write.partitionBy("shard").text(path)


def read_sequences(shard: BinaryIO, first: int, count: int, size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """``count`` sequences of an open shard file from its ``first`` on, without reading those before."""
    stride = 2 * size + 1
    shard.seek(first * stride)
    records = np.frombuffer(shard.read(count * stride), np.uint8).reshape(-1, stride)
    return np.ascontiguousarray(records[:, :-1]).view("<u2")


def training_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents' sequences as shards and returns where each lies: its slot, shard and place there."""
    order = training_order(read(spark, tables_dir, "documents"))
    write_shards(order, fresh_path(spark, "training-shards"))
    place = (F.col("slot") % SHARD_SEQUENCES).alias("place")
    return order.select("slot", "shard", place, "n_tokens")
