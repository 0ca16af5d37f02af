"""Which tokens of two tokenizers stand for each other, counted over a whole corpus.

Where a token of each ends at the same byte, the two are linked. Every pair of ids
has an inverted index: per block of documents a bitmap of those that hold the
pair, and further bitmaps with the binary digits of how many more times they do.
Counting bits gives the pair's documents and links; the same bitmaps then carry
the pair's score back to its documents, so the texts are read only once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kg_audit.llm.corpus import read, store
from kg_audit.llm.tokens import encoder, tokenizer_dir

PIECES = "piece_bpe_32k.model"
BLOCK_DOCUMENTS = 1 << 16  # a document's place in its block has 16 bits
BLOCK_LINKS = 4_000_000
BITMAP_BYTES = BLOCK_DOCUMENTS // 8
# Two kinds of row: a document with its counts, or one bitmap of a pair.
INDEX = (
    "block long, place int, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
    "pair long, digit int, documents binary"
)
TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
SCORES = "block long, place int, n_best long, count_sum long"


class Aligner:
    """Tokens of one text by two tokenizers, and where both end together."""

    def __init__(self, folder: str):
        self.first = encoder(folder, plain=True)
        self.second = SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        ids = range(self.second.get_piece_size())
        self.pieces = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, map(self.second.id_to_piece, ids))
        ]
        known = [self.first.encoding.decode_single_token_bytes(i) for i in range(self.first.encoding.n_vocab)]
        self.lengths = np.array(list(map(len, known))), np.array(list(map(len, self.pieces)))
        # An id as text, followed by "," within a group and by "|" or ";" at its end.
        self.texts = [f"{i}{end}" for i in range(len(known)) for end in ",|"]
        self.offset = len(self.texts)
        self.texts += [f"{i}{end}" for i in ids for end in ",;"]

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids by both tokenizers, and the places in each where tokens end together; nothing for unfaithful ids."""
        first, second = self.first.tokens(" " + text) if text else [], self.second.encode(text) if text else []
        if b"".join(map(self.pieces.__getitem__, second)) != (" " + text if text else "").encode():
            first, second = [], []
        first, second = np.array(first, np.int64), np.array(second, np.int64)
        ends, other = self.lengths[0][first].cumsum(), self.lengths[1][second].cumsum()
        at = np.searchsorted(other, ends)
        together = np.flatnonzero(other[at] == ends)
        return first, second, together, at[together]

    def groups(self, first: np.ndarray, second: np.ndarray, at_first: np.ndarray, at_second: np.ndarray) -> str:
        """The ids between common ends, such as ``a1,a2|b1;a3|b2,b3``."""
        order = np.empty(len(first) + len(second), np.int64)
        for ids, ends, others, offset in (
            (first, at_first, np.append(0, at_second + 1), 0),
            (second, at_second, at_first + 1, self.offset),
        ):
            place = np.arange(len(ids))
            last = np.zeros(len(ids), np.int64)
            last[ends] = 1
            order[place + others[np.searchsorted(ends, place)]] = 2 * ids + last + offset
        return "".join(map(self.texts.__getitem__, order.tolist()))[:-1]


@cache
def aligner(folder: str) -> Aligner:
    """One aligner per process and folder."""
    return Aligner(folder)


def _bitmap(places: np.ndarray) -> bytes:
    """A set of places: itself while it is short, else one bit for each document of the block."""
    if len(places) * 2 < BITMAP_BYTES:
        return places.astype("<u2").tobytes()
    bits = np.zeros(BLOCK_DOCUMENTS, bool)
    bits[places] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _bitmaps(block: int, links: list[np.ndarray]) -> Iterator[dict[str, object]]:
    """The bitmaps of every pair in ``links``, which holds for each document of a block the pairs linked there.

    The first one (digit 0) says who holds the pair; bit k of the further times
    that a document does is in the one with digit k + 1.
    """
    place = np.repeat(np.arange(len(links)), list(map(len, links)))
    held, times = np.unique(np.concatenate(links) << 16 | place, return_counts=True)
    more = times - 1
    digits = [held, *(held[more >> k & 1 == 1] for k in range(int(more.max(initial=0)).bit_length()))]
    for digit, keys in enumerate(digits):
        pairs, starts = np.unique(keys >> 16, return_index=True)
        places, edges = keys & 0xFFFF, [*starts.tolist(), len(keys)]
        documents = [_bitmap(places[a:b]) for a, b in zip(edges, edges[1:])]
        yield {"block": [block] * len(pairs), "pair": pairs, "digit": [digit] * len(pairs), "documents": documents}


def _index(folder: str):
    from_rows = pa.schema([(n, TYPES[t]) for n, t in (c.split() for c in INDEX.split(", "))])

    def rows(columns: dict[str, object]) -> pa.RecordBatch:
        length = len(columns["block"])
        given = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(length, f.type) for f in from_rows]
        return pa.RecordBatch.from_arrays(given, schema=from_rows)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(folder)
        block, links, n_links = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            done = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                tokens = first, second, at_first, at_second = align.tokens(text.as_py())
                digest = sha256(align.groups(*tokens).encode()).hexdigest() if len(first) else ""
                done.append((block, len(links), doc_id, len(first), len(second), len(at_first), digest))
                links.append(first[at_first] << 16 | second[at_second])
                n_links += len(at_first)
                if len(links) == BLOCK_DOCUMENTS or n_links >= BLOCK_LINKS:
                    yield from map(rows, _bitmaps(block, links))
                    block, links, n_links = block + 1, [], 0
            if done:
                yield rows(dict(zip(from_rows.names, zip(*done))))
        if links:
            yield from map(rows, _bitmaps(block, links))

    return index


def build_index(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One stored row per document, with its tokens and groups, and per bitmap of a pair of ids.

    A text that is null, empty or not given back exactly by its ids has no tokens.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return store(texts.mapInArrow(_index(folder or tokenizer_dir()), INDEX), "pair-index")


def pair_counts(index: DataFrame) -> DataFrame:
    """(pair, n_documents, n_links, is_best) of every linked pair: the first id times 65,536, plus the second.

    A block's bitmaps never overlap another's, so their bits add up. A pair is the
    best of its second id if no other of that id has more links.
    """
    long = F.length("documents") == BITMAP_BYTES
    bits = F.when(long, F.bitmap_count("documents")).otherwise(F.length("documents") / 2).cast("long")
    times = F.expr("shiftleft(1L, greatest(digit - 1, 0))")
    counts = index.filter("pair is not null").groupBy("pair").agg(
        F.sum(F.when(F.col("digit") == 0, bits)).alias("n_documents"), F.sum(bits * times).alias("n_links")
    )
    counts = store(counts, "pair-counts").withColumn("second", F.expr("pair & 65535"))
    best = counts.groupBy("second").agg(F.max("n_links").alias("most"))
    return counts.join(best, "second").select("pair", "n_documents", "n_links", (F.col("n_links") == F.col("most")).alias("is_best"))


def _places(documents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places in every bitmap, one after the other, and how many each has."""
    found = []
    for held in documents.to_pylist():
        bits = np.frombuffer(held, np.uint8) if len(held) == BITMAP_BYTES else None
        found.append(np.frombuffer(held, "<u2") if bits is None else np.flatnonzero(np.unpackbits(bits, bitorder="little")))
    return np.concatenate(found), np.array(list(map(len, found)))


def _give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds every pair's score to the documents in its bitmaps; rows come block by block."""
    block, totals = None, np.zeros((2, BLOCK_DOCUMENTS), np.int64)

    def rows() -> pa.RecordBatch:
        place = np.flatnonzero(totals[1])
        columns = [np.full(len(place), block or 0), place.astype(np.int32), totals[0, place], totals[1, place]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["block", "place", "n_best", "count_sum"])

    for batch in batches:
        if not batch.num_rows:
            continue
        blocks = batch["block"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        best, links = (batch[name].to_numpy() for name in ("best", "links"))
        for a, b in zip(edges, edges[1:]):
            if blocks[a] != block:
                if block is not None:
                    yield rows()
                block = blocks[a]
                totals[:] = 0
            places, counts = _places(batch["documents"][a:b])
            np.add.at(totals[0], places, np.repeat(best[a:b], counts))
            np.add.at(totals[1], places, np.repeat(links[a:b], counts))
    if block is not None:
        yield rows()


def alignment(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per document: tokens by both tokenizers, groups, links, and how usual its links are in the corpus.

    ``n_best`` counts the links whose pair is the best of its second id, and
    ``count_sum`` adds up how many links of the corpus join the same pair. Every row
    is a document of its own, also where ids are null or repeated.
    """
    index = build_index(docs, folder)
    times = F.expr("shiftleft(1L, greatest(digit - 1, 0))")
    scored = index.filter("pair is not null").join(store(pair_counts(index), "pair-scores"), "pair").select(
        "block",
        "documents",
        (F.col("is_best").cast("long") * times).alias("best"),
        (F.col("n_links") * times).alias("links"),
    )
    scores = scored.repartition("block").sortWithinPartitions("block").mapInArrow(_give_back, SCORES)
    found = index.filter("place is not null").join(scores, ["block", "place"], "left")
    score = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")]
    return found.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), *score, "groups_sha256")


def alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how usual that is."""
    return alignment(read(spark, tables_dir, "documents"))
