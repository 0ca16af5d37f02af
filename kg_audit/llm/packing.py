"""Packing documents into training sequences with the sum-of-squares rule.

Every task keeps an array with the number of unfinished sequences at each fill
level. A piece goes where the sum of the squared counts grows least, which
keeps the levels even and leaves few sequences unfinished. What is still
unfinished at the end of a task is poured together, cutting pieces where a
sequence is full; the last tokens go into sequences of power-of-two lengths,
which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kg_audit.llm.corpus import read
from kg_audit.llm.tokens import encoder, tokenizer_dir

SEQUENCE_TOKENS = 1024  # a power of two
ROWS_PER_BATCH = 2000
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# A piece before it is placed: doc_id, start, its ids, the document's tokens.
Piece = tuple[object, int, np.ndarray, int]


class Packer:
    """Places pieces of up to ``size`` tokens; ``rows`` holds those whose sequence is finished."""

    def __init__(self, size: int, first_sequence: int):
        self.size = size
        self.next = first_sequence
        self.levels = np.zeros(size + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(size + 1)]
        self.rows: list[tuple] = []

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        """Cuts whole sequences from the front of a document and places the rest."""
        full = len(ids) - len(ids) % self.size
        for start in range(0, full, self.size):
            self.finish([(doc_id, start, ids[start : start + self.size], len(ids))])
        if full < len(ids):
            self.place((doc_id, full, ids[full:], len(ids)))

    def place(self, piece: Piece) -> None:
        length = len(piece[2])
        # Moving a sequence from level h to h + length changes the squares by this much.
        counts = self.levels[: self.size - length + 1]
        change = 2 * self.levels[length:] - 2 * counts + 2
        change[-1] = 1 - 2 * counts[-1]  # a full sequence leaves the array
        usable = counts > 0
        change[0], usable[0] = (2 * self.levels[length] + 1 if length < self.size else 0), True
        fitting = np.flatnonzero(usable)
        best = fitting[::-1][np.argmin(change[fitting[::-1]])]  # of equals, the fullest
        held = self.open[best].pop() if best else []
        self.levels[best] -= bool(best)
        held.append(piece)
        if best + length == self.size:
            self.finish(held)
        else:
            self.open[best + length].append(held)
            self.levels[best + length] += 1

    def finish(self, held: list[Piece]) -> None:
        offset = 0
        for doc_id, start, ids, total in held:
            self.rows.append((doc_id, start, len(ids), total, self.next, offset, ids.astype("<u4").tobytes()))
            offset += len(ids)
        self.next += 1

    def close(self) -> None:
        """Pours the unfinished sequences together into full ones and a few of power-of-two lengths."""
        rest = [piece for level in reversed(self.open) for held in level for piece in held]
        left = sum(len(ids) for _, _, ids, _ in rest)
        held, room = [], min(self.size, 1 << max(left, 1).bit_length() - 1)
        for doc_id, start, ids, total in rest:
            while len(ids):
                part, ids = ids[:room], ids[room:]
                held.append((doc_id, start, part, total))
                start, room, left = start + len(part), room - len(part), left - len(part)
                if not room:
                    self.finish(held)
                    held, room = [], min(self.size, 1 << max(left, 1).bit_length() - 1)


def _pack(folder: str, size: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(folder).ids
        packer = Packer(size, TaskContext.get().partitionId() << 40)
        names = [field.split()[0] for field in PIECES.split(", ")]

        def rows() -> pd.DataFrame:
            done, packer.rows = pd.DataFrame(packer.rows, columns=names), []
            return done.astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                packer.add(doc_id, encode(text))
                if len(packer.rows) >= ROWS_PER_BATCH:
                    yield rows()
        packer.close()
        yield rows()

    return pack


def pack_documents(docs: DataFrame, folder: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all documents, with their place in a sequence and their ids (little-endian, 32 bits each).

    One row per piece; every id of a document lies in exactly one. A null or
    empty text is the closing id alone, and repeated rows are packed each.
    Sequences are filled within a task, so nothing is shuffled and a lost task
    is redone alone; sequence numbers are unique but have gaps.
    """
    ids = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(ids, "text").mapInPandas(_pack(folder or tokenizer_dir(), size), PIECES)


def piece_digests(docs: DataFrame) -> DataFrame:
    """The pieces of ``docs`` with a checksum in place of their ids."""
    return pack_documents(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return piece_digests(read(spark, tables_dir, "documents"))
