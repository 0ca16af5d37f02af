"""Removal of passages that repeat across a corpus, by windows of three consecutive lines.

A line ends at a line feed or after a sentence. Within it, the words themselves
decide on further ends, about every seventh word, so that a passage falls into
the same pieces whatever stands before and after it. Every window of three pieces
that hold a word is hashed; a window seen before, in an earlier document or
earlier in the same one, marks its pieces, and all marked pieces go. One copy of
each piece always stays, since only later occurrences are marked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType
from xxhash import xxh64_intdigest

from kg_audit.llm.corpus import BLANKS, free_name, read, row_key, store

WINDOW_LINES = 3
REACH = 3  # a piece ends after a word whose hash is the smallest among so many words on either side
PORTION = 1 << 19  # characters cut at once: many short texts, yet little memory
ENDS = (BLANKS + ".").encode()
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so that the order of a window's pieces counts
IS_BLANK = np.isin(np.arange(256), list(BLANKS.encode()))
LETTERS = np.where(IS_BLANK, 0, np.random.default_rng(11).integers(1, 1 << 63, 256)).astype(np.uint64)
CLEANED = StructType().add("text", StringType()).add("n_lines", IntegerType())


def text_pieces(*texts: str | None) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The pieces of ``texts``, the line of each, and the number of each text's first piece.

    Joined, a text's pieces give it again. Only words of the same line decide where it
    is divided, so equal lines have equal pieces. Short texts are cut together, which
    finds the same pieces as one by one: a line feed stands between them, so that no
    line reaches into the next text.
    """
    encoded = [(text or "").encode() for text in texts]
    data = b"\n".join(encoded)
    letters = np.frombuffer(data, np.uint8)
    if not letters.size:
        return [], np.empty(0, np.int64), np.zeros(len(texts), np.int64)
    ends = letters == ord("\n")
    ends[1:] |= (letters[1:] == ord(" ")) & (letters[:-1] == ord("."))
    line_ends = np.flatnonzero(ends)
    blank = IS_BLANK[letters]
    words = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    if words.size > 2 * REACH + 1:
        word = np.add.reduceat(LETTERS[letters], words)
        pair = (word[1:] * MIX + word[:-1]) * MIX  # with the word before, so that common words don't decide alone
        pair = (pair ^ pair >> np.uint64(32)) * MIX
        middle = pair[REACH:-REACH]
        least = middle.copy()
        for k in range(2 * REACH + 1):
            np.minimum(least, pair[k : k + least.size], out=least)
        at = np.flatnonzero(middle == least) + REACH + 1
        first_line, last_line = (np.searchsorted(line_ends, words[at + k]) for k in (-REACH - 1, REACH))
        ends[words[at[first_line == last_line] + 1] - 1] = True
    ends[-1] = True
    stops = np.flatnonzero(ends) + 1
    starts = np.append(0, stops[:-1])
    first = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in encoded[:-1])]))
    line = np.searchsorted(line_ends, starts)
    stops[first[1:] - 1] -= 1  # the line feeds between texts belong to none
    return [data[a:b] for a, b in zip(starts.tolist(), stops.tolist())], line, first


def text_windows(*texts: str | None) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Of every piece of ``texts`` that holds a word: its hash without its end, its position and its text's number."""
    pieces, _, first = text_pieces(*texts)
    bare = [piece.strip(ENDS) for piece in pieces]
    at = np.flatnonzero(np.fromiter(map(len, bare), np.int64, len(bare)))
    text = np.searchsorted(first, at, "right") - 1
    return [xxh64_intdigest(piece) for piece in bare if piece], at - first[text], text


def _portions(texts: pd.Series) -> Iterator[pd.Series]:
    """``texts`` in order, several at once: up to ``PORTION`` characters and one text more, however long."""
    for _, some in texts.groupby(texts.fillna("").str.len().cumsum() // PORTION):
        yield some


@F.pandas_udf(CLEANED)
def _without(texts: pd.Series, marked: pd.Series) -> pd.DataFrame:
    """Each text without its marked pieces, and how many lines lost one; rows without marks are null and stay so."""
    cleaned = pd.DataFrame({"text": None, "n_lines": 0}, index=texts.index)
    for some in _portions(texts[marked.notna()]):
        pieces, line, first = text_pieces(*some)
        places = marked[some.index]
        gone = np.zeros(len(pieces), bool)
        gone[np.concatenate(places.to_list()) + np.repeat(first, places.str.len())] = True
        borders = [*first.tolist(), len(pieces)]
        kept = [b"".join(compress(pieces[a:b], ~gone[a:b])).decode() for a, b in pairwise(borders)]
        lines = np.flatnonzero(gone)[np.unique(line[gone], return_index=True)[1]]  # a lost piece of each line
        cleaned.loc[some.index, "text"] = kept
        cleaned.loc[some.index, "n_lines"] = np.histogram(lines, borders)[0]
    return cleaned


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per window: the document's id and hash, the window's hash, its first and last piece."""
    span = WINDOW_LINES - 1
    for batch in batches:
        for some in _portions(batch["text"]):
            hashes, at, text = text_windows(*some)
            whole = np.flatnonzero(text[span:] == text[: max(0, text.size - span)])
            hashes, mixed = np.array(hashes, np.uint64), np.zeros(whole.size, np.uint64)
            for k in range(WINDOW_LINES):
                mixed = mixed * MIX + hashes[whole + k]
            of = some.index[text[whole]]
            yield pd.DataFrame(
                {
                    "id": batch["id"].to_numpy()[of],
                    "hash": batch["hash"].to_numpy()[of],
                    "window": mixed.view(np.int64),
                    "start": at[whole].astype(np.int32),
                    "end": at[whole + span].astype(np.int32),
                }
            )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(key, pieces): per document the positions of the pieces that repeat an earlier passage.

    Windows are counted first, with partial counts per task, and only those of
    repeated ones go on. No window's occurrences are ever gathered: the first
    one is a minimum, and the others are found by joins. The small sides of the
    joins are stored, so that Spark can split a window that is very common.
    """
    seen = docs.select(row_key().alias("key"), "text").select("key.*", "text")
    seen = seen.mapInPandas(_windows, "id long, hash long, window long, start int, end int")
    repeated = store(seen.groupBy("window").count().filter("count > 1").select("window"), "repeated-windows")
    again = store(seen.join(repeated, "window"), "window-places")
    place = F.struct("id", "hash", "start")
    first = store(again.groupBy("window").agg(F.min(place).alias("first")), "first-places")
    later = again.join(first, "window").filter(place > F.col("first"))
    positions = F.array_distinct(F.flatten(F.collect_set(F.sequence("start", "end"))))
    return later.groupBy(F.struct("id", "hash").alias("key")).agg(positions.alias("pieces"))


def remove_repeated_lines(docs: DataFrame, removed: str | None = None) -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut out of ``text``; other columns are unchanged.

    With ``removed``, a column of that name says how many lines lost text. Every row
    stays, with an empty text if nothing is left of it; a null text stays null,
    and texts under three pieces are unchanged. Rows that repeat both id and
    text count as one document. Rows without an id come first.
    """
    key, pieces, clean = (free_name(docs, name) for name in ("document_key", "repeated_pieces", "clean_text"))
    found = repeated_lines(docs).select(F.col("key").alias(key), F.col("pieces").alias(pieces))
    marked = docs.withColumn(key, row_key()).join(found, key, "left")
    # Only texts that lose something go through Python.
    marked = marked.withColumn(clean, _without(F.when(F.col(pieces).isNotNull(), F.col("text")), F.col(pieces)))
    text = F.when(F.col(pieces).isNull(), F.col("text")).otherwise(F.col(f"{clean}.text")).alias("text")
    out = [text if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    if removed:
        out.append(F.coalesce(F.col(f"{clean}.n_lines"), F.lit(0)).alias(removed))
    return marked.select(*out)


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated passages, and how many lines lost text."""
    return remove_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"), removed="n_removed")
