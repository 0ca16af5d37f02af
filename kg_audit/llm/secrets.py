"""Secrets in texts: keyword search first, exact patterns only at its hits, then checksums.

One Aho-Corasick pass finds every keyword that can begin a secret. The pattern
of its kind is tried at that place alone, so the costly patterns never run over
ordinary text. Issued tokens that carry a checksum are reported only if it holds.
Long hexadecimal runs have no keyword; a plain run search finds them.
"""

from __future__ import annotations

import re
from functools import cache
from zlib import crc32

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from kg_audit.llm.corpus import read

# In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "checked")
BASE_KINDS = KINDS[:3]
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
PATTERNS = {
    "assign": re.compile(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
    ),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "checked": re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
}
HEX_RUN = re.compile("[0-9a-f]{24,}")
BASE_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPANS = ArrayType(
    StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
)


def checksum(body: str) -> str:
    """The six base-62 digits that end a checked token: the CRC-32 of its body."""
    value, digits = crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE_62[digit] + digits
    return digits


def is_secret(kind: str, match: re.Match) -> bool:
    """Whether a match is long enough or, for issued tokens, its checksum holds."""
    if kind == "assign":
        return len(match[1]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    return checksum(match[1]) == match[2]


@cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, place of the kind in ``KINDS``, end) of every secret, in order; spans of one kind don't overlap."""
    if not text:
        return []
    spans = [(m.start(), KINDS.index("hex"), m.end()) for m in HEX_RUN.finditer(text)]
    done = dict.fromkeys(KEYWORDS, 0)
    low = text.replace("İ", "I").lower()  # the one letter that gets longer in lower case
    for last, (kind, length) in _keywords().iter(low):
        start = last - length + 1
        if start >= done[kind] and (match := PATTERNS[kind].match(text, start)):
            done[kind] = match.end()
            if is_secret(kind, match):
                spans.append((start, KINDS.index(kind), match.end()))
    return sorted(spans)


@F.pandas_udf(SPANS)
def _spans(texts: pd.Series) -> pd.Series:
    return pd.Series(
        [[{"kind": KINDS[k], "start": start, "end": end} for start, k, end in find_secrets(t)] for t in texts], dtype=object
    )


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end in characters) of every row of ``docs``.

    A null or empty text has no spans; repeated rows are reported each.
    """
    return docs.select("doc_id", _spans("text").alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of secrets of each kind, where they are, and a digest of the places."""
    found = scan_secrets(read(spark, tables_dir, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
