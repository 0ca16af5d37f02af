"""Token ids of whole texts."""

from __future__ import annotations

import base64
import os
from functools import cache, cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.tiktoken"
SAME_VOCABULARY = "byte_bpe_50k.json"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKER = {"<|endoftext|>": 50256}  # a text that holds it gets this id there
END_OF_TEXT = 0  # id that closes every document


class Encoder:
    """Byte-level BPE with ids below 65,536. With ``plain``, a marker in a text is text like any other."""

    def __init__(self, folder: str, plain: bool = False):
        self.folder, self.plain = folder, plain
        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=MARKER
        )
        self.allowed = set() if plain else set(MARKER)

    @cached_property
    def patient(self) -> Tokenizer:
        """The same vocabulary in the slower library, whose pattern search has no depth limit."""
        tokenizer = Tokenizer.from_file(os.path.join(self.folder, SAME_VOCABULARY))
        tokenizer.encode_special_tokens = self.plain
        return tokenizer

    def tokens(self, text: str) -> list[int]:
        """The ids of ``text`` alone."""
        try:
            return self.encoding.encode(text, allowed_special=self.allowed, disallowed_special=())
        except ValueError:  # a run of blanks too long for the fast library's pattern search
            return self.patient.encode(text, add_special_tokens=False).ids

    def ids(self, text: str | None) -> np.ndarray:
        """The text's ids and the closing one; a null text is empty."""
        return np.array([*self.tokens(text or ""), END_OF_TEXT], np.uint16)


@cache
def encoder(folder: str, plain: bool = False) -> Encoder:
    """One encoder per process, folder and use of markers."""
    return Encoder(folder, plain)


def tokenizer_dir() -> str:
    """The folder of vocabulary files that the environment names."""
    return os.environ["TOKENIZER_DIR"]
