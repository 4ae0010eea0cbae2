"""Byte-level BPE ids of whole texts, with ids of frequent words kept per process."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import cache

import tiktoken

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# The tokenizer always starts a new word at a single space between two visible
# characters, so the ids of the parts, joined, are the ids of the whole text.
WORD_START = re.compile(r"(?<=\S) (?=\S)")

# The vocabulary's special token: this literal is one id wherever it stands in a text.
SPECIAL_LITERAL, SPECIAL_ID = "<|endoftext|>", 50256

# Words whose ids a process keeps (about 40 MB); further words are encoded every time.
KEPT_WORDS = 200_000
KEPT_WORD_LENGTH = 40


class _WordIds(dict):
    """Ids (little-endian, 4 bytes each) of a word with a space before it."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encoding.encode_ordinary(" " + word)).tobytes()
        if len(self) < KEPT_WORDS and len(word) <= KEPT_WORD_LENGTH:
            self[word] = ids
        return ids


class Encoder:
    """``encode(text)`` gives the ids of a text as little-endian unsigned 32-bit numbers."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={})
        self.words = _WordIds(self.encoding)

    def encode(self, text: str) -> bytes:
        return array("I", [SPECIAL_ID]).tobytes().join(map(self._encode_plain, text.split(SPECIAL_LITERAL)))

    def _encode_plain(self, text: str) -> bytes:
        single_gaps = len(" ".join(text.split())) == len(text)  # no two characters of white space in a row
        first, *rest = text.split(" ") if single_gaps else WORD_START.split(text)
        return (array("I", self.encoding.encode_ordinary(first)).tobytes()
                + b"".join(map(self.words.__getitem__, rest)))


@cache
def encoder(ranks_path: str) -> Encoder:
    """One encoder per process and vocabulary."""
    return Encoder(ranks_path)


def default_ranks_path() -> str:
    """The byte-level vocabulary of the folder that ``TOKENIZER_DIR`` names (the same on every machine)."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
