"""Counting tokens of texts of any length with a byte-level BPE vocabulary.

A huge text is encoded in overlapping chunks with offsets. Where two chunks
meet, both encodings are read only up to a boundary that is proven stable: a
token starts there in both, and it is a space after a printable ASCII
character. No piece the tokenizer splits texts into, and no special string,
has a space after such a character, so the split there is the same whatever
surrounds it. If an overlap has no such boundary, it is widened.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushlake.llm.bpe import byte_characters

# How byte-level vocabularies of this kind split a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space, of which the tokenizer's pattern can't match very long runs.
BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
CHUNK = 60_000
OVERLAP = 500


class TokenCounter:
    """Counts tokens as the vocabulary's own tokenizer does, special strings included."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {token: i for token, i in ranks.items() if i not in special.values()}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self.special = tuple(special)
        self.width = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=np.int64)
        for token, i in ranks.items():
            self.width[i] = len(token)
        for text, i in special.items():
            self.width[i] = len(text.encode())
        self.chunk, self.overlap = chunk, overlap

    def encode(self, text: str) -> list[int]:
        """The text's tokens.

        A long run of white space is one piece, without its last character if
        more text follows, which then belongs to the next piece or is its own.
        """
        out, at = [], 0
        for run in BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))
            out += self._encode_part(text[at : run.start()])
            out += self.encoding._encode_single_piece(text[run.start() : end])
            at = end
        return out + self._encode_part(text[at:])

    def _encode_part(self, text: str) -> list[int]:
        if any(s in text for s in self.special):
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)

    def _starts(self, text: str) -> np.ndarray:
        """Byte offsets of the tokens of a chunk, and its end."""
        return np.r_[0, np.cumsum(self.width[self.encode(text)])]

    def _stable(self, text: str) -> np.ndarray:
        """Byte offsets of spaces after printable ASCII characters."""
        data = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
        return 1 + np.flatnonzero((data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F))

    def count(self, text: str | None) -> int:
        text = text or ""
        if len(text) <= self.chunk:
            return len(self.encode(text))
        total, begin, end = 0, 0, self.chunk
        starts = self._starts(text[:end])
        skip = 0  # bytes at the chunk's start that the chunk before has counted
        overlap = self.overlap
        while end < len(text):
            overlap = min(overlap, end - begin)
            next_begin, next_end = end - overlap, end - overlap + max(self.chunk, 2 * overlap)
            shift = len(text[begin:next_begin].encode("utf-8"))
            following = self._starts(text[next_begin:next_end])
            shared = np.intersect1d(np.intersect1d(starts - shift, following), self._stable(text[next_begin:end]))
            shared = shared[shared + shift > skip]
            if len(shared):
                cut = int(shared[len(shared) // 2])
                total += int(np.count_nonzero((starts[:-1] >= skip) & (starts[:-1] < cut + shift)))
                begin, end, starts, skip, overlap = next_begin, next_end, following, cut, self.overlap
            elif overlap < end - begin:
                overlap *= 2
            else:  # no boundary in the whole chunk: take more text into it
                end = min(len(text), begin + 2 * (end - begin))
                starts, overlap = self._starts(text[begin:end]), self.overlap
        return total + int(np.count_nonzero(starts[:-1] >= skip))


_LOADED: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: str, column: str = "n_tokens") -> DataFrame:
    """`docs` with the number of tokens of `text` in `column`, replaced if it exists.

    `vocabulary` is a path that every executor can read. Null and empty texts
    have 0 tokens. Memory follows the chunk, not the text's token list.
    """

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if vocabulary not in _LOADED:
            _LOADED[vocabulary] = TokenCounter(vocabulary)
        for batch in texts:
            yield pd.Series([_LOADED[vocabulary].count(text) for text in batch], dtype="int64")

    return docs.withColumn(column, count("text"))
