"""Encoding texts with a word-level BPE vocabulary, and decoding them again.

The vocabulary file is the JSON of a public tokenizer: BPE merges over bytes,
with an end-of-word mark, after Unicode composition and lower-casing. A word's
merges run once: a priority queue holds the ranks of neighbouring pairs of a
doubly linked list of symbols, and entries whose symbols have changed since are
skipped. Texts repeat most of their words, so tasks remember recent ones.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHED_WORDS = 200_000

# Contractions, runs of letters, single digits and runs of anything else but white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
# The same for texts of ASCII and Latin letters only, for which Python's own classes agree.
LATIN_WORDS = r"'(?:[stmd]|re|ve|ll)|[^\W\d_]+|\d|(?:[^\w\s]|_)+"
NOT_LATIN = r"[^\t\n\r -~À-ÖØ-öø-ɏ]"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the rest for those from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.strings = {i: s for s, i in self.vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings.update({i: s for s, i in self.special.items()})
        self.merges = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[self.vocab[left], self.vocab[right]] = rank, self.vocab[left + right]
        self.bytes = byte_characters()
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words, self.latin_words, self.not_latin = regex.compile(WORDS), re.compile(LATIN_WORDS), re.compile(NOT_LATIN)
        self.known: dict[str, tuple[int, ...]] = {}

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Token ids of one word, by merging neighbouring symbols in order of rank."""
        characters = [self.bytes[b] for b in word.encode("utf-8")]
        characters[-1] += self.end
        symbols: list[int | None] = [self.vocab[c] for c in characters]
        n = len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        merges, queue = self.merges, []
        for i in range(n - 1):
            if found := merges.get((symbols[i], symbols[i + 1])):
                queue.append((found[0], i, found[1], symbols[i], symbols[i + 1]))
        heapq.heapify(queue)
        while queue:
            _, i, merged, left, right = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue  # stale: one of the two has been merged since
            symbols[i], symbols[j] = merged, None
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if found := merges.get((merged, symbols[k])):
                    heapq.heappush(queue, (found[0], i, found[1], merged, symbols[k]))
            if (h := before[i]) >= 0 and (found := merges.get((symbols[h], merged))):
                heapq.heappush(queue, (found[0], h, found[1], symbols[h], merged))
        return tuple(s for s in symbols if s is not None)

    def _normal(self, text: str) -> str:
        if not text.isascii():
            # Lower-cased character by character: a capital sigma never becomes a final one.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    def encode(self, text: str) -> list[int]:
        """Token ids of a text. Special strings inside it become their own tokens."""
        out: list[int] = []
        pieces = self.split_special.split(text) if self.split_special and "<|" in text else [text]
        known = self.known
        for piece in pieces:
            if piece in self.special:
                out.append(self.special[piece])
                continue
            piece = self._normal(piece)
            words = (self.words if self.not_latin.search(piece) else self.latin_words).findall(piece)
            for word in words:
                ids = known.get(word)
                if ids is None:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    ids = known[word] = self.encode_word(word)
                out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's strings for the ids, special tokens too, with a space between."""
        return " ".join(map(self.strings.__getitem__, ids))


def encode_documents(
    docs: DataFrame, vocabulary: str, keep: tuple[str, ...] = ("doc_id",), digest: bool = False
) -> DataFrame:
    """The `keep` columns of every row of `docs` with `n_tokens`, `token_ids` and `decoded`, the text they decode to.

    With `digest`, `decoded_sha256` takes the place of `decoded`, so that no
    more than one decoded text is held at a time.

    `token_ids` holds little-endian unsigned 32-bit integers, as training jobs
    map them from disk. `vocabulary` is a path that every executor can read. A
    null text is encoded as an empty one: no tokens. Repeated rows keep a row
    each. `keep` must not name the three added columns.
    """

    columns = {"n_tokens": "long", "token_ids": "binary", "decoded_sha256" if digest else "decoded": "string"}

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in columns.items()))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # The vocabulary and its known words go with the task; Python workers outlive it.
        bpe = WordBpe(vocabulary)
        for texts in batches:
            rows = []
            for text in texts:  # lists of ids take much more memory than their bytes
                ids = bpe.encode(text or "")
                decoded = bpe.decode(ids)
                if digest:
                    decoded = hashlib.sha256(decoded.encode("utf-8")).hexdigest()
                rows.append((len(ids), np.array(ids, dtype="<u4").tobytes(), decoded))
            yield pd.DataFrame(rows, columns=list(columns))

    return docs.select(*keep, run("text").alias("__encoded")).select(*keep, "__encoded.*")
