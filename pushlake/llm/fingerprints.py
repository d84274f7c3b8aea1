"""Fingerprints of texts that stay alike when parts of a text change.

Every window of 12 bytes is ranked by how rare its entropy is in the corpus.
Windows that are the rarest of their surroundings are the text's features; they
go into a chain of Bloom filters, a new one after every 240 features. Two texts
are as alike as the bits their filters share beyond what chance gives. A text
without such a window, being shorter or all alike, has itself as its feature.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushlake.llm.shingles import mix

WINDOW = 12
REACH = 8
LEVELS = 1000
# Windows below this entropy are runs of few characters, which unrelated texts share.
LEAST_LEVEL = 400
FILTER_BITS = 2048
FEATURES_PER_FILTER = 240
HASHES = 3
PIECE = 1 << 18
NO_RANK = np.uint16(65535)

_COUNTS = np.arange(WINDOW + 1)
_TERMS = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 2**16).astype(np.int64)
_GAINS = np.append(np.diff(_TERMS), 0)
_FACTORS = mix(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of every window of `data`, from 0 to `LEVELS`."""
    n = len(data) - WINDOW + 1
    if n < 1:
        return np.empty(0, dtype=np.int64)
    ahead, behind = np.zeros(len(data), dtype=np.uint8), np.zeros(len(data), dtype=np.uint8)
    for lag in range(1, WINDOW):
        same = (data[:-lag] == data[lag:]).view(np.uint8)
        ahead[:-lag] += same
        behind[lag:] += same
    sums = np.empty(n, dtype=np.int64)
    sums[0] = _TERMS[np.bincount(data[:WINDOW])].sum()
    np.cumsum(_GAINS[behind[WINDOW:]] - _GAINS[ahead[: n - 1]], out=sums[1:])
    sums[1:] += sums[0]
    return LEVELS - (LEVELS * sums) // _TERMS[WINDOW]


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Positions of texts, their bytes in a row and where each begins; many short texts at a time."""
    members, parts, size = [], [], 0
    for i, text in enumerate(texts):
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
        members.append(i)
        parts.append(data)
        size += len(data)
        if size >= PIECE or i == len(texts) - 1:
            starts = np.cumsum([0, *map(len, parts)])
            yield members, np.concatenate(parts), starts
            members, parts, size = [], [], 0


def _own_windows(starts: np.ndarray, n: int) -> np.ndarray:
    """Whether each window lies within one text."""
    own = np.ones(n, dtype=bool)
    for end in starts[1:-1].tolist():
        own[max(0, end - WINDOW + 1) : end] = False
    return own


def entropy_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """A rank per entropy level, the rarest among all windows of `docs` first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(LEVELS + 1, dtype=np.int64)
        for batch in batches:
            for _, data, starts in _pieces(batch["text"].tolist()):
                levels = entropy_levels(data)
                counts += np.bincount(levels[_own_windows(starts, len(levels))], minlength=LEVELS + 1)
        yield pd.DataFrame({"level": np.flatnonzero(counts), "n": counts[counts > 0]})

    found = docs.select(F.col(text).alias("text")).mapInPandas(run, "level int, n long").groupBy("level").agg(F.sum("n").alias("n"))
    counts = np.zeros(LEVELS + 1, dtype=np.int64)
    for row in found.collect():  # at most one row per level
        counts[row["level"]] = row["n"]
    ranks = np.empty(LEVELS + 1, dtype=np.uint16)
    ranks[np.lexsort((np.arange(LEVELS + 1), counts))] = np.arange(LEVELS + 1)
    ranks[:LEAST_LEVEL] = NO_RANK
    return ranks


def _features(data: np.ndarray, starts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Positions of windows that are the rarest within `REACH` on either side, the first of equals."""
    levels = entropy_levels(data)
    n = len(levels)
    rank = np.full(n + 2 * REACH, NO_RANK)
    rank[REACH : REACH + n] = np.where(_own_windows(starts, n), ranks[levels], NO_RANK)
    lowest, width = rank, 1
    while width < REACH:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    own = rank[REACH : REACH + n]
    return np.flatnonzero((own < lowest[:n]) & (own <= lowest[REACH + 1 : REACH + 1 + n]) & (own < NO_RANK))


def _filters(features: np.ndarray) -> np.ndarray:
    """The chain of Bloom filters of hashed features, a row of bytes each."""
    bits = np.zeros((max(1, -(-len(features) // FEATURES_PER_FILTER)), FILTER_BITS), dtype=bool)
    row = np.arange(len(features)) // FEATURES_PER_FILTER
    for i in range(HASHES):
        bits[row, (features >> np.uint64(11 * i)).astype(np.int64) % FILTER_BITS] = True
    return np.packbits(bits, axis=1)


def fingerprint_texts(texts: list[str | None], ranks: np.ndarray) -> list[str]:
    """A fingerprint per text: its filters in base64. Equal texts have equal fingerprints."""
    out = []
    for members, data, starts in _pieces(texts):
        at = _features(data, starts, ranks)
        windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[at] if len(at) else np.empty((0, WINDOW), np.uint8)
        hashed = mix(((windows.astype(np.uint64) + np.uint64(1)) * _FACTORS).sum(axis=1, dtype=np.uint64))
        bounds = np.searchsorted(at, starts)
        for i in range(len(members)):
            own = hashed[bounds[i] : bounds[i + 1]]
            if not len(own):
                whole = hashlib.blake2b(data[starts[i] : starts[i + 1]].tobytes(), digest_size=8).digest()
                own = np.frombuffer(whole, dtype=np.uint64)
            out.append(base64.b64encode(_filters(own).tobytes()).decode("ascii"))
    return out


def _found_in(a: np.ndarray, b: np.ndarray) -> float:
    """How much of each filter of one chain its best match in another has, beyond chance."""
    ones_b = np.bitwise_count(b).sum(axis=1).astype(np.float64)
    best = []
    for row in a:
        ones = float(np.bitwise_count(row).sum())
        most, chance = np.minimum(ones, ones_b), ones * ones_b / FILTER_BITS
        shared = np.bitwise_count(row & b).sum(axis=1)
        best.append((ones, float(np.max((shared - chance) / np.maximum(most - chance, 1)))))
    return float(np.clip(sum(o * s for o, s in best) / max(sum(o for o, _ in best), 1), 0, 1))


def _likeness(left: str | None, right: str | None) -> float | None:
    """The shorter chain is looked for in the longer one; equally long ones in each other."""
    if left is None or right is None:
        return None
    if left == right:
        return 1.0
    a, b = (np.frombuffer(base64.b64decode(x), dtype=np.uint64).reshape(-1, FILTER_BITS // 64) for x in (left, right))
    if len(a) == len(b):
        return (_found_in(a, b) + _found_in(b, a)) / 2
    return _found_in(a, b) if len(a) < len(b) else _found_in(b, a)


def fingerprint(text: Column, ranks: np.ndarray) -> Column:
    """The fingerprint of a text column. Null counts as an empty text; equal texts have equal ones."""

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprint_texts(texts.tolist(), ranks), dtype=object)

    return run(text)


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 (no more than by chance) to 1; null if one is null."""

    @F.pandas_udf("double")
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_likeness(x, y) for x, y in zip(a, b)], dtype="float64")

    return run(left, right)
