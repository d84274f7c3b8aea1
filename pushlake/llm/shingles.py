"""Word shingles of texts as sorted arrays of 64-bit hashes, computed with numpy.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; ASCII letters are lower-cased, nothing else is.
"""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0x2545F4914F6CDD1D
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _byte_codes() -> np.ndarray:
    """A random-looking 64-bit code per byte; capital ASCII letters share those of small ones."""
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = _byte_codes()


class _Powers:
    """Powers of an odd multiplier and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < length:
            size = max(length, 2 * len(self.up), 1 << 16)
            inverse = pow(_STEP, -1, 1 << 64)
            grown = []
            for base in (_STEP, inverse):
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                grown.append(np.multiply.accumulate(factors))
            self.up, self.down = grown
        return self.up, self.down


_POWERS = _Powers()


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash per word, in text order."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words.

    A text with fewer words has one shingle, its whole word sequence; one
    without words (or a null text) has none.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(size, len(words))
    out = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for offset in range(width):
        out = mix(out + words[offset : len(words) - width + 1 + offset])
    out.sort()
    keep = np.ones(len(out), dtype=bool)
    np.not_equal(out[1:], out[:-1], out=keep[1:])
    return out[keep]
