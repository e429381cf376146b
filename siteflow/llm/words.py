"""Vectorised words, word hashes and word windows of Arrow text batches.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  These separators are single
bytes in UTF-8, so a whole Arrow batch is split and hashed in its own text
buffer with a few numpy passes, without a Python object per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Odd multipliers of the polynomial hashes (any odd 64-bit numbers serve).
BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
#: Text bytes hashed at once; longer batches are handled in slices of rows.
SLICE_BYTES = 8 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective 64-bit finaliser; each seed gives another function."""
    x = values ^ np.uint64((seed * 0xA0761D6478BD642F + 0x8EBC6AF09C88C6E3) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """The words of a slice of texts, in order.

    ``hashes``, ``begin`` and ``end`` (byte positions in ``data``) have one
    entry per word; the words of text ``i`` are ``first[i]:first[i + 1]``.
    """

    data: np.ndarray
    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """For each word, the text that holds it."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the row boundaries in them; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, lower: bool = False, apart: np.ndarray = _SPACE) -> Words:
    """Words of ``texts``; ``lower`` folds the letters A-Z before hashing.

    ``apart`` says for each of the 256 bytes whether it separates words.
    """
    data, bounds = text_bytes(texts)
    n = len(data)
    if lower:
        data = _LOWER[data]
    inside = np.ones(n + 2, dtype=bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = ~apart[data]
    change = inside[1:] != inside[:-1]
    edge = np.zeros(n + 1, dtype=bool)
    edge[bounds] = True
    # A text's boundary also ends a word that touches it on both sides.
    begin = np.flatnonzero((change | edge) & inside[1:])
    end = np.flatnonzero((change | edge) & inside[:-1])
    # The difference of two prefix sums is the word's polynomial hash times a
    # power of the base that depends on its position; scale all to one power.
    inverse = np.uint64(pow(int(BYTE_BASE), -1, 1 << 64))
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BYTE_BASE, n), out=total[1:])
    hashes = mix((total[end] - total[begin]) * powers(inverse, n + 1)[begin])
    return Words(data, hashes, begin, end, np.searchsorted(begin, bounds))


def row_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> list[tuple[int, int]]:
    """Row ranges of at most ``limit`` text bytes; a longer text stands alone."""
    _, bounds = text_bytes(texts)
    out, start = [], 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1)
        out.append((start, min(stop, len(texts))))
        start = out[-1][1]
    return out


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive entries that start at each entry.

    Windows that run over a text's end are included; callers mask them.  Built
    by doubling, so a window of 32 words takes five passes.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    result, done, block, length, left = None, 0, hashes, 1, size
    while left:
        if left & 1:
            part = block[done:done + n]
            result = part.copy() if result is None else result * _power(WORD_BASE, length) + part
            done += length
        left >>= 1
        if left:
            block = block[:-length] * _power(WORD_BASE, length) + block[length:]
            length *= 2
    return mix(result)


def _power(base: np.uint64, exponent: int) -> np.uint64:
    return np.uint64(pow(int(base), exponent, 1 << 64))
