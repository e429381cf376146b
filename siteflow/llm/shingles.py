"""Shingle sets of Arrow text batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from siteflow.llm.words import mix, split_words, windows


def shingle_sets(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and where each text's begin.

    A shingle is ``size`` consecutive words, A-Z folded; a shorter text has its
    whole word sequence as its one shingle, a text without words none.
    """
    words = split_words(texts, lower=True)
    rows, counts = words.rows(), words.counts
    hashes = windows(words.hashes, size)
    whole = rows[size - 1:] == rows[:len(hashes)] if len(hashes) else np.zeros(0, dtype=bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    own = [mix(np.bitwise_xor.reduce(mix(words.hashes[a:b] + np.arange(b - a, dtype=np.uint64), 5), keepdims=True), int(b - a)) for a, b in zip(words.first[short], words.first[short + 1])]
    row = np.concatenate([rows[:len(hashes)][whole], short])
    value = np.concatenate([hashes[whole], *own]) if own else hashes[whole]
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return value[new], np.searchsorted(row[new], np.arange(len(texts) + 1))
