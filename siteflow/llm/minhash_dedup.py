"""Near copies found with fast similarity sketching.

A sketch has a fixed number of bins.  In each round every shingle of a document
is hashed into a bin, which the smallest hash takes; bins taken in an earlier
round keep their value.  Large sets fill all bins in one or two rounds.  Should
some be left after as many rounds as there are bins, each further round fills one
of them from all shingles, so that every bin of every non-empty set is filled.
Two sets agree in a bin with a probability equal to their similarity.

Bins are joined into bands, and documents that agree in a whole band are compared
on their full sets.  At a similarity of 0.85, two documents agree in none of 40
bands of 6 bins once in a hundred million pairs.

Odd rows: texts that are null or without words have an empty set and link with
nothing.  Rows with a null id take part under the smallest id of their group;
without one, their component is null.  Repeated rows are copies of each other.
An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.llm.common import read_documents
from siteflow.llm.similar_sets import grouped_rows, named_groups
from siteflow.llm.words import mix

BANDS = 40
ROWS = 6


def fast_sketches(values: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """Sketches of non-empty sets, one row each; equal entries mean that sets agree in a bin."""
    n = len(first) - 1
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full((n, bins), empty)
    flat = out.reshape(-1)
    owner = np.repeat(np.arange(n), np.diff(first))
    for turn in range(2 * bins):
        if not len(values):
            break
        hashes = mix(values, 1000 + turn)
        # The upper half chooses the bin, the lower half competes for it; the
        # round comes first, so that later rounds only fill what is empty.
        place = (hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32) if turn < bins else np.uint64(turn - bins)
        np.minimum.at(flat, owner * bins + np.asarray(place).astype(np.int64), (hashes & np.uint64(0xFFFFFFFF)) | np.uint64(turn << 32))
        unfilled = np.zeros(n, dtype=bool)
        open_sets = np.unique(owner)
        unfilled[open_sets] = (out[open_sets] == empty).any(axis=1)
        left = unfilled[owner]
        if not left.all():
            values, owner = values[left], owner[left]
    return out


def band_signatures(values: np.ndarray, first: np.ndarray) -> list:
    """One signature for each band of each set; None for an empty set."""
    filled = np.flatnonzero(np.diff(first))
    bins = fast_sketches(values, np.append(first[filled], first[-1]), BANDS * ROWS).reshape(-1, BANDS, ROWS)
    signature = np.arange(BANDS, dtype=np.uint64)[None, :] * np.ones((len(bins), 1), dtype=np.uint64)
    for row in range(ROWS):
        signature = mix(signature * np.uint64(31) + bins[:, :, row], 4)
    out: list = [None] * (len(first) - 1)
    for at, own in zip(filled.tolist(), signature.view(np.int64)):
        out[at] = own
    return out


def near_copies(docs: DataFrame, percent: int = 85, shingle: int = 3) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): n_shingles, component_id and kept.

    Two rows link when their shingle sets' Jaccard similarity is at least
    ``percent`` hundredths (85 or more).  The component is named by its smallest
    document id, which is the one to keep.
    """
    if percent < 85:
        raise ValueError("the bands are made for similarities of 85 hundredths or more")
    found = named_groups(grouped_rows(docs, percent, shingle, band_signatures, "minhash_dedup"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it stays."""
    return near_copies(read_documents(spark, base_dir))
