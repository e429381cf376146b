"""N-gram Jaccard join with PartEnum signatures, and its connected groups.

The domain of shingle hashes is partitioned, and each document describes every
part by a few minimum hashes.  Subsets that leave out one of a part's minima
are enumerated as signatures.  Two sets of similarity 0.75 agree on such a
subset in a given part with probability 0.63, so with 16 independent parts they
miss each other once in ten million pairs.  Sets that share a signature are then
compared exactly.

Odd rows: texts that are null or without words have an empty set and link with
nothing.  Rows with a null id take part under the smallest id of their group;
without one, their component is null.  Repeated rows are copies of each other;
different texts under one id are compared, and stay or go, one by one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.llm.common import read_documents, text_key
from siteflow.llm.similar_sets import grouped_rows, named_groups
from siteflow.llm.words import mix

PARTS = 16
MINIMA = 5
#: Sets up to SMALL describe every part by all their shingles; from LARGE on a
#: part sees its own.  Similar sets always lie in one of the two size bands.
LARGE, SMALL = 64, 86


def signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Signatures of non-empty sets, one row each; 0 where a part is empty."""
    n = len(first) - 1
    part = (mix(values, 11) % np.uint64(PARTS)).astype(np.int64)
    key = np.repeat(np.arange(n), np.diff(first)) * PARTS + part
    order = np.argsort(key, kind="stable")
    cells, begin = np.unique(key[order], return_index=True)
    out = []
    for minima in range(MINIMA):
        least = np.zeros(n * PARTS, dtype=np.uint64)
        if len(cells):
            least[cells] = np.minimum.reduceat(mix(values, 20 + minima)[order], begin)
        out.append(least.reshape(n, PARTS))
    return _subsets(np.stack(out, axis=2), 0)


def small_signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """As ``signatures``, with all shingles in every part."""
    least = [np.minimum.reduceat(mix(values, 100 + k), first[:-1]) for k in range(PARTS * MINIMA)]
    return _subsets(np.stack(least, axis=1).reshape(-1, PARTS, MINIMA), 1)


def _subsets(minima: np.ndarray, band: int) -> np.ndarray:
    """Hashes of all ways to leave out one of each part's minima."""
    out = np.zeros(minima.shape, dtype=np.uint64)
    for left_out in range(MINIMA):
        total = np.full(minima.shape[:2], np.uint64(band * MINIMA + left_out))
        for k in range(MINIMA):
            if k != left_out:
                total = mix(total * np.uint64(31) + minima[:, :, k])
        out[:, :, left_out] = mix(total + np.arange(PARTS, dtype=np.uint64)[None, :], 2)
    out[minima.max(axis=2) == 0] = 0
    return out.reshape(len(minima), -1)


def part_signatures(values: np.ndarray, first: np.ndarray) -> list:
    """Signatures of each set in the size bands it lies in; None for an empty set."""
    n = np.diff(first)
    signed: list = [None] * len(n)
    for chosen, make in ((n >= LARGE, signatures), ((n > 0) & (n < SMALL), small_signatures)):
        rows = np.flatnonzero(chosen)
        if len(rows):
            own = np.concatenate([[0], np.cumsum(n[rows])])
            for row, some in zip(rows, make(values[np.repeat(chosen, n)], own).view(np.int64)):
                some = some[some != 0]
                signed[row] = some if signed[row] is None else np.concatenate([signed[row], some])
    return signed


def jaccard_rows(docs: DataFrame, percent: int, shingle: int) -> DataFrame:
    """doc_id, key, n_shingles and component of every row."""
    if percent < 75:
        raise ValueError("the signatures are made for similarities of 75 hundredths or more")
    return grouped_rows(docs, percent, shingle, part_signatures, "jaccard_join")


def similar_groups(docs: DataFrame, percent: int = 75, shingle: int = 5) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): n_shingles and component_id.

    Two rows link when their shingle sets' Jaccard similarity is at least
    ``percent`` hundredths (75 or more); the component is named by its smallest
    document id.
    """
    return named_groups(jaccard_rows(docs, percent, shingle).drop("key"))


def drop_near_duplicates(docs: DataFrame, percent: int = 75, shingle: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    A row without an id stays only if its whole group has none.  Texts without
    words all stay.  Rows that repeat both id and text are one document.
    """
    blank = [F.when(F.col("n_shingles") == 0, F.col(name)).alias(f"blank_{name}") for name in ("doc_id", "key")]
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("least")
    stay = jaccard_rows(docs, percent, shingle).groupBy("component", *blank).agg(least).select(F.struct("least.doc_id", "least.key").alias("row"))
    rows = docs.select(F.struct("*").alias("document"), F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("key")).alias("row"))
    return rows.join(stay, "row", "left_semi").dropDuplicates(["row"]).select("document.*")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_groups(read_documents(spark, base_dir))
