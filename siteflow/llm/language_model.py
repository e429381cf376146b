"""Stupid-backoff scores of texts under a word n-gram model of the corpus.

The model counts n-grams of up to ``ORDER`` words (A-Z folded) over all
documents.  Documents are dealt into blocks of bounded size.  A block sends each
of its distinct n-grams once, with its count; the counts are summed partitioned
by n-gram hash, and each block gets back the totals of its own n-grams, from
which it scores its documents.  So no table is broadcast, a frequent n-gram is
one entry per block, and what is shuffled follows the distinct n-grams of the
blocks.  N-grams travel as packed arrays, a row for each pair of a block and a
hash range.

The score of a word after its context is the share of the context's occurrences
that go on with it, if that n-gram was counted at all, and 0.4 times the score
with a context shorter by one word otherwise.  A word that was never counted is
taken as seen once.

Odd rows: texts that are null or have no words get a null score.  Rows that
repeat a document id are scored one by one.  An empty table gives no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.llm.common import read_documents, text_key
from siteflow.llm.words import row_slices, split_words, windows

ORDER = 3
BACKOFF = 0.4
#: Text bytes of a block of documents.
BLOCK_BYTES = 16 << 20
#: Bits of an n-gram's hash; sorted hashes of a block then differ by numbers of five bytes.
HASH_BITS = 56


def pack(values: np.ndarray) -> bytes:
    """64-bit ``values``, compressed with all first bytes before all second ones."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(pa.py_buffer(planes), codec="zstd", asbytes=True)


def unpack(content: bytes) -> np.ndarray:
    """The values of ``pack`` as unsigned numbers."""
    planes = pa.decompress(content[8:], 8 * int.from_bytes(content[:8], "little"), codec="zstd")
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def block_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and place in its text of every word, and the number of words of each text."""
    hashes, counts = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for start, stop in row_slices(texts, 1 << 20):
        words = split_words(texts[start:stop], lower=True)
        hashes.append(words.hashes)
        counts.append(words.counts)
    sizes = np.concatenate(counts)
    return np.concatenate(hashes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes), sizes


def ending_grams(hashes: np.ndarray, place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The words that end an n-gram of ``size`` words, and its hash; the empty n-gram is 0."""
    if size == 0:
        return np.arange(len(hashes)), np.zeros(len(hashes), dtype=np.uint64)
    at = np.flatnonzero(place >= size - 1)
    return at, windows(hashes, size)[at - size + 1] >> np.uint64(64 - HASH_BITS)


def word_scores(totals: list[np.ndarray], place: np.ndarray) -> np.ndarray:
    """Natural log score of each word from the totals of the n-grams that end with it, by size."""
    scores = np.log(np.maximum(totals[1], 1) / np.maximum(totals[0], 1))
    for size in range(2, ORDER + 1):
        seen = np.flatnonzero(totals[size] > 0)
        scores[place >= size - 1] += math.log(BACKOFF)
        scores[seen] = np.log(totals[size][seen] / totals[size - 1][seen - 1])
    return scores


def score_documents(docs: DataFrame, learned: Column | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (sum) and ``score`` (mean per word) of each row of ``docs``.

    The model counts the rows for which ``learned`` holds, all by default.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    parts = 2 * blocks
    limits = np.array([(i << HASH_BITS) // parts for i in range(1, parts)], dtype=np.uint64)

    def count(key: tuple, block: pa.Table) -> pa.Table:
        hashes, place, sizes = block_words(block["text"].combine_chunks())
        counted = np.repeat(block["learned"].to_numpy(), sizes)
        rows = []
        for size in range(ORDER + 1):
            at, grams = ending_grams(hashes, place, size)
            known, where = np.unique(grams, return_inverse=True)
            n = np.bincount(where, counted[at], len(known)).astype(np.int64)
            cuts = np.searchsorted(known, limits)
            rows += [(part, key[0].as_py(), size, pack(np.diff(own, prepend=np.uint64(0))), pack(times))
                     for part, (own, times) in enumerate(zip(np.split(known, cuts), np.split(n, cuts))) if len(own)]
        return pa.table([pa.array(x, kind) for x, kind in zip(list(zip(*rows)) or [[]] * 5, (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                        names=["part", "block", "size", "grams", "n"])

    def add(part: pa.Table) -> pa.Table:
        grams = [np.cumsum(unpack(x.as_py())) for x in part["grams"]]
        _, where = np.unique(np.concatenate(grams), return_inverse=True)
        n = np.concatenate([unpack(x.as_py()) for x in part["n"]])
        totals = np.bincount(where, n).astype(np.int64)[where]
        cuts = np.cumsum([len(x) for x in grams])[:-1]
        return pa.table({"block": part["block"], "size": part["size"], "part": part["part"], "totals": pa.array([pack(x) for x in np.split(totals, cuts)], pa.binary())})

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        hashes, place, sizes = block_words(block["text"].combine_chunks())
        found = found.sort_by([("size", "ascending"), ("part", "ascending")])
        totals = []
        for size in range(ORDER + 1):
            at, grams = ending_grams(hashes, place, size)
            own = [unpack(x.as_py()) for x, y in zip(found["totals"], found["size"].to_pylist()) if y == size]
            totals.append(np.zeros(len(hashes)))
            if len(at):
                totals[size][at] = np.concatenate(own)[np.unique(grams, return_inverse=True)[1]]
        total = np.concatenate([[0.0], np.cumsum(word_scores(totals, place))])
        ends = np.cumsum(sizes)
        return pa.table({"doc_id": block["doc_id"], "n_words": sizes, "log_score": total[ends] - total[ends - sizes]})

    # Both uses of the texts have the same columns and keys, so that they are shuffled once.
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.lit(True) if learned is None else learned, F.lit(False)).alias("learned"),
        F.pmod(F.xxhash64("doc_id", text_key(F.col("text"))), F.lit(blocks)).alias("block")).groupBy("block")
    counts = texts.applyInArrow(count, "part long, block long, size int, grams binary, n binary")
    totals = counts.groupBy("part").applyInArrow(add, "block long, size int, part long, totals binary")
    scored = texts.cogroup(totals.groupBy("block")).applyInArrow(score, "doc_id long, n_words long, log_score double")
    return scored.withColumn("score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model score of every document under the model of all documents."""
    return score_documents(read_documents(spark, base_dir))
