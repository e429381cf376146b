"""Removal of word sequences that repeat anywhere in a corpus.

A window of ``size`` consecutive words is a repeat when the same words start
at another place too, in the same document or another.  Hashing every window
would shuffle the whole corpus several times over, so lengths are doubled level
by level: a window can only repeat if the shorter windows inside it do.  At
each level a candidate window is represented by the smallest hash among its
shorter windows, which copies of the window share wherever they stand.  Only
windows whose representative repeats are extended to twice the length; at full
length each window represents itself, and what still repeats is removed.

Texts are shuffled once and read again at every level.  Repeats inside a batch
are settled there, and each batch sends a hash at most once, so a passage that
a third of all documents share stays small in the shuffle.

Windows are compared by 64-bit hashes of 64-bit word hashes.

Odd rows: null texts have no words.  Rows that repeat a document id are
documents of their own.  Texts shorter than a window keep all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteflow.llm.common import read_documents, text_key
from siteflow.llm.words import mix, row_slices, split_words, windows

LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def level_lengths(size: int, shortest: int = 20) -> list[int]:
    """Window lengths from short to ``size``, each at most twice the one before."""
    lengths = [size]
    while lengths[0] > shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:len(values) - step], values[step:])
        done += step
    return values


def _short_hashes(words, length: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the windows of ``length``, and for each full window its smallest one and whether it lies in one text."""
    hashes = windows(words.hashes, length)
    least = sliding(hashes, size - length + 1, np.minimum)
    rows = words.rows()
    return hashes, least, rows[size - 1:] == rows[:len(rows) - size + 1]


def _live(words, hits: pa.Array | None, length: int, size: int) -> np.ndarray:
    """The full windows whose representative of ``length`` words is among ``hits``."""
    hashes, least, whole = _short_hashes(words, length, size)
    hit = np.where(_covered(words, hits, 1)[:len(hashes)], hashes, LAST)
    return whole & (sliding(hit, size - length + 1, np.minimum) == least)


def _covered(words, hits: pa.Array, width: int) -> np.ndarray:
    """The words in the ``count`` windows of ``width`` words from ``first`` on, for all spans of ``hits``."""
    counts = np.nan_to_num(hits.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    spans = hits.flatten()
    begin = np.repeat(words.first[:-1], counts) + spans.field("first").to_numpy()
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + spans.field("count").to_numpy() + width - 1, -1)
    return np.cumsum(change)[:-1] > 0


SENT = "hash long, n int, id long, key long, first int, count int"


def _representatives(size: int, length: int, before: int | None):
    """Task that sends each document's representatives of ``length`` words."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, texts = (batch.column(i) for i in range(3))
            found, docs, places = [], [], []
            for start, stop in row_slices(texts, 1 << 20):
                words = split_words(texts[start:stop])
                if len(words.hashes) < size:
                    continue
                hashes, least, live = _short_hashes(words, length, size)
                if before is not None:
                    live = _live(words, batch.column(4)[start:stop], before, size)
                edge = np.zeros(size - length, dtype=np.uint64)
                most = sliding(np.concatenate([edge, np.where(live, least, 0), edge]), size - length + 1, np.maximum)
                at = np.flatnonzero((most == hashes) & (most > 0))
                row = np.searchsorted(words.first, at, side="right") - 1
                found.append(hashes[at])
                docs.append(row + start)
                places.append(at - words.first[row])
            if not found:
                continue
            hashes, doc, place = map(np.concatenate, (found, docs, places))
            distinct, first, at, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            once, again = first[counts == 1], np.flatnonzero(counts[at] > 1)
            # Places known to repeat go along as spans; their hashes are sent once, as witnesses.
            if len(again):
                new = np.ones(len(again), dtype=bool)
                new[1:] = (doc[again][1:] != doc[again][:-1]) | (place[again][1:] != place[again][:-1] + 1)
                begin = again[new]
                end = again[np.append(np.flatnonzero(new)[1:], len(again)) - 1]
            else:
                begin = end = again
            witness = distinct[counts > 1]
            yield _sent(hashes[once], 1, ids.take(pa.array(doc[once])), keys.take(pa.array(doc[once])), place[once], np.ones(len(once)))
            yield _sent(witness, 2, pa.nulls(len(witness), pa.int64()), pa.nulls(len(witness), pa.int64()), np.zeros(len(witness)), np.zeros(len(witness)))
            # A span goes through whatever its hash, so spans of one frequent window are dealt out evenly.
            yield _sent(mix(hashes[begin] + np.arange(len(begin), dtype=np.uint64)), 0, ids.take(pa.array(doc[begin])), keys.take(pa.array(doc[begin])), place[begin], place[end] - place[begin] + 1)

    return send


def _sent(hashes, n, ids, keys, first, count) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes.view(np.int64)), pa.array(np.full(len(hashes), n, np.int32)), ids, keys, pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32))],
        names=["hash", "n", "id", "key", "first", "count"])


def remove_repeats(docs: DataFrame, size: int = 35) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words of each row of ``docs``, joined by one space."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        text_key(F.col("text")).alias("key"), "text",
    ).repartition("id", "key")
    spans, before = None, None
    for length in level_lengths(size):
        read = texts if spans is None else texts.join(spans, ["id", "key"])
        # All columns stay, so that Spark shuffles the texts once and reuses them.
        sent = read.select("id", "key", "text", "doc_id", *(["spans"] if spans is not None else [])).mapInArrow(_representatives(size, length, before), SENT)
        repeats = sent.withColumn("total", F.sum("n").over(Window.partitionBy("hash"))).filter("n = 0 or (n = 1 and total > 1)")
        spans = repeats.groupBy("id", "key").agg(F.collect_list(F.struct("first", "count")).alias("spans"))
        before = length

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for start, stop in row_slices(texts, 1 << 20):
                words = split_words(texts[start:stop])
                kept = ~_covered(words, batch.column(2)[start:stop], size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop], pa.array(words.counts), pa.array(words.counts - _per_text(kept, words.first)), join_words(words, kept)],
                    names=["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(spans, ["id", "key"], "left").select("doc_id", "text", "spans").mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept string")


def _per_text(chosen: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(chosen)])
    return total[first[1:]] - total[first[:-1]]


def join_words(words, kept: np.ndarray) -> pa.Array:
    """The chosen words of each text with one space between them."""
    at = np.flatnonzero(kept)
    row = np.searchsorted(words.first, at, side="right") - 1
    inner = at[:-1][row[1:] == row[:-1]] if len(at) else at  # all but each text's last
    change = np.zeros(len(words.data) + 2, dtype=np.int8)
    change[words.begin[at]] += 1
    change[words.end[at]] -= 1
    mask = np.cumsum(change)[:-2] > 0
    mask[words.end[inner]] = True
    data = words.data.copy()
    data[words.end[inner]] = 32
    length = np.zeros(len(words.first) - 1, dtype=np.int64)
    np.add.at(length, row, words.end[at] - words.begin[at])
    np.add.at(length, np.searchsorted(words.first, inner, side="right") - 1, 1)
    offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(length), pa.py_buffer(offsets), pa.py_buffer(data[mask])).cast(pa.string())


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat elsewhere, and a digest of the rest."""
    found = remove_repeats(read_documents(spark, base_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
