"""Packing of token pieces into fixed windows by non-negative least squares.

Documents are cut into whole windows and one rest each.  The rests' lengths
form a histogram of fixed size.  Every combination of up to three lengths that
fills a window is a candidate strategy; non-negative least squares finds how
often to repeat each so that together they use up the histogram.  The repeats
are rounded down to what is there, and what is left over is packed greedily,
longest first.  Only the histogram reaches the driver; each piece then finds
its own place from its rank among the pieces of its length.

Odd rows: null and empty texts become one piece that holds the end id alone.
Rows that repeat a document id are packed one by one.  An empty table packs
into no sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteflow.llm.common import new_folder, read_documents
from siteflow.llm.tokens import encoder, read_vocabulary

WINDOW = 2048
#: Lengths are told apart in steps of this many tokens when they are combined.
STEP = 8
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, ids_crc32 long, part int, size int, rank long"


def token_pieces(docs: DataFrame, vocabulary: bytes, end_id: int, window: int = WINDOW, step: int = STEP) -> DataFrame:
    """Token ids of ``docs`` (doc_id, text) cut into pieces of at most ``window`` ids.

    ``ids`` holds little-endian unsigned 32-bit ids, ``ids_crc32`` their checksum.  ``size`` is the piece's
    length in steps, rounded up; ``rank`` counts pieces of a size in one task
    (``part``).  The pieces are stored, so ranks stay as they are when a later
    task is run again.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = np.zeros(window // step + 1, dtype=np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            for row in range(0, len(batch), 1000):
                some = batch.slice(row, 1000)
                ids, first = encoder(vocabulary, end_id).encode(some.column(1))
                data, tokens = ids.astype("<u4").tobytes(), np.diff(first)
                pieces = -(-tokens // window)
                doc = np.repeat(np.arange(len(some)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                length = np.minimum(tokens[doc] - start, window)
                size = -(-length // step)
                order = np.argsort(size, kind="stable")
                counts = np.bincount(size, minlength=len(ranks))
                rank = np.empty(len(doc), dtype=np.int64)
                rank[order] = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(ranks, counts)
                ranks += counts
                at = 4 * (first[doc] + start)
                own = [data[a:b] for a, b in zip(at, at + 4 * length)]
                yield pa.RecordBatch.from_arrays([
                    some.column(0).take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(tokens[doc]),
                    pa.array(own, pa.binary()), pa.array(map(zlib.crc32, own), pa.int64()),
                    pa.array(np.full(len(doc), part, dtype=np.int32)), pa.array(size.astype(np.int32)), pa.array(rank),
                ], names=["doc_id", "start", "length", "doc_tokens", "ids", "ids_crc32", "part", "size", "rank"])

    spark = docs.sparkSession
    path = new_folder(spark, "packing/pieces")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES).write.option("compression", "zstd").parquet(path)
    return spark.read.schema(PIECES).parquet(path)


def fillings(total: int) -> list[tuple[int, ...]]:
    """All ways to fill ``total`` with one, two or three sizes, largest first."""
    pairs = [(total - a, a) for a in range(1, total // 2 + 1)]
    triples = [(total - a - b, b, a) for a in range(1, total // 3 + 1) for b in range(a, (total - a) // 2 + 1)]
    return [(total,), *pairs, *triples]


def least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """x >= 0 that brings ``matrix @ x`` closest to ``target``, by an active set."""
    n = matrix.shape[1]
    x, free = np.zeros(n), np.zeros(n, dtype=bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(target).sum()))
    for _ in range(3 * matrix.shape[0]):
        slope = matrix.T @ (target - matrix @ x)
        slope[free] = -np.inf
        best = int(np.argmax(slope))
        if slope[best] <= tolerance:
            break
        free[best] = True
        while True:
            trial = np.zeros(n)
            trial[free] = np.linalg.lstsq(matrix[:, free], target, rcond=None)[0]
            low = free & (trial <= 0)
            if not low.any():
                x = trial
                break
            # Go as far as no entry turns negative, then fix what reached zero.
            share = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x = x + share * (trial - x)
            free &= x > tolerance
            x[~free] = 0.0
            if not free.any():
                break
    return x


def plan_windows(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of sizes with their repeats that use up ``histogram`` exactly.

    ``histogram[s]`` is the number of pieces of size ``s``; the last size fills
    a window alone.
    """
    total = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    ways = fillings(total)
    matrix = np.zeros((total + 1, len(ways)))
    for column, sizes in enumerate(ways):
        for size in sizes:
            matrix[size, column] += 1
    repeats = least_squares(matrix, left / max(1, left.sum())) * max(1, left.sum())
    out = []
    for column in np.argsort(-repeats, kind="stable"):
        times = min([int(repeats[column] + 1e-6), *(int(left[s] // matrix[s, column]) for s in ways[column])])
        if times > 0:
            out.append((ways[column], times))
            left -= (matrix[:, column] * times).astype(np.int64)
    while left.any():
        sizes, room, rest = [], total, left.copy()
        while len(fit := np.flatnonzero(rest[:room + 1])):
            size = int(fit[-1])
            sizes.append(size)
            rest[size] -= 1
            room -= size
        used = np.bincount(sizes, minlength=total + 1)
        times = int(min(left[s] // used[s] for s in set(sizes)))
        out.append((tuple(sizes), times))
        left -= used * times
    return out


def pack_pieces(pieces: DataFrame, window: int = WINDOW, step: int = STEP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and the ``offset`` in it; other columns are kept."""
    spark = pieces.sparkSession
    counts = pieces.groupBy("size", "part").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(window // step + 1, dtype=np.int64)
    for row in counts.groupBy("size").agg(F.sum("n").alias("n")).collect():
        histogram[row.size] = row.n

    # For every size: from which rank on its pieces go to which run of sequences.
    runs, taken, sequence = [], np.zeros(len(histogram), dtype=np.int64), 0
    for sizes, times in plan_windows(histogram):
        for slot, size in enumerate(sizes):
            runs.append((size, int(taken[size]), sequence, slot))
            taken[size] += times
        sequence += times
    slots = spark.createDataFrame(runs, "size int, from_rank long, first_sequence long, slot int").groupBy("size").agg(
        F.sort_array(F.collect_list(F.struct("from_rank", "first_sequence", "slot"))).alias("runs"))

    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(offsets, ["size", "part"]).join(F.broadcast(slots), "size")  # one row per size
    rank = F.col("before") + F.col("rank")
    run = F.element_at(F.filter("runs", lambda x: x["from_rank"] <= rank), -1)
    placed = ranked.withColumn("run", run).withColumn("sequence_id", F.col("run.first_sequence") + rank - F.col("run.from_rank"))
    within = Window.partitionBy("sequence_id").orderBy("run.slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(within), F.lit(0))).drop(
        "size", "part", "rank", "before", "runs", "run")


def packed_sequences(docs: DataFrame, vocabulary: bytes, end_id: int, window: int = WINDOW) -> DataFrame:
    """Training sequences of ``docs``: sequence_id, ids (bytes) and the pieces they are made of."""
    placed = pack_pieces(token_pieces(docs, vocabulary, end_id, window), window)
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_ids, x: F.concat(all_ids, x["ids"])).alias("ids"),
        F.transform("parts", lambda x: F.struct(x["doc_id"], x["start"], x["length"])).alias("pieces"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of ``docs`` lies in the packed sequences, with its ids' checksum."""
    pieces = token_pieces(docs, read_vocabulary("byte_bpe_50k.json"), end_id=1)
    return pack_pieces(pieces.drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, base_dir))
