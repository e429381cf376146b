"""Benchmark decontamination that also finds re-parameterised questions.

Texts are turned into templates: numbers, names and units become typed
placeholders, all other words are folded to lower case.  A number includes its
commas and decimal points.  A name is any capitalised word that is not one of
the common sentence openers, so it is told without looking at what stands
before it.  Windows of eight template words are joined by hash with the
benchmark's.  The placeholders must be filled consistently: equal values in the
benchmark item stand for equal values in the document, within a window and over
the whole item.  A document leaks an item when at least half of the item's windows
are found, after taking off those that contradict the others.

An item of three to seven words is one window as a whole; shorter ones, such as
"Yes.", stand in too many innocent texts and cannot be checked
(``uncheckable_items`` lists them).  Windows with fewer than
four literal words would fit too much, so they are found only with the same
values, and stand for an item only if it has no others.

Before the join, tasks drop windows that the benchmark cannot hold by a bitmap
of fixed size, so what is shuffled follows the leaks, not the corpus.

Odd rows: texts without words match nothing.  Items that repeat are separate
items.  Rows with a null id can leak, and are reported under a null id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.llm.common import read_documents
from siteflow.llm.words import mix, row_slices, split_words, text_bytes, windows

WIDTH = 8
#: Literal words that a window needs for its placeholders to be open to other values.
LITERAL = WIDTH // 2
#: Words that an item needs to be looked for at all.
SHORTEST = 3
#: Bits of the bitmap that benchmark windows are folded into.
BITMAP_BITS = 24
#: Units of measure that become a placeholder after a number.
UNITS = (
    "mm cm m km in inch inches ft foot feet yard yards mile miles g kg mg lb lbs pound pounds oz ounce ounces ton tons "
    "ml l litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros percent degree degrees"
).split()

#: Words that are no names although they are capitalised at the start of a sentence.
COMMON = (
    "the an this that these those it its he she they we you his her their our your my there here each every all both some "
    "any no not one two three another other others most many much few several if when while after before during since until "
    "because although though as at by for from in into of on onto over under to with without within between among about and "
    "or but so then than now next first second finally later today yesterday tomorrow suppose given let assume consider find "
    "calculate compute determine how what which who whom whose where why is are was were be been do does did has have had could "
    "should would must "
    "der die das ein eine einen einem einer dieser diese dieses er sie es wir ihr und oder aber wenn als wie was wer wo warum "
    "welche welcher welches im am auf aus bei mit nach von vor zu für ist sind war hat haben jeder jede jedes "
    "le la les un une des du de ce cette ces il elle ils elles nous vous et ou mais si quand comme comment quel quelle quels "
    "quelles qui que où pourquoi combien dans sur sous avec sans pour par est sont chaque "
    "el los las una unos unas este esta estos estas ella ellos ellas y o pero cuando como cómo qué quién cuál cuánto cuántos "
    "cuántas dónde en con sin por para del al es son cada"
).split()

_APART = np.ones(256, dtype=bool)
_APART[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_STOP = np.zeros(256, dtype=bool)
_STOP[[10, 13, 33, 34, 46, 58, 63]] = True
NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))


def join_numbers(texts: pa.Array) -> pa.Array:
    """``texts`` with commas and points between digits replaced by bytes that do not end a word."""
    data, bounds = text_bytes(texts)
    digit = (data >= 48) & (data < 58)
    inner = np.zeros(len(data), dtype=bool)
    inner[1:-1] = digit[:-2] & digit[2:] & ((data[1:-1] == 44) | (data[1:-1] == 46))
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    inner[edges] = inner[edges - 1] = False
    data = np.where(inner, data | np.uint8(128), data)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(data))


def _among(hashes: np.ndarray, chosen: np.ndarray, words: list[str]) -> np.ndarray:
    """Which of the ``chosen`` entries of ``hashes`` are one of ``words``."""
    found = chosen.copy()
    found[chosen] = np.isin(hashes[chosen], split_words(pa.array(words), lower=True, apart=_APART).hashes)
    return found


@dataclass
class Template:
    """Words of texts: text row, value, slot mark, hash with slots left open, and words per text."""

    rows: np.ndarray
    values: np.ndarray
    slot: np.ndarray
    folded: np.ndarray
    counts: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, hash, and whether slots are open, of each window of ``width`` words.

        With fewer than ``LITERAL`` literal words, the slots' values are part of the hash.
        """
        if len(self.values) < width:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=bool)
        filled = np.concatenate([[0], np.cumsum(self.slot)])
        free = width - (filled[width:] - filled[:-width]) >= LITERAL
        hashes = np.where(free, windows(self.folded, width), windows(self.values, width))
        at = np.flatnonzero(self.rows[width - 1:] == self.rows[:len(free)])
        return at, hashes[at], free[at]


def read_template(texts: pa.Array) -> Template:
    """The words of ``texts`` with numbers, names and units marked as slots."""
    texts = join_numbers(texts)
    words = split_words(texts, lower=True, apart=_APART)
    raw, _ = text_bytes(texts)
    n = len(words.hashes)
    if not n:
        return Template(words.rows(), words.hashes, np.zeros(0, dtype=bool), words.hashes, words.counts)
    digit = np.concatenate([[0], np.cumsum((raw >= 48) & (raw < 58))])
    number = digit[words.end] > digit[words.begin]
    stops = np.concatenate([[0], np.cumsum(_STOP[raw])])
    start = np.ones(n, dtype=bool)
    start[1:] = stops[words.begin[1:]] > stops[words.end[:-1]]
    start[words.first[:-1][words.counts > 0]] = True
    second = raw[np.minimum(words.begin + 1, len(raw) - 1)]
    capital = (raw[words.begin] >= 65) & (raw[words.begin] < 91) & (second >= 97) & (words.end > words.begin + 1)
    unit = _among(words.hashes, np.concatenate([[False], number[:-1]]) & ~start, UNITS)
    name = capital & ~_among(words.hashes, capital, COMMON)
    kinds = np.select([number, unit, name], [NUMBER, UNIT, NAME], np.uint64(0))
    slot = kinds > 0
    return Template(words.rows(), words.hashes, slot, np.where(slot, mix(kinds), words.hashes), words.counts)


def item_windows(template: Template) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Width, places, hashes and open marks of the windows that stand for benchmark items.

    These are an item's windows with open slots; without any, all its windows;
    and the whole item if it is shorter than a window but has ``SHORTEST`` words.
    """
    at, hashes, free = template.windows(WIDTH)
    opened = np.zeros(len(template.counts), dtype=bool)
    opened[template.rows[at[free]]] = True
    chosen = free | ~opened[template.rows[at]]
    yield WIDTH, at[chosen], hashes[chosen], free[chosen]
    for width in range(SHORTEST, WIDTH):
        at, hashes, free = template.windows(width)
        whole = template.counts[template.rows[at]] == width
        yield width, at[whole], hashes[whole], free[whole]


def find_windows(table: DataFrame, id_col: str, bitmap: np.ndarray | None = None, widths: list[int] | None = None) -> DataFrame:
    """Template windows of ``table``: id, width, hash, and the values in their open slots.

    With a ``bitmap``, all windows of the ``widths`` whose hash is marked in it;
    without, those that stand for benchmark items.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in row_slices(batch.column(1), 1 << 20):
                template = read_template(batch.column(1)[start:stop])
                found = item_windows(template) if bitmap is None else ((width, *template.windows(width)) for width in widths)
                for width, at, hashes, free in found:
                    if bitmap is not None:
                        bit = hashes & np.uint64((1 << BITMAP_BITS) - 1)
                        marked = (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) > 0
                        at, hashes, free = at[marked], hashes[marked], free[marked]
                    filled = [template.values[p:p + width][template.slot[p:p + width] & opened].view(np.int64) for p, opened in zip(at, free)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[start:stop].take(pa.array(template.rows[at])), pa.array(np.full(len(at), width, dtype=np.int32)),
                         pa.array(hashes.view(np.int64)), pa.array(filled, pa.list_(pa.int64()))],
                        names=["id", "width", "hash", "slots"])

    return table.select(F.col(id_col).cast("long").alias("id"), "text").mapInArrow(find, "id long, width int, hash long, slots array<long>")


def window_bitmap(found: DataFrame) -> np.ndarray:
    """Bitmap of the window hashes in ``found``: 2 MB for a benchmark of any size."""
    bit = F.col("hash").bitwiseAND((1 << BITMAP_BITS) - 1)
    words = found.select(F.shiftright(bit, 6).alias("word"), F.expr("shiftleft(1L, cast((hash & 63) as int))").alias("mask")).groupBy("word").agg(F.bit_or("mask").alias("mask")).toPandas()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.uint64)
    bitmap[words["word"].to_numpy(dtype=np.int64)] = words["mask"].to_numpy(dtype=np.int64).view(np.uint64)
    return bitmap


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item it leaks.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Returns
    doc_id, item_id, windows (of the item that were found, less those that
    contradict them), item_windows, and
    reworded: whether a placeholder is filled differently than in the item.
    """
    items = find_windows(benchmark, "item_id")
    known = items.groupBy("hash", "slots", F.col("id").alias("item_id")).agg(F.count(F.lit(1)).alias("times"))
    sizes = known.groupBy("item_id").agg(F.sum("times").alias("item_windows"))
    widths = [row.width for row in items.select("width").distinct().collect()]
    hits = find_windows(docs, "doc_id", window_bitmap(items), widths).select(F.col("id").alias("doc_id"), "hash", F.col("slots").alias("filled")).distinct()
    joined = hits.join(known, "hash")
    # Equal values in the item must be filled by equal values, and different ones by different.
    pairs = F.array_distinct(F.arrays_zip("slots", "filled"))
    consistent = (F.size(pairs) == F.size(F.array_distinct("slots"))) & (F.size(pairs) == F.size(F.array_distinct("filled")))
    pair = F.struct("doc_id", "item_id").alias("pair")
    fitting = joined.filter(consistent).select(pair, "hash", "times", (F.col("slots") != F.col("filled")).alias("reworded"), pairs.alias("values"))
    # Over the whole item, each of its values stands for what it most often stands for.
    votes = fitting.select("pair", F.explode("values").alias("value")).groupBy("pair", "value").agg(F.count(F.lit(1)).alias("n"))
    chosen = votes.groupBy("pair", "value.slots").agg(F.max(F.struct("n", "value")).alias("most")).groupBy("pair").agg(F.collect_list("most.value").alias("chosen"))
    agrees = F.size(F.array_except("values", F.coalesce("chosen", F.array().cast(joined.select(pairs).schema[0].dataType)))) == 0
    whole = fitting.join(chosen, "pair", "left").withColumn("agrees", agrees).groupBy("pair", "hash").agg(
        F.max("times").alias("times"), F.max("agrees").alias("agrees"), F.min(F.when(F.col("agrees"), F.col("reworded"))).alias("reworded"))
    counted = F.sum(F.when(F.col("agrees"), F.col("times")).otherwise(-F.col("times")))
    found = whole.groupBy("pair").agg(counted.alias("windows"), F.max("reworded").alias("reworded")).select("pair.*", "windows", "reworded")
    return found.join(sizes, "item_id").filter(F.col("windows") >= share * F.col("item_windows")).select("doc_id", "item_id", "windows", "item_windows", "reworded")


def uncheckable_items(benchmark: DataFrame) -> DataFrame:
    """Items of ``benchmark`` with too few words to tell a leak from chance."""
    item = F.col("item_id").cast("long")
    return benchmark.select(item.alias("item_id"), "text").join(find_windows(benchmark, "item_id").select(F.col("id").alias("item_id")).distinct(), "item_id", "left_anti")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that leak a benchmark item.

    Each row is judged by its own text, also where ids repeat or are null.
    """
    row = F.xxhash64("doc_id", "text")
    leaking = benchmark_leaks(docs.select(row.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("row")).distinct()
    return docs.select(F.struct("*").alias("document"), row.alias("row")).join(leaking, "row", "left_anti").select("document.*")


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that leak items of the benchmark table."""
    return benchmark_leaks(read_documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
