"""Collocations: phrases of two to five words that occur together more than chance explains.

Counting every phrase of a large corpus would shuffle nearly as much as the
corpus itself, though few phrases are frequent.  So rare ones are ruled out first:

1. Occurrences are counted per task and dealt out by hash.  Each hash partition
   keeps a Misra-Gries summary of them, whose capacity exceeds its mass divided
   by the wanted frequency, so that no frequent phrase is ever lost.  This is
   done for single words, then for pairs of surviving words, then for longer
   phrases made of surviving pairs.  The survivors become a bit filter of fixed
   size; a fuller filter lets more rare phrases through, but never drops one.
   As the filter is coarse, half of each hash is enough here.
2. A second pass over the corpus counts the phrases that pass the filter exactly,
   by 58 bits of their hash.
3. A third pass spells out the frequent phrases.  A phrase may occur in every task,
   but its text is needed once.  So each phrase ranks the documents that hold it by
   chance, as many low and few high; only those of the highest rank send its text.

Counts travel as packed arrays, a row for each pair of a task and a hash range.

Odd rows: a null text has no words, a null language counts as ``und``; document
ids play no part, so repeated rows count as often as they occur.  An empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteflow.llm.common import read_documents, stored
from siteflow.llm.language_model import pack, unpack
from siteflow.llm.words import WORD_BASE, Words, mix, row_slices, split_words

LONGEST = 5
#: Phrase sizes that are summarised together, each level with the one before as its filter.
LEVELS = ((1,), (2,), tuple(range(3, LONGEST + 1)))
#: Bits of a level's filter, as a power of two (16 MB).
FILTER_BITS = 27
#: Entries of a summary before it is first cut back, and of texts that a task gathers before it sends them.
CAPACITY = 1 << 20
#: Occurrences of phrases that a task adds up before it sends their counts.
TALLY = 1 << 22
#: Last bits of a phrase's key that make room for a rank where occurrences are sorted by both.
RANK_BITS = 6
#: Key, number of occurrences and highest rank of phrases.
Counts = tuple[np.ndarray, np.ndarray, np.ndarray]

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_APART = _BREAK.copy()
_APART[[9, 32]] = True


class Phrases:
    """Words of a slice of texts and the keys of the phrases that start at each."""

    def __init__(self, texts: pa.Array, langs: np.ndarray):
        self.words: Words = split_words(texts, lower=True, apart=_APART)
        rows = self.words.rows()
        breaks = np.cumsum(_BREAK[self.words.data])
        self.piece = breaks[self.words.begin] + rows if len(rows) else rows
        # A text's end separates pieces too, even where neither text has a break.
        self.rows, self.langs, self.lang = rows, langs, langs[rows]

    def found(self, filters: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Phrases that pass the ``filters`` of their ``LEVELS`` and whose parts do too: for each size, their starts and keys."""
        hashes, good = self.words.hashes, np.ones(len(self.rows), dtype=bool)
        whole = hashes
        for level, sizes in enumerate(LEVELS):
            for size in sizes if level <= len(filters) else ():
                if size > 1:
                    whole = whole[:-1] * WORD_BASE + hashes[size - 1:]
                    good = good[:-1] & good[1:]
                if size == 2:
                    good &= (self.piece[:-1] == self.piece[1:]) & (self.rows[:-1] == self.rows[1:])
                start = np.flatnonzero(good)
                keys = mix(whole[start] ^ self.lang[start], size)
                if level < len(filters):
                    passed = passes(filters[level], keys)
                    good[start[~passed]] = False
                    start, keys = start[passed], keys[passed]
                yield size, start, keys

    def ranks(self, keys: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Rank that the phrases ``keys`` give to the texts in which they ``start``: each next one goes to half as many."""
        total = np.append(np.uint64(0), np.cumsum(self.words.hashes, dtype=np.uint64))
        own = np.diff(total[self.words.first])[self.rows[start]]
        chance = np.frexp(mix(own ^ keys, LONGEST + 1).astype(np.float64))[1]
        return np.clip(64 - chance, 0, (1 << RANK_BITS) - 1).astype(np.uint64)


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` have their bit set in a filter."""
    at = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def speller(keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Hash of a phrase together with the rank of the documents that spell it out."""
    return mix((keys << np.uint64(RANK_BITS)) + ranks, LONGEST + 2)


def phrase_slices(batch: pa.RecordBatch) -> Iterator[tuple[Phrases, pa.Array]]:
    """Phrases of a (lang, text) batch in slices, with their rows' languages."""
    langs = batch.column(0).fill_null("und").dictionary_encode()
    own = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()], dtype=np.uint64)
    hashes = own[langs.indices.to_numpy()]
    for start, stop in row_slices(batch.column(1)):
        yield Phrases(batch.column(1)[start:stop], hashes[start:stop]), langs[start:stop].cast(pa.string())


def tallied(parts: Iterator[pa.Table], limit: int = CAPACITY) -> Iterator[pa.RecordBatch]:
    """Rows of ``parts`` with the counts ``n`` of equal keys added up, within ``limit`` rows at a time."""
    held: list[pa.Table] = []

    def merge() -> None:
        table = pa.concat_tables(held)
        _, first, at = np.unique(table["key"].to_numpy(), return_index=True, return_inverse=True)
        n = np.bincount(at, weights=table["n"].to_numpy(), minlength=len(first)).astype(np.int64)
        held[:] = [table.take(pa.array(first)).drop(["n"]).append_column("n", pa.array(n))]

    for part in parts:
        held.append(part)
        if sum(map(len, held)) > limit:
            merge()
            if len(held[0]) > limit // 2:
                yield from held.pop().to_batches(max_chunksize=1 << 18)
    if held:
        merge()
        yield from held[0].to_batches(max_chunksize=1 << 18)


def counted(parts: Iterator[np.ndarray], rank_bits: int) -> Iterator[Counts]:
    """Counts of occurrences, about ``TALLY`` at a time; each is a key with a rank in its last ``rank_bits`` bits."""
    held: list[np.ndarray] = []

    def count() -> Counts:
        found = np.sort(np.concatenate(held))
        held.clear()
        keys = found >> rank_bits
        last = np.flatnonzero(np.append(keys[1:] != keys[:-1], True)[:len(keys)])
        # Of equal keys, the last one has the highest rank.
        return keys[last].astype(np.uint64), np.diff(last, prepend=-1), (found[last] & ((1 << rank_bits) - 1)).astype(np.uint64)

    for part in parts:
        held.append(part)
        if sum(map(len, held)) >= TALLY:
            yield count()
    if held:
        yield count()


def merged(parts: Iterator[Counts]) -> Counts:
    """Each key of ``parts`` once, with its counts added up and the highest of its ranks."""
    none = np.zeros(0, dtype=np.uint64)
    held, size, room = [(none, none.view(np.int64), none)], 0, TALLY

    def merge() -> Counts:
        keys, n, ranks = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        return (keys[first], np.add.reduceat(n[order], first), np.maximum.reduceat(ranks[order], first)) if len(first) else held[0]

    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > room:
            held = [merge()]
            size = len(held[0][0])
            room = max(TALLY, 2 * size)
    return merge()


def packed(parts: Iterator[Counts], ranges: int, bits: int) -> Iterator[pa.RecordBatch]:
    """``parts`` as packed arrays, one row for each of the hash ``ranges``; keys are below ``2 ** bits``."""
    limits = np.array([(i << bits) // ranges for i in range(1, ranges)], dtype=np.uint64)
    for keys, n, ranks in parts:
        cuts = np.searchsorted(keys, limits)
        rows = [(part, pack(np.diff(own, prepend=np.uint64(0))), pack(times), pack(high))
                for part, (own, times, high) in enumerate(zip(*(np.split(x, cuts) for x in (keys, n, ranks)))) if len(own)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))], names=["part", "keys", "n", "ranks"])


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
    """The counts in the rows of ``packed``."""
    for batch in batches:
        for keys, n, ranks in zip(*(batch[x].to_pylist() for x in ("keys", "n", "ranks"))):
            yield np.cumsum(unpack(keys), dtype=np.uint64), unpack(n).view(np.int64), unpack(ranks)


def dealt(texts: DataFrame, parts: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], bits: int, rank_bits: int = 0) -> DataFrame:
    """Packed counts of the occurrences that ``parts`` finds in the ``texts``, partitioned by hash range; keys have ``bits`` bits."""
    ranges = 2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return texts.mapInArrow(lambda batches: packed(counted(parts(batches), rank_bits), ranges, bits), "part int, keys binary, n binary, ranks binary").repartition("part")


def summarise(least: int, capacity: int = CAPACITY):
    """Misra-Gries summary of the (key, n) rows of one partition: keys that may occur ``least`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        room, cut = capacity, 0

        def merge() -> None:
            nonlocal keys, counts, room, cut
            both = np.concatenate([keys, *(x[0] for x in waiting)])
            n = np.concatenate([counts, *(x[1] for x in waiting)])
            waiting.clear()
            keys, at = np.unique(both, return_inverse=True)
            counts = np.bincount(at, weights=n, minlength=len(keys)).astype(np.int64)
            while len(keys) > room:
                # Taking the count of the first entry without room from all others
                # costs each key at most the mass divided by the capacity.
                lost = int(np.partition(counts, len(counts) - room - 1)[len(counts) - room - 1])
                if cut + lost >= least:
                    room *= 2
                    continue
                cut += lost
                keys, counts = keys[counts > lost], counts[counts > lost] - lost

        for batch in batches:
            waiting.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
            if sum(len(x[0]) for x in waiting) >= capacity:
                merge()
        merge()
        yield pa.RecordBatch.from_pydict({"key": keys[counts + cut >= least]}, pa.schema([("key", pa.int64())]))

    return run


def bit_filter(found: DataFrame) -> Broadcast:
    """Filter in which the bits of all values of the column ``key`` are set."""
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    # One row per 64 bits of the filter, so its size bounds what the driver gets.
    filled = found.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    out[filled["at"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return found.sparkSession.sparkContext.broadcast(out)


def frequent_filter(texts: DataFrame, sizes: tuple[int, ...], filters: list[Broadcast], least: int) -> Broadcast:
    """Bits of all phrases of ``sizes`` words that may occur ``least`` times in their language."""
    half = np.uint64(32)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        bits = [x.value for x in filters]
        for batch in batches:
            for phrases, _ in phrase_slices(batch):
                for size, _, keys in phrases.found(bits):
                    if size in sizes:
                        yield (keys >> half).astype(np.uint32)

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summarise(least)(pa.RecordBatch.from_pydict({"key": (keys << half).view(np.int64), "n": n}) for keys, n, _ in unpacked(batches))

    return bit_filter(dealt(texts, parts, 32).mapInArrow(summary, "key long"))


def _texts(words: Words, start: np.ndarray, size: int) -> pa.Array:
    """The phrases of ``size`` words from ``start`` on, joined by one space."""
    at = (start[:, None] + np.arange(size)).ravel()
    begin, length = words.begin[at], words.end[at] - words.begin[at] + 1
    place = np.cumsum(length) - length
    out = words.data[np.minimum(np.repeat(begin - place, length) + np.arange(int(length.sum())), max(0, len(words.data) - 1))]
    out[place + length - 1] = 32
    # Every phrase but its last space.
    ends = (place + length)[size - 1::size]
    keep = np.ones(len(out), dtype=bool)
    keep[ends - 1] = False
    offsets = np.append(0, ends - np.arange(1, len(ends) + 1))
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out[keep].tobytes())).cast(pa.string())


def frequent_phrases(docs: DataFrame, least: int = 100) -> DataFrame:
    """Exact counts of all phrases of up to five words that occur ``least`` times in their language.

    ``docs`` has lang and text.  Returns lang, phrase, size and n; a row with
    size 0 and an empty phrase counts all words of a language.
    """
    texts = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    filters: list[Broadcast] = []
    for sizes in LEVELS:
        filters.append(frequent_filter(texts, sizes, filters, least))

    rank_bits = np.uint64(RANK_BITS)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        bits = [x.value for x in filters]
        for batch in batches:
            for phrases, _ in phrase_slices(batch):
                for _, start, keys in phrases.found(bits):
                    keys >>= rank_bits
                    yield (keys << rank_bits) | phrases.ranks(keys, start)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, ranks = merged(unpacked(batches))
        kept = n >= least
        yield pa.RecordBatch.from_pydict({"key": keys[kept].view(np.int64), "n": n[kept], "spelled": speller(keys[kept], ranks[kept]).view(np.int64)})

    counts = stored(dealt(texts, parts, 64 - RANK_BITS, RANK_BITS).mapInArrow(totals, "key long, n long, spelled long"), "collocations/counts")
    spelled = bit_filter(counts.select(F.col("spelled").alias("key")))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        bits = [x.value for x in filters]
        for batch in batches:
            for phrases, langs in phrase_slices(batch):
                yield _counted(phrases.langs, langs, [""] * len(langs), 0, phrases.words.counts)
                for size, start, keys in phrases.found(bits):
                    keys >>= rank_bits
                    chosen = passes(spelled.value, speller(keys, phrases.ranks(keys, start)))
                    keys, first, n = np.unique(keys[chosen], return_index=True, return_counts=True)
                    start = start[chosen][first]
                    yield _counted(keys, langs.take(pa.array(phrases.rows[start])), _texts(phrases.words, start, size), size, n)

    names = texts.mapInArrow(lambda batches: tallied(spell(batches)), "key long, lang string, phrase string, size int, n long")
    names = names.groupBy("key", "lang", "phrase", "size").agg(F.sum("n").alias("words"))
    found = names.join(counts.select("key", "n"), "key", "left").filter("size = 0 or n is not null")
    found = stored(found.select("lang", "phrase", "size", F.expr("if(size = 0, words, n)").alias("n")), "collocations/phrases")
    for bits in (*filters, spelled):
        bits.unpersist()
    return found


def _counted(keys: np.ndarray, lang: pa.Array, phrase, size: int, n: np.ndarray) -> pa.Table:
    return pa.table({"key": keys.view(np.int64), "lang": lang, "phrase": pa.array(phrase, pa.string()), "size": pa.array(np.full(len(keys), size, dtype=np.int32)), "n": n})


def _part(first: Column | int, length: Column | int) -> Column:
    """``length`` words of the column ``words``, from number ``first`` on."""
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, absorbed: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by how far their words attract each other.

    A phrase that occurs ``a`` times is cut in two where that explains it best;
    with parts that occur ``l`` and ``r`` times among ``n`` words, its score is
    ``floor(1000 * a * n / (l * r))``.  Phrases that lie inside a longer frequent
    one in ``absorbed`` hundredths of their occurrences or more are left out.
    """
    found = frequent_phrases(docs, least)
    phrases = found.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    part = found.filter("size > 0").select("lang", "phrase", "n")
    total = found.filter("size = 0").select("lang", "n")

    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    cut = cut.join(part.toDF("lang", "left", "l"), ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"]).join(total, "lang")
    wide = {x: f"cast({x} as decimal(17, 0))" for x in "anlr"}
    score = F.expr(f"(cast(1000 as decimal(4, 0)) * {wide['a']} * {wide['n']}) div ({wide['l']} * {wide['r']})")
    scored = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))

    # A longer phrase that absorbs this one has a part, one word longer than this, that does so too.
    inner = phrases.filter("size > 2").select("lang", F.explode(F.array(_part(1, F.col("size") - 1), _part(2, F.col("size") - 1))).alias("phrase"), "a")
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = scored.join(longer, ["lang", "phrase"], "left").filter(F.expr(f"longer is null or 100 * longer < {absorbed} * a"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return free.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest collocations of each language among all documents."""
    return collocations(read_documents(spark, base_dir))
