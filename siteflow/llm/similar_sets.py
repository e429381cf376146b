"""Groups of similar shingle sets, from signatures that similar sets share.

Whatever makes the signatures, the rest is exact.  First the sets that share a
signature are compared by parity sketches, whose difference is never larger than
the sets' own, so that no similar pair is ruled out; what remains forms small
clusters.  Then the full sets are compared inside each cluster.

Both steps look for links that connect a group, not for all pairs.  One member, the
pivot, is compared with all others; those it links with need no comparison among
each other, and only the stragglers are compared with the whole group.  A group
too large for one task is dealt out in blocks, with a copy of its pivot for each
block, and then of its stragglers, so the rows sent grow with the group and not
with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteflow.llm.common import stored, text_key
from siteflow.llm.shingles import shingle_sets
from siteflow.llm.words import mix, row_slices
from siteflow.operators.graph import connected_components

#: Bytes of sketches or texts of a group that are compared in one task at a time.
BLOCK_BYTES = 16 << 20
#: Groups under this size are compared pair by pair, without tables.
FEW = 6

SETS = "doc_id long, key long, set_id long, n_shingles long, sketch binary, signatures array<long>"


def sketches(values: np.ndarray, first: np.ndarray, per_value: int = 1) -> list[bytes]:
    """Parity bits of each set; the length is a power of two from 64 bits on."""
    n = np.diff(first)
    bits = 1 << np.ceil(np.log2(np.maximum(n * per_value, 64))).astype(np.int64)
    base = np.cumsum(bits) - bits
    at = (mix(values, 9) & np.repeat(bits - 1, n).astype(np.uint64)).astype(np.int64) + np.repeat(base, n)
    packed = np.packbits((np.bincount(at, minlength=int(bits.sum())) & 1).astype(np.uint8), bitorder="little").tobytes()
    return [packed[a // 8:(a + b) // 8] for a, b in zip(base, bits)]


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text and a key that tells apart different texts under one id."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key(F.col("text")).alias("key"))


def describe_sets(docs: DataFrame, shingle: int, sign: Callable[[np.ndarray, np.ndarray], list]) -> DataFrame:
    """Set id, size, sketch and signatures of each row; a batch gives a set's signatures once.

    ``sign`` makes the signatures of sets, given all their values in a row and
    where each set's begin, and gives None for an empty set.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for start, stop in row_slices(batch.column(1), 1 << 20):
                values, first = shingle_sets(batch.column(1)[start:stop], shingle)
                n = np.diff(first)
                total = np.concatenate([[0], np.cumsum(mix(values, 3), dtype=np.uint64)]).astype(np.uint64)
                set_id = mix(total[first[1:]] - total[first[:-1]] + n.astype(np.uint64)).view(np.int64)
                signed = sign(values, first)
                for row, one in enumerate(set_id.tolist()):
                    if one in seen:
                        signed[row] = None
                    seen.add(one)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop], batch.column(2)[start:stop], pa.array(set_id), pa.array(n), pa.array(sketches(values, first), pa.binary()), pa.array(signed, pa.list_(pa.int64()))],
                    names=["doc_id", "key", "set_id", "n_shingles", "sketch", "signatures"])

    return keyed(docs).mapInArrow(describe, SETS)


class Links:
    """Links found in this task, and which sets they connect so far."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}
        self.found: list[tuple[int, int]] = []

    def root(self, x: int) -> int:
        parent = self.parent
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)


class Sets:
    """Sets of one block that can be compared one with all."""

    def __init__(self, ids: list[int], sizes: np.ndarray, sketch: list[bytes], percent: int, similar: Callable[[int, int], bool] | None = None):
        self.ids, self.sizes, self.sketch, self.percent, self.similar = ids, sizes, sketch, percent, similar
        self.whole = [int.from_bytes(x, "little") for x in sketch] if len(ids) < FEW else None
        if self.whole is not None:
            return
        width = np.array([len(x) for x in sketch])
        self.rows = {int(w): np.flatnonzero(width == w) for w in np.unique(width)}
        self.tables = {(w, w): np.frombuffer(b"".join(sketch[i] for i in rows), dtype="<u8").reshape(len(rows), -1) for w, rows in self.rows.items()}

    def near(self, i: int) -> list[int]:
        """Rows whose sizes and sketches allow them to be similar to row ``i``."""
        if self.whole is not None:
            return [j for j in range(len(self.ids)) if self._may_be_similar(i, j)]
        out, width = [], len(self.sketch[i])
        for other in (width // 2, width, width * 2):
            if other not in self.rows:
                continue
            least = min(width, other)  # longer sketches fold to the length of shorter ones
            if (other, least) not in self.tables:
                whole = self.tables[other, other]
                self.tables[other, least] = whole[:, :least // 8] ^ whole[:, least // 8:]
            own = np.frombuffer(self.sketch[i], dtype="<u8")
            own = own if width == least else own[:least // 8] ^ own[least // 8:]
            rows = self.rows[other]
            apart = np.bitwise_count(self.tables[other, least] ^ own).sum(axis=1, dtype=np.int64)
            both = self.sizes[rows] + self.sizes[i]
            small, large = np.minimum(self.sizes[rows], self.sizes[i]), np.maximum(self.sizes[rows], self.sizes[i])
            # At this similarity, so many elements at most lie in just one of the sets.
            fits = (apart <= (100 - self.percent) * both // (100 + self.percent)) & (100 * small >= self.percent * large)
            out += rows[fits].tolist()
        return out

    def _may_be_similar(self, i: int, j: int) -> bool:
        """As ``near``, for two rows of a small group."""
        small, large = sorted((int(self.sizes[i]), int(self.sizes[j])))
        if 100 * small < self.percent * large:
            return False
        (short, a), (long, b) = sorted(((8 * len(self.sketch[k]), self.whole[k]) for k in (i, j)))
        while long > short:
            long //= 2
            b = (b >> long) ^ (b & ((1 << long) - 1))
        return (a ^ b).bit_count() <= (100 - self.percent) * (small + large) // (100 + self.percent)

    def link(self, i: int, links: Links) -> None:
        """Link row ``i`` with every similar row that it isn't connected with."""
        for j in self.near(i):
            a, b = self.ids[i], self.ids[j]
            if links.root(a) != links.root(b) and (self.similar is None or self.similar(i, j)):
                links.join(a, b)
                links.found.append((a, b))

    def apart(self, pivot: int, links: Links) -> list[int]:
        """Rows that are not connected with the set ``pivot``."""
        root = links.root(pivot)
        return [i for i, one in enumerate(self.ids) if links.root(one) != root]


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole runs of equal ``group`` and ``block``, and the runs' bounds."""
    left = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if left is None else pa.concat_tables([left, table])
        a, b = (table[name].to_numpy() for name in ("group", "block"))
        bounds = np.append(0, np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1)
        yield table[:bounds[-1]].combine_chunks(), bounds
        left = table[bounds[-1]:]
    if left is not None and len(left):
        yield left.combine_chunks(), np.array([0, len(left)])


def _link_groups(make: Callable[[pa.Table], Callable[[int, int], Sets]]):
    """Links of each (group, block); a row without ``dst`` is a straggler of a group of many blocks."""
    schema = pa.schema([("group", pa.int64()), ("src", pa.int64()), ("dst", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = Links()
        for table, bounds in _whole_groups(batches):
            sets_of = make(table)
            group, pivot, blocks, role, straggler = (table[name].to_numpy() for name in ("group", "pivot", "blocks", "role", "straggler"))
            rows: list[tuple[int, int, int | None]] = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if b < a + 2:
                    continue
                sets, first = sets_of(a, b), int(pivot[a])
                rest: list[int] = []
                if role[a:b].any():  # stragglers of a large group against a block of it
                    for i in np.flatnonzero(~straggler[a:b]).tolist():
                        links.join(sets.ids[i], first)
                    for i in np.flatnonzero(role[a:b]).tolist():
                        sets.link(i, links)
                else:
                    sets.link(sets.ids.index(first), links)
                    rest = sets.apart(first, links)
                    if blocks[a] == 1:
                        for i in rest:
                            sets.link(i, links)
                        rest = []
                found, links.found = links.found, []
                rows += [(int(group[a]), src, dst) for src, dst in found] + [(int(group[a]), sets.ids[i], None) for i in rest]
            yield pa.RecordBatch.from_pydict({name: [row[i] for row in rows] for i, name in enumerate(schema.names)}, schema)

    return run


def group_links(members: DataFrame, contents: DataFrame, make: Callable[[pa.Table], Callable[[int, int], Sets]], job: str) -> DataFrame:
    """Links (src, dst) that connect the similar sets within each group.

    ``members`` has group, set_id and bytes (of the set's content); ``contents``
    has one row per set_id with the columns that ``make`` reads to give the sets between
    two rows.
    """
    groups = members.groupBy("group").agg(F.min("set_id").alias("pivot"), F.max("set_id").alias("last"), F.sum("bytes").alias("bytes"))
    groups = groups.filter("pivot < last").select("group", "pivot", F.ceil(F.col("bytes") / BLOCK_BYTES).alias("blocks"))
    placed = members.select("group", "set_id").join(groups, "group").distinct()
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)

    def compared(rows: DataFrame) -> DataFrame:
        dealt = rows.join(contents, "set_id").repartition("group", "block").sortWithinPartitions("group", "block")
        return stored(dealt.mapInArrow(_link_groups(make), "group long, src long, dst long"), job)

    first = compared(placed.withColumn("block", F.explode(F.when(F.col("set_id") == F.col("pivot"), all_blocks).otherwise(F.array(own)))).withColumns(
        {"role": F.lit(0), "straggler": F.lit(False)}))
    links = first.filter("dst is not null").select("src", "dst")
    stragglers = first.filter("dst is null").select("group", F.col("src").alias("set_id")).distinct()
    if stragglers.isEmpty():
        return links

    # Each block of stragglers meets each block of its group.
    sizes = members.select("group", "set_id", "bytes").distinct().join(stragglers, ["group", "set_id"]).groupBy("group").agg(F.ceil(F.sum("bytes") / BLOCK_BYTES).alias("parts"))
    rows = placed.join(sizes, "group").join(stragglers.withColumn("straggler", F.lit(True)), ["group", "set_id"], "left").withColumn("straggler", F.coalesce("straggler", F.lit(False)))
    part = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("parts"))
    met = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda x: F.struct((x * F.col("blocks") + own).alias("block"), F.lit(0).alias("role")))
    meeting = F.when(F.col("straggler"), F.transform(all_blocks, lambda x: F.struct((part * F.col("blocks") + x).alias("block"), F.lit(1).alias("role")))).otherwise(F.array())
    second = compared(rows.withColumn("place", F.explode(F.concat(met, meeting))).select("group", "set_id", "pivot", "blocks", "straggler", "place.block", "place.role"))
    return links.union(second.select("src", "dst"))


def _by_sketch(percent: int) -> Callable[[pa.Table], Callable[[int, int], Sets]]:
    def make(table: pa.Table) -> Callable[[int, int], Sets]:
        ids, sizes, sketch = table["set_id"].to_pylist(), table["n_shingles"].to_numpy(), table["sketch"].to_pylist()
        return lambda a, b: Sets(ids[a:b], sizes[a:b], sketch[a:b], percent)

    return make


def _by_shingles(percent: int, shingle: int) -> Callable[[pa.Table], Callable[[int, int], Sets]]:
    def compared(ids: list[int], texts: pa.Array) -> Sets:
        parts = [shingle_sets(texts[a:b], shingle) for a, b in row_slices(texts, 1 << 20)]
        sets = [values[x:y] for values, first in parts for x, y in zip(first[:-1], first[1:])]

        def similar(i: int, j: int) -> bool:
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            return 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared)

        sketch = [x for values, first in parts for x in sketches(values, first, 8)]
        return Sets(ids, np.array([len(x) for x in sets]), sketch, percent, similar)

    def make(table: pa.Table) -> Callable[[int, int], Sets]:
        ids, texts = table["set_id"].to_pylist(), pa.concat_arrays(table["text"].chunks) if len(table) else None
        return lambda a, b: compared(ids[a:b], texts[a:b])

    return make


def grouped_rows(docs: DataFrame, percent: int, shingle: int, sign: Callable[[np.ndarray, np.ndarray], list], job: str) -> DataFrame:
    """doc_id, key, n_shingles and component of every row; the component is one of its sets' ids."""
    sets = stored(describe_sets(docs, shingle, sign), f"{job}/sets")
    size = F.octet_length("sketch").cast("long").alias("bytes")
    signed = sets.filter("signatures is not null").select(F.explode("signatures").alias("group"), "set_id", size)
    # One row per set: copies of a set have the same sketch.
    distinct = sets.filter("n_shingles > 0").groupBy("set_id").agg(F.max("n_shingles").alias("n_shingles"), F.max("sketch").alias("sketch"))
    clusters = connected_components(group_links(signed, distinct, _by_sketch(percent), f"{job}/near"))

    members = clusters.withColumnRenamed("node", "set_id").join(sets.select("set_id", "doc_id", "key"), "set_id").groupBy(
        "set_id", "component").agg(F.min(F.struct("doc_id", "key")).alias("row"))
    texts = stored(keyed(docs).withColumn("row", F.struct("doc_id", "key")).join(members, "row").select(
        F.col("component").alias("group"), "set_id", "text", F.octet_length("text").cast("long").alias("bytes")).dropDuplicates(["set_id"]), f"{job}/texts")
    links = group_links(texts.select("group", "set_id", "bytes"), texts.select("set_id", "text"), _by_shingles(percent, shingle), f"{job}/links")
    named = connected_components(links).select(F.col("node").alias("set_id"), "component")

    return sets.select("doc_id", "key", "set_id", "n_shingles").join(named, "set_id", "left").select(
        "doc_id", "key", "n_shingles", F.coalesce("component", "set_id").alias("component"))


def named_groups(placed: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest document id of each row's group.

    ``placed`` is what ``grouped_rows`` returns.  Rows without words are alone.
    """
    smallest = placed.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
