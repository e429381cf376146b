"""Alignment of two tokenizers over a corpus: which of their tokens cover the same text.

Both tokenizers encode the same bytes, a space and the text.  Wherever a token
of each ends, a group ends; inside a group every pair of overlapping tokens is a
link.  How many documents hold a pair of ids linked tells which tokens of the two
vocabularies correspond.

Neither vocabulary has a token that goes on beyond the space or line feed
between two words, so a group never does either, and each distinct word is
aligned once by a worker.  Its tokens are flattened Arrow lists; running sums of
their lengths give the ends, and an Acero join on the ends gives groups and
links.  Counts are grouped per batch and merged by Spark.

Odd rows: texts that are null or empty, or that a tokenizer changes, have no
tokens and zeros throughout.  Rows are judged one by one, so repeated rows count
as so many documents.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.llm.common import read_documents, stored, text_key
from siteflow.llm.tokens import REMEMBERED_WORDS, Encoder, cuts, read_vocabulary
from siteflow.llm.words import BYTE_BASE, mix, powers, row_slices, text_bytes

#: Pairs of ids sent to the executors at a time (12 bytes each).
PAIRS = 1 << 22
#: Ids of the second vocabulary lie below this.
SECOND = 1 << 24

_aligners: dict[tuple[int, int], "Aligner"] = {}


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for the 256 bytes in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(others)}


class TokenBytes:
    """The bytes of every id of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.array([len(x) for x in tokens], dtype=np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(tokens) + b"\0", dtype=np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        length = self.length[ids]
        place = np.cumsum(length) - length
        return self.data[np.repeat(self.start[ids] - place, length) + np.arange(int(length.sum()))]


@dataclass
class Aligned:
    """Distinct words of a slice of texts with their links, and the words of each text."""

    words: np.ndarray  # for each word occurrence, its distinct word
    first: np.ndarray  # the occurrences of text i are first[i]:first[i + 1]
    whole: np.ndarray  # which texts have tokens
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    links: np.ndarray  # pairs of ids, one number each
    link_first: np.ndarray  # the links of distinct word w are link_first[w]:link_first[w + 1]
    groups: pa.Array  # the groups of each distinct word as text


class Aligner:
    """Encodes texts with both vocabularies and lines up their tokens."""

    def __init__(self, first: bytes, second: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a = Encoder(first, None)
        self.a.tokenizer.encode_special_tokens = True
        alphabet = byte_alphabet()
        entries = sorted((i, token) for token, i in self.a.tokenizer.get_vocab(with_added_tokens=True).items())
        known = {i: bytes(alphabet.get(c, 0) for c in token) for i, token in entries}
        self.a_bytes = TokenBytes([known.get(i, b"") for i in range(entries[-1][0] + 1)])

        self.b = SentencePieceProcessor(model_proto=second)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any("▁" in piece.lstrip("▁") or "\n" in piece for piece in pieces):
            raise ValueError("the second vocabulary has pieces that reach over the end of a word")
        self.b_bytes = TokenBytes([bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)])
        self.blank = self.b.piece_to_id("▁")
        self._forget()

    def _second(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``words`` in a row and how many each has; the library puts a space before each."""
        spaced = [word[:1] == b" " for word in words]
        found = self.b.encode([(word[1:] if own else word).decode() for word, own in zip(words, spaced)], num_threads=1)
        found = [ids if own or ids[:1] != [self.blank] else ids[1:] for ids, own in zip(found, spaced)]
        # A lone space is an empty text to the library, which then adds nothing.
        found = [ids or [self.blank] for ids in found]
        return np.array([i for ids in found for i in ids], dtype=np.int64), np.array([len(ids) for ids in found], dtype=np.int64)

    def align(self, texts: pa.Array) -> Aligned:
        present = pc.fill_null(pc.greater(pc.binary_length(texts), 0), False)
        data, bounds = text_bytes(pc.if_else(present, pc.binary_join_element_wise(" ", texts, ""), ""))
        begin, _ = cuts(data, bounds)
        end = np.append(begin[1:], len(data))[:len(begin)]
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BYTE_BASE, len(data)), out=total[1:])
        inverse = powers(np.uint64(pow(int(BYTE_BASE), -1, 1 << 64)), len(data) + 1)
        keys, at, words = np.unique(mix((total[end] - total[begin]) * inverse[begin]), return_index=True, return_inverse=True)

        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        new = ~np.isin(keys, self.known, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            self._learn(keys[new], [raw[x:y] for x, y in zip(begin[at[new]].tolist(), end[at[new]].tolist())])
        place = self.place[np.searchsorted(self.known, keys)]
        links, _ = expand(self.link_first, place)
        first = np.searchsorted(begin, bounds)
        unlike = np.append(0, np.cumsum(~self.same[place][words]))
        whole = (unlike[first[1:]] == unlike[first[:-1]]) & (np.diff(first) > 0)
        link_first = np.append(0, np.cumsum(np.diff(self.link_first)[place]))
        return Aligned(words, first, whole, *(x[place] for x in self.counts), self.links[links], link_first, self.groups.take(pa.array(place)))

    def _forget(self) -> None:
        self.known, self.place = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.same, self.links, self.link_first = np.zeros(0, dtype=bool), np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64)
        self.counts = [np.zeros(0, dtype=np.int64) for _ in range(3)]
        self.groups = pa.array([], pa.large_string())

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        """Align new ``words`` and remember their tokens, links and groups."""
        a, a_first = self.a.encode(pa.array(words, pa.binary()).cast(pa.string()))
        b, b_count = self._second(words)
        sides = [(self.a_bytes, a.astype(np.int64), np.diff(a_first)), (self.b_bytes, b, b_count)]
        size = np.array([len(word) for word in words], dtype=np.int64)
        word_bytes = np.frombuffer(b"".join(words), dtype=np.uint8)
        same = np.logical_and(*(self._same(*side, size, word_bytes) for side in sides))
        lists = [pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)).astype(np.int32)), pa.array(ids)).filter(pa.array(same)) for _, ids, n in sides]

        # Both vocabularies cover the same bytes, so running sums give comparable ends.
        tables = []
        for name, (table, _, _), ids in zip("ab", sides, lists):
            flat = ids.flatten()
            tables.append(pa.table({"end": np.cumsum(table.length[flat.to_numpy()]), name: flat}))
        joined = tables[0].join(tables[1], "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
        both = pc.and_(pc.is_valid(joined["a"]), pc.is_valid(joined["b"])).to_numpy()
        links = pc.fill_null_backward(joined["a"]).to_numpy() * SECOND + pc.fill_null_backward(joined["b"]).to_numpy()
        last = np.cumsum(np.where(same, size, 0))  # where each word ends among the aligned bytes
        place = joined["end"].to_numpy()
        group_first = np.append(0, np.searchsorted(place[both], last, side="right"))
        texts = []
        for name in "ab":  # the ids of each group, joined by commas
            ids = joined[name].combine_chunks()
            borders = np.append(0, np.cumsum(ids.is_valid().to_numpy(zero_copy_only=False))[both])
            texts.append(_joined(ids.drop_null().cast(pa.string()), borders, ","))
        groups = _joined(pc.binary_join_element_wise(*texts, pa.scalar("|", pa.large_string())), group_first, ";")

        known = np.concatenate([self.known, keys])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.place = np.concatenate([self.place, np.arange(len(self.same), len(known))])[order]
        self.same = np.concatenate([self.same, same])
        counts = (np.where(same, np.diff(a_first), 0), np.where(same, b_count, 0), np.diff(group_first))
        self.counts = [np.concatenate(x) for x in zip(self.counts, counts)]
        self.link_first = np.concatenate([self.link_first, len(self.links) + np.searchsorted(place, last, side="right")])
        self.links = np.concatenate([self.links, links])
        self.groups = pa.concat_arrays([self.groups, groups])

    @staticmethod
    def _same(table: TokenBytes, ids: np.ndarray, n: np.ndarray, size: np.ndarray, word_bytes: np.ndarray) -> np.ndarray:
        """Which words the ids spell out unchanged."""
        length = np.append(0, np.cumsum(table.length[ids]))[np.append(0, np.cumsum(n))]
        same = np.diff(length) == size
        if same.all():
            differs = table.join(ids) != word_bytes
        else:
            ours = np.repeat(np.repeat(same, n), table.length[ids])
            differs = np.zeros(len(word_bytes), dtype=bool)
            differs[np.repeat(same, size)] = table.join(ids)[ours] != word_bytes[np.repeat(same, size)]
        wrong = np.append(0, np.cumsum(differs))[np.append(0, np.cumsum(size))]
        return same & (np.diff(wrong) == 0)


def _joined(strings: pa.Array, borders: np.ndarray, separator: str) -> pa.Array:
    """The strings between each two ``borders`` as one."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(borders, pa.int64()), strings.cast(pa.large_string())), pa.scalar(separator, pa.large_string()))


def aligner(first: bytes, second: bytes) -> Aligner:
    """The worker's aligner for two vocabulary files' contents."""
    key = (hash(first), hash(second))
    if key not in _aligners:
        _aligners[key] = Aligner(first, second)
    return _aligners[key]


def expand(first: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the entries of all ``chosen`` lists, and the list each comes from."""
    n = np.diff(first)[chosen]
    place = np.cumsum(n) - n
    return np.repeat(first[chosen] - place, n) + np.arange(int(n.sum())), np.repeat(np.arange(len(chosen)), n)


def pair_counts(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """In how many of ``docs`` two ids are linked: pair, n, and whether n is the most of the first id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in row_slices(batch.column(0), 4 << 20):
                found = aligner(first, second).align(batch.column(0)[start:stop])
                text = np.repeat(np.arange(len(found.whole)), np.diff(found.first))
                uses = pa.table({"text": text, "word": found.words}).filter(pa.array(found.whole[text])).group_by(["text", "word"], use_threads=False).aggregate([])
                at, use = expand(found.link_first, uses["word"].to_numpy())
                held = pa.table({"text": uses["text"].to_numpy()[use], "pair": found.links[at]}).group_by(["text", "pair"], use_threads=False).aggregate([])
                yield from held.group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(["pair", "n"]).to_batches()

    pairs = stored(docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "token_alignment/pairs")
    own = F.shiftright("pair", SECOND.bit_length() - 1).alias("id")
    most = pairs.groupBy(own).agg(F.max("n").alias("most"))
    return pairs.select(own, "pair", "n").join(most, "id").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def aligned_documents(docs: DataFrame, first: bytes, second: bytes, with_groups: bool = False, pairs_at_once: int = PAIRS) -> DataFrame:
    """How the tokens of two vocabularies line up in every row of ``docs`` (doc_id, text).

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links that
    are the first token's most frequent one in the corpus), count_sum (documents
    that hold a link, summed over links) and groups_sha256, the digest of the
    groups written as ``a1,a2|b1;a3|b2``; ``with_groups`` adds that text.
    """
    spark = docs.sparkSession
    pairs = stored(pair_counts(docs, first, second), "token_alignment/counts")
    # Ids pair up in as many ways as the vocabularies allow, so they are sent in
    # blocks of bounded size; all but very large corpora need just one.
    blocks = max(1, -(-pairs.count() * 5 // (pairs_at_once * 4)))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("key"), "text")

    def add_counts(block: int) -> DataFrame:
        table = pairs.filter(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).orderBy("pair").toArrow()
        sent = spark.sparkContext.broadcast((table["pair"].to_numpy(), table["n"].to_numpy(), table["best"].to_numpy()))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, n, best = sent.value
            for batch in batches:
                for start, stop in row_slices(batch.column(2), 4 << 20):
                    part = batch.slice(start, stop - start)
                    found = aligner(first, second).align(part.column(2))
                    where = np.minimum(np.searchsorted(known, found.links), max(0, len(known) - 1))
                    hit = known[where] == found.links if len(known) else np.zeros(len(where), dtype=bool)
                    link_n, link_best = (np.where(hit, x[where], 0) if len(known) else np.zeros(len(where), dtype=np.int64) for x in (n, best))
                    per_word = {"n_best": _sums(link_best, found.link_first), "count_sum": _sums(link_n, found.link_first)}
                    if block == 0:
                        per_word = {"n_a": found.n_a, "n_b": found.n_b, "n_groups": found.n_groups, "n_links": np.diff(found.link_first)} | per_word
                    columns = {"doc_id": part.column(0), "key": part.column(1)}
                    columns |= {name: np.where(found.whole, _sums(x[found.words], found.first), 0) for name, x in per_word.items()}
                    if block == 0:
                        text = _joined(found.groups.take(pa.array(found.words)), found.first, ";").to_pylist()
                        text = [x if own else "" for x, own in zip(text, found.whole)]
                        columns["groups_sha256"] = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in text]
                        if with_groups:
                            columns["groups"] = text
                    yield pa.RecordBatch.from_pydict(columns)

        schema = "doc_id long, key long, n_best long, count_sum long"
        if block == 0:
            schema = "doc_id long, key long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string" + (", groups string" if with_groups else "")
        return rows.mapInArrow(run, schema)

    found = add_counts(0)
    if blocks > 1:
        # Copies of a row have the same sums; take each once.
        rest = add_counts(1).distinct()
        for block in range(2, blocks):
            rest = rest.unionAll(add_counts(block).distinct())
        rest = rest.groupBy(F.struct("doc_id", "key").alias("row")).agg(F.sum("n_best").alias("more_best"), F.sum("count_sum").alias("more_sum"))
        found = found.withColumn("row", F.struct("doc_id", "key")).join(rest, "row").withColumns(
            {"n_best": F.col("n_best") + F.col("more_best"), "count_sum": F.col("count_sum") + F.col("more_sum")}).drop("row", "more_best", "more_sum")
    return found.drop("key")


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each list."""
    total = np.append(0, np.cumsum(values))
    return total[first[1:]] - total[first[:-1]]


def document_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Align a byte-level and a piece vocabulary over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return aligned_documents(read_documents(spark, base_dir), read_vocabulary("byte_bpe_50k.json", folder), read_vocabulary("piece_bpe_32k.model", folder))
