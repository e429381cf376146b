"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A letter trigram is the
product (binding) of its letters' vectors, each rotated (permuted) by the
letter's place; a text is the sum (bundle) of its trigrams, and a language the
sum of its training texts.  A text gets the language whose prototype has the
largest cosine with it.

The dot product of a text with a prototype is the sum of its trigrams' dot
products, so texts are never expanded into vectors: each task multiplies the
distinct trigrams of its texts with the prototypes once.  Trigram vectors are
nearly orthogonal, which gives a text's length from its trigram counts alone.

Odd rows: text that is null or has no letter gets ``und`` and score 0.  Rows
without a language, or with a null id, are predicted but never learned from.
With nothing to learn from, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.llm.common import read_documents
from siteflow.llm.words import mix

DIMENSIONS = 2048
UNDETERMINED = "und"
#: Characters of text handled at once inside a task.
SLICE_CHARS = 1 << 20


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 for anything that is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def trigrams(text: str) -> tuple[np.ndarray, bool]:
    """Codes of the letter trigrams of ``text``, word edges included, and whether it has letters."""
    letters = _letter_table()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)]
    if not letters.any():
        return np.zeros(0, dtype=np.uint64), False
    edged = np.concatenate([[0], letters, [0]]).astype(np.uint64)
    edged = edged[np.concatenate([[True], (edged[1:] != 0) | (edged[:-1] != 0)])]  # one gap between words
    return edged[:-2] << np.uint64(42) | edged[1:-1] << np.uint64(21) | edged[2:], True


def letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """The random +1/-1 vector of each letter, the same in every task."""
    places = np.arange(dimensions, dtype=np.uint64) << np.uint64(32)
    bits = mix(places[None, :] | letters.astype(np.uint64)[:, None], 7) >> np.uint64(63)
    return (bits.astype(np.int8) * 2 - 1).astype(np.int8)


def trigram_vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """Bound vectors of trigram codes: the letters' vectors rotated by place and multiplied."""
    mask = np.uint64((1 << 21) - 1)
    out = np.ones((len(codes), dimensions), dtype=np.int8)
    for place in range(3):
        letter, at = np.unique(codes >> np.uint64(21 * place) & mask, return_inverse=True)
        out *= np.roll(letter_vectors(letter, dimensions), place, axis=1)[at]
    return out


def _text_slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= SLICE_CHARS:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def learn_prototypes(labelled: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Prototype vector of each language in ``labelled`` (text, lang).

    Every task bundles its own texts, so what is gathered is one vector per
    language and task, however large the corpus.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), dtype=object)
            for start, stop in _text_slices(texts):
                for lang in set(langs[start:stop]):
                    found = [trigrams(texts[i] or "")[0] for i in range(start, stop) if langs[i] == lang]
                    codes, counts = np.unique(np.concatenate(found), return_counts=True)
                    total = sums.setdefault(lang, np.zeros(dimensions))
                    for at in range(0, len(codes), 4096):
                        total += counts[at:at + 4096].astype(np.float32) @ trigram_vectors(codes[at:at + 4096], dimensions).astype(np.float32)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * dimensions, "place": np.arange(dimensions, dtype=np.int32), "total": np.rint(total)})

    rows = (
        labelled.filter("text is not null and lang is not null").select("text", "lang")
        .mapInArrow(bundle, "lang string, place int, total double")
        .groupBy("lang", "place").agg(F.sum("total").alias("total"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "total"))).alias("places")).collect()
    )
    return {row.lang: np.array([x.total for x in row.places]) for row in sorted(rows, key=lambda row: row.lang) if any(x.total for x in row.places)}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with lang_pred and score, the cosine with the chosen prototype (0 to 1).

    Equal cosines go to the first language by name.
    """
    names = sorted(prototypes)
    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(*columns).schema.add("lang_pred", "string").add("score", "double")
    if names:
        unit = np.stack([prototypes[name] / np.linalg.norm(prototypes[name]) for name in names]).astype(np.float32)
        dimensions = unit.shape[1]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, dtype=np.uint64)
        dots = np.zeros((0, len(names)), dtype=np.float32)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            lang, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            for start, stop in _text_slices(texts) if names else ():
                found = [np.unique(trigrams(texts[i] or "")[0], return_counts=True) for i in range(start, stop)]
                codes = np.unique(np.concatenate([x[0] for x in found]))
                new = np.setdiff1d(codes, known, assume_unique=True)
                if len(new):
                    if len(known) > 1_000_000:
                        known, dots, new = known[:0], dots[:0], codes
                    more = [trigram_vectors(new[at:at + 4096], dimensions).astype(np.float32) @ unit.T for at in range(0, len(new), 4096)]
                    order = np.argsort(merged := np.concatenate([known, new]))
                    known, dots = merged[order], np.concatenate([dots, *more])[order]
                for i, (own, counts) in enumerate(found, start):
                    if len(own):
                        cosines = counts @ dots[np.searchsorted(known, own)] / np.sqrt(dimensions * (counts.astype(float) ** 2).sum())
                        best = int(np.argmax(cosines))
                        lang[i], score[i] = names[best], min(1.0, max(0.0, float(cosines[best])))
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in columns]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(lang, pa.string()), pa.array(score)], names=[*columns, "lang_pred", "score"])

    return docs.select(*columns).mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id"):
    """True for the third of the ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(True))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_documents(spark, base_dir)
    prototypes = learn_prototypes(docs.filter(~held_out()))
    return identify_language(docs.select("doc_id", held_out().alias("held_out"), "text"), prototypes).drop("text")
