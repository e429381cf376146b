"""Collocations, near copies and token alignment against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from siteflow.llm import collocations, decontamination, exact_dedup, jaccard_join, minhash_dedup, personal_data, similar_sets, token_alignment
from siteflow.llm.tokens import read_vocabulary

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", "  \n\t ", "one", "One", "x " * 3000, "a.b", " . ! "]


def phrase_rows() -> list[tuple]:
    pick = random.Random(4)
    texts = [" ".join(pick.choices(["New", "new", "york", "is", "big.", "a", "é", "b,c", "\tand"], k=60)) for _ in range(60)]
    return [(pick.choice(["en", "und", None]), text) for text in texts + ODD + ODD]


def expected_collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= found[p[i:i + k]]}
        scored = []
        for p in frequent.keys() - inner:
            score, k = min((1000 * found[p] * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -found[p], " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_equal_brute_force(spark):
    rows = phrase_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    for least, top in ((8, 2000), (40, 5)):
        got = sorted(map(tuple, collocations.collocations(docs, least, top).collect()))
        assert got == expected_collocations(rows, least, top) and got
    assert collocations.collocations(docs.limit(0)).collect() == []


def test_few_tasks_send_the_text_of_a_phrase(spark, monkeypatch):
    """Though every task holds every frequent phrase."""
    pick = random.Random(7)
    rows = [("en", " ".join(pick.choices("abcdef", k=400))) for _ in range(64)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(16).localCheckpoint()
    sent, original = [], type(docs).mapInArrow

    def recorded(self, *args, **kwargs):
        sent.append(original(self, *args, **kwargs))
        return sent[-1]

    monkeypatch.setattr(type(docs), "mapInArrow", recorded)
    phrases = collocations.frequent_phrases(docs, 100).filter("size > 0").count()
    texts = sum(df.filter("size > 0").count() for df in sent if "phrase" in df.columns)
    assert phrases > 200 and phrases <= texts < 3 * phrases


def test_packed_counts_add_up():
    pick = np.random.default_rng(3)
    tasks = [pick.integers(0, 3000, 5000).astype(np.uint64) << np.uint64(52) | pick.integers(0, 64, 5000).astype(np.uint64) for _ in range(4)]
    batches = [batch for keys in tasks for batch in collocations.packed(collocations.counted(iter([keys]), 6), 7, 58)]
    assert len(batches) == 4 and {part for batch in batches for part in batch["part"].to_pylist()} <= set(range(7))
    keys, n, ranks = collocations.merged(collocations.unpacked(iter(batches)))
    expected = defaultdict(list)
    for value in np.concatenate(tasks).tolist():
        expected[value >> 6].append(value & 63)
    assert list(zip(keys.tolist(), n.tolist(), ranks.tolist())) == [(key, len(x), max(x)) for key, x in sorted(expected.items())]


def test_summary_keeps_every_frequent_key():
    pick = np.random.default_rng(1)
    keys = np.concatenate([np.repeat(np.arange(20), 50), pick.integers(100, 10**6, 5000)])
    pick.shuffle(keys)
    batches = [pa.RecordBatch.from_pydict({"key": part, "n": np.ones(len(part), dtype=np.int64)}) for part in np.array_split(keys, 30)]
    (kept,) = collocations.summarise(50, capacity=300)(iter(batches))
    assert set(range(20)) <= set(kept["key"].to_pylist())
    assert len(kept) < 1000


def near_rows() -> list[tuple]:
    """A drifting chain of near copies, single texts and odd ones."""
    pick = random.Random(1)
    base, out = [str(pick.randrange(9999)) for _ in range(90)], []
    for i in range(120):
        if i % 6 == 0:
            base = [*base]
            base[pick.randrange(90)] = f"x{i}"
        own = [*base]
        for _ in range(pick.randrange(3)):
            own[pick.randrange(90)] = f"y{pick.randrange(10**6)}"
        out.append((i, " ".join(own)))
    return [*out, *enumerate(ODD, 500), (700, out[3][1].replace("x", "X"))]


def expected_groups(rows: list[tuple], percent: int, size: int) -> list[tuple]:
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return sorted((i, len(found), group[i]) for i, found in sets.items())


@pytest.mark.parametrize("block", [16 << 20, 3000])
def test_near_copies_equal_brute_force(spark, monkeypatch, block):
    """Also where a group is dealt out in many blocks."""
    monkeypatch.setattr(similar_sets, "BLOCK_BYTES", block)
    rows = near_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(map(tuple, minhash_dedup.near_copies(docs).collect()))
    assert [row[:3] for row in got] == expected_groups(rows, 85, 3)
    assert all(kept == (doc_id == component) for doc_id, _, component, kept in got)
    assert sorted(map(tuple, jaccard_join.similar_groups(docs).collect())) == expected_groups(rows, 75, 5)


def test_near_copies_of_an_empty_table(spark):
    assert minhash_dedup.near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_sketches_estimate_similarity():
    pick = np.random.default_rng(2)
    for size in (3, 40, 2000):
        shared, own = pick.integers(1, 2**62, (2, size)).astype(np.uint64)
        a, b = np.append(shared, own[:size // 3]), np.append(shared, own[size // 3:2 * (size // 3)])
        sketch = minhash_dedup.fast_sketches(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), 960)
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert (sketch != np.uint64(0xFFFFFFFFFFFFFFFF)).all()
        assert abs((sketch[0] == sketch[1]).mean() - true) < 0.08


ALIGNED = [
    (1, "a<|endoftext|> b </s>"), (2, None), (3, ""), (4, " "), (5, "   "), (6, "\n"), (7, "a\nb\n\nc \n d"), (8, "▁x"),
    (9, "é\x00 ﬁ　 x\t\ty  "), (10, "日本語 text"), (11, "a  b"), (None, "hello world"), (1, "a<|endoftext|> b </s>"),
    (12, "\nx"), (13, "x\n"), (14, "\r\nfoo's don't 'tis"), (16, "👍🏽 ok 👍🏽"), (17, "x" * 5000), (18, "the words of the text, and the words"),
]


def expected_alignment(rows: list[tuple], first: bytes, second: bytes) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_side, b_side = Tokenizer.from_str(first.decode()), SentencePieceProcessor(model_proto=second)
    a_side.encode_special_tokens = True
    alphabet, held, documents = token_alignment.byte_alphabet(), Counter(), []
    for doc_id, text in rows:
        whole = (" " + text).encode() if text else b""
        a = [(i, bytes(alphabet[c] for c in a_side.id_to_token(i))) for i in a_side.encode(whole.decode(), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()) for i in b_side.encode(text or "") for p in [b_side.id_to_piece(i)]]
        if not whole or not b"".join(x for _, x in a) == whole == b"".join(x for _, x in b):
            documents.append((doc_id, [], [], [], ""))
            continue
        spans = [[(i, sum(len(x) for _, x in side[:k]), sum(len(x) for _, x in side[:k + 1])) for k, (i, _) in enumerate(side)] for side in (a, b)]
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e] if len(whole) < 4000 else None
        if links is None:  # quadratic for a long text: walk both sides instead
            ends = sorted({e for side in spans for _, _, e in side})
            links = [tuple(next(i for i, s, e in side if s < end <= e) for side in spans) for end in ends]
        groups, start = [], 0
        for end in sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans))
            start = end
        held.update(set(links))
        documents.append((doc_id, a, b, links, ";".join(groups)))
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    return [
        (doc_id, len(a), len(b), groups.count(";") + 1 if groups else 0, len(links), sum(held[x] == most[x[0]] for x in links),
         sum(held[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for doc_id, a, b, links, groups in documents]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_alignment_equals_brute_force(spark):
    """Also where the pairs of ids are sent in several blocks."""
    vocabularies = [read_vocabulary(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame(ALIGNED, "doc_id long, text string").repartition(2)
    expected = sorted(expected_alignment(ALIGNED, *vocabularies), key=str)
    for at_once in (token_alignment.PAIRS, 20):
        assert sorted(map(tuple, token_alignment.aligned_documents(docs, *vocabularies, pairs_at_once=at_once).collect()), key=str) == expected
    assert token_alignment.aligned_documents(docs.limit(0), *vocabularies).collect() == []


#: Made-up question with names that stand in both of its halves.
ITEM = "Tom has nine red apples and he gives four of them to Ben who is happy. Later on Tom walks home and there Ben waits for him by the old door"


def test_placeholders_are_consistent_over_a_whole_item(spark):
    first, second = ITEM.split(". ")
    renamed = ITEM.replace("Tom", "Paul").replace("Ben", "Anna")
    mixed = first.replace("Tom", "Paul").replace("Ben", "Anna") + ". " + second.replace("Tom", "Peter").replace("Ben", "Maria")
    benchmark = spark.createDataFrame([(1, ITEM), (2, "Yes."), (3, "What is the capital city of France?"), (4, None)], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, renamed), (2, mixed), (3, "Yes, I went home and slept."), (4, "So: what is the capital city of France? Paris."), (None, ITEM), (5, ITEM + " " + renamed)],
        "doc_id long, text string")
    leaks = {(row.doc_id, row.item_id) for row in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert leaks == {(1, 1), (4, 3), (None, 1), (5, 1)}
    assert {row.item_id for row in decontamination.uncheckable_items(benchmark).collect()} == {2, 4}
    assert {row.doc_id for row in decontamination.drop_leaks(docs, benchmark).collect()} == {2, 3}


def test_digest_state_goes_on_over_many_runs(spark, tmp_path):
    landing, state = str(tmp_path / "in"), str(tmp_path / "state")

    def land(*rows):
        spark.createDataFrame(rows, "doc_id long, file string, digest string").write.mode("append").parquet(landing)

    def groups():
        return sorted(map(tuple, exact_dedup.update_state(spark, landing, state).collect()))

    land((1, "f", "a"), (2, "f", "a"))
    assert groups() == groups() == [("a", 2, "f", 2)]
    land((3, "g", "a"), (4, "g", "b"))
    assert groups() == groups() == [("a", 3, "g", 3), ("b", 4, "g", 1)]


def test_language_stage_keeps_unlabelled_corpora_and_drops_foreign_texts(spark):
    english = ["the cat and the dog went to the old house near the river", "she said that the weather was good for the long way home"]
    rows = [(i, english[i % 2], "en", 1) for i in range(40)] + [(100, "Привет, это текст на русском языке", None, None), (101, None, "en", 1), (102, "12 + 3", "en", 1), (103, "the end", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    kept = {row.doc_id for row in corpus_pipeline.keep_identified(spark, docs, "").collect()}
    assert kept == {*range(40), 103}
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) as lang", "score")
    assert {row.doc_id for row in corpus_pipeline.keep_identified(spark, unlabelled, "").collect()} == {*range(40), 100, 103}
    assert corpus_pipeline.keep_identified(spark, docs.limit(0), "").count() == 0


def test_pipeline_stages_take_odd_rows(spark, tmp_path):
    rows = [(1, "a plain text that is long enough for a window", "en", "x"), (2, "A plain text that is long enough for a window", None, None), (None, "no id here at all", "en", "x"), (None, None, None, None), (5, "", "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, digest string")
    spark.createDataFrame([(1, "one two three four five six seven eight nine")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert {row.doc_id for row in stage(spark, docs, str(tmp_path)).collect()} & {1, 2}
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_addresses_equal_plain_patterns_and_long_runs_are_quick():
    """Texts are made up of the characters that the patterns turn on."""
    pick = random.Random(8)
    email, ip = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(20_000):
        text = "".join(pick.choices("a1.@_- +", [4, 4, 6, 3, 1, 1, 1, 1], k=pick.randrange(30)))
        found = personal_data.exact_spans(text)
        assert [x[:2] for x in found if x[2] == "email"] == [m.span() for m in email.finditer(text)]
        assert [x[:2] for x in found if x[2] == "ip"] == [m.span() for m in ip.finditer(text) if all(int(part) < 256 for part in m.group().split("."))]
    start = time.process_time()
    for text in ("1" * 10**6 + "...", "a" * 10**6 + "@b", "1." * 500_000, "a@" * 500_000):
        personal_data.exact_spans(text)
    assert time.process_time() - start < 30
