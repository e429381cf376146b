"""Corpus operators against brute force and round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siteflow.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    language_model,
    license_scan,
    packing,
    personal_data,
    record_files,
    substring_dedup,
)
from siteflow.llm.tokens import encoder, read_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, digest string, row int"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdeéß", k=pick.randint(2, 6))) for _ in range(n)]


def rows() -> list[tuple]:
    """Made-up documents: near copies, exact copies, shared passages, nulls, an empty and a long text."""
    base, passage = words(1, 120), words(2, 45)
    near = [*base[:60], "changed", *base[61:]]
    texts = [
        " ".join(base), " ".join(near), " ".join(base).upper(), " ".join(words(3, 30) + passage), " ".join(passage + words(4, 50)),
        None, "", "  \n\t ", "one two", "One two", "x", " ".join(["again"] * 90), "  a b", " ".join(words(5, 30_000)),
    ]
    out = [(i, text, "aa", "clash", 1) for i, text in enumerate(texts)]
    return [*out, (3, texts[3], None, None, None), (None, "no id here", "aa", None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def test_exact_copies(docs, empty):
    found = exact_dedup.exact_duplicates(docs).collect()
    groups: dict[str, list] = {}
    for doc_id, text, *_ in rows():
        groups.setdefault(fold(text), []).append(doc_id)
    want = Counter((i, max([x for x in ids if x is not None], default=None), len(ids)) for ids in groups.values() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == want
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_exact_copies_with_a_weak_digest(docs):
    """Texts that share a digest are told apart by their bytes."""
    found = exact_dedup.exact_duplicates(docs, digest=lambda text: F.length(text) % 3)
    strong = exact_dedup.exact_duplicates(docs)
    columns = ["doc_id", "keep_id", "group_size", "kept"]
    assert Counter(found.select(columns).collect()) == Counter(strong.select(columns).collect())


def test_repeated_word_sequences(docs, empty):
    split = [(doc_id, WORD.findall(text or "")) for doc_id, text, *_ in rows()]
    seen = Counter(tuple(w[p:p + 35]) for _, w in split for p in range(len(w) - 34))
    want = Counter()
    for doc_id, w in split:
        gone = {q for p in range(len(w) - 34) if seen[tuple(w[p:p + 35])] > 1 for q in range(p, p + 35)}
        want[doc_id, len(w), len(gone), " ".join(x for q, x in enumerate(w) if q not in gone)] += 1
    assert Counter(tuple(r) for r in substring_dedup.remove_repeats(docs).collect()) == want
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_similar_groups(spark, empty):
    base = words(7, 200)
    texts = [r[1] for r in rows()[:14]]
    for i in range(40):  # more and more words changed, so that similarities lie on both sides of the limit
        pick = random.Random(i)
        changed = list(base)
        for at in pick.sample(range(200), i // 3):
            changed[at] = f"new{i}"
        texts.append(" ".join(changed))
    sets = []
    for text in texts:
        w = WORD.findall(fold(text))
        sets.append({tuple(w[p:p + 5]) for p in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(table).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert jaccard_join.drop_near_duplicates(table).count() == len(set(group))
    assert jaccard_join.similar_groups(empty).count() == 0


def test_similar_groups_with_odd_rows(docs):
    assert jaccard_join.similar_groups(docs).count() == len(rows())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_the_library(name):
    import pyarrow as pa
    from tokenizers import Tokenizer

    texts = [r[1] for r in rows()] + ["it's  12.5\n\n a \r\n b", "a \x1c b", "　 x \x85 y", "ΟΔΟΣ á ́b", "🎉 🎉🎉"]
    content = read_vocabulary(name)
    ids, first = encoder(content, 1).encode(pa.array(texts, pa.string()))
    library = Tokenizer.from_str(content.decode())
    for i, text in enumerate(texts):
        assert ids[first[i]:first[i + 1]].tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 1]


def test_record_files_round_trip(spark, docs, empty, tmp_path):
    content = read_vocabulary("word_bpe_49k.json")
    record_files.write_records(docs, str(tmp_path / "a"), content, end_id=1, file_bytes=50_000)
    back = record_files.read_records(spark, str(tmp_path / "a"))
    ids = {None if r.doc_id is None else r.doc_id: np.frombuffer(r.ids, f"<u{r.width}").tolist() for r in back.collect() if r.doc_id != 3}
    import pyarrow as pa

    for doc_id, text, *_ in rows():
        if doc_id not in (3, None):
            assert ids[doc_id] == encoder(content, 1).encode(pa.array([text], pa.string()))[0].tolist()
    order = [r.doc_id for r in back.orderBy("file", "place").collect()]
    assert order == sorted(order, key=lambda x: (x is not None, x))
    index = spark.read.parquet(str(tmp_path / "a" / "index"))
    chosen = index.filter("doc_id in (1, 8, 13)")
    assert {r.doc_id for r in record_files.read_chosen(spark, str(tmp_path / "a"), chosen).collect()} == {1, 8, 13}
    record_files.write_records(empty, str(tmp_path / "b"), content, end_id=1)
    assert record_files.read_records(spark, str(tmp_path / "b")).count() == 0


def test_damaged_record_is_noticed():
    good = record_files.frame(b"payload") + b"\n"
    assert record_files.unframe(good) == (b"payload", len(good))
    for at in (0, 9, 14, len(good) - 2):
        with pytest.raises(ValueError):
            record_files.unframe(good[:at] + bytes([good[at] ^ 1]) + good[at + 1:])


def test_packing_places_every_token_once(docs, empty):
    content = read_vocabulary("byte_bpe_50k.json")
    sequences = packing.packed_sequences(docs, content, end_id=1, window=256).collect()
    total = sum(p.length for s in sequences for p in s.pieces)
    pieces = packing.token_pieces(docs, content, end_id=1, window=256)
    assert total == pieces.agg(F.sum("length")).first()[0]
    assert all(len(s.ids) == 4 * sum(p.length for p in s.pieces) <= 4 * 256 for s in sequences)
    assert packing.pack_documents(empty).count() == 0


def test_window_plan_uses_up_the_histogram():
    pick = np.random.default_rng(0)
    histogram = np.concatenate([[0], pick.integers(0, 500, 64)])
    plan = packing.plan_windows(histogram)
    used = np.zeros_like(histogram)
    for sizes, times in plan:
        assert sum(sizes) <= 64
        for size in sizes:
            used[size] += times
    assert (used == histogram).all()
    filled = (histogram * np.arange(65)).sum() / (64 * sum(times for _, times in plan))
    assert filled > 0.75


def test_language_of_held_out_texts(spark, docs, empty):
    """Two made-up languages with their own letter habits."""
    pick = random.Random(3)
    text = lambda parts: " ".join("".join(pick.choices(parts, k=3)) for _ in range(30))
    table = spark.createDataFrame([(i, text(["tha", "ing", "er"]) if i % 2 else text(["ção", "los", "er"]), "xy"[i % 2]) for i in range(120)], "doc_id long, text string, lang string")
    prototypes = language_id.learn_prototypes(table.filter("doc_id < 80"))
    found = language_id.identify_language(table.filter("doc_id >= 80"), prototypes).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in language_id.identify_language(docs, prototypes).collect()}
    assert odd[5] == odd[6] == odd[7] == "und" and odd[0] != "und"
    assert language_id.learn_prototypes(empty) == {}
    assert {r.lang_pred for r in language_id.identify_language(docs, {}).collect()} == {"und"}


def test_reworded_benchmark_questions(spark, docs, empty):
    item = "If the farmer Tom sells 12 kg of apples to Anna every morning then how much does Tom sell by the end of 7 days"
    texts = [
        "Some text before. " + item + " and more", "Intro: " + item.replace("Tom", "Paul").replace("12", "30").replace("7", "9"),
        "the farmer sells apples every morning", None, "", " ".join(words(8, 300)),
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short one"), (None, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.reworded for r in decontamination.benchmark_leaks(table, benchmark).collect()}
    assert found == {(0, 1): False, (1, 1): True}
    assert decontamination.drop_leaks(table, benchmark).count() == 4
    assert decontamination.drop_leaks(docs, benchmark.limit(0)).count() == len(rows())
    assert decontamination.benchmark_leaks(empty, benchmark).count() == 0


@pytest.mark.parametrize(("item", "reworded"), [
    ("Tom had 12 marbles. Tom gave 5 marbles to Ben. Ben lost 2 of them. How many marbles does Ben have?",
     "Anna had 31 marbles. Anna gave 9 marbles to Paul. Paul lost 4 of them. How many marbles does Paul have?"),
    ("A shop sold 900 pens for 2 dollars each and then bought 300 more pens, so how many pens are left in it",
     "A shop sold 1,200 pens for 2.50 dollars each and then bought 1,500 more pens, so how many pens are left in it"),
])
def test_names_that_open_sentences_and_written_out_numbers(spark, item, reworded):
    """Questions made up for this test; every window is found again."""
    table = spark.createDataFrame([(1, f"In 2020. {reworded} Nobody knows.")], "doc_id long, text string")
    found = decontamination.benchmark_leaks(table, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.windows == r.item_windows, r.reworded) for r in found] == [(1, True, True)]


def test_items_that_are_short_or_full_of_numbers(spark):
    """Questions made up for this test."""
    items = ["What is the capital city of France?", "What is 12 + 7 * 3 - 4 / 2 + 9?", "Add 3 and 4", "Where is Rome?"]
    texts = [*(f"Number 5. They asked: {item} Nobody knew it." for item in items), "What is the capital city of Spain?", "What is 13 + 7 * 3 - 4 / 2 + 9?", "Add 3 and 5", "Where is Oslo?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.reworded) for r in found} == {(0, 0, False), (1, 1, False), (2, 2, False), (3, 3, False), (4, 0, True)}


def test_personal_data(spark, docs, empty):
    """Addresses, numbers and credentials are made up for this test."""
    texts = [
        "mail a.b@c-d.example, x@y then 1.2.3.4 and 1.2.3.400", "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "call +1 (212) 555-0100.\nor +12",
        *[f"word password={hashlib.md5(str(i).encode()).hexdigest()} word 2024 1234567890" for i in range(20)], *[f"order 12345678{i} was sent" for i in range(20)],
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(texts[r.doc_id][s.start:s.end], s.kind) for s in r.spans] for r in personal_data.find_personal_data(table, personal_data.learn_spans(table)).collect()}
    assert found[0] == [("a.b@c-d.example", "email"), ("1.2.3.4", "ip")]
    assert found[1] == [("4111 1111 1111 1111", "card")]
    assert found[2] == [("+1 (212) 555-0100", "phone")]
    assert all([kind for _, kind in found[i]] == ["secret"] for i in range(3, 23)) and not any(found[i] for i in range(23, 43))
    assert personal_data.find_personal_data(docs, personal_data.learn_spans(empty)).count() == len(rows())


def test_learned_kinds_of_personal_data(spark):
    """Precision and recall on made-up lines, each with the span that it holds or none."""
    pick = random.Random(5)
    number = lambda n: "".join(pick.choices("123456789", k=n))
    first, last = ["Mary", "Peter", "Sabine", "Carlos", "Sophie"], ["Miller", "Schneider", "Dupont", "Ortega", "Quill"]
    makers = [
        lambda: ("local_phone", "please call {} today", f"({number(3)}) 555-{number(4)}"),
        lambda: ("local_phone", "Telefon {}", f"030 {number(4)} {number(4)}"),
        lambda: ("address", "she lives at {}, Springfield 12345", f"{number(2)} Old Mill Road"),
        lambda: ("address", "er wohnt in der {} im Haus", f"Gartenstraße {number(2)}"),
        lambda: ("name", "yesterday {} wrote to us", f"{pick.choice(first)} {pick.choice(last)}"),
        lambda: ("name", "we asked Dr. {} about it", pick.choice(last)),
        lambda: ("password", "password: {}", pick.choice(["Hunter2!", "sesame", "l3t.me"])),
        lambda: ("password", "Passwort: {}", pick.choice(["geheim", "Sommer!", "katze7"])),
        lambda: (None, "released under the Apache License in {}", "2004"),
        lambda: (None, "the meeting on {} was long", f"03.11.20{number(2)}"),
        lambda: (None, "password: {}", "required"),
        lambda: (None, "they sold {} tickets in New York", f"{number(3)} {number(3)}"),
    ]
    texts, want = [], set()
    for i in range(600):
        kind, frame, value = makers[i % len(makers)]()
        texts.append(frame.format(value))
        if kind:
            want.add((i, frame.index("{"), frame.index("{") + len(value), kind))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, *s) for r in personal_data.find_personal_data(table, personal_data.learn_spans(table)).collect() for s in r.spans}
    for kind in ("local_phone", "address", "name", "password"):
        own, right = {x for x in found if x[3] == kind}, {x for x in want if x[3] == kind}
        assert len(own & right) >= 0.95 * max(len(own), len(right)), (kind, [(texts[x[0]], x) for x in own ^ right][:5])


@pytest.mark.parametrize("run", ["Aa ", "1", "a1b2c3d4 ", "12 Aa Bb ", "password:", "030 1234 ", "A"])
def test_long_lines_take_little_time(run):
    line = run * (300_000 // len(run))
    start = time.process_time()
    sum(1 for _ in personal_data.candidates(line, personal_data.exact_spans(line)))
    assert time.process_time() - start < 10


def test_license_notices(spark, docs, empty):
    table = spark.createDataFrame([
        (1, "Some words.\nReleased under the MIT License.\nMore words"), (2, "LICENSED under the apache license version 2.0"),
        (3, "The license of a driver was lost under the bridge"), (4, "Text before it. This work is licensed under the GNU General Public License, version 2. And after."),
    ], "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in license_scan.scan_licenses(table).collect()} == {(1, "MIT"), (2, "Apache-2.0"), (4, "GPL-2.0-only")}
    assert license_scan.scan_licenses(docs).count() == license_scan.scan_licenses(empty).count() == 0


@pytest.mark.parametrize("text,license", [
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.", "GPL-2.0-or-later"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", "AGPL-3.0-or-later"),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.", "LGPL-2.1-or-later"),
    ("This work is licensed under the GNU General Public License, version 1.", "GPL-1.0-only"),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007", "GPL-3.0-only"),
    ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License.", "CC-BY-NC-3.0"),
    ("Licensed under CC BY 1.0.", None),
    ("Copyright 2020 the authors. All rights reserved.", "LicenseRef-All-Rights-Reserved"),
    ("# SPDX-License-Identifier: BSD-3-Clause\nimport os", "BSD-3-Clause"),
    ("// SPDX-License-Identifier: MIT\n\nint main() {}", "MIT"),
    ("The tag SPDX-License-Identifier: names a licence.", None),
    ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.", "BSD-3-Clause"),
])
def test_similar_licenses_are_told_apart(spark, text, license):
    found = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert [r.license for r in found.collect()] == [license] * (license is not None)


def test_license_similarity_equals_brute_force(spark, sf0001):
    """Dice coefficients of distinct bigrams, for every line of the documents with a notice and its best template."""
    docs = license_scan.read_documents(spark, sf0001)
    grams = lambda text: {(a, b) for w in [re.findall(r"[^\W_]+", text.lower())] for a, b in zip(w, w[1:])}
    templates = [(name, grams(wording)) for name, wording in license_scan.TEMPLATES]
    want = {}
    for doc_id, text in docs.select("doc_id", "text").collect():
        for line in (text or "").split("\n"):
            own = grams(line)
            best = max((2 * len(own & t) / (len(own) + len(t)), name) for name, t in templates) if own else (0, "")
            if best[0] == 1:
                want[doc_id, best[1]] = 1.0
    found = {(r.doc_id, r.license): r.similarity for r in license_scan.document_licenses(spark, sf0001).collect()}
    assert found == want and want


def test_license_notices_wrapped_inside_a_paragraph(spark):
    """Texts made up for this test; the second is a comment block with a mark on each line."""
    text = "The parser was written for the data team. This work is licensed under the GNU\nGeneral Public License, version 3. See the manual for more about its use."
    docs = spark.createDataFrame([(1, text), (2, "# " + text.replace("\n", "\n# ") + "\n#\n# Other words"), (3, text.replace("\n", "\r\n"))], "doc_id long, text string")
    assert {(r.doc_id, r.license, r.similarity, r.notices) for r in license_scan.scan_licenses(docs).collect()} == {(i, "GPL-3.0-only", 1.0, 1) for i in (1, 2, 3)}


@pytest.mark.parametrize("block_bytes", [16 << 20, 20_000])
def test_backoff_scores(docs, empty, monkeypatch, block_bytes):
    """Scores under all rows and under some of them, in one block and in several."""
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    data = [(doc_id, WORD.findall(fold(text))) for doc_id, text, *_ in rows()]
    for learned, chosen in ((None, lambda i: True), (F.col("doc_id") < 4, lambda i: i is not None and i < 4)):
        counts = Counter(tuple(w[i - k:i]) for doc_id, w in data if chosen(doc_id) for i in range(1, len(w) + 1) for k in range(min(i, 3) + 1))

        def score(gram: tuple) -> float:
            if counts[gram]:
                return counts[gram] / counts[gram[:-1]]
            return 1 / counts[()] if len(gram) == 1 else 0.4 * score(gram[1:])

        want = sorted((len(w), float(sum(np.log(score(tuple(w[max(0, i - 2):i + 1]))) for i in range(len(w))))) for _, w in data)
        got = sorted((r.n_words, r.log_score) for r in language_model.score_documents(docs, learned).collect())
        assert np.allclose(got, want)
    assert language_model.score_documents(empty).count() == 0


def test_word_order_enters_the_score(spark):
    """Texts made up for this test: the same words, once in an order that the corpus knows from a single other text."""
    text = words(51, 60)
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(text)), (3, " ".join(sorted(text)))], "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score_documents(docs, F.col("doc_id") == 1).collect()}
    assert found[2] == found[1] > found[3] + 1


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library_on_odd_characters(name):
    """Control characters, white space of all kinds and combining marks between words (text made up for the test)."""
    parts = [" ", "\n", " \x01", "\x01", "a", "B", "é", "é", "!", "'s", "1", "\t", " ", "　", " ", " ́", "\x00", "\r\n", " the"]
    random = np.random.default_rng(5)
    texts = ["".join(random.choice(parts, size)) for size in random.integers(0, 25, 3000)] + ["", None]
    own = encoder(read_vocabulary(name), 1)
    ids, first = own.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[first[i]:first[i + 1]].tolist() == own.tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_different_texts_under_one_id_do_not_link(spark):
    """Two made-up texts share id 5; each has a near copy of its own, and the two pairs stay apart."""
    one, other = words(31, 80), words(32, 80)
    near = lambda text: " ".join([*text[:-1], "changed"])
    docs = spark.createDataFrame([(5, " ".join(one)), (5, " ".join(other)), (7, near(one)), (3, near(other))], "doc_id long, text string")
    found = sorted((r.doc_id, r.component_id) for r in jaccard_join.similar_groups(docs).collect())
    assert found == [(3, 3), (5, 3), (5, 5), (7, 5)]


def test_filters_judge_rows_by_their_own_text(spark):
    """Made-up rows under repeated and missing ids: of each pair of near copies one stays, and only the leaking text goes."""
    one, other, third = words(41, 80), words(42, 80), words(43, 80)
    near = lambda text: " ".join([*text[:-1], "changed"])
    texts = [(5, " ".join(one)), (5, " ".join(other)), (5, " ".join(other)), (7, near(one)), (3, near(other)), (None, " ".join(third)), (None, near(third)), (None, near(one)), (9, None), (None, "")]
    docs = spark.createDataFrame([(*x, "clash") for x in texts], "doc_id long, text string, row string")
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(found) == 5 and {(5, " ".join(one)), (3, near(other)), (9, None), (None, "")} <= set(found)
    benchmark = spark.createDataFrame([(1, " ".join(other)), (2, " ".join(third))], "item_id long, text string")
    left = decontamination.drop_leaks(docs, benchmark)
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([texts[0], texts[3], texts[7], texts[8], texts[9]])
