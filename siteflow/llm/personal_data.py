"""Personal data in texts: exact patterns plus weakly supervised spans.

Four kinds have exact rules: e-mail addresses, IPv4 addresses, payment card
numbers and international phone numbers.  Keys, passwords, national phone
numbers, postal addresses and names have none, so several labelers vote on
candidate spans of each kind (see ``span_candidates``).  Expectation-maximisation
estimates from the votes alone how reliable each labeler is.  The resulting labels
train a logistic span classifier for each kind, whose positives are added where at
least one labeler voted for the span.

Votes and features take few values, so both models learn from the counts of
their combinations over all documents; these tables do not grow with the
corpus.

Odd rows: a null text is empty.  Every row gets its own result, repeated ids
included.  Without any candidate nothing is learned and no span is added.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.llm.common import read_documents
from siteflow.llm.span_candidates import LEARNED, Candidate, candidates

EXACT = ("email", "ip", "card", "phone")
KINDS = (*EXACT, *LEARNED)
#: An e-mail address in two parts: where the first has no second, no later start in it has.
MAILBOX, DOMAIN = re.compile(r"[A-Za-z0-9._%+-]+"), re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Starts only where a number does, so that a long run of digits is read once.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Stretches outside of which an e-mail or IP address cannot lie.
EMAIL_RUN, IP_RUN = re.compile(r"[A-Za-z0-9._%+@-]+"), re.compile(r"[0-9.]+")
#: A line without any of these holds no span of an exact kind.
MARK = re.compile(r"[0-9@]")


def luhn(digits: str) -> bool:
    """Whether the check digit of ``digits`` is right."""
    values = [int(x) for x in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * x, 10)) for x in values[1::2])) % 10 == 0


def email_spans(line: str) -> Iterator[tuple[int, int]]:
    """Start and end of the e-mail addresses in ``line``, in time proportional to its length."""
    at = 0
    while box := MAILBOX.search(line, at):
        domain = DOMAIN.match(line, box.end())
        at = domain.end() if domain else box.end()
        if domain:
            yield box.start(), at


def exact_spans(line: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of the four exact kinds in one line."""
    found = []
    if not MARK.search(line):
        return found
    if "@" in line:
        for run in EMAIL_RUN.finditer(line):
            if "@" in run.group():
                found += [(run.start() + start, run.start() + end, "email") for start, end in email_spans(run.group())]
    if line.count(".") > 2:
        for run in IP_RUN.finditer(line):
            if run.group().count(".") > 2:
                found += [(run.start() + m.start(), run.start() + m.end(), "ip") for m in IP.finditer(run.group())
                          if all(len(x := part.lstrip("0")) < 4 and int(x or 0) <= 255 for part in m.group().split("."))]
    for m in CARD.finditer(line):
        digits = m.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), m.end(), "card"))
    if "+" in line:
        found += [(m.start(), m.end(), "phone") for m in PHONE.finditer(line) if 9 <= sum(x.isdigit() for x in m.group()) <= 15]
    return found


def text_lines(text: str | None) -> Iterator[tuple[int, str]]:
    """Start and content of the lines of ``text``; none holds part of a span of the next."""
    start = 0
    for line in (text or "").split("\n"):
        yield start, line
        start += len(line) + 1


def combination_counts(docs: DataFrame) -> list:
    """How often each combination of kind, votes and features occurs in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for _, line in text_lines(text):
                    total.update(x[2:] for x in candidates(line, exact_spans(line)))
        kinds, votes, features = zip(*total) if total else ((), (), ())
        yield pa.RecordBatch.from_arrays([
            pa.array(kinds, pa.string()), pa.array(map(list, votes), pa.list_(pa.int32())), pa.array(map(list, features), pa.list_(pa.int32())), pa.array(total.values(), pa.int64()),
        ], names=["kind", "votes", "features", "n"])

    keys = ["kind", "votes", "features"]
    return docs.select("text").mapInArrow(count, "kind string, votes array<int>, features array<int>, n long").groupBy(keys).agg(F.sum("n").alias("n")).orderBy(keys).collect()


def labeler_consensus(votes: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote combination is a true span, by expectation-maximisation.

    Labelers are taken to be no worse than chance: a vote for a span never lowers its
    probability, one against never raises it, and no opinion leaves it alone.
    """
    p = np.where(votes == 2, 0.5, votes).mean(axis=1)
    for _ in range(rounds):
        logit = np.full(len(votes), math.log((p @ n + 1) / ((1 - p) @ n + 1)))
        for labeler in votes.T:
            for vote, side in ((0, -1), (1, 1)):
                own = labeler == vote
                yes, no = (p[own] @ n[own] + 1) / (p @ n + 3), ((1 - p[own]) @ n[own] + 1) / ((1 - p) @ n + 3)
                logit[own] += side * max(0.0, side * math.log(yes / no))
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return p


def expand(features: np.ndarray) -> np.ndarray:
    """One column for each value of each feature, and a constant."""
    return np.concatenate([np.ones((len(features), 1)), *[np.eye(width)[features[:, i]] for i, width in enumerate((11, 5, 10, 2, 2))]], axis=1)


def fit_classifier(features: np.ndarray, p: np.ndarray, n: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Logistic regression on soft labels ``p`` with counts ``n``, by Newton steps."""
    x = expand(features)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (p - guess)) - weights
        weights += np.linalg.solve((x.T * (n * guess * (1 - guess))) @ x + np.eye(len(weights)), slope)
    return weights


def learn_spans(docs: DataFrame) -> dict[str, np.ndarray]:
    """Weights of the span classifier of each kind, learned from the labelers' votes on ``docs``."""
    rows, weights = combination_counts(docs), {}
    for kind in sorted({r.kind for r in rows}):
        own = [r for r in rows if r.kind == kind]
        n = np.array([r.n for r in own], dtype=float)
        weights[kind] = fit_classifier(np.array([r.features for r in own]), labeler_consensus(np.array([r.votes for r in own]), n), n)
    return weights


def find_personal_data(docs: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``spans`` (start, end, kind; code points, end exclusive) of each row of ``docs``."""
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decided: dict[tuple, bool] = {}  # features take few values

        def personal(x: Candidate) -> bool:
            key = x.kind, x.features
            if key not in decided:
                decided[key] = x.kind in weights and (expand(np.array([x.features])) @ weights[x.kind])[0] > 0
            return decided[key] and 1 in x.votes

        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                found = []
                for at, line in text_lines(text):
                    exact = exact_spans(line)
                    found += [(at + a, at + b, kind) for a, b, kind in exact]
                    if weights:
                        found += [(at + x.start, at + x.end, x.kind) for x in candidates(line, exact) if personal(x)]
                found.sort(key=lambda x: (x[0], KINDS.index(x[2])))
                out.append([{"start": a, "end": b, "kind": kind} for a, b, kind in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, spans)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, "doc_id long, spans array<struct<start: long, end: long, kind: string>>")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind and all spans."""
    docs = read_documents(spark, base_dir)
    found = find_personal_data(docs, learn_spans(docs))
    text = lambda spans: F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in EXACT], F.sha2(text(F.filter("spans", lambda x: x["kind"].isin(*EXACT))), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"), *[count(kind) for kind in LEARNED])
