"""Bucketed ordering operators and the exact median against pandas on built data."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from siteflow.operators.quantiles import exact_lower_median
from siteflow.operators.sequences import with_latest, with_neighbors, with_running_count


def _events(n_hot=3000, seed=5):
    """Made-up events: one hot group spanning many hours, small groups, ties in time."""
    rnd = random.Random(seed)
    base = datetime(2026, 9, 1)
    rows = []
    eid = 0
    for g, n in [("hot", n_hot), ("a", 5), ("b", 1), (None, 4)]:
        for _ in range(n):
            eid += 1
            ts = base + timedelta(seconds=rnd.randrange(0, 3 * 86400) // 60 * 60)
            rows.append((g, eid, ts, rnd.choice(["/", "/x", "/y"])))
    return rows


def test_neighbors_match_pandas(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "g string, id bigint, ts timestamp, v string")
    got = with_neighbors(df, ["g"], ["ts", "id"], F.date_trunc("hour", "ts"), ["v"])
    got = {r.id: (r._prev.id if r._prev else None, r._next.id if r._next else None, r._prev.v if r._prev else None) for r in got.collect()}
    pdf = pd.DataFrame(rows, columns=["g", "id", "ts", "v"]).sort_values(["ts", "id"])
    want = {}
    for _g, grp in pdf.groupby(pdf["g"].fillna("\x00null"), sort=False):
        ids, vs = list(grp["id"]), list(grp["v"])
        for i, x in enumerate(ids):
            want[x] = (ids[i - 1] if i else None, ids[i + 1] if i + 1 < len(ids) else None, vs[i - 1] if i else None)
    assert got == want


def test_running_count_matches_pandas(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "g string, id bigint, ts timestamp, v string")
    out = with_running_count(df, ["g"], ["ts", "id"], F.date_trunc("hour", "ts"), F.col("v") == "/", "k")
    got = {r.id: r.k for r in out.collect()}
    pdf = pd.DataFrame(rows, columns=["g", "id", "ts", "v"]).sort_values(["ts", "id"])
    pdf["f"] = (pdf["v"] == "/").astype(int)
    pdf["k"] = pdf.groupby(pdf["g"].fillna("\x00null"))["f"].cumsum()
    assert got == dict(zip(pdf["id"], pdf["k"]))


def test_exact_lower_median_large_and_small_groups(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(30000):
        rows.append(("big", float(rnd.randrange(0, 5000)) / 7.0))  # many duplicates
    rows += [("small", float(x)) for x in [3, 1, 2, 2]] + [("nulls", None), ("mixed", None), ("mixed", 4.0)]
    rows += [("signed", x) for x in [-5.5, -5.4999, -0.2, 0.0, 0.1, 7.0]]
    df = spark.createDataFrame(rows, "k string, v double")
    out = {r.k: (r.n, r.median) for r in exact_lower_median(df, ["k"], "v", [F.count("*").alias("n")], "median").collect()}
    for key in ["big", "small", "nulls", "mixed", "signed"]:
        values = sorted(v for k, v in rows if k == key and v is not None)
        want = values[math.ceil(len(values) / 2) - 1] if values else None
        assert out[key][1] == want, key
        assert out[key][0] == sum(1 for k, _ in rows if k == key)


def test_latest_event_before_a_row(spark):
    """Against brute force: ties in time, events of earlier days, keys without events."""
    rnd = random.Random(4)
    moment = lambda: datetime(2026, 9, 1) + timedelta(hours=6 * rnd.randrange(40))
    rows = [(i, rnd.choice("abcd"), moment()) for i in range(300)]
    events = [(rnd.choice("abc"), moment(), i, rnd.randrange(9)) for i in range(120)]
    left = spark.createDataFrame(rows, "id int, k string, at timestamp")
    right = spark.createDataFrame(events, "k string, time timestamp, event int, value int")
    for inclusive in (True, False):
        got = {r.id: r.last and r.last.event for r in with_latest(left, right, "k", "at", "last", inclusive).collect()}
        for i, key, at in rows:
            before = [(time, event) for k, time, event, _ in events if k == key and (time < at or inclusive and time == at)]
            assert got[i] == (max(before)[1] if before else None)
