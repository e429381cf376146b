"""Erasure, return scores, visit reports, client summaries and latency levels, against brute force."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from ipaddress import ip_address, ip_network

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteflow.operators.graph import connected_components
from siteflow.plans import clients, erasure, latency, returns, visits
from siteflow.sources.tables import SCHEMAS, table_path
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

START = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def write_requests(spark, folder, rows: list[dict]) -> str:
    """A folder with an http_requests table of made-up ``rows``; other columns are null."""
    schema = SCHEMAS["http_requests"]
    whole = [tuple({"request_id": i, **row}.get(name) for name in schema.fieldNames()) for i, row in enumerate(rows)]
    spark.createDataFrame(whole, schema).repartition(3).write.parquet(table_path(str(folder), "http_requests"))
    return str(folder)


def test_erasure_matches_sql_and_leaves_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "kept")
    removed = spark_rows(erasure.account_erasure(spark, sf001, out))
    assert_same_rows(removed, duck_rows(duck(sf001), erasure.ACCOUNT_ERASURE_SQL), "account_erasure")
    gone = Counter(source for source, _ in removed)
    for name in erasure.PERSONAL:
        key = SCHEMAS[name].fieldNames()[0]
        before, after = (spark.read.parquet(table_path(base, name)) for base in (sf001, out))
        assert before.select(key).distinct().count() - gone[name] == after.select(key).distinct().count()
        assert after.exceptAll(before.select(after.columns)).isEmpty()
    assert erasure.account_erasure(spark, out).isEmpty()


def test_return_scores_rank_accounts_and_ignore_later_uses(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.1")
    scores = {row.user_id: row.score for row in returns.account_return_score(spark, base).collect()}
    assert all(0 <= score <= 1 for score in scores.values())
    end = returns.AS_OF + dt.timedelta(days=returns.HORIZON)
    came = {row.user_id for row in returns.daily_uses(spark, base, end).filter(F.col("back") < returns.HORIZON).select("user_id").distinct().collect()}
    ranked = sorted(scores, key=scores.get)
    better = Counter(scores.values())
    below, seen = {}, 0
    for score in sorted(better):
        below[score] = seen + better[score] / 2
        seen += better[score]
    yes = [user for user in ranked if user in came]
    assert len(ranked) > 1000
    wins = sum(below[scores[user]] for user in yes) - len(yes) ** 2 / 2
    assert wins / (len(yes) * (len(ranked) - len(yes))) >= 0.7

    for name, at in (("http_requests", "ts"), ("signin_log", "seen_at"), ("web_sessions", None)):
        table = spark.read.parquet(table_path(base, name))
        table = table if at is None else table.filter(F.col(at) < F.lit(returns.AS_OF))
        table.write.parquet(table_path(str(tmp_path), name))
    assert {row.user_id: row.score for row in returns.account_return_score(spark, str(tmp_path)).collect()} == scores


@pytest.mark.parametrize("name", ["peak_open_visits_hourly", "frequent_visit_paths"])
def test_visit_reports_match_sql(spark, sf001, name):
    assert_same_rows(spark_rows(getattr(visits, name)(spark, sf001)), duck_rows(duck(sf001), getattr(visits, f"{name.upper()}_SQL")), name)


def test_long_frequent_paths_equal_brute_force(spark, tmp_path):
    pick = random.Random(5)
    rows, walks = [], []
    for client in range(60):
        pages = ["/a", "/b", "/c", "/d", "/e", "/f"] if client % 3 else pick.choices(["/a", "/b", "/b", "/c"], k=9)
        walks.append([page for i, page in enumerate(pages) if i == 0 or page != pages[i - 1]])
        rows += [{"client_ip": f"10.0.0.{client}", "ts": START + dt.timedelta(minutes=14 * i), "url": page, "method": "get"} for i, page in enumerate(pages)]
    held = Counter(part for walk in walks for part in {tuple(walk[i:j]) for i in range(len(walk)) for j in range(i + 2, len(walk) + 1)})
    got = {tuple(row.pages): row.visits for row in visits.frequent_visit_paths(spark, write_requests(spark, tmp_path, rows), share=0.1).collect()}
    assert got == {part: n for part, n in held.items() if n >= 6}
    assert max(map(len, got)) == 6


def test_open_visits_touch_and_hours_without_any(spark, tmp_path):
    times = [(1, 0), (1, 20), (2, 20), (2, 40), (3, 185)]  # client 2 begins at the instant at which client 1 ends
    rows = [{"client_ip": str(client), "ts": START + dt.timedelta(minutes=minute)} for client, minute in times]
    got = [(row.hour.hour, row.peak, row.peak_at and row.peak_at.minute) for row in visits.peak_open_visits_hourly(spark, write_requests(spark, tmp_path, rows)).orderBy("hour").collect()]
    assert [x[1:] for x in got] == [(2, 20), (0, None), (0, None), (1, 5)]


def test_client_summaries_answer_any_period(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.1")
    lines = spark.read.parquet(table_path(base, "http_requests")).select("ts", "client_ip")
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    clients.add_daily_clients(lines, whole)
    late = F.pmod(F.hash("client_ip", "ts"), F.lit(3)) == 0
    clients.add_daily_clients(lines.filter(~late), parts)
    clients.add_daily_clients(lines.filter(late), parts)
    clients.add_daily_clients(lines.limit(500), parts)  # delivered again
    day = START.date()
    asked = [(day + dt.timedelta(a), day + dt.timedelta(b)) for a, b in ((0, 0), (3, 50), (0, 90), (400, 410))]
    periods = spark.createDataFrame(asked, "first date, last date")
    found = [sorted(map(tuple, clients.clients_in_periods(spark.read.parquet(path), periods).collect())) for path in (whole, parts)]
    assert found[0] == found[1]
    for first, last, estimate in found[0]:
        exact = duck(base).execute("SELECT count(DISTINCT client_ip) FROM http_requests WHERE CAST(timezone('UTC', ts) AS DATE) BETWEEN ? AND ?", [first, last]).fetchone()[0]
        assert abs(estimate - exact) <= max(5, 0.05 * exact)
    rolling = {(row.day, row.days): row.clients for row in clients.active_clients_rolling(spark, base).collect()}
    assert len(rolling) == 2 * 91 and rolling[day + dt.timedelta(6), 7] == rolling[day + dt.timedelta(6), 30]


def expected_ranges(texts: list[str], share: float) -> set[tuple]:
    known = []
    for text in texts:
        try:
            known.append(ip_address(text))
        except ValueError:
            pass
    out, free = set(), list(known)
    for version, prefixes in ((4, (32, 24, 16, 8)), (6, (128, 64, 48, 32))):
        for bits in prefixes:
            whole, rest = (Counter(ip_network((x, bits), strict=False) for x in some if x.version == version) for some in (known, free))
            busy = {network for network, n in rest.items() if n >= share * len(texts)}
            free = [x for x in free if x.version != version or ip_network((x, bits), strict=False) not in busy]
            out |= {(f"{x.network_address.exploded}/{bits}", whole[x], rest[x]) for x in busy}
    return out


def test_busy_ranges_equal_brute_force(spark, sf001, tmp_path):
    pick = random.Random(6)
    texts = [f"10.{pick.choice('1239')}.{pick.randrange(4)}.{pick.randrange(200)}" for _ in range(700)] + ["10.1.1.7"] * 80
    texts += pick.choices(["2001:db8::1", "2001:0DB8:0:0::1", "2001:db8:0:0:5::9", "2001:db8:7::1", "::ffff:10.1.1.7", "fe80::1%eth0", "010.1.1.7", "unknown", ""], k=200)
    base = write_requests(spark, tmp_path, [{"client_ip": text, "ts": START} for text in texts])
    plain = ["" if "%" in text else text for text in texts]
    assert {tuple(row) for row in clients.busy_address_ranges(spark, base, 0.04).collect()} == expected_ranges(plain, 0.04)
    logged = [row[0] for row in duck(sf001).execute("SELECT any_value(client_ip) FROM http_requests GROUP BY request_id").fetchall()]
    assert {tuple(row) for row in clients.busy_address_ranges(spark, sf001).collect()} == expected_ranges(logged, 0.01)


def cheapest_cut(values: list[float], shortest: int) -> list[int]:
    """The cheapest cut among all of them."""
    n = len(values)
    charge = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n)

    def cuts(begin: int):
        yield [begin]
        for middle in range(begin + shortest, n - shortest + 1):
            for rest in cuts(middle):
                yield [begin, *rest]

    def cost(cut: list[int]) -> float:
        return sum(np.var(values[a:b]) * (b - a) + charge for a, b in zip(cut, [*cut[1:], n]))

    return min(cuts(0), key=lambda cut: (round(cost(cut), 9), len(cut), cut))


def test_latency_stretches_are_the_cheapest():
    pick = np.random.default_rng(7)
    for levels in ((100, 100, 100), (100, 180, 90), (50, 50, 200)):
        values = np.concatenate([pick.normal(level, 5, 9) for level in levels])
        assert latency.stretches(values) == cheapest_cut(values.tolist(), 7)
        assert latency.stretches(values * 1000) == latency.stretches(values)
    assert latency.stretches(np.full(40, 0.1)) == [0]
    assert latency.stretches(np.arange(13.0)) == [0]


def test_latency_shift_of_one_route(spark, tmp_path):
    rows = [{"client_ip": "a", "ts": START + dt.timedelta(days=day, minutes=i), "url": url, "duration_ms": (30.0 if url == "/login" and day >= 20 else 10.0) + day % 3 + i}
            for day in range(40) for i in range(3) for url in ("/login", "/", "/nowhere")]
    got = defaultdict(list)
    for row in latency.route_latency_shifts(spark, write_requests(spark, tmp_path, rows)).orderBy("first_day").collect():
        got[row.route].append((row.first_day.isoformat(), row.last_day.isoformat(), row.factor and round(row.factor, 1)))
    assert got["login"] == [("2026-09-01", "2026-09-20", None), ("2026-09-21", "2026-10-10", 2.7)]
    assert [len(got[route]) for route in ("home", None)] == [1, 1]


@pytest.mark.parametrize("task_edges", [500_000, 50, 0])
def test_components_equal_brute_force(spark, task_edges):
    """Also where the graph is contracted over several rounds."""
    pick = random.Random(3)
    edges = [(pick.randrange(600), pick.randrange(600)) for _ in range(330)] + [(i, i + 1) for i in range(1000, 1100)] + [(9999, 9999)]
    group = {x: x for edge in edges for x in edge}
    for a, b in edges:
        low, high = sorted((group[a], group[b]))
        group = {x: low if g == high else g for x, g in group.items()}
    found = connected_components(spark.createDataFrame(edges, "src long, dst long").repartition(4), task_edges=task_edges)
    assert {row.node: row.component for row in found.collect()} == group
