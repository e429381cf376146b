"""Queries without reference SQL, checked against brute-force Python over the same rows."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from siteflow.plans import logins, traffic

@pytest.fixture(params=["sf0.01", "odd"])
def base(data_root, request):
    """The sf0.01 tables and the small copy with nulls, repeated rows and keys."""
    return os.path.join(data_root, request.param)


PATH_RE = re.compile(r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", re.S)


def _path(url):
    if url is None or url == "":
        return None
    return PATH_RE.match(url).group(1) or "/"


def _route(path):
    if path is None:
        return None
    if path.startswith("/admin/"):
        return "admin"
    if path == "/":
        return "home"
    if path == "/login":
        return "login"
    return None


def _unique_requests(base):
    con = duckdb.connect()
    return con.execute(
        f"SELECT DISTINCT ON (request_id) request_id, url, client_ip, duration_ms FROM '{os.path.join(base, 'http_requests.parquet')}'"
    ).fetchall()


def test_heavy_hitters_within_bounds(spark, base):
    con = duckdb.connect()
    rows = con.execute(f"SELECT client_ip, count(*) FROM '{os.path.join(base, 'http_requests.parquet')}' GROUP BY 1").fetchall()
    total = sum(n for _, n in rows)
    true = dict(rows)
    got = {r.client_ip: r.est_requests for r in traffic.heavy_hitter_clients_approx(spark, base).collect()}
    for ip, n in true.items():
        if n >= 0.01 * total:
            assert ip in got
    for ip, est in got.items():
        assert true[ip] >= 0.009 * total
        assert abs(est - true[ip]) <= 0.001 * total


def test_latency_percentiles_rank_error(spark, base):
    durations = defaultdict(list)
    for _rid, url, _ip, d in _unique_requests(base):
        if d is not None:
            durations[_route(_path(url))].append(d)
    got = {r.route: r for r in traffic.route_latency_percentiles(spark, base).collect()}
    assert set(got) == set(durations)
    for route, values in durations.items():
        values.sort()
        n = len(values)
        assert got[route].requests == n
        for q, v in [(0.5, got[route].p50), (0.95, got[route].p95), (0.99, got[route].p99)]:
            target = math.ceil(q * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (route, q)


def test_distinct_estimates_within_error(spark, base):
    con = duckdb.connect()
    src = os.path.join(base, "http_requests.parquet")
    exact = dict(
        ((d, r), n)
        for d, r, n in con.execute(
            f"""SELECT CAST(timezone('UTC', ts) AS DATE), route, count(DISTINCT client_ip) FROM
                (SELECT *, CASE WHEN starts_with(p, '/admin/') THEN 'admin' WHEN p = '/' THEN 'home' WHEN p = '/login' THEN 'login' END AS route
                 FROM (SELECT *, CASE WHEN url IS NULL OR url = '' THEN NULL
                   WHEN regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)', 1) = '' THEN '/'
                   ELSE regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)', 1) END AS p FROM '{src}'))
                GROUP BY ALL"""
        ).fetchall()
    )
    got = {(r.day, r.route): r.clients for r in traffic.distinct_clients_daily_approx(spark, base).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (0.05 * n if n >= 100 else 5), k


def test_stratified_sample_bounds_and_determinism(spark, base):
    rows = _unique_requests(base)
    strata = Counter(_route(_path(u)) for _r, u, _i, _d in rows)
    first = {}
    for rid, url, _i, _d in rows:
        r = _route(_path(url))
        first[r] = min(first.get(r, rid), rid)
    a = traffic.stratified_request_sample(spark, base, seed=3).collect()
    b = traffic.stratified_request_sample(spark, base, seed=3).collect()
    assert sorted(x.request_id for x in a) == sorted(x.request_id for x in b)
    ids = [x.request_id for x in a]
    assert len(ids) == len(set(ids))
    kept = Counter(x.route for x in a)
    for r, n in strata.items():
        assert abs(kept[r] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1, r
        assert first[r] in ids


def test_identity_clusters_match_union_find(spark, sf0001):
    con = duckdb.connect()
    rows = con.execute(
        f"""SELECT DISTINCT ON (post_id) client_ip, session_key,
             lower(trim(replace(replace(email, chr(13), ''), chr(10), ''), ' ' || chr(9) || chr(12)))
            FROM '{os.path.join(sf0001, 'login_posts.parquet')}'"""
    ).fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ip, s, e in rows:
        nodes = ["ip:" + ip] + (["session:" + s] if s is not None else []) + (["email:" + e] if e else [])
        for n in nodes:
            find(n)
        for n in nodes[1:]:
            ra, rb = find(nodes[0]), find(n)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in list(parent)}
    size = Counter(comp.values())
    want = {n: (c, size[c]) for n, c in comp.items()}
    got = {r.node: (r.cluster, r.size) for r in logins.identity_clusters(spark, sf0001).collect()}
    assert got == want
