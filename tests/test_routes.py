"""Route attribution and URL helpers on hand-built request URLs."""

from __future__ import annotations

from pyspark.sql import functions as F

from siteflow.functions.urls import (
    decode_escapes_keep_invalid,
    decode_escapes_or_keep,
    query_names,
    query_param,
    url_query,
)
from siteflow.operators.routes import SITE_ROUTES, attribute_routes, load_route_set, route_traffic, unmatched_paths

URLS = [
    (1, "/", "/", "home"),
    (2, "https://example.com", "/", "home"),
    (3, "/login?next=/x#top", "/login", "login"),
    (4, "http://example.com:8000/login", "/login", "login"),
    (5, "/admin/auth/user/", "/admin/auth/user/", "admin"),
    (6, "/admin", "/admin", None),
    (7, "/login/", "/login/", None),
    (8, "/Login", "/Login", None),
    (9, "//login", "//login", None),
    (10, "/%6Cogin", "/%6Cogin", None),
    (11, "/a b", "/a b", None),
    (12, "", None, None),
    (13, None, None, None),
    (14, "HTTPS://Host.example/admin/x?q=1", "/admin/x", "admin"),
    (15, "/été?x", "/été", None),
    (16, "?only=query", "/", "home"),
    (17, "#frag", "/", "home"),
    (18, "1http://x/login", "1http://x/login", None),
]


def _df(spark):
    return spark.createDataFrame([(r[0], r[1]) for r in URLS], "request_id bigint, url string")


def test_attribution_fixture(spark):
    out = {r.request_id: (r.path, r.route) for r in attribute_routes(_df(spark)).collect()}
    for rid, _url, path, route in URLS:
        assert out[rid] == (path, route), rid


def test_first_match_wins_not_longest(spark):
    routes = [("broad", "prefix", "/a/"), ("narrow", "exact", "/a/b")]
    df = spark.createDataFrame([(1, "/a/b")], "request_id bigint, url string")
    assert attribute_routes(df, routes=routes).first().route == "broad"


def test_empty_route_list_matches_nothing(spark):
    out = attribute_routes(_df(spark), routes=[]).collect()
    assert all(r.route is None for r in out)
    assert len(out) == len(URLS)


def test_traffic_sums_to_input(spark):
    att = attribute_routes(_df(spark))
    traffic = {r.route: (r.hits, r.distinct_paths) for r in route_traffic(att).collect()}
    assert sum(h for h, _ in traffic.values()) == len(URLS)
    assert traffic["home"] == (4, 1)
    unmatched = {r.path: r.hits for r in unmatched_paths(att).collect()}
    assert None not in unmatched
    assert unmatched["/admin"] == 1 and "/" not in unmatched


def test_route_set_from_table(spark):
    table = spark.createDataFrame(
        [("s", 2, "b", "exact", "/b"), ("s", 1, "a", "prefix", "/"), ("s", 1, "a", "prefix", "/"), ("t", 1, "x", "exact", "/")],
        "route_set string, position int, name string, kind string, pattern string",
    )
    assert load_route_set(table, "s") == [("a", "prefix", "/"), ("b", "exact", "/b")]
    assert load_route_set(table, "missing") == []


def test_query_helpers(spark):
    df = spark.createDataFrame(
        [("/login?next=%2Fa%2Bb&next=2&&x=&y",), ("/x#a?b=1&c",), ("/p",), ("/q?next",)], "url string"
    )
    rows = df.select(
        url_query("url").alias("q"), query_names(url_query("url")).alias("n"), query_param(url_query("url"), "next").alias("v")
    ).collect()
    assert rows[0].q == "next=%2Fa%2Bb&next=2&&x=&y"
    assert list(rows[0].n) == ["next", "x", "y"]
    assert rows[0].v == "%2Fa%2Bb"
    assert rows[1].q == "b=1&c" and list(rows[1].n) == ["b", "c"] and rows[1].v is None
    assert rows[2].q is None and rows[2].n is None
    assert rows[3].v == ""


def test_percent_decoding_helpers():
    assert decode_escapes_or_keep("/%61%2B+") == "/a++"
    assert decode_escapes_or_keep("/%ff") == "/%ff"
    assert decode_escapes_or_keep("/%zz%61") == "/%zz%61"
    assert decode_escapes_or_keep("/%C3%A9") == "/é"
    assert decode_escapes_keep_invalid("/%61dmin/%zz%ff%C3%A9") == "/admin/%zz%FFé"
    assert decode_escapes_keep_invalid(None) is None


def test_site_routes_order():
    assert [r[0] for r in SITE_ROUTES] == ["admin", "home", "login"]


def test_attribution_keeps_rows_and_has_no_python(spark):
    att = attribute_routes(_df(spark))
    assert att.count() == len(URLS)
    plan = att._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan
    assert set(att.columns) >= {"request_id", "url", "path", "route"}
    assert att.filter(F.col("route").isNull()).count() == 10
