"""Physical plans: row-level steps stay in the JVM without shuffles; scans are pruned."""

from __future__ import annotations

from pyspark.sql import functions as F
from siteflow.operators.routes import attribute_routes
from siteflow.plans import logins, traffic
from siteflow.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_attribution_has_no_shuffle_or_python(spark, sf001):
    df = attribute_routes(read_table(spark, sf001, "http_requests"))
    plan = _plan(df)
    assert "Exchange" not in plan and "Python" not in plan


def test_filter_reaches_parquet_scan(spark, sf001):
    df = logins.accepted_login_posts(spark, sf001).filter(F.col("post_id") < 100)
    scan = [line for line in _plan(df).splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(post_id), LessThan(post_id,100)]" in scan


def test_top_k_per_group_limits_before_shuffle(spark, sf001):
    plan = _plan(traffic.slowest_requests_per_route(spark, sf001))
    assert "WindowGroupLimit" in plan
