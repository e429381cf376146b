"""Inputs shared by the request-log jobs, plus SQL fragments for their tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.functions import timeutil as T
from siteflow.operators.dedup import drop_copies
from siteflow.operators.routes import SITE_ROUTES, attribute_routes
from siteflow.sources.tables import read_table


def request_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """All logged request lines, redelivered copies included."""
    return read_table(spark, base_dir, "http_requests")


def unique_requests(spark: SparkSession, base_dir: str, cols: Sequence[str] | None = None) -> DataFrame:
    """One line per request_id.

    Copies of a request are identical, so any one is kept.  This is a
    shuffle on request_id; callers select their columns afterwards and the
    optimizer prunes the rest before the shuffle.
    """
    return drop_copies(request_log(spark, base_dir), "request_id", cols)


def routed_requests(
    spark: SparkSession, base_dir: str, distinct: bool = True, cols: Sequence[str | Column] | None = None
) -> DataFrame:
    """Requests with ``path`` and the site's ``route`` attached.

    With ``cols``, the columns are request_id, route and ``cols``: names,
    ``path`` among them, or expressions over the log line.  They are made
    before copies are dropped, so that only they are shuffled and not the URL,
    which can be long.
    """
    if distinct and cols is None:
        return attribute_routes(unique_requests(spark, base_dir), "url", SITE_ROUTES)
    df = attribute_routes(request_log(spark, base_dir), "url", SITE_ROUTES)
    if cols is not None:
        df = df.select("request_id", "route", *cols)
    return df.distinct() if distinct else df


def utc_day(ts_col: str) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return T.utc_day(ts_col)


def utc_hour(ts_col: str) -> F.Column:
    """Timestamp truncated to its UTC hour, whatever the session time zone."""
    return T.utc_hour(ts_col)


def unique_posts(spark: SparkSession, base_dir: str, cols: Sequence[str | Column] | None = None) -> DataFrame:
    """One login post per post_id (copies are identical).

    ``cols``, names or expressions over the post, limits the columns besides
    post_id; only they are shuffled.
    """
    posts = read_table(spark, base_dir, "login_posts")
    return drop_copies(posts, "post_id") if cols is None else posts.select("post_id", *cols).distinct()


# --- SQL fragments for the reference queries (DuckDB dialect) -------------

# Path of a URL as logged, and the site's routes in order.
SQL_PATH = (
    "CASE WHEN url IS NULL OR url = '' THEN NULL "
    "WHEN regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)', 1) = '' THEN '/' "
    "ELSE regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)', 1) END"
)
SQL_ROUTE = (
    "CASE WHEN starts_with(path, '/admin/') THEN 'admin' "
    "WHEN path = '/' THEN 'home' WHEN path = '/login' THEN 'login' END"
)
# Every logged line with path and route.
SQL_ROUTED_ALL = (
    f"routed AS (SELECT *, {SQL_ROUTE} AS route FROM "
    f"(SELECT *, {SQL_PATH} AS path FROM http_requests))"
)
# One line per request_id with path and route.
SQL_ROUTED = (
    "req AS (SELECT DISTINCT ON (request_id) * FROM http_requests), "
    f"routed AS (SELECT *, {SQL_ROUTE} AS route FROM (SELECT *, {SQL_PATH} AS path FROM req))"
)
SQL_DAY = "CAST(timezone('UTC', ts) AS DATE)"
SQL_HOUR = "date_trunc('hour', timezone('UTC', ts))"
