"""Route attribution: label request URLs with the route that serves them.

A route table is an ordered list of ``(name, kind, pattern)``.  ``kind`` is
``"exact"`` (the path equals the pattern) or ``"prefix"`` (the path starts
with the pattern).  The first route in list order that matches wins, not the
longest; matching is case-sensitive on the path as logged, so a trailing
slash counts and nothing is percent-decoded.  The route list becomes one
``CASE WHEN`` expression, so attribution is a narrow projection inside
whole-stage codegen with no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteflow.functions.urls import url_path

Route = tuple[str, str, str]

#: The site's own routes, in resolution order: the admin site under
#: "/admin/", the home page at "/" and the login page at "/login".
SITE_ROUTES: list[Route] = [
    ("admin", "prefix", "/admin/"),
    ("home", "exact", "/"),
    ("login", "exact", "/login"),
]


def route_condition(path: Column, kind: str, pattern: str) -> Column:
    """Whether ``path`` matches one route; a route of any other kind matches nothing."""
    if kind == "exact":
        return path == F.lit(pattern)
    if kind == "prefix":
        return path.startswith(pattern)
    return F.lit(False)


def route_of(path: Column | str, routes: Sequence[Route] = SITE_ROUTES) -> Column:
    """Name of the first route matching ``path``, or NULL (also for an empty list)."""
    p = F.col(path) if isinstance(path, str) else path
    expr = None
    for name, kind, pattern in routes:
        cond = route_condition(p, kind, pattern)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(None).cast("string") if expr is None else expr


def attribute_routes(
    df: DataFrame,
    url_col: str = "url",
    routes: Sequence[Route] = SITE_ROUTES,
    path_col: str = "path",
    route_col: str = "route",
) -> DataFrame:
    """Add ``path`` (from ``url_col``) and the first matching ``route``; keeps every row."""
    return df.withColumn(path_col, url_path(url_col)).withColumn(route_col, route_of(F.col(path_col), routes))


def route_traffic(attributed: DataFrame, route_col: str = "route", path_col: str = "path") -> DataFrame:
    """``(route, hits, distinct_paths)``; unmatched rows form the NULL route group.

    The aggregation is partial on the map side, so a hot route costs one
    row per task before the shuffle.
    """
    return attributed.groupBy(route_col).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct(path_col).alias("distinct_paths"),
    )


def unmatched_paths(attributed: DataFrame, route_col: str = "route", path_col: str = "path") -> DataFrame:
    """``(path, hits)`` for non-NULL paths that no route serves."""
    return (
        attributed.filter(F.col(route_col).isNull() & F.col(path_col).isNotNull())
        .groupBy(path_col)
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def load_route_set(url_routes: DataFrame, route_set: str) -> list[Route]:
    """Read one ordered route set from a route table.

    Only the set's rows are fetched (the filter reaches the Parquet scan), and
    copies are dropped.
    """
    rows = (
        url_routes.filter(F.col("route_set") == route_set)
        .select("position", "name", "kind", "pattern")
        .distinct()
        .orderBy("position", "name", "kind", "pattern")
        .collect()
    )
    return [(r["name"], r["kind"], r["pattern"]) for r in rows]
