"""When a route's usual response time moved to a new level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.functions.timeutil import utc_day
from siteflow.operators.quantiles import exact_lower_median
from siteflow.plans.common import routed_requests

#: Fewest days of a stretch.
SHORTEST = 7


def stretches(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the stretches of the cheapest cut of ``values`` begin.

    A stretch costs the squared differences from its mean, and a charge that
    grows with the noise from one value to the next.  Of equally cheap cuts, the
    one with fewer stretches wins, then the one that cuts earlier.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    charge = 3 * np.mean(np.diff(values) ** 2) / 2 * math.log(n)
    x = values - values.mean()
    total, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    same = 1e-9 * squares[-1]  # what rounding can make of equal costs
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = 0
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        own = squares[end] - squares[begin] - (total[end] - total[begin]) ** 2 / (end - begin)
        costs = cost[begin] + np.maximum(own, 0) + charge
        best = costs.min()
        if np.isfinite(best):
            cost[end] = best
            cuts[end] = min(((*cuts[i], int(i)) for i in np.flatnonzero(costs <= best + same)), key=lambda at: (len(at), at))
    return list(cuts[n])


def _levels(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    begin = stretches(days["median"].to_numpy())
    parts = np.split(np.arange(len(days)), begin[1:])
    level = np.array([days["median"].to_numpy()[part].mean() for part in parts])
    before = np.append(np.nan, level[:-1])
    factor = [None if not b or math.isnan(b) else float(a / b) for a, b in zip(level, before)]
    return pd.DataFrame({
        "route": [days["route"].iloc[0]] * len(parts), "first_day": [days["day"].iloc[part[0]] for part in parts],
        "last_day": [days["day"].iloc[part[-1]] for part in parts], "level_ms": level, "factor": pd.Series(factor, dtype=object)})


def route_latency_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of days between which the median response time of a route moved.

    The medians are found by Spark; what goes to one task per route is one row
    per day.
    """
    timed = routed_requests(spark, base_dir, cols=[utc_day("ts").alias("day"), "duration_ms"]).filter("duration_ms is not null")
    medians = exact_lower_median(timed, ["route", "day"], "duration_ms", [F.count("*").alias("n")]).select("route", "day", "median")
    return medians.groupBy("route").applyInPandas(_levels, "route string, first_day date, last_day date, level_ms double, factor double")
