"""Exact order statistics per group without holding a whole group in one task.

An exact median over a window sorts each group inside one task, and
``percentile_disc`` keeps every distinct value of a group in one buffer;
both break on a hot group.  :func:`exact_lower_median` instead counts each
distinct value, adds the counts up over narrow ranges of values, and looks for
the median only among the values of the one range that holds its rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Value ranges per factor of e; a range spans about a thousandth of its values' size.
RANGES = 1000


def exact_lower_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    extra_aggs: Sequence[Column] = (),
    median_name: str = "median",
) -> DataFrame:
    """Per group of ``keys``: ``extra_aggs`` and the lower median of ``value``.

    The lower median is the ceil(n/2)-th smallest non-NULL value; NULL when
    a group has no values.
    """
    tags = [f"_key{i}" for i in range(len(keys))]
    v = F.col("_value")
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*[F.col(k).alias(t) for k, t in zip(keys, tags)], F.col(value).cast("double").alias("_value")).agg(F.count("*").alias("_times"))
        .withColumn("_range", F.floor(F.signum(v) * F.log1p(F.abs(v)) * RANGES))
    )
    group = Window.partitionBy(*tags)
    upwards = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = counts.groupBy(*tags, "_range").agg(F.sum("_times").alias("_in")).withColumns({
        "_upto": F.sum("_in").over(upwards), "_rank": F.ceil(F.sum("_in").over(group) / 2)})
    middle = ranges.filter((F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_in") < F.col("_rank"))).select(
        *[F.col(t).alias(f"{t}m") for t in tags], F.col("_range").alias("_middle"), (F.col("_rank") - F.col("_upto") + F.col("_in")).alias("_left"))
    same = [F.col(t).eqNullSafe(F.col(f"{t}m")) for t in tags]
    inside = counts.join(middle, [*same, F.col("_range") == F.col("_middle")]).withColumn(
        "_seen", F.sum("_times").over(group.orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)))
    median = inside.filter(F.col("_seen") >= F.col("_left")).groupBy(*tags).agg(F.min("_value").alias(median_name))
    totals = df.groupBy(*keys).agg(*extra_aggs)
    return totals.join(median, [F.col(k).eqNullSafe(F.col(t)) for k, t in zip(keys, tags)], "left").drop(*tags)
