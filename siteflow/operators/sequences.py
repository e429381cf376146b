"""Ordered operations within groups that stay correct and balanced on hot groups.

A window ``partitionBy(group).orderBy(ts)`` sends a whole group to one
task; when one client or account holds a large share of the rows, that task
holds it too.  The operators here split each group into time buckets (for
example hours): windows run per ``(group, bucket)``, and a small table with
one row per ``(group, bucket)`` carries what crosses a bucket border (the
last row of the previous bucket, the first row of the next one, or a running
count).  Results are exact; no task sees more than one bucket of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteflow.functions.timeutil import utc_day
from siteflow.session import checkpoint_root

BUCKET = "_bucket"


def _ordered(order_cols: Sequence[str], value_cols: Sequence[str]) -> Column:
    """Struct ordered by ``order_cols`` first, carrying ``value_cols``."""
    names = list(dict.fromkeys([*order_cols, *value_cols]))
    return F.struct(*[F.col(c).alias(c) for c in names])


def with_neighbors(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    value_cols: Sequence[str],
    prev: bool = True,
    next: bool = True,
) -> DataFrame:
    """Add ``_prev`` / ``_next``: the neighbouring row's ``order_cols`` and ``value_cols``.

    Neighbours are taken in the order ``order_cols`` within ``group_cols``
    (the order must be total, e.g. end with a unique id).  ``bucket`` must be
    monotone in that order (e.g. the hour of the first order column).  NULL
    for the first (``_prev``) or last (``_next``) row of a group.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    rec = _ordered(order_cols, value_cols)
    b = df.withColumn(BUCKET, bucket).withColumn("_rec", rec)
    part = [*group_cols, BUCKET]
    w = Window.partitionBy(*part).orderBy(*[F.col(c) for c in order_cols])
    if prev:
        b = b.withColumn("_prev", F.lag("_rec").over(w))
    if next:
        b = b.withColumn("_next", F.lead("_rec").over(w))
    # The rows and the per-bucket table both read ``b``: write it once to the
    # checkpoint folder instead of scanning and shuffling the input twice.
    checkpoint_root(b.sparkSession)
    b = b.checkpoint()
    # One row per (group, bucket): its first and last record.
    aggs = []
    if next:
        aggs.append(F.min("_rec").alias("_first"))
    if prev:
        aggs.append(F.max("_rec").alias("_last"))
    tags = [f"_g{i}" for i in range(len(group_cols))]
    summary = b.groupBy(*[F.col(g).alias(t) for g, t in zip(group_cols, tags)], F.col(BUCKET).alias("_b")).agg(*aggs)
    sw = Window.partitionBy(*tags).orderBy("_b")
    cross = []
    if prev:
        cross.append(F.lag("_last").over(sw).alias("_prev_bucket"))
    if next:
        cross.append(F.lead("_first").over(sw).alias("_next_bucket"))
    borders = summary.select(*tags, "_b", *cross)
    cond = [F.col(g).eqNullSafe(F.col(t)) for g, t in zip(group_cols, tags)] + [F.col(BUCKET) == F.col("_b")]
    j = b.join(borders, cond, "left")
    if prev:
        j = j.withColumn("_prev", F.coalesce("_prev", "_prev_bucket"))
    if next:
        j = j.withColumn("_next", F.coalesce("_next", "_next_bucket"))
    return j.drop(*tags, "_b", "_rec", "_prev_bucket", "_next_bucket", BUCKET)


def with_running_count(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    flag: Column,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: how many rows up to and including this one have ``flag`` true.

    Counted in the order ``order_cols`` within ``group_cols``; ``bucket``
    must be monotone in that order.  Each bucket counts its own rows and the
    totals of earlier buckets come from a cumulative sum over the small
    per-bucket table.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    b = df.withColumn(BUCKET, bucket).withColumn("_flag", F.when(flag, 1).otherwise(0))
    part = [*group_cols, BUCKET]
    w = Window.partitionBy(*part).orderBy(*[F.col(c) for c in order_cols]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    b = b.withColumn("_local", F.sum("_flag").over(w))
    checkpoint_root(b.sparkSession)
    b = b.checkpoint()
    tags = [f"_g{i}" for i in range(len(group_cols))]
    summary = b.groupBy(*[F.col(g).alias(t) for g, t in zip(group_cols, tags)], F.col(BUCKET).alias("_b")).agg(
        F.sum("_flag").alias("_n")
    )
    sw = Window.partitionBy(*tags).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(*tags, "_b", F.coalesce(F.sum("_n").over(sw), F.lit(0)).alias("_offset"))
    cond = [F.col(g).eqNullSafe(F.col(t)) for g, t in zip(group_cols, tags)] + [F.col(BUCKET) == F.col("_b")]
    j = b.join(offsets, cond, "left")
    return j.withColumn(out_col, (F.col("_local") + F.col("_offset")).cast("int")).drop(
        *tags, "_b", "_flag", "_local", "_offset", BUCKET
    )


def with_session_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    ts_col: str,
    tiebreak_col: str,
    gap_seconds: int,
    bucket: Column,
    out_col: str = "session_no",
) -> DataFrame:
    """Number sessions of each group: a new one starts after more than ``gap_seconds`` idle.

    Rows are ordered by ``(ts_col, tiebreak_col)`` within ``group_cols``; the
    first row of a group opens session 1.  One window pass per
    ``(group, bucket)`` finds the gaps inside a bucket and counts them; a
    small per-bucket table decides whether each bucket's first row opens a
    session (gap to the previous bucket's last row) and how many sessions
    earlier buckets opened.  ``bucket`` must be monotone in ``ts_col`` (for
    example its hour).  Group columns must not be NULL.
    """
    group_cols = list(group_cols)
    gap = F.lit(gap_seconds * 1_000_000)
    b = df.withColumn(BUCKET, bucket).withColumn("_us", F.unix_micros(ts_col))
    w = Window.partitionBy(*group_cols, BUCKET).orderBy(ts_col, tiebreak_col)
    prev = F.lag("_us").over(w)
    b = b.withColumn("_lf", F.when(prev.isNotNull() & (F.col("_us") - prev > gap), 1).otherwise(0))
    b = b.withColumn("_lc", F.sum("_lf").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    tags = [f"_g{i}" for i in range(len(group_cols))]
    # Both the rows and the per-bucket table read the windowed rows; writing
    # them once to the checkpoint folder keeps the scan, deduplication and
    # window from running twice and cuts the lineage at this point.
    checkpoint_root(b.sparkSession)
    b = b.checkpoint()
    summary = b.groupBy(*[F.col(g).alias(t) for g, t in zip(group_cols, tags)], F.col(BUCKET).alias("_b")).agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.sum("_lf").alias("_c")
    )
    sw = Window.partitionBy(*tags).orderBy("_b")
    prev_last = F.lag("_last").over(sw)
    first_flag = F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap), 1).otherwise(0)
    borders = summary.select(*tags, "_b", "_c", first_flag.alias("_ff"))
    borders = borders.select(
        *tags,
        "_b",
        "_ff",
        F.coalesce(
            F.sum(F.col("_ff") + F.col("_c")).over(sw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    cond = [F.col(g) == F.col(t) for g, t in zip(group_cols, tags)] + [F.col(BUCKET) == F.col("_b")]
    j = b.join(borders, cond, "left")
    return j.withColumn(out_col, (F.col("_off") + F.col("_ff") + F.col("_lc")).cast("int")).drop(
        *tags, "_b", "_ff", "_off", "_lf", "_lc", "_us", BUCKET
    )


def with_latest(df: DataFrame, events: DataFrame, key: str, at: str, name: str, inclusive: bool) -> DataFrame:
    """Add ``name``: the latest of ``events`` with the row's ``key`` before its time ``at``.

    The columns of ``events`` besides ``key`` begin with its time and what
    breaks ties; they become the fields of ``name``, which is NULL without such
    an event.  ``inclusive`` also counts events at the very same time.  Each key
    is split by day, and the latest event of earlier days comes from a table
    with one row per key and day.
    """
    others = [c for c in events.columns if c != key]
    rows = df.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*df.columns).alias("_row"))
    found = events.select(F.col(key).alias("_key"), F.col(others[0]).alias("_at"), F.struct(*others).alias("_event"))
    both = rows.unionByName(found, allowMissingColumns=True).withColumn(BUCKET, utc_day("_at"))
    first = F.col("_row").isNull() if inclusive else F.col("_row").isNotNull()
    day = Window.partitionBy("_key", BUCKET).orderBy("_at", F.when(first, 0).otherwise(1)).rowsBetween(Window.unboundedPreceding, 0)
    days = Window.partitionBy("_key").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    earlier = both.groupBy("_key", BUCKET).agg(F.max("_event").alias("_own")).select("_key", BUCKET, F.max("_own").over(days).alias("_earlier"))
    latest = both.withColumn("_latest", F.max("_event").over(day)).filter("_row is not null")
    return latest.join(earlier, ["_key", BUCKET], "left").select("_row.*", F.coalesce("_latest", "_earlier").alias(name))
