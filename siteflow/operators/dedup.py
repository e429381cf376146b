"""Dropping redelivered copies.

Rows that share a key are identical copies, so any one may be kept.
``dropDuplicates`` keeps one with ``first()``, which Spark treats as
non-deterministic; a plan containing it is never reused, so a job that
reads the deduplicated rows in two branches would scan and shuffle the
input twice.  :func:`drop_copies` therefore groups deterministically:

* given the columns a job reads, it keeps ``distinct`` rows of just those
  columns and the key.  Copies are identical, so this is one row per key,
  and grouping on keys alone lets Spark use hash aggregation on both sides
  of the shuffle;
* otherwise it aggregates every other column with ``max()`` (the same row
  for identical copies).  Unused columns are still pruned, but string
  maxima make Spark fall back to sort-based aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, keys: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key of ``df``, whose rows sharing a key are identical copies.

    With ``columns``, only the keys and those columns are returned.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if columns is not None:
        return df.select(*keys, *[c for c in dict.fromkeys(columns) if c not in keys]).distinct()
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in others]).select(*df.columns)
