"""Calendar bucketing in UTC that does not depend on the session time zone.

``to_date``, ``date_trunc`` and ``hour`` follow ``spark.sql.session.timeZone``;
a job run from a session in another zone would move rows across day and
hour boundaries.  These expressions work on epoch microseconds instead, so
every report buckets by UTC whatever the session says.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_bucket(ts: Column | str, seconds: int) -> Column:
    """The timestamp truncated to a multiple of ``seconds`` since the epoch."""
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / width) * width)


def utc_day_start(ts: Column | str) -> Column:
    """The timestamp truncated to the start of its UTC day."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY) * MICROS_PER_DAY)


def utc_hour_of_day(ts: Column | str) -> Column:
    """Hour of the UTC day, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_week_monday(ts: Column | str) -> Column:
    """The Monday (UTC date) of the week holding the timestamp."""
    day = utc_day(ts)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def utc_month(ts: Column | str) -> Column:
    """First UTC day of the month holding the timestamp."""
    return F.trunc(utc_day(ts), "month")


def utc(dt: datetime) -> datetime:
    """``dt`` as an aware UTC datetime (naive values are taken as UTC)."""
    return dt.replace(tzinfo=timezone.utc) if dt.tzinfo is None else dt.astimezone(timezone.utc)


def utc_literal(dt: datetime) -> Column:
    """A timestamp literal for the UTC instant ``dt`` (naive values are UTC)."""
    return F.lit(utc(dt))
