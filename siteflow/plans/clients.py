"""Who sends the traffic: active clients over any period, and busy address ranges."""

from __future__ import annotations

import uuid
from ipaddress import ip_address

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from siteflow.functions.timeutil import utc_day
from siteflow.plans.common import request_log
from siteflow.session import checkpoint_root, job_folder

#: Registers of a day's sketch as a power of two: 16 kB, and a standard error below 1 percent.
SKETCH_BITS = 14
DAILY = "day date, clients binary"


def add_daily_clients(lines: DataFrame, path: str) -> None:
    """Add the clients of request ``lines`` (ts, client_ip) to the daily summaries under ``path``.

    A day may get any number of summaries, which are merged when they are read.
    New, late and repeated lines are therefore simply added, without reading
    what came before.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("client_ip"), F.lit(SKETCH_BITS)).alias("clients")
    lines.filter("client_ip is not null").groupBy(utc_day("ts").alias("day")).agg(sketch).write.mode("append").parquet(path)


def clients_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (first, last: dates, both included) with the estimated number of distinct ``clients``.

    Reads the daily summaries alone.  Each is first merged with the others of its
    day, and then sent once to every period it lies in.
    """
    days = summaries.groupBy("day").agg(F.hll_union_agg("clients").alias("clients"))
    covered = periods.select("first", "last").distinct().withColumn("day", F.explode(F.sequence("first", "last")))
    merged = covered.join(days, "day").groupBy("first", "last").agg(F.hll_union_agg("clients").alias("clients"))
    # Merged with itself, a sketch forgets the order in which it was filled, which
    # would otherwise enter the estimate: late lines then count as if on time.
    found = merged.withColumn("clients", F.hll_sketch_estimate(F.hll_union("clients", "clients")))
    return periods.join(found, ["first", "last"], "left").withColumn("clients", F.coalesce("clients", F.lit(0).cast("long")))


def active_clients_rolling(spark: SparkSession, base_dir: str, lengths: tuple[int, ...] = (7, 30), out: str | None = None) -> DataFrame:
    """Estimated distinct clients of the ``lengths`` days that end with each day, from stored daily summaries."""
    out = out or f"{job_folder(spark, 'daily_clients', base_dir)}/{uuid.uuid4().hex}"
    add_daily_clients(request_log(spark, base_dir).select("ts", "client_ip"), out)
    summaries = spark.read.schema(DAILY).parquet(out)
    span = summaries.agg(F.min("day").alias("from"), F.max("day").alias("to")).filter("`from` is not null")
    ends = span.select(F.explode(F.sequence("from", "to")).alias("last")).withColumn("days", F.explode(F.array(*[F.lit(x) for x in lengths])))
    periods = ends.withColumn("first", F.expr("date_sub(last, days - 1)"))
    return clients_in_periods(summaries, periods).select(F.col("last").alias("day"), "days", "clients")


#: Prefix lengths of address ranges in bits, longest first, by the hex digits of an address.
PREFIXES = {8: (32, 24, 16, 8), 32: (128, 64, 48, 32)}


@F.pandas_udf(StringType())
def address_digits(texts: pd.Series) -> pd.Series:
    """An address as 8 (IPv4) or 32 (IPv6) hex digits, the same for all its spellings; NULL for other texts."""

    def digits(text: str | None) -> str | None:
        try:
            return None if text is None or "%" in text else ip_address(text).packed.hex()
        except ValueError:
            return None

    return texts.map(digits)


def busy_address_ranges(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Network ranges that send at least ``share`` of all requests without the busy ranges inside them.

    Requests are counted per address first; every further level works on the
    counts of the level below, from single addresses up to the widest ranges.
    """
    clients = request_log(spark, base_dir).select("request_id", "client_ip").distinct().groupBy("client_ip").agg(F.count("*").alias("requests"))
    checkpoint_root(spark)
    addresses = clients.select(address_digits("client_ip").alias("range"), "requests").checkpoint()
    least = share * (addresses.agg(F.sum("requests")).first()[0] or 0)
    found = None
    for size, prefixes in PREFIXES.items():
        level = addresses.filter(F.length("range") == size).withColumn("rest", F.col("requests"))
        for bits in prefixes:
            level = level.groupBy(F.substring("range", 1, bits // 4).alias("range")).agg(F.sum("requests").alias("requests"), F.sum("rest").alias("rest"))
            level = level.withColumn("busy", F.col("rest") >= least)
            busy = level.filter("busy").select(_network("range", size, bits).alias("network"), "requests", "rest")
            found = busy if found is None else found.unionByName(busy)
            level = level.withColumn("rest", F.when(F.col("busy"), 0).otherwise(F.col("rest"))).drop("busy")
    return found


def _network(prefix: str, size: int, bits: int) -> F.Column:
    """A range's first address, ``/`` and its number of bits."""
    whole = F.rpad(prefix, size, "0")
    if size == 8:
        parts = [F.conv(F.substring(whole, at, 2), 16, 10) for at in range(1, 9, 2)]
        return F.concat(F.concat_ws(".", *parts), F.lit(f"/{bits}"))
    return F.concat(F.concat_ws(":", *[F.substring(whole, at, 4) for at in range(1, 33, 4)]), F.lit(f"/{bits}"))
