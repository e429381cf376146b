"""Traffic, latency and log-quality reports over the request log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteflow.functions.agents import AUTOMATION_AGENT_PATTERN
from siteflow.functions.timeutil import utc_hour_of_day, utc_literal
from siteflow.operators.quantiles import exact_lower_median
from siteflow.plans.common import (
    SQL_DAY,
    SQL_HOUR,
    SQL_ROUTED,
    request_log,
    routed_requests,
    unique_requests,
    utc_day,
    utc_hour,
)
from siteflow.session import job_folder
from siteflow.sources.tables import replace_days, write_snapshot




def top_clients(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` clients by distinct requests, with their share of all requests.

    Counting is a partial aggregation (a hot client costs one row per task);
    the ranking is a per-partition top-k; the total is a scalar subquery
    over the per-client counts, not a second scan of the log.
    """
    counts = unique_requests(spark, base_dir, ["client_ip"]).groupBy("client_ip").agg(F.count("*").alias("requests"))
    total = counts.select(F.sum("requests")).scalar()
    best = counts.orderBy(F.col("requests").desc(), F.col("client_ip").asc()).limit(top)
    w = Window.orderBy(F.col("requests").desc(), F.col("client_ip").asc())
    return best.select(
        F.row_number().over(w).alias("rank"),
        "client_ip",
        "requests",
        (F.col("requests") / total).cast("double").alias("share"),
    )


TOP_CLIENTS_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM http_requests),
c AS (SELECT client_ip, count(*) AS requests FROM req GROUP BY client_ip)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, client_ip) AS INTEGER) AS rank, client_ip, requests,
       requests / (SELECT count(*) FROM req) AS share
FROM c ORDER BY requests DESC, client_ip LIMIT 20
"""


def heavy_hitter_clients_approx(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Clients sending at least ``share`` of all lines (copies included).

    One pass over the log: per-client counts are combined map-side, so the
    shuffle carries one row per client per task, and the threshold is
    applied to that aggregate.  The reported counts are exact, which is
    within any error bound an approximate sketch would allow.
    """
    counts = request_log(spark, base_dir).groupBy("client_ip").agg(F.count("*").alias("est_requests"))
    total = counts.select(F.sum("est_requests")).scalar()
    return counts.filter(F.col("est_requests") >= F.lit(share) * total)


def not_found_rate_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: distinct requests, those answered 404, and their share."""
    df = unique_requests(spark, base_dir, ["ts", "status"])
    return (
        df.groupBy(utc_day("ts").alias("day"))
        .agg(F.count("*").alias("requests"), F.count(F.when(F.col("status") == 404, 1)).alias("not_found"))
        .withColumn("rate", (F.col("not_found") / F.col("requests")).cast("double"))
    )


NOT_FOUND_RATE_DAILY_SQL = f"""
WITH req AS (SELECT DISTINCT ON (request_id) * FROM http_requests)
SELECT {SQL_DAY} AS day, count(*) AS requests, count(*) FILTER (WHERE status = 404) AS not_found,
       count(*) FILTER (WHERE status = 404) / count(*) AS rate
FROM req GROUP BY ALL
"""


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late lines reach the log, per UTC day of request time."""
    df = unique_requests(spark, base_dir, ["ts", "logged_at"])
    delay = (F.unix_micros("logged_at") - F.unix_micros("ts")).cast("double") / 1e6
    return df.groupBy(utc_day("ts").alias("day")).agg(
        F.count("*").alias("requests"),
        F.count(F.when(delay > 3600, 1)).alias("late_1h"),
        F.count(F.when(delay > 86400, 1)).alias("late_1d"),
        F.max(delay).alias("max_delay_s"),
    )


LATE_ARRIVAL_REPORT_SQL = f"""
WITH req AS (SELECT DISTINCT ON (request_id) *, (epoch_us(logged_at) - epoch_us(ts)) / 1e6 AS delay FROM http_requests)
SELECT {SQL_DAY} AS day, count(*) AS requests, count(*) FILTER (WHERE delay > 3600) AS late_1h,
       count(*) FILTER (WHERE delay > 86400) AS late_1d, max(delay) AS max_delay_s
FROM req GROUP BY ALL
"""


def bytes_served_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and route: distinct requests, bytes served, requests of unknown size."""
    df = routed_requests(spark, base_dir, cols=["ts", "response_bytes"])
    return df.groupBy(utc_day("ts").alias("day"), "route").agg(
        F.count("*").alias("requests"),
        F.coalesce(F.sum("response_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count(F.when(F.col("response_bytes").isNull(), 1)).alias("unknown_size"),
    )


BYTES_SERVED_DAILY_SQL = f"""
WITH {SQL_ROUTED}
SELECT {SQL_DAY} AS day, route, count(*) AS requests, CAST(coalesce(sum(response_bytes), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE response_bytes IS NULL) AS unknown_size
FROM routed GROUP BY ALL
"""


def error_rate_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour: distinct requests, 5xx answers and their share."""
    df = unique_requests(spark, base_dir, ["ts", "status"])
    return (
        df.groupBy(utc_hour("ts").alias("hour"))
        .agg(F.count("*").alias("requests"), F.count(F.when(F.col("status").between(500, 599), 1)).alias("errors"))
        .withColumn("rate", (F.col("errors") / F.col("requests")).cast("double"))
    )


ERROR_RATE_HOURLY_SQL = f"""
WITH req AS (SELECT DISTINCT ON (request_id) * FROM http_requests)
SELECT {SQL_HOUR} AS hour, count(*) AS requests, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS rate
FROM req GROUP BY ALL
"""


def slowest_requests_per_route(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` slowest distinct requests of each (UTC day, route).

    ``row_number() <= top`` over a window lets the optimizer insert a
    per-task group limit before the shuffle, so a busy route sends at most
    ``top`` rows per task instead of all its requests.
    """
    df = routed_requests(spark, base_dir, cols=["ts", "duration_ms"]).filter(F.col("duration_ms").isNotNull())
    df = df.select(utc_day("ts").alias("day"), "route", "request_id", "duration_ms")
    w = Window.partitionBy("day", "route").orderBy(F.col("duration_ms").desc(), F.col("request_id").asc())
    return (
        df.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("day", "route", "rank", "request_id", "duration_ms")
    )


SLOWEST_REQUESTS_PER_ROUTE_SQL = f"""
WITH {SQL_ROUTED}, r AS (
  SELECT {SQL_DAY} AS day, route, request_id, duration_ms,
         CAST(row_number() OVER (PARTITION BY {SQL_DAY}, route ORDER BY duration_ms DESC, request_id) AS INTEGER) AS rank
  FROM routed WHERE duration_ms IS NOT NULL)
SELECT day, route, rank, request_id, duration_ms FROM r WHERE rank <= 10
"""


def route_latency_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of response time per route (distinct requests).

    ``percentile_approx`` keeps a bounded sketch per group (rank error at
    most n/accuracy), merged map-side, so a hot route costs no more memory
    than a quiet one.
    """
    df = routed_requests(spark, base_dir, cols=["duration_ms"]).filter(F.col("duration_ms").isNotNull())
    pct = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return df.groupBy("route").agg(F.count("*").alias("requests"), pct.alias("p")).select(
        "route", "requests", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99")
    )


def route_latency_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact response time statistics per (UTC day, route), with the lower median."""
    df = routed_requests(spark, base_dir, cols=["ts", "duration_ms"]).select(utc_day("ts").alias("day"), "route", "duration_ms")
    return exact_lower_median(
        df,
        ["day", "route"],
        "duration_ms",
        extra_aggs=[
            F.count("*").alias("requests"),
            F.count("duration_ms").alias("timed"),
            F.avg("duration_ms").alias("mean_ms"),
            F.min("duration_ms").alias("min_ms"),
            F.max("duration_ms").alias("max_ms"),
        ],
        median_name="median_ms",
    ).select("day", "route", "requests", "timed", "mean_ms", "min_ms", "max_ms", "median_ms")


ROUTE_LATENCY_STATS_SQL = f"""
WITH {SQL_ROUTED}
SELECT {SQL_DAY} AS day, route, count(*) AS requests, count(duration_ms) AS timed, avg(duration_ms) AS mean_ms,
       min(duration_ms) AS min_ms, max(duration_ms) AS max_ms, quantile_disc(duration_ms, 0.5) AS median_ms
FROM routed GROUP BY ALL
"""


def distinct_clients_daily_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct client addresses per (UTC day, route).

    HyperLogLog++ sketches are merged map-side; copies of a line cannot
    change a distinct count, so no deduplication shuffle is needed.
    """
    df = routed_requests(spark, base_dir, distinct=False)
    return df.groupBy(utc_day("ts").alias("day"), "route").agg(
        F.approx_count_distinct("client_ip", rsd).alias("clients")
    )


def daily_active_clients_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct client addresses and sessions per UTC day (HyperLogLog++)."""
    df = request_log(spark, base_dir)
    return df.groupBy(utc_day("ts").alias("day")).agg(
        F.approx_count_distinct("client_ip", rsd).alias("clients"),
        F.approx_count_distinct("session_key", rsd).alias("sessions"),
    )


#: The span the request log covers: 2026-09-01 00:00 to 2026-11-30 23:00 UTC.
SPAN_START = datetime(2026, 9, 1, 0, 0, 0, tzinfo=timezone.utc)
SPAN_END = datetime(2026, 11, 30, 23, 0, 0, tzinfo=timezone.utc)


def request_volume_anomalies(
    spark: SparkSession,
    base_dir: str,
    start: datetime = SPAN_START,
    end: datetime = SPAN_END,
    days: int = 7,
    threshold: float = 3.0,
) -> DataFrame:
    """Hours whose distinct request count is ``threshold`` sd above the same hour's baseline.

    The baseline of an hour is the mean and population sd of the same hour
    of day over the ``days`` preceding days.  Every hour of the span counts,
    with 0 when it has no requests; the hour grid is generated from the
    span, so its size does not grow with the log.
    """
    counts = unique_requests(spark, base_dir, ["ts"]).groupBy(utc_hour("ts").alias("hour")).agg(F.count("*").alias("n"))
    grid = spark.range(1).select(
        F.explode(
            F.sequence(
                utc_literal(start), utc_literal(end), F.expr("INTERVAL 1 HOUR")
            )
        ).alias("hour")
    )
    hourly = grid.join(counts, "hour", "left").select("hour", F.coalesce("n", F.lit(0)).alias("requests"))
    w = Window.partitionBy(utc_hour_of_day("hour")).orderBy("hour").rowsBetween(-days, -1)
    base = hourly.select(
        "hour",
        "requests",
        F.count("*").over(w).alias("k"),
        F.avg("requests").over(w).alias("baseline_mean"),
        F.stddev_pop("requests").over(w).alias("sd"),
    )
    z = (F.col("requests") - F.col("baseline_mean")) / F.col("sd")
    return (
        base.filter((F.col("k") == days) & (F.col("sd") > 0))
        .withColumn("z", z)
        .filter(F.col("z") >= threshold)
        .select("hour", F.col("requests").cast("bigint").alias("requests"), "baseline_mean", "z")
    )


REQUEST_VOLUME_ANOMALIES_SQL = f"""
WITH req AS (SELECT DISTINCT ON (request_id) * FROM http_requests),
c AS (SELECT {SQL_HOUR} AS hour, count(*) AS n FROM req GROUP BY ALL),
g AS (SELECT unnest(generate_series(TIMESTAMP '2026-09-01 00:00:00', TIMESTAMP '2026-11-30 23:00:00', INTERVAL 1 HOUR)) AS hour),
h AS (SELECT g.hour, coalesce(c.n, 0) AS requests FROM g LEFT JOIN c USING (hour)),
b AS (SELECT hour, requests,
        count(*) OVER w AS k, avg(requests) OVER w AS baseline_mean, stddev_pop(requests) OVER w AS sd
      FROM h WINDOW w AS (PARTITION BY hour(hour) ORDER BY hour ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT hour, CAST(requests AS BIGINT) AS requests, baseline_mean, (requests - baseline_mean) / sd AS z
FROM b WHERE k = 7 AND sd > 0 AND (requests - baseline_mean) / sd >= 3
"""


def stratified_request_sample(
    spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """About ``fraction`` of distinct requests from every route, plus each route's first request.

    Each request is kept independently when a seeded 64-bit hash of its
    request_id falls below ``fraction``, so the sample does not depend on
    partitioning or task retries and the same seed gives the same rows.
    The smallest request_id of every stratum (route, NULL included) is
    always kept; the strata are the route table's names, a fixed small set,
    so their per-stratum minimum is joined back as a broadcast.
    """
    df = routed_requests(spark, base_dir, cols=["path", "ts"])
    u = F.pmod(F.xxhash64(F.col("request_id"), F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    firsts = df.groupBy(F.col("route").alias("_route")).agg(F.min("request_id").alias("_first_id"))
    joined = df.join(F.broadcast(firsts), F.col("route").eqNullSafe(F.col("_route")), "left")
    keep = (u < fraction) | (F.col("request_id") == F.col("_first_id"))
    return joined.filter(keep).select("request_id", "route", "path", "ts")


def request_dedup(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the request log without redelivered copies and return the written table.

    Each run writes the table anew; a rerun on the same log gives identical rows.
    """
    return write_snapshot(unique_requests(spark, base_dir), out or job_folder(spark, "request_dedup", base_dir))


def request_log_ingest(
    spark: SparkSession, base_dir: str, out: str | None = None, days: list | None = None
) -> DataFrame:
    """Ingest raw request lines into a day-partitioned request table.

    Reads with the declared schema, keeps one line per request_id, attaches
    path and route, upper-cases the method and writes partitions by the UTC
    day of the request time, so late lines land in their true day.  Reprocessing
    some ``days`` replaces those only and yields the same rows; without ``days``
    the whole table is replaced.
    """
    out = out or job_folder(spark, "request_log", base_dir)
    lines = routed_requests(spark, base_dir, cols=["ts", "method", "path", "status", "client_ip"])
    if days:
        # A range on the stored column reaches the scan, which skips other days' row groups.
        first, last = min(map(str, days)), max(map(str, days))
        lines = lines.filter((F.col("ts") >= F.to_timestamp(F.lit(f"{first}T00:00:00Z"))) & (F.col("ts") < F.to_timestamp(F.lit(f"{last}T00:00:00Z")) + F.expr("interval 24 hours")))
    df = lines.select(
        "request_id",
        utc_day("ts").alias("day"),
        F.upper("method").alias("method"),
        "path",
        "route",
        "status",
        "client_ip",
    )
    if days is not None:
        df = df.filter(F.col("day").isin(list(days)))
    return replace_days(df, out, days).select("request_id", "day", "method", "path", "route", "status", "client_ip")


REQUEST_LOG_INGEST_SQL = f"""
WITH {SQL_ROUTED}
SELECT request_id, {SQL_DAY} AS day, upper(method) AS method, path, route, status, client_ip FROM routed
"""


#: HTTP methods reported by name; anything else is ``OTHER``.
KNOWN_METHODS = ["GET", "HEAD", "POST", "PUT", "PATCH", "DELETE", "OPTIONS"]


def method_mix_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct requests per route and HTTP method, with how many were logged in odd case.

    The method is trimmed and upper-cased; known methods keep their name,
    a missing one is ``MISSING`` and anything else ``OTHER``.  ``odd_case``
    counts requests whose logged method differs from its upper-case form.
    """
    df = routed_requests(spark, base_dir, cols=["method"])
    m = F.upper(F.trim("method"))
    method = F.when(F.col("method").isNull(), F.lit("MISSING")).when(m.isin(*KNOWN_METHODS), m).otherwise(F.lit("OTHER"))
    return df.groupBy("route", method.alias("method")).agg(
        F.count("*").alias("requests"),
        F.count(F.when(F.col("method") != F.upper("method"), 1)).alias("odd_case"),
    )


METHOD_MIX_BY_ROUTE_SQL = f"""
WITH {SQL_ROUTED}
SELECT route,
  CASE WHEN method IS NULL THEN 'MISSING'
       WHEN upper(trim(method)) IN ('GET', 'HEAD', 'POST', 'PUT', 'PATCH', 'DELETE', 'OPTIONS') THEN upper(trim(method))
       ELSE 'OTHER' END AS method,
  count(*) AS requests, count(*) FILTER (WHERE method <> upper(method)) AS odd_case
FROM routed GROUP BY ALL
"""

# Host of an absolute referer URL: after "scheme://", before the first '/', '?'
# or '#', without user info or port.
REFERER_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"


def referer_hosts_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each route's traffic comes from: distinct requests per referring host.

    The host is lower-cased; requests without a referer, or with one that
    is not an absolute URL, form the NULL host.
    """
    host = F.lower(F.regexp_extract("referer", REFERER_HOST_PATTERN, 1))
    df = routed_requests(spark, base_dir, cols=[F.when(host != "", host).alias("referer_host")])
    return df.groupBy("route", "referer_host").agg(F.count("*").alias("requests"))


REFERER_HOSTS_BY_ROUTE_SQL = f"""
WITH {SQL_ROUTED}
SELECT route,
  nullif(lower(regexp_extract(referer, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\\[[^\\]]*\\]|[^/?#:]*)', 1)), '') AS referer_host,
  count(*) AS requests
FROM routed GROUP BY ALL
"""


# Browser families, checked in this order against the user agent: automated
# clients first (see the automation pattern), then Edge, Firefox, Chrome and
# Safari, whose agents also name the engines they derive from.
AGENT_FAMILIES = [
    ("automation", AUTOMATION_AGENT_PATTERN),
    ("Edge", r"Edg/"),
    ("Firefox", r"Firefox/"),
    ("Chrome", r"Chrome/"),
    ("Safari", r"Safari/"),
]
MOBILE_PATTERN = r"Mobile|Android|iPhone|iPad"


def agent_family(agent) -> F.Column:
    """Browser family of a user agent: ``missing``, a family name, or ``other``."""
    a = F.col(agent) if isinstance(agent, str) else agent
    expr = F.when(a.isNull() | (F.trim(a) == ""), F.lit("missing"))
    for name, pattern in AGENT_FAMILIES:
        expr = expr.when(a.rlike(pattern), F.lit(name))
    return expr.otherwise(F.lit("other"))


def user_agent_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct requests and clients per UTC day, browser family and device class.

    ``device`` is ``mobile`` when the agent names a phone or tablet platform,
    else ``desktop`` (``unknown`` without an agent).  Client counts are exact
    distinct addresses.
    """
    df = unique_requests(spark, base_dir, ["ts", "client_ip", "user_agent"]).select("ts", "client_ip", "user_agent")
    device = (
        F.when(F.col("user_agent").isNull() | (F.trim("user_agent") == ""), F.lit("unknown"))
        .when(F.col("user_agent").rlike(MOBILE_PATTERN), F.lit("mobile"))
        .otherwise(F.lit("desktop"))
    )
    return df.groupBy(utc_day("ts").alias("day"), agent_family("user_agent").alias("family"), device.alias("device")).agg(
        F.count("*").alias("requests"), F.count_distinct("client_ip").alias("clients")
    )


USER_AGENT_FAMILIES_SQL = f"""
WITH req AS (SELECT DISTINCT ON (request_id) * FROM http_requests),
a AS (SELECT {SQL_DAY} AS day, client_ip,
  CASE WHEN user_agent IS NULL OR trim(user_agent) = '' THEN 'missing'
       WHEN regexp_matches(user_agent, '(?i)(bot|crawl|spider|slurp|curl|wget|python|httpclient|java/|go-http|scrapy|headless)') THEN 'automation'
       WHEN regexp_matches(user_agent, 'Edg/') THEN 'Edge'
       WHEN regexp_matches(user_agent, 'Firefox/') THEN 'Firefox'
       WHEN regexp_matches(user_agent, 'Chrome/') THEN 'Chrome'
       WHEN regexp_matches(user_agent, 'Safari/') THEN 'Safari'
       ELSE 'other' END AS family,
  CASE WHEN user_agent IS NULL OR trim(user_agent) = '' THEN 'unknown'
       WHEN regexp_matches(user_agent, 'Mobile|Android|iPhone|iPad') THEN 'mobile' ELSE 'desktop' END AS device
  FROM req)
SELECT day, family, device, count(*) AS requests, count(DISTINCT client_ip) AS clients FROM a GROUP BY ALL
"""
