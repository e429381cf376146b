"""Streaming versions of the intake, routing, session, alert and merge jobs.

Every job reads a landing folder as a file stream with the declared schema
and runs with an ``availableNow`` trigger: it processes what has arrived,
stops, and resumes from its checkpoint when started again.  Each returns
its sink as a batch DataFrame so the result can be inspected or compared
with the batch job of the same name.

Lateness: request lines and posts reach the log up to a few days after
their event time.  Deduplication state is kept per ``(key, event time)``
under a watermark of the tolerated lateness, so state is bounded by that
window rather than by the history; sinks that must reject copies of any
age check the sink itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.functions.timeutil import utc_day
from siteflow.operators.records import LOGIN_FORM, errors_column
from siteflow.operators.routes import SITE_ROUTES, attribute_routes
from siteflow.plans import accounts
from siteflow.plans.logins import SQL_CHECKED, intake_rows, trim_ws
from siteflow.session import job_folder
from siteflow.sources.tables import read_if_exists, read_stream, read_table
from siteflow.streaming.sinks import (
    append_changes,
    append_new,
    job_paths,
    latest_changes,
    run_to_end,
)

#: Tolerated lateness of request lines (three days) plus one hour of margin.
REQUEST_LATENESS = "73 hours"
#: Tolerated lateness of login posts (two days) plus one hour of margin.
POST_LATENESS = "49 hours"


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def route_attribution_stream(
    spark: SparkSession,
    source_dir: str,
    out: str | None = None,
    file_glob: str | None = "http_requests*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Attribute request lines to routes as they are logged; one row per request_id.

    The sink is partitioned by the UTC day of the request time; each batch
    appends only request_ids the touched days do not hold yet, so copies
    however late, and batches replayed after a restart, add nothing.  No
    streaming state is kept.
    """
    root = out or job_folder(spark, "route_attribution_stream", source_dir)
    checkpoint, sink = job_paths(root)
    lines = read_stream(spark, source_dir, "http_requests", file_glob, max_files_per_trigger)
    rows = attribute_routes(lines, "url", SITE_ROUTES).select(
        "request_id", "path", "route", utc_day("ts").alias("day")
    )
    run_to_end(rows, checkpoint, lambda batch, _id: append_new(batch, sink, ["request_id"], "day"))
    result = read_if_exists(spark, sink)
    if result is None:
        return _empty(spark, "request_id bigint, path string, route string")
    return result.select("request_id", "path", "route")


def route_traffic_hourly_stream(
    spark: SparkSession,
    source_dir: str,
    out: str | None = None,
    file_glob: str | None = "http_requests*.parquet",
    lateness: str = REQUEST_LATENESS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly distinct requests per route over the request stream, late lines included.

    Copies are dropped by a deduplication keyed on ``(request_id, ts)``
    under a watermark of ``lateness``; hourly event-time windows are
    aggregated in update mode and every updated (hour, route) count is
    appended to a change log whose newest row per key is the result.
    """
    root = out or job_folder(spark, "route_traffic_hourly_stream", source_dir)
    checkpoint, sink = job_paths(root)
    lines = read_stream(spark, source_dir, "http_requests", file_glob, max_files_per_trigger)
    unique = lines.withWatermark("ts", lateness).dropDuplicates(["request_id", "ts"])
    counts = (
        attribute_routes(unique, "url", SITE_ROUTES)
        .groupBy(F.window("ts", "1 hour").alias("w"), "route")
        .agg(F.count("*").alias("hits"))
        .select(F.col("w.start").alias("hour"), "route", "hits")
    )
    run_to_end(counts, checkpoint, lambda batch, bid: append_changes(batch, sink, bid), output_mode="update")
    result = latest_changes(spark, sink, ["hour", "route"])
    if result is None:
        return _empty(spark, "hour timestamp, route string, hits bigint")
    return result.select("hour", "route", "hits")


def session_activity_stream(
    spark: SparkSession,
    source_dir: str,
    out: str | None = None,
    file_glob: str | None = "http_requests*.parquet",
    lateness: str = REQUEST_LATENESS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-session first and last request time and distinct request count, kept up to date.

    Copies are removed under a watermark.  Each batch appends what it adds to
    its sessions, and reading combines these parts, so no state is held for
    sessions, however many there have been.  A replayed batch appends the same
    parts under the same batch id; they count once.
    """
    root = out or job_folder(spark, "session_activity_stream", source_dir)
    checkpoint, sink = job_paths(os.path.join(root, "by_batch"))
    lines = read_stream(spark, source_dir, "http_requests", file_glob, max_files_per_trigger)
    unique = lines.filter(F.col("session_key").isNotNull()).select("request_id", "ts", "session_key").withWatermark("ts", lateness).dropDuplicates(["request_id", "ts"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = batch.groupBy("session_key").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("requests"))
        append_changes(parts, sink, batch_id)

    run_to_end(unique, checkpoint, handle)
    parts = read_if_exists(spark, sink)
    if parts is None:
        return _empty(spark, "session_key string, first_ts timestamp, last_ts timestamp, requests bigint")
    return parts.distinct().groupBy("session_key").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("requests").alias("requests"))


INTAKE_COLUMNS = ["post_id", "posted_at", "email", "remember", "accepted", "errors_text"]


def login_intake_stream(
    spark: SparkSession,
    source_dir: str,
    out: str | None = None,
    file_glob: str | None = "login_posts*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Validate login posts as they arrive; append accepted rows and the quarantine.

    Both sinks are partitioned by the UTC day of ``posted_at`` and only take
    post_ids they do not hold yet, so redelivered posts, however late, and
    replayed batches add nothing.  No password or token is written.
    """
    root = out or job_folder(spark, "login_intake_stream", source_dir)
    checkpoint, _ = job_paths(root)
    accepted_sink, rejected_sink = root + "/accepted", root + "/quarantine"
    posts = read_stream(spark, source_dir, "login_posts", file_glob, max_files_per_trigger)
    rows = intake_rows(posts).withColumn("day", utc_day("posted_at"))

    def handle(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.persist()
        try:
            append_new(batch.filter(F.col("accepted")), accepted_sink, ["post_id"], "day")
            append_new(batch.filter(~F.col("accepted")), rejected_sink, ["post_id"], "day")
        finally:
            batch.unpersist()

    run_to_end(rows, checkpoint, handle)
    sides = [df for df in (read_if_exists(spark, accepted_sink), read_if_exists(spark, rejected_sink)) if df is not None]
    if not sides:
        return _empty(
            spark, "post_id bigint, posted_at timestamp, email string, remember boolean, accepted boolean, errors_text string"
        )
    result = sides[0].select(*INTAKE_COLUMNS)
    for other in sides[1:]:
        result = result.unionByName(other.select(*INTAKE_COLUMNS))
    return result


#: Invalid posts from one client in one five-minute window that raise an alert.
ALERT_THRESHOLD = 5


def failed_login_alerts_stream(
    spark: SparkSession,
    source_dir: str,
    out: str | None = None,
    file_glob: str | None = "login_posts*.parquet",
    lateness: str = POST_LATENESS,
    threshold: int = ALERT_THRESHOLD,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Alerts for clients sending at least ``threshold`` invalid posts in a 5-minute window.

    Tumbling event-time windows of ``posted_at`` under a watermark of
    ``lateness``; copies are dropped on ``(post_id, posted_at)``.  Windows
    reaching the threshold are appended to an alert log on every update,
    and the newest count per (client, window) is the result; window state
    is dropped once the watermark passes it.
    """
    root = out or job_folder(spark, "failed_login_alerts_stream", source_dir)
    checkpoint, sink = job_paths(root)
    posts = read_stream(spark, source_dir, "login_posts", file_glob, max_files_per_trigger)
    unique = posts.withWatermark("posted_at", lateness).dropDuplicates(["post_id", "posted_at"])
    invalid = unique.filter(F.size(errors_column(LOGIN_FORM)) > 0)
    counts = (
        invalid.groupBy("client_ip", F.window("posted_at", "5 minutes").alias("w"))
        .agg(F.count("*").alias("invalid_posts"))
        .select("client_ip", F.col("w.start").alias("window_start"), "invalid_posts")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch.filter(F.col("invalid_posts") >= threshold), sink, batch_id)

    run_to_end(counts, checkpoint, handle, output_mode="update")
    result = latest_changes(spark, sink, ["client_ip", "window_start"])
    if result is None:
        return _empty(spark, "client_ip string, window_start timestamp, invalid_posts bigint")
    return result.select("client_ip", "window_start", "invalid_posts")


def user_changes_stream_merge(
    spark: SparkSession,
    source_dir: str,
    snapshot_dir: str | None = None,
    out: str | None = None,
    file_glob: str | None = "user_changes*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge the account change feed into the account table as changes arrive.

    Each micro-batch appends its winning change per account, a delete included,
    to a change log.  The account table is the snapshot (from ``snapshot_dir``,
    default the source folder) with the winner of the whole log for each
    account.  Winners are chosen by ``(changed_at, change_id)``, not by arrival,
    so a late, older change never overwrites a newer one or revives a deleted
    account, and a replayed batch changes nothing.  What a batch writes follows
    the batch, not the table.  Feed rows with an invalid op go to a quarantine log.
    """
    root = out or job_folder(spark, "user_changes_stream_merge", source_dir, snapshot_dir or "")
    checkpoint, log = job_paths(root)
    feed = read_stream(spark, source_dir, "user_changes", file_glob, max_files_per_trigger)
    feed = feed.withColumn("op_norm", F.lower(trim_ws("op")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            invalid = batch.filter(~F.coalesce(F.col("op_norm").isin(*accounts.VALID_OPS), F.lit(False)))
            append_new(invalid.drop("op_norm").withColumn("day", utc_day("changed_at")), root + "/quarantine", ["change_id"], "day")
            append_changes(accounts.latest_changes(batch), log, batch_id)
        finally:
            batch.unpersist()

    run_to_end(feed, checkpoint, handle)
    snapshot = read_table(spark, snapshot_dir or source_dir, "user_accounts")
    changes = read_if_exists(spark, log)
    return snapshot if changes is None else accounts.merge_changes(snapshot, accounts.latest_changes(changes))


# --- reference SQL for the final sink contents (DuckDB) ----------------------

SESSION_ACTIVITY_STREAM_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM http_requests)
SELECT session_key, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS requests
FROM req WHERE session_key IS NOT NULL GROUP BY session_key
"""

FAILED_LOGIN_ALERTS_STREAM_SQL = f"""
WITH {SQL_CHECKED}
SELECT client_ip, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', posted_at)) AS window_start, count(*) AS invalid_posts
FROM checked WHERE len(errors) > 0 GROUP BY ALL HAVING count(*) >= 5
"""
