"""Visits, server sessions and logged-in activity."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.functions.sessions import session_state, session_user_id
from siteflow.functions.urls import query_param, url_query
from siteflow.operators.records import split_valid
from siteflow.operators.sequences import with_latest, with_neighbors, with_session_numbers
from siteflow.plans.accounts import DATA_END
from siteflow.functions.timeutil import utc_bucket, utc_literal
from siteflow.plans.common import SQL_DAY, SQL_ROUTED, request_log, routed_requests, unique_posts, unique_requests, utc_day
from siteflow.plans.logins import SQL_CHECKED, checked_posts, password_given
from siteflow.session import job_folder
from siteflow.sources.tables import read_table, write_snapshot

#: Inactivity after which a client's next request starts a new visit.
VISIT_GAP_SECONDS = 30 * 60

#: Width of the time buckets that split one client's or session's requests
#: across tasks; any width gives the same result, smaller ones bound the
#: work a single very busy client puts on one task.
ORDER_BUCKET_SECONDS = 15 * 60


def visit_sessionization(
    spark: SparkSession,
    base_dir: str,
    gap_seconds: int = VISIT_GAP_SECONDS,
    bucket_seconds: int = ORDER_BUCKET_SECONDS,
) -> DataFrame:
    """Split each client's distinct requests into visits separated by inactivity.

    Requests are ordered by ``(ts, request_id)``; a gap above ``gap_seconds``
    starts a new visit (exactly the gap stays in the visit).  Previous
    requests and visit numbers are computed per ``bucket_seconds`` time
    bucket of each client and stitched across buckets, so a crawler holding
    a large share of the log is spread over many tasks.
    """
    df = routed_requests(spark, base_dir, cols=["client_ip", "ts", "path"]).select("client_ip", "request_id", "ts", "path")
    numbered = with_session_numbers(
        df, ["client_ip"], "ts", "request_id", gap_seconds, utc_bucket("ts", bucket_seconds), "visit_no"
    )
    return numbered.groupBy("client_ip", "visit_no").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("requests"),
        F.count_distinct("path").alias("distinct_paths"),
    )


VISIT_SESSIONIZATION_SQL = f"""
WITH {SQL_ROUTED},
g AS (SELECT client_ip, request_id, ts, path,
        CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS nv
      FROM routed WINDOW w AS (PARTITION BY client_ip ORDER BY ts, request_id)),
v AS (SELECT *, CAST(sum(nv) OVER (PARTITION BY client_ip ORDER BY ts, request_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS visit_no
      FROM g)
SELECT client_ip, visit_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS requests, count(DISTINCT path) AS distinct_paths
FROM v GROUP BY ALL
"""


def visit_source_conversion(spark: SparkSession, base_dir: str, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits per campaign or referring site, and how many led to a valid login post.

    The first request of a visit names its source: the ``utm_source`` of its
    URL, else the referring host, else none (``direct``).  A visit is converted
    if its client sent a valid login post between the visit's first and last
    request.  Visits of a client do not overlap, so each post is looked up in
    the latest visit that began before it; no post is joined with all visits.
    """
    campaign = F.lower(query_param(url_query("url"), "utm_source"))
    host = F.lower(F.regexp_extract("referer", "://([^/?#]*)", 1))
    source = (
        F.when(campaign != "", F.struct(F.lit("campaign").alias("kind"), campaign.alias("source")))
        .when(host != "", F.struct(F.lit("referrer").alias("kind"), host.alias("source")))
        .otherwise(F.struct(F.lit("direct").alias("kind"), F.lit(None).cast("string").alias("source")))
    )
    requests = request_log(spark, base_dir).select("request_id", "client_ip", "ts", source.alias("origin")).distinct()
    numbered = with_session_numbers(requests, ["client_ip"], "ts", "request_id", gap_seconds, utc_bucket("ts", ORDER_BUCKET_SECONDS), "visit_no")
    visits = numbered.groupBy("client_ip", "visit_no").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.min(F.struct("ts", "request_id", "origin")).alias("first"))
    posts, _ = split_valid(checked_posts(unique_posts(spark, base_dir, ["email", password_given(), "remember", "client_ip", "posted_at"])))
    placed = with_latest(posts.select("client_ip", "posted_at"), visits.select("client_ip", "start_ts", "end_ts", "visit_no"), "client_ip", "posted_at", "visit", inclusive=True)
    converted = placed.filter(F.col("posted_at") <= F.col("visit.end_ts")).select("client_ip", "visit.visit_no").distinct().withColumn("converted", F.lit(1))
    return (
        visits.join(converted, ["client_ip", "visit_no"], "left")
        .groupBy("first.origin.kind", "first.origin.source")
        .agg(F.count("*").alias("visits"), F.count("converted").alias("converted"))
        .withColumn("share", F.col("converted") / F.col("visits"))
    )


VISIT_SOURCE_CONVERSION_SQL = rf"""
WITH {SQL_CHECKED},
req AS (
  SELECT DISTINCT request_id, client_ip, ts,
    lower(regexp_extract(regexp_extract(url, '\?([^#]*)', 1), '(?:^|&)utm_source(?:=([^&]*))?(?:&|$)', 1)) AS campaign,
    lower(regexp_extract(referer, '://([^/?#]*)', 1)) AS host
  FROM http_requests
),
g AS (SELECT *, CASE WHEN ts <= lag(ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
      FROM req WINDOW w AS (PARTITION BY client_ip ORDER BY ts, request_id)),
n AS (SELECT *, sum(opens) OVER (PARTITION BY client_ip ORDER BY ts, request_id ROWS UNBOUNDED PRECEDING) AS visit_no FROM g),
v AS (SELECT client_ip, visit_no, min(ts) AS start_ts, max(ts) AS end_ts,
        max(CASE WHEN opens = 1 THEN campaign END) AS campaign, max(CASE WHEN opens = 1 THEN host END) AS host
      FROM n GROUP BY ALL),
c AS (SELECT campaign, host, EXISTS (SELECT 1 FROM checked p WHERE p.client_ip = v.client_ip AND len(p.errors) = 0
        AND p.posted_at BETWEEN v.start_ts AND v.end_ts) AS converted FROM v)
SELECT CASE WHEN campaign <> '' THEN 'campaign' WHEN host <> '' THEN 'referrer' ELSE 'direct' END AS kind,
       CASE WHEN campaign <> '' THEN campaign WHEN host <> '' THEN host END AS source,
       count(*) AS visits, count(*) FILTER (WHERE converted) AS converted, count(*) FILTER (WHERE converted) / count(*) AS share
FROM c GROUP BY ALL
"""


def path_transitions(spark: SparkSession, base_dir: str, bucket_seconds: int = ORDER_BUCKET_SECONDS) -> DataFrame:
    """Counts of consecutive (from_path, to_path) GET requests within a session.

    Requests of a session are ordered by ``(ts, request_id)``; the previous
    path is found per ``bucket_seconds`` time bucket and stitched across
    buckets.
    """
    df = routed_requests(spark, base_dir, cols=["method", "session_key", "ts", "path"]).filter(
        (F.upper("method") == "GET") & F.col("session_key").isNotNull() & F.col("path").isNotNull()
    )
    df = df.select("session_key", "request_id", "ts", "path")
    n = with_neighbors(df, ["session_key"], ["ts", "request_id"], utc_bucket("ts", bucket_seconds), ["path"], next=False)
    return (
        n.filter(F.col("_prev").isNotNull())
        .groupBy(F.col("_prev.path").alias("from_path"), F.col("path").alias("to_path"))
        .agg(F.count("*").alias("transitions"))
    )


PATH_TRANSITIONS_SQL = f"""
WITH {SQL_ROUTED},
t AS (SELECT lag(path) OVER (PARTITION BY session_key ORDER BY ts, request_id) AS from_path, path AS to_path
      FROM routed WHERE upper(method) = 'GET' AND session_key IS NOT NULL AND path IS NOT NULL)
SELECT from_path, to_path, count(*) AS transitions FROM t WHERE from_path IS NOT NULL GROUP BY ALL
"""


SQL_SESSIONS = """sess AS (
  SELECT session_key, expire_date, obj,
    CASE WHEN obj IS NULL THEN 'corrupt' WHEN json_extract(obj, '$._auth_user_id') IS NOT NULL THEN 'user' ELSE 'anonymous' END AS state,
    TRY_CAST(json_extract_string(obj, '$._auth_user_id') AS BIGINT) AS user_id
  FROM (SELECT session_key, expire_date,
          CASE WHEN json_valid(js) AND json_type(js) = 'OBJECT' THEN js END AS obj
        FROM (SELECT session_key, expire_date,
                CASE WHEN strpos(session_data, ':') > 0 THEN
                  TRY(decode(from_base64(rpad(translate(split_part(session_data, ':', 1), '-_', '+/'),
                      CAST(ceil(length(split_part(session_data, ':', 1)) / 4) * 4 AS INTEGER), '='))))
                END AS js
              FROM web_sessions)))"""


def decoded_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The session store with each session's ``state`` and logged-in ``user_id``."""
    s = read_table(spark, base_dir, "web_sessions")
    return s.select(
        "session_key",
        "expire_date",
        session_state("session_data").alias("state"),
        session_user_id("session_data").alias("user_id"),
    )


def session_user_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored session's state (corrupt, anonymous, user), account id and whether it exists."""
    s = decoded_sessions(spark, base_dir)
    ids = read_table(spark, base_dir, "user_accounts").select(F.col("user_id").alias("_uid")).distinct()
    j = s.join(ids, s["user_id"] == ids["_uid"], "left")
    return j.select(
        "session_key", "state", F.when(F.col("state") == "user", F.col("user_id")).alias("user_id"),
        F.col("_uid").isNotNull().alias("known_user"),
    )


SESSION_USER_DECODE_SQL = f"""
WITH {SQL_SESSIONS}
SELECT session_key, state, CASE WHEN state = 'user' THEN user_id END AS user_id,
       user_id IS NOT NULL AND user_id IN (SELECT user_id FROM user_accounts) AS known_user
FROM sess
"""


def session_activity(spark: SparkSession, base_dir: str, as_of: datetime = DATA_END) -> DataFrame:
    """Per session key seen in the log: request span and count, login posts, owner, expiry.

    Requests and posts are each reduced to one row per session before the
    joins, so every join is one-to-one on session_key.
    """
    req = unique_requests(spark, base_dir, ["session_key", "ts"]).filter(F.col("session_key").isNotNull())
    r = req.groupBy("session_key").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("requests")
    )
    p = (
        unique_posts(spark, base_dir, ["session_key"])
        .filter(F.col("session_key").isNotNull())
        .groupBy(F.col("session_key").alias("_pk"))
        .agg(F.count("*").alias("login_posts"))
    )
    s = decoded_sessions(spark, base_dir).select(
        F.col("session_key").alias("_sk"), F.col("user_id").alias("_user"), "expire_date"
    )
    j = r.join(p, r["session_key"] == p["_pk"], "left").join(s, r["session_key"] == s["_sk"], "left")
    return j.select(
        "session_key",
        "first_ts",
        "last_ts",
        "requests",
        F.coalesce("login_posts", F.lit(0)).cast("bigint").alias("login_posts"),
        F.col("_user").alias("user_id"),
        F.when(F.col("_sk").isNotNull(), F.col("expire_date") <= utc_literal(as_of)).alias(
            "expired_by_end"
        ),
    )


SESSION_ACTIVITY_SQL = f"""
WITH {SQL_SESSIONS},
req AS (SELECT DISTINCT ON (request_id) * FROM http_requests),
r AS (SELECT session_key, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS requests FROM req
      WHERE session_key IS NOT NULL GROUP BY 1),
p AS (SELECT session_key, count(*) AS login_posts FROM (SELECT DISTINCT ON (post_id) * FROM login_posts)
      WHERE session_key IS NOT NULL GROUP BY 1)
SELECT r.session_key, first_ts, last_ts, requests, coalesce(login_posts, 0) AS login_posts, s.user_id,
       CASE WHEN s.session_key IS NOT NULL THEN s.expire_date <= TIMESTAMPTZ '2026-12-01 00:00:00+00' END AS expired_by_end
FROM r LEFT JOIN p ON p.session_key = r.session_key LEFT JOIN sess s ON s.session_key = r.session_key
"""


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: distinct logged-in accounts, distinct requests, requests by an account.

    Requests are first counted per (day, session_key); only those pairs are
    joined to the decoded session store, so a hot session is one row per
    day, not a skewed join key.
    """
    req = unique_requests(spark, base_dir, ["ts", "session_key"])
    per = req.groupBy(utc_day("ts").alias("day"), "session_key").agg(F.count("*").alias("n"))
    s = decoded_sessions(spark, base_dir).select(F.col("session_key").alias("_sk"), F.col("user_id").alias("_user"))
    j = per.join(s, per["session_key"] == s["_sk"], "left")
    return j.groupBy("day").agg(
        F.count_distinct("_user").alias("users"),
        F.sum("n").cast("bigint").alias("requests"),
        F.coalesce(F.sum(F.when(F.col("_user").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias(
            "user_requests"
        ),
    )


DAILY_ACTIVE_USERS_SQL = f"""
WITH {SQL_SESSIONS},
req AS (SELECT DISTINCT ON (request_id) * FROM http_requests),
j AS (SELECT {SQL_DAY} AS day, s.user_id FROM req LEFT JOIN sess s ON s.session_key = req.session_key)
SELECT day, count(DISTINCT user_id) AS users, count(*) AS requests, count(user_id) AS user_requests FROM j GROUP BY ALL
"""


def admin_path_access(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests to the admin site by who sent them (anonymous, non_staff, staff) and status."""
    req = routed_requests(spark, base_dir, cols=["session_key", "status"]).filter(F.col("route") == "admin")
    per = req.groupBy("session_key", "status").agg(F.count("*").alias("n"))
    s = decoded_sessions(spark, base_dir).select(F.col("session_key").alias("_sk"), F.col("user_id").alias("_user"))
    acc = read_table(spark, base_dir, "user_accounts").select(F.col("user_id").alias("_uid"), "is_staff")
    j = per.join(s, per["session_key"] == s["_sk"], "left").join(acc, F.col("_user") == F.col("_uid"), "left")
    who = (
        F.when(F.col("_user").isNull(), F.lit("anonymous"))
        .when(F.col("_uid").isNull() | ~F.coalesce(F.col("is_staff"), F.lit(False)), F.lit("non_staff"))
        .otherwise(F.lit("staff"))
    )
    return j.groupBy(who.alias("who"), "status").agg(F.sum("n").cast("bigint").alias("requests"))


ADMIN_PATH_ACCESS_SQL = f"""
WITH {SQL_SESSIONS}, {SQL_ROUTED},
j AS (SELECT r.status, s.user_id AS owner, a.user_id AS acc, a.is_staff FROM routed r
      LEFT JOIN sess s ON s.session_key = r.session_key LEFT JOIN user_accounts a ON a.user_id = s.user_id
      WHERE r.route = 'admin')
SELECT CASE WHEN owner IS NULL THEN 'anonymous' WHEN acc IS NULL OR NOT coalesce(is_staff, false) THEN 'non_staff' ELSE 'staff' END AS who,
       status, count(*) AS requests
FROM j GROUP BY ALL
"""


#: Instant as of which expired sessions are removed by the cleanup job.
CLEANUP_AS_OF = datetime(2026, 11, 1, tzinfo=timezone.utc)


def expired_session_cleanup(spark: SparkSession, base_dir: str, as_of: datetime = CLEANUP_AS_OF, out: str | None = None) -> DataFrame:
    """Rewrite the session store without sessions expired at ``as_of``.

    Writes the remaining store (``store``) and a one-row report of removed and
    remaining sessions (``report``), each to a new folder.  The output is a
    function of the input and ``as_of`` only, so rerunning changes nothing.
    """
    out = out or job_folder(spark, "expired_session_cleanup", base_dir, as_of.isoformat())
    sessions = read_table(spark, base_dir, "web_sessions")
    expired = F.col("expire_date") <= utc_literal(as_of)
    report = sessions.agg(
        utc_literal(as_of).alias("as_of"),
        F.count(F.when(expired, 1)).alias("removed"),
        F.count(F.when(~expired, 1)).alias("remaining"),
    )
    write_snapshot(report, out + "/report")
    return write_snapshot(sessions.filter(~expired), out + "/store")


EXPIRED_SESSION_CLEANUP_SQL = (
    "SELECT session_key, session_data, expire_date FROM web_sessions "
    "WHERE expire_date > TIMESTAMPTZ '2026-11-01 00:00:00+00'"
)
