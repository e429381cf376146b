"""Audits over both hosts: guessed passwords, shared sessions, admin rights and returning accounts.

The site's second host keeps its own log (``signin_log``) with the answer to
each login post.  Accounts and sessions are shared, so reports on the use of
accounts read the logs of both hosts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteflow.functions import timeutil as T
from siteflow.functions.records import normalise_email
from siteflow.functions.sessions import session_user_id
from siteflow.operators.dedup import drop_copies
from siteflow.operators.records import LOGIN_FORM, errors_column
from siteflow.operators.sequences import with_latest, with_neighbors, with_session_numbers
from siteflow.plans.accounts import SQL_FEED, feed, valid_changes
from siteflow.plans.common import unique_posts
from siteflow.plans.logins import SQL_CLEAN_EMAIL, password_given
from siteflow.plans.sessions import SQL_SESSIONS
from siteflow.sources.tables import read_table

RIGHTS = {"staff": "is_staff", "superuser": "is_superuser", "active": "is_active"}


def session_uses(spark: SparkSession, base_dir: str, *cols: str, kind: str | None = None) -> DataFrame:
    """Distinct uses of sessions on both hosts: session_key, at, and ``cols`` of the log lines.

    ``kind`` limits the second host's lines to those of one kind.
    """
    first = read_table(spark, base_dir, "http_requests").select("session_key", F.col("ts").alias("at"), *cols)
    second = read_table(spark, base_dir, "signin_log").filter(F.lit(True) if kind is None else F.col("kind") == kind)
    return first.unionByName(second.select("session_key", F.col("seen_at").alias("at"), *cols)).filter("session_key is not null").distinct()


def session_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    """session_key and user_id of the sessions that belong to an account."""
    return read_table(spark, base_dir, "web_sessions").select("session_key", session_user_id("session_data").alias("user_id")).filter("user_id is not null")


SQL_USES = (
    "uses AS (SELECT session_key, ts AS moment, client_ip, user_agent, 'page' AS kind FROM http_requests WHERE session_key IS NOT NULL "
    "UNION SELECT session_key, seen_at, client_ip, user_agent, kind FROM signin_log WHERE session_key IS NOT NULL)"
)


def account_takeover_suspects(spark: SparkSession, base_dir: str, failures: int = 3, seconds: int = 3600) -> DataFrame:
    """Successful logins after several failed ones for the same address, from any client.

    A login is joined with the failures of its own and the previous time bucket
    of its address, so an address under attack is spread over many tasks.
    """
    logins = drop_copies(
        read_table(spark, base_dir, "signin_log").filter("kind = 'login' and status in (200, 302)").withColumn("address", normalise_email("email")),
        "event_id", ["seen_at", "address", "client_ip", "status"],
    ).filter("address <> ''").withColumn("bucket", F.floor(F.unix_micros("seen_at") / (seconds * 1_000_000)))
    good = logins.filter("status = 302").drop("status").withColumn("bucket", F.explode(F.array("bucket", F.col("bucket") - 1)))
    bad = logins.filter("status = 200").select("address", "bucket", F.unix_micros("seen_at").alias("failed_at"), F.col("client_ip").alias("failed_ip"))
    age = F.unix_micros("seen_at") - F.col("failed_at")
    return (
        good.join(bad, ["address", "bucket"]).filter((age > 0) & (age <= seconds * 1_000_000))
        .groupBy("event_id", "seen_at", "address", "client_ip")
        .agg(F.count("*").alias("failures"), F.count_distinct("failed_ip").alias("clients"), F.max(F.col("failed_ip") == F.col("client_ip")).alias("same_client"))
        .filter(F.col("failures") >= failures)
    )


ACCOUNT_TAKEOVER_SUSPECTS_SQL = f"""
WITH logins AS (SELECT DISTINCT event_id, seen_at, client_ip, status, lower({SQL_CLEAN_EMAIL}) AS address FROM signin_log WHERE kind = 'login')
SELECT s.event_id, s.seen_at, s.address, s.client_ip, count(*) AS failures, count(DISTINCT f.client_ip) AS clients,
       bool_or(f.client_ip = s.client_ip) AS same_client
FROM logins s JOIN logins f ON s.address = f.address AND f.seen_at < s.seen_at AND f.seen_at >= s.seen_at - INTERVAL 1 HOUR
WHERE s.status = 302 AND f.status = 200 AND s.address <> ''
GROUP BY s.event_id, s.seen_at, s.address, s.client_ip HAVING count(*) >= 3
"""


def session_hijack_suspects(spark: SparkSession, base_dir: str, seconds: int = 3600) -> DataFrame:
    """Sessions used from several client addresses or user agents within ``seconds``, with their account.

    If two uses close in time differ, so do two neighbours between them, and
    those are no later; comparing neighbours finds every such session and its
    first clash.  Lines without a user agent are left out of that comparison.
    """
    uses = session_uses(spark, base_dir, "client_ip", "user_agent")
    sides = []
    for column, flag, total in (("client_ip", "by_address", "clients"), ("user_agent", "by_agent", "agents")):
        own = uses.filter(F.col(column).isNotNull()).select("session_key", "at", column).distinct()
        near = with_neighbors(own, ["session_key"], ["at", column], T.utc_hour("at"), [], next=False)
        apart = F.unix_micros("at") - F.unix_micros("_prev.at") <= seconds * 1_000_000
        clash = F.coalesce(apart & (F.col(column) != F.col(f"_prev.{column}")), F.lit(False))
        sides.append(near.groupBy("session_key").agg(
            F.max(clash).alias(flag), F.min(F.when(clash, F.col("at"))).alias(f"{flag}_at"), F.count_distinct(column).alias(total)))
    both = sides[0].join(sides[1], "session_key", "left").filter("by_address or by_agent")
    return both.join(session_owners(spark, base_dir), "session_key", "left").select(
        "session_key", "user_id", "by_address", F.coalesce("by_agent", F.lit(False)).alias("by_agent"),
        F.least("by_address_at", "by_agent_at").alias("first_at"), "clients", F.coalesce("agents", F.lit(0)).cast("long").alias("agents"))


SESSION_HIJACK_SUSPECTS_SQL = f"""
WITH {SQL_SESSIONS}, {SQL_USES},
clash AS (
  SELECT b.session_key, b.moment, a.client_ip <> b.client_ip AS by_address, coalesce(a.user_agent <> b.user_agent, false) AS by_agent
  FROM uses a JOIN uses b ON a.session_key = b.session_key AND a.moment <= b.moment AND b.moment <= a.moment + INTERVAL 1 HOUR
  WHERE a.client_ip <> b.client_ip OR a.user_agent <> b.user_agent
),
found AS (SELECT session_key, bool_or(by_address) AS by_address, bool_or(by_agent) AS by_agent, min(moment) AS first_at FROM clash GROUP BY ALL),
n AS (SELECT session_key, count(DISTINCT client_ip) AS clients, count(DISTINCT user_agent) AS agents FROM uses GROUP BY ALL)
SELECT session_key, sess.user_id, by_address, by_agent, first_at, clients, agents
FROM found JOIN n USING (session_key) LEFT JOIN sess USING (session_key)
"""


def login_success_proxy_daily(spark: SparkSession, base_dir: str, seconds: int = 600) -> DataFrame:
    """Per day, login posts followed by a logged-in use from the same client within ``seconds``.

    Clients are split into time buckets as wide as the limit.  The next use
    after a post lies in its own bucket or is the first one of the next.
    """
    width = seconds * 1_000_000
    posts = unique_posts(spark, base_dir, ["client_ip", "posted_at"]).select("client_ip", F.col("posted_at").alias("at")).unionAll(
        drop_copies(read_table(spark, base_dir, "signin_log").filter("kind = 'login'"), "event_id", ["client_ip", "seen_at"]).select("client_ip", "seen_at"))
    posts = posts.select("client_ip", F.unix_micros("at").alias("posted"), F.lit(None).cast("long").alias("used"))
    owned = session_uses(spark, base_dir, "client_ip", kind="page").join(session_owners(spark, base_dir).select("session_key"), "session_key", "left_semi")
    used = owned.select("client_ip", F.unix_micros("at").alias("used")).distinct().withColumn("bucket", F.floor(F.col("used") / width))
    ahead = used.groupBy("client_ip", "bucket").agg(F.min("used").alias("used")).withColumn("bucket", F.col("bucket") - 1)
    uses = used.unionByName(ahead).withColumn("posted", F.lit(None).cast("long"))
    rows = posts.withColumn("bucket", F.floor(F.col("posted") / width)).unionByName(uses)
    later = Window.partitionBy("client_ip", "bucket").orderBy(F.coalesce("posted", "used")).rangeBetween(1, Window.unboundedFollowing)
    answered = rows.withColumn("next", F.min("used").over(later)).filter("posted is not null")
    return answered.groupBy(T.utc_day(F.timestamp_micros("posted")).alias("day")).agg(
        F.count("*").alias("posts"), F.count(F.when(F.col("next") - F.col("posted") <= width, 1)).alias("followed"),
    ).withColumn("rate", F.col("followed") / F.col("posts"))


LOGIN_SUCCESS_PROXY_DAILY_SQL = f"""
WITH {SQL_SESSIONS}, {SQL_USES},
posts AS (
  SELECT 'a' || post_id AS id, client_ip, posted_at AS moment FROM login_posts
  UNION SELECT 'b' || event_id, client_ip, seen_at FROM signin_log WHERE kind = 'login'
),
owned AS (SELECT DISTINCT client_ip, moment FROM uses JOIN sess USING (session_key) WHERE kind = 'page' AND user_id IS NOT NULL),
next AS (SELECT posts.id, posts.moment, min(owned.moment) AS used FROM posts LEFT JOIN owned
         ON posts.client_ip = owned.client_ip AND owned.moment > posts.moment AND owned.moment <= posts.moment + INTERVAL 10 MINUTE GROUP BY ALL)
SELECT CAST(timezone('UTC', moment) AS DATE) AS day, count(*) AS posts, count(used) AS followed, count(used) / count(*) AS rate FROM next GROUP BY 1
"""


def account_retention_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that come back in the weeks after the week of their first use, weeks without any included."""
    weeks = session_uses(spark, base_dir).select("session_key", T.utc_week_monday("at").alias("week")).distinct()
    active = weeks.join(session_owners(spark, base_dir), "session_key").select("user_id", "week").distinct()
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort"))
    counts = active.join(first, "user_id").groupBy("cohort", "week").agg(F.count("*").alias("active"))
    # One row per cohort from here on: as many as there are weeks.
    cohorts = counts.groupBy("cohort").agg(F.max(F.when(F.col("week") == F.col("cohort"), F.col("active"))).alias("accounts"), F.max("week").alias("last"))
    grid = cohorts.withColumn("last", F.max("last").over(Window.partitionBy())).select(
        "cohort", "accounts", F.explode(F.sequence(F.lit(0), (F.datediff("last", "cohort") / 7).cast("int"))).alias("weeks_later"))
    found = counts.select("cohort", (F.datediff("week", "cohort") / 7).cast("int").alias("weeks_later"), "active")
    return grid.join(found, ["cohort", "weeks_later"], "left").select(
        "cohort", "weeks_later", "accounts", F.coalesce("active", F.lit(0)).cast("long").alias("active")).withColumn("share", F.col("active") / F.col("accounts"))


ACCOUNT_RETENTION_WEEKLY_SQL = f"""
WITH {SQL_SESSIONS}, {SQL_USES},
active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', moment)) AS DATE) AS week FROM uses JOIN sess USING (session_key) WHERE user_id IS NOT NULL),
first AS (SELECT user_id, min(week) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS accounts FROM first GROUP BY 1),
grid AS (SELECT cohort, accounts, unnest(range(0, 1 + CAST(((SELECT max(week) FROM active) - cohort) // 7 AS BIGINT))) AS weeks_later FROM sizes),
n AS (SELECT cohort, (week - cohort) // 7 AS weeks_later, count(*) AS active FROM active JOIN first USING (user_id) GROUP BY 1, 2)
SELECT cohort, weeks_later, accounts, coalesce(active, 0) AS active, coalesce(active, 0) / accounts AS share FROM grid LEFT JOIN n USING (cohort, weeks_later)
"""


def account_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admin site actions on accounts, with the account's id as text in ``target``."""
    return read_table(spark, base_dir, "admin_log").filter("content_type = 'auth.user'").withColumnRenamed("object_id", "target")


def _held(flag: str, op: str = "op_norm"):
    """Whether a change leaves its account with ``flag``; deleted accounts hold none."""
    return (F.col(op) != "delete") & F.coalesce(F.col(flag), F.lit(False))


def admin_actions_on_staff_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admin site actions on accounts that were staff or superuser just before the action."""
    rights = valid_changes(feed(spark, base_dir)).select(
        F.col("user_id").cast("string").alias("target"), "changed_at", "change_id", _held("is_staff").alias("staff"), _held("is_superuser").alias("superuser"))
    actions = account_actions(spark, base_dir).select("action_id", "action_time", "user_id", "target", "action_flag")
    known = with_latest(actions, rights, "target", "action_time", "before", inclusive=False)
    accounts = read_table(spark, base_dir, "user_accounts").select(F.col("user_id").cast("string").alias("target"), "is_staff", F.col("is_superuser").alias("at_first"))
    staff = F.when(F.col("before").isNotNull(), F.col("before.staff")).otherwise(F.col("is_staff"))
    superuser = F.coalesce(F.when(F.col("before").isNotNull(), F.col("before.superuser")).otherwise(F.col("at_first")), F.lit(False))
    action = F.coalesce(F.get(F.array(F.lit(None), F.lit("add"), F.lit("change"), F.lit("delete")), F.col("action_flag")), F.lit("other"))
    return known.join(accounts, "target", "left").filter(staff | superuser).select(
        "action_id", "action_time", F.col("user_id").alias("actor_id"), F.col("target").cast("long").alias("target_id"), action.alias("action"), superuser.alias("is_superuser"))


ADMIN_ACTIONS_ON_STAFF_ACCOUNTS_SQL = f"""
WITH {SQL_FEED},
last AS (
  SELECT a.action_id, v.* FROM admin_log a JOIN valid v ON a.object_id = CAST(v.user_id AS VARCHAR) AND v.changed_at < a.action_time
  QUALIFY row_number() OVER (PARTITION BY a.action_id ORDER BY v.changed_at DESC, v.change_id DESC) = 1
),
held AS (
  SELECT a.*, CASE WHEN l.action_id IS NULL THEN u.is_staff ELSE l.op_norm <> 'delete' AND l.is_staff END AS staff,
         coalesce(CASE WHEN l.action_id IS NULL THEN u.is_superuser ELSE l.op_norm <> 'delete' AND l.is_superuser END, false) AS superuser
  FROM admin_log a LEFT JOIN last l ON a.action_id = l.action_id LEFT JOIN user_accounts u ON a.object_id = CAST(u.user_id AS VARCHAR)
  WHERE a.content_type = 'auth.user'
)
SELECT action_id, action_time, user_id AS actor_id, CAST(object_id AS BIGINT) AS target_id,
       CASE action_flag WHEN 1 THEN 'add' WHEN 2 THEN 'change' WHEN 3 THEN 'delete' ELSE 'other' END AS action, superuser AS is_superuser
FROM held WHERE staff OR superuser
"""


def account_rights_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every gain or loss of an account right, with the admin who last acted on the account."""
    changes = valid_changes(feed(spark, base_dir)).select("user_id", "change_id", "changed_at", *[_held(column).alias(flag) for flag, column in RIGHTS.items()])
    ordered = with_neighbors(changes, ["user_id"], ["changed_at", "change_id"], T.utc_hour("changed_at"), list(RIGHTS), next=False)
    accounts = read_table(spark, base_dir, "user_accounts").select("user_id", F.struct(*[F.col(column).alias(flag) for flag, column in RIGHTS.items()]).alias("at_first"))
    before = lambda flag: F.coalesce(F.when(F.col("_prev").isNotNull(), F.col(f"_prev.{flag}")).otherwise(F.col(f"at_first.{flag}")), F.lit(False))
    flags = F.array(*[F.struct(F.lit(flag).alias("flag"), F.col(flag).alias("granted"), before(flag).alias("before")) for flag in RIGHTS])
    changed = ordered.join(accounts, "user_id", "left").select("user_id", "change_id", "changed_at", F.inline(flags)).filter("granted <> before").drop("before")
    actions = account_actions(spark, base_dir).select("target", "action_time", "action_id", F.col("user_id").alias("actor"))
    found = with_latest(changed.withColumn("target", F.col("user_id").cast("string")), actions, "target", "changed_at", "last", inclusive=True)
    return found.select("user_id", "change_id", "changed_at", "flag", "granted", F.col("last.action_id").alias("last_action_id"), F.col("last.actor").alias("last_actor"))


_SQL_FLAGS = " UNION ALL ".join(
    f"SELECT user_id, change_id, changed_at, '{flag}' AS flag, op_norm <> 'delete' AND coalesce({column}, false) AS granted, "
    f"coalesce(lag(op_norm <> 'delete' AND coalesce({column}, false)) OVER w, (SELECT {column} FROM user_accounts u WHERE u.user_id = valid.user_id), false) AS before "
    "FROM valid WINDOW w AS (PARTITION BY user_id ORDER BY changed_at, change_id)"
    for flag, column in RIGHTS.items())
ACCOUNT_RIGHTS_CHANGES_SQL = f"""
WITH {SQL_FEED}, flags AS ({_SQL_FLAGS})
SELECT f.user_id, change_id, changed_at, flag, granted, a.action_id AS last_action_id, a.user_id AS last_actor
FROM flags f LEFT JOIN admin_log a ON a.content_type = 'auth.user' AND a.object_id = CAST(f.user_id AS VARCHAR) AND a.action_time <= changed_at
WHERE granted <> before
QUALIFY row_number() OVER (PARTITION BY change_id, flag ORDER BY a.action_time DESC NULLS LAST, a.action_id DESC) = 1
"""


def login_throttle_replay(spark: SparkSession, base_dir: str, limit: int = 5, seconds: int = 900) -> DataFrame:
    """Per day, the login posts on both hosts that a throttle per client address would have refused.

    A post is refused after ``limit`` invalid posts in the last ``seconds`` that
    were let through themselves.  Whether a post counts depends on the fate of
    those before it, so posts are replayed in order.  A pause longer than
    ``seconds`` clears the throttle: the runs between such pauses are replayed
    in different tasks, each holding the last ``limit`` invalid times only.
    Posts without a client address are never refused.
    """
    first = unique_posts(spark, base_dir, ["client_ip", "posted_at", (F.size(errors_column(LOGIN_FORM)) > 0).alias("invalid")])
    second = drop_copies(read_table(spark, base_dir, "signin_log").filter("kind = 'login'"), "event_id", ["client_ip", "seen_at", "status"])
    place = lambda host, name: F.struct(F.lit(host).alias("host"), F.col(name).alias("id")).alias("place")
    posts = first.select("client_ip", F.col("posted_at").alias("at"), place(1, "post_id"), "invalid").unionAll(
        second.select("client_ip", "seen_at", place(2, "event_id"), F.coalesce(F.col("status").isin(200, 403), F.lit(False))))
    named = posts.filter("client_ip is not null")
    runs = with_session_numbers(named, ["client_ip"], "at", "place", seconds, T.utc_hour("at"), "run")

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counted = None, deque(maxlen=limit)
        for batch in batches:
            refused = []
            for client, run, at, invalid in zip(*(column.to_pylist() for column in batch.columns)):
                if (client, run) != current:
                    current = client, run
                    counted.clear()
                refused.append(len(counted) == limit and at - counted[0] <= seconds * 1_000_000)
                if invalid and not refused[-1]:
                    counted.append(at)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(refused, pa.bool_())], names=[*batch.schema.names, "refused"])

    ordered = runs.repartition("client_ip", "run").sortWithinPartitions("client_ip", "run", "at", "place")
    replayed = ordered.select("client_ip", "run", F.unix_micros("at").alias("at"), "invalid").mapInArrow(
        replay, "client_ip string, run int, at long, invalid boolean, refused boolean")
    unnamed = posts.filter("client_ip is null").select("client_ip", F.unix_micros("at").alias("at"), "invalid", F.lit(False).alias("refused"))
    return replayed.drop("run").unionByName(unnamed).groupBy(T.utc_day(F.timestamp_micros("at")).alias("day")).agg(
        F.count("*").alias("posts"), F.count_if("refused").alias("refused"), F.count_if(F.col("refused") & ~F.col("invalid")).alias("refused_valid"),
        F.count_distinct(F.when(F.col("refused"), F.col("client_ip"))).alias("clients"))
