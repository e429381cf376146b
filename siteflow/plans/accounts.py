"""Account snapshot, change feed and admin-site jobs.

The change feed carries the account image after each change.  Valid feed
rows have an op that, trimmed and lower-cased, is ``insert``, ``update`` or
``delete``; copies share a change_id.  Changes of one account are ordered by
``(changed_at, change_id)``, which is total even when two changes share a
timestamp.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.functions import timeutil as T
from siteflow.functions.records import clean_email, email_syntax_ok
from siteflow.functions.timeutil import utc_literal
from siteflow.operators.dedup import drop_copies
from siteflow.operators.sequences import with_neighbors
from siteflow.plans.logins import SQL_CLEAN_EMAIL, SQL_EMAIL_RE, SQL_WS, trim_ws
from siteflow.functions.strict_json import strict_json
from siteflow.session import job_folder
from siteflow.sources.tables import SCHEMAS, read_table, write_snapshot

VALID_OPS = ("insert", "update", "delete")
IMAGE_COLS = ["username", "email", "first_name", "last_name", "is_staff", "is_superuser", "is_active", "last_login"]
ACCOUNT_COLS = [f.name for f in SCHEMAS["user_accounts"].fields]


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change feed, one row per change_id, with ``op_norm`` (trimmed, lower-cased op)."""
    df = drop_copies(read_table(spark, base_dir, "user_changes"), "change_id")
    return df.withColumn("op_norm", F.lower(trim_ws("op")))


def valid_changes(changes: DataFrame) -> DataFrame:
    """Feed rows whose op is insert, update or delete."""
    return changes.filter(F.col("op_norm").isin(*VALID_OPS))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning change per user: greatest ``(changed_at, change_id)`` among valid rows.

    ``max`` over a struct is an ordinary aggregate with a map-side partial
    step, so an account with many changes costs one row per task.
    """
    rec = F.struct("changed_at", "change_id", "op_norm", *IMAGE_COLS)
    return valid_changes(changes).groupBy("user_id").agg(F.max(rec).alias("w")).select("user_id", "w.*")


def merge_changes(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply winning changes to a snapshot: upsert images, drop deleted accounts.

    Image columns come from the change whatever its op (an update of an
    unknown account creates it); password and date_joined stay from the
    snapshot, NULL for new accounts.  Accounts without a change keep their row.
    """
    s = snapshot.alias("s")
    c = latest.alias("c")
    j = s.join(c, F.col("s.user_id") == F.col("c.user_id"), "full")
    changed = F.col("c.user_id").isNotNull()
    cols = [F.coalesce(F.col("c.user_id"), F.col("s.user_id")).alias("user_id")]
    for name in ACCOUNT_COLS[1:]:
        if name in IMAGE_COLS:
            cols.append(F.when(changed, F.col(f"c.{name}")).otherwise(F.col(f"s.{name}")).alias(name))
        else:
            cols.append(F.col(f"s.{name}").alias(name))
    keep = ~changed | (F.col("c.op_norm") != "delete")
    return j.filter(keep).select(*cols)


def user_snapshot_merge(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Merge the change feed into the account snapshot and write the new account table.

    Feed rows with an invalid op are written to a quarantine folder beside
    the table.  Each run writes both anew, so a rerun on the same feed gives
    the same tables.
    """
    out = out or job_folder(spark, "user_snapshot_merge", base_dir)
    changes = feed(spark, base_dir)
    invalid = changes.filter(~F.coalesce(F.col("op_norm").isin(*VALID_OPS), F.lit(False))).drop("op_norm")
    write_snapshot(invalid, out + "/quarantine")
    merged = merge_changes(read_table(spark, base_dir, "user_accounts"), latest_changes(changes))
    return write_snapshot(merged, out + "/accounts")


SQL_FEED = (
    "feed AS (SELECT *, lower(trim(op, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS op_norm "
    "FROM (SELECT DISTINCT ON (change_id) * FROM user_changes)), "
    "valid AS (SELECT * FROM feed WHERE op_norm IN ('insert', 'update', 'delete'))"
)

USER_SNAPSHOT_MERGE_SQL = f"""
WITH {SQL_FEED},
w AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT coalesce(w.user_id, s.user_id) AS user_id,
  CASE WHEN w.user_id IS NOT NULL THEN w.username ELSE s.username END AS username,
  CASE WHEN w.user_id IS NOT NULL THEN w.email ELSE s.email END AS email,
  s.password,
  CASE WHEN w.user_id IS NOT NULL THEN w.first_name ELSE s.first_name END AS first_name,
  CASE WHEN w.user_id IS NOT NULL THEN w.last_name ELSE s.last_name END AS last_name,
  CASE WHEN w.user_id IS NOT NULL THEN w.is_staff ELSE s.is_staff END AS is_staff,
  CASE WHEN w.user_id IS NOT NULL THEN w.is_superuser ELSE s.is_superuser END AS is_superuser,
  CASE WHEN w.user_id IS NOT NULL THEN w.is_active ELSE s.is_active END AS is_active,
  s.date_joined,
  CASE WHEN w.user_id IS NOT NULL THEN w.last_login ELSE s.last_login END AS last_login
FROM user_accounts s FULL JOIN w ON s.user_id = w.user_id
WHERE w.user_id IS NULL OR w.op_norm <> 'delete'
"""


def user_history_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity interval of every account version from the valid changes.

    The next change of the same account is found per hour bucket and
    stitched across hours, so an account with a huge history is not sorted
    in one task.
    """
    v = valid_changes(feed(spark, base_dir))
    n = with_neighbors(
        v, ["user_id"], ["changed_at", "change_id"], T.utc_hour("changed_at"), [], prev=False
    )
    deleted = F.col("op_norm") == "delete"
    return n.select(
        "user_id",
        "change_id",
        F.col("changed_at").alias("valid_from"),
        F.col("_next.changed_at").alias("valid_to"),
        (F.col("_next").isNull() & ~deleted).alias("is_current"),
        deleted.alias("deleted"),
        "email",
        "is_active",
    )


USER_HISTORY_VERSIONS_SQL = f"""
WITH {SQL_FEED}
SELECT user_id, change_id, changed_at AS valid_from,
  lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at, change_id) AS valid_to,
  lead(change_id) OVER (PARTITION BY user_id ORDER BY changed_at, change_id) IS NULL AND op_norm <> 'delete' AS is_current,
  op_norm = 'delete' AS deleted, email, is_active
FROM valid
"""


def user_changes_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows that cannot be applied, with the first rule they break.

    Deletes are checked against the snapshot's ids and against each
    account's first valid insert in the feed (one row per account).
    """
    changes = feed(spark, base_dir)
    key = F.struct("changed_at", "change_id")
    first_insert = (
        valid_changes(changes)
        .filter(F.col("op_norm") == "insert")
        .groupBy(F.col("user_id").alias("_uid"))
        .agg(F.min(key).alias("_first_insert"))
    )
    known = read_table(spark, base_dir, "user_accounts").select(F.col("user_id").alias("_known")).distinct()
    j = changes.join(first_insert, changes["user_id"] == F.col("_uid"), "left").join(
        known, changes["user_id"] == F.col("_known"), "left"
    )
    valid_op = F.coalesce(F.col("op_norm").isin(*VALID_OPS), F.lit(False))
    inserted_before = F.col("_first_insert").isNotNull() & (F.col("_first_insert") < key)
    reason = (
        F.when(~valid_op, F.lit("op:invalid"))
        .when(F.col("op_norm").isin("insert", "update") & F.col("username").isNull(), F.lit("image:missing"))
        .when(
            (F.col("op_norm") == "delete") & F.col("_known").isNull() & ~inserted_before, F.lit("delete:unknown_user")
        )
    )
    return j.select("change_id", "user_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


USER_CHANGES_QUARANTINE_SQL = f"""
WITH {SQL_FEED},
r AS (SELECT f.change_id, f.user_id,
  CASE WHEN f.op_norm IS NULL OR f.op_norm NOT IN ('insert', 'update', 'delete') THEN 'op:invalid'
       WHEN f.op_norm IN ('insert', 'update') AND f.username IS NULL THEN 'image:missing'
       WHEN f.op_norm = 'delete' AND f.user_id NOT IN (SELECT user_id FROM user_accounts)
         AND NOT EXISTS (SELECT 1 FROM valid i WHERE i.user_id = f.user_id AND i.op_norm = 'insert'
                          AND (i.changed_at < f.changed_at OR (i.changed_at = f.changed_at AND i.change_id < f.change_id)))
         THEN 'delete:unknown_user' END AS reason
  FROM feed f)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def duplicate_account_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised emails held by two or more accounts, with the account ids."""
    acc = read_table(spark, base_dir, "user_accounts").withColumn("email_norm", F.lower(trim_ws("email")))
    return (
        acc.filter(F.col("email_norm") != "")
        .groupBy("email_norm")
        .agg(
            F.count("*").alias("accounts"),
            F.sort_array(F.collect_list("user_id")).alias("user_ids"),
            F.bool_or("is_active").alias("any_active"),
        )
        .filter(F.col("accounts") >= 2)
    )


DUPLICATE_ACCOUNT_EMAILS_SQL = f"""
WITH a AS (SELECT *, lower(trim(email, {SQL_WS})) AS email_norm FROM user_accounts)
SELECT email_norm, count(*) AS accounts, list_sort(list(user_id)) AS user_ids, bool_or(is_active) AS any_active
FROM a WHERE email_norm <> '' GROUP BY email_norm HAVING count(*) >= 2
"""

# Usernames: 1 to 150 characters, each a Unicode letter or decimal digit or one of @ . + - _
USERNAME_PATTERN = r"^[\p{L}\p{Nd}@.+\-_]+\z"


def user_account_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every account with the list of account field rules it breaks."""
    acc = read_table(spark, base_dir, "user_accounts")
    username_ok = F.coalesce(
        F.col("username").rlike(USERNAME_PATTERN) & F.length("username").between(1, 150), F.lit(False)
    )
    e = clean_email("email")
    email_bad = e.isNotNull() & (e != "") & ~email_syntax_ok(e)
    blank = F.coalesce(trim_ws("first_name"), F.lit("")) == ""
    blank_last = F.coalesce(trim_ws("last_name"), F.lit("")) == ""
    errors = F.array_compact(
        F.array(
            F.when(~username_ok, F.lit("username:format")),
            F.when(email_bad, F.lit("email:format")),
            F.when(blank & blank_last, F.lit("name:blank")),
            F.when(F.coalesce(F.col("password").startswith("!"), F.lit(False)), F.lit("password:unusable")),
        )
    )
    return acc.select("user_id", errors.alias("errors"))


USER_ACCOUNT_VALIDATION_SQL = rf"""
WITH a AS (SELECT *, {SQL_CLEAN_EMAIL} AS e FROM user_accounts)
SELECT user_id, list_filter([
  CASE WHEN NOT coalesce(regexp_full_match(username, '[\p{{L}}\p{{Nd}}@.+\-_]+') AND length(username) BETWEEN 1 AND 150, false) THEN 'username:format' END,
  CASE WHEN e IS NOT NULL AND e <> '' AND NOT regexp_matches(e, {SQL_EMAIL_RE}) THEN 'email:format' END,
  CASE WHEN coalesce(trim(first_name, {SQL_WS}), '') = '' AND coalesce(trim(last_name, {SQL_WS}), '') = '' THEN 'name:blank' END,
  CASE WHEN starts_with(password, '!') THEN 'password:unusable' END], lambda x: x IS NOT NULL) AS errors
FROM a
"""

#: Work factor below which a pbkdf2_sha256 hash should be upgraded.
PBKDF2_MIN_ITERATIONS = 1_000_000


def password_hash_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts per stored hash algorithm and work factor, flagging outdated ones."""
    acc = read_table(spark, base_dir, "user_accounts")
    pw = F.col("password")
    algorithm = (
        F.when(pw.startswith("!"), F.lit("unusable"))
        .when(F.instr(pw, "$") == 0, F.lit("unknown"))
        .otherwise(F.substring_index(pw, "$", 1))
    )
    df = acc.select(algorithm.alias("algorithm"), "password", "is_active")
    iterations = F.when(
        F.col("algorithm").startswith("pbkdf2"), F.get(F.split("password", r"\$"), 1).try_cast("bigint")
    )
    df = df.withColumn("iterations", iterations)
    outdated = (F.col("algorithm") == "pbkdf2_sha256") & F.coalesce(
        F.col("iterations") < PBKDF2_MIN_ITERATIONS, F.lit(False)
    )
    return df.groupBy("algorithm", "iterations").agg(
        F.count("*").alias("accounts"),
        F.count(F.when(F.col("is_active"), 1)).alias("active_accounts"),
    ).withColumn("outdated", outdated)


PASSWORD_HASH_AUDIT_SQL = r"""
WITH a AS (SELECT *, CASE WHEN starts_with(password, '!') THEN 'unusable' WHEN strpos(password, '$') = 0 THEN 'unknown'
                          ELSE split_part(password, '$', 1) END AS algorithm FROM user_accounts),
b AS (SELECT *, CASE WHEN starts_with(algorithm, 'pbkdf2') THEN TRY_CAST(split_part(password, '$', 2) AS BIGINT) END AS iterations FROM a)
SELECT algorithm, iterations, count(*) AS accounts, count(*) FILTER (WHERE is_active) AS active_accounts,
       algorithm = 'pbkdf2_sha256' AND coalesce(iterations < 1000000, false) AS outdated
FROM b GROUP BY algorithm, iterations
"""

#: End of the data span; inactivity is measured up to this instant (UTC).
DATA_END = datetime(2026, 12, 1, tzinfo=timezone.utc)


def dormant_accounts(
    spark: SparkSession, base_dir: str, as_of: datetime = DATA_END, idle_days: int = 90
) -> DataFrame:
    """Active accounts without a login in the ``idle_days`` before ``as_of``."""
    cutoff = as_of - timedelta(days=idle_days)
    acc = read_table(spark, base_dir, "user_accounts")
    end = utc_literal(as_of)
    days = F.floor((F.unix_micros(end) - F.unix_micros("last_login")) / F.lit(86_400_000_000)).cast("int")
    return acc.filter(
        F.col("is_active") & (F.col("last_login").isNull() | (F.col("last_login") < utc_literal(cutoff)))
    ).select("user_id", "username", "last_login", "is_staff", days.alias("days_since"))


DORMANT_ACCOUNTS_SQL = """
SELECT user_id, username, last_login, is_staff,
  CAST(floor((epoch_us(TIMESTAMPTZ '2026-12-01 00:00:00+00') - epoch_us(last_login)) / 86400000000) AS INTEGER) AS days_since
FROM user_accounts WHERE is_active AND (last_login IS NULL OR last_login < TIMESTAMPTZ '2026-09-02 00:00:00+00')
"""


def staff_access_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staff or superuser account with its admin activity.

    The admin log is reduced to one row per acting account before the join.
    """
    acc = read_table(spark, base_dir, "user_accounts").filter(F.col("is_staff") | F.col("is_superuser"))
    log = read_table(spark, base_dir, "admin_log").groupBy(F.col("user_id").alias("_uid")).agg(
        F.count("*").alias("actions"),
        F.max("action_time").alias("last_action"),
        F.count(F.when(F.col("action_flag") == 3, 1)).alias("deletions"),
    )
    j = acc.join(log, acc["user_id"] == log["_uid"], "left")
    return j.select(
        "user_id",
        "username",
        "is_active",
        "is_superuser",
        "last_login",
        F.coalesce("actions", F.lit(0)).cast("bigint").alias("actions"),
        "last_action",
        F.coalesce("deletions", F.lit(0)).cast("bigint").alias("deletions"),
    )


STAFF_ACCESS_REVIEW_SQL = """
WITH l AS (SELECT user_id, count(*) AS actions, max(action_time) AS last_action,
                  count(*) FILTER (WHERE action_flag = 3) AS deletions FROM admin_log GROUP BY user_id)
SELECT a.user_id, a.username, a.is_active, a.is_superuser, a.last_login, coalesce(l.actions, 0) AS actions,
       l.last_action, coalesce(l.deletions, 0) AS deletions
FROM user_accounts a LEFT JOIN l ON a.user_id = l.user_id WHERE a.is_staff OR a.is_superuser
"""


def signup_cohorts_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts per week of joining (Monday, UTC) and how many ever logged in."""
    acc = read_table(spark, base_dir, "user_accounts")
    return (
        acc.groupBy(T.utc_week_monday("date_joined").alias("week"))
        .agg(
            F.count("*").alias("accounts"),
            F.count("last_login").alias("logged_in"),
            F.count(F.when(F.col("is_active"), 1)).alias("active"),
        )
        .withColumn("share_logged_in", (F.col("logged_in") / F.col("accounts")).cast("double"))
    )


SIGNUP_COHORTS_WEEKLY_SQL = """
SELECT CAST(date_trunc('week', timezone('UTC', date_joined)) AS DATE) AS week, count(*) AS accounts,
  count(last_login) AS logged_in, count(*) FILTER (WHERE is_active) AS active, count(last_login) / count(*) AS share_logged_in
FROM user_accounts GROUP BY ALL
"""

CHANGE_MESSAGE_SCHEMA = "array<struct<changed:struct<fields:array<string>>>>"


def admin_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and content type: how often each field is changed in the admin site.

    The change message is parsed as JSON; each field name counts once per
    action, and actions whose message names no field count under NULL.
    """
    log = read_table(spark, base_dir, "admin_log").filter(F.col("action_flag") == 2)
    parsed = strict_json(F.col("change_message"), CHANGE_MESSAGE_SCHEMA, "[")
    fields = F.array_distinct(
        F.array_compact(F.flatten(F.transform(parsed, lambda e: F.coalesce(e["changed"]["fields"], F.array().cast("array<string>")))))
    )
    df = log.select(
        T.utc_month("action_time").alias("month"), "content_type", fields.alias("fields")
    )
    field = F.explode(F.when(F.size(F.coalesce("fields", F.array())) > 0, F.col("fields")).otherwise(F.array(F.lit(None).cast("string"))))
    return (
        df.select("month", "content_type", field.alias("field"))
        .groupBy("month", "content_type", "field")
        .agg(F.count("*").alias("changes"))
    )


ADMIN_CHANGE_AUDIT_SQL = """
WITH l AS (SELECT action_id, CAST(date_trunc('month', timezone('UTC', action_time)) AS DATE) AS month, content_type,
  CASE WHEN json_valid(change_message) AND json_type(change_message) = 'ARRAY'
       THEN list_distinct(list_filter(json_extract_string(change_message, '$[*].changed.fields[*]'), lambda x: x IS NOT NULL)) END AS fields
  FROM admin_log WHERE action_flag = 2),
f AS (SELECT month, content_type, unnest(CASE WHEN len(coalesce(fields, [])) > 0 THEN fields ELSE [NULL] END) AS field FROM l)
SELECT month, content_type, field, count(*) AS changes FROM f GROUP BY ALL
"""

#: Admin log action flags and their names.


def admin_actions_by_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admin actions per acting account and kind, with distinct objects touched."""
    log = read_table(spark, base_dir, "admin_log")
    action = F.when(F.col("action_flag") == 1, "add").when(F.col("action_flag") == 2, "change").when(
        F.col("action_flag") == 3, "delete"
    ).otherwise("other")
    agg = log.groupBy("user_id", action.alias("action")).agg(
        F.count("*").alias("actions"), F.count_distinct("content_type", "object_id").alias("objects")
    )
    names = read_table(spark, base_dir, "user_accounts").select(F.col("user_id").alias("_uid"), "username")
    return agg.join(names, agg["user_id"] == names["_uid"], "left").select(
        "user_id", "username", "action", "actions", "objects"
    )


ADMIN_ACTIONS_BY_STAFF_SQL = """
WITH l AS (SELECT *, CASE action_flag WHEN 1 THEN 'add' WHEN 2 THEN 'change' WHEN 3 THEN 'delete' ELSE 'other' END AS action FROM admin_log),
g AS (SELECT user_id, action, count(*) AS actions,
        count(DISTINCT CASE WHEN object_id IS NOT NULL THEN content_type || chr(0) || object_id END) AS objects
      FROM l GROUP BY ALL)
SELECT g.user_id, a.username, g.action, g.actions, g.objects FROM g LEFT JOIN user_accounts a ON a.user_id = g.user_id
"""
