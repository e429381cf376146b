"""Erasure of everything held about deleted accounts.

An account whose last valid change is a delete is followed through all tables:
its own rows, its sessions, what was requested and posted in them, posts with an
email address that only it holds, and admin actions by it or on it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.functions.records import normalise_email
from siteflow.plans.accounts import SQL_FEED, feed, latest_changes
from siteflow.plans.audits import session_owners
from siteflow.plans.logins import SQL_CLEAN_EMAIL
from siteflow.plans.sessions import SQL_SESSIONS
from siteflow.session import job_folder
from siteflow.sources.tables import SCHEMAS, read_table, table_path

#: Tables that hold personal records; the first column of each identifies a record.
PERSONAL = ("user_accounts", "user_changes", "web_sessions", "http_requests", "login_posts", "signin_log", "admin_log")


def erased_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """user_id of the accounts whose last valid change is a delete."""
    return latest_changes(feed(spark, base_dir)).filter("op_norm = 'delete'").select("user_id")


def own_emails(spark: SparkSession, base_dir: str, accounts: DataFrame) -> DataFrame:
    """Normalised addresses that ``accounts``, and no others, hold or ever held."""
    held = read_table(spark, base_dir, "user_accounts").select("user_id", normalise_email("email").alias("address")).unionByName(
        read_table(spark, base_dir, "user_changes").select("user_id", normalise_email("email").alias("address"))).filter("address <> ''").distinct()
    return (
        held.join(accounts.withColumn("gone", F.lit(True)), "user_id", "left")
        .groupBy("address").agg(F.min(F.coalesce("gone", F.lit(False))).alias("own")).filter("own").select("address")
    )


def records_of(spark: SparkSession, base_dir: str, accounts: DataFrame) -> DataFrame:
    """source and record_id of every record about ``accounts`` (user_id), each once."""
    emails = own_emails(spark, base_dir, accounts)
    sessions = session_owners(spark, base_dir).join(accounts, "user_id", "left_semi").select("session_key")

    def rows(name: str) -> DataFrame:
        return read_table(spark, base_dir, name).withColumn("record_id", F.col(SCHEMAS[name].fieldNames()[0]).cast("string"))

    found = [(name, rows(name).join(accounts, "user_id", "left_semi")) for name in ("user_accounts", "user_changes", "admin_log")]
    found += [(name, rows(name).join(sessions, "session_key", "left_semi")) for name in ("web_sessions", "http_requests", "login_posts", "signin_log")]
    found += [(name, rows(name).withColumn("address", normalise_email("email")).join(emails, "address", "left_semi")) for name in ("login_posts", "signin_log")]
    about = rows("admin_log").filter("content_type = 'auth.user'")
    found.append(("admin_log", about.join(accounts.select(F.col("user_id").cast("string").alias("object_id")), "object_id", "left_semi")))
    whole = None
    for name, part in found:
        part = part.select(F.lit(name).alias("source"), "record_id")
        whole = part if whole is None else whole.unionByName(part)
    return whole.distinct()


def account_erasure(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write every table without the records of deleted accounts, and list what was removed.

    The tables are written to a new folder, under their own names, so it can be
    used, and erased from again, like ``base_dir``; a second run there finds
    nothing.  The list is written first and both the result and the tables follow
    it, so they agree even if tasks are run again.  Removing by record id deals
    the logs out evenly, however busy a deleted account's session was.
    """
    out = out or f"{job_folder(spark, 'account_erasure', base_dir)}/{uuid.uuid4().hex}"
    records_of(spark, base_dir, erased_accounts(spark, base_dir)).write.parquet(f"{out}/_removed")
    removed = spark.read.schema("source string, record_id string").parquet(f"{out}/_removed")
    for name in PERSONAL:
        own = SCHEMAS[name].fields[0]
        gone = removed.filter(F.col("source") == name).select(F.col("record_id").cast(own.dataType).alias(own.name))
        kept = read_table(spark, base_dir, name).join(gone, own.name, "left_anti")
        kept.select(*SCHEMAS[name].fieldNames()).write.parquet(table_path(out, name))
    return removed


ACCOUNT_ERASURE_SQL = f"""
WITH {SQL_FEED}, {SQL_SESSIONS},
gone AS (SELECT user_id FROM (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1)
         WHERE op_norm = 'delete'),
held AS (SELECT user_id, lower({SQL_CLEAN_EMAIL}) AS address FROM user_accounts UNION SELECT user_id, lower({SQL_CLEAN_EMAIL}) FROM user_changes),
own AS (SELECT address FROM held WHERE address <> '' GROUP BY address HAVING bool_and(user_id IN (SELECT user_id FROM gone))),
keys AS (SELECT session_key FROM sess WHERE user_id IN (SELECT user_id FROM gone))
SELECT 'user_accounts' AS source, CAST(user_id AS VARCHAR) AS record_id FROM user_accounts WHERE user_id IN (SELECT user_id FROM gone)
UNION SELECT 'user_changes', CAST(change_id AS VARCHAR) FROM user_changes WHERE user_id IN (SELECT user_id FROM gone)
UNION SELECT 'web_sessions', session_key FROM keys
UNION SELECT 'http_requests', CAST(request_id AS VARCHAR) FROM http_requests WHERE session_key IN (SELECT session_key FROM keys)
UNION SELECT 'login_posts', CAST(post_id AS VARCHAR) FROM login_posts
  WHERE session_key IN (SELECT session_key FROM keys) OR lower({SQL_CLEAN_EMAIL}) IN (SELECT address FROM own)
UNION SELECT 'signin_log', CAST(event_id AS VARCHAR) FROM signin_log
  WHERE session_key IN (SELECT session_key FROM keys) OR lower({SQL_CLEAN_EMAIL}) IN (SELECT address FROM own)
UNION SELECT 'admin_log', CAST(action_id AS VARCHAR) FROM admin_log
  WHERE user_id IN (SELECT user_id FROM gone) OR (content_type = 'auth.user' AND object_id IN (SELECT CAST(user_id AS VARCHAR) FROM gone))
"""
