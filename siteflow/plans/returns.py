"""How likely accounts are to come back, learned from how they came back before."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.functions.timeutil import utc_literal
from siteflow.plans.audits import session_owners
from siteflow.sources.tables import read_table

AS_OF = datetime(2026, 11, 1, tzinfo=timezone.utc)
#: Days in which a return counts, and days before a date that describe an account at it.
HORIZON, RECENT = 30, 14
#: Days between the earlier dates that are learned from, and how many there are.
STEP, DATES = 5, 4
TRAITS = ["log_idle", "active_days", "log_uses"]


def daily_uses(spark: SparkSession, base_dir: str, before: datetime) -> DataFrame:
    """user_id, days back from ``before`` (from 0), uses and last_use of each account's days with uses."""
    first = read_table(spark, base_dir, "http_requests").select(F.lit("a").alias("host"), F.col("request_id").alias("id"), "session_key", F.col("ts").alias("at"))
    second = read_table(spark, base_dir, "signin_log").select(F.lit("b").alias("host"), F.col("event_id").alias("id"), "session_key", F.col("seen_at").alias("at"))
    uses = first.unionByName(second).filter(F.col("session_key").isNotNull() & (F.col("at") < utc_literal(before))).distinct()
    back = F.floor((F.unix_micros(utc_literal(before)) - 1 - F.unix_micros("at")) / 86_400_000_000)
    # A session's days first: a busy session is then a few rows in the join.
    days = uses.groupBy("session_key", back.alias("back")).agg(F.count("*").alias("uses"), F.max("at").alias("last_use"))
    return days.join(session_owners(spark, base_dir), "session_key").groupBy("user_id", "back").agg(F.sum("uses").alias("uses"), F.max("last_use").alias("last_use"))


def traits(days: DataFrame, dates: list[int]) -> DataFrame:
    """Accounts as they stood ``date`` days before the end: idle time, recent activity, and whether they returned.

    All traits are whole numbers, so that alike accounts fall into one group.
    """
    at = days.withColumn("date", F.explode(F.array(*[F.lit(x) for x in dates])))
    known = F.col("back") >= F.col("date")
    recent = known & (F.col("back") < F.col("date") + RECENT)
    return at.groupBy("user_id", "date").agg(
        (F.min(F.when(known, F.col("back"))) - F.max("date")).alias("idle"),
        F.count(F.when(recent, 1)).alias("active_days"),
        F.round(4 * F.log2(1 + F.coalesce(F.sum(F.when(recent, F.col("uses"))), F.lit(0)))).cast("long").alias("log_uses"),
        F.max(F.when(~known & (F.col("back") >= F.col("date") - HORIZON), 1.0).otherwise(0.0)).alias("label"),
    ).filter("idle is not null").withColumn("log_idle", F.round(4 * F.log2(F.col("idle") + 1)).cast("long")).drop("idle")


def account_return_score(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Score every account used before ``as_of`` by how likely it is used in the 30 days after.

    A logistic regression learns from earlier dates whose 30 days had passed by
    ``as_of``, so no later use enters a score.  It is trained on counts of alike
    accounts: a few thousand rows in fixed order at any size of the log, so that
    every run gives the same scores.
    """
    days = daily_uses(spark, base_dir, as_of)
    dates = [HORIZON + STEP * i for i in range(DATES)]
    groups = traits(days, dates).groupBy(*TRAITS, "label").agg(F.count("*").cast("double").alias("accounts"))
    learned = spark.createDataFrame(groups.orderBy(*TRAITS, "label").toPandas(), groups.schema).coalesce(1)
    now = traits(days, [0]).drop("label", "date")
    totals = days.groupBy("user_id").agg(F.sum("uses").alias("uses"), F.max("last_use").alias("last_use"))
    labels = {row.label for row in learned.select("label").distinct().collect()}
    if len(labels) < 2:  # nothing to tell apart: all return, none does, or no earlier dates
        return totals.withColumn("score", F.lit(max(labels, default=0.5)))
    vector = VectorAssembler(inputCols=TRAITS, outputCol="features")
    model = LogisticRegression(weightCol="accounts", regParam=0.001, maxIter=50).fit(vector.transform(learned))
    scored = model.transform(vector.transform(now)).select("user_id", vector_to_array("probability")[1].alias("score"))
    return totals.join(scored, "user_id").select("user_id", "uses", "last_use", "score")
