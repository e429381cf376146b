"""Declared schemas of the raw tables and the readers that apply them.

Every job reads with these schemas instead of inferring one, so a file
written with an extra or reordered column fails loudly or is pruned instead
of silently changing a job's output.  Tables are stored as Parquet, one
``<name>.parquet`` file or folder per table under a base directory.
"""

from __future__ import annotations

import os
import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, B, T = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType(), TimestampType()

SCHEMAS: dict[str, StructType] = {
    # One line per served request; redelivered lines repeat request_id.
    "http_requests": _schema(
        ("request_id", L), ("ts", T), ("logged_at", T), ("method", S), ("url", S),
        ("status", I), ("response_bytes", L), ("duration_ms", D), ("client_ip", S),
        ("session_key", S), ("user_agent", S), ("referer", S),
    ),
    # Decoded bodies of the login form posts.
    "login_posts": _schema(
        ("post_id", L), ("request_id", L), ("posted_at", T), ("received_at", T),
        ("client_ip", S), ("session_key", S), ("email", S), ("password", S),
        ("remember", S), ("csrf_token", S),
    ),
    # Account snapshot.
    "user_accounts": _schema(
        ("user_id", L), ("username", S), ("email", S), ("password", S),
        ("first_name", S), ("last_name", S), ("is_staff", B), ("is_superuser", B),
        ("is_active", B), ("date_joined", T), ("last_login", T),
    ),
    # Change feed of accounts (image after the change; null on deletes).
    "user_changes": _schema(
        ("change_id", L), ("user_id", L), ("op", S), ("changed_at", T),
        ("username", S), ("email", S), ("first_name", S), ("last_name", S),
        ("is_staff", B), ("is_superuser", B), ("is_active", B), ("last_login", T),
    ),
    # Server-side session store.
    "web_sessions": _schema(("session_key", S), ("session_data", S), ("expire_date", T)),
    # Admin site action log.
    "admin_log": _schema(
        ("action_id", L), ("action_time", T), ("user_id", L), ("content_type", S),
        ("object_id", S), ("object_repr", S), ("action_flag", I), ("change_message", S),
    ),
    # Manual bot/human verdicts on client addresses (training labels).
    "client_reviews": _schema(("client_ip", S), ("reviewed_at", T), ("verdict", S), ("note", S)),
    # The second host's log: login posts with their answer, and pages.
    "signin_log": _schema(
        ("event_id", L), ("seen_at", T), ("kind", S), ("client_ip", S),
        ("user_agent", S), ("session_key", S), ("email", S), ("status", I),
    ),
    # Ordered route tables.
    "url_routes": _schema(("route_set", S), ("position", I), ("name", S), ("kind", S), ("pattern", S)),
    # Lower-case list of common passwords.
    "common_passwords": _schema(("password", S)),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_stream(
    spark: SparkSession,
    path: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of table ``name`` from the landing folder ``path``.

    ``path`` is a folder that receives Parquet files of the table over time.
    When the folder also holds files of other tables, ``file_glob`` (for
    example ``"http_requests*.parquet"``) selects the table's own files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # In the path, the pattern selects single files as well as folders of part files.
    return reader.parquet(os.path.join(path, file_glob) if file_glob else path)


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        df = (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
        df.schema  # resolve now so a missing path fails here
        return df
    except AnalysisException:
        return None


def write_snapshot(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a whole new table ``run=<time>`` under ``folder`` and return it as written.

    Earlier runs are left alone; the table's newest state is its greatest ``run``.
    """
    path = os.path.join(folder, f"run={time.time_ns()}")
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_days(df: DataFrame, folder: str, days: Sequence | None = None) -> DataFrame:
    """Put ``df`` in place of ``days`` of the table in ``folder``, or of the whole table, and return the table.

    The table is partitioned by ``day`` and ``run``, and a run only appends.  A day
    is read from the newest run that wrote it.  A run also writes one row with
    ``held`` false for each day that it replaces, so a day can become empty.
    """
    spark = df.sparkSession
    if days is None:
        before = read_if_exists(spark, folder)
        replaced = df.select("day").limit(0) if before is None else before.select("day").distinct()
    else:
        replaced = spark.createDataFrame([(str(day),) for day in days], "day string").select(F.to_date("day").alias("day"))
    rows = (
        df.withColumn("held", F.lit(True))
        .unionByName(replaced.withColumn("held", F.lit(False)), allowMissingColumns=True)
        .withColumn("run", F.lit(time.time_ns()))
    )
    # Rebalance by day lets adaptive execution cut each day into evenly sized
    # partitions (a busy day is split, quiet days are merged), so every day
    # gets few, large files and no task receives a whole day.
    rows.hint("rebalance", "day").write.mode("append").partitionBy("day", "run").parquet(folder)

    table = spark.read.schema(rows.schema).parquet(folder)
    # One row a day, from the partition columns alone.  With a comparison on this side,
    # Spark skips the runs that no day is read from.
    newest = table.groupBy(F.col("day").alias("own_day")).agg(F.max("run").alias("newest")).filter("newest > 0")
    current = F.col("day").eqNullSafe(F.col("own_day")) & (F.col("run") == F.col("newest"))
    return table.join(F.broadcast(newest), current, "left_semi").filter("held").select(df.columns)
