"""Idempotent micro-batch sinks and a runner for streaming jobs.

Spark replays a micro-batch whose commit did not complete, so a sink
written from ``foreachBatch`` must tolerate seeing the same rows twice.

* :func:`append_new` appends only rows whose key the sink does not hold
  yet.  The sink is partitioned by a column derived from the key's event
  time (copies share it), and only the partitions the batch touches are
  read for the check, so the cost follows the batch, not the table.
* :func:`append_changes` / :func:`latest_changes` keep an upsert table as a
  change log: each batch appends its updated rows tagged with the batch id,
  and readers take the newest row per key.  A replayed batch writes the
  same rows with the same id, which readers collapse.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteflow.sources.tables import read_if_exists


def existing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """The subset of ``paths`` that exist, checked with the session's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        if hp.getFileSystem(conf).exists(hp):
            out.append(p)
    return out


def append_new(batch: DataFrame, path: str, keys: Sequence[str], partition_col: str) -> None:
    """Append rows of ``batch`` whose ``keys`` are not in the sink at ``path`` yet.

    ``partition_col`` must be a function of the keys' rows (e.g. the day of
    an event time shared by all copies).  The batch is deduplicated on
    ``keys`` first.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(list(keys)).persist()
    try:
        parts = [r[0] for r in rows.select(partition_col).distinct().collect()]
        if not parts:
            return
        # Only the partition folders this batch touches are listed and read,
        # so the check costs the same however large the sink has grown.
        touched = existing_paths(spark, [os.path.join(path, f"{partition_col}={p}") for p in parts])
        if touched:
            held = spark.read.option("basePath", path).parquet(*touched).select(*keys)
            rows_new = rows.join(held, list(keys), "left_anti")
        else:
            rows_new = rows
        rows_new.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(path)
    finally:
        rows.unpersist()


def append_changes(batch: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch of updated rows to the change log at ``path``."""
    batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def latest_changes(spark: SparkSession, path: str, keys: Sequence[str], schema=None) -> DataFrame | None:
    """Resolve a change log: the row of the newest batch for every key."""
    log = read_if_exists(spark, path, schema)
    if log is None:
        return None
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return log.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", "_batch")


def run_to_end(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    name: str | None = None,
    available_now: bool = True,
) -> None:
    """Run ``stream`` into ``handler`` (a foreachBatch function) until the source is drained.

    With ``available_now`` the query processes what the landing folder holds
    and stops; started again with the same ``checkpoint`` it resumes where
    it left off.
    """
    writer = stream.writeStream.foreachBatch(handler).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def job_paths(root: str) -> tuple[str, str]:
    """``(checkpoint, output)`` folders of a streaming job rooted at ``root``."""
    return os.path.join(root, "checkpoint"), os.path.join(root, "output")
