"""Session helpers: building a session and finding shared output folders."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

#: Settings every job in this package assumes.  All times are UTC.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "siteflow", conf: dict | None = None) -> SparkSession:
    """Return a session with the package defaults (UTC, AQE, dynamic overwrite)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    When neither is set, a folder under the session's warehouse directory is
    registered as the checkpoint dir, so that lineage cuts and streaming
    checkpoints still land on storage the session already writes tables to.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_siteflow_checkpoints"
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *keys: str) -> str:
    """A stable per-job folder under the checkpoint root.

    ``keys`` (typically the input path) and the package version are hashed
    into the folder name, so the same job over two different inputs, or a
    release with a different table layout, never shares state, while a
    rerun over the same input finds its earlier checkpoint and tables again.
    """
    from siteflow import __version__

    digest = hashlib.sha1("\x00".join([__version__, *keys]).encode("utf-8")).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), job, digest)
