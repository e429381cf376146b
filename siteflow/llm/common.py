"""Shared helpers of the corpus operators: tables, work folders and key columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.session import checkpoint_root


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table under ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder of this call alone, on the storage that all executors share."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a table in a new shared folder and read back.

    Cuts the lineage: later stages, and tasks rerun after an executor is lost,
    read the table instead of computing ``df`` again.
    """
    path = new_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_case(text: Column) -> Column:
    """``text`` with the letters A-Z, and only those, in lower case; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def text_key(text: Column) -> Column:
    """64 bits that tell apart rows which share a document id; never null."""
    return F.xxhash64(text)
