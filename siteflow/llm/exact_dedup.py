"""Exact deduplication with keyed streaming state.

Texts are equal when they are identical after folding the letters A-Z.  A
Structured Streaming aggregation keeps one state row per text digest, on disk
(RocksDB) and without expiry: the largest document id seen, the file that holds
its content, and how many rows had the digest.  New fingerprints update that
state; a digest that is hit again is confirmed on the full bytes of both texts
before any row counts as a copy.

Everything runs as DataFrame operations inside the JVM.  The state is
aggregated before it is shuffled, so a text that makes up a third of the corpus
costs one row per task.

Odd rows: a null text equals an empty one.  Rows with a null id never stay
while a copy with an id exists.  Rows that repeat both id and text are the same
document and share one decision.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.llm.common import fold_case, new_folder, read_documents, stored

#: State on disk, without space set aside for each of many small stores.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    """Digest of a normalised text as lower-case hex."""
    return F.sha2(text, 256)


def update_state(spark: SparkSession, landing: str, state: str) -> DataFrame:
    """Bring the digest state up to date with all fingerprint files in ``landing``.

    ``state`` holds the stream's checkpoint and its published table; a rerun
    after a failure, or after more files have landed, continues from there.
    Returns one row per digest: digest, keep_id, keep_file, group_size.
    """
    schema = "doc_id long, file string, digest string"
    groups = (
        spark.readStream.schema(schema).parquet(landing)
        .groupBy("digest")
        .agg(F.max(F.struct("doc_id", "file")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", F.col("keep.doc_id").alias("keep_id"), F.col("keep.file").alias("keep_file"), "group_size")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/groups/batch={batch_id}")

    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        query = (
            groups.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    columns = "digest string, keep_id long, keep_file string, group_size long"
    try:
        published = spark.read.schema(f"{columns}, batch long").parquet(f"{state}/groups")
    except AnalysisException:  # no batch has ever had any rows
        return spark.createDataFrame([], columns)
    # A run without new files publishes nothing, so take the newest batch there is.
    newest = published.select("batch").distinct().agg(F.max("batch")).first()[0]
    return published.filter(F.col("batch") == newest).drop("batch")


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Decide for every row of ``docs`` (doc_id, text) which copy of its text stays.

    Returns one row per row of ``docs``: doc_id, digest, keep_id (id of the row
    that stays), group_size (rows with this text) and kept.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), fold_case(F.col("text")).alias("norm"))
    texts = texts.withColumn("digest", digest(F.col("norm")).cast("string"))
    prints = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.input_file_name().alias("file"),
                    digest(fold_case(F.col("text"))).cast("string").alias("digest")),
        "exact_dedup/prints",
    )
    landing = prints.inputFiles()
    groups = update_state(spark, _parent(landing), new_folder(spark, "exact_dedup/state")) if landing else None
    if groups is None:
        return prints.select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))

    # Full bytes: a digest that is hit by copies of one text has one distinct text.
    distinct = texts.groupBy("digest", "norm").agg(F.max("doc_id").alias("own_id"), F.count(F.lit(1)).alias("own_size"))
    clashes = stored(distinct.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1"), "exact_dedup/clashes")
    decided = prints.join(groups, "digest")
    if clashes.isEmpty():
        return decided.select("doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))

    # Different texts behind one digest are told apart by their own bytes.
    clashing = texts.join(clashes, "digest", "left_semi")
    apart = clashing.join(distinct, ["digest", "norm"]).select(
        "doc_id", "digest", F.col("own_id").alias("keep_id"), F.col("own_size").alias("group_size"))
    return decided.join(clashes, "digest", "left_anti").select(*apart.columns).unionByName(apart).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def _parent(files: list[str]) -> str:
    return files[0].rsplit("/", 1)[0]


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, all columns kept."""
    stay = exact_duplicates(docs).filter("kept").select(F.col("doc_id").alias("keep_id"), "digest").distinct()
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("own_id"), sha256(fold_case(F.col("text"))).alias("digest"))
    match = (rows["digest"] == stay["digest"]) & rows["own_id"].eqNullSafe(stay["keep_id"])
    return rows.join(stay, match, "left_semi").dropDuplicates(["digest"]).select("document.*")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays and the size of its group."""
    found = exact_duplicates(read_documents(spark, base_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


#: Reference SQL of ``document_copies``.
DOCUMENT_COPIES_SQL = """
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm
  FROM documents
)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(norm) AS text_sha256
FROM t WINDOW w AS (PARTITION BY norm)
"""
