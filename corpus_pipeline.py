"""From raw documents to packed training sequences, one stored table per stage.

Every stage takes what the one before it kept and returns the columns of the
documents table, except for the last, which returns the packed pieces.

Odd rows: columns beyond doc_id and text are carried along whatever their names.
Rows with a null text or no letter are dropped by the first stage, and an empty
table stays empty.  Without any language label, no language can be learned and
every text with a letter passes that stage.  Repeated rows and repeated texts leave
one row behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.llm.common import read_documents, stored
from siteflow.llm.decontamination import drop_leaks
from siteflow.llm.exact_dedup import drop_exact_duplicates
from siteflow.llm.jaccard_join import drop_near_duplicates
from siteflow.llm.language_id import UNDETERMINED, held_out, identify_language, learn_prototypes
from siteflow.llm.packing import pack_documents


#: Similarity below which a text is in none of the learned languages.  Labelled texts
#: of at least so many characters reach 0.07 or more, foreign ones and junk 0.04.
LEAST_SCORE, JUDGED_CHARS = 0.05, 20


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are written in."""
    prototypes = learn_prototypes(docs.filter(~held_out()))
    if not prototypes:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs.select("text", F.struct("*").alias("document")), prototypes)
    foreign = (F.col("score") < LEAST_SCORE) & (F.length("text") >= JUDGED_CHARS)
    return found.filter((F.col("lang_pred") != UNDETERMINED) & ~foreign).select("document.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their place in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language identification", keep_identified),
    ("exact deduplication", keep_distinct),
    ("near-duplicate removal", keep_dissimilar),
    ("benchmark decontamination", keep_unleaked),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_pipeline/{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, sf_dir)
