"""Scan of texts for licence notices by Dice similarity over word bigrams.

Texts are compared with licence templates line by line, sentence by sentence
(also where a sentence runs over line breaks and comment marks) and paragraph by
paragraph, after folding case and dropping punctuation.  For a similarity
``t``, the smaller of two bigram sets has at least ``t / (2 - t)`` times the
size of the larger, so pieces outside a template's size bounds are never
compared with it.  The others are joined with the templates on their bigrams:
only bigrams that occur in a template survive the (broadcast) join, and the
templates are as many as the caller gives, not as the corpus holds.

Notices of different licences can differ in one word.  So a piece is only compared
with templates that have the same qualifiers (such as Lesser or NonCommercial) and,
if they name a version, the same version.

All steps are DataFrame functions.

Odd rows: null and empty texts and pieces of a single word match nothing.  Rows
that repeat a document id are read as one document.  Of equally similar
templates, the first by identifier is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.llm.common import read_documents
from siteflow.llm.license_texts import QUALIFIERS, TEMPLATES, VERSION_NUMBERS

SIMILARITY = 0.8
#: What can stand before the first word of a line, such as comment marks; a line of nothing else parts paragraphs.
MARKS = r"[^\p{L}\p{N}]*"
#: Ends of sentences and clauses; a licence tag stays with the licence that it names.
SENTENCE = r"(?<=[.!?;:])(?<!Identifier:)\s+(?=\p{Lu})"


def words_of(text: Column) -> Column:
    """Words of ``text`` in lower case, without punctuation."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def compared(pieces: DataFrame) -> DataFrame:
    """``words`` of each piece replaced by its distinct ``bigrams``, its qualifiers and its version."""
    following = F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = F.zip_with(F.slice("words", 1, F.size(following)), following, lambda left, right: F.concat_ws(" ", left, right))
    among = lambda known: F.array_join(F.array_sort(F.array_intersect("words", F.array(*map(F.lit, known)))), " ")
    others = [c for c in pieces.columns if c != "words"]
    return pieces.select(*others, F.array_distinct(pairs).alias("bigrams"), among(QUALIFIERS).alias("qualifiers"), among(VERSION_NUMBERS).alias("version"))


def template_bigrams(spark: SparkSession, templates: list[tuple[str, str]], similarity: float) -> DataFrame:
    """One row per template and distinct bigram, with the sizes a similar piece can have."""
    table = spark.createDataFrame([(i, *x) for i, x in enumerate(templates)], "template int, license string, wording string")
    size, bound = F.size("bigrams"), similarity / (2 - similarity)
    return compared(table.select("template", "license", words_of(F.col("wording")).alias("words"))).select(
        "template", "license", F.col("qualifiers").alias("own_qualifiers"), F.col("version").alias("own_version"), size.alias("template_size"),
        F.ceil(F.round(size * bound, 6)).alias("least"), F.floor(F.round(size / bound, 6)).alias("most"), F.explode("bigrams").alias("bigram"))


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """Licence notices in ``docs`` (doc_id, text).

    Returns doc_id, license, similarity (of the best piece) and notices (pieces
    of the document for which this licence is the most similar).
    """
    known = template_bigrams(docs.sparkSession, templates, similarity)
    least, most = known.agg(F.min("least"), F.max("most")).first()
    paragraphs = F.split("text", rf"\n{MARKS}\n")
    unwrapped = F.transform(paragraphs, lambda x: F.regexp_replace(x, rf"\n{MARKS}", " "))
    sentences = F.flatten(F.transform(unwrapped, lambda x: F.split(x, SENTENCE)))
    pieces = F.array_distinct(F.concat(paragraphs, F.split("text", rf"\n{MARKS}|{SENTENCE}"), sentences))
    # Split before they are exploded, so that the filters below don't split them again.
    cut = docs.select("doc_id", F.posexplode(F.transform(pieces, words_of)).alias("piece", "words"))
    size = F.size("bigrams")
    sized = compared(cut.filter(F.size("words") > least)).filter(size.between(least, most))
    shared = (
        sized.select("doc_id", "piece", "qualifiers", "version", size.alias("size"), F.explode("bigrams").alias("bigram"))
        .join(F.broadcast(known), "bigram")
        .filter(F.col("size").between(F.col("least"), F.col("most")))
        .filter((F.col("qualifiers") == F.col("own_qualifiers")) & F.col("own_version").isin("", F.col("version")))
        .groupBy("doc_id", "piece", "size", "template", "license", "template_size").agg(F.countDistinct("bigram").alias("shared"))
    )
    dice = shared.withColumn("similarity", 2 * F.col("shared") / (F.col("size") + F.col("template_size"))).filter(F.col("similarity") >= similarity)
    best = dice.groupBy("doc_id", "piece").agg(F.min(F.struct((-F.col("similarity")).alias("less"), "license")).alias("best"))
    return best.groupBy("doc_id", F.col("best.license").alias("license")).agg((-F.min("best.less")).alias("similarity"), F.count(F.lit(1)).alias("notices"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(read_documents(spark, base_dir))
