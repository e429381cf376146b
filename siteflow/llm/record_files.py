"""Token ids in length-delimited binary record files with an offset index.

A record frames one document:

====================  =====================================================
8 bytes               length of the payload, little-endian
4 bytes               masked CRC-32 of these 8 bytes
payload               bytes per id (1), whether there is a document id (1),
                      document id (8), token ids, all little-endian
4 bytes               masked CRC-32 of the payload
1 byte                line feed
====================  =====================================================

The mask rotates a checksum right by 15 bits and adds 0xA282EAD8, so that data
that itself holds checksums stays safe.  Ids take two bytes where the
vocabulary allows it.  Files are written by Spark's own committer, so a task
that is run again never leaves half a file or a second one; they are in
ascending document order, within and across files.  The index beside them, a
Parquet table with one row per record, lets a reader fetch records in any
order.  It is made by reading the finished files back, with all checksums
verified, and says how many ids each record holds and what their CRC-32 is.

Odd rows: a null text is empty and gives a record with the end id alone.  Rows
with a null document id come first.  Rows that repeat an id each get a record.
An empty table gives an index without rows.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteflow.llm.common import new_folder, read_documents
from siteflow.llm.tokens import encoder, read_vocabulary

#: Text bytes that go into one file; a file is read as a whole.
FILE_BYTES = 16 << 20
MASK = 0xA282EAD8
RECORDS = "file string, offset long, place long, doc_id long, width int, ids binary"
INDEX = "file string, offset long, place long, doc_id long, n_tokens long, ids_crc32 long"


def masked_crc(data: bytes) -> int:
    """Masked CRC-32 of ``data``."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record around ``payload``, without the line feed that the writer adds."""
    head = struct.pack("<Q", len(payload))
    return b"".join([head, struct.pack("<I", masked_crc(head)), payload, struct.pack("<I", masked_crc(payload))])


def unframe(data: bytes | memoryview, offset: int = 0) -> tuple[bytes | memoryview, int]:
    """Payload of the record at ``offset`` and the offset of the next; raises on damage."""
    head = data[offset:offset + 8]
    if len(head) < 8 or struct.unpack_from("<I", data, offset + 8)[0] != masked_crc(head):
        raise ValueError(f"damaged record length at byte {offset}")
    end = offset + 12 + struct.unpack("<Q", head)[0]
    payload = data[offset + 12:end]
    if len(data) < end + 5 or struct.unpack_from("<I", data, end)[0] != masked_crc(payload):
        raise ValueError(f"damaged record at byte {offset}")
    return payload, end + 5


def write_records(docs: DataFrame, path: str, vocabulary: bytes, end_id: int, file_bytes: int = FILE_BYTES) -> None:
    """Write the ids of ``docs`` (doc_id, text) under ``path``: ``data`` and ``index``."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = encoder(vocabulary, end_id)
            width = 2 if max(own.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                ids, first = own.encode(part.column(1))
                data = ids.astype(f"<u{width}").tobytes()
                yield pa.RecordBatch.from_pydict({"record": pa.array([
                    frame(struct.pack("<BBq", width, doc_id is not None, doc_id or 0) + data[width * first[i]:width * first[i + 1]])
                    for i, doc_id in enumerate(part.column(0).to_pylist())
                ], pa.binary())})

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(1 + size // file_bytes, "doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(records, "record binary").select(F.col("record").cast("string"))
        .write.option("lineSep", "\n").text(f"{path}/data")
    )
    spark.read.format("binaryFile").load(f"{path}/data").select("path", "content").mapInArrow(_summarise, INDEX).write.parquet(f"{path}/index")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records under ``path``: file, offset, place (record number in the file), doc_id, width, ids."""
    return spark.read.format("binaryFile").load(f"{path}/data").select("path", "content").mapInArrow(
        _parse, RECORDS)


def read_chosen(spark: SparkSession, path: str, chosen: DataFrame) -> DataFrame:
    """The records whose ``file`` and ``offset`` (from the index) are in ``chosen``, in any order."""
    wanted = chosen.groupBy("file").agg(F.collect_list("offset").alias("offsets"))
    files = spark.read.format("binaryFile").load(f"{path}/data").select(F.element_at(F.split("path", "/"), -1).alias("file"), "path", "content")
    return files.join(wanted, "file").select("path", "content", "offsets").mapInArrow(
        _parse, RECORDS)


def _records(data: memoryview, offsets: list[int] | None = None) -> Iterator[tuple[int, int | None, int, memoryview]]:
    """Offset, document id, bytes per id and ids of a file's records, or of those at ``offsets``."""
    wanted, offset = iter(offsets or ()), 0
    while offset < len(data) if offsets is None else (offset := next(wanted, -1)) >= 0:
        payload, after = unframe(data, offset)
        width, known, doc_id = struct.unpack_from("<BBq", payload)
        yield offset, doc_id if known else None, width, payload[10:]
        offset = after


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of whole files, or those at the offsets in a third column."""
    schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("place", pa.int64()), ("doc_id", pa.int64()), ("width", pa.int32()), ("ids", pa.binary())])
    for batch in batches:
        for row in range(len(batch)):
            name = batch.column(0)[row].as_py().rsplit("/", 1)[-1]
            offsets = batch.column(2)[row].as_py() if batch.num_columns > 2 else None
            found = enumerate(_records(memoryview(batch.column(1)[row].as_buffer()), offsets))
            while some := list(islice(found, 2000)):
                yield pa.RecordBatch.from_pylist([
                    {"file": name, "offset": offset, "place": place if offsets is None else None, "doc_id": doc_id, "width": width, "ids": bytes(ids)}
                    for place, (offset, doc_id, width, ids) in some], schema)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows of whole files, with the number and the CRC-32 (over unsigned 32-bit ids) of each record's ids."""
    for batch in batches:
        for row in range(len(batch)):
            found = [
                (offset, doc_id, len(ids) // width, zlib.crc32(np.frombuffer(ids, dtype=f"<u{width}").astype("<u4")))
                for offset, doc_id, width, ids in _records(memoryview(batch.column(1)[row].as_buffer()))]
            offsets, doc_ids, counts, sums = zip(*found) if found else [()] * 4
            name = batch.column(0)[row].as_py().rsplit("/", 1)[-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(found), pa.string()), pa.array(offsets, pa.int64()), pa.array(range(len(found)), pa.int64()),
                 *(pa.array(x, pa.int64()) for x in (doc_ids, counts, sums))],
                names=["file", "offset", "place", "doc_id", "n_tokens", "ids_crc32"])


def document_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to record files, read them back and say where each one's ids lie."""
    path = new_folder(spark, "record_files")
    write_records(read_documents(spark, base_dir), path, read_vocabulary("word_bpe_49k.json"), end_id=1)
    back = spark.read.schema(INDEX).parquet(f"{path}/index")
    before = F.coalesce(F.sum("n_tokens").over(Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Files hold ranges of ids, so their order is that of their smallest ones.
    files = back.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("least"))
    starts = files.select("file", F.coalesce(F.sum("n").over(Window.orderBy("least").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("file_start"))
    return back.withColumn("before", before).join(starts, "file").select(
        "doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
