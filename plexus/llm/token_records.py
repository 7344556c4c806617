"""Token sequences in binary record files, with an index for shuffled reads.

A record file is a row of records, each framed as

    length of the payload        8 bytes
    masked checksum of those 8   4 bytes
    payload                      ``length`` bytes
    masked checksum of it        4 bytes
    line feed                    1 byte

All numbers are little-endian. A checksum is the CRC-32 of the bytes, rotated
right by 15 bits plus a constant, so that checksums of data that holds
checksums stay sound. A payload is one flag byte (1: the document has an id),
the id in 8 bytes, the width of a token id in bytes, and the token ids.

Spark's own text writer and binary reader move the files, so every store that
Spark reaches will do, and a repeated task leaves no half-written file.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plexus.llm.frames import map_rows
from plexus.llm.token_ids import ID_TYPE, encoder

HEAD, CHECK, DOCUMENT = "<QI", "<I", "<?qB"
HEAD_BYTES, DOCUMENT_BYTES = struct.calcsize(HEAD), struct.calcsize(DOCUMENT)
FRAME_BYTES = HEAD_BYTES + struct.calcsize(CHECK) + 1
RECORDS_PER_FILE = 2048


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    """One record without its line feed."""
    length = struct.pack("<Q", len(payload))
    return length + struct.pack(CHECK, masked(length)) + payload + struct.pack(CHECK, masked(payload))


def records(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Position and payload of every record; a damaged one raises ValueError."""
    at = 0
    while at < len(data):
        length, check = struct.unpack_from(HEAD, data, at)
        payload = data[at + HEAD_BYTES:at + HEAD_BYTES + length]
        if (check != masked(data[at:at + 8]) or len(payload) != length
                or data[at + HEAD_BYTES + length:at + FRAME_BYTES + length] != struct.pack(CHECK, masked(payload)) + b"\n"):
            raise ValueError(f"damaged record at byte {at}")
        yield at, payload
        at += FRAME_BYTES + length


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0,
                 records_per_file: int = RECORDS_PER_FILE) -> None:
    """Encode ``doc_id, text`` and write one record a document, in ascending id order.

    The files' names sort as the ids do; null ids come first. A null text
    counts as empty, so its record holds the end id alone. Documents that share
    an id are dealt on by their text, so a frequent id fills several files.
    """
    def make():
        words = encoder(tokenizer_file)
        narrow = np.dtype("<u2") if len(words.id_bytes) <= 1 << 16 else ID_TYPE
        end = end_id.to_bytes(ID_TYPE.itemsize, "little")

        def frame(docs: dict) -> dict:
            return {"value": [
                framed(struct.pack(DOCUMENT, i is not None, i or 0, narrow.itemsize)
                       + np.frombuffer(words.encode(t or "") + end, ID_TYPE).astype(narrow).tobytes())
                for i, t in zip(docs["doc_id"], docs["text"])]}
        return frame

    order = ["doc_id", F.xxhash64("text")]
    dealt = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    (map_rows(dealt, "value BINARY", make, rows=200)
     .select(F.col("value").cast("string").alias("value"))  # the same bytes; the writer takes strings
     .write.option("lineSep", "\n").option("maxRecordsPerFile", records_per_file).text(folder))


def record_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file, content`` of every record file; ``file`` sorts in the order of writing."""
    part = [F.regexp_extract("path", r"part-(\d+)-.*-c(\d+)", i).cast("int") for i in (1, 2)]
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
            .select(F.struct(part[0].alias("part"), part[1].alias("chunk")).alias("file"), "content"))


def read_tokens(files: DataFrame) -> DataFrame:
    """``file, position, n_bytes, doc_id, start, ids`` of every record.

    ``position`` is the record's first byte in its file, ``n_bytes`` its length
    with the frame, ``start`` the number of ids before it in the file, and
    ``ids`` are little-endian unsigned 32-bit.
    """
    def make():
        def parse(files: dict) -> dict:
            out = {"file": [], "position": [], "n_bytes": [], "doc_id": [], "start": [], "ids": []}
            for file, content in zip(files["file"], files["content"]):
                start = 0
                for at, payload in records(content):
                    has_id, doc_id, width = struct.unpack_from(DOCUMENT, payload)
                    ids = np.frombuffer(payload, f"<u{width}", offset=DOCUMENT_BYTES)
                    for name, value in zip(out, (file, at, len(payload) + FRAME_BYTES, doc_id if has_id else None,
                                                 start, ids.astype(ID_TYPE).tobytes())):
                        out[name].append(value)
                    start += len(ids)
            return out
        return parse

    return map_rows(files, "file STRUCT<part: INT, chunk: INT>, position BIGINT, n_bytes BIGINT, "
                           "doc_id BIGINT, start BIGINT, ids BINARY", make, rows=1)


def write_index(spark: SparkSession, folder: str, index_folder: str) -> None:
    """Read all records once, and write where each lies and what it holds.

    The table has ``file, position, n_bytes``, which cut a record from its file,
    and ``doc_id, start, n_tokens, ids_crc32`` of the ids read.
    """
    (read_tokens(record_files(spark, folder))
     .select("file", "position", "n_bytes", "doc_id", "start",
             (F.octet_length("ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
     .write.parquet(index_folder))


def read_shuffled(spark: SparkSession, folder: str, index_folder: str, seed: int) -> DataFrame:
    """``doc_id, ids`` of all records in an order that ``seed`` fixes.

    The index gives every record its place in the order; the records are then
    cut from their files and sorted by it.
    """
    index = (spark.read.parquet(index_folder)
             .select("file", "position", "n_bytes", F.xxhash64(F.lit(seed), "file", "position").alias("place")))
    cut = (record_files(spark, folder).join(index, "file")
           .select("place", F.struct("file.part", F.lit(0).alias("chunk")).alias("file"),
                   F.expr("substring(content, int(position + 1), int(n_bytes))").alias("content")))
    return read_tokens(cut.orderBy("place", F.crc32("content"))).select("doc_id", "ids")


def with_corpus_start(index: DataFrame) -> DataFrame:
    """``index`` with ``start`` counted from the first file instead of their own.

    Only one row a file meets in the running total.
    """
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = files.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    return index.join(before, "file").withColumn("start", F.col("start") + F.col("before")).drop("before")
