"""Token ids in compact binary files, in document order.

Each file holds one or more segments.  A segment stands alone:

* header of little-endian integers: magic, segment number, documents, ids, blocks;
* per document its id and its number of ids;
* the index: where each block starts;
* blocks of 512 ids.  A block stores its smallest id, a bit width and the
  ids' distances from the smallest packed at that width.  The width fits 90 %
  of them; the rest are exceptions, listed with their places and full values;
* one line feed.

Files are written and read by Spark's own writers and readers, so they can
lie in any store, and a lost task leaves no half-written file behind.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm.packing import append_end
from faultline.llm.word_encoder import encoder
from faultline.session import materialize, run_dir

BLOCK = 512
PERCENTILE = 90
_MAGIC = 0x524F4650  # "PFOR"
_HEADER = struct.Struct("<IqIQI")
_BLOCK_HEAD = struct.Struct("<IBH")


def pack_block(ids: np.ndarray) -> bytes:
    """One block of up to ``BLOCK`` ids."""
    low = int(ids.min())
    gaps = ids.astype("<u4") - np.uint32(low)
    at = -(-(len(gaps) - 1) * PERCENTILE // 100)
    width = max(1, int(np.partition(gaps, at)[at]).bit_length())
    out = np.flatnonzero(gaps >> width)
    bits = np.unpackbits(gaps.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    packed = np.packbits(bits, axis=None, bitorder="little").tobytes()
    return (_BLOCK_HEAD.pack(low, width, len(out)) + packed + out.astype("<u2").tobytes()
            + ids[out].astype("<u4").tobytes())


def block_size(data: memoryview, n: int) -> int:
    """Bytes taken by the block of ``n`` ids at the start of ``data``."""
    _, width, outliers = _BLOCK_HEAD.unpack_from(data)
    return _BLOCK_HEAD.size + -(-n * width // 8) + 6 * outliers


def unpack_block(data: memoryview, n: int) -> np.ndarray:
    """The ``n`` ids of the block at the start of ``data``."""
    low, width, outliers = _BLOCK_HEAD.unpack_from(data)
    at, size = _BLOCK_HEAD.size, -(-n * width // 8)
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * width, bitorder="little")
    wide = np.zeros((n, 32), np.uint8)
    wide[:, :width] = bits.reshape(n, width)
    ids = np.packbits(wide, axis=1, bitorder="little").view("<u4")[:, 0] + np.uint32(low)
    where = np.frombuffer(data, "<u2", outliers, at + size)
    ids[where] = np.frombuffer(data, "<u4", outliers, at + size + 2 * outliers)
    return ids


def write_segment(number: int, doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of one segment, without the closing line feed."""
    blocks = [pack_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    starts = np.cumsum([0] + [len(b) for b in blocks])[:-1]
    return b"".join([_HEADER.pack(_MAGIC, number, len(doc_ids), len(ids), len(blocks)), doc_ids.astype("<i8").tobytes(),
                     counts.astype("<u8").tobytes(), starts.astype("<u8").tobytes(), *blocks])


def read_segment(data: memoryview) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, int]:
    """Segment number, document ids, numbers of ids, and all ids of the segment that ``data`` begins with, and its size."""
    magic, number, n_docs, n_ids, n_blocks = _HEADER.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a token segment")
    at = _HEADER.size
    doc_ids = np.frombuffer(data, "<i8", n_docs, at)
    counts = np.frombuffer(data, "<u8", n_docs, at + 8 * n_docs).astype(np.int64)
    at += 16 * n_docs
    starts = np.frombuffer(data, "<u8", n_blocks, at).tolist()
    view = data[at + 8 * n_blocks:]
    blocks = [unpack_block(view[s:], min(BLOCK, n_ids - i * BLOCK)) for i, s in enumerate(starts)]
    size = at + 8 * n_blocks
    if blocks:
        size += starts[-1] + block_size(view[starts[-1]:], n_ids - (n_blocks - 1) * BLOCK)
    return number, doc_ids, counts, np.concatenate(blocks) if blocks else np.empty(0, np.uint32), size


def read_segments(data: memoryview) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Each segment of a file in turn."""
    while len(data):
        *segment, size = read_segment(data)
        yield tuple(segment)
        data = data[size + 1:]  # a line feed follows


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int, segment_docs: int = 1000,
                      file_segments: int = 64) -> None:
    """Write all documents' ids, each followed by ``end_id``, to segments in ascending ``doc_id`` order.

    A segment holds up to ``segment_docs`` whole documents, and a file up to
    ``file_segments`` segments of one task: about 100 MB of prose by default.  A null text is
    empty.  Rows without ``doc_id`` have no place in the order and are left out.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        encode = encoder(tokenizer).encode
        for batch in batches:
            for i in range(0, batch.num_rows, segment_docs):
                rows = batch.slice(i, segment_docs)
                ids, ends = append_end(*encode(rows.column(1)), end_id)
                segment = write_segment(number, rows.column(0).to_numpy(), np.diff(ends), ids)
                number += 1
                yield pa.RecordBatch.from_arrays([pa.array([segment], pa.binary())], ["value"])

    ordered = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(segments, "value binary").select(F.col("value").cast("string"))
    written.write.option("maxRecordsPerFile", file_segments).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written segments: ``doc_id, segment, position, n_tokens, ids`` (little-endian 32-bit)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = (memoryview(content.as_buffer()) for content in batch.column(0))
            for number, doc_ids, counts, ids in chain.from_iterable(map(read_segments, contents)):
                ends = np.concatenate([[0], np.cumsum(counts)])
                data = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer((4 * ends).astype(np.int32)),
                                                                        pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(np.full(len(counts), number)),
                     pa.array(np.arange(len(counts), dtype=np.int32)), pa.array(counts), data],
                    ["doc_id", "segment", "position", "n_tokens", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(documents, "doc_id long, segment long, position int, n_tokens long, ids binary")


def token_file_index(docs: DataFrame, tokenizer: str, end_id: int, path: str | None = None) -> DataFrame:
    """Write the token files and return, as read back: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it.  Running totals are
    taken over writing tasks, then over each task's documents.
    """
    spark = docs.sparkSession
    path = path or run_dir(spark, "token_files")
    write_token_files(docs, tokenizer, path, end_id)
    found = read_token_files(spark, path).select(
        "doc_id", "segment", "position", "n_tokens", F.crc32("ids").alias("ids_crc32"),
        F.shiftright("segment", 32).alias("task"))
    found = materialize(found, spark, "token_index")
    tasks = found.groupBy("task").agg(F.sum("n_tokens").alias("n"))
    tasks = tasks.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("task").orderBy("segment", "position")) - F.col("n_tokens")
    return found.withColumn("inside", inside).join(tasks, "task").select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
