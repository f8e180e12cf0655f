"""Best-fit packing of tokenized documents into sequences of a fixed length.

How full the sequences get depends only on how many pieces there are of each
length.  So the plan is made from that histogram, which has at most as many
entries as a sequence has tokens, whatever the size of the corpus: pieces
above a third of a sequence are matched in pairs (no sequence holds more than
two), smaller ones go into the tightest gap left.  Each piece then finds its
place by its rank among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.word_encoder import encoder
from faultline.session import materialize

_ROWS = 1000  # documents encoded at a time


def append_end(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of documents with ``end_id`` after each, and the n + 1 places where documents begin and end."""
    shifted = ends + np.arange(len(ends))
    out = np.full(shifted[-1], end_id, np.uint32)
    inside = np.ones(len(out), bool)
    inside[shifted[1:] - 1] = False
    out[inside] = ids
    return out, shifted


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Documents as token pieces: ``doc_id, piece, start, length, ids`` (little-endian unsigned 32-bit ids).

    Each document is its text's ids, then ``end_id``; only documents longer
    than ``capacity`` are cut.  A null text is empty and gives the end id alone.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for rows in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
                ids, ends = append_end(*encode(rows.column(1)), end_id)
                counts = -(-np.diff(ends) // capacity)
                first = np.cumsum(counts) - counts
                piece = np.arange(counts.sum()) - np.repeat(first, counts)
                begin = np.repeat(ends[:-1], counts) + piece * capacity
                stops = np.append(begin, ends[-1])
                data = pa.Array.from_buffers(pa.binary(), len(piece), [None, pa.py_buffer((stops * 4).astype(np.int32)),
                                                                       pa.py_buffer(ids)])
                doc = rows.column(0).take(pa.array(np.repeat(np.arange(rows.num_rows), counts)))
                yield pa.RecordBatch.from_arrays(
                    [doc, pa.array(piece, pa.int32()), pa.array(piece * capacity, pa.int64()),
                     pa.array(np.diff(stops), pa.int64()), data], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Kinds of sequences as (lengths in order, how many such sequences), holding all pieces of ``counts``."""
    left = {size: n for size, n in counts.items() if n}
    large = sorted(size for size in left if 3 * size > capacity)
    kinds: list[tuple[tuple[int, ...], int]] = []
    while large:
        a = large[-1]
        at = bisect_left(large, capacity - a + 1) - 1  # the largest partner that fits
        b = large[at] if at >= 0 else None
        if b is None or (a == b and left[a] == 1):
            kinds.append(((a,), left.pop(a)))
            large.pop()
            continue
        n = left[a] // 2 if a == b else min(left[a], left[b])
        kinds.append(((a, b), n))
        for size in (a, b):
            left[size] -= n
        for size in {a, b}:
            if not left[size]:
                del left[size]
                large.remove(size)

    gaps: list[int] = []
    open_kinds: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)

    def add(lengths: tuple[int, ...], n: int) -> None:
        gap = capacity - sum(lengths)
        if not open_kinds[gap]:
            insort(gaps, gap)
        open_kinds[gap].append((lengths, n))

    for kind in kinds:
        add(*kind)
    for size in sorted(left, reverse=True):
        n = left[size]
        while n:
            at = bisect_left(gaps, size)
            if at == len(gaps):
                each = min(capacity // size, n)
                add((size,) * each, n // each)
                n %= each
                continue
            gap = gaps[at]
            lengths, there = open_kinds[gap].pop()
            if not open_kinds[gap]:
                gaps.pop(at)
            each = min(gap // size, n)  # what is left of the gap stays the tightest one
            used = min(there, n // each)
            add(lengths + (size,) * each, used)
            if there > used:
                add(lengths, there - used)
            n -= used * each
    return [kind for gap in sorted(open_kinds) for kind in open_kinds[gap]]


def _slots(kinds: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Columns length, first rank, first sequence, offset; sorted: where the pieces of a length from a rank on go."""
    slots, ranks, sequence = [], defaultdict(int), 0
    for lengths, n in kinds:
        offset = 0
        for size in lengths:
            slots.append((size, ranks[size], sequence, offset))
            ranks[size] += n
            offset += size
        sequence += n
    return np.array(sorted(slots), np.int64).reshape(-1, 4).T


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies in as few sequences as best fit finds.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``)
    and is read several times, so it should be a written table without the
    ids; other columns stay.  Pieces of one length are ranked in buckets of
    documents, so a length that a third of all pieces have is still spread.
    """
    spark = pieces.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = keyed.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    if any(not 0 < size <= capacity for size in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    size, rank, sequence, place = _slots(plan_sequences(counts, capacity))

    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_bucket")) - F.col("_n")
    sizes = sizes.select("length", "_bucket", before.alias("_before"))
    inside = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")) - 1
    ranked = keyed.withColumn("_rank", inside).join(sizes, ["length", "_bucket"])
    ranked = ranked.select(*pieces.columns, (F.col("_before") + F.col("_rank")).alias("_rank"))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (size << 44) + rank
        for batch in batches:
            ranks = batch.column(batch.num_columns - 1).to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 44) + ranks, "right") - 1
            columns = [*batch.columns[:-1], pa.array(sequence[at] + ranks - rank[at]), pa.array(place[at])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(assign, schema)


def packed_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """All documents packed: a row per piece with its place and the CRC-32 of its ids."""
    pieces = token_pieces(docs, tokenizer, capacity, end_id)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(materialize(pieces, docs.sparkSession, "token_pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """Training rows from packed pieces with their ``ids``: ``sequence_id``, joined ``ids`` and ``doc_ids`` in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts, X'', (a, p) -> concat(a, p.ids))").alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"))
