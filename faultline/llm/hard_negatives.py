"""Hard negatives for training embeddings: rows of another label that score nearly as high as a positive.

Scores are exact inner products of integer components.  Anchors and rows are
dealt to blocks of bounded size, and each pair of an anchor block and a row block
is one piece of work, whatever the sizes of the labels.  Within it, the
components of several rows are shifted to be positive and put into separate
fields of one wide integer (Kronecker packing).  One multiplication for each
anchor component then serves all of these rows, and their scores are read from
the fields of the sum.

The first pass finds each anchor's best rows of its own label, the second one
the best rows of other labels within a range given by each positive's score.
Only these few rows of each piece of work are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import materialize

_ROWS = 4096  # rows of a block
_ANCHORS = 2048  # anchors of a block
_AT_ONCE = 256  # anchors scored at a time
_GROUPS = 64  # label groups
_NONE = np.iinfo(np.int64).min  # stands for a score out of range


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of integer ``anchors`` with ``rows``, several rows to a multiplication.

    A double holds integers up to 2 ** 53, which is wide enough for two or more
    rows of unit vectors in fixed point.  Larger components use 64-bit integers
    or, beyond those, Python's integers of any width.
    """
    low_a, low_b = (-int(min(x.min(initial=0), 0)) for x in (anchors, rows))
    a, b = anchors + low_a, rows + low_b
    largest = max(1, anchors.shape[1]) * int(a.max(initial=0)) * int(b.max(initial=0))
    width = largest.bit_length() + 1
    fields = max(1, 53 // width)
    kind = np.float64 if width <= 53 else np.int64 if width <= 63 else object
    share = -(-len(rows) // fields)
    wide = np.zeros((share, rows.shape[1]), kind)
    for field in range(fields):  # field f holds the f-th share of the rows
        part = b[field * share:(field + 1) * share].astype(kind)
        wide[:len(part)] += part * (1 << (width * field) if fields > 1 else 1)
    product = a.astype(kind) @ wide.T
    if fields > 1:
        product = product.astype(np.int64)
        mask = (1 << width) - 1
        product = np.concatenate([(product >> (width * f)) & mask for f in range(fields)], axis=1)[:, :len(rows)]
    elif kind is np.float64:
        product = product.astype(np.int64)
    # What the shifts have added goes again.
    shifts = low_b * anchors.sum(axis=1)[:, None] + low_a * rows.sum(axis=1)[None, :] + low_a * low_b * rows.shape[1]
    return (product - shifts).astype(np.int64)


def _best(scores: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Up to ``n`` times the rows that have a score left and their highest one's place, the first among equals; uses ``scores`` up."""
    every = np.arange(len(scores))
    for _ in range(min(n, scores.shape[1])):
        at = scores.argmax(axis=1)
        there = np.flatnonzero(scores[every, at] != _NONE)
        if not len(there):
            return
        yield there, at[there]
        scores[there, at[there]] = _NONE


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A row for each list of integers, filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width)[None, :] < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _blocks(rows: DataFrame, size: int, width: int, name: str) -> tuple[DataFrame, dict[int, int]]:
    """``rows`` written in blocks ``label_group, part, ids, labels, vectors, limits``, and how many parts each group has.

    Within a block rows are ordered by ``vec_id``.

    Labels are dealt to a few groups and every group to as many blocks as its
    rows fill, so neither many small labels nor a large one make odd blocks.
    """
    group = F.pmod(F.xxhash64("label"), F.lit(_GROUPS)).cast("int")
    rows = rows.withColumn("label_group", group)
    counts = {r["label_group"]: r["n"] for r in rows.groupBy("label_group").agg(F.count("*").alias("n")).collect()}
    parts = {group: -(-n // size) for group, n in counts.items()}
    own = F.element_at(F.create_map(*[F.lit(x) for item in parts.items() for x in item]), F.col("label_group")) if parts else F.lit(1)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), own).cast("int"))

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        return pa.table({
            "label_group": [key[0].as_py()], "part": [key[1].as_py()],
            "ids": [table.column("vec_id").to_numpy().tobytes()], "labels": [table.column("label").to_numpy().tobytes()],
            "vectors": [_matrix(table.column("vector"), width).tobytes()], "limits": [table.column("limits").to_pylist()]},
            schema=pa.schema([("label_group", pa.int32()), ("part", pa.int32()), ("ids", pa.binary()),
                              ("labels", pa.binary()), ("vectors", pa.binary()),
                              ("limits", pa.list_(pa.list_(pa.int64())))]))

    schema = "label_group int, part int, ids binary, labels binary, vectors binary, limits array<array<long>>"
    blocks = rows.select("label_group", "part", "vec_id", "label", "vector", "limits").groupBy(
        "label_group", "part").applyInArrow(build, schema)
    return materialize(blocks, rows.sparkSession, name), parts


def _beside(blocks: DataFrame, others: dict[int, int], same_group: bool, own: str, other: str) -> DataFrame:
    """Each block once for every block of the other side (of its own label group only, if ``same_group``), named by both."""
    groups = F.array(*[F.struct(F.lit(g).alias("group"), F.lit(n).alias("parts")) for g, n in others.items()])
    groups = groups.cast("array<struct<group:int,parts:int>>")
    rows = blocks.withColumn("other", F.explode(groups))
    if same_group:
        rows = rows.where(F.col("other.group") == F.col("label_group"))
    return rows.withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), F.col("other.parts") - 1))).withColumns(
        {f"{other}_group": F.col("other.group"), f"{own}_group": F.col("label_group"), f"{own}_part": F.col("part")})


def _paired(anchors: tuple[DataFrame, dict[int, int]], rows: tuple[DataFrame, dict[int, int]], same_group: bool) -> DataFrame:
    """Every anchor block beside every row block (of its own label group only, if ``same_group``), spread over all tasks."""
    tasks = int(rows[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["anchor_group", "anchor_part", "row_group", "row_part"]
    a = _beside(anchors[0], rows[1], same_group, "anchor", "row").select(
        *keys, F.col("ids").alias("anchor_ids"), F.col("labels").alias("anchor_labels"),
        F.col("vectors").alias("anchor_vectors"), "limits")
    b = _beside(rows[0], anchors[1], same_group, "row", "anchor").select(*keys, "ids", "labels", "vectors")
    return a.repartition(tasks, *keys).join(b.repartition(tasks, *keys), keys).drop(*keys)


def _search(pairs: DataFrame, width: int, same_label: bool, n: int) -> DataFrame:
    """The best ``n`` rows of each pair of blocks for each anchor and each of its limits: ``anchor_id, place, row_id, score``.

    ``limits`` holds a lowest and a highest score for each positive (its ``place``); without any, all scores count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = {name: batch.column(name)[i] for name in batch.schema.names}
                a_ids, a_labels, ids, labels = (np.frombuffer(one[x].as_buffer(), np.int64)
                                                for x in ("anchor_ids", "anchor_labels", "ids", "labels"))
                a_vectors, vectors = (np.frombuffer(one[x].as_buffer(), np.int64).reshape(-1, width)
                                      for x in ("anchor_vectors", "vectors"))
                limits = one["limits"].as_py()
                for start in range(0, len(a_ids), _AT_ONCE):
                    part = slice(start, start + _AT_ONCE)
                    scores = packed_scores(a_vectors[part], vectors)
                    fits = (a_labels[part, None] == labels[None, :]) == same_label
                    if same_label:
                        fits &= a_ids[part, None] != ids[None, :]
                    scores[~fits] = _NONE
                    bounds = [x or [] for x in limits[part]]
                    places = 1 if same_label else max(map(len, bounds), default=0) // 2
                    for place in range(places):
                        left = scores
                        if not same_label:
                            # Anchors with fewer positives get an empty range.
                            low, high = np.array([x[2 * place:2 * place + 2] or [1, 0] for x in bounds], np.int64).T[:, :, None]
                            left = np.where((scores >= low) & (scores <= high), scores, _NONE)
                        for of, at in _best(left.copy() if same_label else left, n):
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(a_ids[part][of]), pa.array(np.full(len(of), place, np.int32)), pa.array(ids[at]),
                                 pa.array(scores[of, at])], ["anchor_id", "place", "row_id", "score"])

    found = pairs.mapInArrow(run, "anchor_id long, place int, row_id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def usable_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` with components ``floor(scale * x)``, a row for each id.

    Rows without id, label or vector, or with a component that is null or not
    finite, are left out.  Of different rows with one id the smallest stays.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    found = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    found = found.select(F.col("vec_id").cast("long"), F.struct(
        F.col("label").cast("long").alias("label"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector")).alias("row"))
    return found.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector")


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
         scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for rows ``vec_id, label, embedding``.

    Anchors are the rows for which ``is_anchor`` holds.  An anchor's positives
    are its ``positives`` best other rows of the same label.  For each of them
    come the best ``negatives`` rows of other labels whose score is ``low`` to
    ``high`` per cent of the positive's; equal scores are ordered by
    ``vec_id``.  A positive with no such row gives none, as does one with a
    negative score.  Shorter vectors count as filled up with zeros.  Scores
    must fit 64 bits.  See ``usable_vectors`` for rows left out.
    """
    spark = rows.sparkSession
    table = materialize(usable_vectors(rows, scale), spark, "vectors")
    width = table.agg(F.max(F.size("vector"))).first()[0] or 1
    no_limits = F.lit(None).cast("array<long>").alias("limits")
    blocks = _blocks(table.select("*", no_limits), _ROWS, width, "vector_blocks")
    anchors = table.where(is_anchor)

    first = _blocks(anchors.select("*", no_limits), _ANCHORS, width, "anchor_blocks")
    chosen = _search(_paired(first, blocks, same_group=True), width, True, positives)
    chosen = materialize(chosen.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("row_id").alias("positive_id"),
                                       F.col("score").alias("positive_score")), spark, "positives")

    p = F.col("positive_score")
    bounds = F.array(F.ceil(p * low / F.lit(100).cast("decimal(3,0)")).cast("long"),
                     F.floor(p * high / F.lit(100).cast("decimal(3,0)")).cast("long"))
    limits = chosen.groupBy("anchor_id").agg(F.flatten(F.transform(
        F.sort_array(F.collect_list(F.struct("place", bounds.alias("bounds")))), lambda x: x["bounds"])).alias("limits"))
    ranged = anchors.join(limits.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    second = _blocks(ranged, _ANCHORS, width, "anchor_blocks")
    found = _search(_paired(second, blocks, same_group=False), width, False, negatives)
    return found.join(chosen, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
