"""What the text classifiers share: labelled samples of bounded size, pooled vectors, calibrated softmax."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.word_encoder import text_buffer

_CHUNK = 1 << 17  # hashed items gathered at a time

#: Takes text bytes and the n + 1 places where texts begin; gives hash buckets and the n + 1 places among them.
Items = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def pooled(table: np.ndarray, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean of ``table``'s rows over each text's buckets; zeros for a text without any."""
    counts = np.diff(bounds)
    of = np.repeat(np.arange(len(counts)), counts)
    out = np.zeros((len(counts), table.shape[1]))
    for i in range(0, len(buckets), _CHUNK):
        part = of[i:i + _CHUNK]
        first = np.flatnonzero(np.diff(part, prepend=-1))
        out[part[first]] += np.add.reduceat(table[buckets[i:i + _CHUNK]], first, axis=0)
    return out / np.maximum(counts, 1)[:, None]


def pool_texts(table: np.ndarray, items: Items, texts: pa.Array, chunk_bytes: int = 1 << 20) -> np.ndarray:
    """Pooled vectors of whole texts, taking about ``chunk_bytes`` of text at a time."""
    data, offsets = text_buffer(texts)
    found, first = [np.zeros((0, table.shape[1]))], 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        places = offsets[first:last + 1]
        found.append(pooled(table, *items(data[places[0]:places[-1]], places - places[0])))
        first = last
    return np.concatenate(found)


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Up to about ``limit`` documents with their ``label``, chosen by a hash of their id.

    ``labels`` holds ``doc_id`` and ``label``.  The sample's ids are few by
    construction, so they are broadcast to the documents.
    """
    share = min(1.0, limit / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share)).limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def sample_vectors(sample: DataFrame, pool: Callable[[pa.Array], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Labels and ``pool``'s vectors of a labelled sample; texts stay in the tasks."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pool(batch.column("text")).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label").cast(pa.string()),
                 pa.array([row.tobytes() for row in found], pa.binary())], ["doc_id", "label", "vector"])

    rows = sample.mapInArrow(vectors, "doc_id long, label string, vector binary").collect()
    rows.sort(key=lambda r: r["doc_id"])  # the same model from every run
    x = np.array([np.frombuffer(r["vector"], np.float32) for r in rows])
    return np.array([r["label"] for r in rows], object), x.astype(np.float64)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits under which held-back labels are likeliest."""
    grid = np.geomspace(0.05, 20, 121)
    losses = [-np.log(softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


def score_documents(docs: DataFrame, score: Callable[[pa.Array], dict[str, pa.Array]], schema: str) -> DataFrame:
    """``doc_id`` and what ``score`` finds for each text, task by task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = score(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.values()], ["doc_id", *found])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, {schema}")


def keep_documents(docs: DataFrame, accept: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose text is accepted, with all columns, without moving any text."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(accept(batch.column(at)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
