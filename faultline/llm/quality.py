"""Quality classification with random-indexing word vectors and a small network.

Words are runs of one kind of character (small letters, capitals, digits or
marks); one that repeats either of the two before it stands as one common
word, whatever it is.  Each has a fixed random index vector; its word vector is that plus the
index vectors of the words found next to it in the sample.  The mean word vector
of a whole text goes through a network with one hidden layer, whose
probabilities are calibrated by a temperature on held-back documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from faultline.llm import pooled_model
from faultline.llm.text_hashing import run_hashes
from faultline.llm.word_encoder import text_buffer
from faultline.session import materialize

BUCKETS = 4096
DIMENSIONS = 64
ACCEPTED = 0.7

_KIND = np.full(256, 1, np.uint8)  # small letters and all beyond ASCII
_KIND[:128] = 4
_KIND[97:123] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3
_KIND[[9, 10, 11, 12, 13, 32]] = 0


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words of texts, and the n + 1 places where texts begin among them."""
    kind = _KIND[data]
    begins = np.ones(len(data) + 1, bool)
    begins[1:-1] = kind[1:] != kind[:-1]
    begins[offsets] = True
    starts = np.flatnonzero(begins)
    lengths = np.diff(starts)
    starts = starts[:-1]
    real = kind[starts] > 0
    starts, lengths = starts[real], lengths[real]
    hashes, bounds = run_hashes(data, starts, lengths), np.searchsorted(starts, offsets)
    of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    repeated = np.zeros(len(hashes), bool)
    for back in (1, 2):
        repeated[back:] |= (hashes[back:] == hashes[:-back]) & (of[back:] == of[:-back])
    buckets = (hashes % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
    return np.where(repeated, 0, buckets), bounds


def index_vectors(seed: int) -> np.ndarray:
    """A sparse vector for each word bucket: eight entries of 1 or -1, the others 0."""
    rng = np.random.default_rng(seed)
    out = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    places = rng.random(out.shape).argsort(axis=1)[:, :8]
    np.put_along_axis(out, places, rng.choice([-1.0, 1.0], places.shape).astype(np.float32), axis=1)
    return out


def word_vectors(sample: DataFrame, seed: int) -> np.ndarray:
    """Index vectors plus the mean index vector of a word's neighbours in the sample, for each bucket."""
    index = index_vectors(seed)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, DIMENSIONS + 1), np.float32)
        for batch in batches:
            for i in range(batch.num_rows):
                words, _ = word_buckets(*text_buffer(batch.column("text").slice(i, 1)))
                for a, b in ((words[:-1], words[1:]), (words[1:], words[:-1])):
                    pairs, counts = np.unique(a * BUCKETS + b, return_counts=True)
                    np.add.at(total[:, :-1], pairs // BUCKETS, index[pairs % BUCKETS] * counts[:, None])
                    total[:, -1] += np.bincount(a, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = sample.select("text").coalesce(8).mapInArrow(contexts, "total binary").collect()
    total = sum((np.frombuffer(p["total"], np.float32).astype(np.float64) for p in parts),
                np.zeros(BUCKETS * (DIMENSIONS + 1))).reshape(BUCKETS, -1)
    return (index + total[:, :-1] / np.maximum(total[:, -1:], 1)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the network on their standardised means."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    hidden: tuple[np.ndarray, np.ndarray]
    out: tuple[np.ndarray, np.ndarray]
    temperature: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        active = np.tanh((pooled - self.mean) / self.spread @ self.hidden[0] + self.hidden[1])
        return active @ self.out[0] + self.out[1]

    def score(self, texts: pa.Array) -> dict[str, pa.Array]:
        """``score``, the probability of good quality, and ``predicted``: 1 from ``ACCEPTED`` on."""
        pooled = pooled_model.pool_texts(self.vectors, word_buckets, texts)
        score = pooled_model.softmax(self.logits(pooled) / self.temperature)[:, 1]
        return {"score": pa.array(score), "predicted": pa.array((score >= ACCEPTED).astype(np.int32))}

    def accepts(self, texts: pa.Array) -> np.ndarray:
        """Which texts are predicted to be good."""
        return self.score(texts)["predicted"].to_numpy() == 1


def train(docs: DataFrame, labels: DataFrame, limit: int = 6000, units: int = 32, epochs: int = 60,
          seed: int = 7) -> QualityModel:
    """Fit a model on a sample of up to ``limit`` documents; ``labels`` holds ``doc_id`` and ``label``, 0 or 1.

    A fifth of the sample is held back for calibration.  Null labels do not
    take part.  Without any labels there is nothing to learn, and every text scores 1.
    An empty or null text has the zero vector and is scored like any other.
    """
    sample = pooled_model.labelled_sample(docs, labels.where("label is not null"), limit)
    sample = materialize(sample, docs.sparkSession, "quality_sample")
    vectors = word_vectors(sample, seed)
    names, x = pooled_model.sample_vectors(sample, lambda texts: pooled_model.pool_texts(vectors, word_buckets, texts))
    if not len(names):
        none = np.zeros((DIMENSIONS, 1)), np.zeros(1)
        return QualityModel(vectors, np.zeros(DIMENSIONS), np.ones(DIMENSIONS), none, (np.zeros((1, 2)), np.array([-99.0, 99.0])), 1.0)
    y = (names == "1").astype(int)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    held, used = (order[:len(y) // 5], order[len(y) // 5:]) if len(y) >= 50 else (order, order)
    mean, spread = x[used].mean(axis=0), x[used].std(axis=0) + 1e-3
    z = (x - mean) / spread
    w, b = rng.normal(0, DIMENSIONS ** -0.5, (DIMENSIONS, units)), np.zeros(units)
    v, c = rng.normal(0, units ** -0.5, (units, 2)), np.zeros(2)
    for epoch in range(epochs):
        rate = 0.2 * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(used), -(-len(used) // 32)):
            active = np.tanh(z[batch] @ w + b)
            error = pooled_model.softmax(active @ v + c)
            error[np.arange(len(batch)), y[batch]] -= 1
            error /= len(batch)
            back = (error @ v.T) * (1 - active ** 2)
            v -= rate * (active.T @ error + 1e-4 * v)
            c -= rate * error.sum(axis=0)
            w -= rate * (z[batch].T @ back + 1e-4 * w)
            b -= rate * back.sum(axis=0)
    model = QualityModel(vectors, mean, spread, (w, b), (v, c), 1.0)
    return QualityModel(vectors, mean, spread, (w, b), (v, c), pooled_model.temperature(model.logits(x[held]), y[held]))
