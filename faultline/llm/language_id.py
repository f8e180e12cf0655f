"""Language identification with averaged hashed subword embeddings.

A text's subwords are all runs of three and four bytes of its lower-cased
letters and the gaps between words.  Each is hashed to one of a few thousand
embeddings; their average goes through a linear softmax.  Embeddings and
softmax are trained together by stochastic gradient descent.  Because the
model is linear, both are multiplied out once and a text costs one lookup per
subword.

Probabilities are calibrated by a temperature on held-back documents.  The
same documents set the confidence below which a text is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from faultline.llm import pooled_model
from faultline.llm.word_encoder import text_buffer

BUCKETS = 4096
UNDETERMINED = "und"

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all subwords of texts, and the n + 1 places where texts begin among them."""
    letters = _LETTERS[data].astype(np.uint32)
    # Capital Latin-1 letters (C3 80 to C3 9E in UTF-8) in lower case.
    capital = np.flatnonzero((letters[1:] >= 0x80) & (letters[1:] <= 0x9E) & (letters[:-1] == 0xC3)) + 1
    letters[capital] += 32
    lengths = np.diff(offsets)
    buckets = []
    three = letters[:-2] | letters[1:-1] << 8 | letters[2:] << 16 if len(letters) > 2 else np.empty(0, np.uint32)
    four = three[:-1] | letters[3:] << 24 if len(letters) > 3 else np.empty(0, np.uint32)
    of, places = [], np.repeat(np.arange(len(lengths)), lengths)
    for n, runs in ((3, three), (4, four)):
        # Runs across two texts, and runs of nothing but gaps, are no subwords.
        real = (places[:len(runs)] == places[n - 1:]) if len(runs) else np.empty(0, bool)
        real &= runs != 0x202020 | (0x20000000 if n == 4 else 0)
        buckets.append((runs[real] * np.uint32(0x9E3779B1)) >> np.uint32(20))
        of.append(places[:len(runs)][real])
    counts = [np.bincount(x, minlength=len(lengths)) for x in of]
    order = np.argsort(np.concatenate(of), kind="stable") if len(lengths) > 1 else slice(None)
    return np.concatenate(buckets)[order], np.concatenate([[0], np.cumsum(counts[0] + counts[1])])


def frequencies(texts: pa.Array) -> np.ndarray:
    """The share of each subword bucket in each text."""
    found = []
    for i in range(len(texts)):
        buckets, _ = subwords(*text_buffer(texts.slice(i, 1)))
        found.append(np.bincount(buckets, minlength=BUCKETS) / max(1, len(buckets)))
    return np.array(found).reshape(-1, BUCKETS)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the evidence of each subword bucket for each, and when to reject."""

    languages: tuple[str, ...]
    evidence: np.ndarray
    bias: np.ndarray
    temperature: float
    least: float

    def score(self, texts: pa.Array) -> dict[str, pa.Array]:
        """``lang_pred``, ``score`` and ``accepted`` of each text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        logits = pooled_model.pool_texts(self.evidence, subwords, texts) + self.bias
        p = pooled_model.softmax(logits / self.temperature)
        best = p.argmax(axis=1)
        known = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        score = np.where(known, p[np.arange(len(p)), best], 0.0)
        names = np.where(known, np.array(self.languages, object)[best], UNDETERMINED)
        return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(score),
                "accepted": pa.array(known & (score >= self.least))}

    def accepts(self, texts: pa.Array) -> np.ndarray:
        """Which texts have a language that the model is sure enough of."""
        return self.score(texts)["accepted"].to_numpy(zero_copy_only=False)


def train(docs: DataFrame, labels: DataFrame, limit: int = 3000, dimensions: int = 16, epochs: int = 60,
          rejected_share: float = 0.001, seed: int = 7) -> LanguageModel:
    """Fit a model on a sample of up to ``limit`` documents; ``labels`` holds ``doc_id`` and ``label``.

    A fifth of the sample is held back for calibration.  Texts are rejected
    below the confidence that all but ``rejected_share`` of the rightly
    recognised ones among these reach, and never above one half.  Null labels
    do not take part.  Without any labels there is nothing to learn: the
    language of every text is undetermined, and texts with a letter are accepted.
    """
    sample = pooled_model.labelled_sample(docs, labels.where("label is not null"), limit)
    names, x = pooled_model.sample_vectors(sample, frequencies)
    if not len(names):
        return LanguageModel((UNDETERMINED,), np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0, 0.0)
    languages, y = np.unique(names.astype(str), return_inverse=True)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    held, used = (order[:len(y) // 5], order[len(y) // 5:]) if len(y) >= 50 else (order, order)
    embed = rng.normal(0, 0.1, (BUCKETS, dimensions))
    weigh = rng.normal(0, 0.1, (dimensions, len(languages)))
    bias = np.zeros(len(languages))
    scale = np.sqrt((x[used] ** 2).sum(axis=1).mean()) or 1.0  # vectors of about unit length for the steps below
    x = x / scale
    for epoch in range(epochs):
        rate = 2.0 * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(used), -(-len(used) // 32)):
            hidden = x[batch] @ embed
            error = pooled_model.softmax(hidden @ weigh + bias)
            error[np.arange(len(batch)), y[batch]] -= 1
            error /= len(batch)
            step = hidden.T @ error
            embed -= rate * x[batch].T @ (error @ weigh.T)
            weigh -= rate * step
            bias -= rate * error.sum(axis=0)
    logits = x[held] @ embed @ weigh + bias
    t = pooled_model.temperature(logits, y[held]) if len(languages) > 1 else 1.0
    p = pooled_model.softmax(logits / t)
    right = p.argmax(axis=1) == y[held]
    least = float(np.quantile(p.max(axis=1)[right], rejected_share, method="lower")) if right.any() else 0.0
    evidence = (embed @ weigh / scale).astype(np.float32)
    return LanguageModel(tuple(languages), evidence, bias, t, min(0.5, least))
