"""Vector codes and hard negatives against brute force, on small rows with nulls, ties and repeated rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, extra string"


def made_rows(n: int = 700, width: int = 12) -> list[tuple]:
    """Made-up vectors: few distinct values, so that many scores and distances tie, and unusable rows among them."""
    random = np.random.default_rng(7)
    rows = [(i, (random.integers(-3, 5, width) / 7).astype("float32").tolist(), int(random.integers(0, 4)), "x")
            for i in range(n)]
    rows[100:140] = [(i, rows[3][1], 2, "x") for i in range(100, 140)]
    rows[5] = (5, None, 1, "x")
    rows[6] = (6, [float("nan")] * width, 1, "x")
    rows[7] = (7, [None] + [0.5] * (width - 1), 1, "x")
    rows[8] = (8, [float("inf")] * width, 1, "x")
    rows[50] = (50, rows[50][1], None, "x")
    return rows


def usable(rows: list[tuple], scale: int) -> list[tuple]:
    return [(i, [int(np.floor(scale * float(x))) for x in v], label) for i, v, label, _ in rows
            if v and all(x is not None and np.isfinite(x) for x in v)]


def mined(rows: list[tuple]) -> set[tuple]:
    rows = sorted(x for x in usable(rows, 256) if x[2] is not None)
    out = set()
    for anchor, a, label in rows:
        if anchor % 50:
            continue
        best = sorted((-int(np.dot(a, v)), i, other) for i, v, other in rows if i != anchor)
        for score, positive, _ in [x for x in best if x[2] == label][:5]:
            fits = [x for x in best if x[2] != label and 50 * -score <= 100 * -x[0] <= 95 * -score][:3]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_ROWS", 60)  # several blocks even here
    monkeypatch.setattr(hard_negatives, "_ANCHORS", 4)
    rows = made_rows()
    docs = spark.createDataFrame(rows + rows[90:110], SCHEMA)  # repeated rows count once
    found = hard_negatives.mine(docs, F.col("vec_id") % 50 == 0).collect()
    assert len(found) == len(set(found)) > 50
    assert set(map(tuple, found)) == mined(rows)


def test_vectors_without_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(none, F.col("vec_id") % 50 == 0).count() == 0
    assert vector_codes.compress(none).count() == 0


@pytest.mark.parametrize("largest", [3, 200, 1 << 20, 1 << 27, 1 << 40])
def test_packed_products_are_exact(largest):
    random = np.random.default_rng(largest)
    a, b = random.integers(-largest, largest, (5, 9)), random.integers(-largest // 3, largest, (11, 9))
    want = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
    if largest < 1 << 30:
        assert hard_negatives.packed_scores(a, b).tolist() == want
    else:
        with pytest.raises(OverflowError):
            hard_negatives.packed_scores(a, b)


@pytest.mark.parametrize("width", [1, 3, 8, 13])
def test_nearest_entry_is_exact(width):
    random = np.random.default_rng(width)
    parts, entries = random.integers(-6, 6, (300, width)), random.integers(-6, 6, (40, width))
    distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=-1)
    found, error = vector_codes.nearest(parts, entries)
    assert (found == distances.argmin(axis=1)).all() and (error == distances.min(axis=1)).all()


def test_vector_codes_equal_brute_force(spark):
    rows = made_rows()
    rows += rows[300:310]
    kept = sorted(usable(rows, 1024), key=lambda x: (x[0], x[1]))
    vectors = np.array([v for _, v, _ in kept]).reshape(-1, 4, 3).transpose(1, 0, 2)
    books = vectors[:, :256].copy()
    for step in range(5):
        nearest = [((part[:, None] - book[None]) ** 2).sum(axis=-1) for part, book in zip(vectors, books)]
        codes = [x.argmin(axis=1) for x in nearest]
        if step < 4:
            for part, book, code in zip(vectors, books, codes):
                for entry in set(code.tolist()):
                    book[entry] = part[code == entry].sum(axis=0) // (code == entry).sum()
    error = sum(x.min(axis=1) for x in nearest)
    labels = [label for *_, label in kept]
    totals = {x: sum(int(e) for e, y in zip(error, labels) if y == x) for x in set(labels)}
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    want = sorted((i, "".join(f"{c[at]:02x}" for c in codes), int(error[at]), totals[label], digest)
                  for at, (i, _, label) in enumerate(kept))
    assert sorted(map(tuple, vector_codes.compress(spark.createDataFrame(rows, SCHEMA)).collect())) == want
