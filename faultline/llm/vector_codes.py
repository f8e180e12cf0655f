"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a learned codebook.

All arithmetic is on integers, so every run gives the same codes.  The nearest
entry is found among Walsh-Hadamard coefficients.  The transform keeps
distances (times its length) and puts most of a smooth vector's weight into the
coefficients of few sign changes, so differences are added up in that order,
and an entry goes as soon as its sum exceeds a complete distance already found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.session import materialize

_ROWS = 1024  # vectors coded at a time
_STEP = 4  # coefficients added between two looks at what can go


def sequency_matrix(n: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, rows ordered by their number of sign changes."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < n:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((rows[:, 1:] != rows[:, :-1]).sum(axis=1), kind="stable")]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` for each of ``parts``, the first among equals, and its squared distance."""
    if not len(parts):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    size = 1 << max(parts.shape[1] - 1, 0).bit_length()
    signs = sequency_matrix(size)[:, :parts.shape[1]].T  # the columns left out meet the padding's zeros
    largest = max(int(abs(x).max(initial=0)) for x in (parts, entries))
    kind = np.int64 if size * (2 * largest * parts.shape[1]) ** 2 < 1 << 62 else object
    x, c = parts.astype(kind) @ signs.astype(kind), entries.astype(kind) @ signs.astype(kind)

    first = min(_STEP, size)
    sums = np.zeros((len(x), len(c)), kind)
    for i in range(first):
        sums += (x[:, i, None] - c[None, :, i]) ** 2
    # A complete distance for each part, from the entry that looks nearest so far, bounds all others.
    guess = sums.argmin(axis=1)
    bound = ((x - c[guess]) ** 2).sum(axis=1)
    of, entry = np.nonzero(sums <= bound[:, None])
    left = sums[of, entry]
    for begin in range(first, size, _STEP):
        columns = slice(begin, begin + _STEP)
        left = left + ((x[of, columns] - c[entry, columns]) ** 2).sum(axis=1)
        stay = left <= bound[of]
        of, entry, left = of[stay], entry[stay], left[stay]
    # Places lie in order of part and entry.
    least = np.minimum.reduceat(left, np.searchsorted(of, np.arange(len(x))))
    equal = np.flatnonzero(left == least[of])
    best = equal[np.searchsorted(of[equal], np.arange(len(x)))]
    return entry[best], (least // size).astype(np.int64)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width)[None, :] < lengths[:, None]] = column.flatten().to_numpy()
    return out


def integer_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` with components ``floor(scale * x)``.

    Rows without id or vector, or with a component that is null or not finite, are left out.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), "label", F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def _refine(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the rounded-down mean of the parts nearest to it; entries of no part stay."""
    parts, n, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, n), np.int64)
        for batch in batches:
            for rows in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
                cut = _matrix(rows.column(0), parts * width).reshape(-1, parts, width)
                for p in range(parts):
                    found, _ = nearest(cut[:, p], books[p])
                    np.add.at(sums[p], found, cut[:, p])
                    counts[p] += np.bincount(found, minlength=n)
        part, entry = np.nonzero(counts)
        totals = pa.FixedSizeListArray.from_arrays(pa.array(sums[part, entry].ravel()), width).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)),
                                          pa.array(counts[part, entry]), totals], ["part", "entry", "n", "totals"])

    found = vectors.select("vector").mapInArrow(run, "part int, entry int, n long, totals array<long>")
    found = found.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("totals")[i]) for i in range(width)]).alias("totals"))
    books = books.copy()
    for row in found.collect():  # at most one row for each entry
        books[row["part"], row["entry"]] = np.array(row["totals"], np.int64) // row["n"]
    return books


def learn_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (part, entry, component) for ``vec_id, vector``: from the first ``entries`` ids, refined over all rows.

    Vectors are cut into ``parts`` of equal length; shorter ones, and lengths
    that do not divide, are filled up with zeros.
    """
    length = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-length // parts)
    first = vectors.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()
    books = np.zeros((len(first), parts * width), np.int64)
    for i, row in enumerate(first):
        books[i, :len(row["vector"])] = row["vector"]
    books = books.reshape(-1, parts, width).transpose(1, 0, 2)
    for _ in range(rounds if len(first) else 0):
        books = _refine(vectors, books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error``: two hex digits for each part's entry, and the squared distance to the vector."""
    parts, n, width = books.shape
    digits = max(2, len(f"{max(n - 1, 0):x}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([f"{i:0{digits}x}" for i in range(n)])
        for batch in batches:
            for rows in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
                cut = _matrix(rows.column("vector"), parts * width).reshape(-1, parts, width)
                found = [nearest(cut[:, p], books[p]) for p in range(parts)]
                code = ["".join(x) for x in zip(*[names[entry].tolist() for entry, _ in found])]
                yield pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("label"), pa.array(code, pa.string()),
                                                  pa.array(sum(distance for _, distance in found))],
                                                 ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "vector").mapInArrow(
        run, f"vec_id long, label {label}, code string, error long")


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, joined by commas, in order of part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(rows: DataFrame, scale: int = 1024, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Codes of all usable rows ``vec_id, label, embedding``, with each label's total error and the codebooks' digest.

    Returns ``vec_id, code, error, label_error, codebooks_sha256``.  Repeated
    rows are coded each; rows without label share one total.  See
    ``integer_vectors`` for rows left out.
    """
    spark = rows.sparkSession
    vectors = materialize(integer_vectors(rows, scale), spark, "integer_vectors")
    books = learn_codebooks(vectors, parts, entries, rounds)
    coded = materialize(encode(vectors, books), spark, "vector_codes")
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    totals = totals.select(F.col("label").alias("of_label"), "label_error")
    return coded.join(totals, coded["label"].eqNullSafe(totals["of_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
