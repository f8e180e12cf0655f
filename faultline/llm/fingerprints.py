"""Document fingerprints that can be updated: sums of wide vectors hashed from paragraphs.

Each paragraph has a vector of numbers; a document's fingerprint is the sum of
its paragraphs' vectors, every lane modulo a power of two.  So the order of
paragraphs does not matter, equal texts have equal fingerprints, and a
paragraph is inserted or deleted by adding or subtracting its vector
(``with_paragraphs``, ``without_paragraphs``), without the rest of the text.

A vector has two parts.  Eight lanes of 32 bits hold four hashes of the whole
paragraph and tell different documents apart.  The others count, for each bit
of a hash, the paragraph's word triples that have it set.  Read as signed
sums, the counts of two documents are about as parallel as the documents'
triples are alike, which gives ``likeness``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT_LANES = 8
COUNT_LANES = 128
_LOW = 0xFFFFFFFF
_PAIR = 0x0000000100000001


def _triples(words: Column) -> Column:
    """Hashes of all runs of three words of a paragraph; the last ones are shorter."""
    return F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))


def _exact_lane(paragraphs: Column, seed: int, shift: int) -> Column:
    """Sum over the paragraphs of 32 bits of their hash."""
    return F.aggregate(paragraphs, F.lit(0).cast("long"), lambda total, p: total + F.shiftrightunsigned(
        F.xxhash64(p, F.lit(seed)), shift).bitwiseAND(F.lit(_LOW)))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per distinct ``keys``: the keys and ``lanes``, the fingerprint of ``text``.

    A null text is the empty text.  Rows that repeat their keys add up, as
    the paragraphs of one document, so a long document may come in parts.
    Null keys are a key of their own.
    """
    paragraphs = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    exact = [_exact_lane(paragraphs, seed, shift) for seed in range(EXACT_LANES // 2) for shift in (0, 32)]
    words = F.transform(paragraphs, lambda p: F.split(p, " "))
    # The exact lanes go with a row's first triple only, so that they are added once.
    rows = texts.select(*keys, F.array(*exact).alias("_exact"),
                        F.flatten(F.transform(words, _triples)).alias("_triples"))
    rows = rows.select(*keys, F.posexplode("_triples").alias("_at", "_hash"), "_exact")
    first = F.col("_at") == 0
    sums = [F.sum(F.when(first, F.col("_exact")[i]).otherwise(F.lit(0))).alias(f"e{i}") for i in range(EXACT_LANES)]
    # Two bits of the hash are counted in the halves of one sum.
    sources = (F.col("_hash"), F.xxhash64("_hash"))
    for j, source in enumerate(sources):
        sums += [F.sum(F.shiftrightunsigned(source, k).bitwiseAND(F.lit(_PAIR))).alias(f"c{32 * j + k}")
                 for k in range(32)]
    summed = rows.groupBy(*keys).agg(F.count("*").alias("_n"), *sums)
    lanes = [F.col(f"e{i}").bitwiseAND(F.lit(_LOW)) for i in range(EXACT_LANES)]
    for i in range(COUNT_LANES // 2):
        lanes += [F.col(f"c{i}").bitwiseAND(F.lit(_LOW)), F.shiftrightunsigned(f"c{i}", 32)]
    return summed.select(*keys, F.array(F.col("_n"), *lanes).alias("lanes"))


def with_paragraphs(lanes: Column, added: Column) -> Column:
    """The fingerprint of a document after inserting paragraphs, anywhere; ``added`` is the fingerprint of these."""
    return _lanewise(F.zip_with(lanes, added, lambda x, y: x + y))


def without_paragraphs(lanes: Column, removed: Column) -> Column:
    """The fingerprint of a document after deleting paragraphs that it holds; ``removed`` is the fingerprint of these."""
    return _lanewise(F.zip_with(lanes, removed, lambda x, y: x - y))


def _lanewise(sums: Column) -> Column:
    """Lanes modulo 2 ** 32; the number of triples before them stays whole."""
    return F.transform(sums, lambda x, i: F.when(i == 0, x).otherwise(x.bitwiseAND(F.lit(_LOW))))


def as_text(lanes: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits, eight per lane."""
    digits = F.transform(lanes, lambda x: F.lpad(F.lower(F.hex(x.bitwiseAND(F.lit(_LOW)))), 8, "0"))
    return F.array_join(digits, "")


def likeness(a: Column, b: Column) -> Column:
    """How alike two documents are by their fingerprints: 1 for equal ones, about 0 if they share no word triple."""
    def signed(lanes: Column) -> Column:
        return F.transform(F.slice(lanes, EXACT_LANES + 2, COUNT_LANES), lambda c: 2.0 * c - lanes[0])

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, v: s + v)

    dot = total(F.zip_with(signed(a), signed(b), lambda p, q: p * q))
    norms = [total(F.transform(x, lambda v: v * v)) for x in (signed(a), signed(b))]
    alike = 2 * dot / (norms[0] + norms[1])
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(alike, F.lit(0.0)))))
