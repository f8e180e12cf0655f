"""Near-duplicate documents by the Jaccard similarity of their word shingles, exactly.

A document's set holds its distinct runs of five words.  Two documents link when
``100 * |intersection| >= 80 * |union|`` (both numbers are parameters), which
allows sets of sizes a and b to differ in at most ``(a + b) / 9`` shingles.

Candidates come from partition signatures.  The domain of shingles is dealt to
cells; a set's content of one cell is a signature.  Each differing shingle can
spoil one cell at most, so two linked sets agree in all but a known number of
their filled cells.  Sets of one size band use the same number of cells, and
sets at a band's lower edge take part in the band below as well.  Since so many
cells must agree, a set need not send all of them: if both sides leave out the
same commonest signatures first, one shared signature is still among those
sent.  So passages that many documents share do not bring these together.

Sets that share a signature are compared by a short sketch: how many of their
shingles lie in each slice of the domain, with more slices for larger sets.
These numbers differ by no more than the sets do, so most chance pairs go without a look at their texts and
no linked pair does.  What is left forms blocks, which hold every linked pair.  A
block's sets are then compared exactly, in parts of bounded size, and the links
found give the groups.  Only pairs that join something new are passed on, never
all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.components import components, with_smallest
from faultline.llm.document_ids import own_ids
from faultline.llm.text_hashing import lower_ascii, mix, run_hashes, words
from faultline.llm.word_encoder import text_buffer
from faultline.session import materialize

WORDS = 5
_ROWS = 500  # documents hashed at a time
_COUNTERS = 1 << 20
_SKETCHES = 4000  # sketches compared at a time
_PART = 1 << 20  # shingles compared at a time
_SEED = np.uint64(0xA0761D6478BD642F)


def shingle_sets(texts: pa.Array, n: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after another, and the n + 1 places where texts begin."""
    data, offsets = text_buffer(texts)
    data = lower_ascii(data)
    starts, lengths, bounds = words(data, offsets)
    hashes = run_hashes(data, starts, lengths)
    counts = np.diff(bounds)
    sets = np.where(counts == 0, 0, np.maximum(counts - n + 1, 1))
    # Shingle i of a text begins at its word i; what lies beyond a short text's end is zero.
    first = np.repeat(bounds[:-1], sets) + np.arange(sets.sum()) - np.repeat(np.cumsum(sets) - sets, sets)
    ends = np.repeat(bounds[1:], sets)
    joined = np.zeros(len(first), np.uint64)
    for i in range(n):
        there = first + i < ends
        word = np.where(there, hashes[np.minimum(first + i, len(hashes) - 1)], np.uint64(0)) if len(first) else joined
        joined = mix(joined + word + np.uint64(i))
    of = np.repeat(np.arange(len(sets)), sets)
    order = np.lexsort((joined, of))
    joined, of = joined[order], of[order]
    new = np.ones(len(joined), bool)
    new[1:] = (joined[1:] != joined[:-1]) | (of[1:] != of[:-1])
    return joined[new], np.concatenate([[0], np.cumsum(np.bincount(of[new], minlength=len(sets)))])


def _bands(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and size bands (powers of two) in which sets take part: their own, and the one below if a partner may lie there."""
    own = np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    least = -(-sizes * percent // 100)
    below = (sizes > 0) & (least < 2 ** own)
    rows = np.concatenate([np.flatnonzero(sizes > 0), np.flatnonzero(below)])
    bands = np.concatenate([own[sizes > 0], own[below] - 1])
    return rows, bands


def signatures(items: np.ndarray, bounds: np.ndarray, percent: int, common: np.ndarray | None,
               ) -> tuple[np.ndarray, np.ndarray]:
    """Row and 64-bit signature for each that the sets send; with ``common`` None, for all filled cells.

    ``common`` counts signatures by their hash modulo its length.
    """
    sizes = np.diff(bounds)
    rows, bands = _bands(sizes, percent)
    n = sizes[rows]
    of = np.repeat(np.arange(len(rows)), n)
    item = items[np.repeat(bounds[rows], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
    # Sets of under 64 shingles have a cell for each shingle; others about one for two at most.
    band = bands[of]
    cells = np.where(band < 6, np.uint64(1 << 40), (np.uint64(1) << band.astype(np.uint64)))
    cell = mix(item ^ _SEED) % cells
    order = np.lexsort((cell, of))
    of, cell, item, band = of[order], cell[order], item[order], band[order]
    if not len(of):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    first = np.flatnonzero(np.concatenate([[True], (of[1:] != of[:-1]) | (cell[1:] != cell[:-1])]))
    content = mix(np.add.reduceat(mix(item), first) + cell[first] * np.uint64(31) + band[first].astype(np.uint64))
    of = of[first]
    if common is None:
        return rows[of], content
    filled = np.bincount(of, minlength=len(rows))
    # The largest partner has size n * 100 / percent and may differ in (a + b)(100 - p) / (100 + p) shingles.
    differing = n * (100 - percent) // percent
    if (filled <= differing).any():
        raise ValueError("a set fills too few cells for an exact join; choose another seed")
    order = np.lexsort((content, common[content % np.uint64(len(common))], of))
    rank = np.arange(len(of)) - np.repeat(np.cumsum(filled) - filled, filled)
    sent = rank <= differing[of]
    return rows[of[sent]], content[order][sent]


def _levels(sizes: np.ndarray) -> np.ndarray:
    """Sketches of sets have 2 ** level slices: one for at most eight shingles, and 64 at least."""
    return np.maximum(6, np.ceil(np.log2(np.maximum(sizes, 1) / 8)).astype(np.int64))


def _sketches(items: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """How many shingles of each set lie in each slice, up to 255."""
    levels = _levels(sizes)
    ends = np.concatenate([[0], np.cumsum(1 << levels)])
    slices = (items >> np.repeat(64 - levels, sizes).astype(np.uint64)).astype(np.int64) + np.repeat(ends[:-1], sizes)
    counts = np.minimum(np.bincount(slices, minlength=ends[-1]), 255).astype(np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(counts)])


def _describe(docs: DataFrame, percent: int) -> DataFrame:
    """Rows ``doc_id, n_shingles, set_hash, sketch`` of all documents, and rows ``counter, n`` of common signatures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros(_COUNTERS, np.int64), np.empty(0, np.uint64)

        def rows(*columns):
            return pa.RecordBatch.from_arrays(list(columns),
                                              ["doc_id", "n_shingles", "set_hash", "sketch", "counter", "n"])

        def fixed(values):
            ends = values[0].nbytes * np.arange(len(values) + 1)
            return pa.Array.from_buffers(pa.binary(), len(values), [
                None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])

        for batch in batches:
            for part in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
                items, bounds = shingle_sets(part.column(1))
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                halves = np.zeros((len(sizes), 2), np.uint64)
                if len(full):
                    for j in (0, 1):
                        halves[full, j] = np.add.reduceat(mix(items + np.uint64(j)), bounds[:-1][full])
                # A set that the task has seen counts once, so exact copies do not make their text common.
                new = np.flatnonzero(~np.isin(halves[:, 0], seen) & (sizes > 0))
                new = new[np.unique(halves[new, 0], return_index=True)[1]]
                seen = np.concatenate([seen, halves[new, 0]])
                of, found = signatures(items, bounds, percent, None)
                counts += np.bincount((found[np.isin(of, new)] % np.uint64(_COUNTERS)).astype(np.int64),
                                      minlength=_COUNTERS)
                none = pa.nulls(len(sizes), pa.int64())
                yield rows(part.column(0), pa.array(sizes.astype(np.int64)), fixed(halves),
                           _sketches(items, sizes), none, none)
        # Only counters well above the task's mean tell of anything but chance.
        mean = counts.mean()
        high = np.flatnonzero(counts > mean + 6 * np.sqrt(mean) + 2)
        none = pa.nulls(len(high), pa.int64())
        empty = pa.nulls(len(high), pa.binary())
        yield rows(none, none, empty, empty, pa.array(high), pa.array(counts[high]))

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_hash binary, sketch binary, counter long, n long")


def _send(docs: DataFrame, percent: int, common: np.ndarray) -> DataFrame:
    """Rows ``signature, doc_id``; of the equal sets in a task, one stands for all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.uint64)
        for batch in batches:
            for part in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
                items, bounds = shingle_sets(part.column(1))
                full = np.flatnonzero(np.diff(bounds))
                if not len(full):
                    continue
                hashes = np.add.reduceat(mix(items), bounds[:-1][full])
                fresh, at = np.unique(hashes, return_index=True)
                new = full[at[~np.isin(fresh, seen)]]
                seen = np.concatenate([seen, fresh])
                of, found = signatures(items, bounds, percent, common)
                sent = np.isin(of, new)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[sent].view(np.int64)), part.column(0).take(pa.array(of[sent]))],
                    ["signature", "doc_id"])

    return docs.mapInArrow(run, "signature long, doc_id long")


def _pairs_of_parts(part: str, parts: str):
    """Every pair of parts that a row of ``part`` takes part in, as ``i`` and ``j``."""
    return F.explode(F.transform(F.sequence(F.lit(0), F.col(parts) - 1), lambda p: F.struct(
        F.least(p, F.col(part)).alias("i"), F.greatest(p, F.col(part)).alias("j"))))


def _candidates(sharing: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` that connect all sets which share a signature and whose sketches allow a link.

    ``sharing`` holds ``sharers, n`` (a group of sets and its size), ``doc_id, n_shingles, sketch``.
    """
    parts = F.ceil(F.col("n") / _SKETCHES).cast("int")
    rows = sharing.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    rows = rows.withColumn("p", _pairs_of_parts("part", "parts")).select(
        "sharers", "p.i", "p.j", "doc_id", "n_shingles", "sketch")
    rows = rows.repartition("sharers", "i", "j").sortWithinPartitions("sharers", "i", "j")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[int, int] = {}  # what the task has connected already, by any signature

        def group(x: int) -> int:
            while groups.setdefault(x, x) != x:
                groups[x] = groups[groups[x]]
                x = groups[x]
            return x

        def connect(table: pa.Table) -> list[tuple[int, int]]:
            ids = table.column("doc_id").to_numpy()
            ids, at = np.unique(ids, return_index=True)
            of, found = np.array([group(x) for x in ids.tolist()], np.int64), []
            if (of == of[0]).all():
                return found
            sizes = table.column("n_shingles").to_numpy()[at]
            sketches = table.column("sketch").to_pylist()
            sketches = [np.frombuffer(sketches[i], np.uint8).astype(np.int16) for i in at.tolist()]
            levels = _levels(sizes)
            for level in np.unique(levels).tolist():
                # Linked sets are at most one level apart; then the finer sketch is folded to the coarser.
                rows = np.flatnonzero((levels == level) | (levels == level + 1))
                own = levels[rows] == level
                folded = np.array([sketches[i].reshape(1 << level, -1).sum(axis=1, dtype=np.int16) for i in rows.tolist()])
                for a in range(len(rows) - 1):
                    rest = np.flatnonzero((of[rows[a + 1:]] != of[rows[a]]) & (own[a] | own[a + 1:])) + a + 1
                    n, m = sizes[rows[rest]], sizes[rows[a]]
                    rest = rest[100 * np.minimum(n, m) >= percent * np.maximum(n, m)]
                    apart = np.abs(folded[rest] - folded[a]).sum(axis=1, dtype=np.int64)
                    near = (100 + percent) * apart <= (100 - percent) * (sizes[rows[rest]] + m)
                    for b in rows[rest[near]].tolist():
                        if of[b] != of[rows[a]]:
                            found.append((ids[rows[a]], ids[b]))
                            groups[int(of[b])] = int(of[rows[a]])
                            of[of == of[b]] = of[rows[a]]
            return found

        left = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([left, table]) if left else table
            keys = np.stack([table.column(k).to_numpy() for k in ("sharers", "i", "j")])
            ends = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            starts = np.concatenate([[0], ends])
            found = [pair for a, b in zip(starts, ends) if b > a + 1 for pair in connect(table.slice(a, b - a))]
            left = table.slice(starts[-1])
            yield _as_links(found)
        if left:
            yield _as_links(connect(left))

    return rows.mapInArrow(run, "a long, b long")


def _as_links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def link_sets(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray] | None,
              percent: int) -> list[tuple[int, int]]:
    """Links between sets that join all groups of linked ones; sets of ``right`` are numbered after ``left``'s.

    With ``right``, only links between the two sides are looked for.  A set is
    compared with all that it is not yet grouped with, so no link between
    groups is missed.
    """
    sides = [left] + ([right] if right else [])
    sizes = np.concatenate([np.diff(b) for _, b in sides])
    shift = len(left[1]) - 1 if right else 0
    vocabulary, coded = np.unique(np.concatenate([i for i, _ in sides]), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    group, links = np.arange(len(sizes)), []
    marks = np.zeros(len(vocabulary), np.int64)
    for a in range(len(left[1]) - 1):
        others = np.arange(shift or a + 1, len(sizes))
        others = others[(group[others] != group[a]) & (100 * np.minimum(sizes[others], sizes[a])
                                                       >= percent * np.maximum(sizes[others], sizes[a]))]
        if not len(others):
            continue
        own = coded[bounds[a]:bounds[a + 1]]
        marks[own] = 1
        n = sizes[others]
        begins = np.cumsum(n) - n
        at = np.repeat(bounds[others] - begins, n) + np.arange(n.sum())
        both = np.add.reduceat(marks[coded[at]], begins)
        marks[own] = 0
        for b in others[100 * both >= percent * (sizes[a] + n - both)].tolist():
            if group[b] != group[a]:
                links.append((a, b))
                group[group == group[b]] = group[a]
    return links


def _compare(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` in blocks of documents; ``members`` holds ``block, part, parts, doc_id, text``.

    Each pair of a block's parts is one group of bounded size.
    """
    rows = members.withColumn("p", _pairs_of_parts("part", "parts")).select(
        "block", "p.i", "p.j", "part", "doc_id", "text")

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        i, j = key[1].as_py(), key[2].as_py()
        table = table.sort_by("doc_id")
        part = table.column("part").to_numpy()
        order = np.argsort(part, kind="stable")
        table, part = table.take(pa.array(order)), part[order]
        ids = table.column("doc_id").to_numpy()
        first = int((part == i).sum())
        texts = table.column("text").combine_chunks()
        left = shingle_sets(texts.slice(0, first))
        found = link_sets(left, shingle_sets(texts.slice(first)) if i != j else None, percent)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return rows.groupBy("block", "i", "j").applyInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id`` (the smallest id reachable by links).

    A text of fewer than five words is one shingle; without words it has none
    and links with nothing.  A null text has no words.  Rows without ``doc_id``
    are left out; other columns are ignored.  ``percent`` may be 75 to 100:
    below that, sets fill too few cells for an exact join.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must lie between 75 and 100")
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = materialize(_describe(texts, percent), spark, "shingle_sets")
    common = np.zeros(_COUNTERS, np.int64)
    for row in described.where("doc_id is null").groupBy("counter").agg(F.sum("n").alias("n")).collect():
        common[row["counter"]] = row["n"]
    sets = described.where("doc_id is not null").select("doc_id", "n_shingles", "set_hash", "sketch")

    # Equal sets are linked through the smallest id that has them.
    first = F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id"))
    stands = materialize(with_smallest(sets, "set_hash", "doc_id", "first_id").select(
        "doc_id", "n_shingles", "sketch", first.alias("first_id")), spark, "equal_sets")

    sent = _send(texts, percent, common)
    # Near copies share many signatures; each group of sharers is looked at once.
    same = Window.partitionBy("signature")
    # Rows that occur twice cancel out of the first figure of a group's name, but not out of the others.
    name = F.xxhash64(F.bit_xor(F.xxhash64("doc_id")).over(same), F.min("doc_id").over(same), F.max("doc_id").over(same))
    sharing = sent.withColumns({"n": F.count("*").over(same), "sharers": name})
    sharing = sharing.where("n > 1").select("sharers", "n", "doc_id").distinct()
    sharing = sharing.join(stands, "doc_id").select(
        "sharers", "n", F.col("first_id").alias("doc_id"), "n_shingles", "sketch")
    documents = stands.count()
    blocks = components(_candidates(sharing, percent), documents)
    blocks = blocks.join(stands.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    sizes = blocks.groupBy("component").agg(F.ceil(F.greatest(
        F.sum("n_shingles") / _PART, F.count("*") / _SKETCHES)).cast("int").alias("parts"))
    members = blocks.join(sizes, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("block"), "parts",
        F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part"))
    links = _compare(members.join(texts, "doc_id"), percent)
    groups = components(links, documents)
    return stands.join(groups, stands["first_id"] == groups["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents that stay, with all their columns: of each group the one with the smallest ``doc_id``.

    Of rows that repeat both ``doc_id`` and text, one stays; different texts
    that share an id are compared under ids of their own.
    """
    docs = own_ids(docs.where("doc_id is not null"))
    kept = near_copies(docs, percent).where("doc_id = component_id").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, docs["doc_id"] == kept["_kept_id"], "left_semi").dropDuplicates(["doc_id"])
