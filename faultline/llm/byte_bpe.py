"""Byte-level BPE: ids of whole texts from a file of ranks, and the texts back from the ids.

A text is split into pre-tokens (words with the space before them, numbers,
punctuation, white space).  Each distinct one is looked up in two tiers:

* a minimal perfect hash of the vocabulary, one table without empty slots,
  gives the id of a pre-token that is a token itself, many at a time;
* any other one is merged: its bytes are linked to their neighbours, and a heap
  gives the neighbours with the lowest rank until none can be joined.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.text_hashing import mix, run_hashes
from faultline.llm.word_encoder import text_buffer

_ROWS = 500  # documents encoded at a time
_TRIES = 32  # displacements tried at a time
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


class PerfectHash:
    """Gives each of n distinct 64-bit keys a place of its own from 0 to n - 1.

    Keys are dealt to buckets.  A bucket of several keys has a displacement
    that sends them all to free places, found by trying, largest buckets first.
    A bucket of one key names its place.  Other keys get places as well.
    """

    def __init__(self, keys: np.ndarray):
        self._n = np.uint64(max(len(keys), 1))
        self._buckets = np.uint64(len(keys) // 2 + 1)
        of = (keys % self._buckets).astype(np.int64)
        order = np.argsort(of, kind="stable")
        sizes = np.bincount(of, minlength=int(self._buckets))
        ends = np.cumsum(sizes)
        self._displaced = np.zeros(int(self._buckets), np.int64)
        free = np.ones(int(self._n), bool)
        for bucket in np.argsort(-sizes, kind="stable").tolist():
            own = keys[order[ends[bucket] - sizes[bucket]:ends[bucket]]]
            if len(own) < 2:
                break
            first = 1
            while not self._displaced[bucket]:
                tries = np.arange(first, first + _TRIES)
                places = self._places(own[None, :], tries[:, None])
                distinct = np.sort(places, axis=1)
                fits = free[places].all(axis=1) & (distinct[:, 1:] != distinct[:, :-1]).all(axis=1)
                if fits.any():
                    at = int(fits.argmax())
                    self._displaced[bucket] = first + at
                    free[places[at]] = False
                first += _TRIES
        alone = np.flatnonzero(sizes == 1)
        self._displaced[alone] = -1 - np.flatnonzero(free)[:len(alone)]

    def _places(self, keys: np.ndarray, displaced: np.ndarray) -> np.ndarray:
        return (mix(keys ^ (displaced.astype(np.uint64) << np.uint64(20))) % self._n).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key."""
        displaced = self._displaced[(keys % self._buckets).astype(np.int64)]
        return np.where(displaced < 0, -1 - displaced, self._places(keys, displaced))


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """The kind of each code point: letter, number, white space or other."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([i]): i for i in range(256)}
    # The library's own Unicode tables, which may be of another version than Python's.
    for kind, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}")):
        finder = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = finder.decode_bytes(finder.encode_ordinary(everything)).decode()
        kinds[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    kinds[_WHITE_SPACE] = _SPACE
    return kinds


def pre_tokens(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places in UTF-8 bytes where pre-tokens begin, and the end of the last; ``offsets`` are the n + 1 bounds of texts.

    These are the matches of the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+|
    ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``, found by comparing the kinds
    of neighbouring characters.
    """
    if not len(data):
        return np.zeros(1, np.int64)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    bytes_at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    kinds = _character_kinds()[codes]
    n = len(codes)
    edge = np.zeros(n + 3, bool)  # where texts begin; what lies beyond the last text belongs to none
    edge[np.searchsorted(bytes_at, offsets)] = edge[n:] = True
    begins = edge[:n].copy()
    begins[1:] |= kinds[1:] != kinds[:-1]
    starts = np.append(begins, True)

    # The last character of white space in front of a word stands apart; a space joins the word.
    runs = np.flatnonzero(begins)
    ends = np.append(runs[1:], n)
    before_word = ends[(kinds[runs] == _SPACE) & ~edge[ends]]
    starts[before_word - 1] = True
    starts[before_word[codes[before_word - 1] == 32]] = False

    # 's, 't, 'm, 'd, 're, 've and 'll stand apart, unless a space or other punctuation is in front.
    marks = np.flatnonzero((codes == 39) & begins & starts[:-1])
    following = np.append(codes, [0, 0, 0])
    one = np.where(edge[marks + 1], 0, following[marks + 1])
    two = np.where(edge[marks + 1] | edge[marks + 2], 0, following[marks + 2])
    short = np.isin(one, [ord(x) for x in "stmd"])
    long = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l")))
    starts[marks[short | long] + 1] = False
    starts[marks[short] + 2] = True
    starts[marks[long] + 3] = True
    return bytes_at[starts]


class ByteEncoder:
    """Ids by the ranks in ``path``: lines of a token in base64 and its rank, which is its id."""

    def __init__(self, path: str, kept_merges: int = 200_000):
        with open(path, "rb") as lines:
            self._ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = list(self._ranks)
        hashes = self._hashes(pa.array(tokens, pa.large_binary()))
        if len(np.unique(hashes)) < len(tokens):
            raise ValueError("two tokens have the same hash")
        self._table = PerfectHash(hashes)
        placed = np.argsort(self._table.places(hashes))
        self._tokens = pa.array([tokens[i] for i in placed.tolist()], pa.large_binary())
        self._token_ids = np.fromiter(self._ranks.values(), np.int64, len(tokens))[placed]
        ordered = dict(zip(self._ranks.values(), tokens))
        self._by_id = pa.array([ordered.get(i) for i in range(max(ordered, default=-1) + 1)], pa.large_binary())
        self._merged = lru_cache(maxsize=kept_merges)(self.merge)

    @staticmethod
    def _hashes(strings: pa.Array) -> np.ndarray:
        offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset:strings.offset + len(strings) + 1]
        data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)
        return run_hashes(data, offsets[:-1], np.diff(offsets))

    def merge(self, piece: bytes) -> bytes:
        """The ids of a pre-token as little-endian 32-bit integers, by joining its bytes."""
        ranks, n = self._ranks, len(piece)
        following, before = list(range(1, n + 2)), list(range(-1, n))
        heap = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, left, end = heapq.heappop(heap)
            right = following[left]
            # Passed over when either part has been joined to another one since.
            if right >= n or right < 0 or following[right] != end:
                continue
            following[left], following[right] = end, -1
            before[end] = left
            if end < n and (joined := piece[left:following[end]]) in ranks:
                heapq.heappush(heap, (ranks[joined], left, following[end]))
            if left and (joined := piece[before[left]:end]) in ranks:
                heapq.heappush(heap, (ranks[joined], before[left], end))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at:following[at]]])
            at = following[at]
        return np.array(ids, "<u4").tobytes()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column in order, and the n + 1 places where its texts begin and end among them."""
        data, offsets = text_buffer(column)
        starts = pre_tokens(data, offsets)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1,
                                       [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary
        if not len(distinct):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        place = self._table.places(self._hashes(distinct))
        there = pc.equal(self._tokens.take(pa.array(place)), distinct).to_numpy(zero_copy_only=False)
        others = distinct.filter(pa.array(~there)).to_numpy(zero_copy_only=False).tolist()
        merged = list(map(self._merged, others))
        # Ids of the distinct pre-tokens: first those of the vocabulary, then the merged ones.
        counts, begins = np.ones(len(distinct), np.int64), np.empty(len(distinct), np.int64)
        counts[~there] = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        begins[there] = np.arange(there.sum())
        begins[~there] = there.sum() + np.cumsum(counts[~there]) - counts[~there]
        known = np.concatenate([self._token_ids[place[there]].astype(np.uint32), np.frombuffer(b"".join(merged), "<u4")])
        which = pieces.indices.to_numpy()
        lengths = counts[which]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = known[np.repeat(begins[which] - ends[:-1], lengths) + np.arange(ends[-1])]
        pa.default_memory_pool().release_unused()  # else workers keep the look-up's memory and crowd their executor
        return ids, ends[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The bytes of texts from their ids, which lie between ``ends``."""
        tokens = self._by_id.take(pa.array(ids))
        if tokens.null_count:
            raise ValueError("an id has no token")
        offsets = np.frombuffer(tokens.buffers()[1], np.int64)[:len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(offsets[ends]), tokens.buffers()[2]])


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """The encoder of ``path``, kept by the Python worker for its next task."""
    return ByteEncoder(path)


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` (little-endian unsigned 32-bit) of each row's whole text; a null text is empty.

    Repeated rows are all returned, rows without ``doc_id`` too.  Other columns
    are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(ranks).encode
        for batch in batches:
            for rows in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
                ids, ends = encode(rows.column(1))
                data = pa.Array.from_buffers(pa.binary(), rows.num_rows,
                                             [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.diff(ends)), data],
                                                 ["doc_id", "n_tokens", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (``doc_id, n_tokens, ids``) with the UTF-8 bytes of each text as ``decoded``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = byte_encoder(ranks).decode
        for batch in batches:
            for rows in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
                ends = np.concatenate([[0], np.cumsum(rows.column("n_tokens").to_numpy())])
                ids = np.frombuffer(b"".join(rows.column("ids").to_pylist()), "<u4")
                yield pa.RecordBatch.from_arrays([*rows.columns, decode(ids, ends).cast(pa.binary())],
                                                 [*rows.schema.names, "decoded"])

    columns = encoded.select("doc_id", "n_tokens", "ids")
    return columns.mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")
