"""Token ids of whole texts from a ``tokenizers`` file, encoding each distinct word once.

The supported vocabularies split a text before merging, and never across the
start of a run of white space, nor between a letter and a punctuation mark.  So
texts are cut there, each distinct piece is encoded by the library once, and the
ids are put together from that store.  On prose this takes a fraction of the
time of encoding every text anew.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NEW = 10_000  # new pieces encoded at a time; the library's results take many times the room of their ids
_MARKS = np.zeros(256, bool)
_MARKS[list(b".,;:!?")] = True


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its n + 1 offsets into them; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _white_space_starts(data: np.ndarray, kinds: tuple[int, ...] = (32,)) -> np.ndarray:
    """Places of ``kinds`` (ASCII codes of white space) that start a run of white space.

    Wide white space in front of them is looked for by its UTF-8 bytes;
    where in doubt there is no cut, which only makes a piece longer.
    """
    at = np.flatnonzero(np.isin(data, kinds))
    at = at[at > 2]
    one, two, three = data[at - 1], data[at - 2], data[at - 3]
    space = (one == 32) | ((one >= 9) & (one <= 13)) | ((two == 0xC2) & ((one == 0x85) | (one == 0xA0)))
    wide = (three >= 0xE1) & (three <= 0xE3) & (two >= 0x80) & (one >= 0x80)
    return at[~(space | wide)]


def _punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    """Places of common punctuation marks that follow a letter from a to z or one of Latin-1."""
    at = np.flatnonzero(_MARKS[data])
    at = at[at > 2]
    one, two = data[at - 1], data[at - 2]
    ascii_letter = (one < 128) & ((one | 32) >= 97) & ((one | 32) <= 122)
    latin_letter = (two == 0xC3) & (one != 0x97) & (one != 0xB7)  # but for the signs of times and divided by
    return at[ascii_letter | latin_letter]


class PieceEncoder:
    """Encodes texts to ids, keeping the ids of distinct pieces between calls.

    The pieces kept are those of the last ``max_pieces`` to twice as many that
    were looked up: what is not met again while ``max_pieces`` others are is
    dropped, so frequent words stay and chance strings go.  A look-up costs
    the same however many pieces are known.

    Subclasses say how new pieces are encoded.
    """

    def __init__(self, max_pieces: int = 150_000):
        self._max_pieces = max_pieces
        self._recent: dict[bytes, bytes] = {}
        self._earlier: dict[bytes, bytes] = {}

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Places in UTF-8 bytes that no id spans."""
        return _white_space_starts(data)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``pieces`` in order, and how many each has."""
        raise NotImplementedError

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of distinct ``pieces`` as little-endian 32-bit integers."""
        if len(self._recent) >= self._max_pieces:
            self._recent, self._earlier = {}, self._recent
        others = [x for x in pieces if x not in self._recent]
        new = [x for x in others if x not in self._earlier]
        self._recent.update([(x, self._earlier[x]) for x in others if x in self._earlier])
        for part in (new[i:i + _NEW] for i in range(0, len(new), _NEW)):
            ids, counts = self.encode_pieces([x.decode() for x in part])
            data, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
            self._recent.update(zip(part, [data[i:j] for i, j in zip([0, *ends], ends)]))
        return list(map(self._recent.__getitem__, pieces))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column in order, and the n + 1 places where its texts begin and end among them."""
        data, offsets = text_buffer(column)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[self.cuts(data)] = cut[offsets] = True
        starts = np.flatnonzero(cut)  # the last one closes the last piece
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1,
                                       [None, pa.py_buffer(starts), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        found = self._look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        known = np.frombuffer(b"".join(found), "<u4")
        stops = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4)])
        where = coded.indices.to_numpy()
        begins = stops[where]
        lengths = stops[where + 1] - begins
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = known[np.repeat(begins - ends[:-1], lengths) + np.arange(ends[-1])]
        # The look-up's tables are large and short-lived; a worker that kept them would crowd its executor.
        pa.default_memory_pool().release_unused()
        return ids, ends[np.searchsorted(starts, offsets)]


class WordEncoder(PieceEncoder):
    """The ids of a ``tokenizers`` file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # Spark runs a task on every core already; the library's own threads would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    def cuts(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([_white_space_starts(data, (10, 32)), _punctuation_after_letters(data)])

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Pieces that begin with white space and end without it can be encoded side by side, a hundred in one text.
        joined = [i for i, x in enumerate(pieces) if x[0] in " \n" and not x[-1].isspace()]
        others = sorted(set(range(len(pieces))).difference(joined))
        groups = [joined[i:i + 100] for i in range(0, len(joined), 100)]
        texts = ["".join(pieces[i] for i in group) for group in groups]
        encoded = self._tokenizer.encode_batch(texts, add_special_tokens=False)
        alone = self._tokenizer.encode_batch_fast([pieces[i] for i in others], add_special_tokens=False)
        begins = np.cumsum([0] + [len(pieces[i]) for i in joined])
        shifts = np.repeat(np.cumsum([0] + [len(x) for x in texts])[:-1], [len(e.ids) for e in encoded])
        at = np.array([start for e in encoded for start, _ in e.offsets], np.int64) + shifts.astype(np.int64)
        of = np.array(joined, np.int64)[np.searchsorted(begins, at, "right") - 1]
        piece_of = np.concatenate([of, np.repeat(others, [len(e.ids) for e in alone])])
        ids = np.array([i for e in encoded + alone for i in e.ids], np.uint32)
        piece_of = piece_of.astype(np.int64)
        return ids[np.argsort(piece_of, kind="stable")], np.bincount(piece_of, minlength=len(pieces))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of ``path``, kept by the Python worker for its next task."""
    return WordEncoder(path)
