"""SentencePiece encoding and decoding with an Aho-Corasick automaton and a single Viterbi pass.

At each position the automaton gives all pieces that end there, and the best way
to get there is kept.  In a unigram model that is the way with the highest sum of
scores.  In a byte-pair model a piece may follow another only if merging the two
gives just these two again; one way to each position meets that, and it is the
one that merging by rank finds.  So both kinds give the ids of the library.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.word_encoder import PieceEncoder, text_buffer

_SPACE = "▁"
_ROWS = 1000  # documents encoded at a time


class SentencePieceCodec(PieceEncoder):
    """Encodes and decodes with the pieces of a model file that keeps texts as they are and falls back to bytes."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        super().__init__()
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(SentencePieceProcessor(model_file=path).serialized_model_proto())
        self._merges = model.trainer_spec.model_type == model.trainer_spec.BPE
        self._score, self._id, self._bytes, self._text = {}, {}, {}, []
        self._automaton = ahocorasick.Automaton()
        for i, piece in enumerate(model.pieces):
            if piece.type == piece.BYTE:
                value = int(piece.piece[1:-1], 16)
                self._bytes[value] = i
                self._text.append(bytes([value]))
                continue
            self._text.append(piece.piece.replace(_SPACE, " ").encode() if piece.type == piece.NORMAL else b"")
            if piece.type == piece.NORMAL:
                self._score[piece.piece], self._id[piece.piece] = piece.score, i
                self._automaton.add_word(piece.piece, (len(piece.piece), piece.piece, piece.score))
        self._automaton.make_automaton()
        self._follows = lru_cache(maxsize=1_000_000)(self._merge_apart)

    def _merge_apart(self, before: str, piece: str) -> bool:
        """Whether merging the two pieces' characters by rank gives these pieces."""
        parts = list(before + piece)
        while len(parts) > 1:
            joined = [self._score.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in joined if s is not None), default=None)
            if best is None:
                break
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts == ([before, piece] if before else [piece])

    def _encode_piece(self, text: str) -> list[int]:
        text = text.replace(" ", _SPACE)
        best = [0.0] + [None] * len(text)  # the best score of a way to each position
        last = [""] * (len(text) + 1)  # and its last piece
        ends: list[list] = [[] for _ in range(len(text))]
        for end, match in self._automaton.iter(text):
            ends[end].append(match)
        for end, matches in enumerate(ends, 1):
            for size, piece, score in matches:
                start = end - size
                if self._merges:
                    if best[end] is None and self._follows(last[start], piece):
                        best[end], last[end] = 0.0, piece
                elif best[end] is None or best[start] + score > best[end]:
                    best[end], last[end] = best[start] + score, piece
            if best[end] is None:  # a character outside the vocabulary
                best[end], last[end] = best[end - 1] - 1e6, text[end - 1]
        ids, end = [], len(text)
        while end:
            piece = last[end]
            ids += [self._id[piece]] if piece in self._id else [self._bytes[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return ids[::-1]

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._encode_piece(piece) for piece in pieces]
        return np.array([i for x in ids for i in x], np.uint32), np.array([len(x) for x in ids], np.int64)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with the space that the model puts in front of a text that is not empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
        return self.encode(pc.if_else(pc.equal(texts, ""), texts, spaced))

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of ids."""
        return b"".join(map(self._text.__getitem__, ids.tolist()))[1:]


@lru_cache(maxsize=1)
def codec(path: str) -> SentencePieceCodec:
    """The codec of ``path``, kept by the Python worker for its next task."""
    return SentencePieceCodec(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` (little-endian unsigned 32-bit), ``round_trip``: whether decoding gives the text again.

    A null text is empty and has no ids.  The block character that the model
    uses for spaces is read back as a space, so a text with it does not come back.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp = codec(model)
        for batch in batches:
            for rows in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
                ids, ends = sp.encode_texts(rows.column(1))
                data, offsets = text_buffer(rows.column(1))
                same = [sp.decode(ids[a:b]) == data[c:d].tobytes()
                        for a, b, c, d in zip(ends, ends[1:], offsets, offsets[1:])]
                packed = pa.Array.from_buffers(pa.binary(), rows.num_rows, [
                    None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.diff(ends)), packed, pa.array(same)],
                                                 ["doc_id", "n_tokens", "ids", "round_trip"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, round_trip boolean")
