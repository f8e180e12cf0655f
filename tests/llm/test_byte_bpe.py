"""Byte-level BPE against the tiktoken library, and back to the text."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from faultline.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

# Made up for the test.
ODD = ["", None, " ", "  \n", "\n\nx", "'", "'s", "x's", " 's", "''s", "s' 'll'lll 're've'x", "a\n's\t'm", "a  b　\nc .d\x85  ",
       "\x1c\x1d a", "3.14, 5!", "한국어. 中文,abc,中.", "x<|endoftext|>. y", "é.è,x÷.y×,z", "áb‍🙂🙂", "x" * 30_000,
       "!?" * 20_000, " " * 5_000, "word " * 20_000, "Ᲊ Ɤ'd"]


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("same", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(library):
    chosen = random.Random(1)
    texts = ODD + ["".join(chosen.choices("'stmdrevl 's  \n\tA1.é", k=chosen.randint(0, 9))) for _ in range(5000)]
    encoder = byte_bpe.byte_encoder(RANKS)
    ids, ends = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [library.encode_ordinary(x or "") for x in texts]
    assert encoder.decode(ids, ends).to_pylist() == [(x or "").encode() for x in texts]


def test_every_character_is_split_like_the_library(library):
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["a" + " 1".join(characters[i:i + 200]) for i in range(0, len(characters), 200)]
    ids, ends = byte_bpe.byte_encoder(RANKS).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [library.encode_ordinary(x) for x in texts]


@pytest.mark.parametrize("n", [0, 1, 2, 3, 1000])
def test_perfect_hash_gives_every_key_its_own_place(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64)
    assert sorted(byte_bpe.PerfectHash(keys).places(keys).tolist()) == list(range(n))


def test_documents_encode_and_decode(spark, library):
    rows = [(i, x, "clash") for i, x in enumerate(ODD)] + [(3, ODD[3], "clash"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, RANKS), RANKS).collect()
    want = [(i, library.encode_ordinary(x or ""), (x or "").encode()) for i, x, _ in rows]
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), bytes(r["decoded"])) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert all(r["n_tokens"] * 4 == len(r["ids"]) for r in found)
    assert byte_bpe.encode_documents(docs.limit(0), RANKS).count() == 0
