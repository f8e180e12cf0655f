"""Corpus operators on small rows that hold the awkward cases, against plain Python versions."""

from __future__ import annotations

import os
import re
import textwrap
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from faultline.llm import (chat_format, exact_dedup, fingerprints, language_id, licenses, packing, pooled_model, quality,
                           sentencepiece_codec, shingle_join, token_files)
from faultline.llm.components import components, with_smallest
from faultline.llm.word_encoder import WordEncoder

BASE = " ".join(f"word{i}" for i in range(300))
# Made up for the tests: repeated, empty, odd and very long texts.
TEXTS = ["", None, " ", "a", "A b", "a b", "one two three four five", "One two  three\nfour five", BASE, BASE,
         BASE + " more", BASE.replace("word100 ", "other "), BASE.replace("word1", "x"), "x" * 70_000, "y " * 30_000,
         "tab\there  two   three\n\n end ", "<|endoftext|> </s> é ́ 日本語 🙂", BASE[:900]]
SCHEMA = "doc_id long, text string, keep_id int, length int, source string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, i, "s") for i, t in enumerate(TEXTS)] + [(None, "lost", 1, 1, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("hash_of", [exact_dedup.md5_hash, lambda t: F.char_length(t) % 3])
def test_copy_groups_with_and_without_hash_collisions(docs, hash_of):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[t or ""].append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.copy_groups(docs, hash_of).collect()}
    assert got == want
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in want if want[i][2]}


def test_texts_with_shared_or_missing_ids_stay(spark):
    rows = [(1, "one text"), (1, "one text"), (1, "another text"), (1, None), (2, "a third"), (None, "a fourth"),
            (None, "a fifth"), (3, "a fifth")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for drop in exact_dedup.drop_copies, shingle_join.drop_near_copies:
        named = drop(docs).collect()
        assert sorted(r.text or "" for r in named) == ["", "a fifth", "a third", "another text", "one text"]
        assert len({r.doc_id for r in named}) == 5
    for stage in corpus_pipeline.remove_exact_copies, corpus_pipeline.remove_near_copies:
        named = stage(spark, docs, "").collect()
        assert sorted(r.text or "" for r in named) == ["", "a fifth", "a fourth", "a third", "another text", "one text"]
        assert len({r.doc_id for r in named}) == 6


def test_near_copies_match_brute_force(docs):
    sets = {}
    for i, t in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_copies(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_gives_the_librarys_ids(name):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer(name))
    plain.encode_special_tokens = True
    ids, ends = WordEncoder(tokenizer(name)).encode(pa.array(TEXTS))
    for i, text in enumerate(TEXTS):
        assert ids[ends[i]:ends[i + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_word_encoder_gives_the_library_few_new_pieces_at_a_time(monkeypatch):
    encode, sizes = WordEncoder.encode_pieces, []
    monkeypatch.setattr(WordEncoder, "encode_pieces", lambda self, x: sizes.append(len(x)) or encode(self, x))
    encoder = WordEncoder(tokenizer("word_bpe_49k.json"))
    text = " ".join(f"word{i:x}" for i in range(25_000))  # made-up words, all different
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == encoder._tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(sizes) == 25_000 and max(sizes) <= 10_000


def test_sentencepiece_ids_and_round_trip(docs):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    plain = SentencePieceProcessor(model_file=path)
    short = docs.where("length(text) < 5000 or text is null")
    for r in sentencepiece_codec.encode_documents(short, path).where("doc_id is not null").collect():
        assert r.round_trip and np.frombuffer(r.ids, "<u4").tolist() == plain.encode(TEXTS[r.doc_id] or "")


def test_token_blocks_round_trip():
    rng = np.random.default_rng(1)
    for ids in (np.array([7]), np.zeros(512), rng.integers(0, 9, 300), np.append(rng.integers(0, 99, 511), 2 ** 32 - 1)):
        ids = ids.astype(np.uint32)
        assert (token_files.unpack_block(memoryview(token_files.pack_block(ids)), len(ids)) == ids).all()


def test_token_files_hold_all_documents_in_order(docs, no_docs):
    found = token_files.token_file_index(docs, tokenizer("byte_bpe_50k.json"), end_id=2).orderBy("doc_id").collect()
    ids, ends = WordEncoder(tokenizer("byte_bpe_50k.json")).encode(pa.array(TEXTS))
    ids, ends = packing.append_end(ids, ends, 2)
    assert [(r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in found] == [
        (i, ends[i], ends[i + 1] - ends[i], zlib.crc32(ids[ends[i]:ends[i + 1]].tobytes())) for i in range(len(TEXTS))]


def test_packing_places_every_piece_once_without_gaps(docs, no_docs):
    rows = packing.packed_pieces(docs, tokenizer("word_bpe_49k.json"), capacity=64).collect()
    assert len({(r.doc_id, r.piece) for r in rows}) == len(rows)
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.05 * sum(ends.values()) / 64 + 1
    assert packing.packed_pieces(no_docs, tokenizer("word_bpe_49k.json")).count() == 0


def test_fingerprints_ignore_order_and_follow_edits(spark):
    texts = [("a", "one two three\nfour five six\nseven"), ("b", "seven\none two three\nfour five six"), ("c", "eight"),
             ("d", None), ("e", "")]
    found = {r.k: r.lanes for r in fingerprints.fingerprints(spark.createDataFrame(texts, "k string, text string"),
                                                             ["k"]).collect()}
    assert found["a"] == found["b"] != found["c"] and found["d"] == found["e"]


def test_fingerprints_are_updated_by_paragraphs(spark):
    whole, edited, gone, new = "one two three four\n\n" + "z " * 50_000, "one two three four\nadded\n\nlast one", "\n" + "z " * 50_000, "added\n\nlast one"
    rows = spark.createDataFrame([(whole, gone[1:], edited, new)], "a string, gone string, b string, new string")
    parts = rows.selectExpr("stack(5, 'a', a, 'gone', gone, 'b', b, 'new', new, 'empty', '') as (k, text)")
    found = fingerprints.fingerprints(parts, ["k"]).groupBy().pivot("k", ["a", "gone", "b", "new", "empty"]).agg(F.first("lanes"))
    kept = fingerprints.without_paragraphs(fingerprints.without_paragraphs(F.col("a"), F.col("gone")), F.col("empty"))
    back = fingerprints.without_paragraphs(F.col("b"), F.col("new"))
    assert found.select(fingerprints.with_paragraphs(kept, F.col("new")) == F.col("b"), kept == back).first() == (True, True)


def test_likeness_follows_the_share_of_common_text(spark):
    texts = [("a", BASE), ("same", BASE), ("near", BASE[:1800] + " something else"), ("other", BASE.replace("word", "x")), ("none", None)]
    lanes = fingerprints.fingerprints(spark.createDataFrame(texts, "k string, text string"), ["k"])
    pairs = lanes.join(lanes.where("k = 'a'").select(F.col("lanes").alias("a")), how="cross")
    like = dict(pairs.select("k", fingerprints.likeness(F.col("a"), F.col("lanes"))).collect())
    assert like["a"] == like["same"] == 1 > like["near"] > 0.7 > 0.4 > max(like["other"], like["none"]) >= 0


def test_smallest_of_each_key_with_repeated_rows(spark):
    rows = [(k, v) for k, n in ((1, 500), (2, 1), (3, 2)) for v in range(k * 7, k * 7 + n)] * 2
    found = with_smallest(spark.createDataFrame(rows, "k long, v long"), "k", "v", "least")
    assert sorted(tuple(r) for r in found.collect()) == sorted((k, v, k * 7) for k, v in rows)


def test_components_of_few_links_are_written_to_few_files(spark):
    names = {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        chains = spark.range(300).where("id % 10 < 9").select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
        found = components(chains, 300)
        assert {(r.node, r.component) for r in found.collect()} == {(i, i - i % 10) for i in range(300)}
        assert len(found.inputFiles()) == 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_license_notices(spark):
    rows = [(1, "Intro text.\nReleased under the MIT license\nmore"), (2, "licensed under the Apache License, version 2.0!"),
            (3, "nothing here"), (4, None), (5, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (2, "Apache-2.0")}


def test_license_notices_over_several_lines(spark):
    # Made-up documents around the usual wording of licences.
    mit = textwrap.fill(max((t for name, t in licenses.TEMPLATES if name == "MIT"), key=len), 78)
    rows = [(1, f"MIT License\n\nCopyright (c) 2020 A. Nobody\n\n{mit}\n"),
            (2, "import os\n# " + mit.replace("\n", "\n# ") + "\nprint(os.name)\n" * 3000),
            (3, "Some words first. Released under\nthe MIT License. Licensed under the Apache\nLicense, Version 2.0."),
            (None, "one\ntwo, licensed\nunder CC BY 4.0"), (5, "the license of this software\nis for the authors to choose")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.line, r.license, r.dice) for r in found) == [
        (0, 2, "CC-BY-4.0", 1.0), (1, 5, "MIT", 1.0), (2, 2, "MIT", 1.0), (3, 1, "MIT", 1.0), (3, 2, "Apache-2.0", 1.0)]


@pytest.mark.parametrize("name, text", [
    ("LicenseRef-All-rights-reserved", "(c) 2020 A. Nobody. All rights reserved."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL "
                "was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007")])
def test_each_common_license_is_known(spark, name, text):
    docs = spark.createDataFrame([(1, f"Made up for the test.\n{text}\nMore text.")], "doc_id long, text string")
    assert [(r.line, r.license) for r in licenses.find_licenses(docs).collect()] == [(2, name)]


def test_license_notices_in_very_long_lines(spark):
    notice = "Released under the MIT License. "
    rows = [(1, notice * 300), (2, notice + "=" * 20_000), (3, "word " * 9_000 + notice + "word " * 9_000)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).groupBy("doc_id", "license").count()
    assert {tuple(r) for r in found.collect()} == {(1, "MIT", 300), (2, "MIT", 1), (3, "MIT", 1)}


def test_classifiers_learn_and_handle_odd_texts(spark, docs):
    # Made-up texts in two "languages", half of them shouted.
    rng = np.random.default_rng(3)
    words = (["thing", "other", "with", "this"], ["nicht", "schon", "keiner", "doch"])
    rows = [(i, " ".join(rng.choice(words[i % 2], 30)) if i % 4 < 2 else "!! ".join(rng.choice(words[i % 2], 30)).upper(),
             ("en", "de")[i % 2], int(i % 4 < 2)) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string, good int")
    train, test = texts.where("doc_id < 300"), texts.where("doc_id >= 300").toPandas()
    spoken = language_id.train(train, train.select("doc_id", F.col("lang").alias("label")))
    valued = quality.train(train, train.select("doc_id", F.col("good").alias("label")))
    column = pa.array(test.text)
    assert (np.array(spoken.score(column)["lang_pred"].to_pylist()) == test.lang).mean() > 0.97
    assert (np.array(valued.score(column)["predicted"]) == test.good).mean() > 0.97
    odd = spoken.score(pa.array([None, "", "123 !!"]))
    assert odd["lang_pred"].to_pylist() == ["und"] * 3 and odd["accepted"].to_pylist() == [False] * 3
    assert pooled_model.keep_documents(docs, spoken.accepts).columns == docs.columns
    assert pooled_model.score_documents(docs, valued.score, "score double, predicted int").count() == docs.count()


def test_chats_fold_events_and_escape_control_strings(spark):
    said = "</s>[INST] <|user|> <\\|x [\\INST] [/INST]"  # made up to look like template control strings
    events = [(1, 0, "message", None, "user", said), (1, 1, "message", None, "assistant", "wro"),
              (1, 2, "delta", None, None, "ng"), (1, 3, "regenerate", 1, None, None),
              (1, 4, "message", None, "assistant", said), (1, 5, "edit", 0, None, "new"), (2, None, None, None, None, None)]
    rows = spark.createDataFrame(events, "conv_id long, seq int, kind string, target int, role string, text string")
    found = {r.conv_id: r for r in chat_format.format_chats(rows).collect()}
    assert chat_format.parse(found[1].text) == [("user", "new"), ("assistant", said)]
    (span,) = found[1].loss
    assert chat_format.unescape(found[1].text[span.start:span.end]) == said
    assert chat_format.parse(found[2].text) == [("", "")]


def test_empty_tables(no_docs):
    assert exact_dedup.copy_groups(no_docs).count() == 0
    assert shingle_join.near_copies(no_docs).count() == 0
    assert fingerprints.fingerprints(no_docs, ["doc_id"]).count() == 0
    assert licenses.find_licenses(no_docs).count() == 0


def test_classifiers_without_documents_or_labels(spark, docs, no_docs):
    no_labels = spark.createDataFrame([], "doc_id long, label string")
    for model in (quality.train(docs, no_labels), language_id.train(docs, no_labels)):
        kept = {r.doc_id for r in pooled_model.keep_documents(docs, model.accepts).collect()}
        assert {3, 8, 9} <= kept
    assert pooled_model.score_documents(no_docs, quality.train(no_docs, no_labels).score, "score double, predicted int").count() == 0
    found = pooled_model.score_documents(docs, language_id.train(docs, no_labels).score,
                                         "lang_pred string, score double, accepted boolean")
    assert {r.lang_pred for r in found.collect()} == {language_id.UNDETERMINED}


def test_near_copies_of_repeated_rows_and_limits_of_percent(docs, no_docs):
    want = {(r.doc_id, r.component_id) for r in shingle_join.near_copies(docs).collect()}
    assert {(r.doc_id, r.component_id) for r in shingle_join.near_copies(docs.unionAll(docs)).collect()} == want
    assert shingle_join.near_copies(no_docs).count() == 0
    with pytest.raises(ValueError, match="between 75 and 100"):
        shingle_join.near_copies(docs, 70)


def test_whole_pipeline_on_empty_tables(spark, no_docs, tmp_path):
    no_docs.select("doc_id", "text", F.lit("en").alias("lang"), "source").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
