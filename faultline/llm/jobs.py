"""Runnable corpus jobs: each takes a session and the folder holding the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import (
    byte_bpe,
    exact_dedup,
    hard_negatives,
    language_id,
    licenses,
    packing,
    pooled_model,
    quality,
    sentencepiece_codec,
    shingle_join,
    token_files,
    vector_codes,
)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document kept for its text."""
    return exact_dedup.copy_groups(_table(spark, data_dir, "documents"))


def token_files_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie in the token files of the corpus."""
    return token_files.token_file_index(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=2)


def pack_documents(docs: DataFrame) -> DataFrame:
    """The place of every piece of ``docs`` in sequences of 2,048 tokens."""
    return packing.packed_pieces(docs, _tokenizer("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document piece in sequences of 2,048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def _fold(parts: int):
    """Folds of documents by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def language_model(spark: SparkSession, data_dir: str) -> language_id.LanguageModel:
    """Learned from the languages recorded for two thirds of the documents."""
    docs = _table(spark, data_dir, "documents")
    labels = docs.where(_fold(3) != 1).select("doc_id", F.col("lang").alias("label"))
    return language_id.train(docs, labels)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, and whether it was kept out of training."""
    model = language_model(spark, data_dir)
    found = pooled_model.score_documents(_table(spark, data_dir, "documents"), model.score,
                                         "lang_pred string, score double, accepted boolean")
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Learned from three quarters of the quality labels."""
    labels = _table(spark, data_dir, "labels").where(_fold(4) != 2)
    return quality.train(_table(spark, data_dir, "documents"), labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether its label was kept out of training."""
    model = quality_model(spark, data_dir)
    found = pooled_model.score_documents(_table(spark, data_dir, "documents"), model.score,
                                         "score double, predicted int")
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: word 5-shingles with a Jaccard similarity of at least 0.8."""
    return shingle_join.near_copies(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def sentencepiece_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and checksum of every document's SentencePiece ids, and whether they decode to the text."""
    found = sentencepiece_codec.encode_documents(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))
    return found.select("doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"), "round_trip")


def byte_bpe_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digest of every document's byte-level BPE ids, and the digest of the text decoded from them."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(_table(spark, data_dir, "documents"), ranks), ranks)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-byte code of every embedding and its error."""
    return vector_codes.compress(_table(spark, data_dir, "embeddings"))
