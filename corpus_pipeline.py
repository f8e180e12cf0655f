"""The corpus pipeline: from raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from faultline.llm import exact_dedup, jobs, pooled_model, shingle_join
from faultline.llm.document_ids import own_ids
from faultline.session import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier predicts to be good stay."""
    return pooled_model.keep_documents(docs, jobs.quality_model(spark, data_dir).accepts)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised with enough confidence stay."""
    return pooled_model.keep_documents(docs, jobs.language_model(spark, data_dir).accepts)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text stays; documents without an id get one."""
    return exact_dedup.drop_copies(own_ids(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return shingle_join.drop_near_copies(own_ids(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every remaining document piece in sequences of 2,048 tokens."""
    return jobs.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_texts),
    ("language ID", keep_known_languages),
    ("exact dedup", remove_exact_copies),
    ("n-gram Jaccard join", remove_near_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), spark, "_".join(name.lower().split()))
    return docs
