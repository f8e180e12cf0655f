"""Ids that tell documents apart, for tables joined from several sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.session import materialize


def own_ids(docs: DataFrame) -> DataFrame:
    """The same rows, where no two texts share a ``doc_id`` and none lacks one.

    Of the texts that share an id, one keeps it; the others, and texts without
    an id, get new ids above all that are there.  Rows that repeat both id and
    text still do so afterwards.  A null text is an empty one.
    """
    shared = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null")
    if shared.isEmpty():
        return docs
    text_hash = F.sha2(F.coalesce("text", F.lit("")), 256)
    texts = docs.select("doc_id", text_hash.alias("text_hash")).distinct()
    first = texts.where("doc_id is not null").groupBy("doc_id").agg(F.min("text_hash").alias("text_hash"))
    largest = docs.agg(F.coalesce(F.max("doc_id"), F.lit(0)).cast("long")).first()[0]
    renamed = texts.join(first, ["doc_id", "text_hash"], "left_anti").select(
        F.col("doc_id").alias("_old_id"), F.col("text_hash").alias("_text_hash"),
        (F.lit(largest) + 1 + F.monotonically_increasing_id()).alias("_new_id"))
    renamed = materialize(renamed, docs.sparkSession, "new_ids")
    found = docs.join(renamed, docs["doc_id"].eqNullSafe(renamed["_old_id"]) & (text_hash == renamed["_text_hash"]), "left")
    return found.withColumn("doc_id", F.coalesce("_new_id", "doc_id")).select(docs.columns)
