"""Exact deduplication: groups of documents with identical texts.

Documents are grouped by the 128-bit MD5 hash of their text together with the
text itself, so bytes are compared inside every hash group and a collision
cannot merge different texts.  Grouping is pre-aggregated in each map task,
so a text that fills a third of the table is shuffled once per task.  Only
ids and hashes are joined back to the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.document_ids import own_ids
from faultline.session import materialize


def md5_hash(text: Column) -> Column:
    """128-bit hash of a text's UTF-8 bytes."""
    return F.unhex(F.md5(text))


def copy_groups(docs: DataFrame, hash_of: Callable[[Column], Column] = md5_hash) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the largest ``doc_id`` with the same text; a null text is
    the empty text.  Rows without a ``doc_id`` are left out, since nothing
    could refer to them.  A repeated row counts in ``group_size`` each time
    and each of its rows is returned.  Other columns of ``docs`` are ignored.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("hash", hash_of(F.col("text")))
    groups = texts.groupBy("hash", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.select("hash", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256"))
    groups = materialize(groups, docs.sparkSession, "text_groups")

    # A hash with several groups is a collision: its documents are told apart by their texts.
    collided = groups.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    members = texts.select("doc_id", "hash")
    if collided.isEmpty():
        found = members.join(groups, "hash")
    else:
        clear = groups.join(collided, "hash", "left_anti")
        unclear = groups.join(collided, "hash", "left_semi")
        spelled = unclear.join(texts.select(F.col("doc_id").alias("keep_id"), "text").distinct(), "keep_id")
        found = members.join(clear, "hash").unionByName(texts.join(spelled, ["hash", "text"]).drop("text"))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                        "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns: of equal texts the one with the largest ``doc_id``.

    Of rows that repeat both ``doc_id`` and text, one stays; different texts
    that share an id all stay, under ids of their own.
    """
    docs = own_ids(docs.where("doc_id is not null"))
    kept = copy_groups(docs).where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, docs["doc_id"] == kept["_kept_id"], "left_semi").dropDuplicates(["doc_id"])


#: What ``copy_groups`` returns for a table ``documents``.
COPY_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WHERE doc_id IS NOT NULL
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
