"""Connected components of a graph whose links do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import materialize


SHARES = 64
_LINKS = 1 << 20  # links in a written file


def with_smallest(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``rows`` with ``name``, the smallest ``value`` among the rows of the same ``key``.

    One key may have most rows.  They are dealt to shares, and each share is
    joined with a row of its own, so no task gets all rows of a key.
    """
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(value), F.lit(SHARES)))
    found = dealt.groupBy(key, "_share").agg(F.min(value).alias(name))
    found = found.withColumn(name, F.min(name).over(Window.partitionBy(key)))
    return dealt.join(found, [key, "_share"]).drop("_share")


def components(links: DataFrame, nodes: int) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); the component is its smallest node.

    Each round points every node's larger neighbours at its smallest one, then
    every node's smaller neighbours as well (the large-star and small-star
    steps), until all links are stars.  The number of rounds grows with the
    logarithm of the number of nodes.  Links are narrow, and a round's links
    are written to the shared folder, so a lost executor costs one round at most.

    ``nodes`` says about how many nodes there may be.  It sets into how many
    files links are written: with one for each shuffle partition, a few
    thousand links would make thousands of files over the rounds.
    """

    def written(found: DataFrame, n: int) -> tuple[DataFrame, tuple]:
        """The links as a table, and a digest that tells whether a round changed them."""
        table = materialize(found.distinct().coalesce(n // _LINKS + 1), links.sparkSession, "links")
        return table, table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()

    stars, digest = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), nodes)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = with_smallest(both, "a", "b", "m").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        small = with_smallest(large.distinct(), "a", "b", "m")
        found = small.select("a", F.col("m").alias("b")).unionByName(
            small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
        before = digest
        stars, digest = written(found, before[0])
        if digest == before:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
