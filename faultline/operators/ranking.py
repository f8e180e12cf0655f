"""Ordering, top-N and rank numbering of failure tables.

Every report orders by count descending and breaks ties by station,
parameter (nulls last) and origin, comparing strings by code point, so the
rows kept at a top-N cut are fully determined.  A single report uses
``orderBy().limit()`` (a ``TakeOrderedAndProject``); per-window reports use
``row_number`` over a window partitioned by the window key, which Spark
plans as a ``WindowGroupLimit`` that trims each partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def failure_order(with_origin: bool = True) -> list[Column]:
    order = [F.col("fail_count").desc(), F.col("station_name").asc_nulls_last(),
             F.col("parameter_name").asc_nulls_last()]
    if with_origin:
        order.append(F.col("origin").asc_nulls_last())
    return order


def pareto_order() -> list[Column]:
    return [F.col("fail_count").desc(), F.col("station_name").asc_nulls_last()]


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n in column ``rank``.

    The cut is a top-k sort; the numbering window then sees at most ``n`` rows.
    """
    cut = df.orderBy(*order).limit(n)
    return cut.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def rank_all(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Number all rows of a small table (for example per-station totals) in ``order``."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_n_per_window(df: DataFrame, n: int | None, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Top ``n`` rows of each group of ``keys`` in ``order``, ranked 1..n per group (all rows when ``n`` is None)."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
    ranked = df.withColumn("rank", rank)
    return ranked if n is None else ranked.where(F.col("rank") <= n)
