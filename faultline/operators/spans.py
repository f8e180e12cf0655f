"""The union of overlapping time spans, without one task for each key.

A span that begins within or right at the end of earlier ones extends them.  To
know that, the spans of a key are usually read in order by one task.  Here they
are ordered only within time slices of a key, and each slice is told how far the
earlier slices reach.  That takes one row for each slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators.sessions import adaptive_buckets


def union_of_spans(spans: DataFrame, keys: Sequence[str], start: str, end: str, slice_minutes: int = 60,
                   slice_rows: int = 1_000_000) -> DataFrame:
    """``keys, start, end`` of the spans that remain once overlapping and touching spans of a key are joined.

    A span holds the times from ``start`` up to, but not including, ``end``;
    rows without both, or that do not end after they start, hold none.
    ``spans`` is read several times, so it should be a written table when it is
    dear to compute.  Only joined spans are gathered by key.
    """
    rows = spans.where(F.col(end) > F.col(start)).select(*keys, start, end)
    rows = adaptive_buckets(rows, keys, start, slice_minutes, slice_rows)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    reach = rows.groupBy(*keys, "_bucket").agg(F.max(end).alias("_reach")).select(
        *keys, "_bucket", F.max("_reach").over(earlier).alias("_reached"))

    in_order = Window.partitionBy(*keys, "_bucket").orderBy(start, end)
    before = F.greatest(F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.col("_reached"))
    rows = rows.join(reach, [*keys, "_bucket"]).withColumn("_before", before)
    opening = F.when(F.col("_before").isNull() | (F.col(start) > F.col("_before")), F.col(start))
    rows = rows.withColumn("_opening", opening).withColumn("_opening", F.max("_opening").over(in_order))

    # What a slice holds before its first opening belongs to the last one of an earlier slice.
    parts = rows.groupBy(*keys, "_bucket", "_opening").agg(F.max(end).alias(end))
    by_time = Window.partitionBy(*keys).orderBy("_bucket", F.col("_opening").asc_nulls_first())
    parts = parts.withColumn(start, F.last("_opening", ignorenulls=True).over(by_time))
    return parts.groupBy(*keys, start).agg(F.max(end).alias(end))
