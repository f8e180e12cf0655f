"""Gap-based sessions (a new session starts after a gap longer than ``gap``) without one task per key.

The textbook plan orders every row of a key in one window partition, so a
source that sends a third of all alarms would be sorted by one task.  Here
rows are ordered only within (key, bucket) partitions, where a bucket is a
contiguous time range of one key, and the buckets are stitched together with
small per-bucket summaries:

1. one pass over each bucket's rows in time order finds the gaps inside the
   bucket and summarises the bucket: first time, last time and last start
   found inside it;
2. a window over each key's bucket summaries (one row per non-empty bucket)
   decides whether a bucket's first row starts a session (gap from the
   previous bucket's last time) and carries the latest start into each
   bucket;
3. a second pass gives each row the latest start at or before it in its
   bucket, or else the carried start.

Rows are only shuffled on (key, bucket) and joined once with the bucket
summaries; no step gathers all rows of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.time import epoch_micros


def adaptive_buckets(rows: DataFrame, keys: Sequence[str], time_col: str, bucket_minutes: int,
                     bucket_rows: int) -> DataFrame:
    """Tag rows with ``_bucket``: a time slice of one key holding about ``bucket_rows`` rows at most.

    Each key's time line is cut into base buckets of ``bucket_minutes``; a base
    bucket holding more than ``bucket_rows`` rows is cut into
    ``ceil(rows / bucket_rows)`` equal time slices.  The id is deterministic
    (recomputing any part of the plan gives the same buckets), increases with
    time, and equal times share a slice.  The list of over-full base buckets is
    joined as Spark sees fit.
    """
    width = bucket_minutes * 60_000_000
    micros = epoch_micros(F.col(time_col))
    based = rows.withColumn("_base", F.floor(micros / F.lit(width)).cast("long"))
    counts = based.groupBy(*keys, "_base").agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.where(F.col("_rows") > bucket_rows).select(
        *keys, "_base", F.least(F.ceil(F.col("_rows") / F.lit(bucket_rows)), F.lit(width)).cast("long")
        .alias("_slices"))
    joined = based.join(hot, [*keys, "_base"], "left")
    joined = joined.withColumn("_slices", F.coalesce(F.col("_slices"), F.lit(1)).cast("long"))
    offset = micros - F.col("_base") * F.lit(width)
    slice_index = F.floor(offset * F.col("_slices") / F.lit(width)).cast("long")
    return joined.withColumn("_bucket", F.col("_base") * F.lit(width) + slice_index).drop("_base", "_slices")


def gap_sessions(rows: DataFrame, key: str | Sequence[str], time_col: str, gap_seconds: int = 60,
                 tie_breaker: str | None = None, bucket_minutes: int = 60,
                 bucket_rows: int = 1_000_000) -> DataFrame:
    """``rows`` (null key parts or time excluded) with ``session_start``: the first time of the row's session.

    ``key`` is one column or several; sessions never span two keys.  Rows are
    ordered only within buckets (``adaptive_buckets``): time slices of one key
    of at most about ``bucket_rows`` rows, so even a key holding a third of
    all rows, or one busy minute, is spread over many tasks.  The stitching
    below is exact for any bucketing.
    """
    keys = [key] if isinstance(key, str) else list(key)
    present = F.col(time_col).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    rows = adaptive_buckets(rows.where(present), keys, time_col, bucket_minutes, bucket_rows)
    gap_us = gap_seconds * 1_000_000
    order = [F.col(time_col)] + ([F.col(tie_breaker)] if tie_breaker else [])
    micros = epoch_micros(F.col(time_col))

    # Pass over each bucket's rows: gaps inside the bucket (the first row's gap is settled below).
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    inner_gap = micros - epoch_micros(F.lag(time_col).over(within))
    rows = rows.withColumn("_inner_start", F.when(inner_gap > F.lit(gap_us), F.col(time_col)))

    # One row per bucket: whether its first row starts a session, and the start carried into it.
    summary = rows.groupBy(*keys, "_bucket").agg(
        F.min(time_col).alias("_first_time"), F.max(time_col).alias("_last_time"),
        F.max("_inner_start").alias("_last_inner_start"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    previous_time = F.lag("_last_time").over(by_bucket)
    first_gap = epoch_micros(F.col("_first_time")) - epoch_micros(previous_time)
    summary = summary.withColumn("_first_starts", previous_time.isNull() | (first_gap > F.lit(gap_us)))
    summary = summary.withColumn("_last_start", F.coalesce(
        F.col("_last_inner_start"), F.when(F.col("_first_starts"), F.col("_first_time"))))
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carried_start", F.max("_last_start").over(earlier))

    # Second pass: a row's session starts at the latest start at or before it in its bucket, counting
    # the bucket's first row when it starts one, else at the start carried from earlier buckets.
    tagged = rows.join(summary.select(*keys, "_bucket", "_first_time", "_first_starts", "_carried_start"),
                       [*keys, "_bucket"])
    start_flag = F.coalesce(F.col("_inner_start"),
                            F.when(F.col("_first_starts") & (F.col(time_col) == F.col("_first_time")),
                                   F.col(time_col)))
    # A range frame over time includes every row with the same time (replays, simultaneous alarms),
    # so the result does not depend on how a sort orders equal rows.
    running = Window.partitionBy(*keys, "_bucket").orderBy(time_col).rangeBetween(Window.unboundedPreceding,
                                                                                   Window.currentRow)
    out = tagged.withColumn("session_start", F.coalesce(F.max(start_flag).over(running), F.col("_carried_start")))
    return out.drop("_bucket", "_inner_start", "_first_time", "_first_starts", "_carried_start")
