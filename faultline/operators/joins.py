"""Joins that adjust station totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def override_station_counts(totals: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace station totals by override values where a station has one.

    Left join on ``station_name``: a matched station takes the override's
    ``fail_count``, other stations keep theirs, and override stations absent
    from the totals are not added.  ``overrides`` holds at most one row per
    configured station, so it is broadcast.
    """
    o = overrides.select("station_name", F.col("fail_count").alias("override_count"))
    joined = totals.join(F.broadcast(o), on="station_name", how="left")
    return joined.select("station_name",
                         F.coalesce(F.col("override_count"), F.col("fail_count")).cast("long").alias("fail_count"))
