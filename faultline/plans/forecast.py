"""Forecast each station's failures in the next shift from its hourly pattern.

Model: a seasonal profile times a recent level.

* The hourly failure series of every station (alarms and press rejects, as
  counted by the reports, quiet hours as 0) is split by plant-local hour of
  the week (168 slots); the profile is each slot's mean count.
* The recent level is the station's mean over the last ``recent_hours``
  divided by its mean over the whole training span (1 when the station was
  quiet throughout), so a station that is currently failing more than usual
  is forecast higher.
* The forecast of an hour is ``profile[slot] * level``; a shift's forecast
  is the sum over its hours, reported for the stations the plant's station
  list puts on the line's hourly report.

Everything is an aggregation over the station-hour grid (stations x hours,
bounded by the time span), joined on (station, slot) with one row per key,
so no pairs are formed.  ``train_until`` cuts the history, which allows
held-out evaluation: forecast the shift after the cut and compare it with
what happened.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.config import LINE, PLANT_TZ, SHIFT_END_HOURS, SHIFT_LOOKBACK_HOURS
from faultline.functions.time import add_hours, is_shift_end, ntz, plant_local
from faultline.plans.monitoring import dense_station_series, hourly_station_series


def week_slot(window_end: Column, tz: str = PLANT_TZ) -> Column:
    """Plant-local hour of the week (0..167) of the hour ending at ``window_end``."""
    local = plant_local(add_hours(window_end, -1), tz)
    return ((F.dayofweek(local) - 1) * 24 + F.hour(local)).cast("int")


def _next_shift_hours(last_hour: DataFrame, lookback_hours: int, shift_hours, tz: str) -> DataFrame:
    """The hours of the first whole shift ending after ``last_hour`` (one-row frame with column ``last``)."""
    candidates = last_hour.select(F.explode(F.sequence(add_hours(F.col("last"), lookback_hours),
                                                       add_hours(F.col("last"), lookback_hours + 24),
                                                       F.expr("INTERVAL 1 HOUR"))).alias("h"))
    shift_end = candidates.where(is_shift_end(F.col("h"), tuple(shift_hours), tz)).agg(F.min("h").alias("shift_end"))
    return shift_end.select("shift_end", F.explode(F.sequence(add_hours(F.col("shift_end"), -(lookback_hours - 1)),
                                                              F.col("shift_end"), F.expr("INTERVAL 1 HOUR")))
                            .alias("window_end"))


def failure_count_forecast(tables: Mapping[str, DataFrame], train_until=None, recent_hours: int = 168,
                           lookback_hours: int = SHIFT_LOOKBACK_HOURS, shift_hours=SHIFT_END_HOURS,
                           tz: str = PLANT_TZ, line: str = LINE) -> DataFrame:
    """Forecast failures per listed station of the line for the next shift after the training data.

    Columns: ``station_name``, ``station_title``, ``window_start``,
    ``window_end`` (the shift), ``forecast_failures``, ``recent_level`` and
    ``training_hours``.
    """
    series = hourly_station_series(tables)
    if train_until is not None:
        series = series.where(F.col("window_end") <= ntz(train_until))
    dense = dense_station_series(series).withColumn("slot", week_slot(F.col("window_end"), tz))

    profile = dense.groupBy("station_name", "slot").agg(F.avg("fail_count").alias("slot_mean"))
    latest = Window.partitionBy("station_name").orderBy(F.col("window_end").desc())
    recent = dense.withColumn("age", F.row_number().over(latest)).groupBy("station_name").agg(
        F.avg("fail_count").alias("overall_mean"),
        F.avg(F.when(F.col("age") <= recent_hours, F.col("fail_count"))).alias("recent_mean"),
        F.count(F.lit(1)).alias("training_hours"),
        F.max("window_end").alias("last"),
    )
    level = recent.select("station_name", "training_hours", "last", F.when(
        F.col("overall_mean") > 0, F.col("recent_mean") / F.col("overall_mean")).otherwise(F.lit(1.0))
        .alias("recent_level"))

    last_hour = dense.agg(F.max("window_end").alias("last"))
    target = _next_shift_hours(last_hour, lookback_hours, shift_hours, tz).withColumn(
        "slot", week_slot(F.col("window_end"), tz))
    hourly = profile.join(target, "slot").join(level.select("station_name", "recent_level", "training_hours"),
                                               "station_name")
    shift = hourly.groupBy("station_name", "shift_end", "recent_level", "training_hours").agg(
        F.sum(F.col("slot_mean") * F.col("recent_level")).alias("forecast_failures"))
    # Only the stations of the reported line's hourly report, with their titles; tokens parsed from
    # malformed source tags are not stations to staff.
    listed_rows = tables["line_stations"].where((F.col("line_name") == F.lit(line)) & F.col("on_hourly_report"))
    stations = listed_rows.groupBy("station_name").agg(F.min("station_title").alias("station_title"))
    listed = shift.join(stations, "station_name")
    return listed.select("station_name", "station_title",
                         add_hours(F.col("shift_end"), -lookback_hours).alias("window_start"),
                         F.col("shift_end").alias("window_end"), "forecast_failures", "recent_level",
                         "training_hours")
