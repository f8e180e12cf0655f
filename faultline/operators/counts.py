"""Failure sources and the counts every report is built from.

A failure source is described as data: which table, which rows qualify,
which columns give the event time, arrival time, station and parameter, and
which rows count.  All sources are projected to one row shape and unioned
before a single aggregation, so a report over any number of sources costs one
shuffle of partial counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.config import (
    LINE,
    ORIGIN_ALARM,
    ORIGIN_PRESS,
    PRESS_LABEL,
    PRESS_LINE,
    PRESS_SHOP,
    PRESS_STATION,
    PRIORITY_LEVELS,
    REJECT_MARKER,
)
from faultline.functions.text import station_from_source
from faultline.operators.filters import (
    line_match,
    location_match,
    priority_match,
    reject_match,
    within,
)

@dataclass(frozen=True)
class FailureSource:
    """One kind of failure, described by its table and column expressions.

    The expressions are built on demand (``Column`` objects need a live
    session), so a source can be declared at import time and reused.
    """

    origin: str
    table: str
    event_time: str
    arrival_time: str
    row_id: str
    predicate: Callable[[], Column]
    station: Callable[[], Column]
    parameter: Callable[[], Column]
    counted: Callable[[], Column]
    distinct_key: Callable[[], Column]

    def rows(self, tables: Mapping[str, DataFrame], start=None, end=None) -> DataFrame:
        """Qualifying rows of this source, optionally limited to ``start < event_time <= end``."""
        df = tables[self.table]
        cond = self.predicate()
        if start is not None or end is not None:
            cond = cond & within(self.table, df.columns, start, end)
        return df.where(cond).select(
            F.col(self.event_time).alias("event_time"),
            F.col(self.arrival_time).alias("arrival_time"),
            self.station().alias("station_name"),
            self.parameter().alias("parameter_name"),
            F.lit(self.origin).alias("origin"),
            self.counted().alias("counted"),
            F.col(self.row_id).cast("long").alias("row_id"),
            self.distinct_key().cast("string").alias("distinct_key"),
        )

    def tagged_rows(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Every row of the source table in the common shape, with ``qualifies`` instead of a filter.

        Streams need all rows: the greatest arrival time of any row decides
        when an hour is final, qualifying or not.
        """
        df = tables[self.table]
        return df.select(
            F.col(self.event_time).alias("event_time"),
            F.col(self.arrival_time).alias("arrival_time"),
            self.station().alias("station_name"),
            self.parameter().alias("parameter_name"),
            F.lit(self.origin).alias("origin"),
            self.counted().alias("counted"),
            F.col(self.row_id).cast("long").alias("row_id"),
            self.distinct_key().cast("string").alias("distinct_key"),
            F.coalesce(self.predicate(), F.lit(False)).alias("qualifies"),
        )


def alarm_source(line: str = LINE, levels: tuple[str, ...] = PRIORITY_LEVELS) -> FailureSource:
    """Critical and high alarms of one line, by station token and description.

    A row with a null description qualifies but does not count, so such a
    group reports 0.
    """
    return FailureSource(
        origin=ORIGIN_ALARM,
        table="scada_alarms",
        event_time="activated_at",
        arrival_time="ingested_at",
        row_id="alarm_id",
        predicate=lambda: line_match(line) & priority_match(levels),
        station=lambda: station_from_source(F.col("alarm_source_scada_short_name")),
        parameter=lambda: F.col("alarm_description"),
        counted=lambda: F.col("alarm_description").isNotNull(),
        distinct_key=lambda: F.col("alarm_id"),
    )


def press_source(shop: str = PRESS_SHOP, line: str = PRESS_LINE, station: str = PRESS_STATION,
                 marker: str = REJECT_MARKER, label: str = PRESS_LABEL) -> FailureSource:
    """Rejected press result files at one station, reported under one label.

    Files indexed twice count twice; a row without a file name qualifies but
    does not count.
    """
    return FailureSource(
        origin=ORIGIN_PRESS,
        table="press_files",
        event_time="last_modified_at",
        arrival_time="indexed_at",
        row_id="file_id",
        predicate=lambda: location_match(shop, line, station) & reject_match(marker),
        station=lambda: F.lit(station),
        parameter=lambda: F.lit(label),
        counted=lambda: F.col("file_name").isNotNull(),
        distinct_key=lambda: F.col("relative_path"),
    )


def default_sources() -> tuple[FailureSource, ...]:
    """The two live sources of the hourly report: line alarms and press rejects."""
    return (alarm_source(), press_source())


def failure_rows(tables: Mapping[str, DataFrame], sources: Sequence[FailureSource] | None = None,
                 start: str | dt.datetime | None = None, end: str | dt.datetime | None = None) -> DataFrame:
    """Union of the qualifying rows of every source, in the common row shape."""
    sources = tuple(sources) if sources is not None else default_sources()
    frames = [s.rows(tables, start, end) for s in sources]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def count_failures(rows: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """One row per group with ``fail_count`` = counted rows (0 for a group of uncounted rows)."""
    return rows.groupBy(*keys).agg(F.count_if(F.col("counted")).alias("fail_count"))


def combined_failure_counts(tables: Mapping[str, DataFrame], start, end,
                            sources: Sequence[FailureSource] | None = None) -> DataFrame:
    """Untruncated failure counts of one window, one row per (station, parameter, origin)."""
    rows = failure_rows(tables, sources, start, end)
    return count_failures(rows, ["station_name", "parameter_name", "origin"]).select(
        "fail_count", "station_name", "parameter_name", "origin")


def alarm_counts(tables: Mapping[str, DataFrame], start, end, line: str = LINE,
                 levels: tuple[str, ...] = PRIORITY_LEVELS) -> DataFrame:
    """Counted alarms per (station token, description) of one window."""
    rows = alarm_source(line, levels).rows(tables, start, end)
    return count_failures(rows, ["station_name", "parameter_name"]).select("fail_count", "station_name", "parameter_name")


def press_reject_counts(tables: Mapping[str, DataFrame], start, end, shop: str = PRESS_SHOP, line: str = PRESS_LINE,
                        station: str = PRESS_STATION, marker: str = REJECT_MARKER, label: str = PRESS_LABEL) -> DataFrame:
    """At most one row: counted rejected files of the press station in the window."""
    rows = press_source(shop, line, station, marker, label).rows(tables, start, end)
    return count_failures(rows, ["station_name", "parameter_name"]).select("fail_count", "station_name", "parameter_name")


def station_totals(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum of ``fail_count`` per station (and any extra keys such as the window)."""
    return (counts.where(F.col("station_name").isNotNull())
            .groupBy(*keys, "station_name").agg(F.sum("fail_count").cast("long").alias("fail_count")))
