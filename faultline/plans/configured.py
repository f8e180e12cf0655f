"""Failure counts of further stations, described as configured sources.

The hourly report's two live sources (line alarms, press rejects) are
joined here by further stations, named in the configuration: each is a
source of its own, with its unit failure records counted per failure mode.  The
parameter is the recorded failure mode when present, else a label with the
station's code, so every row has a readable parameter.  The records of all
stations are read together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.config import CONFIGURED_STATIONS, DEFAULT_AS_OF, HOURLY_LOOKBACK_HOURS
from faultline.functions.time import lookback_window
from faultline.operators.counts import FailureSource, count_failures, failure_rows


def prefer_description(description: str, label: Column) -> Column:
    """The description when present, else the label."""
    return F.coalesce(F.col(description), label)


def unit_failure_rows(tables: Mapping[str, DataFrame], stations: Sequence[str], start, end) -> DataFrame:
    """Recorded failures of units at the stations (codes compared exactly), by failure mode; each station is a source."""
    station = F.col("station_name")
    records = FailureSource(
        origin="station",
        table="unit_failures",
        event_time="failed_at",
        arrival_time="recorded_at",
        row_id="failure_id",
        predicate=lambda: station.isin(*stations),
        station=lambda: station,
        parameter=lambda: prefer_description("failure_mode", F.format_string("Station %s failure", station)),
        counted=lambda: F.lit(True),
        distinct_key=lambda: F.col("product_serial"),
    )
    return records.rows(tables, start, end).withColumn("origin", F.concat_ws("_", "origin", "station_name"))


def configured_source_counts(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF,
                             lookback_hours: int = HOURLY_LOOKBACK_HOURS,
                             stations: Sequence[str] = CONFIGURED_STATIONS) -> DataFrame:
    """Failure counts of the window from alarms, press rejects and every configured station, untruncated."""
    start, end = lookback_window(as_of, lookback_hours)
    rows = failure_rows(tables, None, start, end).unionByName(unit_failure_rows(tables, stations, start, end))
    return count_failures(rows, ["station_name", "parameter_name", "origin"]).select(
        "fail_count", "station_name", "parameter_name", "origin")


CONFIGURED_SOURCE_COUNTS_SQL = """
WITH failure_rows AS (
    SELECT split_part(alarm_source_scada_short_name, '-', -1) AS station_name,
           alarm_description AS parameter_name, 'alarm' AS origin, alarm_description IS NOT NULL AS counted
    FROM scada_alarms
    WHERE contains(translate(alarm_source_scada_short_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz'), 'rotr01')
      AND alarm_priority_desc IN ('critical', 'high')
      AND activated_at > TIMESTAMP '2025-03-05 20:00:00' AND activated_at <= TIMESTAMP '2025-03-05 21:00:00'
    UNION ALL
    SELECT '040', 'Short-Stab', 'press', file_name IS NOT NULL
    FROM press_files
    WHERE shop_name = 'DU02' AND line_name = 'ROTR01' AND station_name = '040' AND contains(relative_path, 'NOK')
      AND last_modified_at > TIMESTAMP '2025-03-05 20:00:00' AND last_modified_at <= TIMESTAMP '2025-03-05 21:00:00'
    UNION ALL
    SELECT station_name, coalesce(failure_mode, 'Station ' || station_name || ' failure'), 'station_' || station_name,
           true
    FROM unit_failures
    WHERE station_name IN ('050', '060', '065', '080', '100', '110', '210')
      AND failed_at > TIMESTAMP '2025-03-05 20:00:00' AND failed_at <= TIMESTAMP '2025-03-05 21:00:00'
)
SELECT CAST(count_if(counted) AS BIGINT) AS fail_count, station_name, parameter_name, origin
FROM failure_rows GROUP BY ALL
"""
