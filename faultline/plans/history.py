"""History reports: every hour, shift and plant day of the data in one job.

The base is the untruncated hourly failure count table: one scan of each
source, each row assigned to the hour ``(h - 1 hour, h]`` that holds it, and
one partial/final aggregation.  Shift and daily reports roll those counts up
instead of rescanning: each hourly count belongs to the shift windows that
contain it (found per row, with no join), and counts add.  Top-N cuts are
taken per window with ``row_number`` over a window partitioned by the window
end, which Spark trims per partition before the shuffle.

Top-N rows and distinct counts do not add up across hours; only the
untruncated counts are rolled up.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.config import (
    HOURLY_TOP_N,
    ORIGIN_ALARM,
    ORIGIN_PRESS,
    PLANT_TZ,
    SHIFT_END_HOURS,
    SHIFT_LOOKBACK_HOURS,
    SHIFT_TOP_N,
    UNIQUE_SERIAL_STATIONS,
)
from faultline.functions.time import (
    add_hours,
    hour_window_end,
    hourly_label,
    is_shift_end,
    micros_between,
    ntz,
    plant_date,
    plant_hour,
    shift_label,
    to_datetime,
)
from faultline.operators.counts import FailureSource, alarm_source, count_failures, failure_rows
from faultline.operators.ranking import failure_order, pareto_order, top_n_per_window

REPORT_COLUMNS = ("window_start", "window_end", "report", "rank", "fail_count", "station_name", "parameter_name")


def timed_failure_rows(tables: Mapping[str, DataFrame], sources: Sequence[FailureSource] | None = None,
                       start=None, end=None) -> DataFrame:
    """Qualifying failure rows with a known event time, tagged with the end of their hour.

    ``start``/``end`` optionally bound the event time as ``start < t <= end``
    (pushed into the scans) for a rerun of a time range.
    """
    rows = failure_rows(tables, sources, start, end).where(F.col("event_time").isNotNull())
    return rows.withColumn("window_end", hour_window_end(F.col("event_time")))


def hourly_failure_counts(tables: Mapping[str, DataFrame], sources: Sequence[FailureSource] | None = None,
                          start=None, end=None) -> DataFrame:
    """Untruncated counts per (hour, station, parameter, origin): the base every rollup adds up."""
    rows = timed_failure_rows(tables, sources, start, end)
    counts = count_failures(rows, ["window_end", "station_name", "parameter_name", "origin"])
    return counts.select(add_hours(F.col("window_end"), -1).alias("window_start"), "window_end", "fail_count",
                         "station_name", "parameter_name", "origin")


def shift_ends_of(window_end: Column, lookback_hours: int = SHIFT_LOOKBACK_HOURS,
                  hours: Sequence[int] = SHIFT_END_HOURS, tz: str = PLANT_TZ) -> Column:
    """Array of the shift ends ``h`` whose window ``(h - lookback, h]`` holds the hour ending at ``window_end``.

    That is every gate hour among ``window_end .. window_end + lookback - 1``;
    with 05:00 and 15:00 gates there is at most one.
    """
    candidates = [add_hours(window_end, k) for k in range(lookback_hours)]
    tagged = F.array(*[F.when(is_shift_end(c, tuple(hours), tz), c) for c in candidates])
    return F.filter(tagged, lambda x: x.isNotNull())


def shift_failure_counts(hourly: DataFrame, lookback_hours: int = SHIFT_LOOKBACK_HOURS,
                         hours: Sequence[int] = SHIFT_END_HOURS, tz: str = PLANT_TZ, last_end=None) -> DataFrame:
    """Untruncated counts per shift window, rolled up from hourly counts.

    Only shifts that have ended count: up to ``last_end``, or else up to the
    last hour in ``hourly``.
    """
    tagged = hourly.select(F.explode(shift_ends_of(F.col("window_end"), lookback_hours, hours, tz)).alias("shift_end"),
                           "station_name", "parameter_name", "origin", "fail_count")
    if last_end is not None:
        tagged = tagged.where(F.col("shift_end") <= ntz(last_end))
    else:
        last = hourly.agg(F.max("window_end").alias("_last_end"))  # one row
        tagged = tagged.join(F.broadcast(last), F.col("shift_end") <= F.col("_last_end"))
    counts = tagged.groupBy("shift_end", "station_name", "parameter_name", "origin").agg(
        F.sum("fail_count").cast("long").alias("fail_count"))
    return counts.select(add_hours(F.col("shift_end"), -lookback_hours).alias("window_start"),
                         F.col("shift_end").alias("window_end"), "fail_count", "station_name", "parameter_name",
                         "origin")


def top_rows_per_window(counts: DataFrame, n: int, drop_zero: bool = False) -> DataFrame:
    """Top ``n`` failure rows of each window, ranked by the report order."""
    if drop_zero:
        counts = counts.where(F.col("fail_count") > 0)
    return top_n_per_window(counts, n, ["window_end"], failure_order())


def pareto_per_window(top_rows: DataFrame, drop_zero: bool = False) -> DataFrame:
    """Per-station sums of each window's top rows, ranked by total then station."""
    totals = top_rows.groupBy("window_start", "window_end", "station_name").agg(
        F.sum("fail_count").cast("long").alias("fail_count"))
    if drop_zero:
        totals = totals.where(F.col("fail_count") > 0)
    return top_n_per_window(totals, None, ["window_end"], pareto_order())


def _as_report(df: DataFrame, report: str, with_parameter: bool = True) -> DataFrame:
    parameter = F.col("parameter_name") if with_parameter else F.lit(None).cast("string")
    return df.select("window_start", "window_end", F.lit(report).alias("report"), "rank", "fail_count",
                     "station_name", parameter.alias("parameter_name"))


def hourly_backfill(tables: Mapping[str, DataFrame], n: int = HOURLY_TOP_N,
                    hourly: DataFrame | None = None) -> DataFrame:
    """The hourly top-``n`` report for every hour with a qualifying row."""
    hourly = hourly if hourly is not None else hourly_failure_counts(tables)
    top = top_rows_per_window(hourly, n)
    return top.select("window_start", "window_end", "rank", "fail_count", "station_name", "parameter_name")


def shift_backfill(tables: Mapping[str, DataFrame], n: int = SHIFT_TOP_N, lookback_hours: int = SHIFT_LOOKBACK_HOURS,
                   hourly: DataFrame | None = None, last_end=None) -> DataFrame:
    """The shift top-``n`` summary and its station Pareto for every shift end (up to ``last_end``)."""
    hourly = hourly if hourly is not None else hourly_failure_counts(tables)
    shift = top_rows_per_window(shift_failure_counts(hourly, lookback_hours, last_end=last_end), n, drop_zero=True)
    pareto = pareto_per_window(shift, drop_zero=True)
    return _as_report(shift, "shift").unionByName(_as_report(pareto, "shift_pareto", with_parameter=False))


def history_scan_bounds(first_end=None, last_end=None, lookback_hours: int = SHIFT_LOOKBACK_HOURS):
    """Event-time bounds ``(start, end)`` a rerun of windows ``first_end .. last_end`` has to read."""
    start = None if first_end is None else to_datetime(first_end) - dt.timedelta(hours=max(lookback_hours, 1))
    end = None if last_end is None else to_datetime(last_end)
    return start, end


def report_history(tables: Mapping[str, DataFrame], hourly_n: int = HOURLY_TOP_N, shift_n: int = SHIFT_TOP_N,
                   lookback_hours: int = SHIFT_LOOKBACK_HOURS, first_end=None, last_end=None,
                   hourly: DataFrame | None = None) -> DataFrame:
    """Hourly and shift reports with their Paretos for every hour of the history.

    All four reports derive from one table of hourly counts.  Pass
    ``hourly`` already materialised (for example checkpointed) so the source
    tables are scanned once for every window; otherwise each branch plans
    its own scan.  With ``first_end``/``last_end`` only windows ending in
    that range are produced, and the scans read only the events those
    windows need.
    """
    if hourly is None:
        start, end = history_scan_bounds(first_end, last_end, lookback_hours)
        hourly = hourly_failure_counts(tables, start=start, end=end)
    hourly_top = top_rows_per_window(hourly, hourly_n)
    hourly_pareto = pareto_per_window(hourly_top)
    shifts = shift_backfill(tables, shift_n, lookback_hours, hourly=hourly, last_end=last_end)
    out = (_as_report(hourly_top, "hourly")
           .unionByName(_as_report(hourly_pareto, "hourly_pareto", with_parameter=False))
           .unionByName(shifts))
    if first_end is not None:
        out = out.where(F.col("window_end") >= ntz(first_end))
    return out


def shift_station_trend(tables: Mapping[str, DataFrame], lookback_hours: int = SHIFT_LOOKBACK_HOURS) -> DataFrame:
    """True failure totals per station for every shift window, not cut to the top rows."""
    shift = shift_failure_counts(hourly_failure_counts(tables), lookback_hours)
    totals = shift.groupBy("window_end", "station_name").agg(F.sum("fail_count").cast("long").alias("fail_count"))
    return totals.where(F.col("fail_count") > 0)


def counted_failures(tables: Mapping[str, DataFrame], sources: Sequence[FailureSource] | None = None) -> DataFrame:
    """Failure rows that count (known time, non-null counted column)."""
    return failure_rows(tables, sources).where(F.col("event_time").isNotNull() & F.col("counted"))


def daily_station_failures(tables: Mapping[str, DataFrame], tz: str = PLANT_TZ) -> DataFrame:
    """Failures per plant-local day and station, alarms and press rejects side by side."""
    rows = counted_failures(tables).withColumn("plant_date", plant_date(F.col("event_time"), tz))
    daily = rows.groupBy("plant_date", "station_name").agg(
        F.count_if(F.col("origin") == ORIGIN_ALARM).alias("alarm_failures"),
        F.count_if(F.col("origin") == ORIGIN_PRESS).alias("press_failures"),
    )
    return daily.withColumn("total_failures", F.col("alarm_failures") + F.col("press_failures"))


def daily_top_stations(tables: Mapping[str, DataFrame], n: int = 5, tz: str = PLANT_TZ) -> DataFrame:
    """The ``n`` stations with the most failures on each plant-local day."""
    daily = daily_station_failures(tables, tz)
    order = [F.col("total_failures").desc(), F.col("station_name").asc_nulls_last()]
    top = top_n_per_window(daily, n, ["plant_date"], order)
    return top.select("plant_date", "rank", "station_name", "total_failures")


def top_parameters_per_station(tables: Mapping[str, DataFrame], n: int = 3) -> DataFrame:
    """Each station's ``n`` most frequent alarm descriptions over the whole history."""
    rows = counted_failures(tables, (alarm_source(),))
    counts = rows.groupBy("station_name", "parameter_name").agg(F.count(F.lit(1)).alias("fail_count"))
    order = [F.col("fail_count").desc(), F.col("parameter_name").asc_nulls_last()]
    top = top_n_per_window(counts, n, ["station_name"], order)
    return top.select("station_name", "rank", "parameter_name", "fail_count")


def pareto_cumulative_share(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All-time station Pareto with each station's share and the cumulative share in rank order.

    The per-station table is small (one row per station), so the ranking and
    running sum run over it in one partition; the cumulative share is the
    running count over the grand total, so the last value is exactly 1.
    """
    totals = counted_failures(tables).groupBy("station_name").agg(F.count(F.lit(1)).alias("fail_count"))
    ordered = Window.orderBy(*pareto_order())
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    grand = F.sum("fail_count").over(everything)
    return totals.select(
        F.row_number().over(ordered).cast("long").alias("rank"),
        "station_name",
        "fail_count",
        (F.col("fail_count") / grand).alias("share"),
        (F.sum("fail_count").over(running) / grand).alias("cumulative_share"),
    )


def alarms_by_plant_hour(tables: Mapping[str, DataFrame], tz: str = PLANT_TZ) -> DataFrame:
    """Counted alarms per station and plant-local hour of day."""
    rows = counted_failures(tables, (alarm_source(),))
    return rows.groupBy("station_name", plant_hour(F.col("event_time"), tz).alias("plant_hour")).agg(
        F.count(F.lit(1)).alias("fail_count"))


def hour_spine(tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Every whole UTC hour from the ceiling hour of the earliest to that of the latest event time.

    The bounds come from one global aggregate (a single row), which is then
    expanded with ``sequence``; the spine grows with the time span, not the
    data volume.
    """
    columns = columns or [("scada_alarms", "activated_at"), ("press_files", "last_modified_at")]
    bounds = None
    for table, column in columns:
        b = tables[table].select(F.col(column).alias("t"))
        bounds = b if bounds is None else bounds.unionByName(b)
    agg = bounds.agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    return agg.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(hour_window_end(F.col("lo")), hour_window_end(F.col("hi")),
                             F.expr("INTERVAL 1 HOUR"))).alias("window_end"))


def report_window_calendar(tables: Mapping[str, DataFrame], lookback_hours: int = SHIFT_LOOKBACK_HOURS,
                           hours: Sequence[int] = SHIFT_END_HOURS, tz: str = PLANT_TZ) -> DataFrame:
    """Every reporting hour of the data span with its bounds, plant hour, shift gate and labels."""
    spine = hour_spine(tables)
    gate = is_shift_end(F.col("window_end"), tuple(hours), tz)
    return spine.select(
        "window_end",
        add_hours(F.col("window_end"), -1).alias("hourly_start"),
        add_hours(F.col("window_end"), -lookback_hours).alias("shift_start"),
        plant_hour(F.col("window_end"), tz).alias("plant_hour"),
        gate.alias("is_shift_end"),
        hourly_label(F.col("window_end"), tz).alias("hourly_label"),
        F.when(gate, shift_label(F.col("window_end"), lookback_hours, tz)).alias("shift_label"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the history reports.
# ---------------------------------------------------------------------------

_ALL_FAILURE_ROWS_SQL = """
WITH failure_rows AS (
    SELECT activated_at AS event_time,
           split_part(alarm_source_scada_short_name, '-', -1) AS station_name,
           alarm_description AS parameter_name, 'alarm' AS origin,
           alarm_description IS NOT NULL AS counted
    FROM scada_alarms
    WHERE contains(translate(alarm_source_scada_short_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz'), 'rotr01')
      AND alarm_priority_desc IN ('critical', 'high') AND activated_at IS NOT NULL
    UNION ALL
    SELECT last_modified_at, '040', 'Short-Stab', 'press', file_name IS NOT NULL
    FROM press_files
    WHERE shop_name = 'DU02' AND line_name = 'ROTR01' AND station_name = '040'
      AND contains(relative_path, 'NOK') AND last_modified_at IS NOT NULL
),
hourly AS (
    SELECT date_trunc('hour', event_time - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS window_end,
           station_name, parameter_name, origin, CAST(count_if(counted) AS BIGINT) AS fail_count
    FROM failure_rows GROUP BY ALL
),
counted AS (
    SELECT event_time, station_name, parameter_name, origin,
           CAST((event_time AT TIME ZONE 'UTC') AT TIME ZONE 'America/Chicago' AS DATE) AS plant_date,
           hour((event_time AT TIME ZONE 'UTC') AT TIME ZONE 'America/Chicago') AS plant_hour
    FROM failure_rows WHERE counted
),
shift_ends AS (
    SELECT DISTINCT window_end + INTERVAL (k) HOUR AS shift_end
    FROM hourly, range(0, 8) AS r(k)
    WHERE hour(((window_end + INTERVAL (k) HOUR) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Chicago') IN (5, 15)
),
shift AS (
    SELECT s.shift_end AS window_end, h.station_name, h.parameter_name, h.origin,
           CAST(sum(h.fail_count) AS BIGINT) AS fail_count
    FROM shift_ends s JOIN hourly h
      ON h.window_end > s.shift_end - INTERVAL 8 HOUR AND h.window_end <= s.shift_end
    WHERE s.shift_end <= (SELECT max(window_end) FROM hourly)
    GROUP BY ALL
)
"""

_RANK_SQL = "fail_count DESC, station_name ASC NULLS LAST, parameter_name ASC NULLS LAST, origin ASC"

HOURLY_FAILURE_COUNTS_HISTORY_SQL = _ALL_FAILURE_ROWS_SQL + """
SELECT window_end - INTERVAL 1 HOUR AS window_start, window_end, fail_count, station_name, parameter_name, origin
FROM hourly
"""

HOURLY_BACKFILL_SQL = _ALL_FAILURE_ROWS_SQL + f"""
SELECT window_end - INTERVAL 1 HOUR AS window_start, window_end,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY {_RANK_SQL}) AS BIGINT) AS rank,
       fail_count, station_name, parameter_name
FROM hourly
QUALIFY rank <= 20
"""

_SHIFT_TOP_SQL = f"""
, shift_top AS (
    SELECT window_end, station_name, parameter_name, fail_count,
           CAST(row_number() OVER (PARTITION BY window_end ORDER BY {_RANK_SQL}) AS BIGINT) AS rank
    FROM shift WHERE fail_count > 0
    QUALIFY rank <= 10
)
"""

SHIFT_BACKFILL_SQL = _ALL_FAILURE_ROWS_SQL + _SHIFT_TOP_SQL + """
SELECT window_end - INTERVAL 8 HOUR AS window_start, window_end, 'shift' AS report, rank, fail_count,
       station_name, parameter_name
FROM shift_top
UNION ALL
SELECT window_end - INTERVAL 8 HOUR, window_end, 'shift_pareto',
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY fail_count DESC, station_name) AS BIGINT),
       fail_count, station_name, NULL
FROM (SELECT window_end, station_name, CAST(sum(fail_count) AS BIGINT) AS fail_count
      FROM shift_top GROUP BY ALL HAVING sum(fail_count) > 0)
"""

REPORT_HISTORY_BACKFILL_SQL = _ALL_FAILURE_ROWS_SQL + _SHIFT_TOP_SQL + f"""
, hourly_top AS (
    SELECT window_end, station_name, parameter_name, fail_count,
           CAST(row_number() OVER (PARTITION BY window_end ORDER BY {_RANK_SQL}) AS BIGINT) AS rank
    FROM hourly
    QUALIFY rank <= 20
)
SELECT window_end - INTERVAL 1 HOUR AS window_start, window_end, 'hourly' AS report, rank, fail_count,
       station_name, parameter_name
FROM hourly_top
UNION ALL
SELECT window_end - INTERVAL 1 HOUR, window_end, 'hourly_pareto',
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY fail_count DESC, station_name) AS BIGINT),
       fail_count, station_name, NULL
FROM (SELECT window_end, station_name, CAST(sum(fail_count) AS BIGINT) AS fail_count FROM hourly_top GROUP BY ALL)
UNION ALL
SELECT window_end - INTERVAL 8 HOUR, window_end, 'shift', rank, fail_count, station_name, parameter_name
FROM shift_top
UNION ALL
SELECT window_end - INTERVAL 8 HOUR, window_end, 'shift_pareto',
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY fail_count DESC, station_name) AS BIGINT),
       fail_count, station_name, NULL
FROM (SELECT window_end, station_name, CAST(sum(fail_count) AS BIGINT) AS fail_count
      FROM shift_top GROUP BY ALL HAVING sum(fail_count) > 0)
"""

SHIFT_STATION_TREND_SQL = _ALL_FAILURE_ROWS_SQL + """
SELECT window_end, station_name, CAST(sum(fail_count) AS BIGINT) AS fail_count
FROM shift GROUP BY ALL HAVING sum(fail_count) > 0
"""

DAILY_STATION_FAILURES_SQL = _ALL_FAILURE_ROWS_SQL + """
SELECT plant_date, station_name,
       CAST(count_if(origin = 'alarm') AS BIGINT) AS alarm_failures,
       CAST(count_if(origin = 'press') AS BIGINT) AS press_failures,
       CAST(count(*) AS BIGINT) AS total_failures
FROM counted GROUP BY ALL
"""

DAILY_TOP_STATIONS_SQL = _ALL_FAILURE_ROWS_SQL + """
SELECT plant_date,
       CAST(row_number() OVER (PARTITION BY plant_date ORDER BY total_failures DESC, station_name) AS BIGINT) AS rank,
       station_name, total_failures
FROM (SELECT plant_date, station_name, CAST(count(*) AS BIGINT) AS total_failures FROM counted GROUP BY ALL)
QUALIFY rank <= 5
"""

TOP_PARAMETERS_PER_STATION_SQL = _ALL_FAILURE_ROWS_SQL + """
SELECT station_name,
       CAST(row_number() OVER (PARTITION BY station_name ORDER BY fail_count DESC, parameter_name) AS BIGINT) AS rank,
       parameter_name, fail_count
FROM (SELECT station_name, parameter_name, CAST(count(*) AS BIGINT) AS fail_count
      FROM counted WHERE origin = 'alarm' GROUP BY ALL)
QUALIFY rank <= 3
"""

PARETO_CUMULATIVE_SHARE_SQL = _ALL_FAILURE_ROWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY fail_count DESC, station_name) AS BIGINT) AS rank,
       station_name, fail_count,
       fail_count / sum(fail_count) OVER () AS share,
       sum(fail_count) OVER (ORDER BY fail_count DESC, station_name ROWS UNBOUNDED PRECEDING)
           / sum(fail_count) OVER () AS cumulative_share
FROM (SELECT station_name, CAST(count(*) AS BIGINT) AS fail_count FROM counted GROUP BY ALL)
"""

ALARMS_BY_PLANT_HOUR_SQL = _ALL_FAILURE_ROWS_SQL + """
SELECT station_name, CAST(plant_hour AS INTEGER) AS plant_hour, CAST(count(*) AS BIGINT) AS fail_count
FROM counted WHERE origin = 'alarm' GROUP BY ALL
"""

REPORT_WINDOW_CALENDAR_SQL = """
WITH bounds AS (
    SELECT min(t) AS lo, max(t) AS hi FROM (
        SELECT activated_at AS t FROM scada_alarms UNION ALL SELECT last_modified_at FROM press_files)
), spine AS (
    SELECT unnest(generate_series(date_trunc('hour', lo - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR,
                                  date_trunc('hour', hi - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR,
                                  INTERVAL 1 HOUR)) AS window_end
    FROM bounds
), local AS (
    SELECT window_end,
           (window_end AT TIME ZONE 'UTC') AT TIME ZONE 'America/Chicago' AS l_end,
           ((window_end - INTERVAL 1 HOUR) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Chicago' AS l_hour_start,
           ((window_end - INTERVAL 8 HOUR) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Chicago' AS l_shift_start
    FROM spine
)
SELECT window_end, window_end - INTERVAL 1 HOUR AS hourly_start, window_end - INTERVAL 8 HOUR AS shift_start,
       CAST(hour(l_end) AS INTEGER) AS plant_hour, hour(l_end) IN (5, 15) AS is_shift_end,
       strftime(l_hour_start, '%Y-%m-%d %H:00') || ' - ' || strftime(l_end, '%H:00') AS hourly_label,
       CASE WHEN hour(l_end) IN (5, 15)
            THEN strftime(l_shift_start, '%Y-%m-%d %H:00') || ' to ' || strftime(l_end, '%Y-%m-%d %H:00') END
           AS shift_label
FROM local
"""


def station_mtbf(tables: Mapping[str, DataFrame], tz: str = PLANT_TZ) -> DataFrame:
    """Mean time between counted failures per station and plant-local day, for maintenance planning.

    An alarm sent again and a press file indexed again are one failure, at its
    first time, so repeats do not shorten the mean.
    The mean gap between consecutive failures of a day is ``(last - first) /
    (failures - 1)``, so it comes from one aggregation (no ordering of a
    station's rows); it is null for a day with a single failure.
    """
    once = counted_failures(tables).groupBy("station_name", "origin", "distinct_key").agg(F.min("event_time").alias("event_time"))
    rows = once.withColumn("plant_date", plant_date(F.col("event_time"), tz))
    daily = rows.groupBy("plant_date", "station_name").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("event_time").alias("first_failure_at"),
        F.max("event_time").alias("last_failure_at"),
    )
    span_minutes = micros_between(F.col("first_failure_at"), F.col("last_failure_at")) / F.lit(60_000_000.0)
    return daily.withColumn("mtbf_minutes", F.when(F.col("failures") >= 2,
                                                   span_minutes / (F.col("failures") - 1)))


STATION_MTBF_SQL = """
WITH once AS (
    SELECT split_part(alarm_source_scada_short_name, '-', -1) AS station_name, alarm_id, NULL AS path, min(activated_at) AS event_time
    FROM scada_alarms
    WHERE contains(translate(alarm_source_scada_short_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'rotr01')
      AND alarm_priority_desc IN ('critical', 'high') AND activated_at IS NOT NULL AND alarm_description IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT '040', NULL, relative_path, min(last_modified_at) FROM press_files
    WHERE shop_name = 'DU02' AND line_name = 'ROTR01' AND station_name = '040' AND contains(relative_path, 'NOK')
      AND last_modified_at IS NOT NULL AND file_name IS NOT NULL
    GROUP BY ALL
)
SELECT CAST((event_time AT TIME ZONE 'UTC') AT TIME ZONE 'America/Chicago' AS DATE) AS plant_date, station_name, CAST(count(*) AS BIGINT) AS failures, min(event_time) AS first_failure_at,
       max(event_time) AS last_failure_at,
       CASE WHEN count(*) >= 2
            THEN (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 60000000.0 / (count(*) - 1) END
           AS mtbf_minutes
FROM once GROUP BY ALL
"""


def hourly_override_station_counts(tables: Mapping[str, DataFrame], n: int = HOURLY_TOP_N,
                                   stations: Sequence[str] = UNIQUE_SERIAL_STATIONS) -> DataFrame:
    """Station Pareto of every hour; the listed stations' totals become the hour's distinct failed units."""
    top = top_rows_per_window(hourly_failure_counts(tables), n)
    totals = top.groupBy("window_end", "station_name").agg(F.sum("fail_count").cast("long").alias("fail_count"))
    failed = tables["unit_failures"].where(F.col("station_name").isin(*stations) & F.col("failed_at").isNotNull()
                                           & F.col("product_serial").isNotNull())
    units = failed.groupBy(hour_window_end(F.col("failed_at")).alias("window_end"), "station_name").agg(
        F.count_distinct("product_serial").alias("units"))
    merged = totals.join(units, ["window_end", "station_name"], "left").select(
        "window_end", "station_name", F.coalesce("units", "fail_count").alias("fail_count"))
    return top_n_per_window(merged, None, ["window_end"], pareto_order()).select(
        "window_end", "rank", "station_name", "fail_count")


HOURLY_OVERRIDE_STATION_COUNTS_SQL = _ALL_FAILURE_ROWS_SQL + f"""
, top AS (
    SELECT window_end, station_name, fail_count FROM hourly
    QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY {_RANK_SQL}) <= 20
), units AS (
    SELECT date_trunc('hour', failed_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS window_end,
           count(DISTINCT product_serial) AS n
    FROM unit_failures WHERE station_name = '210' AND failed_at IS NOT NULL AND product_serial IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT window_end, station_name, sum(fail_count) AS n FROM top GROUP BY ALL
), merged AS (
    SELECT t.window_end, t.station_name,
           CAST(CASE WHEN t.station_name = '210' THEN coalesce(u.n, t.n) ELSE t.n END AS BIGINT) AS fail_count
    FROM totals t LEFT JOIN units u ON u.window_end = t.window_end
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY fail_count DESC, station_name), station_name,
       fail_count
FROM merged
"""
