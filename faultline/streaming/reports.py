"""Continuous hourly and end-of-shift reports with Structured Streaming.

Semantics: a row counts toward its window only if it arrived by the
window's end plus the allowance (10 minutes).  Each window is emitted once;
a qualifying row that comes too late for its window goes to a late-row table.

One table may be delivered ahead of the other, so a window is held until the
arrivals of *every* table have passed its deadline.  A quiet table cannot hold
windows for ever: a continuous stream waits at most ``longest_wait_hours`` of
arrival time for it, and a run over everything delivered so far ends by
closing the windows that the greatest arrival of any table has passed.

Plan: both tables are read as file streams in arrival order, projected to
one row shape and unioned, and every micro-batch is handled by
``foreachBatch`` with ordinary DataFrame operations, so no row ever leaves
the JVM:

* one aggregation of the batch gives the on-time counts per (window, station,
  parameter, origin) and each table's greatest arrival (reduced map-side);
* the counts of windows that close now are ranked and written to the report
  table, overwriting exactly those windows' partitions;
* the counts of windows still open are written under the batch's id, with the
  greatest arrivals; the next batch reads only that folder.

Every write is keyed by the batch id or by windows whose content depends only
on earlier batches, so a batch retried after a failure rewrites the same
files: with the streaming checkpoint this gives each window exactly once,
without duplicates or loss across restarts.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.config import (
    HOURLY_TOP_N,
    LATE_ALLOWANCE_MINUTES,
    ORIGIN_ALARM,
    PLANT_TZ,
    SHIFT_END_HOURS,
    SHIFT_LOOKBACK_HOURS,
    SHIFT_TOP_N,
)
from faultline.functions.time import add_hours, add_minutes, hour_window_end, ntz
from faultline.operators.counts import FailureSource, default_sources, press_source
from faultline.plans.history import pareto_per_window, shift_ends_of, top_rows_per_window
from faultline.session import list_names, path_exists, remove_made_folder
from faultline.sources.sinks import write_partitioned

GROUP_COLUMNS = ("window_end", "station_name", "parameter_name", "origin")

REPORT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("report", T.StringType()),
    T.StructField("rank", T.LongType()),
    T.StructField("fail_count", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("parameter_name", T.StringType()),
])


def stream_failure_rows(streams: dict[str, DataFrame], sources: tuple[FailureSource, ...] | None = None) -> DataFrame:
    """All rows of the streamed tables in one shape (qualifying or not: every arrival moves time on)."""
    sources = sources or default_sources()
    frames = [s.tagged_rows(streams) for s in sources]
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return rows


def hourly_rows(rows: DataFrame) -> DataFrame:
    """Qualifying rows with a known event time, tagged with their hour."""
    rows = rows.where(F.col("qualifies") & F.col("event_time").isNotNull())
    return rows.withColumn("window_end", hour_window_end(F.col("event_time")))


def late(rows: DataFrame, allowance_minutes: int = LATE_ALLOWANCE_MINUTES) -> DataFrame:
    """Rows that arrived after their window's deadline."""
    return rows.where(F.col("arrival_time") > add_minutes(F.col("window_end"), allowance_minutes))


OPEN_COUNTS_SCHEMA = T.StructType([
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("parameter_name", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("fail_count", T.LongType()),
])

PROGRESS_SCHEMA = T.StructType([
    T.StructField("arrivals", T.MapType(T.StringType(), T.TimestampNTZType())),
    T.StructField("closed_by", T.TimestampNTZType()),
])

LATE_COLUMNS = ("source_table", "row_id", "event_time", "arrival_time", "window_end")

# How long a continuous stream holds a window for a table that has gone quiet.
LONGEST_WAIT_HOURS = 1


def late_row_columns(rows: DataFrame) -> DataFrame:
    """Rows in the shape of the late-row table."""
    table = F.when(F.col("origin") == ORIGIN_ALARM, F.lit("scada_alarms")).otherwise(F.lit("press_files"))
    return rows.withColumn("source_table", table).select(*LATE_COLUMNS)


class ClosingWindows:
    """``foreachBatch`` step that counts on-time rows and emits each window once it closes.

    ``emit(counts)`` receives the final per-group counts of the windows that
    closed in the batch (columns ``window_end``, ``station_name``,
    ``parameter_name``, ``origin``, ``fail_count``) and writes them.
    ``origins`` names the sources whose arrivals a window waits for;
    ``longest_wait_hours`` bounds that wait (None: no bound).  Qualifying rows
    that miss their window are written to ``late_output`` when it is given.
    """

    def __init__(self, state_dir: str, emit: Callable[[DataFrame], None], origins: Sequence[str],
                 lookback_hours: int | None = None, allowance_minutes: int = LATE_ALLOWANCE_MINUTES,
                 longest_wait_hours: float | None = None, late_output: str | None = None,
                 shift_hours=SHIFT_END_HOURS, tz: str = PLANT_TZ):
        self.state_dir = state_dir
        self.emit = emit
        self.origins = tuple(origins)
        self.lookback_hours = lookback_hours
        self.allowance = allowance_minutes
        self.longest_wait_hours = longest_wait_hours
        self.late_output = late_output
        self.shift_hours = shift_hours
        self.tz = tz
        self._made: set[int] = set()

    def _folder(self, batch_id: int, part: str) -> str:
        return os.path.join(self.state_dir, str(batch_id), part)

    def _progress(self, spark: SparkSession, batch_id: int) -> tuple[dict[str, dt.datetime], dt.datetime | None]:
        """Each source's greatest arrival and the end of the last closed window range, after ``batch_id``."""
        if batch_id < 0:
            return {}, None
        ended = self._folder(batch_id, "run_end")
        done = path_exists(spark, os.path.join(ended, "_SUCCESS"))
        row = spark.read.schema(PROGRESS_SCHEMA).parquet(ended if done else self._folder(batch_id, "progress")).first()
        return dict(row.arrivals), row.closed_by

    def _write_progress(self, spark: SparkSession, batch_id: int, part: str, arrivals, closed_by) -> None:
        marker = spark.createDataFrame([(arrivals, closed_by)], PROGRESS_SCHEMA)
        marker.coalesce(1).write.mode("overwrite").parquet(self._folder(batch_id, part))

    def _open_counts(self, spark: SparkSession, batch_id: int, closed_by: dt.datetime | None) -> DataFrame:
        """Counts of the windows that were open after ``batch_id``."""
        if batch_id < 0:
            return spark.createDataFrame([], OPEN_COUNTS_SCHEMA)
        counts = spark.read.schema(OPEN_COUNTS_SCHEMA).parquet(self._folder(batch_id, "open"))
        return counts.where(self._after(closed_by))

    @staticmethod
    def _after(closed_by: dt.datetime | None) -> Column:
        return F.lit(True) if closed_by is None else F.col("window_end") > ntz(closed_by)

    def _closes_by(self, arrivals: dict[str, dt.datetime], closed_by: dt.datetime | None) -> dt.datetime | None:
        """Windows ending by this instant are final: every source has passed their deadline, or was waited for."""
        allowance = dt.timedelta(minutes=self.allowance)
        reached = [closed_by] if closed_by else []
        if all(o in arrivals for o in self.origins):
            reached.append(min(arrivals[o] for o in self.origins) - allowance)
        if arrivals and self.longest_wait_hours is not None:
            reached.append(max(arrivals.values()) - allowance - dt.timedelta(hours=self.longest_wait_hours))
        return max(reached, default=None)

    def _windows(self, batch: DataFrame) -> DataFrame:
        """All rows of the batch with their window; rows that no window counts have a null one."""
        hour_end = F.when(F.col("qualifies"), hour_window_end(F.col("event_time")))
        if self.lookback_hours is None:
            rows = batch.withColumn("window_end", hour_end)
        else:
            ends = shift_ends_of(hour_end, self.lookback_hours, self.shift_hours, self.tz)
            rows = batch.withColumn("window_end", F.explode_outer(F.when(hour_end.isNotNull(), ends)))
        deadline = add_minutes(F.col("window_end"), self.allowance)
        return rows.withColumn("on_time", F.coalesce(F.col("arrival_time") <= deadline, F.lit(False)))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrivals, closed_by = self._progress(spark, batch_id - 1)
        rows = self._windows(batch)
        # Rows outside every window matter only for their arrival: they share one group per source.
        group = [F.when(F.col("on_time"), F.col(c)).alias(c) for c in ("window_end", "station_name", "parameter_name")]
        counts = rows.groupBy(*group, "origin").agg(
            F.count_if(F.col("counted")).alias("fail_count"), F.max("arrival_time").alias("latest")).persist()
        try:
            for r in counts.groupBy("origin").agg(F.max("latest").alias("latest")).collect():
                if r.latest is not None:
                    arrivals[r.origin] = max(r.latest, arrivals.get(r.origin, r.latest))
            closes_by = self._closes_by(arrivals, closed_by)
            fresh = counts.where(F.col("window_end").isNotNull() & self._after(closed_by))
            held = self._open_counts(spark, batch_id - 1, closed_by).unionByName(fresh.drop("latest"))
            totals = held.groupBy(*GROUP_COLUMNS).agg(F.sum("fail_count").alias("fail_count"))
            if closes_by != closed_by:
                self.emit(totals.where(F.col("window_end") <= ntz(closes_by)))
            totals.where(self._after(closes_by)).write.mode("overwrite").parquet(self._folder(batch_id, "open"))
        finally:
            counts.unpersist()
        if self.late_output:
            missed = ~F.col("on_time") & F.col("arrival_time").isNotNull()
            if closed_by is not None:
                missed = missed | (F.col("window_end") <= ntz(closed_by))
            late_rows = late_row_columns(rows.where(F.col("window_end").isNotNull() & missed))
            late_rows.write.mode("overwrite").parquet(os.path.join(self.late_output, f"batch_id={batch_id}"))
        self._write_progress(spark, batch_id, "progress", arrivals, closes_by)
        self._forget(spark, batch_id)

    def _forget(self, spark: SparkSession, batch_id: int) -> None:
        """Remove this run's state from before the previous batch: a retry of ``batch_id`` reads only that one."""
        self._made.add(batch_id)
        for old in [b for b in self._made if b < batch_id - 1]:
            remove_made_folder(spark, os.path.join(self.state_dir, str(old)))
            self._made.discard(old)

    def close_delivered(self, spark: SparkSession) -> None:
        """End a run over everything delivered: close the windows that any source's greatest arrival has passed.

        A stop in here leaves those windows open; the next run emits them whole.
        """
        batches = [int(name) for name in list_names(spark, self.state_dir) if name.isdigit()]
        if not batches:
            return
        # A batch whose progress was not written belongs to a run that stopped; its retry comes first.
        last = max(batches)
        arrivals, closed_by = self._progress(spark, last)
        if not arrivals:
            return
        closes_by = max(arrivals.values()) - dt.timedelta(minutes=self.allowance)
        if closed_by is not None and closes_by <= closed_by:
            return
        self.emit(self._open_counts(spark, last, closed_by).where(F.col("window_end") <= ntz(closes_by)))
        self._write_progress(spark, last, "run_end", arrivals, closes_by)


def _report_rows(counts: DataFrame, report: str, n: int, lookback_hours: int, drop_zero: bool,
                 with_pareto: bool) -> DataFrame:
    counts = counts.withColumn("window_start", add_hours(F.col("window_end"), -lookback_hours))
    top = top_rows_per_window(counts, n, drop_zero=drop_zero)
    out = top.select("window_start", "window_end", F.lit(report).alias("report"), "rank", "fail_count",
                     "station_name", "parameter_name")
    if with_pareto:
        pareto = pareto_per_window(top, drop_zero=drop_zero)
        out = out.unionByName(pareto.select("window_start", "window_end", F.lit(report + "_pareto").alias("report"),
                                            "rank", "fail_count", "station_name",
                                            F.lit(None).cast("string").alias("parameter_name")))
    return out


def report_emitter(output: str, report: str, n: int, lookback_hours: int, drop_zero: bool,
                   with_pareto: bool) -> Callable[[DataFrame], None]:
    """Rank the closed windows' counts and overwrite those windows' partitions of the report table."""

    def emit(final: DataFrame) -> None:
        # The ranked rows (at most n per window, plus the Pareto) are materialised before the
        # partitioned write; writing straight from the ranking plan was several times slower.
        rows = _report_rows(final, report, n, lookback_hours, drop_zero, with_pareto).persist()
        try:
            if rows.count() > 0:
                write_partitioned(rows, output, ["window_end"])
        finally:
            rows.unpersist()

    return emit


def _start(stream: DataFrame, checkpoint: str, step, available_now: bool):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _report_step(output: str, checkpoint: str, report: str = "hourly", n: int = HOURLY_TOP_N,
                 lookback_hours: int | None = None, drop_zero: bool = False, with_pareto: bool = True,
                 sources: tuple[FailureSource, ...] | None = None, **options) -> ClosingWindows:
    emit = report_emitter(output, report, n, lookback_hours or 1, drop_zero, with_pareto)
    origins = [s.origin for s in sources or default_sources()]
    return ClosingWindows(os.path.join(checkpoint, "windows"), emit, origins, lookback_hours, **options)


def start_report_stream(streams: dict[str, DataFrame], output: str, checkpoint: str, *,
                        sources: tuple[FailureSource, ...] | None = None,
                        longest_wait_hours: float | None = LONGEST_WAIT_HOURS, **options):
    """Start the continuous report; returns the running ``StreamingQuery``.

    Window state lives next to the checkpoint (``<checkpoint>/windows``).
    """
    step = _report_step(output, checkpoint, sources=sources, longest_wait_hours=longest_wait_hours, **options)
    return _start(stream_failure_rows(streams, sources), os.path.join(checkpoint, "stream"), step, False)


def run_report_stream(streams: dict[str, DataFrame], output: str, checkpoint: str, *,
                      sources: tuple[FailureSource, ...] | None = None, **options) -> None:
    """Report everything delivered since the checkpoint, then stop; a later run goes on from there."""
    rows = stream_failure_rows(streams, sources)
    step = _report_step(output, checkpoint, sources=sources, **options)
    _start(rows, os.path.join(checkpoint, "stream"), step, True).awaitTermination()
    step.close_delivered(rows.sparkSession)


def start_late_rows(streams: dict[str, DataFrame], output: str, checkpoint: str,
                    allowance_minutes: int = LATE_ALLOWANCE_MINUTES, available_now: bool = True):
    """Append countable rows that arrived after their hour closed to the late-row table (file sink)."""
    rows = hourly_rows(stream_failure_rows(streams))
    late_rows = late_row_columns(late(rows, allowance_minutes))
    writer = late_rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)


def read_reports(spark: SparkSession, output: str) -> DataFrame:
    """The report rows written so far (empty when nothing closed yet)."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).parquet(output).select(*[f.name for f in REPORT_SCHEMA.fields])


# --- press rejects ----------------------------------------------------------

PRESS_HOUR_SCHEMA = T.StructType([
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("fail_count", T.LongType()),
])


def run_press_reject_stream(press: DataFrame, output: str, late_output: str, checkpoint: str,
                            allowance_minutes: int = LATE_ALLOWANCE_MINUTES) -> None:
    """Hourly counted press rejects of everything delivered, each hour emitted once; late rejects apart."""
    source = (press_source(),)

    def emit(final: DataFrame) -> None:
        hours = final.groupBy("window_end").agg(F.sum("fail_count").cast("long").alias("fail_count"))
        write_partitioned(hours, output, ["window_end"])

    step = ClosingWindows(os.path.join(checkpoint, "windows"), emit, [s.origin for s in source],
                          allowance_minutes=allowance_minutes, late_output=late_output)
    rows = stream_failure_rows({"press_files": press}, source)
    _start(rows, os.path.join(checkpoint, "stream"), step, True).awaitTermination()
    step.close_delivered(rows.sparkSession)


def press_reject_hours(spark: SparkSession, output: str, late_output: str) -> DataFrame:
    """Emitted hours with their on-time count and the rejects of that hour that arrived later."""
    late_schema = "window_end timestamp_ntz, row_id bigint, arrival_time timestamp_ntz"
    if not path_exists(spark, output):
        return spark.createDataFrame([], "window_end timestamp_ntz, fail_count bigint, late_rows bigint")
    hours = spark.read.schema(PRESS_HOUR_SCHEMA).parquet(output).select("window_end", "fail_count")
    late_rows = spark.read.schema(late_schema).parquet(late_output)
    late_counts = late_rows.groupBy("window_end").agg(F.count(F.lit(1)).alias("late_rows"))
    return hours.join(late_counts, "window_end", "left").select(
        "window_end", "fail_count", F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"))


SHIFT_STREAM_DEFAULTS = {"report": "shift", "n": SHIFT_TOP_N, "lookback_hours": SHIFT_LOOKBACK_HOURS,
                         "drop_zero": True, "with_pareto": False}


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the final result of each stream once every
# delivered row has been read.
# ---------------------------------------------------------------------------

_ON_TIME_ROWS_SQL = """
WITH failure_rows AS (
    SELECT activated_at AS event_time, ingested_at AS arrival_time,
           split_part(alarm_source_scada_short_name, '-', -1) AS station_name,
           alarm_description AS parameter_name, 'alarm' AS origin, alarm_description IS NOT NULL AS counted,
           alarm_id AS row_id
    FROM scada_alarms
    WHERE contains(translate(alarm_source_scada_short_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz'), 'rotr01')
      AND alarm_priority_desc IN ('critical', 'high') AND activated_at IS NOT NULL
    UNION ALL
    SELECT last_modified_at, indexed_at, '040', 'Short-Stab', 'press', file_name IS NOT NULL, file_id
    FROM press_files
    WHERE shop_name = 'DU02' AND line_name = 'ROTR01' AND station_name = '040'
      AND contains(relative_path, 'NOK') AND last_modified_at IS NOT NULL
), latest AS (
    SELECT max(a) AS max_arrival FROM (SELECT ingested_at AS a FROM scada_alarms
                                       UNION ALL SELECT indexed_at FROM press_files)
), hours AS (
    SELECT *, date_trunc('hour', event_time - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS hour_end
    FROM failure_rows
), shifts AS (
    SELECT h.*, h.hour_end + INTERVAL (k) HOUR AS shift_end
    FROM hours h, range(0, 8) AS r(k)
    WHERE hour(((h.hour_end + INTERVAL (k) HOUR) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Chicago') IN (5, 15)
), hourly AS (
    SELECT hour_end AS window_end, station_name, parameter_name, origin, CAST(count_if(counted) AS BIGINT) AS fail_count
    FROM hours, latest
    WHERE arrival_time <= hour_end + INTERVAL 10 MINUTE AND hour_end + INTERVAL 10 MINUTE <= max_arrival
    GROUP BY ALL
), shift AS (
    SELECT shift_end AS window_end, station_name, parameter_name, origin, CAST(count_if(counted) AS BIGINT) AS fail_count
    FROM shifts, latest
    WHERE arrival_time <= shift_end + INTERVAL 10 MINUTE AND shift_end + INTERVAL 10 MINUTE <= max_arrival
    GROUP BY ALL
), hourly_top AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY fail_count DESC, station_name ASC NULLS LAST,
                                      parameter_name ASC NULLS LAST, origin) AS BIGINT) AS rank
    FROM hourly QUALIFY rank <= 20
)
"""

HOURLY_STREAM_SQL = _ON_TIME_ROWS_SQL + """
SELECT window_end - INTERVAL 1 HOUR AS window_start, window_end, rank, fail_count, station_name, parameter_name
FROM hourly_top
"""

STREAM_STATION_PARETO_SQL = _ON_TIME_ROWS_SQL + """
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY fail_count DESC, station_name) AS BIGINT)
           AS rank, station_name, fail_count
FROM (SELECT window_end, station_name, CAST(sum(fail_count) AS BIGINT) AS fail_count FROM hourly_top GROUP BY ALL)
"""

REPORT_STREAM_RUN_SQL = _ON_TIME_ROWS_SQL + """
SELECT window_end - INTERVAL 1 HOUR AS window_start, window_end, 'hourly' AS report, rank, fail_count, station_name,
       parameter_name
FROM hourly_top
UNION ALL
SELECT window_end - INTERVAL 1 HOUR, window_end, 'hourly_pareto',
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY fail_count DESC, station_name) AS BIGINT),
       fail_count, station_name, NULL
FROM (SELECT window_end, station_name, CAST(sum(fail_count) AS BIGINT) AS fail_count FROM hourly_top GROUP BY ALL)
"""

SHIFT_STREAM_SQL = _ON_TIME_ROWS_SQL + """
SELECT window_end - INTERVAL 8 HOUR AS window_start, window_end,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY fail_count DESC, station_name ASC NULLS LAST,
                               parameter_name ASC NULLS LAST, origin) AS BIGINT) AS rank,
       fail_count, station_name, parameter_name
FROM shift WHERE fail_count > 0
QUALIFY rank <= 10
"""

STREAM_LATE_QUARANTINE_SQL = """
WITH r AS (
    SELECT 'scada_alarms' AS source_table, alarm_id AS row_id, activated_at AS event_time, ingested_at AS arrival_time
    FROM scada_alarms
    WHERE contains(translate(alarm_source_scada_short_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz'), 'rotr01')
      AND alarm_priority_desc IN ('critical', 'high') AND activated_at IS NOT NULL
    UNION ALL
    SELECT 'press_files', file_id, last_modified_at, indexed_at
    FROM press_files
    WHERE shop_name = 'DU02' AND line_name = 'ROTR01' AND station_name = '040'
      AND contains(relative_path, 'NOK') AND last_modified_at IS NOT NULL
), w AS (
    SELECT *, date_trunc('hour', event_time - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS window_end FROM r
)
SELECT source_table, row_id, event_time, arrival_time, window_end
FROM w WHERE arrival_time > window_end + INTERVAL 10 MINUTE
"""

STREAM_PRESS_REJECTS_SQL = """
WITH r AS (
    SELECT date_trunc('hour', last_modified_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS window_end,
           file_name, indexed_at
    FROM press_files
    WHERE shop_name = 'DU02' AND line_name = 'ROTR01' AND station_name = '040'
      AND contains(relative_path, 'NOK') AND last_modified_at IS NOT NULL
), latest AS (SELECT max(indexed_at) AS max_arrival FROM press_files)
SELECT window_end,
       CAST(count(file_name) FILTER (WHERE indexed_at <= window_end + INTERVAL 10 MINUTE) AS BIGINT) AS fail_count,
       CAST(count(*) FILTER (WHERE indexed_at > window_end + INTERVAL 10 MINUTE) AS BIGINT) AS late_rows
FROM r, latest
WHERE window_end + INTERVAL 10 MINUTE <= max_arrival
GROUP BY window_end
HAVING count(*) FILTER (WHERE indexed_at <= window_end + INTERVAL 10 MINUTE) > 0
"""
