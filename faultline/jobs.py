"""Runnable jobs: each takes a session and the folder holding the plant tables.

A job opens the tables it needs with their declared schemas and returns the
result as a lazy DataFrame (or, for jobs that write tables or run streams,
the rows they wrote).  Report parameters default to the plant's standard
report; pass keywords to run another instant, line or window.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.config import DEFAULT_AS_OF, DEFAULT_WINDOW_START
from faultline.functions.time import ntz, to_datetime
from faultline.operators import counts
from faultline.plans import (
    alarm_state,
    audits,
    configured,
    corrections,
    exclusions,
    failure_table,
    floods,
    forecast,
    history,
    incremental,
    line_tables,
    messages,
    monitoring,
    reject_causes,
    reject_model,
    rework,
    snapshot,
    stops,
    summaries,
    traceability,
    units,
)
from faultline.session import list_names, make_folder, materialize, path_exists, run_dir
from faultline.sources import ingest
from faultline.sources.sinks import newest_version, write_partitioned, write_version
from faultline.sources.tables import EVENT_DATE, load_tables, table_path
from faultline.streaming import alerts
from faultline.streaming import reports as stream_reports
from faultline.streaming import state as stream_state
from faultline.streaming.sources import read_stream, read_table_stream


# Most files of one table in a micro-batch: a backlog is worked off in bounded steps.
FILES_PER_BATCH = 1000


# --- snapshot reports -------------------------------------------------------

def alarm_counts(spark: SparkSession, data_dir: str, start=DEFAULT_WINDOW_START, end=DEFAULT_AS_OF, **kw) -> DataFrame:
    """Counted critical/high alarms of the line per station and description in ``(start, end]``."""
    return counts.alarm_counts(load_tables(spark, data_dir), start, end, **kw)


def press_reject_counts(spark: SparkSession, data_dir: str, start=DEFAULT_WINDOW_START, end=DEFAULT_AS_OF,
                        **kw) -> DataFrame:
    """Counted rejected press files of the press station in ``(start, end]``, as one labelled row."""
    return counts.press_reject_counts(load_tables(spark, data_dir), start, end, **kw)


def combined_failure_counts(spark: SparkSession, data_dir: str, start=DEFAULT_WINDOW_START,
                            end=DEFAULT_AS_OF) -> DataFrame:
    """Alarm groups and the press reject row of one window, stacked and untruncated."""
    return counts.combined_failure_counts(load_tables(spark, data_dir), start, end)


def hourly_fail_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **kw) -> DataFrame:
    """Top-20 failure groups of the last whole hour up to ``as_of``."""
    return snapshot.hourly_fail_report(load_tables(spark, data_dir), as_of, **kw)


def hourly_station_pareto(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **kw) -> DataFrame:
    """Station sums over the hourly report's rows."""
    return snapshot.hourly_station_pareto(load_tables(spark, data_dir), as_of, **kw)


def shift_fail_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **kw) -> DataFrame:
    """Top-10 non-zero failure groups of the eight-hour shift, only in shift-end hours."""
    return snapshot.shift_fail_report(load_tables(spark, data_dir), as_of, **kw)


def shift_station_pareto(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **kw) -> DataFrame:
    """Station sums of the shift summary, zeros dropped."""
    return snapshot.shift_station_pareto(load_tables(spark, data_dir), as_of, **kw)


def shift_fail_report_as_written(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **kw) -> DataFrame:
    """The legacy shift summary: last hour, alarms only."""
    return snapshot.shift_fail_report_as_written(load_tables(spark, data_dir), as_of, **kw)


def shift_station_pareto_as_written(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **kw) -> DataFrame:
    """Station sums of the legacy shift summary."""
    return snapshot.shift_station_pareto_as_written(load_tables(spark, data_dir), as_of, **kw)


def true_station_pareto(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **kw) -> DataFrame:
    """Station totals over all failure groups of the hourly window."""
    return snapshot.true_station_pareto(load_tables(spark, data_dir), as_of, **kw)


def line_priority_alarms(spark: SparkSession, data_dir: str, start=DEFAULT_WINDOW_START, end=DEFAULT_AS_OF,
                         **kw) -> DataFrame:
    """Alarm rows behind the hourly alarm counts."""
    return snapshot.line_priority_alarms(load_tables(spark, data_dir), start, end, **kw)


def press_reject_files(spark: SparkSession, data_dir: str, start=DEFAULT_WINDOW_START, end=DEFAULT_AS_OF,
                       **kw) -> DataFrame:
    """Press file rows behind the press reject count."""
    return snapshot.press_reject_files(load_tables(spark, data_dir), start, end, **kw)


def alarm_counts_sql_upper(spark: SparkSession, data_dir: str, cutoff=DEFAULT_WINDOW_START, **kw) -> DataFrame:
    """The alarm count as parameterised SQL with upper-case column names."""
    return snapshot.alarm_counts_sql_upper(spark, load_tables(spark, data_dir), cutoff, **kw)


def hourly_report_all_lines(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **kw) -> DataFrame:
    """Hourly top-20 alarm report of every line at once."""
    return snapshot.hourly_report_all_lines(load_tables(spark, data_dir), as_of, **kw)


def hourly_fail_report_distinct_alarms(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **kw) -> DataFrame:
    """Hourly top-20 counting each alarm and each press file once."""
    return snapshot.hourly_fail_report_distinct_alarms(load_tables(spark, data_dir), as_of, **kw)


def description_normalized_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hourly alarm counts with description variants merged."""
    return snapshot.description_normalized_counts(load_tables(spark, data_dir), as_of)


# --- history ----------------------------------------------------------------

REPORT_TABLE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("report", T.StringType()),
    T.StructField("rank", T.LongType()),
    T.StructField("fail_count", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("parameter_name", T.StringType()),
])


def hourly_failure_counts_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untruncated failure counts for every hour of the history."""
    return history.hourly_failure_counts(load_tables(spark, data_dir))


def hourly_backfill(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The hourly top-20 report for every hour of the history."""
    return history.hourly_backfill(load_tables(spark, data_dir), n)


def shift_backfill(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Shift summary and its Pareto for every shift end of the history."""
    return history.shift_backfill(load_tables(spark, data_dir), n)


def report_history_backfill(spark: SparkSession, data_dir: str, output: str | None = None,
                            first_end=None, last_end=None) -> DataFrame:
    """Write hourly and shift reports for every hour to a table partitioned by window_end; return its rows.

    Rerunning replaces only the windows produced, so a rerun after a stop,
    or of a time range, leaves exactly one copy of each window.
    """
    output = output or os.path.join(run_dir(spark, "report_history"), "reports")
    tables = load_tables(spark, data_dir)
    start, end = history.history_scan_bounds(first_end, last_end)
    # One scan of each table: every report branch reads these checkpointed hourly counts.
    hourly = materialize(history.hourly_failure_counts(tables, start=start, end=end), spark, "hourly_counts")
    rows = history.report_history(tables, first_end=first_end, last_end=last_end, hourly=hourly)
    rows = materialize(rows, spark, "reports")
    write_partitioned(rows, output, ["window_end"])
    return rows


def shift_station_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """True station totals for every shift window."""
    return history.shift_station_trend(load_tables(spark, data_dir))


def daily_station_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per plant-local day and station, by source."""
    return history.daily_station_failures(load_tables(spark, data_dir))


def daily_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five stations of each plant-local day."""
    return history.daily_top_stations(load_tables(spark, data_dir))


def top_parameters_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's three most frequent alarm descriptions."""
    return history.top_parameters_per_station(load_tables(spark, data_dir))


def pareto_cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time station Pareto with shares."""
    return history.pareto_cumulative_share(load_tables(spark, data_dir))


def alarms_by_plant_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted alarms per station and plant-local hour of day."""
    return history.alarms_by_plant_hour(load_tables(spark, data_dir))


def report_window_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reporting hour of the data span with bounds, gate and labels."""
    return history.report_window_calendar(load_tables(spark, data_dir))


# --- unit failures ----------------------------------------------------------

def unique_serial_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **kw) -> DataFrame:
    """Distinct failed units per listed station over the shift window."""
    return units.unique_serial_counts(load_tables(spark, data_dir), as_of, **kw)


def override_station_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **kw) -> DataFrame:
    """Shift station Pareto with station 210's total replaced by its distinct failed units."""
    return units.override_station_counts(load_tables(spark, data_dir), as_of, **kw)


def origin_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **kw) -> DataFrame:
    """Recent unit failures by station and hairpin origin."""
    return units.origin_counts(load_tables(spark, data_dir), as_of, **kw)


def origin_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hourly hairpin-origin report of stations 040, 050 and 065."""
    return units.origin_report(load_tables(spark, data_dir), as_of)


def origin_report_shift(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """End-of-shift hairpin-origin report of stations 050 and 065."""
    return units.origin_report_shift(load_tables(spark, data_dir), as_of)


def repeat_failure_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units that failed more than once."""
    return units.repeat_failure_units(load_tables(spark, data_dir))


def origin_daily_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily unit failures per station and hairpin origin."""
    return units.origin_daily_failures(load_tables(spark, data_dir))


def press_reject_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly press reject rate per station."""
    return units.press_reject_rate_hourly(load_tables(spark, data_dir))


def failures_after_nok_press(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit failures preceded by a rejected press of the same unit within a day."""
    return units.failures_after_nok_press(load_tables(spark, data_dir))


def unit_trace(spark: SparkSession, data_dir: str, output: str | None = None, buckets: int = 64) -> DataFrame:
    """Write the traceability table, one row a unit, in buckets by serial; return its rows.

    Looking up a serial reads its bucket only.  A rerun replaces the buckets.
    """
    output = output or os.path.join(run_dir(spark, "unit_trace"), "units")
    found = traceability.unit_trace(load_tables(spark, data_dir))
    bucket = F.pmod(F.xxhash64("product_serial"), F.lit(buckets)).cast("int")
    write_partitioned(found.withColumn("serial_bucket", bucket), output, ["serial_bucket"])
    return spark.read.schema(traceability.UNIT_TRACE_SCHEMA).parquet(output).select(*traceability.UNIT_TRACE_SCHEMA.names)


def failure_events(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the table of all failures, each once, by plant-local date; return its rows.

    A rerun writes a new version of the whole table, since a failure whose time was corrected changes its date.
    """
    output = output or os.path.join(run_dir(spark, "failure_events"), "failures")
    write_version(failure_table.failure_events(load_tables(spark, data_dir)), output, ["plant_date"])
    rows = spark.read.schema(failure_table.FAILURE_SCHEMA).parquet(newest_version(spark, output))
    return rows.select(*failure_table.FAILURE_SCHEMA.names)


def rework_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether and when each rejected part passed the same station afterwards, and which parts are still open."""
    return rework.rework_outcomes(materialize(rework.press_attempts(load_tables(spark, data_dir)), spark, "press_attempts"))


def alarm_reject_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often press results are rejected shortly after each alarm than at its station overall."""
    tables = load_tables(spark, data_dir)
    results = materialize(reject_causes.press_results(tables), spark, "press_results")
    return reject_causes.alarm_reject_association(results, reject_causes.described_alarms(tables))


# --- audits -----------------------------------------------------------------

def source_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm source tags missing from the station list."""
    return audits.source_tag_audit(load_tables(spark, data_dir))


def press_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Press rows the exact location filter misses only by formatting."""
    return audits.press_code_audit(load_tables(spark, data_dir))


def duplicate_alarm_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly replay and re-send measures of the alarm feed."""
    return audits.duplicate_alarm_audit(load_tables(spark, data_dir))


def press_reindexed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Press files indexed more than once."""
    return audits.press_reindexed_files(load_tables(spark, data_dir))


def late_arrivals_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay per table and hour."""
    return audits.late_arrivals_by_hour(load_tables(spark, data_dir))


def late_row_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly failure counts changed by late rows."""
    return audits.late_row_restatement(load_tables(spark, data_dir))


def report_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each table that the reports count, or leave out by each rule."""
    return exclusions.report_exclusion_audit(load_tables(spark, data_dir))


def report_corrections(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the hourly reports that late rows have changed to a table of corrections; return its rows.

    Published reports stay as they were.  A rerun replaces the corrections of the hours that it finds.
    """
    output = output or os.path.join(run_dir(spark, "report_corrections"), "corrections")
    counts = corrections.counts_then_and_now(history.timed_failure_rows(load_tables(spark, data_dir)))
    counts = materialize(counts, spark, "counts_then_and_now")
    write_partitioned(corrections.report_corrections(counts), output, ["window_end"])
    return spark.read.schema(corrections.CORRECTION_SCHEMA).parquet(output).select(*corrections.CORRECTION_SCHEMA.names)


def incremental_hourly_counts(spark: SparkSession, data_dir: str, output: str | None = None, last_date=None) -> DataFrame:
    """Add the rows that have arrived since the last load to the stored hourly counts; return the current counts.

    Dates of arrival up to ``last_date`` (default: the latest there is) are
    loaded.  The last loaded date is loaded again, as more may have arrived on it.
    """
    output = output or run_dir(spark, "hourly_counts")
    tables = load_tables(spark, data_dir)
    last = to_datetime(last_date).date() if last_date else incremental.last_arrival(tables)
    added, loaded = os.path.join(output, "added"), os.path.join(output, "loaded")
    if last is not None:
        done = max(list_names(spark, loaded), default=None)
        first = dt.date.fromisoformat(done) if done else None
        write_partitioned(incremental.added_counts(tables, first, last), added, ["load_date"])
        make_folder(spark, os.path.join(loaded, last.isoformat()))  # a load stopped before this is done again
    if not path_exists(spark, added):
        return incremental.current_counts(spark.createDataFrame([], incremental.ADDED_SCHEMA))
    return incremental.current_counts(spark.read.schema(incremental.ADDED_SCHEMA).parquet(added))


def rolling_station_summaries(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store a summary for each station and day, and answer weekly and monthly figures from the stored ones."""
    output = output or os.path.join(run_dir(spark, "station_summaries"), "days")
    write_partitioned(summaries.daily_summaries(load_tables(spark, data_dir)), output, ["plant_date"])
    return summaries.rolling_summaries(spark.read.schema(summaries.SUMMARY_SCHEMA).parquet(output))


def alarms_by_line(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store every alarm under the lines that its source names; return the stored rows."""
    output = output or os.path.join(run_dir(spark, "alarms_by_line"), "alarms")
    write_partitioned(line_tables.alarms_by_line(load_tables(spark, data_dir)), output, ["line_name"], rebalance=True)
    return line_tables.read_alarms_by_line(spark, output)


# --- station stops ----------------------------------------------------------

def station_downtime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds each station was stopped by alarms on each plant-local day."""
    spans = stops.daily_stop_spans(stops.station_alarms(load_tables(spark, data_dir)))
    return stops.station_downtime_daily(materialize(spans, spark, "stop_spans"))


def station_fault_cascades(spark: SparkSession, data_dir: str, within_seconds: int = 60) -> DataFrame:
    """How often a station's alarms are soon followed by alarms at each other station of its line."""
    alarms = materialize(stops.station_alarms(load_tables(spark, data_dir)), spark, "station_alarms")
    return stops.station_fault_cascades(alarms, within_seconds)


# --- alarm state ------------------------------------------------------------

def alarm_state_upsert(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Merge all delivered alarm messages into the state table at ``state_path``; return the state."""
    state_path = state_path or os.path.join(run_dir(spark, "alarm_state"), "state")
    tables = load_tables(spark, data_dir)
    alarm_state.merge_into_state(spark, state_path, tables["scada_alarms"])
    return alarm_state.read_state(spark, state_path)


def active_alarms_at(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Alarms active at ``as_of`` by their latest known state."""
    return alarm_state.active_alarms_at(load_tables(spark, data_dir), as_of)


# --- monitoring -------------------------------------------------------------

def hourly_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours where a station's failures exceed its previous day's mean by three deviations."""
    return monitoring.hourly_anomaly_flags(load_tables(spark, data_dir))


def station_failure_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smoothed hourly failure level per station."""
    return monitoring.station_failure_ewma(load_tables(spark, data_dir))


def hourly_count_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of each station's hourly failure count."""
    return monitoring.hourly_count_percentiles(load_tables(spark, data_dir))


def alarm_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of counted alarm durations per station."""
    return monitoring.alarm_duration_percentiles(load_tables(spark, data_dir))


def approx_unique_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily distinct failed units per station."""
    return monitoring.approx_unique_serials(load_tables(spark, data_dir))


def heavy_hitter_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station and description pairs with a large share of counted alarms."""
    return monitoring.heavy_hitter_descriptions(load_tables(spark, data_dir))


# --- messages ---------------------------------------------------------------

RUN_REPORT_COLUMNS = ("window_end", "report", "rank", "fail_count", "station_name", "parameter_name")


def _run_rows(spark: SparkSession, tables, as_of) -> DataFrame:
    """One run's report rows, from one scan, checkpointed so rendering and writing read them once."""
    counts = materialize(snapshot.run_window_counts(tables, as_of), spark, "run_counts")
    return materialize(messages.run_report_rows(tables, as_of, counts=counts), spark, "run_reports")


def report_text_tables(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hourly report and Pareto of ``as_of`` as fixed-width text tables."""
    tables = load_tables(spark, data_dir)
    return messages.report_text_tables(tables, as_of, rows=_run_rows(spark, tables, as_of))


def report_messages(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The chat message of ``as_of``."""
    tables = load_tables(spark, data_dir)
    return messages.report_messages(tables, as_of, rows=_run_rows(spark, tables, as_of))


def _publish_history(spark: SparkSession, data_dir: str, output: str, with_origins: bool) -> DataFrame:
    tables = load_tables(spark, data_dir)
    hourly = materialize(history.hourly_failure_counts(tables), spark, "hourly_counts")
    reports = materialize(history.report_history(tables, hourly=hourly), spark, "reports")
    origins = messages.origin_texts(units.origin_history(tables)) if with_origins else None
    rows = materialize(messages.history_messages(tables, reports=reports, origins=origins), spark, "messages")
    write_partitioned(rows, output, ["window_end"])
    return rows


def report_publish(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build one message per hour of the history and store them partitioned by window_end.

    Messages go to a table, not to any chat service; rewriting a window
    replaces only that window's message.
    """
    output = output or os.path.join(run_dir(spark, "report_publish"), "messages")
    return _publish_history(spark, data_dir, output, with_origins=False)


def report_publish_origins(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The messages of ``report_publish`` with failures by hairpin origin after each Pareto table."""
    output = output or os.path.join(run_dir(spark, "report_publish_origins"), "messages")
    return _publish_history(spark, data_dir, output, with_origins=True)


def hourly_report_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """The scheduled run for ``as_of``: write its report rows and its chat message; return the report rows.

    ``as_of`` is a parameter, never the wall clock.  Report rows go to
    ``output/reports`` and the message to ``output/messages``, both
    partitioned by window_end, so rerunning an ``as_of`` replaces only that
    window.
    """
    output = output or run_dir(spark, "hourly_report_run")
    tables = load_tables(spark, data_dir)
    rows = _run_rows(spark, tables, as_of)
    write_partitioned(rows, os.path.join(output, "reports"), ["window_end"])
    spine = spark.range(1).select(ntz(as_of).alias("window_end"))
    message = messages.assemble_messages(spine, messages.render_reports(rows))
    write_partitioned(message, os.path.join(output, "messages"), ["window_end"])
    return rows.select(*RUN_REPORT_COLUMNS)


# --- ingest -----------------------------------------------------------------

ALARM_REQUIRED = ("alarm_source_scada_short_name", "activated_at")
PRESS_REQUIRED = ("relative_path", "last_modified_at")
UNIT_REQUIRED = ("station_name", "failed_at")


def _ingest_alarm_files(spark: SparkSession, source_path: str, base: str,
                        max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    paths = ingest.ingest_paths(base)
    stream = read_stream(spark, source_path, "scada_alarms", max_files_per_trigger)
    date_col = EVENT_DATE["scada_alarms"]
    query = ingest.start_file_ingest(stream, "scada_alarms", ALARM_REQUIRED, "activated_at", date_col,
                                     paths["table"], paths["quarantine"], paths["checkpoint"])
    query.awaitTermination()
    return ingest.read_loaded(spark, "scada_alarms", paths["table"], date_col)


def alarm_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load delivered alarm files (each file once) into a table partitioned by UTC activation date.

    Rows without source tag or activation time go to ``output/quarantine``
    with a reason.  Returns the loaded rows.
    """
    base = output or run_dir(spark, "alarm_ingest")
    return _ingest_alarm_files(spark, table_path(data_dir, "scada_alarms", spark), base)


def stream_alarm_ingest(spark: SparkSession, data_dir: str, output: str | None = None,
                        max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Continuously load arriving alarm files, quarantining rows without source or activation time."""
    base = output or run_dir(spark, "stream_alarm_ingest")
    return _ingest_alarm_files(spark, table_path(data_dir, "scada_alarms", spark), base, max_files_per_trigger)


def _load_keyed(spark: SparkSession, data_dir: str, output: str | None, table: str, key: str, required,
                event_col: str, date_col: str, job: str) -> DataFrame:
    base = output or run_dir(spark, job)
    paths = ingest.ingest_paths(base)
    incoming = load_tables(spark, data_dir)[table]
    ingest.load_keyed(spark, incoming, table, key, required, event_col, date_col, paths)
    return ingest.read_keyed(spark, table, paths, date_col)


def press_file_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load the press file index keyed by file_id; loading the same rows again adds no copy."""
    return _load_keyed(spark, data_dir, output, "press_files", "file_id", PRESS_REQUIRED, "last_modified_at",
                       EVENT_DATE["press_files"], "press_file_ingest")


def unit_failure_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load unit failure records keyed by failure_id; loading the same rows again adds no copy."""
    return _load_keyed(spark, data_dir, output, "unit_failures", "failure_id", UNIT_REQUIRED, "failed_at",
                       EVENT_DATE["unit_failures"], "unit_failure_ingest")


# --- streams ----------------------------------------------------------------

def _table_streams(spark: SparkSession, data_dir: str, files_per_batch: int) -> dict:
    return {t: read_table_stream(spark, data_dir, t, files_per_batch) for t in ("scada_alarms", "press_files")}


def _run_report_stream(spark: SparkSession, data_dir: str, job: str, output: str | None, files_per_batch: int,
                       **options) -> DataFrame:
    base = output or run_dir(spark, job)
    reports = os.path.join(base, "reports")
    stream_reports.run_report_stream(_table_streams(spark, data_dir, files_per_batch), reports,
                                     os.path.join(base, "checkpoint"), late_output=os.path.join(base, "late_rows"),
                                     **options)
    return stream_reports.read_reports(spark, reports)


def hourly_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Continuous hourly top-20: each hour emitted once, when arrivals pass its end plus ten minutes.

    Like every stream job, it keeps reports, late rows and checkpoint under
    ``output``; called again with the same ``output``, it reads only new files.
    """
    rows = _run_report_stream(spark, data_dir, "hourly_stream", output, files_per_batch, with_pareto=False)
    return rows.select("window_start", "window_end", "rank", "fail_count", "station_name", "parameter_name")


def stream_station_pareto(spark: SparkSession, data_dir: str, output: str | None = None,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Continuous hourly station Pareto from each closed hour's top-20 rows."""
    rows = _run_report_stream(spark, data_dir, "stream_station_pareto", output, files_per_batch)
    return rows.where(F.col("report") == "hourly_pareto").select("window_end", "rank", "station_name", "fail_count")


def shift_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Continuous end-of-shift top-10 non-zero rows, each shift emitted once when it closes."""
    rows = _run_report_stream(spark, data_dir, "shift_stream", output, files_per_batch,
                              **stream_reports.SHIFT_STREAM_DEFAULTS)
    return rows.select("window_start", "window_end", "rank", "fail_count", "station_name", "parameter_name")


def report_stream_run(spark: SparkSession, data_dir: str, output: str | None = None,
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The continuous hourly report with its Pareto; rows that missed their hour go to ``output/late_rows``."""
    return _run_report_stream(spark, data_dir, "report_stream_run", output, files_per_batch)


def stream_late_quarantine(spark: SparkSession, data_dir: str, output: str | None = None,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Countable alarm and press rows that arrived too late for their hourly report."""
    base = output or run_dir(spark, "stream_late_quarantine")
    query = stream_reports.start_late_rows(_table_streams(spark, data_dir, files_per_batch),
                                           os.path.join(base, "late_rows"), os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return spark.read.parquet(os.path.join(base, "late_rows")).select(*stream_reports.LATE_COLUMNS)


def stream_press_rejects(spark: SparkSession, data_dir: str, output: str | None = None,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Continuous hourly press reject count at the press station, with later-arriving rejects per hour."""
    base = output or run_dir(spark, "stream_press_rejects")
    press = read_table_stream(spark, data_dir, "press_files", files_per_batch)
    hours, late_rows = os.path.join(base, "hours"), os.path.join(base, "late_rows")
    stream_reports.run_press_reject_stream(press, hours, late_rows, os.path.join(base, "checkpoint"))
    return stream_reports.press_reject_hours(spark, hours, late_rows)


def stream_alarm_state(spark: SparkSession, data_dir: str, output: str | None = None,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the current state of every alarm from the alarm stream; returns the state table."""
    base = output or run_dir(spark, "stream_alarm_state")
    state_path = os.path.join(base, "state")
    stream = read_table_stream(spark, data_dir, "scada_alarms", files_per_batch)
    query = stream_state.start_alarm_state(stream, state_path, os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return alarm_state.read_state(spark, state_path)


def stream_alarm_alerts(spark: SparkSession, data_dir: str, output: str | None = None,
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Continuous alerts on critical and high alarms still active ten minutes after they were raised, each once."""
    base = output or run_dir(spark, "stream_alarm_alerts")
    stream = read_table_stream(spark, data_dir, "scada_alarms", files_per_batch)
    alerts.start_alarm_alerts(stream, os.path.join(base, "alerts"), os.path.join(base, "checkpoint")).awaitTermination()
    return alerts.read_alerts(spark, os.path.join(base, "alerts"))


def alarm_flood_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of at least ten alarms from one source with no gap over a minute."""
    return floods.alarm_flood_sessions(load_tables(spark, data_dir))


# --- models and configured sources -------------------------------------------

def failure_count_forecast(spark: SparkSession, data_dir: str, train_until=None) -> DataFrame:
    """Forecast each station's failures in the next shift after the data (or after ``train_until``)."""
    return forecast.failure_count_forecast(load_tables(spark, data_dir), train_until=train_until)


def press_reject_model(spark: SparkSession, data_dir: str, test_from=None) -> DataFrame:
    """Train a reject classifier on earlier press results; score the held-out later ones."""
    tables = load_tables(spark, data_dir)
    examples = materialize(reject_model.press_examples(tables), spark, "reject_examples")
    return reject_model.press_reject_model(tables, test_from=test_from, examples=examples)


def configured_source_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hourly failure counts from alarms, press rejects and the configured further stations."""
    return configured.configured_source_counts(load_tables(spark, data_dir), as_of)


# --- alarm management -------------------------------------------------------

def chattering_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of one source and alarm code re-activating with no gap over a minute (three or more alarms)."""
    return floods.chattering_alarms(load_tables(spark, data_dir))


def standing_alarms(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Alarms active at ``as_of`` for longer than a shift."""
    return alarm_state.standing_alarms(load_tables(spark, data_dir), as_of)


def station_mtbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes between counted failures per station and plant-local day."""
    return history.station_mtbf(load_tables(spark, data_dir))


# --- further lines and yields ----------------------------------------------

def hourly_report_other_line(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **kw) -> DataFrame:
    """The hourly report and station Pareto of a second production line."""
    return snapshot.hourly_report_other_line(load_tables(spark, data_dir), as_of, **kw)


def hourly_override_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station Pareto of every hour, counting distinct failed units at stations with many retests."""
    return history.hourly_override_station_counts(load_tables(spark, data_dir))


def first_pass_yield_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of units that passed each station at their first attempt."""
    return units.first_pass_yield_daily(load_tables(spark, data_dir))
