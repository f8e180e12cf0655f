"""Streams deliver the same final result however the input is batched, and survive a restart."""

from __future__ import annotations

import os

import pytest

from faultline.operators.counts import press_source
from faultline.plans import alarm_state
from faultline.sources import ingest
from faultline.sources.tables import SCHEMAS
from faultline.streaming import reports as stream_reports
from faultline.streaming import state as stream_state
from faultline.streaming.sources import read_stream

from .conftest import assert_same_rows, duck
from .landing import deliver_by_day

REPORT_COLUMNS = ["window_start", "window_end", "report", "rank", "fail_count", "station_name", "parameter_name"]


def _streams(spark, landing):
    return {t: read_stream(spark, os.path.join(landing, t), t, max_files_per_trigger=4)
            for t in ("scada_alarms", "press_files")}


def _deliver(small_dir, landing, first, last):
    for t in ("scada_alarms", "press_files"):
        deliver_by_day(os.path.join(small_dir, f"{t}.parquet"), t, os.path.join(landing, t), first, last)


def test_report_stream_one_file_per_batch_equals_final_result(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    _deliver(small_dir, landing, 0, None)
    stream_reports.run_report_stream(_streams(spark, landing), os.path.join(scratch, "out"),
                                     os.path.join(scratch, "ck"))
    assert len(os.listdir(os.path.join(scratch, "ck", "stream", "commits"))) > 3
    got = stream_reports.read_reports(spark, os.path.join(scratch, "out")).select(*REPORT_COLUMNS)
    assert_same_rows(got, duck(small_dir).execute(stream_reports.REPORT_STREAM_RUN_SQL).fetchall())


def test_report_stream_restart_neither_loses_nor_repeats_windows(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _deliver(small_dir, landing, 0, 9)
    stream_reports.run_report_stream(_streams(spark, landing), out, ck)
    first = stream_reports.read_reports(spark, out).count()
    _deliver(small_dir, landing, 10, None)
    stream_reports.run_report_stream(_streams(spark, landing), out, ck)
    got = stream_reports.read_reports(spark, out).select(*REPORT_COLUMNS)
    expected = duck(small_dir).execute(stream_reports.REPORT_STREAM_RUN_SQL).fetchall()
    assert 0 < first < len(expected)
    assert_same_rows(got, expected)


@pytest.mark.parametrize("ahead", ["scada_alarms", "press_files"])
def test_table_delivered_days_ahead_loses_no_row(spark, small_dir, scratch, ahead):
    """One table's files arrive several batches before the other's files of the same days."""
    landing, out, late = (os.path.join(scratch, n) for n in ("landing", "out", "late"))
    _deliver(small_dir, landing, 0, None)
    streams = {t: read_stream(spark, os.path.join(landing, t), t, max_files_per_trigger=9 if t == ahead else 3)
               for t in ("scada_alarms", "press_files")}
    stream_reports.run_report_stream(streams, out, os.path.join(scratch, "ck"), late_output=late)
    con = duck(small_dir)
    assert_same_rows(stream_reports.read_reports(spark, out).select(*REPORT_COLUMNS),
                     con.execute(stream_reports.REPORT_STREAM_RUN_SQL).fetchall())
    assert_same_rows(spark.read.parquet(late).select(*stream_reports.LATE_COLUMNS),
                     con.execute(stream_reports.STREAM_LATE_QUARANTINE_SQL).fetchall())


def test_rows_of_emitted_hours_go_to_the_late_table(spark, small_dir, scratch):
    """Press files that come a run after their hours were reported are set aside, not lost."""
    landing, out, late, ck = (os.path.join(scratch, n) for n in ("landing", "out", "late", "ck"))
    source = {t: os.path.join(small_dir, f"{t}.parquet") for t in ("scada_alarms", "press_files")}
    deliver_by_day(source["scada_alarms"], "scada_alarms", os.path.join(landing, "scada_alarms"))
    os.makedirs(os.path.join(landing, "press_files"))
    stream_reports.run_report_stream(_streams(spark, landing), out, ck, late_output=late)
    before = stream_reports.read_reports(spark, out).collect()
    deliver_by_day(source["press_files"], "press_files", os.path.join(landing, "press_files"), 0, 5)
    stream_reports.run_report_stream(_streams(spark, landing), out, ck, late_output=late)
    assert sorted(map(str, stream_reports.read_reports(spark, out).collect())) == sorted(map(str, before))
    delivered = spark.read.schema(SCHEMAS["press_files"]).parquet(os.path.join(landing, "press_files"))
    qualifying = press_source().rows({"press_files": delivered}).where("event_time is not null").count()
    assert qualifying > 0
    assert spark.read.parquet(late).where("source_table = 'press_files'").count() == qualifying


def test_stream_job_called_again_adds_nothing(spark, small_dir, scratch):
    from faultline import jobs

    first = jobs.report_stream_run(spark, small_dir, output=scratch).collect()
    late = spark.read.parquet(os.path.join(scratch, "late_rows")).count()
    assert sorted(map(str, jobs.report_stream_run(spark, small_dir, output=scratch).collect())) == sorted(map(str, first))
    assert spark.read.parquet(os.path.join(scratch, "late_rows")).count() == late


def test_shift_stream_batched_equals_final_result(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    _deliver(small_dir, landing, 0, None)
    out = os.path.join(scratch, "out")
    stream_reports.run_report_stream(_streams(spark, landing), out, os.path.join(scratch, "ck"),
                                     **stream_reports.SHIFT_STREAM_DEFAULTS)
    got = stream_reports.read_reports(spark, out).select(
        "window_start", "window_end", "rank", "fail_count", "station_name", "parameter_name")
    assert_same_rows(got, duck(small_dir).execute(stream_reports.SHIFT_STREAM_SQL).fetchall())


def test_alarm_state_stream_is_independent_of_batching_and_restarts(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing", "scada_alarms")
    source = os.path.join(small_dir, "scada_alarms.parquet")
    state, ck = os.path.join(scratch, "state"), os.path.join(scratch, "ck")
    deliver_by_day(source, "scada_alarms", landing, 0, 12)
    stream = read_stream(spark, landing, "scada_alarms", max_files_per_trigger=2)
    stream_state.start_alarm_state(stream, state, ck).awaitTermination()
    deliver_by_day(source, "scada_alarms", landing, 13, None)
    stream = read_stream(spark, landing, "scada_alarms", max_files_per_trigger=3)
    stream_state.start_alarm_state(stream, state, ck).awaitTermination()
    assert_same_rows(alarm_state.read_state(spark, state), duck(small_dir).execute(
        alarm_state.ALARM_STATE_UPSERT_SQL).fetchall())


def test_alarm_file_ingest_loads_each_file_once(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    source = os.path.join(small_dir, "scada_alarms.parquet")
    paths = ingest.ingest_paths(os.path.join(scratch, "alarms"))

    def run():
        stream = read_stream(spark, landing, "scada_alarms", max_files_per_trigger=4)
        ingest.start_file_ingest(stream, "scada_alarms", ("alarm_source_scada_short_name", "activated_at"),
                                 "activated_at", "activated_date", paths["table"], paths["quarantine"],
                                 paths["checkpoint"]).awaitTermination()

    deliver_by_day(source, "scada_alarms", landing, 0, 7)
    run()
    deliver_by_day(source, "scada_alarms", landing, 8, None)
    run()
    run()
    loaded = ingest.read_loaded(spark, "scada_alarms", paths["table"], "activated_date")
    assert_same_rows(loaded, duck(small_dir).execute(ingest.ALARM_INGEST_SQL).fetchall())
    quarantined = ingest.read_quarantine(spark, "scada_alarms", paths["quarantine"])
    invalid = duck(small_dir).execute(
        "SELECT count(*) FROM scada_alarms WHERE alarm_source_scada_short_name IS NULL OR activated_at IS NULL"
    ).fetchone()[0]
    assert quarantined.count() == invalid
    assert quarantined.where("reason = ''").count() == 0


def test_alarm_state_merge_in_any_order_and_twice_gives_the_same_table(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    from faultline.sources.tables import load_tables

    messages = load_tables(spark, small_dir)["scada_alarms"]
    state = os.path.join(scratch, "state")
    late_half = messages.where(F.col("ingested_at") >= F.lit("2025-03-10").cast("timestamp_ntz"))
    early_half = messages.where(F.col("ingested_at") < F.lit("2025-03-10").cast("timestamp_ntz"))
    alarm_state.merge_into_state(spark, state, late_half)
    alarm_state.merge_into_state(spark, state, early_half)
    alarm_state.merge_into_state(spark, state, early_half)
    assert_same_rows(alarm_state.read_state(spark, state), duck(small_dir).execute(
        alarm_state.ALARM_STATE_UPSERT_SQL).fetchall())


def test_alarm_state_survives_a_stop_at_any_step(spark, small_dir, scratch):
    """A stop leaves a change or version folder without its success marker; the rows come again with the retry."""
    from pyspark.sql import functions as F

    from faultline.sources.tables import load_tables

    messages = load_tables(spark, small_dir)["scada_alarms"]
    state = os.path.join(scratch, "state")
    for part in range(3):
        share = messages.where(F.pmod("alarm_id", F.lit(3)) == part)
        alarm_state.merge_into_state(spark, state, share, compact_every=2)
    assert os.listdir(os.path.join(state, "versions")) == ["1"]
    files_before = set(os.listdir(os.path.join(state, "changes", "0")))
    expected = duck(small_dir).execute(alarm_state.ALARM_STATE_UPSERT_SQL).fetchall()
    assert_same_rows(alarm_state.read_state(spark, state), expected)

    os.remove(os.path.join(state, "versions", "1", "_SUCCESS"))
    assert_same_rows(alarm_state.read_state(spark, state), expected)
    os.remove(os.path.join(state, "changes", "2", "_SUCCESS"))
    assert alarm_state.read_state(spark, state).count() < len(expected)
    alarm_state.merge_into_state(spark, state, messages.where(F.pmod("alarm_id", F.lit(3)) == 2), compact_every=2)
    assert_same_rows(alarm_state.read_state(spark, state), expected)
    assert set(os.listdir(os.path.join(state, "changes", "0"))) == files_before


def test_stream_reports_on_odd_tables(spark, odd_dir):
    from faultline import jobs

    assert_same_rows(jobs.report_stream_run(spark, odd_dir),
                     duck(odd_dir).execute(stream_reports.REPORT_STREAM_RUN_SQL).fetchall())
    assert_same_rows(jobs.shift_stream(spark, odd_dir),
                     duck(odd_dir).execute(stream_reports.SHIFT_STREAM_SQL).fetchall())
