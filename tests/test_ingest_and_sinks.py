"""Keyed loads never copy a row; report tables replace only the windows written."""

from __future__ import annotations

import datetime as dt
import os

from faultline import jobs
from faultline.sources import ingest
from faultline.sources.sinks import write_partitioned

from .conftest import assert_same_rows, duck


def test_press_file_ingest_twice_adds_no_copy(spark, small_dir, scratch):
    out = os.path.join(scratch, "press")
    first = jobs.press_file_ingest(spark, small_dir, output=out).count()
    again = jobs.press_file_ingest(spark, small_dir, output=out)
    assert again.count() == first
    assert_same_rows(again, duck(small_dir).execute(ingest.PRESS_FILE_INGEST_SQL).fetchall())
    total = duck(small_dir).execute("SELECT count(*) FROM press_files").fetchone()[0]
    quarantined = ingest.read_quarantine(spark, "press_files", ingest.ingest_paths(out)["quarantine"])
    assert first + quarantined.count() == total


def test_unit_failure_ingest_quarantine_names_the_null_columns(spark, odd_dir, scratch):
    out = os.path.join(scratch, "units")
    jobs.unit_failure_ingest(spark, odd_dir, output=out)
    quarantined = ingest.read_quarantine(spark, "unit_failures", ingest.ingest_paths(out)["quarantine"])
    for row in quarantined.collect():
        expected = ", ".join(f"{c} is null" for c in ("station_name", "failed_at") if getattr(row, c) is None)
        assert row.reason == expected


def test_rewriting_a_window_keeps_the_other_windows(spark, scratch):
    path = os.path.join(scratch, "reports")
    schema = "window_end timestamp_ntz, rank bigint, station_name string"
    a, b = dt.datetime(2025, 3, 5, 20), dt.datetime(2025, 3, 5, 21)
    write_partitioned(spark.createDataFrame([(a, 1, "010"), (b, 1, "020")], schema), path, ["window_end"])
    write_partitioned(spark.createDataFrame([(a, 1, "030"), (a, 2, "040")], schema), path, ["window_end"])
    rows = spark.read.schema(schema).parquet(path).select("window_end", "rank", "station_name")
    assert_same_rows(rows, [(a, 1, "030"), (a, 2, "040"), (b, 1, "020")])


def test_report_history_rerun_of_a_range_replaces_only_those_windows(spark, small_dir, scratch):
    out = os.path.join(scratch, "history")
    full = jobs.report_history_backfill(spark, small_dir, output=out)
    expected = full.collect()
    # The second range ends in the middle of a shift, which must keep its whole counts.
    for first, last in (("2025-03-05 00:00:00", "2025-03-06 00:00:00"), ("2025-03-05 12:00:00", "2025-03-05 18:00:00")):
        jobs.report_history_backfill(spark, small_dir, output=out, first_end=first, last_end=last)
    table = spark.read.schema(jobs.REPORT_TABLE_SCHEMA).parquet(out).select(*[f.name for f in
                                                                              jobs.REPORT_TABLE_SCHEMA.fields])
    assert_same_rows(table, expected)


def test_hourly_report_run_writes_reports_and_message(spark, small_dir, scratch):
    rows = jobs.hourly_report_run(spark, small_dir, output=scratch)
    assert set(r.report for r in rows.collect()) <= {"hourly", "hourly_pareto", "shift", "shift_pareto"}
    messages = spark.read.parquet(os.path.join(scratch, "messages")).collect()
    assert len(messages) == 1 and messages[0].block_count == 13
