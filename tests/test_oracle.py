"""Every query with reference SQL returns exactly the SQL's rows (as a multiset), on small and odd tables."""

from __future__ import annotations

import pytest

from faultline import jobs
from faultline.plans import (alarm_state
                             )
from faultline.sources import ingest
from faultline.streaming import alerts
from faultline.streaming import reports as stream_reports

from .conftest import assert_same_rows, duck

STREAM_CASES = [
    ("hourly_stream", jobs.hourly_stream, stream_reports.HOURLY_STREAM_SQL),
    ("stream_station_pareto", jobs.stream_station_pareto, stream_reports.STREAM_STATION_PARETO_SQL),
    ("shift_stream", jobs.shift_stream, stream_reports.SHIFT_STREAM_SQL),
    ("report_stream_run", jobs.report_stream_run, stream_reports.REPORT_STREAM_RUN_SQL),
    ("stream_late_quarantine", jobs.stream_late_quarantine, stream_reports.STREAM_LATE_QUARANTINE_SQL),
    ("stream_press_rejects", jobs.stream_press_rejects, stream_reports.STREAM_PRESS_REJECTS_SQL),
    ("stream_alarm_state", jobs.stream_alarm_state, alarm_state.ALARM_STATE_UPSERT_SQL),
    ("stream_alarm_alerts", jobs.stream_alarm_alerts, alerts.STREAM_ALARM_ALERTS_SQL),
    ("stream_alarm_ingest", jobs.stream_alarm_ingest, ingest.ALARM_INGEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_final_result_matches_reference_sql(spark, small_dir, name, job, sql):
    assert_same_rows(job(spark, small_dir), duck(small_dir).execute(sql).fetchall())


def test_result_columns_are_declared(spark, small_dir):
    df = jobs.hourly_fail_report(spark, small_dir)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("rank", "bigint"), ("fail_count", "bigint"), ("station_name", "string"), ("parameter_name", "string")]
    df = jobs.alarm_counts_sql_upper(spark, small_dir)
    assert df.columns == ["COUNT", "STATION_NAME", "PARAMETER_NAME"]


def test_another_line_follows_the_reported_lines_rules(spark, small_dir):
    rows = jobs.hourly_report_other_line(spark, small_dir, line="ROTR01")
    report = rows.where("report = 'hourly'").select("rank", "fail_count", "station_name", "parameter_name")
    assert_same_rows(report, jobs.hourly_fail_report(spark, small_dir).collect())
    pareto = jobs.hourly_station_pareto(spark, small_dir)
    assert_same_rows(rows.where("report = 'hourly_pareto'").select(*pareto.columns), pareto.collect())
