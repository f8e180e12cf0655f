"""Plan shape: filters reach the Parquet scan, only needed columns are read, no Python in the batch reports."""

from __future__ import annotations

import os

from faultline import jobs
from faultline.plans import snapshot


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_snapshot_report_pushes_time_and_code_filters_into_the_scan(spark, small_dir):
    plan = _formatted(jobs.hourly_fail_report(spark, small_dir))
    assert "PushedFilters: [IsNotNull(alarm_source_scada_short_name), In(alarm_priority_desc" in plan
    assert "GreaterThan(activated_at,2025-03-05T20:00)" in plan
    assert "EqualTo(station_name,040)" in plan and "StringContains(relative_path,NOK)" in plan
    assert "ReadSchema: struct<alarm_source_scada_short_name:string,alarm_description:string," \
           "alarm_priority_desc:string,activated_at:timestamp_ntz>" in plan


def test_batch_reports_run_without_python(spark, small_dir):
    for job in (jobs.hourly_fail_report, jobs.report_history_backfill, jobs.hourly_anomaly_flags,
                jobs.failures_after_nok_press, jobs.alarm_flood_sessions, jobs.report_publish):
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, job.__name__


def test_top_n_per_window_is_trimmed_before_the_shuffle(spark, small_dir):
    plan = jobs.hourly_backfill(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_history_reports_read_only_the_materialised_hourly_counts(spark, small_dir):
    from faultline.plans import history
    from faultline.session import ensure_checkpoint_dir
    from faultline.sources.tables import load_tables

    ensure_checkpoint_dir(spark)
    tables = load_tables(spark, small_dir)
    hourly = history.hourly_failure_counts(tables).checkpoint(eager=True)
    plan = _formatted(history.report_history(tables, hourly=hourly))
    assert "scada_alarms.parquet" not in plan and "press_files.parquet" not in plan


def test_reports_over_date_partitioned_tables_prune_partitions(spark, small_dir, scratch):
    from faultline.sources.tables import EVENT_DATE, load_tables, read_table

    plant = os.path.join(scratch, "plant")
    for table, event in (("scada_alarms", "activated_at"), ("press_files", "last_modified_at")):
        df = read_table(spark, small_dir, table)
        df.withColumn(EVENT_DATE[table], df[event].cast("date")).write.partitionBy(EVENT_DATE[table]).parquet(
            os.path.join(plant, table))
    as_of = "2025-03-05 21:00:00"
    partitioned = snapshot.shift_fail_report(load_tables(spark, plant), as_of)
    plain = snapshot.shift_fail_report(load_tables(spark, small_dir), as_of)
    assert sorted(map(tuple, partitioned.collect())) == sorted(map(tuple, plain.collect()))
    plan = _formatted(partitioned)
    assert "PartitionFilters: [isnotnull(activated_date" in plan and "activated_date" in plan
    assert "PartitionFilters: [isnotnull(modified_date" in plan


def test_windowed_reports_prune_date_partitions(spark, small_dir, scratch):
    """Tables stored by event date are read only for the days of the window."""
    from faultline.plans import units
    from faultline.sources.tables import EVENT_DATE, EVENT_TIME, load_tables, read_table

    plant = os.path.join(scratch, "plant")
    for table, event in EVENT_TIME.items():
        df = read_table(spark, small_dir, table)
        df.withColumn(EVENT_DATE[table], df[event].cast("date")).write.partitionBy(EVENT_DATE[table]).parquet(
            os.path.join(plant, table))
    tables = load_tables(spark, plant)
    for report, table in (
        (snapshot.line_priority_alarms(tables), "scada_alarms"),
        (snapshot.press_reject_files(tables), "press_files"),
        (snapshot.hourly_report_all_lines(tables), "scada_alarms"),
        (snapshot.alarm_counts_sql_upper(spark, tables), "scada_alarms"),
        (units.unique_serial_counts(tables), "unit_failures"),
        (units.override_station_counts(tables), "unit_failures"),
        (units.origin_counts(tables), "unit_failures"),
        (units.origin_report(tables), "unit_failures"),
        (units.origin_report_shift(tables), "unit_failures"),
    ):
        assert f"PartitionFilters: [isnotnull({EVENT_DATE[table]}" in _formatted(report)


def test_configured_stations_are_read_together(spark, small_dir):
    plan = jobs.configured_source_counts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 3
