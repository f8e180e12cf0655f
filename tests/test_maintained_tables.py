"""Tables that are kept current load by load: ids found on any date, stopped loads, counts and summaries from new rows only."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from faultline import jobs
from faultline.operators.spans import union_of_spans
from faultline.plans.line_tables import read_alarms_by_line
from faultline.sources import id_index, ingest
from faultline.sources.tables import SCHEMAS, load_tables

from .conftest import assert_same_rows, duck
from .landing import deliver_by_day

DAY = dt.datetime(2025, 3, 5, 12)


def load_press(spark, base, *rows) -> list[tuple]:
    """Load made-up press files ``(id, day, path)``; returns the ids and days in the table."""
    rows = [(i, "DU02", "ROTR01", "040", path, "f", "s", 1, day, DAY) for i, day, path in rows]
    paths = ingest.ingest_paths(base)
    ingest.load_keyed(spark, spark.createDataFrame(rows, SCHEMAS["press_files"]), "press_files", "file_id",
                      jobs.PRESS_REQUIRED, "last_modified_at", "modified_date", paths)
    return sorted((r.file_id, r.last_modified_at) for r in
                  ingest.read_keyed(spark, "press_files", paths, "modified_date").collect())


def test_an_id_that_comes_again_with_another_date_is_not_added(spark, scratch):
    next_day = DAY + dt.timedelta(days=1)
    assert load_press(spark, scratch, (1, DAY, "a"), (2, DAY, None)) == [(1, DAY)]
    assert load_press(spark, scratch, (1, next_day, "a"), (2, next_day, "b")) == [(1, DAY), (2, next_day)]
    assert load_press(spark, scratch) == [(1, DAY), (2, next_day)]


def test_a_stopped_load_counts_for_nothing_and_can_be_done_again(spark, scratch, monkeypatch):
    load_press(spark, scratch, (1, DAY, "a"))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(id_index, "finish_load", stop)
        with pytest.raises(KeyboardInterrupt):
            load_press(spark, scratch, (2, DAY, "b"), (3, DAY, "c"))
    assert load_press(spark, scratch, (2, DAY, "b")) == [(1, DAY), (2, DAY)]


def test_ids_stay_known_when_they_are_written_together(spark, scratch, monkeypatch):
    monkeypatch.setattr(id_index.finish_load, "__defaults__", (2,))
    for i in range(5):
        found = load_press(spark, scratch, (i, DAY, "a"), (i + 1, DAY + dt.timedelta(days=i), "b"))
    assert [i for i, _ in found] == list(range(6))
    versions = os.path.join(scratch, "ids", "versions")
    assert len(os.listdir(versions)) == 2
    assert all("_SUCCESS" in os.listdir(os.path.join(versions, v)) for v in os.listdir(versions))


@pytest.mark.parametrize("slices", [{}, {"slice_minutes": 1, "slice_rows": 2}])
def test_spans_are_joined_across_slices(spark, slices):
    def at(*minutes):
        return [DAY + dt.timedelta(minutes=m) for m in minutes]

    spans = [("a", *at(0, 600)), ("a", *at(5, 6)), ("a", *at(599, 601)), ("a", *at(601, 602)), ("a", *at(603, 604)),
             ("a", *at(603, 604)), ("a", *at(603.2, 603.5)), ("a", *at(700, 650)), ("a", DAY, None), ("b", *at(1, 2)), ("b", *at(2.5, 3))]
    df = spark.createDataFrame(spans, "k string, s timestamp_ntz, e timestamp_ntz")
    want = [("a", *at(0, 602)), ("a", *at(603, 604)), ("b", *at(1, 2)), ("b", *at(2.5, 3))]
    assert_same_rows(union_of_spans(df, ["k"], "s", "e", **slices), want)


def test_counts_loaded_in_steps_equal_one_load_and_leave_older_dates_alone(spark, small_dir, scratch):
    landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for step in ((0, 9), (10, 12), (13, None)):
        for table in ("scada_alarms", "press_files"):
            deliver_by_day(os.path.join(small_dir, f"{table}.parquet"), table, os.path.join(landing, f"{table}.parquet"), *step)
        files = {f: os.path.getmtime(f) for f in _files(os.path.join(out, "added"))}
        counts = jobs.incremental_hourly_counts(spark, landing, output=out)
        kept = [f for f, t in files.items() if os.path.exists(f) and os.path.getmtime(f) == t]
        assert len(kept) >= len({os.path.dirname(f) for f in files}) - 2
    assert_same_rows(counts, jobs.incremental_hourly_counts(spark, small_dir).collect())
    assert_same_rows(jobs.incremental_hourly_counts(spark, landing, output=out), counts.collect())


def _files(folder):
    return [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_rolling_summaries_are_near_the_exact_figures(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = duck(data_dir).execute("""
        WITH r AS (SELECT *, CAST((failed_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Chicago' AS DATE) AS d FROM unit_failures
                   WHERE station_name IS NOT NULL AND product_serial IS NOT NULL AND failed_at IS NOT NULL),
             k AS (SELECT DISTINCT d, station_name FROM r),
             h AS (SELECT d, station_name, date_trunc('hour', failed_at) AS h, count(*) AS n FROM r GROUP BY ALL)
        SELECT k.d, k.station_name, count(*), count(DISTINCT product_serial) FILTER (r.d > k.d - 7), count(DISTINCT product_serial),
               (SELECT list(n ORDER BY n) FROM h WHERE h.station_name = k.station_name AND h.d BETWEEN k.d - 27 AND k.d)
        FROM k JOIN r ON r.station_name = k.station_name AND r.d BETWEEN k.d - 27 AND k.d GROUP BY k.d, k.station_name""").fetchall()
    found = {(r.plant_date, r.station_name): r for r in jobs.rolling_station_summaries(spark, data_dir).collect()}
    assert len(found) == len(exact) > 0
    for day, station, failures, week, month, hours in exact:
        r = found[day, station]
        assert r.failures_28d == failures
        assert abs(r.approx_units_7d - week) <= max(1, 0.05 * week) and abs(r.approx_units_28d - month) <= max(1, 0.05 * month)
        assert r.hourly_p95_28d == hours[-(-len(hours) * 95 // 100) - 1]


def test_one_line_is_read_without_the_others(spark, small_dir, scratch):
    jobs.alarms_by_line(spark, small_dir, output=scratch)
    rows = read_alarms_by_line(spark, scratch).where("line_name = 'ROTR01'")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "line_name" in plan.split("PartitionFilters: [")[1].split("]")[0]
    matched = load_tables(spark, small_dir)["scada_alarms"].where("upper(alarm_source_scada_short_name) like '%ROTR01%'")
    assert rows.count() == matched.count() > 0
    jobs.alarms_by_line(spark, small_dir, output=scratch)
    assert read_alarms_by_line(spark, scratch).where("line_name = 'ROTR01'").count() == matched.count()
