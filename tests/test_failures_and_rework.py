"""Failures in one table, rework, alarms before rejects and alerts, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from faultline import jobs
from faultline.plans import reject_causes, rework
from faultline.sources.sinks import newest_version, write_version
from faultline.streaming import alerts
from faultline.streaming.sources import read_stream

from .conftest import assert_same_rows, duck
from .landing import deliver_by_day

NOON = dt.datetime(2025, 3, 5, 12)


def at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def test_rework_follows_a_part_until_it_passes(spark):
    attempts = [("040", "passed again", at(0), True), ("040", "passed again", at(1), True), ("040", "passed again", at(2), False),
                ("040", "passed again", at(3), True), ("040", "open", at(0), False), ("040", "open", at(1), True),
                ("040", "open", at(2), True), ("050", "open", at(3), False), ("040", "once", at(0), True)]
    df = spark.createDataFrame(attempts, "station_name string, product_serial string, at timestamp_ntz, rejected boolean")
    assert_same_rows(rework.rework_outcomes(df), [
        ("040", "passed again", at(0), at(2), 2, True), ("040", "open", at(1), None, 1, True), ("040", "once", at(0), None, 0, True)])


def test_results_follow_alarms_up_to_the_last_microsecond(spark):
    width = 600_000_000
    times = [0, 1, width - 1, width, width + 5, 2 * width, 2 * width + 5, 2 * width + 6, 5 * width]
    results = spark.createDataFrame([("s", t, 2, t % 2) for t in times], "station_key string, at long, results long, rejects long")
    raised = {"a": [1, 5], "b": [width + 5, width - 1], "c": [width + 6], "d": [6 * width], "e": [0, 2 * width + 6]}
    alarms = spark.createDataFrame([("s", d, t) for d, ts in raised.items() for t in ts],
                                   "station_key string, alarm_description string, at long")
    want = []
    for name, moments in raised.items():
        after = [t for t in times if any(a <= t <= a + width for a in moments)]
        if after:
            want.append((name, 2 * len(after), sum(t % 2 for t in after)))
    found = reject_causes.alarm_reject_association(results, alarms)
    assert_same_rows(found.select("alarm_description", "results", "rejects"), want)


def test_a_failure_that_changes_its_date_is_kept_once(spark, scratch):
    for days in (0, 1):
        rows = spark.createDataFrame([(1, NOON.date() + dt.timedelta(days=days))], "event_id long, plant_date date")
        write_version(rows, scratch, ["plant_date"])
    assert spark.read.parquet(newest_version(spark, scratch)).count() == 1
    os.makedirs(os.path.join(scratch, "2"))  # a version whose writing was stopped
    assert newest_version(spark, scratch) == os.path.join(scratch, "1")


def test_failures_of_one_day_are_read_alone(spark, small_dir, scratch):
    day = jobs.failure_events(spark, small_dir, output=scratch).where("plant_date = date'2025-03-05'")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "plant_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert day.count() > 0


def test_alerts_are_the_same_after_a_restart(spark, small_dir, scratch):
    landing, out, checkpoint = (os.path.join(scratch, n) for n in ("landing", "out", "checkpoint"))
    emitted = []
    for days in ((0, 9), (10, None)):
        deliver_by_day(os.path.join(small_dir, "scada_alarms.parquet"), "scada_alarms", landing, *days)
        stream = read_stream(spark, landing, "scada_alarms", max_files_per_trigger=3)
        alerts.start_alarm_alerts(stream, out, checkpoint).awaitTermination()
        emitted.append({tuple(r) for r in alerts.read_alerts(spark, out).collect()})
    assert emitted[0] and emitted[0] < emitted[1]
    assert_same_rows(alerts.read_alerts(spark, out), duck(small_dir).execute(alerts.STREAM_ALARM_ALERTS_SQL).fetchall())
