"""Hand-built rows that pin each filter and ordering rule of the hourly and shift reports.

The plant rows below are made up for the test.  All times are UTC on
2024-01-02; ``as_of`` 21:05 is 15:05 in Chicago, so the shift gate is open.
"""

from __future__ import annotations

import datetime as dt

import pytest

from faultline.operators import joins
from faultline.plans import history, snapshot
from faultline.sources.tables import PRESS_FILES, SCADA_ALARMS

AS_OF = "2024-01-02 21:05:00"


def _t(hhmm: str | None) -> dt.datetime | None:
    if hhmm is None:
        return None
    h, m = hhmm.split(":")
    return dt.datetime(2024, 1, 2, int(h), int(m))


# (source tag, description, priority, activation time): what each row checks is in the comment.
ALARMS = [
    ("DU02-ROTR01-010", "Gripper fault", "critical", "20:10"),   # plain match
    ("DU02-rotr01-010", "Gripper fault", "high", "20:20"),       # line match ignores case
    ("DU02-ROTR01-010", "Gripper fault", "high", "20:00"),       # on the hourly cutoff: shift only
    ("DU02-ROTR01-020", "Door open", "high", "21:03"),           # after the hour label, still counted
    ("DU02-ROTR01-020", "Door open", "High", "20:30"),           # priority is case-sensitive
    ("DU02-ROTR01-030", None, "critical", "20:30"),              # null description: a zero group
    ("ROTR01", "E-stop", "critical", "21:00"),                   # no dash; on the window end
    ("DU02-STTR01-010", "Gripper fault", "critical", "20:15"),   # another line
    ("DU02-ROTR01-040", "Short-Stab", "high", "20:50"),          # same key as the press row; not merged
    ("DU02-ROTR01-020", "Door open", "high", "14:00"),           # shift only
    ("DU02-ROTR01-020", "Door open", "high", "13:00"),           # on the shift cutoff
    ("DU02-ROTR01-020", "Door open", "high", None),              # no time
    (None, "Door open", "high", "20:30"),                        # no source
]

# (shop, line, station, path, file name, time)
PRESS = [
    ("DU02", "ROTR01", "040", "p/NOK/1.csv", "1.csv", "20:05"),      # plain match
    ("DU02", "ROTR01", "040", "p/NOK/1.csv", "1.csv", "20:05"),      # duplicate, counted again
    ("DU02", "ROTR01", "040", "p/NOKIA/2.csv", "2.csv", "20:45"),    # any substring matches
    ("DU02", "ROTR01", "040", "p/nok/3.csv", "3.csv", "20:10"),      # marker is case-sensitive
    ("DU02", "ROTR01", "040", "p/OK/4.csv", "4.csv", "20:10"),       # good part
    ("DU02", "ROTR01", "050", "p/NOK/5.csv", "5.csv", "20:10"),      # another station
    ("DU02", "rotr01", "040", "p/NOK/6.csv", "6.csv", "20:10"),      # equality is case-sensitive
    ("DU01", "ROTR01", "040", "p/NOK/7.csv", "7.csv", "20:10"),      # another shop
    ("DU02", "ROTR01", "040", "p/NOK/", None, "20:30"),              # passes, adds nothing
    ("DU02", "ROTR01", "040", "p/NOK/9.csv", "9.csv", "15:00"),      # shift only
]


@pytest.fixture(scope="module")
def tables(spark):
    alarm_rows = [(i, src, 100 + i, desc, prio, _t(at), None, _t(at) or _t("23:00"))
                  for i, (src, desc, prio, at) in enumerate(ALARMS)]
    press_rows = [(i, shop, line, st, path, name, f"SN{i}", 10, _t(at), _t(at))
                  for i, (shop, line, st, path, name, at) in enumerate(PRESS)]
    return {"scada_alarms": spark.createDataFrame(alarm_rows, SCADA_ALARMS),
            "press_files": spark.createDataFrame(press_rows, PRESS_FILES)}


def _report(df):
    return [(r.fail_count, r.station_name, r.parameter_name) for r in df.orderBy("rank").collect()]


def _pareto(df):
    return [(r.station_name, r.fail_count) for r in df.orderBy("rank").collect()]


def test_hourly_report_and_pareto(tables):
    assert _report(snapshot.hourly_fail_report(tables, AS_OF)) == [
        (3, "040", "Short-Stab"), (2, "010", "Gripper fault"), (1, "020", "Door open"), (1, "040", "Short-Stab"),
        (1, "ROTR01", "E-stop"), (0, "030", None)]
    assert _pareto(snapshot.hourly_station_pareto(tables, AS_OF)) == [
        ("040", 4), ("010", 2), ("020", 1), ("ROTR01", 1), ("030", 0)]


def test_top_n_cut_comes_before_the_station_sum(tables):
    assert _report(snapshot.hourly_fail_report(tables, AS_OF, n=3)) == [
        (3, "040", "Short-Stab"), (2, "010", "Gripper fault"), (1, "020", "Door open")]
    assert _pareto(snapshot.hourly_station_pareto(tables, AS_OF, n=3)) == [("040", 3), ("010", 2), ("020", 1)]


def test_shift_summary_covers_eight_hours_and_keeps_press_rejects(tables):
    assert _report(snapshot.shift_fail_report(tables, AS_OF)) == [
        (4, "040", "Short-Stab"), (3, "010", "Gripper fault"), (2, "020", "Door open"), (1, "040", "Short-Stab"),
        (1, "ROTR01", "E-stop")]
    assert _pareto(snapshot.shift_station_pareto(tables, AS_OF)) == [("040", 5), ("010", 3), ("020", 2), ("ROTR01", 1)]


def test_shift_summary_as_written_is_last_hour_alarms_only(tables):
    assert _report(snapshot.shift_fail_report_as_written(tables, AS_OF)) == [
        (2, "010", "Gripper fault"), (1, "020", "Door open"), (1, "040", "Short-Stab"), (1, "ROTR01", "E-stop")]
    assert _pareto(snapshot.shift_station_pareto_as_written(tables, AS_OF)) == [
        ("010", 2), ("020", 1), ("040", 1), ("ROTR01", 1)]


def test_shift_reports_are_empty_outside_the_gate(tables):
    assert snapshot.shift_fail_report(tables, "2024-01-02 22:05:00").count() == 0
    assert snapshot.shift_station_pareto(tables, "2024-01-02 22:05:00").count() == 0


def test_backfilled_hour_equals_the_snapshot_on_the_hour(tables):
    rows = history.hourly_backfill(tables).where("window_end = timestamp_ntz'2024-01-02 21:00:00'")
    assert _report(rows) == [(3, "040", "Short-Stab"), (2, "010", "Gripper fault"), (1, "040", "Short-Stab"),
                             (1, "ROTR01", "E-stop"), (0, "030", None)]
    assert _report(rows) == _report(snapshot.hourly_fail_report(tables, "2024-01-02 21:00:00"))


def test_backfilled_shift_equals_the_snapshot(tables):
    shift_end = "2024-01-02 21:00:00"
    rows = history.shift_backfill(tables).where(f"window_end = timestamp_ntz'{shift_end}'")
    assert _report(rows.where("report = 'shift'")) == _report(snapshot.shift_fail_report(tables, shift_end))
    assert _pareto(rows.where("report = 'shift_pareto'")) == _pareto(snapshot.shift_station_pareto(tables, shift_end))


def test_pareto_total_equals_report_total(tables):
    report = snapshot.hourly_fail_report(tables, AS_OF).groupBy().sum("fail_count").first()[0]
    pareto = snapshot.hourly_station_pareto(tables, AS_OF).groupBy().sum("fail_count").first()[0]
    assert report == pareto == 8


def test_override_replaces_matching_stations_only(spark):
    totals = spark.createDataFrame([("210", 7), ("040", 4)], "station_name string, fail_count bigint")
    overrides = spark.createDataFrame([("210", 2), ("999", 5)], "station_name string, fail_count bigint")
    merged = {r.station_name: r.fail_count for r in joins.override_station_counts(totals, overrides).collect()}
    assert merged == {"040": 4, "210": 2}
    empty = spark.createDataFrame([], "station_name string, fail_count bigint")
    unchanged = {r.station_name: r.fail_count for r in joins.override_station_counts(totals, empty).collect()}
    assert unchanged == {"210": 7, "040": 4}
