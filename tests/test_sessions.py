"""Gap sessions stitched across time buckets equal sessions computed over each whole key."""

from __future__ import annotations

import pytest

from faultline.plans import floods
from faultline.sources.tables import load_tables

from .conftest import assert_same_rows, duck


@pytest.mark.parametrize("bucket_minutes,bucket_rows", [(60, 1_000_000), (1, 1_000_000), (7, 1_000_000),
                                                        (1440, 1_000_000), (60, 3), (1440, 2)])
def test_flood_sessions_do_not_depend_on_the_bucketing(spark, odd_dir, bucket_minutes, bucket_rows):
    got = floods.alarm_flood_sessions(load_tables(spark, odd_dir), min_alarms=2, bucket_minutes=bucket_minutes,
                                      bucket_rows=bucket_rows)
    expected = duck(odd_dir).execute(floods.ALARM_FLOOD_SESSIONS_SQL.replace(">= 10", ">= 2")).fetchall()
    assert len(expected) > 100
    assert_same_rows(got, expected)


def test_chattering_bursts_with_a_low_threshold(spark, small_dir):
    got = floods.chattering_alarms(load_tables(spark, small_dir), min_activations=2)
    expected = duck(small_dir).execute(floods.CHATTERING_ALARMS_SQL.replace(">= 3", ">= 2")).fetchall()
    assert_same_rows(got, expected)


def test_replayed_rows_stay_in_their_session(spark):
    from faultline.sources.tables import SCADA_ALARMS
    import datetime as dt

    base = dt.datetime(2025, 3, 5, 20, 0)
    # Made-up alarm rows: a burst of 11 alarms ten seconds apart, one of them replayed, then one alarm much later.
    times = [base + dt.timedelta(seconds=10 * i) for i in range(11)] + [base + dt.timedelta(minutes=30)]
    rows = [(i, "DU02-ROTR01-040", 7, "Door open", "high", t, None, t) for i, t in enumerate(times)]
    rows.append(rows[3])
    tables = {"scada_alarms": spark.createDataFrame(rows, SCADA_ALARMS)}
    floods_found = floods.alarm_flood_sessions(tables).collect()
    # Slices of at most two rows split the burst across many buckets; the result must not change.
    assert floods_found == floods.alarm_flood_sessions(tables, bucket_rows=2).collect()
    assert [(r.session_start, r.session_end, r.alarms, r.alarm_rows) for r in floods_found] == [
        (times[0], times[10], 11, 12)]
