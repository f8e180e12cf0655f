"""Window edges, plant calendar and daylight saving, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faultline.functions.time import hour_window_end, hourly_label, is_shift_end, plant_date, plant_hour, shift_label

GATE = [
    ("2024-01-02 21:00:00", 15, True),
    ("2024-01-02 21:59:59", 15, True),
    ("2024-01-02 22:00:00", 16, False),
    ("2024-03-09 11:00:00", 5, True),
    ("2024-03-10 10:00:00", 5, True),
    ("2024-03-10 11:00:00", 6, False),
    ("2024-11-03 10:00:00", 4, False),
    ("2024-11-03 11:00:00", 5, True),
]


@pytest.fixture(params=["UTC", "America/Chicago", "Asia/Kolkata"])
def session_zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def _ntz(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))


def test_shift_gate_follows_daylight_saving(spark, session_zone):
    df = _ntz(spark, [g[0] for g in GATE]).select(plant_hour(F.col("t")).alias("h"), is_shift_end(F.col("t")).alias("g"))
    assert [(r.h, r.g) for r in df.collect()] == [(h, g) for _, h, g in GATE]


def test_hour_window_end_puts_the_full_hour_in_the_hour_it_ends(spark, session_zone):
    df = _ntz(spark, ["2025-03-09 08:00:00", "2025-03-09 08:00:00.000001", "2025-03-09 08:59:59.999999",
                      "2025-03-09 02:30:00"])
    ends = [r[0] for r in df.select(hour_window_end(F.col("t"))).collect()]
    assert ends == [dt.datetime(2025, 3, 9, 8), dt.datetime(2025, 3, 9, 9), dt.datetime(2025, 3, 9, 9),
                    dt.datetime(2025, 3, 9, 3)]


def test_labels_use_plant_time(spark, session_zone):
    df = _ntz(spark, ["2025-03-05 21:00:00", "2025-03-09 11:00:00"])
    rows = df.select(hourly_label(F.col("t")).alias("h"), shift_label(F.col("t"), 8).alias("s")).collect()
    assert rows[0].h == "2025-03-05 14:00 - 15:00"
    assert rows[0].s == "2025-03-05 07:00 to 2025-03-05 15:00"
    # 2025-03-09 has 23 plant hours: 11:00 UTC is 06:00 CDT, and 03:00 UTC eight hours earlier is 21:00 CST,
    # so the shift label spans nine wall-clock hours.
    assert rows[1].h == "2025-03-09 05:00 - 06:00"
    assert rows[1].s == "2025-03-08 21:00 to 2025-03-09 06:00"


def test_plant_date_crosses_midnight_in_plant_time(spark, session_zone):
    df = _ntz(spark, ["2025-03-06 05:59:59", "2025-03-06 06:00:00"])
    assert [r[0] for r in df.select(plant_date(F.col("t"))).collect()] == [dt.date(2025, 3, 5), dt.date(2025, 3, 6)]


def test_calendar_has_a_23_hour_plant_day_at_the_spring_change(spark, small_dir):
    from faultline import jobs

    calendar = jobs.report_window_calendar(spark, small_dir)
    day = calendar.where(F.col("hourly_label").startswith("2025-03-09 ")).count()
    assert day == 23
    gates = calendar.where(F.col("is_shift_end") & F.col("hourly_label").startswith("2025-03-09 ")).collect()
    assert sorted(r.plant_hour for r in gates) == [5, 15]
