"""Laws between reports: rollups add up, and results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from faultline.plans import history, snapshot
from faultline.sources.tables import load_tables

from .conftest import as_multiset


def test_shift_totals_are_sums_of_their_eight_hours(spark, small_dir):
    tables = load_tables(spark, small_dir)
    hourly = {(r.window_end, r.station_name): r.total for r in history.hourly_failure_counts(tables)
              .groupBy("window_end", "station_name").agg(F.sum("fail_count").alias("total")).collect()}
    for row in history.shift_station_trend(tables).collect():
        summed = sum(hourly.get((row.window_end - dt.timedelta(hours=k), row.station_name), 0) for k in range(8))
        assert summed == row.fail_count


def test_daily_totals_add_up_to_all_time_totals(spark, odd_dir):
    tables = load_tables(spark, odd_dir)
    daily = {r.station_name: r.total for r in history.daily_station_failures(tables).groupBy("station_name")
             .agg(F.sum("total_failures").alias("total")).collect()}
    all_time = {r.station_name: r.fail_count for r in history.pareto_cumulative_share(tables).collect()}
    assert daily == all_time
    last = history.pareto_cumulative_share(tables).orderBy(F.desc("rank")).first()
    assert abs(last.cumulative_share - 1.0) < 1e-12


def test_true_pareto_counts_every_counted_row(spark, small_dir):
    tables = load_tables(spark, small_dir)
    as_of = "2025-03-06 12:00:00"
    total = snapshot.true_station_pareto(tables, as_of, lookback_hours=24).agg(F.sum("fail_count")).first()[0]
    counted = history.counted_failures(tables).where(
        (F.col("event_time") > F.lit("2025-03-05 12:00:00").cast("timestamp_ntz"))
        & (F.col("event_time") <= F.lit(as_of).cast("timestamp_ntz"))).count()
    assert total == counted


def test_results_do_not_depend_on_shuffle_partitions(spark, odd_dir):
    tables = load_tables(spark, odd_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(as_multiset(history.report_history(tables).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
