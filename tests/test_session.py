"""The shared folder and materialised intermediates."""

from __future__ import annotations

import datetime as dt

from faultline.session import materialize, run_dir, shared_dir

from .conftest import assert_same_rows


def test_materialize_round_trips_rows_and_types(spark):
    rows = [(1, "040", dt.datetime(2025, 3, 9, 2, 30, 0, 123456), None), (2, None, None, 1.5)]
    df = spark.createDataFrame(rows, "id bigint, station_name string, t timestamp_ntz, x double")
    copy = materialize(df, spark, "round_trip")
    assert copy.schema.simpleString() == df.schema.simpleString()
    assert_same_rows(copy, rows)
    assert copy.inputFiles() and all(shared_dir(spark).rstrip("/") in f for f in copy.inputFiles())


def test_run_folders_are_new_for_every_run(spark):
    assert run_dir(spark, "job") != run_dir(spark, "job")
