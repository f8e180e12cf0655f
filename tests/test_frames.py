"""The small shared operators: stacking, labelling, sorting and cleaning counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faultline.operators import frames


@pytest.fixture
def counts(spark):
    rows = [(3, "050", "Jam", "alarm"), (3, "040", "Jam", "alarm"), (1, "210", None, "alarm"), (0, "030", None, "alarm")]
    return spark.createDataFrame(rows, "fail_count bigint, station_name string, parameter_name string, origin string")


def test_combine_keeps_equal_keys_and_pads_missing_columns(spark, counts):
    press = frames.label_failures(spark.createDataFrame([(2, "040")], "n bigint, st string"), "st", "Short-Stab",
                                  count="n")
    stacked = frames.combine_counts(counts, press)
    assert stacked.count() == 5
    assert stacked.where(F.col("origin").isNull()).first().parameter_name == "Short-Stab"


def test_sorts_and_zero_drop(counts):
    assert [(r.rank, r.station_name) for r in frames.sort_by_count(counts).collect()] == [
        (1, "040"), (2, "050"), (3, "210"), (4, "030")]
    numeric = frames.sort_by_count_then_station(counts.withColumn("station_name", F.concat(F.lit("0"), "station_name")))
    assert [r.station_name for r in numeric.collect()] == ["0040", "0050", "0210", "0030"]
    assert frames.drop_zero_counts(counts).count() == 3


def test_fill_rename_and_number(spark):
    df = spark.createDataFrame([(None, "050"), (4, "065")], "c bigint, s string")
    out = frames.rename_and_drop(df.withColumn("n", frames.to_number(F.col("s"))).withColumn(
        "c", frames.fill_counts(F.col("c"))), {"c": "fail_count"}, ["s"])
    assert [tuple(r) for r in out.collect()] == [(0, 50), (4, 65)]
