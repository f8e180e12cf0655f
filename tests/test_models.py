"""Held-out accuracy of the learned jobs: they must beat naive baselines on data they did not see."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from faultline.plans import forecast, history, reject_model
from faultline.sources.tables import load_tables

from .conftest import data_root

CUTS = ["2025-03-15 21:00:00", "2025-03-17 11:00:00", "2025-03-18 21:00:00", "2025-03-20 11:00:00",
        "2025-03-21 21:00:00"]


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, os.path.join(data_root(), "sf0.01"))


def test_forecast_beats_repeating_the_previous_shift(spark, tables):
    trend = history.shift_station_trend(tables).cache()
    model_errors, naive_errors = [], []
    for cut in CUTS:
        predicted = {r.station_name: (r.forecast_failures, r.window_start, r.window_end)
                     for r in forecast.failure_count_forecast(tables, train_until=cut).collect()}
        _, start, end = next(iter(predicted.values()))
        assert end - start == dt.timedelta(hours=8) and start >= dt.datetime.fromisoformat(cut)
        actual = {r.station_name: r.fail_count for r in trend.where(F.col("window_end") == F.lit(end)).collect()}
        previous_end = trend.where(F.col("window_end") < F.lit(dt.datetime.fromisoformat(cut) + dt.timedelta(
            hours=1))).agg(F.max("window_end")).first()[0]
        previous = {r.station_name: r.fail_count
                    for r in trend.where(F.col("window_end") == F.lit(previous_end)).collect()}
        for station, (value, _, _) in predicted.items():
            model_errors.append(abs(value - actual.get(station, 0)))
            naive_errors.append(abs(previous.get(station, 0) - actual.get(station, 0)))
    assert sum(model_errors) < sum(naive_errors)


def test_reject_model_ranks_held_out_rejects_above_chance(spark, tables):
    scored = reject_model.press_reject_model(tables).withColumn("y", F.col("is_reject").cast("double"))
    last_train = reject_model.time_cut(reject_model.press_examples(tables))
    assert scored.where(F.col("last_modified_at") < F.lit(last_train)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="reject_probability", labelCol="y").evaluate(scored)
    assert auc > 0.52
