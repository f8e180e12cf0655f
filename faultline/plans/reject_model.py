"""Predict whether a press result will be rejected, from station, time and recent alarms at that station.

Label: the result's path contains ``NOK`` (case-sensitive).  Features:

* the press station as stored (one-hot; unseen and null stations share a bucket),
* plant-local hour of day and day of week (one-hot),
* the number of counted alarms (critical/high, with a description) raised at
  the same station token in each of the two whole UTC hours before the
  press result's hour, as ``log1p`` values,
* the station's reject rate and result count in the hour before (rejects
  cluster in bad hours).

Alarm and press counts are aggregated per (station, hour) first and joined
on that key, so each press row meets at most one count row per feature.  The model
is a Spark MLlib logistic regression trained on results before a time cut
and evaluated on the results after it (held out by time, as it would be
used).  The result is the held-out rows with their reject probability.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.config import PLANT_TZ, REJECT_MARKER
from faultline.functions.time import add_hours, floor_hour, ntz, plant_local
from faultline.operators.counts import alarm_source
from faultline.operators.filters import reject_match

FEATURE_COLUMNS = ("station_vec", "hour_vec", "weekday_vec", "alarms_prev_1h", "alarms_prev_2h",
                   "reject_rate_prev_1h", "files_prev_1h")


def press_examples(tables: Mapping[str, DataFrame], marker: str = REJECT_MARKER, tz: str = PLANT_TZ) -> DataFrame:
    """One labelled example per press result with a path and a time."""
    press = tables["press_files"].where(F.col("relative_path").isNotNull() & F.col("last_modified_at").isNotNull())
    local = plant_local(F.col("last_modified_at"), tz)
    examples = press.select(
        "file_id", "station_name", "last_modified_at",
        reject_match(marker).alias("is_reject"),
        F.hour(local).cast("double").alias("plant_hour"),
        (F.dayofweek(local) - 1).cast("double").alias("weekday"),
        floor_hour(F.col("last_modified_at")).alias("hour_start"),
    )
    alarms = alarm_source().rows(tables).where(F.col("counted") & F.col("event_time").isNotNull())
    per_hour = alarms.groupBy("station_name", floor_hour(F.col("event_time")).alias("alarm_hour")).agg(
        F.count(F.lit(1)).alias("alarms"))
    for lag in (1, 2):
        counts = per_hour.select(F.col("station_name").alias("_station"),
                                 add_hours(F.col("alarm_hour"), lag).alias("_hour"),
                                 F.log1p("alarms").alias(f"alarms_prev_{lag}h"))
        examples = examples.join(counts, (examples["station_name"].eqNullSafe(counts["_station"]))
                                 & (examples["hour_start"] == counts["_hour"]), "left").drop("_station", "_hour")
        examples = examples.fillna({f"alarms_prev_{lag}h": 0.0})
    # The station's own reject rate in the previous hour: rejects come in bad hours.
    results = press.groupBy(F.col("station_name").alias("_station"),
                            floor_hour(F.col("last_modified_at")).alias("_result_hour")).agg(
        F.count(F.lit(1)).alias("_files"), F.count_if(reject_match(marker)).alias("_rejects"))
    previous = results.select("_station", add_hours(F.col("_result_hour"), 1).alias("_hour"),
                              (F.col("_rejects") / F.col("_files")).alias("reject_rate_prev_1h"),
                              F.log1p("_files").alias("files_prev_1h"))
    examples = examples.join(previous, (examples["station_name"].eqNullSafe(previous["_station"]))
                             & (examples["hour_start"] == previous["_hour"]), "left").drop("_station", "_hour")
    examples = examples.fillna({"reject_rate_prev_1h": 0.0, "files_prev_1h": 0.0})
    return examples.withColumn("label", F.col("is_reject").cast("double"))


def reject_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="station_name", outputCol="station_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["station_idx", "plant_hour", "weekday"],
                      outputCols=["station_vec", "hour_vec", "weekday_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def time_cut(examples: DataFrame, train_fraction: float = 0.8):
    """The instant splitting the examples' time span ``train_fraction`` : rest (one global aggregate)."""
    lo, hi = examples.agg(F.min("last_modified_at"), F.max("last_modified_at")).first()
    return lo + (hi - lo) * train_fraction


def press_reject_model(tables: Mapping[str, DataFrame], test_from=None, train_fraction: float = 0.8,
                       examples: DataFrame | None = None) -> DataFrame:
    """Held-out press results after ``test_from`` with the trained model's reject probability.

    ``examples`` may carry ``press_examples`` already materialised, so the
    feature joins are not recomputed by each fitting pass.
    """
    examples = examples if examples is not None else press_examples(tables)
    cut = test_from if test_from is not None else time_cut(examples, train_fraction)
    train = examples.where(F.col("last_modified_at") < ntz(cut))
    test = examples.where(F.col("last_modified_at") >= ntz(cut))
    model = reject_pipeline().fit(train)
    scored = model.transform(test)
    return scored.select("file_id", "station_name", "last_modified_at", "is_reject",
                         vector_to_array("probability")[1].alias("reject_probability"))
