"""Continuous alerts on alarms that are still active some minutes after they were raised.

An alarm's alert is due ten minutes after its activation, judged by what had
arrived until then: its latest message must still show it active.  The alert is
emitted when a message that arrived after that moment has been read, once, and
never revised.  A message read only after that, although it arrived before, comes
too late to raise or withdraw an alert.

Each micro-batch keeps the alarms whose alert is not due yet, and the greatest
arrival so far, under its own id, and the next batch starts from there.  A batch
that is retried after a stop writes the same files again, so no alert is lost or
doubled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.config import LINE
from faultline.functions.text import station_from_source
from faultline.functions.time import add_minutes, ntz
from faultline.operators.filters import line_match, priority_match
from faultline.session import path_exists, remove_made_folder

ALERT_SCHEMA = T.StructType([
    T.StructField("alarm_id", T.LongType()),
    T.StructField("activated_at", T.TimestampNTZType()),
    T.StructField("alert_at", T.TimestampNTZType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("alarm_description", T.StringType()),
])
_WAITING = T.StructType([*ALERT_SCHEMA.fields, T.StructField("ingested_at", T.TimestampNTZType())])
_REACHED = T.StructType([T.StructField("reached", T.TimestampNTZType())])


def active_at_alert(messages: DataFrame, line: str = LINE, after_minutes: int = 10) -> DataFrame:
    """Messages of critical and high alarms of the line that arrive before their alert and show the alarm active then."""
    rows = messages.withColumn("alert_at", add_minutes(F.col("activated_at"), after_minutes))
    return rows.where(
        line_match(line) & priority_match() & (F.col("ingested_at") <= F.col("alert_at"))
        & (F.col("cleared_at").isNull() | (F.col("cleared_at") > F.col("alert_at")))).select(
        "alarm_id", "activated_at", "alert_at",
        station_from_source(F.col("alarm_source_scada_short_name")).alias("station_name"), "alarm_description", "ingested_at")


def without_later_message(waiting: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows of ``waiting`` that no other message of their alarm followed before the alert; replays count once."""
    later = messages.select(F.col("alarm_id").alias("id"), F.col("ingested_at").alias("then"))
    followed = ((F.col("id") == F.col("alarm_id")) & (F.col("then") > F.col("ingested_at"))
                & (F.col("then") <= F.col("alert_at")))
    return waiting.dropDuplicates(["alarm_id", "ingested_at"]).join(later, followed, "left_anti")


class AlarmAlerts:
    """``foreachBatch`` step that writes the alerts due by a batch's greatest arrival to ``output``."""

    def __init__(self, output: str, state_dir: str, **rule):
        self.output = output
        self.state_dir = state_dir
        self.rule = rule
        self._made: list[int] = []

    def _folder(self, batch_id: int, part: str) -> str:
        return os.path.join(self.state_dir, str(batch_id), part)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        waiting, before = active_at_alert(batch, **self.rule), None
        if batch_id > 0:
            before = spark.read.schema(_REACHED).parquet(self._folder(batch_id - 1, "reached")).first().reached
            if before is not None:
                waiting = waiting.where(F.col("alert_at") >= ntz(before))
            waiting = waiting.unionByName(spark.read.schema(_WAITING).parquet(self._folder(batch_id - 1, "waiting")))
        latest = batch.agg(F.max("ingested_at")).first()[0]
        reached = max((t for t in (before, latest) if t is not None), default=None)
        still_active = without_later_message(waiting, batch).persist()  # only alarms raised within the last minutes
        try:
            due = F.lit(False) if reached is None else F.col("alert_at") < ntz(reached)
            still_active.where(due).select(*ALERT_SCHEMA.names).write.mode("overwrite").parquet(
                os.path.join(self.output, f"batch_id={batch_id}"))
            still_active.where(~due).write.mode("overwrite").parquet(self._folder(batch_id, "waiting"))
        finally:
            still_active.unpersist()
        spark.createDataFrame([(reached,)], _REACHED).coalesce(1).write.mode("overwrite").parquet(
            self._folder(batch_id, "reached"))
        self._made.append(batch_id)
        while self._made[0] < batch_id - 1:  # a retry of this batch reads only the one before
            remove_made_folder(spark, os.path.join(self.state_dir, str(self._made.pop(0))))


def start_alarm_alerts(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True, **rule):
    """Start alerting on the alarm stream; returns the ``StreamingQuery``."""
    step = AlarmAlerts(output, os.path.join(checkpoint, "alerts"), **rule)
    writer = stream.writeStream.option("checkpointLocation", os.path.join(checkpoint, "stream")).foreachBatch(step)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """All alerts emitted so far."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(output).select(*ALERT_SCHEMA.names)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the alerts once everything has been read.
# ---------------------------------------------------------------------------

STREAM_ALARM_ALERTS_SQL = """
WITH m AS (SELECT DISTINCT *, activated_at + INTERVAL 10 MINUTE AS alert_at FROM scada_alarms)
SELECT alarm_id, activated_at, alert_at, split_part(alarm_source_scada_short_name, '-', -1) AS station_name, alarm_description
FROM m
WHERE contains(translate(alarm_source_scada_short_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), 'ROTR01')
  AND alarm_priority_desc IN ('critical', 'high') AND ingested_at <= alert_at
  AND (cleared_at IS NULL OR cleared_at > alert_at) AND alert_at < (SELECT max(ingested_at) FROM scada_alarms)
  AND NOT EXISTS (SELECT 1 FROM m n WHERE n.alarm_id = m.alarm_id AND n.ingested_at > m.ingested_at
                                      AND n.ingested_at <= m.alert_at)
"""
