"""Continuous alarm state: merge each micro-batch of alarm messages into the state table.

Each batch is added to the state table as its own change (latest message per
alarm wins).  The merge is idempotent, so a batch retried after a failure,
before the streaming checkpoint committed it, leaves the same state: a restart
neither loses nor double-applies a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from faultline.plans import alarm_state


def start_alarm_state(stream: DataFrame, state_path: str, checkpoint: str, available_now: bool = True):
    """Start merging the alarm stream into ``state_path``; returns the ``StreamingQuery``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        alarm_state.merge_into_state(batch.sparkSession, state_path, batch)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
