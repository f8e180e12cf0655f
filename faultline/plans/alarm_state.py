"""Current alarm state: one row per alarm, the message with the greatest ``ingested_at``.

An alarm is sent while active and again after it clears; the state keeps
the latest message, so a cleared alarm shows its ``cleared_at``.  Rows with
equal ``(alarm_id, ingested_at)`` are identical copies, so the merge is
order- and batch-independent, and merging the same messages twice changes
nothing.

The latest message per alarm is a ``max_by`` aggregation, reduced map-side,
so an alarm with many messages never gathers them in one task.

On files, the state is kept as versions and changes: every merge writes only
its own messages, as a new numbered folder of ``changes``, and every
``COMPACT_EVERY`` merges the latest messages so far are written as a new
numbered folder of ``versions``.  Readers take the newest complete version
and the complete changes after it.  Nothing is overwritten, so a stop at any
step loses nothing: an unfinished folder lacks its success marker and is
ignored, and messages merged again by a retry change nothing.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.config import DEFAULT_AS_OF
from faultline.functions.text import station_from_source
from faultline.functions.time import add_hours, micros_between, ntz
from faultline.session import list_names, path_exists
from faultline.sources.tables import SCADA_ALARMS

STATE_COLUMNS = tuple(f.name for f in SCADA_ALARMS.fields)


def latest_messages(messages: DataFrame, columns: Sequence[str] = STATE_COLUMNS) -> DataFrame:
    """One row per ``alarm_id``: the ``columns`` of its message with the greatest ``ingested_at``."""
    latest = messages.where(F.col("alarm_id").isNotNull()).groupBy("alarm_id").agg(
        F.max_by(F.struct(*columns), F.col("ingested_at")).alias("m"))
    return latest.select(*[F.col(f"m.{c}").alias(c) for c in columns])


def merge_alarm_state(state: DataFrame | None, messages: DataFrame) -> DataFrame:
    """Merge new messages over a state table; an older message never replaces a newer one."""
    incoming = messages.select(*STATE_COLUMNS)
    combined = incoming if state is None else state.select(*STATE_COLUMNS).unionByName(incoming)
    return latest_messages(combined)


def alarm_state(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The current state of every alarm from all messages."""
    return latest_messages(tables["scada_alarms"])


def active_alarms_at(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Alarms active at ``as_of`` by the state known then (messages ingested by ``as_of``)."""
    at = ntz(as_of)
    known = latest_messages(tables["scada_alarms"].where(F.col("ingested_at") <= at))
    active = known.where((F.col("activated_at") <= at) & (F.col("cleared_at").isNull() | (F.col("cleared_at") > at)))
    return active.select("alarm_id", "alarm_source_scada_short_name",
                         station_from_source(F.col("alarm_source_scada_short_name")).alias("station_name"),
                         "alarm_description", "alarm_priority_desc", "activated_at")


# Merges between two versions of the state table.
COMPACT_EVERY = 50


def _numbered(spark: SparkSession, folder: str) -> dict[int, bool]:
    """The numbered folders under ``folder`` and whether each is complete."""
    return {int(name): path_exists(spark, os.path.join(folder, name, "_SUCCESS"))
            for name in list_names(spark, folder) if name.isdigit()}


def _state_files(spark: SparkSession, state_path: str) -> tuple[int, list[str]]:
    """Number of the newest complete version (-1: none) and the folders that make up the state."""
    versions, changes = os.path.join(state_path, "versions"), os.path.join(state_path, "changes")
    version = max((n for n, complete in _numbered(spark, versions).items() if complete), default=-1)
    folders = [os.path.join(versions, str(version))] if version >= 0 else []
    later = (n for n, complete in _numbered(spark, changes).items() if complete and n > version)
    return version, folders + [os.path.join(changes, str(n)) for n in sorted(later)]


def read_state(spark: SparkSession, state_path: str) -> DataFrame | None:
    """The state table, or None while nothing has been merged."""
    _, folders = _state_files(spark, state_path)
    return latest_messages(spark.read.schema(SCADA_ALARMS).parquet(*folders)) if folders else None


def merge_into_state(spark: SparkSession, state_path: str, messages: DataFrame,
                     compact_every: int = COMPACT_EVERY) -> None:
    """Merge ``messages`` into the state table at ``state_path``; one writer at a time.

    A new version numbered ``n`` holds all changes up to ``n``.
    """
    changes = os.path.join(state_path, "changes")
    number = max(_numbered(spark, changes), default=-1) + 1
    incoming = messages.select(*STATE_COLUMNS).where(F.col("alarm_id").isNotNull())
    incoming.write.parquet(os.path.join(changes, str(number)))
    version, _ = _state_files(spark, state_path)
    if number - version >= compact_every:
        # A version whose writing was stopped is written anew.
        read_state(spark, state_path).write.mode("overwrite").parquet(os.path.join(state_path, "versions", str(number)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

ALARM_STATE_UPSERT_SQL = """
SELECT alarm_id, alarm_source_scada_short_name, alarm_code, alarm_description, alarm_priority_desc,
       activated_at, cleared_at, ingested_at
FROM scada_alarms
WHERE alarm_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY alarm_id ORDER BY ingested_at DESC) = 1
"""

ACTIVE_ALARMS_AT_SQL = """
WITH known AS (
    SELECT * FROM scada_alarms
    WHERE ingested_at <= TIMESTAMP '2025-03-05 21:00:00' AND alarm_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY alarm_id ORDER BY ingested_at DESC) = 1
)
SELECT alarm_id, alarm_source_scada_short_name, split_part(alarm_source_scada_short_name, '-', -1) AS station_name,
       alarm_description, alarm_priority_desc, activated_at
FROM known
WHERE activated_at <= TIMESTAMP '2025-03-05 21:00:00'
  AND (cleared_at IS NULL OR cleared_at > TIMESTAMP '2025-03-05 21:00:00')
"""


def standing_alarms(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF, min_hours: int = 8) -> DataFrame:
    """Alarms active at ``as_of`` for more than ``min_hours`` (a shift), by their latest known state.

    Standing alarms stay on the operator's screen without being acted on;
    ``active_hours`` is how long each has been active at ``as_of``.
    """
    active = active_alarms_at(tables, as_of)
    hours = micros_between(F.col("activated_at"), ntz(as_of)) / F.lit(3_600_000_000.0)
    return active.where(F.col("activated_at") < add_hours(ntz(as_of), -min_hours)).select(
        "alarm_id", "alarm_source_scada_short_name", "station_name", "alarm_description", "alarm_priority_desc",
        "activated_at", hours.alias("active_hours"))


STANDING_ALARMS_SQL = """
WITH known AS (
    SELECT * FROM scada_alarms
    WHERE ingested_at <= TIMESTAMP '2025-03-05 21:00:00' AND alarm_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY alarm_id ORDER BY ingested_at DESC) = 1
)
SELECT alarm_id, alarm_source_scada_short_name, split_part(alarm_source_scada_short_name, '-', -1) AS station_name,
       alarm_description, alarm_priority_desc, activated_at,
       (epoch_us(TIMESTAMP '2025-03-05 21:00:00') - epoch_us(activated_at)) / 3600000000.0 AS active_hours
FROM known
WHERE activated_at < TIMESTAMP '2025-03-05 13:00:00'
  AND (cleared_at IS NULL OR cleared_at > TIMESTAMP '2025-03-05 21:00:00')
"""
