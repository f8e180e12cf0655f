"""Alarm floods: bursts of alarms from one source with no long pause between activations.

A flood is a gap session of one source (tags compared exactly, all
priorities) in which each activation follows the previous one within a
minute, holding at least ten distinct alarms.  Replayed rows share their
original's activation time, so they never split or start a session; they
only add to ``alarm_rows``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.sessions import gap_sessions

SOURCE = "alarm_source_scada_short_name"


def alarm_flood_sessions(tables: Mapping[str, DataFrame], gap_seconds: int = 60, min_alarms: int = 10,
                         bucket_minutes: int = 60, bucket_rows: int = 1_000_000) -> DataFrame:
    """One row per flood: first and last activation, distinct alarms and rows (replays included)."""
    rows = tables["scada_alarms"].select(SOURCE, "activated_at", "alarm_id")
    sessions = gap_sessions(rows, SOURCE, "activated_at", gap_seconds, "alarm_id", bucket_minutes, bucket_rows)
    floods = sessions.groupBy(SOURCE, "session_start").agg(
        F.max("activated_at").alias("session_end"),
        F.count_distinct("alarm_id").alias("alarms"),
        F.count(F.lit(1)).alias("alarm_rows"),
    )
    return floods.where(F.col("alarms") >= min_alarms).select(SOURCE, "session_start", "session_end", "alarms",
                                                              "alarm_rows")


# Sessions are cut over distinct (source, time) pairs, so replayed rows (equal times) cannot be split.
ALARM_FLOOD_SESSIONS_SQL = """
WITH r AS (
    SELECT alarm_source_scada_short_name AS src, activated_at AS t, alarm_id
    FROM scada_alarms WHERE alarm_source_scada_short_name IS NOT NULL AND activated_at IS NOT NULL
), times AS (
    SELECT DISTINCT src, t FROM r
), g AS (
    SELECT src, t, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 60 SECOND THEN 1 ELSE 0 END AS s
    FROM times WINDOW w AS (PARTITION BY src ORDER BY t)
), i AS (
    SELECT src, t, sum(s) OVER (PARTITION BY src ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT r.src AS alarm_source_scada_short_name, min(r.t) AS session_start, max(r.t) AS session_end,
       CAST(count(DISTINCT r.alarm_id) AS BIGINT) AS alarms, CAST(count(*) AS BIGINT) AS alarm_rows
FROM r JOIN i USING (src, t)
GROUP BY r.src, i.sid
HAVING count(DISTINCT r.alarm_id) >= 10
"""


def chattering_alarms(tables: Mapping[str, DataFrame], gap_seconds: int = 60, min_activations: int = 3,
                      bucket_minutes: int = 60, bucket_rows: int = 1_000_000) -> DataFrame:
    """Chattering: one source and alarm code activating again and again with no gap over a minute.

    A burst is a gap session per (source tag, alarm code), both compared
    exactly, with at least ``min_activations`` distinct alarm ids.  Such an
    alarm floods the operator with repeats of one condition; it is the usual
    first target of alarm clean-up.
    """
    rows = tables["scada_alarms"].select(SOURCE, "alarm_code", "activated_at", "alarm_id")
    sessions = gap_sessions(rows, [SOURCE, "alarm_code"], "activated_at", gap_seconds, "alarm_id", bucket_minutes,
                            bucket_rows)
    bursts = sessions.groupBy(SOURCE, "alarm_code", "session_start").agg(
        F.max("activated_at").alias("burst_end"),
        F.count_distinct("alarm_id").alias("activations"),
        F.count(F.lit(1)).alias("alarm_rows"),
    )
    return bursts.where(F.col("activations") >= min_activations).select(
        SOURCE, "alarm_code", F.col("session_start").alias("burst_start"), "burst_end", "activations", "alarm_rows")


# Bursts are cut over distinct (source, code, time) triples, so replayed rows cannot be split.
CHATTERING_ALARMS_SQL = """
WITH r AS (
    SELECT alarm_source_scada_short_name AS src, alarm_code AS code, activated_at AS t, alarm_id
    FROM scada_alarms
    WHERE alarm_source_scada_short_name IS NOT NULL AND alarm_code IS NOT NULL AND activated_at IS NOT NULL
), times AS (
    SELECT DISTINCT src, code, t FROM r
), g AS (
    SELECT src, code, t,
           CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 60 SECOND THEN 1 ELSE 0 END AS s
    FROM times WINDOW w AS (PARTITION BY src, code ORDER BY t)
), i AS (
    SELECT src, code, t, sum(s) OVER (PARTITION BY src, code ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT r.src AS alarm_source_scada_short_name, r.code AS alarm_code, min(r.t) AS burst_start, max(r.t) AS burst_end,
       CAST(count(DISTINCT r.alarm_id) AS BIGINT) AS activations, CAST(count(*) AS BIGINT) AS alarm_rows
FROM r JOIN i USING (src, code, t)
GROUP BY r.src, r.code, i.sid
HAVING count(DISTINCT r.alarm_id) >= 3
"""
