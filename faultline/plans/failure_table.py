"""One table of all failures, whatever their source: alarms, press rejects and failed units, each once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.config import PLANT_TZ, PRESS_LABEL, PRESS_LINE, PRESS_SHOP
from faultline.functions.text import compact_code
from faultline.functions.time import plant_date
from faultline.operators.filters import priority_match, reject_match
from faultline.plans.alarm_state import latest_messages

FAILURE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("station_key", T.StringType()),
    T.StructField("failure", T.StringType()),
    T.StructField("product_serial", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("plant_date", T.DateType()),
])


def alarm_failures(alarms: DataFrame) -> DataFrame:
    """Critical and high alarms by their latest message, so that replays and re-sent alarms add nothing."""
    used = ("alarm_id", "alarm_source_scada_short_name", "alarm_priority_desc", "alarm_description", "activated_at")
    return latest_messages(alarms, used).where(priority_match()).select(
        F.lit("alarm").alias("source"), F.col("alarm_id").alias("event_id"),
        F.col("alarm_source_scada_short_name").alias("code"), F.col("alarm_description").alias("failure"),
        F.lit(None).cast("string").alias("product_serial"), F.col("activated_at").alias("event_time"))


def press_failures(press_files: DataFrame) -> DataFrame:
    """Rejected press results; a file indexed again under the same path and time is the one indexed first."""
    code = F.concat_ws("-", "shop_name", "line_name", "station_name")
    known = F.col("shop_name").isNotNull() & F.col("line_name").isNotNull() & F.col("station_name").isNotNull()
    row = F.struct("file_id", F.when(known, code).alias("code"), "product_serial")
    results = press_files.where(reject_match()).groupBy("relative_path", "last_modified_at").agg(
        F.min_by(row, "file_id").alias("r"))
    return results.select(F.lit("press").alias("source"), F.col("r.file_id").alias("event_id"), "r.code",
                          F.lit(PRESS_LABEL).alias("failure"), "r.product_serial",
                          F.col("last_modified_at").alias("event_time"))


def unit_failures(failures: DataFrame, shop: str = PRESS_SHOP, line: str = PRESS_LINE) -> DataFrame:
    """Recorded failures of units; the records name only the station of the reported line."""
    return failures.select(F.lit("unit").alias("source"), F.col("failure_id").alias("event_id"),
                           F.concat(F.lit(f"{shop}-{line}-"), "station_name").alias("code"),
                           F.col("failure_mode").alias("failure"), "product_serial", F.col("failed_at").alias("event_time"))


def failure_events(tables: Mapping[str, DataFrame], tz: str = PLANT_TZ) -> DataFrame:
    """All failures with a known time; ``station_key`` is null where the station list lacks the code."""
    rows = alarm_failures(tables["scada_alarms"]).unionByName(press_failures(tables["press_files"])).unionByName(
        unit_failures(tables["unit_failures"])).where(F.col("event_time").isNotNull())
    stations = tables["line_stations"].select("station_key")
    found = rows.join(stations, compact_code(rows["code"]) == stations["station_key"], "left")
    return found.withColumn("plant_date", plant_date(F.col("event_time"), tz)).select(*FAILURE_SCHEMA.names)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

FAILURE_EVENTS_SQL = """
WITH f AS (
    SELECT 'alarm' AS source, alarm_id AS event_id, alarm_source_scada_short_name AS code, alarm_description AS failure,
           NULL AS product_serial, activated_at AS event_time
    FROM (SELECT * FROM scada_alarms QUALIFY row_number() OVER (PARTITION BY alarm_id ORDER BY ingested_at DESC) = 1)
    WHERE alarm_priority_desc IN ('critical', 'high')
    UNION ALL
    SELECT 'press', file_id, shop_name || '-' || line_name || '-' || station_name, 'Short-Stab', product_serial, last_modified_at
    FROM press_files WHERE contains(relative_path, 'NOK')
    QUALIFY row_number() OVER (PARTITION BY relative_path, last_modified_at ORDER BY file_id) = 1
    UNION ALL
    SELECT 'unit', failure_id, 'DU02-ROTR01-' || station_name, failure_mode, product_serial, failed_at FROM unit_failures
)
SELECT source, event_id, station_key, failure, product_serial, event_time,
       CAST((event_time AT TIME ZONE 'UTC') AT TIME ZONE 'America/Chicago' AS DATE) AS plant_date
FROM f LEFT JOIN line_stations ON station_key = translate(
    replace(code, ' ', ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE event_time IS NOT NULL
"""
