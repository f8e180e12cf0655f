"""Data-quality audits of the feeds behind the reports.

They measure what the exact report filters miss or over-count: source tags
that are not in the station list, press codes that miss the exact filter
only by case or spacing, replayed and re-sent alarm messages, re-indexed
press files, and rows that arrived after their hour was reported.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.config import LATE_ALLOWANCE_MINUTES, PRESS_LINE, PRESS_SHOP, PRESS_STATION, REJECT_MARKER
from faultline.functions.text import ascii_upper
from faultline.functions.time import add_minutes, hour_window_end, micros_between
from faultline.operators.counts import default_sources, failure_rows
from faultline.operators.filters import reject_match
from faultline.sources.tables import ARRIVAL_TIME, EVENT_TIME

_WHITESPACE_EDGES = r"^\s+|\s+$"


def _trim_whitespace(c: Column) -> Column:
    return F.regexp_replace(c, _WHITESPACE_EDGES, "")


def source_tag_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Source tags not exactly in the station list, with their row counts and likely station.

    Tags are reduced to one row each before they meet the station list.
    """
    tags = tables["scada_alarms"].groupBy("alarm_source_scada_short_name").agg(F.count(F.lit(1)).alias("row_count"))
    stations = tables["line_stations"].select("station_key").distinct()
    unknown = tags.join(stations, tags["alarm_source_scada_short_name"] == stations["station_key"], "left_anti")
    cleaned = unknown.withColumn("clean_tag", ascii_upper(_trim_whitespace(F.col("alarm_source_scada_short_name"))))
    likely = cleaned.join(stations.withColumnRenamed("station_key", "likely_station_key"),
                          F.col("clean_tag") == F.col("likely_station_key"), "left")
    return likely.select("alarm_source_scada_short_name", "row_count", "likely_station_key")


def press_code_audit(tables: Mapping[str, DataFrame], shop: str = PRESS_SHOP, line: str = PRESS_LINE,
                     station: str = PRESS_STATION, marker: str = REJECT_MARKER) -> DataFrame:
    """Press rows the exact location filter misses only by case, spacing or a missing leading zero."""
    s = _trim_whitespace(F.col("station_name"))
    padded_station = F.when(F.length(s) < len(station), F.lpad(s, len(station), "0")).otherwise(s)
    exact = (F.col("shop_name") == shop) & (F.col("line_name") == line) & (F.col("station_name") == station)
    near = ((ascii_upper(_trim_whitespace(F.col("shop_name"))) == shop.upper())
            & (ascii_upper(_trim_whitespace(F.col("line_name"))) == line.upper())
            & (ascii_upper(padded_station) == station.upper()))
    rows = tables["press_files"].where(near & ~exact)
    return rows.groupBy("shop_name", "line_name", "station_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(reject_match(marker) & F.col("file_name").isNotNull()).alias("nok_rows"),
    )


def duplicate_alarm_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per hour: rows, distinct messages, replayed rows, distinct alarms and alarms sent more than once.

    Three stacked aggregations (message, alarm, hour) replace distinct
    counts, so a hot hour or alarm is reduced map-side at every level.
    """
    rows = tables["scada_alarms"].where(F.col("activated_at").isNotNull())
    rows = rows.withColumn("window_end", hour_window_end(F.col("activated_at")))
    messages = rows.groupBy("window_end", "alarm_id", "ingested_at").agg(F.count(F.lit(1)).alias("copies"))
    alarms = messages.groupBy("window_end", "alarm_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("messages"))
    hourly = alarms.groupBy("window_end").agg(
        F.sum("rows").cast("long").alias("row_count"),
        F.sum("messages").cast("long").alias("messages"),
        F.count(F.lit(1)).alias("alarms"),
        F.count_if(F.col("messages") >= 2).alias("resent_alarms"),
    )
    return hourly.select("window_end", "row_count", "messages",
                         (F.col("row_count") - F.col("messages")).alias("replayed_rows"), "alarms", "resent_alarms")


def press_reindexed_files(tables: Mapping[str, DataFrame], marker: str = REJECT_MARKER) -> DataFrame:
    """Press result files indexed more than once, with the first and last index time."""
    rows = tables["press_files"].where(F.col("relative_path").isNotNull() & F.col("file_name").isNotNull())
    per_path = rows.groupBy("relative_path").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("indexed_at").alias("first_indexed_at"),
        F.max("indexed_at").alias("last_indexed_at"),
    )
    return per_path.where(F.col("copies") >= 2).withColumn("is_reject", reject_match(marker))


def late_arrivals_by_hour(tables: Mapping[str, DataFrame],
                          allowance_minutes: int = LATE_ALLOWANCE_MINUTES) -> DataFrame:
    """Per table and hour: rows, rows that arrived after the hour's report closed, and the worst delay."""
    frames = []
    for table in ("scada_alarms", "press_files", "unit_failures"):
        event, arrival = F.col(EVENT_TIME[table]), F.col(ARRIVAL_TIME[table])
        frames.append(tables[table].where(event.isNotNull()).select(
            F.lit(table).alias("source_table"),
            hour_window_end(event).alias("window_end"),
            event.alias("event_time"),
            arrival.alias("arrival_time"),
        ))
    rows = frames[0].unionByName(frames[1]).unionByName(frames[2])
    late = F.col("arrival_time") > add_minutes(F.col("window_end"), allowance_minutes)
    delay_us = micros_between(F.col("event_time"), F.col("arrival_time"))
    out = rows.groupBy("source_table", "window_end").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(late).alias("late_rows"),
        F.max(delay_us).alias("max_delay_us"),
    )
    seconds = F.floor(F.col("max_delay_us") / F.lit(1_000_000)).cast("long")
    return out.select("source_table", "window_end", "row_count", "late_rows", seconds.alias("max_delay_seconds"))


def late_row_restatement(tables: Mapping[str, DataFrame],
                         allowance_minutes: int = LATE_ALLOWANCE_MINUTES) -> DataFrame:
    """Hourly failure groups whose count changed because rows arrived after the hour was reported."""
    rows = failure_rows(tables, default_sources()).where(F.col("event_time").isNotNull())
    rows = rows.withColumn("window_end", hour_window_end(F.col("event_time")))
    on_time = F.col("arrival_time") <= add_minutes(F.col("window_end"), allowance_minutes)
    counts = rows.groupBy("window_end", "station_name", "parameter_name", "origin").agg(
        F.count_if(F.col("counted") & on_time).alias("reported_count"),
        F.count_if(F.col("counted")).alias("final_count"),
    )
    return counts.where(F.col("reported_count") != F.col("final_count"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the audits.
# ---------------------------------------------------------------------------

SOURCE_TAG_AUDIT_SQL = """
WITH tags AS (
    SELECT alarm_source_scada_short_name, CAST(count(*) AS BIGINT) AS row_count
    FROM scada_alarms GROUP BY ALL
)
SELECT t.alarm_source_scada_short_name, t.row_count, l.station_key AS likely_station_key
FROM tags t
LEFT JOIN line_stations l
  ON l.station_key = translate(regexp_replace(t.alarm_source_scada_short_name, '^\\s+|\\s+$', '', 'g'),
                               'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE t.alarm_source_scada_short_name IS NULL
   OR t.alarm_source_scada_short_name NOT IN (SELECT station_key FROM line_stations)
"""

PRESS_CODE_AUDIT_SQL = """
WITH c AS (
    SELECT *,
           translate(regexp_replace(shop_name, '^\\s+|\\s+$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS s,
           translate(regexp_replace(line_name, '^\\s+|\\s+$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS l,
           regexp_replace(station_name, '^\\s+|\\s+$', '', 'g') AS st
    FROM press_files
)
SELECT shop_name, line_name, station_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count_if(contains(relative_path, 'NOK') AND file_name IS NOT NULL) AS BIGINT) AS nok_rows
FROM c
WHERE s = 'DU02' AND l = 'ROTR01'
  AND translate(CASE WHEN length(st) < 3 THEN lpad(st, 3, '0') ELSE st END, 'abcdefghijklmnopqrstuvwxyz',
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ') = '040'
  AND NOT (shop_name = 'DU02' AND line_name = 'ROTR01' AND station_name = '040')
GROUP BY ALL
"""

DUPLICATE_ALARM_AUDIT_SQL = """
WITH r AS (
    SELECT date_trunc('hour', activated_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS window_end,
           alarm_id, ingested_at
    FROM scada_alarms WHERE activated_at IS NOT NULL
), per_alarm AS (
    SELECT window_end, alarm_id, count(DISTINCT ingested_at) AS msgs FROM r GROUP BY ALL
)
SELECT r.window_end, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (r.alarm_id, r.ingested_at)) AS BIGINT) AS messages,
       CAST(count(*) - count(DISTINCT (r.alarm_id, r.ingested_at)) AS BIGINT) AS replayed_rows,
       CAST(count(DISTINCT r.alarm_id) AS BIGINT) AS alarms,
       CAST((SELECT count(*) FROM per_alarm p WHERE p.window_end = r.window_end AND p.msgs >= 2) AS BIGINT)
           AS resent_alarms
FROM r GROUP BY r.window_end
"""

PRESS_REINDEXED_FILES_SQL = """
SELECT relative_path, CAST(count(*) AS BIGINT) AS copies, min(indexed_at) AS first_indexed_at,
       max(indexed_at) AS last_indexed_at, contains(relative_path, 'NOK') AS is_reject
FROM press_files WHERE relative_path IS NOT NULL AND file_name IS NOT NULL
GROUP BY relative_path HAVING count(*) >= 2
"""

LATE_ARRIVALS_BY_HOUR_SQL = """
WITH r AS (
    SELECT 'scada_alarms' AS source_table, activated_at AS e, ingested_at AS a FROM scada_alarms
    UNION ALL SELECT 'press_files', last_modified_at, indexed_at FROM press_files
    UNION ALL SELECT 'unit_failures', failed_at, recorded_at FROM unit_failures
), w AS (
    SELECT source_table, date_trunc('hour', e - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS window_end, e, a
    FROM r WHERE e IS NOT NULL
)
SELECT source_table, window_end, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count_if(a > window_end + INTERVAL 10 MINUTE) AS BIGINT) AS late_rows,
       CAST(floor(max(epoch_us(a) - epoch_us(e)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM w GROUP BY ALL
"""

LATE_ROW_RESTATEMENT_SQL = """
WITH failure_rows AS (
    SELECT activated_at AS event_time, ingested_at AS arrival_time,
           split_part(alarm_source_scada_short_name, '-', -1) AS station_name,
           alarm_description AS parameter_name, 'alarm' AS origin, alarm_description IS NOT NULL AS counted
    FROM scada_alarms
    WHERE contains(translate(alarm_source_scada_short_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz'), 'rotr01')
      AND alarm_priority_desc IN ('critical', 'high') AND activated_at IS NOT NULL
    UNION ALL
    SELECT last_modified_at, indexed_at, '040', 'Short-Stab', 'press', file_name IS NOT NULL
    FROM press_files
    WHERE shop_name = 'DU02' AND line_name = 'ROTR01' AND station_name = '040'
      AND contains(relative_path, 'NOK') AND last_modified_at IS NOT NULL
), w AS (
    SELECT *, date_trunc('hour', event_time - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS window_end
    FROM failure_rows
)
SELECT window_end, station_name, parameter_name, origin,
       CAST(count_if(counted AND arrival_time <= window_end + INTERVAL 10 MINUTE) AS BIGINT) AS reported_count,
       CAST(count_if(counted) AS BIGINT) AS final_count
FROM w GROUP BY ALL
HAVING count_if(counted AND arrival_time <= window_end + INTERVAL 10 MINUTE) <> count_if(counted)
"""
