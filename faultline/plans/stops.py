"""Station stops: how long alarms kept each station down, and which stations' alarms follow one another.

Both start from the latest message of each alarm, so replays and re-sent alarms
change nothing, and keep only alarms whose source is a station of the plant's
list once outer spaces and ASCII case are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.config import PLANT_TZ, PRIORITY_LEVELS
from faultline.functions.text import clean_code
from faultline.functions.time import epoch_micros, micros_between, plant_date
from faultline.operators.filters import priority_match
from faultline.operators.spans import union_of_spans


def station_alarms(tables: Mapping[str, DataFrame], levels: tuple[str, ...] = PRIORITY_LEVELS) -> DataFrame:
    """The latest state of every critical and high alarm of a listed station.

    Columns: ``station_key, shop_name, line_name, station_name, activated_at, cleared_at``.
    """
    used = F.struct("alarm_source_scada_short_name", "alarm_priority_desc", "activated_at", "cleared_at")
    latest = tables["scada_alarms"].groupBy("alarm_id").agg(F.max_by(used, "ingested_at").alias("m")).select("m.*")
    stations = tables["line_stations"].select("station_key", "shop_name", "line_name", "station_name")
    found = latest.where(priority_match(levels) & F.col("activated_at").isNotNull())
    return found.withColumn("station_key", clean_code(F.col("alarm_source_scada_short_name"))).join(
        stations, "station_key").select(*stations.columns, "activated_at", "cleared_at")


def daily_stop_spans(alarms: DataFrame, tz: str = PLANT_TZ) -> DataFrame:
    """``plant_date, station_key, down_from, down_until``: each alarm's active time, cut at plant-local midnights.

    Alarms without a clear time, or cleared no later than they were raised, stop nothing.
    """
    last_moment = F.timestamp_add("MICROSECOND", F.lit(-1), F.col("cleared_at"))
    days = F.sequence(plant_date(F.col("activated_at"), tz), plant_date(last_moment, tz))
    rows = alarms.where(F.col("cleared_at") > F.col("activated_at")).withColumn("plant_date", F.explode(days))

    def midnight(day):
        return F.convert_timezone(F.lit(tz), F.lit("UTC"), day.cast("timestamp_ntz"))

    return rows.select(
        "plant_date", "station_key", F.greatest("activated_at", midnight(F.col("plant_date"))).alias("down_from"),
        F.least("cleared_at", midnight(F.date_add("plant_date", 1))).alias("down_until"))


def station_downtime_daily(spans: DataFrame, **slices: int) -> DataFrame:
    """Downtime of each station and plant-local day from ``daily_stop_spans``, overlapping alarms counted once."""
    stops = union_of_spans(spans, ["plant_date", "station_key"], "down_from", "down_until", **slices)
    micros = micros_between(F.col("down_from"), F.col("down_until"))
    return stops.groupBy("plant_date", "station_key").agg(
        (F.sum(micros) / 1_000_000).alias("down_seconds"), F.count("*").alias("stops"),
        (F.max(micros) / 1_000_000).alias("longest_seconds"))


def station_fault_cascades(alarms: DataFrame, within_seconds: int = 60) -> DataFrame:
    """How many alarms of a station are followed by one of each other station of its line within ``within_seconds``.

    Time is cut into slices of that length.  An alarm at t is followed by a
    station if the station's last alarm in the same slice is later than t, or
    its first one in the next slice is soon enough.  So each alarm is compared
    with two figures for each station, never with other alarms.
    """
    line = ["shop_name", "line_name"]
    width = within_seconds * 1_000_000
    rows = alarms.select(*line, "station_name", epoch_micros(F.col("activated_at")).alias("at"))
    rows = rows.withColumn("slice", F.floor(F.col("at") / F.lit(width)).cast("long"))
    ends = rows.groupBy(*line, "slice", "station_name").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    none = F.lit(None).cast("long")
    others = ends.select(*line, "slice", F.struct("station_name", "last", none.alias("first")).alias("other")).unionByName(
        ends.select(*line, (F.col("slice") - 1).alias("slice"), F.struct("station_name", none.alias("last"), "first").alias("other")))
    others = others.groupBy(*line, "slice").agg(F.collect_list("other").alias("others"))  # two for each station at most

    follows = F.filter("others", lambda x: (x["station_name"] != F.col("station_name")) & (
        F.coalesce(x["last"] > F.col("at"), F.lit(False)) | F.coalesce(x["first"] <= F.col("at") + width, F.lit(False))))
    followers = F.array_distinct(F.transform(follows, lambda x: x["station_name"]))
    followed = rows.join(others, [*line, "slice"]).select(*line, "station_name", F.explode(followers).alias("next_station_name"))
    followed = followed.groupBy(*line, "station_name", "next_station_name").agg(F.count("*").alias("followed"))
    totals = rows.groupBy(*line, "station_name").agg(F.count("*").alias("alarms"))
    return followed.join(totals, [*line, "station_name"]).select(
        *line, "station_name", "next_station_name", "alarms", "followed", (F.col("followed") / F.col("alarms")).alias("share"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_KEPT_ALARMS = """
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY alarm_id ORDER BY ingested_at DESC) AS age FROM scada_alarms)
    WHERE age = 1
), kept AS (
    SELECT s.station_key, s.shop_name, s.line_name, s.station_name, a.activated_at, a.cleared_at
    FROM latest a JOIN line_stations s ON s.station_key = translate(
        trim(a.alarm_source_scada_short_name), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    WHERE a.alarm_priority_desc IN ('critical', 'high') AND a.activated_at IS NOT NULL
)
"""

STATION_DOWNTIME_DAILY_SQL = _KEPT_ALARMS + """, reached AS (
    SELECT *, max(cleared_at) OVER (PARTITION BY station_key ORDER BY activated_at, cleared_at
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM kept WHERE cleared_at > activated_at
), numbered AS (
    SELECT *, sum(CASE WHEN before IS NULL OR activated_at > before THEN 1 ELSE 0 END)
                  OVER (PARTITION BY station_key ORDER BY activated_at, cleared_at ROWS UNBOUNDED PRECEDING) AS stop
    FROM reached
), stops AS (
    SELECT station_key, min(activated_at) AS a, max(cleared_at) AS c FROM numbered GROUP BY station_key, stop
), days AS (
    SELECT *, unnest(generate_series(
        date_trunc('day', (a AT TIME ZONE 'UTC') AT TIME ZONE 'America/Chicago')::TIMESTAMP,
        date_trunc('day', ((c - INTERVAL 1 MICROSECOND) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Chicago')::TIMESTAMP,
        INTERVAL 1 DAY)) AS day
    FROM stops
), parts AS (
    SELECT CAST(day AS DATE) AS plant_date, station_key,
           epoch_us(least(c, ((day + INTERVAL 1 DAY) AT TIME ZONE 'America/Chicago') AT TIME ZONE 'UTC'))
            - epoch_us(greatest(a, (day AT TIME ZONE 'America/Chicago') AT TIME ZONE 'UTC')) AS micros
    FROM days
)
SELECT plant_date, station_key, CAST(sum(micros) AS BIGINT) / 1000000 AS down_seconds, CAST(count(*) AS BIGINT) AS stops,
       max(micros) / 1000000 AS longest_seconds
FROM parts GROUP BY ALL
"""

STATION_FAULT_CASCADES_SQL = _KEPT_ALARMS + """, numbered AS (SELECT *, row_number() OVER () AS id FROM kept),
pairs AS (
    SELECT DISTINCT a.id, a.shop_name, a.line_name, a.station_name, b.station_name AS next_station_name
    FROM numbered a JOIN numbered b
      ON a.shop_name = b.shop_name AND a.line_name = b.line_name AND a.station_name <> b.station_name
     AND b.activated_at > a.activated_at AND b.activated_at <= a.activated_at + INTERVAL 60 SECOND
), totals AS (SELECT shop_name, line_name, station_name, count(*) AS alarms FROM kept GROUP BY ALL)
SELECT p.shop_name, p.line_name, p.station_name, p.next_station_name, CAST(t.alarms AS BIGINT) AS alarms,
       CAST(count(*) AS BIGINT) AS followed, count(*) / t.alarms AS share
FROM pairs p JOIN totals t USING (shop_name, line_name, station_name)
GROUP BY p.shop_name, p.line_name, p.station_name, p.next_station_name, t.alarms
"""
