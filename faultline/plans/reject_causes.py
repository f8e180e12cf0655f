"""Alarms that go with bad parts: how much more often press results are rejected shortly after each alarm.

A flood puts thousands of alarms before thousands of results, so alarms and
results are never paired.  Time is cut into slices as long as the look-back.
Of a description's alarms, a slice's results depend on two moments only: the
first alarm of their own slice, which all later results follow, and the last one
of the slice before, which results follow until the look-back has passed.  How many results lie up to
a moment is a running count, so the work grows with alarms plus results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.text import compact_code
from faultline.functions.time import epoch_micros
from faultline.operators.filters import priority_match, reject_match
from faultline.plans.alarm_state import latest_messages

SLICE = ["station_key", "slice"]


def press_results(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``station_key, at, results, rejects``: press results of listed stations, files indexed again counted once."""
    code = compact_code(F.concat(F.col("shop_name"), F.lit("-"), F.col("line_name"), F.lit("-"), F.col("station_name")))
    files = tables["press_files"].where("relative_path is not null and last_modified_at is not null")
    files = files.withColumn("station_key", code).join(tables["line_stations"].select("station_key"), "station_key")
    once = files.groupBy("station_key", "relative_path", "last_modified_at").agg(F.lit(1).alias("one"))
    return once.groupBy("station_key", epoch_micros(F.col("last_modified_at")).alias("at")).agg(
        F.count("*").alias("results"), F.count_if(reject_match()).alias("rejects"))


def described_alarms(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``station_key, alarm_description, at``: critical and high alarms of listed stations, by their latest message."""
    used = ("alarm_source_scada_short_name", "alarm_priority_desc", "alarm_description", "activated_at")
    latest = latest_messages(tables["scada_alarms"], used).where(
        priority_match() & F.col("alarm_description").isNotNull() & F.col("activated_at").isNotNull())
    return latest.withColumn("station_key", compact_code(F.col("alarm_source_scada_short_name"))).join(
        tables["line_stations"].select("station_key"), "station_key").select(
        "station_key", "alarm_description", epoch_micros(F.col("activated_at")).alias("at"))


def _moments(alarms: DataFrame, width: int) -> DataFrame:
    """Moments ``at`` with a ``sign``: the signed counts of results up to them add up to those that follow a description."""
    slices = alarms.groupBy("station_key", "alarm_description", F.floor(F.col("at") / width).alias("slice")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"))
    none = F.lit(None).cast("long")
    own = slices.select(*SLICE, "alarm_description", "first", none.alias("reach"))
    before = slices.select("station_key", (F.col("slice") + 1).alias("slice"), "alarm_description", none.alias("first"),
                           (F.col("last") + width).alias("reach"))
    spans = own.unionByName(before).groupBy(*SLICE, "alarm_description").agg(
        F.max("first").alias("first"), F.max("reach").alias("reach"))

    def moment(at, sign: int):
        return F.when(at.isNotNull(), F.struct(at.alias("at"), F.lit(sign).alias("sign")))

    start = F.col("first") - 1
    end = F.when(start.isNotNull(), (F.col("slice") + 1) * width)
    reach = F.when(F.col("reach").isNotNull(), F.least("reach", start))  # what both cover counts once
    return spans.select(*SLICE, "alarm_description", F.explode(F.array_compact(F.array(
        moment(reach, 1), moment(start, -1), moment(end, 1)))).alias("m")).select(*SLICE, "alarm_description", "m.*")


def alarm_reject_association(results: DataFrame, alarms: DataFrame, within_minutes: int = 10) -> DataFrame:
    """Results and rejects up to ``within_minutes`` after each description's alarms, against all of the station.

    ``lift`` is the reject rate after the alarm over the station's own, null where nothing was rejected.
    """
    width = within_minutes * 60_000_000
    counted = results.select("station_key", F.floor(F.col("at") / width).alias("slice"), "at", "results", "rejects")
    rows = counted.unionByName(_moments(alarms, width), allowMissingColumns=True)
    up_to = Window.partitionBy(*SLICE).orderBy("at")  # with all rows of the same moment
    found = rows.select("station_key", "alarm_description", "sign", F.sum("results").over(up_to).alias("results"),
                        F.sum("rejects").over(up_to).alias("rejects")).where("sign is not null")
    found = found.groupBy("station_key", "alarm_description").agg(
        F.sum(F.col("sign") * F.col("results")).alias("results"), F.sum(F.col("sign") * F.col("rejects")).alias("rejects"))
    totals = results.groupBy("station_key").agg(F.sum("results").alias("station_results"), F.sum("rejects").alias("station_rejects"))
    lift = F.try_divide(F.col("rejects") / F.col("results"), F.col("station_rejects") / F.col("station_results"))
    return found.where("results > 0").join(totals, "station_key").select(
        "station_key", "alarm_description", "results", "rejects", "station_results", "station_rejects", lift.alias("lift"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

ALARM_REJECT_ASSOCIATION_SQL = """
WITH r AS (
    SELECT *, contains(relative_path, 'NOK') AS rejected, row_number() OVER () AS id FROM (
        SELECT DISTINCT station_key, relative_path, last_modified_at
        FROM press_files p JOIN line_stations s ON s.station_key = translate(
            replace(p.shop_name || '-' || p.line_name || '-' || p.station_name, ' ', ''),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        WHERE relative_path IS NOT NULL AND last_modified_at IS NOT NULL)
), a AS (
    SELECT DISTINCT station_key, alarm_description, activated_at
    FROM (SELECT * FROM scada_alarms QUALIFY row_number() OVER (PARTITION BY alarm_id ORDER BY ingested_at DESC) = 1)
    JOIN line_stations ON station_key = translate(replace(alarm_source_scada_short_name, ' ', ''),
                                                  'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    WHERE alarm_priority_desc IN ('critical', 'high') AND alarm_description IS NOT NULL AND activated_at IS NOT NULL
), f AS (
    SELECT DISTINCT r.station_key, a.alarm_description, r.id, r.rejected
    FROM r JOIN a ON r.station_key = a.station_key AND a.activated_at <= r.last_modified_at
                 AND a.activated_at >= r.last_modified_at - INTERVAL 10 MINUTE
), t AS (SELECT station_key, count(*) AS n, count_if(rejected) AS bad FROM r GROUP BY ALL)
SELECT station_key, alarm_description, count(*) AS results, CAST(count_if(rejected) AS BIGINT) AS rejects,
       any_value(n) AS station_results, CAST(any_value(bad) AS BIGINT) AS station_rejects,
       CASE WHEN any_value(bad) > 0 THEN (count_if(rejected) / count(*)) / (any_value(bad) / any_value(n)) END AS lift
FROM f JOIN t USING (station_key) GROUP BY station_key, alarm_description
"""
