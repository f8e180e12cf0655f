"""Corrected hourly reports: hours whose top rows changed because rows arrived after the hour was reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.config import HOURLY_TOP_N, LATE_ALLOWANCE_MINUTES
from faultline.functions.time import add_minutes
from faultline.operators.ranking import failure_order, top_n_per_window

CORRECTION_SCHEMA = T.StructType([
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("rank", T.LongType()),
    T.StructField("fail_count", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("parameter_name", T.StringType()),
    T.StructField("reported_rank", T.LongType()),
    T.StructField("reported_count", T.LongType()),
])

_GROUP = ["window_end", "station_name", "parameter_name", "origin"]


def counts_then_and_now(rows: DataFrame, allowance_minutes: int = LATE_ALLOWANCE_MINUTES) -> DataFrame:
    """Each hour's failure groups with their count now, and as of the report (null if the group had no row then).

    ``rows`` are qualifying failure rows with the end of their hour
    (``history.timed_failure_rows``).  Both counts come from one aggregation.
    """
    on_time = F.col("arrival_time") <= add_minutes(F.col("window_end"), allowance_minutes)
    return rows.groupBy(*_GROUP).agg(
        F.count_if("counted").alias("now"),
        F.sum(F.when(on_time, F.col("counted").cast("long"))).alias("then"))


def report_corrections(counts: DataFrame, n: int = HOURLY_TOP_N) -> DataFrame:
    """The top ``n`` as it is now for each hour in which it differs from the reported one in a group, count or place.

    ``counts`` (``counts_then_and_now``) is read twice and should be a written
    table.  Only top rows are compared, at most ``2 * n`` for an hour.
    """

    def top(count: str) -> DataFrame:
        groups = counts.where(F.col(count).isNotNull()).select(*_GROUP, F.col(count).alias("fail_count"))
        return top_n_per_window(groups, n, ["window_end"], failure_order())

    now, then = top("now"), top("then").withColumnsRenamed({"rank": "reported_rank", "fail_count": "reported_count"})
    both = now.unionByName(then, allowMissingColumns=True).groupBy(*_GROUP).agg(
        *[F.max(c).alias(c) for c in ("rank", "fail_count", "reported_rank", "reported_count")])
    same = F.col("rank").eqNullSafe(F.col("reported_rank")) & F.col("fail_count").eqNullSafe(F.col("reported_count"))
    changed = both.withColumn("changed", F.bool_or(~same).over(Window.partitionBy("window_end")))
    return changed.where(F.col("changed") & F.col("rank").isNotNull()).select(*CORRECTION_SCHEMA.names)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

REPORT_CORRECTIONS_SQL = """
WITH failure_rows AS (
    SELECT activated_at AS e, ingested_at AS a, split_part(alarm_source_scada_short_name, '-', -1) AS station_name,
           alarm_description AS parameter_name, 'alarm' AS origin, alarm_description IS NOT NULL AS counted
    FROM scada_alarms
    WHERE contains(translate(alarm_source_scada_short_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   'rotr01')
      AND alarm_priority_desc IN ('critical', 'high') AND activated_at IS NOT NULL
    UNION ALL
    SELECT last_modified_at, indexed_at, '040', 'Short-Stab', 'press', file_name IS NOT NULL
    FROM press_files
    WHERE shop_name = 'DU02' AND line_name = 'ROTR01' AND station_name = '040'
      AND contains(relative_path, 'NOK') AND last_modified_at IS NOT NULL
), w AS (
    SELECT *, date_trunc('hour', e - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS window_end FROM failure_rows
), counted AS (
    SELECT window_end, station_name, parameter_name, origin, count_if(counted) AS n, count_if(on_time) > 0 AS known,
           count_if(counted AND on_time) AS n_then
    FROM (SELECT *, a <= window_end + INTERVAL 10 MINUTE AS on_time FROM w) GROUP BY ALL
), now_top AS (
    SELECT window_end, station_name, parameter_name, origin, n, row_number() OVER (
        PARTITION BY window_end ORDER BY n DESC, station_name, parameter_name NULLS LAST, origin) AS r
    FROM counted QUALIFY r <= 20
), then_top AS (
    SELECT window_end, station_name, parameter_name, origin, n_then AS n, row_number() OVER (
        PARTITION BY window_end ORDER BY n_then DESC, station_name, parameter_name NULLS LAST, origin) AS r
    FROM counted WHERE known QUALIFY r <= 20
), changed AS (
    SELECT DISTINCT window_end FROM (
        (SELECT * FROM now_top EXCEPT SELECT * FROM then_top) UNION ALL (SELECT * FROM then_top EXCEPT SELECT * FROM now_top))
)
SELECT f.window_end, CAST(f.r AS BIGINT) AS rank, CAST(f.n AS BIGINT) AS fail_count, f.station_name, f.parameter_name,
       CAST(t.r AS BIGINT) AS reported_rank, CAST(t.n AS BIGINT) AS reported_count
FROM now_top f SEMI JOIN changed USING (window_end)
LEFT JOIN then_top t ON t.window_end = f.window_end AND t.station_name IS NOT DISTINCT FROM f.station_name
     AND t.parameter_name IS NOT DISTINCT FROM f.parameter_name AND t.origin = f.origin
"""
