"""Hourly failure counts kept current from new arrivals alone.

Counts add up.  So the stored table holds, for each UTC date of arrival, what the
rows that arrived on it add to each hour's failure groups.  A load reads its own
arrivals and writes its own dates; hours without new rows are not touched, and
loading a date again replaces what it had added.  The current counts are sums
over the dates of arrival.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions.time import ntz
from faultline.operators.counts import count_failures
from faultline.plans.history import timed_failure_rows
from faultline.sources.tables import ARRIVAL_TIME

GROUP = ["window_end", "station_name", "parameter_name", "origin"]

ADDED_SCHEMA = T.StructType([
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("parameter_name", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("fail_count", T.LongType()),
    T.StructField("load_date", T.DateType()),
])


def last_arrival(tables: Mapping[str, DataFrame]) -> dt.date | None:
    """The latest UTC date on which a row of a reported table arrived."""
    found = [tables[t].agg(F.to_date(F.max(ARRIVAL_TIME[t]))).first()[0] for t in ("scada_alarms", "press_files")]
    return max((x for x in found if x is not None), default=None)


def added_counts(tables: Mapping[str, DataFrame], first: dt.date | None, last: dt.date) -> DataFrame:
    """What the arrivals of each date from ``first`` (None: the beginning) to ``last`` add to each failure group."""
    arrived = F.col("arrival_time") < ntz(dt.datetime.combine(last, dt.time()) + dt.timedelta(days=1))
    if first is not None:
        arrived = arrived & (F.col("arrival_time") >= ntz(dt.datetime.combine(first, dt.time())))
    rows = timed_failure_rows(tables).where(arrived).withColumn("load_date", F.to_date("arrival_time"))
    return count_failures(rows, [*GROUP, "load_date"]).select(*ADDED_SCHEMA.names)


def current_counts(added: DataFrame) -> DataFrame:
    """Each failure group's count, the load that brought it up, and the last one that raised it."""
    first = F.min("load_date")
    raised = F.max(F.when(F.col("fail_count") > 0, F.col("load_date")))
    return added.groupBy(*GROUP).agg(F.sum("fail_count").alias("fail_count"), first.alias("first_load"),
                                     F.greatest(first, raised).alias("last_load"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

INCREMENTAL_HOURLY_COUNTS_SQL = """
WITH failure_rows AS (
    SELECT activated_at AS e, CAST(ingested_at AS DATE) AS d, split_part(alarm_source_scada_short_name, '-', -1) AS station_name,
           alarm_description AS parameter_name, 'alarm' AS origin, alarm_description IS NOT NULL AS counted
    FROM scada_alarms
    WHERE contains(translate(alarm_source_scada_short_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   'rotr01')
      AND alarm_priority_desc IN ('critical', 'high') AND activated_at IS NOT NULL
    UNION ALL
    SELECT last_modified_at, CAST(indexed_at AS DATE), '040', 'Short-Stab', 'press', file_name IS NOT NULL
    FROM press_files
    WHERE shop_name = 'DU02' AND line_name = 'ROTR01' AND station_name = '040'
      AND contains(relative_path, 'NOK') AND last_modified_at IS NOT NULL
)
SELECT date_trunc('hour', e - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS window_end, station_name, parameter_name, origin,
       CAST(count_if(counted) AS BIGINT) AS fail_count, min(d) AS first_load,
       greatest(min(d), coalesce(max(d) FILTER (counted), min(d))) AS last_load
FROM failure_rows GROUP BY 1, 2, 3, 4
"""
