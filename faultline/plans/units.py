"""Unit-failure reports: distinct failed units, hairpin origins, repeat failures, press links.

Unit failures record which unit failed where and which upstream hairpin
cell its hairpins came from.  Codes are compared exactly as stored, so
variants such as ``hp03`` or ``210 `` form their own groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.config import (
    DEFAULT_AS_OF,
    HOURLY_LOOKBACK_HOURS,
    ORIGIN_STATIONS_HOURLY,
    ORIGIN_STATIONS_SHIFT,
    PLANT_TZ,
    PRESS_LINE,
    PRESS_SHOP,
    REJECT_MARKER,
    SHIFT_END_HOURS,
    SHIFT_LOOKBACK_HOURS,
    SHIFT_TOP_N,
    UNIQUE_SERIAL_STATIONS,
)
from faultline.functions.time import (
    add_hours,
    floor_hour,
    hour_window_end,
    is_shift_end,
    lookback_window,
    ntz,
    plant_date,
)
from faultline.operators import joins
from faultline.operators.filters import reject_match, within
from faultline.operators.frames import to_number
from faultline.operators.ranking import pareto_order, rank_all
from faultline.plans import snapshot
from faultline.plans.history import shift_ends_of


def _failures_in(tables: Mapping[str, DataFrame], as_of, lookback_hours: int, stations: Sequence[str]) -> DataFrame:
    start, end = lookback_window(as_of, lookback_hours)
    failures = tables["unit_failures"]
    in_window = within("unit_failures", failures.columns, start, end)
    return failures.where(F.col("station_name").isin(*stations) & in_window)


def unique_serial_counts(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF,
                         lookback_hours: int = SHIFT_LOOKBACK_HOURS,
                         stations: Sequence[str] = UNIQUE_SERIAL_STATIONS) -> DataFrame:
    """Distinct failed units per listed station in the window; a unit retested many times counts once."""
    rows = _failures_in(tables, as_of, lookback_hours, stations)
    return rows.groupBy("station_name").agg(F.count_distinct("product_serial").alias("fail_count"))


def override_station_counts(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF, n: int = SHIFT_TOP_N,
                            lookback_hours: int = SHIFT_LOOKBACK_HOURS,
                            stations: Sequence[str] = UNIQUE_SERIAL_STATIONS) -> DataFrame:
    """Shift station Pareto in which the listed stations' totals become their distinct failed units."""
    report = snapshot.shift_fail_report(tables, as_of, n, lookback_hours)
    totals = report.groupBy("station_name").agg(F.sum("fail_count").cast("long").alias("fail_count"))
    overrides = unique_serial_counts(tables, as_of, lookback_hours, stations)
    merged = joins.override_station_counts(totals, overrides).where(F.col("fail_count") > 0)
    return rank_all(merged, pareto_order()).select("rank", "station_name", "fail_count")


def origin_counts(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF, lookback_hours: int = HOURLY_LOOKBACK_HOURS,
                  stations: Sequence[str] = ORIGIN_STATIONS_HOURLY) -> DataFrame:
    """Unit failures per (station, hairpin origin as stored) in the window; null origin is its own group."""
    rows = _failures_in(tables, as_of, lookback_hours, stations)
    return rows.groupBy("station_name", "origin_station").agg(F.count(F.lit(1)).alias("fail_count")).select(
        "fail_count", "station_name", "origin_station")


def origin_history(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failures by hairpin origin for every hour (``hourly_origins``) and shift (``shift_origins``) that has any.

    Shift counts are sums of the hourly ones, so the failures are read once.
    """
    stations = sorted({*ORIGIN_STATIONS_HOURLY, *ORIGIN_STATIONS_SHIFT})
    rows = tables["unit_failures"].where(F.col("station_name").isin(stations) & F.col("failed_at").isNotNull())
    hourly = rows.groupBy(hour_window_end(F.col("failed_at")).alias("window_end"), "station_name", "origin_station").agg(
        F.count("*").alias("fail_count"))

    def part(report: str, window_end: Column) -> Column:
        return F.struct(F.lit(report).alias("report"), window_end.alias("window_end"))

    hours = F.when(F.col("station_name").isin(*ORIGIN_STATIONS_HOURLY), F.array(part("hourly_origins", F.col("window_end"))))
    shifts = F.when(F.col("station_name").isin(*ORIGIN_STATIONS_SHIFT),
                    F.transform(shift_ends_of(F.col("window_end")), lambda end: part("shift_origins", end)))
    parts = F.flatten(F.array_compact(F.array(hours, shifts)))
    number = F.when(F.col("report") == "shift_origins", to_number(F.col("station_name")).cast("string"))
    return hourly.select("station_name", "origin_station", "fail_count", F.explode(parts).alias("part")).select(
        "part.*", "station_name", "origin_station", "fail_count").groupBy(
        "window_end", "report", F.coalesce(number, "station_name").alias("station_name"), "origin_station").agg(
        F.sum("fail_count").alias("fail_count"))


def origin_report(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF,
                  stations: Sequence[str] = ORIGIN_STATIONS_HOURLY) -> DataFrame:
    """Hourly failures by hairpin origin, largest first, without a row limit."""
    counts = origin_counts(tables, as_of, HOURLY_LOOKBACK_HOURS, stations)
    order = [F.col("fail_count").desc(), F.col("station_name").asc_nulls_last(),
             F.col("origin_station").asc_nulls_last()]
    return rank_all(counts, order).select("rank", "fail_count", "station_name", "origin_station")


def origin_report_shift(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF,
                        stations: Sequence[str] = ORIGIN_STATIONS_SHIFT,
                        lookback_hours: int = SHIFT_LOOKBACK_HOURS, shift_hours: Sequence[int] = SHIFT_END_HOURS,
                        tz: str = PLANT_TZ) -> DataFrame:
    """End-of-shift failures by hairpin origin, ordered by count then numeric station."""
    counts = origin_counts(tables, as_of, lookback_hours, stations).where(
        is_shift_end(ntz(as_of), tuple(shift_hours), tz))
    counts = counts.withColumn("station_number", to_number(F.col("station_name")))
    order = [F.col("fail_count").desc(), F.col("station_number").asc_nulls_last(),
             F.col("origin_station").asc_nulls_last()]
    return rank_all(counts, order).select("rank", "fail_count", "station_number", "origin_station")


def repeat_failure_units(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Units that failed more than once over the whole history, with how often and where."""
    rows = tables["unit_failures"].where(F.col("product_serial").isNotNull())
    per_unit = rows.groupBy("product_serial").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("station_name").alias("stations"),
        F.min("failed_at").alias("first_failed_at"),
        F.max("failed_at").alias("last_failed_at"),
    )
    return per_unit.where(F.col("failures") >= 2)


def origin_daily_failures(tables: Mapping[str, DataFrame], tz: str = PLANT_TZ) -> DataFrame:
    """Unit failures per plant-local day, station and hairpin origin, with distinct units."""
    rows = tables["unit_failures"].where(F.col("failed_at").isNotNull())
    return rows.groupBy(plant_date(F.col("failed_at"), tz).alias("plant_date"), "station_name", "origin_station").agg(
        F.count(F.lit(1)).alias("fail_count"), F.count_distinct("product_serial").alias("units"))


def press_reject_rate_hourly(tables: Mapping[str, DataFrame], shop: str = PRESS_SHOP, line: str = PRESS_LINE,
                             marker: str = REJECT_MARKER) -> DataFrame:
    """Rejected over all result files per hour and station of the reported shop and line."""
    rows = tables["press_files"].where(
        (F.col("shop_name") == shop) & (F.col("line_name") == line) & F.col("station_name").isNotNull()
        & F.col("file_name").isNotNull() & F.col("last_modified_at").isNotNull())
    hourly = rows.groupBy(hour_window_end(F.col("last_modified_at")).alias("window_end"), "station_name").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(reject_match(marker)).alias("rejects"))
    return hourly.withColumn("reject_rate", F.col("rejects") / F.col("files"))


def failures_after_nok_press(tables: Mapping[str, DataFrame], lookback_hours: int = 24,
                             marker: str = REJECT_MARKER) -> DataFrame:
    """Per failing station, how many unit failures follow a rejected press of the same unit within a day.

    A failure at ``t`` is preceded when a reject of its unit has
    ``t - lookback <= last_modified_at < t``.  Instead of pairing every
    failure with every press file of its unit (a unit retested many times
    would multiply), rejects are first reduced to the earliest and latest
    time per (unit, UTC hour).  A failure can only be preceded by rejects in
    its own hour bucket or the ``lookback`` buckets before it, and for each
    such bucket the test ``min < t and max >= t - lookback`` is exact: in the
    failure's own bucket every reject is within the look-back, so only
    ``min < t`` matters; in the oldest bucket every reject is before ``t``,
    so only ``max >= t - lookback`` matters; buckets in between pass both.
    The work per failure is bounded by ``lookback + 1`` bucket rows however
    many files its unit has.  Each bucket summary is copied to the
    ``lookback + 1`` failure buckets it can serve, and a semi join on
    (unit, bucket) finds the preceded failures, each at most once.
    """
    failures = tables["unit_failures"].where(F.col("product_serial").isNotNull() & F.col("failed_at").isNotNull())
    failures = failures.select("station_name", "product_serial", "failed_at",
                               floor_hour(F.col("failed_at")).alias("bucket"))
    rejects = tables["press_files"].where(reject_match(marker) & F.col("last_modified_at").isNotNull()
                                          & F.col("product_serial").isNotNull())
    summary = rejects.groupBy("product_serial", floor_hour(F.col("last_modified_at")).alias("reject_bucket")).agg(
        F.min("last_modified_at").alias("first_reject"), F.max("last_modified_at").alias("last_reject"))
    served = summary.select(
        "product_serial", "first_reject", "last_reject",
        F.explode(F.sequence(F.lit(0), F.lit(lookback_hours))).alias("offset"),
        "reject_bucket",
    ).select("product_serial", "first_reject", "last_reject",
             add_hours(F.col("reject_bucket"), F.col("offset")).alias("bucket"))
    f, s = failures.alias("f"), served.alias("s")
    cond = [
        F.col("f.product_serial") == F.col("s.product_serial"),
        F.col("f.bucket") == F.col("s.bucket"),
        F.col("s.first_reject") < F.col("f.failed_at"),
        F.col("s.last_reject") >= add_hours(F.col("f.failed_at"), -lookback_hours),
    ]
    preceded = f.join(s, cond, "left_semi").select("station_name", F.lit(True).alias("preceded"))
    every = failures.select("station_name", F.lit(False).alias("preceded"))
    stacked = every.unionByName(preceded)
    out = stacked.groupBy("station_name").agg(
        F.count_if(~F.col("preceded")).alias("failures"), F.count_if(F.col("preceded")).alias("preceded"))
    return out.withColumn("share", F.col("preceded") / F.col("failures"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the unit-failure reports.
# ---------------------------------------------------------------------------

UNIQUE_SERIAL_COUNTS_SQL = """
SELECT station_name, CAST(count(DISTINCT product_serial) AS BIGINT) AS fail_count
FROM unit_failures
WHERE station_name IN ('210') AND failed_at > TIMESTAMP '2025-03-05 13:00:00'
  AND failed_at <= TIMESTAMP '2025-03-05 21:00:00'
GROUP BY station_name
"""

ORIGIN_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS fail_count, station_name, origin_station
FROM unit_failures
WHERE station_name IN ('040', '050', '065') AND failed_at > TIMESTAMP '2025-03-05 20:00:00'
  AND failed_at <= TIMESTAMP '2025-03-05 21:00:00'
GROUP BY ALL
"""

ORIGIN_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY fail_count DESC, station_name, origin_station NULLS LAST) AS BIGINT) AS rank,
       fail_count, station_name, origin_station
FROM (""" + ORIGIN_COUNTS_SQL + ")"

ORIGIN_REPORT_SHIFT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY fail_count DESC, station_number, origin_station NULLS LAST) AS BIGINT) AS rank,
       fail_count, station_number, origin_station
FROM (
    SELECT CAST(count(*) AS BIGINT) AS fail_count, CAST(station_name AS BIGINT) AS station_number, origin_station
    FROM unit_failures
    WHERE station_name IN ('050', '065') AND failed_at > TIMESTAMP '2025-03-05 13:00:00'
      AND failed_at <= TIMESTAMP '2025-03-05 21:00:00'
      AND hour((TIMESTAMP '2025-03-05 21:00:00' AT TIME ZONE 'UTC') AT TIME ZONE 'America/Chicago') IN (5, 15)
    GROUP BY ALL
)
"""

REPEAT_FAILURE_UNITS_SQL = """
SELECT product_serial, CAST(count(*) AS BIGINT) AS failures, CAST(count(DISTINCT station_name) AS BIGINT) AS stations,
       min(failed_at) AS first_failed_at, max(failed_at) AS last_failed_at
FROM unit_failures WHERE product_serial IS NOT NULL
GROUP BY product_serial HAVING count(*) >= 2
"""

ORIGIN_DAILY_FAILURES_SQL = """
SELECT CAST((failed_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Chicago' AS DATE) AS plant_date,
       station_name, origin_station, CAST(count(*) AS BIGINT) AS fail_count,
       CAST(count(DISTINCT product_serial) AS BIGINT) AS units
FROM unit_failures WHERE failed_at IS NOT NULL
GROUP BY ALL
"""

PRESS_REJECT_RATE_HOURLY_SQL = """
SELECT date_trunc('hour', last_modified_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS window_end, station_name,
       CAST(count(*) AS BIGINT) AS files,
       CAST(count_if(coalesce(contains(relative_path, 'NOK'), false)) AS BIGINT) AS rejects,
       count_if(coalesce(contains(relative_path, 'NOK'), false)) / count(*) AS reject_rate
FROM press_files
WHERE shop_name = 'DU02' AND line_name = 'ROTR01' AND station_name IS NOT NULL AND file_name IS NOT NULL
  AND last_modified_at IS NOT NULL
GROUP BY ALL
"""

FAILURES_AFTER_NOK_PRESS_SQL = """
WITH f AS (
    SELECT failure_id, station_name, product_serial, failed_at FROM unit_failures
    WHERE product_serial IS NOT NULL AND failed_at IS NOT NULL
), flagged AS (
    SELECT f.station_name,
           EXISTS (SELECT 1 FROM press_files p
                   WHERE p.product_serial = f.product_serial AND contains(p.relative_path, 'NOK')
                     AND p.last_modified_at >= f.failed_at - INTERVAL 24 HOUR
                     AND p.last_modified_at < f.failed_at) AS preceded
    FROM f
)
SELECT station_name, CAST(count(*) AS BIGINT) AS failures, CAST(count_if(preceded) AS BIGINT) AS preceded,
       count_if(preceded) / count(*) AS share
FROM flagged GROUP BY station_name
"""

OVERRIDE_STATION_COUNTS_SQL = snapshot._top_sql("2025-03-05 13:00:00", "2025-03-05 21:00:00", 10, nonzero=True,
                                                gate=True) + """
, totals AS (SELECT station_name, CAST(sum(fail_count) AS BIGINT) AS fail_count FROM report GROUP BY station_name),
overrides AS (
    SELECT station_name, CAST(count(DISTINCT product_serial) AS BIGINT) AS override_count
    FROM unit_failures
    WHERE station_name IN ('210') AND failed_at > TIMESTAMP '2025-03-05 13:00:00'
      AND failed_at <= TIMESTAMP '2025-03-05 21:00:00'
    GROUP BY station_name
), merged AS (
    SELECT t.station_name, coalesce(o.override_count, t.fail_count) AS fail_count
    FROM totals t LEFT JOIN overrides o USING (station_name)
)
SELECT CAST(row_number() OVER (ORDER BY fail_count DESC, station_name) AS BIGINT) AS rank, station_name, fail_count
FROM merged WHERE fail_count > 0
"""


def first_pass_yield_daily(tables: Mapping[str, DataFrame], shop: str = PRESS_SHOP, line: str = PRESS_LINE,
                           tz: str = PLANT_TZ) -> DataFrame:
    """Share of units that passed each station at their first attempt, by the plant-local day of that attempt.

    If several files share a unit's first time, one reject among them rejects the attempt.
    """
    files = tables["press_files"].where(
        (F.col("shop_name") == shop) & (F.col("line_name") == line) & F.col("station_name").isNotNull()
        & F.col("product_serial").isNotNull() & F.col("relative_path").isNotNull() & F.col("last_modified_at").isNotNull())
    # The least pair of time and "not rejected" is the first attempt, a reject first.
    attempt = F.min(F.struct("last_modified_at", (~F.col("relative_path").contains(REJECT_MARKER)).alias("passed")))
    first = files.groupBy("station_name", "product_serial").agg(attempt.alias("first"))
    days = first.groupBy(plant_date(F.col("first.last_modified_at"), tz).alias("plant_date"), "station_name").agg(
        F.count("*").alias("units"), F.count_if("first.passed").alias("passed"))
    return days.withColumn("first_pass_yield", F.col("passed") / F.col("units"))


FIRST_PASS_YIELD_DAILY_SQL = """
WITH files AS (
    SELECT station_name, product_serial, last_modified_at, contains(relative_path, 'NOK') AS rejected,
           min(last_modified_at) OVER (PARTITION BY station_name, product_serial) AS first_at
    FROM press_files
    WHERE shop_name = 'DU02' AND line_name = 'ROTR01' AND station_name IS NOT NULL AND product_serial IS NOT NULL
      AND relative_path IS NOT NULL AND last_modified_at IS NOT NULL
), attempts AS (
    SELECT station_name, product_serial, first_at, bool_or(rejected) AS rejected
    FROM files WHERE last_modified_at = first_at GROUP BY ALL
)
SELECT CAST((first_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Chicago' AS DATE) AS plant_date, station_name,
       count(*) AS units, count(*) FILTER (NOT rejected) AS passed,
       count(*) FILTER (NOT rejected) / count(*) AS first_pass_yield
FROM attempts GROUP BY ALL
"""
