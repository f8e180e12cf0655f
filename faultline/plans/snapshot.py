"""Snapshot reports: what failed in the report window ending at one instant.

These are the reports of one scheduled run: the hourly top-20 failure
table and its station Pareto, and, in the plant's shift-end hours, the
top-10 shift summary and its Pareto.  Each is one lazy plan: filtered scans
of the alarm and press tables (time and code predicates pushed into
Parquet), one partial/final aggregation over the union of both sources, and
a top-k sort.  Nothing is collected.

The ``*_as_written`` variants give the legacy form of the shift summary,
which covers only the last hour and leaves out press rejects; the default
shift reports cover the full eight hours and include them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.config import (
    DEFAULT_AS_OF,
    DEFAULT_WINDOW_START,
    HOURLY_LOOKBACK_HOURS,
    HOURLY_TOP_N,
    LINE,
    PLANT_TZ,
    PRESS_LINE,
    PRESS_SHOP,
    PRESS_STATION,
    PRIORITY_LEVELS,
    REJECT_MARKER,
    SHIFT_END_HOURS,
    SHIFT_LOOKBACK_HOURS,
    SHIFT_TOP_N,
)
from faultline.functions.text import (
    ASCII_LOWER,
    ASCII_UPPER,
    ascii_upper,
    normalize_description,
    station_from_source,
    tag_part,
    tag_part_count,
)
from faultline.functions.time import is_shift_end, lookback_window, ntz, to_datetime
from faultline.operators.counts import (
    FailureSource,
    alarm_source,
    count_failures,
    default_sources,
    failure_rows,
    press_source,
    station_totals,
)
from faultline.operators.filters import line_match, location_match, priority_match, reject_match, within
from faultline.operators.frames import drop_zero_counts
from faultline.operators.ranking import failure_order, pareto_order, rank_all, top_n, top_n_per_window

REPORT_COLUMNS = ("rank", "fail_count", "station_name", "parameter_name")
PARETO_COLUMNS = ("rank", "station_name", "fail_count")


def _gate(df: DataFrame, as_of, hours: Sequence[int], tz: str) -> DataFrame:
    """Keep ``df`` only when ``as_of`` falls in a shift-end hour; Catalyst folds the test to a constant."""
    return df.where(is_shift_end(ntz(as_of), tuple(hours), tz))


def window_counts(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF, lookback_hours: int = HOURLY_LOOKBACK_HOURS,
                  sources: Sequence[FailureSource] | None = None) -> DataFrame:
    """Untruncated failure groups of ``(floor_hour(as_of - lookback), as_of]``."""
    start, end = lookback_window(as_of, lookback_hours)
    rows = failure_rows(tables, sources, start, end)
    return count_failures(rows, ["station_name", "parameter_name", "origin"])


def hourly_fail_report(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF, n: int = HOURLY_TOP_N,
                       sources: Sequence[FailureSource] | None = None) -> DataFrame:
    """The ``n`` largest failure groups of the last whole hour up to ``as_of``; zero counts are kept."""
    counts = window_counts(tables, as_of, HOURLY_LOOKBACK_HOURS, sources)
    return top_n(counts, n, failure_order()).select(*REPORT_COLUMNS)


def pareto_of(report_rows: DataFrame, drop_zero: bool = False) -> DataFrame:
    """Per-station sums of report rows, ranked by total then station."""
    totals = station_totals(report_rows)
    if drop_zero:
        totals = drop_zero_counts(totals)
    return rank_all(totals, pareto_order()).select(*PARETO_COLUMNS)


def hourly_station_pareto(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF, n: int = HOURLY_TOP_N,
                          sources: Sequence[FailureSource] | None = None) -> DataFrame:
    """Station sums over exactly the ``n`` rows of the hourly report (stations outside them are absent)."""
    return pareto_of(hourly_fail_report(tables, as_of, n, sources))


def shift_fail_report(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF, n: int = SHIFT_TOP_N,
                      lookback_hours: int = SHIFT_LOOKBACK_HOURS, include_press: bool = True,
                      shift_hours: Sequence[int] = SHIFT_END_HOURS, tz: str = PLANT_TZ) -> DataFrame:
    """End-of-shift summary: the ``n`` largest non-zero groups of the shift window, only at shift end."""
    sources = default_sources() if include_press else (alarm_source(),)
    counts = drop_zero_counts(window_counts(tables, as_of, lookback_hours, sources))
    return top_n(_gate(counts, as_of, shift_hours, tz), n, failure_order()).select(*REPORT_COLUMNS)


def shift_station_pareto(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF, n: int = SHIFT_TOP_N,
                         lookback_hours: int = SHIFT_LOOKBACK_HOURS, include_press: bool = True,
                         shift_hours: Sequence[int] = SHIFT_END_HOURS, tz: str = PLANT_TZ) -> DataFrame:
    """Station sums of the shift summary's rows; zero totals dropped."""
    report = shift_fail_report(tables, as_of, n, lookback_hours, include_press, shift_hours, tz)
    return pareto_of(report, drop_zero=True)


def shift_fail_report_as_written(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF, n: int = SHIFT_TOP_N) -> DataFrame:
    """The legacy shift summary: last hour only, alarms only, top ``n`` non-zero groups."""
    return shift_fail_report(tables, as_of, n, lookback_hours=HOURLY_LOOKBACK_HOURS, include_press=False)


def shift_station_pareto_as_written(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF, n: int = SHIFT_TOP_N) -> DataFrame:
    """Station sums of the legacy shift summary."""
    return shift_station_pareto(tables, as_of, n, lookback_hours=HOURLY_LOOKBACK_HOURS, include_press=False)


def true_station_pareto(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF,
                        lookback_hours: int = HOURLY_LOOKBACK_HOURS,
                        sources: Sequence[FailureSource] | None = None) -> DataFrame:
    """Station totals over all failure groups of the window, not only the top rows."""
    start, end = lookback_window(as_of, lookback_hours)
    rows = failure_rows(tables, sources, start, end)
    totals = rows.groupBy("station_name").agg(F.count_if(F.col("counted")).alias("fail_count"))
    return rank_all(totals, pareto_order()).select(*PARETO_COLUMNS)


def run_window_counts(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF,
                      hourly_lookback: int = HOURLY_LOOKBACK_HOURS, shift_lookback: int = SHIFT_LOOKBACK_HOURS,
                      sources: Sequence[FailureSource] | None = None) -> DataFrame:
    """Hourly and shift counts of every failure group of one run, from one scan and one aggregation.

    The hourly window ``(floor_hour(as_of - 1h), as_of]`` is a suffix of the
    shift window, so each group gets ``hourly_count`` (counted rows in the
    hour), ``hourly_rows`` (rows in the hour, counted or not) and
    ``shift_count`` in a single pass over the shift window.
    """
    hour_start, end = lookback_window(as_of, hourly_lookback)
    shift_start, _ = lookback_window(as_of, shift_lookback)
    rows = failure_rows(tables, sources, min(hour_start, shift_start), end)
    in_hour = F.col("event_time") > ntz(hour_start)
    in_shift = F.col("event_time") > ntz(shift_start)
    return rows.groupBy("station_name", "parameter_name", "origin").agg(
        F.count_if(F.col("counted") & in_hour).alias("hourly_count"),
        F.count_if(in_hour).alias("hourly_rows"),
        F.count_if(F.col("counted") & in_shift).alias("shift_count"),
    )


def run_reports(counts: DataFrame, as_of=DEFAULT_AS_OF, hourly_n: int = HOURLY_TOP_N, shift_n: int = SHIFT_TOP_N,
                shift_hours: Sequence[int] = SHIFT_END_HOURS, tz: str = PLANT_TZ) -> dict[str, DataFrame]:
    """The four reports of one run (hourly, hourly_pareto, shift, shift_pareto) from ``run_window_counts``."""
    hourly = counts.where(F.col("hourly_rows") > 0).select(
        "station_name", "parameter_name", "origin", F.col("hourly_count").alias("fail_count"))
    shift = counts.where(F.col("shift_count") > 0).select(
        "station_name", "parameter_name", "origin", F.col("shift_count").alias("fail_count"))
    hourly_top = top_n(hourly, hourly_n, failure_order()).select(*REPORT_COLUMNS)
    shift_top = top_n(_gate(shift, as_of, shift_hours, tz), shift_n, failure_order()).select(*REPORT_COLUMNS)
    return {"hourly": hourly_top, "hourly_pareto": pareto_of(hourly_top),
            "shift": shift_top, "shift_pareto": pareto_of(shift_top, drop_zero=True)}


def line_priority_alarms(tables: Mapping[str, DataFrame], start=DEFAULT_WINDOW_START, end=DEFAULT_AS_OF,
                         line: str = LINE, levels: tuple[str, ...] = PRIORITY_LEVELS) -> DataFrame:
    """The individual alarm rows behind the hourly alarm counts, for drill-down."""
    alarms = tables["scada_alarms"]
    cond = line_match(line) & priority_match(levels) & within("scada_alarms", alarms.columns, start, end)
    return alarms.where(cond).select(
        "alarm_id", "alarm_source_scada_short_name",
        station_from_source(F.col("alarm_source_scada_short_name")).alias("station_name"),
        "alarm_description", "alarm_priority_desc", "activated_at")


def press_reject_files(tables: Mapping[str, DataFrame], start=DEFAULT_WINDOW_START, end=DEFAULT_AS_OF,
                       shop: str = PRESS_SHOP, line: str = PRESS_LINE, station: str = PRESS_STATION,
                       marker: str = REJECT_MARKER) -> DataFrame:
    """The individual rejected press files behind the press reject count, for drill-down."""
    files = tables["press_files"]
    in_window = within("press_files", files.columns, start, end)
    return files.where(location_match(shop, line, station) & reject_match(marker) & in_window).select(
        "file_id", "relative_path", "file_name", "product_serial", "last_modified_at")


# Parameterised SQL text of the alarm count; the cutoff is bound as a named argument.
ALARM_COUNT_QUERY = """
SELECT count(alarm_description) AS COUNT,
       substring_index(alarm_source_scada_short_name, '-', -1) AS STATION_NAME,
       alarm_description AS PARAMETER_NAME
FROM {alarms}
WHERE translate(alarm_source_scada_short_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        LIKE :line_pattern ESCAPE '!'
  AND activated_at > CAST(:cutoff AS TIMESTAMP_NTZ)
  AND alarm_priority_desc IN ('critical', 'high')
GROUP BY ALL
"""


def run_sql(spark, query: str, args: Mapping[str, object] | None = None, **frames: DataFrame) -> DataFrame:
    """Run parameterised SQL and upper-case the result's column names.

    Values are bound through ``args`` (never pasted into the text); DataFrames
    passed as keywords are referenced in the text as ``{name}``.
    """
    result = spark.sql(query, args=dict(args or {}), **frames)
    return result.toDF(*[c.upper() for c in result.columns])


def alarm_counts_sql_upper(spark, tables: Mapping[str, DataFrame], cutoff=DEFAULT_WINDOW_START, line: str = LINE) -> DataFrame:
    """The alarm count run as SQL text with a bound cutoff and no upper time bound."""
    lowered = line.translate(str.maketrans(ASCII_UPPER, ASCII_LOWER))
    escaped = "".join("!" + ch if ch in "%_!" else ch for ch in lowered)
    args = {"cutoff": to_datetime(cutoff).isoformat(sep=" "), "line_pattern": f"%{escaped}%"}
    alarms = tables["scada_alarms"]
    alarms = alarms.where(within("scada_alarms", alarms.columns, cutoff, None))
    return run_sql(spark, ALARM_COUNT_QUERY, args, alarms=alarms).select(
        F.col("COUNT").cast("long").alias("COUNT"), "STATION_NAME", "PARAMETER_NAME")


def hourly_report_all_lines(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF, n: int = HOURLY_TOP_N,
                            levels: tuple[str, ...] = PRIORITY_LEVELS) -> DataFrame:
    """The hourly top-``n`` alarm report for every line at once, line taken from the source tag."""
    start, end = lookback_window(as_of, HOURLY_LOOKBACK_HOURS)
    src = F.col("alarm_source_scada_short_name")
    alarms = tables["scada_alarms"]
    rows = alarms.where(
        priority_match(levels) & within("scada_alarms", alarms.columns, start, end) & (tag_part_count(src) >= 3)
    ).select(
        ascii_upper(tag_part(src, 2)).alias("line_name"),
        station_from_source(src).alias("station_name"),
        F.col("alarm_description").alias("parameter_name"),
        F.col("alarm_description").isNotNull().alias("counted"),
    )
    counts = count_failures(rows, ["line_name", "station_name", "parameter_name"])
    ranked = top_n_per_window(counts, n, ["line_name"], failure_order(with_origin=False))
    return ranked.select("line_name", "rank", "fail_count", "station_name", "parameter_name")


def hourly_fail_report_distinct_alarms(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF,
                                       n: int = HOURLY_TOP_N) -> DataFrame:
    """Hourly top-``n`` counting each alarm id and each press file path once.

    Replays, re-sent alarm messages and re-indexed files then add nothing.
    The distinct count is planned by Spark as a two-level aggregation
    (group plus key, then group), so a hot station does not gather its keys
    in one task before the partial counts.
    """
    start, end = lookback_window(as_of, HOURLY_LOOKBACK_HOURS)
    rows = failure_rows(tables, None, start, end)
    counts = rows.groupBy("station_name", "parameter_name", "origin").agg(
        F.count_distinct(F.when(F.col("counted"), F.col("distinct_key"))).alias("fail_count"))
    return top_n(counts, n, failure_order()).select(*REPORT_COLUMNS)


def description_normalized_counts(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hourly alarm counts with description case and spacing variants merged into one key."""
    start, end = lookback_window(as_of, HOURLY_LOOKBACK_HOURS)
    rows = alarm_source().rows(tables, start, end).where(F.col("parameter_name").isNotNull())
    return rows.groupBy("station_name", normalize_description(F.col("parameter_name")).alias("parameter_key")).agg(
        F.count(F.lit(1)).alias("fail_count"),
        F.count_distinct("parameter_name").alias("variants"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the snapshot reports return, over
# views named like the tables.  Used by the test suite as an independent check.
# ---------------------------------------------------------------------------

_FAILURE_GROUPS_SQL = """
WITH failure_rows AS (
    SELECT split_part(alarm_source_scada_short_name, '-', -1) AS station_name,
           alarm_description AS parameter_name, 'alarm' AS origin,
           alarm_description IS NOT NULL AS counted
    FROM scada_alarms
    WHERE contains(translate(alarm_source_scada_short_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz'), 'rotr01')
      AND alarm_priority_desc IN ('critical', 'high')
      AND activated_at > TIMESTAMP '{start}' AND activated_at <= TIMESTAMP '{end}'
    {press}
),
failure_groups AS (
    SELECT station_name, parameter_name, origin, CAST(count_if(counted) AS BIGINT) AS fail_count
    FROM failure_rows GROUP BY ALL
)
"""

_PRESS_ROWS_SQL = """
    UNION ALL
    SELECT '040', 'Short-Stab', 'press', file_name IS NOT NULL
    FROM press_files
    WHERE shop_name = 'DU02' AND line_name = 'ROTR01' AND station_name = '040'
      AND contains(relative_path, 'NOK')
      AND last_modified_at > TIMESTAMP '{start}' AND last_modified_at <= TIMESTAMP '{end}'
"""

_ORDER_SQL = "fail_count DESC, station_name ASC NULLS LAST, parameter_name ASC NULLS LAST, origin ASC"

_GATE_SQL = "hour((TIMESTAMP '2025-03-05 21:00:00' AT TIME ZONE 'UTC') AT TIME ZONE 'America/Chicago') IN (5, 15)"


def _groups_sql(start: str, end: str, press: bool = True) -> str:
    press_sql = _PRESS_ROWS_SQL.format(start=start, end=end) if press else ""
    return _FAILURE_GROUPS_SQL.format(start=start, end=end, press=press_sql)


def _top_sql(start: str, end: str, n: int, press: bool = True, nonzero: bool = False, gate: bool = False) -> str:
    where = []
    if nonzero:
        where.append("fail_count > 0")
    if gate:
        where.append(_GATE_SQL)
    where_sql = ("WHERE " + " AND ".join(where)) if where else ""
    return _groups_sql(start, end, press) + f"""
, report AS (
    SELECT CAST(row_number() OVER (ORDER BY {_ORDER_SQL}) AS BIGINT) AS rank,
           fail_count, station_name, parameter_name
    FROM failure_groups {where_sql}
    QUALIFY rank <= {n}
)
"""


def _pareto_sql(drop_zero: bool) -> str:
    having = "HAVING sum(fail_count) > 0" if drop_zero else ""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY fail_count DESC, station_name) AS BIGINT) AS rank, station_name, fail_count
FROM (SELECT station_name, CAST(sum(fail_count) AS BIGINT) AS fail_count FROM report GROUP BY station_name {having})
"""


HOURLY_FAIL_REPORT_SQL = _top_sql("2025-03-05 20:00:00", "2025-03-05 21:00:00", 20) + "SELECT * FROM report"
HOURLY_STATION_PARETO_SQL = _top_sql("2025-03-05 20:00:00", "2025-03-05 21:00:00", 20) + _pareto_sql(False)
SHIFT_FAIL_REPORT_SQL = _top_sql("2025-03-05 13:00:00", "2025-03-05 21:00:00", 10, nonzero=True, gate=True) + \
    "SELECT * FROM report"
SHIFT_STATION_PARETO_SQL = _top_sql("2025-03-05 13:00:00", "2025-03-05 21:00:00", 10, nonzero=True, gate=True) + \
    _pareto_sql(True)
SHIFT_FAIL_REPORT_AS_WRITTEN_SQL = _top_sql("2025-03-05 20:00:00", "2025-03-05 21:00:00", 10, press=False,
                                            nonzero=True, gate=True) + "SELECT * FROM report"
SHIFT_STATION_PARETO_AS_WRITTEN_SQL = _top_sql("2025-03-05 20:00:00", "2025-03-05 21:00:00", 10, press=False,
                                               nonzero=True, gate=True) + _pareto_sql(True)
COMBINED_FAILURE_COUNTS_SQL = _groups_sql("2025-03-05 20:00:00", "2025-03-05 21:00:00") + \
    "SELECT fail_count, station_name, parameter_name, origin FROM failure_groups"
ALARM_COUNTS_SQL = _groups_sql("2025-03-05 20:00:00", "2025-03-05 21:00:00", press=False) + \
    "SELECT fail_count, station_name, parameter_name FROM failure_groups"
PRESS_REJECT_COUNTS_SQL = """
SELECT CAST(count(file_name) AS BIGINT) AS fail_count, '040' AS station_name, 'Short-Stab' AS parameter_name
FROM press_files
WHERE shop_name = 'DU02' AND line_name = 'ROTR01' AND station_name = '040' AND contains(relative_path, 'NOK')
  AND last_modified_at > TIMESTAMP '2025-03-05 20:00:00' AND last_modified_at <= TIMESTAMP '2025-03-05 21:00:00'
HAVING count(*) > 0
"""
TRUE_STATION_PARETO_SQL = _groups_sql("2025-03-05 20:00:00", "2025-03-05 21:00:00") + """
SELECT CAST(row_number() OVER (ORDER BY fail_count DESC, station_name) AS BIGINT) AS rank, station_name, fail_count
FROM (SELECT station_name, CAST(sum(fail_count) AS BIGINT) AS fail_count FROM failure_groups GROUP BY station_name)
"""
LINE_PRIORITY_ALARMS_SQL = """
SELECT alarm_id, alarm_source_scada_short_name, split_part(alarm_source_scada_short_name, '-', -1) AS station_name,
       alarm_description, alarm_priority_desc, activated_at
FROM scada_alarms
WHERE contains(translate(alarm_source_scada_short_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               'rotr01')
  AND alarm_priority_desc IN ('critical', 'high')
  AND activated_at > TIMESTAMP '2025-03-05 20:00:00' AND activated_at <= TIMESTAMP '2025-03-05 21:00:00'
"""
PRESS_REJECT_FILES_SQL = """
SELECT file_id, relative_path, file_name, product_serial, last_modified_at
FROM press_files
WHERE shop_name = 'DU02' AND line_name = 'ROTR01' AND station_name = '040' AND contains(relative_path, 'NOK')
  AND last_modified_at > TIMESTAMP '2025-03-05 20:00:00' AND last_modified_at <= TIMESTAMP '2025-03-05 21:00:00'
"""
ALARM_COUNTS_SQL_UPPER_SQL = """
SELECT CAST(count(alarm_description) AS BIGINT) AS "COUNT",
       split_part(alarm_source_scada_short_name, '-', -1) AS "STATION_NAME",
       alarm_description AS "PARAMETER_NAME"
FROM scada_alarms
WHERE contains(translate(alarm_source_scada_short_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               'rotr01')
  AND alarm_priority_desc IN ('critical', 'high')
  AND activated_at > TIMESTAMP '2025-03-05 20:00:00'
GROUP BY ALL
"""
HOURLY_REPORT_ALL_LINES_SQL = """
WITH rows AS (
    SELECT translate(split_part(alarm_source_scada_short_name, '-', 2), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS line_name,
           split_part(alarm_source_scada_short_name, '-', -1) AS station_name,
           alarm_description AS parameter_name
    FROM scada_alarms
    WHERE alarm_priority_desc IN ('critical', 'high')
      AND activated_at > TIMESTAMP '2025-03-05 20:00:00' AND activated_at <= TIMESTAMP '2025-03-05 21:00:00'
      AND len(string_split(alarm_source_scada_short_name, '-')) >= 3
), groups AS (
    SELECT line_name, station_name, parameter_name, CAST(count(parameter_name) AS BIGINT) AS fail_count
    FROM rows GROUP BY ALL
)
SELECT line_name,
       CAST(row_number() OVER (PARTITION BY line_name ORDER BY fail_count DESC, station_name ASC NULLS LAST,
                                parameter_name ASC NULLS LAST) AS BIGINT) AS rank,
       fail_count, station_name, parameter_name
FROM groups
QUALIFY rank <= 20
"""
HOURLY_FAIL_REPORT_DISTINCT_ALARMS_SQL = """
WITH failure_rows AS (
    SELECT split_part(alarm_source_scada_short_name, '-', -1) AS station_name,
           alarm_description AS parameter_name, 'alarm' AS origin,
           CASE WHEN alarm_description IS NOT NULL THEN CAST(alarm_id AS VARCHAR) END AS k
    FROM scada_alarms
    WHERE contains(translate(alarm_source_scada_short_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz'), 'rotr01')
      AND alarm_priority_desc IN ('critical', 'high')
      AND activated_at > TIMESTAMP '2025-03-05 20:00:00' AND activated_at <= TIMESTAMP '2025-03-05 21:00:00'
    UNION ALL
    SELECT '040', 'Short-Stab', 'press', CASE WHEN file_name IS NOT NULL THEN relative_path END
    FROM press_files
    WHERE shop_name = 'DU02' AND line_name = 'ROTR01' AND station_name = '040' AND contains(relative_path, 'NOK')
      AND last_modified_at > TIMESTAMP '2025-03-05 20:00:00' AND last_modified_at <= TIMESTAMP '2025-03-05 21:00:00'
), failure_groups AS (
    SELECT station_name, parameter_name, origin, CAST(count(DISTINCT k) AS BIGINT) AS fail_count
    FROM failure_rows GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY fail_count DESC, station_name ASC NULLS LAST,
                               parameter_name ASC NULLS LAST, origin) AS BIGINT) AS rank,
       fail_count, station_name, parameter_name
FROM failure_groups
QUALIFY rank <= 20
"""
DESCRIPTION_NORMALIZED_COUNTS_SQL = """
SELECT split_part(alarm_source_scada_short_name, '-', -1) AS station_name,
       lower(trim(regexp_replace(alarm_description, '[ \\t\\n\\r\\f\\v]+', ' ', 'g'))) AS parameter_key,
       CAST(count(*) AS BIGINT) AS fail_count,
       CAST(count(DISTINCT alarm_description) AS BIGINT) AS variants
FROM scada_alarms
WHERE contains(translate(alarm_source_scada_short_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               'rotr01')
  AND alarm_priority_desc IN ('critical', 'high')
  AND activated_at > TIMESTAMP '2025-03-05 20:00:00' AND activated_at <= TIMESTAMP '2025-03-05 21:00:00'
  AND alarm_description IS NOT NULL
GROUP BY ALL
"""


def hourly_report_other_line(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF, line: str = "ROTR02",
                             n: int = HOURLY_TOP_N) -> DataFrame:
    """The hourly report of another production line and its station Pareto, under the reported line's rules."""
    report = hourly_fail_report(tables, as_of, n, (alarm_source(line), press_source(line=line)))
    pareto = pareto_of(report).withColumn("parameter_name", F.lit(None).cast("string"))
    both = report.withColumn("report", F.lit("hourly")).unionByName(pareto.withColumn("report", F.lit("hourly_pareto")))
    return both.select("report", *REPORT_COLUMNS)
