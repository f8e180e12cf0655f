"""The traceability table for recalls and quality holds: what is known of each unit, from presses and failure records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions.text import ASCII_LOWER, ASCII_UPPER
from faultline.operators.filters import reject_match

UNIT_TRACE_SCHEMA = T.StructType([
    T.StructField("product_serial", T.StringType()),
    T.StructField("press_results", T.LongType()),
    T.StructField("press_rejects", T.LongType()),
    T.StructField("first_pressed_at", T.TimestampNTZType()),
    T.StructField("last_pressed_at", T.TimestampNTZType()),
    T.StructField("failures", T.LongType()),
    T.StructField("last_failed_at", T.TimestampNTZType()),
    T.StructField("last_failed_station", T.StringType()),
    T.StructField("origins", T.ArrayType(T.StringType())),
])


def clean_origin(c: Column) -> Column:
    """A hairpin cell without spaces and dashes, in upper case: `` hp-02`` is ``HP02``."""
    return F.translate(c, ASCII_LOWER + " -", ASCII_UPPER)


def press_history(press_files: DataFrame) -> DataFrame:
    """Press results of each unit; a file indexed again under the same path and time is one result."""
    results = press_files.where(F.col("product_serial").isNotNull()).groupBy(
        "product_serial", "relative_path", "last_modified_at").agg(F.lit(1).alias("one"))
    return results.groupBy("product_serial").agg(
        F.count("*").alias("press_results"), F.count_if(reject_match()).alias("press_rejects"),
        F.min("last_modified_at").alias("first_pressed_at"), F.max("last_modified_at").alias("last_pressed_at"))


def failure_history(unit_failures: DataFrame) -> DataFrame:
    """Recorded failures of each unit, the last of them, and the cells its hairpins came from."""
    last = F.max(F.when(F.col("failed_at").isNotNull(), F.struct("failed_at", "failure_id", "station_name")))
    return unit_failures.where(F.col("product_serial").isNotNull()).groupBy("product_serial").agg(
        F.count("*").alias("failures"), last.alias("last"),
        F.array_sort(F.collect_set(clean_origin(F.col("origin_station")))).alias("origins"))


def unit_trace(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each unit that either table knows; both sides are reduced to a row a unit before they are joined."""
    both = press_history(tables["press_files"]).join(failure_history(tables["unit_failures"]), "product_serial", "full")
    count = {c: F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("press_results", "press_rejects", "failures")}
    return both.select(
        "product_serial", count["press_results"], count["press_rejects"], "first_pressed_at", "last_pressed_at",
        count["failures"], F.col("last.failed_at").alias("last_failed_at"),
        F.col("last.station_name").alias("last_failed_station"),
        F.coalesce("origins", F.array().cast("array<string>")).alias("origins"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

UNIT_TRACE_SQL = """
WITH p AS (
    SELECT product_serial, count(*) AS results, count_if(contains(relative_path, 'NOK')) AS rejects,
           min(last_modified_at) AS first_at, max(last_modified_at) AS last_at
    FROM (SELECT DISTINCT product_serial, relative_path, last_modified_at FROM press_files)
    WHERE product_serial IS NOT NULL GROUP BY product_serial
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_serial ORDER BY failed_at DESC NULLS LAST, failure_id DESC) AS r
    FROM unit_failures WHERE product_serial IS NOT NULL
), f AS (
    SELECT product_serial, count(*) AS failures, max(failed_at) AS last_at,
           max(CASE WHEN r = 1 AND failed_at IS NOT NULL THEN station_name END) AS station,
           list_sort(list(DISTINCT translate(replace(replace(origin_station, ' ', ''), '-', ''),
                          'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))
                     FILTER (origin_station IS NOT NULL)) AS origins
    FROM ranked GROUP BY product_serial
)
SELECT product_serial, CAST(coalesce(results, 0) AS BIGINT) AS press_results,
       CAST(coalesce(rejects, 0) AS BIGINT) AS press_rejects, first_at AS first_pressed_at, p.last_at AS last_pressed_at,
       CAST(coalesce(failures, 0) AS BIGINT) AS failures, f.last_at AS last_failed_at, station AS last_failed_station,
       coalesce(origins, []) AS origins
FROM p FULL JOIN f USING (product_serial)
"""
