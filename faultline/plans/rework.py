"""Rejected parts through rework: whether they passed the same station afterwards, and which are still open."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.config import PRESS_LINE, PRESS_SHOP
from faultline.operators.filters import reject_match

UNIT = ["station_name", "product_serial"]


def press_attempts(tables: Mapping[str, DataFrame], shop: str = PRESS_SHOP, line: str = PRESS_LINE) -> DataFrame:
    """``station_name, product_serial, at, rejected``: each unit's attempts at the stations of a line.

    Files of one unit, station and time are one attempt, rejected if any of them is.
    """
    rows = tables["press_files"].where(
        (F.col("shop_name") == shop) & (F.col("line_name") == line) & F.col("station_name").isNotNull()
        & F.col("product_serial").isNotNull() & F.col("relative_path").isNotNull() & F.col("last_modified_at").isNotNull())
    return rows.groupBy(*UNIT, F.col("last_modified_at").alias("at")).agg(F.bool_or(reject_match()).alias("rejected"))


def rework_outcomes(attempts: DataFrame) -> DataFrame:
    """What became of each unit that ``press_attempts`` shows rejected at a station.

    Every step reduces attempts to a row a unit, partly before the shuffle, so a
    serial that stands for very many parts does not gather them in one task.
    """
    rejected = attempts.groupBy(*UNIT).agg(
        F.min(F.when(F.col("rejected"), F.col("at"))).alias("first_rejected_at"),
        F.max_by("rejected", "at").alias("is_open")).where("first_rejected_at is not null")
    later = attempts.join(rejected.select(*UNIT, "first_rejected_at"), UNIT).where("at > first_rejected_at")
    passed = later.where("not rejected").groupBy(*UNIT).agg(F.min("at").alias("passed_at"))
    tries = later.join(passed, UNIT, "left").where("passed_at is null or at <= passed_at").groupBy(*UNIT).agg(
        F.first("passed_at").alias("passed_at"), F.count("*").alias("retries"))
    return rejected.join(tries, UNIT, "left").select(
        *UNIT, "first_rejected_at", "passed_at", F.coalesce("retries", F.lit(0)).cast("long").alias("retries"), "is_open")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

REWORK_OUTCOMES_SQL = """
WITH a AS (
    SELECT station_name, product_serial, last_modified_at AS tried_at, bool_or(contains(relative_path, 'NOK')) AS rejected
    FROM press_files
    WHERE shop_name = 'DU02' AND line_name = 'ROTR01' AND station_name IS NOT NULL AND product_serial IS NOT NULL
      AND relative_path IS NOT NULL AND last_modified_at IS NOT NULL
    GROUP BY ALL
), r AS (
    SELECT station_name, product_serial, min(tried_at) FILTER (rejected) AS first_at, arg_max(rejected, tried_at) AS is_open
    FROM a GROUP BY ALL HAVING bool_or(rejected)
), p AS (
    SELECT r.*, (SELECT min(tried_at) FROM a WHERE a.station_name = r.station_name AND a.product_serial = r.product_serial
                 AND NOT a.rejected AND a.tried_at > r.first_at) AS passed_at
    FROM r
)
SELECT station_name, product_serial, first_at AS first_rejected_at, passed_at,
       (SELECT count(*) FROM a WHERE a.station_name = p.station_name AND a.product_serial = p.product_serial
        AND a.tried_at > p.first_at AND (p.passed_at IS NULL OR a.tried_at <= p.passed_at)) AS retries, is_open
FROM p
"""
