"""Accounting for every delivered row: counted by the reports, or left out by the first rule that it fails.

The rules are those of the hourly report, in the order in which a person would
check them.  Each comes with a lenient form that ignores ASCII case and outer
spaces, which shows how many rows are lost only for their spelling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.config import LINE, PRESS_LINE, PRESS_SHOP, PRESS_STATION, PRIORITY_LEVELS, REJECT_MARKER
from faultline.functions.text import ascii_lower, clean_code, contains_ignore_ascii_case
from faultline.operators.filters import line_match, priority_match, reject_match

COUNTED = "counted"


@dataclass(frozen=True)
class Rule:
    """A condition that a counted row meets; ``lenient`` is the same one with spelling ignored, where that differs."""

    name: str
    holds: Column
    lenient: Column | None = None


def alarm_rules() -> list[Rule]:
    """Rules for alarm rows, in order."""
    return [
        Rule("line", line_match(LINE)),
        Rule("time", F.col("activated_at").isNotNull()),
        Rule("priority", priority_match(), ascii_lower(F.trim("alarm_priority_desc")).isin(*PRIORITY_LEVELS)),
        Rule("description", F.col("alarm_description").isNotNull()),
    ]


def press_rules() -> list[Rule]:
    """Rules for press result files, in order."""

    def code(name: str, column: str, value: str) -> Rule:
        return Rule(name, F.col(column) == value, clean_code(F.col(column)) == value)

    return [
        code("shop", "shop_name", PRESS_SHOP),
        code("line", "line_name", PRESS_LINE),
        code("station", "station_name", PRESS_STATION),
        Rule("path", reject_match(), contains_ignore_ascii_case(F.col("relative_path"), REJECT_MARKER)),
        Rule("time", F.col("last_modified_at").isNotNull()),
        Rule("file_name", F.col("file_name").isNotNull()),
    ]


def outcomes(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``outcome, row_count, spelling_rows``: rows by the first rule that they fail; a null value fails a rule."""

    def chain(value, otherwise: Column) -> Column:
        """``value`` of the first rule that does not hold."""
        return reduce(lambda rest, rule: F.when(~F.coalesce(rule.holds, F.lit(False)), value(rule)).otherwise(rest),
                      reversed(rules), otherwise)

    outcome = chain(lambda rule: F.lit(rule.name), F.lit(COUNTED))
    spelling = chain(lambda rule: F.lit(False) if rule.lenient is None else rule.lenient, F.lit(False))
    return rows.select(outcome.alias("outcome"), spelling.alias("spelling")).groupBy("outcome").agg(
        F.count("*").alias("row_count"), F.count_if("spelling").alias("spelling_rows"))


def report_exclusion_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``source_table, outcome, row_count, spelling_rows`` for alarms and press files, each table read once."""
    parts = [outcomes(tables[table], rules).select(F.lit(table).alias("source_table"), "*")
             for table, rules in (("scada_alarms", alarm_rules()), ("press_files", press_rules()))]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

REPORT_EXCLUSION_AUDIT_SQL = """
WITH a AS (
    SELECT 'scada_alarms' AS source_table, lower(trim(alarm_priority_desc)) IN ('critical', 'high') AS spelled,
           CASE WHEN NOT coalesce(contains(upper(alarm_source_scada_short_name), 'ROTR01'), false) THEN 'line'
                WHEN activated_at IS NULL THEN 'time'
                WHEN NOT coalesce(alarm_priority_desc IN ('critical', 'high'), false) THEN 'priority'
                WHEN alarm_description IS NULL THEN 'description' ELSE 'counted' END AS outcome
    FROM scada_alarms
), p AS (
    SELECT 'press_files' AS source_table, *,
           CASE WHEN shop_name IS DISTINCT FROM 'DU02' THEN 'shop' WHEN line_name IS DISTINCT FROM 'ROTR01' THEN 'line'
                WHEN station_name IS DISTINCT FROM '040' THEN 'station'
                WHEN NOT coalesce(contains(relative_path, 'NOK'), false) THEN 'path'
                WHEN last_modified_at IS NULL THEN 'time' WHEN file_name IS NULL THEN 'file_name'
                ELSE 'counted' END AS outcome
    FROM press_files
)
SELECT source_table, outcome, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count_if(outcome = 'priority' AND spelled) AS BIGINT) AS spelling_rows
FROM a GROUP BY ALL
UNION ALL
SELECT source_table, outcome, CAST(count(*) AS BIGINT),
       CAST(count_if(CASE outcome WHEN 'shop' THEN upper(trim(shop_name)) = 'DU02'
                                  WHEN 'line' THEN upper(trim(line_name)) = 'ROTR01'
                                  WHEN 'station' THEN trim(station_name) = '040'
                                  WHEN 'path' THEN contains(upper(relative_path), 'NOK') ELSE false END) AS BIGINT)
FROM p GROUP BY ALL
"""
