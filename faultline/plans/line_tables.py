"""Alarms stored under the production lines that their sources name.

The reports match a line anywhere in a source tag and ignore ASCII case, which
no stored statistic can answer.  Matched once at load time and stored as a
partition column, the line becomes an equality that skips all other lines' files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions.text import contains_ignore_ascii_case
from faultline.sources.tables import SCADA_ALARMS


def alarms_by_line(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every alarm row once for each line of the station list that its source contains, or once with a null line.

    The list is the plant's own, with a few lines.
    """
    lines = sorted(r["line_name"] for r in tables["line_stations"].select("line_name").distinct().collect())
    source = F.col("alarm_source_scada_short_name")
    found = F.array_compact(F.array(*[F.when(contains_ignore_ascii_case(source, x), F.lit(x)) for x in lines]))
    return tables["scada_alarms"].select(F.explode_outer(found.cast("array<string>")).alias("line_name"), *SCADA_ALARMS.names)


def read_alarms_by_line(spark: SparkSession, path: str) -> DataFrame:
    """The stored table; a filter on ``line_name`` reads only that line's files."""
    schema = T.StructType([*SCADA_ALARMS.fields, T.StructField("line_name", T.StringType())])
    return spark.read.schema(schema).parquet(path).select("line_name", *SCADA_ALARMS.names)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

ALARMS_BY_LINE_SQL = """
SELECT l.line_name, a.*
FROM scada_alarms a LEFT JOIN (SELECT DISTINCT line_name FROM line_stations) l
  ON contains(translate(a.alarm_source_scada_short_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), l.line_name)
"""
