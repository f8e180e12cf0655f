"""Row predicates of the failure reports.

Each returns a boolean ``Column``; a null in any tested value fails, as in SQL.
Exact string equalities, ``isin`` and timestamp comparisons reach the Parquet
scan as pushed filters; the case-folded line match runs right after the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.config import LINE, PRESS_LINE, PRESS_SHOP, PRESS_STATION, PRIORITY_LEVELS, REJECT_MARKER
from faultline.functions.text import contains_ignore_ascii_case
from faultline.functions.time import ntz, to_datetime
from faultline.sources.tables import EVENT_DATE, EVENT_TIME


def line_match(line: str = LINE, column: str = "alarm_source_scada_short_name") -> Column:
    """Source tag contains the line code, ignoring ASCII case."""
    return contains_ignore_ascii_case(F.col(column), line)


def priority_match(levels: tuple[str, ...] = PRIORITY_LEVELS, column: str = "alarm_priority_desc") -> Column:
    """Priority is one of ``levels`` exactly: ``High`` and `` high`` fail."""
    return F.col(column).isin(*levels)


def location_match(shop: str = PRESS_SHOP, line: str = PRESS_LINE, station: str = PRESS_STATION) -> Column:
    """Press row is at exactly this shop, line and station (case and spaces matter)."""
    return (F.col("shop_name") == F.lit(shop)) & (F.col("line_name") == F.lit(line)) & (F.col("station_name") == F.lit(station))


def reject_match(marker: str = REJECT_MARKER, column: str = "relative_path") -> Column:
    """Path contains the reject marker, case-sensitively (``NOK_REWORK`` passes, ``nok`` fails)."""
    return F.col(column).contains(marker)


def time_window(column: str, start: str | dt.datetime | None, end: str | dt.datetime | None) -> Column:
    """``start < column <= end``; either bound may be left open."""
    cond = F.col(column).isNotNull()
    if start is not None:
        cond = cond & (F.col(column) > ntz(start))
    if end is not None:
        cond = cond & (F.col(column) <= ntz(end))
    return cond


def date_window(column: str, start: str | dt.datetime | None, end: str | dt.datetime | None) -> Column:
    """Dates that can hold ``start < t <= end``: a partition filter for tables partitioned by event date."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(to_datetime(start).date()))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(to_datetime(end).date()))
    return cond


def within(table: str, columns: Sequence[str], start: str | dt.datetime | None,
           end: str | dt.datetime | None) -> Column:
    """``start < event time <= end`` for a plant table, with its date partitions pruned where it has them."""
    cond = time_window(EVENT_TIME[table], start, end)
    return cond & date_window(EVENT_DATE[table], start, end) if EVENT_DATE[table] in columns else cond
