"""Time expressions for reporting windows and plant-local calendars.

Event times are ``timestamp_ntz`` values holding UTC.  Every expression here
works on ``timestamp_ntz`` fields directly and never depends on the session
time zone: hours are floored by rebuilding the value from its fields
(``make_timestamp_ntz``), shifted with ``timestamp_add`` (zone-free on
``timestamp_ntz``), turned into epoch microseconds from their date and clock
fields, and converted to plant-local wall time with ``convert_timezone``.  Labels are
assembled from date and hour parts instead of ``date_format``, which would
round-trip through the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.config import PLANT_TZ, SHIFT_END_HOURS


def to_datetime(value: str | dt.datetime) -> dt.datetime:
    """Parse a UTC instant given as ``datetime`` or ISO text, dropping any zone."""
    if isinstance(value, dt.datetime):
        moment = value
    else:
        moment = dt.datetime.fromisoformat(str(value))
    if moment.tzinfo is not None:
        moment = moment.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return moment


def floor_hour_value(value: str | dt.datetime) -> dt.datetime:
    """Python-side hour floor of a parameter instant."""
    return to_datetime(value).replace(minute=0, second=0, microsecond=0)


def lookback_window(as_of: str | dt.datetime, hours: int) -> tuple[dt.datetime, dt.datetime]:
    """Report window ``(floor_hour(as_of - hours), as_of]`` of a snapshot report."""
    end = to_datetime(as_of)
    return floor_hour_value(end - dt.timedelta(hours=hours)), end


def ntz(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal; folded to a constant, so filters on it push down."""
    return F.lit(to_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def floor_hour(c: Column) -> Column:
    """Start of the UTC hour holding ``c``."""
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def epoch_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 UTC of a UTC ``timestamp_ntz``, from its date and clock fields."""
    return (F.unix_date(F.to_date(c)).cast("long") * F.lit(86_400_000_000)
            + F.hour(c).cast("long") * F.lit(3_600_000_000)
            + F.minute(c).cast("long") * F.lit(60_000_000)
            + (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long"))


def add_hours(c: Column, hours: int | Column) -> Column:
    return F.timestamp_add("HOUR", hours if isinstance(hours, Column) else F.lit(hours), c)


def add_minutes(c: Column, minutes: int) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes), c)


def hour_window_end(c: Column) -> Column:
    """End ``h`` of the hourly window ``(h - 1 hour, h]`` that holds ``c``.

    A time exactly on the hour belongs to the hour it ends, matching the
    reports' strict lower and inclusive upper bound.
    """
    before = F.timestamp_add("MICROSECOND", F.lit(-1), c)
    return F.timestamp_add("HOUR", F.lit(1), floor_hour(before))


def plant_local(c: Column, tz: str = PLANT_TZ) -> Column:
    """Plant-local wall time of a UTC ``timestamp_ntz`` (daylight saving applied)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), c)


def plant_hour(c: Column, tz: str = PLANT_TZ) -> Column:
    return F.hour(plant_local(c, tz))


def plant_date(c: Column, tz: str = PLANT_TZ) -> Column:
    return F.to_date(plant_local(c, tz))


def is_shift_end(c: Column, hours: tuple[int, ...] = SHIFT_END_HOURS, tz: str = PLANT_TZ) -> Column:
    """True throughout the plant-local hours in which a shift ends."""
    return plant_hour(c, tz).isin(*hours)


def hour_text(c: Column) -> Column:
    """``yyyy-MM-dd HH:00`` of a ``timestamp_ntz`` wall time."""
    return F.concat(F.to_date(c).cast("string"), F.lit(" "), F.lpad(F.hour(c).cast("string"), 2, "0"), F.lit(":00"))


def hourly_label(window_end: Column, tz: str = PLANT_TZ) -> Column:
    """Plant-local ``yyyy-MM-dd HH:00 - HH:00`` label of the hour ending at ``window_end``."""
    start = plant_local(add_hours(window_end, -1), tz)
    end = plant_local(window_end, tz)
    return F.concat(hour_text(start), F.lit(" - "), F.lpad(F.hour(end).cast("string"), 2, "0"), F.lit(":00"))


def shift_label(window_end: Column, lookback_hours: int, tz: str = PLANT_TZ) -> Column:
    """Plant-local ``yyyy-MM-dd HH:00 to yyyy-MM-dd HH:00`` label of a shift window."""
    start = plant_local(add_hours(window_end, -lookback_hours), tz)
    return F.concat(hour_text(start), F.lit(" to "), hour_text(plant_local(window_end, tz)))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return epoch_micros(end) - epoch_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Fractional seconds from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(1_000_000.0)
