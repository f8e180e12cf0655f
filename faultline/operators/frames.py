"""Small DataFrame operators shared by the reports: labelling, stacking, sorting and cleaning counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.operators.ranking import failure_order, rank_all


def label_failures(df: DataFrame, station: str | Column, label: str, count: str = "fail_count") -> DataFrame:
    """Project counted rows to the common ``(fail_count, station_name, parameter_name)`` shape under one label."""
    station_col = F.col(station) if isinstance(station, str) else station
    return df.select(F.col(count).alias("fail_count"), station_col.alias("station_name"),
                     F.lit(label).alias("parameter_name"))


def combine_counts(*frames: DataFrame) -> DataFrame:
    """Stack failure-count tables by column name; a column missing from one side is null there.

    Equal keys from two inputs stay two rows (nothing is merged).
    """
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def drop_zero_counts(df: DataFrame, count: str = "fail_count") -> DataFrame:
    """Keep rows with a positive count (a null count is dropped too)."""
    return df.where(F.col(count) > 0)


def fill_counts(count: Column) -> Column:
    """A missing count becomes 0, as a whole number."""
    return F.coalesce(count, F.lit(0)).cast("long")


def to_number(text: Column) -> Column:
    """Parse codes such as ``050`` to 50; text that is not a number fails the query (ANSI cast)."""
    return text.cast("long")


def rename_and_drop(df: DataFrame, renames: Mapping[str, str] | None = None, drops: Sequence[str] = ()) -> DataFrame:
    """Rename columns (old name to new) and remove helper columns."""
    out = df.withColumnsRenamed(dict(renames or {})) if renames else df
    return out.drop(*drops) if drops else out


def sort_by_count(df: DataFrame) -> DataFrame:
    """All rows ordered by count descending, ties by station, parameter (nulls last) and origin, numbered."""
    order = failure_order(with_origin="origin" in df.columns)
    return rank_all(df, order).orderBy("rank")


def sort_by_count_then_station(df: DataFrame, station: str = "station_name") -> DataFrame:
    """Ordered by count descending, then the station read as a number ascending, numbered."""
    order = [F.col("fail_count").desc(), to_number(F.col(station)).asc_nulls_last()]
    return rank_all(df, order).orderBy("rank")
