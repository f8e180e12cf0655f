"""Declared schemas of the plant tables and their batch readers.

Tables are read with a fixed ``StructType`` so a file with a drifted schema
fails at read time instead of silently changing a report.  Readers are lazy:
Catalyst prunes the columns and pushes the time and code predicates that each
report adds into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCADA_ALARMS = T.StructType([
    T.StructField("alarm_id", T.LongType()),
    T.StructField("alarm_source_scada_short_name", T.StringType()),
    T.StructField("alarm_code", T.LongType()),
    T.StructField("alarm_description", T.StringType()),
    T.StructField("alarm_priority_desc", T.StringType()),
    T.StructField("activated_at", T.TimestampNTZType()),
    T.StructField("cleared_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

PRESS_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("shop_name", T.StringType()),
    T.StructField("line_name", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("relative_path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("product_serial", T.StringType()),
    T.StructField("file_size_bytes", T.LongType()),
    T.StructField("last_modified_at", T.TimestampNTZType()),
    T.StructField("indexed_at", T.TimestampNTZType()),
])

UNIT_FAILURES = T.StructType([
    T.StructField("failure_id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("product_serial", T.StringType()),
    T.StructField("origin_station", T.StringType()),
    T.StructField("failure_mode", T.StringType()),
    T.StructField("failed_at", T.TimestampNTZType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

LINE_STATIONS = T.StructType([
    T.StructField("station_key", T.StringType()),
    T.StructField("shop_name", T.StringType()),
    T.StructField("line_name", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("station_number", T.IntegerType()),
    T.StructField("station_title", T.StringType()),
    T.StructField("station_kind", T.StringType()),
    T.StructField("on_hourly_report", T.BooleanType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "scada_alarms": SCADA_ALARMS,
    "press_files": PRESS_FILES,
    "unit_failures": UNIT_FAILURES,
    "line_stations": LINE_STATIONS,
}

# Event-time and arrival-time columns of each fact table.
EVENT_TIME = {"scada_alarms": "activated_at", "press_files": "last_modified_at", "unit_failures": "failed_at"}
ARRIVAL_TIME = {"scada_alarms": "ingested_at", "press_files": "indexed_at", "unit_failures": "recorded_at"}
ROW_ID = {"scada_alarms": "alarm_id", "press_files": "file_id", "unit_failures": "failure_id"}

# Date partition column of each fact table as loaded by the ingest jobs (UTC date of the event time).
EVENT_DATE = {"scada_alarms": "activated_date", "press_files": "modified_date", "unit_failures": "failed_date"}


def table_path(data_dir: str, name: str, spark: SparkSession | None = None) -> str:
    """Location of table ``name`` under ``data_dir``: ``name.parquet`` (file or folder) or ``name/``.

    With a session the check uses the cluster's file system (HDFS, object
    stores); without one, the local file system.
    """
    if spark is not None:
        from faultline.session import path_exists

        def exists(p: str) -> bool:
            return path_exists(spark, p)
    else:
        exists = os.path.exists
    for candidate in (os.path.join(data_dir, f"{name}.parquet"), os.path.join(data_dir, name)):
        if exists(candidate):
            return candidate
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one plant table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name, spark))


class Tables(dict):
    """Lazily opened plant tables of one data folder, keyed by table name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__()
        self.spark = spark
        self.data_dir = data_dir

    def __missing__(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.data_dir, name)
        self[name] = df
        return df


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def scan_alarms(spark: SparkSession, source: str) -> DataFrame:
    """The alarm table under folder ``source``, with its declared schema."""
    return read_table(spark, source, "scada_alarms")


def scan_press_files(spark: SparkSession, source: str) -> DataFrame:
    """The press result file index under folder ``source``, with its declared schema."""
    return read_table(spark, source, "press_files")


def scan_unit_failures(spark: SparkSession, source: str) -> DataFrame:
    """The unit failure records under folder ``source``, with its declared schema."""
    return read_table(spark, source, "unit_failures")
