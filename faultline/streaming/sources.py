"""Streaming readers of the plant tables.

Files are read with the declared schema, in arrival order (the file
source takes files oldest first), optionally a bounded number per
micro-batch.  A table stored as one Parquet file is read through a glob,
since the file source needs a folder or a pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.session import is_file
from faultline.sources.tables import SCHEMAS, table_path


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file source accepts: folders as they are, a single file as a one-file glob."""
    if is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a plant table's files with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def read_table_stream(spark: SparkSession, data_dir: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table, spark), table, max_files_per_trigger)
