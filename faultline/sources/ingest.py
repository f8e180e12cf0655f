"""Loading delivered files into the plant tables, setting aside rows that can never be used.

A row missing a required column goes to a quarantine table with a reason
naming the null column(s); every other row is loaded unchanged (no trimming
or case folding), partitioned by the UTC date of its event time.  Loaded
plus quarantined rows equal the input.

Two loading disciplines:

* files loaded once (alarms): a file stream with an ``availableNow``
  trigger remembers which files it has read, so an incremental run after a
  stop reads each file once; each micro-batch overwrites only its own
  ``ingest_batch`` partitions, so a retried batch never adds a copy;
* rows keyed by an id (press files, unit failures): a load adds only rows whose
  id an index of the table lacks (``id_index``), so loading the same rows again
  adds nothing, even if a row comes again with another date, and a rerun after
  a partial load completes it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.session import path_exists
from faultline.sources import id_index
from faultline.sources.sinks import write_partitioned
from faultline.sources.tables import SCHEMAS


def quarantine_reason(required: Sequence[str]) -> Column:
    """``''`` for a valid row, else e.g. ``'activated_at is null'`` (several joined by ``', '``)."""
    return F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in required])


def split_valid(df: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Valid rows (all required columns non-null) and quarantined rows with a ``reason``."""
    tagged = df.withColumn("reason", quarantine_reason(required))
    valid = tagged.where(F.col("reason") == "").drop("reason")
    quarantined = tagged.where(F.col("reason") != "")
    return valid, quarantined


def _with_date(df: DataFrame, event_col: str, date_col: str) -> DataFrame:
    return df.withColumn(date_col, F.to_date(F.col(event_col)))


def table_schema(table: str, *extra: T.StructField) -> T.StructType:
    return T.StructType(list(SCHEMAS[table].fields) + list(extra))


def batch_writer(table: str, required: Sequence[str], event_col: str, date_col: str, valid_path: str,
                 quarantine_path: str):
    """``foreachBatch`` step: write a micro-batch's valid and quarantined rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # The files of a batch are read for each of the two tables; nothing is held in memory.
        valid, quarantined = split_valid(batch, required)
        tag = F.lit(batch_id).cast("long")
        write_partitioned(_with_date(valid, event_col, date_col).withColumn("ingest_batch", tag), valid_path,
                          [date_col, "ingest_batch"], rebalance=True)
        write_partitioned(quarantined.withColumn("ingest_batch", tag), quarantine_path, ["ingest_batch"],
                          rebalance=True)

    return write


def start_file_ingest(stream: DataFrame, table: str, required: Sequence[str], event_col: str, date_col: str,
                      valid_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True):
    """Start loading a file stream; returns the ``StreamingQuery``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        batch_writer(table, required, event_col, date_col, valid_path, quarantine_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_loaded(spark: SparkSession, table: str, path: str, date_col: str, without: Sequence[int] = ()) -> DataFrame:
    """The loaded rows of ``table`` with its declared columns only, but for those of the loads ``without``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCHEMAS[table])
    extra = [T.StructField(date_col, T.DateType()), T.StructField("ingest_batch", T.LongType())]
    rows = spark.read.schema(table_schema(table, *extra)).parquet(path)
    return rows.where(~F.col("ingest_batch").isin(*without)).select(*SCHEMAS[table].names)


def read_quarantine(spark: SparkSession, table: str, path: str, without: Sequence[int] = ()) -> DataFrame:
    """Rows set aside, with the ``reason``."""
    reason = T.StructField("reason", T.StringType())
    if not path_exists(spark, path):
        return spark.createDataFrame([], table_schema(table, reason))
    rows = spark.read.schema(table_schema(table, reason, T.StructField("ingest_batch", T.LongType()))).parquet(path)
    return rows.where(~F.col("ingest_batch").isin(*without)).select(*SCHEMAS[table].names, "reason")


def load_keyed(spark: SparkSession, incoming: DataFrame, table: str, key: str, required: Sequence[str],
               event_col: str, date_col: str, paths: dict[str, str]) -> None:
    """Append rows whose ``key`` is not yet in the table; quarantine invalid rows the same way.

    The row that came first stays.  An id set aside as invalid is loaded when a
    valid row brings it later.
    """
    valid, quarantined = split_valid(incoming.select(*SCHEMAS[table].names), required)
    ids = [rows.select(F.col(key).alias("id"), F.lit(kind).alias("kind"))
           for rows, kind in ((valid, "valid"), (quarantined, "quarantined"))]
    number, new = id_index.add_new_ids(spark, ids[0].unionByName(ids[1]), paths["ids"])

    def added(rows: DataFrame, kind: str) -> DataFrame:
        of_kind = new.where(F.col("kind") == kind)
        return rows.join(of_kind, rows[key] == of_kind["id"], "left_semi").dropDuplicates([key]).withColumn(
            "ingest_batch", F.lit(number).cast("long"))

    write_partitioned(_with_date(added(valid, "valid"), event_col, date_col), paths["table"],
                      [date_col, "ingest_batch"], rebalance=True)
    write_partitioned(added(quarantined, "quarantined"), paths["quarantine"], ["ingest_batch"], rebalance=True)
    id_index.finish_load(spark, paths["ids"], number)


def read_keyed(spark: SparkSession, table: str, paths: dict[str, str], date_col: str) -> DataFrame:
    """The rows that finished loads have added to a keyed table."""
    return read_loaded(spark, table, paths["table"], date_col, id_index.unfinished_loads(spark, paths["ids"]))


def ingest_paths(base: str) -> dict[str, str]:
    return {name: os.path.join(base, name) for name in ("table", "quarantine", "checkpoint", "ids")}


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the rows each load keeps.
# ---------------------------------------------------------------------------

ALARM_INGEST_SQL = """
SELECT * FROM scada_alarms WHERE alarm_source_scada_short_name IS NOT NULL AND activated_at IS NOT NULL
"""

PRESS_FILE_INGEST_SQL = """
SELECT * FROM press_files WHERE relative_path IS NOT NULL AND last_modified_at IS NOT NULL
"""

UNIT_FAILURE_INGEST_SQL = """
SELECT * FROM unit_failures WHERE station_name IS NOT NULL AND failed_at IS NOT NULL
"""
