"""Report tables: partitioned Parquet written with dynamic partition overwrite.

Rerunning a window replaces that window's partition and leaves every other
window as it was, so a rerun after a stop completes the missing windows and
never leaves two copies.  Rows are hash-partitioned by the partition column
into ``spark.sql.shuffle.partitions`` tasks before the write, so each window
is written as one file and the files are written by many tasks in parallel.
The task count is explicit: a plain ``repartition(column)`` of small report
rows would be coalesced by adaptive execution into a single task writing
every window's file one after another.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from faultline.session import list_names, path_exists


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "overwrite",
                      rebalance: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_by``; in overwrite mode only the partitions present are replaced.

    ``rebalance`` is for large tables: adaptive execution then splits a big
    partition value over several tasks and files and merges small ones,
    instead of sending each value to exactly one task.
    """
    if rebalance:
        arranged = df.hint("rebalance", *partition_by)
    else:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        arranged = df.repartition(tasks, *partition_by)
    writer = arranged.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def write_reports(df: DataFrame, path: str) -> None:
    """Store report rows (or messages) in a table partitioned by ``window_end``; rewriting a window replaces it."""
    write_partitioned(df, path, ["window_end"])


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(name) for name in list_names(spark, path) if name.isdigit())


def write_version(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write a whole table anew under ``path`` as its next version; readers keep the last one until this is complete.

    For tables whose rows may move between partitions from one run to the next,
    so that replacing single partitions would leave a row in two of them.
    """
    number = max(_versions(df.sparkSession, path), default=-1) + 1
    # A plain write, since replacing partitions leaves no success marker.
    write_partitioned(df, os.path.join(path, str(number)), partition_by, mode="error", rebalance=True)


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version under ``path``."""
    folders = [os.path.join(path, str(number)) for number in _versions(spark, path)]
    return next((f for f in reversed(folders) if path_exists(spark, os.path.join(f, "_SUCCESS"))), None)
