"""Which ids a keyed table already holds, stored apart from its rows.

A table partitioned by event date can only be searched for an id on every date.
So each load also stores the ids that it adds, in buckets by their hash, and the
next load reads the buckets of its own ids alone, whatever their dates.

A load first writes its new ids under a number of its own, then its rows under
the same number, and is finished once a marker says so.  Ids and rows of loads
that were stopped before that count as absent, so running a load again completes
it.  Every ``COMPACT_EVERY`` loads all ids so far are written together as a new
version.  One load may run at a time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.session import list_names, make_folder, path_exists
from faultline.sources.sinks import write_partitioned

BUCKETS = 64
COMPACT_EVERY = 50
_SCHEMA = "id long, kind string, id_bucket int"
_LOAD = "load="


def _numbers(spark: SparkSession, path: str, part: str) -> set[int]:
    names = (name.removeprefix(_LOAD) for name in list_names(spark, os.path.join(path, part)))
    return {int(name) for name in names if name.isdigit()}


def unfinished_loads(spark: SparkSession, path: str) -> list[int]:
    """Numbers of loads that were stopped; rows with these numbers are to be ignored."""
    return sorted(_numbers(spark, path, "added") - _numbers(spark, path, "finished"))


def _known(spark: SparkSession, path: str) -> tuple[int, DataFrame]:
    """The number of the newest version (-1: none), and all ids of finished loads."""
    version = max((n for n in _numbers(spark, path, "versions")
                   if path_exists(spark, os.path.join(path, "versions", str(n), "_SUCCESS"))), default=-1)
    known = spark.createDataFrame([], _SCHEMA)
    if version >= 0:
        known = spark.read.schema(_SCHEMA).parquet(os.path.join(path, "versions", str(version)))
    later = [n for n in _numbers(spark, path, "finished") if n > version]
    if later:
        added = spark.read.schema(f"{_SCHEMA}, load long").parquet(os.path.join(path, "added"))
        known = known.unionByName(added.where(F.col("load").isin(later)).drop("load"))
    return version, known


def add_new_ids(spark: SparkSession, ids: DataFrame, path: str) -> tuple[int, DataFrame]:
    """Store those of ``ids`` (``id, kind``) that the index at ``path`` lacks; return the load's number and these ids.

    An id may be known once for each kind.
    """
    ids = ids.distinct().withColumn("id_bucket", F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int"))
    touched = [r["id_bucket"] for r in ids.select("id_bucket").distinct().collect()]
    known = _known(spark, path)[1].where(F.col("id_bucket").isin(touched))
    ids = ids.join(known, ["id_bucket", "id", "kind"], "left_anti")
    number = max(_numbers(spark, path, "added"), default=-1) + 1
    added = os.path.join(path, "added", f"{_LOAD}{number}")
    write_partitioned(ids.select("id", "kind", "id_bucket"), added, ["id_bucket"])
    return number, spark.read.schema(_SCHEMA).parquet(added).select("id", "kind")


def finish_load(spark: SparkSession, path: str, number: int, compact_every: int = COMPACT_EVERY) -> None:
    """Mark load ``number`` as finished: its ids and rows count from now on."""
    make_folder(spark, os.path.join(path, "finished", str(number)))
    version, known = _known(spark, path)
    if number - version >= compact_every:
        # A plain write leaves the success marker that readers look for; after a stop, the next load writes its own version.
        write_partitioned(known, os.path.join(path, "versions", str(number)), ["id_bucket"], mode="error")
