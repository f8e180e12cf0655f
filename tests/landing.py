"""Test helper: deliver a table as arrival-ordered files, the way files land in a landing folder."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from faultline.sources.tables import ARRIVAL_TIME


def deliver_by_day(source_file: str, table: str, folder: str, first_day: int = 0, last_day: int | None = None) -> int:
    """Write the rows of ``source_file`` as one file per arrival day, oldest first; returns the file count.

    Modification times are set in arrival order, since the file stream reads
    the oldest files first.  Days ``first_day .. last_day`` (0-based, in
    order of arrival) are written, so a test can deliver a table in parts.
    """
    os.makedirs(folder, exist_ok=True)
    data = pq.read_table(source_file)
    day = pc.floor_temporal(data[ARRIVAL_TIME[table]], unit="day")
    days = sorted(d for d in set(day.to_pylist()) if d is not None)
    chosen = days[first_day:None if last_day is None else last_day + 1]
    for i, d in enumerate(chosen, start=first_day):
        part = data.filter(pc.equal(day, d))
        path = os.path.join(folder, f"{table}-{i:04d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return len(chosen)
