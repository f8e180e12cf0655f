"""The command-line runner lists the jobs and writes a job's result as Parquet."""

from __future__ import annotations

import os

from faultline.__main__ import available_jobs, main


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"hourly_fail_report", "report_history_backfill", "hourly_stream"} <= listed
    assert listed == set(available_jobs())


def test_a_job_writes_its_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "pareto")
    assert main(["shift_station_pareto", small_dir, "--as-of", "2025-03-05 21:00:00", "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["rank", "station_name", "fail_count"] and written.count() > 0
