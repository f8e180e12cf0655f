"""Rendering against a plain-Python renderer; sketches and smoothing against exact computations."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

from faultline import jobs
from faultline.plans import messages
from faultline.plans.history import _ALL_FAILURE_ROWS_SQL

from .conftest import duck

HOURLY_SERIES_SQL = _ALL_FAILURE_ROWS_SQL + """
SELECT station_name, date_trunc('hour', event_time - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS window_end,
       count(*) AS x
FROM counted GROUP BY ALL
"""


def render_plain(header, rows):
    cells = [[("None" if v is None else str(v)) for v in row] for row in rows]
    widths = [max([len(h)] + [len(r[i]) for r in cells]) for i, h in enumerate(header)]
    lines = [" ".join(h.rjust(w) for h, w in zip(header, widths))]
    lines += [" ".join(c.rjust(w) for c, w in zip(r, widths)) for r in cells]
    return "\n".join(lines)


def test_text_table_matches_plain_renderer(spark):
    # Descriptions with tabs, non-ASCII text and a null, made up for the test.
    rows = [(1, 12, "040", "Gripper\tfault"), (2, 3, "ROTR01", "Tür offen ⚠"), (3, 0, "030", None)]
    df = spark.createDataFrame([("k",) + r for r in rows],
                               "key string, rank bigint, fail_count bigint, station_name string, parameter_name string")
    text = messages.render_tables(df, ["key"], messages.REPORT_TABLE).first().text
    assert text == render_plain(["COUNT", "STATION_NAME", "PARAMETER_NAME"],
                                [(c, s, p) for _, c, s, p in rows])


def test_report_text_tables_and_messages(spark, small_dir):
    tables = {r.table_name: r.text for r in jobs.report_text_tables(spark, small_dir).collect()}
    assert set(tables) == {"report", "pareto"}
    assert tables["report"].split("\n")[0].split() == ["COUNT", "STATION_NAME", "PARAMETER_NAME"]
    report = jobs.hourly_fail_report(spark, small_dir).orderBy("rank").collect()
    assert len(tables["report"].split("\n")) == 1 + len(report)
    message = jobs.report_messages(spark, small_dir).first()
    blocks = json.loads(message.payload)["blocks"]
    assert message.has_shift_summary and message.block_count == len(blocks) == 13
    assert blocks[0] == {"type": "divider"} and blocks[2]["text"]["text"] == "```" + tables["report"] + "```"
    quiet = jobs.report_messages(spark, small_dir, as_of="2025-03-05 22:00:00").first()
    assert not quiet.has_shift_summary and quiet.block_count == 6


def test_every_hour_gets_a_message(spark, small_dir, scratch):
    published = jobs.report_publish(spark, small_dir, output=scratch)
    calendar = jobs.report_window_calendar(spark, small_dir)
    assert published.count() == calendar.count()
    counts = {r.has_shift_summary: r.block_count for r in published.select("has_shift_summary", "block_count")
              .distinct().collect()}
    assert counts == {True: 13, False: 6}


def _series(small_dir):
    rows = duck(small_dir).execute(HOURLY_SERIES_SQL).fetchall()
    series = {}
    for station, hour, x in rows:
        series.setdefault(station, {})[hour] = x
    return series


def _within_rank(values, value, q):
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    tolerance = max(1, math.floor(0.01 * n))
    positions = [i + 1 for i, v in enumerate(ordered) if v == value]
    return any(abs(p - target) <= tolerance for p in positions)


def test_messages_with_hairpin_origins_add_only_their_tables(spark, small_dir, scratch):
    rows = {r.window_end: r for r in jobs.report_publish_origins(spark, small_dir, output=scratch).collect()}
    plain = {r.window_end: json.loads(r.payload)["blocks"] for r in jobs.report_publish(spark, small_dir).collect()}
    assert rows.keys() == plain.keys()
    exact = defaultdict(Counter)
    for station, origin, at in duck(small_dir).execute(
            "SELECT station_name, origin_station, failed_at FROM unit_failures WHERE failed_at IS NOT NULL").fetchall():
        for end, r in rows.items():
            if station in ("040", "050", "065") and dt.timedelta(0) <= end - at < dt.timedelta(hours=1):
                exact[end, "hourly"][station, origin] += 1
            if r.has_shift_summary and station in ("050", "065") and dt.timedelta(0) <= end - at < dt.timedelta(hours=8):
                exact[end, "shift"][str(int(station)), origin] += 1
    assert exact
    for end, r in rows.items():
        blocks = json.loads(r.payload)["blocks"]
        assert r.block_count == len(blocks) == (17 if r.has_shift_summary else 8)
        texts = [b["text"]["text"] for b in blocks if "text" in b]
        at = [i for i, t in enumerate(texts) if t == messages.ORIGIN_HEADING]
        tables = [r.hourly_origins] + ([r.shift_origins] if r.has_shift_summary else [])
        assert [texts[i + 1] for i in at] == [f"```{t}```" for t in tables]
        left = [t for i, t in enumerate(texts) if i not in at and i - 1 not in at]
        assert left == [b["text"]["text"] for b in plain[end] if "text" in b]
        for name, table in zip(("hourly", "shift"), tables):
            ranked = sorted(exact[end, name].items(), key=lambda x: (-x[1], x[0][0], x[0][1] is None, x[0][1] or ""))
            want = [["COUNT", "STATION_NAME", "ORIGIN_STATION"]] + [[str(n), s, str(o)] for (s, o), n in ranked]
            lines = table.split("\n")
            assert [line.split() for line in lines] == [" ".join(x).split() for x in want]
            assert len({len(line) for line in lines}) == 1
