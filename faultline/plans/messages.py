"""Chat messages: fixed-width text tables and the block payload of each report hour.

Rendering runs in Spark.  Each report's rows are gathered per window into
one sorted list; that list is bounded by the report's top-N cut (20 hourly,
10 per shift, and one Pareto row per station among them), never by the data
volume.  Column widths are per-window maxima of the cell lengths, cells are
right-aligned with ``lpad`` and joined with one space, and the payload is
built as nested structs and serialised with ``to_json``.

A message exists for every hour, also a quiet one: the hour spine is
left-joined to the rendered tables, and a table without rows renders as its
header line alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.config import (
    DEFAULT_AS_OF,
    HOURLY_TOP_N,
    PLANT_TZ,
    SHIFT_END_HOURS,
    SHIFT_LOOKBACK_HOURS,
    SHIFT_TOP_N,
)
from faultline.functions.time import hourly_label, is_shift_end, ntz, shift_label
from faultline.operators.ranking import top_n_per_window
from faultline.plans import history, snapshot

# Text-table columns: header and source column, left to right.
REPORT_TABLE = (("COUNT", "fail_count"), ("STATION_NAME", "station_name"), ("PARAMETER_NAME", "parameter_name"))
PARETO_TABLE = (("STATION_NAME", "station_name"), ("COUNT", "fail_count"))
ORIGIN_TABLE = (("COUNT", "fail_count"), ("STATION_NAME", "station_name"), ("ORIGIN_STATION", "origin_station"))

# Message wording: section headings of the hourly part and of the shift summary.
HOURLY_HEADING = "*🚨 Fail Count by Parameter:* "
HOURLY_PARETO_HEADING = "*📊 Fails by Station Pareto:*"
SHIFT_TITLE = "*🚨 Shift Summary (Last Shift)*"
SHIFT_HEADING = "*Fail count by Parameter:* "
SHIFT_PARETO_HEADING = "*Fails by Station Pareto:*"
ORIGIN_HEADING = "*Fails by Hairpin Station:*"
CODE_FENCE = "```"

# Report names and the text table each one renders as.
REPORT_LAYOUT = {"hourly": REPORT_TABLE, "hourly_pareto": PARETO_TABLE,
                 "shift": REPORT_TABLE, "shift_pareto": PARETO_TABLE}


def header_line(columns: Sequence[tuple[str, str]]) -> str:
    """The header line alone: the text of a table without rows."""
    return " ".join(header for header, _ in columns)


def render_tables(rows: DataFrame, keys: Sequence[str], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """One fixed-width text table per group of ``keys``: header, then one line per row in ``rank`` order.

    Each column is right-aligned to its widest cell (header included), in
    Unicode characters; null prints as ``None``; lines are joined by a
    newline with none at the end.
    """
    cells = [F.coalesce(F.col(source).cast("string"), F.lit("None")).alias(f"c{i}")
             for i, (_, source) in enumerate(columns)]
    grouped = rows.select(*keys, "rank", *cells).groupBy(*keys).agg(
        *[F.max(F.length(f"c{i}")).alias(f"w{i}") for i in range(len(columns))],
        F.sort_array(F.collect_list(F.struct("rank", *[f"c{i}" for i in range(len(columns))]))).alias("lines"),
    )
    widths = [F.greatest(F.col(f"w{i}"), F.lit(len(header))) for i, (header, _) in enumerate(columns)]
    header = F.concat_ws(" ", *[F.lpad(F.lit(h), w, " ") for (h, _), w in zip(columns, widths)])
    body = F.transform("lines", lambda r: F.concat_ws(" ", *[F.lpad(r[f"c{i}"], w, " ")
                                                            for i, w in enumerate(widths)]))
    text = F.array_join(F.concat(F.array(header), body), "\n")
    return grouped.select(*keys, text.alias("text"))


def render_reports(report_rows: DataFrame, keys: Sequence[str] = ("window_end",)) -> DataFrame:
    """Text of every (window, report) present in ``report_rows`` (columns of the report table)."""
    rendered = None
    for report, columns in REPORT_LAYOUT.items():
        part = render_tables(report_rows.where(F.col("report") == report), keys, columns).withColumn(
            "report", F.lit(report))
        rendered = part if rendered is None else rendered.unionByName(part)
    return rendered


def _text_block(text: Column) -> Column:
    return F.struct(F.lit("section").alias("type"),
                    F.struct(F.lit("mrkdwn").alias("type"), text.alias("text")).alias("text"))


def _divider() -> Column:
    return F.struct(F.lit("divider").alias("type"),
                    F.lit(None).cast("struct<type:string,text:string>").alias("text"))


def _origin_blocks(text: Column | None) -> list[Column]:
    """Heading and table of the failures by hairpin origin, if they are shown."""
    if text is None:
        return []
    return [_text_block(F.lit(ORIGIN_HEADING)), _text_block(F.concat(F.lit(CODE_FENCE), text, F.lit(CODE_FENCE)))]


def message_blocks(hourly_label_col: Column, report_text: Column, pareto_text: Column, has_shift: Column,
                   shift_label_col: Column, shift_text: Column, shift_pareto_text: Column,
                   hourly_origins: Column | None = None, shift_origins: Column | None = None) -> Column:
    """Six hourly blocks, plus seven shift-summary blocks when ``has_shift``; two more in each part for an origin table."""
    hourly = F.array(
        _divider(),
        _text_block(F.concat(F.lit(HOURLY_HEADING + "`"), hourly_label_col, F.lit("`"))),
        _text_block(F.concat(F.lit(CODE_FENCE), report_text, F.lit(CODE_FENCE))),
        _text_block(F.lit(HOURLY_PARETO_HEADING)),
        _text_block(F.concat(F.lit(CODE_FENCE), pareto_text, F.lit(CODE_FENCE))),
        *_origin_blocks(hourly_origins),
        _divider(),
    )
    shift = F.array(
        _divider(),
        _text_block(F.lit(SHIFT_TITLE)),
        _text_block(F.concat(F.lit(SHIFT_HEADING), shift_label_col)),
        _text_block(F.concat(F.lit(CODE_FENCE), shift_text, F.lit(CODE_FENCE))),
        _text_block(F.lit(SHIFT_PARETO_HEADING)),
        _text_block(F.concat(F.lit(CODE_FENCE), shift_pareto_text, F.lit(CODE_FENCE))),
        *_origin_blocks(shift_origins),
        _divider(),
    )
    return F.when(has_shift, F.concat(hourly, shift)).otherwise(hourly)


def assemble_messages(spine: DataFrame, rendered: DataFrame, lookback_hours: int = SHIFT_LOOKBACK_HOURS,
                      shift_hours: Sequence[int] = SHIFT_END_HOURS, tz: str = PLANT_TZ,
                      origins: DataFrame | None = None) -> DataFrame:
    """One message per ``window_end`` of ``spine`` from the rendered report texts.

    With ``origins`` (``origin_texts``) the messages also show failures by
    hairpin origin, and the texts of these tables are returned as well.
    """
    texts = rendered.groupBy("window_end").pivot("report", list(REPORT_LAYOUT)).agg(F.first("text"))
    joined = spine.select("window_end").join(texts, "window_end", "left")

    def text_of(report: str) -> Column:
        return F.coalesce(F.col(f"`{report}`"), F.lit(header_line(REPORT_LAYOUT[report])))

    has_shift = is_shift_end(F.col("window_end"), tuple(shift_hours), tz)
    origin_tables = []
    if origins is not None:
        joined = joined.join(origins, "window_end", "left")
        empty = F.lit(header_line(ORIGIN_TABLE))
        origin_tables = [F.coalesce("hourly_origins", empty), F.when(has_shift, F.coalesce("shift_origins", empty))]
    blocks = message_blocks(hourly_label(F.col("window_end"), tz), text_of("hourly"), text_of("hourly_pareto"),
                            has_shift, shift_label(F.col("window_end"), lookback_hours, tz),
                            text_of("shift"), text_of("shift_pareto"), *origin_tables)
    return joined.select(
        "window_end",
        has_shift.alias("has_shift_summary"),
        F.size(blocks).alias("block_count"),
        *[text.alias(name) for text, name in zip(origin_tables, ("hourly_origins", "shift_origins"))],
        F.to_json(F.struct(blocks.alias("blocks"))).alias("payload"),
    )


def origin_texts(counts: DataFrame) -> DataFrame:
    """``window_end, hourly_origins, shift_origins``: tables of ``units.origin_history``, null without rows."""
    order = [F.col("fail_count").desc(), F.col("station_name").asc(), F.col("origin_station").asc_nulls_last()]
    ranked = top_n_per_window(counts, None, ["window_end", "report"], order)
    texts = render_tables(ranked, ["window_end", "report"], ORIGIN_TABLE)
    return texts.groupBy("window_end").pivot("report", ["hourly_origins", "shift_origins"]).agg(F.first("text"))


def run_report_rows(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF, hourly_n: int = HOURLY_TOP_N,
                    shift_n: int = SHIFT_TOP_N, counts: DataFrame | None = None) -> DataFrame:
    """Every report row of one scheduled run, tagged with ``window_end = as_of``.

    The four reports derive from one table of group counts (``counts``, from
    ``snapshot.run_window_counts``); pass it materialised so the tables are
    scanned once for the whole run.  The shift summary and its Pareto are
    empty outside the shift-end hours.
    """
    counts = counts if counts is not None else snapshot.run_window_counts(tables, as_of)
    out = None
    for report, df in snapshot.run_reports(counts, as_of, hourly_n, shift_n).items():
        parameter = F.col("parameter_name") if "parameter_name" in df.columns else F.lit(None).cast("string")
        part = df.select(ntz(as_of).alias("window_end"), F.lit(report).alias("report"), "rank", "fail_count",
                         "station_name", parameter.alias("parameter_name"))
        out = part if out is None else out.unionByName(part)
    return out


def report_text_tables(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF,
                       rows: DataFrame | None = None) -> DataFrame:
    """The hourly report and station Pareto of one instant rendered as text tables.

    ``rows`` may carry the run's report rows already materialised.
    """
    rows = rows if rows is not None else run_report_rows(tables, as_of)
    rows = rows.where(F.col("report").isin("hourly", "hourly_pareto"))
    rendered = render_reports(rows, keys=("report",))
    names = rows.sparkSession.createDataFrame([("report", "hourly"), ("pareto", "hourly_pareto")],
                                              "table_name string, report string")
    joined = names.join(rendered, "report", "left")
    empty = F.when(F.col("report") == "hourly", F.lit(header_line(REPORT_TABLE))).otherwise(
        F.lit(header_line(PARETO_TABLE)))
    return joined.select("table_name", F.coalesce(F.col("text"), empty).alias("text"))


def report_messages(tables: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF,
                    rows: DataFrame | None = None) -> DataFrame:
    """The chat message of one instant: 6 blocks, or 13 when the shift summary is due.

    ``rows`` may carry the run's report rows already materialised.
    """
    rows = rows if rows is not None else run_report_rows(tables, as_of)
    spine = rows.sparkSession.range(1).select(ntz(as_of).alias("window_end"))
    return assemble_messages(spine, render_reports(rows))


def history_messages(tables: Mapping[str, DataFrame], reports: DataFrame | None = None,
                     origins: DataFrame | None = None) -> DataFrame:
    """One message per hour of the data span, quiet hours included, from the history reports.

    ``reports`` may carry the history report rows already materialised, so
    rendering the four reports does not recompute them.
    """
    reports = reports if reports is not None else history.report_history(tables)
    spine = history.hour_spine(tables)
    return assemble_messages(spine, render_reports(reports), origins=origins)
