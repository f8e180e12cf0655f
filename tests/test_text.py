"""Tag parsing and code matching on the odd values real feeds contain."""

from __future__ import annotations

from pyspark.sql import functions as F

from faultline.functions.text import contains_ignore_ascii_case, normalize_description, station_from_source
from faultline.operators.filters import location_match, priority_match, reject_match


def _col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_station_is_the_text_after_the_last_dash(spark):
    tags = ["DU02-ROTR01-040", "ROTR01", "DU02-ROTR01-", "DU02-ROTR01-040-X", "DU02_ROTR01_040", None]
    assert _col(spark, tags, station_from_source) == ["040", "ROTR01", "", "X", "DU02_ROTR01_040", None]


def test_line_match_ignores_ascii_case_only(spark):
    # The second-to-last tag spells the line with a Cyrillic capital O, made up for the test.
    tags = ["DU02-ROTR01-040", "du02-rotr01-040", "DU02-RoTr01-040 ", "DU02-ROTR02-040", "DU02-RОTR01-040", None]
    assert _col(spark, tags, lambda c: contains_ignore_ascii_case(c, "ROTR01")) == [
        True, True, True, False, False, None]


def test_priority_codes_and_marker_are_exact(spark):
    priorities = ["critical", "high", "High", " high", "CRITICAL", None]
    assert _col(spark, priorities, lambda c: F.coalesce(priority_match(column="v"), F.lit(False))) == [
        True, True, False, False, False, False]
    paths = ["press/DU02/ROTR01/ST040/2025-03-05/NOK/a.csv", "p/NOK_REWORK/b.csv", "p/nok/c.csv", "p/OK/d.csv"]
    assert _col(spark, paths, lambda c: reject_match(column="v")) == [True, True, False, False]


def test_location_match_is_exact(spark):
    rows = [("DU02", "ROTR01", "040"), ("du02", "ROTR01", "040"), ("DU02", "ROTR01 ", "040"),
            ("DU02", "ROTR01", "40"), ("DU02", "ROTR01", None)]
    df = spark.createDataFrame(rows, "shop_name string, line_name string, station_name string")
    assert [r[0] for r in df.select(F.coalesce(location_match(), F.lit(False))).collect()] == [
        True, False, False, False, False]


def test_description_variants_merge_but_accents_do_not(spark):
    values = ["Door open", "door  OPEN", "\tDoor\topen ", "Door öpen"]
    assert _col(spark, values, normalize_description) == ["door open", "door open", "door open", "door öpen"]
