"""String expressions for source tags, codes and descriptions.

Matching rules are deliberately narrow: a line code is matched ignoring
ASCII case only, so characters outside ASCII never fold into a match, and
codes are otherwise compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: Column) -> Column:
    return F.translate(c, ASCII_UPPER, ASCII_LOWER)


def ascii_upper(c: Column) -> Column:
    return F.translate(c, ASCII_LOWER, ASCII_UPPER)


def contains_ignore_ascii_case(c: Column, needle: str) -> Column:
    """Substring test ignoring ASCII case; ``%`` and ``_`` in ``needle`` are literal."""
    return ascii_lower(c).contains(needle.translate(str.maketrans(ASCII_UPPER, ASCII_LOWER)))


def station_from_source(c: Column) -> Column:
    """Text after the last ``-`` of a source tag: whole tag without a dash, ``""`` after a trailing dash."""
    return F.substring_index(c, "-", -1)


def tag_part(c: Column, index: int) -> Column:
    """The ``index``-th (1-based) ``-``-separated part of a source tag."""
    return F.element_at(F.split(c, "-", -1), index)


def tag_part_count(c: Column) -> Column:
    return F.size(F.split(c, "-", -1))


def normalize_description(c: Column) -> Column:
    """Merge spacing and case variants: trim, collapse white-space runs, lower-case by Unicode rules."""
    collapsed = F.regexp_replace(c, r"\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.lower(trimmed)


def compact_code(c: Column) -> Column:
    """A plant code without its spaces and upper-cased (ASCII), the form in which the station list writes it."""
    return F.translate(c, ASCII_LOWER + " ", ASCII_UPPER)


def clean_code(c: Column) -> Column:
    """A plant code trimmed of white space and upper-cased (ASCII)."""
    return ascii_upper(F.trim(c))
