"""Strict parsing of text dates (bad values become null, never an error under ANSI)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_day(col: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text as a date; empty, junk and impossible dates give null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DAY), c.try_cast("date"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (timestamps without zone)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", s, e)


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` with microsecond precision, as a double."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e) / F.lit(1_000_000.0)
