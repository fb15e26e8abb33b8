"""Column expressions shared by the reports, writes and audits.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.sources.schemas import MONEY, TOTAL

SECONDS_PER_DAY = 86400


def ntz(value) -> Column:
    """A wall-clock timestamp literal, free of any time zone.

    Built from text, because a Python ``datetime`` literal would first be
    read in the process time zone.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


EPOCH = "1970-01-01 00:00:00"


def event_time(c: str | Column) -> Column:
    """A wall-clock time as the instant that reads the same in UTC, for
    watermarks and windows (which need instants); windows then fall on
    wall-clock boundaries in any session time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), col(c)))


def wall_clock(c: str | Column) -> Column:
    """Inverse of :func:`event_time`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(c)), F.lit(EPOCH).cast("timestamp_ntz"))


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    Calendar midnights play no part: 23:00 to 01:00 next day is 0 periods.
    """
    return F.timestamp_diff("DAY", col(start), col(end))


def billed_days(start: str | Column, end: str | Column) -> Column:
    """Days a stay is billed for: elapsed whole days plus one (NULL while open)."""
    return elapsed_days(start, end) + F.lit(1)


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("SECOND", col(start), col(end))


def coalesce_zero(c: str | Column, dtype=TOTAL) -> Column:
    """A NULL sum becomes 0 of the given decimal type."""
    return F.coalesce(col(c).cast(dtype), F.lit(0).cast(dtype))


def money(c: str | Column) -> Column:
    """Exact money at the width used for derived charges."""
    return col(c).cast(TOTAL)


def digit_length(c: str | Column) -> Column:
    """Length of an integer's decimal text, minus sign included."""
    return F.length(col(c).cast("string"))


def key_text(c: str | Column) -> Column:
    """A key as text: integers in plain decimal."""
    return col(c).cast("string")


def type_key(c: str | Column) -> Column:
    """Room types compare without regard to letter case."""
    return F.lower(col(c))


def round_whole(c: str | Column) -> Column:
    """Round money to a whole amount, halves away from zero, NULL kept."""
    return F.round(col(c), 0).cast(MONEY)


def stamp_time(ts: str | Column) -> Column:
    """A request's own time, or the clock cut to whole seconds when absent."""
    return F.coalesce(col(ts), F.date_trunc("second", F.localtimestamp()).cast("timestamp_ntz"))


def month_start(c: str | Column) -> Column:
    return F.trunc(F.to_date(col(c)), "month")
