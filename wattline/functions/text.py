"""Lenient text parsing, done with Spark expressions so it stays in generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it (Unicode White_Space plus the
# information separators), derived from Python's own definition.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# A finite decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# dd.MM.yyyy, the meter export's start date.
DMY_PATTERN = r"^(\d{2})\.(\d{2})\.(\d{4})$"
# Its prefix test: a date field that does not start like a date is not a data line.
DMY_PREFIX_PATTERN = r"^\d{2}\.\d{2}\.\d{4}"
# H:mm:ss or HH:mm:ss with hour 0-23 and minutes, seconds 00-59: the export's start time.
HMS_PATTERN = r"^([01]?\d|2[0-3]):[0-5]\d:[0-5]\d$"
# yyyyMMdd:HHmm, the irradiance export's hour stamp.
IRRADIANCE_TIME_PATTERN = r"^(\d{4})(\d{2})(\d{2}):(\d{2})(\d{2})$"
# Start of an irradiance data line: 8 digits, ':', 4 digits, ','.
IRRADIANCE_DATA_PREFIX = r"^\d{8}:\d{4},"


def strip(c: Column) -> Column:
    """Remove outer white space, Unicode separators included (plain ``trim`` keeps tabs)."""
    return F.btrim(c, F.lit(WHITESPACE))


def drop_one_trailing_cr(c: Column) -> Column:
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def parse_decimal(c: Column) -> Column:
    """A finite double from decimal text, else NULL (``nan``, ``inf``, ``1d`` and overflow included)."""
    v = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def field(text: Column, index: int, sep: str) -> Column:
    """Field ``index`` (from 0) of ``sep``-separated text, NULL when the text is shorter.

    Cut with ``substring_index`` (a byte scan) rather than ``split``, so asking
    for several fields never re-splits the whole line.
    """
    seps = F.length(text) - F.length(F.replace(text, F.lit(sep), F.lit("")))
    cut = F.substring_index(F.substring_index(text, sep, index + 1), sep, -1)
    return F.when(seps >= index, cut)


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _at_time(day: Column, hh: Column, mi: Column, ss: Column) -> Column:
    """Wall-clock timestamp of a date and a time of day (no time zone involved)."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=hh, mins=mi, secs=ss)


def parse_dmy_hms(date_s: Column, time_s: Column) -> Column:
    """Naive timestamp from ``dd.MM.yyyy`` and ``H:mm:ss``; NULL unless it is a real date-time.

    The date goes through Spark's strict date parser (which rejects 31.02); the
    time is validated by one pattern and added as an interval, so neither part
    depends on the session time zone.  The expression is kept small so that it
    stays compiled when a filter repeats it.
    """
    day = F.when(date_s.rlike(DMY_PATTERN), F.try_to_date(date_s, "dd.MM.yyyy"))
    hh = _int(F.substring_index(time_s, ":", 1))
    mi = _int(F.substring(F.substring_index(time_s, ":", -2), 1, 2))
    ss = _int(F.substring_index(time_s, ":", -1))
    return F.when(time_s.rlike(HMS_PATTERN) & (F.year(day) >= 1), _at_time(day, hh, mi, ss))


def parse_irradiance_time(c: Column) -> Column:
    """Naive timestamp from ``yyyyMMdd:HHmm``; NULL unless it is a real date-time."""
    day = F.when(c.rlike(IRRADIANCE_TIME_PATTERN), F.try_to_date(F.substring(c, 1, 8), "yyyyMMdd"))
    hh, mi = _int(F.substring(c, 10, 2)), _int(F.substring(c, 12, 2))
    ok = c.rlike(IRRADIANCE_TIME_PATTERN) & (hh <= 23) & (mi <= 59) & (F.year(day) >= 1)
    return F.when(ok, _at_time(day, hh, mi, F.lit(0)))
