"""Calendar parts of naive wall-clock timestamps.

All of these read the ``timestamp_ntz`` fields directly, so the session time
zone never shifts a reading: the skipped spring hour stays absent and the
repeated autumn hour keeps its clock value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_MINUTES = 15
SLOTS_PER_DAY = 96
SLOT_MICROS = SLOT_MINUTES * 60 * 1_000_000

# Seasons by month, with their display order: winter is December to February.
SEASONS = (
    ("Hiver", 1, (12, 1, 2)),
    ("Printemps", 2, (3, 4, 5)),
    ("Été", 3, (6, 7, 8)),
    ("Automne", 4, (9, 10, 11)),
)


def slot_of_day(ts: Column) -> Column:
    """Quarter-hour slot 0-95 that the timestamp starts in."""
    return (F.hour(ts) * 4 + F.floor(F.minute(ts) / SLOT_MINUTES)).cast("int")


def month_start(ts: Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def season_of_month(month: Column) -> Column:
    expr = None
    for name, _, months in SEASONS:
        expr = (F.when if expr is None else expr.when)(month.isin(*months), F.lit(name))
    return expr


def season_order_of_month(month: Column) -> Column:
    expr = None
    for _, order, months in SEASONS:
        expr = (F.when if expr is None else expr.when)(month.isin(*months), F.lit(order))
    return expr


def micros_of_day(ts: Column) -> Column:
    """Microseconds since the wall-clock midnight of the same day."""
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds with their fraction, as a decimal
    return (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * 1_000_000 + (seconds * 1_000_000).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Wall-clock microseconds since 1970-01-01 00:00, read from the date and clock parts.

    ``timestamp_diff`` and casts to ``timestamp`` pass through the session time
    zone; this does not, so differences between naive readings are the same in
    every session.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86_400_000_000 + micros_of_day(ts)


def is_on_quarter_hour(ts: Column) -> Column:
    """True when the timestamp is a whole quarter hour (no seconds or fraction)."""
    return micros_of_day(ts) % SLOT_MICROS == 0


def micros_between(start: Column, end: Column) -> Column:
    return epoch_micros(end) - epoch_micros(start)


def plus_slots(ts: Column, slots: Column) -> Column:
    """``ts`` moved by a whole number of quarter hours (wall-clock arithmetic)."""
    return ts + F.make_dt_interval(mins=(slots * SLOT_MINUTES).cast("bigint"))
