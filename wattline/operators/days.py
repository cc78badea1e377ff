"""Day states: what a series did on one day, in one row that can be merged.

A state holds the number and sum of the day's readings, its first and last
timestamp, and one bit for each filled quarter hour.  All of these merge by sum,
minimum, maximum or bitwise or, so totals, completeness, gaps and missing slots
of any span follow from states alone, about a hundredth of the readings.

A series' slot grid starts at its first reading.  Readings between its slots are
kept in a state of their own (``phase``, their distance from the quarter hour),
so the grid is chosen later, when the first reading is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import SLOT_MICROS, SLOTS_PER_DAY, micros_between, micros_of_day, slot_of_day
from .energy import K

# Slots whose bits one column holds.
HALF = SLOTS_PER_DAY // 2
SCHEMA = ["day", "phase", "n", "kwh", "first_ts", "last_ts", "filled_am", "filled_pm"]


def day_states(readings: DataFrame) -> DataFrame:
    """States of clean readings, one row per series, day and phase; states are returned as they are."""
    if set(SCHEMA) <= set(readings.columns):
        return readings
    slot = slot_of_day(F.col("ts"))

    def bit(position: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)

    day = F.col("day") if "day" in readings.columns else F.to_date("ts").alias("day")
    return readings.groupBy(*K, day, (micros_of_day(F.col("ts")) % SLOT_MICROS).alias("phase")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("kwh").alias("kwh"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.bit_or(F.when(slot < HALF, bit(slot)).otherwise(0)).alias("filled_am"),
        F.bit_or(F.when(slot >= HALF, bit(slot - HALF)).otherwise(0)).alias("filled_pm"),
    )


def merge(states: DataFrame) -> DataFrame:
    """One state for those of the same series, day and phase, whose readings must differ in time."""
    return states.groupBy(*K, "day", "phase").agg(
        F.sum("n").alias("n"), F.sum("kwh").alias("kwh"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.bit_or("filled_am").alias("filled_am"), F.bit_or("filled_pm").alias("filled_pm"),
    )


def monthly_sums(days: DataFrame) -> DataFrame:
    """Per series and month: kWh sum and reading count (months without readings absent)."""
    return days.groupBy(*K, F.trunc("day", "month").alias("month")).agg(F.sum("kwh").alias("kwh"), F.sum("n").alias("n"))


def series_bounds(days: DataFrame) -> DataFrame:
    """Per series: first and last timestamp, readings present, slots expected."""
    b = days.groupBy(*K).agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("n").alias("present"))
    return b.withColumn("expected", expected_slots(F.col("first_ts"), F.col("last_ts")))


def expected_slots(first_ts: Column, last_ts: Column) -> Column:
    return (F.floor(micros_between(first_ts, last_ts) / SLOT_MICROS) + 1).cast("bigint")


def unfilled_runs(days: DataFrame) -> DataFrame:
    """Every maximal run of unfilled slots: (K, first_ts, idx_from, idx_to, slots).

    The bits of each day give its runs of filled slots, mostly one.  A gap lies
    between the end of one run and the start of the next, on whichever day that is,
    or between the last run and the end of the grid.  A window sees one row per run
    and series.
    """
    series = Window.partitionBy(*K)
    bounded = days.select("*", F.min("first_ts").over(series).alias("start"), F.max("last_ts").over(series).alias("stop"))
    grid = bounded.where(F.col("phase") == micros_of_day(F.col("start")) % SLOT_MICROS)

    def filled(slot: Column) -> Column:
        return F.when(slot < HALF, F.getbit("filled_am", slot)).otherwise(F.getbit("filled_pm", slot - HALF)) == 1

    slots, last = F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1)), SLOTS_PER_DAY - 1
    opens = F.filter(slots, lambda s: filled(s) & ((s == 0) | ~filled(F.greatest(s - 1, F.lit(0)))))
    closes = F.filter(slots, lambda s: filled(s) & ((s == last) | ~filled(F.least(s + 1, F.lit(last)))))
    before = F.datediff("day", F.to_date("start")).cast("bigint") * SLOTS_PER_DAY - slot_of_day(F.col("start"))
    runs = grid.select(*K, "start", "stop", before.alias("before"), F.explode(F.arrays_zip(opens.alias("opens"), closes.alias("closes"))).alias("run"))
    placed = runs.select(*K, "start", "stop", (F.col("before") + F.col("run.opens")).alias("opens"), (F.col("before") + F.col("run.closes")).alias("closes"))
    following = F.lead("opens").over(series.orderBy("opens"))
    gaps = placed.select(
        *K,
        F.col("start").alias("first_ts"),
        (F.col("closes") + 1).alias("idx_from"),
        (F.coalesce(following, expected_slots(F.col("start"), F.col("stop"))) - 1).alias("idx_to"),
    )
    return gaps.withColumn("slots", F.col("idx_to") - F.col("idx_from") + 1).where(F.col("slots") > 0)
