"""Profiles of a series: the seasonal typical day and the hour-by-day heatmap.

Both are computed with one hash aggregate each, using conditional aggregates to
lay out seasons or hours side by side; spines of slots or hours come from
generators over the aggregated rows, never from a join against the raw data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import SEASONS, SLOTS_PER_DAY, slot_of_day
from .energy import K, monthly_sums

# Column names of the wide typical day, in season display order.
SEASON_COLUMNS = ("kw_hiver", "kw_printemps", "kw_ete", "kw_automne")


def typical_day_wide(readings: DataFrame) -> DataFrame:
    """Per series and slot 0-95: mean power in kW for each season, all years pooled.

    kW = 4 × mean kWh of the readings of that season and slot; 0 when there is
    none.  Missing readings are not counted as zero.  Slots are gathered per
    series into a map (at most 96 entries) and the 96 rows are generated from
    it, so the readings are scanned once.
    """
    month = F.month("ts")
    aggs = [
        F.avg(F.when(month.isin(*months), F.col("kwh"))).alias(col)
        for (_, _, months), col in zip(SEASONS, SEASON_COLUMNS)
    ]
    cells = readings.groupBy(*K, slot_of_day(F.col("ts")).alias("slot")).agg(*aggs)
    per_series = cells.groupBy(*K).agg(
        F.map_from_entries(F.collect_list(F.struct("slot", F.struct(*SEASON_COLUMNS)))).alias("by_slot")
    )
    slots = per_series.select(*K, "by_slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1))).alias("slot"))
    cell = F.element_at(F.col("by_slot"), F.col("slot"))
    return slots.select(*K, "slot", *[F.coalesce(cell[c] * 4, F.lit(0.0)).alias(c) for c in SEASON_COLUMNS])


def typical_day(readings: DataFrame) -> DataFrame:
    """The typical day in long form: 384 rows per series (4 seasons × 96 slots)."""
    wide = typical_day_wide(readings)
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("season"), F.lit(order).alias("season_order"), F.col(col).alias("kw"))
            for (name, order, _), col in zip(SEASONS, SEASON_COLUMNS)
        ]
    )
    return wide.select(*K, "slot", F.explode(entries).alias("e")).select(
        *K, "e.season", "e.season_order", "slot", "e.kw"
    )


def heatmap_year_from_monthly(sums: DataFrame, as_of: dt.date) -> DataFrame:
    """Year shown in each series' heatmap, from monthly kWh sums.

    The latest year before ``as_of``'s year with a positive sum; else the latest
    year with a positive sum; else the year of the last reading.  Coverage of
    the year is not checked.
    """
    yearly = sums.groupBy(*K, F.year("month").alias("year")).agg(F.sum("kwh").alias("kwh"))
    y, pos = F.col("year"), F.col("kwh") > 0
    return yearly.groupBy(*K).agg(
        F.coalesce(
            F.max(F.when(pos & (y < as_of.year), y)), F.max(F.when(pos, y)), F.max(y)
        ).cast("int").alias("year")
    )


def heatmap_year(readings: DataFrame, as_of: dt.date) -> DataFrame:
    return heatmap_year_from_monthly(monthly_sums(readings), as_of)


def heatmap_month_ticks(years: DataFrame) -> DataFrame:
    """Axis ticks of each series' heatmap: day of year of every month start in its year.

    ``years`` is the heatmap year per series; leap years shift the ticks after
    February by one day.
    """
    months = F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    return years.select(*K, "year", months).select(
        *K, "year", F.col("month").cast("int").alias("month"),
        F.dayofyear(F.make_date("year", "month", F.lit(1))).alias("day_of_year"),
    )


def _day_cells(readings: DataFrame) -> DataFrame:
    """Per series and day with readings: year, day of year, kWh sum and 24 hourly means.

    One aggregate computes all 24 hour cells of a day side by side, as the array
    ``cells`` (NULL where the hour has no reading).
    """
    hour = F.hour("ts")
    cells = F.array(*[F.avg(F.when(hour == h, F.col("kwh"))) for h in range(24)]).alias("cells")
    day = "day" if "day" in readings.columns else F.to_date("ts").alias("day")
    return readings.groupBy(*K, day).agg(F.sum("kwh").alias("kwh"), cells).select(
        *K, F.year("day").alias("year"), F.dayofyear("day").alias("day_of_year"), "kwh", "cells"
    )


def heatmap(readings: DataFrame, as_of: dt.date, years: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Mean quarter-hour kWh per series, day of year and hour, in the heatmap year.

    Days without readings are absent; hours without readings on a present day are
    NULL.  Without given ``years`` the heatmap year is chosen by windows over the
    rows per day that hold the cells, by the rule of :func:`heatmap_year_from_monthly`,
    so the readings are scanned once and nothing is joined.  With them, only readings
    of the shown year are aggregated; there is one row per series.  ``tasks`` is the
    number of tasks that series are dealt to for the windows, by default the session's.
    """
    if years is not None:
        shown = F.broadcast(years.select(*K, F.col("year").alias("shown")))
        readings = readings.join(shown, K).where(F.year("ts") == F.col("shown"))
    days = _day_cells(readings)
    if years is None:
        # Both windows find their rows together: a series has one row per day.
        dealt = days.repartition(tasks, *K) if tasks else days.repartition(*K)
        together = dealt.withColumn("total", F.sum("kwh").over(Window.partitionBy(*K, "year")))
        y, positive, series = F.col("year"), F.col("total") > 0, Window.partitionBy(*K)
        latest = [F.max(F.when(positive & (y < as_of.year), y)), F.max(F.when(positive, y)), F.max(y)]
        chosen = together.withColumn("shown", F.coalesce(*[m.over(series) for m in latest])).where(y == F.col("shown"))
    else:
        chosen = days
    return chosen.select(*K, "year", "day_of_year", F.posexplode("cells").alias("hour", "kwh")).select(
        *K, "year", "day_of_year", F.col("hour").cast("int").alias("hour"), "kwh"
    )


def heatmap_matrix(cells: DataFrame) -> DataFrame:
    """The heatmap as a matrix: one row per series and hour, columns d001 .. d366.

    The column set is fixed, so the schema is stable; days absent from the data
    are NULL columns.
    """
    days = list(range(1, 367))
    wide = cells.groupBy(*K, "year", "hour").pivot("day_of_year", days).agg(F.first("kwh"))
    return wide.select(*K, "year", "hour", *[F.col(str(d)).alias(f"d{d:03d}") for d in days])


def heatmap_scale(cells: DataFrame, approx: bool = False) -> DataFrame:
    """Colour scale per series: 98th percentile of positive cells (1.0 if none), and empties.

    The exact form interpolates linearly between neighbours, as NumPy does.  The
    approximate form returns a positive cell value whose rank is within 1 % of
    the target position 0.98 × (n − 1): the member nearest to it.  A series has at
    most 24 × 366 cells.
    """
    pos = F.when(F.col("kwh") > 0, F.col("kwh"))
    empty = F.bool_or(F.col("kwh").isNull()).alias("has_missing")
    if not approx:
        return cells.groupBy(*K).agg(F.coalesce(F.percentile(pos, 0.98), F.lit(1.0)).alias("scale"), empty)
    members = cells.groupBy(*K).agg(F.sort_array(F.collect_list(pos)).alias("members"), empty)
    rank = (F.round(0.98 * (F.size("members") - 1)) + 1).cast("int")
    scale = F.when(F.size("members") == 0, F.lit(1.0)).otherwise(F.try_element_at("members", F.greatest(rank, F.lit(1))))
    return members.select(*K, scale.alias("scale"), "has_missing")
