"""Energy totals over calendar buckets: slices, calendar parts, months and years.

Inputs are clean readings ``(site_id, measure, ts, kwh)``, one row per series
and naive wall-clock timestamp.  Totals are aggregated once per (series, month)
with map-side combine; years, spans and spines are derived from those monthly
rows, which are tiny next to the readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import month_start, season_of_month, slot_of_day
from ..functions.spine import fill_span, range_spine

K = ["site_id", "measure"]


def slice_years(readings: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Readings of whole calendar years ``first_year``..``last_year``, both included.

    Written as a range on ``ts`` so the bound reaches the Parquet scan (and the
    ``year`` partition of stored readings when present).
    """
    lo = dt.datetime(first_year, 1, 1)
    hi = dt.datetime(last_year + 1, 1, 1)
    cond = (F.col("ts") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("ts") < F.lit(hi).cast("timestamp_ntz"))
    if "year" in readings.columns:
        cond = cond & F.col("year").between(first_year, last_year)
    return readings.where(cond)


def calendar_features(readings: DataFrame) -> DataFrame:
    """Adds slot of day (0-95), month, season, hour, day of year and year."""
    ts = F.col("ts")
    return readings.select(
        *K,
        "ts",
        "kwh",
        slot_of_day(ts).alias("slot"),
        F.month(ts).alias("month"),
        season_of_month(F.month(ts)).alias("season"),
        F.hour(ts).alias("hour"),
        F.dayofyear(ts).alias("day_of_year"),
        F.year(ts).alias("year"),
    )


def monthly_sums(readings: DataFrame, keys=K) -> DataFrame:
    """Per key and month: kWh sum and reading count (months without readings absent)."""
    return readings.groupBy(*keys, month_start(F.col("ts")).alias("month")).agg(
        F.sum("kwh").alias("kwh"), F.count(F.lit(1)).alias("n")
    )


def _spanned_months(sums: DataFrame, keys, value: str, fill) -> DataFrame:
    return fill_span(sums, keys, "month", value, F.expr("INTERVAL 1 MONTH"), fill)


def monthly_energy(readings: DataFrame) -> DataFrame:
    """MWh per series and month over the series' span; months without readings are 0."""
    return monthly_from_sums(monthly_sums(readings))


def monthly_from_sums(sums: DataFrame) -> DataFrame:
    """:func:`monthly_energy` from monthly kWh sums."""
    return _spanned_months(sums.select(*K, "month", (F.col("kwh") / 1000).alias("mwh")), K, "mwh", 0.0)


def monthly_energy_nullable(readings: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """MWh per series and month within whole years; months without readings are NULL.

    The span is taken after the year filter, so a series with no reading in range
    gives no row.
    """
    return nullable_from_sums(monthly_sums(slice_years(readings, first_year, last_year)), first_year, last_year)


def nullable_from_sums(sums: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """:func:`monthly_energy_nullable` from monthly kWh sums, also of other years."""
    inside = sums.where(F.year("month").between(first_year, last_year))
    return _spanned_months(inside.select(*K, "month", (F.col("kwh") / 1000).alias("mwh")), K, "mwh", None)


def annual_from_monthly(sums: DataFrame, keys=K) -> DataFrame:
    """Per key and year of span: MWh from monthly kWh sums, 0 for empty years."""
    yearly = sums.groupBy(*keys, F.year("month").alias("year")).agg((F.sum("kwh") / 1000).alias("mwh"))
    filled = fill_span(yearly, keys, "year", "mwh", None, 0.0)
    return filled.select(*keys, F.col("year").cast("int").alias("year"), "mwh")


def annual_energy(readings: DataFrame) -> DataFrame:
    """MWh per series and calendar year over the series' span; empty years are 0."""
    return annual_from_monthly(monthly_sums(readings))


def year_overlay(monthly: DataFrame) -> DataFrame:
    """Monthly MWh as year × month-of-year per series.

    ``monthly`` is :func:`monthly_energy`.  Every year of the span gets 12 rows;
    months outside the span are NULL, empty months inside stay 0, and the
    series' last year is flagged ``is_latest``.
    """
    bounds = monthly.groupBy(*K).agg(
        F.year(F.min("month")).alias("first"), F.year(F.max("month")).alias("last")
    )
    spine = range_spine(bounds, [*K, "last"], "first", "last", "year").select(
        *K, "year", "last", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_of_year")
    )
    m = monthly.select(*K, F.year("month").alias("year"), F.month("month").alias("month_of_year"), "mwh")
    return spine.join(m, [*K, "year", "month_of_year"], "left").select(
        *K,
        F.col("year").cast("int").alias("year"),
        F.col("month_of_year").cast("int").alias("month_of_year"),
        "mwh",
        (F.col("year") == F.col("last")).alias("is_latest"),
    )


def year_overlay_wide(overlay: DataFrame) -> DataFrame:
    """The year overlay with one column per month: m01 .. m12."""
    months = [F.max(F.when(F.col("month_of_year") == m, F.col("mwh"))).alias(f"m{m:02d}") for m in range(1, 13)]
    return overlay.groupBy(*K, "year").agg(*months, F.max("is_latest").alias("is_latest"))


def year_overlay_sparse(production_monthly: DataFrame, irradiance_monthly: DataFrame) -> DataFrame:
    """Year × month values for overlay charts, only where a value exists.

    ``production_monthly`` is :func:`monthly_energy_nullable`; ``irradiance_monthly``
    is the monthly irradiation per location.
    """
    prod = production_monthly.where((F.col("measure") == "production") & F.col("mwh").isNotNull()).select(
        F.lit("production").alias("source"), F.col("site_id").alias("id"), "month", F.col("mwh").alias("value")
    )
    irr = irradiance_monthly.where(F.col("kwh_m2").isNotNull()).select(
        F.lit("irradiance").alias("source"), F.col("location_id").alias("id"), "month", F.col("kwh_m2").alias("value")
    )
    return prod.unionByName(irr).select(
        "source", "id", F.year("month").alias("year"), F.month("month").alias("month_of_year"), "value"
    )
