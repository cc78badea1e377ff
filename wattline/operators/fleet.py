"""Fleet views: the annual overview across sites, its flags and stack bounds,
fleet totals, fleet months, the installation timeline and grade counts.

The overview is sites × the union of their years per measure.  Its size is
bounded by the catalog and the calendar (one row per site, measure and year),
so windows over it (stack bounds, axis maximum) stay small whatever the
number of readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .energy import K, monthly_sums


def yearly_sums(sums: DataFrame) -> DataFrame:
    """Per series and year with readings: kWh sum, from monthly sums."""
    return sums.groupBy(*K, F.year("month").alias("year")).agg(F.sum("kwh").alias("kwh"))


def annual_overview(readings: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """MWh per measure, site and year over the union of the years of that measure's sites.

    Each site's years run from its first to its last year; a measure's year set is
    the union of those ranges (holes between ranges stay out).  Absent cells are 0.
    One aggregate per series gathers its yearly sums (a map bounded by the
    calendar), so the readings are scanned once; the per-measure year list is at
    most one row per measure and year and is broadcast.
    """
    y = yearly_sums(monthly_sums(readings) if sums is None else sums)
    per_series = y.groupBy(*K).agg(F.map_from_entries(F.collect_list(F.struct("year", "kwh"))).alias("kwh_by_year"))
    # The span comes from the gathered years, so both uses below share one aggregate
    # (a separate min/max would be re-derived from the raw readings by the optimizer).
    span = F.sequence(F.array_min(F.map_keys("kwh_by_year")), F.array_max(F.map_keys("kwh_by_year")))
    years = per_series.select("measure", F.explode(span).alias("year")).distinct()
    grid = per_series.select(*K, "kwh_by_year").join(F.broadcast(years), "measure")
    return grid.select(
        "measure",
        "site_id",
        F.col("year").cast("int").alias("year"),
        F.coalesce(F.element_at("kwh_by_year", F.col("year")) / 1000, F.lit(0.0)).alias("mwh"),
    )


def gap_years(gaps: DataFrame) -> DataFrame:
    """(site_id, measure, year) touched by a long gap, from its start year to its end year."""
    return gaps.select(*K, F.explode(F.sequence(F.year("gap_start"), F.year("gap_end"))).alias("year")).distinct()


def annual_quality_flags(overview: DataFrame, gaps: DataFrame, as_of: dt.date) -> DataFrame:
    """Overview rows with ``has_gap`` (a long gap touches the year) and ``is_partial``."""
    gy = gap_years(gaps).withColumn("gap", F.lit(True))
    positive = F.col("mwh") > 0
    return overview.join(gy, [*K, "year"], "left").select(
        "measure",
        "site_id",
        "year",
        "mwh",
        (positive & F.col("gap").isNotNull()).alias("has_gap"),
        (positive & (F.col("year") == as_of.year)).alias("is_partial"),
    )


def annual_stack(overview: DataFrame, sites: DataFrame) -> DataFrame:
    """Stacked-bar bounds: running MWh of the sites before each one within measure and year.

    Sites are in catalog display order (``site_order``; sites absent from the
    catalog last), ties by ``site_id``.
    """
    order = sites.select("site_id", "site_order")
    w = (
        Window.partitionBy("measure", "year")
        .orderBy(F.col("site_order").asc_nulls_last(), F.col("site_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    low = F.coalesce(F.sum("mwh").over(w), F.lit(0.0))
    return (
        overview.join(order, "site_id", "left")
        .withColumn("stack_low", low)
        .select("measure", "site_id", "year", "mwh", "stack_low", (F.col("stack_low") + F.col("mwh")).alias("stack_high"))
    )


def fleet_annual_totals(overview: DataFrame, as_of: dt.date) -> DataFrame:
    """Fleet MWh per measure and year, the current-year mark and the axis maximum."""
    t = overview.groupBy("measure", "year").agg(F.sum("mwh").alias("total_mwh"))
    top = F.max("total_mwh").over(Window.partitionBy("measure"))
    return t.select(
        "measure",
        "year",
        "total_mwh",
        (F.col("year") == as_of.year).alias("is_current"),
        F.when(top > 0, top).otherwise(F.lit(1.0)).alias("y_max"),
    )


def fleet_monthly_energy(readings: DataFrame) -> DataFrame:
    """Per measure and month: fleet MWh, series spanning the month, series with data in it."""
    from ..functions.spine import fill_span

    sums = monthly_sums(readings).select(*K, "month", F.struct("kwh", "n").alias("v"))
    months = fill_span(sums, K, "month", "v", F.expr("INTERVAL 1 MONTH"))
    return months.groupBy("measure", "month").agg(
        F.coalesce(F.sum("v.kwh") / 1000, F.lit(0.0)).alias("mwh"),
        F.count(F.lit(1)).alias("series"),
        F.count("v").alias("with_data"),
    )


def installation_timeline(sites: DataFrame, as_of: dt.date) -> DataFrame:
    """Sites with a production file: start month and days online at ``as_of``."""
    prod = F.try_element_at(F.col("files"), F.lit("production"))
    return sites.where(prod.isNotNull()).select(
        "site_id",
        "site_name",
        "site_order",
        F.col("online_since").alias("start_date"),
        F.datediff(F.lit(as_of), F.col("online_since")).alias("days_online"),
    )


def fleet_grade_counts(grades: DataFrame) -> DataFrame:
    """Number of series per measure and completeness grade."""
    return grades.groupBy("measure", "grade").agg(F.count(F.lit(1)).alias("series"))


def annual_with_irradiance(overview: DataFrame, sites: DataFrame, annual_irr: DataFrame) -> DataFrame:
    """Production overview rows with the annual irradiance of the site's location."""
    prod = overview.where(F.col("measure") == "production")
    loc = sites.select("site_id", "location_id")
    irr = annual_irr.select("location_id", "year", F.col("kwh_m2").alias("irr_kwh_m2"))
    return (
        prod.join(loc, "site_id", "left")
        .join(irr, ["location_id", "year"], "left")
        .select("site_id", "year", "mwh", "location_id", "irr_kwh_m2", F.col("irr_kwh_m2").isNotNull().alias("covered"))
    )


def annual_overview_chart_data(
    overview: DataFrame, gaps: DataFrame, sites: DataFrame, annual_irr: DataFrame, as_of: dt.date
) -> DataFrame:
    """One chart row per measure, site and year: energy, flags, stack bounds, fleet total, irradiance."""
    flags = annual_quality_flags(overview, gaps, as_of)
    stack = annual_stack(overview, sites).select("measure", "site_id", "year", "stack_low", "stack_high")
    fleet = F.sum("mwh").over(Window.partitionBy("measure", "year"))
    loc = sites.select("site_id", "location_id")
    irr = annual_irr.select("location_id", "year", F.col("kwh_m2").alias("irr"))
    return (
        flags.join(stack, ["measure", "site_id", "year"])
        .withColumn("fleet_mwh", fleet)
        .join(loc, "site_id", "left")
        .join(irr, ["location_id", "year"], "left")
        .select(
            "measure",
            "site_id",
            "year",
            "mwh",
            "has_gap",
            "is_partial",
            "stack_low",
            "stack_high",
            "fleet_mwh",
            F.when(F.col("measure") == "production", F.col("irr")).alias("irr_kwh_m2"),
        )
    )
