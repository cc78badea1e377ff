"""Aggregate, chart-table and study jobs over stored readings.

``build_aggregates`` stores every per-series table and the completeness report;
``run_full_build`` chains ingestion, merging, aggregation and chart tables and
stops at the first failed stage; ``run_charts_only`` recomputes aggregates and
chart tables from stored readings and carries on past a failed stage;
``irradiance_study`` stores the production-versus-irradiance tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import energy, fleet, pages, profiles, quality, solar
from ..operators.days import day_states, monthly_sums
from ..sources import sinks
from ..sources.catalog import K, series_catalog


class StageFailed(RuntimeError):
    """A stage of a build failed; the build stopped there."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


def _aggregate_tables(readings: DataFrame, days: DataFrame, hourly_irr: DataFrame | None, as_of: dt.date) -> dict[str, Callable[[], DataFrame]]:
    sums = monthly_sums(days)
    years = profiles.heatmap_year_from_monthly(sums, as_of)
    tables: dict[str, Callable[[], DataFrame]] = {
        "monthly": lambda: energy.monthly_energy(readings),
        "annual": lambda: energy.annual_from_monthly(sums),
        "typical_day": lambda: profiles.typical_day(readings),
        "heatmap": lambda: profiles.heatmap(readings, as_of, years),
        "heatmap_year": lambda: years,
    }
    if hourly_irr is not None:
        tables["annual_irradiance"] = lambda: solar.annual_irradiance(hourly_irr)
    return tables


def _stored_days(spark: SparkSession, readings: DataFrame, out_dir: str) -> DataFrame:
    days = day_states(readings)
    sinks.write_table(days, f"{out_dir}/days")
    return spark.read.schema(days.schema).parquet(f"{out_dir}/days")


def build_aggregates(
    spark: SparkSession, readings: DataFrame, hourly_irr: DataFrame | None, out_dir: str, as_of: dt.date
) -> DataFrame:
    """Stores monthly, annual, typical-day, heatmap and heatmap-year tables, the
    completeness report (JSON, one record per series) and annual irradiance;
    returns the series summary.  Day states are stored first; all but the profiles derive from them."""
    days = _stored_days(spark, readings, out_dir)
    for name, make in _aggregate_tables(readings, days, hourly_irr, as_of).items():
        sinks.write_table(make(), f"{out_dir}/{name}")
    years = spark.read.parquet(f"{out_dir}/heatmap_year")
    sinks.write_json(quality.completeness_report(days, years), f"{out_dir}/completeness_report")
    return quality.series_summary(days, as_of)


def chart_tables(
    made: Callable[[str], DataFrame], days: DataFrame, sites: DataFrame, hourly_irr: DataFrame, as_of: dt.date
) -> dict[str, Callable[[], DataFrame]]:
    """The chart tables: annual overview rows, year overlays, profiles, heatmaps, timeline.

    ``made`` gives an aggregate table by its name, so that profiles are not computed again.
    """
    sums = monthly_sums(days)
    return {
        "annual_overview_chart_data": lambda: fleet.annual_overview_chart_data(
            fleet.annual_overview(days, sums), quality.detect_gaps(days), sites,
            solar.annual_irradiance(hourly_irr), as_of,
        ),
        "year_overlay": lambda: energy.year_overlay(energy.monthly_from_sums(sums)),
        "typical_day_chart": lambda: made("typical_day"),
        "heatmap_chart": lambda: made("heatmap"),
        "heatmap_scale": lambda: profiles.heatmap_scale(made("heatmap")),
        "installation_timeline": lambda: fleet.installation_timeline(sites, as_of),
    }


def site_pages(spark: SparkSession, chart_rows: DataFrame, out_dir: str) -> DataFrame:
    """Stores the chart rows and, in ``pages``, a folder per site with one JSON document of its charts."""
    sinks.write_table(chart_rows, f"{out_dir}/chart_rows")
    stored = spark.read.schema(chart_rows.schema).parquet(f"{out_dir}/chart_rows")
    documents = pages.site_documents(stored).repartition("site_id")
    documents.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("site_id").json(f"{out_dir}/pages")
    return stored


def run_charts_only(
    spark: SparkSession, readings: DataFrame, sites: DataFrame, hourly_irr: DataFrame, out_dir: str, as_of: dt.date
) -> DataFrame:
    """Recomputes aggregates and chart tables from stored readings, without parsing exports.

    A failed table is recorded and the run carries on.  Returns one row per
    table: ``stage``, ``table``, ``status`` ('ok' or 'failed') and ``error``.
    """
    status = []
    days = _stored_days(spark, readings, out_dir)
    aggregates = _aggregate_tables(readings, days, hourly_irr, as_of)

    def made(name: str) -> DataFrame:
        stored = ("aggregate", name, "ok", None) in status
        return spark.read.parquet(f"{out_dir}/{name}") if stored else aggregates[name]()

    stages = [("aggregate", aggregates), ("charts", chart_tables(made, days, sites, hourly_irr, as_of))]
    for stage, tables in stages:
        for name, make in tables.items():
            try:
                sinks.write_table(make(), f"{out_dir}/{name}")
                status.append((stage, name, "ok", None))
            except Exception as exc:  # the run reports the failure and goes on
                status.append((stage, name, "failed", str(exc)))
    try:
        years = spark.read.parquet(f"{out_dir}/heatmap_year")
        sinks.write_json(quality.completeness_report(days, years), f"{out_dir}/completeness_report")
        status.append(("aggregate", "completeness_report", "ok", None))
    except Exception as exc:
        status.append(("aggregate", "completeness_report", "failed", str(exc)))
    return spark.createDataFrame(status, "stage string, table string, status string, error string")


def run_full_build(
    spark: SparkSession,
    sites: DataFrame,
    lines: DataFrame,
    feed: DataFrame,
    irradiance_lines: DataFrame,
    out_dir: str,
    as_of: dt.date,
) -> DataFrame:
    """Full run: ingest exports, merge with the feed, aggregate, write chart tables.

    Stops at the first failed stage by raising :class:`StageFailed`.  Returns one
    status row per catalog series: resolved file, readings, first and last month,
    percent missing and grade over the merged readings.
    """
    from . import ingest
    from ..sources import exports

    def stage(name, fn):
        try:
            return fn()
        except Exception as exc:
            raise StageFailed(name, exc) from exc

    file_readings = stage("ingest_load_curves", lambda: ingest.ingest_load_curves(spark, sites, lines, f"{out_dir}/files"))
    feed_readings = stage("clean_feed_readings", lambda: ingest.clean_feed_readings(spark, feed, sites, f"{out_dir}/feed"))
    merged = stage("merge_readings", lambda: ingest.merge_readings(spark, file_readings, feed_readings, out_dir))
    hourly = stage("ingest_irradiance_exports", lambda: ingest.ingest_irradiance_exports(spark, irradiance_lines, out_dir))
    readings = merged.select(*K, "ts", "kwh")
    stage("build_aggregates", lambda: build_aggregates(spark, readings, hourly, f"{out_dir}/aggregates", as_of).count())

    days = spark.read.parquet(f"{out_dir}/aggregates/days")

    def made(name: str) -> DataFrame:
        return spark.read.parquet(f"{out_dir}/aggregates/{name}")

    def charts():
        for name, make in chart_tables(made, days, sites, hourly, as_of).items():
            sinks.write_table(make(), f"{out_dir}/charts/{name}")

    stage("chart_tables", charts)

    catalog = series_catalog(sites)
    picked = exports.resolved_files(sites, lines).select(*K, "file_name")
    per = readings.groupBy(*K).agg(
        F.count(F.lit(1)).alias("readings"),
        F.date_format(F.min("ts"), "yyyy-MM").alias("first_month"),
        F.date_format(F.max("ts"), "yyyy-MM").alias("last_month"),
    )
    comp = quality.completeness(days).select(*K, "pct_missing")
    return (
        catalog.select(*K)
        .join(picked, K, "left")
        .join(per, K, "left")
        .join(comp, K, "left")
        .select(
            *K,
            "file_name",
            F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
            "first_month",
            "last_month",
            "pct_missing",
            quality.grade(F.col("pct_missing")).alias("grade"),
        )
    )


def irradiance_study(
    spark: SparkSession,
    readings: DataFrame,
    sites: DataFrame,
    hourly_irr: DataFrame,
    out_dir: str,
    first_year: int,
    last_year: int,
) -> DataFrame:
    """Production versus irradiance for every production series with a location.

    Stores monthly irradiance, the monthly climatology, the sparse year overlays,
    aligned months, missing-month counts and the 100-point fitted lines; returns
    one fit row per series.  The readings are read once, for their monthly sums.
    """
    monthly_irr = solar.monthly_irradiance(hourly_irr)
    sinks.write_table(monthly_irr, f"{out_dir}/monthly_irradiance")
    monthly_irr = spark.read.parquet(f"{out_dir}/monthly_irradiance")
    sinks.write_table(monthly_sums(day_states(readings)), f"{out_dir}/monthly_sums")
    sums = spark.read.parquet(f"{out_dir}/monthly_sums")
    nullable = energy.nullable_from_sums(sums, first_year, last_year)
    sinks.write_table(nullable, f"{out_dir}/monthly_production")
    nullable = spark.read.parquet(f"{out_dir}/monthly_production")
    series_list = sums.select(*K).distinct()
    sinks.write_table(solar.monthly_climatology(nullable, monthly_irr), f"{out_dir}/monthly_climatology")
    sinks.write_table(energy.year_overlay_sparse(nullable, monthly_irr), f"{out_dir}/year_overlay_sparse")
    aligned = solar.align_monthly(nullable, sites, monthly_irr)
    sinks.write_table(aligned, f"{out_dir}/aligned_months")
    aligned = spark.read.parquet(f"{out_dir}/aligned_months")
    sinks.write_table(solar.missing_months(series_list, nullable, sites, monthly_irr), f"{out_dir}/missing_months")
    series = solar.production_series(series_list, sites)
    fits = solar.irradiance_regression(aligned, nullable, series)
    sinks.write_table(fits, f"{out_dir}/fits")
    fits = spark.read.parquet(f"{out_dir}/fits")
    sinks.write_table(solar.regression_line(fits), f"{out_dir}/fit_lines")
    return fits.drop("x_min", "x_max")


class MissingFiles(RuntimeError):
    """Sites whose production export file has not landed."""

    def __init__(self, sites: list[str]):
        super().__init__(f"no production export file for: {', '.join(sites)}")
        self.sites = sites


def irradiance_study_from_exports(
    spark: SparkSession,
    sites: DataFrame,
    lines: DataFrame,
    hourly_irr: DataFrame,
    out_dir: str,
    first_year: int,
    last_year: int,
    strict: bool = False,
) -> DataFrame:
    """The irradiance study of every site that has a location and names a production file, from those files.

    One row per site: its file, months spanned and their total, irradiance months of the study's years
    without production, and the fit.  Sites without a file or readings have zeros and no fit; if
    ``strict``, a missing file raises :class:`MissingFiles` with all such sites, before anything is written.
    """
    from ..sources import exports

    located = sites.where(F.col("location_id").isNotNull()).select("site_id", "location_id").distinct()
    resolved = exports.resolved_files(sites, lines).where(F.col("measure") == "production")
    wanted = located.join(resolved.select("site_id", "measure", "file_name", "found"), "site_id")
    if strict:
        missing = [r.site_id for r in wanted.where(~F.col("found")).select("site_id").distinct().orderBy("site_id").collect()]
        if missing:
            raise MissingFiles(missing)

    readings = exports.dedupe_readings(exports.parsed_lines(exports.read_load_curves(lines, resolved)))
    sinks.write_table(monthly_sums(day_states(energy.slice_years(readings, first_year, last_year))), f"{out_dir}/monthly_sums")
    nullable = energy.nullable_from_sums(spark.read.parquet(f"{out_dir}/monthly_sums"), first_year, last_year)
    irradiance = solar.monthly_irradiance(hourly_irr).where(F.year("month").between(first_year, last_year))
    series = wanted.select("site_id", "location_id").distinct()
    fits = solar.irradiance_regression(solar.align_monthly(nullable, sites, irradiance), nullable, series)
    absent = solar.missing_months(wanted.select("site_id", "measure"), nullable, sites, irradiance)
    totals = nullable.groupBy("site_id").agg(F.count("*").alias("months"), F.sum("mwh").alias("total_mwh"))
    study = (
        wanted.select("site_id", "file_name")
        .join(fits, "site_id")
        .join(totals, "site_id", "left")
        .join(absent.select("site_id", F.col("missing").alias("missing_months")), "site_id", "left")
        .fillna(0, ["months", "total_mwh", "missing_months"])
        .select("site_id", "location_id", "file_name", "months", "total_mwh", "missing_months", "n", "slope", "intercept", "r2", "months_excluded")
    )
    sinks.write_table(study, f"{out_dir}/study")
    return spark.read.schema(study.schema).parquet(f"{out_dir}/study")
