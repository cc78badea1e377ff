"""One function per named query: ``(spark, data_dir) -> DataFrame``.

Each reads the input tables of ``data_dir`` and applies the library operators
with the documented default parameters.  Queries that store tables write under
the shared folder of the session (see :mod:`wattline.session`).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables
from .operators import audit, buildings, energy, fleet, pages, profiles, quality, solar
from .operators.days import day_states, monthly_sums
from .plans import build, ingest, refresh
from .session import job_dir, materialize, task_count
from .sources import catalog as catalog_src
from .sources import exports, sinks
from .sources import feed as feed_src
from .sources import irradiance as irr_src
from .streaming import exports as stream_exports
from .streaming import feed as stream_feed

log = logging.getLogger("wattline")

# Reporting date of the bundled data set (its readings end on 2026-06-30):
# 2026 is the partial current year and 2025 the last completed one.
AS_OF = dt.date(2026, 7, 1)
# Whole years of the production-versus-irradiance study.
FIRST_YEAR, LAST_YEAR = 2018, 2023


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_src.readings(tables.feed(spark, data_dir))


def _by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_src.readings_by_day(tables.feed(spark, data_dir))


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_states(_by_day(spark, data_dir))


def _heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap cells, whose series are dealt to as many tasks as the feed needs."""
    feed = tables.feed(spark, data_dir)
    return profiles.heatmap(feed_src.readings_by_day(feed), AS_OF, tasks=task_count(feed))


def _stored_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day states computed once, for queries that derive several figures from them."""
    return materialize(_days(spark, data_dir))


def _stored_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sums computed once, for queries that use them in several branches."""
    return materialize(monthly_sums(_days(spark, data_dir)))


def slice_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings of the whole years FIRST_YEAR..LAST_YEAR (bounds pushed to the scan)."""
    return energy.slice_years(_readings(spark, data_dir), FIRST_YEAR, LAST_YEAR)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with slot of day, month, season, hour, day of year and year."""
    return energy.calendar_features(_readings(spark, data_dir))


def monthly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """MWh per series and month over its span; months without readings are 0."""
    return energy.monthly_energy(_readings(spark, data_dir))


def monthly_energy_nullable(spark: SparkSession, data_dir: str) -> DataFrame:
    """MWh per series and month within FIRST_YEAR..LAST_YEAR; months without readings NULL."""
    return energy.monthly_energy_nullable(_readings(spark, data_dir), FIRST_YEAR, LAST_YEAR)


def annual_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """MWh per series and calendar year over its span; empty years are 0."""
    return energy.annual_energy(_readings(spark, data_dir))


def year_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly MWh as year x month per series, NULL outside the span, last year flagged."""
    return energy.year_overlay(energy.monthly_energy(_readings(spark, data_dir)))


def year_overlay_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year overlay with twelve month columns m01..m12."""
    return energy.year_overlay_wide(energy.year_overlay(energy.monthly_energy(_readings(spark, data_dir))))


def typical_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal typical day: kW per season and quarter-hour slot, 384 rows per series."""
    return profiles.typical_day(_readings(spark, data_dir))


def typical_day_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal typical day with one kW column per season, 96 rows per series."""
    return profiles.typical_day_wide(_readings(spark, data_dir))


def heatmap_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year shown in each series' heatmap as of AS_OF."""
    return profiles.heatmap_year_from_monthly(monthly_sums(_days(spark, data_dir)), AS_OF)


def heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean quarter-hour kWh per day and hour of each series' heatmap year."""
    return _heatmap_cells(spark, data_dir)


def heatmap_month_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of year of each month start in every series' heatmap year (the heatmap's axis ticks)."""
    return profiles.heatmap_month_ticks(profiles.heatmap_year_from_monthly(monthly_sums(_days(spark, data_dir)), AS_OF))


def heatmap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heatmap as hour rows with one column per day of year (d001..d366)."""
    return profiles.heatmap_matrix(_heatmap_cells(spark, data_dir))


def heatmap_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap colour scale: exact 98th percentile of positive cells, and whether a cell is empty."""
    return profiles.heatmap_scale(_heatmap_cells(spark, data_dir))


def heatmap_scale_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap colour scale with bounded memory per series (member near the 98th percentile)."""
    return profiles.heatmap_scale(_heatmap_cells(spark, data_dir), approx=True)


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected, present and missing quarter hours per series, and percent missing."""
    return quality.completeness(_days(spark, data_dir))


def detect_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of at least two days of missing quarter hours per series."""
    return quality.detect_gaps(_days(spark, data_dir))


def rank_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long gaps ranked per series, longest first, ties in time order."""
    return quality.rank_gaps(quality.detect_gaps(_days(spark, data_dir)))


def missing_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing quarter-hour timestamp between each series' first and last reading."""
    return quality.missing_slots(_days(spark, data_dir))


def completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested completeness record per series with heatmap year and ranked gaps."""
    days = _stored_days(spark, data_dir)
    years = profiles.heatmap_year_from_monthly(monthly_sums(days), AS_OF)
    path = f"{job_dir(spark, 'completeness_report', data_dir)}/completeness_report"
    sinks.write_json(quality.completeness_report(days, years), path)
    return sinks.read_completeness_report(spark, path)


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness per series and month, adding up to the series figures."""
    return quality.monthly_completeness(_days(spark, data_dir))


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per series: months, total MWh, heatmap year, percent present, long gaps."""
    return quality.series_summary(_stored_days(spark, data_dir), AS_OF)


# --- catalog, export files and the feed -------------------------------------


# Cutoff of the late-data comparison: messages received up to this UTC instant
# count as "before".
LATE_CUTOFF = dt.datetime(2026, 6, 20, tzinfo=dt.timezone.utc)


def _sites(spark, data_dir):
    return tables.sites(spark, data_dir)


def _lines(spark, data_dir):
    return tables.export_lines(spark, data_dir)


def _resolved(spark, data_dir):
    return exports.resolved_files(_sites(spark, data_dir), _lines(spark, data_dir))


def _raw_exports(spark, data_dir):
    return exports.read_load_curves(_lines(spark, data_dir), _resolved(spark, data_dir))


def _hourly_irradiance(spark, data_dir):
    return irr_src.hourly_irradiance(tables.irradiance_lines(spark, data_dir))


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog series: each site and measure with an export file id."""
    return catalog_src.series_catalog(_sites(spark, data_dir))


def resolve_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved files per catalog series; series with no file are stored and logged."""
    out = job_dir(spark, "resolve_export_files", data_dir)
    resolved = _resolved(spark, data_dir)
    missing = resolved.where(~resolved.found).select("site_id", "measure", "file_id")
    missing.write.mode("overwrite").parquet(f"{out}/missing_files")
    n = spark.read.parquet(f"{out}/missing_files").count()
    if n:
        log.warning("%d catalog series have no landed export file (listed in %s/missing_files)", n, out)
    return resolved


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed export file, the catalog series it matches, and whether it is used."""
    return catalog_src.landing_file_inventory(catalog_src.series_catalog(_sites(spark, data_dir)), _lines(spark, data_dir))


def read_load_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw date, time and value fields of the resolved export files' lines."""
    return _raw_exports(spark, data_dir).drop("line")


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid export lines as timestamped kWh readings (repeated timestamps kept)."""
    return exports.clean_readings(_raw_exports(spark, data_dir))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One export reading per series and timestamp: the valid line with the smallest number."""
    return exports.dedupe_readings(exports.parsed_lines(_raw_exports(spark, data_dir)))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingested series: readings held, first and last month."""
    return exports.ingest_summary(exports.dedupe_readings(exports.parsed_lines(_raw_exports(spark, data_dir))))


def export_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: valid lines, distinct, repeated and conflicting timestamps."""
    return exports.export_duplicate_report(exports.parsed_lines(_raw_exports(spark, data_dir)))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected export lines with their reason, stored for inspection."""
    out = job_dir(spark, "quarantine_bad_lines", data_dir)
    return ingest.quarantine_bad_lines(spark, _sites(spark, data_dir), _lines(spark, data_dir), out)


def ingest_load_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files → clean deduplicated readings, stored by measure and year."""
    out = job_dir(spark, "ingest_load_curves", data_dir)
    return ingest.ingest_load_curves(spark, _sites(spark, data_dir), _lines(spark, data_dir), out)


def clean_feed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed → one clean reading per series and quarter hour, stored; quarantine and unknown sites stored too."""
    out = job_dir(spark, "clean_feed_readings", data_dir)
    return ingest.clean_feed_readings(spark, tables.feed(spark, data_dir), _sites(spark, data_dir), out)


def _stored_feed_readings(spark, data_dir):
    return clean_feed_readings(spark, data_dir).select("site_id", "measure", "ts", "kwh")


def merge_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings where export-file series replace their feed readings."""
    out = job_dir(spark, "merge_readings", data_dir)
    files = ingest_load_curves(spark, data_dir)
    return ingest.merge_readings(spark, files, _stored_feed_readings(spark, data_dir), out)


def feed_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed series: total, invalid, duplicate, kept and off-grid messages, known site."""
    return feed_src.feed_validation_report(tables.feed(spark, data_dir), _sites(spark, data_dir))


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues of the site catalog against files, feed and irradiance exports, stored for review."""
    out = job_dir(spark, "catalog_validation", data_dir)
    issues = audit.catalog_validation(
        _sites(spark, data_dir), _resolved(spark, data_dir), _readings(spark, data_dir),
        tables.irradiance_lines(spark, data_dir),
    )
    issues.write.mode("overwrite").parquet(f"{out}/issues")
    return spark.read.parquet(f"{out}/issues")


def reconcile_file_and_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly energy of series delivered both as export files and through the feed."""
    files = exports.export_readings(_sites(spark, data_dir), _lines(spark, data_dir))
    return audit.reconcile_file_and_feed(files, _readings(spark, data_dir))


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals that change once messages received after LATE_CUTOFF are included."""
    return audit.late_data_restatement(tables.feed(spark, data_dir), LATE_CUTOFF)


# --- irradiance ----------------------------------------------------------------


def read_irradiance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and data lines of the irradiance exports; files without a header or
    irradiance column are stored and logged."""
    out = job_dir(spark, "read_irradiance", data_dir)
    lines = tables.irradiance_lines(spark, data_dir)
    irr_src.files_without_header(lines).write.mode("overwrite").parquet(f"{out}/irradiance_problems")
    n = spark.read.parquet(f"{out}/irradiance_problems").count()
    if n:
        log.warning("%d irradiance files lack a header or an irradiance column (listed in %s)", n, out)
    return irr_src.read_irradiance(lines)


def clean_irradiance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly W/m² and kWh/m² per location, bad values NULL, negatives 0."""
    return _hourly_irradiance(spark, data_dir)


def ingest_irradiance_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Irradiance exports → clean hourly table stored by location; problem files stored."""
    out = job_dir(spark, "ingest_irradiance_exports", data_dir)
    return ingest.ingest_irradiance_exports(spark, tables.irradiance_lines(spark, data_dir), out)


def monthly_irradiance(spark: SparkSession, data_dir: str) -> DataFrame:
    """kWh/m² per location and month over its span; empty months 0."""
    return solar.monthly_irradiance(_hourly_irradiance(spark, data_dir))


def annual_irradiance(spark: SparkSession, data_dir: str) -> DataFrame:
    """kWh/m² per location and year over its span; empty years 0."""
    return solar.annual_irradiance(_hourly_irradiance(spark, data_dir))


def _nullable(spark, data_dir):
    return energy.monthly_energy_nullable(_readings(spark, data_dir), FIRST_YEAR, LAST_YEAR)


def align_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months where a production series and its location's irradiance both have a value."""
    return solar.align_monthly(_nullable(spark, data_dir), _sites(spark, data_dir), monthly_irradiance(spark, data_dir))


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per production series: irradiance months of its location without production."""
    sums = _stored_sums(spark, data_dir)
    nullable = energy.nullable_from_sums(sums, FIRST_YEAR, LAST_YEAR)
    return solar.missing_months(sums.select("site_id", "measure"), nullable, _sites(spark, data_dir),
                                monthly_irradiance(spark, data_dir))


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per month of year for production series and irradiance locations."""
    return solar.monthly_climatology(_nullable(spark, data_dir), monthly_irradiance(spark, data_dir))


def year_overlay_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year x month values of production and irradiance where a value exists."""
    return energy.year_overlay_sparse(_nullable(spark, data_dir), monthly_irradiance(spark, data_dir))


def _fits(spark, data_dir):
    sums = _stored_sums(spark, data_dir)
    sites = _sites(spark, data_dir)
    nullable = energy.nullable_from_sums(sums, FIRST_YEAR, LAST_YEAR)
    aligned = solar.align_monthly(nullable, sites, monthly_irradiance(spark, data_dir))
    series = solar.production_series(sums.select("site_id", "measure"), sites)
    return aligned, solar.irradiance_regression(aligned, nullable, series)


def irradiance_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of monthly MWh on monthly kWh/m² per production series."""
    return _fits(spark, data_dir)[1].drop("x_min", "x_max")


def regression_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fit evaluated at 100 evenly spaced irradiance values."""
    return solar.regression_line(_fits(spark, data_dir)[1])


def production_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aligned month: production expected by the fit, residual and ratio."""
    aligned, fits = _fits(spark, data_dir)
    return solar.production_residuals(aligned, fits)


def irradiance_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The irradiance study: stores its tables and returns one fit per series."""
    out = job_dir(spark, "irradiance_study", data_dir)
    return build.irradiance_study(spark, _by_day(spark, data_dir), _sites(spark, data_dir),
                                  _hourly_irradiance(spark, data_dir), out, FIRST_YEAR, LAST_YEAR)


def irradiance_study_from_exports(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The irradiance study on the production export files themselves; ``strict`` stops when one is missing."""
    out = job_dir(spark, "irradiance_study_from_exports", data_dir)
    return build.irradiance_study_from_exports(spark, _sites(spark, data_dir), _lines(spark, data_dir),
                                               _hourly_irradiance(spark, data_dir), out, FIRST_YEAR, LAST_YEAR, strict)


# --- buildings and the pages of sites ----------------------------------------------


def _merged(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Readings of each series from its export file, else from the feed, stored for ``job``."""
    files = materialize(exports.export_readings(_sites(spark, data_dir), _lines(spark, data_dir)))
    return ingest.merge_readings(spark, files, _readings(spark, data_dir), job_dir(spark, job, data_dir)).drop("source")


def self_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solar energy made, fed to the grid and used on site, per building and month."""
    return buildings.self_consumption(_merged(spark, data_dir, "self_consumption"), _sites(spark, data_dir))


def members_annual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production and share used on site per building and year, with the change against the year before."""
    return buildings.members_annual_report(_merged(spark, data_dir, "members_annual_report"), _sites(spark, data_dir))


def installation_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key figures of every site's page."""
    return pages.installation_page_rows(_merged(spark, data_dir, "installation_page_rows"), _sites(spark, data_dir), AS_OF)


def site_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of the charts on the sites' pages; stores one JSON document per site."""
    out = job_dir(spark, "site_chart_data", data_dir)
    rows = pages.site_chart_data(_merged(spark, data_dir, "site_chart_data"), _sites(spark, data_dir), AS_OF)
    return build.site_pages(spark, rows, out)


# --- fleet -----------------------------------------------------------------------


def annual_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """MWh per measure, site and year over the union of the measure's years."""
    return fleet.annual_overview(_readings(spark, data_dir))


def annual_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual overview with long-gap and partial-year flags."""
    days = _stored_days(spark, data_dir)
    return fleet.annual_quality_flags(fleet.annual_overview(days, monthly_sums(days)), quality.detect_gaps(days), AS_OF)


def annual_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual overview with stacked-bar bounds in catalog display order."""
    return fleet.annual_stack(fleet.annual_overview(_readings(spark, data_dir)), _sites(spark, data_dir))


def fleet_annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet MWh per measure and year, current-year mark, axis maximum."""
    return fleet.fleet_annual_totals(fleet.annual_overview(_readings(spark, data_dir)), AS_OF)


def fleet_monthly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet MWh per measure and month, series spanning it and series with data."""
    return fleet.fleet_monthly_energy(_readings(spark, data_dir))


def installation_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites with a production file: start month and days online at AS_OF."""
    return fleet.installation_timeline(_sites(spark, data_dir), AS_OF)


def completeness_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade of every catalog series and series with readings: good, warn, bad or n/d."""
    comp = quality.completeness(_days(spark, data_dir))
    return quality.completeness_grade(comp, catalog_src.series_catalog(_sites(spark, data_dir)))


def fleet_grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of series per measure and grade."""
    return fleet.fleet_grade_counts(completeness_grade(spark, data_dir))


def annual_with_irradiance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production overview rows with the annual irradiance of the site's location."""
    return fleet.annual_with_irradiance(
        fleet.annual_overview(_readings(spark, data_dir)), _sites(spark, data_dir), annual_irradiance(spark, data_dir)
    )


def annual_overview_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows: energy, flags, stack bounds, fleet total and irradiance."""
    days = _stored_days(spark, data_dir)
    return fleet.annual_overview_chart_data(
        fleet.annual_overview(days, monthly_sums(days)), quality.detect_gaps(days), _sites(spark, data_dir),
        annual_irradiance(spark, data_dir), AS_OF,
    )


# --- whole runs ------------------------------------------------------------------


# Messages received up to this UTC instant are in the stored build that later ones refresh.
REFRESH_CUTOFF = dt.datetime(2026, 6, 15, tzinfo=dt.timezone.utc)


def build_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores every per-series aggregate and the completeness report; returns the summary."""
    out = job_dir(spark, "build_aggregates", data_dir)
    stored = _stored_feed_readings(spark, data_dir)
    return build.build_aggregates(spark, stored, _hourly_irradiance(spark, data_dir), out, AS_OF)


def refresh_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings and tables, as of REFRESH_CUTOFF, brought up to date; the months that changed."""
    out = job_dir(spark, "refresh_aggregates", data_dir)
    return refresh.refresh(spark, tables.feed(spark, data_dir), out, REFRESH_CUTOFF, AS_OF)


def run_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full run over the data folder; one status row per catalog series."""
    out = job_dir(spark, "run_full_build", data_dir)
    return build.run_full_build(
        spark, _sites(spark, data_dir), _lines(spark, data_dir), tables.feed(spark, data_dir),
        tables.irradiance_lines(spark, data_dir), out, AS_OF,
    )


def run_charts_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregates and chart tables made anew from the merged readings that a full build stored.

    If none has, one runs first.  Stores a status row per table; returns the summary of each series
    and whether its readings come from its export file or from the feed.
    """
    built, out = job_dir(spark, "run_full_build", data_dir), job_dir(spark, "run_charts_only", data_dir)
    if not sinks.is_stored(spark, f"{built}/merged"):
        run_full_build(spark, data_dir)
    merged = sinks.read_readings(spark, f"{built}/merged", ("site_id", "measure", "ts", "kwh", "source"))
    hourly = ingest.stored_irradiance(spark, built)
    status = build.run_charts_only(spark, merged.drop("source"), _sites(spark, data_dir), hourly, out, AS_OF)
    status.write.mode("overwrite").parquet(f"{out}/status")
    source = merged.groupBy("site_id", "measure").agg(F.min("source").alias("source"))  # a series has one
    return source.join(quality.series_summary(spark.read.parquet(f"{out}/days"), AS_OF), ["site_id", "measure"])


# --- streaming -------------------------------------------------------------------


def stream_clean_feed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed clean feed: current winning message per series and timestamp."""
    out = job_dir(spark, f"stream_clean_feed_readings_v{stream_feed.STATE_VERSION}", data_dir)
    return stream_feed.stream_clean_feed_readings(spark, tables.stream_source(data_dir, "meter_readings"), out)


def stream_feed_monthly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed monthly MWh per series, kept current as messages arrive."""
    out = job_dir(spark, f"stream_feed_monthly_energy_v{stream_feed.STATE_VERSION}", data_dir)
    return stream_feed.stream_feed_monthly_energy(spark, tables.stream_source(data_dir, "meter_readings"), out)


def stream_feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed completeness per series, revised as late messages arrive."""
    out = job_dir(spark, f"stream_feed_completeness_v{stream_feed.STATE_VERSION}", data_dir)
    return stream_feed.stream_feed_completeness(spark, tables.stream_source(data_dir, "meter_readings"), out)


def stream_ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed export ingestion: current readings of each series' resolved file."""
    out = job_dir(spark, f"stream_ingest_export_files_v{stream_feed.STATE_VERSION}", data_dir)
    return stream_exports.stream_ingest_export_files(
        spark, _sites(spark, data_dir), tables.stream_source(data_dir, "meter_export_lines"), out
    )
