"""Ingestion jobs: export files, the readings feed, merged readings, irradiance.

Each job writes its outputs under ``out_dir`` (overwriting them as a whole) and
returns the stored table read back, which also cuts the lineage of what follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import task_count
from ..sources import exports, feed as feed_src, irradiance, sinks
from ..sources.catalog import K


def ingest_load_curves(spark: SparkSession, sites: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Export files of every catalog series → clean, deduplicated 15-minute readings.

    Writes ``readings`` (partitioned by measure and year, sorted by series and
    time) and ``missing_files`` (catalog series with no landed file).
    """
    resolved = exports.resolved_files(sites, lines)
    sinks.write_table(resolved.where(~F.col("found")).select(*K, "file_id"), f"{out_dir}/missing_files")
    valid = exports.clean_readings(exports.read_load_curves(lines, resolved))
    readings = exports.dedupe_readings(sinks.by_series_year(valid, task_count(lines)), ("year",))
    sinks.write_readings(readings, f"{out_dir}/readings")
    return sinks.read_readings(spark, f"{out_dir}/readings")


def clean_feed_readings(spark: SparkSession, feed: DataFrame, sites: DataFrame, out_dir: str) -> DataFrame:
    """The readings feed → one clean reading per series and quarter hour.

    Writes ``readings`` (partitioned by measure and year), ``quarantine`` (messages
    without a usable kWh value) and ``unknown_sites`` (site ids absent from the
    catalog, with their message counts).
    """
    sinks.write_table(feed_src.unusable(feed), f"{out_dir}/quarantine")
    sinks.write_table(feed_src.unknown_sites(feed, sites), f"{out_dir}/unknown_sites")
    placed = sinks.by_series_year(feed_src.usable(feed), task_count(feed))
    sinks.write_readings(feed_src.clean_feed_readings(placed, ("year",)), f"{out_dir}/readings")
    return sinks.read_readings(spark, f"{out_dir}/readings", ("site_id", "measure", "ts", "kwh", "reading_id"))


def merge_readings(spark: SparkSession, file_readings: DataFrame, feed_readings: DataFrame, out_dir: str) -> DataFrame:
    """Whole series from export files replace their feed readings; other series keep the feed.

    A series never mixes sources.  Writes ``merged`` and returns it with ``source``.
    """
    f = file_readings.select(*K, "ts", "kwh", F.lit("file").alias("source"))
    from_files = f.select(*K).distinct()
    r = feed_readings.join(from_files, K, "left_anti").select(*K, "ts", "kwh", F.lit("feed").alias("source"))
    sinks.write_readings(f.unionByName(r), f"{out_dir}/merged")
    return sinks.read_readings(spark, f"{out_dir}/merged", ("site_id", "measure", "ts", "kwh", "source"))


def quarantine_bad_lines(spark: SparkSession, sites: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Rejected lines of the resolved export files, written to ``quarantine_lines``."""
    raw = exports.read_load_curves(lines, exports.resolved_files(sites, lines))
    bad = exports.quarantine_bad_lines(raw)
    sinks.write_table(bad, f"{out_dir}/quarantine_lines")
    return spark.read.schema(bad.schema).parquet(f"{out_dir}/quarantine_lines")


def ingest_irradiance_exports(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Hourly irradiance exports → clean hourly table, partitioned by location.

    Writes ``irradiance`` and ``irradiance_problems`` (files without a header or
    an irradiance column).
    """
    sinks.write_table(irradiance.files_without_header(lines), f"{out_dir}/irradiance_problems")
    hourly = irradiance.hourly_irradiance(lines)
    by_year = hourly.repartition("location_id", F.year("ts"))
    sinks.write_table(by_year, f"{out_dir}/irradiance", ("location_id",))
    return stored_irradiance(spark, out_dir)


IRRADIANCE_SCHEMA = "location_id string, file_name string, line_no bigint, ts timestamp_ntz, irr_wm2 double, kwh_m2 double"


def stored_irradiance(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hourly table that :func:`ingest_irradiance_exports` stored."""
    columns = ("location_id", "file_name", "line_no", "ts", "irr_wm2", "kwh_m2")
    return spark.read.schema(IRRADIANCE_SCHEMA).parquet(f"{out_dir}/irradiance").select(*columns)
