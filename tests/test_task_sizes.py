"""The rows of a task stay bounded when tables grow, and readings are moved once on their way to storage."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattline import entrypoints, session
from wattline.operators import profiles
from wattline.plans import build
from wattline.sources import feed as feed_src
from wattline.sources import sinks
from wattline.streaming import exports as stream_exports
from wattline.streaming import feed as stream_feed

ROWS = 40_000


@pytest.fixture
def feed(spark, monkeypatch):
    """Made-up messages of 20 series over three weeks of one month, with tasks of 1,000 rows."""
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    monkeypatch.setattr(stream_feed, "TASK_ROWS", 1000)
    start = F.lit("2026-03-01").cast("timestamp_ntz")
    return spark.range(ROWS).select(
        F.col("id").alias("reading_id"), F.concat(F.lit("s"), F.col("id") % 20).alias("site_id"), F.when(F.col("id") % 20 < 10, "production").otherwise("injection").alias("measure"),
        (start + F.make_dt_interval(F.lit(0), F.lit(0), (15 * F.floor(F.col("id") / 20)).cast("int"))).alias("ts"), F.lit(0.5).alias("kwh"),
        F.current_timestamp().alias("received_at"),
    )


def largest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_days_are_dealt_to_more_tasks_when_the_feed_grows(feed):
    assert largest_task(feed_src.readings_by_day(feed)) < ROWS / 10


def test_series_of_heatmaps_are_dealt_to_more_tasks_when_the_feed_grows(spark, feed, tmp_path):
    feed.write.parquet(f"{tmp_path}/meter_readings.parquet")
    cells, matrix = entrypoints.heatmap(spark, str(tmp_path)), entrypoints.heatmap_matrix(spark, str(tmp_path))
    assert largest_task(cells) < cells.count() / 3 and largest_task(matrix) < 20 * 24 / 3


def test_streamed_winners_of_one_month_come_from_several_tasks(spark, feed, tmp_path):
    feed.write.parquet(f"{tmp_path}/feed")
    table = stream_feed.stream_clean_feed_readings(spark, f"{tmp_path}/feed", f"{tmp_path}/out")
    assert table.count() == ROWS and largest_task(table) < ROWS / 10
    written = spark.read.parquet(f"{tmp_path}/out/winners").groupBy(F.input_file_name()).count()
    assert written.agg(F.max("count")).first()[0] < ROWS / 4


def test_streamed_export_lines_are_dealt_by_series_and_day(spark, feed, tmp_path):
    """Made-up export files of two meters."""
    sites = spark.createDataFrame([("a", 1, {"production": "id-1"}), ("b", 2, {"production": "id-2"})], "site_id string, site_order int, files map<string,string>")
    when = F.timestamp_add("MINUTE", F.floor(F.col("id") / 2) * 15, F.lit("2024-01-01").cast("timestamp"))
    line = F.concat(F.lit("x;x;x;"), F.date_format(when, "dd.MM.yyyy;HH:mm:ss"), F.lit(";x;x;x;x;0,5"))
    lines = spark.range(ROWS).select(F.concat(F.lit("id-"), F.col("id") % 2 + 1, F.lit(".csv")).alias("file_name"), (F.col("id") + 2).alias("line_no"), line.alias("line"))
    lines.write.parquet(f"{tmp_path}/lines")
    table = stream_exports.stream_ingest_export_files(spark, sites, f"{tmp_path}/lines", f"{tmp_path}/out")
    assert table.count() == ROWS and largest_task(table) < ROWS / 10


def test_placed_readings_are_not_moved_again(feed):
    placed = feed_src.clean_feed_readings(sinks.by_series_year(feed_src.usable(feed), 8), ("year",))
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and placed.count() == ROWS


def test_charts_use_the_stored_profiles(spark, feed, tmp_path, monkeypatch):
    calls = []
    for name in ("heatmap", "typical_day"):
        monkeypatch.setattr(profiles, name, lambda *a, f=getattr(profiles, name), name=name: calls.append(name) or f(*a))
    sites = spark.createDataFrame([("s1", "S", dt.date(2026, 1, 1), 1, "L", {"production": "id"})], "site_id string, site_name string, online_since date, site_order int, location_id string, files map<string,string>")
    hourly = spark.createDataFrame([("L", dt.datetime(2026, 3, 1), 1.0, 0.001)], "location_id string, ts timestamp_ntz, irr_wm2 double, kwh_m2 double")
    readings = feed_src.readings(feed.where("site_id in ('s1', 's2')"))
    status = build.run_charts_only(spark, readings, sites, hourly, str(tmp_path), dt.date(2026, 7, 1))
    assert status.where("status <> 'ok'").count() == 0 and sorted(calls) == ["heatmap", "typical_day"]
    assert spark.read.parquet(f"{tmp_path}/heatmap_chart").exceptAll(spark.read.parquet(f"{tmp_path}/heatmap")).count() == 0
