"""Streams and stored tables do not depend on how many files a table has."""

import tempfile

import pytest
from pyspark.sql import functions as F

from wattline import entrypoints, tables
from wattline.plans import ingest
from wattline.sources import exports, sinks
from wattline.streaming import exports as stream_exports

from .frames import spark_rows


@pytest.fixture(scope="module")
def in_parts(spark, data_root):
    """The smallest tables, each as a folder of several files; export files are split among them."""
    folder = tempfile.mkdtemp(prefix="wattline-parts-")
    for name in tables.TABLES:
        rows = tables.read_table(spark, f"{data_root}/sf0.001", name)
        rows.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    ("stream", "batch"),
    [("stream_clean_feed_readings", "clean_feed_readings"), ("stream_feed_monthly_energy", "monthly_energy"), ("stream_feed_completeness", "completeness"), ("stream_ingest_export_files", "dedupe_readings")],
)
def test_streams_read_whole_tables(spark, data_root, in_parts, stream, batch):
    for folder in (in_parts, f"{data_root}/sf0.001"):
        got, want = getattr(entrypoints, stream)(spark, folder), getattr(entrypoints, batch)(spark, folder)
        assert got.count() == want.count() > 0
        keys = [c for c, kind in got.dtypes if kind != "double" and c in want.columns]
        assert sorted(map(repr, spark_rows(got.select(*keys)))) == sorted(map(repr, spark_rows(want.select(*keys))))


def test_export_file_in_two_batches_keeps_all_lines(spark, data_root, in_parts):
    source, out = f"{in_parts}/meter_export_lines.parquet", tempfile.mkdtemp(prefix="wattline-out-")
    sites, lines = tables.sites(spark, in_parts), tables.export_lines(spark, in_parts)
    got = stream_exports.stream_ingest_export_files(spark, sites, source, out, max_files=1)
    want = exports.export_readings(sites, lines)
    assert sorted(spark_rows(got)) == sorted(spark_rows(want.select(*got.columns)))


def test_stored_tables_when_empty_or_overwritten(spark, data_root):
    folder, out = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="wattline-out-")
    sites, lines = tables.sites(spark, folder), tables.export_lines(spark, folder)
    assert ingest.ingest_load_curves(spark, sites, lines.limit(0), f"{out}/none").count() == 0
    one = spark.createDataFrame([("s", "injection", 1.0), ("s", "production", 2.0)], "site_id string, measure string, kwh double")
    one = one.withColumn("ts", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        sinks.write_readings(one, f"{out}/readings")
        sinks.write_readings(one.where("kwh = 1"), f"{out}/readings")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.kwh for r in sinks.read_readings(spark, f"{out}/readings").collect()] == [1.0]


def test_location_ids_stay_text(spark):
    lines = [(1, "time,G(i)"), (2, "20200101:0010,5.0")]  # made up for the test
    rows = spark.createDataFrame([("007/a.csv", n, t) for n, t in lines], "file_name string, line_no long, line string")
    out = ingest.ingest_irradiance_exports(spark, rows, tempfile.mkdtemp(prefix="wattline-out-") + "/x")
    assert [r.location_id for r in out.collect()] == ["007"]
