"""Streaming jobs converge to the batch results, across restarts and late messages."""

import glob
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wattline.operators import energy, quality
from wattline.sources import exports
from wattline.sources import feed as feed_src
from wattline.streaming import exports as stream_exports
from wattline.streaming import feed as stream_feed

from .frames import spark_rows


def _land(df, folder, parts, order_col, descending=True):
    """Writes ``df`` as ``parts`` Parquet files named so they are picked up in order."""
    order = F.col(order_col).desc() if descending else F.col(order_col)
    bucket = F.ntile(parts).over(Window.orderBy(order))
    tagged = df.withColumn("_part", bucket).cache()
    for p in range(1, parts + 1):
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part_{p:03d}")
    return [f"{folder}/part_{p:03d}" for p in range(1, parts + 1)]


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/meter_readings.parquet")


def _land_file(staged_dir, landing, name):
    """Moves the single Parquet file Spark wrote under ``staged_dir`` into the landing folder."""
    (part,) = glob.glob(f"{staged_dir}/part-*.parquet")
    shutil.copy(part, f"{landing}/{name}.parquet")


def _copy_parts(spark, parts, landing, upto):
    for src in parts[:upto]:
        _land_file(src, landing, src.rsplit("/", 1)[1])


def test_feed_streams_survive_restart_and_late_small_ids(spark, feed):
    # Largest ids land first, so the winning (smallest) ids arrive late.
    staging = tempfile.mkdtemp(prefix="stream-stage-")
    landing = tempfile.mkdtemp(prefix="stream-land-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    parts = _land(feed, staging, 4, "reading_id", descending=True)

    _copy_parts(spark, parts, landing, 2)
    stream_feed.stream_clean_feed_readings(spark, landing, f"{out}/clean", glob="*.parquet", max_files=1)
    stream_feed.stream_feed_monthly_energy(spark, landing, f"{out}/months", glob="*.parquet", max_files=1)
    stream_feed.stream_feed_completeness(spark, landing, f"{out}/spans", glob="*.parquet", max_files=1)

    # The queries stop; more files land; they restart from their checkpoints.
    _copy_parts(spark, parts, landing, 4)
    clean = stream_feed.stream_clean_feed_readings(spark, landing, f"{out}/clean", glob="*.parquet", max_files=1)
    months = stream_feed.stream_feed_monthly_energy(spark, landing, f"{out}/months", glob="*.parquet", max_files=1)
    comp = stream_feed.stream_feed_completeness(spark, landing, f"{out}/spans", glob="*.parquet", max_files=1)

    want_clean = feed_src.clean_feed_readings(feed)
    assert sorted(spark_rows(clean)) == sorted(spark_rows(want_clean.select(*clean.columns)))
    want_months = energy.monthly_energy(feed_src.readings(feed))
    got = {(r.site_id, r.measure, r.month): r.mwh for r in months.collect()}
    want = {(r.site_id, r.measure, r.month): r.mwh for r in want_months.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    want_comp = quality.completeness(feed_src.readings(feed))
    assert sorted(spark_rows(comp)) == sorted(spark_rows(want_comp.select(*comp.columns)))

    assert not glob.glob(f"{out}/*/_checkpoints/**/state/*", recursive=True)  # no query keeps state

    # A rerun with nothing new changes nothing.
    again = stream_feed.stream_clean_feed_readings(spark, landing, f"{out}/clean", glob="*.parquet", max_files=1)
    assert again.count() == clean.count()


def test_export_stream_rebuilds_series_from_earlier_file(spark, data_root):
    sites = spark.read.parquet(f"{data_root}/sf0.001/meter_sites.parquet")
    lines = spark.read.parquet(f"{data_root}/sf0.001/meter_export_lines.parquet")
    staging = tempfile.mkdtemp(prefix="export-stage-")
    landing = tempfile.mkdtemp(prefix="export-land-")
    out = tempfile.mkdtemp(prefix="export-out-")
    # One landed Parquet file per export file, in reverse name order, so earlier-sorting
    # deliveries of a series arrive after later-sorting ones.
    names = [r.file_name for r in lines.select("file_name").distinct().orderBy(F.col("file_name").desc()).collect()]
    for i, name in enumerate(names):
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(f"{staging}/f{i:04d}")
    half = len(names) // 2
    for i in range(half):
        _land_file(f"{staging}/f{i:04d}", landing, f"f{i:04d}")
    stream_exports.stream_ingest_export_files(spark, sites, landing, out, glob="*.parquet", max_files=3)
    for i in range(half, len(names)):
        _land_file(f"{staging}/f{i:04d}", landing, f"f{i:04d}")
    got = stream_exports.stream_ingest_export_files(spark, sites, landing, out, glob="*.parquet", max_files=3)
    want = exports.export_readings(sites, lines)
    assert sorted(spark_rows(got)) == sorted(spark_rows(want.select(*got.columns)))
