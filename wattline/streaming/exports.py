"""Streaming ingestion of meter export files as they land.

Lines arrive as a stream of ``(file_name, line_no, line)`` rows, each file whole
within one micro-batch, files in any order.  Per batch:

1. the batch's file names are matched to the catalog series (same rule as the
   batch job: smallest ``.csv`` name containing the file id);
2. a series' candidate from this batch wins only if it sorts before every file
   chosen for that series in earlier batches (read from the small resolution
   log, one row per series and winning file);
3. the winning files are parsed and deduplicated with the batch operators and
   written, tagged with their file name, into the batch's own log folder
   (partitioned by measure and year).

The current readings are the logged readings of each series' smallest file, so
when an earlier-sorting file arrives the series is rebuilt from it alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import task_count
from ..sources import exports, sinks
from ..sources.catalog import K, file_matches, is_csv_name
from . import changelog

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
RESOLUTION_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("measure", T.StringType()),
        T.StructField("file_name", T.StringType()),
    ]
)
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("measure", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("kwh", T.DoubleType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)


def _ingest_batch(spark: SparkSession, catalog: DataFrame, out_dir: str, batch: DataFrame, batch_id: int) -> None:
    names = batch.select("file_name").distinct()
    cands = file_matches(catalog, names).where(is_csv_name(F.col("file_name")))
    best = cands.groupBy(*K).agg(F.min("file_name").alias("file_name"))
    prior = (
        changelog.read_log(spark, f"{out_dir}/resolution", RESOLUTION_SCHEMA)
        .where(F.col("batch_id") < batch_id)
        .groupBy(*K)
        .agg(F.min("file_name").alias("prior"))
    )
    winners = best.join(prior, K, "left").where(F.col("prior").isNull() | (F.col("file_name") <= F.col("prior")))
    winners = winners.select(*K, "file_name")
    changelog.write_batch(winners, batch_id, f"{out_dir}/resolution")
    resolved = spark.read.schema(RESOLUTION_SCHEMA).parquet(f"{out_dir}/resolution/batch_id={batch_id}").withColumn("found", F.lit(True))
    valid = exports.clean_readings(exports.read_load_curves(batch, resolved))
    readings = exports.first_lines(sinks.by_series_year(valid, task_count(batch)), (*K, "file_name", "year", "ts"))
    changelog.write_batch(readings, batch_id, f"{out_dir}/readings", ("measure", "year"))


def stream_ingest_export_files(
    spark: SparkSession, sites: DataFrame, source_dir: str, out_dir: str, glob: str = "*.parquet",
    max_files: int | None = None, available_now: bool = True,
) -> DataFrame:
    """Ingests landed export lines continuously; returns the current readings table."""
    from ..sources.catalog import series_catalog

    catalog = series_catalog(sites).select(*K, "file_id").cache()
    reader = spark.readStream.schema(LINES_SCHEMA).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.parquet(source_dir)
    writer = lines.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/exports").foreachBatch(
        lambda df, bid: _ingest_batch(spark, catalog, out_dir, df, bid)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    changelog.run_available([writer.start()])
    return current_export_readings(spark, out_dir)


def current_export_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Readings of each series' smallest resolved file across all batches."""
    res = changelog.read_log(spark, f"{out_dir}/resolution", RESOLUTION_SCHEMA)
    best = res.groupBy(*K).agg(F.min("file_name").alias("file_name"))
    log = changelog.read_log(spark, f"{out_dir}/readings", READINGS_SCHEMA)
    # The lines of one file may have come in several batches.
    days = log.join(best, [*K, "file_name"]).withColumn("day", F.to_date("ts")).repartition(task_count(log), *K, "day")
    return days.groupBy(*K, "day", "ts").agg(F.min_by("kwh", "line_no").alias("kwh")).drop("day")
