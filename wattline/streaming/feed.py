"""Streaming versions of the feed jobs: clean readings, monthly energy, completeness.

The feed is read as a file stream of Parquet messages, in any order and months late.
No query keeps state.  Each batch logs its own winners, the usable messages with the
smallest ``reading_id`` of a series and timestamp, and readers choose the smallest
again among the batches.  Monthly energy and completeness come from day states: a
batch computes those of the months it touched anew, from the log.

Progress is checkpointed, and a batch that runs again replaces what it wrote (see
:mod:`wattline.streaming.changelog`), so a restart neither loses nor doubles readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import month_start
from ..operators import energy, quality
from ..operators.days import day_states, monthly_sums
from ..session import TASK_ROWS, task_count
from ..sources import feed as feed_src
from . import changelog

K = ["site_id", "measure"]

# Version of the layout of logs and checkpoints.  Their folders carry it, so a
# change of the logic starts afresh instead of from incompatible ones.
STATE_VERSION = 3

FEED_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("measure", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("kwh", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("measure", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("kwh", T.DoubleType()),
        T.StructField("reading_id", T.LongType()),
    ]
)
# Winners also carry their month, the folder that later batches look them up in.
WINNERS_SCHEMA = T.StructType([*CLEAN_SCHEMA, T.StructField("month", T.DateType())])
DAYS_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("measure", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("phase", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("kwh", T.DoubleType()),
        T.StructField("first_ts", T.TimestampNTZType()),
        T.StructField("last_ts", T.TimestampNTZType()),
        T.StructField("filled_am", T.LongType()),
        T.StructField("filled_pm", T.LongType()),
    ]
)


def feed_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """The readings feed as a stream of Parquet files under ``source_dir`` matching ``glob``."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _log_batches(stream: DataFrame, out_dir: str, with_days: bool, available_now: bool):
    """Starts the one query of a feed job: it logs quarantine, winners and, if asked, day states."""
    spark = stream.sparkSession

    def log(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(feed_src.unusable(batch), batch_id, f"{out_dir}/quarantine")
        won = feed_src.clean_feed_readings(_by_month(batch), ("month", "part")).drop("part")
        changelog.write_batch(won, batch_id, f"{out_dir}/winners", ("month",))
        if with_days:
            log = changelog.read_log(spark, f"{out_dir}/winners", WINNERS_SCHEMA)
            mine = log.where(F.col("batch_id") == batch_id).select("month").distinct()
            months = [r.month for r in mine.collect()]  # bounded by the calendar
            days = day_states(_winners(log.where(F.col("month").isin(months) if months else F.lit(False))))
            changelog.write_batch(days.select(*DAYS_SCHEMA.fieldNames()), batch_id, f"{out_dir}/days")

    writer = stream.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/feed").foreachBatch(log)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _by_month(messages: DataFrame) -> DataFrame:
    """Usable messages with their month; a large month is split by series and day over several tasks."""
    rows = feed_src.usable(messages).withColumn("month", month_start(F.col("ts")))
    largest = rows.groupBy("month").count().agg(F.max("count")).first()[0] or 0
    part = F.pmod(F.hash(*K, F.to_date("ts")), F.lit(largest // TASK_ROWS + 1))
    return rows.withColumn("part", part).repartition(task_count(messages), "month", "part")


def _winners(log: DataFrame) -> DataFrame:
    """The winner of each series and timestamp among those that batches logged, with its ``day``."""
    days = log.withColumn("day", F.to_date("ts")).repartition(task_count(log), *K, "day")
    return days.groupBy(*K, "day", "ts").agg(F.min_by("kwh", "reading_id").alias("kwh"), F.min("reading_id").alias("reading_id"))


def start_clean_feed(stream: DataFrame, out_dir: str, available_now: bool = True):
    """Starts the query of the clean feed, which logs winners and unusable messages."""
    return _log_batches(stream, out_dir, False, available_now)


def start_feed_days(stream: DataFrame, out_dir: str, available_now: bool = True):
    """Starts the query that keeps day states current, for monthly energy and completeness."""
    return _log_batches(stream, out_dir, True, available_now)


def clean_feed_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current clean readings: one row per (series, ts) with the winning message."""
    return _winners(changelog.read_log(spark, f"{out_dir}/winners", WINNERS_SCHEMA)).select(*CLEAN_SCHEMA.fieldNames())


def feed_days_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current day states."""
    return changelog.current(spark, f"{out_dir}/days", DAYS_SCHEMA, [*K, "day", "phase"])


def stream_clean_feed_readings(spark: SparkSession, source_dir: str, out_dir: str, glob: str = "*.parquet",
                               max_files: int | None = None) -> DataFrame:
    """Cleans the feed continuously (here: everything available now) and returns the current table."""
    changelog.run_available([start_clean_feed(feed_stream(spark, source_dir, glob, max_files), out_dir)])
    return clean_feed_table(spark, out_dir)


def stream_feed_monthly_energy(spark: SparkSession, source_dir: str, out_dir: str, glob: str = "*.parquet",
                               max_files: int | None = None) -> DataFrame:
    """Keeps the feed's day states current while messages stream in; returns monthly MWh."""
    changelog.run_available([start_feed_days(feed_stream(spark, source_dir, glob, max_files), out_dir)])
    return energy.monthly_from_sums(monthly_sums(feed_days_table(spark, out_dir)))


def stream_feed_completeness(spark: SparkSession, source_dir: str, out_dir: str, glob: str = "*.parquet",
                             max_files: int | None = None) -> DataFrame:
    """Keeps the feed's day states current while messages stream in; returns completeness per series."""
    changelog.run_available([start_feed_days(feed_stream(spark, source_dir, glob, max_files), out_dir)])
    return quality.completeness(feed_days_table(spark, out_dir))
