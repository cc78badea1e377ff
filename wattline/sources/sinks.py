"""Writing stored tables.

Every output is overwritten as a whole, so a job rerun after a stop leaves the
same table as an uninterrupted run.  Readings are laid out by ``measure`` and
``year`` with each series' rows of a year in one file, sorted by time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def by_series_year(df: DataFrame, *tasks: int) -> DataFrame:
    """Rows with their ``year``, all of a series and year in one task, as :func:`write_readings` needs them.

    One series-year has at most ~35k quarter hours, and a large series still spreads its
    years over many tasks.  ``tasks`` is their number, else Spark's own.
    """
    return df.withColumn("year", F.year("ts")).repartition(*tasks, "measure", "year", "site_id")


def write_readings(df: DataFrame, path: str) -> None:
    """Readings partitioned by measure and year, sorted by series and time within files.

    Those that have a ``year`` come from :func:`by_series_year` and stay in their tasks.
    """
    placed = df if "year" in df.columns else by_series_year(df)
    out = placed.sortWithinPartitions("measure", "year", "site_id", "ts")
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("measure", "year").parquet(path)


# Columns that stored readings may have; the schema is given, so that an empty table can be read too.
READINGS_SCHEMA = "site_id string, measure string, ts timestamp_ntz, kwh double, reading_id bigint, source string, year int"


def read_readings(spark: SparkSession, path: str, columns: Sequence[str] = ("site_id", "measure", "ts", "kwh")) -> DataFrame:
    return spark.read.schema(READINGS_SCHEMA).parquet(path).select(*columns)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a whole table was written to ``path``: its writer leaves a mark at the end."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def write_json(df: DataFrame, path: str) -> None:
    """One JSON record per row (e.g. the nested completeness report)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").json(path)


# Schema of the stored completeness report (one JSON record per series).
COMPLETENESS_REPORT_SCHEMA = (
    "site_id string, measure string, start_date date, end_date date, expected bigint, present bigint, "
    "missing bigint, pct_missing double, heatmap_year int, gaps array<struct<start:date,end:date,days:double>>"
)


def read_completeness_report(spark: SparkSession, path: str) -> DataFrame:
    """Reads a stored completeness report with its explicit schema (no inference)."""
    return spark.read.schema(COMPLETENESS_REPORT_SCHEMA).json(path)
