"""Hourly irradiance exports: header search, value column, parsing and clipping.

Each file has a free-text preamble, a header line starting ``time,``, hourly
data lines ``yyyyMMdd:HHmm,...`` and a legend.  The irradiance column is the
first header name starting ``G(``; its position differs between files.  The
header of each file is found with one aggregate over the lines (one row per
file) and joined back, so the per-line work stays a column expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import IRRADIANCE_DATA_PREFIX, parse_decimal, parse_irradiance_time, strip


def _location(name) -> F.Column:
    return F.substring_index(name, "/", 1)


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: the header line number and the 0-based position of its ``G(`` column."""
    s = strip(F.col("line"))
    first = lines.where(s.startswith("time,")).groupBy("file_name").agg(
        F.min_by("line", "line_no").alias("header"), F.min("line_no").alias("header_no")
    )
    names = F.split(F.col("header"), ",", -1)
    positions = F.filter(
        F.transform(names, lambda x, i: F.when(strip(x).startswith("G("), i)), lambda i: i.isNotNull()
    )
    return first.select("file_name", "header_no", F.get(positions, 0).alias("value_pos"))


def files_without_header(lines: DataFrame) -> DataFrame:
    """Files with no ``time,`` header or no ``G(`` column, and which of the two is missing."""
    files = lines.select("file_name").distinct()
    h = file_headers(lines)
    return files.join(h, "file_name", "left").where(F.col("value_pos").isNull()).select(
        "file_name",
        _location(F.col("file_name")).alias("location_id"),
        F.when(F.col("header_no").isNull(), F.lit("no_header")).otherwise(F.lit("no_irradiance_column")).alias(
            "problem"
        ),
    )


def read_irradiance(lines: DataFrame) -> DataFrame:
    """Data lines after each file's header, with the time and the irradiance field as text."""
    h = file_headers(lines).where(F.col("value_pos").isNotNull())
    data = lines.where(strip(F.col("line")).rlike(IRRADIANCE_DATA_PREFIX))
    j = data.join(h, "file_name").where(F.col("line_no") > F.col("header_no"))
    fields = F.split(F.col("line"), ",", -1)
    return j.select(
        _location(F.col("file_name")).alias("location_id"),
        "file_name",
        "line_no",
        strip(F.get(fields, 0)).alias("time_raw"),
        F.get(fields, F.col("value_pos")).alias("value_raw"),
    )


def clean_irradiance(raw: DataFrame) -> DataFrame:
    """Hourly W/m² and kWh/m²: unreal times dropped, bad values NULL, negatives 0.

    No deduplication: a repeated data line stays and counts again downstream.
    """
    ts = parse_irradiance_time(F.col("time_raw"))
    v = parse_decimal(strip(F.col("value_raw")))
    w = F.when(v < 0, F.lit(0.0)).otherwise(v)
    return (
        raw.select("location_id", "file_name", "line_no", ts.alias("ts"), w.alias("irr_wm2"))
        .where(F.col("ts").isNotNull())
        .withColumn("kwh_m2", F.col("irr_wm2") / 1000)
    )


def hourly_irradiance(lines: DataFrame) -> DataFrame:
    return clean_irradiance(read_irradiance(lines))
