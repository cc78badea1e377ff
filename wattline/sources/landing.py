"""Landed files as tables of lines: ``file_name``, ``line_no`` (from 1) and ``line``.

Meter and irradiance exports are read whole, one file a row, because a line's number
depends on all lines before it; a file holds one series or one location, so it is small
however many files there are.  Files that are valid UTF-8 are read as such, others as
Latin-1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _lines(files: DataFrame, name_parts: int) -> DataFrame:
    """Lines of each file, named by the last ``name_parts`` parts of its path.

    A byte order mark is no part of the first line, and the line feed that ends a file starts no
    further line; carriage returns stay.  An empty file has no lines.
    """
    raw = F.col("content").cast("string")
    text = F.when(F.is_valid_utf8(raw), raw).otherwise(F.decode("content", "ISO-8859-1"))
    named = files.select(F.substring_index("path", "/", -name_parts).alias("file_name"), text.alias("text")).where("text <> ''")
    whole = F.when(F.endswith("text", F.lit("\n")), F.expr("substring(text, 1, char_length(text) - 1)")).otherwise(F.col("text"))
    rows = named.select("file_name", F.posexplode(F.split(whole, "\n", -1)).alias("before", "line"))
    line = F.when(F.col("before") == 0, F.regexp_replace("line", "^\ufeff", "")).otherwise(F.col("line"))
    return rows.select("file_name", (F.col("before") + 1).cast("long").alias("line_no"), line.alias("line"))


def export_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all files that lie directly in a folder of meter exports."""
    return _lines(spark.read.format("binaryFile").load(folder), 1)


def irradiance_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all irradiance exports in a folder that has one folder for each location."""
    return _lines(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder), 2)
