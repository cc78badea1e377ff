"""Loading the input tables of a data folder.

A data folder holds one Parquet data set per table: ``meter_sites``,
``meter_export_lines``, ``meter_readings`` and ``irradiance_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("meter_sites", "meter_export_lines", "meter_readings", "irradiance_lines")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_source(data_dir: str, name: str) -> str:
    """The table's path as a pattern, which a stream reads alike whether it is one file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_sites")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_export_lines")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


def irradiance_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "irradiance_lines")
