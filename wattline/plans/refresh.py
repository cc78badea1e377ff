"""Stored readings and aggregates brought up to date with messages that came later.

Readings and day states are stored by month, per-series tables by a hash of the
series.  New messages say which months can change; those months alone are cleaned
again, and only where a message wins a place is a month written.  Then the tables of
the series concerned are computed again, from the stored day states and readings.

Nothing is read from a folder that is being replaced, and everything follows from the
messages, so a run that was stopped at any point is mended by running it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import month_start
from ..operators import energy, profiles, quality
from ..operators.days import day_states, monthly_sums
from ..operators.energy import K
from ..sources import sinks
from ..sources.feed import usable

# Folders over which the series of each table are spread.
PARTS = 32
SERIES_TABLES = ("monthly", "annual", "typical_day", "heatmap", "completeness_report")


def _part() -> Column:
    return F.pmod(F.xxhash64(*K), F.lit(PARTS)).cast("int")


def _replace(table: DataFrame, path: str, by: str) -> None:
    """Writes ``table`` in place of the stored rows with the same values of ``by``; others stay.

    A month or part of a large fleet is spread over many tasks by site.
    """
    table.repartition(by, "site_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def _clean(messages: DataFrame) -> DataFrame:
    """One reading per series and timestamp, of the smallest id, with its arrival, part and month."""
    days = usable(messages).withColumn("day", F.to_date("ts")).repartition(*K, "day")
    won = days.groupBy(*K, "day", "ts").agg(F.min_by(F.struct("kwh", "received_at"), "reading_id").alias("won"))
    return won.select(*K, "day", "ts", "won.kwh", "won.received_at", _part().alias("part"), month_start(F.col("day")).alias("month"))


def _store(spark: SparkSession, readings: DataFrame, parts: list[int] | None, out_dir: str, as_of: dt.date) -> None:
    """Stores whole months of readings and their day states, then the tables of the series in ``parts`` (None: all)."""
    _replace(readings.drop("day", "received_at"), f"{out_dir}/readings", "month")
    _replace(day_states(readings).withColumn("month", month_start(F.col("day"))), f"{out_dir}/days", "month")

    def stored(name: str, schema: DataFrame) -> DataFrame:
        rows = spark.read.schema(schema.schema).parquet(f"{out_dir}/{name}").withColumn("part", _part())
        return rows if parts is None else rows.where(F.col("part").isin(parts))

    days = stored("days", day_states(readings)).drop("part")
    kept = stored("readings", readings.select(*K, "ts", "kwh", "part")).drop("part")
    sums = monthly_sums(days)
    years = profiles.heatmap_year_from_monthly(sums, as_of)
    made = (
        energy.monthly_from_sums(sums), energy.annual_from_monthly(sums), profiles.typical_day(kept),
        profiles.heatmap(kept, as_of), quality.completeness_report(days, years),
    )
    for name, table in zip(SERIES_TABLES, made, strict=True):
        _replace(table.withColumn("part", _part()), f"{out_dir}/{name}", "part")


def build(spark: SparkSession, feed: DataFrame, out_dir: str, as_of: dt.date) -> None:
    """Stores readings and tables of all messages of ``feed``."""
    _store(spark, _clean(feed), None, out_dir, as_of)
    spark.range(1).write.mode("overwrite").parquet(f"{out_dir}/built")


def refresh(spark: SparkSession, feed: DataFrame, out_dir: str, cutoff: dt.datetime, as_of: dt.date) -> DataFrame:
    """Adds the messages received after ``cutoff`` to what is stored in ``out_dir``.

    Without a stored build, one of the messages up to ``cutoff`` is made first.  Returns a
    row per series and month that got new readings: ``new_readings``, ``readings`` and
    ``mwh`` of the whole month.  Copies and later corrections change no month.
    """
    if not sinks.is_stored(spark, f"{out_dir}/built"):
        build(spark, feed.where(F.col("received_at") <= F.lit(cutoff)), out_dir, as_of)
    is_new = F.col("received_at") > F.lit(cutoff)
    month = month_start(F.col("ts"))
    # Lists of months and of parts are bounded by the calendar and by PARTS.
    candidates = [r.month for r in usable(feed).where(is_new).select(month.alias("month")).distinct().collect()]
    again = _clean(feed.where(month.isin(candidates)) if candidates else feed.limit(0))
    again.write.mode("overwrite").parquet(f"{out_dir}/cleaned_again")
    again = spark.read.schema(again.schema).parquet(f"{out_dir}/cleaned_again")

    changes = again.groupBy(*K, "month").agg(
        F.count_if(is_new).alias("new_readings"), F.count(F.lit(1)).alias("readings"), (F.sum("kwh") / 1000).alias("mwh")
    ).where("new_readings > 0")
    changes.write.mode("overwrite").parquet(f"{out_dir}/changes")
    changes = spark.read.schema(changes.schema).parquet(f"{out_dir}/changes")
    months = [r.month for r in changes.select("month").distinct().collect()]
    parts = [r.part for r in changes.select(_part().alias("part")).distinct().collect()]
    if months:
        _store(spark, again.where(F.col("month").isin(months)), parts, out_dir, as_of)
    return changes


def read_series_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One of ``SERIES_TABLES`` as stored."""
    return spark.read.parquet(f"{out_dir}/{name}").drop("part")
