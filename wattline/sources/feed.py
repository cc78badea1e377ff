"""The pushed readings feed: validation and the clean one-reading-per-slot table.

The feed repeats messages (re-sends under a new id), sends corrections later, and
delivers the repeated autumn hour twice.  The clean table keeps, of the usable
messages of a series and timestamp, the one with the smallest ``reading_id``:
the first pass of the autumn hour wins and later corrections are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import is_on_quarter_hour
from ..session import task_count

KEY = ["site_id", "measure", "ts"]


def usable(feed: DataFrame) -> DataFrame:
    """Messages with a kWh value that is neither NULL nor NaN (and a complete key)."""
    return feed.where(
        F.col("kwh").isNotNull()
        & ~F.isnan("kwh")
        & F.col("site_id").isNotNull()
        & F.col("measure").isNotNull()
        & F.col("ts").isNotNull()
    )


def unusable(feed: DataFrame) -> DataFrame:
    """The quarantined messages: no kWh value, NaN, or an incomplete key."""
    return feed.where(
        F.col("kwh").isNull()
        | F.isnan("kwh")
        | F.col("site_id").isNull()
        | F.col("measure").isNull()
        | F.col("ts").isNull()
    )


def clean_feed_readings(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One reading per (site_id, measure, ts): the usable message with the smallest id.

    A hash aggregate with map-side combine: re-sent copies collapse before the
    shuffle, and the shuffle is spread over (series, timestamp), so a series
    holding a large share of all messages does not land in one task.  Messages already
    placed by series and the columns ``by``, which follow from ``ts``, stay where they
    are and keep these columns.
    """
    return (
        usable(feed)
        .groupBy(*KEY, *by)
        .agg(F.min_by("kwh", "reading_id").alias("kwh"), F.min("reading_id").alias("reading_id"))
        .select(*KEY, "kwh", "reading_id", *by)
    )


def readings(feed: DataFrame) -> DataFrame:
    """The clean readings without their message id: (site_id, measure, ts, kwh)."""
    return clean_feed_readings(feed).select(*KEY, "kwh")


def readings_by_day(feed: DataFrame) -> DataFrame:
    """The clean readings with their ``day``, all of a series and day in one task.

    What is then grouped by series and day needs no other shuffle.  A day has 96
    quarter hours, however large the series, and the number of tasks follows the
    number of messages, so none has to hold more when the feed grows.
    """
    days = usable(feed).withColumn("day", F.to_date("ts")).repartition(task_count(feed), "site_id", "measure", "day")
    return days.groupBy("site_id", "measure", "day", "ts").agg(F.min_by("kwh", "reading_id").alias("kwh"))


def unknown_sites(feed: DataFrame, sites: DataFrame) -> DataFrame:
    """Site ids of the feed that the catalog does not list, with their message counts."""
    return (
        feed.groupBy("site_id")
        .agg(F.count(F.lit(1)).alias("messages"))
        .join(sites.select("site_id"), "site_id", "left_anti")
    )


def feed_validation_report(feed: DataFrame, sites: DataFrame) -> DataFrame:
    """Per feed series: total, invalid, duplicate, kept and off-grid message counts.

    ``duplicates`` are usable messages beaten by a smaller id at the same
    timestamp; ``off_grid`` counts kept readings that are not on a whole quarter
    hour; ``known_site`` tells whether the catalog lists the site.
    """
    ok = F.col("kwh").isNotNull() & ~F.isnan("kwh")
    per_ts = feed.groupBy("site_id", "measure", "ts").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~ok | F.col("ts").isNull()).alias("invalid"),
        F.count_if(ok & F.col("ts").isNotNull()).alias("valid"),
    )
    per_ts = per_ts.withColumn("kept", F.when(F.col("valid") > 0, F.lit(1)).otherwise(F.lit(0)))
    report = per_ts.groupBy("site_id", "measure").agg(
        F.sum("total").alias("total"),
        F.sum("invalid").alias("invalid"),
        F.sum(F.col("valid") - F.col("kept")).alias("duplicates"),
        F.sum("kept").alias("kept"),
        F.sum(F.when((F.col("kept") == 1) & ~is_on_quarter_hour(F.col("ts")), 1).otherwise(0)).alias("off_grid"),
    )
    known = sites.select("site_id", F.lit(True).alias("known_site")).distinct()
    return (
        report.join(known, "site_id", "left")
        .select(
            "site_id",
            "measure",
            F.col("total").cast("bigint").alias("total"),
            F.col("invalid").cast("bigint").alias("invalid"),
            F.col("duplicates").cast("bigint").alias("duplicates"),
            F.col("kept").cast("bigint").alias("kept"),
            F.col("off_grid").cast("bigint").alias("off_grid"),
            F.coalesce("known_site", F.lit(False)).alias("known_site"),
        )
    )
