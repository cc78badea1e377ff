"""Energy of whole buildings: what a building makes, and how much of it is used on site.

A building is every catalog site with the same name.  Its meters can only be compared
where all of them have a reading, so outages of one meter never look like consumption.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import micros_of_day, month_start
from .energy import K

# Injection may exceed production by this many kWh through rounding alone.
TOLERANCE = 1e-9


def _plain_name(name: str) -> Column:
    """A name without regard to case, Unicode form and white space.  Spark has no function for Unicode forms."""

    def plain(names: pd.Series) -> pd.Series:
        return names.map(lambda n: unicodedata.normalize("NFC", unicodedata.normalize("NFC", " ".join(n.split())).casefold()), na_action="ignore")

    return F.pandas_udf(plain, "string")(name)


def building_sites(sites: DataFrame) -> DataFrame:
    """``site_id`` and ``building``, the smallest site id among the sites of the same name.

    A site without a name is a building of its own.
    """
    named = sites.select("site_id", _plain_name("site_name").alias("name")).distinct()
    alone = F.when(F.col("name").isNull(), F.col("site_id"))
    groups = Window.partitionBy("name", alone)
    return named.select("site_id", F.min("site_id").over(groups).alias("building")).distinct()


def common_readings(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """``building``, ``ts``, ``production`` and ``injection`` (kWh) where all series of a building have a reading.

    Buildings need a series of each measure.  Rows are dealt by building and time of the year, so that
    the same moments of several years lie together while one building still spreads over many tasks.
    """
    placed = readings.join(building_sites(sites), "site_id")
    has = [F.count_if(F.col("measure") == m) > 0 for m in ("production", "injection")]
    series = placed.select("building", *K).distinct().groupBy("building").agg(F.count("*").alias("series"), (has[0] & has[1]).alias("both"))
    moment = [F.month("ts").alias("month"), F.dayofmonth("ts").alias("day"), micros_of_day(F.col("ts")).alias("time")]
    dealt = placed.select("building", "measure", "ts", "kwh", *moment).repartition("building", "month", "day", "time")
    sums = [F.sum(F.when(F.col("measure") == m, F.col("kwh"))).alias(m) for m in ("production", "injection")]
    met = dealt.groupBy("building", "month", "day", "time", "ts").agg(F.count("*").alias("present"), *sums)
    return met.join(series.where("both"), "building").where("present = series").drop("present", "series", "both")


def _share_used(production: Column, injection: Column) -> Column:
    return F.when(production > 0, 100 * (production - injection) / production)


def self_consumption(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Per building and month: energy made, fed to the grid and used on site.

    ``excess_slots`` counts the moments when more was fed in than made, which meters that
    are assigned to the wrong measure or building show.
    """
    per = common_readings(readings, sites).groupBy("building", month_start(F.col("ts")).alias("month")).agg(
        F.count("*").alias("slots"),
        (F.sum("production") / 1000).alias("production_mwh"),
        (F.sum("injection") / 1000).alias("injection_mwh"),
        F.count_if(F.col("injection") - F.col("production") > TOLERANCE).alias("excess_slots"),
    )
    made, fed = F.col("production_mwh"), F.col("injection_mwh")
    return per.select(
        "building", "month", "slots", "production_mwh", "injection_mwh", (made - fed).alias("self_consumed_mwh"),
        _share_used(made, fed).alias("self_consumed_pct"), "excess_slots",
    )


def members_annual_report(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Per building and year: production, share used on site and change against the year before.

    The change compares only moments that both years have, so neither partial years nor outages
    distort it; 29 February has no counterpart.
    """
    same_moment = Window.partitionBy("building", "month", "day", "time").orderBy("ts")
    rows = common_readings(readings, sites).withColumn("year", F.year("ts"))
    before = F.lag(F.struct("year", "production")).over(same_moment)
    matched = rows.withColumn("before", before).withColumn("matched", F.coalesce(F.col("before.year") == F.col("year") - 1, F.lit(False)))
    per = matched.groupBy("building", "year").agg(
        F.count("*").alias("slots"),
        (F.sum("production") / 1000).alias("production_mwh"),
        (F.sum("injection") / 1000).alias("injection_mwh"),
        F.count_if("matched").alias("matched_slots"),
        F.sum(F.when(F.col("matched"), F.col("production"))).alias("now"),
        F.sum(F.when(F.col("matched"), F.col("before.production"))).alias("then"),
    )
    return per.select(
        "building", "year", "slots", "production_mwh", "injection_mwh",
        _share_used(F.col("production_mwh"), F.col("injection_mwh")).alias("self_consumed_pct"), "matched_slots",
        F.when(F.col("then") > 0, 100 * (F.col("now") / F.col("then") - 1)).alias("change_pct"),
    )
