"""Audits across inputs: catalog checks, file-versus-feed reconciliation and
restatements caused by late readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import feed as feed_src
from .energy import K, monthly_energy, monthly_sums


def _location_prefixes(irradiance_lines: DataFrame) -> DataFrame:
    """Every prefix of an irradiance file name that ends just before a '/'."""
    parts = F.split(F.col("file_name"), "/", -1)
    names = irradiance_lines.select("file_name").distinct()
    return names.select(
        F.explode(
            F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
        ).alias("location_id"),
        (F.size(parts) > 1).alias("has_slash"),
    ).where(F.col("has_slash")).select("location_id").distinct()


def catalog_validation(
    sites: DataFrame, resolved: DataFrame, readings: DataFrame, irradiance_lines: DataFrame
) -> DataFrame:
    """One row per issue of the site catalog; ``measure`` is NULL for site issues.

    Series issues: ``no_file`` (no landed file resolves), ``shared_file_id``
    (another catalog series lists the same id).  Site issues: ``no_data`` (no
    file id and no readings), ``no_online_since``, ``no_location`` and
    ``unknown_location`` (no irradiance export under that location).
    """
    no_file = resolved.where(~F.col("found")).select(*K, F.lit("no_file").alias("issue"))
    shared_ids = resolved.groupBy("file_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    shared = resolved.join(shared_ids, "file_id", "left_semi").select(*K, F.lit("shared_file_id").alias("issue"))

    has_file = F.exists(F.map_values("files"), lambda v: v.isNotNull())
    with_data = readings.select("site_id").distinct()
    no_data = (
        sites.where(~F.coalesce(has_file, F.lit(False)))
        .join(with_data, "site_id", "left_anti")
        .select("site_id", F.lit(None).cast("string").alias("measure"), F.lit("no_data").alias("issue"))
    )
    no_online = sites.where(F.col("online_since").isNull()).select(
        "site_id", F.lit(None).cast("string").alias("measure"), F.lit("no_online_since").alias("issue")
    )
    no_loc = sites.where(F.col("location_id").isNull()).select(
        "site_id", F.lit(None).cast("string").alias("measure"), F.lit("no_location").alias("issue")
    )
    unknown = (
        sites.where(F.col("location_id").isNotNull())
        .join(_location_prefixes(irradiance_lines), "location_id", "left_anti")
        .select("site_id", F.lit(None).cast("string").alias("measure"), F.lit("unknown_location").alias("issue"))
    )
    out = no_file
    for part in (shared, no_data, no_online, no_loc, unknown):
        out = out.unionByName(part)
    return out


def reconcile_file_and_feed(file_readings: DataFrame, feed_readings: DataFrame) -> DataFrame:
    """Monthly energy of series present in both the export files and the feed."""
    f = monthly_sums(file_readings).select(*K, "month", F.col("kwh").alias("fk"), F.col("n").alias("fn"))
    r = monthly_sums(feed_readings).select(*K, "month", F.col("kwh").alias("rk"), F.col("n").alias("rn"))
    both = f.select(*K).distinct().join(r.select(*K).distinct(), K)
    j = f.join(r, [*K, "month"], "full").join(both, K, "left_semi")
    file_mwh, feed_mwh = F.col("fk") / 1000, F.col("rk") / 1000
    return j.select(
        *K,
        "month",
        file_mwh.alias("file_mwh"),
        feed_mwh.alias("feed_mwh"),
        F.coalesce("fn", F.lit(0)).cast("bigint").alias("file_rows"),
        F.coalesce("rn", F.lit(0)).cast("bigint").alias("feed_rows"),
        (file_mwh - feed_mwh).alias("diff_mwh"),
    )


def _utc_text(t: dt.datetime) -> str:
    """ISO text with an explicit UTC offset, so the session time zone cannot shift it."""
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t.isoformat(sep=" ") + "Z"


def late_data_restatement(feed: DataFrame, cutoff: dt.datetime, tolerance: float = 1e-9) -> DataFrame:
    """Monthly totals that differ between data received by ``cutoff`` (UTC) and all data.

    One deduplication pass yields both answers: per (series, ts) the winner of all
    usable messages, and the winner of those received by the cutoff (``min_by``
    skips rows whose ordering is NULL), so the feed is shuffled once.
    """
    limit = F.lit(_utc_text(cutoff)).cast("timestamp")
    early = F.col("received_at") <= limit
    both = (
        feed_src.usable(feed)
        .groupBy(*K, "ts")
        .agg(
            F.min_by("kwh", "reading_id").alias("kwh_after"),
            F.min_by("kwh", F.when(early, F.col("reading_id"))).alias("kwh_before"),
            F.count_if(early).alias("n_before"),
        )
    )
    before = monthly_energy(
        both.where(F.col("n_before") > 0).select(*K, "ts", F.col("kwh_before").alias("kwh"))
    ).withColumnRenamed("mwh", "mwh_before")
    after = monthly_energy(both.select(*K, "ts", F.col("kwh_after").alias("kwh"))).withColumnRenamed("mwh", "mwh_after")
    j = before.join(after, [*K, "month"], "full")
    b, a = F.col("mwh_before"), F.col("mwh_after")
    changed = b.isNull() | a.isNull() | (F.abs(b - a) > tolerance)
    return j.where(changed).select(*K, "month", "mwh_before", "mwh_after")
