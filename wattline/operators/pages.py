"""Tables behind the page of each site: its key figures, and every value of its charts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import measure_label, month_label
from . import energy, profiles, quality
from .days import day_states, monthly_sums
from .energy import K

MEASURES = ("injection", "production")


def installation_page_rows(readings: DataFrame, sites: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per catalog site: days online and, per measure, grade, percent present, first and last month.

    A series without readings has grade ``n/d`` and no other figures.
    """
    comp = quality.completeness(readings)
    figures = {
        "grade": quality.grade(F.col("pct_missing")),
        "pct_present": F.bround(100 - F.col("pct_missing"), 1),
        "first_month": F.date_format("start_date", "yyyy-MM"),
        "last_month": F.date_format("end_date", "yyyy-MM"),
    }
    cells = [F.max(F.when(F.col("measure") == m, value)).alias(f"{m}_{name}") for m in MEASURES for name, value in figures.items()]
    per_site = comp.groupBy("site_id").agg(*cells)
    columns = [F.coalesce(c, F.lit("n/d")).alias(c) if c.endswith("_grade") else F.col(c) for c in per_site.columns[1:]]
    online = F.datediff(F.lit(as_of), F.col("online_since")).alias("days_online")
    return sites.join(per_site, "site_id", "left").select("site_id", "site_name", "online_since", online, *columns)


def site_chart_data(readings: DataFrame, sites: DataFrame, as_of: dt.date) -> DataFrame:
    """Every value drawn on the sites' pages, a row each, with the chart's title and month labels.

    ``chart`` is ``monthly`` (a line per year), ``typical_day`` (a line per season) or ``heatmap`` (a line
    per hour).  Missing values stay null.  A series whose site the catalog lacks is titled by its id.
    """
    sums = monthly_sums(day_states(readings))
    monthly = energy.year_overlay(energy.monthly_from_sums(sums)).select(
        *K, F.lit("monthly").alias("chart"), F.col("year").cast("string").alias("line"), F.col("month_of_year").alias("x"),
        month_label(F.col("month_of_year")).alias("x_label"), F.col("mwh").alias("value"), F.lit(None).cast("int").alias("year"),
    )
    none = F.lit(None).cast("string").alias("x_label")
    typical = profiles.typical_day(readings).select(
        *K, F.lit("typical_day").alias("chart"), F.col("season").alias("line"), F.col("slot").cast("int").alias("x"), none,
        F.col("kw").alias("value"), F.lit(None).cast("int").alias("year"),
    )
    cells = profiles.heatmap(readings, as_of).select(
        *K, F.lit("heatmap").alias("chart"), F.format_string("%02dh", "hour").alias("line"), F.col("day_of_year").alias("x"), none,
        F.col("kwh").alias("value"), "year",
    )
    names = sites.groupBy("site_id").agg(F.min("site_name").alias("site_name"))
    rows = monthly.unionByName(typical).unionByName(cells).join(names, "site_id", "left")
    name, label = F.coalesce("site_name", "site_id"), measure_label(F.col("measure"))
    title = (
        F.when(F.col("chart") == "monthly", F.concat(name, F.lit(" — "), label, F.lit(" mensuelle (MWh)")))
        .when(F.col("chart") == "typical_day", F.concat(name, F.lit(" — Profil journalier typique par saison")))
        .otherwise(F.concat(name, F.lit(" — Carte thermique "), label, F.lit(" "), F.col("year").cast("string"), F.lit(" (kWh / 15 min)")))
    )
    return rows.select(*K, "chart", "line", "x", "x_label", "value", title.alias("title"))


def site_documents(chart_rows: DataFrame) -> DataFrame:
    """One row per site for its page: ``site_id`` and ``charts``, each with title, colour scale and points.

    Only heatmaps have a ``scale``.  A site's charts hold at most its years times 12, 384 and 24 times 366 points.
    """
    cells = chart_rows.where("chart = 'heatmap'").select(*K, F.col("value").alias("kwh"))
    scales = profiles.heatmap_scale(cells).select(*K, F.lit("heatmap").alias("chart"), "scale")
    points = F.sort_array(F.collect_list(F.struct("line", "x", "x_label", "value"))).alias("points")
    charts = chart_rows.groupBy(*K, "chart", "title").agg(points).join(scales, [*K, "chart"], "left")
    return charts.groupBy("site_id").agg(F.sort_array(F.collect_list(F.struct("measure", "chart", "title", "scale", "points"))).alias("charts"))
