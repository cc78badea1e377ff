"""Data quality of a series: completeness, long gaps, missing slots and grades.

The slot grid of a series starts at its first reading and steps by 15 minutes
up to its last one; a slot is filled when a reading has exactly its timestamp.
Everything comes from day states (:mod:`wattline.operators.days`), never from a
generated grid; each function takes clean readings or their day states.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import SLOT_MICROS, SLOTS_PER_DAY, micros_between, month_start, plus_slots
from ..functions.spine import months_spine
from .days import day_states, monthly_sums, series_bounds, unfilled_runs
from .energy import K
from .profiles import heatmap_year_from_monthly

# Two days of quarter hours: shorter runs of missing readings are not reported.
LONG_GAP_SLOTS = 2 * SLOTS_PER_DAY
# Grade limits on percent missing: below the first is good, below the second warn.
GOOD_BELOW, WARN_BELOW = 2.0, 15.0


def completeness(readings: DataFrame) -> DataFrame:
    """Expected, present and missing quarter hours per series, and percent missing.

    ``missing`` is negative when off-grid readings push ``present`` up; the
    skipped spring hour counts four missing slots, the repeated autumn hour once.
    """
    missing = F.col("expected") - F.col("present")
    return series_bounds(day_states(readings)).select(
        *K,
        F.to_date("first_ts").alias("start_date"),
        F.to_date("last_ts").alias("end_date"),
        "expected",
        F.col("present").cast("bigint").alias("present"),
        missing.cast("bigint").alias("missing"),
        F.bround(missing * 100.0 / F.col("expected"), 2).alias("pct_missing"),
    )


def detect_gaps(readings: DataFrame, min_slots: int = LONG_GAP_SLOTS) -> DataFrame:
    """Runs of at least ``min_slots`` consecutive unfilled slots (default two days).

    ``gap_start``/``gap_end`` are the dates of the first and last unfilled slot;
    ``days`` = slots / 96 rounded half to even at one decimal.
    """
    runs = unfilled_runs(day_states(readings)).where(F.col("slots") >= min_slots)
    return runs.select(
        *K,
        F.to_date(plus_slots(F.col("first_ts"), F.col("idx_from"))).alias("gap_start"),
        F.to_date(plus_slots(F.col("first_ts"), F.col("idx_to"))).alias("gap_end"),
        F.col("slots").cast("bigint").alias("slots"),
        F.bround(F.col("slots") / SLOTS_PER_DAY, 1).alias("days"),
    )


def rank_gaps(gaps: DataFrame) -> DataFrame:
    """Ranks each series' gaps: longest rounded ``days`` first, ties by earlier start."""
    w = Window.partitionBy(*K).orderBy(F.col("days").desc(), F.col("gap_start").asc())
    return gaps.withColumn("gap_rank", F.row_number().over(w).cast("int"))


# Missing timestamps generated at once: a long outage is expanded in pieces of 32
# days, so no single generated array grows with the outage's length.
_EXPAND_BLOCK = 32 * SLOTS_PER_DAY


def missing_slots(readings: DataFrame) -> DataFrame:
    """Every unfilled slot timestamp of each series between its first and last reading."""
    runs = unfilled_runs(day_states(readings))
    starts = runs.select(
        *K, "first_ts", "idx_to", F.explode(F.sequence("idx_from", "idx_to", F.lit(_EXPAND_BLOCK))).alias("b")
    )
    idx = starts.select(
        *K,
        "first_ts",
        F.explode(F.sequence("b", F.least(F.col("b") + (_EXPAND_BLOCK - 1), F.col("idx_to")))).alias("i"),
    )
    return idx.select(*K, plus_slots(F.col("first_ts"), F.col("i")).alias("ts"))


def gap_lists(ranked: DataFrame) -> DataFrame:
    """Per series with gaps: array of (start, end, days) ordered by rank."""
    return ranked.groupBy(*K).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("gap_rank", "gap_start", "gap_end", "days"))),
            lambda g: F.struct(g["gap_start"].alias("start"), g["gap_end"].alias("end"), g["days"].alias("days")),
        ).alias("gaps")
    )


GAPS_TYPE = "array<struct<start:date,end:date,days:double>>"


def completeness_report(readings: DataFrame, years: DataFrame) -> DataFrame:
    """One record per series: completeness counts, heatmap year and its long gaps.

    ``years`` is the heatmap year per series.  ``gaps`` is ordered longest first
    and is an empty array, never NULL, when the series has none.
    """
    days = day_states(readings)
    comp = completeness(days)
    lists = gap_lists(rank_gaps(detect_gaps(days)))
    return (
        comp.join(years.select(*K, F.col("year").alias("heatmap_year")), K, "left")
        .join(lists, K, "left")
        .select(
            *comp.columns,
            "heatmap_year",
            F.coalesce(F.col("gaps"), F.array().cast(GAPS_TYPE)).alias("gaps"),
        )
    )


def grade(pct_missing):
    """Display grade of a percent-missing figure: good, warn, bad, or n/d without data."""
    return (
        F.when(pct_missing.isNull(), F.lit("n/d"))
        .when(pct_missing < GOOD_BELOW, F.lit("good"))
        .when(pct_missing < WARN_BELOW, F.lit("warn"))
        .otherwise(F.lit("bad"))
    )


def completeness_grade(comp: DataFrame, catalog_series: DataFrame) -> DataFrame:
    """Grades the union of catalog series and series with readings.

    ``comp`` is :func:`completeness`; ``catalog_series`` holds (site_id, measure).
    """
    keys = catalog_series.select(*K).unionByName(comp.select(*K)).distinct()
    g = keys.join(comp.select(*K, "pct_missing"), K, "left")
    return g.select(
        *K,
        "pct_missing",
        F.bround(100 - F.col("pct_missing"), 1).alias("pct_present"),
        grade(F.col("pct_missing")).alias("grade"),
    )


def series_summary(readings: DataFrame, as_of: dt.date) -> DataFrame:
    """One line per series: months spanned, total MWh, heatmap year, % present, long gaps."""
    days = day_states(readings)
    sums = monthly_sums(days)
    per = sums.groupBy(*K).agg(
        F.min("month").alias("m0"), F.max("month").alias("m1"), (F.sum("kwh") / 1000).alias("total_mwh")
    )
    years = heatmap_year_from_monthly(sums, as_of)
    comp = completeness(days)
    gaps = detect_gaps(days).groupBy(*K).agg(F.count(F.lit(1)).alias("gaps"))
    return (
        per.join(years, K)
        .join(comp.select(*K, "pct_missing"), K)
        .join(gaps, K, "left")
        .select(
            *K,
            (F.months_between("m1", "m0").cast("int") + 1).alias("months"),
            "total_mwh",
            F.col("year").alias("heatmap_year"),
            (100 - F.col("pct_missing")).alias("pct_present"),
            F.coalesce(F.col("gaps"), F.lit(0)).cast("int").alias("gaps"),
        )
    )


def monthly_completeness(readings: DataFrame) -> DataFrame:
    """Completeness per series and calendar month of its span.

    ``expected`` counts the slots of the series' grid (anchored at its first
    reading) that fall in the month, ``present`` the readings in the month; the
    months of a series add up exactly to its :func:`completeness` figures, so a
    meter whose data degraded shows when it happened.
    """
    days = day_states(readings)
    b = series_bounds(days)
    counts = monthly_sums(days).select(*K, "month", F.col("n").alias("present"))
    months = months_spine(
        b.select(*K, "first_ts", "expected", month_start(F.col("first_ts")).alias("m0"),
                 month_start(F.col("last_ts")).alias("m1")),
        [*K, "first_ts", "expected"], "m0", "m1",
    )

    def slots_before(t):
        # grid slots strictly before wall-clock instant ``t``, clamped to the grid
        n = F.ceil(micros_between(F.col("first_ts"), t) / SLOT_MICROS)
        return F.least(F.greatest(n, F.lit(0)), F.col("expected"))

    start = F.col("month").cast("timestamp_ntz")
    end = F.add_months(F.col("month"), 1).cast("timestamp_ntz")
    expected = (slots_before(end) - slots_before(start)).cast("bigint")
    j = months.join(counts, [*K, "month"], "left").select(
        *K, "month", expected.alias("expected"), F.coalesce("present", F.lit(0)).cast("bigint").alias("present")
    )
    missing = F.col("expected") - F.col("present")
    return j.select(
        *K, "month", "expected", "present", missing.alias("missing"),
        F.when(F.col("expected") > 0, F.bround(missing * 100.0 / F.col("expected"), 2)).alias("pct_missing"),
    )
