"""Golden figures: completeness published for real meters, rebuilt on synthetic grids.

Each grid runs every quarter hour from the start date to 2026-06-23 23:45 in
Swiss wall-clock time, without the hour the clock skips each spring, and, for
two series, without two outages (2019-08-01..2020-03-31, 2020-07-01..2020-08-31).
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattline.operators import quality


def _last_sunday_of_march(year):
    d = dt.date(year, 3, 31)
    return d - dt.timedelta(days=(d.weekday() + 1) % 7)


SERIES = [
    # site, measure, start, outages, expected, missing, pct_missing, grade
    ("a", "injection", dt.date(2017, 6, 24), False, 315552, 36, 0.01, "good"),
    ("b", "injection", dt.date(2017, 11, 29), False, 300384, 36, 0.01, "good"),
    ("c", "injection", dt.date(2018, 1, 11), False, 296256, 36, 0.01, "good"),
    ("c", "production", dt.date(2018, 2, 5), True, 293856, 29408, 10.01, "warn"),
    ("d", "production", dt.date(2018, 1, 31), True, 294336, 29408, 9.99, "warn"),
    ("f", "production", dt.date(2022, 6, 24), False, 140256, 16, 0.01, "good"),
]
OUTAGES = [(dt.date(2019, 8, 1), dt.date(2020, 3, 31)), (dt.date(2020, 7, 1), dt.date(2020, 8, 31))]


@pytest.fixture(scope="module")
def grids(spark):
    rows = [(s, m, dt.datetime.combine(start, dt.time()), outages) for s, m, start, outages, *_ in SERIES]
    base = spark.createDataFrame(rows, "site_id string, measure string, start timestamp_ntz, outages boolean")
    ts = F.explode(F.sequence("start", F.lit(dt.datetime(2026, 6, 23, 23, 45)).cast("timestamp_ntz"),
                              F.expr("INTERVAL 15 MINUTES"))).alias("ts")
    grid = base.select("site_id", "measure", "outages", ts)
    skipped = F.lit(False)
    for year in range(2017, 2027):
        day = _last_sunday_of_march(year)
        skipped = skipped | ((F.to_date("ts") == F.lit(day)) & (F.hour("ts") == 2))
    out = F.lit(False)
    for a, b in OUTAGES:
        out = out | F.to_date("ts").between(F.lit(a), F.lit(b))
    keep = ~skipped & ~(F.col("outages") & out)
    return grid.where(keep).select("site_id", "measure", "ts", F.lit(0.25).alias("kwh")).cache()


def test_published_completeness(spark, grids):
    comp = {(r.site_id, r.measure): r for r in quality.completeness(grids).collect()}
    cat = spark.createDataFrame([], "site_id string, measure string")
    grades = {(r.site_id, r.measure): r.grade for r in quality.completeness_grade(quality.completeness(grids), cat).collect()}
    for site, measure, _, _, expected, missing, pct, grade in SERIES:
        c = comp[(site, measure)]
        assert (c.expected, c.missing, c.pct_missing) == (expected, missing, pct), (site, measure)
        assert grades[(site, measure)] == grade


def test_published_gaps(spark, grids):
    gaps = sorted((r.site_id, r.measure, r.gap_start, r.gap_end, r.days) for r in quality.detect_gaps(grids).collect())
    want = []
    for site, measure in (("c", "production"), ("d", "production")):
        want += [(site, measure, dt.date(2019, 8, 1), dt.date(2020, 3, 31), 244.0),
                 (site, measure, dt.date(2020, 7, 1), dt.date(2020, 8, 31), 62.0)]
    assert gaps == sorted(want)
