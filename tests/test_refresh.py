"""A refresh leaves the tables that a full build would, and rewrites only months with new readings."""

import datetime as dt

import pytest

from wattline.operators import quality
from wattline.plans import refresh

from .frames import _close, _norm, _sort_key

AS_OF = dt.date(2026, 7, 1)
CUTOFF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
SCHEMA = "reading_id long, site_id string, measure string, ts timestamp_ntz, kwh double, received_at timestamp"


def message(i, site, ts, kwh, late):
    return (i, site, "production", ts, kwh, CUTOFF + dt.timedelta(hours=1 if late else -1))


@pytest.fixture(scope="module")
def feed(spark):
    """Made-up messages of two sites over four months; a late one, a late copy, a late correction and a late null."""
    rows, i = [], 10
    for site in ("a", "b"):
        for day in range(0, 120, 3):
            for quarter in (0, 40, 95):
                rows.append(message(i := i + 1, site, dt.datetime(2026, 1, 5) + dt.timedelta(days=day, minutes=15 * quarter), 0.5 + quarter, False))
    first = rows[0]
    rows += [
        message(i + 1, "a", dt.datetime(2026, 2, 1, 12), 7.0, True),
        message(i + 2, "b", first[3], 0.5, True),
        message(i + 3, "a", first[3], 9.0, True),
        message(i + 4, "b", dt.datetime(2026, 3, 1, 12), None, True),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(table):
    return sorted((tuple(_norm(v) for v in r) for r in table.collect()), key=_sort_key)


def files(folder):
    return {p.relative_to(folder): p.stat().st_mtime_ns for p in folder.rglob("part-*.parquet")}


def test_refresh_equals_full_build(spark, feed, tmp_path):
    step, whole = tmp_path / "step", tmp_path / "whole"
    refresh.build(spark, feed.where("reading_id > 0").where(feed.received_at <= CUTOFF), str(step), AS_OF)
    before = files(step / "readings")
    changed = [(r.site_id, r.month, r.new_readings, r.readings) for r in refresh.refresh(spark, feed, str(step), CUTOFF, AS_OF).collect()]
    february = sum(1 for r in feed.where("site_id = 'a' AND month(ts) = 2").collect())
    assert changed == [("a", dt.date(2026, 2, 1), 1, february)]

    after = files(step / "readings")
    kept = {p for p in before if after.get(p) == before[p]}
    assert {p.parts[0] for p in after.keys() - kept} == {"month=2026-02-01"}
    assert kept == {p for p in before if p.parts[0] != "month=2026-02-01"}

    refresh.build(spark, feed, str(whole), AS_OF)
    for name in refresh.SERIES_TABLES:
        got, want = (rows_of(refresh.read_series_table(spark, str(folder), name)) for folder in (step, whole))
        assert len(got) == len(want) and all(_close(g, w, 1e-9) for g, w in zip(got, want)), name

    again = refresh.refresh(spark, feed, str(step), CUTOFF, AS_OF)
    assert [(r.site_id, r.new_readings) for r in again.collect()] == [("a", 1)]


def test_refresh_without_stored_build_or_new_messages(spark, feed, tmp_path):
    old = feed.where(feed.received_at <= CUTOFF)
    assert refresh.refresh(spark, old, f"{tmp_path}/a", CUTOFF, AS_OF).count() == 0
    report = refresh.read_series_table(spark, f"{tmp_path}/a", "completeness_report")
    assert {r.site_id for r in report.collect()} == {"a", "b"}


def test_short_gaps_inside_and_across_days(spark):
    """Gaps shorter than a day come from the bits of a day, also where they cross midnight."""
    start = dt.datetime(2026, 1, 1, 0, 5)
    here = [0, 1, 5, 47, 48, 49, 94, 97, 98, 200]
    rows = [("s", "production", start + dt.timedelta(minutes=15 * i), 1.0) for i in here]
    rows.append(("s", "production", start + dt.timedelta(minutes=15 * 210 + 7), 1.0))  # off the grid
    r = spark.createDataFrame(rows, "site_id string, measure string, ts timestamp_ntz, kwh double")
    gaps = sorted(g.slots for g in quality.detect_gaps(r, min_slots=1).collect())
    assert gaps == sorted([3, 41, 44, 2, 101, 10])
