"""Small hand-built inputs for the semantics that are easy to get wrong."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattline.operators import energy, fleet, profiles, quality, solar
from wattline.sources import exports, irradiance

READINGS = "site_id string, measure string, ts timestamp_ntz, kwh double"
D = dt.datetime


def readings(spark, rows):
    return spark.createDataFrame(rows, READINGS)


def test_empty_month_is_zero_or_null(spark):
    r = readings(spark, [("s", "production", D(2020, 1, 5), 1000.0), ("s", "production", D(2020, 3, 5), 2000.0)])
    zero = {x.month.month: x.mwh for x in energy.monthly_energy(r).collect()}
    null = {x.month.month: x.mwh for x in energy.monthly_energy_nullable(r, 2018, 2023).collect()}
    assert zero == {1: 1.0, 2: 0.0, 3: 2.0}
    assert null == {1: 1.0, 2: None, 3: 2.0}


def test_nullable_span_is_taken_after_year_filter(spark):
    r = readings(spark, [("s", "production", D(2017, 12, 31, 23, 45), 1.0), ("s", "production", D(2018, 3, 1), 1.0)])
    months = [x.month for x in energy.monthly_energy_nullable(r, 2018, 2023).collect()]
    assert sorted(months) == [dt.date(2018, 3, 1)]


def test_annual_sums_equal_monthly(spark):
    r = readings(spark, [("s", "injection", D(2019, 12, 31, 23, 45), 4.0), ("s", "injection", D(2021, 1, 1), 8.0)])
    annual = {x.year: x.mwh for x in energy.annual_energy(r).collect()}
    assert annual == {2019: 0.004, 2020: 0.0, 2021: 0.008}


def test_typical_day_single_reading(spark):
    r = readings(spark, [("s", "production", D(2021, 7, 1, 12, 15), 0.5)])
    rows = profiles.typical_day(r).collect()
    assert len(rows) == 384
    hot = [x for x in rows if x.kw != 0]
    assert [(x.season, x.slot, x.kw) for x in hot] == [("Été", 49, 2.0)]


def test_heatmap_year_fallbacks(spark):
    as_of = dt.date(2026, 7, 1)
    r = readings(
        spark,
        [
            ("a", "m", D(2024, 5, 1), 1.0), ("a", "m", D(2025, 5, 1), 0.0), ("a", "m", D(2026, 5, 1), 1.0),
            ("b", "m", D(2025, 5, 1), 0.0), ("b", "m", D(2026, 5, 1), 1.0),
            ("c", "m", D(2024, 5, 1), 0.0), ("c", "m", D(2025, 5, 1), 0.0),
        ],
    )
    years = {x.site_id: x.year for x in profiles.heatmap_year(r, as_of).collect()}
    assert years == {"a": 2024, "b": 2026, "c": 2025}


def test_heatmap_skips_days_without_readings(spark):
    r = readings(spark, [("s", "m", D(2025, 1, 1, 0, 0), 1.0), ("s", "m", D(2025, 1, 1, 0, 15), 3.0),
                         ("s", "m", D(2025, 1, 3, 5, 0), 2.0)])
    cells = profiles.heatmap(r, dt.date(2026, 1, 1)).collect()
    assert len(cells) == 48
    assert {x.day_of_year for x in cells} == {1, 3}
    got = {(x.day_of_year, x.hour): x.kwh for x in cells if x.kwh is not None}
    assert got == {(1, 0): 2.0, (3, 5): 2.0}


def test_heatmap_scale_interpolates(spark):
    cells = spark.createDataFrame(
        [("s", "m", 2025, 1, h, v) for h, v in enumerate([0.0, 1.0, 2.0, 10.0, None])]
        + [("t", "m", 2025, 1, 0, 0.0)],
        "site_id string, measure string, year int, day_of_year int, hour int, kwh double",
    )
    got = {x.site_id: (round(x.scale, 6), x.has_missing) for x in profiles.heatmap_scale(cells).collect()}
    assert got == {"s": (9.68, True), "t": (1.0, False)}


def test_completeness_counts_off_grid_rows(spark):
    r = readings(spark, [("s", "m", D(2025, 1, 1, 0, 0), 1.0), ("s", "m", D(2025, 1, 1, 0, 5), 1.0),
                         ("s", "m", D(2025, 1, 1, 0, 15), 1.0)])
    c = quality.completeness(r).collect()[0]
    assert (c.expected, c.present, c.missing) == (2, 3, -1)


@pytest.mark.parametrize("run, days", [(191, None), (192, 2.0), (216, 2.2)])
def test_gap_threshold_and_rounding(spark, run, days):
    start = D(2025, 3, 1)
    r = readings(spark, [("s", "m", start, 1.0), ("s", "m", start + dt.timedelta(minutes=15 * (run + 1)), 1.0)])
    gaps = quality.detect_gaps(r).collect()
    if days is None:
        assert gaps == []
    else:
        assert [(g.slots, g.days) for g in gaps] == [(run, days)]


def test_gap_runs_cross_grid_blocks(spark):
    # Readings every quarter hour for 40 days except a 3-day hole that spans a block edge.
    start = D(2025, 1, 1)
    rows = []
    for i in range(40 * 96):
        if not (31 * 96 <= i < 34 * 96):
            rows.append(("s", "m", start + dt.timedelta(minutes=15 * i), 1.0))
    gaps = quality.detect_gaps(readings(spark, rows)).collect()
    assert [(g.gap_start, g.gap_end, g.slots) for g in gaps] == [(dt.date(2025, 2, 1), dt.date(2025, 2, 3), 288)]
    assert quality.missing_slots(readings(spark, rows)).count() == 288


def test_gap_before_off_grid_last_reading(spark):
    start = D(2025, 1, 1)
    r = readings(spark, [("s", "m", start, 1.0), ("s", "m", start + dt.timedelta(days=3, minutes=7), 1.0)])
    gaps = quality.detect_gaps(r).collect()
    assert [g.slots for g in gaps] == [3 * 96]


def test_rank_gaps_ties_in_time_order(spark):
    gaps = spark.createDataFrame(
        [("s", "m", dt.date(2025, 1, 1), dt.date(2025, 1, 3), 200, 2.1),
         ("s", "m", dt.date(2025, 2, 1), dt.date(2025, 2, 3), 201, 2.1),
         ("s", "m", dt.date(2025, 3, 1), dt.date(2025, 3, 9), 800, 8.3)],
        "site_id string, measure string, gap_start date, gap_end date, slots bigint, days double",
    )
    ranks = [(x.gap_start.month, x.gap_rank) for x in quality.rank_gaps(gaps).orderBy("gap_rank").collect()]
    assert ranks == [(3, 1), (1, 2), (2, 3)]


def test_grade_limits(spark):
    comp = spark.createDataFrame(
        [("a", "m", 1.99), ("b", "m", 2.0), ("c", "m", 14.99), ("d", "m", 15.0)],
        "site_id string, measure string, pct_missing double",
    )
    cat = spark.createDataFrame([("e", "m")], "site_id string, measure string")
    got = {x.site_id: x.grade for x in quality.completeness_grade(comp, cat).collect()}
    assert got == {"a": "good", "b": "warn", "c": "warn", "d": "bad", "e": "n/d"}


def test_gap_years_flag_only_positive_years(spark):
    overview = spark.createDataFrame(
        [("m", "s", y, v) for y, v in [(2019, 1.0), (2020, 0.0), (2021, 2.0)]],
        "measure string, site_id string, year int, mwh double",
    )
    gaps = spark.createDataFrame(
        [("s", "m", dt.date(2019, 8, 1), dt.date(2020, 3, 31))], "site_id string, measure string, gap_start date, gap_end date"
    )
    flags = {x.year: (x.has_gap, x.is_partial) for x in fleet.annual_quality_flags(overview, gaps, dt.date(2021, 5, 1)).collect()}
    assert flags == {2019: (True, False), 2020: (False, False), 2021: (False, True)}


def test_annual_overview_union_keeps_holes(spark):
    r = readings(spark, [("a", "m", D(2017, 1, 1), 1.0), ("a", "m", D(2018, 1, 1), 1.0),
                         ("b", "m", D(2021, 1, 1), 1.0)])
    years = sorted({x.year for x in fleet.annual_overview(r).collect()})
    assert years == [2017, 2018, 2021]


def test_stack_top_equals_fleet_total(spark):
    overview = spark.createDataFrame(
        [("m", s, 2025, v) for s, v in [("a", 1.0), ("b", 2.0), ("c", 4.0)]], "measure string, site_id string, year int, mwh double"
    )
    sites = spark.createDataFrame([("c", 1), ("a", 2)], "site_id string, site_order int")
    rows = {x.site_id: (x.stack_low, x.stack_high) for x in fleet.annual_stack(overview, sites).collect()}
    assert rows == {"c": (0.0, 4.0), "a": (4.0, 5.0), "b": (5.0, 7.0)}


def test_climatology_zero_versus_null(spark):
    nullable = spark.createDataFrame(
        [("s", "production", dt.date(2020, 1, 1), 1.0), ("s", "production", dt.date(2020, 2, 1), None),
         ("s", "production", dt.date(2020, 3, 1), 3.0)],
        "site_id string, measure string, month date, mwh double",
    )
    irr = spark.createDataFrame([], "location_id string, month date, kwh_m2 double")
    got = {x.month_of_year: x.mean for x in solar.monthly_climatology(nullable, irr).collect()}
    assert got[1] == 1.0 and got[2] is None and got[3] == 3.0 and got[4] == 0.0 and len(got) == 12


def test_regression_guards(spark):
    aligned = spark.createDataFrame(
        [("two", dt.date(2020, m, 1), float(m), float(m)) for m in (1, 2)]
        + [("flat", dt.date(2020, m, 1), 5.0, float(m)) for m in (1, 2, 3)]
        + [("line", dt.date(2020, m, 1), 2.0 * m + 1, float(m)) for m in (1, 2, 3, 4)],
        "site_id string, month date, mwh double, kwh_m2 double",
    ).withColumn("location_id", F.lit("L"))
    nullable = spark.createDataFrame([], "site_id string, measure string, month date, mwh double")
    series = spark.createDataFrame([("two", "L"), ("flat", "L"), ("line", "L")], "site_id string, location_id string")
    fits = {x.site_id: x for x in solar.irradiance_regression(aligned, nullable, series).collect()}
    assert fits["two"].n == 2 and fits["two"].slope is None and fits["two"].r2 is None
    assert fits["flat"].slope == pytest.approx(0.0) and fits["flat"].r2 is None
    assert fits["line"].slope == pytest.approx(2.0) and fits["line"].intercept == pytest.approx(1.0)
    assert fits["line"].r2 == pytest.approx(1.0)


def test_calendar_parts_ignore_session_time_zone(spark):
    r = readings(spark, [("s", "m", D(2024, 3, 31, 2, 15), 1.0), ("s", "m", D(2024, 10, 27, 2, 30), 1.0)])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Zurich")
        zurich = energy.calendar_features(r).collect()
        comp_z = quality.completeness(r).collect()
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = energy.calendar_features(r).collect()
        comp_u = quality.completeness(r).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert zurich == utc and comp_z == comp_u
    assert [(x.hour, x.slot) for x in utc] == [(2, 9), (2, 10)]


# Export lines below are made up for the test: a repeated header, blanks, bad dates and times.
EXPORT = [
    "c0;c1;c2;Date de début;Heure de début;c5;c6;c7;c8;Valeur",
    "x;x;x;29.10.2023;01:45:00;x;x;x;x;0,50",
    "x;x;x;29.10.2023;02:00:00;x;x;x;x;1,25",
    "x;x;x;29.10.2023;02:00:00;x;x;x;x;9,00",
    "c0;c1;c2;Date de début;Heure de début;c5;c6;c7;c8;Valeur",
    "x;x;x;29.10.2023;02:15:00;x;x;x;x;",
    "x;x;x;\t29.10.2023 ;02:15:00;x;x;x;x; 2.5\r",
    "x;x;x;31.02.2023;00:00:00;x;x;x;x;1,00",
    "x;x;x;29.10.2023;24:00:00;x;x;x;x;1,00",
    "x;x;x;29.10.2023;2:30:00;x;x;x;x;-0,25",
    "x;x;x;29.10.2023;02:45:00;x;x;x;x;1'234,5",
    "short;line",
    "",
]


def test_export_parsing_and_dedupe(spark):
    lines = spark.createDataFrame(
        [("LoadCurve_abc_1.CSV", i + 1, t) for i, t in enumerate(EXPORT)]
        + [("LoadCurve_abc_0.csv.bak", 1, "x"), ("LoadCurve_abc_2.csv", 1, "x")],
        "file_name string, line_no bigint, line string",
    )
    sites = spark.createDataFrame([("s", 1, {"injection": "abc", "production": None})],
                                  "site_id string, site_order int, files map<string,string>")
    resolved = exports.resolved_files(sites, lines).collect()
    assert [(x.file_name, x.candidates) for x in resolved] == [("LoadCurve_abc_1.CSV", 2)]
    raw = exports.read_load_curves(lines, exports.resolved_files(sites, lines))
    got = {x.ts: x.kwh for x in exports.dedupe_readings(exports.parsed_lines(raw)).collect()}
    assert got == {D(2023, 10, 29, 1, 45): 0.5, D(2023, 10, 29, 2, 0): 1.25, D(2023, 10, 29, 2, 15): 2.5,
                   D(2023, 10, 29, 2, 30): -0.25}
    reasons = {x.line_no: x.reason for x in exports.quarantine_bad_lines(raw).collect()}
    assert reasons == {5: "not_data", 6: "bad_value", 8: "bad_time", 9: "bad_time", 11: "bad_value", 12: "not_data"}


def test_irradiance_header_and_clipping(spark):
    text = ["Preamble line", "20180101:0010,decoy", "time,other,G(i),more", "20180101:0910,1,250.0,0",
            "20180101:1010,1,-3.0,0", "20180101:1110,1,bad,0", "20180301:1210,1,750.0,0", "", "G(i): legend line",
            "time,legend"]
    lines = spark.createDataFrame([("L1/a.csv", i + 1, t) for i, t in enumerate(text)]
                                  + [("L2/none.csv", 1, "error: busy")], "file_name string, line_no bigint, line string")
    hourly = irradiance.hourly_irradiance(lines)
    assert [x.irr_wm2 for x in hourly.orderBy("line_no").collect()] == [250.0, 0.0, None, 750.0]
    monthly = {x.month.month: x.kwh_m2 for x in solar.monthly_irradiance(hourly).collect()}
    assert monthly == {1: 0.25, 2: 0.0, 3: 0.75}
    assert [x.kwh_m2 for x in solar.annual_irradiance(hourly).collect()] == [1.0]
    assert [x.file_name for x in irradiance.files_without_header(lines).collect()] == ["L2/none.csv"]


def test_gaps_and_slots_ignore_session_time_zone(spark):
    start = D(2024, 3, 29)
    rows = [("s", "m", start + dt.timedelta(minutes=15 * i), 1.0) for i in range(0, 96 * 6) if not (96 <= i < 96 * 4)]
    rows.append(("s", "m", D(2024, 4, 4, 0, 7, 30), 1.0))
    r = readings(spark, rows)
    before = spark.conf.get("spark.sql.session.timeZone")
    out = {}
    try:
        for tz in ("Europe/Zurich", "UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            out[tz] = (
                sorted(quality.detect_gaps(r).collect()),
                sorted(quality.missing_slots(r).collect()),
                quality.completeness(r).collect(),
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out["Europe/Zurich"] == out["UTC"] == out["America/New_York"]
    assert [g.slots for g in out["UTC"][0]] == [3 * 96]


def test_monthly_completeness_adds_up(spark):
    start = D(2025, 1, 30, 12, 0)
    rows = [("s", "m", start + dt.timedelta(minutes=15 * i), 1.0) for i in range(0, 96 * 40) if i % 7]
    rows.append(("s", "m", D(2025, 2, 2, 3, 7), 1.0))
    r = readings(spark, rows)
    months = quality.monthly_completeness(r).collect()
    total = quality.completeness(r).collect()[0]
    assert sum(m.expected for m in months) == total.expected
    assert sum(m.present for m in months) == total.present
    assert sorted(m.month for m in months) == [dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)]


def test_approximate_scale_on_a_large_series(spark):
    values = [((i * 7919) % 5000) / 100.0 + 0.01 for i in range(5000)]
    cells = spark.createDataFrame(
        [("s", "m", 2025, 1 + i // 24, i % 24, v) for i, v in enumerate(values)],
        "site_id string, measure string, year int, day_of_year int, hour int, kwh double",
    )
    row = profiles.heatmap_scale(cells, approx=True).collect()[0]
    p = sorted(values)
    target = 0.98 * (len(p) - 1)
    ranks = [i for i, v in enumerate(p) if v == row.scale]
    assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * len(p)


def test_catalog_validation_issues(spark):
    from wattline.operators import audit
    from wattline.sources import exports as ex

    sites = spark.createDataFrame(
        [
            ("A", dt.date(2020, 1, 1), "LOC1", {"injection": "id-1", "production": None}),
            ("B", dt.date(2020, 1, 1), "LOC1", {"injection": None, "production": "id-1"}),
            ("C", dt.date(2020, 1, 1), "LOC1", {"injection": None, "production": None}),
            ("D", None, None, {"injection": None, "production": None}),
            ("E", dt.date(2020, 1, 1), "LOC", {"injection": "id-2", "production": None}),
        ],
        "site_id string, online_since date, location_id string, files map<string,string>",
    ).withColumn("site_order", F.lit(1)).withColumn("site_name", F.lit("x"))
    lines = spark.createDataFrame([("LoadCurve_id-1_1.csv", 1, "h")], "file_name string, line_no bigint, line string")
    irr = spark.createDataFrame([("LOC1/a.csv", 1, "time,G(i)")], "file_name string, line_no bigint, line string")
    r = readings(spark, [("D", "injection", D(2025, 1, 1), 1.0)])
    got = sorted(
        ((x.site_id, x.measure, x.issue) for x in audit.catalog_validation(sites, ex.resolved_files(sites, lines), r, irr).collect()),
        key=lambda t: (t[0], t[1] or "", t[2]),
    )
    assert got == [
        ("A", "injection", "shared_file_id"),
        ("B", "production", "shared_file_id"),
        ("C", None, "no_data"),
        ("D", None, "no_location"),
        ("D", None, "no_online_since"),
        ("E", None, "unknown_location"),
        ("E", "injection", "no_file"),
    ]


def test_merge_replaces_whole_series(spark):
    import tempfile

    from wattline.plans import ingest

    files = readings(spark, [("a", "production", D(2025, 1, 1, 0, 0), 1.0)])
    feed_rows = readings(
        spark,
        [("a", "production", D(2025, 1, 1, 0, 15), 9.0), ("b", "production", D(2025, 1, 1, 0, 0), 2.0)],
    )
    merged = ingest.merge_readings(spark, files, feed_rows, tempfile.mkdtemp(prefix="merge-"))
    got = sorted((r.site_id, r.ts.minute, r.kwh, r.source) for r in merged.collect())
    assert got == [("a", 0, 1.0, "file"), ("b", 0, 2.0, "feed")]
