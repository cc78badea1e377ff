"""Buildings, site pages and the irradiance study, on made-up rows and against plain loops over them."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wattline.operators import buildings, energy, pages, profiles
from wattline.plans import build
from wattline.sources import irradiance

D = dt.datetime
READINGS = "site_id string, measure string, ts timestamp_ntz, kwh double"
SITES = "site_id string, site_name string, online_since date, site_order int, location_id string, files map<string,string>"
AS_OF = dt.date(2026, 7, 1)


def site(site_id, name, location=None, **files):
    return (site_id, name, dt.date(2024, 1, 1), 1, location, files)


@pytest.fixture(scope="module")
def sites(spark):
    """``a`` and ``b`` are one building, written with different case, accents and white space; two have no name."""
    return spark.createDataFrame(
        [site("b", "Chemin de la Côte 1"), site("a", "  CHEMIN de  la Côte 1 "), site("c", "Rue 2"), site("d", None), site("e", None)], SITES
    )


@pytest.fixture(scope="module")
def rows():
    """Readings around 29 February and the turn of a year, each series with outages of its own."""
    rng, out = random.Random(5), []
    moments = [D(y, m, d, h) for y in (2023, 2024, 2025) for m, d in ((1, 1), (2, 28), (2, 29), (3, 1), (12, 31)) if (m, d) != (2, 29) or y == 2024 for h in range(8)]
    for s, measure in (("a", "injection"), ("b", "production"), ("b", "injection"), ("c", "production"), ("d", "production"), ("d", "injection"), ("e", "production")):
        out += [(s, measure, t, rng.choice([0.0, 0.25, 1.5, 3.0])) for t in moments if rng.random() < 0.8]
    return out


def common(rows):
    """Per building and time: production and injection where all its series have a row."""
    series, met = {"a": 3, "d": 2}, defaultdict(list)
    for s, measure, t, kwh in rows:
        met["a" if s in "ab" else s, t].append((measure, kwh))
    return {k: [sum(v for m, v in found if m == want) for want in ("production", "injection")] for k, found in met.items() if len(found) == series.get(k[0])}


def test_self_consumption_equals_a_plain_loop(spark, sites, rows):
    want = defaultdict(lambda: [0, 0.0, 0.0, 0])
    for (b, t), (made, fed) in common(rows).items():
        cell = want[b, t.date().replace(day=1)]
        cell[0], cell[1], cell[2], cell[3] = cell[0] + 1, cell[1] + made, cell[2] + fed, cell[3] + (fed > made)
    got = {(r.building, r.month): r for r in buildings.self_consumption(spark.createDataFrame(rows, READINGS), sites).collect()}
    assert got.keys() == want.keys()
    for key, (slots, made, fed, excess) in want.items():
        r = got[key]
        assert (r.slots, r.excess_slots) == (slots, excess)
        assert (r.production_mwh, r.injection_mwh) == pytest.approx((made / 1000, fed / 1000))
        assert r.self_consumed_pct == (pytest.approx(100 * (made - fed) / made) if made > 0 else None)


def test_annual_report_compares_only_moments_of_both_years(spark, sites, rows):
    found = common(rows)
    want = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for (b, t), (made, _) in found.items():
        cell = want[b, t.year]
        cell[0] += 1
        before = None if (t.month, t.day) == (2, 29) else found.get((b, t.replace(year=t.year - 1)))
        if before:
            cell[1], cell[2], cell[3] = cell[1] + 1, cell[2] + made, cell[3] + before[0]
    got = {(r.building, r.year): r for r in buildings.members_annual_report(spark.createDataFrame(rows, READINGS), sites).collect()}
    assert got.keys() == want.keys() and any(cell[1] for cell in want.values())
    for key, (slots, matched, now, then) in want.items():
        assert (got[key].slots, got[key].matched_slots) == (slots, matched)
        assert got[key].change_pct == (pytest.approx(100 * (now / then - 1)) if then > 0 else None)


def test_no_readings_give_no_buildings(spark, sites):
    empty = spark.createDataFrame([], READINGS)
    assert buildings.self_consumption(empty, sites).count() == 0
    assert buildings.members_annual_report(empty, sites).count() == 0
    page = {r.site_id: r for r in pages.installation_page_rows(empty, sites, AS_OF).collect()}
    assert len(page) == 5 and page["c"].production_grade == "n/d" and page["c"].production_pct_present is None
    assert page["c"].days_online == 912


def test_page_rows_of_both_measures(spark, sites):
    steps = [i for i in range(100) if i % 10]  # starts at the second quarter hour: 99 slots, 9 of them missing
    r = spark.createDataFrame([("c", "production", D(2024, 1, 31, 12) + dt.timedelta(minutes=15 * i), 1.0) for i in steps], READINGS)
    page = {p.site_id: p for p in pages.installation_page_rows(r, sites, AS_OF).collect()}["c"]
    assert (page.production_grade, page.production_pct_present) == ("warn", 90.9)
    assert (page.production_first_month, page.production_last_month, page.injection_grade) == ("2024-01", "2024-02", "n/d")


def test_charts_hold_every_value_once_and_a_document_per_site(spark, sites, tmp_path):
    r = spark.createDataFrame([("c", "production", D(2024, 3, 5, h), float(h)) for h in range(5)] + [("x", "injection", D(2025, 1, 1), 2.0)], READINGS)
    stored = build.site_pages(spark, pages.site_chart_data(r, sites, AS_OF), str(tmp_path))
    per = {(p.site_id, p.chart): p["count"] for p in stored.groupBy("site_id", "chart").count().collect()}
    assert per == {(s, c): n for s in "cx" for c, n in (("monthly", 12), ("typical_day", 384), ("heatmap", 24))}
    march = stored.where("site_id = 'c' AND chart = 'monthly' AND x = 3").first()
    assert (march.x_label, march.line, march.title) == ("Mar", "2024", "Rue 2 — Production mensuelle (MWh)") and march.value == pytest.approx(0.01)
    assert stored.where("site_id = 'x' AND chart = 'heatmap'").first().title == "x — Carte thermique Injection réseau 2025 (kWh / 15 min)"

    files = list((tmp_path / "pages" / "site_id=c").glob("*.json"))
    document = json.loads(files[0].read_text())
    assert len(files) == 1 and [c["chart"] for c in document["charts"]] == ["heatmap", "monthly", "typical_day"]
    scale = profiles.heatmap_scale(profiles.heatmap(r, AS_OF)).where("site_id = 'c'").first().scale
    assert document["charts"][0]["scale"] == pytest.approx(scale)


@pytest.fixture(scope="module")
def study_input(spark):
    """Irradiance of ten months in 2018-2019, and export files whose production is 2 x irradiance + 3, one month absent."""
    months = [(2018, m) for m in range(5, 13)] + [(2019, 1), (2019, 2)]
    sun = {ym: 100.0 * (i + 1) for i, ym in enumerate(months)}
    text = ["time,G(i)"] + [f"{y}{m:02d}10:1210,{v}" for (y, m), v in sun.items()]
    irr = spark.createDataFrame([("L/a.csv", i + 1, t) for i, t in enumerate(text)], "file_name string, line_no bigint, line string")
    lines = ["header"] + [f";;;10.{m:02d}.{y};12:00:00;;;;;{2 * v + 3}" for (y, m), v in sun.items() if (y, m) != (2018, 8)]
    lines.append(";;;10.01.2025;12:00:00;;;;;5")  # after the study's years
    exports = spark.createDataFrame([("x_id1_.csv", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no bigint, line string")
    sites = spark.createDataFrame([site("a", "A", "L", production="id1"), site("b", "B", "L", production="id2"), site("c", "C", None, production="id3"), site("d", "D", "L", injection="id4")], SITES)
    return sites, exports, irradiance.hourly_irradiance(irr)


def test_study_from_exports_fits_the_line(spark, study_input, tmp_path):
    study = {r.site_id: r for r in build.irradiance_study_from_exports(spark, *study_input, str(tmp_path), 2018, 2023).collect()}
    assert study.keys() == {"a", "b"}
    a, b = study["a"], study["b"]
    # 0.002 MWh for each W/m2 of the hour, which are 0.001 kWh/m2
    assert (a.slope, a.intercept, a.r2) == pytest.approx((2.0, 0.003, 1.0))
    assert (a.file_name, a.months, a.n, a.missing_months, a.months_excluded) == ("x_id1_.csv", 10, 9, 1, 1)
    assert (b.file_name, b.months, b.total_mwh, b.n, b.missing_months, b.slope) == (None, 0, 0.0, 0, 10, None)


def test_strict_study_names_missing_files_and_writes_nothing(spark, study_input, tmp_path):
    with pytest.raises(build.MissingFiles) as failed:
        build.irradiance_study_from_exports(spark, *study_input, str(tmp_path / "out"), 2018, 2023, strict=True)
    assert failed.value.sites == ["b"] and not (tmp_path / "out").exists()


def test_study_of_readings_reads_years_from_monthly_sums(spark, study_input, tmp_path):
    sites, _, hourly = study_input
    sun = hourly.select("ts", (F.col("irr_wm2") * 2 + 3).alias("kwh"))
    r = sun.select(F.lit("a").alias("site_id"), F.lit("production").alias("measure"), "ts", "kwh")
    late = spark.createDataFrame([("a", "production", D(2025, 1, 1), 9.0), ("b", "production", D(2025, 1, 1), 9.0)], READINGS)
    fits = {f.site_id: f for f in build.irradiance_study(spark, r.unionByName(late), sites, hourly, str(tmp_path), 2018, 2023).collect()}
    assert (fits["a"].n, fits["a"].slope) == (10, pytest.approx(2.0)) and (fits["b"].n, fits["b"].slope) == (0, None)
    assert spark.read.parquet(f"{tmp_path}/fit_lines").count() == 100
    nullable = spark.read.parquet(f"{tmp_path}/monthly_production")
    direct = energy.monthly_energy_nullable(r.unionByName(late), 2018, 2023)
    assert sorted(map(tuple, nullable.select(direct.columns).collect())) == sorted(map(tuple, direct.collect()))
