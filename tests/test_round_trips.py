"""Queries without reference SQL, checked against the long forms they are built from."""

import glob
import math
import os
import tempfile

from pyspark.sql import functions as F

from wattline import entrypoints
from wattline.operators import profiles
from wattline.plans import build
from wattline.sources import feed as feed_src
from wattline.sources import irradiance


def test_heatmap_matrix_round_trip(spark, sf001):
    cells = entrypoints.heatmap(spark, sf001)
    matrix = entrypoints.heatmap_matrix(spark, sf001)
    day_cols = [c for c in matrix.columns if c.startswith("d")]
    assert len(day_cols) == 366
    long = matrix.select(
        "site_id", "measure", "year", "hour",
        F.explode(F.map_from_arrays(F.array(*[F.lit(int(c[1:])) for c in day_cols]), F.array(*day_cols))).alias("day_of_year", "kwh"),
    )
    seen_days = cells.select("site_id", "measure", "day_of_year").distinct()
    back = long.join(seen_days, ["site_id", "measure", "day_of_year"]).select(*cells.columns)
    assert back.count() == cells.count()
    assert back.exceptAll(cells).count() == 0 and cells.exceptAll(back).count() == 0
    assert long.where(F.col("kwh").isNotNull()).count() == cells.where(F.col("kwh").isNotNull()).count()


def test_approximate_scale_within_rank_bound(spark, sf001):
    cells = entrypoints.heatmap(spark, sf001)
    approx = {(r.site_id, r.measure): r for r in profiles.heatmap_scale(cells, approx=True).collect()}
    exact = {(r.site_id, r.measure): r for r in profiles.heatmap_scale(cells).collect()}
    positives = (
        cells.where(F.col("kwh") > 0).groupBy("site_id", "measure").agg(F.sort_array(F.collect_list("kwh")).alias("p"))
    )
    pos = {(r.site_id, r.measure): r.p for r in positives.collect()}
    assert approx.keys() == exact.keys()
    for key, row in approx.items():
        assert row.has_missing == exact[key].has_missing
        p = pos.get(key, [])
        if not p:
            assert row.scale == 1.0
            continue
        n = len(p)
        target = 0.98 * (n - 1)
        # cell means are recomputed per action, so equal values may differ in the last bits
        ranks = [i for i, v in enumerate(p) if math.isclose(v, row.scale, rel_tol=1e-12, abs_tol=1e-15)]
        # within 1 % of n, or the nearest position where no position is that close
        assert ranks and min(abs(i - target) for i in ranks) <= max(0.01 * n, 0.5) + 1e-9


def test_charts_only_writes_every_table(spark, sf001):
    out = tempfile.mkdtemp(prefix="charts-")
    readings = feed_src.readings(spark.read.parquet(f"{sf001}/meter_readings.parquet"))
    sites = spark.read.parquet(f"{sf001}/meter_sites.parquet")
    hourly = irradiance.hourly_irradiance(spark.read.parquet(f"{sf001}/irradiance_lines.parquet"))
    status = build.run_charts_only(spark, readings, sites, hourly, out, entrypoints.AS_OF).collect()
    assert status and all(s.status == "ok" for s in status)
    for s in status:
        assert os.path.isdir(f"{out}/{s.table}")


def test_build_aggregates_stores_the_operator_outputs(spark, sf001):
    out = tempfile.mkdtemp(prefix="aggregates-")
    readings = feed_src.readings(spark.read.parquet(f"{sf001}/meter_readings.parquet"))
    hourly = irradiance.hourly_irradiance(spark.read.parquet(f"{sf001}/irradiance_lines.parquet"))
    summary = build.build_aggregates(spark, readings, hourly, out, entrypoints.AS_OF)
    assert summary.count() == readings.select("site_id", "measure").distinct().count()
    stored = spark.read.parquet(f"{out}/monthly")
    fresh = entrypoints.monthly_energy(spark, sf001)
    assert stored.exceptAll(fresh).count() == 0 and fresh.exceptAll(stored).count() == 0
    from wattline.operators import quality
    from wattline.sources import sinks

    report = sinks.read_completeness_report(spark, f"{out}/completeness_report")
    years = spark.read.parquet(f"{out}/heatmap_year")
    fresh_report = quality.completeness_report(readings, years)
    assert report.count() == summary.count()
    assert report.exceptAll(fresh_report).count() == 0
    assert glob.glob(f"{out}/typical_day/*.parquet") and glob.glob(f"{out}/heatmap/*.parquet")
    assert glob.glob(f"{out}/annual_irradiance/*.parquet") and glob.glob(f"{out}/annual/*.parquet")
