"""Plan shape: work stays in the JVM, windows are partitioned, filters reach the scan."""

import pytest

from wattline import entrypoints

BATCH_QUERIES = [
    "monthly_energy", "annual_energy", "typical_day", "heatmap", "completeness", "detect_gaps",
    "missing_slots", "rank_gaps", "annual_stack", "fleet_annual_totals", "dedupe_readings",
    "quarantine_bad_lines", "clean_irradiance", "irradiance_regression", "feed_validation_report",
]


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_and_no_single_partition(spark, sf001, name):
    plan = _plan(getattr(entrypoints, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_year_slice_reaches_the_scan(spark, sf001):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = entrypoints.slice_years(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(ts,2018-01-01T00:00)" in pushed and "LessThan(ts,2024-01-01T00:00)" in pushed


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(entrypoints.completeness(spark, sf001))
    assert "ReadSchema: struct<site_id:string,measure:string,ts:timestamp_ntz,kwh:double>" in plan
    assert "received_at" not in plan
