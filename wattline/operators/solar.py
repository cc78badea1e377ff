"""Production versus irradiance: monthly and annual irradiation, alignment, fits.

Irradiance is hourly W/m² per location (kWh/m² = W/m² / 1000 for one hour).
Production series meet irradiance through the site's ``location_id`` at month
grain; meter and irradiance times are compared without zone conversion, which
is harmless at that grain.  Fits use Spark's moment aggregates per series, so
no group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import month_start
from ..functions.spine import fill_span

LOC = ["location_id"]
# Points of the plotted fit line.
LINE_POINTS = 100


def monthly_irradiance(hourly: DataFrame) -> DataFrame:
    """kWh/m² per location and month from its first to its last month; empty months 0."""
    sums = hourly.groupBy(*LOC, month_start(F.col("ts")).alias("month")).agg(
        F.coalesce(F.sum("kwh_m2"), F.lit(0.0)).alias("kwh_m2")
    )
    return fill_span(sums, LOC, "month", "kwh_m2", F.expr("INTERVAL 1 MONTH"), 0.0)


def annual_irradiance(hourly: DataFrame) -> DataFrame:
    """kWh/m² per location and year from its first to its last year; empty years 0."""
    sums = hourly.groupBy(*LOC, F.year("ts").alias("year")).agg(
        F.coalesce(F.sum("kwh_m2"), F.lit(0.0)).alias("kwh_m2")
    )
    filled = fill_span(sums, LOC, "year", "kwh_m2", None, 0.0)
    return filled.select(*LOC, F.col("year").cast("int").alias("year"), "kwh_m2")


def production_series_locations(sites: DataFrame) -> DataFrame:
    """site_id → location_id for sites that name a location."""
    return sites.where(F.col("location_id").isNotNull()).select("site_id", "location_id")


def align_monthly(nullable: DataFrame, sites: DataFrame, irradiance_monthly: DataFrame) -> DataFrame:
    """Months where a production series and its site's irradiance both have a value."""
    prod = nullable.where((F.col("measure") == "production") & F.col("mwh").isNotNull())
    return (
        prod.join(production_series_locations(sites), "site_id")
        .join(irradiance_monthly, ["location_id", "month"])
        .select("site_id", "location_id", "month", "mwh", "kwh_m2")
    )


def production_series(readings_series: DataFrame, sites: DataFrame) -> DataFrame:
    """Production series (site_id, location_id) of the readings whose site names a location."""
    return (
        readings_series.where(F.col("measure") == "production")
        .select("site_id")
        .distinct()
        .join(production_series_locations(sites), "site_id")
    )


def missing_months(
    readings_series: DataFrame, nullable: DataFrame, sites: DataFrame, irradiance_monthly: DataFrame
) -> DataFrame:
    """Per production series: irradiance months of its location without a production value.

    ``readings_series`` lists (site_id, measure) of the clean readings; months
    outside the series' own span count as missing.
    """
    series = production_series(readings_series, sites)
    irr_months = irradiance_monthly.select("location_id", "month")
    series = series.join(irr_months.select("location_id").distinct(), "location_id")
    have = nullable.where((F.col("measure") == "production") & F.col("mwh").isNotNull()).select("site_id", "month")
    cand = series.join(irr_months, "location_id")
    missing = cand.join(have, ["site_id", "month"], "left_anti").groupBy("site_id").agg(
        F.count(F.lit(1)).alias("missing")
    )
    return series.join(missing, "site_id", "left").select(
        "site_id", "location_id", F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing")
    )


def monthly_climatology(nullable: DataFrame, irradiance_monthly: DataFrame) -> DataFrame:
    """Mean per month of year for production series and irradiance locations.

    0 when the month of year never occurs in the span; NULL when it occurs but
    every value is NULL.
    """
    prod = nullable.where(F.col("measure") == "production").select(
        F.lit("production").alias("source"), F.col("site_id").alias("id"), "month", F.col("mwh").alias("v")
    )
    irr = irradiance_monthly.select(
        F.lit("irradiance").alias("source"), F.col("location_id").alias("id"), "month", F.col("kwh_m2").alias("v")
    )
    both = prod.unionByName(irr)
    per = both.groupBy("source", "id", F.month("month").alias("month_of_year")).agg(F.avg("v").alias("mean"))
    ids = per.groupBy("source", "id").agg(F.lit(1).alias("_"))
    spine = ids.select("source", "id", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_of_year"))
    j = spine.join(per.withColumn("seen", F.lit(True)), ["source", "id", "month_of_year"], "left")
    return j.select(
        "source",
        "id",
        F.col("month_of_year").cast("int").alias("month_of_year"),
        F.when(F.col("seen").isNull(), F.lit(0.0)).otherwise(F.col("mean")).alias("mean"),
    )


def irradiance_regression(aligned: DataFrame, nullable: DataFrame, series: DataFrame) -> DataFrame:
    """Least-squares line of monthly MWh on monthly kWh/m² per production series.

    ``series`` holds (site_id, location_id) of every production series with a
    location.  With n aligned months: slope and intercept when n > 2 and x varies;
    r2 = squared Pearson correlation when n > 2 and both vary; otherwise NULL.
    ``months_excluded`` counts NULL months of the series' nullable monthly span.
    """
    x, y = F.col("kwh_m2"), F.col("mwh")
    fit = aligned.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        (F.max(x) > F.min(x)).alias("x_varies"),
        (F.max(y) > F.min(y)).alias("y_varies"),
        F.min(x).alias("x_min"),
        F.max(x).alias("x_max"),
    )
    enough = F.col("n") > 2
    slope = F.when(enough & F.col("x_varies"), F.col("cxy") / F.col("vx"))
    r2 = F.when(enough & F.col("x_varies") & F.col("y_varies"), F.pow(F.col("cxy"), 2) / (F.col("vx") * F.col("vy")))
    fit = fit.select(
        "site_id",
        "n",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        r2.alias("r2"),
        "x_min",
        "x_max",
    )
    excluded = (
        nullable.where(F.col("measure") == "production")
        .groupBy("site_id")
        .agg(F.count_if(F.col("mwh").isNull()).alias("months_excluded"))
    )
    return (
        series.join(fit, "site_id", "left")
        .join(excluded, "site_id", "left")
        .select(
            "site_id",
            "location_id",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            "slope",
            "intercept",
            "r2",
            F.coalesce("months_excluded", F.lit(0)).cast("bigint").alias("months_excluded"),
            "x_min",
            "x_max",
        )
    )


def regression_line(fits: DataFrame, points: int = LINE_POINTS) -> DataFrame:
    """The fit evaluated at ``points`` evenly spaced x from min to max of its points."""
    f = fits.where(F.col("slope").isNotNull())
    step = (F.col("x_max") - F.col("x_min")) / (points - 1)
    return (
        f.select("site_id", "slope", "intercept", "x_min", step.alias("step"),
                 F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
        .withColumn("x", F.col("x_min") + F.col("i") * F.col("step"))
        .select("site_id", F.col("i").cast("int").alias("i"), "x",
                (F.col("intercept") + F.col("slope") * F.col("x")).alias("y"))
    )


def production_residuals(aligned: DataFrame, fits: DataFrame) -> DataFrame:
    """Per aligned month: production expected by the series' fit, residual and ratio."""
    f = fits.where(F.col("slope").isNotNull()).select("site_id", "slope", "intercept")
    fitted = F.col("intercept") + F.col("slope") * F.col("kwh_m2")
    return aligned.join(f, "site_id").select(
        "site_id",
        "month",
        "mwh",
        "kwh_m2",
        fitted.alias("fitted"),
        (F.col("mwh") - fitted).alias("residual"),
        F.when(fitted != 0, F.col("mwh") / fitted).alias("ratio"),
    )
