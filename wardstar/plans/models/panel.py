"""Panel analysis of how a hospital's score changes with its own boarding time across years.

A cross-sectional comparison is confounded by other differences between hospitals. Hospital and
year fixed effects isolate the variation within each hospital.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.operators.fixed_effects import with_two_way_fit
from wardstar.plans.warehouse.facts import build_reading_facts
from wardstar.plans.warehouse.staging import filter_readings_for_columns
from wardstar.plans.warehouse.star import StarSchema
from wardstar.session import run_concurrently
from wardstar.sources.scratch import materialize_with_metrics
from wardstar.sources.tables import create_report_df
from wardstar.vocabulary import BOARDING, TOTAL_SCORE

MIN_HOSPITALS = 3

_PANEL_KEY = ["ccn", "fiscal_year"]

# A mean squared residual of the scaled minutes at or below this value is treated as rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-20


def build_yearly_panel(star: StarSchema) -> DataFrame:
    """Return boarding minutes `x` and total score `y` by fiscal year for hospitals with 2+ complete years."""
    boarding_star = star.using(
        ed_readings=filter_readings_for_columns(star.ed_readings, [BOARDING])
    )
    periods = star.dim_fiscal_period.select(
        F.col("fiscal_period_key").alias("period_key"), "fiscal_year"
    )
    readings = build_reading_facts(boarding_star.matched_readings, "ccn").join(
        periods, "period_key"
    )
    minutes = readings.groupBy(*_PANEL_KEY).agg(F.max("reported_value").alias("x"))
    panel = minutes.join(
        star.stage_scores.select(*_PANEL_KEY, F.col(TOTAL_SCORE).alias("y")), _PANEL_KEY
    ).dropna()
    # Window partitions stay small: a hospital has one row per listed fiscal year.
    year_count = F.count("*").over(Window.partitionBy("ccn"))
    return (
        panel.withColumn("years", year_count).filter(F.col("years") > 1).drop("years")
    )


def estimate_panel_slopes(panel: DataFrame) -> DataFrame:
    """Estimate the slope of `y` on `x` with pooled OLS ('pooled') and two-way fixed effects ('within')."""
    spark = panel.sparkSession
    panel, max_abs = materialize_with_metrics(
        panel, x=F.max(F.abs("x")), y=F.max(F.abs("y"))
    )
    scales = {name: value or 1.0 for name, value in max_abs.items()}
    panel = panel.withColumns(
        {name: F.col(name) / scale for name, scale in scales.items()}
    )

    def residualize(name: str) -> DataFrame:
        fitted = with_two_way_fit(panel, name, *_PANEL_KEY, "fitted")
        return fitted.select(*_PANEL_KEY, (F.col(name) - F.col("fitted")).alias(name))

    x_residuals, y_residuals = run_concurrently(
        spark, [partial(residualize, name) for name in scales]
    )
    centered = panel.withColumns(
        {name: F.col(name) - panel.agg(F.avg(name)).scalar() for name in scales}
    )
    models = {"pooled": centered, "within": x_residuals.join(y_residuals, _PANEL_KEY)}
    fit_tasks = [
        partial(_fit_with_clustered_errors, *model, scales["y"] / scales["x"])
        for model in models.items()
    ]
    schema = "model_name string, slope double, std_error double, n_pairs bigint, n_hospitals bigint"
    return create_report_df(spark, run_concurrently(spark, fit_tasks), schema)


def _fit_with_clustered_errors(
    model_name: str, residuals: DataFrame, unit: float
) -> tuple:
    """Regress the `y` residuals on the `x` residuals, with standard errors clustered by hospital."""
    x, y = F.col("x"), F.col("y")
    aggregations = [
        F.sum(x * x).alias("xx"),
        F.sum(x * y).alias("xy"),
        F.count("*").alias("pairs"),
    ]
    hospital_sums, totals = materialize_with_metrics(
        residuals.groupBy("ccn").agg(*aggregations),
        n=F.count("*"),
        **{name: F.sum(name) for name in ("xx", "xy", "pairs")},
    )
    counts = totals["pairs"] or 0, totals["n"]
    if (
        totals["n"] < MIN_HOSPITALS
        or totals["xx"] <= _ZERO_VARIANCE_TOLERANCE * totals["pairs"]
    ):
        return model_name, None, None, *counts
    slope = totals["xy"] / totals["xx"]
    (std_error_numerator,) = hospital_sums.agg(
        F.sqrt(F.sum((F.col("xy") - slope * F.col("xx")) ** 2))
    ).first()
    return model_name, slope * unit, std_error_numerator / totals["xx"] * unit, *counts


def within_hospital_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pooled and within-hospital slopes of total score on boarding time."""
    return estimate_panel_slopes(build_yearly_panel(StarSchema(spark, data_dir)))
