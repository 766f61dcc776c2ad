"""Emergency measure trends, hospital rankings and state benchmarks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.means import mean, weighted_mean
from wardstar.operators.ordered import previous_row, scan_in_order
from wardstar.operators.ranks import compute_exact_quantiles, with_percent_ranks
from wardstar.operators.relational import (
    join_null_safe,
    latest_per_key,
    filter_without_pushdown,
)
from wardstar.operators.skew import salted_join
from wardstar.plans.warehouse.star import StarSchema
from wardstar.sources.scratch import materialize_with_count
from wardstar.vocabulary import HIGHER_IS_BETTER, LOWER_IS_BETTER

PERCENTILE_LEVELS = (25, 50, 75, 90, 99)

# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

_SERIES_KEY = ("ccn", "measure_id")
_WINDOW_ORDER = ("end_date", "start_date")


def with_improvement_sign(readings: DataFrame, measures: DataFrame) -> DataFrame:
    """Keep readings of directional measures and add `better`: 1 if higher is better, -1 if lower is."""
    direction = F.col("direction")
    sign = F.when(direction == HIGHER_IS_BETTER, 1).when(
        direction == LOWER_IS_BETTER, -1
    )
    measure_signs = measures.select("measure_id", sign.alias("better")).dropna()
    return readings.join(measure_signs, "measure_id").select(
        *_SERIES_KEY, *_WINDOW_ORDER, "reported_value", "better"
    )


def compute_period_changes(
    valued_readings: DataFrame, measures: DataFrame
) -> DataFrame:
    """Compute period-over-period changes for each hospital and measure."""
    readings = scan_in_order(
        with_improvement_sign(valued_readings, measures),
        _SERIES_KEY,
        _WINDOW_ORDER,
        {"previous": previous_row("reported_value", "end_date")},
    )
    change = F.col("reported_value") - F.col("previous.reported_value")
    improvement = change * F.col("better")
    return readings.select(
        *_SERIES_KEY,
        "start_date",
        "end_date",
        "reported_value",
        F.col("previous.reported_value").alias("previous_value"),
        F.col("previous.end_date").alias("previous_end_date"),
        change.alias("value_change"),
        F.when(improvement > 0, "better")
        .when(improvement < 0, "worse")
        .when(improvement == 0, "same")
        .alias("trend"),
    )


def rank_latest_values(
    valued_readings: DataFrame, measures: DataFrame, hospitals: DataFrame
) -> DataFrame:
    """Compute percent ranks of each hospital's latest value per measure, where 0 is the worst."""
    latest_readings = latest_per_key(
        with_improvement_sign(valued_readings, measures), _SERIES_KEY, _WINDOW_ORDER
    )
    signed_value = (F.col("reported_value") * F.col("better")).alias("merit")
    state_readings = latest_readings.join(hospitals, "ccn").select(
        *_SERIES_KEY, "state", "end_date", "reported_value", signed_value
    )
    rank_partitions = {
        "national_percentile": ["measure_id"],
        "state_percentile": ["measure_id", "state"],
    }
    return with_percent_ranks(state_readings, "merit", rank_partitions).drop("merit")


def compute_benchmarks(staged_readings: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Compute means and exact percentiles per state, measure and year."""
    group_cols = ["state", "measure_id", "end_year"]
    value = F.col("reported_value")
    available_readings = staged_readings.filter("score_available")
    available_readings = available_readings.select(
        *_SERIES_KEY, *_WINDOW_ORDER, value, "sample_size"
    )
    state_readings = salted_join(
        available_readings, hospitals.select("ccn", "state"), ["ccn"]
    )
    non_null_readings = filter_without_pushdown(
        state_readings, value.isNotNull()
    ).withColumn("end_year", F.year("end_date"))
    readings, row_count = materialize_with_count(
        non_null_readings.select(*group_cols, "ccn", value, "sample_size")
    )
    means = readings.groupBy(*group_cols).agg(
        F.count("*").alias("readings"),
        F.count_distinct("ccn").alias("hospitals"),
        mean(value).alias("mean_value"),
        weighted_mean(value, "sample_size").alias("weighted_mean"),
    )
    probabilities = {"median_value": 0.5, "p90_value": 0.9}
    percentiles = compute_exact_quantiles(
        readings, group_cols, "reported_value", probabilities, row_count
    )
    return join_null_safe(means, percentiles, group_cols)


def estimate_quantiles(valued_readings: DataFrame) -> DataFrame:
    """Estimate each measure's yearly quantiles from sketches that are merged map-side."""
    probabilities = [level / 100 for level in PERCENTILE_LEVELS]
    yearly_estimates = valued_readings.groupBy(
        "measure_id", F.year("end_date").alias("end_year")
    ).agg(
        F.count("*").alias("readings"),
        F.approx_percentile("reported_value", probabilities, QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    percentile_entries = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILE_LEVELS)), "estimates")
    )
    return yearly_estimates.select(
        "*", percentile_entries.alias("percent_point", "estimate")
    ).select("measure_id", "end_year", "percent_point", "readings", "estimate")


def ed_measure_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each hospital's measures across reporting periods, classifying changes by measure direction."""
    star = StarSchema(spark, data_dir)
    return compute_period_changes(star.valued_readings, star.measure_reference)


def measure_percentiles(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank every hospital's most recent values nationally and in its state; higher is better."""
    star = StarSchema.open(spark, data_dir, warehouse_dir)
    return rank_latest_values(star.valued_readings, star.dim_measure, star.dim_hospital)


def state_measure_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute state benchmarks per measure and year: mean, sample-weighted mean, median, 90th percentile."""
    star = StarSchema.open(spark, data_dir)
    return compute_benchmarks(star.stage_readings, star.dim_hospital)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of every measure per year in a single pass."""
    return estimate_quantiles(StarSchema(spark, data_dir).valued_readings)
