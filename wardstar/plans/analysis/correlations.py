"""Rank correlation analyses: by peer group, across measure and score pairs, and with time lags."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.hashing import surrogate_key
from wardstar.functions.significance import correlation_p_value
from wardstar.operators.ranks import compute_correlations
from wardstar.operators.relational import unpivot_columns
from wardstar.plans.warehouse.star import StarSchema
from wardstar.sources.tables import create_report_df
from wardstar.vocabulary import (
    BOARDING,
    BOARDING_MEASURE,
    DOMAIN_SCORES,
    MEASURE_COLUMNS,
    PEER_GROUPS,
    TOTAL_SCORE,
)

CORRELATION_DECIMALS = 6
P_VALUE_DECIMALS = 4


def _round_correlation(column_name: str) -> Column:
    return F.round(column_name, CORRELATION_DECIMALS).alias(column_name)


def compute_peer_group_correlations(mart: DataFrame) -> DataFrame:
    """Compute Spearman's correlation of boarding time and total score for each state and volume group."""
    group_cols = ["peer_group", "group_value"]
    pairs = mart.select(
        BOARDING, TOTAL_SCORE, unpivot_columns(PEER_GROUPS, *group_cols)
    )
    p_value = F.round(correlation_p_value("spearman_rho", "n_pairs"), P_VALUE_DECIMALS)
    # Compute the p-value in a separate projection. In the same select as the rounded column,
    # Spark would resolve `spearman_rho` to the rounded alias inside lambda expressions.
    correlations = compute_correlations(
        pairs, group_cols, BOARDING, TOTAL_SCORE
    ).withColumn("p_value", p_value)
    return correlations.select(
        *group_cols, "n_pairs", _round_correlation("spearman_rho"), "p_value"
    )


def compute_correlation_matrix(mart: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations of each numeric emergency measure with each payment score."""
    measure_cols = list(MEASURE_COLUMNS.values())
    score_cols = [TOTAL_SCORE, *DOMAIN_SCORES]
    group_cols = ["ed_measure", "score_name"]
    measures_long = mart.unpivot(score_cols, measure_cols, "ed_measure", "measured")
    pairs = measures_long.unpivot(
        ["ed_measure", "measured"], score_cols, "score_name", "score"
    )
    combinations = create_report_df(
        mart.sparkSession,
        product(measure_cols, score_cols),
        "ed_measure string, score_name string",
    )
    return combinations.join(
        compute_correlations(pairs, group_cols, "measured", "score"), group_cols, "left"
    ).select(
        *group_cols,
        F.zeroifnull("n_pairs").alias("n_pairs"),
        _round_correlation("pearson_r"),
        _round_correlation("spearman_rho")
    )


def compute_lagged_correlations(
    domain_scores: DataFrame, periods: DataFrame, valued_readings: DataFrame
) -> DataFrame:
    """Correlate each fiscal year's domain scores with boarding times from the corresponding care year."""
    care_years = periods.select(
        "fiscal_period_key",
        F.try_subtract("fiscal_year", "lag_years").alias("care_year"),
    )
    boarding_times = (
        valued_readings.filter(F.col("measure_id") == BOARDING_MEASURE)
        .groupBy(
            surrogate_key("ccn").alias("hospital_key"),
            F.year("end_date").alias("care_year"),
        )
        .agg(F.max("reported_value").alias(BOARDING))
    )
    group_cols = ["fiscal_year", "domain", "care_year"]
    pairs = domain_scores.join(care_years, "fiscal_period_key").join(
        boarding_times, ["hospital_key", "care_year"]
    )
    correlations = compute_correlations(pairs, group_cols, BOARDING, "domain_score")
    return correlations.select(
        *group_cols, "n_pairs", _round_correlation("spearman_rho")
    )


def correlation_by_peer_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the correlation between boarding time and total score in every state and volume group."""
    star = StarSchema.open(spark, data_dir)
    return compute_peer_group_correlations(
        star.scored_columns(*PEER_GROUPS.values(), BOARDING, TOTAL_SCORE)
    )


def measure_domain_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every numeric emergency measure with every score to expose domain-level relationships."""
    star = StarSchema.open(spark, data_dir)
    return compute_correlation_matrix(
        star.scored_columns(*MEASURE_COLUMNS.values(), TOTAL_SCORE, *DOMAIN_SCORES)
    )


def lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate domain scores with boarding times from the year the care was provided."""
    star = StarSchema.open(spark, data_dir)
    return compute_lagged_correlations(
        star.fact_domain_score, star.dim_fiscal_period, star.valued_readings
    )
