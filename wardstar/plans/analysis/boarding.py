"""Primary analysis: whether hospitals with longer boarding times get lower payment scores."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.hashing import uniform_to_poisson, deterministic_uniform
from wardstar.functions.means import mean, weighted_mean
from wardstar.functions.significance import correlation_p_value
from wardstar.operators.ranks import compute_correlations, compute_exact_quantiles
from wardstar.plans.warehouse.star import StarSchema
from wardstar.session import run_concurrently
from wardstar.sources.scratch import materialize_with_count
from wardstar.sources.tables import read_parquet
from wardstar.vocabulary import BOARDING, BOARDING_MEASURE, TOTAL_SCORE

PAIR_COLUMNS = ("ccn", BOARDING, TOTAL_SCORE)
QUARTILES = ("Q1 (fastest)", "Q2", "Q3", "Q4 (slowest)")

BOOTSTRAP_RESAMPLES = 500
CI_QUANTILES = (0.025, 0.975)

# Much finer than the resampling error, but much coarser than floating-point noise from summation order.
CI_DECIMALS = 8

# The approximate percentile uses 2 ** 9 buckets, each boundary with a relative rank error of at most 1e-4.
PERCENTILE_BITS = 9
PERCENTILE_ACCURACY = 10_000


def filter_complete_pairs(mart: DataFrame) -> DataFrame:
    """Return the hospitals that have both a boarding time and a total score."""
    return mart.select(*PAIR_COLUMNS).filter(
        F.isnotnull(BOARDING) & F.isnotnull(TOTAL_SCORE)
    )


def _with_constant_group(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("population", F.lit("all"))


def with_quartile(pairs: DataFrame, row_bound: float = math.inf) -> DataFrame:
    """Add each hospital's equal-frequency boarding time quartile and that quartile's bin edges.

    Tied values always share a quartile, so quartiles may differ in size or be empty. See
    `scan_in_order` for `row_bound`.
    """
    probabilities = {
        f"edge_{index}": index / len(QUARTILES) for index in range(len(QUARTILES) + 1)
    }
    quantiles = compute_exact_quantiles(
        _with_constant_group(pairs), ["population"], BOARDING, probabilities, row_bound
    ).first()
    edges = [
        F.lit(quantiles[name] if quantiles else None).cast("double")
        for name in probabilities
    ]
    index = sum((F.col(BOARDING) > edge).cast("int") for edge in edges[1:-1])
    return pairs.withColumns(
        {
            "boarding_quartile": F.get(F.lit(list(QUARTILES)), index),
            "lower_edge": F.get(F.array(*edges), index),
            "upper_edge": F.get(F.array(*edges), index + 1),
        }
    )


def summarize_quartiles(mart: DataFrame) -> DataFrame:
    """Return mean boarding minutes and score per quartile, with the overall rank correlation on each row."""
    hospitals, hospital_count = materialize_with_count(mart.select(*PAIR_COLUMNS))
    pairs = filter_complete_pairs(hospitals)
    quartiles, correlation = run_concurrently(
        mart.sparkSession,
        [
            lambda: with_quartile(pairs, hospital_count),
            lambda: compute_correlations(
                _with_constant_group(pairs), ["population"], BOARDING, TOTAL_SCORE
            ).first(),
        ],
    )
    pair_count = F.lit(correlation.n_pairs if correlation else 0).cast("bigint")
    rho = F.lit(correlation.spearman_rho if correlation else None).cast("double")
    return quartiles.groupBy("boarding_quartile").agg(
        F.count("*").alias("n_hospitals"),
        mean(BOARDING).alias("mean_boarding_minutes"),
        mean(TOTAL_SCORE).alias("mean_total_performance_score"),
        F.lit(hospital_count).cast("bigint").alias("n_in_mart"),
        pair_count.alias("n_with_both"),
        F.round(rho, 4).alias("spearman_rho"),
        F.round(correlation_p_value(rho, pair_count), 4).alias("p_value"),
    )


def bootstrap_means(
    quartiles: DataFrame, resamples: int = BOOTSTRAP_RESAMPLES
) -> DataFrame:
    """Return the mean score of each quartile, with a percentile bootstrap confidence interval.

    Uses a Poisson bootstrap, with each weight drawn from a hash of the hospital and resample ids.
    Aggregation happens map-side, so a task shuffles only one row per quartile and resample.
    """
    score = F.col(TOTAL_SCORE)
    resample_means = (
        quartiles.select("boarding_quartile", "ccn", score)
        # Spark sizes tasks by their input, which doesn't account for the explode below.
        .repartition(quartiles.sparkSession.sparkContext.defaultParallelism, "ccn")
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
        .withColumn("uniform", deterministic_uniform("ccn", "resample"))
        .withColumn("weight", uniform_to_poisson("uniform"))
        .groupBy("boarding_quartile", "resample")
        .agg(weighted_mean(score, "weight").alias("mean"))
    )
    intervals = resample_means.groupBy("boarding_quartile").agg(
        F.percentile("mean", CI_QUANTILES).alias("interval")
    )
    observed_stats = quartiles.groupBy("boarding_quartile").agg(
        F.count("*").alias("n_hospitals"),
        mean(score).alias("mean_total_score"),
        F.min(score).alias("lowest"),
        F.max(score).alias("highest"),
    )
    ci_bounds = [F.round(F.col("interval")[index], CI_DECIMALS) for index in (0, 1)]
    # Clamp to the observed range, since rounding could put a mean of identical scores just outside it.
    low, high = (F.least(F.greatest(bound, "lowest"), "highest") for bound in ci_bounds)
    return observed_stats.join(intervals, "boarding_quartile").select(
        "boarding_quartile",
        "n_hospitals",
        "mean_total_score",
        low.alias("ci_low"),
        high.alias("ci_high"),
    )


def approximate_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate each hospital's boarding time percentile by binary search over approximate quantiles."""
    boarding_times, hospital_count = materialize_with_count(
        readings.filter(F.col("measure_id") == BOARDING_MEASURE)
        .groupBy("ccn")
        .agg(F.max("reported_value").alias(BOARDING))
    )
    num_buckets = 2**PERCENTILE_BITS
    probabilities = F.expr(
        f"array({', '.join(f'{bucket / num_buckets}D' for bucket in range(1, num_buckets))})"
    )
    quantiles = boarding_times.agg(
        F.approx_percentile(BOARDING, probabilities, PERCENTILE_ACCURACY)
    ).scalar()

    def advance_search(position: Column, stride: Column) -> Column:
        is_below = F.get("quantiles", position + stride - 1) < F.col(BOARDING)
        return F.when(is_below, position + stride).otherwise(position)

    strides = F.lit([2**bit for bit in reversed(range(PERCENTILE_BITS))])
    approx_rank = F.ceil(
        F.aggregate(strides, F.lit(0), advance_search) * (hospital_count / num_buckets)
    )
    percentile = F.least(approx_rank / max(hospital_count - 1, 1), F.lit(1.0))
    return boarding_times.withColumn("quantiles", quantiles).select(
        "ccn", BOARDING, percentile.alias("approx_percentile")
    )


def boarding_finding(
    spark: SparkSession, data_dir: str, *, mart_path: str | None = None
) -> DataFrame:
    """Return the mean total score by boarding quartile, with Spearman's correlation and its p-value.

    Reads the mart at `mart_path` if given, otherwise the warehouse for `data_dir`.
    """
    if mart_path:
        return summarize_quartiles(read_parquet(spark, mart_path))
    return summarize_quartiles(
        StarSchema.open(spark, data_dir).mart_columns(*PAIR_COLUMNS)
    )


def boarding_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each hospital with both metrics to its boarding quartile, as a drill-down of `boarding_finding`."""
    scored_hospitals = StarSchema.open(spark, data_dir).scored_columns(*PAIR_COLUMNS)
    return with_quartile(
        *materialize_with_count(filter_complete_pairs(scored_hospitals))
    )


def bootstrap_quartile_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the mean score of each boarding quartile."""
    return bootstrap_means(boarding_quartiles(spark, data_dir))


def approx_boarding_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hospital's national boarding percentile to within 0.01, without a sort."""
    return approximate_percentiles(StarSchema(spark, data_dir).valued_readings)
