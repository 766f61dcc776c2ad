"""Payment tier analyses: impact rollups, threshold calibration and tier transitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.functions.means import mean
from wardstar.operators.ranks import compute_exact_quantiles
from wardstar.plans.upkeep.restatements import with_payment_factors
from wardstar.plans.warehouse.star import StarSchema
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import read_table
from wardstar.vocabulary import IMPACT, TIER, TOTAL_SCORE


def roll_up_impact(performance: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Aggregate hospital count, mean score and net impact per fiscal year, with state and tier subtotals."""
    year_col = "fiscal_year"
    base_aggregates = (
        performance.join(hospitals.select("hospital_key", "state"), "hospital_key")
        .groupBy(year_col, "state", TIER)
        .agg(
            F.count("*").alias("rows"),
            F.sum(TOTAL_SCORE).alias("points"),
            F.sum(IMPACT).alias("impact"),
        )
    )
    rollup_level = F.concat_ws(
        "_",
        F.lit("year"),
        F.when(F.grouping("state") == 0, "state"),
        F.when(F.grouping(TIER) == 0, "tier"),
    )
    grouping_sets = [
        [year_col],
        [year_col, "state"],
        [year_col, TIER],
        [year_col, "state", TIER],
    ]
    totals = base_aggregates.groupingSets(grouping_sets, year_col, "state", TIER).agg(
        rollup_level.alias("rollup_level"),
        F.sum("rows").alias("hospitals"),
        (F.sum("points") / F.sum("rows")).alias("mean_total_score"),
        F.round(F.zeroifnull(F.sum("impact")), 2).alias("net_impact"),
    )
    return totals.select("rollup_level", *totals.drop("rollup_level").columns)


def build_quartile_tiers(scores: DataFrame) -> DataFrame:
    """Build four tiers per fiscal year, with lower bounds at 0 and that year's total score quartiles."""
    quartiles = compute_exact_quantiles(
        scores, ["fiscal_year"], TOTAL_SCORE, {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    )
    lower_bounds = F.array(F.lit(0.0), "q1", "q2", "q3")
    yearly_bounds = materialize(
        quartiles.select("fiscal_year", lower_bounds.alias("floors"))
    )
    eligible_tiers = [
        F.when(F.col("floors")[index] <= F.col(TOTAL_SCORE), index)
        for index in range(4)
    ]
    tier_stats = (
        scores.join(yearly_bounds, "fiscal_year")
        .groupBy("fiscal_year", F.greatest(*eligible_tiers).alias("index"))
        .agg(
            F.count("*").alias("hospitals"), mean(TOTAL_SCORE).alias("mean_total_score")
        )
    )
    tiers = yearly_bounds.select(
        "fiscal_year", F.posexplode("floors").alias("index", "min_score")
    )
    return tiers.join(tier_stats, ["fiscal_year", "index"], "left").select(
        "fiscal_year",
        (F.col("index") + 1).alias("tier_number"),
        "min_score",
        F.zeroifnull("hospitals").alias("hospitals"),
        "mean_total_score",
    )


def count_tier_transitions(performance: DataFrame) -> DataFrame:
    """Count tier transitions between consecutive fiscal years."""
    prior_year = performance.select(
        "hospital_key",
        F.try_add("fiscal_year", F.lit(1)).alias("fiscal_year"),
        F.col(TIER).alias("from_tier"),
        F.col(TOTAL_SCORE).alias("score_before"),
    )
    # The window runs over the aggregated transitions, so a partition has one row per destination tier.
    from_tier_total = F.sum(F.count("*")).over(
        Window.partitionBy("fiscal_year", "from_tier")
    )
    return (
        performance.join(prior_year, ["hospital_key", "fiscal_year"])
        .groupBy("fiscal_year", "from_tier", F.col(TIER).alias("to_tier"))
        .agg(
            F.count("*").alias("hospitals"),
            (F.count("*") / from_tier_total).alias("share_of_from"),
            mean("score_before").alias("mean_score_before"),
            mean(TOTAL_SCORE).alias("mean_score_after"),
        )
    )


def compare_rates(performance: DataFrame) -> DataFrame:
    """Compare assumed and published adjustment rates per fiscal year and tier.

    A published factor of 1.01 is a rate of 0.01. Rows missing a tier or a factor are excluded.
    """
    assumed_rate = F.col("synthetic_adjustment_rate")
    published_rate = F.col("payment_adjustment_factor") - 1
    return (
        performance.filter(assumed_rate.isNotNull() & published_rate.isNotNull())
        .groupBy("fiscal_year", TIER, assumed_rate)
        .agg(
            F.count("*").alias("hospitals"),
            mean(published_rate).alias("mean_published_rate"),
            mean(F.abs(published_rate - assumed_rate)).alias("mean_absolute_gap"),
        )
    )


def impact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the synthetic dollar impact by fiscal year, state and tier, with subtotals."""
    star = StarSchema.open(spark, data_dir)
    return roll_up_impact(star.fact_performance, star.dim_hospital)


def calibrate_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive tier thresholds from each fiscal year's distribution of total scores."""
    return build_quartile_tiers(read_table(spark, data_dir, "hospital_scores"))


def tier_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tier's assumed rate with the published factors to validate the impact estimate."""
    payment_factors = read_table(spark, data_dir, "payment_factors")
    return compare_rates(
        with_payment_factors(
            StarSchema.open(spark, data_dir).fact_performance, payment_factors
        )
    )


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how hospitals move between payment tiers from one fiscal year to the next."""
    return count_tier_transitions(StarSchema.open(spark, data_dir).fact_performance)
