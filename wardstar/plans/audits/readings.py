"""Data quality audits of ED readings: suppressed scores, reporting gaps and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators.ordered import preceding_max, scan_in_order
from wardstar.operators.ranks import compute_exact_quantiles
from wardstar.operators.relational import join_null_safe
from wardstar.plans.warehouse.star import StarSchema
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import read_table

# Tukey's outer fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3


def count_footnotes(ed_readings: DataFrame) -> DataFrame:
    """Count total readings, withheld readings and hospitals per measure and footnote code."""
    footnote_codes = F.array_distinct(
        F.array_remove(F.split(F.trim("footnote"), " *, *"), "")
    )
    withheld_count = F.count_if(~F.col("score_available"))
    return (
        ed_readings.withColumn("footnote_code", F.explode_outer(footnote_codes))
        .groupBy("measure_id", "footnote_code")
        .agg(
            F.count("*").alias("readings"),
            withheld_count.alias("withheld"),
            (withheld_count / F.count("*")).alias("withheld_share"),
            F.count_distinct("facility_id").alias("hospitals"),
        )
    )


def find_coverage_gaps(ed_readings: DataFrame) -> DataFrame:
    """Return the gaps between reporting periods with an available score, per hospital and measure."""
    start = F.col("start_date")
    end = F.col("end_date")
    periods_df = ed_readings.filter(F.col("score_available") & (start <= end))
    partition_keys = ["ccn", "measure_id"]
    coverage_df = scan_in_order(
        periods_df.select(F.col("facility_id").alias("ccn"), "measure_id", start, end),
        partition_keys,
        [start, end],
        {"covered_until": preceding_max(end)},
    )
    gap_days = F.datediff(start, "covered_until") - 1
    return coverage_df.filter(gap_days > 0).select(
        *partition_keys,
        F.date_add("covered_until", 1).alias("gap_start"),
        F.date_sub(start, 1).alias("gap_end"),
        gap_days.alias("gap_days"),
    )


def find_outliers(valued_readings: DataFrame) -> DataFrame:
    """Return the readings outside Tukey's outer fences for their measure and year."""
    columns = ("ccn", "measure_id", "start_date", "end_date", "reported_value")
    group_keys = ["measure_id", "end_year"]
    readings_df = valued_readings.select(*columns, F.year("end_date").alias("end_year"))
    q1, q3 = F.col("q1"), F.col("q3")
    fences_df = compute_exact_quantiles(
        readings_df, group_keys, "reported_value", {"q1": 0.25, "q3": 0.75}
    ).select(
        *group_keys,
        (q1 - IQR_MULTIPLIER * (q3 - q1)).alias("lower_fence"),
        (q3 + IQR_MULTIPLIER * (q3 - q1)).alias("upper_fence"),
    )
    is_inlier = F.col("reported_value").between(
        F.col("lower_fence"), F.col("upper_fence")
    )
    return (
        join_null_safe(readings_df, materialize(fences_df), group_keys)
        .filter(~is_inlier)
        .drop("end_year")
    )


def suppression_by_footnote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the score suppression rate per measure and footnote code."""
    return count_footnotes(read_table(spark, data_dir, "ed_readings"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date ranges with no available score between a hospital's reporting periods."""
    return find_coverage_gaps(read_table(spark, data_dir, "ed_readings"))


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier readings, which max aggregation would otherwise propagate to the mart."""
    return find_outliers(StarSchema(spark, data_dir).valued_readings)
