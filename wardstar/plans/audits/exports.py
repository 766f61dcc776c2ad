"""Audits of the raw care export: row count reconciliation, duplicate detection and column profiling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.functions.dates import utc_month
from wardstar.functions.numbers import to_number
from wardstar.functions.text import padded_id
from wardstar.operators.relational import unpivot_columns, union_all
from wardstar.plans.intake.extracts import filter_emergency_lines, is_emergency
from wardstar.plans.intake.standardize import (
    get_first_defect,
    is_available,
    reading_lines,
)
from wardstar.sources.scratch import resolve_output_dir
from wardstar.sources.tables import read_table, create_report_df, write_table
from wardstar.vocabulary import (
    READING_KEY,
    SUBMISSION_ORDER,
    VOLUME_CLASSES,
    VOLUME_MEASURE,
    WITHHELD_SCORES,
)

HEAVY_HITTER_COLUMNS = ("facility_id", "state", "measure_id")
HEAVY_HITTER_THRESHOLD = 0.01

# 2 ** 14 registers give a HyperLogLog sketch of at most 16 kB with a standard error of 0.8%.
SKETCH_PRECISION = 14


def reconcile_row_counts(care_export: DataFrame) -> DataFrame:
    """Count export rows by submission month and standardization outcome.

    A single aggregation uses two grouping sets. The monthly set counts every valid row as superseded.
    The per-reading set then reclassifies one row as 'kept' in the month of its latest submission.
    """
    is_valid = F.col("outcome") == "superseded"
    outcome = F.when(
        is_emergency(), F.coalesce(get_first_defect(), F.lit("superseded"))
    )
    # A valid date has only one string representation, so the key can use it without parsing.
    reading_key = F.struct(
        padded_id("facility_id"), "measure_id", "start_date", "end_date"
    )
    lines = care_export.withColumn(
        "outcome", outcome.otherwise("other_condition")
    ).select(
        "outcome",
        "submitted_at",
        utc_month("submitted_at").alias("month"),
        F.when(is_valid, reading_key).alias("reading"),
    )
    group_counts = lines.groupingSets(
        [["month", "outcome"], ["reading"]], "month", "outcome", "reading"
    ).agg(
        F.count("*").alias("rows"),
        utc_month(F.max("submitted_at")).alias("submitted_month"),
    )
    count_deltas = F.when(F.isnotnull("outcome"), F.create_map("outcome", "rows")).when(
        F.isnotnull("reading"), F.create_map(*map(F.lit, ("kept", 1, "superseded", -1)))
    )
    return (
        group_counts.select(
            "submitted_month", F.explode(count_deltas).alias("outcome", "rows")
        )
        .groupBy("submitted_month", "outcome")
        .agg(F.sum("rows").alias("row_count"))
        .filter(F.col("row_count") > 0)
    )


def find_duplicate_readings(care_export: DataFrame) -> DataFrame:
    """Find reading keys with multiple valid rows and summarize how those rows differ."""
    versioned_score = F.struct(*SUBMISSION_ORDER, "score_raw")
    lines = reading_lines(filter_emergency_lines(care_export))
    # Redelivered lines are exact duplicates, so this yields one row per line.
    line_counts = lines.groupBy(*READING_KEY, *SUBMISSION_ORDER, "score_raw").count()
    key_stats = line_counts.groupBy(*READING_KEY).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("line_count"),
        F.count_distinct(F.coalesce("score_raw", F.lit(""))).alias("score_count"),
        F.min(versioned_score)["score_raw"].alias("first_score"),
        F.max(versioned_score)["score_raw"].alias("latest_score"),
    )
    return key_stats.filter(F.col("row_count") > 1)


def find_invalid_values(
    care_export: DataFrame, measure_reference: DataFrame
) -> DataFrame:
    """Find invalid measure IDs, volume classes and scores in emergency rows."""
    ed_measures = measure_reference.filter(F.col("source") == "ed_throughput").select(
        "measure_id", "source"
    )
    lines = filter_emergency_lines(care_export).join(ed_measures, "measure_id", "left")
    measure_id = F.col("measure_id")
    score = F.col("score")
    is_known_measure = F.isnotnull("source")
    is_volume = measure_id == VOLUME_MEASURE
    has_score = is_available(score)
    checks = {
        "measure_id": F.when(~is_known_measure, measure_id),
        "volume_class": F.when(
            is_volume & has_score & ~score.isin(*VOLUME_CLASSES), score
        ),
        "numeric_score": F.when(
            is_known_measure & ~is_volume & has_score & to_number(score).isNull(), score
        ),
    }
    return (
        lines.select("facility_id", unpivot_columns(checks, "check_name", "bad_value"))
        .filter(F.isnotnull("bad_value"))
        .groupBy("check_name", "bad_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(padded_id("facility_id")).alias("hospitals"),
        )
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return one row of profile metrics per string column, evaluating each distinct value only once."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    value_counts = (
        df.unpivot([], string_cols, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    all_columns_df = create_report_df(
        df.sparkSession, zip(string_cols), "column_name string"
    )
    value = F.col("value")
    conditions = {
        "row_count": F.lit(True),
        "null_rows": value.isNull(),
        "blank_rows": F.trim(value) == "",
        "sentinel_rows": value.isin(*WITHHELD_SCORES),
        "untrimmed_rows": value != F.trim(value),
        "leading_zero_rows": value.rlike(r"^0[0-9]++\z"),
    }
    return (
        union_all([value_counts, all_columns_df])
        .groupBy("column_name")
        .agg(
            *[
                F.zeroifnull(F.sum(F.when(cond, F.col("count")))).alias(name)
                for name, cond in conditions.items()
            ],
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: tuple[str, ...], threshold: float
) -> DataFrame:
    """Find values whose share of all rows exceeds `threshold`, using exact counts aggregated map-side."""
    total_rows = df.agg(F.count("*")).scalar()
    return (
        df.unpivot([], list(columns), "key_name", "key_value")
        .filter(F.isnotnull("key_value"))
        .groupBy("key_name", "key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", total_rows)
        .filter(F.col("estimated_rows") > F.col("total_rows") * threshold)
    )


def build_monthly_sketches(care_export: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HyperLogLog sketch of hospital IDs per measure and month."""
    lines = care_export.select(
        "measure_id",
        utc_month("submitted_at").alias("submitted_month"),
        padded_id("facility_id").alias("id"),
    )
    return (
        lines.dropna(subset=["measure_id", "id"])
        .groupBy("measure_id", "submitted_month")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("id", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_reporting_hospitals(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct hospitals from the sketches, one row per measure and month."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("measure_id").orderBy("submitted_month")
    )
    return sketches.select(
        "measure_id",
        "submitted_month",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("hospitals_in_month"),
        F.hll_sketch_estimate(cumulative_sketch).alias("hospitals_to_date"),
    )


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile care export row counts by outcome: filtered out, invalid, superseded or kept."""
    return reconcile_row_counts(read_table(spark, data_dir, "care_export"))


def duplicate_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List readings submitted more than once, distinguishing redeliveries from restatements."""
    return find_duplicate_readings(read_table(spark, data_dir, "care_export"))


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measure IDs, volume classes and raw scores that fail accepted-value checks."""
    measures = read_table(spark, data_dir, "measure_reference")
    return find_invalid_values(read_table(spark, data_dir, "care_export"), measures)


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the care export's string columns to help configure null tokens, lengths and types."""
    return profile_text_columns(read_table(spark, data_dir, "care_export"))


def heavy_export_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hospitals, states and measures that account for more than 1% of care export rows."""
    return find_heavy_hitters(
        read_table(spark, data_dir, "care_export"),
        HEAVY_HITTER_COLUMNS,
        HEAVY_HITTER_THRESHOLD,
    )


def approx_reporting_hospitals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per measure and month, then use the sketches to estimate reporting hospital counts."""
    sketches = build_monthly_sketches(read_table(spark, data_dir, "care_export"))
    return estimate_reporting_hospitals(
        write_table(
            sketches, resolve_output_dir(spark, output_dir), "reporting_sketches"
        )
    )
