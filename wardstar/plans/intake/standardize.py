"""Stage two: clean, cast and deduplicate hospitals and readings.

IDs are zero-padded before deduplication so that 7001 and 007001 resolve to the same hospital.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions import ColumnOrName
from wardstar.functions.dates import to_export_date
from wardstar.functions.logic import any_null
from wardstar.functions.numbers import to_number
from wardstar.functions.text import (
    five_digit_zip,
    fold,
    is_blank,
    null_if_empty,
    padded_id,
)
from wardstar.operators.quality import (
    RowCountMin,
    build_primary_key_rules,
    validate_and_write,
)
from wardstar.operators.relational import latest_per_key, filter_without_pushdown
from wardstar.plans.intake import extracts
from wardstar.session import run_concurrently
from wardstar.sources.scratch import resolve_output_dir, persisted
from wardstar.sources.tables import read_table, write_table
from wardstar.vocabulary import (
    HOSPITAL_KEY,
    MINUTE_MEASURES,
    READING_KEY,
    SUBMISSION_ORDER,
    UNKNOWN,
    WITHHELD_SCORES,
)


def is_available(score: ColumnOrName) -> Column:
    """Return a predicate matching scores that are neither missing nor withheld."""
    return ~F.coalesce(score, F.lit("")).isin("", *WITHHELD_SCORES)


def get_defect_conditions() -> dict[str, Column]:
    """Return the predicates that invalidate a raw care row, keyed by defect name in priority order."""
    return {
        "no_id": is_blank("facility_id"),
        "no_measure": null_if_empty("measure_id").isNull(),
        "bad_date": to_export_date("start_date").isNull()
        | to_export_date("end_date").isNull(),
    }


def get_first_defect() -> Column:
    """Return the name of a raw care row's first defect, or null if the row is valid."""
    return F.coalesce(
        *[
            F.when(condition, name)
            for name, condition in get_defect_conditions().items()
        ]
    )


def get_invalid_lines(df: DataFrame) -> DataFrame:
    """Return the invalid ED rows with their raw values and a `defect` column."""
    return df.withColumn("defect", get_first_defect()).filter(F.isnotnull("defect"))


def clean_hospital_lines(df: DataFrame) -> DataFrame:
    """Return the cleaned hospital attributes for each row with a non-blank facility ID."""
    return df.filter(~is_blank("facility_id")).select(
        padded_id("facility_id").alias("facility_id"),
        F.trim("facility_name").alias("facility_name"),
        "address",
        F.col("city_town").alias("city"),
        fold("state").alias("state"),
        five_digit_zip("zip_code").alias("zip_code"),
        F.coalesce("county_parish", F.lit(UNKNOWN)).alias("county"),
        F.coalesce("telephone_number", F.lit(UNKNOWN)).alias("telephone_number"),
        *SUBMISSION_ORDER,
    )


def _parse_readings(df: DataFrame, *extra_columns: Column) -> DataFrame:
    return df.select(
        padded_id("facility_id").alias("facility_id"),
        "measure_id",
        "measure_name",
        to_export_date("start_date").alias("start_date"),
        to_export_date("end_date").alias("end_date"),
        F.when(F.col("measure_id").isin(*MINUTE_MEASURES), to_number("score")).alias(
            "score_numeric"
        ),
        F.col("score").alias("score_raw"),
        is_available("score").alias("score_available"),
        "sample_size",
        "footnote",
        *SUBMISSION_ORDER,
        *extra_columns,
    )


def reading_lines(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Parse valid ED rows into typed readings, including corrections and duplicates."""
    return filter_without_pushdown(
        _parse_readings(df, *extra_columns), ~any_null(READING_KEY)
    )


def get_latest_hospitals(df: DataFrame) -> DataFrame:
    """Return the latest hospital record for each zero-padded facility ID."""
    latest_df = latest_per_key(clean_hospital_lines(df), HOSPITAL_KEY, SUBMISSION_ORDER)
    return latest_df.drop(*SUBMISSION_ORDER)


def get_latest_readings(df: DataFrame) -> DataFrame:
    """Return the latest valid reading for each hospital, measure and reporting period."""
    latest_df = latest_per_key(reading_lines(df), READING_KEY, SUBMISSION_ORDER)
    return latest_df.drop(*SUBMISSION_ORDER)


def write_hospitals(
    spark: SparkSession, extract_dir: str, output_dir: str
) -> DataFrame:
    """Build, validate and write `hospital_reference` from the hospital extract."""
    extract_df = extracts.read_extract(spark, extract_dir, extracts.HOSPITAL_EXTRACT)
    rules = [RowCountMin(minimum=1), *build_primary_key_rules(HOSPITAL_KEY)]
    with persisted(get_latest_hospitals(extract_df)) as hospitals_df:
        return validate_and_write(hospitals_df, output_dir, "hospital_reference", rules)


def write_readings(
    spark: SparkSession, extract_dir: str, output_dir: str, quarantine_dir: str
) -> DataFrame:
    """Build, validate and write `ed_readings` from the measure extract, and quarantine invalid rows.

    CSV parsing dominates the cost, so both tables are built from a single scan. Invalid rows
    survive deduplication because their key includes the entire raw row.
    """
    extract_df = extracts.read_extract(spark, extract_dir, extracts.MEASURE_EXTRACT)
    typed_df = _parse_readings(extract_df, F.struct("*").alias("line"))
    typed_df = typed_df.withColumn(
        "unusable", F.when(any_null(READING_KEY), F.col("line"))
    ).drop("line")
    rules = [RowCountMin(minimum=1), *build_primary_key_rules(READING_KEY)]
    with persisted(
        latest_per_key(typed_df, [*READING_KEY, "unusable"], SUBMISSION_ORDER)
    ) as latest_df:
        readings_df = latest_df.filter(F.isnull("unusable")).drop(
            "unusable", *SUBMISSION_ORDER
        )
        invalid_df = get_invalid_lines(
            latest_df.filter(F.isnotnull("unusable")).select("unusable.*")
        )
        written_df, _ = run_concurrently(
            spark,
            [
                lambda: validate_and_write(
                    readings_df, output_dir, "ed_readings", rules
                ),
                lambda: write_table(invalid_df, quarantine_dir, "unusable_care_lines"),
            ],
        )
    return written_df


def standardize_hospitals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    extract_dir: str | None = None
) -> DataFrame:
    """Write and return one cleaned, validated row per hospital.

    Reads the extracts from `extract_dir` if given; otherwise runs stage one on `care_export` first.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    return write_hospitals(
        spark, extract_dir or _run_ingest(spark, data_dir, output_dir), output_dir
    )


def standardize_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    extract_dir: str | None = None
) -> DataFrame:
    """Write and return one typed, validated row per reading.

    Reads the extracts from `extract_dir` if given; otherwise runs stage one on `care_export` first.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    extract_dir = extract_dir or _run_ingest(spark, data_dir, output_dir)
    return write_readings(spark, extract_dir, output_dir, output_dir)


def _run_ingest(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    extracts.ingest(read_table(spark, data_dir, "care_export"), output_dir, output_dir)
    return output_dir
