"""Hospital attribute history and point-in-time readings, reconstructed from submissions."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.dates import utc_day
from wardstar.operators.ordered import (
    next_row,
    previous_row,
    scan_in_order,
    preceding_sum,
)
from wardstar.operators.relational import latest_per_key
from wardstar.plans.intake.extracts import filter_keyed_lines
from wardstar.plans.intake.standardize import clean_hospital_lines, reading_lines
from wardstar.sources.scratch import materialize_with_count, resolve_output_dir
from wardstar.sources.tables import read_table, write_table
from wardstar.vocabulary import HOSPITAL_KEY, SUBMISSION_ORDER

VERSIONED_ATTRIBUTES = ("facility_name", "state", "zip_code")

# The quarterly reporting dates.
REPORTING_DATES = (
    date(2026, 1, 1),
    date(2026, 4, 1),
    date(2026, 7, 1),
    date(2026, 10, 1),
)


def build_attribute_history(care_export: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one row per version of a hospital's name, state and ZIP code."""
    lines = clean_hospital_lines(filter_keyed_lines(care_export))
    submissions = latest_per_key(
        lines.select(
            *HOSPITAL_KEY,
            *SUBMISSION_ORDER,
            F.struct(*VERSIONED_ATTRIBUTES).alias("attributes"),
        ),
        [*HOSPITAL_KEY, "submitted_at"],
        ["line_id"],
    ).drop("line_id")
    submissions, row_count = materialize_with_count(submissions)
    scan_by_time = partial(
        scan_in_order,
        group_by=HOSPITAL_KEY,
        order_by=["submitted_at"],
        row_bound=row_count,
    )
    lagged = scan_by_time(
        submissions, scans={"previous": previous_row("attributes")}, store=False
    )
    changes = lagged.filter(~F.equal_null("attributes", "previous.attributes")).drop(
        "previous"
    )
    versions = scan_by_time(
        changes,
        scans={"earlier": preceding_sum(F.lit(1)), "next": next_row("submitted_at")},
    )
    return versions.select(
        *HOSPITAL_KEY,
        (F.col("earlier") + 1).cast("int").alias("version_number"),
        "attributes.*",
        F.col("submitted_at").alias("valid_from"),
        F.col("next.submitted_at").alias("valid_to"),
        F.isnull("next").alias("is_current"),
    )


def get_readings_as_of(care_export: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the latest reading per hospital and measure among those submitted before each date (UTC).

    A single max over a struct selects the latest submission for the latest reporting window, so one
    aggregation covers all dates.
    """
    output_columns = ("start_date", "end_date", "score_raw", "score_available")
    line = F.struct(
        "end_date", "start_date", *SUBMISSION_ORDER, "score_raw", "score_available"
    )
    submitted_date = utc_day("submitted_at")
    map_args = [
        expr
        for day in dates
        for expr in (F.lit(day), F.max(F.when(submitted_date < day, line)))
    ]
    series_key = ["facility_id", "measure_id"]
    return (
        reading_lines(filter_keyed_lines(care_export))
        .groupBy(*series_key)
        .agg(F.create_map(*map_args).alias("known"))
        .select(*series_key, F.explode("known").alias("as_of", "line"))
        .filter(F.isnotnull("line"))
        .select("as_of", *series_key, *[f"line.{name}" for name in output_columns])
    )


def hospital_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 hospital dimension that tracks name, state and ZIP code."""
    versions = build_attribute_history(read_table(spark, data_dir, "care_export"))
    return write_table(
        versions, resolve_output_dir(spark, output_dir), "hospital_history"
    )


def readings_as_of(
    spark: SparkSession, data_dir: str, *, dates: Sequence[date] = REPORTING_DATES
) -> DataFrame:
    """Reproduce each hospital's most recent readings as they were known at past reporting dates."""
    return get_readings_as_of(read_table(spark, data_dir, "care_export"), dates)
