"""Staging models: the landed tables conformed to warehouse column names and types."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.numbers import to_number, to_rounded_number
from wardstar.vocabulary import (
    DOMAIN_SCORES,
    MEASURE_COLUMNS,
    READING_KEY,
    TOTAL_SCORE,
    VOLUME,
    VOLUME_MEASURE,
)

# The reading columns required to recompute a hospital's summary.
SUMMARY_INPUTS = (*READING_KEY, "score_raw", "score_available")

# Maps each measure ID to its summary column.
SUMMARY_COLUMN_BY_MEASURE = {VOLUME_MEASURE: VOLUME, **MEASURE_COLUMNS}


def _trim_columns(*names: str) -> list[Column]:
    return [F.trim(name).alias(name) for name in names]


def reported_value() -> Column:
    """Return a landed reading's score as a number, or null if it is unavailable or non-numeric."""
    return F.when(F.col("score_available"), to_number("score_raw"))


def build_staged_hospitals(hospital_reference: DataFrame) -> DataFrame:
    """Stage the hospitals from the ED source, trimming string columns."""
    return hospital_reference.select(
        F.col("facility_id").alias("ccn"),
        F.trim("facility_name").alias("hospital_name"),
        *_trim_columns(
            "address", "city", "state", "zip_code", "county", "telephone_number"
        ),
    )


def build_staged_scores(hospital_scores: DataFrame) -> DataFrame:
    """Stage the score records for all fiscal years, trimming strings and leaving scores unchanged."""
    return hospital_scores.select(
        F.col("facility_id").alias("ccn"),
        "fiscal_year",
        F.trim("facility_name").alias("hospital_name"),
        *_trim_columns("state", "city", "county", "zip_code"),
        *DOMAIN_SCORES,
        TOTAL_SCORE,
    )


def build_staged_readings(ed_readings: DataFrame) -> DataFrame:
    """Stage the readings, populating `reported_value` where the score is available and numeric."""
    return ed_readings.select(
        F.col("facility_id").alias("ccn"),
        "measure_id",
        "measure_name",
        "start_date",
        "end_date",
        reported_value().alias("reported_value"),
        "score_raw",
        "score_available",
        to_rounded_number("sample_size").alias("sample_size"),
        F.col("footnote").alias("footnote_code"),
    )


def filter_readings_for_columns(
    ed_readings: DataFrame, columns: Collection[str]
) -> DataFrame:
    """Filter the readings to the measures that feed the given summary columns."""
    measure_ids = [
        measure_id
        for measure_id, column in SUMMARY_COLUMN_BY_MEASURE.items()
        if column in columns
    ]
    return ed_readings.filter(F.col("measure_id").isin(measure_ids))


def summarize_readings(ed_readings: DataFrame) -> DataFrame:
    """Pivot to one row per hospital with the maximum of each ED measure across all reporting windows.

    A max over strings forces Spark to sort its whole input, so the volume category is aggregated separately.
    """
    ccn = F.col("facility_id").alias("ccn")
    measure = F.col("measure_id")
    values_df = ed_readings.select(ccn, measure, reported_value().alias("value"))
    pivoted_df = values_df.groupBy("ccn").agg(
        *[
            F.max(F.when(measure == key, F.col("value"))).alias(name)
            for key, name in MEASURE_COLUMNS.items()
        ]
    )
    volumes_df = (
        ed_readings.filter(measure == VOLUME_MEASURE)
        .groupBy(ccn)
        .agg(F.max("score_raw").alias(VOLUME))
    )
    return pivoted_df.join(volumes_df, "ccn", "left").select(
        "ccn", VOLUME, *MEASURE_COLUMNS.values()
    )
