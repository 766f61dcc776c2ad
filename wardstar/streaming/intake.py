"""Streaming ingestion and data quality monitoring for care deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.dates import utc_day
from wardstar.plans.intake.extracts import (
    EXTRACT_COLUMNS,
    MEASURE_EXTRACT,
    filter_emergency_lines,
    emergency_records,
)
from wardstar.plans.intake.standardize import (
    is_available,
    get_defect_conditions,
    reading_lines,
    get_invalid_lines,
)
from wardstar.session import run_concurrently
from wardstar.sources.deliveries import split_files
from wardstar.sources.scratch import resolve_output_dir, persisted
from wardstar.streaming.feeds import process_available_batches, read_feed
from wardstar.streaming.lines import append_deduplicated, get_earliest_submission_micros
from wardstar.streaming.sinks import AppendTable, UpsertTable
from wardstar.vocabulary import READING_KEY, SUBMISSION_ORDER

# Care export columns needed to build readings.
READING_FEED_COLUMNS = (*SUBMISSION_ORDER, *EXTRACT_COLUMNS[MEASURE_EXTRACT])

# The entire care file is rejected if any of these headers is missing.
REQUIRED_HEADERS = (
    "Facility ID",
    "Condition",
    "Measure ID",
    "Score",
    "Start Date",
    "End Date",
)


def _extract_readings(lines_df: DataFrame) -> DataFrame:
    score_columns = ("score_numeric", "score_raw", "score_available")
    return reading_lines(lines_df).select(
        "line_id", "submitted_at", *READING_KEY, *score_columns
    )


def classify_files(files_df: DataFrame) -> DataFrame:
    """Split care files into header and records, and set `file_status`: 'empty', 'rejected' or 'loaded'."""
    missing_headers = F.array_except(F.lit(list(REQUIRED_HEADERS)), "header")
    status = F.when(F.size("records") == 0, "empty").when(
        F.size(missing_headers) > 0, "rejected"
    )
    care_files_df = files_df.filter(F.col("source_name") == "care").select(
        "file_id", "content"
    )
    return split_files(care_files_df).withColumn(
        "file_status", status.otherwise("loaded")
    )


def build_ledger_entries(files_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Return one row per classified file, with its status and its row count in `landed_df`."""
    counts_df = landed_df.groupBy("file_id").count()
    return files_df.join(counts_df, "file_id", "left").select(
        "file_id", "file_status", F.zeroifnull("count").alias("landed_rows")
    )


def daily_quality(care_export: DataFrame) -> DataFrame:
    """Count total rows and rows with each data quality issue, per UTC day and condition."""
    issue_conditions = {**get_defect_conditions(), "withheld": ~is_available("score")}
    return care_export.groupBy(
        utc_day("submitted_at").alias("submitted_day"), "condition_name"
    ).agg(
        F.count("*").alias("row_count"),
        *[
            F.count_if(predicate).alias(name)
            for name, predicate in issue_conditions.items()
        ]
    )


def stream_ingest_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate emergency lines across deliveries, append the valid ones and quarantine the rest."""
    output_dir = resolve_output_dir(spark, output_dir)
    feed_df = read_feed(
        spark, data_dir, "care_export", output_dir, READING_FEED_COLUMNS
    )
    lines_df = filter_emergency_lines(feed_df)
    readings_table = AppendTable(
        spark, output_dir, "reading_lines", _extract_readings(lines_df).schema
    )
    quarantine_table = AppendTable(
        spark, output_dir, "unusable_reading_lines", get_invalid_lines(lines_df).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        earliest_micros = get_earliest_submission_micros(batch_df)
        if earliest_micros is None:
            return
        run_concurrently(
            spark,
            [
                lambda: append_deduplicated(
                    readings_table,
                    _extract_readings(batch_df),
                    batch_id,
                    earliest_micros,
                ),
                lambda: append_deduplicated(
                    quarantine_table,
                    get_invalid_lines(batch_df),
                    batch_id,
                    earliest_micros,
                ),
            ],
        )

    process_available_batches(
        lines_df, write_batch, output_dir, "stream_ingest_readings"
    )
    return readings_table.read()


def stream_care_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest emergency records from care files as they arrive, and return the file ledger."""
    output_dir = resolve_output_dir(spark, output_dir)
    files_df = classify_files(read_feed(spark, data_dir, "export_files", output_dir))
    landing_table = AppendTable(
        spark, output_dir, "emergency_records", emergency_records(files_df).schema
    )
    ledger_table = AppendTable(
        spark,
        output_dir,
        "file_ledger",
        build_ledger_entries(files_df, landing_table.read()).schema,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            landing_table.write(
                emergency_records(batch_df.filter(F.col("file_status") == "loaded")),
                batch_id,
            )
            ledger_table.write(
                build_ledger_entries(batch_df, landing_table.read_batches([batch_id])),
                batch_id,
            )

    process_available_batches(files_df, write_batch, output_dir, "stream_care_files")
    return ledger_table.read()


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert daily counts of missing keys, invalid dates and withheld scores per condition."""
    output_dir = resolve_output_dir(spark, output_dir)
    counts_df = daily_quality(
        read_feed(spark, data_dir, "care_export", output_dir, READING_FEED_COLUMNS)
    )
    key = ["submitted_day", "condition_name"]
    table = UpsertTable(spark, output_dir, "daily_quality", counts_df.schema, key)
    process_available_batches(
        counts_df, table.write, output_dir, "stream_daily_quality", output_mode="update"
    )
    return table.read()
