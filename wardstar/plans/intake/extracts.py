"""Stage one: extract emergency department (ED) rows from the raw care data without transforming values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.logic import any_null
from wardstar.functions.text import null_if_empty
from wardstar.operators.quality import RowCountMin, check_table, raise_on_failure
from wardstar.operators.relational import latest_per_key, filter_without_pushdown
from wardstar.plans.intake.published import read_published_csv
from wardstar.session import run_concurrently
from wardstar.sources import csv_tables, deliveries
from wardstar.sources.csv_folders import read_csv_folder
from wardstar.sources.schemas import CARE_HEADERS
from wardstar.sources.scratch import materialize, resolve_output_dir
from wardstar.sources.tables import read_table, write_table
from wardstar.vocabulary import ED_CONDITION, HOSPITAL_KEY, SUBMISSION_ORDER

HOSPITAL_EXTRACT = "hospital_extract"
MEASURE_EXTRACT = "measure_extract"

# String columns of each extract. Both also include the ingestion metadata columns.
EXTRACT_COLUMNS = {
    HOSPITAL_EXTRACT: (
        "facility_id",
        "facility_name",
        "address",
        "city_town",
        "state",
        "zip_code",
        "county_parish",
        "telephone_number",
    ),
    MEASURE_EXTRACT: (
        "facility_id",
        "condition_name",
        "measure_id",
        "measure_name",
        "score",
        "sample_size",
        "footnote",
        "start_date",
        "end_date",
    ),
}

# Columns selected from ED records in source CSV files.
FILE_EXTRACT_COLUMNS = (
    "facility_id",
    "facility_name",
    "address",
    "measure_id",
    "score",
    "sample_size",
    "footnote",
    "start_date",
    "end_date",
)

_FILE_HEADERS = {
    header: column
    for header, column in CARE_HEADERS.items()
    if column in (*FILE_EXTRACT_COLUMNS, "condition_name")
}

_LINE_KEYS = ("facility_id", "measure_id")


def is_emergency() -> Column:
    """Return a predicate matching ED rows. The match is case- and whitespace-sensitive."""
    return F.col("condition_name") == ED_CONDITION


def filter_emergency_lines(care_export: DataFrame) -> DataFrame:
    """Return the ED rows, converting empty strings to null for consistency with the CSV extracts."""
    string_columns = [
        name for name, data_type in care_export.dtypes if data_type == "string"
    ]
    emergency_df = care_export.filter(is_emergency())
    return emergency_df.withColumns(
        {name: null_if_empty(name) for name in string_columns}
    )


def filter_keyed_lines(care_export: DataFrame) -> DataFrame:
    """Return the ED rows with non-null facility and measure IDs, which feed both extracts."""
    return filter_emergency_lines(care_export).filter(~any_null(_LINE_KEYS))


def ingest(care_export: DataFrame, extract_dir: str, quarantine_dir: str) -> None:
    """Write the hospital and measure extracts, and quarantine rows with null keys.

    Raises before writing anything if the extracts would be empty.
    """
    valid_df = filter_keyed_lines(care_export)
    # Null keys are already filtered out, so validation can stop scanning at the first row.
    if valid_df.isEmpty():
        raise_on_failure(
            check_table(valid_df, MEASURE_EXTRACT, [RowCountMin(minimum=1)])
        )

    measures_df = valid_df.select(*EXTRACT_COLUMNS[MEASURE_EXTRACT], *SUBMISSION_ORDER)
    attributes_df = valid_df.select(
        *EXTRACT_COLUMNS[HOSPITAL_EXTRACT], *SUBMISSION_ORDER
    )
    hospitals_df = latest_per_key(attributes_df, HOSPITAL_KEY, SUBMISSION_ORDER)
    null_key_df = filter_emergency_lines(care_export).filter(any_null(_LINE_KEYS))
    run_concurrently(
        care_export.sparkSession,
        [
            lambda: csv_tables.write_csv(
                hospitals_df, f"{extract_dir}/{HOSPITAL_EXTRACT}.csv"
            ),
            lambda: csv_tables.write_csv(
                measures_df, f"{extract_dir}/{MEASURE_EXTRACT}.csv"
            ),
            lambda: write_table(null_key_df, quarantine_dir, "keyless_care_lines"),
        ],
    )


def read_extract(spark: SparkSession, extract_dir: str, name: str) -> DataFrame:
    """Read the hospital or measure extract. Raises if `ingest` has not written it."""
    string_columns_ddl = ", ".join(
        f"{column} string" for column in EXTRACT_COLUMNS[name]
    )
    schema = f"{string_columns_ddl}, submitted_at timestamp, line_id bigint"
    return csv_tables.read_csv(spark, f"{extract_dir}/{name}.csv", schema)


def emergency_records(split_files: DataFrame) -> DataFrame:
    """Return the ED records from the source care files, preserving raw field values."""
    return _select_emergency_records(
        deliveries.read_records(split_files, _FILE_HEADERS, containing=ED_CONDITION)
    )


def _select_emergency_records(df: DataFrame) -> DataFrame:
    return filter_without_pushdown(df, is_emergency()).select(
        "file_id", *FILE_EXTRACT_COLUMNS
    )


def ingest_care_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
) -> DataFrame:
    """Write both extracts and return the hospital extract with a measure row count per hospital.

    The input is `care_export`, or the published CSV export at `csv_path`.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    if csv_path:
        # Materialize to avoid reparsing the CSV for validation and each of the three outputs.
        export_df = materialize(
            read_published_csv(spark, csv_path, "care_export").filter(is_emergency())
        )
    else:
        export_df = read_table(spark, data_dir, "care_export")
    ingest(export_df, output_dir, output_dir)
    measures_df = read_extract(spark, output_dir, MEASURE_EXTRACT)
    counts_df = measures_df.groupBy("facility_id").agg(
        F.count("*").alias("measure_rows")
    )
    hospitals_df = read_extract(spark, output_dir, HOSPITAL_EXTRACT).drop(
        *SUBMISSION_ORDER
    )
    return hospitals_df.join(counts_df, "facility_id")


def ingest_care_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load ED records from the care files in `export_files` or `csv_dir` into `emergency_extract`."""
    if csv_dir:
        records_df = _select_emergency_records(
            read_csv_folder(spark, csv_dir, _FILE_HEADERS)
        )
    else:
        files_df = deliveries.read_deliveries(spark, data_dir, "care")
        records_df = emergency_records(deliveries.split_files(files_df))
    return write_table(
        records_df, resolve_output_dir(spark, output_dir), "emergency_extract"
    )
