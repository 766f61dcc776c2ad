"""CSV ingestion for published exports and manually maintained reference tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstar.errors import MissingInputError
from wardstar.plans.intake.scores import score_spec
from wardstar.session import run_concurrently
from wardstar.sources import filesystem
from wardstar.sources.csv_tables import read_raw_csv, record_position
from wardstar.sources.schemas import CARE_HEADERS, INPUT_SCHEMAS
from wardstar.sources.scratch import resolve_output_dir
from wardstar.sources.tables import create_report_df, write_table


def get_export_headers() -> dict[str, Mapping[str, str]]:
    """Return the mapping from CSV header to column name for the care and score exports."""
    spec = score_spec()
    target_to_source = {target: source for source, target in spec.column_map.items()}
    return {
        "care_export": CARE_HEADERS,
        "score_export": {
            header: target_to_source.get(name, name)
            for header, name in spec.headers.items()
        },
    }


def read_published_csv(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, as the input table `table_name`.

    Values that cannot be cast to their declared type raise an error. Published exports lack ingestion
    metadata, so `submitted_at` is the file modification time and `line_id` increases with row position.
    Line IDs are offset by a hash of the input version and file path, so they differ across deliveries.
    """
    df = read_raw_csv(spark, path)
    if headers := get_export_headers().get(table_name):
        file_hash = F.xxhash64(
            F.lit(filesystem.get_path_version(spark, path)), "_metadata.file_path"
        )
        metadata_columns = {
            "line_id": F.shiftright(file_hash, 1) + record_position(),
            "submitted_at": F.col("_metadata.file_modification_time"),
        }
        df = df.withColumns(metadata_columns).withColumnsRenamed(dict(headers))
    schema = StructType.fromDDL(INPUT_SCHEMAS[table_name])
    if missing_columns := [
        column for column in schema.names if column not in df.columns
    ]:
        raise MissingInputError(
            f"{path} has no column for {', '.join(missing_columns)}"
        )
    return df.select(*[F.col(field.name).cast(field.dataType) for field in schema])


def import_csv_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert each input table found in `data_dir` as NAME.csv to Parquet for downstream jobs."""
    output_dir = resolve_output_dir(spark, output_dir)
    table_names = [
        name
        for name in INPUT_SCHEMAS
        if filesystem.exists(spark, f"{data_dir}/{name}.csv")
    ]
    if not table_names:
        raise MissingInputError(
            f"no CSV file in {data_dir} is named after an input table"
        )

    def convert_to_parquet(name: str) -> tuple[str, int]:
        df = read_published_csv(spark, f"{data_dir}/{name}.csv", name)
        return name, write_table(df, output_dir, name).count()

    row_counts = run_concurrently(
        spark, [partial(convert_to_parquet, name) for name in table_names]
    )
    return create_report_df(spark, row_counts, "table_name string, row_count bigint")
