"""All-or-nothing bulk loads from landing tables into strictly typed warehouse tables."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.logic import any_of
from wardstar.functions.text import null_if_in
from wardstar.session import run_concurrently
from wardstar.sources.csv_tables import read_csv, write_csv
from wardstar.sources.scratch import resolve_output_dir
from wardstar.sources.tables import read_table, create_report_df, write_table

# Strings that represent null in staged files.
NULL_TOKENS = ("", "NULL")


class TypedColumn(NamedTuple):
    """Target column definition. The load enforces length and NOT NULL constraints because Spark does not."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False

    def rejects(self) -> Column:
        """Return a predicate matching staged values that violate the NOT NULL, length or type constraint."""
        value = F.col(self.name)
        if self.max_length:
            is_invalid = F.length(value) > self.max_length
        else:
            is_invalid = value.try_cast(self.type).isNull()
        return F.when(value.isNull(), self.required).otherwise(is_invalid)


# Warehouse table schemas: data types, length limits and required columns.
TARGET_TABLES = {
    "hospital_reference": (
        TypedColumn("facility_id", "string", 6, required=True),
        TypedColumn("facility_name", "string", 200, required=True),
        TypedColumn("address", "string", 200),
        TypedColumn("city", "string", 100),
        TypedColumn("state", "string", 2),
        TypedColumn("zip_code", "string", 10),
        TypedColumn("county", "string", 100),
        TypedColumn("telephone_number", "string", 20),
    ),
    "ed_readings": (
        TypedColumn("facility_id", "string", 6, required=True),
        TypedColumn("measure_id", "string", 50, required=True),
        TypedColumn("measure_name", "string", 500),
        TypedColumn("start_date", "date"),
        TypedColumn("end_date", "date"),
        TypedColumn("score_numeric", "double"),
        TypedColumn("score_raw", "string", 50),
        TypedColumn("score_available", "boolean"),
        TypedColumn("sample_size", "string", 50),
        TypedColumn("footnote", "string", 10),
    ),
    "hospital_scores": (
        TypedColumn("facility_id", "string", 6, required=True),
        TypedColumn("fiscal_year", "int", required=True),
        TypedColumn("facility_name", "string", 200, required=True),
        TypedColumn("state", "string", 2, required=True),
        TypedColumn("city", "string", 100),
        TypedColumn("zip_code", "string", 10),
        TypedColumn("county", "string", 100),
        TypedColumn("clinical_outcomes_score", "double"),
        TypedColumn("safety_score", "double"),
        TypedColumn("person_community_score", "double"),
        TypedColumn("efficiency_score", "double"),
        TypedColumn("total_performance_score", "double", required=True),
    ),
}


class LoadCounts(NamedTuple):
    """Staged, invalid and loaded row counts for one table."""

    table_name: str
    source_rows: int
    bad_rows: int
    loaded_rows: int


def bulk_load(
    source: DataFrame, name: str, columns: Sequence[TypedColumn], output_dir: str
) -> LoadCounts:
    """Stage `source` as CSV and overwrite the target from it. Any invalid row leaves the target empty."""
    spark = source.sparkSession
    column_names = [column.name for column in columns]
    stage_path = f"{output_dir}/stage/{name}.csv"
    write_csv(source.select(*column_names), stage_path)
    staged_df = read_csv(
        spark, stage_path, ", ".join(f"{column} string" for column in column_names)
    )
    staged_df = staged_df.withColumns(
        {column: null_if_in(column, NULL_TOKENS) for column in column_names}
    )

    is_invalid = any_of(column.rejects() for column in columns)
    source_count, invalid_count = staged_df.agg(
        F.count("*"), F.count_if(is_invalid)
    ).first()
    typed_df = staged_df.select(
        *[F.col(column.name).cast(column.type) for column in columns]
    )
    target_df = write_table(
        typed_df.filter(F.lit(invalid_count == 0)), output_dir, name
    )
    return LoadCounts(name, source_count, invalid_count, target_df.count())


def bulk_load_typed_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bulk-load the three landing tables independently and report their row counts."""
    output_dir = resolve_output_dir(spark, output_dir)
    load_tasks = [
        partial(bulk_load, read_table(spark, data_dir, name), name, columns, output_dir)
        for name, columns in TARGET_TABLES.items()
    ]
    schema = (
        "table_name string, source_rows bigint, bad_rows bigint, loaded_rows bigint"
    )
    return create_report_df(spark, run_concurrently(spark, load_tasks), schema)
