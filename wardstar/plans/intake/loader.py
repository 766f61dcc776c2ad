"""Config-driven loader shared by all sources: rename, cast, validate and write to landing tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.errors import ConfigError
from wardstar.functions.numbers import to_number, to_whole_number
from wardstar.functions.text import null_if_in, padded_id, strip
from wardstar.operators.quality import (
    REPORT_SCHEMA,
    CheckResult,
    check_table,
    raise_on_failure,
)
from wardstar.session import run_concurrently
from wardstar.sources import config, filesystem
from wardstar.sources.config import TableSpec
from wardstar.sources.csv_tables import read_raw_csv
from wardstar.sources.layout import write_landing_table
from wardstar.sources.scratch import materialize, resolve_output_dir
from wardstar.sources.tables import (
    read_parquet,
    read_table,
    create_report_df,
    table_path,
)


@dataclass(frozen=True)
class TableLoadResult:
    """Result of a table load: 'landed', 'halted' on a failed check, or 'skipped' after an earlier halt."""

    table: str
    status: str
    results: Sequence[CheckResult] = ()

    @property
    def failures(self) -> list[CheckResult]:
        """The failed check results."""
        return [result for result in self.results if not result.passed]


def conform_to_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename and cast columns to match `spec`, skipping declared columns missing from the input."""
    df = df.withColumnsRenamed({**spec.headers, **spec.column_map})
    # Skip only non-string columns that already have their declared type.
    target_types = {
        name: spec.columns[name]
        for name, actual_type in df.dtypes
        if name in spec.columns
        and (actual_type == "string" or actual_type != spec.columns[name])
    }
    # Use a separate projection per step so the next step doesn't re-evaluate it for every reference.
    typed_df = (
        df.withColumns(
            {name: strip(F.col(name).cast("string")) for name in target_types}
        )
        .withColumns(
            {name: null_if_in(name, spec.null_tokens) for name in target_types}
        )
        .withColumns(
            {
                name: _cast_from_string(name, data_type)
                for name, data_type in target_types.items()
            }
        )
    )
    if spec.id_column not in typed_df.columns:
        return typed_df
    return typed_df.withColumn(spec.id_column, padded_id(spec.id_column))


def _cast_from_string(name: str, data_type: str) -> Column:
    if data_type == "double":
        return to_number(name)
    if data_type == "int":
        return to_whole_number(name)
    return F.col(name).try_cast(data_type)


def get_standardized_specs() -> dict[str, TableSpec]:
    """Return the standardized table specs without ID normalization; repeating it could merge hospitals."""
    return {
        spec.name: replace(
            spec,
            columns={
                name: data_type
                for name, data_type in spec.columns.items()
                if name != spec.id_column
            },
            id_column=None,
        )
        for spec in config.load_source("emergency_care").tables
    }


def read_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table's input and conform it to `spec`. Raises if the input is missing."""
    path = f"{data_dir}/{spec.input}"
    if spec.format == "csv":
        # Materialize to avoid parsing the CSV for both validation and the write.
        return materialize(conform_to_spec(read_raw_csv(spark, path), spec))
    return conform_to_spec(read_parquet(spark, path), spec)


def land_table(
    df: DataFrame, spec: TableSpec, output_dir: str, halt: bool
) -> TableLoadResult:
    """Validate conformed rows, then write them unless a check fails and `halt` is set."""
    check_results = check_table(df, spec.name, spec.rules)
    if halt and not all(result.passed for result in check_results):
        return TableLoadResult(spec.name, "halted", check_results)
    write_landing_table(df, output_dir, spec.name)
    return TableLoadResult(spec.name, "landed", check_results)


def load_tables(
    spark: SparkSession,
    specs: Sequence[TableSpec],
    data_dir: str,
    output_dir: str,
    halt: bool,
) -> list[TableLoadResult]:
    """Load tables. With `halt`, stop before writing the first table that fails a check and skip the rest."""

    def load_table(spec: TableSpec) -> TableLoadResult:
        return land_table(read_input(spark, data_dir, spec), spec, output_dir, halt)

    if not halt:
        # Without halting, the loads are independent and can run concurrently.
        return run_concurrently(spark, [partial(load_table, spec) for spec in specs])
    load_results: list[TableLoadResult] = []
    for spec in specs:
        is_halted = load_results and load_results[-1].status != "landed"
        load_results.append(
            TableLoadResult(spec.name, "skipped") if is_halted else load_table(spec)
        )
    return load_results


def count_stored(spark: SparkSession, folder: str, name: str) -> int:
    """Return the row count of a stored table, or 0 if it does not exist."""
    table_exists = filesystem.exists(spark, table_path(folder, name))
    return read_table(spark, folder, name).count() if table_exists else 0


def load_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: str | None = None,
    halt: bool = True,
    config_dir: str | None = None,
) -> DataFrame:
    """Load the named source, or all scheduled sources, and report check results with landed row counts.

    With `halt`, a failing table raises a `QualityError` listing all its failed checks.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    sources = (
        [config.load_source(source, config_dir)]
        if source
        else config.load_scheduled_sources(config_dir)
    )
    specs = [spec for source_config in sources for spec in source_config.tables]
    load_results = load_tables(spark, specs, data_dir, output_dir, halt)
    check_results = [
        result for load_result in load_results for result in load_result.results
    ]
    if halt:
        raise_on_failure(check_results)
    table_names = [spec.name for spec in specs]
    counts = run_concurrently(
        spark, [partial(count_stored, spark, output_dir, name) for name in table_names]
    )
    counts_by_table = dict(zip(table_names, counts, strict=True))
    report_rows = [
        (*result.report_line(), counts_by_table[result.table])
        for result in check_results
    ]
    return create_report_df(spark, report_rows, f"{REPORT_SCHEMA}, landed_rows bigint")


def load_ed_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the standardized hospitals and readings, and report check results without halting."""
    return load_sources(
        spark, data_dir, output_dir, source="emergency_care", halt=False
    )


def load_added_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the payment notices, a source defined entirely in config, and report check results."""
    report_df = load_sources(
        spark, data_dir, output_dir, source="payment_notices", halt=False
    )
    return report_df.drop("table_name", "landed_rows")


def load_all_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    config_dir: str | None = None,
) -> DataFrame:
    """Load all scheduled sources in both report and halt mode to show which tables halting would block.

    Tables are written to the `report` and `halt` subdirectories of the output directory. These must
    be absent or empty, or stale tables from a previous run would be counted as newly loaded.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    if filesystem.glob(spark, f"{output_dir}/{{report,halt}}/*"):
        raise ConfigError(f"{output_dir} holds an earlier load; name a new folder")
    specs = [
        spec
        for source in config.load_scheduled_sources(config_dir)
        for spec in source.tables
    ]

    def load_and_summarize(mode: str) -> list[tuple]:
        mode_dir = f"{output_dir}/{mode}"
        return [
            (
                mode,
                load_result.table,
                load_result.status,
                None if load_result.status == "skipped" else len(load_result.failures),
                count_stored(spark, mode_dir, load_result.table),
            )
            for load_result in load_tables(
                spark, specs, data_dir, mode_dir, halt=mode == "halt"
            )
        ]

    report_rows, halt_rows = run_concurrently(
        spark, [partial(load_and_summarize, m) for m in ("report", "halt")]
    )
    schema = """load_mode string, table_name string, load_status string, failed_checks bigint,
                landed_rows bigint"""
    return create_report_df(spark, report_rows + halt_rows, schema)
