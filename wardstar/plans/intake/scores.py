"""Payment score ingestion: type casting, data quality reports and quarantine of invalid rows."""

from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.logic import any_of
from wardstar.operators.quality import build_check_report, check_table
from wardstar.operators.relational import latest_per_key, filter_without_pushdown
from wardstar.plans.intake import loader
from wardstar.session import run_concurrently
from wardstar.sources import deliveries
from wardstar.sources.config import TableSpec, load_source
from wardstar.sources.csv_folders import read_csv_folder
from wardstar.sources.scratch import resolve_output_dir, persisted
from wardstar.sources.tables import read_table, write_table
from wardstar.vocabulary import DOMAIN_SCORES, SCORE_KEY, SUBMISSION_ORDER, TOTAL_SCORE


@cache
def score_spec() -> TableSpec:
    """Return the table spec that defines the score export's schema and validation rules."""
    return load_source("payment_scores").tables[0]


def get_rejection_rules() -> dict[str, Column]:
    """Return the rejection predicates for typed score rows, keyed by rule name."""
    return {
        "null_id": F.isnull("facility_id"),
        "null_year": F.isnull("fiscal_year"),
        "null_total": F.isnull(TOTAL_SCORE),
        "total_range": ~F.col(TOTAL_SCORE).between(0, 100),
        "domain_range": F.least(*DOMAIN_SCORES) < 0,
    }


def _is_rejected() -> Column:
    return any_of(get_rejection_rules().values()).eqNullSafe(True)


def get_accepted_lines(score_export: DataFrame) -> DataFrame:
    """Return the typed score rows that pass validation, including corrections and duplicates."""
    return filter_without_pushdown(
        loader.conform_to_spec(score_export, score_spec()), ~_is_rejected()
    )


def get_rejected_lines(score_export: DataFrame) -> DataFrame:
    """Return the distinct rejected rows with their typed key, `raw` values and `broken_rules`."""
    typed_df = loader.conform_to_spec(
        score_export.withColumn("raw", F.struct("*")), score_spec()
    )
    violations = F.array_compact(
        F.array(
            *[
                F.when(condition, name)
                for name, condition in get_rejection_rules().items()
            ]
        )
    )
    rejected_df = filter_without_pushdown(typed_df, _is_rejected())
    return rejected_df.select(
        "line_id", *SCORE_KEY, violations.alias("broken_rules"), "raw"
    ).distinct()


def latest_scores(score_export: DataFrame) -> DataFrame:
    """Return the latest accepted row per hospital and year. Rejected corrections never supersede it."""
    latest_df = latest_per_key(
        get_accepted_lines(score_export), SCORE_KEY, SUBMISSION_ORDER
    )
    return latest_df.select(
        *SCORE_KEY, *latest_df.drop(*SCORE_KEY, *SUBMISSION_ORDER).columns
    )


def write_rejected_lines(score_export: DataFrame, quarantine_dir: str) -> DataFrame:
    """Write the rejected score rows to the quarantine table."""
    return write_table(
        get_rejected_lines(score_export), quarantine_dir, "rejected_score_lines"
    )


def _land_with_check_report(
    df: DataFrame, spec: TableSpec, output_dir: str
) -> DataFrame:
    """Write the data quality report, then write all rows regardless of check failures."""
    check_results = check_table(df, spec.name, spec.rules)
    write_table(
        build_check_report(df.sparkSession, check_results),
        output_dir,
        f"{spec.name}_checks",
    )
    return write_table(df, output_dir, spec.name)


def load_score_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast, validate and write all score export rows. Failed checks are reported but do not block the load."""
    df = loader.read_input(spark, data_dir, score_spec())
    return _land_with_check_report(
        df, score_spec(), resolve_output_dir(spark, output_dir)
    ).drop("submitted_at")


def load_score_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Cast, validate and write all records from the score files in `export_files` or `csv_dir`."""
    spec = replace(score_spec(), name="score_files")
    if csv_dir:
        records_df = read_csv_folder(spark, csv_dir, spec.headers)
    else:
        files_df = deliveries.read_deliveries(spark, data_dir, "scores")
        records_df = deliveries.read_records(
            deliveries.split_files(files_df), spec.headers
        )
    with persisted(
        loader.conform_to_spec(records_df.drop("received_at", "position"), spec)
    ) as typed_df:
        return _land_with_check_report(
            typed_df, spec, resolve_output_dir(spark, output_dir)
        )


def score_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the typed score export and report the failure count for each configured rule."""
    spec = score_spec()
    check_results = check_table(
        loader.read_input(spark, data_dir, spec), spec.name, spec.rules
    )
    return build_check_report(spark, check_results).drop("table_name")


def quarantine_score_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write accepted and rejected score rows to separate tables and return one row per rule violation."""
    output_dir = resolve_output_dir(spark, output_dir)
    export_df = read_table(spark, data_dir, "score_export")
    rejected_df, _ = run_concurrently(
        spark,
        [
            lambda: write_rejected_lines(export_df, output_dir),
            lambda: write_table(
                get_accepted_lines(export_df).distinct(),
                output_dir,
                "accepted_score_lines",
            ),
        ],
    )
    return rejected_df.select(
        "line_id",
        F.explode("broken_rules").alias("rule_name"),
        *SCORE_KEY,
        F.col("raw")[TOTAL_SCORE].alias("total_raw"),
    )
