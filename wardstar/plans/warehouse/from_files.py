"""The standard end-to-end pipeline, from delivered CSV files with varying headers to the hospital mart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators.ordered import scan_in_order, preceding_sum
from wardstar.plans.intake.published import get_export_headers
from wardstar.plans.warehouse.refresh import LayerPaths, RefreshPipeline
from wardstar.plans.warehouse.star import MART
from wardstar.session import run_concurrently
from wardstar.sources import deliveries
from wardstar.sources.csv_folders import read_csv_folder
from wardstar.sources.csv_tables import POSITION_BITS
from wardstar.sources.scratch import materialize, resolve_output_dir
from wardstar.sources.tables import read_table, write_table
from wardstar.vocabulary import DEFAULT_BASE_REVENUE, DEFAULT_FISCAL_YEAR

EXPORT_BY_SOURCE = {"care": "care_export", "scores": "score_export"}


def read_export_from_files(
    spark: SparkSession, data_dir: str, source_name: str, csv_dir: str | None
) -> DataFrame:
    """Read a source into its export schema, with `line_id` and `submitted_at` encoding arrival order."""
    headers = get_export_headers()[EXPORT_BY_SOURCE[source_name]]
    if csv_dir:
        records = read_csv_folder(spark, csv_dir, headers)
    else:
        files = _reindex_files(deliveries.read_deliveries(spark, data_dir, source_name))
        records = deliveries.read_records(deliveries.split_files(files), headers)
    line_id = F.shiftleft("file_id", POSITION_BITS) + F.col("position")
    ordering_columns = line_id.alias("line_id"), F.col("received_at").alias(
        "submitted_at"
    )
    return records.select(*ordering_columns, *headers.values())


def _reindex_files(files: DataFrame) -> DataFrame:
    """Renumber files from 0 in ID order, leaving enough bits in `line_id` for the record position."""
    file_ids = files.select("file_id", F.lit(True).alias("all"))
    indices = materialize(
        scan_in_order(
            file_ids, ["all"], ["file_id"], {"number": preceding_sum(F.lit(1))}
        )
    )
    return (
        files.join(indices, "file_id")
        .withColumn("file_id", F.col("number"))
        .select(*files.columns)
    )


def refresh_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    care_dir: str | None = None,
    score_dir: str | None = None,
    fiscal_year: int = DEFAULT_FISCAL_YEAR,
    base_revenue: float = DEFAULT_BASE_REVENUE,
) -> DataFrame:
    """Run all stages on the CSV files in `export_files`, or in `care_dir` and `score_dir`.

    Every run reprocesses all files, and none is rejected because of its header. Deduplication keeps
    the last record per key from the most recently received file. Load check and data test failures
    are reported but do not stop the pipeline. Returns the persisted mart.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    paths = LayerPaths.under(f"{output_dir}/exports", output_dir)

    def ingest(source_name: str, csv_dir: str | None) -> None:
        export = read_export_from_files(spark, data_dir, source_name, csv_dir)
        write_table(export, paths.raw, EXPORT_BY_SOURCE[source_name])

    run_concurrently(
        spark, [partial(ingest, "care", care_dir), partial(ingest, "scores", score_dir)]
    )
    RefreshPipeline(spark, paths, fiscal_year, base_revenue, lists_dir=data_dir).run()
    return read_table(spark, paths.warehouse, MART)
