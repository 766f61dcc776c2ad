"""Validation of delivered CSV files against their expected headers before loading."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.plans.intake.scores import score_spec
from wardstar.sources.deliveries import split_files, split_record
from wardstar.sources.schemas import CARE_HEADERS
from wardstar.sources.tables import read_table


def detect_header_drift(
    files: DataFrame, headers_by_source: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Validate each file against its source's headers, skipping sources not in `headers_by_source`."""
    source = F.col("source_name")
    header = F.col("header")
    expected_header = F.coalesce(
        *[
            F.when(source == name, F.lit(list(columns)))
            for name, columns in headers_by_source.items()
        ]
    )
    ragged_records = F.filter(
        "records", lambda record: F.size(split_record(record)) != F.size(header)
    )
    report = split_files(files.filter(source.isin(*headers_by_source))).select(
        "file_id",
        F.sort_array(F.array_except(expected_header, header)).alias("missing_headers"),
        F.sort_array(F.array_except(F.array_remove(header, ""), expected_header)).alias(
            "extra_headers"
        ),
        F.size("records").cast("bigint").alias("record_count"),
        F.size(ragged_records).cast("bigint").alias("ragged_records"),
    )
    violation_count = (
        F.size("missing_headers") + F.size("extra_headers") + F.col("ragged_records")
    )
    return report.withColumn(
        "conforms", (violation_count == 0) & (F.col("record_count") > 0)
    )


def file_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing headers, unexpected headers and ragged records in every delivered file."""
    headers_by_source = {"care": CARE_HEADERS, "scores": score_spec().headers}
    return detect_header_drift(
        read_table(spark, data_dir, "export_files"), headers_by_source
    )
