"""Read directories of delivered CSV files of any size, whose headers may differ.

Files with the same header are read together by Spark's CSV reader, which streams them.
"""

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.text import null_if_empty
from wardstar.operators.relational import union_all, filter_without_pushdown
from wardstar.sources import filesystem
from wardstar.sources.csv_tables import record_position
from wardstar.sources.tables import create_report_df

log = logging.getLogger(__name__)

# Spark skips names that start with a dot or an underscore, and only recognizes lowercase codec extensions.
_CSV_FILENAME_PATTERN = re.compile(
    r"[^._].*\.(?i:csv)(\.(gz|bz2|lz4|snappy|zst|deflate))?"
)

# Maximum number of lines to scan for a header that contains quoted line breaks.
_MAX_HEADER_LINES = 1_000


def list_csv_files(spark: SparkSession, directory: str) -> list[str]:
    """List the plain or compressed CSV files in a directory. Log a warning for other non-hidden entries."""
    names_by_path = {
        path: path.rpartition("/")[2] for path in filesystem.entries(spark, directory)
    }
    for path, name in names_by_path.items():
        if not _CSV_FILENAME_PATTERN.fullmatch(name) and not name.startswith(
            (".", filesystem.SUCCESS_MARKER)
        ):
            log.warning("not read, since it is not named like a CSV file: %s", path)
    return [
        path
        for path, name in names_by_path.items()
        if _CSV_FILENAME_PATTERN.fullmatch(name)
    ]


def read_csv_folder(
    spark: SparkSession, directory: str, headers: Mapping[str, str]
) -> DataFrame:
    """Return one row per record: `file_id`, `received_at`, `position`, and a string column per mapped header.

    File IDs are assigned in filename order, and `received_at` is the file's modification time. Fields
    that are empty or missing from the file or record are null.
    """
    first_lines = _read_first_lines(spark, list_csv_files(spark, directory))
    paths_by_layout = defaultdict(list)
    for uri, line, has_leading_blank in first_lines:
        path = filesystem.as_pattern(unquote(uri))
        paths_by_layout[_read_header(spark, path, line), has_leading_blank].append(path)

    group_dfs = [
        _read_file_group(spark, paths, *layout)
        for layout, paths in paths_by_layout.items()
    ]
    records_df = _clean_records(
        union_all(group_dfs or [_read_file_group(spark, [], [""], False)])
    )
    fields = [
        null_if_empty(
            F.get("fields", F.array_position("header", name).cast("int") - 1)
        ).alias(column)
        for name, column in headers.items()
    ]
    file_ids_df = create_report_df(
        spark, enumerate(uri for uri, *_ in first_lines), "file_id bigint, file string"
    )
    return file_ids_df.join(
        records_df.select("file", "received_at", "position", *fields), "file"
    ).drop("file")


def _read_first_lines(spark: SparkSession, paths: list[str]) -> list[Row]:
    """Return (URI, first non-empty line, starts with a blank line) for each file with text, sorted by URI."""
    line_order = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")
    lines_df = spark.read.text([*map(filesystem.as_pattern, paths)])
    lines_by_file = lines_df.select("_metadata.file_path", "value", line_order).groupBy(
        "file_path"
    )
    is_empty = F.col("value") == ""
    first_non_empty = F.min_by("value", F.when(~is_empty, F.col("place"))).alias("line")
    return sorted(
        lines_by_file.agg(first_non_empty, F.min_by(is_empty, "place").alias("blank"))
        .dropna()
        .collect()
    )


def _read_header(spark: SparkSession, path: str, first_line: str) -> tuple[str, ...]:
    lines = [first_line]
    if first_line.count('"') % 2:
        lines = (
            f"{line}\n" for (line,) in spark.read.text(path).take(_MAX_HEADER_LINES)
        )
    return tuple(next(filter(None, csv.reader(lines))))


def _read_file_group(
    spark: SparkSession,
    paths: list[str],
    header: Sequence[str],
    has_leading_blank: bool,
) -> DataFrame:
    reader = spark.read.schema(
        ", ".join(f"field_{index} string" for index in range(len(header)))
    )
    # Set lineSep, because auto-detection also rewrites line endings inside quoted fields. The reader then
    # treats a blank line's carriage return as a record, so it can't skip a header that follows one.
    return reader.csv(
        paths, header=not has_leading_blank, escape='"', multiLine=True, lineSep="\n"
    ).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        record_position().alias("position"),
        F.array("*").alias("fields"),
        F.lit(list(header)).alias("header"),
        F.lit(has_leading_blank).alias("holds_header"),
    )


def _clean_records(df: DataFrame) -> DataFrame:
    """Strip the trailing carriage return from each record's last field, and drop blank lines and header rows."""

    def clean_field(value: Column, index: Column) -> Column:
        remaining_fields = F.array_compact(
            F.slice("fields", index + 2, F.array_size("fields"))
        )
        is_line_end = value.endswith("\r") & (F.array_size(remaining_fields) == 0)
        return F.when(is_line_end, F.left(value, F.length(value) - 1)).otherwise(
            F.coalesce(value, F.lit(""))
        )

    is_blank = F.get("fields", 0).eqNullSafe("\r") & (
        F.array_size(F.array_compact("fields")) == 1
    )
    cleaned_df = filter_without_pushdown(df, ~is_blank).withColumn(
        "fields", F.transform("fields", clean_field)
    )
    return filter_without_pushdown(
        cleaned_df, ~F.col("holds_header") | (F.col("fields") != F.col("header"))
    )
