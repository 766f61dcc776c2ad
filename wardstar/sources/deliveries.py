"""Parse delivered CSV files that are stored one per row, each with its own header.

Spark's CSV reader applies one header to all files in a read, but providers reorder, add and drop
columns between deliveries. To handle this schema drift, each file is split into records and fields
with column expressions, and fields are resolved against that file's header. No shuffle is required.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions import ColumnOrName, as_column
from wardstar.functions.text import null_if_empty
from wardstar.sources.tables import read_table

# An optional quoted part, then anything up to a comma or line ending. All quantifiers are
# possessive, so matching takes linear time and constant stack space regardless of field length.
_FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_deliveries(spark: SparkSession, data_dir: str, source_name: str) -> DataFrame:
    """Read the `file_id`, `received_at` and `content` of a source's files from `export_files`."""
    files_df = read_table(spark, data_dir, "export_files")
    return files_df.filter(F.col("source_name") == source_name).select(
        "file_id", "received_at", "content"
    )


def split_files(files_df: DataFrame) -> DataFrame:
    """Replace each file's `content` with its `header` names and its unparsed `records`."""
    content = F.coalesce("content", F.lit(""))
    text = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    metadata_columns = [name for name in files_df.columns if name != "content"]
    lines_df = files_df.select(
        *metadata_columns,
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0).alias("lines"),
    )
    return lines_df.select(
        *metadata_columns,
        F.coalesce(split_record(F.get("lines", 0)), F.array()).alias("header"),
        F.slice("lines", 2, F.size("lines")).alias("records"),
    )


def split_record(record: ColumnOrName) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    record = as_column(record)
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def read_records(
    files_df: DataFrame, headers: Mapping[str, str], containing: str = ""
) -> DataFrame:
    """Return one row per record: the file's metadata columns, `position`, and a string column per mapped header.

    Fields that are empty or missing from the file or record are null. Records without the substring
    `containing` are filtered out before they are split into fields.
    """
    # Until the final select, each mapped column holds the index of its field in the file's header.
    field_indexes = {
        column: F.array_position("header", name).cast("int") - 1
        for name, column in headers.items()
    }
    # With a non-outer explode, Spark would add an empty-array filter that parses each file a second time.
    records_df = (
        files_df.withColumns(field_indexes)
        .select("*", F.posexplode_outer("records").alias("position", "record"))
        .filter(F.col("record").contains(containing))
        .withColumn("fields", split_record("record"))
    )
    fields = [
        null_if_empty(F.get("fields", column)).alias(column) for column in field_indexes
    ]
    return records_df.select(
        *files_df.drop("header", "records").columns, "position", *fields
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
