"""CSV tables whose files all share one header: published exports, extracts and staged bulk loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstar.errors import MissingInputError
from wardstar.sources import filesystem
from wardstar.sources.tables import SUCCESS_MARKER_OPTIONS

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's default format drops microseconds. The reader parses this format without extra options.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Multiline CSV files are not splittable across tasks, so cap their size.
_MAX_ROWS_PER_FILE = 500_000

# Number of bits that monotonically_increasing_id uses for the row number within a partition.
POSITION_BITS = 33

# Config key for the output codec, such as "gzip". Files are read whole anyway, so it costs no parallelism.
COMPRESSION_SETTING = "spark.wardstar.csvCompression"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV table at `path`. Nulls and empty strings are written identically."""
    codec = df.sparkSession.conf.get(COMPRESSION_SETTING, "none")
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", _MAX_ROWS_PER_FILE)
    writer = writer.options(**_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS, compression=codec)
    writer.csv(
        path,
        quoteAll=True,
        emptyValue="",
        lineSep="\n",
        timestampFormat=_TIMESTAMP_FORMAT,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table written by `write_csv`. An incomplete write or a schema mismatch is an error."""
    if not filesystem.is_write_complete(spark, path):
        raise MissingInputError(f"input not found or not written to its end: {path}")
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=schema,
        multiLine=True,
        lineSep="\n",
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export of any size as string columns, using its header for the column names."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        filesystem.require_path(spark, path),
        inferSchema=False,
        multiLine=True,
        enforceSchema=False,
    )


def record_position() -> Column:
    """Return a record position below 2 ** `POSITION_BITS` that increases monotonically within a file.

    It must be selected directly after the scan, where a single task reads the whole file.
    """
    return F.monotonically_increasing_id() % 2**POSITION_BITS
