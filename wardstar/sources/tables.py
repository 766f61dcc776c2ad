"""Read and write Parquet tables. Each table is a file or directory at `FOLDER/NAME.parquet`."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardstar.errors import MissingInputError
from wardstar.sources.schemas import INPUT_SCHEMAS

# Restarts rely on the success marker, so write it even if the cluster config disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name` in `folder`."""
    return f"{folder}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet data with the given schema, defaulting to the schema stored in the files."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(f"input not found: {path}") from error
        raise


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` and return a DataFrame that reads the written data."""
    df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table. Input tables return only their declared columns, regardless of partitioning."""
    if name not in INPUT_SCHEMAS:
        return read_parquet(spark, table_path(folder, name))
    schema = StructType.fromDDL(INPUT_SCHEMAS[name])
    return read_parquet(spark, table_path(folder, name), schema).selectExpr(
        *schema.names
    )


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads the written data."""
    return write_parquet(df, table_path(folder, name))


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small report DataFrame, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
