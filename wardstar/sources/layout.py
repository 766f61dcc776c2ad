"""Partitioning for landing tables that grow over time, so that updates rewrite few partitions.

The partition is derived from the row's key, so all versions of a row share a partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.sources.tables import SUCCESS_MARKER_OPTIONS, table_path, write_table
from wardstar.vocabulary import READING_KEY

PARTITION_COLUMN = "partition_key"

# Hash buckets per year of readings. Scores are not bucketed, since each year is reloaded in full.
READING_BUCKETS = 8


def get_partition_expr(table_name: str) -> Column | None:
    """Return the table's partition expression, or None if it is unpartitioned."""
    bucket = F.pmod(F.xxhash64(*READING_KEY), F.lit(READING_BUCKETS)).cast("int")
    partition_exprs = {
        "ed_readings": F.year("end_date") * 100 + bucket,
        "hospital_scores": F.col("fiscal_year"),
    }
    return partition_exprs.get(table_name)


def write_landing_table(df: DataFrame, folder: str, table_name: str) -> None:
    """Overwrite a landing table, using the partitioning that merges and reloads expect."""
    partition_expr = get_partition_expr(table_name)
    if partition_expr is None:
        write_table(df, folder, table_name)
        return
    writer = (
        df.withColumn(PARTITION_COLUMN, partition_expr)
        .hint("rebalance", PARTITION_COLUMN)
        .write.partitionBy(PARTITION_COLUMN)
    )
    writer = writer.mode("overwrite").options(
        **SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
    )
    writer.parquet(table_path(folder, table_name))
