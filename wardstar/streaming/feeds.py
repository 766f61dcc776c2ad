"""Read append-only tables as streams and run streaming queries over all available data."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardstar.errors import ChangedInputError
from wardstar.session import default_settings
from wardstar.sources import filesystem
from wardstar.sources.progress import compute_fingerprint
from wardstar.sources.scratch import temporary_scratch
from wardstar.sources.tables import SUCCESS_MARKER_OPTIONS, read_table, table_path

FILES_PER_BATCH_SETTING = "spark.wardstar.maxFilesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000

# Process a backlog in at least this many batches, so that a failure doesn't lose all progress.
MIN_BATCHES = 3

# Split a single-file table into this many files, so that each batch has several tasks.
_NUM_DELIVERY_SPLITS = 4 * MIN_BATCHES

# By default, Spark ignores files that are more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"

# A plain rename is atomic on a mounted filesystem. Spark's default checkpoint file manager is
# designed for HDFS and would spawn a dozen shell commands per state file there.
_MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def read_feed(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    output_dir: str,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Stream the selected columns of an input table that receives deliveries as new files.

    A directory is streamed in place. A single-file table is staged once as one delivery, so the next
    delivery must use a different path. Raises `ChangedInputError` if the file changed after staging.
    """
    source_df = read_table(spark, data_dir, table_name).select(*columns)
    path = table_path(data_dir, table_name)
    if filesystem.is_file(spark, path):
        path = _stage_delivery(source_df, path, f"{output_dir}/_inbox/{table_name}")

    num_files = len(spark.read.schema(source_df.schema).parquet(path).inputFiles())
    max_files = int(
        spark.conf.get(FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH))
    )
    files_per_batch = min(max(math.ceil(num_files / MIN_BATCHES), 1), max_files)
    reader = spark.readStream.schema(source_df.schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(path)


def _stage_delivery(df: DataFrame, file_path: str, staging_dir: str) -> str:
    """Stage a delivery unless it is already staged, and return a glob matching all staged deliveries.

    A file can't span micro-batches, so the staged copy is split into several files.
    """
    spark = df.sparkSession
    (file_path,) = filesystem.entries(spark, file_path)
    delivery_id = compute_fingerprint([file_path])
    version = compute_fingerprint([filesystem.get_path_version(spark, file_path)])
    markers = filesystem.glob(spark, f"{staging_dir}/taken-{delivery_id}-*")
    if not markers:
        writer = df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / _NUM_DELIVERY_SPLITS)
        )
        writer.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(
            f"{staging_dir}/delivery-{delivery_id}"
        )
        filesystem.touch(spark, f"{staging_dir}/taken-{delivery_id}-{version}")
    elif not markers[0].endswith(version):
        raise ChangedInputError(
            f"{file_path} changed after it was read; deliver new rows as a further file"
        )
    return f"{staging_dir}/delivery-*"


def process_available_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    job_name: str,
    output_mode: str = "append",
) -> None:
    """Call `write_batch` on each micro-batch until all available data is processed.

    After a restart, Spark replays the unfinished batch with the same rows and batch ID.
    """
    spark = stream_df.sparkSession

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(spark):
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(run_batch).outputMode(output_mode)
    writer = writer.option("checkpointLocation", f"{output_dir}/_progress/{job_name}")
    is_mounted = filesystem.get_scheme(spark, output_dir) == "file"
    with default_settings(spark, _MOUNTED_FOLDER_SETTINGS if is_mounted else {}):
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
