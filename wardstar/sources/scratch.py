"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

Writing an intermediate result there cuts its lineage and lets it outlive any executor. Unlike a
cached frame, it also has a known size on disk, from which Spark decides whether to broadcast it.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardstar.errors import ConfigError
from wardstar.sources import filesystem
from wardstar.sources.tables import write_parquet

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ConfigError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardstar-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{_temporary_folder.get() or get_shared_dir(spark)}/wardstar-{uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch data to a temporary directory that is deleted on exit.

    DataFrames created inside the block must not be used after it exits.
    """
    scratch_dir = new_scratch_path(spark)
    token = _temporary_folder.set(scratch_dir)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        fs, path = filesystem.get_fs_and_path(spark, scratch_dir)
        fs.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch storage and return a DataFrame that reads the result."""
    return write_parquet(rows, new_scratch_path(rows.sparkSession))


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute aggregate metrics over all rows in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, row_count=F.count("*"))
    return materialized_df, metrics["row_count"]


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
