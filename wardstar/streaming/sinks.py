"""Parquet streaming sinks with exactly-once semantics.

Each batch writes to its own directory, which is overwritten on replay, and readers see only
committed batches. Except during compaction, a batch writes only its changes, not the full table.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstar.operators.relational import latest_per_key, union_all
from wardstar.sources import filesystem
from wardstar.sources.tables import SUCCESS_MARKER_OPTIONS, table_path

BATCH_ID = "batch_id"
DELETED = "deleted"
BUCKET = "bucket"

COMPACTION_INTERVAL = 50


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one directory per batch."""

    spark: SparkSession
    folder: str
    name: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, partitioned by `BUCKET` if that column is present."""
        writer = df.write.partitionBy(BUCKET) if BUCKET in df.columns else df.write
        writer.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(
            self._path(batch_id)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ID `before`."""
        return self.read_batches(self.batches(before))

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = filesystem.glob(
            self.spark, f"{self._path('*')}/{filesystem.SUCCESS_MARKER}"
        )
        batch_ids = sorted(
            int(re.search(r"=(\d+)/[^/]+$", marker)[1]) for marker in markers
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def batches_since_fold(self, before: int | None, fold_every: int) -> list[int]:
        """Return committed batch IDs starting at the latest compaction (a multiple of `fold_every`)."""
        batch_ids = self.batches(before)
        last_compaction_id = max(
            (batch_id for batch_id in batch_ids if batch_id % fold_every == 0),
            default=0,
        )
        return [batch_id for batch_id in batch_ids if batch_id >= last_compaction_id]

    def read_buckets(
        self, batch_ids: Sequence[int], buckets: Iterable[int]
    ) -> DataFrame:
        """Read the given buckets from the given batches."""
        bucket_dirs = {f"{BUCKET}={bucket}" for bucket in buckets}
        entries = (
            path
            for batch_id in batch_ids
            for path in filesystem.entries(self.spark, self._path(batch_id))
        )
        paths = [path for path in entries if path.rpartition("/")[2] in bucket_dirs]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the rows written by the given batches."""
        return self.spark.read.schema(self.schema).parquet(*map(self._path, batch_ids))

    def _path(self, batch_id: int | str) -> str:
        return f"{table_path(self.folder, self.name)}/batch={batch_id}"


class UpsertTable:
    """A merge-on-read table that supports upserts and deletes by key.

    Each batch appends to a changelog, and readers take the latest change per key. Every `fold_every`
    batches, a full snapshot is written instead, so readers never need to scan earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType,
        key: Sequence[str],
        fold_every: int = COMPACTION_INTERVAL,
    ):
        self._columns = schema.names
        self._key = key
        self._fold_every = fold_every
        changelog_schema = (
            StructType(list(schema)).add(BATCH_ID, "long").add(DELETED, "boolean")
        )
        self._changes = AppendTable(spark, folder, name, changelog_schema)

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write one batch's changes, at most one per key. A row with `deleted` true deletes its key."""
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, F.lit(False))
        changes_df = changes_df.select(
            *self._columns, F.lit(batch_id).cast("long").alias(BATCH_ID), DELETED
        )
        if batch_id and batch_id % self._fold_every == 0:
            changes_df = self._resolve(
                union_all([self._recent_changes(batch_id), changes_df])
            )
        self._changes.write(changes_df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ID `before`."""
        return self.read_part(lambda df: df, before)

    def read_part(
        self, filter_fn: Callable[[DataFrame], DataFrame], before: int | None = None
    ) -> DataFrame:
        """Read a subset of the table, filtering the changelog first so only matching rows are shuffled.

        If `filter_fn` keeps a change for a key, it must also keep all later changes for that key.
        """
        return self._resolve(filter_fn(self._recent_changes(before))).select(
            *self._columns
        )

    def _recent_changes(self, before: int | None) -> DataFrame:
        return self._changes.read_batches(
            self._changes.batches_since_fold(before, self._fold_every)
        )

    def _resolve(self, changes_df: DataFrame) -> DataFrame:
        return latest_per_key(changes_df, self._key, [BATCH_ID]).filter(~F.col(DELETED))
