"""Crash-safe in-place updates of a Parquet table, using a write-ahead journal.

Spark can't safely overwrite a path it is reading, so new rows are first written to a journal next
to the table. The table is overwritten only once the journal is complete and validated. A failure
before that leaves the table unchanged; after a failure during the overwrite, the next run recovers
the table from the journal. The table remains a plain Parquet directory that any tool can read.

Tables that grow over time are partitioned, and an update rewrites only the affected partitions.
"""

from collections.abc import Callable
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.sources import filesystem
from wardstar.sources.layout import PARTITION_COLUMN
from wardstar.sources.progress import JobProgress
from wardstar.sources.schemas import INPUT_SCHEMAS
from wardstar.sources.tables import read_parquet, table_path, write_parquet

# An update that affects more partitions than this falls back to a full rewrite.
MAX_LISTED_PARTITIONS = 1_000

_CREATING = "creating"
_CREATED = "created"
_JOURNALED = "journaled"

# Column metadata key that marks journal columns to exclude from the table.
_JOURNAL_ONLY = "journal_only"


class RewriteResult(NamedTuple):
    """The table after a rewrite, split into transformed rows and rows outside the rewrite's scope."""

    changed: DataFrame
    untouched: DataFrame


class JournaledTable:
    """A journaled Parquet table that supports one writer at a time. Create instances with `open`."""

    def __init__(
        self, spark: SparkSession, folder: str, name: str, partition: Column | None
    ):
        self.name = name
        self._spark = spark
        self._partition = partition
        self._path = table_path(folder, name)
        self._journal_path = table_path(f"{folder}/_journal", name)
        self._progress = JobProgress(spark, folder, name)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        name: str,
        first_rows: Callable[[], DataFrame],
        partition: Column | None = None,
    ) -> Self:
        """Open the table, recovering from any interrupted write.

        A missing table is initialized from `first_rows()`, partitioned by `partition` if given.
        """
        table = cls(spark, folder, name, partition)
        table._progress.begin()
        steps = table._progress.completed()
        if _JOURNALED in steps:
            table._publish(read_parquet(spark, table._journal_path))
        elif not filesystem.exists(spark, table._path) or steps.get(
            _CREATING
        ) != steps.get(_CREATED):
            table._progress.record(_CREATING)
            df = first_rows()
            table._overwrite(
                df if partition is None else df.withColumn(PARTITION_COLUMN, partition)
            )
            table._progress.record(_CREATED)
        return table

    def read(self) -> DataFrame:
        """Read the current rows, including `PARTITION_COLUMN` if the table is partitioned."""
        return read_parquet(self._spark, self._path, INPUT_SCHEMAS.get(self.name))

    def rewrite(
        self,
        change: Callable[[DataFrame], DataFrame],
        check: Callable[[DataFrame], None] | None = None,
        touching: DataFrame | None = None,
        differs: Column | None = None,
    ) -> RewriteResult:
        """Replace the stored rows with `change(df)`, unless `check` raises on the result.

        For a partitioned table, `change` receives only the partitions present in `touching`. It must
        return rows for each of those partitions and no others. If `differs` flags the modified rows,
        only their partitions are written. `change` must be idempotent, because a restarted run may
        find it already applied. Columns that it adds, such as a per-row status, are returned but
        not written to the table.
        """
        self._progress.begin()
        existing_df = self.read()
        has_partitions = PARTITION_COLUMN in existing_df.columns
        is_partitioned = self._partition is not None and (
            has_partitions or not existing_df.inputFiles()
        )
        in_scope = self._in_partitions_of(touching) if has_partitions else F.lit(True)

        updated_df = change(existing_df.filter(in_scope).drop(PARTITION_COLUMN))
        for name in set(updated_df.columns) - set(existing_df.columns):
            updated_df = updated_df.withMetadata(name, {_JOURNAL_ONLY: True})
        if is_partitioned:
            updated_df = updated_df.withColumn(PARTITION_COLUMN, self._partition)
        journal_df = write_parquet(updated_df, self._journal_path)
        if check:
            check(journal_df)
        self._progress.record(_JOURNALED)
        diff_df = (
            journal_df.filter(differs)
            if has_partitions and differs is not None
            else None
        )
        self._publish(journal_df.filter(self._in_partitions_of(diff_df)))
        return RewriteResult(
            journal_df.drop(PARTITION_COLUMN),
            self.read().filter(~in_scope).drop(PARTITION_COLUMN),
        )

    def _in_partitions_of(self, df: DataFrame | None) -> Column:
        if df is None or self._partition is None:
            return F.lit(True)
        partitions = [
            key
            for (key,) in df.select(self._partition)
            .distinct()
            .take(MAX_LISTED_PARTITIONS + 1)
        ]
        if len(partitions) > MAX_LISTED_PARTITIONS or None in partitions:
            return F.lit(True)
        # Without the null check, a null partition value would match neither this filter nor its negation.
        return F.col(PARTITION_COLUMN).isNull() | F.col(PARTITION_COLUMN).isin(
            partitions
        )

    def _publish(self, journal_df: DataFrame) -> None:
        journal_only_columns = [
            field.name
            for field in journal_df.schema
            if field.metadata.get(_JOURNAL_ONLY)
        ]
        self._overwrite(journal_df.drop(*journal_only_columns))
        self._progress.finish()

    def _overwrite(self, df: DataFrame) -> None:
        if PARTITION_COLUMN in df.columns:
            writer = df.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
                PARTITION_COLUMN
            )
            writer.option("partitionOverwriteMode", "dynamic").mode(
                "overwrite"
            ).parquet(self._path)
        else:
            write_parquet(df, self._path)
