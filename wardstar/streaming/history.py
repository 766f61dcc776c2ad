"""Streaming state from previous batches, hash-bucketed by key.

Each batch reads only the buckets that contain its keys. As with Spark's state store, the bucket
count is fixed to the number of shuffle partitions on the first run.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstar.operators.skew import salted_join
from wardstar.sources import filesystem
from wardstar.sources.scratch import materialize_with_metrics
from wardstar.streaming.sinks import BUCKET, COMPACTION_INTERVAL, AppendTable


class CompactedHistory:
    """Rows from all batches, reduced by `compact` to those that can still affect results.

    Every `fold_every` batches, a compacted snapshot is written, and later reads start from it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType,
        key: Sequence[str],
        compact: Callable[[DataFrame], DataFrame],
        fold_every: int = COMPACTION_INTERVAL,
    ):
        self._lines = AppendTable(spark, folder, name, schema)
        self._key = key
        self._compact = compact
        self._fold_every = fold_every
        marker_prefix = f"{folder}/_progress/{name}/buckets-"
        if not filesystem.glob(spark, f"{marker_prefix}*"):
            filesystem.touch(
                spark, marker_prefix + spark.conf.get("spark.sql.shuffle.partitions")
            )
        self._buckets = int(
            filesystem.glob(spark, f"{marker_prefix}*")[0].rpartition("-")[2]
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Write a batch. Return the previous rows that match its keys, and the compacted batch."""
        bucket = F.pmod(F.xxhash64(*self._key), F.lit(self._buckets))
        new_df, metrics = materialize_with_metrics(
            self._compact(batch_df), buckets=F.collect_set(bucket)
        )
        batch_ids = self._lines.batches_since_fold(batch_id, self._fold_every)
        output_df = new_df
        if batch_ids and batch_id % self._fold_every == 0:
            output_df = self._compact(
                new_df.unionByName(
                    self._lines.read_buckets(batch_ids, range(self._buckets))
                )
            )
        self._lines.write(
            output_df.withColumn(BUCKET, bucket).hint("rebalance", BUCKET), batch_id
        )

        candidates_df = self._lines.read_buckets(batch_ids, metrics["buckets"])
        return (
            salted_join(
                candidates_df,
                new_df.select(*self._key).distinct(),
                self._key,
                "left_semi",
            ),
            new_df,
        )
