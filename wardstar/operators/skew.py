"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators.relational import join_null_safe, union_all
from wardstar.sources.scratch import materialize, materialize_with_metrics

MAX_GROUP_ROWS_SETTING = "spark.wardstar.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

# Over-partition hot keys by this factor, so that the load stays balanced when several splits
# hash to the same partition.
SPLITS_PER_TASK = 4

# Key sizes are estimated from a sample with about this many rows for a key at the threshold. The
# estimate only selects the execution strategy for a key; all rows are processed either way.
_SAMPLE_ROWS_AT_THRESHOLD = 1_000


class HotKeys(NamedTuple):
    """A materialized DataFrame of hot keys with their estimated `_size`, and the sum of those sizes."""

    keys: DataFrame
    row_count: float


def max_group_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows that one task should process for a single key."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> HotKeys:
    """Find keys whose estimated row count exceeds `max_group_rows`, in one pass over the key columns."""
    max_rows = max_group_rows(rows.sparkSession)
    fraction = min(_SAMPLE_ROWS_AT_THRESHOLD / max_rows, 1.0)
    sample = rows.select(*key).sample(fraction, seed=0)
    sizes = sample.groupBy(*key).agg((F.count("*") / fraction).alias("_size"))
    hot_keys, metrics = materialize_with_metrics(
        sizes.filter(F.col("_size") > max_rows), row_count=F.sum("_size")
    )
    return HotKeys(hot_keys, metrics["row_count"] or 0)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    row_bound: float = math.inf,
    store: bool = False,
) -> DataFrame:
    """Join many distinct rows to a `lookup` with few rows per key, salting hot keys to spread the load.

    Rows with a hot key are assigned to salt buckets by a hash of their values, and the matching lookup
    rows are replicated once per bucket. Other keys are not replicated. `how` is 'inner', 'left' or
    'left_semi'. `row_bound` is a known upper bound on the rows per key; hot key detection is skipped
    if it is at most `max_group_rows`. Detection takes an extra pass over `rows`, so set `store` to
    materialize input that is expensive to recompute.
    """
    if row_bound <= max_group_rows(rows.sparkSession):
        return join_null_safe(rows, lookup, key, how)
    rows = materialize(rows) if store else rows
    hot_keys = find_hot_keys(rows, key)
    if not hot_keys.row_count:
        return join_null_safe(rows, lookup, key, how)

    required_tasks = F.ceil(F.col("_size") / max_group_rows(rows.sparkSession))
    num_buckets = F.coalesce(required_tasks * SPLITS_PER_TASK, F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_null_safe(df, hot_keys.keys, key, "left")
            .withColumn("_salt", salt)
            .drop("_size")
        )

    salted_rows = with_salt(rows, F.pmod(F.xxhash64(*rows.columns), num_buckets))
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return join_null_safe(salted_rows, replicated_lookup, [*key, "_salt"], how).drop(
        "_salt"
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner join, salting both sides to spread high-fan-out keys across tasks. Both sides are read twice.

    Adaptive query execution can't handle this skew because it sees a key's input size, not its output
    size. Neither side is broadcast, because the output per task would then be unbounded.
    """
    max_rows = max_group_rows(left.sparkSession)
    sides = {"_left": left, "_right": right}
    tagged_keys = union_all(
        df.select(*key, F.lit(True).alias(side)) for side, df in sides.items()
    )
    sizes = tagged_keys.groupBy(*key).agg(
        *[F.count(side).cast("double").alias(side) for side in sides]
    )
    join_cost = (F.col("_left") + 1) * (F.col("_right") + 1)
    hot_keys, metrics = materialize_with_metrics(
        sizes.filter(join_cost > max_rows), count=F.count("*")
    )
    if not metrics["count"]:
        return join_null_safe(left, right.hint("merge"), key)

    def get_num_buckets(side: str) -> Column:
        return F.greatest(F.ceil(F.col(side) / math.sqrt(max_rows)), F.lit(1))

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        with_sizes = join_null_safe(sides[side], hot_keys, key, "left")
        salted = with_sizes.withColumn(
            side, F.pmod(F.xxhash64(*sides[side].columns), get_num_buckets(side))
        )
        return salted.withColumn(
            other_side, F.explode(F.sequence(F.lit(0), get_num_buckets(other_side) - 1))
        )

    left = salt_and_replicate("_left", "_right")
    right = salt_and_replicate("_right", "_left")
    return join_null_safe(left, right.hint("merge"), [*key, *sides]).drop(*sides)
