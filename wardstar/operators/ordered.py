"""Skew-tolerant window calculations.

A standard window sorts each group in one task, which stalls a job when one state or one hospital
holds a third of the rows. `scan_in_order` detects these hot groups first and uses a standard window
for the rest. Hot groups are range-partitioned by the sort order; each range is scanned independently
and then adjusted using aggregates of the other ranges. Both paths produce the same result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardstar.functions import ColumnOrName, as_column
from wardstar.operators.relational import join_null_safe
from wardstar.operators.skew import SPLITS_PER_TASK, find_hot_keys, max_group_rows
from wardstar.sources.scratch import materialize, materialize_with_count


@dataclass(frozen=True)
class WindowScan:
    """A window calculation that can be computed on consecutive ranges of a group and then merged.

    `over` evaluates `value` in an ordered window. `summarize` aggregates a range's values, given
    their positions, so that `over` can be applied again across the ranges. `combine` merges a
    row's within-range result with the contribution of the other ranges.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def preceding_sum(value: ColumnOrName) -> WindowScan:
    """Build a scan for the sum over the group's preceding rows, or 0 on its first row."""
    return WindowScan(
        as_column(value),
        over=lambda v, window: F.coalesce(
            F.sum(v).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        summarize=lambda v, _: F.sum(v),
        combine=lambda within_range, across_ranges: within_range + across_ranges,
    )


def group_sum(value: ColumnOrName) -> WindowScan:
    """Build a scan for the sum over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowScan(
        as_column(value),
        over=lambda v, window: F.sum(v).over(window.rowsBetween(*unbounded_frame)),
        summarize=lambda v, _: F.sum(v),
        combine=lambda _, across_ranges: across_ranges,
    )


def preceding_max(value: ColumnOrName) -> WindowScan:
    """Build a scan for the maximum over the group's preceding rows, or null if they have no value."""
    return WindowScan(
        as_column(value),
        over=lambda v, window: F.max(v).over(_preceding_rows_frame(window)),
        summarize=lambda v, _: F.max(v),
        combine=F.greatest,
    )


def previous_row(*columns: str) -> WindowScan:
    """Build a scan for the previous row's `columns` as a struct, or null on the group's first row."""
    return WindowScan(
        F.struct(*columns),
        lambda v, window: F.lag(v).over(window),
        F.max_by,
        F.coalesce,
    )


def next_row(*columns: str) -> WindowScan:
    """Build a scan for the next row's `columns` as a struct, or null on the group's last row."""
    return WindowScan(
        F.struct(*columns),
        lambda v, window: F.lead(v).over(window),
        F.min_by,
        F.coalesce,
    )


def scan_in_order(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    scans: Mapping[str, WindowScan],
    *,
    row_bound: float = math.inf,
    store: bool = True,
) -> DataFrame:
    """Add one column per scan. `order_by` must be unique within each group.

    Hot key detection takes an extra pass over `rows`, so they are materialized first. Disable `store`
    for input that is cheaper to reread, such as a filtered table. `row_bound` is a known upper bound
    on the size of any group; detection is skipped if it is at most `max_group_rows`.
    """
    max_rows = max_group_rows(rows.sparkSession)
    if store and row_bound > max_rows:
        rows, row_bound = materialize_with_count(rows)
    if row_bound <= max_rows:
        return _scan_whole_groups(rows, group_by, order_by, scans)

    hot_keys = find_hot_keys(rows, group_by)
    if not hot_keys.row_count:
        return _scan_whole_groups(rows, group_by, order_by, scans)
    unskewed = join_null_safe(rows, hot_keys.keys, group_by, "left_anti")
    skewed = join_null_safe(rows, hot_keys.keys, group_by, "left_semi")
    partitioned = partition_by_range(skewed, [*group_by, *order_by], hot_keys.row_count)
    return _scan_whole_groups(unskewed, group_by, order_by, scans).unionByName(
        _scan_ranges(partitioned, group_by, order_by, scans)
    )


def partition_by_range(
    rows: DataFrame, order_by: Sequence[ColumnOrName], row_count: float
) -> DataFrame:
    """Partition rows into consecutive `order_by` ranges of roughly equal size, numbered in `_range`.

    Spark resamples the range boundaries on every action, so materialize anything derived from the
    ranges before reading it twice.
    """
    spark = rows.sparkSession
    required_tasks = math.ceil(row_count / max_group_rows(spark))
    if required_tasks <= 1:
        return rows.withColumn("_range", F.lit(0))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = SPLITS_PER_TASK * min(required_tasks, shuffle_partitions)
    return rows.repartitionByRange(num_partitions, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )


def _scan_whole_groups(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    scans: Mapping[str, WindowScan],
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return rows.withColumns(
        {name: scan.over(scan.value, window) for name, scan in scans.items()}
    )


def _scan_ranges(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    scans: Mapping[str, WindowScan],
) -> DataFrame:
    range_key = [*group_by, "_range"]
    scans_with_position = {**scans, "_position": preceding_sum(F.lit(1))}
    partial_results = materialize(
        _scan_whole_groups(rows, range_key, order_by, scans_with_position)
    )
    summaries = partial_results.groupBy(*range_key).agg(
        *[
            scan.summarize(scan.value, F.col("_position")).alias(name)
            for name, scan in scans.items()
        ]
    )
    # There is one row per range of a hot group, so this window stays small regardless of group size.
    range_window = Window.partitionBy(*group_by).orderBy("_range")
    across_ranges = [
        scan.over(F.col(name), range_window).alias(name) for name, scan in scans.items()
    ]
    corrections = materialize(
        summaries.select(*range_key, F.struct(*across_ranges).alias("_across"))
    )
    combined = [
        scan.combine(F.col(name), F.col("_across")[name]).alias(name)
        for name, scan in scans.items()
    ]
    joined = join_null_safe(partial_results, corrections, range_key)
    return joined.select(*rows.drop("_range").columns, *combined)
