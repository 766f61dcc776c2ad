"""Exact ranks, quantiles and rank correlations, computed from counts per distinct value.

Counting first aggregates ties map-side, so only distinct values are sorted, and high-cardinality
groups are range-partitioned for the sort. Ranks are joined back with salting, which spreads the
rows of a frequent value across tasks.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.operators.ordered import group_sum, scan_in_order, preceding_sum
from wardstar.operators.relational import join_null_safe
from wardstar.operators.skew import salted_join
from wardstar.sources.scratch import materialize_with_count, materialize_with_metrics

MIN_PAIRS = 3

# Larger values are scaled down per group, which does not affect the correlation.
_MAX_SAFE_MAGNITUDE = 1e100


def compute_value_ranks(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    row_bound: float = math.inf,
) -> DataFrame:
    """Return one row per group and distinct value, with the row counts that determine its rank.

    `ties` counts rows with that value, `below` rows that sort before it, and `group_size` all rows in
    the group. Values sort ascending with nulls last. See `scan_in_order` for `row_bound`.
    """
    counts = df.groupBy(*group_by, value_column).agg(F.count("*").alias("ties"))
    scans = {"below": preceding_sum("ties"), "group_size": group_sum("ties")}
    return scan_in_order(
        counts, group_by, [F.asc_nulls_last(value_column)], scans, row_bound=row_bound
    )


def with_percent_ranks(
    df: DataFrame, value_column: str, groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add the percent rank of `value_column` within each grouping, in a column named after the grouping.

    Each grouping is a list of string columns, and null keys form their own group. Null values rank
    last and count toward the group size.
    """
    df, row_count = materialize_with_count(df)
    group_keys = {
        name: F.array(F.lit(name), *columns) for name, columns in groupings.items()
    }
    exploded = df.select(
        F.explode(F.array(*group_keys.values())).alias("_group"), value_column
    )
    ranks = compute_value_ranks(exploded, ["_group"], value_column, row_count)
    percent_rank = F.col("below") / F.greatest(F.col("group_size") - 1, F.lit(1))
    for name, group_key in group_keys.items():
        lookup = ranks.select("_group", value_column, percent_rank.alias(name))
        keyed = df.withColumn("_group", group_key)
        already_joined = "_group" in df.columns
        df = salted_join(
            keyed,
            lookup,
            ["_group", value_column],
            "left",
            row_bound=row_count,
            store=already_joined,
        )
    return df.drop("_group")


def compute_exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
    row_bound: float = math.inf,
) -> DataFrame:
    """Return one row per group with the named quantiles of its non-null values.

    Quantile p is linearly interpolated at sorted position p * (n - 1). Spark's `percentile` gives
    the same result, but holds all of a group's distinct values in the memory of one task.
    """
    ranks = compute_value_ranks(
        df.filter(F.isnotnull(value_column)), group_by, value_column, row_bound
    )

    def get_value_at(position: Column) -> Column:
        return F.max(F.when(F.col("below") <= position, F.col(value_column)))

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("group_size") - 1) * float(probability)
        low = get_value_at(position)
        high = get_value_at(F.ceil(position))
        return low + (high - low) * F.max(position % 1)

    columns = [
        interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return ranks.groupBy(*group_by).agg(*columns)


def compute_correlations(
    df: DataFrame, group_by: Sequence[str], x: str, y: str
) -> DataFrame:
    """Return `n_pairs`, `pearson_r` and `spearman_rho` for each group that has complete pairs.

    Tied ranks are averaged. Both correlations are null if there are fewer than three pairs or if
    either variable is constant.
    """
    # Add a unique id so that salting can spread duplicate pairs across buckets.
    complete_pairs = df.dropna(subset=[x, y]).select(
        *group_by, x, y, F.monotonically_increasing_id().alias("_n")
    )
    needs_scaling = F.greatest(F.abs(x), F.abs(y)) > _MAX_SAFE_MAGNITUDE
    pairs, metrics = materialize_with_metrics(
        complete_pairs, count=F.count("*"), huge=F.count_if(needs_scaling)
    )
    pair_count = metrics["count"]
    scales = pairs.groupBy(*group_by).agg(
        F.array(F.max(F.abs(x)), F.max(F.abs(y))).alias("_scales")
    )
    unpivoted = pairs.unpivot(list(group_by), [x, y], "_side", "_value")
    ranks = compute_value_ranks(unpivoted, [*group_by, "_side"], "_value", pair_count)
    rank_key = [*group_by, "_side", "_value"]
    # The value's average rank minus the mean rank of its group.
    centered_rank = F.col("below") + (F.col("ties") - F.col("group_size")) / 2
    # Every pair has matching ranks. Left joins are used only to stop Spark from broadcasting the pairs.
    for variable, rank_column in ((x, "_x_rank"), (y, "_y_rank")):
        probe = pairs.withColumns({"_side": F.lit(variable), "_value": F.col(variable)})
        lookup = ranks.select(*rank_key, centered_rank.alias(rank_column))
        pairs = salted_join(
            probe, lookup, rank_key, "left", row_bound=pair_count, store=variable == y
        )
    if metrics["huge"]:
        scaled = {
            name: F.try_divide(name, F.col("_scales")[index])
            for index, name in enumerate((x, y))
        }
        pairs = join_null_safe(pairs, scales, group_by).withColumns(scaled)

    x_rank = F.col("_x_rank")
    y_rank = F.col("_y_rank")
    denominator = F.sqrt(F.sum(x_rank * x_rank) * F.sum(y_rank * y_rank))
    is_defined = (F.count("*") >= MIN_PAIRS) & (denominator > 0)
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return pairs.groupBy(*group_by).agg(
        F.count("*").alias("n_pairs"),
        F.when(is_defined, pearson).alias("pearson_r"),
        F.when(is_defined, F.sum(x_rank * y_rank) / denominator).alias("spearman_rho"),
    )
