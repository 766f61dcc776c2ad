"""Relational helpers: latest row per key, null-safe joins, union, unpivot and top-k."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions import ColumnOrName
from wardstar.functions.logic import all_of


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the full row with the greatest `order_by`.

    This uses an aggregation, so each map task shuffles at most one row per key.
    """
    other_columns = [
        name for name in rows.columns if name not in key and name not in order_by
    ]
    latest = rows.groupBy(*key).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("latest")
    )
    return latest.select(
        *[name if name in key else f"latest.{name}" for name in rows.columns]
    )


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns, such as parsed text, without computing them twice.

    Spark would push a regular filter below the projection and repeat the parsing in the predicate.
    Generators are not pushed down, so this uses one that emits each matching row once.
    """
    return rows.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns.

    Spark reshuffles both sides of a null-safe join, even a side that was just grouped by the same
    columns. This plan shape lets adaptive query execution (AQE) split a hot key.
    """
    aliases = {name: f"_right_{name}" for name in on}
    join_condition = all_of(
        F.equal_null(name, alias) for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other`. Only the distinct keys of `other` are shuffled."""
    return join_null_safe(rows, other.select(*key).distinct(), key, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `other`. Intended for use right after deduplication.

    Spark may push a native anti join below the deduplication, which would shuffle every duplicate.
    """
    other_keys = other.select(*key, F.lit(True).alias("_found"))
    return (
        rows.join(other_keys, list(key), "left")
        .filter(F.isnull("_found"))
        .select(*rows.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_columns(
    columns: Mapping[str, ColumnOrName], label_column: str, value_column: str
) -> Column:
    """Unpivot the given columns into one (label, value) row per column."""
    stack_args = [
        arg for name, column in columns.items() for arg in (F.lit(name), column)
    ]
    return F.stack(F.lit(len(columns)), *stack_args).alias(label_column, value_column)


def top_k_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in `rank_column`.

    For `k` up to 1,000, Spark limits each group to `k` rows per map task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)
