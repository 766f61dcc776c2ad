"""Upsert incoming rows into a table by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

type Resolver = Callable[[Column, Column], Column]


def take_incoming(incoming: Column, _stored: Column) -> Column:
    """Resolve a matched column to the incoming value, even if it is null."""
    return incoming


def upsert(
    target: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    resolve: Resolver = take_incoming,
) -> DataFrame:
    """Upsert `incoming` into `target` and return all rows with their `merge_action`. Nothing is deleted.

    Keys must be unique on both sides, so the join has no hot keys. `resolve(incoming, stored)`
    determines each column of a matched row. The action is 'inserted', 'kept' (no incoming row),
    'unchanged' or 'updated'. Change detection treats nulls as equal.
    """
    value_columns = [name for name in target.columns if name not in key]
    joined = target.select(*key, F.struct(*value_columns).alias("stored")).join(
        incoming.select(*key, F.struct(*value_columns).alias("incoming")),
        list(key),
        "full",
    )
    old, new = F.col("stored"), F.col("incoming")
    resolved = F.struct(
        *[resolve(new[name], old[name]).alias(name) for name in value_columns]
    )
    merged = F.when(old.isNull(), new).when(new.isNull(), old).otherwise(resolved)
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(F.col("merged") == old, "unchanged")
        .otherwise("updated")
    )
    return (
        joined.withColumn("merged", merged)
        .select(*key, "merged.*", action.alias("merge_action"))
        .select(*target.columns, "merge_action")
    )
