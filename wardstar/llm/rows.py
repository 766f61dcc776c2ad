"""Row selection helpers: deduplication, vector validation and bounded sampling for model fitting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions import ColumnOrName, as_column
from wardstar.functions.hashing import deterministic_uniform
from wardstar.operators.relational import join_null_safe, top_k_per_group
from wardstar.sources.scratch import materialize


def pack_rows(df: DataFrame, **extra_columns: ColumnOrName) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `extra_columns`."""
    aliased = [as_column(column).alias(name) for name, column in extra_columns.items()]
    return df.select(F.struct("*").alias("row"), *aliased)


def deduplicate_by_key(
    packed_rows: DataFrame, key: Sequence[str], *order_by: str
) -> DataFrame:
    """Deduplicate `pack_rows` output by key, keeping the greatest `order_by` and breaking ties by row hash."""
    # Cast the row to a string first, since not every column type is hashable.
    sort_key = F.struct(*order_by, F.xxhash64(F.col("row").cast("string")))
    top_row = F.max_by(F.struct(*packed_rows.drop(*key).columns), sort_key).alias(
        "chosen"
    )
    return packed_rows.groupBy(*key).agg(top_row).select(*key, "chosen.*")


def deduplicate_vectors(
    vectors: DataFrame, id_column: str, vector: ColumnOrName
) -> DataFrame:
    """Return one `vector` per non-null `id`, keeping the greatest vector among duplicates."""
    selected = vectors.select(
        F.col(id_column).cast("long").alias("id"), as_column(vector).alias("vector")
    )
    return (
        selected.filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def finite_or_null(vector: ColumnOrName) -> Column:
    """Return the vector, or null if any component is null, infinite or NaN."""
    return F.when(
        F.forall(vector, lambda x: F.abs(x) < float("inf")), as_column(vector)
    )


def stratified_sample(df: DataFrame, strata: Sequence[str], max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by a hash of `id`, with an equal quota per stratum.

    Every stratum contributes at least one row. `weight` is the number of input rows each sampled row
    represents. Rows are prefiltered so that little more than the sample is shuffled.
    """
    sizes = materialize(df.groupBy(*strata).agg(F.count("*").alias("_size")))
    quota = max(max_rows // max(sizes.count(), 1), 1)
    randomized = join_null_safe(df, sizes, strata).withColumn(
        "_draw", deterministic_uniform(F.lit("sample"), "id")
    )
    candidates = randomized.filter(
        F.col("_draw") * F.col("_size") < quota + 6 * quota**0.5
    )
    sampled = top_k_per_group(
        candidates, strata, ["_draw", *df.columns], quota, "_place"
    )
    return sampled.select(
        *df.columns, F.greatest(F.col("_size") / quota, F.lit(1.0)).alias("weight")
    )
