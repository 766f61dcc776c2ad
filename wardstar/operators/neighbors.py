"""Exact k-nearest neighbors in low dimensions, without an all-pairs comparison within each group.

1. Identical points are deduplicated into one location, which keeps at most k + 1 ids however many
   duplicates there are.
2. Locations are sorted along a Z-order curve. Adjacent locations on the curve give an upper bound
   on the distance to the k-th nearest neighbor.
3. Each location searches that radius on a grid whose cells are about twice as wide: fine in dense
   regions, coarse in sparse ones. A loose bound affects run time, not correctness. Each grid holds
   only the locations within the bounding box of its queries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.logic import all_of
from wardstar.operators.ordered import partition_by_range
from wardstar.operators.relational import top_k_per_group
from wardstar.operators.skew import many_to_many_join, salted_join
from wardstar.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Number of locations to inspect on each side along the curve, per requested neighbor.
_Z_ORDER_WINDOW_FACTOR = 2

# The curve spans this multiple of the 5th-95th percentile range, to leave room for outliers.
_Z_ORDER_MARGIN = 64

# Pads the radius so that rounding error can't exclude a location exactly on the boundary.
_RADIUS_SLACK = 1 + 1e-9


def find_nearest_neighbors(
    df: DataFrame,
    id_column: str,
    group_column: str,
    coordinate_columns: Sequence[str],
    k: int,
) -> DataFrame:
    """Return each row's `k` nearest neighbors in its group, ordered by Euclidean distance, then id.

    The result has `id_column`, a 1-based `neighbor_rank`, `neighbor_id` and `distance`. Up to five
    coordinate columns are supported. The coordinate and group columns must not contain nulls.
    """
    num_dims = len(coordinate_columns)
    points, row_count = materialize_with_count(
        df.select(
            id_column,
            F.col(group_column).alias("group"),
            F.array(*coordinate_columns).alias("point"),
        )
    )
    location_key = ["group", "point"]
    locations = top_k_per_group(points, location_key, [id_column], k + 1, "rank")
    locations = locations.groupBy(*location_key).agg(
        F.collect_list(id_column).alias("ids")
    )
    candidates = _join_within_radius(
        materialize(_with_search_radius(locations, num_dims, k)), num_dims, row_count
    )

    order_by = ["distance", "neighbor_id"]
    nearest = top_k_per_group(candidates, location_key, order_by, k + 1, "rank")
    nearest = nearest.groupBy(*location_key).agg(
        F.sort_array(F.collect_list(F.struct(*order_by))).alias("near")
    )
    neighbors = F.slice(
        F.filter("near", lambda neighbor: neighbor["neighbor_id"] != F.col(id_column)),
        1,
        k,
    )
    ranked = salted_join(points, nearest, location_key, row_bound=row_count).select(
        id_column, F.posexplode(neighbors)
    )
    return ranked.select(
        id_column,
        (F.col("pos") + 1).alias("neighbor_rank"),
        "col.neighbor_id",
        "col.distance",
    )


def euclidean_distance(a: Column, b: Column, num_dims: int) -> Column:
    """Return the Euclidean distance between two points, given as arrays of length `num_dims`."""
    deltas = [a[axis] - b[axis] for axis in range(num_dims)]
    return F.sqrt(sum(delta * delta for delta in deltas))


def _with_search_radius(locations: DataFrame, num_dims: int, k: int) -> DataFrame:
    """Add a `radius` covering at least `k` other locations, or null if the whole group must be searched."""
    locations, metrics = materialize_with_metrics(
        locations,
        count=F.count("*"),
        low=F.coalesce(F.approx_percentile(F.array_min("point"), 0.05), F.lit(0.0)),
        high=F.coalesce(F.approx_percentile(F.array_max("point"), 0.95), F.lit(0.0)),
    )
    z_value = _z_order(F.col("point"), num_dims, metrics["low"], metrics["high"])
    order_by = ["curve", "point"]
    partitioned = partition_by_range(
        locations.withColumn("curve", z_value), ["group", *order_by], metrics["count"]
    )
    half_window = _Z_ORDER_WINDOW_FACTOR * k
    window = (
        Window.partitionBy("group", "_range")
        .orderBy(*order_by)
        .rowsBetween(-half_window, half_window)
    )
    distances = F.transform(
        "adjacent", lambda other: euclidean_distance(other, F.col("point"), num_dims)
    )
    radius = F.get(F.sort_array(distances), k) * _RADIUS_SLACK
    return (
        partitioned.withColumn("adjacent", F.collect_list("point").over(window))
        .select(*locations.columns, radius.alias("radius"))
        .withColumn("radius", F.when(F.col("radius") < math.inf, F.col("radius")))
    )


def _z_order(point: Column, num_dims: int, low: float, high: float) -> Column:
    num_bins = 2 ** (62 // num_dims)
    width = (high - low or 1.0) * _Z_ORDER_MARGIN

    def spread_bits(axis: int) -> Column:
        scaled = F.floor(((point[axis] - low) / width + 0.5) * num_bins)
        bin_index = F.least(F.greatest(scaled, F.lit(0)), F.lit(num_bins - 1))
        # Parsing the binary digits in base 2 ** num_dims spaces them out to interleave with the other axes.
        return F.shiftleft(
            F.conv(F.bin(bin_index), 2**num_dims, 10).cast("bigint"), axis
        )

    return sum(map(spread_bits, range(num_dims)))


def _join_within_radius(
    locations: DataFrame, num_dims: int, row_bound: int
) -> DataFrame:
    """Join each location to the ids of all locations within its radius, including its own."""
    point = F.col("point")
    radius = F.col("radius")
    width = F.col("width")
    cell_width = F.coalesce(F.pow(2, F.ceil(F.log2(radius)) + 1), F.lit(math.inf))
    queries = locations.select("group", "point", "radius", cell_width.alias("width"))

    cell_columns = [f"cell_{axis}" for axis in range(num_dims)]
    indexed = _replicate_to_grids(locations, queries, num_dims, row_bound).select(
        "group",
        "width",
        *[
            F.floor(point[axis] / width).alias(name)
            for axis, name in enumerate(cell_columns)
        ],
        point.alias("other"),
        "ids",
    )
    extent = F.coalesce(radius, F.lit(0.0))
    for axis, name in enumerate(cell_columns):
        first_cell = F.floor((point[axis] - extent) / width)
        last_cell = F.floor((point[axis] + extent) / width)
        queries = queries.withColumn(name, F.explode(F.sequence(first_cell, last_cell)))

    # The join key can be skewed: at an outlier's cell width, one cell holds nearly the whole group.
    pairs = many_to_many_join(queries, indexed, ["group", "width", *cell_columns])
    distance = euclidean_distance(point, F.col("other"), num_dims)
    return pairs.filter(distance <= F.coalesce(radius, F.lit(math.inf))).select(
        "group",
        "point",
        distance.alias("distance"),
        F.explode("ids").alias("neighbor_id"),
    )


def _replicate_to_grids(
    locations: DataFrame, queries: DataFrame, num_dims: int, row_bound: int
) -> DataFrame:
    """Replicate each location once per grid `width` whose queries' combined bounding box contains it."""
    point = F.col("point")
    extent = F.when(F.col("width") < math.inf, F.col("radius")).otherwise(math.inf)
    bounding_boxes = queries.groupBy("group", "width").agg(
        F.array(*[F.min(point[axis] - extent) for axis in range(num_dims)]).alias(
            "low"
        ),
        F.array(*[F.max(point[axis] + extent) for axis in range(num_dims)]).alias(
            "high"
        ),
    )
    grids = bounding_boxes.groupBy("group").agg(
        F.collect_list(F.struct("width", "low", "high")).alias("grids")
    )
    in_bounds = all_of(
        point[axis].between(F.col("low")[axis], F.col("high")[axis])
        for axis in range(num_dims)
    )
    joined = salted_join(locations, grids, ["group"], row_bound=row_bound)
    return joined.select(*locations.columns, F.inline("grids")).filter(in_bounds)
