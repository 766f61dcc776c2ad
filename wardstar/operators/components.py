"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length, and the edge count never grows. No step collects a
node's neighbors: each is a per-node min aggregation followed by a join, salted for hot nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.operators.skew import salted_join
from wardstar.sources.scratch import materialize_with_count, materialize_with_metrics


def connected_components(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    Roots and isolated nodes are omitted from the result.
    """
    edges = pairs.filter(F.col(src) != F.col(dst))
    edges = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    ).distinct()
    edges, max_edges = materialize_with_count(edges)
    while True:
        updated = _small_star(_large_star(edges, max_edges), max_edges)
        deduplicated = updated.groupBy("high", "low").agg(
            F.bool_or("moved").alias("moved")
        )
        edges, metrics = materialize_with_metrics(
            deduplicated, moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _with_min_neighbor(edges: DataFrame, endpoint: str, max_edges: int) -> DataFrame:
    """Add a `parent` column with the smallest lower neighbor of each edge's `endpoint`."""
    parents = edges.groupBy(F.col("high").alias(endpoint)).agg(
        F.min("low").alias("parent")
    )
    return salted_join(edges, parents, [endpoint], "left", row_bound=max_edges)


def _large_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Connect each node's higher neighbors to the minimum of the node and its neighbors."""
    return _with_min_neighbor(edges, "low", max_edges).select(
        "high",
        F.coalesce("parent", "low").alias("low"),
        F.isnotnull("parent").alias("moved"),
    )


def _small_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Connect each node and its lower neighbors to the smallest of them."""
    is_unchanged = F.col("low") == F.col("parent")
    return _with_min_neighbor(edges, "high", max_edges).select(
        F.when(is_unchanged, F.col("high")).otherwise(F.col("low")).alias("high"),
        F.col("parent").alias("low"),
        (F.col("moved") | ~is_unchanged).alias("moved"),
    )
