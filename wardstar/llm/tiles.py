"""Tiled pairwise comparison within groups of any size.

Pairs are never emitted as rows. A group that fits in one task is a single tile. A larger group is
hash-partitioned into blocks, and each pair of blocks forms a tile. Members of a clique are already
known to match, so the blocks of a group's largest clique are compared only with blocks outside it.
This keeps the cost linear for a large set of duplicates.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.operators.skew import salted_join
from wardstar.sources.scratch import materialize_with_metrics


class Tile(NamedTuple):
    """Members of one group, with the `left` and `right` slices to compare against each other."""

    members: pa.Table
    left: slice
    right: slice

    @classmethod
    def by_side(cls, members: pa.Table, side_column: str) -> "Tile":
        """Build a tile split on `side_column`. If only one side is present, it is compared with itself."""
        members = members.sort_by([(side_column, "ascending"), ("id", "ascending")])
        sides = members[side_column].to_numpy()
        left_size = int(np.count_nonzero(sides == sides[0]))
        return cls(
            members, slice(0, left_size), slice(left_size % len(members), len(members))
        )

    def pairs(self, match_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the member indices of the unique pairs marked in a left-by-right match matrix."""
        a, b = np.nonzero(match_matrix)
        b += self.right.start
        return a[a < b], b[a < b]

    def roots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each member, return the id of the first member of its connected component, given edges (a, b)."""
        root = np.arange(len(self.members))
        while len(a):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root[root], root):
                root = root[root]
            unmerged = root[a] != root[b]
            a, b = root[a[unmerged]], root[b[unmerged]]
        return self.members["id"].to_numpy()[root]


def compare_in_tiles(
    members: DataFrame,
    compare: Callable[[Tile], pa.Table],
    schema: str,
    block_load: int,
) -> DataFrame:
    """Apply `compare` to tiles that cover each pair in a group once. Pairs within a clique may be skipped.

    `members` must have the columns `group`, `id`, `clique` (nullable) and `load`, and is read twice.
    `block_load` is the approximate total `load` per block.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("_block", "ascending"), ("id", "ascending")])
        blocks = tile["_block"].to_numpy()
        left_size = int(np.count_nonzero(blocks == blocks[0]))
        return compare(
            Tile(
                tile,
                slice(0, left_size),
                slice(left_size * tile["_crossed"][0].as_py(), len(tile)),
            )
        )

    replicated = _replicate_to_tiles(members, block_load).withColumns(
        {
            "_low": F.least("_block", "_other"),
            "_high": F.greatest("_block", "_other"),
            "_crossed": F.col("_block") != F.col("_other"),
        }
    )
    return (
        replicated.drop("load", "_other")
        .groupBy("group", "_low", "_high")
        .applyInArrow(compare_tile, schema)
    )


def _replicate_to_tiles(members: DataFrame, block_load: int) -> DataFrame:
    """Assign each member a `_block` and replicate it for every `_other` block it must be compared with."""
    loads = members.groupBy("group", "clique").agg(F.sum("load").alias("load"))
    largest_clique = F.max(F.when(F.isnotnull("clique"), F.struct("load", "clique")))
    groups = loads.groupBy("group").agg(
        F.sum("load").alias("_load"), largest_clique.alias("_largest")
    )
    oversized, metrics = materialize_with_metrics(
        groups.filter(F.col("_load") > block_load), most=F.max("_load")
    )
    if not metrics["most"]:
        return members.withColumns({"_block": F.lit(0), "_other": F.lit(0)})

    clique_load = F.coalesce("_largest.load", F.lit(0))
    clique_blocks = F.ceil(clique_load / block_load)
    regular_blocks = F.coalesce(
        F.ceil((F.col("_load") - clique_load) / block_load), F.lit(1)
    )
    in_largest = F.col("clique") == F.col("_largest.clique")
    salt = F.xxhash64("id")
    block = F.when(in_largest, regular_blocks + F.pmod(salt, clique_blocks)).otherwise(
        F.pmod(salt, regular_blocks)
    )
    replicas = F.when(in_largest, regular_blocks).otherwise(
        regular_blocks + clique_blocks
    )
    joined = salted_join(
        members, oversized, ["group"], "left", row_bound=metrics["most"]
    ).filter(replicas > 0)
    return joined.select(
        *members.columns,
        block.alias("_block"),
        F.explode(F.sequence(F.lit(0), replicas - 1)).alias("_other")
    )
