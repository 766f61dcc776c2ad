"""Near-duplicate detection for embeddings, using a forest of random projection trees.

1. Each vector belongs to many leaves, so only its id and a 32-byte sketch are shuffled to them.
2. Within a leaf, members with similar sketches form candidate groups. Only candidates are joined to
   their full vectors, and groups found in multiple leaves are deduplicated before the join.
3. Each link is counted only in the first leaf its two vectors share, so tasks emit per-vector
   counts instead of pairs.

Vectors tightly clustered around a hub form a clique by the triangle inequality, so their links are
counted without pairwise comparison.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.errors import ConfigError
from wardstar.llm.arrays import to_padded_matrix, splitmix64_hash
from wardstar.llm.projection_forest import Forest, fit_forest, unit_rows
from wardstar.llm.rows import finite_or_null, deduplicate_vectors
from wardstar.llm.sign_sketches import (
    hamming_distances,
    sign_sketches,
    max_hamming_distance,
)
from wardstar.llm.tiles import Tile, compare_in_tiles
from wardstar.operators.components import connected_components
from wardstar.sources.scratch import materialize, materialize_with_metrics

# A leaf is considered skewed if it exceeds this multiple of the target leaf size.
_LEAF_SKEW_FACTOR = 4

# Only the largest skewed leaves get a hub; the rest are compared in tiles like any other leaf.
_MAX_HUBS = 512

_ROUTING_BATCH_SIZE = 512

# Fraction of the miss rate budget allocated to the sketch filter; the rest goes to the forest.
_SKETCH_MISS_FRACTION = 0.01

_INDEX_ENTRY_TYPE = "struct<leaves: array<long>, signs: binary, clique: int>"
_CANDIDATE_SCHEMA = (
    "first long, digest long, side boolean, id long, clique int, leaf long"
)
_CANDIDATE_GROUP_KEYS = ("first", "digest")


def find_embedding_duplicates(
    vectors_df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    *,
    threshold: float = 0.9,
    miss_rate: float = 1e-4,
    leaf_rows: int = 512,
    spill: float = 0.1,
    sample_rows: int = 1_024,
) -> DataFrame:
    """Find the connected components of vectors linked by a cosine similarity of at least `threshold`.

    Returns each id with `n_links` (its number of direct neighbors), `component_id` (the smallest
    id in its component) and `kept` (whether it is that smallest id).

    Every link is verified in double precision. A pair exactly at the threshold is missed with
    probability below `miss_rate`, and more similar pairs far less often. The trees index all
    vectors, but their depth is fitted on at most `sample_rows`. Each split routes a fraction
    `spill` of its vectors to both children.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Short vectors are zero-padded. Rows with a null id are dropped, and duplicate ids keep the
    greatest vector. Extra columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and 0 <= spill < 1):
        raise ConfigError("threshold, miss_rate and spill must lie between 0 and 1")
    valid_vector = F.when(
        F.exists(vector_column, lambda x: x != 0), finite_or_null(vector_column)
    )
    deduped_df, metrics = materialize_with_metrics(
        deduplicate_vectors(vectors_df, id_column, valid_vector),
        count=F.count("vector"),
        width=F.max(F.array_size("vector")),
    )
    links_df = deduped_df.select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("root")
    )
    if metrics["count"]:
        valid_df = deduped_df.filter(F.isnotnull("vector"))
        width = metrics["width"]
        sample = _collect_unit_vectors(
            valid_df.orderBy(F.xxhash64("id")).limit(sample_rows), width
        )
        sketch_miss_rate = _SKETCH_MISS_FRACTION * miss_rate
        block_size = _LEAF_SKEW_FACTOR * leaf_rows
        tree_params = {"leaf_rows": leaf_rows, "spill": spill}
        forest = fit_forest(
            sample,
            metrics["count"],
            threshold=threshold,
            miss_rate=miss_rate - sketch_miss_rate,
            **tree_params,
        )
        links_df = links_df.unionByName(
            _find_links(
                valid_df, forest, width, threshold, sketch_miss_rate, block_size
            )
        )

    roots_df = connected_components(links_df, "id", "root").withColumnRenamed(
        "node", "id"
    )
    counts_df = (
        links_df.groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots_df, "id", "left")
    )
    return counts_df.select(
        F.col("id").alias(id_column),
        "n_links",
        F.coalesce("root", "id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def _collect_unit_vectors(sample_df: DataFrame, width: int) -> np.ndarray:
    return unit_rows(
        to_padded_matrix(sample_df.select("vector").toArrow()["vector"], width)
    )


def _find_links(
    vectors_df: DataFrame,
    forest: Forest,
    width: int,
    threshold: float,
    sketch_miss_rate: float,
    block_size: int,
) -> DataFrame:
    """Return rows of `id`, a partial `n_links` count, and a `root` in the same component."""
    hubs = _collect_unit_vectors(
        _sample_hubs(vectors_df, forest, width, block_size), width
    )
    index_entry = _map_unit_vectors(
        partial(_place, forest, hubs, threshold), width, _INDEX_ENTRY_TYPE
    )
    index_df = materialize(
        vectors_df.select("id", index_entry.alias("place")).select("id", "place.*")
    )

    members_df = index_df.select(
        F.explode("leaves").alias("group"), "id", "clique", "signs"
    )
    find_candidates = partial(
        _find_leaf_candidates, max_hamming_distance(threshold, sketch_miss_rate)
    )
    candidates_df = compare_in_tiles(
        members_df.withColumn("load", F.lit(1)),
        find_candidates,
        _CANDIDATE_SCHEMA,
        block_size,
    )
    # Deduplicate candidate groups across leaves so that each is verified only once.
    candidates_df = candidates_df.groupBy(
        *_CANDIDATE_GROUP_KEYS, "side", "id", "clique"
    ).agg(F.collect_set("leaf").alias("leaves"))

    def verify_group(group: pa.Table) -> pa.Table:
        return _verify_candidate_group(forest, width, threshold, group)

    candidate_groups = candidates_df.join(vectors_df, "id").groupBy(
        *_CANDIDATE_GROUP_KEYS
    )
    verified_df = candidate_groups.applyInArrow(
        verify_group, "id long, n_links long, root long"
    )

    clique_members_df = index_df.filter(F.isnotnull("clique")).select("id", "clique")
    cliques_df = clique_members_df.groupBy("clique").agg(
        (F.count("*") - 1).alias("n_links"), F.min("id").alias("root")
    )
    # Safe to broadcast: there is at most one clique per hub.
    return materialize(
        verified_df.unionByName(
            clique_members_df.join(F.broadcast(cliques_df), "clique").drop("clique")
        )
    )


def _map_unit_vectors(
    batch_fn: Callable[[np.ndarray], pa.Array], width: int, result_type: str
) -> Column:
    """Apply `batch_fn` to normalized batches of the `vector` column. It must return one value per vector."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                yield batch_fn(
                    unit_rows(
                        to_padded_matrix(batch.slice(start, _ROUTING_BATCH_SIZE), width)
                    )
                )

    return F.arrow_udf(process_batches, result_type)("vector")


def _assign_leaves(forest: Forest, units: np.ndarray) -> pa.ListArray:
    rows, leaves = np.hstack(
        [forest.route(units, tree) for tree in range(forest.trees)]
    )
    offsets = np.r_[0, np.cumsum(np.bincount(rows))]
    return pa.ListArray.from_arrays(offsets, leaves[np.argsort(rows, kind="stable")])


def _sample_hubs(
    vectors_df: DataFrame, forest: Forest, width: int, block_size: int
) -> DataFrame:
    """Sample one vector from each of the first tree's most skewed leaves, largest leaf first."""
    first_tree_leaves = _map_unit_vectors(
        partial(_assign_leaves, replace(forest, trees=1)), width, "array<long>"
    )
    members_df = vectors_df.select(F.explode(first_tree_leaves).alias("leaf"), "id")
    leaves_df = members_df.groupBy("leaf").agg(
        F.count("*").alias("size"), F.min_by("id", F.xxhash64("id", "leaf")).alias("id")
    )
    sort_keys = F.desc("size"), "leaf"
    skewed_df = materialize(
        leaves_df.filter(F.col("size") > block_size)
        .orderBy(*sort_keys)
        .limit(_MAX_HUBS)
    )
    return (
        vectors_df.join(F.broadcast(skewed_df), "id")
        .orderBy(*sort_keys)
        .limit(_MAX_HUBS)
    )


def _place(
    forest: Forest, hubs: np.ndarray, threshold: float, units: np.ndarray
) -> pa.StructArray:
    """Compute each vector's leaves, sketch and clique.

    Vectors within half the threshold angle of the same hub are all linked to each other.
    """
    is_near_hub = units @ hubs.T >= math.sqrt((1 + threshold) / 2) + 1e-9
    first_hub = np.column_stack([is_near_hub, np.ones(len(units), bool)]).argmax(axis=1)
    cliques = pa.array(first_hub, pa.int32(), mask=first_hub == len(hubs))
    fields = {
        "leaves": _assign_leaves(forest, units),
        "signs": sign_sketches(units),
        "clique": cliques,
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _find_leaf_candidates(tolerated: int, tile: Tile) -> pa.Table:
    """Group members whose sketches are within Hamming distance `tolerated`, keyed by group membership."""
    distances = hamming_distances(
        tile.members["signs"].to_pylist(), tile.left, tile.right
    )
    a, b = _non_clique_pairs(tile, distances <= tolerated)
    candidates = np.flatnonzero(np.bincount(np.r_[a, b]))
    members = tile.members.take(candidates)
    roots = tile.roots(a, b)[candidates]
    sides = candidates >= tile.left.stop
    unique_roots, group_indices = np.unique(roots, return_inverse=True)
    digests = np.zeros(len(unique_roots), np.uint64)
    np.add.at(
        digests,
        group_indices,
        splitmix64_hash(
            splitmix64_hash(members["id"].to_numpy().view(np.uint64)) + sides + 1
        ),
    )
    return pa.table(
        {
            "first": roots,
            "digest": digests.view(np.int64)[group_indices],
            "side": sides,
            "id": members["id"],
            "clique": members["clique"],
            "leaf": members["group"],
        }
    )


def _verify_candidate_group(
    forest: Forest, width: int, threshold: float, group: pa.Table
) -> pa.Table:
    """Verify and count the links between a group's two sides, or within the group if it has only one."""
    tile = Tile.by_side(group, "side")
    units = unit_rows(to_padded_matrix(tile.members["vector"], width))
    a, b = _non_clique_pairs(tile, units[tile.left] @ units[tile.right].T >= threshold)
    is_first_shared = _is_first_shared_leaf(
        set(group["leaves"][0].as_py()), forest, units, a, b
    )
    a, b = a[is_first_shared], b[is_first_shared]
    counts = np.bincount(np.r_[a, b], minlength=len(units))
    links = pa.table(
        {"id": tile.members["id"], "n_links": counts, "root": tile.roots(a, b)}
    )
    return links.filter(counts > 0)


def _non_clique_pairs(
    tile: Tile, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs selected by `pair_mask`, excluding those within the same clique."""
    cliques = tile.members["clique"].fill_null(-1).to_numpy()
    left_cliques = cliques[tile.left, None]
    return tile.pairs(
        pair_mask & ((left_cliques != cliques[tile.right]) | (left_cliques < 0))
    )


def _is_first_shared_leaf(
    group_leaves: set[int],
    forest: Forest,
    units: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
) -> np.ndarray:
    """Check whether each pair's first shared leaf is in `group_leaves`. Most resolve within a few trees."""
    result = np.zeros(len(a), bool)
    pending = np.arange(len(a))
    for tree in range(forest.tree_of(max(group_leaves)) + 1):
        if not len(pending):
            break
        is_active = np.zeros(len(units), bool)
        is_active[a] = is_active[b] = True
        active_index = np.cumsum(is_active) - 1
        rows, leaves = forest.route(units[is_active], tree)
        # 1 if a pair's first shared leaf is in `group_leaves`, -1 if it is another leaf, 0 if there is none.
        collisions = np.zeros((active_index[-1] + 1,) * 2, np.int8)
        for leaf in sorted(set(leaves.tolist()), reverse=True):
            members = rows[leaves == leaf]
            collisions[members[:, None], members] = 1 if leaf in group_leaves else -1
        pair_status = collisions[active_index[a], active_index[b]]
        result[pending[pair_status > 0]] = True
        a = a[pair_status == 0]
        b = b[pair_status == 0]
        pending = pending[pair_status == 0]
    return result
