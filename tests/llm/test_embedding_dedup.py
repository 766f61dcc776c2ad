"""Tests for embedding deduplication, using brute-force pairwise comparison as the reference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns, connected_components
from tests.support import assert_same_rows, create_df, records
from wardstar.errors import ConfigError
from wardstar.llm.embedding_dedup import find_embedding_duplicates
from wardstar.llm.projection_forest import fit_forest, unit_rows
from wardstar.llm.sign_sketches import (
    hamming_distances,
    sign_sketches,
    max_hamming_distance,
)
from wardstar.llm.tiles import compare_in_tiles

SCHEMA = "vec_id long, embedding array<double>"


def vectors_at_cosine(rng, unit_vectors, cosine):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = unit_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        {
            "vec_id": vec_id,
            "n_links": int(adjacency[vec_id].sum()),
            "component_id": root_id,
            "kept": root_id == vec_id,
        }
        for vec_id, root_id in roots.items()
    ]


def test_links_match_brute_force_without_double_counting(spark):
    rng = np.random.default_rng(1)
    base = unit_rows(rng.standard_normal((600, 24)))
    # Two overlapping clusters with exact duplicates, near-duplicates and outliers that match only some members.
    centers = np.repeat(
        [base[0], vectors_at_cosine(rng, base[:1], 0.93)[0]], 150, axis=0
    )
    clusters = [
        centers[::4],
        vectors_at_cosine(rng, centers, 0.995),
        vectors_at_cosine(rng, centers[::3], 0.92),
    ]
    near_threshold = [
        vectors_at_cosine(rng, base[1:150], 0.901) * 7,
        vectors_at_cosine(rng, base[150:300], 0.899),
    ]
    vectors = np.vstack([base, *clusters, *near_threshold])
    df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    assert_same_rows(
        find_embedding_duplicates(df, leaf_rows=16, miss_rate=1e-9),
        brute_force(vectors),
    )


def test_edge_case_vectors(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, None),
        (2, [1e300]),
        (3, [1e-300, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(
            [
                None,
                [],
                [0.0, -0.0],
                [0.0, 0.0],
                [1.0, None],
                [1.0, np.nan],
                [np.inf, 0.0],
            ],
            start=4,
        ),
        (11, [-1.0, 0.0]),
    ]
    actual_df = find_embedding_duplicates(
        with_conflicting_columns(create_df(spark, SCHEMA, rows))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(4, 12)]
    assert sorted(actual_df.collect()) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *singletons,
    ]


@pytest.mark.parametrize("rows", [[], [(5, None)], [(5, [0.5])]])
def test_empty_and_single_row_input(spark, rows):
    assert find_embedding_duplicates(create_df(spark, SCHEMA, rows)).collect() == [
        (5, 0, 5, True)
    ] * len(rows)


@pytest.mark.parametrize(
    ("row_count", "shift"), [(10**4, 0.0), (10**7, 0.0), (10**5, 0.1)]
)
def test_recall_at_threshold_across_tree_depths_and_skewed_data(row_count, shift):
    rng = np.random.default_rng(2)
    sample, unit_vectors = (
        unit_rows(rng.standard_normal((size, 64)) / 8 + shift) for size in (1_000, 400)
    )
    forest = fit_forest(
        sample, row_count, threshold=0.9, miss_rate=0.01, leaf_rows=512, spill=0.1
    )
    neighbors = vectors_at_cosine(rng, unit_vectors, 0.9)
    matched_rows = set()
    for tree in range(forest.trees):
        routes, neighbor_routes = (
            set(zip(*forest.route(batch, tree), strict=True))
            for batch in (unit_vectors, neighbors)
        )
        matched_rows |= {row for row, _ in routes & neighbor_routes}
    assert len(matched_rows) >= 0.97 * len(unit_vectors)


def test_routing_respects_spill_fraction_and_is_batch_independent():
    unit_vectors = unit_rows(np.random.default_rng(3).standard_normal((4_000, 64)))
    forest = fit_forest(
        unit_vectors[:500],
        4_000,
        threshold=0.9,
        miss_rate=0.01,
        leaf_rows=250,
        spill=0.1,
    )
    rows, leaves = forest.route(unit_vectors, 0)
    assert len(rows) == pytest.approx(4_000 * 1.1**forest.depth, rel=0.05)
    assert np.unique(leaves, return_counts=True)[1].max() < 300
    assert forest.route(unit_vectors[7:8], 0)[1].tolist() == leaves[rows == 7].tolist()


@pytest.mark.parametrize("width", [2, 64, 1_024])
def test_sketch_filter_keeps_pairs_at_threshold_and_prunes_distant_pairs(width):
    rng = np.random.default_rng(4)
    unit_vectors = unit_rows(rng.standard_normal((1_000, width)))

    def compute_pass_rate(cosine):
        sketches = sign_sketches(
            np.vstack([unit_vectors, vectors_at_cosine(rng, unit_vectors, cosine)])
        ).to_pylist()
        assert set(map(len, sketches)) == {32}
        distances = hamming_distances(
            sketches, slice(0, 1_000), slice(1_000, None)
        ).diagonal()
        return np.mean(distances <= max_hamming_distance(0.9, 1e-6))

    assert compute_pass_rate(0.9) == 1
    assert compute_pass_rate(0.3) < 0.01


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ConfigError):
        find_embedding_duplicates(create_df(spark, SCHEMA, []), threshold=1.5)


def test_tiles_compare_each_pair_once_and_skip_pairs_within_clique(any_session):
    def list_pairs(tile):
        ids = tile.members["id"].to_numpy()
        a, b = tile.pairs(np.ones((len(ids[tile.left]), len(ids[tile.right])), bool))
        return pa.table({"a": ids[a], "b": ids[b], "size": np.full(len(a), len(ids))})

    members_df = any_session.range(100).select(
        (F.col("id") < 95).alias("group"),
        "id",
        F.when(F.col("id") < 60, 1).alias("clique"),
    )
    schema = "a long, b long, size long"
    actual = records(
        compare_in_tiles(
            members_df.withColumn("load", F.lit(1)), list_pairs, schema, 10
        )
    )
    expected = [
        [a, b]
        for a in range(100)
        for b in range(max(a + 1, 60), 100)
        if (a < 95) == (b < 95)
    ]
    assert sorted(sorted([pair["a"], pair["b"]]) for pair in actual) == expected
    assert max(pair["size"] for pair in actual) < 35
