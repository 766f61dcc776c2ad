"""Tests for MaxScore top-k search, using brute-force scoring as the reference."""

from operator import mul

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import create_df
from wardstar.llm.maxscore import PostingLists, quantize, top_k_search

SCHEMA = "vec_id long, weights array<long>"


def brute_force(queries, candidates, k):
    results = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return results


@pytest.mark.parametrize(("largest", "width"), [(1, 4), (40, 32), (7 * 10**8, 16)])
def test_sharded_search_matches_brute_force(spark, largest, width):
    rows = list(
        enumerate(
            np.random.default_rng(0)
            .integers(-largest, largest + 1, (400, width))
            .tolist()
        )
    )
    queries_df = create_df(spark, SCHEMA, rows[::10])
    candidates_df = create_df(spark, SCHEMA, rows)
    actual_df = top_k_search(
        queries_df, candidates_df, 7, shard_rows=90, block_queries=15
    )
    assert sorted(actual_df.collect()) == brute_force(rows[::10], rows, 7)


@pytest.mark.parametrize(("low", "high"), [(-2, 3), (0, 2), (-9, 0), (0, 1)])
def test_pruning_preserves_ties_and_negative_scores(low, high):
    rng = np.random.default_rng(1)
    weights = rng.integers(low, high, (200, 6))
    index = PostingLists(weights, 5)
    for query in rng.integers(-3, 4, (300, 6)):
        rows, scores = index.search(query)
        assert (
            rows.tolist() == np.argsort(-(weights @ query), kind="stable")[:5].tolist()
        )
        assert scores.tolist() == (weights[rows] @ query).tolist()


def test_skips_most_postings_of_low_weight_terms():
    weights = np.random.default_rng(2).integers(0, 100, (5_000, 20))
    index = PostingLists(weights, 10)
    index.search(np.array([100, 80] + [1] * 18))
    assert index.postings_read < 0.15 * weights.size


def test_edge_case_rows(spark):
    valid_rows = [(1, [2, 1]), (2, [3]), (3, []), (4, [0, 0, 0]), (5, [-1, -1])]
    ignored_rows = [
        (1, [2, 1]),
        (2, [1]),
        (None, [9, 9]),
        (6, None),
        (7, [1, None]),
        (8, [2**40, 1]),
    ]
    df = with_conflicting_columns(create_df(spark, SCHEMA, valid_rows + ignored_rows))
    assert sorted(top_k_search(df, df, 20).collect()) == brute_force(
        valid_rows, valid_rows, 20
    )
    assert top_k_search(
        df.filter("vec_id = 2"), df, 1, exclude_self=False
    ).collect() == [(2, 1, 2, 9)]
    assert top_k_search(df.limit(0), df, 3).collect() == []
    assert top_k_search(df, df.limit(0), 3).collect() == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001, 0.0], [1.0, None], [np.nan], [-np.inf], None]
    df = create_df(spark, "vector array<float>", [(vector,) for vector in vectors])
    assert [row[0] for row in df.select(quantize("vector", 64)).collect()] == [
        [32, -1, 0],
        *[None] * 4,
    ]
