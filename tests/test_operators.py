"""Test the distributed operators against brute-force results on small random tables."""

import math
from itertools import pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.support import SKEW_SETTINGS, assert_same_rows, create_df, new_session
from wardstar.operators import ordered, ranks
from wardstar.operators.components import connected_components
from wardstar.operators.neighbors import find_nearest_neighbors
from wardstar.operators.relational import join_null_safe, latest_per_key
from wardstar.operators.skew import MAX_GROUP_ROWS_SETTING, salted_join
from wardstar.operators.thresholds import with_band
from wardstar.operators.upsert import upsert

SCHEMA = "id int, state string, x double, y double"


@pytest.fixture
def rows():
    """Return two large groups (one with a null key), a small group, a single-row group and one with constant x."""
    rng = Random(0)
    values = [None, *(step / 2 for step in range(-10, 30))]
    states = ["TX"] * 90 + [None] * 40 + ["OH"] * 5 + ["VT"]
    data = [(state, rng.choice(values), rng.choice(values)) for state in states]
    data += [("NM", 1.0, float(y)) for y in range(4)]
    return [(row_id, *row) for row_id, row in enumerate(rng.sample(data, len(data)))]


def group_by_state(rows):
    pdf = pd.DataFrame(rows, columns=["id", "state", "x", "y"])
    return pdf.fillna({"state": "null"}).groupby("state")


def test_scans_process_each_full_group_in_order(any_session, rows):
    scans = {
        "before": ordered.preceding_sum("x"),
        "total": ordered.group_sum("id"),
        "highest": ordered.preceding_max("x"),
        "previous": ordered.previous_row("x"),
        "next": ordered.next_row("x"),
    }
    scanned_df = ordered.scan_in_order(
        create_df(any_session, SCHEMA, rows), ["state"], ["id"], scans
    )

    def build_expected_row(row_id, state):
        preceding = [
            x for other_id, group, x, _ in rows if group == state and other_id < row_id
        ]
        following = [
            x for other_id, group, x, _ in rows if group == state and other_id > row_id
        ]
        non_null_preceding = [x for x in preceding if x is not None]
        return {
            "id": row_id,
            "before": float(sum(non_null_preceding)),
            "total": sum(other_id for other_id, group, *_ in rows if group == state),
            "highest": max(non_null_preceding, default=None),
            "previous": {"x": preceding[-1]} if preceding else None,
            "next": {"x": following[0]} if following else None,
        }

    assert_same_rows(
        scanned_df.select("id", *scans),
        [build_expected_row(row_id, state) for row_id, state, *_ in rows],
    )


def test_skewed_group_is_split_into_bounded_contiguous_ranges(spark):
    session = new_session(spark, {MAX_GROUP_ROWS_SETTING: "1000"})
    ranges_pdf = (
        ordered.partition_by_range(session.range(8_000), ["id"], 8_000)
        .toPandas()
        .sort_values("id")
    )
    assert ranges_pdf["_range"].is_monotonic_increasing
    assert ranges_pdf["_range"].value_counts().max() <= 1_000


def test_percent_ranks_count_nulls_and_rank_them_last(any_session, rows):
    def compute_expected_rank(state, x):
        values = [
            math.inf if other_x is None else other_x
            for _, group, other_x, _ in rows
            if group == state
        ]
        return sum(value < (math.inf if x is None else x) for value in values) / max(
            len(values) - 1, 1
        )

    ranked_df = ranks.with_percent_ranks(
        create_df(any_session, SCHEMA, rows), "x", {"share": ["state"]}
    )
    expected = [
        {"id": row_id, "share": compute_expected_rank(state, x)}
        for row_id, state, x, _ in rows
    ]
    assert_same_rows(ranked_df.select("id", "share"), expected)


def test_quantiles_match_numpy_interpolation(any_session, rows):
    probabilities = {"lowest": 0, "q1": 0.25, "p90": 0.9, "highest": 1}
    quantiles_df = ranks.compute_exact_quantiles(
        create_df(any_session, SCHEMA, rows), ["state"], "x", probabilities
    )
    assert {state or "null": values for state, *values in quantiles_df.collect()} == {
        state: pytest.approx(
            np.quantile(group.x.dropna(), list(probabilities.values()))
        )
        for state, group in group_by_state(rows)
    }


def test_correlations_use_complete_pairs_and_average_tied_ranks(any_session, rows):
    def compute_expected(pairs):
        if len(pairs) < 3 or pairs.x.nunique() == 1:
            return [len(pairs), None, None]
        return pytest.approx(
            [len(pairs), pairs.x.corr(pairs.y), pairs.x.rank().corr(pairs.y.rank())]
        )

    correlations_df = ranks.compute_correlations(
        create_df(any_session, SCHEMA, rows), ["state"], "x", "y"
    )
    assert {
        state or "null": values for state, *values in correlations_df.collect()
    } == {
        state: compute_expected(pairs)
        for state, pairs in group_by_state([row for row in rows if None not in row[2:]])
    }


@pytest.mark.parametrize("count", [0, 4, 1_000])
def test_with_band_assigns_highest_matching_band(spark, rows, count):
    floors = Random(0).sample([float(floor) for floor in range(count)], count)
    bands_df = create_df(
        spark,
        "label string, floor double",
        [(f"from {floor}", floor) for floor in floors],
    )
    banded_df = with_band(
        create_df(spark, SCHEMA, rows), "x", bands_df, "floor", "band"
    )
    expected = [
        {
            "id": row_id,
            "floor": max(
                (floor for floor in floors if x is not None and floor <= x),
                default=None,
            ),
        }
        for row_id, _, x, _ in rows
    ]
    assert_same_rows(banded_df.select("id", "band.floor"), expected)


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    data = [
        ("a", "old", 1, 9),
        ("a", "tied", 2, 1),
        ("a", None, 2, 2),
        ("a", None, 2, 2),
        (None, "x", 1, 3),
    ]
    df = create_df(spark, "key string, name string, day int, line int", data)
    assert set(latest_per_key(df, ["key"], ["day", "line"]).collect()) == {
        data[2],
        data[4],
    }


def test_null_safe_join_matches_null_only_with_null(spark):
    left_df = create_df(spark, "key string, a int", [(None, 1), ("", 2)])
    right_df = create_df(spark, "key string, b int", [(None, 3)])
    assert set(join_null_safe(left_df, right_df, ["key"], "left").collect()) == {
        (None, 1, 3),
        ("", 2, None),
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(any_session, rows, how):
    df = create_df(any_session, SCHEMA, rows)
    codes_df = create_df(
        any_session,
        "state string, code int",
        [("TX", 1), ("TX", 2), ("VT", 3), ("ME", 4)],
    )
    assert_same_rows(
        salted_join(df, codes_df, ["state"], how),
        join_null_safe(df, codes_df, ["state"], how),
    )


def test_upsert_reports_change_type_per_row(spark):
    target_df = create_df(
        spark, "name string, key int", [("a", 1), (None, 2), ("c", 3)]
    )
    source_df = create_df(
        spark, "key int, name string", [(2, None), (3, None), (4, None)]
    )
    assert set(upsert(target_df, source_df, ["key"]).collect()) == {
        ("a", 1, "kept"),
        (None, 2, "unchanged"),
        (None, 3, "updated"),
        (None, 4, "inserted"),
    }


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    chain_nodes = Random(0).sample(range(100), 100)
    hub_edges = [(150, spoke) for spoke in range(100, 150)]
    edges = [
        *pairwise(chain_nodes),
        *hub_edges,
        (201, 202),
        (202, 203),
        (203, 201),
        (203, 201),
        (300, 300),
    ]
    root_by_node = dict(
        connected_components(
            create_df(spark, "a int, b int", edges), "a", "b"
        ).collect()
    )
    nodes_by_root = {0: range(1, 100), 100: range(101, 151), 201: (202, 203)}
    assert root_by_node == {
        node: root for root, nodes in nodes_by_root.items() for node in nodes
    }


@pytest.mark.parametrize(
    "settings", [{}, SKEW_SETTINGS | {MAX_GROUP_ROWS_SETTING: "100"}]
)
def test_nearest_neighbors_are_exact_with_clusters_duplicates_and_outliers(
    spark, settings
):
    rng = Random(0)
    points = [("wide", rng.gauss(200, 50), rng.gauss(0, 50)) for _ in range(200)]
    points += [("wide", rng.gauss(200, 0.01), rng.gauss(0, 0.01)) for _ in range(50)]
    points += [("wide", 180.0, 0.0)] * 30 + [("wide", 1e9, -1e9), ("wide", -5e4, 3.0)]
    points += [("grid", float(x), float(y)) for x in range(-3, 4) for y in range(-3, 4)]
    points += [
        ("few", 1.0, 1.0),
        ("few", 1.0, 1.0),
        ("few", -9.0, 1.0),
        ("alone", 0.0, 0.0),
    ]
    data = [(row_id, *point) for row_id, point in enumerate(points)]

    expected = []
    for row_id, group, x, y in data:
        deltas = [
            (x - u, y - v, other_id)
            for other_id, key, u, v in data
            if key == group and other_id != row_id
        ]
        nearest = sorted(
            (math.sqrt(dx * dx + dy * dy), other_id) for dx, dy, other_id in deltas
        )[:5]
        expected += [
            (row_id, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(nearest, start=1)
        ]

    points_df = create_df(new_session(spark, settings), SCHEMA, data)
    assert (
        sorted(
            find_nearest_neighbors(points_df, "id", "state", ["x", "y"], 5).collect()
        )
        == expected
    )
