"""Tests for Spearman rank correlation on groups that are larger or more regular than those in the sample data."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import assert_same_rows, create_df, query
from wardstar.expected import expected_sql
from wardstar.plans.analysis.boarding import summarize_quartiles
from wardstar.plans.analysis.correlations import compute_peer_group_correlations
from wardstar.vocabulary import BOARDING, TOTAL_SCORE, VOLUME

MART_SCHEMA = f"ccn string, state string, {VOLUME} string, {BOARDING} double, {TOTAL_SCORE} double"


def create_mart_df(spark, observations):
    rows = [
        (f"{i:06d}", state, None, x, y) for i, (state, x, y) in enumerate(observations)
    ]
    return create_df(spark, MART_SCHEMA, rows)


def test_large_group_p_values_use_unrounded_correlation(spark, odd_dir, tmp_path):
    rng = Random(1)
    boarding_times = [
        (state, rng.random())
        for state in ("TX", "OH", "VT", "NM", "ME")
        for _ in range(6_000)
    ]
    observations = [(state, x, rng.random() + 0.09 * x) for state, x in boarding_times]
    pq.write_table(
        pa.table(list(zip(*observations, strict=True)), ["pair_group", "x", "y"]),
        tmp_path / "p.parquet",
    )
    sql = f"""
        WITH pairs AS (FROM '{tmp_path}/p.parquet')
        SELECT pair_group AS group_value, n_pairs, round(rho, 6) AS spearman_rho, round(p_value, 4) AS p_value
        FROM ({expected_sql("rank_correlations")})"""
    by_state_df = (
        compute_peer_group_correlations(create_mart_df(spark, observations))
        .filter("peer_group = 'state'")
        .drop("peer_group")
    )
    assert_same_rows(by_state_df, query(odd_dir, sql))


def test_tied_boarding_times_share_quartile_and_perfect_correlation_has_zero_p_value(
    spark,
):
    observations = [("TX", 100.0, 40.0)] * 5 + [
        ("TX", 200.0, 30.0),
        ("TX", 400.0, 10.0),
        ("TX", None, 5.0),
    ]
    assert sorted(
        summarize_quartiles(create_mart_df(spark, observations)).collect()
    ) == [
        ("Q1 (fastest)", 5, 100.0, 40.0, 8, 7, -1.0, 0.0),
        ("Q4 (slowest)", 2, 300.0, 20.0, 8, 7, -1.0, 0.0),
    ]


def test_two_hospitals_produce_quartiles_with_null_correlation(spark):
    summary_df = summarize_quartiles(
        create_mart_df(spark, [("TX", 100.0, 40.0), ("TX", 200.0, 30.0)])
    )
    assert summary_df.select("spearman_rho", "p_value").collect() == [(None, None)] * 2
