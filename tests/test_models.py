"""Test the statistical models against direct solutions and simple baselines."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import generate_edge_case_tables
from tests.support import run_expected_sql, create_df, sample_dir, stored, write_inputs
from wardstar.errors import ConvergenceError
from wardstar.operators import fixed_effects
from wardstar.operators.ranks import compute_correlations
from wardstar.plans.analysis import boarding
from wardstar.plans.models import (
    adjustment,
    forecast,
    imputation,
    panel,
    peer_groups,
    regression,
)
from wardstar.plans.warehouse.star import StarSchema
from wardstar.vocabulary import (
    ARRIVAL_TO_DEPARTURE,
    BOARDING,
    LEFT_WITHOUT_BEING_SEEN,
    MEASURE_COLUMNS,
    TOTAL_SCORE,
    VOLUME,
)

MEASURES_SCHEMA = ", ".join(f"{name} double" for name in MEASURE_COLUMNS.values())
SUMMARY_SCHEMA = f"ccn string, {VOLUME} string, {MEASURES_SCHEMA}"


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.01")


def index_by_ccn(data):
    pdf = pd.DataFrame(data) if isinstance(data, list) else data.toPandas()
    return pdf.set_index("ccn").sort_index()


def with_intercept(features):
    return np.column_stack([np.ones(len(features)), features])


def two_way_fit(hospitals):
    design = pd.get_dummies(hospitals[["state", VOLUME]], dummy_na=True).to_numpy(float)
    return design @ np.linalg.lstsq(design, hospitals[BOARDING])[0]


@pytest.mark.parametrize(
    "job",
    [
        adjustment.adjusted_boarding,
        boarding.approx_boarding_percentile,
        boarding.bootstrap_quartile_means,
        forecast.low_tier_forecast,
        forecast.score_next_year,
        imputation.impute_boarding,
        peer_groups.peer_clusters,
        peer_groups.similar_hospitals,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_inputs(tmp_path)).collect() == []


def test_expected_minutes_match_least_squares_fit(spark, data_dir):
    hospitals = index_by_ccn(run_expected_sql(data_dir, "hospital_mart")).dropna(
        subset=[BOARDING]
    )
    actual = index_by_ccn(adjustment.adjusted_boarding(spark, data_dir))
    assert list(actual.index) == list(hospitals.index)
    assert actual.expected_minutes.to_numpy() == pytest.approx(two_way_fit(hospitals))


@pytest.fixture
def barely_overlapping(spark):
    """Build a weakly connected design in which state and volume group are nearly collinear.

    Adjacent groups are linked by a single hospital, and one hospital is disconnected from the rest.
    """
    groups = [("TX", "low"), ("OH", "medium"), (None, "high"), ("NM", None)]
    cells = groups * 500 + [
        ("TX", "medium"),
        ("OH", "high"),
        (None, None),
        ("VT", "very high"),
    ]
    rows = [
        (f"{n:06d}", *cell, float(n * n % 37 + 100 * (n % 4)))
        for n, cell in enumerate(cells)
    ]
    return create_df(
        spark, f"ccn string, state string, {VOLUME} string, {BOARDING} double", rows
    )


def test_weakly_connected_groups_match_least_squares_fit(barely_overlapping):
    actual = index_by_ccn(
        adjustment.with_expected_minutes(barely_overlapping)
    ).expected_minutes
    assert actual.to_numpy() == pytest.approx(
        two_way_fit(index_by_ccn(barely_overlapping)), rel=1e-8
    )


def test_fit_raises_when_it_does_not_converge(barely_overlapping, monkeypatch):
    monkeypatch.setattr(fixed_effects, "_PASSES_PER_LEVEL", 0)
    with pytest.raises(ConvergenceError):
        adjustment.with_expected_minutes(barely_overlapping)


def test_panel_slopes_match_dummy_variable_regression(spark, data_dir):
    def load_table(name):
        return pd.DataFrame(run_expected_sql(data_dir, name))

    readings = (
        load_table("matched_readings")
        .query("measure_id == 'OP_18d'")
        .dropna(subset="measure_key")
    )
    joined = readings.merge(
        load_table("dim_fiscal_period"),
        left_on="period_key",
        right_on="fiscal_period_key",
    )
    minutes = (
        joined.groupby(["ccn", "fiscal_year"], as_index=False)
        .reported_value.max()
        .dropna()
    )
    pairs = (
        minutes.merge(load_table("stage_scores"))
        .groupby("ccn")
        .filter(lambda group: len(group) > 1)
    )

    def fit(intercepts):
        xy = pairs[["reported_value", TOTAL_SCORE]].to_numpy()
        x, y = (xy - intercepts @ np.linalg.lstsq(intercepts, xy)[0]).T
        slope = x @ y / (x @ x)
        cluster_sums = (
            pd.Series(x * (y - slope * x)).groupby(pairs.ccn.to_numpy()).sum()
        )
        return pytest.approx(
            [
                slope,
                np.linalg.norm(cluster_sums) / (x @ x),
                len(pairs),
                len(cluster_sums),
            ]
        )

    dummies = pd.get_dummies(pairs[["ccn", "fiscal_year"]].astype(str)).to_numpy(float)
    actual = {
        name: values
        for name, *values in panel.within_hospital_effect(spark, data_dir).collect()
    }
    assert actual == {"pooled": fit(np.ones((len(pairs), 1))), "within": fit(dummies)}


@pytest.mark.parametrize(
    ("hospitals", "pooled"), [(0, None), (2, None), (3, pytest.approx(2))]
)
def test_slope_is_null_when_fixed_effects_absorb_predictor(spark, hospitals, pooled):
    rows = [
        (str(n), year, n + year / 7, 2 * n + year / 3.5)
        for n in range(hospitals)
        for year in (1, 3)
    ]
    fits = panel.estimate_panel_slopes(
        create_df(spark, "ccn string, fiscal_year int, x double, y double", rows)
    )
    assert fits.select("slope", "n_pairs").collect() == [
        (pooled, len(rows)),
        (None, len(rows)),
    ]


def test_clustering_and_correlation_do_not_overflow_near_max_double(spark):
    rows = [
        (f"{n:06d}", "low", 1.0, n * 1e307, None, n * 1e307, float(n), None)
        for n in range(12)
    ]
    summary = create_df(spark, SUMMARY_SCHEMA, rows)
    assert np.isfinite(
        index_by_ccn(peer_groups.cluster_hospitals(summary, 2)).distance
    ).all()
    assert compute_correlations(
        summary, [VOLUME], BOARDING, LEFT_WITHOUT_BEING_SEEN
    ).first().pearson_r == pytest.approx(1)


def test_regression_matches_closed_form_ols(spark, data_dir):
    hospitals = index_by_ccn(run_expected_sql(data_dir, "hospital_mart"))[
        [TOTAL_SCORE, *regression.PREDICTORS]
    ].dropna()
    design = with_intercept(hospitals[list(regression.PREDICTORS)])
    scores = hospitals[TOTAL_SCORE].to_numpy()
    coefficients, (rss,), *_ = np.linalg.lstsq(design, scores)
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * rss / (len(scores) - 4)
    )

    actual = regression.score_regression(spark, data_dir).toPandas()
    assert list(actual.term_name) == ["intercept", *regression.PREDICTORS]
    assert actual.coefficient.to_numpy() == pytest.approx(coefficients)
    assert actual.std_error.to_numpy() == pytest.approx(std_errors)
    assert actual.r_squared.to_numpy() == pytest.approx(
        1 - rss / (scores.var() * len(scores))
    )
    assert set(actual.n_hospitals) == {len(scores)}


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1.0, 2.0, 3.0), (2.0, 1.0, 5.0), (4.0, 7.0, 1.0), (None, 1.0, 1.0)],
        [(0.1, n, n * n) for n in np.arange(9.0)],
        [(n * n, n / 10, 0.3 * n + 7) for n in np.arange(9.0)],
    ],
    ids=["no rows", "too few rows", "constant target", "collinear predictors"],
)
def test_degenerate_regression_returns_null_estimates(spark, rows):
    fit = regression.fit_ols(
        create_df(spark, "y double, a double, b double", rows), "y", ["a", "b"]
    )
    assert (
        fit.select("coefficient", "std_error", "r_squared").collect()
        == [(None, None, None)] * 3
    )


def test_similar_hospitals_are_five_nearest_neighbors_in_volume_group(spark, data_dir):
    complete_cases = index_by_ccn(run_expected_sql(data_dir, "ed_summary")).dropna(
        subset=[VOLUME, *peer_groups.WAITING_TIMES]
    )
    expected = {}
    for _, group in complete_cases.groupby(VOLUME):
        points = group[list(peer_groups.WAITING_TIMES)].to_numpy()
        for ccn, point in zip(group.index, points, strict=True):
            distances = zip(
                np.linalg.norm(points - point, axis=1), group.index, strict=True
            )
            nearest = sorted(pair for pair in distances if pair[1] != ccn)[:5]
            expected |= {
                (ccn, rank, neighbor): distance
                for rank, (distance, neighbor) in enumerate(nearest, 1)
            }

    actual = peer_groups.similar_hospitals(spark, data_dir).collect()
    assert {row[:3]: row.distance for row in actual} == pytest.approx(expected)


def test_clusters_converge_with_lower_sse_than_boarding_quantile_bins(spark):
    measures = list(peer_groups.CLUSTER_MEASURES)
    features = index_by_ccn(run_expected_sql(sample_dir("sf0.1"), "ed_summary"))[
        measures
    ].dropna()
    scaled = (features - features.mean()) / features.std(ddof=0)
    actual = index_by_ccn(peer_groups.peer_clusters(spark, sample_dir("sf0.1")))

    centroids = scaled.groupby(actual.cluster_id).mean()
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(8))
    assert actual.distance.to_numpy() == pytest.approx(
        distances[range(len(actual)), actual.cluster_id]
    )
    assert (distances.argmin(axis=1) == actual.cluster_id).mean() >= 0.95

    bins = (features[BOARDING].rank(method="first") - 1) * 8 // len(features)
    baseline_sse = (
        ((scaled - scaled.groupby(bins).transform("mean")) ** 2).to_numpy().sum()
    )
    assert (actual.distance**2).sum() <= 0.7 * baseline_sse


def test_clusters_are_independent_of_input_partitioning(spark, odd_dir):
    summary = StarSchema(spark, odd_dir).ed_summary
    original, repartitioned = (
        index_by_ccn(peer_groups.cluster_hospitals(df))
        for df in (summary, summary.repartition(5))
    )
    assert list(original.cluster_id) == list(repartitioned.cluster_id)


def test_identical_hospitals_get_same_cluster_and_prediction(spark):
    measures = (None, 9.0, 8.0, None, 7.0, 6.0, None)
    summary = create_df(
        spark, SUMMARY_SCHEMA, [(f"{n:06d}", *measures) for n in range(30)]
    )
    assert set(peer_groups.cluster_hospitals(summary).drop("ccn").collect()) == {
        (0, 0.0)
    }
    assert index_by_ccn(
        imputation.predict_boarding(summary)
    ).predicted_minutes.to_numpy() == pytest.approx(7.0)
    assert (
        index_by_ccn(imputation.predict_boarding(summary.limit(19)))
        .predicted_minutes.isna()
        .all()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_imputation_mae_is_comparable_to_in_sample_linear_fit(spark, scale):
    summary = index_by_ccn(run_expected_sql(sample_dir(scale), "ed_summary")).dropna(
        subset=[ARRIVAL_TO_DEPARTURE]
    )
    actual = index_by_ccn(imputation.impute_boarding(spark, sample_dir(scale)))
    assert actual.is_imputed.equals(summary[BOARDING].isna())
    assert actual.filled_minutes.equals(
        summary[BOARDING].fillna(actual.predicted_minutes)
    )
    assert np.isfinite(actual.predicted_minutes).all()

    labeled = summary.dropna(subset=[BOARDING])
    design = with_intercept(labeled[ARRIVAL_TO_DEPARTURE])
    baseline_mae = (
        (labeled[BOARDING] - design @ np.linalg.lstsq(design, labeled[BOARDING])[0])
        .abs()
        .mean()
    )
    assert (
        actual.observed_minutes - actual.predicted_minutes
    ).abs().mean() <= 1.05 * baseline_mae


def test_boarding_prediction_has_no_target_leakage(spark, odd_dir):
    summary = StarSchema(spark, odd_dir).ed_summary
    perturbed = summary.withColumn(
        BOARDING, F.when(F.col("ccn") == "007001", 1.0).otherwise(F.col(BOARDING))
    )
    before = index_by_ccn(imputation.predict_boarding(summary)).predicted_minutes
    after = index_by_ccn(imputation.predict_boarding(perturbed)).predicted_minutes
    assert after["007001"] == pytest.approx(before["007001"], rel=1e-12)
    assert not np.allclose(before, after)


def area_under_curve(scores, labels):
    n_positives = labels.sum()
    return (scores.rank()[labels].mean() - (n_positives + 1) / 2) / (
        len(labels) - n_positives
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_meets_auc_and_brier_score_baselines(spark, scale):
    actual = index_by_ccn(forecast.low_tier_forecast(spark, sample_dir(scale)))
    assert actual.risk.between(0, 1).all()
    baseline_auc = area_under_curve(-actual.previous_score, actual.penalized)
    assert area_under_curve(actual.risk, actual.penalized) >= baseline_auc - 0.03
    assert ((actual.risk - actual.penalized) ** 2).mean() < actual.penalized.var(ddof=0)


def test_next_year_forecast_meets_baselines_on_out_of_time_scores(spark):
    data_dir = sample_dir("sf0.1")
    next_year_scores = pd.DataFrame(run_expected_sql(data_dir, "latest_scores")).query(
        "fiscal_year == 2027"
    )
    totals = next_year_scores.set_index("facility_id")[TOTAL_SCORE]
    actual = index_by_ccn(forecast.score_next_year(spark, data_dir)).join(totals)
    tiers = pd.DataFrame(stored(data_dir, "adjustment_tier_reference")).sort_values(
        "min_score"
    )
    labeled = pd.merge_asof(
        actual.dropna().sort_values(TOTAL_SCORE), tiers, None, TOTAL_SCORE, "min_score"
    )
    penalized = labeled.adjustment_rate < 0
    baseline_auc = area_under_curve(-labeled.previous_score, penalized)
    assert area_under_curve(labeled.risk, penalized) >= baseline_auc - 0.03
    assert ((labeled.risk - penalized) ** 2).mean() < penalized.var(ddof=0)


def test_forecast_has_no_target_leakage_and_saved_model_scores_next_year(
    spark, odd_dir, tmp_path
):
    tables = generate_edge_case_tables()
    ids_by_year = (
        pd.DataFrame(tables["hospital_scores"])
        .groupby("fiscal_year")
        .facility_id.agg(set)
    )
    original = index_by_ccn(forecast.low_tier_forecast(spark, odd_dir, str(tmp_path)))
    assert set(original.index) == ids_by_year[2025] & ids_by_year[2026]

    for score_row in tables["hospital_scores"]:
        if score_row["fiscal_year"] == 2026:
            score_row[TOTAL_SCORE] = 10.0
    perturbed = index_by_ccn(
        forecast.low_tier_forecast(spark, write_inputs(tmp_path / "altered", **tables))
    )
    assert perturbed.penalized.all()
    assert perturbed.risk.to_numpy() == pytest.approx(
        original.risk.to_numpy(), rel=1e-9
    )

    next_year = index_by_ccn(
        forecast.score_next_year(spark, odd_dir, model_dir=str(tmp_path))
    )
    assert set(next_year.index) == ids_by_year[2026]
    assert next_year.risk.between(0, 1).all()


def test_forecast_returns_valid_probability_for_single_hospital_and_class(
    spark, tmp_path
):
    score_rows = [
        {"facility_id": "007001", "fiscal_year": year, TOTAL_SCORE: 30.0}
        for year in (2025, 2026)
    ]
    (row,) = forecast.low_tier_forecast(
        spark, write_inputs(tmp_path, hospital_scores=score_rows)
    ).collect()
    assert 0 <= row.risk < 0.5
