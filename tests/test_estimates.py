"""Test that approximate jobs stay within their documented error bounds."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_expected_sql, records, sample_dir
from wardstar.functions.hashing import uniform_to_poisson, deterministic_uniform
from wardstar.plans.analysis import boarding, measures
from wardstar.plans.audits import exports
from wardstar.vocabulary import BOARDING, TOTAL_SCORE


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.1")


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in run_expected_sql(data_dir, "stage_readings"):
        if row["reported_value"] is not None:
            groups[row["measure_id"], row["end_date"].year].append(
                row["reported_value"]
            )

    estimates = measures.approx_measure_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups) * len(measures.PERCENTILE_LEVELS)
    for measure_id, end_year, percentile, reading_count, estimate in estimates:
        values = np.array(groups[measure_id, end_year])
        quantile = percentile / 100
        assert reading_count == len(values)
        assert estimate in values
        assert (values < estimate).sum() <= (quantile + 0.01) * reading_count + 1
        assert (values <= estimate).sum() >= (quantile - 0.01) * reading_count - 1


def test_boarding_percentiles_are_within_one_point_and_monotonic(spark, data_dir):
    summary = run_expected_sql(data_dir, "ed_summary")
    minutes_by_ccn = {
        row["ccn"]: row[BOARDING] for row in summary if row[BOARDING] is not None
    }
    actual = (
        boarding.approx_boarding_percentile(spark, data_dir)
        .toPandas()
        .sort_values(BOARDING)
    )
    assert dict(zip(actual.ccn, actual[BOARDING], strict=True)) == minutes_by_ccn

    exact = (actual[BOARDING].rank(method="min") - 1) / (len(actual) - 1)
    assert (actual.approx_percentile - exact).abs().max() <= 0.01
    assert actual.approx_percentile.is_monotonic_increasing
    assert actual.groupby(BOARDING).approx_percentile.nunique().max() == 1


def test_hospital_counts_are_within_five_percent_and_match_saved_sketches(
    spark, data_dir, tmp_path
):
    estimates = exports.approx_reporting_hospitals(spark, data_dir, str(tmp_path))
    assert {
        (measure_id, month): counts
        for measure_id, month, *counts in estimates.collect()
    } == {
        (row["measure_id"], row["submitted_month"]): [
            row["row_count"],
            pytest.approx(row["hospitals_in_month"], rel=0.05, abs=2),
            pytest.approx(row["hospitals_to_date"], rel=0.05, abs=2),
        ]
        for row in run_expected_sql(data_dir, "exact_reporting_hospitals")
    }
    sketches = spark.read.parquet(f"{tmp_path}/reporting_sketches.parquet")
    assert_same_rows(exports.estimate_reporting_hospitals(sketches), estimates)


def test_bootstrap_intervals_are_close_to_normal_approximation(spark, data_dir):
    scores_by_quartile = defaultdict(list)
    for row in run_expected_sql(data_dir, "boarding_quartiles"):
        scores_by_quartile[row["boarding_quartile"]].append(row[TOTAL_SCORE])

    intervals = boarding.bootstrap_quartile_means(spark, data_dir).collect()
    assert len(intervals) == len(scores_by_quartile)
    for quartile, count, mean, low, high in intervals:
        scores = np.array(scores_by_quartile[quartile])
        assert (count, mean) == pytest.approx((len(scores), scores.mean()))
        assert scores.min() <= low <= high <= scores.max()
        if count >= 50:
            std_err = scores.std() / np.sqrt(count)
            assert (low, high) == pytest.approx(
                (mean - 1.96 * std_err, mean + 1.96 * std_err), abs=0.7 * std_err
            )


def test_bootstrap_intervals_are_independent_of_row_order(spark, odd_dir):
    quartiles = boarding.boarding_quartiles(spark, odd_dir)
    reordered = quartiles.repartition(3).sortWithinPartitions(TOTAL_SCORE)
    assert_same_rows(
        records(boarding.bootstrap_means(reordered)),
        boarding.bootstrap_means(quartiles),
    )


def test_bootstrap_resamples_each_hospital_independently_in_large_groups(spark):
    hospitals = spark.range(20_000).selectExpr(
        "'Q2' AS boarding_quartile",
        "string(id) AS ccn",
        f"double(id % 97) AS {TOTAL_SCORE}",
    )
    resample = (
        hospitals.select(
            TOTAL_SCORE, uniform_to_poisson(deterministic_uniform("ccn", F.lit(1)))
        )
        .toPandas()
        .to_numpy()
    )
    (row,) = boarding.bootstrap_means(hospitals, resamples=1).collect()
    assert (
        row.ci_low
        == row.ci_high
        == pytest.approx(np.average(resample[:, 0], weights=resample[:, 1]))
    )
