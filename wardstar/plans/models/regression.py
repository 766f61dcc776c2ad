"""Multiple regression of total score on three emergency measures, adding controls to the main finding."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.plans.warehouse.star import StarSchema
from wardstar.sources.tables import create_report_df
from wardstar.vocabulary import (
    BOARDING,
    LEFT_WITHOUT_BEING_SEEN,
    STAY_EXCL_TRANSFERS,
    TOTAL_SCORE,
)

PREDICTORS = (BOARDING, STAY_EXCL_TRANSFERS, LEFT_WITHOUT_BEING_SEEN)

# Predictors are treated as numerically collinear if their correlation matrix has a smaller eigenvalue.
_MIN_EIGENVALUE = 1e-12


class RegressionFit(NamedTuple):
    """Regression coefficients and standard errors, with the intercept first."""

    coefficients: Sequence[float | None]
    std_errors: Sequence[float | None]
    r_squared: float | None


def fit_ols(df: DataFrame, target: str, predictors: Sequence[str]) -> DataFrame:
    """Fit ordinary least squares with an intercept on the complete rows and return one row per term.

    The fit is derived from means and covariances computed in a single aggregation. Estimates are
    null if there are too few rows, the target is constant or the solution is not unique.
    """
    columns = [*predictors, target]
    row_count, means, covariances = (
        df.dropna(subset=columns)
        .agg(
            F.count("*"),
            F.array(*map(F.avg, columns)),
            F.array(*[F.array(*[F.covar_pop(a, b) for b in columns]) for a in columns]),
        )
        .first()
    )
    fit = (
        _fit(row_count, np.array(means), np.array(covariances))
        if row_count > len(columns)
        else None
    )
    fit = fit or RegressionFit([None] * len(columns), [None] * len(columns), None)
    terms = zip(
        ["intercept", *predictors], fit.coefficients, fit.std_errors, strict=True
    )
    return create_report_df(
        df.sparkSession,
        [(*term, row_count, fit.r_squared) for term in terms],
        "term_name string, coefficient double, std_error double, n_hospitals bigint, r_squared double",
    )


def _fit(
    row_count: int, means: np.ndarray, covariances: np.ndarray
) -> RegressionFit | None:
    stddevs = np.sqrt(np.diag(covariances))
    if not (np.isfinite(covariances).all() and stddevs.all()):
        return None
    scales = np.outer(stddevs[:-1], stddevs[:-1])
    correlations = covariances[:-1, :-1] / scales
    if np.linalg.eigvalsh(correlations)[0] < _MIN_EIGENVALUE:
        return None

    inverse_cov = np.linalg.inv(correlations) / scales
    predictor_means = means[:-1]
    target_cov = covariances[:-1, -1]
    target_variance = covariances[-1, -1]
    slopes = inverse_cov @ target_cov
    residual_variance = max(target_variance - slopes @ target_cov, 0.0)
    variance_factors = np.array(
        [1 + predictor_means @ inverse_cov @ predictor_means, *np.diag(inverse_cov)]
    )
    return RegressionFit(
        [means[-1] - slopes @ predictor_means, *slopes],
        list(np.sqrt(variance_factors * residual_variance / (row_count - len(means)))),
        1 - residual_variance / target_variance,
    )


def score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress total score on boarding time, length of stay and the left-without-being-seen rate."""
    hospitals = StarSchema.open(spark, data_dir).scored_columns(
        TOTAL_SCORE, *PREDICTORS
    )
    return fit_ols(hospitals, TOTAL_SCORE, PREDICTORS)
