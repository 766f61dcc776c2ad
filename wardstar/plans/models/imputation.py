"""Impute withheld boarding times from each hospital's other ED measures."""

from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators.relational import union_all
from wardstar.plans.warehouse.star import StarSchema
from wardstar.session import run_concurrently
from wardstar.sources.scratch import materialize
from wardstar.vocabulary import (
    ARRIVAL_TO_DEPARTURE,
    BOARDING,
    MEASURE_COLUMNS,
    VOLUME,
    VOLUME_CLASSES,
)

PREDICTORS = tuple(name for name in MEASURE_COLUMNS.values() if name != BOARDING)
NUM_FOLDS = 4
MIN_OBSERVATIONS = 20

# Predictors are clipped to these quantiles so that data entry errors don't skew the fit.
CLIP_QUANTILES = (0.02, 0.97)

# Light L2 regularization keeps the solution unique when features are constant or collinear.
_RIDGE_PENALTY = 1e-3


def _build_feature_vector(clip_bounds: dict[str, list[float] | None]) -> Column:
    features = [F.col(ARRIVAL_TO_DEPARTURE)]
    for name in PREDICTORS:
        lower, upper = clip_bounds[name] or (0.0, 0.0)
        # Nulls are filled with the lower bound; the missing-value indicator absorbs the offset.
        features += [
            F.least(F.greatest(name, F.lit(lower)), F.lit(upper)),
            F.isnull(name),
        ]
    features += [F.col(VOLUME).eqNullSafe(volume) for volume in VOLUME_CLASSES]
    return array_to_vector(F.array(*[feature.cast("double") for feature in features]))


def predict_boarding(ed_summary: DataFrame) -> DataFrame:
    """Predict each hospital's boarding time and impute the withheld values.

    Hospitals are hashed into folds, and each fold is scored by a linear model trained on the others.
    Out-of-fold prediction avoids target leakage, so the observed times measure out-of-sample error.
    """
    fold = F.pmod(F.xxhash64("ccn"), F.lit(NUM_FOLDS))
    hospitals_df = materialize(
        ed_summary.filter(F.isnotnull(ARRIVAL_TO_DEPARTURE)).withColumn("fold", fold)
    )
    is_observed = F.isnotnull(BOARDING)
    stats = hospitals_df.agg(
        F.count_if(is_observed).alias("observed"),
        *[F.approx_percentile(name, CLIP_QUANTILES).alias(name) for name in PREDICTORS],
    ).first()
    hospitals_df = hospitals_df.withColumn(
        "features", _build_feature_vector(stats.asDict())
    )

    def predict_fold(fold_index: int) -> DataFrame:
        is_holdout = F.col("fold") == fold_index
        regression = LinearRegression(
            labelCol=BOARDING,
            predictionCol="predicted_minutes",
            solver="normal",
            regParam=_RIDGE_PENALTY,
        )
        return regression.fit(hospitals_df.filter(is_observed & ~is_holdout)).transform(
            hospitals_df.filter(is_holdout)
        )

    if stats.observed < MIN_OBSERVATIONS:
        predictions_df = hospitals_df.withColumn(
            "predicted_minutes", F.lit(None).cast("double")
        )
    else:
        fold_tasks = [
            partial(predict_fold, fold_index) for fold_index in range(NUM_FOLDS)
        ]
        predictions_df = union_all(
            run_concurrently(ed_summary.sparkSession, fold_tasks)
        )
    return predictions_df.select(
        "ccn",
        F.col(BOARDING).alias("observed_minutes"),
        (~is_observed).alias("is_imputed"),
        "predicted_minutes",
        F.coalesce(BOARDING, "predicted_minutes").alias("filled_minutes"),
    )


def impute_boarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the boarding time for hospitals that withhold it."""
    return predict_boarding(StarSchema(spark, data_dir).ed_summary)
