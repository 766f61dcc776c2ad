"""Forecast each hospital's risk of falling into a penalized payment tier next year."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.plans.warehouse.facts import with_tier
from wardstar.plans.warehouse.star import StarSchema
from wardstar.sources.scratch import materialize_with_metrics, resolve_output_dir
from wardstar.sources.tables import create_report_df
from wardstar.vocabulary import DEFAULT_FISCAL_YEAR, TOTAL_SCORE

MODEL_NAME = "low_tier_model"
HISTORY_YEARS = 3
FEATURES = ("is_new", "last_total", "earlier_total")

# Light L2 regularization keeps the coefficients finite under perfect separation in small samples.
_RIDGE_PENALTY = 1e-3


def build_score_history_features(
    scores_df: DataFrame, tiers_df: DataFrame
) -> DataFrame:
    """Build one row per hospital and target year, with lag features from prior years only.

    `penalized` is the label for the target year, or null if the hospital has no score record for it.
    """
    lagged_df = with_tier(scores_df, tiers_df).withColumn(
        "lag", F.explode(F.lit(list(range(HISTORY_YEARS + 1))))
    )

    def value_at_lag(lag: int, value: Column) -> Column:
        return F.max(F.when(F.col("lag") == lag, value))

    total = F.col(TOTAL_SCORE)
    # Clip out-of-range totals so that data entry errors don't dominate the fit.
    clipped_total = F.least(F.greatest(total, F.lit(0.0)), F.lit(100.0))
    last_total = value_at_lag(1, clipped_total)
    earlier_avg = F.avg(F.when(F.col("lag") > 1, clipped_total))
    return lagged_df.groupBy(
        "ccn", F.try_add("fiscal_year", "lag").alias("fiscal_year")
    ).agg(
        value_at_lag(0, F.zeroifnull("synthetic_adjustment_rate") < 0).alias(
            "penalized"
        ),
        value_at_lag(1, total).alias("previous_score"),
        F.coalesce(last_total, earlier_avg).isNull().alias("is_new"),
        F.coalesce(last_total, earlier_avg, F.lit(0.0)).alias("last_total"),
        F.coalesce(earlier_avg, last_total, F.lit(0.0)).alias("earlier_total"),
    )


def _is_labeled_before(fiscal_year: int) -> Column:
    return (F.col("fiscal_year") < fiscal_year) & F.isnotnull("penalized")


def train_model(features_df: DataFrame, fiscal_year: int) -> PipelineModel:
    """Fit a logistic regression on the labeled rows from all years before `fiscal_year`."""
    train_df = features_df.filter(_is_labeled_before(fiscal_year))
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial", regParam=_RIDGE_PENALTY, predictionCol="risk"
        ),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", F.col("penalized").cast("double"))
    )


def score(
    model: PipelineModel | None, features_df: DataFrame, fiscal_year: int
) -> DataFrame:
    """Predict the penalty risk in `fiscal_year` for each hospital with a prior-year score."""
    hospitals_df = features_df.filter(
        (F.col("fiscal_year") == fiscal_year) & F.isnotnull("previous_score")
    )
    predictions_df = (
        model.transform(hospitals_df)
        if model
        else hospitals_df.withColumn("risk", F.lit(0.5))
    )
    return predictions_df.select("ccn", "previous_score", "penalized", "risk")


def _train_and_save(
    star: StarSchema, fiscal_year: int, model_dir: str
) -> tuple[PipelineModel | None, DataFrame]:
    """Train and save a model. Return it (None if there is no training data) and the materialized features."""
    features_df, metrics = materialize_with_metrics(
        build_score_history_features(star.stage_scores, star.adjustment_tier_reference),
        outcomes=F.count_if(_is_labeled_before(fiscal_year)),
    )
    if not metrics["outcomes"]:
        return None, features_df
    model = train_model(features_df, fiscal_year)
    model.write().overwrite().save(f"{model_dir}/{MODEL_NAME}")
    return model, features_df


def low_tier_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fiscal_year: int = DEFAULT_FISCAL_YEAR,
) -> DataFrame:
    """Train on the years before `fiscal_year`, save the model, and return predictions with actual labels."""
    star = StarSchema(spark, data_dir)
    model, features_df = _train_and_save(
        star, fiscal_year, resolve_output_dir(spark, output_dir)
    )
    if model is None:
        return create_report_df(
            spark,
            [],
            "ccn string, previous_score double, penalized boolean, risk double",
        )
    return score(model, features_df, fiscal_year).filter(F.isnotnull("penalized"))


def score_next_year(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    fiscal_year: int = DEFAULT_FISCAL_YEAR + 1,
) -> DataFrame:
    """Predict the penalty risk in `fiscal_year` for hospitals with a prior-year score but no label yet.

    Loads the model that `low_tier_forecast` saved in `model_dir`. If `model_dir` is omitted, first trains
    and saves the prior year's model in a scratch directory. With no training data, risk defaults to 0.5.
    """
    star = StarSchema(spark, data_dir)
    features_df = build_score_history_features(
        star.stage_scores, star.adjustment_tier_reference
    )
    resolved_model_dir = resolve_output_dir(spark, model_dir)
    has_saved_model = model_dir is not None
    if not has_saved_model:
        trained_model, features_df = _train_and_save(
            star, fiscal_year - 1, resolved_model_dir
        )
        has_saved_model = trained_model is not None
    model = (
        PipelineModel.load(f"{resolved_model_dir}/{MODEL_NAME}")
        if has_saved_model
        else None
    )
    unlabeled_df = score(model, features_df, fiscal_year).filter(F.isnull("penalized"))
    return unlabeled_df.select(
        "ccn", F.lit(fiscal_year).alias("fiscal_year"), "previous_score", "risk"
    )
