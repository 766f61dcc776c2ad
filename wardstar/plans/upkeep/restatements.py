"""Restated and late-arriving data: fiscal year reloads and payment factor backfills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.hashing import surrogate_key
from wardstar.functions.means import mean
from wardstar.functions.text import is_blank, padded_id
from wardstar.operators.relational import latest_per_key
from wardstar.plans.intake.scores import latest_scores
from wardstar.plans.upkeep.merges import working_copy
from wardstar.plans.warehouse.star import StarSchema
from wardstar.session import run_concurrently
from wardstar.sources.journaled import JournaledTable
from wardstar.sources.scratch import (
    materialize,
    materialize_with_count,
    resolve_output_dir,
)
from wardstar.sources.tables import read_table
from wardstar.vocabulary import DEFAULT_FISCAL_YEAR, SCORE_KEY, TOTAL_SCORE

_FACT_KEY = ["hospital_key", "fiscal_year"]


def reload_year(
    scores: JournaledTable, incoming: DataFrame, fiscal_year: int
) -> DataFrame:
    """Overwrite one fiscal year of scores if `incoming` has rows for it, and return a per-year summary."""
    in_year = F.col("fiscal_year") == fiscal_year
    (replacement, row_count), previous_keys = run_concurrently(
        incoming.sparkSession,
        [
            lambda: materialize_with_count(incoming.filter(in_year)),
            lambda: materialize(
                scores.read()
                .filter(in_year)
                .select(*SCORE_KEY, F.lit(True).alias("was"))
            ),
        ],
    )
    if row_count:
        scores.rewrite(
            lambda stored: stored.filter(~in_year).unionByName(replacement),
            touching=replacement,
        )

    current_scores = scores.read().select(
        *SCORE_KEY, TOTAL_SCORE, F.lit(True).alias("is")
    )
    reloaded = current_scores.filter(in_year).join(
        previous_keys, list(SCORE_KEY), "full"
    )
    untouched = current_scores.filter(~in_year).withColumn("was", F.lit(True))
    return (
        reloaded.unionByName(untouched)
        .groupBy("fiscal_year")
        .agg(
            F.count("was").alias("rows_before"),
            F.count("is").alias("rows_after"),
            F.count_if(F.isnull("was")).alias("added"),
            F.count_if(F.isnull("is")).alias("removed"),
            mean(TOTAL_SCORE).alias("mean_total_after"),
        )
    )


def with_payment_factors(performance: DataFrame, notices: DataFrame) -> DataFrame:
    """Set each row's `payment_adjustment_factor` from its latest notice, or to null if it has none."""
    keyed_notices = notices.filter(~is_blank("facility_id")).select(
        surrogate_key(padded_id("facility_id")).alias("hospital_key"),
        "fiscal_year",
        "published_at",
        "notice_id",
        "adjustment_factor",
    )
    latest_notices = latest_per_key(
        keyed_notices, _FACT_KEY, ["published_at", "notice_id"]
    )
    return (
        performance.join(latest_notices, _FACT_KEY, "left")
        .withColumn("payment_adjustment_factor", F.col("adjustment_factor"))
        .select(*performance.columns)
    )


def replace_fiscal_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fiscal_year: int = DEFAULT_FISCAL_YEAR,
) -> DataFrame:
    """Reload one fiscal year of the stored scores from the export, leaving other years untouched."""
    scores = working_copy(
        spark, data_dir, resolve_output_dir(spark, output_dir), "hospital_scores"
    )
    return reload_year(
        scores, latest_scores(read_table(spark, data_dir, "score_export")), fiscal_year
    )


def backfill_payment_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill payment factors in the performance fact table from the published notices."""
    star = StarSchema(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    fact = JournaledTable.open(
        spark, output_dir, "fact_performance", lambda: star.fact_performance
    )
    notices = read_table(spark, data_dir, "payment_factors")
    return fact.rewrite(
        lambda performance: with_payment_factors(performance, notices)
    ).changed
