"""Denormalized extracts for the emergency and financial dashboards."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.means import mean
from wardstar.operators.relational import union_all
from wardstar.plans.analysis.payments import roll_up_impact
from wardstar.plans.warehouse.facts import pivot_domain_scores
from wardstar.plans.warehouse.mart import PERCENTILES
from wardstar.plans.warehouse.star import StarSchema
from wardstar.session import run_concurrently
from wardstar.sources.scratch import resolve_output_dir
from wardstar.sources.tables import write_table
from wardstar.vocabulary import BOARDING, MEASURE_COLUMNS, TIER, TOTAL_SCORE, VOLUME

_LABEL_COLUMNS = ("ccn", "hospital_name", "city", "state")


def build_emergency_extracts(mart: DataFrame) -> dict[str, DataFrame]:
    """Build extracts of hospitals with an emergency department and their means by state and volume group."""
    measure_cols = list(MEASURE_COLUMNS.values())
    ed_hospitals = mart.filter("present_in_ed")
    return {
        "emergency_hospitals": ed_hospitals.select(
            *_LABEL_COLUMNS, VOLUME, *measure_cols, *PERCENTILES, TOTAL_SCORE, TIER
        ),
        "emergency_peer_groups": ed_hospitals.groupBy("state", VOLUME).agg(
            F.count("*").alias("hospitals"),
            F.count(BOARDING).alias("hospitals_with_boarding"),
            *[
                mean(name).alias(f"mean_{name}")
                for name in (*measure_cols, TOTAL_SCORE)
            ],
        ),
    }


def build_financial_extracts(
    hospitals: DataFrame, performance: DataFrame, domain_scores: DataFrame
) -> dict[str, DataFrame]:
    """Build extracts of tier, impact and domain scores per hospital and fiscal year, plus subtotals."""
    join_keys = ["hospital_key", "fiscal_year"]
    yearly_scores = performance.join(
        pivot_domain_scores(domain_scores, *join_keys), join_keys, "left"
    )
    enriched_scores = hospitals.select("hospital_key", *_LABEL_COLUMNS).join(
        yearly_scores, "hospital_key"
    )
    return {
        "financial_hospital_years": enriched_scores.drop("hospital_key"),
        "financial_subtotals": roll_up_impact(performance, hospitals),
    }


def dashboard_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the extracts for both dashboards and return the row count written for each extract."""
    output_dir = resolve_output_dir(spark, output_dir)
    star = StarSchema.open(spark, data_dir).storing("dim_hospital")
    dashboards = {
        "emergency": build_emergency_extracts(star.hospital_mart),
        "financial": build_financial_extracts(
            star.dim_hospital, star.fact_performance, star.fact_domain_score
        ),
    }

    def write_extract(dashboard: str, name: str) -> DataFrame:
        written_df = write_table(dashboards[dashboard][name], output_dir, name)
        label_cols = F.lit(dashboard).alias("dashboard"), F.lit(name).alias(
            "extract_name"
        )
        return written_df.agg(*label_cols, F.count("*").alias("row_count"))

    write_tasks = [
        partial(write_extract, dashboard, name)
        for dashboard, extracts in dashboards.items()
        for name in extracts
    ]
    return union_all(run_concurrently(spark, write_tasks))
