"""Expected boarding time per hospital, adjusted for state and volume group.

Uses an additive two-way fixed effects model fitted by least squares.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators.fixed_effects import with_two_way_fit
from wardstar.plans.warehouse.star import StarSchema
from wardstar.sources.scratch import materialize
from wardstar.vocabulary import BOARDING, VOLUME

FACTORS = ("state", VOLUME)


def with_expected_minutes(mart_df: DataFrame) -> DataFrame:
    """Return the hospitals with a non-null boarding time, adding the fitted `expected_minutes`."""
    hospitals_df = materialize(
        mart_df.select("ccn", *FACTORS, BOARDING).filter(F.isnotnull(BOARDING))
    )
    return with_two_way_fit(hospitals_df, BOARDING, *FACTORS, "expected_minutes")


def adjusted_boarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's observed and expected boarding time for an adjusted comparison."""
    return with_expected_minutes(
        StarSchema.open(spark, data_dir).mart_columns("ccn", *FACTORS, BOARDING)
    )
