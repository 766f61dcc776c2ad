"""The hospital mart: one wide row per hospital, combining emergency measures and payment scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.operators.ranks import with_percent_ranks
from wardstar.plans.warehouse.facts import pivot_domain_scores
from wardstar.vocabulary import (
    BOARDING,
    DOMAIN_SCORES,
    IMPACT,
    MEASURE_COLUMNS,
    TIER,
    TOTAL_SCORE,
    VOLUME,
)

# Mart columns, grouped by source model.
ID_COLUMNS = ("hospital_key", "ccn")
HOSPITAL_COLUMNS = (
    "hospital_name",
    "address",
    "city",
    "state",
    "zip_code",
    "county",
    "present_in_ed",
    "present_in_hvbp",
)
EMERGENCY_COLUMNS = (VOLUME, *MEASURE_COLUMNS.values())
SCORE_SHEET_COLUMNS = ("fiscal_year", TOTAL_SCORE)
PAYMENT_COLUMNS = (TIER, IMPACT, "payment_adjustment_factor")

# Columns that depend only on a hospital's own rows.
BASE_COLUMNS = (
    *ID_COLUMNS,
    *HOSPITAL_COLUMNS,
    *EMERGENCY_COLUMNS,
    *SCORE_SHEET_COLUMNS,
    *DOMAIN_SCORES,
    *PAYMENT_COLUMNS,
)

# Columns that also depend on peer hospitals, mapped to their peer grouping keys.
PERCENTILES = {
    "boarding_time_percentile_in_state": ("state",),
    "boarding_time_percentile_in_volume_peer_group": (VOLUME,),
}
PERCENTILE_INPUTS = (BOARDING, "state", VOLUME)


def filter_fiscal_year(df: DataFrame, fiscal_year: int) -> DataFrame:
    """Filter to one fiscal year. The mart covers a single year, so its joins are one-to-one."""
    return df.filter(F.col("fiscal_year") == fiscal_year)


def with_domain_scores(
    hospitals: DataFrame, domain_scores: DataFrame, fiscal_year: int
) -> DataFrame:
    """Pivot one fiscal year's domain scores into four columns and join them to `hospitals`."""
    pivoted = pivot_domain_scores(
        filter_fiscal_year(domain_scores, fiscal_year), "hospital_key"
    )
    return hospitals.join(pivoted, "hospital_key", "left")


def with_percentiles(hospitals: DataFrame) -> DataFrame:
    """Add each hospital's boarding time percentile within its state and within its volume group."""
    return with_percent_ranks(hospitals, BOARDING, PERCENTILES)
