"""Codes and column names for the two data sources, shared across jobs."""

from typing import NamedTuple

# Condition value that identifies emergency department (ED) rows in the care export.
ED_CONDITION = "Emergency Department"

# Placeholder strings that hospitals submit instead of a score.
WITHHELD_SCORES = ("Not Available", "N/A")

# Default value for a missing county or telephone number.
UNKNOWN = "UNKNOWN"

# Emergency measures. Volume is categorical; all others are numeric.
VOLUME_MEASURE = "EDV"
VOLUME_CLASSES = ("low", "medium", "high", "very high")
BOARDING_MEASURE = "OP_18d"
MINUTE_MEASURES = ("OP_18a", "OP_18b", "OP_18c", "OP_18d")
ANNUAL_MEASURES = ("EDV", "OP_22")

# Maps each numeric emergency measure to its mart column.
MEASURE_COLUMNS = {
    "OP_18a": "median_arrival_to_departure_minutes",
    "OP_18b": "median_time_excl_transfers_minutes",
    "OP_18c": "median_time_psych_minutes",
    "OP_18d": "ed_boarding_time_minutes",
    "OP_22": "left_without_being_seen_pct",
    "OP_23": "head_ct_timely_pct",
}

# Mart columns commonly used by queries and analyses.
ARRIVAL_TO_DEPARTURE = MEASURE_COLUMNS["OP_18a"]
STAY_EXCL_TRANSFERS = MEASURE_COLUMNS["OP_18b"]
BOARDING = MEASURE_COLUMNS[BOARDING_MEASURE]
LEFT_WITHOUT_BEING_SEEN = MEASURE_COLUMNS["OP_22"]
VOLUME = "ed_volume_category"
TOTAL_SCORE = "total_performance_score"
TIER = "synthetic_tier_label"
IMPACT = "estimated_dollar_impact_synthetic"

# Maps each hospital peer grouping to its mart column.
PEER_GROUPS = {"state": "state", "volume": VOLUME}

# Direction of improvement for a measure.
LOWER_IS_BETTER = "lower_is_better"
HIGHER_IS_BETTER = "higher_is_better"


class ScoreDomain(NamedTuple):
    """A component of the total payment score, with its column name, measure ID and period type."""

    column: str
    measure_id: str
    domain: str


SCORE_DOMAINS = (
    ScoreDomain("clinical_outcomes_score", "HVBP_CLINICAL", "hvbp_clinical_outcomes"),
    ScoreDomain("safety_score", "HVBP_SAFETY", "hvbp_safety"),
    ScoreDomain(
        "person_community_score", "HVBP_PERSON_COMMUNITY", "hvbp_person_community"
    ),
    ScoreDomain("efficiency_score", "HVBP_EFFICIENCY", "hvbp_efficiency"),
)
DOMAIN_SCORES = tuple(domain.column for domain in SCORE_DOMAINS)

# Keys of the standardized tables.
HOSPITAL_KEY = ("facility_id",)
READING_KEY = ("facility_id", "measure_id", "start_date", "end_date")
SCORE_KEY = ("facility_id", "fiscal_year")

# Ingestion metadata columns used to order both exports; later records sort higher.
SUBMISSION_ORDER = ("submitted_at", "line_id")

# Default fiscal year for the mart and base revenue assumed for the synthetic dollar impact.
DEFAULT_FISCAL_YEAR = 2026
DEFAULT_BASE_REVENUE = 10_000_000.0
