"""Hospital profiles that combine each hospital's mart attributes with all its measure values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.numbers import plain_decimal
from wardstar.operators.relational import union_all
from wardstar.operators.skew import salted_join
from wardstar.plans.reads.requests import filter_valid_requests
from wardstar.plans.warehouse import facts
from wardstar.plans.warehouse.mart import ID_COLUMNS
from wardstar.plans.warehouse.star import StarSchema
from wardstar.sources.scratch import materialize_with_count
from wardstar.sources.tables import read_table
from wardstar.vocabulary import IMPACT, TIER, TOTAL_SCORE

PROFILE_COLUMNS = (
    "ccn",
    "hospital_name",
    "city",
    "state",
    "zip_code",
    "present_in_ed",
    "present_in_hvbp",
    TOTAL_SCORE,
    TIER,
    IMPACT,
    "payment_adjustment_factor",
)

# Broadcast up to this many requested hospital keys (about 5 MB); use a salted join above that.
MAX_BROADCAST_KEYS = 100_000

_DESCRIPTION_COLUMNS = ("measure_name", "domain", "direction", "unit")
_VALUE_COLUMNS = ("reported_value", "score_raw")

# The fields of each measure entry in a profile. Entries sort by ENTRY_ORDER, then by these fields.
ENTRY_COLUMNS = ("measure_id", *_DESCRIPTION_COLUMNS, *_VALUE_COLUMNS)
ENTRY_ORDER = ("fact_source", "measure_id", "end_date", "start_date", "fiscal_year")


def measure_values(
    readings: DataFrame,
    domain_scores: DataFrame,
    measures: DataFrame,
    id_col: str = "hospital_key",
) -> DataFrame:
    """Union both measure fact tables and join their descriptions, identifying hospitals by `id_col`."""
    keys = (id_col, "measure_key")
    ed_values = readings.select(
        *keys,
        F.lit("ed").alias("fact_source"),
        "start_date",
        "end_date",
        *_VALUE_COLUMNS,
    )
    hvbp_values = domain_scores.select(
        *keys,
        F.lit("hvbp").alias("fact_source"),
        "fiscal_year",
        F.col("domain_score").alias("reported_value"),
        plain_decimal("domain_score").alias("score_raw"),
    )
    period_cols = ("start_date", "end_date", "fiscal_year")
    enriched = union_all([ed_values, hvbp_values]).join(measures, "measure_key")
    return enriched.select(
        id_col,
        "fact_source",
        "measure_id",
        *period_cols,
        *_DESCRIPTION_COLUMNS,
        *_VALUE_COLUMNS,
    )


def build_nested_profiles(hospitals: DataFrame, values: DataFrame) -> DataFrame:
    """Add a sorted array of measure `values` to each mart row in `hospitals`, with readings first."""
    sortable_entry = F.struct(*ENTRY_ORDER, F.struct(*ENTRY_COLUMNS).alias("entry"))
    measures = F.sort_array(F.collect_list(sortable_entry))["entry"].alias("measures")
    measures_by_hospital = values.groupBy("hospital_key").agg(measures)
    profiles = hospitals.join(measures_by_hospital, "hospital_key", "left")
    return profiles.select(
        *PROFILE_COLUMNS, F.coalesce("measures", F.array()).alias("measures")
    )


def answer_profile_requests(
    requests: DataFrame, mart: DataFrame, values: DataFrame
) -> DataFrame:
    """Return one row per profile request for a known hospital, building each profile only once."""
    valid_requests = filter_valid_requests(requests, "profile").select(
        "request_id", "ccn"
    )
    hospitals = mart.join(valid_requests.select("ccn").distinct(), "ccn").select(
        "hospital_key", *PROFILE_COLUMNS
    )
    hospitals, hospital_count = materialize_with_count(hospitals)
    keys = hospitals.select("hospital_key")
    if hospital_count <= MAX_BROADCAST_KEYS:
        matched = values.join(F.broadcast(keys), "hospital_key", "left_semi")
    else:
        matched = salted_join(values, keys, ["hospital_key"], "left_semi")
    return salted_join(
        valid_requests,
        build_nested_profiles(hospitals, matched),
        ["ccn"],
        row_bound=requests.count(),
    )


def get_warehouse_measure_values(star: StarSchema) -> DataFrame:
    """Return the `measure_values` for the entire warehouse."""
    return measure_values(
        star.fact_ed_measure, star.fact_domain_score, star.dim_measure
    )


def serve_profile_requests(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the hospital's scores and measure values for each profile request."""
    star = StarSchema.open(spark, warehouse_dir or data_dir)
    mart = star.mart_columns("hospital_key", *PROFILE_COLUMNS)
    return answer_profile_requests(
        read_table(spark, data_dir, "read_requests"),
        mart,
        get_warehouse_measure_values(star),
    )


def hospital_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hospital's emergency readings and domain scores in long format."""
    star = StarSchema.open(spark, data_dir)
    if star.given:
        values = salted_join(
            get_warehouse_measure_values(star),
            star.dim_hospital.select(*ID_COLUMNS),
            ["hospital_key"],
        )
        return values.select("ccn", *values.drop(*ID_COLUMNS).columns)
    # Keep ccn on derived facts; joining the dimension to recover it would shuffle every row.
    readings = facts.build_reading_facts(star.matched_readings, "ccn")
    domain_scores = facts.build_domain_score_facts(star.matched_domain_scores, "ccn")
    return measure_values(readings, domain_scores, star.dim_measure, "ccn")
