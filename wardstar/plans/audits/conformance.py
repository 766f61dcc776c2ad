"""Conformance audits for the two sources in the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.hashing import surrogate_key
from wardstar.functions.text import fold
from wardstar.operators.ordered import group_sum, scan_in_order, preceding_sum
from wardstar.operators.relational import unpivot_columns, latest_per_key, union_all
from wardstar.plans.warehouse import facts
from wardstar.plans.warehouse.star import StarSchema
from wardstar.vocabulary import DOMAIN_SCORES, HOSPITAL_KEY, TOTAL_SCORE, VOLUME

# Reasons for dropping a fact row, in the same order as the fact table's three dimension keys.
DROP_REASONS = ("no_hospital", "no_measure", "no_period")

SHARED_ATTRIBUTES = ("facility_name", "city", "state", "zip_code", "county")

# Maximum allowed difference, in points, between the sum of the domain scores and the total score.
TOTAL_TOLERANCE = 0.01

# Sample one in every N hospitals for manual audit.
AUDIT_SAMPLING_INTERVAL = 20


def count_dropped_rows(
    candidate_rows: DataFrame, dimension_keys: Sequence[str], fact_name: str
) -> DataFrame:
    """Count dropped fact rows by hospital and first missing dimension key."""
    reasons = [
        F.when(F.isnull(key), reason)
        for key, reason in zip(dimension_keys, DROP_REASONS, strict=True)
    ]
    return (
        candidate_rows.select(
            F.lit(fact_name).alias("fact_name"),
            "ccn",
            F.coalesce(*reasons).alias("reason"),
        )
        .filter(F.isnotnull("reason"))
        .groupBy("fact_name", "ccn", "reason")
        .agg(F.count("*").alias("dropped_rows"))
    )


def find_attribute_conflicts(
    hospital_reference: DataFrame, hospital_scores: DataFrame
) -> DataFrame:
    """Return one row per attribute that differs between a hospital's reference and latest score records."""
    score_records = hospital_scores.select(
        "facility_id", "fiscal_year", *SHARED_ATTRIBUTES
    )
    latest_records = latest_per_key(score_records, HOSPITAL_KEY, ["fiscal_year"])
    attribute_pairs = {
        name: F.array(f"ed.{name}", f"hvbp.{name}") for name in SHARED_ATTRIBUTES
    }
    return (
        hospital_reference.alias("ed")
        .join(latest_records.alias("hvbp"), "facility_id")
        .select(
            "facility_id",
            "fiscal_year",
            unpivot_columns(attribute_pairs, "attribute_name", "pair"),
        )
        .select(
            F.col("facility_id").alias("ccn"),
            "attribute_name",
            "fiscal_year",
            F.col("pair")[0].alias("ed_value"),
            F.col("pair")[1].alias("hvbp_value"),
        )
        .filter(fold("ed_value") != fold("hvbp_value"))
    )


def count_coverage(hospitals: DataFrame) -> DataFrame:
    """Count the hospital dimension's rows by source, per state and overall."""
    in_ed = F.col("present_in_ed")
    in_hvbp = F.col("present_in_hvbp")
    conditions = {
        "hospitals": in_ed | in_hvbp,
        "in_both": in_ed & in_hvbp,
        "ed_only": in_ed & ~in_hvbp,
        "hvbp_only": ~in_ed & in_hvbp,
    }
    state_counts = hospitals.groupBy("state").agg(
        *[F.count_if(cond).alias(name) for name, cond in conditions.items()]
    )
    overall_counts = state_counts.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in conditions]
    )
    counts_by_level = {"state": state_counts, "all": overall_counts}
    match_rate = F.try_divide("in_both", F.col("in_both") + F.col("hvbp_only"))
    return union_all(
        df.select(F.lit(level).alias("rollup_level"), "*")
        for level, df in counts_by_level.items()
    ).withColumn("hvbp_match_rate", match_rate)


def reconcile_domain_scores(
    domain_scores: DataFrame, staged_scores: DataFrame
) -> DataFrame:
    """Pivot domain scores to wide format and flag whether they sum to the reported total score."""
    totals = staged_scores.select(
        surrogate_key("ccn").alias("hospital_key"), "fiscal_year", TOTAL_SCORE
    )
    domain_sum = sum(map(F.zeroifnull, DOMAIN_SCORES))
    wide_scores = facts.pivot_domain_scores(
        domain_scores, "hospital_key", "fiscal_year"
    )
    return wide_scores.join(totals, ["hospital_key", "fiscal_year"]).select(
        *wide_scores.columns,
        sum(F.isnotnull(name).cast("int") for name in DOMAIN_SCORES).alias(
            "domains_scored"
        ),
        TOTAL_SCORE,
        (F.abs(domain_sum - F.col(TOTAL_SCORE)) <= TOTAL_TOLERANCE).alias("adds_up"),
    )


def stratified_sample(
    mart: DataFrame, sampling_interval: int = AUDIT_SAMPLING_INTERVAL
) -> DataFrame:
    """Sample the hospitals with the lowest keys per stratum. Keys are hashes, so the sample is unbiased."""
    strata_cols = ["state", VOLUME]
    ranked_hospitals = scan_in_order(
        mart.select("ccn", "hospital_key", *strata_cols),
        strata_cols,
        ["hospital_key"],
        {"before": preceding_sum(F.lit(1)), "stratum_size": group_sum(F.lit(1))},
    )
    stratum_size = F.col("stratum_size")
    sample_count = F.ceil(stratum_size / sampling_interval)
    return ranked_hospitals.filter(F.col("before") < sample_count).select(
        "ccn",
        *strata_cols,
        stratum_size,
        sample_count.alias("sample_count"),
        (stratum_size / sample_count).alias("sample_weight"),
    )


def dropped_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and domain scores dropped from the fact tables due to missing dimension rows."""
    star = StarSchema.open(spark, data_dir)
    return count_dropped_rows(
        star.matched_readings, facts.READING_KEYS, "fact_ed_measure"
    ).unionByName(
        count_dropped_rows(
            star.matched_domain_scores, facts.DOMAIN_SCORE_KEYS, "fact_domain_score"
        )
    )


def source_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name and location conflicts that the hospital dimension silently resolves."""
    star = StarSchema(spark, data_dir)
    return find_attribute_conflicts(star.hospital_reference, star.hospital_scores)


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hospitals that are in both sources or in only one, per state and overall."""
    return count_coverage(StarSchema.open(spark, data_dir).dim_hospital)


def domain_scores_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the domain scores back to one row per hospital and year, and check their sum."""
    star = StarSchema.open(spark, data_dir)
    return reconcile_domain_scores(star.fact_domain_score, star.stage_scores)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a deterministic 5% sample of hospitals, stratified by state and volume group."""
    star = StarSchema.open(spark, data_dir)
    return stratified_sample(star.mart_columns("ccn", "hospital_key", "state", VOLUME))
