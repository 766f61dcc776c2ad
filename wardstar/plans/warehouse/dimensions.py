"""The three dimension tables. Surrogate keys hash the natural keys, so they are stable across builds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.hashing import surrogate_key
from wardstar.operators.relational import union_all

_ATTRIBUTES = ("hospital_name", "address", "city", "state", "zip_code", "county")


def build_hospital_dimension(hospitals: DataFrame, scores: DataFrame) -> DataFrame:
    """Build one row per hospital in either staged source, with a presence flag for each source.

    Emergency department attributes take precedence; nulls fall back to the latest score record. Both
    sources share one aggregation, so they are shuffled once and the result is partitioned by `ccn`.
    """
    in_ed = F.col("in_ed")

    def resolve_attribute(name: str) -> Column:
        return F.coalesce(
            F.max(F.when(in_ed, F.col(name))), F.max_by(name, "fiscal_year")
        ).alias(name)

    combined = union_all(
        [
            hospitals.withColumn("in_ed", F.lit(True)),
            scores.withColumn("in_ed", F.lit(False)),
        ]
    )
    conformed = combined.groupBy("ccn").agg(
        *map(resolve_attribute, _ATTRIBUTES),
        F.bool_or(~in_ed).alias("present_in_hvbp"),
        F.bool_or(in_ed).alias("present_in_ed"),
    )
    return conformed.select(surrogate_key("ccn").alias("hospital_key"), "*")


def build_measure_dimension(measure_reference: DataFrame) -> DataFrame:
    """Add a surrogate key to every measure, including those not referenced by any fact."""
    return measure_reference.select(
        surrogate_key("measure_id").alias("measure_key"), "*"
    )


def build_period_dimension(fiscal_period_reference: DataFrame) -> DataFrame:
    """Add a surrogate key to each performance period (one per fiscal year and domain)."""
    key = surrogate_key("fiscal_year", "domain")
    return fiscal_period_reference.select(key.alias("fiscal_period_key"), "*")
