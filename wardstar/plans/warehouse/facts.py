"""The three fact tables.

Readings and domain scores are first left-joined to their dimensions. Fact tables keep the rows whose
foreign keys all resolve; the dropped-row audit covers the rest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.hashing import surrogate_key
from wardstar.functions.logic import all_of
from wardstar.operators.skew import max_group_rows, salted_join
from wardstar.operators.thresholds import with_band
from wardstar.sources.scratch import materialize_with_metrics
from wardstar.vocabulary import (
    ANNUAL_MEASURES,
    IMPACT,
    SCORE_DOMAINS,
    TIER,
    TOTAL_SCORE,
)

# Period domains for calendar-year measures and for all other measures, respectively.
ANNUAL_DOMAIN = "ed_annual"
ROLLING_DOMAIN = "ed_rolling12"

READING_KEYS = ("hospital_key", "measure_key", "period_key")
DOMAIN_SCORE_KEYS = ("hospital_key", "measure_key", "fiscal_period_key")


def build_period_calendar(periods: DataFrame) -> DataFrame:
    """Split each domain's periods into non-overlapping date intervals, each with its `period_key`.

    Intervals are half-open: [`first_day`, `next_day`). Where performance periods overlap, the latest
    fiscal year takes precedence. A domain has one period per fiscal year, so the collected arrays are small.
    """
    start = F.col("performance_start")
    end_exclusive = F.date_add("performance_end", 1)
    span = F.struct(
        "fiscal_year",
        start.alias("first"),
        end_exclusive.alias("after"),
        "fiscal_period_key",
    )
    domains = (
        periods.filter(start < end_exclusive)
        .groupBy("domain")
        .agg(F.collect_list(span).alias("spans"))
        .withColumn(
            "borders", F.sort_array(F.array_union("spans.first", "spans.after"))
        )
    )
    first_day = F.col("first_day")
    covering_spans = F.filter(
        "spans", lambda span: (span["first"] <= first_day) & (first_day < span["after"])
    )
    return domains.select(
        "*", F.posexplode("borders").alias("index", "first_day")
    ).select(
        "domain",
        first_day,
        F.get("borders", F.col("index") + 1).alias("next_day"),
        F.array_max(covering_spans)["fiscal_period_key"].alias("period_key"),
    )


def resolve_reading_keys(
    readings: DataFrame, hospitals: DataFrame, measures: DataFrame, periods: DataFrame
) -> DataFrame:
    """Add the three dimension keys to each staged reading, leaving unmatched keys null.

    A reading maps to the latest period in its domain that contains its end date.

    The hospital dimension can be too large to broadcast, but its key is a hash of the CCN. Readings
    are therefore joined only to the few CCNs missing from it, which avoids a shuffle as long as those
    can be broadcast. Otherwise, hot hospital keys are salted to handle skew.
    """
    counts = (
        readings.groupBy("ccn")
        .count()
        .join(hospitals.select("ccn", "hospital_key"), "ccn", "left")
    )
    is_unknown = F.isnull("hospital_key")
    is_hot_key = F.col("count") > max_group_rows(readings.sparkSession)
    flagged, metrics = materialize_with_metrics(
        counts.filter(is_unknown | is_hot_key), most=F.zeroifnull(F.max("count"))
    )
    unknown_ccns = flagged.filter(is_unknown).select(
        "ccn", F.lit(True).alias("is_unknown")
    )
    domain = F.when(
        F.col("measure_id").isin(*ANNUAL_MEASURES), ANNUAL_DOMAIN
    ).otherwise(ROLLING_DOMAIN)
    end = F.col("end_date")
    in_interval = (
        (F.col("domain") == domain)
        & (F.col("first_day") <= end)
        & (end < F.col("next_day"))
    )
    return (
        salted_join(readings, unknown_ccns, ["ccn"], "left", row_bound=metrics["most"])
        .join(measures.select("measure_id", "measure_key"), "measure_id", "left")
        .join(build_period_calendar(periods), in_interval, "left")
        .withColumn(
            "hospital_key", F.when(F.isnull("is_unknown"), surrogate_key("ccn"))
        )
        .select(*readings.columns, *READING_KEYS)
    )


def build_reading_facts(readings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return readings with resolved hospital, measure and period keys, including any `extra_cols`."""
    value_cols = (
        "start_date",
        "end_date",
        "reported_value",
        "score_raw",
        "sample_size",
        "footnote_code",
    )
    return readings.filter(all_of(map(F.isnotnull, READING_KEYS))).select(
        *READING_KEYS, *value_cols, *extra_cols
    )


def resolve_domain_score_keys(
    scores: DataFrame, measures: DataFrame, periods: DataFrame
) -> DataFrame:
    """Unpivot each staged score record into four rows with dimension keys, leaving unmatched keys null."""
    stack_args = [
        expr
        for spec in SCORE_DOMAINS
        for expr in (F.lit(spec.measure_id), F.lit(spec.domain), spec.column)
    ]
    unpivoted = scores.withColumn("hospital_key", surrogate_key("ccn")).select(
        "ccn",
        "hospital_key",
        "fiscal_year",
        F.stack(F.lit(len(SCORE_DOMAINS)), *stack_args).alias(
            "measure_id", "domain", "domain_score"
        ),
    )
    period_join_key = ["fiscal_year", "domain"]
    return unpivoted.join(
        measures.select("measure_id", "measure_key"), "measure_id", "left"
    ).join(
        periods.select(*period_join_key, "fiscal_period_key"), period_join_key, "left"
    )


def build_domain_score_facts(domain_scores: DataFrame, *extra_cols: str) -> DataFrame:
    """Return domain scores with resolved measure and period keys. Null scores are retained."""
    matched = domain_scores.filter(
        F.isnotnull("measure_key") & F.isnotnull("fiscal_period_key")
    )
    return matched.select(
        *DOMAIN_SCORE_KEYS, "fiscal_year", "domain", "domain_score", *extra_cols
    )


def pivot_domain_scores(domain_scores: DataFrame, *key: str) -> DataFrame:
    """Pivot domain score facts to one row per `key`, with one column per domain."""
    return domain_scores.groupBy(*key).agg(
        *[
            F.max(F.when(F.col("domain") == spec.domain, F.col("domain_score"))).alias(
                spec.column
            )
            for spec in SCORE_DOMAINS
        ]
    )


def with_tier(df: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add the tier label and adjustment rate for each total score, or nulls if no tier applies."""
    tiered = with_band(df, TOTAL_SCORE, tiers, "min_score", "tier")
    return tiered.select(
        *df.columns,
        F.col("tier.tier_label").alias(TIER),
        F.col("tier.adjustment_rate").alias("synthetic_adjustment_rate"),
    )


def build_performance_facts(
    scores: DataFrame, tiers: DataFrame, base_revenue: float
) -> DataFrame:
    """Build one row per staged score record, with its tier and estimated dollar impact.

    The impact is modeled, not an actual payment. The published factor has its own column, left null here.
    """
    return with_tier(scores, tiers).select(
        surrogate_key("ccn").alias("hospital_key"),
        "fiscal_year",
        TOTAL_SCORE,
        TIER,
        "synthetic_adjustment_rate",
        (F.col("synthetic_adjustment_rate") * base_revenue).alias(IMPACT),
        F.lit(None).cast("double").alias("payment_adjustment_factor"),
    )
