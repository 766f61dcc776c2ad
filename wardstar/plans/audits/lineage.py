"""Record-level lineage from mart values back to raw export lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators.relational import union_all
from wardstar.plans.intake import extracts, loader, scores, standardize
from wardstar.plans.warehouse.staging import SUMMARY_COLUMN_BY_MEASURE, reported_value
from wardstar.sources.tables import read_table, create_report_df
from wardstar.vocabulary import (
    DEFAULT_FISCAL_YEAR,
    DOMAIN_SCORES,
    HOSPITAL_KEY,
    READING_KEY,
    SCORE_DOMAINS,
    SUBMISSION_ORDER,
    TOTAL_SCORE,
    VOLUME_MEASURE,
)

_LINEAGE_COLUMNS = (
    "line_id",
    "submitted_at",
    "raw_facility_id",
    "raw_value",
    "superseded_lines",
)


def _get_latest_lines(lines: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Return the latest line per key with a `superseded_lines` count. Exact duplicates count once."""
    latest_line = F.max(
        F.struct(*SUBMISSION_ORDER, *lines.drop(*key, *SUBMISSION_ORDER).columns)
    ).alias("latest")
    deduplicated = (
        lines.distinct()
        .groupBy(*key)
        .agg(latest_line, (F.count("*") - 1).alias("superseded_lines"))
    )
    return deduplicated.select(*key, "latest.*", "superseded_lines")


def trace_measure_lineage(care_export: DataFrame) -> DataFrame:
    """Return the non-superseded line with the maximum value per hospital and measure column (latest on ties)."""
    raw_cols = F.col("facility_id").alias("raw_facility_id"), F.col("score").alias(
        "raw_value"
    )
    lines = standardize.reading_lines(
        extracts.filter_keyed_lines(care_export), *raw_cols
    )
    lines = lines.drop("measure_name", "score_numeric", "sample_size", "footnote")
    conformed_lines = loader.conform_to_spec(
        _get_latest_lines(lines, READING_KEY),
        loader.get_standardized_specs()["ed_readings"],
    )

    column_by_measure = F.create_map(
        *[F.lit(item) for pair in SUMMARY_COLUMN_BY_MEASURE.items() for item in pair]
    )
    is_volume = F.col("measure_id") == VOLUME_MEASURE
    candidate_lines = conformed_lines.withColumns(
        {
            "column_name": F.try_element_at(column_by_measure, F.col("measure_id")),
            "text": F.when(is_volume, F.col("score_raw")),
            "number": F.when(~is_volume, reported_value()),
        }
    ).filter(F.isnotnull("column_name") & (F.isnotnull("text") | F.isnotnull("number")))
    source_line = F.max_by(
        F.struct(*_LINEAGE_COLUMNS), F.struct("text", "number", *SUBMISSION_ORDER)
    ).alias("source")
    return (
        candidate_lines.groupBy("facility_id", "column_name")
        .agg(source_line)
        .select("*", "source.*")
    )


def trace_score_lineage(
    score_export: DataFrame, measures: DataFrame, periods: DataFrame, fiscal_year: int
) -> DataFrame:
    """Return the year's latest line per hospital and score column. Domains require a matching measure and period."""
    source_by_target = {
        target_col: source_col
        for source_col, target_col in scores.score_spec().column_map.items()
    }
    accepted_lines = scores.get_accepted_lines(
        score_export.withColumn("raw", F.struct("*"))
    )

    def build_score_entry(column_name: str) -> Column:
        raw_value = F.col("raw")[source_by_target.get(column_name, column_name)].alias(
            "raw_value"
        )
        return F.when(
            F.isnotnull(column_name),
            F.struct(F.lit(column_name).alias("column_name"), raw_value),
        )

    score_entries = F.array_compact(
        F.array(*map(build_score_entry, (TOTAL_SCORE, *DOMAIN_SCORES)))
    ).alias("figures")
    lines = accepted_lines.filter(F.col("fiscal_year") == fiscal_year).select(
        "facility_id",
        *SUBMISSION_ORDER,
        F.col("raw.facility_id").alias("raw_facility_id"),
        score_entries
    )
    schema = "column_name string, measure_id string, domain string"
    domains = create_report_df(measures.sparkSession, SCORE_DOMAINS, schema)
    matched_domains = domains.join(measures, "measure_id", "left_semi")
    matched_domains = matched_domains.join(
        periods.filter(F.col("fiscal_year") == fiscal_year), "domain", "left_semi"
    )
    source_lines = _get_latest_lines(lines, HOSPITAL_KEY).select(
        "*", F.inline("figures")
    )
    return source_lines.join(
        domains.join(matched_domains, "column_name", "left_anti"),
        "column_name",
        "left_anti",
    )


def mart_lineage(
    spark: SparkSession, data_dir: str, *, fiscal_year: int = DEFAULT_FISCAL_YEAR
) -> DataFrame:
    """Trace every mart measure and score to its raw export line so disputed values can be verified."""
    care_export, score_export, measures, periods = (
        read_table(spark, data_dir, table_name)
        for table_name in (
            "care_export",
            "score_export",
            "measure_reference",
            "fiscal_period_reference",
        )
    )
    lineage_by_table = {
        "care_export": trace_measure_lineage(care_export),
        "score_export": trace_score_lineage(
            score_export, measures, periods, fiscal_year
        ),
    }
    ccn = F.col("facility_id").alias("ccn")
    return union_all(
        df.select(
            ccn,
            "column_name",
            F.lit(table_name).alias("source_table"),
            *_LINEAGE_COLUMNS
        )
        for table_name, df in lineage_by_table.items()
    )
