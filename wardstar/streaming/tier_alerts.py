"""Alerts for score corrections that move a hospital into another payment tier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstar.operators.ordered import previous_row, scan_in_order
from wardstar.operators.relational import union_all
from wardstar.plans.intake.scores import get_accepted_lines
from wardstar.plans.warehouse.facts import with_tier
from wardstar.sources.scratch import resolve_output_dir
from wardstar.sources.tables import read_table
from wardstar.streaming.feeds import process_available_batches, read_feed
from wardstar.streaming.history import CompactedHistory
from wardstar.streaming.sinks import DELETED, UpsertTable
from wardstar.vocabulary import SCORE_KEY, SUBMISSION_ORDER, TIER, TOTAL_SCORE

ALERT_SCHEMA = """
    line_id bigint, submitted_at timestamp, facility_id string, fiscal_year int,
    previous_score double, new_score double, previous_tier string, new_tier string"""


def compute_alert_changes(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return alert upserts and deletes, given existing and new tiered score records for the same keys.

    Each alert depends on the preceding record, so only alerts for new records and their successors can change.
    """
    lines = union_all(
        [
            existing_df.withColumn("is_new", F.lit(False)),
            new_df.withColumn("is_new", F.lit(True)),
        ]
    )
    deduplicated_df = lines.groupBy(*new_df.columns).agg(
        F.bool_and("is_new").alias("is_new")
    )
    with_previous_df = scan_in_order(
        deduplicated_df,
        SCORE_KEY,
        SUBMISSION_ORDER,
        {"previous": previous_row(TOTAL_SCORE, TIER, "is_new")},
    )
    tier_changed = F.isnotnull("previous") & ~F.equal_null(TIER, f"previous.{TIER}")
    needs_update = F.when(F.col("is_new"), tier_changed).otherwise(
        F.col("previous.is_new")
    )
    return with_previous_df.filter(needs_update).select(
        *SUBMISSION_ORDER,
        *SCORE_KEY,
        F.col("previous")[TOTAL_SCORE].alias("previous_score"),
        F.col(TOTAL_SCORE).alias("new_score"),
        F.col("previous")[TIER].alias("previous_tier"),
        F.col(TIER).alias("new_tier"),
        (~tier_changed).alias(DELETED),
    )


def stream_tier_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the tier change table, revising alerts when records arrive out of order."""
    output_dir = resolve_output_dir(spark, output_dir)
    accepted_df = get_accepted_lines(
        read_feed(spark, data_dir, "score_export", output_dir)
    )
    lines = accepted_df.select(*SCORE_KEY, *SUBMISSION_ORDER, TOTAL_SCORE)
    tiers = read_table(spark, data_dir, "adjustment_tier_reference")
    history = CompactedHistory(
        spark,
        output_dir,
        "scored_lines",
        lines.schema,
        SCORE_KEY,
        lambda df: df.distinct(),
    )
    alert_table = UpsertTable(
        spark, output_dir, "tier_changes", StructType.fromDDL(ALERT_SCHEMA), ["line_id"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df, new_df = (
            with_tier(df, tiers) for df in history.add(batch_df, batch_id)
        )
        alert_table.write(compute_alert_changes(existing_df, new_df), batch_id)

    process_available_batches(lines, upsert_batch, output_dir, "stream_tier_changes")
    return alert_table.read()
