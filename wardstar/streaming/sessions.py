"""Sessionize each hospital's submissions, starting a new session after a gap of over 30 minutes.

Spark's session windows either need a watermark or rewrite all sessions in every batch, and they
shuffle all of a high-volume hospital's rows to one task. Instead, rows are pre-aggregated into
30-minute buckets. A hospital has at most 48 buckets per day regardless of volume, so the window
that merges them into sessions stays small.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.functions.dates import is_at_or_after, time_bucket
from wardstar.functions.text import is_blank, padded_id
from wardstar.operators.relational import semi_join, union_all
from wardstar.plans.intake.extracts import is_emergency
from wardstar.sources.scratch import materialize_with_metrics, resolve_output_dir
from wardstar.streaming.feeds import process_available_batches, read_feed
from wardstar.streaming.sinks import DELETED, UpsertTable

SESSION_GAP_SECONDS = 30 * 60
SESSION_GAP_MICROS = SESSION_GAP_SECONDS * 1_000_000

SESSION_KEY = ("facility_id", "session_start")


def build_partial_sessions(care_export: DataFrame) -> DataFrame:
    """Aggregate rows into one partial session per hospital and time bucket.

    A bucket is no wider than the session gap, so its rows always belong to the same session.
    """
    bucket = time_bucket("submitted_at", SESSION_GAP_SECONDS).alias("slot")
    return (
        care_export.filter(~is_blank("facility_id"))
        .groupBy(padded_id("facility_id").alias("facility_id"), bucket)
        .agg(
            F.min("submitted_at").alias("session_start"),
            F.max("submitted_at").alias("session_end"),
            F.count("*").alias("row_count"),
            F.count_if(is_emergency()).alias("ed_rows"),
        )
        .drop("slot")
    )


def find_candidate_sessions(
    existing_df: DataFrame, partial_df: DataFrame, earliest_micros: int
) -> DataFrame:
    """Return sessions for hospitals in `partial_df` ending at most one session gap before `earliest_micros`."""
    recent_df = existing_df.filter(
        is_at_or_after("session_end", earliest_micros - SESSION_GAP_MICROS)
    )
    return semi_join(recent_df, partial_df, ["facility_id"])


def merge_sessions(existing_df: DataFrame, partial_df: DataFrame) -> DataFrame:
    """Return upserts for new or extended sessions, and tombstones for existing ones merged into them."""
    combined_df = union_all(
        [
            existing_df.withColumn("is_new", F.lit(False)),
            partial_df.withColumn("is_new", F.lit(True)),
        ]
    )
    # On tied start times the existing session sorts first, so it is updated without also being deleted.
    facility_window = Window.partitionBy("facility_id").orderBy(
        "session_start", "is_new"
    )
    max_previous_end = F.max("session_end").over(
        facility_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("session_start") - F.unix_micros(max_previous_end)
    is_session_start = F.coalesce(gap_micros > SESSION_GAP_MICROS, F.lit(True))
    sessionized_df = combined_df.withColumn("opens", is_session_start).withColumn(
        "session", F.count_if("opens").over(facility_window)
    )

    def aggregate_over_session(aggregate: Column) -> Column:
        return aggregate.over(Window.partitionBy("facility_id", "session"))

    merged_df = sessionized_df.select(
        *SESSION_KEY,
        aggregate_over_session(F.max("session_end")).alias("session_end"),
        aggregate_over_session(F.sum("row_count")).alias("row_count"),
        aggregate_over_session(F.sum("ed_rows")).alias("ed_rows"),
        (~F.col("opens")).alias(DELETED),
        F.when(F.col("opens"), aggregate_over_session(F.bool_or("is_new")))
        .otherwise(~F.col("is_new"))
        .alias("differs"),
    )
    return merged_df.filter("differs").drop("differs")


def stream_submission_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of submission sessions per hospital. A late row can merge two sessions."""
    output_dir = resolve_output_dir(spark, output_dir)
    columns = ("submitted_at", "facility_id", "condition_name")
    feed_df = read_feed(spark, data_dir, "care_export", output_dir, columns)
    sessions_table = UpsertTable(
        spark,
        output_dir,
        "submission_sessions",
        build_partial_sessions(feed_df).schema,
        SESSION_KEY,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_df, metrics = materialize_with_metrics(
            build_partial_sessions(batch_df),
            earliest=F.unix_micros(F.min("session_start")),
        )
        if metrics["earliest"] is None:
            return
        existing_df = sessions_table.read_part(
            lambda df: find_candidate_sessions(df, partial_df, metrics["earliest"]),
            before=batch_id,
        )
        sessions_table.write(merge_sessions(existing_df, partial_df), batch_id)

    process_available_batches(
        feed_df, write_batch, output_dir, "stream_submission_sessions"
    )
    return sessions_table.read()
