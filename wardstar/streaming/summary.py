"""Incrementally update the wide emergency summary from streamed readings and corrections.

A correction can lower a hospital's maximum value, so the summary can't use a running maximum.
Instead, the latest record for each reading is stored, and summaries are recomputed for the hospitals in each batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardstar.operators.relational import latest_per_key
from wardstar.plans.intake.extracts import filter_emergency_lines
from wardstar.plans.intake.standardize import reading_lines
from wardstar.plans.warehouse.staging import SUMMARY_INPUTS, summarize_readings
from wardstar.sources.scratch import resolve_output_dir, persisted
from wardstar.streaming.feeds import process_available_batches, read_feed
from wardstar.streaming.history import CompactedHistory
from wardstar.streaming.intake import READING_FEED_COLUMNS
from wardstar.streaming.sinks import UpsertTable
from wardstar.vocabulary import HOSPITAL_KEY, READING_KEY, SUBMISSION_ORDER


def stream_ed_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the summary for each hospital with incoming readings and return the summary table."""
    output_dir = resolve_output_dir(spark, output_dir)
    feed = read_feed(spark, data_dir, "care_export", output_dir, READING_FEED_COLUMNS)
    lines = reading_lines(filter_emergency_lines(feed)).select(
        *SUMMARY_INPUTS, *SUBMISSION_ORDER
    )
    get_latest_readings = partial(
        latest_per_key, key=READING_KEY, order_by=SUBMISSION_ORDER
    )
    history = CompactedHistory(
        spark,
        output_dir,
        "summarized_lines",
        lines.schema,
        HOSPITAL_KEY,
        get_latest_readings,
    )
    summary_table = UpsertTable(
        spark, output_dir, "ed_summary", summarize_readings(lines).schema, ["ccn"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df, new_df = history.add(batch_df, batch_id)
        with persisted(
            get_latest_readings(new_df.unionByName(existing_df))
        ) as readings:
            summary_table.write(summarize_readings(readings), batch_id)

    process_available_batches(lines, upsert_batch, output_dir, "stream_ed_summary")
    return summary_table.read()
