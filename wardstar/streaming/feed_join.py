"""Join the score and care feeds, matching each score record to recently submitted boarding times.

Without a watermark, a stream-stream join would keep both feeds in state indefinitely, with all of a
high-volume hospital's rows in one partition. Instead, rows are stored in a Parquet table and each
micro-batch runs a batch join against its recent rows, spreading skewed keys across many tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstar.functions.dates import SECONDS_PER_DAY, is_at_or_after, time_bucket
from wardstar.operators.relational import union_all
from wardstar.operators.skew import many_to_many_join
from wardstar.plans.intake.extracts import filter_emergency_lines
from wardstar.plans.intake.scores import get_accepted_lines
from wardstar.plans.intake.standardize import reading_lines
from wardstar.sources.scratch import resolve_output_dir, persisted
from wardstar.streaming.feeds import process_available_batches, read_feed
from wardstar.streaming.intake import READING_FEED_COLUMNS
from wardstar.streaming.lines import append_deduplicated, get_earliest_submission_micros
from wardstar.streaming.sinks import AppendTable
from wardstar.vocabulary import BOARDING_MEASURE, TOTAL_SCORE

LOOKBACK_SECONDS = 90 * SECONDS_PER_DAY
LOOKBACK_MICROS = LOOKBACK_SECONDS * 1_000_000

MATCH_SCHEMA = """
    score_line_id bigint, reading_line_id bigint, facility_id string, fiscal_year int,
    total_performance_score double, boarding_minutes double"""


def union_feeds(score_export: DataFrame, care_export: DataFrame) -> DataFrame:
    """Union the accepted score lines and the numeric boarding lines into one feed."""
    common_columns = ("line_id", "submitted_at", "facility_id")
    scores_df = get_accepted_lines(score_export).select(
        F.lit(True).alias("is_score"), *common_columns, "fiscal_year", TOTAL_SCORE
    )
    boarding_df = (
        reading_lines(
            filter_emergency_lines(
                care_export.filter(F.col("measure_id") == BOARDING_MEASURE)
            )
        )
        .filter(F.isnotnull("score_numeric"))
        .select(
            F.lit(False).alias("is_score"),
            *common_columns,
            F.col("score_numeric").alias("boarding_minutes"),
        )
    )
    return union_all([scores_df, boarding_df])


def join_scores_to_boarding(
    score_feed_df: DataFrame, boarding_feed_df: DataFrame
) -> DataFrame:
    """Join score lines to boarding lines within the lookback. Both inputs come from `union_feeds`.

    The join key includes a time bucket as wide as the lookback, so each score is compared only with
    lines in its own bucket and the previous one, rather than the hospital's full history.
    """
    bucket = time_bucket("submitted_at", LOOKBACK_SECONDS)
    submitted_micros = F.unix_micros("submitted_at")
    scores_df = score_feed_df.filter("is_score").select(
        F.col("line_id").alias("score_line_id"),
        "facility_id",
        "fiscal_year",
        TOTAL_SCORE,
        submitted_micros.alias("scored_at"),
        F.explode(F.array(bucket - 1, bucket)).alias("slot"),
    )
    readings_df = boarding_feed_df.filter(~F.col("is_score")).select(
        F.col("line_id").alias("reading_line_id"),
        "facility_id",
        "boarding_minutes",
        submitted_micros.alias("read_at"),
        bucket.alias("slot"),
    )
    age_micros = F.col("scored_at") - F.col("read_at")
    joined_df = many_to_many_join(scores_df, readings_df, ["facility_id", "slot"])
    return joined_df.filter(age_micros.between(0, LOOKBACK_MICROS)).select(
        *StructType.fromDDL(MATCH_SCHEMA).names
    )


def find_new_matches(
    history_df: DataFrame, new_df: DataFrame, earliest_micros: int
) -> DataFrame:
    """Return matches with at least one side in `new_df`, whose earliest submission is `earliest_micros`."""
    history_df = history_df.filter(
        is_at_or_after("submitted_at", earliest_micros - LOOKBACK_MICROS)
    )
    return union_all(
        [
            join_scores_to_boarding(new_df, history_df.unionByName(new_df)),
            join_scores_to_boarding(history_df, new_df),
        ]
    )


def stream_scores_with_boarding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match scores to boarding lines from the preceding 90 days, appending each pair once both arrive."""
    output_dir = resolve_output_dir(spark, output_dir)
    feed_df = union_feeds(
        read_feed(spark, data_dir, "score_export", output_dir),
        read_feed(spark, data_dir, "care_export", output_dir, READING_FEED_COLUMNS),
    )
    history_table = AppendTable(spark, output_dir, "joined_lines", feed_df.schema)
    matches_table = AppendTable(
        spark, output_dir, "scores_with_boarding", StructType.fromDDL(MATCH_SCHEMA)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            earliest_micros = get_earliest_submission_micros(batch_df)
            if earliest_micros is None:
                return
            append_deduplicated(
                history_table,
                batch_df,
                batch_id,
                earliest_micros,
                key=("line_id", "is_score"),
            )
        history_df = history_table.read(before=batch_id)
        new_df = history_table.read_batches([batch_id])
        matches_table.write(
            find_new_matches(history_df, new_df, earliest_micros), batch_id
        )

    process_available_batches(
        feed_df, write_batch, output_dir, "stream_scores_with_boarding"
    )
    return matches_table.read()
