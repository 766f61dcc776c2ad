"""Deduplicate export lines across batches, regardless of how often or how late they are redelivered.

Spark's streaming deduplication would keep every line ID in state indefinitely and shuffle all
duplicates of a line to one task. Instead, duplicates are dropped map-side and the target table
serves as the state. Duplicates share a submission time, so stored lines older than the batch's
earliest submission can be skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.dates import is_at_or_after
from wardstar.operators.relational import anti_join
from wardstar.streaming.sinks import AppendTable


def get_earliest_submission_micros(lines_df: DataFrame) -> int | None:
    """Return the earliest submission time in epoch microseconds, or None if there are no rows."""
    return lines_df.agg(F.unix_micros(F.min("submitted_at"))).first()[0]


def append_deduplicated(
    table: AppendTable,
    lines_df: DataFrame,
    batch_id: int,
    earliest_micros: int,
    key: Sequence[str] = ("line_id",),
) -> None:
    """Append one line per key not written by a previous batch. No line may predate `earliest_micros`."""
    existing_df = table.read(before=batch_id).filter(
        is_at_or_after("submitted_at", earliest_micros)
    )
    table.write(
        anti_join(lines_df.dropDuplicates(list(key)), existing_df, key), batch_id
    )
