"""Upserts of new exports into the three standardized tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators.quality import (
    check_table,
    build_primary_key_rules,
    raise_on_failure,
)
from wardstar.operators.upsert import Resolver, take_incoming, upsert
from wardstar.plans.intake.extracts import filter_keyed_lines
from wardstar.plans.intake.scores import latest_scores, write_rejected_lines
from wardstar.plans.intake.standardize import get_latest_hospitals, get_latest_readings
from wardstar.session import run_concurrently
from wardstar.sources.journaled import JournaledTable
from wardstar.sources.layout import get_partition_expr
from wardstar.sources.scratch import materialize, resolve_output_dir
from wardstar.sources.tables import read_table
from wardstar.vocabulary import HOSPITAL_KEY, READING_KEY, SCORE_KEY, UNKNOWN


def keep_known(incoming: Column, stored: Column) -> Column:
    """Return the incoming value, falling back to the stored one if it is null or 'UNKNOWN'."""
    return F.when(incoming != UNKNOWN, incoming).otherwise(stored)


def is_changed() -> Column:
    """Return a predicate matching rows that a merge inserted or updated."""
    return F.col("merge_action").isin("inserted", "updated")


def merge_into(
    target: JournaledTable,
    incoming: DataFrame,
    key: Sequence[str],
    resolver: Resolver = take_incoming,
) -> DataFrame:
    """Upsert rows into the target table and return it with each row's `merge_action`.

    Only partitions present in `incoming` are joined, and only those that change are rewritten.
    The table is left unchanged if the merged partitions contain missing or duplicate keys.
    """
    incoming = materialize(incoming)
    merged, untouched = target.rewrite(
        change=lambda stored: upsert(stored, incoming, key, resolver),
        check=lambda df: raise_on_failure(
            check_table(df, target.name, build_primary_key_rules(key))
        ),
        touching=incoming,
        differs=is_changed(),
    )
    return merged.unionByName(untouched.withColumn("merge_action", F.lit("kept")))


def working_copy(
    spark: SparkSession, data_dir: str, output_dir: str, name: str
) -> JournaledTable:
    """Open a standardized table's copy in `output_dir`, initializing it from `data_dir` if missing."""
    load_initial = partial(read_table, spark, data_dir, name)
    return JournaledTable.open(
        spark, output_dir, name, load_initial, get_partition_expr(name)
    )


def merge_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the care export into the readings table: insert new windows, overwrite restated ones."""
    target = working_copy(
        spark, data_dir, resolve_output_dir(spark, output_dir), "ed_readings"
    )
    incoming = get_latest_readings(
        filter_keyed_lines(read_table(spark, data_dir, "care_export"))
    )
    return merge_into(target, incoming, READING_KEY)


def merge_hospitals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert hospital attributes from the care export. Missing values never overwrite known ones."""
    target = working_copy(
        spark, data_dir, resolve_output_dir(spark, output_dir), "hospital_reference"
    )
    incoming = get_latest_hospitals(
        filter_keyed_lines(read_table(spark, data_dir, "care_export"))
    )
    return merge_into(target, incoming, HOSPITAL_KEY, keep_known)


def merge_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid score export lines into the scores table and quarantine invalid ones."""
    output_dir = resolve_output_dir(spark, output_dir)
    export = read_table(spark, data_dir, "score_export")
    target, _ = run_concurrently(
        spark,
        [
            lambda: working_copy(spark, data_dir, output_dir, "hospital_scores"),
            lambda: write_rejected_lines(export, output_dir),
        ],
    )
    return merge_into(target, latest_scores(export), SCORE_KEY)
