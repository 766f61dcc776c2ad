"""Incremental refresh of the persisted mart, without recomputing every hospital."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators.relational import union_all
from wardstar.operators.skew import salted_join
from wardstar.operators.upsert import upsert
from wardstar.plans.upkeep import merges
from wardstar.plans.warehouse.mart import BASE_COLUMNS, PERCENTILES, with_percentiles
from wardstar.plans.warehouse.staging import SUMMARY_INPUTS
from wardstar.plans.warehouse.star import (
    LANDED_TABLES,
    MART,
    REFERENCE_TABLES,
    StarSchema,
)
from wardstar.session import run_concurrently
from wardstar.sources import filesystem
from wardstar.sources.journaled import JournaledTable
from wardstar.sources.progress import JobProgress
from wardstar.sources.scratch import materialize, resolve_output_dir
from wardstar.sources.tables import table_path
from wardstar.vocabulary import (
    BOARDING,
    DEFAULT_FISCAL_YEAR,
    HOSPITAL_KEY,
    TIER,
    TOTAL_SCORE,
    VOLUME,
)

_MERGES = (merges.merge_hospitals, merges.merge_readings, merges.merge_scores)


def filter_star_by_hospitals(star: StarSchema, hospitals: DataFrame) -> StarSchema:
    """Filter the landed tables to `hospitals`. Their base mart columns don't depend on other hospitals."""
    facility_ids = materialize(hospitals.select("facility_id").distinct())
    return star.using(
        hospital_reference=star.hospital_reference.join(
            facility_ids, "facility_id", "left_semi"
        ),
        hospital_scores=materialize(
            star.hospital_scores.join(facility_ids, "facility_id", "left_semi")
        ),
        ed_readings=salted_join(
            star.ed_readings.select(*SUMMARY_INPUTS),
            facility_ids,
            HOSPITAL_KEY,
            "left_semi",
        ),
    )


def _get_input_signature(star: StarSchema) -> list:
    """Return a signature of the mart's inputs for change detection.

    The small reference tables are resent with every delivery, so they are compared by content.
    """
    versions = [
        filesystem.get_path_version(star.spark, table_path(star.data_dir, name))
        for name in LANDED_TABLES
    ]
    reference_rows = [
        sorted(map(repr, getattr(star, name).collect())) for name in REFERENCE_TABLES
    ]
    return [*versions, *reference_rows, star.fiscal_year]


def patch_mart(mart: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Upsert recomputed rows into the mart, add `change_kind`, and recalculate all percentiles."""
    action = F.col("merge_action")
    change_kind = (
        F.when(action == "inserted", "new")
        .when(action == "updated", "changed")
        .otherwise("same")
    )
    patched = upsert(mart.select(*BASE_COLUMNS), recomputed, ["hospital_key"])
    return with_percentiles(
        patched.select(*BASE_COLUMNS, change_kind.alias("change_kind"))
    )


def incremental_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fiscal_year: int = DEFAULT_FISCAL_YEAR,
) -> DataFrame:
    """Apply new exports to the persisted mart, matching a full rebuild, and flag changed hospitals.

    The exports are merged into the landed tables in `output_dir`, and the affected hospitals are
    recomputed. Falls back to a full recompute if anything else has changed the inputs since the last
    refresh: a standalone merge, an updated reference table, or an interrupted run.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    # A StarSchema caches each table's file listing on first read, so each step needs a new instance.
    create_star = partial(
        StarSchema, spark, output_dir, lists_dir=data_dir, fiscal_year=fiscal_year
    )
    copy_tasks = [
        partial(merges.working_copy, spark, data_dir, output_dir, name)
        for name in LANDED_TABLES
    ]
    run_concurrently(spark, copy_tasks)

    progress = JobProgress(spark, output_dir, "mart_refresh")
    is_first_run = not filesystem.exists(spark, table_path(output_dir, MART))
    in_sync = is_first_run or progress.finished_on(_get_input_signature(create_star()))
    progress.begin()
    target = JournaledTable.open(
        spark, output_dir, MART, lambda: create_star().hospital_mart
    )

    merged = run_concurrently(
        spark, [partial(merge, spark, data_dir, output_dir) for merge in _MERGES]
    )
    star = (
        filter_star_by_hospitals(
            create_star(), union_all(merged).filter(merges.is_changed())
        )
        if in_sync
        else create_star()
    )
    recomputed = materialize(star.mart_columns(*BASE_COLUMNS))
    refreshed = target.rewrite(lambda mart: patch_mart(mart, recomputed)).changed
    progress.begin(_get_input_signature(create_star()))
    progress.finish()
    return refreshed.select(
        "ccn", "state", VOLUME, BOARDING, TOTAL_SCORE, TIER, *PERCENTILES, "change_kind"
    )
