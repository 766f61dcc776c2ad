"""Test the physical plan properties that jobs rely on to scale to very large tables."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import SKEW_SETTINGS, new_session, get_physical_plan
from wardstar.operators import neighbors
from wardstar.operators.ranks import with_percent_ranks
from wardstar.operators.relational import join_null_safe, anti_join
from wardstar.operators.skew import (
    MAX_GROUP_ROWS_SETTING,
    many_to_many_join,
    salted_join,
)
from wardstar.plans.audits.identifiers import group_hospitals_by_site
from wardstar.plans.intake import extracts, scores, standardize
from wardstar.plans.reads import lists
from wardstar.plans.reads.requests import with_request_status
from wardstar.plans.warehouse.star import StarSchema
from wardstar.sources import deliveries
from wardstar.sources.tables import read_table
from wardstar.streaming.feed_join import join_scores_to_boarding
from wardstar.vocabulary import BOARDING


def shuffle_keys(df):
    return re.findall(r"hashpartitioning\((\w+)", get_physical_plan(df))


@pytest.fixture
def care_export(spark, odd_dir):
    return read_table(spark, odd_dir, "care_export")


def test_readings_use_predicate_pushdown_and_deduplicate_before_single_shuffle(
    care_export,
):
    readings_df = standardize.get_latest_readings(
        extracts.filter_keyed_lines(care_export)
    )
    plan = get_physical_plan(readings_df)
    assert "EqualTo(condition_name,Emergency Department)" in plan
    assert "address" not in plan
    assert "partial_max" in plan
    assert shuffle_keys(readings_df) == ["facility_id"]


def test_filters_do_not_repeat_regex_parsing(spark, odd_dir, care_export):
    files_df = deliveries.split_files(
        deliveries.read_deliveries(spark, odd_dir, "care")
    )
    for df in (
        standardize.reading_lines(care_export),
        scores.get_accepted_lines(read_table(spark, odd_dir, "score_export")),
        extracts.emergency_records(files_df),
        StarSchema(spark, odd_dir).valued_readings,
    ):
        assert not re.search(
            r"Condition : .*(RLIKE|regexp_extract_all)", get_physical_plan(df)
        )


def test_single_mart_measure_prunes_scan_and_joins_without_extra_shuffle(
    spark, odd_dir
):
    boarding_df = StarSchema(new_session(spark, SKEW_SETTINGS), odd_dir).mart_columns(
        "ccn", "state", BOARDING
    )
    assert "EqualTo(measure_id,OP_18d)" in get_physical_plan(boarding_df)
    assert "facility_name" not in get_physical_plan(boarding_df)
    assert shuffle_keys(boarding_df) == ["ccn", "ccn"]


def test_fact_rows_are_not_shuffled(spark, odd_dir):
    star = StarSchema(spark, odd_dir)
    assert "hospital_reference" not in get_physical_plan(star.fact_ed_measure)
    assert shuffle_keys(star.fact_ed_measure) == ["domain"]
    assert (
        shuffle_keys(star.fact_domain_score)
        == shuffle_keys(star.fact_performance)
        == []
    )


def test_first_pages_are_limited_before_shuffle(spark, odd_dir):
    assert re.search(
        r"row_number\(\), 51, Partial",
        get_physical_plan(lists.first_page_per_state(spark, odd_dir)),
    )


def test_requests_without_cursor_are_limited_before_shuffle(
    spark, odd_dir, odd_warehouse
):
    mart_df = StarSchema.open(spark, odd_warehouse).hospital_mart
    pages_df = lists.answer_list_requests(
        read_table(spark, odd_dir, "read_requests"), mart_df
    )
    assert "row_number(), 501, Partial" in get_physical_plan(pages_df)


def test_deduplication_runs_before_anti_join(spark):
    duplicates_df = spark.range(1_000).select((F.col("id") % 3).alias("id"))
    plan = get_physical_plan(
        anti_join(duplicates_df.distinct(), spark.range(2), ["id"])
    )
    assert plan.index("Join") < plan.index("HashAggregate")


@pytest.fixture
def unaided(spark):
    """Return a session with adaptive query execution (AQE) disabled, so it cannot split skewed partitions."""
    settings = {MAX_GROUP_ROWS_SETTING: "1000", "spark.sql.adaptive.enabled": "false"}
    return new_session(spark, SKEW_SETTINGS | settings)


def partition_row_counts(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def test_salted_join_distributes_hot_key_without_aqe(unaided):
    skewed_df = unaided.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    row_counts = partition_row_counts(
        salted_join(skewed_df, unaided.range(30_000).toDF("key"), ["key"])
    )
    assert sum(row_counts) == 30_000
    assert max(row_counts) < 6_000


def test_percent_ranks_avoid_skew_on_null_values(unaided):
    skewed_df = unaided.range(30_000).selectExpr(
        "id", "'TX' AS state", "IF(id % 3 = 0, NULL, id % 500) AS value"
    )
    row_counts = partition_row_counts(
        with_percent_ranks(skewed_df, "value", {"rank": ["state"]}).filter("rank >= 0")
    )
    assert sum(row_counts) == 30_000
    assert max(row_counts) < 6_000


def test_request_lookup_avoids_skew_on_hot_hospital_key(unaided, odd_dir):
    requests_df = unaided.range(30_000).selectExpr(
        "id AS request_id",
        "'profile' AS endpoint",
        "string(IF(id % 3 = 0, 0, id)) AS ccn",
    )
    requests_df = requests_df.unionByName(
        read_table(unaided, odd_dir, "read_requests").limit(0), True
    )
    statuses_df = with_request_status(
        requests_df, unaided.range(30_000).selectExpr("string(id) AS ccn")
    )
    row_counts = partition_row_counts(statuses_df.filter("request_status = 'ok'"))
    assert sum(row_counts) == 30_000
    assert max(row_counts) < 6_000


def test_site_grouping_avoids_skew_on_shared_phone_number(unaided):
    hospitals_df = unaided.range(30_000).selectExpr(
        *[f"string(id) AS {name}" for name in ("facility_id", "address", "zip_code")],
        "string(IF(id % 3 = 0, 0, id)) AS telephone_number",
    )
    row_counts = partition_row_counts(
        group_hospitals_by_site(hospitals_df).filter("site_size IN (1, 10000)")
    )
    assert sum(row_counts) == 30_000
    assert max(row_counts) < 6_000


def test_many_to_many_join_distributes_single_row_fan_out(unaided):
    outlier_df, group_df = (
        unaided.range(size).selectExpr("0 AS cell", f"id AS id{size}")
        for size in (1, 30_000)
    )
    row_counts = partition_row_counts(many_to_many_join(outlier_df, group_df, ["cell"]))
    assert sum(row_counts) == 30_000
    assert max(row_counts) < 6_000


def test_outlier_neighbor_search_prunes_candidates_to_nearest_group_edge(
    spark, monkeypatch
):
    join_spy = Mock(wraps=many_to_many_join)
    monkeypatch.setattr(neighbors, "many_to_many_join", join_spy)
    points_df = spark.range(901).selectExpr(
        "id",
        "'low' AS volume",
        "IF(id = 900, 1e6, id % 30) AS x",
        "double(id DIV 30) AS y",
    )
    neighbors_df = neighbors.find_nearest_neighbors(
        points_df, "id", "volume", ["x", "y"], 2
    )
    assert [row.neighbor_id for row in neighbors_df.filter("id = 900").collect()] == [
        899,
        869,
    ]
    assert join_spy.call_args.args[1].filter("width > 1e6").count() < 200


def test_feed_join_distributes_key_skewed_on_both_sides(unaided):
    feed_df = unaided.range(600).selectExpr(
        "id % 2 = 0 AS is_score",
        "id AS line_id",
        "timestamp_seconds(0) AS submitted_at",
        "'007001' AS facility_id",
        *[
            f"1 AS {name}"
            for name in ("fiscal_year", "total_performance_score", "boarding_minutes")
        ],
    )
    row_counts = partition_row_counts(join_scores_to_boarding(feed_df, feed_df))
    assert sum(row_counts) == 300 * 300
    assert max(row_counts) < 300 * 300 / 4


def test_aqe_splits_hot_key_in_join_with_aggregate(spark):
    aqe_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "64",
    }
    join_key = F.when(F.col("id") % 3 != 0, F.col("id")).alias("key")
    df = (
        new_session(spark, SKEW_SETTINGS | aqe_settings)
        .range(0, 30_000, numPartitions=4)
        .select("id", join_key)
    )
    joined_df = join_null_safe(df, df.groupBy("key").count(), ["key"], "left")
    assert len(joined_df.collect()) == 30_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)
