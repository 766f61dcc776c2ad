"""Test the storage layer: CSV tables, source configs, progress markers, journaled rewrites and scratch data."""

from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import TEXTS
from tests.support import (
    Stop,
    assert_same_rows,
    file_mtimes,
    create_df,
    new_session,
    stored,
)
from wardstar.errors import ConfigError, MissingInputError
from wardstar.sources import config, csv_tables, journaled, scratch
from wardstar.sources.journaled import JournaledTable
from wardstar.sources.progress import JobProgress
from wardstar.sources.tables import read_table, table_path, write_parquet


@pytest.mark.parametrize("codec", ["none", "gzip", "lz4"])
def test_csv_round_trip_preserves_characters_and_microseconds(spark, tmp_path, codec):
    # This local time is ambiguous: it occurs twice when daylight saving time ends.
    timestamp = datetime(2025, 11, 2, 9, 30, 0, 123456, tzinfo=UTC)
    texts = [text for text in TEXTS if text != ""] + [
        "007001",
        "nul\0",
        'ends with "',
        "\N{BOM}x",
    ]
    schema = "first string, at timestamp, last string"
    path = str(tmp_path / "table.csv")
    session = new_session(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"})
    session.conf.set(csv_tables.COMPRESSION_SETTING, codec)
    rows = [(first, timestamp, last) for first in texts for last in texts] + [
        (None, None, None)
    ]
    csv_tables.write_csv(create_df(session, schema, rows), path)
    assert_same_rows(
        csv_tables.read_csv(spark, path, schema), create_df(spark, schema, rows)
    )


def test_missing_or_incomplete_input_raises_error(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_table(spark, str(tmp_path), "care_export")
    (tmp_path / "part-0.csv").write_text("name\nAlder\n")
    with pytest.raises(MissingInputError):
        csv_tables.read_csv(spark, str(tmp_path), "name string")


def test_scheduled_sources_are_returned_in_load_order():
    table_names = [
        table.name
        for source in config.load_scheduled_sources()
        for table in source.tables
    ]
    assert table_names == ["score_export", "hospital_reference", "ed_readings"]


@pytest.mark.parametrize(
    "entries",
    [
        {"rules": [{"kind": "sorted", "columns": ["a"]}]},
        {"rules": [{"kind": "range", "columns": ["a"], "least": 0}]},
        {"rules": [{"columns": ["a"]}]},
        {"columns": {"a": "money"}},
        {"format": "xlsx"},
        {"colums": {}},
    ],
)
def test_invalid_config_raises_error(entries):
    with pytest.raises(ConfigError):
        config.parse_source(
            "beds", {"tables": [{"name": "beds", "input": "beds.csv", **entries}]}
        )


def test_missing_or_malformed_config_raises_error(tmp_path):
    (tmp_path / "broken.toml").write_text("[[tables")
    for name in ("broken", "absent"):
        with pytest.raises(ConfigError):
            config.load_source(name, str(tmp_path))


def test_progress_persists_until_job_finishes_or_input_changes(spark, tmp_path):
    def start_job(input_version):
        progress = JobProgress(spark, str(tmp_path), "job")
        progress.begin([input_version])
        return progress

    start_job("monday").record("first")
    resumed_progress = start_job("monday")
    resumed_progress.record("second")
    assert resumed_progress.completed() == {"first": 1, "second": 2}

    reset_progress = start_job("tuesday")
    assert reset_progress.completed() == {}
    reset_progress.record("first")
    reset_progress.finish()
    assert reset_progress.is_finished()
    assert start_job("tuesday").completed() == {}


def open_numbers_table(spark, base_dir):
    return JournaledTable.open(spark, str(base_dir), "numbers", lambda: spark.range(3))


def make_insert_transform(number):
    return lambda df: df.union(df.sparkSession.range(number, number + 1)).distinct()


def read_stored_numbers(base_dir):
    return sorted(row["id"] for row in stored(base_dir, "numbers"))


def make_failing_writer(target_path):
    """Return a writer that leaves an empty but seemingly complete table at `target_path`, then raises `Stop`."""

    def write(df, path):
        if path != target_path:
            return write_parquet(df, path)
        write_parquet(df.limit(0), path)
        raise Stop

    return write


@pytest.mark.parametrize("stop_in", ["numbers", "_journal/numbers"])
def test_interrupted_rewrite_preserves_committed_changes(
    spark, tmp_path, monkeypatch, stop_in
):
    open_numbers_table(spark, tmp_path).rewrite(make_insert_transform(10))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            journaled,
            "write_parquet",
            make_failing_writer(table_path(str(tmp_path), stop_in)),
        )
        open_numbers_table(spark, tmp_path).rewrite(
            lambda df: make_insert_transform(20)(df).withColumn("note", F.lit("x"))
        )
    assert open_numbers_table(spark, tmp_path).rewrite(
        make_insert_transform(20)
    ).changed.columns == ["id"]
    assert read_stored_numbers(tmp_path) == [0, 1, 2, 10, 20]


def test_interrupted_initial_write_is_retried_on_open(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            journaled,
            "write_parquet",
            make_failing_writer(table_path(str(tmp_path), "numbers")),
        )
        open_numbers_table(spark, tmp_path)
    open_numbers_table(spark, tmp_path)
    assert read_stored_numbers(tmp_path) == [0, 1, 2]


def test_failed_validation_leaves_table_unchanged(spark, tmp_path):
    def fail_validation(_df):
        raise Stop

    write_parquet(spark.range(7, 9), table_path(str(tmp_path), "numbers"))
    with pytest.raises(Stop):
        open_numbers_table(spark, tmp_path).rewrite(
            make_insert_transform(10), fail_validation
        )
    open_numbers_table(spark, tmp_path)
    assert read_stored_numbers(tmp_path) == [7, 8]


def open_table_partitioned_by_decade(spark, base_dir, num_rows=30):
    return JournaledTable.open(
        spark,
        str(base_dir),
        "numbers",
        lambda: spark.range(num_rows),
        F.expr("id div 10"),
    )


def test_recovery_restores_lost_partition_without_rewriting_others(
    spark, tmp_path, monkeypatch
):
    def truncate_partition_and_fail(_table, _df):
        write_parquet(
            spark.range(0), f"{tmp_path}/numbers.parquet/{journaled.PARTITION_COLUMN}=1"
        )
        raise Stop

    table = open_table_partitioned_by_decade(spark, tmp_path)
    other_partition_mtimes = file_mtimes(
        tmp_path / "numbers.parquet" / f"{journaled.PARTITION_COLUMN}=2"
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(JournaledTable, "_overwrite", truncate_partition_and_fail)
        table.rewrite(lambda df: df.filter("id != 15"), touching=spark.range(15, 16))
    open_table_partitioned_by_decade(spark, tmp_path)
    assert read_stored_numbers(tmp_path) == [
        number for number in range(30) if number != 15
    ]
    assert other_partition_mtimes.items() <= file_mtimes(tmp_path).items()


def test_existing_unpartitioned_table_is_fully_rewritten(spark, tmp_path):
    write_parquet(spark.range(7, 9), table_path(str(tmp_path), "numbers"))
    open_table_partitioned_by_decade(spark, tmp_path).rewrite(
        make_insert_transform(25), touching=spark.range(25, 26)
    )
    assert read_stored_numbers(tmp_path) == [7, 8, 25]


def mock_session(master, shared_dir):
    """Return a session stub with only the attributes needed to resolve the scratch directory."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": shared_dir}
    )


def test_cluster_requires_configured_shared_dir():
    assert (
        scratch.get_shared_dir(mock_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(ConfigError):
        scratch.get_shared_dir(mock_session("yarn", None))


def test_temporary_scratch_removes_its_own_data_only(spark):
    materialized_df = scratch.materialize(spark.range(3))
    with scratch.temporary_scratch(spark):
        scratch_dir = scratch.new_scratch_path(spark)
        write_parquet(spark.range(3), table_path(scratch_dir, "numbers"))
    assert materialized_df.count() == 3
    with pytest.raises(MissingInputError):
        read_table(spark, scratch_dir, "numbers")
