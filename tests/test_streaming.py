"""Test that streams process records exactly once, regardless of arrival order or point of failure."""

import shutil
from operator import methodcaller
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    Stop,
    assert_same_rows,
    run_expected_sql,
    create_df,
    input_table,
    new_session,
    records,
    started_together,
    write_inputs,
)
from wardstar.errors import ChangedInputError
from wardstar.expected import has_expected_sql
from wardstar.jobs import find_jobs
from wardstar.streaming.history import CompactedHistory
from wardstar.streaming.sinks import AppendTable, UpsertTable

STREAMS = {name: job for name, job in find_jobs().items() if name.startswith("stream_")}
FEEDS = ("care_export", "score_export", "export_files")
NUM_BATCHES = 5


def write_batches(input_dir, batch_ids):
    """Write the given batches to `input_dir`, each containing a random subset of every feed."""
    tables = generate_edge_case_tables()
    for name in FEEDS:
        rows = Random(1).sample(tables[name], len(tables[name]))
        (input_dir / f"{name}.parquet").mkdir(exist_ok=True)
        for batch_id in batch_ids:
            path = input_dir / f"{name}.parquet" / f"delivery-{batch_id}.parquet"
            pq.write_table(input_table(name, rows[batch_id::NUM_BATCHES]), path)


@pytest.fixture(scope="module")
def stop_once():
    """Yield a set of output directories; adding one makes its stream fail once, after its second batch's first write."""
    failing_dirs = set()
    original_write = AppendTable.write

    def write_and_fail(table, df, batch_id):
        original_write(table, df, batch_id)
        if batch_id == 1 and table.folder in failing_dirs:
            failing_dirs.remove(table.folder)
            raise Stop

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(AppendTable, "write", write_and_fail)
        yield failing_dirs


@pytest.fixture(scope="module")
def restarts(request, spark, odd_dir, stop_once, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_scenario(name):
        session = new_session(spark, {})
        input_dir = root / name / "in"
        output_dir = str(root / name / "out")
        shutil.copytree(
            odd_dir,
            input_dir,
            ignore=shutil.ignore_patterns(*(f"{feed}.*" for feed in FEEDS)),
        )
        write_batches(input_dir, range(2))
        stop_once.add(output_dir)
        with pytest.raises(StreamingQueryException, match="Stop"):
            STREAMS[name](session, str(input_dir), output_dir)
        write_batches(input_dir, range(2, NUM_BATCHES))
        actual = records(STREAMS[name](session, str(input_dir), output_dir))
        expected = (
            run_expected_sql(odd_dir, name)
            if has_expected_sql(name)
            else STREAMS[name](session, odd_dir)
        )
        return actual, expected

    with started_together(request, run_scenario) as futures:
        yield futures


@pytest.mark.parametrize("name", STREAMS)
def test_interrupted_stream_resumes_and_processes_new_batches(request, restarts, name):
    assert_same_rows(*restarts[request.node.nodeid].result())


@pytest.fixture(scope="module")
def second_deliveries(request, spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("deliveries")

    def run_scenario(name):
        session = new_session(spark, {})
        output_dir = str(root / name / "out")
        tables = generate_edge_case_tables()
        for half in (0, 1):
            feeds = {feed: tables[feed][half::2] for feed in FEEDS}
            input_dir = write_inputs(root / name / f"half-{half}", **tables | feeds)
            STREAMS[name](session, input_dir, output_dir)
        actual = records(STREAMS[name](session, input_dir, output_dir))
        with pytest.raises(ChangedInputError):
            STREAMS[name](
                session, write_inputs(root / name / "half-1", **tables), output_dir
            )
        return actual, (
            run_expected_sql(odd_dir, name)
            if has_expected_sql(name)
            else STREAMS[name](session, odd_dir)
        )

    with started_together(request, run_scenario) as futures:
        yield futures


@pytest.mark.parametrize("name", STREAMS)
def test_second_single_file_input_is_processed_once_and_fails_if_modified(
    request, second_deliveries, name
):
    assert_same_rows(*second_deliveries[request.node.nodeid].result())


def test_batch_reads_only_matching_bucket_of_compacted_history(spark, tmp_path):
    deduplicate = methodcaller("distinct")

    def open_history(session):
        return CompactedHistory(
            session,
            str(tmp_path),
            "ids",
            spark.range(1).schema,
            ["id"],
            deduplicate,
            fold_every=2,
        )

    open_history(spark).add(spark.range(100), 0)
    reconfigured_session = new_session(spark, {"spark.sql.shuffle.partitions": "3"})
    for batch_id, expected_count in ((1, 1), (2, 2), (3, 1)):
        previous_df, _ = open_history(reconfigured_session).add(
            reconfigured_session.range(7, 8), batch_id
        )
        assert previous_df.collect() == [(7,)] * expected_count
        assert (
            len(
                {
                    path.split("/")[-2]
                    for path in previous_df.inputFiles()
                    if "ids.parquet" in path
                }
            )
            == 1
        )
    assert open_history(spark).add(spark.range(200), 4)[0].distinct().count() == 100


def test_readers_skip_uncommitted_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "numbers", spark.range(1).schema)
    assert table.read().collect() == []
    table.write(spark.range(1), 0)
    table_dir = tmp_path / "numbers.parquet"
    shutil.copytree(
        table_dir / "batch=0",
        table_dir / "batch=1",
        ignore=shutil.ignore_patterns("*_SUCCESS*"),
    )
    assert table.read().collect() == [(0,)]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    def make_changes(*rows):
        return create_df(spark, "key string, value int, deleted boolean", rows)

    table = UpsertTable(
        spark,
        str(tmp_path),
        "t",
        make_changes().drop("deleted").schema,
        ["key"],
        fold_every=2,
    )
    table.write(make_changes(("a", 1, False), ("b", 1, False), (None, 1, False)), 0)
    table.write(make_changes(("a", 2, False), ("b", None, True)), 1)
    table.write(make_changes(("c", 3, False)), 2)
    table.write(make_changes(("c", None, True), (None, 4, False)), 3)
    assert dict(table.read(before=2).collect()) == {"a": 2, None: 1}
    assert dict(table.read().collect()) == {"a": 2, None: 4}
