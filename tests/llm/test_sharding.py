"""Tests that resharding preserves all rows, respects shard capacities and minimizes data movement."""

from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import file_mtimes, create_df, records
from wardstar.errors import ConfigError
from wardstar.llm.flow import plan_transfers
from wardstar.llm.sharding import Shards, reshard


def write_files(directory, row_counts):
    directory.mkdir()
    for file_index, count in enumerate(row_counts):
        columns = {
            "doc_id": range(1_000 * file_index, 1_000 * file_index + count),
            "text": ["ten bytes."] * count,
        }
        pq.write_table(pa.table(columns), directory / f"file {file_index}.parquet")
    return str(directory)


def collect_by_shard(shards):
    """Collect rows grouped by shard, asserting that each shard's slots are contiguous from zero."""
    rows_by_shard = defaultdict(list)
    for row in records(shards.rows().orderBy("shard", "slot")):
        assert row["slot"] == len(rows_by_shard[row["shard"]])
        rows_by_shard[row["shard"]].append(row)
    return rows_by_shard


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 30), max_size=7),
    st.lists(st.integers(0, 60), min_size=1, max_size=7),
)
def test_transfer_plan_minimizes_bytes_moved(sizes, capacities):
    assume(sum(sizes) <= sum(capacities))
    transfers = plan_transfers(
        dict(enumerate(sizes)), capacities, lambda shard: shard % 3
    )
    sent, received = Counter(), Counter()
    for src, dst, size in transfers:
        sent[src] += size
        received[dst] += size
    capacity_by_shard = Counter(dict(enumerate(capacities)))
    assert sent == Counter(dict(enumerate(sizes)))
    assert received <= capacity_by_shard
    assert (
        sum(size for src, dst, size in transfers if src != dst)
        == (sent - capacity_by_shard).total()
    )
    zone_surpluses = [
        max(sum(sizes[zone::3]) - sum(capacities[zone::3]), 0) for zone in range(3)
    ]
    assert sum(size for src, dst, size in transfers if (src - dst) % 3) == sum(
        zone_surpluses
    )


def test_transfer_count_is_bounded_for_thousands_of_shards():
    transfers = plan_transfers(
        {shard: 1_000 + shard % 7 for shard in range(5_000)}, [840] * 6_000
    )
    assert len(transfers) <= 11_000


def test_reshard_moves_only_excess_rows_and_rewrites_only_affected_file(
    any_session, tmp_path
):
    data_dir = write_files(tmp_path / "data", [40, 30, 10, 25, 15])
    mtimes_before = file_mtimes(data_dir)
    old_shards = Shards.adopt(any_session, data_dir, 3)
    reshard(
        old_shards,
        [500, 500, 100, 100],
        F.length("text"),
        str(tmp_path / "new"),
        file_bytes=60,
    )
    new_shards = Shards.open(any_session, str(tmp_path / "new"))

    rows_by_shard = collect_by_shard(new_shards)
    assert [len(rows) for rows in rows_by_shard.values()] == [50, 50, 10, 10]
    old_shard_by_doc = {
        row["doc_id"]: row["shard"] for row in records(old_shards.rows())
    }
    assert sorted(
        row["doc_id"] for rows in rows_by_shard.values() for row in rows
    ) == sorted(old_shard_by_doc)
    assert (
        sum(
            old_shard_by_doc[row["doc_id"]] != shard
            for shard, rows in rows_by_shard.items()
            for row in rows
        )
        == 15
    )
    reused_file_ids = [
        entry.file[-9]
        for entry in new_shards.manifest.collect()
        if "/new/" not in entry.file
    ]
    assert sorted(reused_file_ids) == ["0", "1", "2", "4"]
    assert file_mtimes(data_dir) == mtimes_before

    assert [
        len(rows)
        for rows in collect_by_shard(reshard(new_shards, 2, F.length("text"))).values()
    ] == [60, 60]


def test_reshard_preserves_edge_case_rows(spark, tmp_path):
    rows = [(1, "same")] * 40 + [(None, None), (2, ""), (3, "x" * 1_000_000)]
    df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows)
    ).withColumn("_metadata", F.lit(7))
    df.write.parquet(str(tmp_path / "data"))
    rows_by_shard = collect_by_shard(
        reshard(Shards.adopt(spark, str(tmp_path / "data"), 1), 2, F.length("text"))
    )
    actual = [row for shard_rows in rows_by_shard.values() for row in shard_rows]
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert {(row["part"], row["row"], row["_metadata"]) for row in actual} == {
        ("clutter", "clutter", 7)
    }
    assert sorted(map(len, rows_by_shard.values())) == [1, 42]


def test_reshard_rejects_insufficient_capacity_and_existing_output_dir(spark, tmp_path):
    data_dir = write_files(tmp_path / "data", [5])
    old_shards = Shards.adopt(spark, data_dir, 1)
    with pytest.raises(ConfigError, match="don't fit"):
        reshard(old_shards, [20, 29], F.length("text"))
    with pytest.raises(ConfigError, match="new folder"):
        reshard(old_shards, 2, F.length("text"), data_dir)
