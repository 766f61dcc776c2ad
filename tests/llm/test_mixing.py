"""Tests that data mixing hits each source's target word count exactly, regardless of partitioning."""

import random
from collections import Counter, defaultdict
from statistics import fmean, pvariance

import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, create_df, new_session, records
from wardstar.llm.corpus import cyclic_source_weight
from wardstar.llm.mixing import permute_index, plan_mix

SCHEMA = "doc_id long, text string, source string"

# The weights split 1,200 words into 100, 200, 300, 100, 200 and 300. Source c is capped at 60; redistributing
# its excess pushes e above its cap of 240, and the other four sources share the remaining 900.
SOURCE_SIZES = {"a": 700, "b": 100, "c": 20, "d": 150, "e": 80, None: 150}
TARGETS = {
    "a": 900 / 7,
    "b": 1_800 / 7,
    "c": 60,
    "d": 900 / 7,
    "e": 240,
    None: 2_700 / 7,
}


def make_corpus():
    """Generate documents in which each word encodes its document ID and position."""
    rng, rows = random.Random(0), []
    for source, remaining in SOURCE_SIZES.items():
        while remaining:
            size = min(rng.randint(1, 30), remaining)
            rows.append(
                (
                    len(rows),
                    " \n".join(f"{len(rows)}:{pos}" for pos in range(size)),
                    source,
                )
            )
            remaining -= size
    return rows


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(
        create_df(spark, SCHEMA, make_corpus()),
        cyclic_source_weight(),
        block_words=8,
        shard_blocks=20,
    )


def test_each_source_meets_target_word_count(mix):
    source_by_doc = {doc_id: source for doc_id, _, source in make_corpus()}
    sampled_words = Counter()
    for row in records(mix.usage()):
        source = source_by_doc.pop(row["doc_id"])
        assert (row["source_size"], row["target"]) == (
            SOURCE_SIZES[source],
            pytest.approx(TARGETS[source]),
        )
        assert row["taken"] <= 3 * row["size"]
        sampled_words[source] += row["taken"]
    assert not source_by_doc
    assert sampled_words == {
        source: round(target) for source, target in TARGETS.items()
    }


def test_blocks_are_full_and_words_repeat_only_after_full_epoch(mix):
    word_counts = defaultdict(Counter)
    slots_by_shard = defaultdict(list)
    partial_blocks = Counter()
    for block in records(mix.blocks()):
        word_counts[block["source"]].update(block["words"])
        slots_by_shard[block["shard"]].append(block["slot"])
        partial_blocks[block["source"]] += len(block["words"]) != 8
        positions = [int(word.partition(":")[2]) for word in block["words"]]
        assert all(
            pos in (0, positions[prev_index] + 1)
            for prev_index, pos in enumerate(positions[1:])
        )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    for source, counts in word_counts.items():
        epochs, extra = divmod(round(TARGETS[source]), SOURCE_SIZES[source])
        assert Counter(counts.values()) == Counter(
            {epochs + 1: extra, epochs: epochs and SOURCE_SIZES[source] - extra}
        )
        assert partial_blocks[source] <= epochs + 1


def test_mixed_documents_contain_same_words_as_blocks(mix):
    texts = [row["text"] for row in records(mix.documents())]
    block_word_counts = Counter(
        word for block in records(mix.blocks()) for word in block["words"]
    )
    assert Counter(" ".join(texts).split()) == block_word_counts
    assert all(
        texts.count(text) == 3 for _, text, source in make_corpus() if source == "e"
    )


def test_mix_is_independent_of_partitioning_and_row_order(spark, mix):
    session = new_session(spark, {"spark.sql.shuffle.partitions": "3"})
    docs_df = create_df(session, SCHEMA, make_corpus()[::-1])
    assert_same_rows(
        plan_mix(docs_df, cyclic_source_weight(), block_words=8, shard_blocks=20).spans,
        mix.spans,
    )


def test_per_shard_source_counts_are_multinomial(spark):
    docs_df = create_df(
        spark, SCHEMA, [(0, "x " * 15_000, "a"), (1, "y " * 15_000, "b")]
    )
    spans_df = plan_mix(
        docs_df, cyclic_source_weight(), block_words=1, shard_blocks=90
    ).spans
    counts = [
        count
        for _, count in spans_df.filter("id = 0 AND shard < 300")
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert fmean(counts) == pytest.approx(90 / 3, rel=0.03)
    assert pvariance(counts) == pytest.approx(90 * 1 / 3 * 2 / 3, rel=0.25)


def test_permute_index_yields_permutation_for_each_count_and_key(spark):
    cases_df = create_df(
        spark,
        "count long, key long",
        [(count, key) for count in (1, 2, 7, 200) for key in (0, 1)],
    )
    permuted = F.transform(
        F.sequence(F.lit(0), F.col("count") - 1),
        lambda i: permute_index(i, "count", "key"),
    )
    permutations = [indices for (indices,) in cases_df.select(permuted).collect()]
    assert all(sorted(indices) == list(range(len(indices))) for indices in permutations)
    assert sum(a == b for a, b in zip(*permutations[-2:], strict=True)) < 8
    assert 35 < sum(index < 100 for index in permutations[-1][:100]) < 65


def test_handles_edge_case_rows(spark):
    long_text = "w " * 99_998
    rows = [
        (1, None, "a"),
        (2, " \t", "a"),
        (3, "x y z", "b"),
        (3, "x y z", "b"),
        (None, "x", "b"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, SCHEMA, [*rows, (4, long_text, "c"), (5, "no weight", "d")])
    )
    mix = plan_mix(docs_df, F.when(F.col("source") != "d", 1))
    assert sorted(mix.usage().collect()) == [
        (1, 0, 0, 0.0, 0),
        (2, 0, 0, 0.0, 0),
        (3, 2, 2, 6.0, 6),
        (4, 99_998, 99_998, 99_996.0, 99_996),
        (5, 2, 2, 0.0, 0),
    ]
    mixed_df = mix.documents()
    assert mixed_df.columns == docs_df.columns
    assert sorted(mixed_df.select("doc_id", "text").collect()) == [(3, "x y z")] * 3 + [
        (4, long_text[4:])
    ]
