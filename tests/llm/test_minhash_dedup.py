"""Tests for MinHash deduplication, using pairwise comparison of shingle sets as the reference."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    with_conflicting_columns,
    brute_force_duplicates,
    replace_random_words,
    random_text,
)
from tests.support import SKEW_SETTINGS, assert_same_rows, create_df, new_session
from wardstar.llm.arrays import intersection_counts
from wardstar.llm.minhash_dedup import deduplicate_documents, find_minhash_duplicates
from wardstar.llm.signatures import CirculantMinHash, count_signature_mismatches

SCHEMA = "doc_id long, text string"


def numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def make_near_duplicate_texts():
    """Generate exact duplicates, variants above and below the threshold, a transitive chain, and partial overlaps."""
    rng = random.Random(1)
    duplicate, original, passage = (random_text(rng, 100) for _ in range(3))
    texts = (
        [duplicate] * 40
        + [original]
        + [replace_random_words(rng, original, rng.randint(1, 8)) for _ in range(90)]
    )
    texts += [numbered_words(start, start + 100) for start in range(0, 160, 8)]
    texts += [f"{passage} {random_text(rng, rng.randint(8, 40))}" for _ in range(50)]
    texts += [random_text(rng, rng.randint(1, 60)) for _ in range(60)]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-20))


@pytest.mark.parametrize(
    ("words", "block_rows", "settings"), [(5, 512, {}), (2, 12, SKEW_SETTINGS)]
)
def test_clusters_match_brute_force(spark, words, block_rows, settings):
    texts = make_near_duplicate_texts()
    docs = create_df(new_session(spark, settings), SCHEMA, texts.items())
    actual_df = find_minhash_duplicates(
        docs, minhash=CirculantMinHash(words), block_rows=block_rows
    )
    assert_same_rows(actual_df, brute_force_duplicates(texts, words))


def test_edge_case_documents(spark):
    long_text = numbered_words(1_000, 151_000)
    texts = {
        **dict(
            enumerate(
                [None, None, "", " \t\n", "One", "oNE\x0b", "É x", "é x", "a b", "a b"]
            )
        ),
        # A Jaccard similarity of 8/10 exactly meets the threshold; 7/9 falls below it.
        10: numbered_words(0, 11),
        11: numbered_words(0, 9),
        12: numbered_words(20, 30),
        13: numbered_words(20, 28),
        14: long_text,
        15: f"{long_text} end",
        16: numbered_words(1_000, 101_000),
    }
    docs = with_conflicting_columns(
        create_df(spark, SCHEMA, [*texts.items(), (4, "One"), (9, None), (None, "a b")])
    )
    actual_df = find_minhash_duplicates(docs, minhash=CirculantMinHash(2))
    assert_same_rows(actual_df, brute_force_duplicates(texts, 2))

    deduplicated_df = deduplicate_documents(docs, actual_df)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        row for row in texts.items() if row[0] not in (5, 11, 15)
    ]


def test_empty_input(spark):
    assert find_minhash_duplicates(create_df(spark, SCHEMA, [])).collect() == []


def test_signature_is_minimum_under_each_circular_shift():
    minhash = CirculantMinHash(1, bands=4, band_rows=3, universe=64)
    initial_perm, circulant_perm = minhash.permutations
    assert sorted(initial_perm) == sorted(circulant_perm) == list(range(64))
    shingles = minhash.shingles(numbered_words(0, 9))
    expected = [
        np.roll(circulant_perm, -shift)[initial_perm[shingles % 64]].min()
        for shift in range(1, 13)
    ]
    assert minhash.signature(shingles).tolist() == expected


def test_pairs_at_threshold_share_band_and_stay_within_mismatch_tolerance():
    minhash, agreement = CirculantMinHash(1), []
    for start in range(0, 50_000, 100):
        texts = [
            numbered_words(start, start + 90),
            numbered_words(start + 10, start + 100),
        ]
        a, b = minhash.sketch(texts).to_pylist()
        assert set(a["bands"]) & set(b["bands"])
        assert count_signature_mismatches(
            [a["marks"]], [b["marks"]]
        ) <= minhash.tolerated_marks(0.8)
        agreement.append(
            np.equal(*[minhash.signature(minhash.shingles(text)) for text in texts])
        )
    assert np.mean(agreement) == pytest.approx(0.8, abs=0.01)


def test_intersection_counts_for_large_sets():
    membership = np.random.default_rng(0).random((6, 9_000)) < 0.4
    actual = intersection_counts(*np.nonzero(membership), 6, slice(0, 2), slice(2, 6))
    assert (actual == membership[:2].astype(int) @ membership[2:].T).all()
