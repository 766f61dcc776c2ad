"""Tests that prefix token counts match encoding each prefix separately with the tokenizers library."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    SYLLABLES,
    with_conflicting_columns,
    library_encoding,
    random_text,
)
from tests.support import create_df
from wardstar.errors import ConfigError
from wardstar.llm import token_counts
from wardstar.llm.corpus import RANK_FILE, TOKENIZER_JSON
from wardstar.llm.vocabulary import (
    build_vocabulary_from_ranks,
    read_rank_file,
    read_tokenizer_json,
    get_tokenizer_path,
)

FRAGMENTS = [
    *"aes '\n\t!1-é日😀 ",
    "  ",
    "re",
    "ll",
    "'ve",
    "00",
    "the",
    "<|endoftext|>",
    "<|",
    "|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_tokenizer_json(get_tokenizer_path(TOKENIZER_JSON))


@pytest.fixture(scope="module")
def counter(vocabulary):
    return token_counts.build_prefix_counter(vocabulary)


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_JSON))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_prefix_counts_match_reference_tokenizer(counter, count, texts):
    expected = [[count(text[:end]) for end in range(len(text) + 1)] for text in texts]
    assert counter.count_prefixes(texts).to_pylist() == expected


@pytest.mark.parametrize("newcomer", ["\u088f", "\U000323b0", "\U00011de0"])
def test_unicode_characters_newer_than_tokenizer_are_treated_as_symbols(
    counter, count, newcomer
):
    text = f"it{newcomer}'s 1{newcomer}'ll {newcomer}'<|endoftext|>"
    expected = [count(text[:end]) for end in range(len(text) + 1)]
    assert counter.count_prefixes([text]).to_pylist() == [expected]


@pytest.mark.parametrize("alphabet", ["aes", "-=.", "01", "éè日", "tinr"])
def test_large_batch_counts_match_reference_tokenizer(counter, count, alphabet):
    rng = random.Random(alphabet)
    texts = ["".join(letters) for letters in product(alphabet, repeat=5)]
    texts += [
        " " + "".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(400)
    ]
    texts += [
        alphabet[0] * run_length + alphabet[1] * (40 - run_length)
        for run_length in range(40)
    ]
    expected = [[count(text[:end]) for end in range(len(text) + 1)] for text in texts]
    assert counter.count_prefixes(texts).to_pylist() == expected


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_rank_file_token_counts_match_reference_tokenizer(name):
    vocabulary = read_rank_file(get_tokenizer_path(name))
    rng = random.Random(0)
    tokens = [token.decode(errors="ignore") for token in vocabulary.tokens]
    rng.shuffle(tokens)
    texts = ["".join(tokens[start : start + 20]) for start in range(0, len(tokens), 20)]
    texts += [random_text(rng, 2_000, lang) for lang in SYLLABLES]
    actual = (
        token_counts.build_prefix_counter(vocabulary).count_prefixes(texts).to_pylist()
    )
    encoding = library_encoding(name)
    assert [counts[-1] for counts in actual] == [
        len(encoding.encode_ordinary(text)) for text in texts
    ]


def test_very_long_pre_tokens(counter, count):
    texts = ["-" * 50_000, "".join(random.Random(0).choices("aeinrst", k=50_000))]
    for text, counts in zip(
        texts, counter.count_prefixes(texts).to_pylist(), strict=True
    ):
        assert all(counts[end] == count(text[:end]) for end in (65, 9_999, 50_000))


def test_token_budget_functions_use_precomputed_counts(spark, vocabulary, count):
    texts = [
        None,
        "",
        "The internationalization of it",
        "same  \n same",
        "same  \n same",
        "😀<|endoftext|>",
    ]
    docs_df = with_conflicting_columns(
        create_df(
            spark,
            "text string, budget int",
            [(text, n) for text in texts for n in range(5)],
        )
    )
    counts_df = docs_df.withColumn(
        "counts", token_counts.prefix_token_counts("text", vocabulary)
    )
    result_df = counts_df.select(
        "text",
        "budget",
        token_counts.total_tokens("counts"),
        token_counts.tokens_in_prefix("counts", F.col("budget") * 3),
        token_counts.truncate("text", "counts", F.col("budget")),
    )
    for text, budget, total, prefix_count, truncated in result_df.collect():
        full_text = text or ""
        max_prefix_len = max(
            end for end in range(len(full_text) + 1) if count(full_text[:end]) <= budget
        )
        assert (total, prefix_count) == (
            count(full_text),
            count(full_text[: budget * 3]),
        )
        assert truncated == (text and text[:max_prefix_len])


def test_longer_prefix_can_have_fewer_tokens(counter):
    (counts,) = counter.count_prefixes([" international"]).to_pylist()
    assert counts[-1] == 1 < max(counts)


def test_rejects_vocabularies_that_would_produce_incorrect_counts():
    tokens = [bytes([byte]) for byte in range(256)] + [b"abc", b"ab"]
    with pytest.raises(ConfigError):
        token_counts.build_prefix_counter(
            build_vocabulary_from_ranks(
                {token: rank for rank, token in enumerate(tokens)}
            )
        )
    with pytest.raises(ConfigError):
        read_tokenizer_json(get_tokenizer_path("word_bpe_49k.json"))
