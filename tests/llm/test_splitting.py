"""Tests for vectorized pre-tokenization, using regex matching as the reference."""

from itertools import pairwise

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from wardstar.llm.splitting import BYTE_LEVEL_PATTERN, pre_tokenize, pre_tokenize_batch

FRAGMENTS = [*"''strevmldS   \n\t\x1c\x85\xa0\x00!1½é日😀\u088f", "'re", "'ve", "'ll"]


def split(texts, pattern=BYTE_LEVEL_PATTERN):
    distinct, indices, offsets = pre_tokenize_batch(pattern, texts)
    return [
        distinct.take(indices[start:end]).cast("string").to_pylist()
        for start, end in pairwise(offsets)
    ]


def regex_pre_tokenize(texts):
    return [pre_tokenize(regex.compile(BYTE_LEVEL_PATTERN), text) for text in texts]


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=8)
)
def test_batch_pre_tokenization_matches_regex(texts):
    assert split(texts) == regex_pre_tokenize(texts)


@pytest.mark.parametrize(
    "texts", [["it'", "s"], ["we'l", "l"], ["a  ", "b"], ["a ", "'s"], ["!", "'d"]]
)
def test_pre_tokens_are_independent_of_adjacent_texts(texts):
    assert split(texts) == regex_pre_tokenize(texts)


def test_character_classes_match_regex_for_all_code_points():
    all_chars = "".join(
        chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000
    )
    assert split([all_chars]) == regex_pre_tokenize([all_chars])


def test_supports_custom_pattern():
    assert split(["12345 6", "", "7"], r"\p{N}{1,3}") == [["123", "45", "6"], [], ["7"]]


def test_repeated_pre_tokens_are_deduplicated():
    assert pre_tokenize_batch(
        BYTE_LEVEL_PATTERN, ["a b b", "a"]
    ).distinct.to_pylist() == [b"a", b" b"]
