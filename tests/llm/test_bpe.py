"""Tests for BPE encoding and decoding, using tiktoken as the reference."""

import random
import struct
from itertools import product

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import with_conflicting_columns, library_encoding
from tests.support import create_df, new_session
from wardstar.errors import ConfigError, MissingInputError
from wardstar.llm import arrays, bpe
from wardstar.llm.corpus import RANK_FILE, TOKENIZER_JSON
from wardstar.llm.rank_queue import RankQueue
from wardstar.llm.vocabulary import (
    build_vocabulary_from_ranks,
    read_rank_file,
    read_tokenizer_json,
    get_tokenizer_path,
)

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary():
    return read_rank_file(get_tokenizer_path(RANK_FILE))


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken(name):
    encoder = bpe.Encoder(read_rank_file(get_tokenizer_path(name)))
    reference = library_encoding(name)

    @settings(max_examples=60, deadline=None, database=None)
    @given(
        st.lists(
            st.text("aelrstv' \n\t\x1c .-=01é日本😀", max_size=40),
            min_size=1,
            max_size=20,
        )
    )
    def assert_matches_reference(texts):
        assert encoder.encode(texts).to_pylist() == [
            reference.encode_ordinary(text) for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(kind):
    all_chars = "".join(
        chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000
    )
    ranks = {token: rank for rank, token in enumerate(SINGLE_BYTES)}
    reference = tiktoken.Encoding(
        "bytes", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    (actual,) = (
        bpe.Encoder(build_vocabulary_from_ranks(ranks, kind))
        .encode([all_chars])
        .to_pylist()
    )
    assert not set(bytes(actual).decode()) ^ set(
        reference.decode(reference.encode_ordinary(all_chars))
    )


@pytest.mark.parametrize("seed", range(12))
def test_shuffled_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    words = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = rng.sample(words, 40)
    ranks = {token: rank for rank, token in enumerate(SINGLE_BYTES + tokens)}
    reference = tiktoken.Encoding(
        "shuffled", pat_str=r"\S+|\s", mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["".join(rng.choices("aaaabbb ", k=rng.randrange(60))) for _ in range(50)]
    actual = bpe.Encoder(build_vocabulary_from_ranks(ranks, r"\S+|\s")).encode(texts)
    assert actual.to_pylist() == [reference.encode_ordinary(text) for text in texts]


def test_very_long_pre_tokens():
    texts = [
        "a" * 200_001,
        "".join(random.Random(0).choices("aeinrst", k=200_000)),
        "=-" * 50_000,
    ]
    path = get_tokenizer_path(TOKENIZER_JSON)
    expected = [
        encoding.ids for encoding in Tokenizer.from_file(path).encode_batch(texts)
    ]
    assert bpe.Encoder(read_tokenizer_json(path)).encode(texts).to_pylist() == expected


def test_rank_queue_pops_lowest_rank_first():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, 300_000, 4_096, 64]), np.arange(5))
    assert queue.pop()[0] == 64
    queue.push(np.array([0, 4_096]), np.array([8, 9]))
    popped = [queue.pop() for _ in range(3)]
    assert [(rank, sorted(positions)) for rank, positions in popped] == [
        (0, [8]),
        (4_096, [3, 9]),
        (299_999, [0]),
    ]
    assert not queue


def test_edge_case_texts_round_trip(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 20)
    texts = [
        None,
        "",
        "same",
        "same",
        "a <|endoftext|>\x00",
        "wörter " * 50_000,
        None,
        " \n",
    ]
    docs = with_conflicting_columns(
        create_df(spark, "text string", [(text,) for text in texts])
    ).coalesce(1)
    encoded_df = docs.withColumn("ids", bpe.encode("text", vocabulary))
    actual = encoded_df.select(
        "ids", bpe.pack_ids("ids"), bpe.decode("ids", vocabulary)
    ).collect()
    for text, (ids, packed, decoded) in zip(texts, actual, strict=True):
        assert ids == library_encoding().encode_ordinary(text or "")
        assert packed == struct.pack(f"<{len(ids)}I", *ids)
        assert decoded == (text or "").encode()


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    # The input is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert (
        invalid_df.select(bpe.decode(bpe.encode("text", vocabulary), vocabulary))
        .first()[0]
        .decode()
        == "a�b"
    )


def test_verify_detects_lossy_split_pattern(spark):
    lossy_vocabulary = build_vocabulary_from_ranks(
        {token: rank for rank, token in enumerate(SINGLE_BYTES)}, r"\S+"
    )
    assert spark.range(1).select(
        bpe.encode(F.lit("ab"), lossy_vocabulary, verify=True)
    ).first()[0] == [97, 98]
    with pytest.raises(PythonException, match="don't decode"):
        spark.range(1).select(
            bpe.encode(F.lit("a b"), lossy_vocabulary, verify=True)
        ).collect()


@pytest.mark.parametrize(
    ("own", "wanted"), [({}, arrays.SLICE_BYTES), ({BATCH_BYTES: "1000"}, 1_000)]
)
def test_use_small_batches_respects_session_override(spark, own, wanted):
    session = new_session(spark, own)
    arrays.use_small_batches(session)
    assert session.conf.get(BATCH_BYTES) == str(wanted)


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    ids_df = create_df(
        spark,
        "ids array<int>",
        [(None,), ([64, None],), ([-1],), ([50_256],), ([64, 65],)],
    )
    assert [
        row[0] for row in ids_df.select(bpe.decode("ids", vocabulary)).collect()
    ] == [None] * 4 + [b"ab"]


def test_rejects_missing_or_invalid_vocabulary(tmp_path):
    with pytest.raises(MissingInputError):
        read_rank_file(str(tmp_path / "absent"))
    with pytest.raises(ConfigError):
        build_vocabulary_from_ranks({b"a": 0, b"b": 1, b"ab": 2})
