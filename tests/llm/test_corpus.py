"""Tests for the corpus jobs and pipeline on sample, edge-case and empty tables."""

import math
import random
import re
import struct
import zlib
from collections import Counter
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pytest

import corpus_pipeline
from tests.llm.support import (
    brute_force_duplicates,
    replace_random_words,
    library_encoding,
    random_text,
    split_words,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    query,
    records,
    sample_dir,
    started_together,
    stored,
)
from wardstar.expected import expected_sql
from wardstar.jobs import find_jobs_in_modules
from wardstar.llm import corpus
from wardstar.sources.scratch import materialize, temporary_scratch
from wardstar.sources.tables import read_table, table_path

JOBS = {**find_jobs_in_modules(corpus), "pipeline": corpus_pipeline.run}


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def docs(data_dir):
    return {row["doc_id"]: row for row in stored(data_dir, "documents")}


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_token_digests_and_lengths(spark, data_dir, docs):
    actual_df = corpus.token_digests(spark, data_dir).join(
        corpus.token_lengths(spark, data_dir), "doc_id"
    )
    expected = []
    for doc_id, row in sorted(docs.items()):
        ids = library_encoding().encode_ordinary(row["text"])
        digests = sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), digest(
            row["text"]
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *digests,
                len(row["text"].encode()),
                len(ids),
                len(ids) > 512,
            )
        )
    assert sorted(actual_df.collect()) == expected


def test_chat_digests(spark, data_dir):
    expected = []
    rows = sorted(stored(data_dir, "conversations"), key=itemgetter("conv_id", "turn"))
    for conv_id, group in groupby(rows, itemgetter("conv_id")):
        turns = [(row["role"], row["text"]) for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        formatted = "".join(f"<s>{role}\n{text}</s>" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                digest(transcript),
                len(loss_text),
                digest(loss_text),
                len(formatted),
            )
        )
    assert (
        sorted(
            corpus.chat_digests(read_table(spark, data_dir, "conversations")).collect()
        )
        == expected
    )


def test_document_groups(spark):
    texts = {
        row["doc_id"]: row["text"] for row in stored(sample_dir("sf0.001"), "documents")
    }
    actual_df = corpus.document_groups(spark, sample_dir("sf0.001"))
    assert_same_rows(actual_df, brute_force_duplicates(texts, 2))


def test_nearest_embeddings_match_reference_sql(spark, data_dir):
    expected = query(data_dir, expected_sql("nearest_embeddings"), "embeddings")
    assert_same_rows(corpus.nearest_embeddings(spark, data_dir), expected)


def test_held_out_languages(spark, data_dir, docs):
    predictions = records(corpus.document_languages(spark, data_dir))
    held_out = [row for row in predictions if row["held_out"]]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in docs if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(
        row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in held_out
    ) >= 0.98 * len(held_out)
    assert sum(row["rejected"] for row in predictions) <= 0.005 * len(docs)


def test_held_out_toxicity(spark, tmp_path):
    large_sample_dir = sample_dir("sf0.1")
    labels_df = read_table(spark, large_sample_dir, "labels")
    labels_df.filter("doc_id % 5 > 0").write.parquet(
        table_path(str(tmp_path), "labels")
    )
    (tmp_path / "documents.parquet").symlink_to(
        table_path(large_sample_dir, "documents")
    )
    predictions_df = corpus.toxic_documents(spark, str(tmp_path))
    held_out_df = predictions_df.join(
        labels_df.filter("doc_id % 5 = 0"), "doc_id"
    ).select(labels_df["toxic"], predictions_df["toxic"])
    confusion_matrix = Counter(held_out_df.collect())
    assert confusion_matrix[1, True] >= 0.85 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, True] <= 0.01 * confusion_matrix[0, False]


def test_balanced_shards(spark, data_dir, docs):
    actual = records(corpus.balanced_shards(spark, data_dir))
    shard_sizes = Counter()
    for row in actual:
        text = docs[row["doc_id"]]["text"].encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        shard_sizes[row["shard"]] += row["size"]
    assert sorted(row["doc_id"] for row in actual) == sorted(docs)
    assert sorted(shard_sizes) == list(range(16))
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())


def test_source_mix(spark, data_dir, docs):
    sampled_words, targets = Counter(), {}
    for row in records(corpus.source_mix(spark, data_dir)):
        doc = docs[row["doc_id"]]
        assert row["size"] == len(split_words(doc["text"]))
        sampled_words[doc["source"]] += row["taken"]
        targets[doc["source"]] = row["target"]
    assert sampled_words == pytest.approx(targets, abs=0.5)
    assert sum(targets.values()) == pytest.approx(
        sum(len(split_words(doc["text"])) for doc in docs.values())
    )


def test_plans_have_no_redundant_python_udfs_or_shuffles(spark, data_dir):
    for name in (
        "token_digests",
        "token_lengths",
        "toxic_documents",
        "document_languages",
    ):
        plan = get_physical_plan(JOBS[name](spark, data_dir))
        assert len(re.findall(r"\brun\(", plan)) == 1
        assert "Exchange" not in plan
        assert "struct<doc_id:bigint,text:string>" in plan
    chat_plan = get_physical_plan(
        corpus.chat_digests(read_table(spark, data_dir, "conversations"))
    )
    assert chat_plan.count("hashpartitioning") == 1
    assert "Python" not in chat_plan + get_physical_plan(
        corpus.source_mix(spark, data_dir)
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)
    clean = [random_text(rng, 150) for _ in range(120)]
    # Nonsense words stand in for toxic content.
    toxic = [f"{random_text(rng, 100)} blorg zaxxon blorg" for _ in range(30)]
    duplicates = [clean[0], clean[1].upper(), replace_random_words(rng, clean[2], 1)]
    texts = [*clean, random_text(rng, 20_000), *toxic, *duplicates]
    rows = [
        (doc_id, text, "ka", ["a", "b", None][doc_id % 3], len(text))
        for doc_id, text in enumerate(texts)
    ]
    unknown_lang_rows = [
        (doc_id, text, None, "a", None)
        for doc_id, text in enumerate([None, "", "γειά σου κόσμε"], 900)
    ]
    labels = [
        (doc_id, 1, int(text in toxic))
        for doc_id, text in enumerate(texts)
        if doc_id % 4
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=[*rows, rows[5], *unknown_lang_rows], labels=labels
    )

    stage_dfs = [read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, known_lang, non_toxic, deduplicated, mixed, encoded = map(records, stage_dfs)
    assert sorted(row["doc_id"] for row in known_lang) == sorted([*range(154), 5])
    assert sorted(row["doc_id"] for row in non_toxic) == sorted(
        [*range(121), 5, 151, 152, 153]
    )
    assert sorted((row["doc_id"], row["text"]) for row in deduplicated) == list(
        enumerate(texts[:121])
    )

    word_counts = Counter()
    for row in mixed:
        assert row["n_chars"] == len(row["text"])
        word_counts[row["source"]] += len(split_words(row["text"]))
    assert word_counts == {"a": 6_667, "b": 13_333, None: 18_000}
    expected = [
        (row["doc_id"], library_encoding().encode_ordinary(row["text"]))
        for row in mixed
    ]
    assert sorted((row["doc_id"], row["token_ids"]) for row in encoded) == sorted(
        expected
    )


@pytest.fixture(scope="module")
def bare_runs(request, spark, tmp_path_factory):
    corpus_dirs = {
        "empty": write_corpus(spark, tmp_path_factory.mktemp("empty")),
        "nulls": write_corpus(
            spark,
            tmp_path_factory.mktemp("nulls"),
            documents=[(1, None, None, None, None)],
            labels=[(1, None, None)],
            embeddings=[(0, [math.nan])],
            conversations=[(1, None, None, None)],
        ),
    }

    def run_job(tables, name):
        with temporary_scratch(spark):
            return JOBS[name](spark, corpus_dirs[tables]).collect()

    with started_together(request, run_job) as futures:
        yield futures


EXPECTED_FOR_NULL_INPUT = {
    "balanced_shards": [(1, 1, 0, "bytes", 0, 0, None)],
    "document_groups": [(1, 0, 1, True)],
    "document_languages": [(1, False, "und", 0.0, True)],
    "embedding_groups": [(0, 0, 0, True)],
    "formatted_chats": [(1, 0, "<s>\n</s>", [])],
    "nearest_embeddings": [],
    "pipeline": [],
    "source_mix": [(1, 0, 0, 0.0, 0)],
    "token_digests": [(1, 0, digest(""), digest(""))],
    "token_lengths": [(1, 0, 0, False)],
    "toxic_documents": [(1, False, 0.0, 0.0)],
}


@pytest.mark.parametrize("tables", ["empty", "nulls"])
@pytest.mark.parametrize("name", list(JOBS)[::-1])
def test_jobs_handle_empty_and_null_input(request, bare_runs, tables, name):
    assert bare_runs.pop(request.node.nodeid).result() == (
        EXPECTED_FOR_NULL_INPUT[name] if tables == "nulls" else []
    )
