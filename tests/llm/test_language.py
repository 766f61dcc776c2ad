"""Tests for language identification accuracy on unseen texts."""

import random
from string import ascii_lowercase

import numpy as np
import pytest

from tests.llm.support import SYLLABLES, with_conflicting_columns, random_text
from tests.support import create_df, sample_dir, stored
from wardstar.errors import ConfigError
from wardstar.llm.language import fit_language_model, identify_language
from wardstar.llm.rows import stratified_sample

SCHEMA = "doc_id long, text string, lang string"

# Transliteration table that gives the synthetic "ka" language a second script.
TO_CYRILLIC = str.maketrans("kaiunomtrsew", "каиуномтрсев")


def identify(spark, model, texts):
    df = with_conflicting_columns(
        create_df(spark, "text string", [(text,) for text in texts])
    )
    return [
        prediction
        for (prediction,) in df.select(identify_language("text", model)).collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        (random_text(rng, rng.randint(2, 150), lang), lang)
        for lang in SYLLABLES
        for _ in range(80)
    ]
    texts += [
        (random_text(rng, rng.randint(2, 150)).translate(TO_CYRILLIC), "ka")
        for _ in range(30)
    ]
    edge_cases = [
        (None, "ka"),
        ("", "br"),
        ("1234", "digits"),
        ("unlabelled", None),
        texts[0],
        texts[0],
    ]
    rows = [
        (None, *texts[1]),
        *((doc_id, *row) for doc_id, row in enumerate(texts + edge_cases)),
    ]
    return fit_language_model(
        with_conflicting_columns(create_df(spark, SCHEMA, rows)), max_rows=280
    )


def test_identifies_and_accepts_unseen_texts(spark, model):
    rng = random.Random(1)
    cases = [
        (random_text(rng, n_words, lang), lang)
        for lang in SYLLABLES
        for n_words in (3, 10, 100, 1_000) * 5
    ]
    predictions = identify(spark, model, [text for text, _ in cases])
    assert [(row.lang, row.rejected) for row in predictions] == [
        (lang, False) for _, lang in cases
    ]
    assert all(0 < row.score <= 1 for row in predictions)


def test_learns_centroid_for_each_script(spark, model):
    text = random_text(random.Random(2), 300)
    predictions = identify(spark, model, [text, text.translate(TO_CYRILLIC).upper()])
    assert all(row.lang == "ka" and row.score > 0.9 for row in predictions)
    norms = np.linalg.norm(model.centroids, axis=0).round(3).reshape(3, -1)
    assert set(norms.flat) <= {0, 1}
    assert norms.sum(axis=1).min() >= 2


def test_rejects_out_of_distribution_texts(spark, model):
    predictions = identify(
        spark,
        model,
        ["ελληνικά γράμματα εδώ " * 10, "汉字文本", "xjx yxy jjh fyx " * 10],
    )
    assert all(row.rejected and row.lang in SYLLABLES for row in predictions)


@pytest.mark.parametrize("left_out", ["de", "fr"])
def test_rejects_unseen_language_in_known_script(spark, left_out):
    docs = stored(sample_dir("sf0.01"), "documents")
    rng = random.Random(4)
    known_lang_rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in docs
        if row["lang"] != left_out
    ]
    # Generate synthetic noise. One sample is mislabeled as English in the training data.
    mislabeled_text, *noise = (
        "".join(rng.choices(ascii_lowercase + " ", k=size))
        for size in (50_000, 300, 1_000)
    )
    model = fit_language_model(
        create_df(spark, SCHEMA, [*known_lang_rows[::2], (-1, mislabeled_text, "en")])
    )

    def compute_rejection_rate(texts):
        return np.mean(model.identify(texts).field("rejected").to_pylist())

    assert (
        compute_rejection_rate([row["text"] for row in docs if row["lang"] == left_out])
        >= 0.95
    )
    assert compute_rejection_rate(noise) == 1
    assert (
        compute_rejection_rate([text for _, text, _ in known_lang_rows[1::2]]) <= 0.005
    )


def test_edge_case_texts(spark, model):
    rng = random.Random(3)
    mixed_text = f"{random_text(rng, 2_000, 'ka')} {random_text(rng, 100_000, 'ol')}"
    *no_letters, first, duplicate, mixed = identify(
        spark, model, [None, "", "12 😀!", "ka", "ka", mixed_text]
    )
    assert no_letters == [("und", 0.0, True)] * 3
    assert first == duplicate
    assert (first.lang, mixed.lang, model.languages) == ("ka", "ol", ("br", "ka", "ol"))


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        create_df(spark, SCHEMA, [(1, "same words", "z"), (2, "same words", "a")])
    )
    assert identify(spark, tied_model, ["same words"]) == [
        ("a", pytest.approx(1), False)
    ]


def test_empty_model_rejects_only_texts_without_letters(spark):
    empty_model = fit_language_model(create_df(spark, SCHEMA, []))
    assert identify(spark, empty_model, ["words", "123"]) == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]


def test_rejects_oversized_model(spark):
    with pytest.raises(ConfigError):
        fit_language_model(
            create_df(
                spark, SCHEMA, [(doc_id, "a", str(doc_id)) for doc_id in range(300)]
            )
        )


def test_stratified_sample_caps_and_reweights_each_stratum(spark):
    df = spark.range(10_030).selectExpr(
        "id", "CASE WHEN id < 10000 THEN 'hot' END AS stratum"
    )
    counts_df = (
        stratified_sample(df, ["stratum"], 200).groupBy("stratum", "weight").count()
    )
    assert set(counts_df.collect()) == {("hot", 100.0, 100), (None, 1.0, 30)}
