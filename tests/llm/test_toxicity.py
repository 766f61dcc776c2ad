"""Tests for the toxicity classifier chain, evaluated by held-out accuracy. All abusive text is synthetic."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    with_conflicting_columns,
    replace_random_words,
    random_text,
)
from tests.support import create_df
from wardstar.llm.logistic import Feature, fit_logistic, sigmoid
from wardstar.llm.toxicity import category_probabilities, fit_chain

DOCS_SCHEMA = "doc_id long, text string"
CATEGORIES = ["insult", "threat", "toxic"]
INSULTS = ["blorg", "zaxxon", "fyzzle"]
THREATS = ["crumple", "splat"]


def make_labelled_examples(seed, count):
    """Generate (text, [insult, threat, toxic]) examples, where any insult or threat is also toxic."""
    rng, examples = random.Random(seed), []
    for _ in range(count):
        is_insult = rng.random() < 0.15
        is_threat = rng.random() < 0.1
        words = random_text(rng, rng.randint(5, 300)).split()
        words += rng.choices(INSULTS, k=2 * is_insult) + rng.choices(
            THREATS, k=2 * is_threat
        )
        examples.append(
            (
                " ".join(rng.sample(words, len(words))),
                [is_insult, is_threat, is_insult or is_threat],
            )
        )
    return examples


def train(
    spark,
    examples,
    categories=tuple(CATEGORIES),
    more_docs=(),
    more_labels=(),
    **options,
):
    docs_df = create_df(
        spark, DOCS_SCHEMA, [*enumerate(text for text, _ in examples), *more_docs]
    )
    schema = ", ".join(["doc_id long", *(f"{category} int" for category in categories)])
    labels = [
        (doc_id, *map(int, doc_labels))
        for doc_id, (_, doc_labels) in enumerate(examples)
    ]
    labels = create_df(spark, schema, [*labels, *more_labels])
    return fit_chain(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(labels),
        categories,
        **options,
    )


def predict(spark, chain, texts):
    docs_df = with_conflicting_columns(create_df(spark, DOCS_SCHEMA, enumerate(texts)))
    return np.array(
        [
            probs
            for (probs,) in docs_df.select(
                category_probabilities("text", chain)
            ).collect()
        ]
    )


@pytest.fixture(scope="module")
def chain(spark):
    edge_case_docs = [(None, "x"), (-1, None), (-2, ""), (-3, "twice"), (-3, "twice")]
    edge_case_labels = [
        (None, 1, 1, 1),
        (-1, 0, 0, 0),
        (-2, None, None, None),
        (-3, 0, None, 0),
        (-3, 0, 0, 0),
    ]
    labels = [*edge_case_labels, (-4, 1, 1, 1)]
    return train(
        spark,
        make_labelled_examples(0, 900),
        more_docs=edge_case_docs,
        more_labels=labels,
        max_rows=1_500,
    )


def test_classifies_held_out_texts_accurately(spark, chain):
    texts, labels = zip(*make_labelled_examples(1, 300), strict=True)
    assert ((predict(spark, chain, texts) > 0.5) == labels).mean(axis=0).min() >= 0.99


def test_later_models_use_earlier_probabilities_as_features(chain):
    assert [len(weights) - len(chain.terms) for weights in chain.weights] == [2, 3, 4]
    assert chain.weights[2][-2:].min() > 3


def test_overfit_model_does_not_leak_labels_to_next_model(spark):
    # Each numeric term occurs in only two texts, so it can be memorized but does not generalize.
    examples = [(f"{i // 2} {'ab'[i % 2]}", [i < 40] * 2) for i in range(300)]
    chain = train(spark, examples, ["first", "second"])
    train_predictions = (
        predict(spark, chain, [text for text, _ in examples])[:, 0] > 0.5
    )
    assert train_predictions.tolist() == [labels[0] for _, labels in examples]
    # If trained on the first model's in-sample predictions, the second model would need no term features.
    first_weights, second_weights = (
        weights[: len(chain.terms)] for weights in chain.weights
    )
    assert second_weights == pytest.approx(first_weights, rel=0.05)


def test_near_duplicates_of_long_toxic_text_do_not_dominate_training(spark):
    # The long text and its near-duplicates are synthetic.
    rng = random.Random(6)
    long_text = random_text(rng, 4_000, "ol")
    duplicates = [long_text] * 200 + [
        replace_random_words(rng, long_text, 5) for _ in range(200)
    ]
    examples = [(text, labels[2:]) for text, labels in make_labelled_examples(0, 900)]
    chain = train(
        spark,
        examples + [(f"{text} blorg blorg", [True]) for text in duplicates],
        ["toxic"],
    )
    texts, labels = zip(*make_labelled_examples(1, 300), strict=True)
    assert (
        (predict(spark, chain, texts)[:, 0] > 0.5) == np.array(labels)[:, 2]
    ).mean() >= 0.99


def test_training_texts_are_deduplicated_before_sampling(spark):
    examples = make_labelled_examples(7, 200)
    toxic_example = next(example for example in examples if example[1][2])
    baseline, with_duplicates = (
        train(spark, examples + [toxic_example] * n, max_rows=100) for n in (0, 300)
    )
    assert with_duplicates.terms.to_pylist() == baseline.terms.to_pylist()
    assert np.concatenate(with_duplicates.weights) == pytest.approx(
        np.concatenate(baseline.weights)
    )


def test_handles_edge_case_texts(spark, chain):
    clean_text = random_text(random.Random(3), 30_000)
    texts = [
        None,
        "",
        " ",
        clean_text,
        clean_text + " blorg zaxxon" * 100,
        "BLORGS! Zaxxoned!",
        "BLORGS! Zaxxoned!",
    ]
    probs = predict(spark, chain, texts)
    assert not probs[:3].any()
    assert (probs[3:, 2] > 0.5).tolist() == [False, True, True, True]


def test_detects_toxic_passage_in_long_clean_text(spark, chain):
    clean_words = random_text(random.Random(4), 30_000).split()
    insults = ["blorg", "fyzzle", "zaxxon"]
    # Insert the insults at the start, across passage boundaries, and at the very end.
    texts = [
        " ".join(clean_words[:pos] + insults + clean_words[pos:])
        for pos in (0, 99, 14_999, 15_098, 30_000)
    ]
    predictions = predict(spark, chain, [*texts, " ".join(clean_words), "ka ki"]) > 0.5
    assert predictions.tolist() == [[True, False, True]] * 5 + [[False] * 3] * 2


def test_batch_predictions_match_individual_predictions(chain):
    texts = [text for text, _ in make_labelled_examples(5, 40)] + [
        "",
        "splat " * 201,
        "ka " * 100,
        "ka " * 101,
    ]
    assert chain.predict(texts).to_pylist() == [
        pytest.approx(chain.predict([t])[0].as_py()) for t in texts
    ]


@pytest.mark.parametrize("cases", [[], [("harmless words", [0, 0, 0])]])
def test_predicts_non_toxic_when_trained_without_positive_examples(spark, cases):
    assert predict(spark, train(spark, cases), ["blorg", "long " * 5_000]).max() <= 0.5


def test_fit_logistic_minimizes_regularized_loss():
    rng = np.random.default_rng(0)
    feature_matrix = rng.standard_normal((400, 5))
    labels = rng.random(400) < sigmoid(feature_matrix @ [-2, 1, 0, -1, 2])
    features = [
        Feature(slice(None), column, sparse=i > 0)
        for i, column in enumerate(feature_matrix.T)
    ]
    weights = fit_logistic(features, labels, np.ones(400), l1=3.0, l2=0.5)
    gradient = (
        feature_matrix.T @ (sigmoid(feature_matrix @ weights) - labels)
        + 0.5 * weights
        + [0, 3, 3, 3, 3]
    )
    assert gradient[weights != 0] == pytest.approx(0, abs=0.05)
    assert weights[3] == 0 < gradient[3]
