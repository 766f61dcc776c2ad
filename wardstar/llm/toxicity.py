"""Toxicity scoring with a classifier chain (Read et al., "Classifier Chains for Multi-label Classification", 2011).

Each category has a logistic regression model whose features are a text's terms and the probabilities
of all earlier categories. Training uses out-of-fold probabilities, from models that excluded the row
from both feature selection and fitting. Each model therefore relies on earlier predictions only as
far as they generalize to unseen text.

Texts are scored both in full and per passage, so that benign text cannot dilute a toxic passage.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.errors import ConfigError
from wardstar.functions import ColumnOrName
from wardstar.llm.arrays import map_texts, to_padded_matrix
from wardstar.llm.logistic import Feature, fit_logistic, sigmoid
from wardstar.llm.rows import stratified_sample
from wardstar.sources.scratch import materialize, materialize_with_metrics

_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+")

# Word prefixes of these lengths are also terms, to cover inflections missing from the training data.
_STEM_LENGTHS = (4, 6)

# Term counts are scaled down in texts with more words than this, since a long text may contain any word by chance.
_PASSAGE_WORDS = 200

# Passages are sliding windows of `_PASSAGE_WORDS` words with 50% overlap.
_PASSAGE_STEP = _PASSAGE_WORDS // 2

# Z-score threshold: a term's count in a category must be this many standard deviations above its expected count.
_MIN_EVIDENCE = 2.5

_L1, _L2 = 0.1, 0.01

_NO_FOLD = -1
_UNLABELLED = -1


class _FitSpec(NamedTuple):
    """A model to train for one `category`, on all folds except `held_out`."""

    category: int
    held_out: int


class _Hits(NamedTuple):
    """Occurrences of known terms, as parallel arrays of text row, word position and feature column.

    `words` holds the word count of each text.
    """

    rows: np.ndarray
    places: np.ndarray
    columns: np.ndarray
    words: np.ndarray

    def values(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the length-normalized, log-scaled term counts in COO format: rows, columns and values."""
        keys, counts = np.unique(
            self.rows.astype(np.int64) << 32 | self.columns, return_counts=True
        )
        rows, columns = keys >> 32, keys.astype(np.int32)
        length_norm = np.sqrt(np.maximum(self.words / _PASSAGE_WORDS, 1))
        return rows, columns, np.log1p(counts / length_norm[rows], dtype=np.float32)

    def in_passages(self) -> tuple["_Hits", np.ndarray]:
        """Return the hits reindexed with one row per passage, and the source row of each passage."""
        counts = np.maximum((self.words - 1) // _PASSAGE_STEP, 0)
        windows = self.places // _PASSAGE_STEP - np.array([[0], [1]])
        in_bounds = (windows >= 0) & (windows < counts[self.rows])
        windows = windows[in_bounds]
        hits = np.nonzero(in_bounds)[1]
        passages = (np.cumsum(counts) - counts)[self.rows[hits]] + windows
        positions = self.places[hits] - windows * _PASSAGE_STEP
        word_counts = np.full(counts.sum(), _PASSAGE_WORDS)
        return _Hits(passages, positions, self.columns[hits], word_counts), np.repeat(
            np.arange(len(counts)), counts
        )


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. Each category's weights are ordered: `terms`, intercept, length, earlier categories."""

    categories: tuple[str, ...]
    terms: pa.Array
    weights: tuple[np.ndarray, ...]

    def predict(self, texts: list[str]) -> pa.StructArray:
        """Predict each text's category probabilities as the maximum over the full text and its passages."""
        hits = _find_terms(self.terms, texts)
        passages, source_rows = hits.in_passages()
        probabilities = self._chances(hits)
        # Split a text's prior odds among its passages to avoid false positives on long texts.
        prior_shares = np.minimum(_PASSAGE_WORDS / hits.words[source_rows], 1)
        np.maximum.at(
            probabilities, source_rows, self._chances(passages, np.log(prior_shares))
        )
        return pa.StructArray.from_arrays(list(probabilities.T), self.categories)

    def _chances(self, hits: _Hits, logit_offset: np.ndarray | float = 0) -> np.ndarray:
        """Return a text-by-category probability matrix, with `logit_offset` added to all log-odds."""
        rows, columns, values = hits.values()
        inputs = _base_inputs(hits.words)
        for weights in self.weights:
            margins = (
                np.bincount(rows, values * weights[columns], len(hits.words))
                + logit_offset
            )
            inputs.append(
                sigmoid(margins + weights[len(self.terms) :] @ inputs)
                * (hits.words > 0)
            )
        return np.column_stack(inputs[-len(self.categories) :])


def category_probabilities(text: ColumnOrName, chain: ClassifierChain) -> Column:
    """Return a struct with the probability of each category in the chain.

    Texts are never truncated, and a single clearly toxic passage is enough for a high score. A text
    that is null or has no words scores 0 in every category. Rows are scored independently, so
    duplicate rows, extra columns and empty tables need no special handling.
    """
    fields = ", ".join(f"`{category}`: double" for category in chain.categories)
    return map_texts(chain.predict, text, f"struct<{fields}>")


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    folds: int = 3,
    max_rows: int = 20_000,
) -> ClassifierChain:
    """Train a chain in the order of `categories`, which are columns of `labels` that hold 0, 1 or null.

    Training uses at most `max_rows` distinct labelled texts, sampled equally from each label
    combination and reweighted to the original counts. Each model starts with every term positively
    associated with its category, and regularization drops the ones it doesn't need.

    A null label excludes the row from training for that category only. A label applies to every text
    with its id, and texts are deduplicated, keeping the maximum label per category. Labels without a
    document are ignored. A category with no positive examples never has a probability above 0.5.
    """
    if not categories or folds < 2:
        raise ConfigError("a chain needs at least one category and two folds")
    # No model depends on the last category, so it needs no out-of-fold probabilities.
    specs = [
        _FitSpec(category, fold)
        for category in range(len(categories))
        for fold in range(_NO_FOLD, folds if category < len(categories) - 1 else 0)
    ]
    sample = _labelled_sample(
        docs, labels, categories, id_column, text_column, max_rows
    )
    sample = sample.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(folds)))
    sample, metrics = materialize_with_metrics(sample, tallies=_class_counts(specs))

    selected = _rank_predictive_terms(sample, specs, metrics["tallies"])
    terms = selected["term"].unique().sort()
    feature_schema = "struct<columns: array<int>, values: array<float>, words: long>"
    featurized = sample.withColumn(
        "text", map_texts(partial(_extract_features, terms), "text", feature_schema)
    )
    training_set = _TrainingSet(
        featurized.toArrow().sort_by("id").flatten(), len(terms), len(categories)
    )

    columns = pc.index_in(selected["term"], terms).to_numpy()
    columns_by_spec = {
        spec: columns[selected["fit"].to_numpy() == index]
        for index, spec in enumerate(specs)
    }
    return ClassifierChain(
        tuple(categories), terms, training_set.fit_chain(columns_by_spec)
    )


def _labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    key: str,
    text_column: str,
    max_rows: int,
) -> DataFrame:
    """Sample distinct texts with their `labels` and sample `weight`. `id` is the SHA-256 hash of the text."""
    flags = F.array(*[(F.col(name).cast("int") > 0).cast("int") for name in categories])
    label_flags = labels.select(F.col(key).alias("key"), flags.alias("flags"))
    texts = docs.select(F.col(key).alias("key"), F.col(text_column).alias("text"))
    texts = texts.withColumn(
        "id", F.sha2(F.coalesce(F.col("text").cast("binary"), F.lit(b"")), 256)
    )

    max_labels = [
        F.coalesce(F.max(F.col("flags")[i]), F.lit(_UNLABELLED))
        for i in range(len(categories))
    ]
    by_hash = texts.select("key", "id").join(label_flags, "key").groupBy("id")
    labelled = materialize(by_hash.agg(F.array(*max_labels).alias("labels")))
    # The sample has at most `max_rows` rows, so broadcast it to avoid shuffling the texts for the join.
    sampled = texts.join(
        F.broadcast(stratified_sample(labelled, ["labels"], max_rows)), "id"
    )
    return sampled.groupBy("id", "labels", "weight").agg(F.max("text").alias("text"))


def _class_counts(specs: Sequence[_FitSpec]) -> Column:
    """Return a flat array with the negative and positive training row counts of each model."""

    def count_label(label: int, spec: _FitSpec) -> Column:
        return F.count_if(
            (F.col("fold") != spec.held_out) & (F.col("labels")[spec.category] == label)
        )

    return F.array(*[count_label(label, spec) for spec in specs for label in (0, 1)])


def _rank_predictive_terms(
    sample: DataFrame, specs: Sequence[_FitSpec], totals: Sequence[int]
) -> pa.Table:
    """Return the terms overrepresented in each model's positive rows, sorted by descending z-score."""
    term = F.explode(
        F.array_distinct(map_texts(_extract_terms, "text", "array<string>"))
    ).alias("term")
    term_counts = (
        sample.select(term, "fold", "labels")
        .groupBy("term")
        .agg(_class_counts(specs).alias("tallies"))
    )

    def z_score(spec_index: int) -> Column:
        negative = F.col("tallies")[2 * spec_index]
        positive = F.col("tallies")[2 * spec_index + 1]
        base_rate = (totals[2 * spec_index + 1] + 0.5) / (
            totals[2 * spec_index] + totals[2 * spec_index + 1] + 1
        )
        expected = (negative + positive) * base_rate
        return F.when(
            positive > 1, (positive - expected) / F.sqrt(expected * (1 - base_rate))
        )

    scored = term_counts.select(
        "term",
        F.posexplode(F.array(*map(z_score, range(len(specs))))).alias("fit", "z"),
    )
    significant = scored.filter(F.col("z") > _MIN_EVIDENCE)
    return significant.toArrow().sort_by([("z", "descending"), ("term", "ascending")])


def _terms_and_starts(texts: list[str]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return each term's word index in the batch, the terms (words and stems), and each text's start index."""
    by_text = [
        pa.array(_WORD.findall(text.lower(), concurrent=False), pa.string())
        for text in texts
    ]
    words = pa.concat_arrays(by_text)
    starts = np.cumsum([0, *map(len, by_text)])
    lengths = pc.utf8_length(words).to_numpy()
    word_indices = np.arange(len(words), dtype=np.int32)
    stems = [
        pc.utf8_slice_codeunits(words.filter(lengths > size), 0, size)
        for size in _STEM_LENGTHS
    ]
    stem_indices = [word_indices[lengths > size] for size in _STEM_LENGTHS]
    return (
        np.concatenate([word_indices, *stem_indices]),
        pa.concat_arrays([words, *stems]),
        starts,
    )


def _extract_terms(texts: list[str]) -> pa.ListArray:
    word_indices, terms, starts = _terms_and_starts(texts)
    order = np.argsort(word_indices, kind="stable")
    return pa.ListArray.from_arrays(
        np.searchsorted(word_indices[order], starts), terms.take(order)
    )


def _find_terms(known: pa.Array, texts: list[str]) -> _Hits:
    word_indices, terms, starts = _terms_and_starts(texts)
    columns = pc.index_in(terms, known).fill_null(-1).to_numpy()
    word_indices = word_indices[columns >= 0]
    columns = columns[columns >= 0]
    rows = np.searchsorted(starts, word_indices, side="right") - 1
    return _Hits(rows, word_indices - starts[rows], columns, np.diff(starts))


def _extract_features(known: pa.Array, texts: list[str]) -> pa.StructArray:
    hits = _find_terms(known, texts)
    rows, columns, values = hits.values()
    group_by_row = partial(
        pa.ListArray.from_arrays, np.searchsorted(rows, range(len(texts) + 1))
    )
    fields = {
        "columns": group_by_row(columns),
        "values": group_by_row(values),
        "words": hits.words,
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _base_inputs(word_counts: np.ndarray) -> list[np.ndarray]:
    return [
        np.ones(len(word_counts)),
        np.log(np.maximum(word_counts / _PASSAGE_WORDS, 1)),
    ]


class _TrainingSet:
    """The in-memory training sample, with one sparse feature per term."""

    def __init__(self, sample: pa.Table, term_count: int, category_count: int):
        self.labels = to_padded_matrix(sample["labels"], category_count).T
        self.folds, self.row_weights, self.words = (
            sample[name].to_numpy() for name in ("fold", "weight", "text.words")
        )
        columns = pc.list_flatten(sample["text.columns"]).to_numpy()
        values = pc.list_flatten(sample["text.values"]).to_numpy()
        rows = np.repeat(
            np.arange(len(sample)),
            pc.list_value_length(sample["text.columns"]).to_numpy(),
        )
        order = np.argsort(columns, kind="stable")
        by_term = np.split(order, np.searchsorted(columns[order], range(term_count)))[
            1:
        ]
        self.terms = [
            Feature(rows[indices], values[indices], sparse=True) for indices in by_term
        ]

    def fit_chain(
        self, columns_by_spec: dict[_FitSpec, np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Fit each category's weights, given the term columns selected for each model."""
        inputs = _base_inputs(self.words)
        chain_weights = []
        for category in range(len(self.labels)):
            out_of_fold = np.zeros(len(self.words))
            for spec in (spec for spec in columns_by_spec if spec.category == category):
                weights, probabilities = self._fit(spec, columns_by_spec[spec], inputs)
                if spec.held_out == _NO_FOLD:
                    chain_weights.append(weights)
                out_of_fold += probabilities * (self.folds == spec.held_out)
            inputs.append(out_of_fold)
        return tuple(chain_weights)

    def _fit(
        self, spec: _FitSpec, columns: np.ndarray, inputs: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit one model and return its weights for all terms and inputs, and its probabilities for all rows."""
        labels = self.labels[spec.category]
        features = [Feature(slice(None), values, sparse=False) for values in inputs]
        features += [self.terms[column] for column in columns]
        sample_weights = (
            self.row_weights * (labels != _UNLABELLED) * (self.folds != spec.held_out)
        )
        coefficients = fit_logistic(features, labels, sample_weights, _L1, _L2)

        margins = np.zeros(len(labels))
        term_weights = np.zeros(len(self.terms))
        for (rows, values, _), weight in zip(features, coefficients, strict=True):
            margins[rows] += weight * values
        term_weights[columns] = coefficients[len(inputs) :]
        return np.r_[term_weights, coefficients[: len(inputs)]], sigmoid(margins) * (
            self.words > 0
        )
