"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as a normalized TF-IDF vector of hashed character n-grams. Each language's
training vectors are clustered with spherical k-means, and a text is assigned the language of the
centroid with the highest cosine similarity. It is rejected if it scores well below that language's
training texts. Short texts score low against every centroid, so the rejection threshold depends on
text length. Length is measured in distinct n-grams, since repeating words does not raise similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.errors import ConfigError
from wardstar.functions import ColumnOrName
from wardstar.llm.arrays import (
    to_list_array,
    map_texts,
    to_padded_matrix,
    iter_text_batches,
)
from wardstar.llm.rows import stratified_sample

UNDETERMINED = "und"

# The model is serialized with every task, so its size is capped.
MAX_MODEL_BYTES = 2**27

_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 15
_BUCKETS = 2**_BUCKET_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)

# Lengths are binned on a log2 scale, in steps of 0.5.
_LENGTH_CLASSES = 32

# Lower quantile of a language's similarity scores. Outliers and mislabelled texts fall below it.
_LOW_QUANTILE = 0.1

# The threshold is this factor times the squared lower quantile, giving a wider margin where scores vary more.
_THRESHOLD_FACTOR = 0.9

_KMEANS_ITERATIONS = 8

# The indices of a text's non-empty n-gram hash buckets, and their values.
SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vectorizer:
    """Hashing TF-IDF vectorizer with one `idf` weight per n-gram bucket."""

    idf: np.ndarray

    @cached_property
    def _letter_or_space(self) -> np.ndarray:
        codes = np.arange(0x110000, dtype=np.uint32)
        return np.where(
            np.strings.isalpha(codes.view("U1")), codes, np.uint32(ord(" "))
        )

    def letters(self, text: str) -> np.ndarray:
        """Return lowercase code points with non-letter runs collapsed to a space; empty if there are no letters."""
        codes = self._letter_or_space.take(
            np.frombuffer(f" {text} ".lower().encode("utf-32-le"), np.uint32)
        )
        mask = codes != ord(" ")
        mask[1:] |= mask[:-1]
        mask[0] = mask.any()
        return codes[mask]

    def vector(self, letters: np.ndarray) -> SparseVector:
        """Return the L2-normalized TF-IDF vector of the hashed n-grams."""
        hashes = [letters * _HASH_FACTOR]
        for start in range(1, _MAX_NGRAM_LENGTH):
            hashes.append((hashes[-1][:-1] ^ letters[start:]) * _HASH_FACTOR)
        counts = np.bincount(np.concatenate(hashes) >> (32 - _BUCKET_BITS))
        buckets = np.flatnonzero(counts > 0)
        values = counts[buckets].astype(np.float32) * self.idf[buckets]
        return buckets.astype(np.uint16), values / np.sqrt(values @ values)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier.

    `centroids` has the same number of columns for each language. `floors` holds the minimum
    accepted cosine similarity for each language and length class.
    """

    vectorizer: Vectorizer
    languages: tuple[str, ...]
    centroids: np.ndarray
    floors: np.ndarray

    def identify(self, texts: list[str]) -> pa.StructArray:
        """Return the predicted `lang`, its `score` and a `rejected` flag for each text."""
        fields = {"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
        return pa.array(map(self._identify_one, texts), pa.struct(fields))

    def _identify_one(self, text: str) -> tuple[str, float, bool]:
        letters = self.vectorizer.letters(text)
        if not len(letters) or not self.languages:
            return UNDETERMINED, 0.0, not len(letters)
        vector = self.vectorizer.vector(letters)
        similarities = _cosine_similarities(vector, self.centroids)
        lang_idx = similarities.argmax() * len(self.languages) // len(similarities)
        score = min(float(similarities.max()), 1.0)
        return (
            self.languages[lang_idx],
            score,
            bool(score < self.floors[lang_idx, _length_class(vector)]),
        )


def identify_language(text: ColumnOrName, model: LanguageModel) -> Column:
    """Return a struct of the predicted `lang`, its cosine similarity `score` and a `rejected` flag.

    Texts are never truncated. Null texts and texts without letters are labelled `und` with score 0
    and rejected. If the model has no languages, all other texts are also `und` but are not rejected.
    Ties are broken by language name, ascending. Rows are scored independently, so duplicate rows,
    extra columns and empty tables need no special handling.
    """
    return map_texts(
        model.identify, text, "struct<lang: string, score: double, rejected: boolean>"
    )


def fit_language_model(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    *,
    centroids: int = 4,
    tolerance: float = 0.3,
    max_rows: int = 8_000,
) -> LanguageModel:
    """Fit a language classifier on rows that have a language label and at least one letter.

    Document frequencies are computed over all such rows. The `centroids` per language are fitted on
    a sample of at most `max_rows` rows, split evenly across languages. The model rejects texts that
    score well below a low quantile of the held-out scores for the same language and similar length.
    Even with few training texts, the threshold is at least `tolerance` times their median score.
    """
    labelled_df = docs.select(
        F.col(id_column).alias("id"),
        F.col(language_column).alias("lang"),
        F.col(text_column).cast("binary").alias("text"),
    ).filter(F.isnotnull("lang"))
    if (
        labelled_df.select("lang").distinct().count() * centroids * _BUCKETS * 4
        > MAX_MODEL_BYTES
    ):
        raise ConfigError(
            f"so many languages and centroids make a model of over {MAX_MODEL_BYTES} bytes"
        )

    vectorizer = Vectorizer(_compute_idf(labelled_df.select("text")))
    by_language = stratified_sample(labelled_df, ["lang"], max_rows).groupBy("lang")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _fit_language(vectorizer, centroids, tolerance, batches)

    fitted = by_language.applyInArrow(
        fit, "lang string, centroids array<float>, floors array<double>"
    )
    fitted = fitted.toArrow().sort_by("lang")
    return LanguageModel(
        vectorizer,
        tuple(fitted["lang"].to_pylist()),
        np.ascontiguousarray(
            to_padded_matrix(fitted["centroids"], centroids * _BUCKETS)
            .reshape(-1, _BUCKETS)
            .T
        ),
        to_padded_matrix(fitted["floors"], _LENGTH_CLASSES),
    )


def _cosine_similarities(vector: SparseVector, centroids: np.ndarray) -> np.ndarray:
    buckets, values = vector
    return values @ centroids.take(buckets, axis=0)


def _length_class(vector: SparseVector) -> int:
    return (len(vector[0]) ** 2).bit_length()


def _compute_idf(texts_df: DataFrame) -> np.ndarray:
    """Compute smoothed inverse document frequencies. An extra trailing bucket tracks the document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tf_vectorizer = Vectorizer(np.ones(_BUCKETS, np.float32))
        doc_freqs = np.zeros(_BUCKETS + 1, np.int64)
        for text in (
            text
            for batch in batches
            for chunk in iter_text_batches(batch["text"])
            for text in chunk
        ):
            buckets, _ = tf_vectorizer.vector(tf_vectorizer.letters(text))
            doc_freqs[buckets] += 1
            doc_freqs[_BUCKETS] += len(buckets) > 0
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_freqs), "documents": doc_freqs[doc_freqs > 0]}
        )

    partial_counts_df = texts_df.mapInArrow(
        count_doc_freqs, "bucket long, documents long"
    )
    totals = (
        partial_counts_df.groupBy("bucket")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.ones(_BUCKETS + 1)
    doc_freqs[totals["bucket"].to_numpy()] += totals["documents"].to_numpy()
    return (1 + np.log(doc_freqs[_BUCKETS] / doc_freqs[:_BUCKETS])).astype(np.float32)


def _fit_language(
    vectorizer: Vectorizer,
    num_centroids: int,
    tolerance: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fit one language's centroids and rejection thresholds, keeping only bounded-size vectors in memory."""
    examples = []
    for batch in batches:
        language = batch["lang"][:1]
        texts = (
            vectorizer.letters(text)
            for chunk in iter_text_batches(batch["text"])
            for text in chunk
        )
        examples += [
            (len(text).bit_length(), vectorizer.vector(text))
            for text in texts
            if len(text)
        ]
    if not examples:
        return
    examples.sort(
        key=lambda example: (example[0], *map(np.ndarray.tobytes, example[1]))
    )
    vectors = tuple(vector for _, vector in examples)

    centroids = _spherical_kmeans(vectors, num_centroids)
    scores = [_cosine_similarities(vector, centroids).max() for vector in vectors]
    thresholds = np.maximum(
        _held_out_thresholds(vectors, num_centroids),
        tolerance * _quantiles_by_length(vectors, scores, 0.5),
    )
    columns = [
        language,
        to_list_array([centroids.T.ravel()]),
        to_list_array([thresholds]),
    ]
    yield pa.record_batch(columns, ["lang", "centroids", "floors"])


def _held_out_thresholds(
    vectors: tuple[SparseVector, ...], num_centroids: int
) -> np.ndarray:
    """Estimate a rejection threshold per length class by two-fold cross-validation on deduplicated vectors."""
    unique_vectors = tuple({vector[0].tobytes(): vector for vector in vectors}.values())
    fold_a = unique_vectors[::2]
    fold_b = unique_vectors[1::2]
    scores = []
    for held_out, train in (fold_a, fold_b), (fold_b, fold_a):
        centroids = _spherical_kmeans(train, num_centroids)
        scores += [_cosine_similarities(vector, centroids).max() for vector in held_out]
    return (
        _THRESHOLD_FACTOR
        * _quantiles_by_length(fold_a + fold_b, scores, _LOW_QUANTILE) ** 2
    )


def _quantiles_by_length(
    vectors: tuple[SparseVector, ...], scores: list[float], quantile: float
) -> np.ndarray:
    """Return the given `quantile` of the scores for each length class."""
    lengths = np.array([_length_class(vector) for vector in vectors])
    observed_lengths, pools = np.unique(lengths), []

    def compute_quantile(pool: list[int]) -> float:
        return np.quantile(np.compress(np.isin(lengths, pool), scores), quantile)

    # Similarity is expected to be non-decreasing in length. Pool adjacent violators (isotonic
    # regression) so that a few outliers can't lower the whole curve.
    for length in observed_lengths:
        pool = [length]
        while pools and compute_quantile(pools[-1]) > compute_quantile(pool):
            pool += pools.pop()
        pools.append(pool)
    isotonic_quantiles = [compute_quantile(pool) for pool in pools for _ in pool]
    return np.interp(
        np.arange(_LENGTH_CLASSES), [0, *observed_lengths], [0, *isotonic_quantiles]
    )


def _spherical_kmeans(
    vectors: tuple[SparseVector, ...], num_centroids: int
) -> np.ndarray:
    """Run spherical k-means, initialized from equal contiguous slices. Empty clusters get a zero centroid."""
    assignments = np.arange(len(vectors)) * num_centroids // len(vectors)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((_BUCKETS, num_centroids), np.float32)
        for cluster, (buckets, values) in zip(assignments, vectors, strict=True):
            sums[buckets, cluster] += values
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=0), np.float32(1e-9))
        assignments = [
            _cosine_similarities(vector, centroids).argmax() for vector in vectors
        ]
    return centroids
