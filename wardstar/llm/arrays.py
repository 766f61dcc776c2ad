"""Helpers for processing Spark columns as Arrow and NumPy arrays in UDFs."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wardstar.functions import ColumnOrName, as_column

# Approximate size of the text batch a task processes at once. Longer texts are never split.
SLICE_BYTES = 4 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PRODUCT_COLUMNS = 2_048


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to `SLICE_BYTES`, unless the session already configures a limit.

    Each task holds several off-heap copies of a batch, at 64 MB each by default.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    """Decode a UTF-8 array into batches of strings. Nulls become empty; invalid bytes become U+FFFD."""
    texts = texts.fill_null(b"")
    lengths = pc.binary_length(texts).to_numpy()
    batch_starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // SLICE_BYTES, prepend=-1)
    )
    for start, end in pairwise([*batch_starts, len(texts)]):
        yield [text.decode(errors="replace") for text in texts[start:end].to_pylist()]


def map_texts(
    batch_fn: Callable[[list[str]], pa.Array], text: ColumnOrName, result_type: str
) -> Column:
    """Apply `batch_fn` to batches of texts in an Arrow UDF. It must return one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(batch_fn, iter_text_batches(batch))
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, result_type)(as_column(text).cast("binary"))


def to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert NumPy rows to an Arrow list array. Requires at least one row."""
    offsets = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows))


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists to matrix rows, zero-padding each to `width`."""
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[
        np.arange(width) < pc.list_value_length(lists).fill_null(0).to_numpy()[:, None]
    ] = values
    return matrix


def splitmix64_hash(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit keys with the bijective SplitMix64 finalizer."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def binomial_upper_bound(trials: int, p: float, alpha: float) -> int:
    """Return the smallest count that Binomial(`trials`, `p`) exceeds with probability at most `alpha`."""
    tail_prob = 0.0
    for successes in range(trials, 0, -1):
        tail_prob += (
            math.comb(trials, successes)
            * p**successes
            * (1 - p) ** (trials - successes)
        )
        if tail_prob > alpha:
            return successes
    return 0


def intersection_counts(
    set_ids: np.ndarray, items: np.ndarray, count: int, left: slice, right: slice
) -> np.ndarray:
    """Return the intersection size of each `left` set with every other set in `right`.

    Set ids must be in `range(count)`, and items must be unique within a set. Items that occur in
    only one set are dropped before the matrix multiplication to keep the matrices narrow.
    """
    order = np.argsort(items)
    set_ids, items = set_ids[order], items[order]
    is_repeat = np.zeros(len(items) + 1, bool)
    is_repeat[1:-1] = items[1:] == items[:-1]
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    totals = np.zeros((len(range(count)[left]), len(range(count)[right])), np.int64)
    width = columns[-1] + 1 if len(columns) else 0
    for start in range(0, width, _PRODUCT_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _PRODUCT_COLUMNS]))
        incidence = np.zeros((count, min(_PRODUCT_COLUMNS, width - start)), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        totals += (incidence[left] @ incidence[right].T).astype(np.int64)
    return totals
