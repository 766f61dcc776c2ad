"""Exact top-k search by inner product, with MaxScore (Turtle and Flood, 1995).

Each vector dimension is treated as a term, and its value as the term's integer weight. Candidates
are hash-partitioned into shards, each with a posting list per term, and queries into blocks. Every
block is run against every shard, and the per-shard top-k results are merged.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.errors import ConfigError
from wardstar.functions import ColumnOrName
from wardstar.llm.arrays import to_padded_matrix
from wardstar.llm.rows import finite_or_null, deduplicate_vectors
from wardstar.operators.relational import top_k_per_group
from wardstar.sources.scratch import materialize_with_metrics

# Number of highest-impact query terms whose top postings seed the initial threshold.
_SEED_TERMS = 8

# The inner product of two vectors with squared norms below this limit cannot overflow a long.
_MAX_SQUARED_LENGTH = 9.2e18


def quantize(vector: ColumnOrName, scale: float) -> Column:
    """Multiply each component by `scale` and round down. Return null if any is null or non-finite."""
    return F.transform(
        finite_or_null(vector), lambda x: F.floor(x.cast("double") * scale)
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    weights_column: str = "weights",
    *,
    exclude_self: bool = True,
    shard_rows: int = 16_384,
    block_queries: int = 2_048,
) -> DataFrame:
    """Find the `k` candidates with the highest inner product per query, or all if there are fewer.

    Returns `query_id`, a 1-based `rank`, the candidate id and `score`; ties go to the smaller id.
    With `exclude_self`, a query never matches its own id. `shard_rows` and `block_queries` bound
    per-task memory and do not affect the result.

    Weights may be negative, and shorter vectors are zero-padded. A vector is skipped if it is null,
    contains a null, or has a norm large enough to overflow scores. Rows with a null id are dropped,
    and duplicate ids are resolved by keeping the maximum vector. Other columns are ignored. The
    result is empty if either input is empty.
    """
    if k < 1:
        raise ConfigError("k must be at least 1")
    queries, query_count, query_width = _prepare_vectors(
        queries, id_column, weights_column
    )
    candidates, candidate_count, candidate_width = _prepare_vectors(
        candidates, id_column, weights_column
    )
    num_blocks = query_count // block_queries + 1
    num_shards = candidate_count // shard_rows + 1

    def assign_tiles(rows: DataFrame, block: Column, shard: Column) -> DataFrame:
        return rows.select(
            block.cast("int").alias("block"),
            shard.cast("int").alias("shard"),
            "id",
            "vector",
        )

    replica_idx = F.col("_every")
    query_tiles_df = assign_tiles(
        _replicate_rows(queries, num_shards),
        F.pmod(F.xxhash64("id"), num_blocks),
        replica_idx,
    )
    candidate_tiles_df = assign_tiles(
        _replicate_rows(candidates, num_blocks),
        replica_idx,
        F.pmod(F.xxhash64("id"), num_shards),
    )
    search = partial(
        _search_shard, k, exclude_self, max(query_width, candidate_width, 1)
    )
    tiles = query_tiles_df.groupBy("block", "shard").cogroup(
        candidate_tiles_df.groupBy("block", "shard")
    )
    hits_df = tiles.applyInArrow(search, "query_id long, id long, score long")

    top_k_df = top_k_per_group(
        hits_df, ["query_id"], [F.desc("score"), "id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _prepare_vectors(
    rows: DataFrame, id_column: str, weights_column: str
) -> tuple[DataFrame, int, int]:
    """Materialize the valid, deduplicated vectors and return them with their count and maximum dimension."""
    weights = F.col(weights_column).cast("array<long>")
    squared_norm = F.aggregate(
        weights, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    vectors_df = deduplicate_vectors(
        rows, id_column, F.when(squared_norm < _MAX_SQUARED_LENGTH, weights)
    )
    valid_df, metrics = materialize_with_metrics(
        vectors_df.filter(F.isnotnull("vector")),
        count=F.count("*"),
        width=F.max(F.array_size("vector")),
    )
    return valid_df, metrics["count"], metrics["width"] or 0


def _replicate_rows(rows: DataFrame, num_replicas: int) -> DataFrame:
    return rows.withColumn(
        "_every", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )


def _search_shard(
    k: int, exclude_self: bool, width: int, queries: pa.Table, rows: pa.Table
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(rows):
        rows = rows.sort_by("id")
        query_matrix = to_padded_matrix(queries["vector"], width)
        ids = rows["id"].to_numpy()
        weights = to_padded_matrix(rows["vector"], width)
        max_product = (int(np.abs(query_matrix).max()) + 1) * (
            int(np.abs(weights).max()) + 1
        )
        # Use the narrowest dtype in which no sum can overflow; beyond 64 bits, fall back to Python ints.
        score_dtype = np.min_scalar_type(-2 * width * max_product)
        index = PostingLists(weights.astype(score_dtype), k + exclude_self)
        for query_id, query in zip(
            queries["id"].to_pylist(), query_matrix.astype(score_dtype), strict=True
        ):
            top_rows, scores = index.search(query)
            hits = np.array(
                [np.full(len(top_rows), query_id), ids[top_rows], scores], np.int64
            )
            results.append(
                hits[:, hits[1] != query_id][:, :k] if exclude_self else hits
            )
    return pa.table(list(np.hstack(results)), ["query_id", "id", "score"])


class PostingLists:
    """Inverted index for one shard. Vectors are dense, so each posting list has a weight for every row."""

    def __init__(self, weights: np.ndarray, k: int):
        self._weights = weights
        self._k = min(k, len(weights))
        self._postings = np.ascontiguousarray(weights.T)
        self._highest, self._lowest = self._postings.max(axis=1), self._postings.min(
            axis=1
        )
        by_weight = np.argsort(self._postings, axis=1)
        self._lowest_rows, self._highest_rows = (
            by_weight[:, : self._k],
            by_weight[:, -self._k :],
        )
        self.postings_read = 0

    def search(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k row indices and scores, ordered by descending score and then by row index."""
        upper_bounds = np.maximum(
            np.maximum(query * self._highest, query * self._lowest), 0
        )
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(-upper_bounds[terms])]
        # suffix_bounds[i] is an upper bound on the total score contribution of terms[i:].
        suffix_bounds = [*np.cumsum(upper_bounds[terms[::-1]])[::-1].tolist(), 0]

        seed_terms = terms[:_SEED_TERMS]
        is_positive = query[seed_terms, None] > 0
        seed_rows = np.where(
            is_positive, self._highest_rows[seed_terms], self._lowest_rows[seed_terms]
        )
        threshold = self._kth_score(query, np.union1d(seed_rows, np.arange(self._k)))

        # The remaining terms are non-essential: their combined upper bound is below the threshold.
        essential_terms = terms[
            : sum(bound >= threshold for bound in suffix_bounds[:-1])
        ]
        scores = np.zeros(len(self._weights), self._postings.dtype)
        for term in essential_terms:
            scores += query[term] * self._postings[term]
        self.postings_read += len(essential_terms) * len(scores)
        threshold = max(
            threshold,
            self._kth_score(query, np.argpartition(scores, -self._k)[-self._k :]),
        )

        rows = np.arange(len(scores))
        for i in range(len(essential_terms), len(terms)):
            competitive = np.flatnonzero(scores >= threshold - suffix_bounds[i])
            rows = rows[competitive]
            scores = scores[competitive] + query[terms[i]] * self._postings[
                terms[i]
            ].take(rows)
            self.postings_read += len(rows)

        top_indices = np.flatnonzero(scores >= threshold)
        top_indices = top_indices[
            np.argsort(-scores[top_indices], kind="stable")[: self._k]
        ]
        return rows[top_indices], scores[top_indices]

    def _kth_score(self, query: np.ndarray, rows: np.ndarray) -> int:
        """Return the k-th highest exact score among `rows`, a lower bound on the shard's top-k scores."""
        return int(np.sort(self._weights[rows] @ query)[-self._k])
