"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard similarity.

1. Link documents with identical shingle sets and keep one representative per set.
2. Group sets that share a band and have similar signatures into candidate clusters.
3. Compare the full shingle sets within each cluster, keeping only the verified edges.

Steps 2 and 3 run the same procedure with different predicates. It returns connectivity rather than
all matching pairs, so its output is linear rather than quadratic in the group size.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.errors import ConfigError
from wardstar.llm.arrays import map_texts, intersection_counts
from wardstar.llm.rows import deduplicate_by_key, pack_rows
from wardstar.llm.signatures import (
    SKETCH_TYPE,
    CirculantMinHash,
    count_signature_mismatches,
)
from wardstar.llm.tiles import Tile, compare_in_tiles
from wardstar.operators.components import connected_components
from wardstar.operators.skew import salted_join
from wardstar.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Takes payloads and left and right slices of them; returns a boolean matrix of the matching pairs.
SimilarityPredicate = Callable[[list[bytes], slice, slice], np.ndarray]

# When sizing blocks, a payload counts as one extra member per this many bytes.
_BYTES_PER_MEMBER = 16_384


def find_minhash_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    threshold: float = 0.8,
    minhash: CirculantMinHash = CirculantMinHash(),
    block_rows: int = 512,
) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= `threshold`.

    Returns each id with `n_shingles` (its shingle set size), `component_id` (the smallest id in its
    component) and `kept` (whether the id equals `component_id`). The threshold is inclusive. Lower
    thresholds need a `minhash` with shorter bands. Each task compares two blocks of about
    `block_rows` documents at a time; the block size does not affect the result.

    Texts are never truncated. Null texts and texts without words match nothing. Rows with a null id
    are dropped. Rows sharing an id are treated as versions of one document, which gets all of their
    edges and the largest `n_shingles`. Other columns are ignored. Empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ConfigError("threshold must be above 0 and at most 1")
    texts_df = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    texts_df = texts_df.filter(F.isnotnull("id"))
    sketched_df = texts_df.select(
        "id", map_texts(minhash.sketch, "text", SKETCH_TYPE).alias("sketch")
    )
    sketches_df, row_count = materialize_with_count(
        sketched_df.select("id", "sketch.*")
    )

    unique_df, exact_edges_df = _deduplicate_sketches(
        sketches_df.filter(F.col("n_shingles") > 0), row_count
    )
    clusters_df = _find_candidate_clusters(unique_df, minhash, threshold, block_rows)

    packed_shingles = map_texts(minhash.packed_shingles, "text", "binary")
    shingles_df = clusters_df.join(texts_df, "id").withColumn(
        "payload", packed_shingles
    )
    predicate = partial(
        _meets_jaccard_threshold, Fraction(threshold).limit_denominator()
    )
    edges_df = _connect_within_groups(
        shingles_df.drop("text"), predicate, block_rows
    ).unionByName(exact_edges_df)

    components_df = connected_components(edges_df, "id", "root").withColumnRenamed(
        "node", "id"
    )
    sizes_df = sketches_df.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    return sizes_df.join(components_df, "id", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("root", "id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def deduplicate_documents(
    docs: DataFrame,
    duplicates: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row, with all its columns, for each id that `duplicates` marks as `kept`.

    Rows with a null id are dropped. If several rows share an id, the one with the longest text is kept.
    """
    kept_ids_df = duplicates.filter("kept").select(F.col(id_column).alias("id"))
    packed_df = pack_rows(
        docs, id=F.col(id_column).cast("long"), length=F.octet_length(text_column)
    )
    return deduplicate_by_key(
        packed_df.join(kept_ids_df, "id", "left_semi"), ["id"], "length"
    ).select("row.*")


def _deduplicate_sketches(
    sketches_df: DataFrame, row_count: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate sketches with identical shingle sets.

    Returns one sketch per set, keyed by its smallest id, and edges from each duplicate `id` to that `root`.
    """
    sketch_aggs = [F.first(name).alias(name) for name in ("bands", "marks")]
    by_digest_df = sketches_df.groupBy("digest").agg(
        F.min("id").alias("id"), F.max("id").alias("last"), *sketch_aggs
    )
    unique_df = materialize(by_digest_df)
    roots_df = unique_df.filter(F.col("id") < F.col("last")).select(
        "digest", F.col("id").alias("root")
    )
    exact_edges_df = salted_join(
        sketches_df.select("id", "digest"), roots_df, ["digest"], row_bound=row_count
    )
    return unique_df, exact_edges_df.drop("digest")


def _find_candidate_clusters(
    sketches_df: DataFrame, minhash: CirculantMinHash, threshold: float, block_rows: int
) -> DataFrame:
    """Return each candidate `id` with its cluster (`group`) and the total size of its shared buckets (`mates`)."""
    bands_df = sketches_df.select("id", F.explode("bands").alias("bucket"))
    # Key each bucket by a hash of its member ids, so identical buckets across bands are compared only once.
    buckets_df = bands_df.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("group")
    )
    shared_buckets_df, metrics = materialize_with_metrics(
        buckets_df.filter(F.col("size") > 1), most=F.max("size")
    )
    members_df = salted_join(
        bands_df, shared_buckets_df, ["bucket"], row_bound=metrics["most"] or 0
    )
    groups_by_id_df = members_df.groupBy("id").agg(
        F.collect_set("group").alias("groups"), F.sum("size").alias("mates")
    )
    candidates_df = materialize(
        groups_by_id_df.join(
            sketches_df.select("id", F.col("marks").alias("payload")), "id"
        )
    )

    predicate = partial(_signatures_match, minhash.tolerated_marks(threshold))
    exploded_df = candidates_df.select(
        F.explode("groups").alias("group"), "id", "mates", "payload"
    )
    components_df = connected_components(
        _connect_within_groups(exploded_df, predicate, block_rows), "id", "root"
    )
    clusters_df = components_df.select(
        F.col("root").alias("group"), F.explode(F.array("node", "root")).alias("id")
    )
    return clusters_df.distinct().join(
        candidates_df.select("id", "mates").distinct(), "id"
    )


def _connect_within_groups(
    members_df: DataFrame, predicate: SimilarityPredicate, block_rows: int
) -> DataFrame:
    """Return (`id`, `root`) edges with the same connectivity as the `predicate` matches in each `group`.

    In large groups, all members are first compared with a leader: the member with the most `mates`,
    which is the likeliest original. Those that match are connected and skip comparison with each other.
    """
    weighted_df = members_df.withColumn(
        "load", 1 + F.floor(F.length("payload") / _BYTES_PER_MEMBER)
    )
    members_df = materialize(weighted_df).withColumn("clique", F.lit(None).cast("long"))
    leader_agg = F.max(F.struct("mates", "id")).alias("top")
    sizes_df = members_df.groupBy("group").agg(F.sum("load").alias("size"), leader_agg)
    large_groups_df = sizes_df.filter(F.col("size") > block_rows).select(
        "group", "size", "top.id"
    )
    large_groups_df, metrics = materialize_with_metrics(
        large_groups_df, most=F.max("size")
    )
    if metrics["most"]:
        members_df = _with_cliques(
            members_df, large_groups_df.drop("size"), predicate, metrics["most"]
        )

    edges_df = compare_in_tiles(
        members_df.drop("mates"),
        partial(_connect_tile, predicate),
        "id long, root long",
        block_rows,
    )
    return edges_df.unionByName(
        members_df.filter(F.isnotnull("clique")).select(
            "id", F.col("clique").alias("root")
        )
    )


def _with_cliques(
    members_df: DataFrame,
    leaders_df: DataFrame,
    predicate: SimilarityPredicate,
    row_bound: int,
) -> DataFrame:
    """Set `clique` to the group leader's id for members that match the leader under `predicate`."""

    @F.arrow_udf("boolean")
    def matches_leader(payloads: pa.Array, leader_payloads: pa.Array) -> pa.Array:
        pairs = zip(payloads, leader_payloads, strict=True)
        return pa.array(
            [
                predicate([a.as_py(), b.as_py()], slice(0, 1), slice(1, 2)).item()
                for a, b in pairs
            ]
        )

    by_leader = members_df.join(leaders_df, ["group", "id"]).groupBy(
        "group", F.col("id").alias("leader")
    )
    with_leader_df = salted_join(
        members_df,
        by_leader.agg(F.max("payload").alias("lead")),
        ["group"],
        row_bound=row_bound,
    )
    with_clique_df = with_leader_df.withColumn(
        "clique", F.when(matches_leader("payload", "lead"), F.col("leader"))
    )
    without_leader_df = members_df.join(leaders_df, "group", "left_anti")
    return materialize(with_clique_df.select(*members_df.columns)).unionByName(
        without_leader_df
    )


def _connect_tile(test: SimilarityPredicate, tile: Tile) -> pa.Table:
    ids = tile.members["id"].to_numpy()
    roots = tile.roots(
        *tile.pairs(test(tile.members["payload"].to_pylist(), tile.left, tile.right))
    )
    return pa.table({"id": ids[ids != roots], "root": roots[ids != roots]})


def _signatures_match(
    tolerated: int, marks: list[bytes], left: slice, right: slice
) -> np.ndarray:
    return count_signature_mismatches(marks[left], marks[right]) <= tolerated


def _meets_jaccard_threshold(
    threshold: Fraction, sets: list[bytes], left: slice, right: slice
) -> np.ndarray:
    sizes = np.array([len(shingles) // 8 for shingles in sets])
    set_indices = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    intersection = intersection_counts(
        set_indices, np.frombuffer(b"".join(sets), np.uint64), len(sets), left, right
    )
    union = sizes[left, None] + sizes[right] - intersection
    return intersection * threshold.denominator >= union * threshold.numerator
