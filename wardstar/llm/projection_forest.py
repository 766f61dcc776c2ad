"""Random-projection spill trees.

Each node splits its vectors with a random hyperplane. Vectors near the hyperplane go to both
children, so near neighbors are rarely separated. A node's direction is derived from a hash of its
id, so the forest needs no storage and any task can compute a vector's leaves.

Hyperplanes pass through the origin. Median splits would be more balanced, but would separate two
adjacent clusters in every tree. This way, a pair's collision probability depends only on its angle.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from wardstar.llm.arrays import splitmix64_hash

_MIN_TREES = 8
_MAX_DEPTH = 40

# Standard deviation of the uniform random bytes used as direction components.
_BYTE_SPREAD = math.sqrt((256**2 - 1) / 12)

_TRIAL_SPLITS = 200_000


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.sqrt(np.maximum((scaled * scaled).sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class Forest:
    """Binary trees of equal `depth`, where node n has children 2n and 2n + 1."""

    trees: int
    depth: int
    spill: float

    def tree_of(self, leaf: int) -> int:
        """Return the index of the tree containing a leaf. Leaves of earlier trees have smaller ids."""
        return leaf >> (self.depth + 1)

    def first_key(self, tree: int) -> int:
        """Return the offset that makes a tree's node ids unique across the forest."""
        return tree << (self.depth + 1)

    def route(
        self, unit_vectors: np.ndarray, tree: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route unit vectors through a tree and return ascending row indices with their leaf ids."""
        margin = _spill_margin(self.spill)
        row_indices = np.arange(len(unit_vectors))
        nodes = np.ones(len(unit_vectors), np.int64)
        for _ in range(self.depth):
            projections = _project(
                unit_vectors[row_indices], self.first_key(tree) + nodes
            )
            selected, side = np.nonzero(
                np.column_stack([projections < margin, projections >= -margin])
            )
            row_indices = row_indices[selected]
            nodes = 2 * nodes[selected] + side
        return row_indices, self.first_key(tree) + nodes


def fit_forest(
    sample: np.ndarray,
    row_count: int,
    *,
    threshold: float,
    miss_rate: float,
    leaf_rows: int,
    spill: float,
) -> Forest:
    """Fit a forest where pairs with cosine similarity `threshold` share no leaf with probability below `miss_rate`.

    The unit vectors in `sample` only determine the depth, and therefore the cost. For `row_count`
    isotropically distributed vectors, each leaf holds about `leaf_rows` rows.
    """
    projection, noise = np.random.default_rng(0).standard_normal((2, _TRIAL_SPLITS))
    neighbor_projection = threshold * projection + math.sqrt(1 - threshold**2) * noise
    split_recall = 1 - 2 * np.mean(
        (projection >= _spill_margin(spill))
        & (neighbor_projection < -_spill_margin(spill))
    )

    # Each extra level needs more trees and more copies of each vector, but reduces false positives per leaf.
    cosines = np.clip(sample @ sample.T, -1, 1)
    collision_probs = np.minimum(1 - np.arccos(cosines) / math.pi + spill / 2, 1)
    false_positive_probs = (cosines < threshold) & ~np.eye(len(sample), dtype=bool)
    costs = {}
    for depth in range(1, _MAX_DEPTH + 1):
        false_positive_probs = false_positive_probs * collision_probs
        costs[depth] = ((1 + spill) / split_recall) ** depth * (
            2 * leaf_rows + row_count * false_positive_probs.mean()
        )
    depth = min(costs, key=costs.get)
    tree_miss_rate = max(1 - split_recall**depth, miss_rate)
    return Forest(
        max(math.ceil(math.log(miss_rate, tree_miss_rate)), _MIN_TREES), depth, spill
    )


def _spill_margin(spill: float) -> float:
    """Return the margin on either side of a hyperplane that covers a fraction `spill` of all unit vectors."""
    return NormalDist().inv_cdf(0.5 + spill / 2)


def _project(unit_vectors: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Project each row onto the direction derived from its key, independently of the rest of the batch."""
    dim = unit_vectors.shape[1]
    hashes = splitmix64_hash(
        splitmix64_hash(keys.astype(np.uint64))[:, None]
        + np.arange(-(-dim // 8), dtype=np.uint64)
    )
    return (unit_vectors * (hashes.view(np.int8)[:, :dim] + 0.5)).sum(
        axis=1
    ) / _BYTE_SPREAD
