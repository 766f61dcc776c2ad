"""32-byte SimHash sketches for estimating the angle between vectors of any dimension.

Each bit records which side of a random hyperplane a vector lies on. Two vectors differ in that bit
with probability angle / pi (Charikar, "Similarity Estimation Techniques from Rounding
Algorithms", 2002).
"""

import math

import numpy as np
import pyarrow as pa

from wardstar.llm.arrays import binomial_upper_bound

_BITS = 256


def sign_sketches(unit_vectors: np.ndarray) -> pa.Array:
    """Compute the sign sketch of each row."""
    hyperplanes = np.random.default_rng(0).standard_normal(
        (unit_vectors.shape[1], _BITS)
    )
    return pa.array(
        map(bytes, np.packbits(unit_vectors @ hyperplanes > 0, axis=1)), pa.binary()
    )


def max_hamming_distance(min_cosine: float, miss_rate: float) -> int:
    """Bound the Hamming distance at similarity `min_cosine` or higher, with failure probability `miss_rate`."""
    return binomial_upper_bound(_BITS, math.acos(min_cosine) / math.pi, miss_rate)


def hamming_distances(sketches: list[bytes], left: slice, right: slice) -> np.ndarray:
    """Compute pairwise Hamming distances between the `left` and `right` slices of `sketches`."""
    words = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
    distances = np.zeros((len(words[left]), len(words[right])), np.uint16)
    for word in np.ascontiguousarray(words.T):
        distances += np.bitwise_count(word[left, None] ^ word[right])
    return distances
