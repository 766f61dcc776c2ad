"""Word shingles and their circulant MinHash signatures.

Implements Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation"
(2022). An initial permutation shuffles the shingles. A second one, circularly shifted by 1, 2, 3
and so on, replaces the independent per-coordinate permutations of classic MinHash.
"""

import hashlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from wardstar.llm.arrays import binomial_upper_bound, to_list_array, splitmix64_hash

SKETCH_TYPE = (
    "struct<n_shingles: long, digest: binary, bands: array<long>, marks: binary>"
)

_SHINGLE_BATCH_SIZE = 512

# Mask for the low bit of each two-bit fingerprint in a 64-bit word of `marks`.
_LOW_BITS = np.uint64(0x5555555555555555)


def _combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Combine equal-length columns of 64-bit values into one order-sensitive hash per row."""
    combined = splitmix64_hash(columns[0])
    for column in columns[1:]:
        combined = splitmix64_hash(combined + column)
    return combined


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash signatures of `bands` * `band_rows` coordinates over shingles of `shingle_words` words.

    With the defaults, two sets with Jaccard similarity 0.8 share no LSH band with probability 6 in 100,000.
    """

    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    universe: int = 2**20
    seed: int = 0

    @property
    def coordinates(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_rows

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial shingle permutation and the circulant permutation."""
        rng = np.random.default_rng(self.seed)
        return tuple(rng.permutation(self.universe).astype(np.int32) for _ in range(2))

    @cached_property
    def _shifts(self) -> np.ndarray:
        """Row i holds the permuted value of i under each shift. Rows are overlapping views and use no extra memory."""
        shifted = np.resize(self.permutations[1], self.universe + self.coordinates)
        return sliding_window_view(shifted[1:], self.coordinates)

    def shingles(self, text: str) -> np.ndarray:
        """Return a text's sorted, distinct 64-bit shingle hashes. A short, non-empty text yields one shingle.

        Words are split on ASCII whitespace, and only A to Z are lowercased.
        """
        words = text.encode().lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return word_hashes
        length = min(self.shingle_words, len(words))
        shingle_hashes = np.sort(
            _combine_hashes(
                [word_hashes[i : len(words) - length + 1 + i] for i in range(length)]
            )
        )
        return shingle_hashes[
            np.concatenate([[True], shingle_hashes[1:] != shingle_hashes[:-1]])
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature: the minimum permuted shingle value for each shift."""
        indices = self.permutations[0][shingles % self.universe]
        min_hashes = np.full(self.coordinates, self.universe, np.int32)
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                self._shifts[indices[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def sketch(self, texts: list[str]) -> pa.StructArray:
        """Return each text's shingle count, set digest, LSH band keys and two-bit fingerprint per coordinate."""
        shingle_sets = [self.shingles(text) for text in texts]
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        hashed = splitmix64_hash(
            signatures + np.arange(1, self.coordinates + 1, dtype=np.uint64) * 2**32
        )
        bands = _combine_hashes(
            [hashed[:, row :: self.band_rows] for row in range(self.band_rows)]
        )
        bits = np.stack([hashed & 1, hashed & 2], axis=2).reshape(len(texts), -1) > 0
        fingerprints = np.packbits(
            np.pad(bits, [(0, 0), (0, -bits.shape[1] % 64)]), axis=1
        )
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
            ),
            "bands": to_list_array(bands.view(np.int64)),
            "marks": pa.array(map(bytes, fingerprints)),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def packed_shingles(self, texts: list[str]) -> pa.Array:
        """Serialize each text's full shingle set, using eight bytes per shingle."""
        return pa.array([self.shingles(text).tobytes() for text in texts], pa.binary())

    def tolerated_marks(self, similarity: float, miss_rate: float = 1e-6) -> int:
        """Bound the fingerprint mismatches at the given Jaccard similarity, with failure probability `miss_rate`."""
        return binomial_upper_bound(
            self.coordinates, 0.75 * (1 - similarity), miss_rate
        )


def count_signature_mismatches(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Count the mismatched two-bit fingerprints for every pair of left and right sketches."""
    num_words = len(left[0]) // 8
    a, b = (
        np.frombuffer(b"".join(side), np.uint64).reshape(-1, num_words)
        for side in (left, right)
    )
    counts = np.zeros((len(a), len(b)), np.uint16)
    for word in range(num_words):
        diff_bits = a[:, word, None] ^ b[:, word]
        counts += np.bitwise_count((diff_bits | (diff_bits >> 1)) & _LOW_BITS)
    return counts
