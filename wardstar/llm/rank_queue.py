"""A bucket priority queue for small integer ranks, indexed by a hierarchical bitmap."""

from itertools import pairwise

import numpy as np

_WORD_BITS = 64


class RankQueue:
    """Positions bucketed by rank. Each bitmap bit marks a non-empty word or bucket in the level below.

    Finding the lowest non-empty bucket takes one find-first-set per level, regardless of queue size.
    """

    def __init__(self, num_ranks: int):
        self._ranks = num_ranks
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * -(-num_ranks // _WORD_BITS)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // _WORD_BITS))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank. Ranks beyond the last bucket are ignored."""
        order = np.flatnonzero(ranks < self._ranks)
        if not len(order):
            return
        order = order[np.argsort(ranks[order])]
        ranks, positions = ranks[order], positions[order]
        boundaries = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(ranks)]):
            self._bucket(int(ranks[start])).append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest non-empty bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] &= ~(1 << bit)
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _bucket(self, rank: int) -> list[np.ndarray]:
        if rank not in self._buckets:
            self._buckets[rank] = []
            index = rank
            for level in self._levels:
                index, bit = divmod(index, _WORD_BITS)
                level[index] |= 1 << bit
        return self._buckets[rank]
