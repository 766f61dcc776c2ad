"""Compute the last BPE token and the token count of each pre-token prefix by dynamic programming.

Until a merge crosses its end boundary, a prefix is encoded independently of the bytes that follow.
A new byte is therefore adjacent, in turn, to each of the successively longer right children that
form the prefix's last token. It merges with the first one whose merge with it ranks before the merge
that consumes that child. The merged token repeats this with the shorter prefix before it. When no
merge applies, it is the new last token, and the count is that of the preceding prefix plus one.

This requires merges in training order, where a token ranks after its children (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

import math
from dataclasses import replace

import numpy as np

from wardstar.llm.vocabulary import BYTE_TOKENS, MergeTable, Vocabulary

# Below this many active pre-tokens, the scalar path is faster than the vectorized one. Results are identical.
_MIN_TOGETHER = 128


class PrefixTables:
    """Lookup tables of the tokens reachable by merging and the unique pair that produces each one."""

    def __init__(self, vocabulary: Vocabulary):
        self._merges: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        for pair, token in sorted(
            vocabulary.merges.items(), key=lambda merge: merge[1]
        ):
            if self._can_meet(*pair):
                self._merges[pair], self._parts[token] = token, pair
        self._table = MergeTable(replace(vocabulary, merges=self._merges))
        self._lengths = np.array([len(token) for token in vocabulary.tokens], np.int32)
        self._right_parts = np.zeros_like(self._lengths)
        self._right_parts[list(self._parts)] = [
            right for _, right in self._parts.values()
        ]

    def explains(self, vocabulary: Vocabulary) -> bool:
        """Return whether the vocabulary can only build tokens by merging tokens of lower rank."""
        if vocabulary.whole_pieces:
            return all(
                self._is_made(token_id)
                for token_id, token in enumerate(vocabulary.tokens)
                if token
            )
        return not any(self._can_meet(*pair) for pair in vocabulary.merges)

    def count(self, piece: bytes) -> int:
        """Count the tokens in a single pre-token."""
        counts: list[int] = []
        self._extend(piece, [], counts)
        return counts[-1]

    def count_prefixes(self, data: bytes, sizes: np.ndarray) -> np.ndarray:
        """Return the token count of the prefix ending at each byte of the concatenated pre-tokens.

        `sizes` gives their lengths, and all advance one byte per step. Adjacent pre-tokens share the
        computation for a common prefix, so sorted input is fastest.
        """
        last_tokens = self._table.byte_ids[np.frombuffer(data, np.uint8)]
        counts = np.ones_like(last_tokens)
        starts = np.cumsum(sizes) - sizes
        prefix_ids, prefix_length = last_tokens[starts].astype(np.int64), 1
        while np.count_nonzero(is_active := sizes > prefix_length) >= _MIN_TOGETHER:
            starts = starts[is_active]
            sizes = sizes[is_active]
            ends = starts + prefix_length
            is_new = (
                np.diff(
                    prefix_ids[is_active] * BYTE_TOKENS + last_tokens[ends], prepend=-1
                )
                != 0
            )
            prefix_ids = np.cumsum(is_new) - 1
            last_tokens[ends] = self._last_tokens(
                last_tokens, ends[is_new], prefix_length
            )[prefix_ids]
            prev_ends = ends - self._lengths[last_tokens[ends]]
            counts[ends] = np.where(prev_ends < starts, 1, counts[prev_ends] + 1)
            prefix_length += 1
        for start, end in zip(
            starts[is_active], (starts + sizes)[is_active], strict=True
        ):
            piece_tokens, piece_counts = (
                table[start : start + prefix_length].tolist()
                for table in (last_tokens, counts)
            )
            self._extend(data[start:end], piece_tokens, piece_counts)
            counts[start:end] = piece_counts
        return counts

    def _last_tokens(
        self, last_tokens: np.ndarray, ends: np.ndarray, prefix_length: int
    ) -> np.ndarray:
        """Return the last token at each of `ends`, given those of the preceding `prefix_length` bytes."""
        tokens = last_tokens[ends]
        active = np.arange(len(ends))
        while len(active):
            merged = self._first_joins(
                last_tokens[ends[active] - self._lengths[tokens[active]]],
                tokens[active],
            )
            changed = merged != tokens[active]
            tokens[active] = merged
            active = active[changed & (self._lengths[merged] <= prefix_length)]
        return tokens

    def _first_joins(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized version of `_first_join`."""
        merged = right.copy()
        active = np.arange(len(right))
        rank_limit = self._table.nothing
        while len(active):
            ranks = self._table.ranks(left, right)
            can_merge = ranks < rank_limit
            merged[active[can_merge]] = ranks[can_merge]
            can_descend = (left > right) & (left >= BYTE_TOKENS)
            active = active[can_descend]
            rank_limit = left[can_descend]
            right = right[can_descend]
            left = self._right_parts[rank_limit]
        return merged

    def _extend(self, piece: bytes, last_tokens: list[int], counts: list[int]) -> None:
        """Extend `last_tokens` and `counts` in place to cover every prefix of one pre-token."""
        for end in range(len(last_tokens), len(piece)):
            token = self._table.byte_ids.item(piece[end])
            prev_end = end - 1
            while (
                prev_end >= 0
                and (merged := self._first_join(last_tokens[prev_end], token)) != token
            ):
                token = merged
                prev_end = end - self._lengths.item(merged)
            last_tokens.append(token)
            counts.append(counts[prev_end] + 1 if prev_end >= 0 else 1)

    def _first_join(self, left: int, right: int) -> int:
        """Return the earliest merge of `right` with a suffix of `left`, or `right` if no merge applies."""
        merged, rank_limit = right, math.inf
        while True:
            if self._merges.get((left, right), math.inf) < rank_limit:
                merged = self._merges[left, right]
            # Any shorter suffix was consumed by a merge before `right` was created.
            if left <= right or left < BYTE_TOKENS:
                return merged
            rank_limit, left = left, self._parts[left][1]

    def _is_made(self, token: int) -> bool:
        return token < BYTE_TOKENS or token in self._parts

    def _can_meet(self, left: int, right: int) -> bool:
        return (
            self._is_made(left)
            and self._is_made(right)
            and self._stay_apart(left, right)
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo the merges at the boundary, latest first, and check that no merge across it takes priority."""
        rank_limit = math.inf
        while self._merges.get((left, right), math.inf) >= rank_limit:
            if max(left, right) < BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False
