"""Byte-level BPE encoding and decoding, as column functions that need no shuffle.

The distinct pre-tokens in a batch of texts are stored as a single linked list of bytes. A priority
queue buckets candidate positions by merge rank. The lowest-ranked bucket is merged in one step,
and the resulting pairs are enqueued. The queue uses lazy deletion: an entry whose pair has changed
is skipped when its bucket is popped. Pre-tokens are never rescanned, so a million bytes cost about
the same whether they form one pre-token or many.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.functions import ColumnOrName
from wardstar.llm.arrays import map_texts
from wardstar.llm.rank_queue import RankQueue
from wardstar.llm.splitting import pre_tokenize_batch
from wardstar.llm.vocabulary import MergeTable, Vocabulary


def encode(
    text: ColumnOrName, vocabulary: Vocabulary, *, verify: bool = False
) -> Column:
    """Encode text as token ids without truncation. Null or empty text returns an empty array.

    Among pairs of equal rank, the leftmost merges first. Special tokens are treated as plain text.
    Rows are encoded independently, so duplicates, extra columns and empty tables need no special
    handling. With `verify`, the job fails unless the ids decode back to the original text.
    """
    encoder = Encoder(vocabulary)
    tokens = pa.array(vocabulary.tokens, pa.binary())

    def encode_and_verify(texts: list[str]) -> pa.ListArray:
        ids = encoder.encode(texts)
        if _decode(tokens, ids) != pa.array(texts, pa.binary()):
            raise ValueError(
                "token ids don't decode to their text; the pattern must match every character"
            )
        return ids

    return map_texts(
        encode_and_verify if verify else encoder.encode, text, "array<int>"
    )


def decode(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes; return null if the array is null or contains a null or unknown id."""
    tokens = pa.array(vocabulary.tokens, pa.binary())

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(tokens, id_lists)

    return decode(ids)


def pack_ids(ids: ColumnOrName) -> Column:
    """Pack token ids as little-endian uint32 values; return null if the array is null or contains a null."""

    @F.arrow_udf("binary")
    def pack_ids(id_lists: pa.Array) -> pa.Array:
        rows = (
            row.values if row.is_valid and not row.values.null_count else None
            for row in id_lists
        )
        packed = (
            None if row is None else row.to_numpy().astype("<u4").tobytes()
            for row in rows
        )
        return pa.array(packed, pa.binary())

    return pack_ids(ids)


def _decode(tokens: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    in_vocabulary = pc.and_(
        pc.greater_equal(id_lists.values, 0), pc.less(id_lists.values, len(tokens))
    )
    token_bytes = tokens.take(pc.if_else(in_vocabulary, id_lists.values, None))
    return pc.binary_join(
        pa.ListArray.from_arrays(
            id_lists.offsets, token_bytes, mask=id_lists.is_null()
        ),
        b"",
    )


class Encoder:
    """Batch BPE encoder for a single vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._pattern = vocabulary.pattern
        self._table = MergeTable(vocabulary)
        self._whole_pieces = pa.array(
            vocabulary.tokens if vocabulary.whole_pieces else (), pa.binary()
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        pre_tokens = pre_tokenize_batch(self._pattern, texts)
        encoded = self._encode_pieces(pre_tokens.distinct).take(pre_tokens.numbers)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(pre_tokens.offsets), encoded.values
        )

    def _encode_pieces(self, pre_tokens: pa.Array) -> pa.ListArray:
        matched_ids = pc.index_in(pre_tokens, self._whole_pieces)
        # A pre-token that maps directly to a token id needs only a one-byte placeholder.
        segments = pc.if_else(matched_ids.is_valid(), b"?", pre_tokens)
        boundaries = np.r_[0, np.cumsum(pc.binary_length(segments).to_numpy() + 1)]
        is_token = np.ones(boundaries[-1] + 1, bool)
        is_token[boundaries] = False
        tokens = np.full(len(is_token), self._table.nothing, np.int32)
        tokens[is_token] = self._table.byte_ids[
            np.frombuffer(b"".join(np.asarray(segments)), np.uint8)
        ]
        tokens[boundaries[:-1][np.asarray(matched_ids.is_valid())] + 1] = (
            matched_ids.drop_null()
        )

        _LinkedTokens(self._table, tokens).merge_all()
        remaining = np.flatnonzero(tokens != self._table.nothing)
        return pa.ListArray.from_arrays(
            np.searchsorted(remaining, boundaries), tokens[remaining]
        )


class _LinkedTokens:
    """Doubly linked list of tokens. Sentinel nodes prevent merges across pre-token boundaries."""

    def __init__(self, table: MergeTable, tokens: np.ndarray):
        self.table, self.tokens = table, tokens
        positions = np.arange(len(tokens), dtype=np.int32)
        self.previous = positions - 1
        self.next = positions + 1
        # Rank of the pair starting at each position; queue entries with a different rank are stale.
        self.pair_ranks = table.ranks(tokens[:-1], tokens[1:])
        self.queue = RankQueue(table.nothing)
        self.queue.push(self.pair_ranks, positions[:-1])

    def merge_all(self) -> None:
        """Merge in place until no mergeable pair remains. A merged token takes its pair's left position."""
        while self.queue:
            rank, positions = self.queue.pop()
            positions = positions[self.pair_ranks[positions] == rank]
            if len(positions):
                self._merge(rank, np.sort(positions))

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        """Merge the pairs at `positions` in bulk, with the same result as merging left to right."""
        starts = self._without_overlaps(positions)
        ends = self.next[starts]
        left = self.previous[starts]
        right = self.next[ends]
        left_tokens = self.tokens[left]
        merged = np.full(len(starts), rank)
        adjacent = np.flatnonzero(left[1:] == ends[:-1])
        left[adjacent + 1], left_tokens[adjacent + 1] = starts[adjacent], rank
        left_ranks = self.table.ranks(left_tokens, merged)
        right_ranks = self.table.ranks(merged, self.tokens[right])

        # In an untrained vocabulary, a merge can create a lower-ranked pair that must be merged first.
        preempting = np.flatnonzero(np.minimum(left_ranks, right_ranks) < rank)
        if len(preempting):
            arrays = (starts, ends, left, right, left_ranks, right_ranks)
            starts, ends, left, right, left_ranks, right_ranks = (
                array[: preempting[0] + 1] for array in arrays
            )
            deferred = positions[positions > starts[-1]]
            self.queue.push(self.pair_ranks[deferred], deferred)

        self.tokens[starts] = rank
        self.tokens[ends] = self.pair_ranks[ends] = self.table.nothing
        self.next[starts], self.previous[right] = right, starts
        self.pair_ranks[starts] = right_ranks
        self.pair_ranks[left] = left_ranks
        self.queue.push(
            np.concatenate([left_ranks, right_ranks]), np.concatenate([left, starts])
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs, such as in "aaaaa"."""
        overlaps_next = self.next[positions[:-1]] == positions[1:]
        if not overlaps_next.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.r_[False, overlaps_next], 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]
