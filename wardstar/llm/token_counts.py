"""Exact token counts for every prefix of a text, computed by dynamic programming.

`PrefixTables` provides the prefix counts of each distinct pre-token in a batch. A text's counts are
their cumulative sum, corrected where a prefix pre-tokenizes differently from the full text.

Counts are not monotonic: a longer prefix may have fewer tokens than a shorter one. Neither truncating
the token ids nor a binary search reliably finds the longest prefix within a budget; the stored counts do.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.errors import ConfigError
from wardstar.functions import ColumnOrName, as_column
from wardstar.llm.arrays import to_list_array, map_texts
from wardstar.llm.prefix_tables import PrefixTables
from wardstar.llm.splitting import (
    BYTE_LEVEL_PATTERN,
    is_utf8_start_byte,
    pre_tokenize,
    pre_tokenize_batch,
)
from wardstar.llm.vocabulary import Vocabulary

# The only pre-tokens with a prefix that the pattern splits in two.
_LONG_CONTRACTIONS = pa.array([b"'re", b"'ve", b"'ll"])


def prefix_token_counts(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Return an array whose element i is the token count of the first i characters, tokenized on their own.

    Special tokens count as one token each. A null or empty text yields [0], and long texts are not
    truncated. Rows are processed independently, so duplicate rows, extra columns and empty tables
    need no special handling. Persist the column to use the functions below without a tokenizer.
    """
    return map_texts(
        build_prefix_counter(vocabulary).count_prefixes, text, "array<int>"
    )


def total_tokens(counts: ColumnOrName) -> Column:
    """Return the token count of the full text."""
    return F.element_at(counts, -1).cast("long")


def tokens_in_prefix(counts: ColumnOrName, max_chars: Column | int) -> Column:
    """Return the token count of the text truncated to at most `max_chars` characters."""
    return F.get(
        counts, F.least(F.lit(max_chars), F.array_size(counts) - 1).cast("int")
    ).cast("long")


def max_prefix_length(counts: ColumnOrName, max_tokens: Column | int) -> Column:
    """Return the length of the longest prefix within `max_tokens`, or null if the limit is null or negative."""
    return F.array_max(
        F.transform(counts, lambda count, length: F.when(count <= max_tokens, length))
    )


def truncate(
    text: ColumnOrName, counts: ColumnOrName, max_tokens: Column | int
) -> Column:
    """Truncate the text to its longest prefix with at most `max_tokens` tokens."""
    return as_column(text).substr(F.lit(1), max_prefix_length(counts, max_tokens))


def build_prefix_counter(vocabulary: Vocabulary) -> "PrefixCounter":
    """Build a prefix counter, raising `ConfigError` if the vocabulary doesn't support exact counts."""
    tables = PrefixTables(vocabulary)
    if vocabulary.pattern != BYTE_LEVEL_PATTERN or not tables.explains(vocabulary):
        raise ConfigError(
            "prefix counts need the byte-level pattern and merges in the order of training"
        )
    return PrefixCounter(tables, vocabulary.specials)


class PrefixCounter:
    """Computes prefix token counts for full texts, treating each of the `specials` as one token."""

    def __init__(self, tables: PrefixTables, specials: Iterable[str]):
        self._tables = tables
        longest_first = sorted(specials, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._pattern = regex.compile(BYTE_LEVEL_PATTERN)
        self._blanks = regex.compile(r"\s\s+")

    def count_prefixes(self, texts: list[str]) -> pa.ListArray:
        """Return each text's token counts for every prefix length, starting at 0 characters."""
        # Each text's parts alternate between ordinary segments and special tokens.
        split_texts = [self._specials.split(text) for text in texts]
        batch = pre_tokenize_batch(
            BYTE_LEVEL_PATTERN, [part for parts in split_texts for part in parts[::2]]
        )
        order = pc.sort_indices(batch.distinct).to_numpy()
        deltas = self._count_steps(batch.distinct.take(order))
        inverse_order = np.argsort(order)
        segments = (
            deltas.take(inverse_order[batch.numbers[start:end]])
            for start, end in pairwise(batch.offsets)
        )
        return to_list_array(
            [self._count_text(parts, segments) for parts in split_texts]
        )

    def _count_steps(self, pre_tokens: pa.BinaryArray) -> pa.ListArray:
        """Return the change in token count at each character of the pre-tokens, which must be sorted."""
        joined = b"".join(np.asarray(pre_tokens))
        sizes = pc.binary_length(pre_tokens).to_numpy()
        by_byte = self._tables.count_prefixes(joined, sizes)
        starts = np.r_[0, np.cumsum(sizes)]
        by_byte[
            starts[np.flatnonzero(pc.is_in(pre_tokens, _LONG_CONTRACTIONS))] + 1
        ] = 2

        char_ends = np.flatnonzero(
            is_utf8_start_byte(np.frombuffer(joined + b" ", np.uint8)[1:])
        )
        offsets = np.searchsorted(char_ends, starts)
        by_character = by_byte[char_ends]
        deltas = np.diff(by_character, prepend=np.int32(0))
        deltas[offsets[:-1]] = by_character[offsets[:-1]]
        return pa.ListArray.from_arrays(offsets, deltas)

    def _count_text(
        self, parts: list[str], segment_deltas: Iterator[pa.ListArray]
    ) -> np.ndarray:
        """Accumulate the deltas, correcting prefixes whose tail pre-tokenizes differently from the full text."""
        chunks, base_count = [], 0
        for text, special in list(pairwise([*parts, ""]))[::2]:
            deltas = next(segment_deltas)
            cumulative = base_count + np.cumulative_sum(
                deltas.values.to_numpy(), dtype=np.int32, include_initial=True
            )
            counts = cumulative.copy()
            # The last character of a whitespace run is split off only if more text follows.
            for match in self._blanks.finditer(text, concurrent=False):
                counts[match.end()] = cumulative[match.start()] + self._count_tail(
                    match[0]
                )
            chunks.append(counts)
            if special:
                # A partial special token is ordinary text and may merge with the preceding pre-tokens.
                start = deltas.offsets[max(len(deltas) - 2, 0)].as_py()
                tail_counts = [
                    self._count_tail(text[start:] + special[:length])
                    for length in range(1, len(special))
                ]
                chunks.append(cumulative[start] + np.array(tail_counts, np.int32))
                base_count = cumulative[-1] + 1
        return np.concatenate(chunks)

    def _count_tail(self, tail: str) -> int:
        return sum(
            self._tables.count(pre_token.encode())
            for pre_token in pre_tokenize(self._pattern, tail)
        )
