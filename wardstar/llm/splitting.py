"""Pre-tokenization: split texts into the pre-tokens that a byte-level tokenizer encodes independently.

With the standard pattern, a boundary depends only on a character and its close neighbors. All
boundaries in a batch are therefore found with vectorized operations, without creating a Python
object per pre-token. Any other pattern falls back to regex matching.
"""

import re
import sys
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

# The standard pre-tokenization pattern of byte-level tokenizers.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16, the last version that the tokenizer libraries' tables cover.
_NEWER_CHARACTERS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee"
    "\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f"
    "\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6"
    "\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2"
    "\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)

# Check one wide range first, since it rejects most characters much faster than the full list.
_NEWER_CHARACTER = re.compile(
    f"[{_NEWER_CHARACTERS[0]}-{_NEWER_CHARACTERS[-1]}](?<=[{_NEWER_CHARACTERS}])"
)

_SYMBOL, _LETTER, _NUMBER, _BLANK = range(4)

# Contraction suffixes that the pattern matches together with a leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PreTokenBatch(NamedTuple):
    """Dictionary-encoded pre-tokens. Text i's indices into `distinct` are `numbers[offsets[i] : offsets[i + 1]]`."""

    distinct: pa.BinaryArray
    numbers: np.ndarray
    offsets: np.ndarray


def pre_tokenize_batch(pattern: str, texts: Sequence[str]) -> PreTokenBatch:
    """Pre-tokenize a batch of texts and dictionary-encode the result."""
    by_text = (
        _split_by_character_class(texts)
        if pattern == BYTE_LEVEL_PATTERN
        else _split_by_regex(pattern, texts)
    )
    encoded = by_text.values.dictionary_encode()
    return PreTokenBatch(
        encoded.dictionary, encoded.indices.to_numpy(), by_text.offsets.to_numpy()
    )


def pre_tokenize(pattern: "regex.Pattern[str]", text: str) -> list[str]:
    """Return the pattern's matches, treating newer Unicode characters as symbols like the tokenizer libraries do."""
    masked, masked_count = _NEWER_CHARACTER.subn("\N{REPLACEMENT CHARACTER}", text)
    if not masked_count:
        return pattern.findall(text, concurrent=False)
    return [
        text[match.start() : match.end()]
        for match in pattern.finditer(masked, concurrent=False)
    ]


def is_utf8_start_byte(encoded: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return encoded & 0xC0 != 0x80


def _split_by_regex(pattern: str, texts: Sequence[str]) -> pa.ListArray:
    compiled = regex.compile(pattern)
    return pa.array(
        [pre_tokenize(compiled, text) for text in texts], pa.list_(pa.binary())
    )


def _split_by_character_class(texts: Sequence[str]) -> pa.ListArray:
    # Append a sentinel character to mark the end of the last text.
    joined = "".join([*texts, "\n"])
    text_starts = np.cumsum([0, *map(len, texts)])
    boundaries = _pre_token_boundaries(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_starts
    )

    encoded = joined.encode()
    byte_boundaries = is_utf8_start_byte(np.frombuffer(encoded, np.uint8))
    byte_boundaries[byte_boundaries.copy()] = boundaries
    offsets = np.flatnonzero(byte_boundaries).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(encoded)]
    pre_tokens = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.searchsorted(np.flatnonzero(boundaries), text_starts), pre_tokens
    )


def _pre_token_boundaries(
    code_points: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a pre-token."""
    classes = _character_classes()[code_points]
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[text_starts] = True
    boundaries = is_text_start.copy()
    boundaries[1:] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    # Split before the last character of a whitespace run, unless the run ends the text.
    boundaries[:-1] |= (
        (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_text_start[1:]
    )

    apostrophes = np.flatnonzero(boundaries & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        boundaries[matches + 1], boundaries[matches + 1 + len(suffix)] = False, True
    return boundaries


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.full(len(code_points), _SYMBOL, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _BLANK: r"\s+",
    }.items():
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    for match in re.finditer(f"[{_NEWER_CHARACTERS}]+", characters):
        classes[match.start() : match.end()] = _SYMBOL
    return classes
