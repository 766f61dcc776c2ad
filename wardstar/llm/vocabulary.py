"""Byte-level BPE vocabularies, read from rank files and tokenizer files."""

import base64
import json
import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np

from wardstar.errors import ConfigError, MissingInputError
from wardstar.llm.splitting import BYTE_LEVEL_PATTERN

BYTE_TOKENS = 256

# The vocabulary is serialized with every task, so its size is capped.
MAX_TOKENS = 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. `tokens` holds the bytes by id; `merges` maps id pairs to the merged id, which is also the rank.

    With `whole_pieces`, a pre-token found in the vocabulary becomes a single token and skips merging.
    """

    tokens: tuple[bytes, ...]
    merges: Mapping[tuple[int, int], int]
    pattern: str = BYTE_LEVEL_PATTERN
    specials: tuple[str, ...] = ()
    whole_pieces: bool = False


class MergeTable:
    """A vocabulary's merges, stored as sorted arrays for vectorized lookup."""

    def __init__(self, vocabulary: Vocabulary):
        # Sentinel, one past the last id: marks a position with no token or a pair with no merge.
        self.nothing = len(vocabulary.tokens)
        self.byte_ids = np.argsort(
            [token[0] for token in vocabulary.tokens[:BYTE_TOKENS]]
        ).astype(np.int32)
        merges = {**vocabulary.merges, (self.nothing, self.nothing): self.nothing}
        keys = self._keys(*np.array(list(merges)).T)
        order = np.argsort(keys)
        self._pairs = keys[order]
        self._ranks = np.array(list(merges.values()), np.int32)[order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the `nothing` sentinel if it has no merge."""
        keys = self._keys(left, right)
        indices = self._pairs.searchsorted(keys)
        return np.where(
            self._pairs[indices] == keys, self._ranks[indices], self.nothing
        )

    def _keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.nothing + 1) + right


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigError(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, filename)


def build_vocabulary_from_ranks(
    ranks: Mapping[bytes, int], pattern: str = BYTE_LEVEL_PATTERN
) -> Vocabulary:
    """Build a vocabulary in which two tokens merge whenever their concatenation has a rank."""
    merges = {
        (ranks[token[:split]], ranks[token[split:]]): rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }
    return Vocabulary(_order_tokens_by_id(ranks), merges, pattern, whole_pieces=True)


@cache
def read_rank_file(path: str, pattern: str = BYTE_LEVEL_PATTERN) -> Vocabulary:
    """Read a tiktoken rank file, which has one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, _read_bytes(path).strip().splitlines())
    return build_vocabulary_from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


@cache
def read_tokenizer_json(path: str) -> Vocabulary:
    """Read a plain byte-level BPE tokenizer in the Hugging Face `tokenizers` JSON format."""
    spec = json.loads(_read_bytes(path))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ConfigError(f"not a plain byte-level BPE tokenizer: {path}")

    ids = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = {(ids[left], ids[right]): ids[left + right] for left, right in pairs}
    if list(merges.values()) != sorted(merges.values()):
        raise ConfigError(f"the ids don't follow the order of the merges: {path}")
    decoder = _build_byte_decoder()
    tokens = _order_tokens_by_id(
        {token.translate(decoder).encode("latin-1"): id_ for token, id_ in ids.items()}
    )
    specials = tuple(token["content"] for token in added_tokens)
    return Vocabulary(
        tokens,
        merges,
        specials=specials,
        whole_pieces=model.get("ignore_merges", False),
    )


def _read_bytes(path: str) -> bytes:
    if not Path(path).is_file():
        raise MissingInputError(f"input not found: {path}")
    return Path(path).read_bytes()


def _order_tokens_by_id(ids: Mapping[bytes, int]) -> tuple[bytes, ...]:
    tokens = tuple(sorted(ids, key=ids.get))
    if len(tokens) > MAX_TOKENS or sorted(ids.values()) != list(range(len(tokens))):
        raise ConfigError(
            f"a vocabulary needs gapless ids from 0, and at most {MAX_TOKENS} of them"
        )
    if [len(token) for token in tokens[:BYTE_TOKENS]] != [1] * BYTE_TOKENS:
        raise ConfigError(
            "a byte-level vocabulary must begin with the 256 single bytes"
        )
    return tokens


def _build_byte_decoder() -> dict[int, int]:
    """Map code points from U+0100 onward back to the space and non-printable bytes they encode in tokenizer files."""
    escaped_bytes = [
        byte
        for byte in range(BYTE_TOKENS)
        if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, start=0x100))
