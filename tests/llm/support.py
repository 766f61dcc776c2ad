"""Synthetic corpus generators and reference implementations of the operators."""

import random
import re
from collections.abc import Hashable, Iterable
from functools import cache
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df
from wardstar.llm.corpus import RANK_FILE
from wardstar.llm.splitting import BYTE_LEVEL_PATTERN
from wardstar.llm.vocabulary import read_rank_file, get_tokenizer_path
from wardstar.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """
    id row key group vector size weight fold labels block shard slot part offset index file first_slot target
    version run draw epoch start length kept component_id root rank score found chances ids count _draw _size
""".split()

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku na no mi ta ro se wa".split(),
    "br": "brum stel dorf gant plik schw erz ung".split(),
    "ol": "olé ía lue ção ve do pé li qui".split(),
}


def random_text(rng: random.Random, n_words: int, lang: str = "ka") -> str:
    """Generate `n_words` random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus a non-orderable map column."""
    conflicting_columns = {name: F.lit("clutter") for name in INTERNAL_COLUMN_NAMES}
    return df.withColumns(
        {**conflicting_columns, "tags": F.create_map(F.lit("made"), F.lit("up"))}
    )


def write_corpus(
    spark: SparkSession, output_dir: Path, **tables: Iterable[tuple]
) -> str:
    """Write each corpus table to one Parquet file, with conflicting columns added. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        df = with_conflicting_columns(create_df(spark, schema, tables.get(name, ())))
        pq.write_table(df.toArrow(), table_path(str(output_dir), name))
    return str(output_dir)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots, edges = {node: node for node in nodes}, list(edges)
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_duplicates(
    texts: dict[int, str | None], shingle_size: int
) -> list[dict]:
    """Cluster near-duplicates by the exact Jaccard similarity of every pair of shingle sets."""
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = split_words(
            re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        )
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }

    def is_similar(a: set, b: set) -> bool:
        n_shared = len(a & b)
        return n_shared > 0 and 100 * n_shared >= 80 * (len(a) + len(b) - n_shared)

    roots = connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [
        {
            "doc_id": key,
            "n_shingles": len(shingles),
            "component_id": roots[key],
            "kept": roots[key] == key,
        }
        for key, shingles in shingle_sets.items()
    ]


@cache
def library_encoding(name: str = RANK_FILE) -> tiktoken.Encoding:
    """Build the reference tiktoken encoder for a rank file."""
    ranks = {
        token: rank
        for rank, token in enumerate(read_rank_file(get_tokenizer_path(name)).tokens)
    }
    return tiktoken.Encoding(
        name, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
