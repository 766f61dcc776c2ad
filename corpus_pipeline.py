"""Pipeline that converts a directory of raw documents into a tokenized training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR RESULT_DIR

Each stage's output is materialized to Parquet, so losing an executor recomputes at most one
stage. The models are trained on the `documents` and `labels` tables in the input directory.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm import bpe
from wardstar.llm.arrays import use_small_batches
from wardstar.llm.corpus import (
    RANK_FILE,
    TOXICITY_THRESHOLD,
    cyclic_source_weight,
    read_documents,
    fit_toxicity_chain,
)
from wardstar.llm.language import fit_language_model, identify_language
from wardstar.llm.minhash_dedup import deduplicate_documents, find_minhash_duplicates
from wardstar.llm.mixing import plan_mix
from wardstar.llm.toxicity import category_probabilities
from wardstar.llm.vocabulary import read_rank_file, get_tokenizer_path
from wardstar.session import build_session
from wardstar.sources.scratch import materialize, temporary_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language labeled in the corpus.

    Each row is classified independently on its full text. Remaining rows are unchanged, including duplicates.
    """
    model = fit_language_model(read_documents(spark, sf_dir))
    return docs.filter(~identify_language("text", model)["rejected"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not.

    Null and empty texts are kept, and nothing is dropped if there are no training labels.
    Each row is classified independently on its full text. Remaining rows are unchanged, including duplicates.
    """
    return docs.filter(
        category_probabilities("text", fit_toxicity_chain(spark, sf_dir))["toxic"]
        <= TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id, unchanged, from each cluster of near-duplicates.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8. Texts
    without words never match. Rows with a null id are dropped, and one row is kept per duplicate id.
    """
    return deduplicate_documents(docs, find_minhash_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source, including null, has its weighted share of the words.

    A document appears up to three times and keeps its id and other columns. If only some of its
    blocks are sampled, its text is reduced to those blocks. Rows with a null id or no words are
    dropped, and duplicate ids count once.
    """
    return (
        plan_mix(docs, cyclic_source_weight())
        .documents()
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `token_ids`, failing if they don't decode back to the full text.

    A null text produces an empty array. `doc_id`, `lang` and `source` are passed through unchanged.
    """
    vocabulary = read_rank_file(get_tokenizer_path(RANK_FILE))
    use_small_batches(spark)
    token_ids = bpe.encode("text", vocabulary, verify=True).alias("token_ids")
    encoded_df = docs.select("doc_id", "lang", "source", token_ids)
    return encoded_df.withColumn("n_tokens", F.array_size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Empty input produces empty output at every stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    data_dir, result_dir = sys.argv[1:]
    session = build_session()
    with temporary_scratch(session):
        run(session, data_dir).write.parquet(result_dir)
