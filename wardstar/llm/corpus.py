"""Jobs that apply the operators to the tables in a corpus directory, using production settings.

| Table           | Columns                             |
|-----------------|-------------------------------------|
| `documents`     | doc_id, text, lang, source, n_chars |
| `labels`        | doc_id, quality, toxic              |
| `embeddings`    | vec_id, embedding                   |
| `conversations` | conv_id, turn, role, text           |
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm import bpe
from wardstar.llm.arrays import use_small_batches
from wardstar.llm.chat import format_chats, extract_loss_text, parse_chat
from wardstar.llm.embedding_dedup import find_embedding_duplicates
from wardstar.llm.language import fit_language_model, identify_language
from wardstar.llm.maxscore import quantize, top_k_search
from wardstar.llm.minhash_dedup import find_minhash_duplicates
from wardstar.llm.mixing import plan_mix
from wardstar.llm.sharding import Shards, reshard
from wardstar.llm.signatures import CirculantMinHash
from wardstar.llm.token_counts import prefix_token_counts, total_tokens
from wardstar.llm.toxicity import ClassifierChain, category_probabilities, fit_chain
from wardstar.llm.vocabulary import (
    read_rank_file,
    read_tokenizer_json,
    get_tokenizer_path,
)
from wardstar.sources.tables import read_table, table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_JSON = "byte_bpe_50k.json"

# Documents with a predicted probability above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.5


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table and configure the session to use small Arrow batches."""
    use_small_batches(spark)
    return read_table(spark, folder, "documents")


def embedding_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Cluster near-duplicate embeddings and flag one to keep per cluster."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=threshold
    )


def document_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Cluster documents that share 80 percent of their shingles and flag one to keep per cluster."""
    docs_df = read_documents(spark, data_dir)
    return find_minhash_duplicates(docs_df, minhash=CirculantMinHash(shingle_words))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests for comparing tokenizer runs."""
    vocabulary = read_rank_file(get_tokenizer_path(RANK_FILE, tokenizer_dir))
    docs_df = read_documents(spark, data_dir)
    return docs_df.select("doc_id", bpe.encode("text", vocabulary).alias("ids")).select(
        "doc_id",
        F.array_size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.pack_ids("ids"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def token_lengths(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag those exceeding a context length of `limit` tokens."""
    vocabulary = read_tokenizer_json(get_tokenizer_path(TOKENIZER_JSON, tokenizer_dir))
    counts_df = read_documents(spark, data_dir).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        total_tokens(prefix_token_counts("text", vocabulary)).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text, with the spans used to compute the loss."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from each one.

    Digests cover whole conversations, so unlike `format_chats`, this collects all parts into one row.
    """
    parsed_df = format_chats(turns).withColumn("turns", parse_chat("text"))
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    part_loss_text = extract_loss_text("text", "loss_spans")
    part = F.struct(
        "part", F.array_join(lines, "").alias("lines"), part_loss_text.alias("loss")
    )
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.sum(F.array_size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    loss_text = F.array_join("parts.loss", "")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.lines", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the top `k` neighbors by inner product for each embedding whose id is divisible by `every`.

    Components are rounded down to multiples of 1/64, so that scores are exact integers.
    """
    embeddings_df = read_table(spark, data_dir, "embeddings").withColumn(
        "weights", quantize("embedding", 64)
    )
    return top_k_search(
        embeddings_df.filter(F.col("vec_id") % every == 0), embeddings_df, k
    )


def fit_toxicity_chain(spark: SparkSession, labelled_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the `labels` table: first `spam` (low quality), then `toxic`."""
    labels_df = read_table(spark, labelled_dir, "labels").withColumn(
        "spam", F.col("quality") == 0
    )
    return fit_chain(read_documents(spark, labelled_dir), labels_df, ["spam", "toxic"])


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document as toxic or not, and include the toxicity and spam probabilities."""
    probabilities = category_probabilities("text", fit_toxicity_chain(spark, data_dir))
    scored_df = read_documents(spark, data_dir).select(
        "doc_id", probabilities.alias("chances")
    )
    return scored_df.select(
        "doc_id",
        (F.col("chances.toxic") > TOXICITY_THRESHOLD).alias("toxic"),
        F.col("chances.toxic").alias("toxic_probability"),
        F.col("chances.spam").alias("spam_probability"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training to measure accuracy."""
    docs_df = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    prediction = identify_language(
        "text", fit_language_model(docs_df.filter(~is_held_out))
    )
    return docs_df.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.rejected",
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 16
) -> DataFrame:
    """Rebalance the document files into shards of equal byte size and return each document's location.

    Sharding is by size, not by key, so `grown_shard` (the shard at a higher shard count) is null.
    """
    size = _text_bytes() + 1
    input_shards = Shards.adopt(spark, table_path(data_dir, "documents"), count)
    resharded_df = reshard(input_shards, count, size, output_dir).rows()
    return resharded_df.select(
        "doc_id",
        size.alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def cyclic_source_weight() -> Column:
    """Return weights that cycle through 1, 2, 3 over the sources sorted by name."""
    return F.col("source_number") % 3 + 1


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with cyclic weights and return the number of words used from each document."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), cyclic_source_weight()
    ).usage()


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
