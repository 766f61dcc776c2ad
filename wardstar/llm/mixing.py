"""Mix sources to target weights by sampling fixed-length blocks of words.

1. Each source's documents are concatenated in a pseudorandom order and split into blocks.
2. Every slot of an output shard samples a source, so a shard's counts per source are multinomial.
   Each source is capped at its quota, and any shortfall is distributed round-robin over the shards.
3. A source's k-th draw selects the block at a pseudorandom permutation of k. Each epoch has its own
   permutation, so blocks are sampled without replacement within an epoch.
4. The draws are joined to the blocks on source and block index.

Planning uses only ids and sizes; texts are shuffled only to build the output. All steps use built-in
column expressions and hash-based sampling, so results are deterministic across reruns and task retries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.errors import ConfigError
from wardstar.functions import ColumnOrName, as_column
from wardstar.llm.rows import deduplicate_by_key, pack_rows
from wardstar.operators.relational import join_null_safe, latest_per_key
from wardstar.operators.skew import max_group_rows
from wardstar.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_WORD = r"[^\x20\x09-\x0D]+"
_WHITESPACE = r"[\x20\x09-\x0D]*"

_SHUFFLE_ROUNDS = 48

# Number of bins for the range join that maps each slot's random ticket to a source.
_TICKET_CELLS = 4_096


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def permute_index(
    index: ColumnOrName, count: ColumnOrName, key: ColumnOrName
) -> Column:
    """Permute an index in [0, `count`) using the swap-or-not shuffle of Hoang, Morris and Rogaway (2012)."""

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), count) - position, count)
        return F.when(
            F.xxhash64(key, step, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)),
        as_column(index).cast("long"),
        swap_or_not,
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing `docs`.

    `sources` holds each `source` with its `source_size` and `target`. Each row of `spans` maps `length`
    words of document `id`, beginning at `start`, to a `position` in an output `shard` and `slot`.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each `doc_id` with its `size`, its source's `source_size` and `target`, and the words `taken`."""
        sampled_counts = self.spans.groupBy("id").agg(F.sum("length").alias("taken"))
        return self.sizes.join(sampled_counts, "id", "left").select(
            F.col("id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        )

    def blocks(self) -> DataFrame:
        """Return the `words` and `source` of each `shard` and `slot`. Only an epoch's last block can be partial."""
        spans = self.spans.groupBy("id").agg(
            F.collect_list(
                F.struct("shard", "slot", "position", "start", "length")
            ).alias("spans")
        )
        df = self._with_rows(spans).withColumn(
            "words", F.regexp_extract_all("row.text", F.lit(_WORD), 0)
        )
        span_words = F.transform(
            "spans", lambda span: span.withField("words", _slice_span("words", span))
        )
        grouped = df.select("row.source", F.inline(span_words)).groupBy(
            "shard", "slot", "source"
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("position", "words")))
        return grouped.agg(F.flatten(sorted_spans["words"]).alias("words"))

    def documents(self) -> DataFrame:
        """Return the mix with the columns of `docs`, one row per sampled document and epoch.

        Fully sampled documents are unchanged. If the final, partial epoch samples only some of a
        document's blocks, its text is the concatenation of those passages.
        """
        passages = F.sort_array(F.collect_list(F.struct("start", "length"))).alias(
            "passages"
        )
        is_complete = (F.sum("length") == F.max("size")).alias("whole")
        df = self._with_rows(
            self.spans.groupBy("id", "epoch").agg(passages, is_complete), "epoch"
        )
        words = F.when(
            ~F.col("whole"),
            F.regexp_extract_all("row.text", F.lit(_WORD + _WHITESPACE), 0),
        )
        excerpt = F.array_join(
            F.flatten(F.transform("passages", lambda span: _slice_span("words", span))),
            "",
        )
        text = F.when(F.isnull("words"), F.col("row.text")).otherwise(excerpt)
        output_row = F.col("row").withField("text", text)
        return (
            df.withColumn("words", words)
            .select(output_row.alias("row"))
            .select("row.*")
        )

    def _with_rows(self, selected: DataFrame, *key: str) -> DataFrame:
        joined = pack_rows(self.docs, id="doc_id", version=_content_hash()).join(
            selected, "id"
        )
        return deduplicate_by_key(joined, ["id", *key], "version")


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1_024,
    shard_blocks: int = 4_096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `docs` (`doc_id`, `text`, `source`) with `share` times their total word count.

    `weight` is evaluated per source and can reference `source`, `source_size` and `source_number`, a
    zero-based index in code point order with null last. Targets are proportional to the weights and
    capped at `max_epochs` times the source size; any excess is redistributed by weight. Sources without
    a positive weight are not sampled. Each source contributes exactly its target, rounded to whole words.

    Null is treated as a separate source. Texts without words have size 0 and are never sampled; long
    texts span multiple blocks. Rows with a null id are dropped, and the rest are deduplicated by id
    using a hash as the tiebreaker. Other columns are preserved. Empty input produces an empty mix.
    """
    if share < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ConfigError(
            "share must not be negative, and epochs, blocks and shards not empty"
        )
    doc_stats = docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").alias("id"),
        _content_hash().alias("version"),
        "source",
        word_count("text").alias("size"),
    )
    sizes, row_count = materialize_with_count(
        latest_per_key(doc_stats, ["id"], ["version"]).drop("version")
    )

    # Partition by the top bits of each document's hash so even the largest source splits into task-sized runs.
    shuffled = sizes.withColumn("draw", F.xxhash64(F.lit(seed), "id"))
    run_bits = _partition_count(docs.sparkSession, row_count).bit_length()
    shuffled = shuffled.withColumn("run", F.shiftright("draw", 64 - run_bits))
    runs = materialize(_partition_offsets(shuffled, "source", "size"))
    totals = runs.groupBy("source").agg(F.sum("run_total").alias("source_size"))
    sources, metrics = materialize_with_metrics(
        _with_quotas(_with_targets(totals, weight, share, max_epochs), block_words),
        slots=F.sum("quota"),
    )
    runs = join_null_safe(runs, sources, ["source"])
    doc_offsets = materialize(
        _with_offsets(shuffled, runs, "source", ["draw", "id"], "size")
    )

    draws = _draw_sources(sources, metrics["slots"] or 0, shard_blocks, seed)
    spans = _join_blocks(
        materialize(_choose_blocks(draws, block_words, seed)), doc_offsets, block_words
    )
    return MixPlan(
        docs, doc_offsets, sources.select("source", "source_size", "target"), spans
    )


def _content_hash() -> Column:
    return F.xxhash64("text", F.isnull("text"), "source")


def _slice_span(words: ColumnOrName, span: Column) -> Column:
    return F.slice(words, (span["start"] + 1).cast("int"), span["length"].cast("int"))


def _integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for any long, or null if the divisor is 0."""
    return F.call_function("div", as_column(dividend), F.nullifzero(F.lit(divisor)))


def _explode_range(start: Column, end: Column) -> Column:
    """Generate one row per integer from `start` (inclusive) to `end` (exclusive)."""
    return F.explode(F.when(start < end, F.sequence(start, end - 1)))


def _partition_count(spark: SparkSession, row_count: int) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        row_count // max_group_rows(spark),
    )


def _partition_offsets(df: DataFrame, group_key: str, value_column: str) -> DataFrame:
    """Compute `run_total` and `run_offset`, the sum of preceding runs, for each `run` of a group."""
    totals = df.groupBy(group_key, "run").agg(F.sum(value_column).alias("run_total"))
    cumulative_sum = F.sum("run_total").over(
        Window.partitionBy(group_key).orderBy("run")
    )
    return totals.withColumn("run_offset", cumulative_sum - F.col("run_total"))


def _with_offsets(
    df: DataFrame,
    runs: DataFrame,
    group_key: str,
    order_by: list[str],
    value_column: str,
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum per group, without shuffling a whole group to one task."""
    cumulative_sum = F.sum(value_column).over(
        Window.partitionBy(group_key, "run").orderBy(*order_by)
    )
    offset = F.col("run_offset") + cumulative_sum - F.col(value_column)
    joined = join_null_safe(df, runs, [group_key, "run"]).withColumn("offset", offset)
    return joined.drop("run", "run_total", "run_offset")


def _with_targets(
    sources: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weighted water-filling, subject to each source's cap.

    If the k sources with the lowest cap-to-weight ratios are saturated, the rest split the remainder at one
    level per unit of weight. The true level is the maximum over k. The windows process one row per source.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    numbered = sources.withColumn("source_number", F.row_number().over(by_name) - 1)
    weighted = numbered.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    cap = F.col("source_size") * max_epochs
    cap_ratio = F.try_divide(cap, "weight")
    by_cap = Window.orderBy(cap_ratio.asc_nulls_last(), "source_number")
    full_window = by_cap.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = F.sum("source_size").over(full_window) * share - (
        F.sum(cap).over(by_cap) - cap
    )
    remaining_weight = F.sum("weight").over(
        Window.orderBy(cap_ratio.desc_nulls_first(), F.desc("source_number"))
    )
    levels = weighted.withColumn(
        "level", F.when(F.col("weight") > 0, remaining_budget / remaining_weight)
    )
    target = F.least(
        cap, F.coalesce(F.max("level").over(full_window), F.lit(0.0)) * F.col("weight")
    )
    return levels.select(
        "source", "source_number", "source_size", target.alias("target")
    )


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add `wanted` (words), `per_epoch` (blocks), `quota` (draws) and `first_ticket` (start of the ticket range)."""
    size = F.col("source_size")
    target_words = F.round("target").cast("long")
    per_epoch = _integer_divide(size + block_words - 1, block_words)
    partial_epoch = _integer_divide(
        F.try_mod(target_words, size) + block_words - 1, block_words
    )
    quota = F.coalesce(
        _integer_divide(target_words, size) * per_epoch + partial_epoch, F.lit(0)
    )
    quotas = sources.withColumns(
        {"wanted": target_words, "per_epoch": per_epoch, "quota": quota}
    )
    cumulative_quota = F.sum("quota").over(Window.orderBy("source_number"))
    return quotas.withColumn("first_ticket", cumulative_quota - F.col("quota"))


def _draw_sources(
    sources: DataFrame, num_slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return one row per draw of each source, with its index `turn` in [0, quota) and its `shard`."""
    spark = sources.sparkSession
    num_shards = max(-(-num_slots // shard_blocks), 1)
    bin_width = num_slots // _TICKET_CELLS + 1
    ticket = F.pmod(
        F.xxhash64(F.lit(seed), F.lit("slot"), "id"), F.lit(max(num_slots, 1))
    )
    tickets = spark.range(num_slots).select(
        _integer_divide("id", shard_blocks).alias("shard"), ticket.alias("ticket")
    )
    first = F.col("first_ticket")
    last = F.col("first_ticket") + F.col("quota") - 1
    bins = sources.withColumn(
        "cell",
        _explode_range(
            _integer_divide(first, bin_width), _integer_divide(last, bin_width) + 1
        ),
    )
    candidates = tickets.withColumn("cell", _integer_divide("ticket", bin_width)).join(
        bins, "cell"
    )
    counts = (
        candidates.filter(F.col("ticket").between(first, last))
        .groupBy("source_number", "shard")
        .count()
    )

    counts = materialize(
        counts.withColumn(
            "run",
            _integer_divide(
                "shard", num_shards // _partition_count(spark, num_shards) + 1
            ),
        )
    )
    runs = _partition_offsets(counts, "source_number", "count").join(
        sources, "source_number"
    )
    end = F.least(F.col("offset") + F.col("count"), "quota")
    sampled = _with_offsets(counts, runs, "source_number", ["shard"], "count").select(
        *sources.columns, _explode_range(F.col("offset"), end).alias("turn"), "shard"
    )
    totals = counts.groupBy("source_number").agg(F.sum("count").alias("drawn"))
    shortfall = sources.join(totals, "source_number", "left").select(
        *sources.columns,
        _explode_range(F.coalesce("drawn", F.lit(0)), F.col("quota")).alias("turn"),
    )
    return sampled.unionByName(
        shortfall.withColumn("shard", (first + F.col("turn")) % num_shards)
    )


def _choose_blocks(draws: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign each draw a `slot`, `epoch` and `block`, plus its source's remaining word budget as `due`."""
    epoch = _integer_divide("turn", F.col("per_epoch"))
    position = F.col("turn") % F.col("per_epoch")
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("key", "turn"), "source_number", "turn"
    )
    keyed = draws.withColumns(
        {
            "key": F.xxhash64(F.lit(seed), "source_number", epoch),
            "full": _integer_divide("source_size", block_words),
        }
    )
    return keyed.withColumn("slot", F.row_number().over(shard_window) - 1).select(
        "shard",
        "slot",
        "source_number",
        epoch.alias("epoch"),
        # Keep a source's trailing partial block last, so all earlier draws in the epoch are full blocks.
        F.when(position < F.col("full"), permute_index(position, "full", "key"))
        .otherwise(position)
        .alias("block"),
        (F.col("wanted") - epoch * F.col("source_size") - position * block_words).alias(
            "due"
        ),
    )


def _join_blocks(
    sampled_blocks: DataFrame, doc_offsets: DataFrame, block_words: int
) -> DataFrame:
    doc_start = F.col("offset")
    doc_end = F.col("offset") + F.col("size")
    block_index = _explode_range(
        _integer_divide(doc_start, block_words),
        _integer_divide(doc_end + block_words - 1, block_words),
    )
    non_empty_docs = doc_offsets.filter(F.col("size") > 0)
    doc_blocks = non_empty_docs.select(
        "id", "size", "offset", "source_number", block_index.alias("block")
    )

    block_start = F.col("block") * block_words
    start = F.greatest(doc_start, block_start)
    end = F.least(doc_end, block_start + F.least("due", F.lit(block_words)))
    return (
        sampled_blocks.join(doc_blocks, ["source_number", "block"])
        .filter(start < end)
        .select(
            "shard",
            "slot",
            (start - block_start).alias("position"),
            "epoch",
            "id",
            "size",
            (start - doc_start).alias("start"),
            (end - start).alias("length"),
        )
    )
