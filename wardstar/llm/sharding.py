"""Sharded Parquet datasets and resharding with minimal data movement.

A sharded dataset is a manifest of immutable files. Resharding measures the files in blocks of
consecutive rows, solves a minimum-cost flow over the shard sizes, assigns blocks to the resulting
transfers, and rewrites only the files that lose a block. The new manifest references the other files
in place, so the old data must be retained. An interrupted run leaves existing data intact.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from heapq import heapify, heapreplace
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstar.errors import ConfigError
from wardstar.llm.flow import Transfer, plan_transfers
from wardstar.llm.rows import pack_rows
from wardstar.sources import filesystem
from wardstar.sources.scratch import materialize, resolve_output_dir
from wardstar.sources.tables import read_parquet, read_table, write_table

# Approximate number of blocks per new shard, which determines how closely capacities are met.
_BLOCKS_PER_SHARD = 256


@dataclass(frozen=True)
class Shards:
    """A sharded dataset. The `manifest` lists each `file` with its `shard`, `first_slot` and `row_count`."""

    manifest: DataFrame
    schema: StructType

    @classmethod
    def adopt(cls, spark: SparkSession, path: str, num_shards: int) -> "Shards":
        """Assign the files of a plain Parquet table to `num_shards` shards, round-robin in name order."""
        df = read_parquet(spark, path)
        files = _count_rows_per_file(df).withColumn(
            "place", F.row_number().over(Window.orderBy("file")) - 1
        )
        return cls(
            materialize(
                _build_manifest(files.withColumn("shard", F.col("place") % num_shards))
            ),
            df.schema,
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Shards":
        """Load the shards that `reshard` wrote to `path`."""
        return cls(
            read_table(spark, path, "manifest"),
            read_table(spark, path, "schema").schema,
        )

    def rows(self) -> DataFrame:
        """Return all rows with their `shard` and contiguous `slot` in it, replacing any columns of those names."""
        slot = F.col("first_slot") + F.col("index")
        names = [
            name for name in self.schema.names if name.lower() not in ("shard", "slot")
        ]
        data_columns = [F.col("row")[name].alias(name) for name in names]
        return self.located_rows().select(*data_columns, "shard", slot.alias("slot"))

    def located_rows(self) -> DataFrame:
        """Return each `row` with its `index` within its file and that file's manifest entry."""
        # Collecting the manifest is fine: the driver needs the file list to plan the scan anyway.
        files = [
            filesystem.as_pattern(unquote(entry.file))
            for entry in self.manifest.collect()
        ]
        df = self.manifest.sparkSession.read.schema(self.schema).parquet(*files)
        metadata = df.metadataColumn("_metadata")
        return pack_rows(
            df, file=metadata["file_path"], index=metadata["row_index"]
        ).join(self.manifest, "file")


def reshard(
    shards: Shards,
    capacities: int | Sequence[int],
    row_size: Column,
    output_dir: str | None = None,
    *,
    file_bytes: int = 2**28,
    zone_of: Callable[[int], Hashable] = lambda _: 0,
) -> Shards:
    """Redistribute rows into shards with the given byte capacities, or into that many equal-sized shards.

    `row_size` is in bytes; null or less than 1 counts as 1. Rows are never split, so a shard may exceed
    its capacity by one block or one very large row. Data stays within its shard's zone where possible.
    New files hold about `file_bytes` and are written to `output_dir`, which must not exist.

    All rows and columns are preserved regardless of content, including duplicate rows, which may
    end up in different shards. Empty input produces empty shards.
    """
    spark = shards.manifest.sparkSession
    output_path = resolve_output_dir(spark, output_dir)
    num_shards = capacities if isinstance(capacities, int) else len(capacities)
    if num_shards < 1 or filesystem.exists(spark, output_path):
        raise ConfigError(
            f"resharding needs at least one shard and a new folder: {output_path}"
        )

    row_count = shards.manifest.agg(F.sum("row_count")).first()[0] or 0
    block = F.floor(
        F.col("index") / max(row_count // (num_shards * _BLOCKS_PER_SHARD), 1)
    ).alias("block")
    blocks = _measure_blocks(shards, block, row_size)
    shard_sizes = dict(blocks.groupBy("shard").agg(F.sum("size")).collect())
    if isinstance(capacities, int):
        capacities = [
            (sum(shard_sizes.values()) + shard) // num_shards
            for shard in reversed(range(num_shards))
        ]
    moves = _plan_moves(
        blocks, plan_transfers(shard_sizes, capacities, zone_of), file_bytes
    )

    affected = shards.manifest.join(moves, ["shard", "first_slot"], "left_semi")
    unchanged_files = shards.manifest.join(moves, ["shard", "first_slot"], "left_anti")
    new_files = _rewrite_files(
        Shards(affected, shards.schema), block, moves, f"{output_path}/data"
    )
    files = unchanged_files.withColumnRenamed("first_slot", "place").unionByName(
        new_files, allowMissingColumns=True
    )
    write_table(
        spark.createDataFrame([], shards.schema).limit(0), output_path, "schema"
    )
    return Shards(
        write_table(_build_manifest(files), output_path, "manifest"), shards.schema
    )


def _count_rows_per_file(df: DataFrame, *file_columns: Column) -> DataFrame:
    file = df.metadataColumn("_metadata")["file_path"].alias("file")
    return df.groupBy(file, *file_columns).agg(F.count("*").alias("row_count"))


def _build_manifest(files: DataFrame) -> DataFrame:
    """Build a manifest, ordering each shard's files by `place`. New files have a null `place` and sort last."""
    shard_window = Window.partitionBy("shard").orderBy(
        F.asc_nulls_last("place"), "file"
    )
    first_slot = F.sum("row_count").over(shard_window) - F.col("row_count")
    return files.select(
        "file", F.col("shard").cast("int"), first_slot.alias("first_slot"), "row_count"
    )


def _measure_blocks(shards: Shards, block: Column, row_size: Column) -> DataFrame:
    """Compute the `size` of each `block` in each file. Files are keyed by `shard` and `first_slot`."""
    key = _unused_name(shards.schema, "key")
    df = shards.located_rows().select(
        "row.*", F.struct("shard", "first_slot", block).alias(key)
    )
    sizes = df.select(
        f"{key}.*", F.greatest(row_size.cast("long"), F.lit(1)).alias("size")
    )
    return materialize(
        sizes.groupBy("shard", "first_slot", "block").agg(F.sum("size").alias("size"))
    )


def _plan_moves(
    blocks: DataFrame, transfers: Sequence[Transfer], file_bytes: int
) -> DataFrame:
    """Assign every block of the affected files a `target` shard and an output `part` within it."""
    transfer_sizes = defaultdict(dict)
    for source, target, size in transfers:
        transfer_sizes[source][target] = size

    def assign_blocks(shard_blocks: pd.DataFrame) -> pd.DataFrame:
        return _assign_blocks_to_transfers(transfer_sizes, shard_blocks)

    moves = blocks.groupBy("shard").applyInPandas(
        assign_blocks, StructType(list(blocks.schema)).add("target", "long")
    )
    target_window = Window.partitionBy("target").orderBy("shard", "first_slot", "block")
    byte_offset = F.sum("size").over(target_window) - F.col("size")
    return materialize(
        moves.withColumn("part", F.floor(byte_offset / file_bytes)).drop("size")
    )


def _assign_blocks_to_transfers(
    transfer_sizes: Mapping[int, Mapping[int, int]], blocks: pd.DataFrame
) -> pd.DataFrame:
    """Keep whole files that fit, then assign other blocks, largest first, to the transfer with most capacity left."""
    shard = blocks["shard"].iloc[0]
    remaining_bytes = dict(transfer_sizes[shard])
    unchanged_files = []
    file_sizes = blocks.groupby("first_slot")["size"].sum()
    for file, size in file_sizes.sort_values(ascending=False, kind="stable").items():
        if size <= remaining_bytes.get(shard, 0):
            remaining_bytes[shard] -= size
            unchanged_files.append(file)

    movable = blocks[~blocks["first_slot"].isin(unchanged_files)]
    movable = movable.sort_values(["size", "first_slot", "block"], ascending=False)
    heap = [(-size, target) for target, size in remaining_bytes.items()]
    heapify(heap)
    targets = [
        heapreplace(heap, (heap[0][0] + size, heap[0][1]))[1]
        for size in movable["size"]
    ]
    movable = movable.assign(target=pd.Series(targets, movable.index, "int64"))
    return movable[
        movable["first_slot"].isin(
            movable.loc[movable["target"] != shard, "first_slot"]
        )
    ]


def _rewrite_files(
    affected: Shards, block: Column, moves: DataFrame, path: str
) -> DataFrame:
    """Write the rows of the affected files to their target shards and return the new files."""
    shard, part = (_unused_name(affected.schema, name) for name in ("shard", "part"))
    assigned = (
        affected.located_rows()
        .select("*", block)
        .join(moves, ["shard", "first_slot", "block"])
    )
    partitioned = assigned.repartition("target", "part")
    ordered = partitioned.sortWithinPartitions(
        "target", "part", "shard", "first_slot", "index"
    )
    output = ordered.select(
        "row.*", F.col("target").alias(shard), F.col("part").alias(part)
    )
    output.write.partitionBy(shard, part).parquet(path)
    return _count_rows_per_file(
        read_parquet(moves.sparkSession, path, output.schema),
        F.col(shard).alias("shard"),
    )


def _unused_name(schema: StructType, name: str) -> str:
    while name in map(str.lower, schema.names):
        name += "_"
    return name
