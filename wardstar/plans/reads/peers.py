"""Peer lists: the other hospitals with the shortest boarding times in each state and volume group.

The top k + 1 hospitals are computed once per group, then each hospital is excluded from its own
list. The work therefore scales with the number of hospitals rather than the pairs in a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators.relational import unpivot_columns, top_k_per_group
from wardstar.operators.skew import salted_join
from wardstar.plans.reads.requests import (
    DEFAULT_PEERS,
    MAX_PEERS,
    filter_valid_requests,
)
from wardstar.plans.warehouse.mart import PERCENTILES
from wardstar.plans.warehouse.star import StarSchema
from wardstar.sources.scratch import materialize_with_count
from wardstar.sources.tables import read_table
from wardstar.vocabulary import BOARDING, PEER_GROUPS, TOTAL_SCORE, VOLUME

PEER_COLUMNS = ("ccn", "hospital_name", "state", VOLUME, BOARDING, TOTAL_SCORE)


def with_peers(
    df: DataFrame,
    mart: DataFrame,
    fields: Sequence[str],
    limit: Column,
    max_limit: int,
    row_bound: int,
) -> DataFrame:
    """Add `state_peers` and `volume_peers`, up to `limit` hospitals each, to at most `row_bound` mart rows."""
    for peer_group, group_col in PEER_GROUPS.items():
        order_by = [F.asc_nulls_last(BOARDING), "ccn"]
        top_rows = top_k_per_group(
            mart.filter(F.isnotnull(group_col)),
            [group_col],
            order_by,
            max_limit + 1,
            "rank",
        )
        ranked = F.collect_list(F.struct("rank", F.struct(*fields).alias("peer")))
        candidates = top_rows.groupBy(group_col).agg(
            F.sort_array(ranked)["peer"].alias("leaders")
        )
        excluding_self = F.filter(
            F.slice("leaders", 1, limit + 1), lambda peer: peer["ccn"] != F.col("ccn")
        )
        peers = F.coalesce(F.slice(excluding_self, 1, limit), F.array())
        df = salted_join(df, candidates, [group_col], "left", row_bound=row_bound)
        df = df.withColumn(f"{peer_group}_peers", peers).drop("leaders")
    return df


def compare_with_peers(
    df: DataFrame,
    mart: DataFrame,
    limit: Column,
    *passthrough_cols: str,
    row_bound: int,
) -> DataFrame:
    """Return `passthrough_cols` followed by the peer comparison for each of at most `row_bound` mart rows."""
    enriched = with_peers(df, mart, PEER_COLUMNS, limit, MAX_PEERS, row_bound)
    return enriched.select(
        *passthrough_cols, "ccn", BOARDING, *PERCENTILES, "state_peers", "volume_peers"
    )


def answer_peer_requests(requests: DataFrame, mart: DataFrame) -> DataFrame:
    """Return one row per valid peers request for a known hospital."""
    valid_requests = filter_valid_requests(requests, "peers").select(
        "request_id", "ccn", "row_limit"
    )
    limit = F.coalesce("row_limit", F.lit(DEFAULT_PEERS))
    row_bound = requests.count()
    matched_requests = salted_join(valid_requests, mart, ["ccn"], row_bound=row_bound)
    return compare_with_peers(
        matched_requests, mart, limit, "request_id", row_bound=row_bound
    )


def build_peer_table(mart: DataFrame, limit: int = DEFAULT_PEERS) -> DataFrame:
    """Build every hospital's state and volume peer lists, with one row per peer."""
    fields = ("ccn", BOARDING, TOTAL_SCORE)
    mart, hospital_count = materialize_with_count(
        mart.select(*fields, *PEER_GROUPS.values())
    )
    peer_list_cols = {peer_group: f"{peer_group}_peers" for peer_group in PEER_GROUPS}
    return (
        with_peers(mart, mart, fields, F.lit(limit), limit, hospital_count)
        .select("ccn", unpivot_columns(peer_list_cols, "peer_group", "peers"))
        .select("ccn", "peer_group", F.posexplode("peers").alias("index", "peer"))
        .select(
            "ccn",
            "peer_group",
            (F.col("index") + 1).alias("peer_rank"),
            F.col("peer.ccn").alias("peer_ccn"),
            F.col("peer")[BOARDING].alias("peer_boarding_minutes"),
            F.col("peer")[TOTAL_SCORE].alias("peer_total_score"),
        )
    )


def serve_peer_requests(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the hospital's percentiles and its top state and volume peers for each peers request."""
    mart = StarSchema.open(spark, warehouse_dir or data_dir).mart_columns(
        *PEER_COLUMNS, *PERCENTILES
    )
    return answer_peer_requests(read_table(spark, data_dir, "read_requests"), mart)


def hospital_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute each hospital's ten peers with the shortest boarding times, by state and by volume group."""
    return build_peer_table(
        StarSchema.open(spark, data_dir).mart_columns(*PEER_COLUMNS)
    )
