"""Content fingerprints that let clients avoid refetching unchanged data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from wardstar.functions.hashing import (
    canonical_json,
    combined_hash,
    json_array,
    json_object,
    json_value,
    row_hash,
)
from wardstar.operators.ordered import scan_in_order, preceding_sum
from wardstar.operators.relational import union_all
from wardstar.operators.upsert import upsert
from wardstar.plans.intake.scores import latest_scores
from wardstar.plans.reads.lists import LIST_INPUT_COLUMNS, answer_list_requests
from wardstar.plans.reads.peers import serve_peer_requests
from wardstar.plans.reads.profiles import (
    ENTRY_COLUMNS,
    ENTRY_ORDER,
    PROFILE_COLUMNS,
    get_warehouse_measure_values,
)
from wardstar.plans.reads.requests import (
    LIST_COLUMNS,
    requested_page_size,
    sort_field,
    filter_valid_requests,
)
from wardstar.plans.warehouse.star import StarSchema
from wardstar.sources.tables import read_table
from wardstar.vocabulary import SCORE_KEY

CURSOR_VERSION = 1


def compute_entry_fingerprints(mart: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each hospital's list entry, serialized as canonical JSON."""
    entries = mart.select(*LIST_COLUMNS)
    return entries.select(
        "ccn", F.sha2(canonical_json(entries.schema), 256).alias("fingerprint")
    )


def compute_profile_digests(mart: DataFrame, values: DataFrame) -> DataFrame:
    """Compute a digest of each hospital's full profile and count its measure values.

    To avoid collecting the values into an array, each is hashed with its list position and the
    hashes are summed. Digests therefore match if and only if the profiles do.
    """
    order_by = list(dict.fromkeys([*ENTRY_ORDER, *ENTRY_COLUMNS]))
    indexed = scan_in_order(
        values,
        ["hospital_key"],
        order_by,
        {"position": preceding_sum(F.lit(1))},
        store=False,
    )
    hashes = indexed.select(
        "hospital_key", row_hash([*ENTRY_COLUMNS, "position"]).alias("hash")
    )
    digests = hashes.groupBy("hospital_key").agg(
        F.count("*").alias("count"), combined_hash("hash").alias("measures")
    )
    return mart.join(digests, "hospital_key", "left").select(
        "ccn",
        F.zeroifnull("count").alias("measure_values"),
        F.sha2(F.to_json(F.struct(*PROFILE_COLUMNS, "measures")), 256).alias(
            "fingerprint"
        ),
    )


def encode_cursor(cursor: Column) -> Column:
    """Encode a cursor's version, sort field, direction, last value and last ccn as URL-safe Base64."""
    sort = cursor["sort_by"]
    last_number = cursor["last_number"]
    text_json = json_value(cursor["last_text"], StringType())
    payload = {
        "v": F.lit(str(CURSOR_VERSION)),
        "f": json_value(sort_field(sort), StringType()),
        "d": sort.startswith("-").cast("string"),
        "lv": F.when(last_number.isNull(), text_json).otherwise(
            json_value(last_number, DoubleType())
        ),
        "lc": json_value(cursor["last_ccn"], StringType()),
    }
    return F.when(
        cursor.isNotNull(), F.translate(F.base64(json_object(payload)), "+/=\r\n", "-_")
    )


def compute_page_digests(requests: DataFrame, mart: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each valid list request's canonical JSON response, including empty pages."""
    page_rows = answer_list_requests(requests, mart)
    entry = F.struct(
        "page_position",
        canonical_json(page_rows.select(*LIST_COLUMNS).schema).alias("json"),
    )
    pages = page_rows.groupBy("request_id").agg(
        F.sort_array(F.collect_list(entry))["json"].alias("entries"),
        F.max("next_cursor").alias("cursor"),
    )
    responses = filter_valid_requests(requests, "list").join(
        pages, "request_id", "left"
    )
    entries = F.coalesce("entries", F.array())
    has_more = F.isnotnull("cursor")
    pagination = {
        "has_more": has_more.cast("string"),
        "limit": requested_page_size().cast("string"),
        "next_cursor": json_value("next_cursor", StringType()),
    }
    response_json = json_object(
        {"data": json_array(entries), "pagination": json_object(pagination)}
    )
    return responses.withColumn("next_cursor", encode_cursor(F.col("cursor"))).select(
        "request_id",
        F.array_size(entries).alias("page_rows"),
        has_more.alias("has_more"),
        "next_cursor",
        F.sha2(response_json, 256).alias("fingerprint"),
    )


def compare_slices(
    before: DataFrame, after: DataFrame, slice_by: Sequence[str]
) -> DataFrame:
    """Count and fingerprint each slice of two snapshots, using the columns of `before`.

    The snapshots are never joined: each map task shuffles only a few partial sums per slice.
    """
    snapshots = {"before": before, "after": after}
    hashes = union_all(
        df.select(*slice_by, row_hash(before.columns).alias(side))
        for side, df in snapshots.items()
    )
    before_hash, after_hash = map(combined_hash, snapshots)
    return hashes.groupBy(*slice_by).agg(
        *[F.count(side).alias(f"rows_{side}") for side in snapshots],
        (~before_hash.eqNullSafe(after_hash)).alias("changed"),
        before_hash.alias("fingerprint_before"),
        after_hash.alias("fingerprint_after"),
    )


def hospital_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every hospital's list entry so that clients can detect changes."""
    return compute_entry_fingerprints(
        StarSchema.open(spark, data_dir).mart_columns(*LIST_COLUMNS)
    )


def profile_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every hospital's full profile so that only changed profiles are refetched."""
    star = StarSchema.open(spark, data_dir)
    return compute_profile_digests(
        star.mart_columns("hospital_key", *PROFILE_COLUMNS),
        get_warehouse_measure_values(star),
    )


def list_page_fingerprints(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Fingerprint each list request's page and pagination state so that only changed pages are refetched."""
    mart = StarSchema.open(spark, warehouse_dir or data_dir).mart_columns(
        *LIST_INPUT_COLUMNS
    )
    return compute_page_digests(read_table(spark, data_dir, "read_requests"), mart)


def peer_answer_fingerprints(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Fingerprint the response to each peers request so that only changed comparisons are refetched."""
    responses = serve_peer_requests(spark, data_dir, warehouse_dir=warehouse_dir)
    response_json = canonical_json(responses.drop("request_id").schema)
    return responses.select(
        "request_id", "ccn", F.sha2(response_json, 256).alias("fingerprint")
    )


def changed_score_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which (fiscal year, state) slices of the stored scores would change by upserting the export."""
    stored = read_table(spark, data_dir, "hospital_scores")
    merged = upsert(
        stored, latest_scores(read_table(spark, data_dir, "score_export")), SCORE_KEY
    )
    return compare_slices(stored, merged, ["fiscal_year", "state"])
