"""Allowed parameters and batch validation for read requests.

Request values are only compared with columns and are never interpolated into query text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators.skew import salted_join
from wardstar.plans.warehouse.star import StarSchema
from wardstar.sources.scratch import resolve_output_dir
from wardstar.sources.tables import read_table, write_table
from wardstar.vocabulary import BOARDING, TIER, TOTAL_SCORE, VOLUME

ENDPOINTS = ("list", "profile", "peers")

# The mart columns that a list can be filtered and sorted by.
FILTER_COLUMNS = ("state", VOLUME, TIER)
TEXT_SORT_FIELDS = ("ccn", "hospital_name", "state")
NUMERIC_SORT_FIELDS = (TOTAL_SCORE, BOARDING)
SORT_FIELDS = (*TEXT_SORT_FIELDS, *NUMERIC_SORT_FIELDS)
DEFAULT_SORT = "ccn"

STATE_LENGTH = 2
DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 500
DEFAULT_PEERS = 10
MAX_PEERS = 50

# The columns returned for each hospital in a list response.
LIST_COLUMNS = ("ccn", "hospital_name", "state", TOTAL_SCORE, VOLUME)

STATUS_OK = "ok"


def requested_sort() -> Column:
    """Return the requested or default sort: a column name, prefixed with '-' for descending order."""
    return F.when(F.col("sort_by") != "", F.col("sort_by")).otherwise(DEFAULT_SORT)


def sort_field(sort: Column) -> Column:
    """Extract the column name from a sort specification."""
    return F.regexp_replace(sort, "^-", "")


def requested_page_size() -> Column:
    """Return a list request's row limit, or the default page size if unset."""
    return F.coalesce("row_limit", F.lit(DEFAULT_PAGE_SIZE))


def _max_limit() -> Column:
    return F.when(F.col("endpoint") == "list", MAX_PAGE_SIZE).when(
        F.col("endpoint") == "peers", MAX_PEERS
    )


def _get_parameter_error_conditions() -> dict[str, Column]:
    """Map each parameter to a condition that is true if it is invalid; may be null if unset or unused."""
    is_list = F.col("endpoint") == "list"
    cursor = F.col("page_cursor")
    has_cursor = is_list & cursor.isNotNull()
    return {
        "endpoint": ~F.coalesce("endpoint", F.lit("")).isin(*ENDPOINTS),
        "row_limit": _max_limit().isNotNull()
        & ~F.col("row_limit").between(1, _max_limit()),
        "state": is_list & (F.length("state") != STATE_LENGTH),
        "sort_by": is_list & ~sort_field(requested_sort()).isin(*SORT_FIELDS),
        "page_cursor.sort_by": has_cursor
        & ~cursor["sort_by"].eqNullSafe(requested_sort()),
        "page_cursor.last_ccn": has_cursor & cursor["last_ccn"].isNull(),
    }


def parameter_status() -> Column:
    """Return a request's first parameter validation error, or 'ok'."""
    invalid = _get_parameter_error_conditions()
    return (
        F.when(invalid["endpoint"], "unknown_endpoint")
        .when(
            invalid["row_limit"] | invalid["state"] | invalid["sort_by"],
            "invalid_parameter",
        )
        .when(
            invalid["page_cursor.sort_by"] | invalid["page_cursor.last_ccn"],
            "invalid_cursor",
        )
        .otherwise(STATUS_OK)
    )


def filter_valid_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    """Return the requests to `endpoint` with valid parameters, dropping the rest without raising."""
    return requests.filter(
        (F.col("endpoint") == endpoint) & (parameter_status() == STATUS_OK)
    )


def with_request_status(requests: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Add `request_status` to every request, using 'not_found' for a `ccn` missing from `hospitals`."""
    validated = requests.withColumn("request_status", parameter_status())
    needs_lookup = (F.col("request_status") == STATUS_OK) & (
        F.col("endpoint") != "list"
    )
    known_hospitals = hospitals.select("ccn", F.lit(STATUS_OK).alias("outcome"))
    lookup_requests = validated.filter(needs_lookup)
    resolved = salted_join(
        lookup_requests, known_hospitals, ["ccn"], "left", row_bound=requests.count()
    ).select(
        *requests.columns,
        F.coalesce("outcome", F.lit("not_found")).alias("request_status")
    )
    return resolved.unionByName(validated.filter(~needs_lookup))


def explain_rejections(statuses: DataFrame) -> DataFrame:
    """Return one row per rejected request and invalid parameter, with the given and allowed values."""
    invalid = {
        name: condition.eqNullSafe(True)
        for name, condition in _get_parameter_error_conditions().items()
    }

    def build_error(
        name: str,
        details: str,
        allowed_values: object = None,
        minimum: object = None,
        maximum: object = None,
    ) -> Column:
        return F.struct(
            F.lit(name).alias("parameter_name"),
            "request_status",
            F.col(name).cast("string").alias("given_value"),
            F.lit(allowed_values).cast("array<string>").alias("allowed_values"),
            F.lit(minimum).cast("int").alias("allowed_min"),
            F.lit(maximum).cast("int").alias("allowed_max"),
            F.lit(details).alias("details"),
        )

    limit_error = build_error(
        "row_limit", "the limit is out of range", minimum=1, maximum=_max_limit()
    )
    state_error = build_error(
        "state",
        "a state code has two characters",
        minimum=STATE_LENGTH,
        maximum=STATE_LENGTH,
    )
    cursor_sort_error = build_error(
        "page_cursor.sort_by",
        "the cursor is of another sort",
        F.array(requested_sort()),
    )
    # An invalid limit and an invalid state are both reported. Otherwise, only the first error is.
    first_error = (
        F.when(
            invalid["endpoint"],
            build_error("endpoint", "there is no such endpoint", list(ENDPOINTS)),
        )
        .when(
            invalid["row_limit"] | invalid["state"],
            F.when(invalid["row_limit"], limit_error),
        )
        .when(
            invalid["sort_by"],
            build_error(
                "sort_by", "lists can't be sorted by this column", list(SORT_FIELDS)
            ),
        )
        .when(invalid["page_cursor.sort_by"], cursor_sort_error)
        .when(
            invalid["page_cursor.last_ccn"],
            build_error("page_cursor.last_ccn", "the cursor names no hospital"),
        )
        .otherwise(build_error("ccn", "no hospital has this id"))
    )
    errors = F.array_compact(
        F.array(first_error, F.when(invalid["state"], state_error))
    )
    return statuses.filter(F.col("request_status") != STATUS_OK).select(
        "request_id", F.inline(errors)
    )


def _read_requests_with_status(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    hospitals = StarSchema.open(spark, warehouse_dir or data_dir).dim_hospital
    return with_request_status(read_table(spark, data_dir, "read_requests"), hospitals)


def validate_requests(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the status of each row in `read_requests`: 'ok' or the first rejection reason."""
    return _read_requests_with_status(spark, data_dir, warehouse_dir).select(
        "request_id", "request_status"
    )


def rejected_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Write the rejection reasons for each failed request: the parameter, its value and the allowed values."""
    reasons = explain_rejections(
        _read_requests_with_status(spark, data_dir, warehouse_dir)
    )
    return write_table(
        reasons, resolve_output_dir(spark, output_dir), "rejected_requests"
    )
