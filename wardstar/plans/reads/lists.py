"""Sorted, filtered and paginated hospital lists for batches of requests.

Lists are ordered by one column with nulls last, then by ccn, both in the requested direction. Full
sorts are always ascending. Descending positions are derived arithmetically by reversing the
non-null and null segments separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.operators.ordered import (
    WindowScan,
    group_sum,
    scan_in_order,
    preceding_sum,
)
from wardstar.operators.relational import unpivot_columns, top_k_per_group, union_all
from wardstar.operators.skew import salted_join
from wardstar.plans.reads.requests import (
    DEFAULT_PAGE_SIZE,
    FILTER_COLUMNS,
    LIST_COLUMNS,
    MAX_PAGE_SIZE,
    NUMERIC_SORT_FIELDS,
    TEXT_SORT_FIELDS,
    requested_page_size,
    requested_sort,
    sort_field,
    filter_valid_requests,
)
from wardstar.plans.warehouse.star import StarSchema
from wardstar.session import run_concurrently
from wardstar.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    resolve_output_dir,
)
from wardstar.sources.tables import read_table, write_table
from wardstar.vocabulary import BOARDING, TIER, TOTAL_SCORE, VOLUME

EXPORTED_SORTS = (f"-{TOTAL_SCORE}", BOARDING)

# All columns needed to display, filter and sort lists.
LIST_INPUT_COLUMNS = (*LIST_COLUMNS, TIER, BOARDING)

# A list is identified by its sort column and filters (null when unset). A top-k query serves only
# one direction, so first pages are also keyed by the descending flag, `falls`.
_LIST_KEY = ("field", *FILTER_COLUMNS, "falls")

# Columns that determine a row's position in a list.
_SORT_KEY = ("number", "text", "ccn")


def _is_descending() -> Column:
    return F.col("sort_by").startswith("-")


def _has_sort_value() -> Column:
    """Check whether a row has a non-null sort value in `number` or `text`."""
    return F.isnotnull("number") | F.isnotnull("text")


def _build_position_scans(
    is_hospital: Column, has_value: Column
) -> dict[str, WindowScan]:
    """Build per-list hospital counts: preceding (`before`), with a sort value (`valued`) and total."""
    return {
        "before": preceding_sum(is_hospital.cast("int")),
        "valued": group_sum((is_hospital & has_value).cast("int")),
        "list_size": group_sum(is_hospital.cast("int")),
    }


def _apply_sort_direction(position: Column) -> Column:
    """Convert between an ascending position and a position in the row's sort direction."""
    non_null_count = F.col("valued")
    list_size = F.col("list_size")
    desc_position = (
        F.when(position <= non_null_count, non_null_count).otherwise(
            list_size + non_null_count
        )
        + 1
        - position
    )
    return F.when(_is_descending(), desc_position).otherwise(position)


def _sort_value(fields: Sequence[str]) -> Column:
    return F.coalesce(*[F.when(F.col("field") == name, F.col(name)) for name in fields])


def answer_list_requests(requests: DataFrame, mart: DataFrame) -> DataFrame:
    """Return a page for each valid list request, with `next_cursor` on its last row if more rows follow.

    Requests with the same sort column and filters share one list, avoiding a cross join of requests
    and hospitals. First pages use a top-k query; only lists requested with a cursor are fully sorted.
    """
    sort = requested_sort()
    valid_requests = filter_valid_requests(requests, "list").withColumns(
        {
            "sort_by": sort,
            "field": sort_field(sort),
            "state": F.upper("state"),
            "page_size": requested_page_size(),
            "falls": F.when(F.isnull("page_cursor"), sort.startswith("-")),
        }
    )
    request_counts = (
        valid_requests.groupBy(*_LIST_KEY)
        .count()
        .withColumn("list_id", F.monotonically_increasing_id())
    )
    (lists, metrics), (hospitals, hospital_count) = run_concurrently(
        requests.sparkSession,
        [
            lambda: materialize_with_metrics(
                request_counts, requests=F.zeroifnull(F.sum("count"))
            ),
            lambda: materialize_with_count(mart.select(*LIST_INPUT_COLUMNS)),
        ],
    )
    # Each join key below has at most one row per hospital plus one per request.
    row_bound = hospital_count + metrics["requests"]
    has_cursor = F.isnull("falls")
    valid_requests = salted_join(valid_requests, lists, _LIST_KEY, row_bound=row_bound)
    pages = [
        get_pages(
            valid_requests.filter(cond),
            _build_list_entries(hospitals, lists.filter(cond), row_bound),
            row_bound,
        )
        for get_pages, cond in (
            (_get_pages_without_cursor, ~has_cursor),
            (_get_pages_after_cursor, has_cursor),
        )
    ]
    cursor = F.struct(
        "sort_by",
        F.col("text").alias("last_text"),
        F.col("number").alias("last_number"),
        F.col("ccn").alias("last_ccn"),
    )
    needs_cursor = F.col("has_more") & (F.col("page_position") == F.col("page_size"))
    next_cursor = F.when(needs_cursor, cursor).alias("next_cursor")
    # Every row matches a hospital. The left join only prevents Spark from broadcasting the pages:
    # its size estimate doesn't account for each request expanding into a full page.
    enriched = salted_join(
        union_all(pages),
        hospitals,
        ["ccn"],
        "left",
        row_bound=metrics["requests"],
        store=True,
    )
    return enriched.select(
        "request_id", "page_position", *LIST_COLUMNS, "has_more", next_cursor
    )


def _get_pages_without_cursor(
    asked: DataFrame, entries: DataFrame, row_bound: int
) -> DataFrame:
    """Return first-page rows, truncating each list to the maximum page size plus one before the shuffle."""
    asc_order = [
        F.when(~F.col("falls"), F.col(name)).asc_nulls_last() for name in _SORT_KEY
    ]
    desc_order = [F.desc_nulls_last(name) for name in _SORT_KEY]
    top_rows = top_k_per_group(
        entries,
        ["list_id"],
        [*asc_order, *desc_order],
        MAX_PAGE_SIZE + 1,
        "page_position",
    )
    head = F.sort_array(F.collect_list(F.struct("page_position", *_SORT_KEY))).alias(
        "head"
    )
    return salted_join(
        asked, top_rows.groupBy("list_id").agg(head), ["list_id"], row_bound=row_bound
    ).select(
        "request_id",
        "sort_by",
        "page_size",
        (F.array_size("head") > F.col("page_size")).alias("has_more"),
        F.inline(F.slice("head", 1, "page_size")),
    )


def _get_pages_after_cursor(
    asked: DataFrame, entries: DataFrame, row_bound: int
) -> DataFrame:
    """Return the page rows for requests with a cursor.

    Cursors and hospitals are sorted together and each list is numbered once. This gives each page's
    start offset, and its rows are then joined by position.
    """
    combined = union_all(
        [entries.drop("falls").withColumn("side", F.lit(0)), _build_cursor_rows(asked)]
    )
    is_hospital = F.isnull("request_id")
    numbered = materialize(
        scan_in_order(
            combined,
            ["list_id"],
            [
                F.asc_nulls_last("number"),
                F.asc_nulls_last("text"),
                "ccn",
                "side",
                "request_id",
            ],
            _build_position_scans(is_hospital, _has_sort_value()),
            row_bound=row_bound,
            store=False,
        )
    )
    position = (F.col("before") + 1).alias("position")
    hospital_positions = numbered.filter(is_hospital).select(
        "list_id", position, *_SORT_KEY
    )
    page_positions = _explode_page_positions(numbered.filter(~is_hospital))
    return salted_join(
        page_positions,
        hospital_positions,
        ["list_id", "position"],
        "left",
        row_bound=row_bound,
    )


def _build_list_entries(mart: DataFrame, lists: DataFrame, row_bound: int) -> DataFrame:
    """Join each hospital to the requested lists whose filters it matches; unset filters match any value."""
    candidates = mart
    filter_aliases = {name: f"if_{name}" for name in FILTER_COLUMNS}
    for name in FILTER_COLUMNS:
        filter_values = F.array_distinct(F.array(F.lit(None), name))
        candidates = candidates.withColumn(
            filter_aliases[name], F.explode(filter_values)
        )
    filters = lists.withColumnsRenamed(filter_aliases)
    return salted_join(
        candidates, filters, list(filter_aliases.values()), row_bound=row_bound
    ).select(
        "list_id",
        "falls",
        _sort_value(NUMERIC_SORT_FIELDS).alias("number"),
        _sort_value(TEXT_SORT_FIELDS).alias("text"),
        "ccn",
    )


def _build_cursor_rows(asked: DataFrame) -> DataFrame:
    """Build a row per cursor that, in the requested direction, follows any hospital with the same sort key."""
    is_numeric = F.col("field").isin(*NUMERIC_SORT_FIELDS)
    return asked.select(
        "list_id",
        F.when(is_numeric, F.col("page_cursor.last_number")).alias("number"),
        F.when(~is_numeric, F.col("page_cursor.last_text")).alias("text"),
        F.col("page_cursor.last_ccn").alias("ccn"),
        F.when(_is_descending(), -1).otherwise(1).alias("side"),
        "request_id",
        "sort_by",
        "page_size",
    )


def _explode_page_positions(cursors: DataFrame) -> DataFrame:
    """Explode each request into one row per page position, with the matching ascending list position."""
    before = F.col("before")
    non_null = F.col("valued")
    size = F.col("list_size")
    # Number of hospitals at or before the cursor in the requested sort direction.
    offset = (
        F.when(~_is_descending(), before)
        .when(_has_sort_value(), non_null - before)
        .otherwise(non_null + size - before)
    )
    remaining = size - F.col("passed")
    page_position = F.col("page_position")
    has_more = remaining > F.col("page_size")
    return (
        cursors.withColumn("passed", offset)
        .filter(remaining > 0)
        .withColumn(
            "page_position",
            F.explode(
                F.sequence(F.lit(1), F.least(remaining, "page_size").cast("int"))
            ),
        )
        .select(
            "request_id",
            "sort_by",
            "list_id",
            "page_position",
            _apply_sort_direction(F.col("passed") + page_position).alias("position"),
            has_more.alias("has_more"),
            "page_size",
        )
    )


def paginate(mart: DataFrame, sorts: Sequence[str], page_size: int) -> DataFrame:
    """Assign every hospital a page number and page position for each numeric sort."""
    sort_columns = {sort: sort.removeprefix("-") for sort in sorts}
    numbered = scan_in_order(
        mart.select("ccn", unpivot_columns(sort_columns, "sort_by", "sort_value")),
        ["sort_by"],
        [F.asc_nulls_last("sort_value"), "ccn"],
        _build_position_scans(
            is_hospital=F.lit(True), has_value=F.isnotnull("sort_value")
        ),
    )
    index = _apply_sort_direction(F.col("before") + 1) - 1
    page_number = F.floor(index / page_size) + 1
    return numbered.select(
        "sort_by",
        "ccn",
        "sort_value",
        page_number.alias("page_number"),
        (index % page_size + 1).cast("int").alias("page_position"),
        (page_number * page_size < F.col("list_size")).alias("has_more"),
    )


def get_state_first_pages(
    mart: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return each state's first page by descending total score, fetching one extra row to set `has_more`."""
    order_by = [F.desc_nulls_last(TOTAL_SCORE), F.desc("ccn")]
    hospitals_with_state = mart.filter(F.isnotnull("state"))
    top_rows = top_k_per_group(
        hospitals_with_state, ["state"], order_by, page_size + 1, "page_position"
    )
    has_more = F.count("*").over(Window.partitionBy("state")) > page_size
    return top_rows.select(
        "state",
        "page_position",
        "ccn",
        "hospital_name",
        TOTAL_SCORE,
        VOLUME,
        has_more.alias("has_more"),
    ).filter(F.col("page_position") <= page_size)


def serve_list_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write and return a page of hospitals per list request. Only the written table includes `next_cursor`."""
    mart = StarSchema.open(spark, warehouse_dir or data_dir).mart_columns(
        *LIST_INPUT_COLUMNS
    )
    pages = answer_list_requests(read_table(spark, data_dir, "read_requests"), mart)
    return write_table(pages, resolve_output_dir(spark, output_dir), "list_pages").drop(
        "next_cursor"
    )


def first_page_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the most common list query: each state's top hospitals by total score."""
    return get_state_first_pages(
        StarSchema.open(spark, data_dir).mart_columns(*LIST_COLUMNS)
    )


def paged_hospital_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all hospitals, paginated by descending total score and by ascending boarding time."""
    mart = StarSchema.open(spark, data_dir).mart_columns("ccn", *NUMERIC_SORT_FIELDS)
    pages = paginate(mart, EXPORTED_SORTS, MAX_PAGE_SIZE)
    return write_table(pages, resolve_output_dir(spark, output_dir), "paged_hospitals")
