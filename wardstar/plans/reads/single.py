"""Single-request queries for an application backed by a persisted warehouse.

Each query is a filter and a top-k over the mart, so only the result is collected to the driver.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardstar.errors import InvalidRequestError
from wardstar.functions.hashing import surrogate_key
from wardstar.functions.logic import all_of
from wardstar.plans.reads import peers, profiles, requests
from wardstar.plans.warehouse.star import StarSchema


@dataclass(frozen=True)
class PageCursor:
    """Keyset pagination cursor, valid only for a query with the same sort and filters."""

    sort: str
    filters: Mapping[str, str]
    last_value: str | float | None
    last_ccn: str


@dataclass(frozen=True)
class Page:
    """A page of hospitals, with a cursor to the next page if there is one."""

    rows: list[dict]
    resume_point: PageCursor | None

    @property
    def has_more(self) -> bool:
        """Whether hospitals remain after this page."""
        return self.resume_point is not None


def list_hospitals(
    mart: DataFrame,
    filters: Mapping[str, str | None] | None = None,
    sort: str | None = None,
    limit: int = requests.DEFAULT_PAGE_SIZE,
    after: PageCursor | None = None,
) -> Page:
    """Return one page of hospitals. `sort` is a column name, prefixed with '-' for descending order.

    Uses keyset pagination rather than offsets, so changes to the mart between requests do not cause
    unchanged hospitals to be skipped or repeated.
    """
    filters = _validate_filters(filters or {})
    sort = sort or requests.DEFAULT_SORT
    field = sort.removeprefix("-")
    descending = sort.startswith("-")
    if field not in requests.SORT_FIELDS:
        raise InvalidRequestError(
            f"can't sort by {sort!r}; allowed are {', '.join(requests.SORT_FIELDS)}"
        )
    _validate_limit(limit, requests.MAX_PAGE_SIZE)

    predicates = [F.col(name) == value for name, value in filters.items()]
    if after:
        if (after.sort, after.filters) != (sort, filters):
            raise InvalidRequestError(
                "the resume point belongs to another sort or other filters"
            )
        predicates.append(_is_after_cursor(F.col(field), descending, after))
    direction = F.desc_nulls_last if descending else F.asc_nulls_last
    ordered = mart.filter(all_of(predicates)).orderBy(
        direction(field), direction("ccn")
    )
    fetched = ordered.select(F.struct(*requests.LIST_COLUMNS), field).take(limit + 1)

    rows = [row.asDict() for row, _ in fetched[:limit]]
    if len(fetched) <= limit:
        return Page(rows, None)
    last_row, last_value = fetched[limit - 1]
    return Page(rows, PageCursor(sort, filters, last_value, last_row.ccn))


def _validate_filters(filters: Mapping[str, str | None]) -> dict[str, str]:
    if unknown := set(filters) - set(requests.FILTER_COLUMNS):
        allowed = ", ".join(requests.FILTER_COLUMNS)
        raise InvalidRequestError(
            f"can't filter by {', '.join(sorted(unknown))}; allowed are {allowed}"
        )
    active_filters = {
        name: value for name, value in filters.items() if value is not None
    }
    if "state" in active_filters:
        if len(active_filters["state"]) != requests.STATE_LENGTH:
            raise InvalidRequestError(f"{active_filters['state']!r} is no state code")
        active_filters["state"] = active_filters["state"].upper()
    return active_filters


def _validate_limit(limit: int, maximum: int) -> None:
    if not 1 <= limit <= maximum:
        raise InvalidRequestError(f"the limit must be from 1 to {maximum}")


def _is_after_cursor(value: Column, descending: bool, cursor: PageCursor) -> Column:
    def is_after(column: Column, last: Column) -> Column:
        return column < last if descending else column > last

    ccn = F.col("ccn")
    last_ccn = F.lit(cursor.last_ccn)
    if cursor.last_value is None:
        return value.isNull() & is_after(ccn, last_ccn)
    last_value = F.lit(cursor.last_value)
    return (
        value.isNull()
        | is_after(value, last_value)
        | ((value == last_value) & is_after(ccn, last_ccn))
    )


def get_profile(star: StarSchema, ccn: str) -> Row | None:
    """Return a hospital's profile with its measure values, or None if the CCN is unknown."""
    hospital = star.mart_columns("hospital_key", *profiles.PROFILE_COLUMNS).filter(
        F.col("ccn") == ccn
    )
    # Filter directly on the surrogate key so the predicate is pushed down to the fact table scans.
    values = profiles.get_warehouse_measure_values(star).filter(
        F.col("hospital_key") == surrogate_key(F.lit(ccn))
    )
    return profiles.build_nested_profiles(hospital, values).first()


def get_peers(
    mart: DataFrame, ccn: str, limit: int = requests.DEFAULT_PEERS
) -> Row | None:
    """Return a hospital's boarding percentiles and both peer lists, or None if the CCN is unknown."""
    _validate_limit(limit, requests.MAX_PEERS)
    return peers.compare_with_peers(
        mart.filter(F.col("ccn") == ccn), mart, F.lit(limit), row_bound=1
    ).first()
