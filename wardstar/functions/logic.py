"""Boolean expressions over multiple columns."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false for empty input."""
    return reduce(or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true for empty input."""
    return reduce(and_, list(conditions) or [F.lit(True)])


def any_null(columns: Iterable[str]) -> Column:
    """Return true if any of the given columns is null."""
    return any_of(F.isnull(name) for name in columns)
