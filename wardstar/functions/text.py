"""Column functions for cleaning ids and other strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.functions import ColumnOrName, as_column

ID_WIDTH = 6
ZIP_WIDTH = 5


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return F.when(text != "", text)


def null_if_in(text: ColumnOrName, null_values: Sequence[str]) -> Column:
    """Replace strings that exactly match one of `null_values` with null."""
    text = as_column(text)
    # Avoid `isin`: on wide tables, its generated code would exceed the JVM's compilation size limit.
    return F.when(~F.array_contains(F.lit(list(null_values)), text), text)


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the string is null, empty or contains only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks; Spark's `trim` removes only spaces."""
    return F.btrim(text, F.lit(" \t\r\n"))


def fold(text: ColumnOrName) -> Column:
    """Trim and uppercase a string, for comparisons that ignore case and surrounding spaces."""
    return F.upper(F.trim(text))


def padded_id(text: ColumnOrName) -> Column:
    """Left-pad a facility id to restore its leading zeros; return null for a blank id.

    Longer ids are never truncated, because that would merge an annex with its main hospital.
    """
    trimmed = F.trim(text)
    return F.when(F.length(trimmed) >= ID_WIDTH, trimmed).when(
        trimmed != "", F.lpad(trimmed, ID_WIDTH, "0")
    )


def five_digit_zip(text: ColumnOrName) -> Column:
    """Left-pad a short ZIP code with zeros and truncate a ZIP+4 code to its first five characters."""
    return F.lpad(F.trim(text), ZIP_WIDTH, "0")
