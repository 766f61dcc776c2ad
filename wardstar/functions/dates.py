"""Export date parsing and UTC date helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

# Export dates use the MM/dd/yyyy format. Year 0000 is invalid.
_EXPORT_DATE = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"


def to_export_date(text: ColumnOrName) -> Column:
    """Parse a date in strict MM/dd/yyyy format, returning null for malformed or invalid dates.

    Casting a rearranged ISO string avoids the cost of a date formatter and an exception per invalid value.
    """
    text = as_column(text)
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return F.when(text.rlike(_EXPORT_DATE), iso_date.try_cast("date"))


def time_bucket(instant: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def is_at_or_after(instant: ColumnOrName, epoch_micros: int) -> Column:
    """Check that a timestamp is at or after `epoch_micros`, in a form that allows predicate pushdown."""
    return as_column(instant) >= F.timestamp_micros(F.lit(epoch_micros))


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def utc_month(instant: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(instant), "month")
