"""Number parsing and formatting. Invalid input returns null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.functions import ColumnOrName, as_column

# Stricter than Spark's cast, which also accepts "12d", "0x1p3", "NaN" and "inf".
_DECIMAL = r"^ *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# Unsigned integers that need no rounding and always fit in 32 bits.
_SMALL_COUNT = r"^[0-9]{1,9}\z"

# Decimals of up to 15 digits map to distinct doubles; 17 digits uniquely identify any double.
_SAFE_DIGITS = 15
_MAX_DIGITS = 17


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite number with optional surrounding spaces, sign, decimal point and exponent."""
    text = as_column(text)
    # Modulo infinity leaves finite values unchanged and turns an overflow such as "1e999" into NaN.
    # Comparing with infinity instead would parse the string twice.
    finite = F.nanvl(text.try_cast("double") % math.inf, F.lit(None))
    return F.when(text.rlike(_DECIMAL), finite)


def to_whole_number(text: ColumnOrName) -> Column:
    """Parse a whole number that fits in 32 bits, e.g. "2026.0" becomes 2026."""
    value = to_number(text)
    return F.when(value % 1 == 0, value.try_cast("int"))


def to_rounded_number(text: ColumnOrName) -> Column:
    """Parse a number and round it to the nearest 32-bit integer, with ties away from zero."""
    text = as_column(text)
    # Rounding converts through a decimal string, so small integers (the common case) skip it.
    rounded = F.round(to_number(text)).try_cast("int")
    return F.when(text.rlike(_SMALL_COUNT), text.try_cast("int")).otherwise(rounded)


def plain_decimal(value: ColumnOrName) -> Column:
    """Format a double as the shortest plain decimal that round-trips: "6.0", never "1.0E7"."""
    value = as_column(value)
    text = value.cast("string")
    # Java's default formatting is correct unless it has an exponent or may include a redundant digit.
    needs_reformat = text.contains("E") | (F.length(text) > _SAFE_DIGITS + 1)
    sign = F.when(value < 0, "-").otherwise("")
    return F.when(
        needs_reformat, F.concat(sign, _shortest_digits(F.abs(value)))
    ).otherwise(text)


def _shortest_digits(magnitude: Column) -> Column:
    def try_precision(acc: Column, precision: Column) -> Column:
        candidate = F.printf(F.format_string("%%.%de", precision), magnitude)
        return F.coalesce(acc, F.when(candidate.cast("double") == magnitude, candidate))

    precisions = F.sequence(F.lit(0), F.lit(_MAX_DIGITS - 1))
    return F.aggregate(
        precisions,
        F.lit(None).cast("string"),
        try_precision,
        _expand_scientific_notation,
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.translate(F.substring_index(scientific, "e", 1), ".", "")
    integer_digits = F.substring_index(scientific, "e", -1).cast("int") + 1
    below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -integer_digits), digits)
    padded = F.rpad(digits, F.greatest(F.length(digits), integer_digits + 1), "0")
    return F.when(integer_digits <= 0, below_one).otherwise(
        F.overlay(padded, F.lit("."), integer_digits + 1, 0)
    )
