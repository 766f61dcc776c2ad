"""Surrogate keys, content hashes and deterministic sampling, all derived solely from row values."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from wardstar.functions import ColumnOrName, as_column
from wardstar.functions.numbers import plain_decimal

# Placeholder for nulls in a surrogate key. Uses the dbt_utils token to stay compatible with existing keys.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# Characters with a short JSON escape sequence, and the character that follows the backslash in each.
_ESCAPED_CHARACTERS = '"\\\b\f\n\r\t'
_ESCAPE_LETTERS = '"\\bfnrt'

# Number of 64-bit hashes per row. Summing them in 16-bit slices avoids overflow for up to 10**14 rows.
_NUM_HASHES = 2
_SLICE_BITS = 16

# The probability of a larger sample is below 1e-10.
_MAX_POISSON_DRAW = 12


def surrogate_key(*key_columns: ColumnOrName) -> Column:
    """Return the MD5 hash of the natural key columns, cast to strings and joined with hyphens."""
    key_parts = [
        F.coalesce(as_column(column).cast("string"), F.lit(NULL_KEY_PART))
        for column in key_columns
    ]
    return F.md5(F.concat_ws("-", *key_parts))


def canonical_json(schema: StructType) -> Column:
    """Serialize the columns of `schema` as a compact, ASCII-only JSON object with recursively sorted keys."""
    return json_object(
        {
            field.name: json_value(field.name, field.dataType)
            for field in _sorted_fields(schema)
        }
    )


def json_object(members: Mapping[str, Column]) -> Column:
    """Build a JSON object from already serialized values, preserving member order."""
    pairs = [F.concat(F.lit(f'"{name}":'), value) for name, value in members.items()]
    return F.concat(F.lit("{"), F.concat_ws(",", *pairs), F.lit("}"))


def json_array(items: Column) -> Column:
    """Build a JSON array from already serialized items."""
    return F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))


def json_value(value: ColumnOrName, data_type: DataType) -> Column:
    """Serialize a value as canonical JSON."""
    value = as_column(value)
    if isinstance(data_type, StringType):
        serialized = F.concat(F.lit('"'), _json_escape(value), F.lit('"'))
    elif isinstance(data_type, DoubleType):
        serialized = plain_decimal(value)
    elif isinstance(data_type, ArrayType):
        serialized = json_array(
            F.transform(value, lambda item: json_value(item, data_type.elementType))
        )
    elif isinstance(data_type, StructType):
        members = {
            field.name: json_value(value[field.name], field.dataType)
            for field in _sorted_fields(data_type)
        }
        serialized = F.when(value.isNotNull(), json_object(members))
    else:
        serialized = value.cast("string")
    return F.coalesce(serialized, F.lit("null"))


def _sorted_fields(schema: StructType) -> list[StructField]:
    return sorted(schema, key=lambda field: field.name)


def _json_escape(text: Column) -> Column:
    def escape(character: Column) -> Column:
        short_escape = F.concat(
            F.lit("\\"), F.translate(character, _ESCAPED_CHARACTERS, _ESCAPE_LETTERS)
        )
        utf16_hex = F.lower(F.hex(F.encode(character, "UTF-16BE")))
        return (
            F.when(F.lit(_ESCAPED_CHARACTERS).contains(character), short_escape)
            .when(character.between(" ", "~"), character)
            .otherwise(F.regexp_replace(utf16_hex, "....", r"\\u$0"))
        )

    characters = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    escaped = F.array_join(F.transform(characters, escape), "")
    return F.when(text.rlike(r'[^ -~]|["\\]'), escaped).otherwise(text)


def row_hash(columns: Sequence[str]) -> Column:
    """Return a null-safe 128-bit hash of the given columns; equal rows have equal hashes."""
    # Spark's hash skips nulls, so include a null indicator for each column.
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), name)]
    return F.array(
        *[F.xxhash64(F.lit(seed), *hash_inputs) for seed in range(_NUM_HASHES)]
    )


def combined_hash(row_hashes: ColumnOrName) -> Column:
    """Aggregate `row_hash` values into an order-independent digest, or null if there are no rows.

    Summing the hashes allows map-side partial aggregation and keeps duplicate rows from canceling out.
    """
    row_hashes = as_column(row_hashes)
    slice_sums = [
        F.sum(
            F.shiftright(row_hashes[hash_index], shift).bitwiseAND(2**_SLICE_BITS - 1)
        )
        for hash_index in range(_NUM_HASHES)
        for shift in range(0, 64, _SLICE_BITS)
    ]
    row_count = F.count(row_hashes)
    return F.when(row_count > 0, F.sha2(F.concat_ws(":", row_count, *slice_sums), 256))


def deterministic_uniform(*columns: ColumnOrName) -> Column:
    """Return a uniform sample in [0, 1), derived from a hash of the columns so it is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def uniform_to_poisson(uniform: ColumnOrName) -> Column:
    """Convert a `deterministic_uniform` sample to a Poisson sample with mean 1 using the inverse CDF."""
    uniform = as_column(uniform)
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_DRAW)
    )
    sample = F.when(uniform < next(cdf), 0)
    for count, threshold in enumerate(cdf, start=1):
        sample = sample.when(uniform < threshold, count)
    return sample.otherwise(_MAX_POISSON_DRAW)
