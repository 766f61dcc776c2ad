"""Overflow-safe mean aggregations that stay finite for any finite input, including extreme outliers."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.functions import ColumnOrName, as_column

# Leaves headroom to sum 2 ** 63 rows with 64-bit weights. Scaling by a power of two preserves the mantissa.
_OVERFLOW_SCALE = 2.0**128


def mean(value: ColumnOrName) -> Column:
    """Compute `avg`, even when the sum of the values overflows a double."""
    return _overflow_safe_mean(F.avg, as_column(value))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Compute the weighted mean of non-null values with a positive weight, or null if there are none."""
    value = as_column(value)
    weight = as_column(weight)
    valid_weight = F.when(value.isNotNull() & (weight > 0), weight)
    return _overflow_safe_mean(
        lambda values: F.sum(values * valid_weight) / F.sum(valid_weight), value
    )


def _overflow_safe_mean(mean_fn: Callable[[Column], Column], value: Column) -> Column:
    """Apply `mean_fn`, rescaling only on overflow because scaling makes very small values underflow."""
    unscaled = mean_fn(value)
    return F.when(F.abs(unscaled) < math.inf, unscaled).otherwise(
        mean_fn(value / _OVERFLOW_SCALE) * _OVERFLOW_SCALE
    )
