"""Threshold-based band lookup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_band(
    df: DataFrame,
    value_column: str,
    bands: DataFrame,
    threshold_column: str,
    band_column: str,
) -> DataFrame:
    """Add the struct `band_column`, holding the band with the greatest threshold at or below the value.

    The band is null if the value is null or below every threshold. `bands` is a small, manually
    maintained table, so it is sent to each task as one array, which avoids joining or shuffling `df`.
    """
    all_bands = bands.agg(
        F.collect_list(
            F.struct(threshold_column, *bands.drop(threshold_column).columns)
        )
    ).scalar()
    eligible_bands = F.filter(
        band_column, lambda band: band[threshold_column] <= F.col(value_column)
    )
    return df.withColumn(band_column, all_bands).withColumn(
        band_column, F.array_max(eligible_bands)
    )
