"""Two-way fixed effects regression by least squares, for any number of factor levels.

All rows in a cell (a combination of levels of the two factors) share one fitted value, so only cell
counts and means are needed. One factor is absorbed by demeaning. The other factor's effects are
solved with the conjugate gradient method, which needs at most about one iteration per level.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.errors import ConvergenceError
from wardstar.operators.relational import join_null_safe
from wardstar.operators.skew import salted_join
from wardstar.sources.scratch import materialize_with_metrics

# The fit has converged when the per-level mean residuals, relative to the values, fall below this tolerance.
_CONVERGENCE_TOLERANCE = 1e-13

# Rounding error can make the conjugate gradient method need more iterations than there are levels.
_PASSES_PER_LEVEL = 4


def with_two_way_fit(
    df: DataFrame, target: str, absorbed: str, other: str, name: str
) -> DataFrame:
    """Add the fitted values of `target` as the column `name`. Null is treated as a factor level.

    `other` should be the factor with fewer levels. `df` is read three times, so materialize it
    first if it is expensive to compute.
    """
    factors = [absorbed, other]
    row_count, max_abs = df.agg(F.count("*"), F.max(F.abs(target))).first()
    scale, size = max_abs or 1.0, F.col("_size")
    aggregates = F.count("*").alias("_size"), F.avg(F.col(target) / scale).alias(
        "_mean"
    )
    cells = df.groupBy(*factors).agg(*aggregates)
    cells, cell_metrics = materialize_with_metrics(
        cells, count=F.count("*"), squares=F.sum(size * F.col("_mean") ** 2)
    )

    def demean(cell_values: DataFrame) -> DataFrame:
        """Subtract the weighted mean of each absorbed level from its cells' `_value`."""
        means = cell_values.groupBy(absorbed).agg(
            (F.sum(size * F.col("_value")) / F.sum(size)).alias("_level")
        )
        joined = salted_join(
            cell_values, means, [absorbed], row_bound=cell_metrics["count"]
        )
        return joined.withColumn("_value", F.col("_value") - F.col("_level"))

    def join_to_cells(levels: DataFrame, column: str) -> DataFrame:
        lookup = levels.select(other, F.col(column).alias("_value"))
        return salted_join(cells, lookup, [other], row_bound=cell_metrics["count"])

    level_mean = F.sum(size * F.col("_value")) / F.sum(size)
    residual = F.col("_residual")
    direction = F.col("_direction")
    matvec = F.col("_image")
    levels = demean(cells.withColumn("_value", F.col("_mean"))).groupBy(other)
    levels = levels.agg(F.sum(size).alias("_size"), level_mean.alias("_residual"))
    levels, iterations = (
        levels.withColumns({"_effect": F.lit(0.0), "_direction": residual}),
        0,
    )
    while row_count:
        matvec_df = (
            demean(join_to_cells(levels, "_direction"))
            .groupBy(other)
            .agg(level_mean.alias("_image"))
        )
        levels, metrics = materialize_with_metrics(
            join_null_safe(levels.drop("_image"), matvec_df, [other]),
            count=F.count("*"),
            left=F.sum(size * residual * residual),
            curvature=F.sum(size * direction * matvec),
            images=F.sum(size * matvec * matvec),
            overlap=F.sum(size * residual * matvec),
        )
        if metrics["left"] <= _CONVERGENCE_TOLERANCE**2 * cell_metrics["squares"]:
            break
        iterations += 1
        if (
            iterations > _PASSES_PER_LEVEL * metrics["count"]
            or not metrics["curvature"] > 0
        ):
            raise ConvergenceError(
                f"the effects of {other} on {target} did not settle in {iterations} passes"
            )
        alpha = metrics["left"] / metrics["curvature"]
        beta = (alpha * metrics["images"] - metrics["overlap"]) / metrics["curvature"]
        updates = {
            "_effect": F.col("_effect") + alpha * direction,
            "_residual": residual - alpha * matvec,
        }
        levels = levels.withColumns(updates).withColumn(
            "_direction", residual + beta * direction
        )

    cell_residuals = demean(
        join_to_cells(levels, "_effect").withColumn(
            "_value", F.col("_mean") - F.col("_value")
        )
    )
    fitted = cell_residuals.select(
        *factors, ((F.col("_mean") - F.col("_value")) * scale).alias(name)
    )
    return salted_join(df, fitted, factors, row_bound=row_count)
