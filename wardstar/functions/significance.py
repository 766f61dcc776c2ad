"""Correlation p-values, implemented as column expressions to scale to any number of groups.

If t follows Student's distribution with f degrees of freedom, the Fisher transform u = atanh(rho)
has a density proportional to cosh(u) ** -f. This density is smooth for every f, so the same
numerical integration works for sample sizes from three pairs to a trillion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.functions import ColumnOrName, as_column

# These keep the error of Simpson's rule below 1e-8. Integration stops at e ** -30 of the peak density.
_INTEGRATION_STEPS = 1_000
_LOG_DECAY = 30


def correlation_p_value(rho: ColumnOrName, n_pairs: ColumnOrName) -> Column:
    """Compute a correlation's two-sided p-value from Student's t with `n_pairs` - 2 degrees of freedom."""
    abs_rho = F.abs(as_column(rho))
    dof = as_column(n_pairs) - 2
    end = F.asinh(F.sqrt(F.expm1(F.try_divide(F.lit(2 * _LOG_DECAY), dof))))
    start = F.least(F.atanh(F.least(abs_rho, F.lit(1.0))), end)
    p_value = F.try_divide(
        _integrate_density(start, end, dof), _integrate_density(F.lit(0.0), end, dof)
    )
    return F.when(abs_rho.isNotNull() & (dof > 0), F.least(p_value, F.lit(1.0)))


def _integrate_density(start: Column, end: Column, dof: Column) -> Column:
    """Integrate the density with Simpson's rule, up to a constant factor."""

    def add_term(acc: Column, step: Column) -> Column:
        weight = F.when(step % _INTEGRATION_STEPS == 0, 1).otherwise(2 + 2 * (step % 2))
        sinh_u = F.sinh(start + (end - start) * step / _INTEGRATION_STEPS)
        return acc + weight * F.exp(-dof / 2 * F.log1p(F.pow(sinh_u, 2)))

    return (end - start) * F.aggregate(
        F.sequence(F.lit(0), F.lit(_INTEGRATION_STEPS)), F.lit(0.0), add_term
    )
