"""Correlation p-values, implemented as a UDF because Spark SQL has no Student's t distribution.

The UDF processes one row per column pair, never the underlying data.
"""

import math

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cardsieve.functions.shipping import register_module_by_value

MIN_P_VALUE = 1e-100

# Above this, the log-gamma differences lose precision and the normal approximation is more accurate.
_LARGE_DEGREES_OF_FREEDOM = 100_000
_MAX_TERMS = 10_000

register_module_by_value(__name__)


def correlation_p_value(r: Column | str, n_pairs: Column | str) -> Column:
    """Return the two-sided p-value of Pearson's r, or null if r is missing or there are fewer than three pairs."""

    def p_values(correlations: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.array(
            map(two_sided_p_value, correlations.to_pylist(), counts.to_pylist()),
            pa.float64(),
        )

    return arrow_udf(p_values, "double")(r, n_pairs)


def two_sided_p_value(r: float | None, n_pairs: int) -> float | None:
    """Return the probability of an |r| at least this large among ``n_pairs`` independent normal pairs."""
    if r is None or math.isnan(r) or n_pairs < 3:
        return None
    r_squared = r * r
    dof = n_pairs - 2
    if r_squared == 0 or r_squared >= 1:
        return float(r_squared == 0)
    if dof > _LARGE_DEGREES_OF_FREEDOM:
        p_value = _normal_tail(r_squared, dof)
    elif r_squared > 3 / (dof + 5):
        p_value = _incomplete_beta(1 - r_squared, dof / 2, 0.5)
    else:
        p_value = 1 - _incomplete_beta(r_squared, 0.5, dof / 2)
    return p_value if p_value >= MIN_P_VALUE else 0.0


def _normal_tail(r_squared: float, dof: int) -> float:
    """Approximate the p-value using Hill's (1970) normalising transformation of t with its first correction term."""
    scale = dof - 0.5
    z = math.sqrt(-scale * math.log1p(-r_squared))
    return math.erfc((z + (z**3 + 3 * z) / (48 * scale**2)) / math.sqrt(2))


def _incomplete_beta(x: float, a: float, b: float) -> float:
    """Compute I_x(a, b) using the continued fraction in DLMF 8.17.22, for x < (a + 1) / (a + b + 2)."""
    fraction = 1.0
    numerator_ratio = 1.0
    denominator_ratio = 0.0
    for i in range(1, _MAX_TERMS):
        m = i // 2
        factor = -(a + m) * (a + b + m) if i % 2 else m * (b - m)
        term = factor * x / ((a + i - 1) * (a + i))
        numerator_ratio = 1 + term / numerator_ratio
        denominator_ratio = 1 / (1 + term * denominator_ratio)
        fraction *= numerator_ratio * denominator_ratio
        if i % 2 and abs(numerator_ratio * denominator_ratio - 1) < 1e-15:
            break
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / (a * fraction)
