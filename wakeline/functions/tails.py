"""Tail probabilities of test statistics, floored at ``MIN_P_VALUE``.

Arguments are SQL expressions, usually column names. Each function sums a short series per row, so
use them on aggregated data with one row per test.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MIN_P_VALUE = 1e-6

# Below this the Kolmogorov tail is 1 to double precision; above it 32 terms reach that precision.
_KOLMOGOROV_MIN_DISTANCE = 0.15
_KOLMOGOROV_TERMS = 32
# Shift the argument by this much so that four terms of Stirling's series are accurate to 1e-12.
_STIRLING_SHIFT = 10


def kolmogorov_tail(scaled_distance: str) -> Column:
    """Return the asymptotic p-value of a Kolmogorov-Smirnov distance scaled by sample size."""
    x = f"({scaled_distance})"
    series = (
        f"aggregate(sequence(1, {_KOLMOGOROV_TERMS}), 0D,"
        f" (total, k) -> total - 2 * pow(-1, k) * exp(-2 * pow(k * {x}, 2)))"
    )
    return _clamp_p_value(f"if({x} < {_KOLMOGOROV_MIN_DISTANCE}, 1, {series})")


def chi_square_tail(statistic: str, degrees_of_freedom: str) -> Column:
    """Return the chi-square upper tail, using the power series of the incomplete gamma function."""
    x = f"(double({statistic}) / 2)"
    a = f"(double({degrees_of_freedom}) / 2)"
    # Both the series terms and the tail probability are negligible this far above the mean.
    cutoff = f"int(12 * sqrt({a}) + 20)"
    first_term = f"exp({a} * ln({x}) - {x} - {_log_gamma(f'{a} + 1')})"
    lower_tail = (
        f"aggregate(sequence(1, 3 * {cutoff}), struct({first_term} as term, 0D as total),"
        f" (s, k) -> struct(s.term * {x} / ({a} + k) as term, s.total + s.term as total)).total"
    )
    return _clamp_p_value(
        f"case when {x} <= 0 or {a} <= 0 then 1 when {x} > {a} + {cutoff} then 0"
        f" else 1 - {lower_tail} end"
    )


def two_sided_normal_tail(z: str) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return chi_square_tail(f"pow({z}, 2)", "1")


def _log_gamma(argument: str) -> str:
    z = f"({argument} + {_STIRLING_SHIFT})"
    stirling = (
        f"({z} - 0.5D) * ln({z}) - {z} + ln(2 * pi()) / 2 + 1 / (12 * {z})"
        f" - 1 / (360 * pow({z}, 3)) + 1 / (1260 * pow({z}, 5)) - 1 / (1680 * pow({z}, 7))"
    )
    shift = f"aggregate(sequence(1, {_STIRLING_SHIFT}), 0D, (total, k) -> total + ln({z} - k))"
    return f"({stirling} - {shift})"


def _clamp_p_value(probability: str) -> Column:
    return expr(f"least(1D, greatest({MIN_P_VALUE}D, {probability}))")
