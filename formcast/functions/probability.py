"""Probability, confidence, risk and loss expressions for normally distributed points forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import exp, expr, sqrt, when

from formcast.functions.numeric import as_column, finite_or_null

# Scoring constants, in points: the allowed standard deviation range, the standard deviation of a typical forecast,
# and the continuity correction for integer scores. The variance floor keeps the loss finite at zero variance.
SIGMA_RANGE = (1.0, 25.0)
TYPICAL_SIGMA = 6.7
CONTINUITY_CORRECTION = 0.5
VARIANCE_FLOOR = 1e-6

# Hart's (1968) rational approximation of the normal tail as given by West (2005), highest power first.
_TAIL_NUMERATOR = (
    3.52624965998911e-2,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    8.83883476483184e-2,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
_TAIL_CUTOFF_Z = 37


def _polynomial_sql(coefficients: Sequence[float], x: str) -> str:
    return reduce(
        lambda acc, term: f"({acc} * {x} + {term})",
        (f"{value!r}D" for value in coefficients),
    )


def normal_survival(z: str) -> Column:
    """Return the standard normal survival function of the column named ``z``, accurate to 1e-15.

    Spark has no ``erf``; using plain arithmetic keeps the computation in generated code.
    """
    abs_z = f"abs(`{z}`)"
    ratio = f"{_polynomial_sql(_TAIL_NUMERATOR, abs_z)} / {_polynomial_sql(_TAIL_DENOMINATOR, abs_z)}"
    tail = (
        f"if({abs_z} > {_TAIL_CUTOFF_Z}, 0D, exp(-0.5D * {abs_z} * {abs_z}) * {ratio})"
    )
    return expr(f"abs(if(`{z}` < 0, 1D, 0D) - {tail})")


def threshold_z(
    threshold: Column | float, mu: Column | str, sigma: Column | str
) -> Column:
    """Return the continuity-corrected z-score for scoring at least ``threshold`` points."""
    return (threshold - CONTINUITY_CORRECTION - as_column(mu)) / as_column(sigma)


def confidence_score(probability: Column | str, sigma: Column | str) -> Column:
    """Return the probability in percent, scaled by ``TYPICAL_SIGMA / sigma`` to favour consistent players (0-670)."""
    return as_column(probability) * 100.0 * TYPICAL_SIGMA / as_column(sigma)


def sigma_from_log_var(log_var: Column | str) -> Column:
    return sqrt(exp(log_var))


def gaussian_nll(
    actual: Column | str, mu: Column | str, log_var: Column | str
) -> Column:
    """Return the Gaussian negative log-likelihood, omitting the constant term."""
    error = as_column(actual) - as_column(mu)
    return (as_column(log_var) + error * error / (exp(log_var) + VARIANCE_FLOOR)) * 0.5


def risk_class(sigma: Column | str, low_cut: float, high_cut: float) -> Column:
    """Classify ``sigma`` as ``lock`` (up to ``low_cut``), ``warning`` (up to ``high_cut``) or ``avoid``.

    A null or non-finite ``sigma`` returns null.
    """
    if not SIGMA_RANGE[0] < low_cut < high_cut < SIGMA_RANGE[1]:
        raise ValueError(
            f"cut-offs must rise strictly inside {SIGMA_RANGE}, got {low_cut} and {high_cut}"
        )
    sigma = finite_or_null(sigma)
    return (
        when(sigma <= low_cut, "lock")
        .when(sigma <= high_cut, "warning")
        .when(sigma > high_cut, "avoid")
    )
