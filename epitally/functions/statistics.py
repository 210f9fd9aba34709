"""Confidence limits and p-values as column expressions that run in the JVM, without Python UDFs."""

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitally.functions.columns import quote_identifier

EXACT_LIMIT_THRESHOLD = 10
MIN_P_VALUE = 1e-12

# Apache Commons Math ships with Spark, so its special functions are available on every executor.
_GAMMA_FUNCTIONS = "org.apache.commons.math3.special.Gamma"

# Step size and points per side for the trapezoidal rule. Both keep the error below double-precision rounding error.
_STEP, _POINTS = 0.125, 320


def normal_quantile(alpha: float) -> float:
    """Return the two-sided standard normal critical value for significance level ``alpha``."""
    return NormalDist().inv_cdf(1 - alpha / 2)


def poisson_lower(name: str, alpha: float = 0.05) -> Column:
    """Return a Poisson count's lower confidence limit: null for zero, exact below ten, else Byar's approximation."""
    exact_limits = [
        "NULL",
        *(
            f"{_solve_poisson_mean(k - 1, 1 - alpha / 2)!r}D"
            for k in range(1, EXACT_LIMIT_THRESHOLD)
        ),
    ]
    return _poisson_limit(
        quote_identifier(name), exact_limits, shift=0, z=-normal_quantile(alpha)
    )


def poisson_upper(name: str, alpha: float = 0.05) -> Column:
    """Return a Poisson count's upper confidence limit: exact below ten, else Byar's approximation."""
    exact_limits = [
        f"{_solve_poisson_mean(k, alpha / 2)!r}D" for k in range(EXACT_LIMIT_THRESHOLD)
    ]
    return _poisson_limit(
        quote_identifier(name), exact_limits, shift=1, z=normal_quantile(alpha)
    )


def chi_square_p_value(statistic: str, dof: str) -> Column:
    """Return the upper-tail p-value of a chi-square statistic, or 1 for zero degrees of freedom."""
    x = quote_identifier(statistic)
    k = quote_identifier(dof)
    p_value = f"double(java_method('{_GAMMA_FUNCTIONS}', 'regularizedGammaQ', {k} / 2D, {x} / 2D))"
    return _zero_small_p_value(
        f"CASE WHEN {x} >= 0 AND {k} = 0 THEN 1D WHEN {x} >= 0 AND {k} > 0 THEN {p_value} END"
    )


def student_t_p_value(statistic: str, dof: str) -> Column:
    """Return the two-sided p-value of a t statistic with k degrees of freedom.

    Integrates (1 + t^2 (1 + e^2u) / k)^(-k / 2) / (pi cosh u) over all u, following Craig (1991). Every term is
    positive and, unlike the incomplete beta function, retains its precision for arbitrarily large k.
    """
    t_squared = f"pow({quote_identifier(statistic)}, 2)"
    k = f"double({quote_identifier(dof)})"
    u = f"({_STEP!r}D * _point)"
    term = f"exp(-{k} / 2 * log1p({t_squared} * (1 + exp(2 * {u})) / {k})) / cosh({u})"
    p_value = f"aggregate(sequence(-{_POINTS}, {_POINTS}), 0D, (_sum, _point) -> _sum + {term}) * {_STEP!r}D / pi()"
    return _zero_small_p_value(
        f"CASE WHEN {t_squared} >= 0 AND {k} > 0 THEN least({p_value}, 1D) END"
    )


def geometric_mean(name: str) -> Column:
    """Aggregate a column to the geometric mean of its positive values, or null if there are none."""
    return F.expr(
        f"exp(avg(ln({quote_identifier(name)})) FILTER (WHERE {quote_identifier(name)} > 0))"
    )


def log_ratio_standard_error(
    rate: str, variance: str, other_rate: str, other_variance: str
) -> Column:
    """Return the standard error of the log ratio of two independent rates, or null unless both are positive."""
    a, var_a, b, var_b = map(
        quote_identifier, (rate, variance, other_rate, other_variance)
    )
    return F.expr(
        f"CASE WHEN {a} > 0 AND {b} > 0 THEN sqrt({var_a} / {a} / {a} + {var_b} / {b} / {b}) END"
    )


def ratio_inference(
    ratio: str, standard_error: str, alpha: float = 0.05
) -> dict[str, Column]:
    """Compute ``z_score``, ``ratio_lower`` and ``ratio_upper`` from a ratio and the standard error of its logarithm."""
    r = quote_identifier(ratio)
    se = quote_identifier(standard_error)
    z = normal_quantile(alpha)
    formulas = {
        "z_score": f"ln({r}) / {se}",
        "ratio_lower": f"{r} * exp(-{z!r}D * {se})",
        "ratio_upper": f"nullif({r} * exp({z!r}D * {se}), double('Infinity'))",
    }
    return {
        name: F.expr(f"CASE WHEN {r} > 0 AND {se} > 0 THEN {formula} END")
        for name, formula in formulas.items()
    }


def _poisson_limit(count: str, exact_limits: list[str], shift: int, z: float) -> Column:
    m = f"({count} + {shift}D)"
    return F.expr(
        f"""CASE WHEN {count} < {EXACT_LIMIT_THRESHOLD} THEN get(array({", ".join(exact_limits)}), int({count}))
                 ELSE {m} * pow(1 - 1 / (9 * {m}) + {z!r}D / (3 * sqrt({m})), 3) END"""
    )


@cache
def _solve_poisson_mean(count: int, probability: float) -> float:
    """Use bisection to find the Poisson mean for which the CDF at ``count`` equals ``probability``."""
    low, high = 0.0, 200.0
    while low < (mid := (low + high) / 2) < high:
        cdf = math.exp(-mid) * sum(mid**k / math.factorial(k) for k in range(count + 1))
        low, high = (mid, high) if cdf > probability else (low, mid)
    return mid


def _zero_small_p_value(probability: str) -> Column:
    return F.expr(f"IF({probability} < {MIN_P_VALUE!r}D, 0D, {probability})")
