"""CDFs of the candidate price distributions, as Column expressions.

The gamma and beta functions come from Commons Math, which ships with Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from inspect import signature

from numpy.polynomial import legendre
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    cbrt,
    exp,
    expm1,
    expr,
    least,
    lit,
    log,
    reflect,
    signum,
    sqrt,
    when,
    zip_with,
)

from deedworks.functions.densities import TAIL_POLYNOMIAL


def _call_commons_math(class_name: str, method: str, *args: Column) -> Column:
    target = lit(f"org.apache.commons.math3.special.{class_name}"), lit(method)
    return reflect(*target, *(arg.cast("double") for arg in args)).cast("double")


def _log_normal_cdf(x: Column) -> Column:
    """Compute the standard normal log CDF, using the same polynomial as ``densities``.

    Each ``transform`` binds an intermediate value so it is evaluated only once. The formula is a
    SQL string because building it from Columns takes hundreds of JVM calls.
    """
    correction = reduce(
        "({}) * y + {}".format, (f"{c!r}D" for c in TAIL_POLYNOMIAL.tolist())
    )
    log_tail = f"{correction} + ln(3 / (3 + abs(x))) - x * x / 2"
    tails = f"transform(array(6 / (3 + abs(x)) - 1), y -> {log_tail})"
    formula = expr(
        f"x -> transform({tails}, tail -> if(x < 0, tail, log1p(-exp(tail))))[0]"
    )
    return call_function("transform", array(x), formula)[0]


def _normal_cdf(x: Column) -> Column:
    return exp(_log_normal_cdf(x))


def _gamma_cdf(x: Column, shape: Column) -> Column:
    """Compute the gamma CDF, using the Wilson-Hilferty approximation for shapes of 20,000 or more.

    The exact series needs O(sqrt(shape)) terms, and the approximation is as accurate at that size.
    """
    exact = _call_commons_math(
        "Gamma", "regularizedGammaP", shape, least(x, lit(1e100))
    )
    approx = _normal_cdf(
        (cbrt(x / shape) - 1.0 + 1.0 / (9.0 * shape)) * sqrt(9.0 * shape)
    )
    return when(shape < 20_000, exact).otherwise(approx)


def _student_t_cdf(z: Column, df: Column) -> Column:
    central_prob = _call_commons_math(
        "Beta", "regularizedBeta", z * z / (df + z * z), lit(0.5), df * 0.5
    )
    return 0.5 + 0.5 * signum(z) * central_prob


def _wald_cdf(z: Column) -> Column:
    return _normal_cdf((z - 1.0) / sqrt(z)) + math.exp(2) * _normal_cdf(
        -(z + 1.0) / sqrt(z)
    )


def _owens_t(h: Column, a: Column) -> Column:
    """Compute Owen's T function by Gauss-Legendre quadrature after reducing to ``|a| <= 1``."""
    nodes, weights = map(lit, legendre.leggauss(16))

    def integrate(h_value: Column, upper: Column) -> Column:
        def term(node: Column, weight: Column) -> Column:
            denominator = 1.0 + F.pow(upper * (node + 1.0) * 0.5, 2.0)
            return weight * exp(-0.5 * h_value * h_value * denominator) / denominator

        total = aggregate(
            zip_with(nodes, weights, term), lit(0.0), lambda acc, x: acc + x
        )
        return total * upper / (4 * math.pi)

    abs_a = F.abs(a)
    reduced = (
        0.25
        - (_normal_cdf(h) - 0.5) * (_normal_cdf(abs_a * h) - 0.5)
        - integrate(abs_a * h, 1 / abs_a)
    )
    return signum(a) * when(abs_a <= 1, integrate(h, abs_a)).otherwise(reduced)


CDFS = {
    "uniform": lambda z: z,
    "norm": _normal_cdf,
    "expon": lambda z: -expm1(-z),
    "wald": _wald_cdf,
    "lognorm": lambda z, s: _normal_cdf(log(z) / s),
    "lognorm_zero": lambda z, s: _normal_cdf(log(z) / s),
    "exponnorm": lambda z, k: _normal_cdf(z)
    - exp((0.5 / k - z) / k + _log_normal_cdf(z - 1.0 / k)),
    "powerlognorm": lambda z, c, s: -expm1(c * _log_normal_cdf(-log(z) / s)),
    "skewnorm": lambda z, a: _normal_cdf(z) - 2.0 * _owens_t(z, a),
    "gamma": _gamma_cdf,
    "loggamma": lambda z, c: _gamma_cdf(exp(z), c),
    "alpha": lambda z, a: _normal_cdf(a - 1.0 / z) / _normal_cdf(a),
    "t": _student_t_cdf,
    "chi": lambda z, df: _gamma_cdf(0.5 * z * z, 0.5 * df),
}


def cdf(z: Column, family: Column, shapes: Column, families: Iterable[str]) -> Column:
    """Evaluate the CDF of each row's distribution family, which must be in ``families``.

    ``z`` is ``(x - loc) / scale`` and must lie in the support.
    """
    cases = when(lit(False), 0.0)
    for name in families:
        shape_count = len(signature(CDFS[name]).parameters) - 1
        cases = cases.when(
            family == name, CDFS[name](z, *(shapes[i] for i in range(shape_count)))
        )
    return cases
