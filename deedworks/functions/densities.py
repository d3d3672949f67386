"""Log densities of the candidate price distributions, evaluated on Arrow batches on executors.

Each likelihood pass evaluates hundreds of parameter sets per value. As Column expressions, the
thirteen formulas exceed the JVM's compilation limits and run about 30x slower than NumPy.
Each takes ``z = (x - loc) / scale``, followed by its shape parameters in the conventional order.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from numpy.polynomial.chebyshev import cheb2poly, chebinterpolate
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOG_ROOT_TWO_PI = math.log(2 * math.pi) / 2


def _normal_logpdf(z):
    return -z * z / 2 - LOG_ROOT_TWO_PI


def _tail_correction(y: float) -> float:
    """Compute ln(Phi(-x) / t) + x * x / 2, where t = 3 / (3 + x) and y = 2t - 1; smooth in y."""
    t = (y + 1) / 2
    x = 3 / t - 3
    if x < 6:
        return math.log(math.erfc(x / math.sqrt(2)) / 2 / t) + x * x / 2
    hazard = reduce(lambda acc, k: x + k / acc, range(60, 0, -1), x)
    return -math.log(hazard * t) - LOG_ROOT_TWO_PI


# Polynomial approximation of _tail_correction, highest degree first. The resulting normal tail
# probability is accurate to 13 digits.
TAIL_POLYNOMIAL = cheb2poly(chebinterpolate(np.vectorize(_tail_correction), 21))[::-1]


def _log_normal_cdf(x):
    """Compute the standard normal log CDF without losing accuracy in either tail."""
    t = 3 / (3 + np.abs(x))
    y, log_tail = 2 * t - 1, np.zeros_like(t)
    for coefficient in TAIL_POLYNOMIAL:
        log_tail *= y
        log_tail += coefficient
    log_tail += np.log(t) - x * x / 2
    return np.where(x < 0, log_tail, np.log1p(-np.exp(log_tail)))


def _lognormal_logpdf(z, s):
    return _normal_logpdf(np.log(z) / s) - np.log(s * z)


def _log_gamma_logpdf(log_ratio, shape):
    """Compute the log density of ln(y / shape) for gamma-distributed y, stable for large shapes."""
    if shape < 100:
        constant = shape * math.log(shape) - shape - math.lgamma(shape)
    else:
        constant = (
            math.log(shape) / 2
            - LOG_ROOT_TWO_PI
            - 1 / (12 * shape)
            + 1 / (360 * shape**3)
        )
    return shape * (log_ratio - np.expm1(log_ratio)) + constant


def _student_t_logpdf(z, df):
    constant = (
        math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - math.log(df * math.pi) / 2
    )
    return constant - (df + 1) / 2 * np.log1p(z * z / df)


def _alpha_logpdf(z, a):
    return (
        _normal_logpdf(a - 1 / z)
        - 2 * np.log(z)
        - math.log(math.erfc(-a / math.sqrt(2)) / 2)
    )


LOG_DENSITIES = {
    "uniform": np.zeros_like,
    "norm": _normal_logpdf,
    "expon": np.negative,
    "wald": lambda z: _normal_logpdf((z - 1) / np.sqrt(z)) - 1.5 * np.log(z),
    "lognorm": _lognormal_logpdf,
    "lognorm_zero": _lognormal_logpdf,
    "exponnorm": lambda z, k: (0.5 / k - z) / k
    + _log_normal_cdf(z - 1 / k)
    - math.log(k),
    "powerlognorm": lambda z, c, s: (
        math.log(c)
        + _lognormal_logpdf(z, s)
        + (c - 1) * _log_normal_cdf(-np.log(z) / s)
    ),
    "skewnorm": lambda z, a: math.log(2) + _normal_logpdf(z) + _log_normal_cdf(a * z),
    "gamma": lambda z, a: _log_gamma_logpdf(np.log(z / a), a) - np.log(z),
    "loggamma": lambda z, c: _log_gamma_logpdf(z - math.log(c), c),
    "alpha": _alpha_logpdf,
    "t": _student_t_logpdf,
    "chi": lambda z, df: _log_gamma_logpdf(np.log(z * z / df), df / 2) - np.log(z / 2),
}


class Distribution(NamedTuple):
    """A distribution family with its shape, location and scale parameters."""

    family: str
    shapes: Sequence[float]
    loc: float
    scale: float


def log_density(distribution: Distribution, values: np.ndarray) -> np.ndarray:
    """Evaluate the log density at ``values``, which must lie in the distribution's support."""
    family, shapes, loc, scale = distribution
    with np.errstate(all="ignore"):
        return LOG_DENSITIES[family]((values - loc) / scale, *shapes) - math.log(scale)


def _has_free_power(candidate: Distribution) -> bool:
    return candidate.family == "powerlognorm" and candidate.shapes[0] is None


def likelihood_sums(
    candidates: Sequence[Distribution], values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return two weighted sums per candidate, additive across batches, for ``finalize_candidate``.

    The first sums the log densities and may be ``-inf`` for a very poor fit; the second is zero.
    A ``powerlognorm`` whose power is None instead sums its lognormal's log hazard and log survival.
    """

    def compute_sums(candidate: Distribution) -> tuple[float, float]:
        if not _has_free_power(candidate):
            return (log_density(candidate, values) * weights).sum(), 0.0
        _, (_, s), loc, scale = candidate
        log_survival = _log_normal_cdf((math.log(scale) - np.log(values - loc)) / s)
        log_hazard = (
            log_density(Distribution("lognorm", [s], loc, scale), values) - log_survival
        )
        return (log_hazard * weights).sum(), (log_survival * weights).sum()

    with np.errstate(all="ignore"):
        return np.array([compute_sums(candidate) for candidate in candidates])


def finalize_candidate(
    candidate: Distribution, sums: np.ndarray, n: int
) -> tuple[Distribution, float]:
    """Return the candidate and its log-likelihood, setting a free power to its closed-form MLE."""
    if not _has_free_power(candidate):
        return candidate, float(sums[0])
    with np.errstate(all="ignore"):
        power = float(-n / sums[1])
        log_likelihood = float(sums[0] + n * (np.log(power) - 1))
    return candidate._replace(shapes=(power, candidate.shapes[1])), log_likelihood
