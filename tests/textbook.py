"""Reference densities for the fitted distribution families, independent of the library code."""

from __future__ import annotations

import math

import numpy as np


def _norm_logpdf(x):
    return -x * x / 2 - math.log(2 * math.pi) / 2


@np.vectorize
def _norm_logcdf(x: float) -> float:
    if x < -37:
        return _norm_logpdf(x) - math.log(-x) + math.log1p(-(x**-2) + 3 * x**-4)
    if x > 0:
        return math.log1p(-math.erfc(x / math.sqrt(2)) / 2)
    return math.log(math.erfc(-x / math.sqrt(2)) / 2)


_STANDARD_LOG_DENSITIES = {
    "uniform": lambda z: 0 * z,
    "norm": _norm_logpdf,
    "expon": lambda z: -z,
    "wald": lambda z: -((z - 1) ** 2) / (2 * z) - np.log(2 * math.pi * z**3) / 2,
    "lognorm": lambda z, s: _norm_logpdf(np.log(z) / s) - np.log(s * z),
    "exponnorm": lambda z, k: 1 / (2 * k * k)
    - z / k
    + _norm_logcdf(z - 1 / k)
    - math.log(k),
    "powerlognorm": lambda z, c, s: (
        np.log(c)
        - np.log(s * z)
        + _norm_logpdf(np.log(z) / s)
        + (c - 1) * _norm_logcdf(-np.log(z) / s)
    ),
    "skewnorm": lambda z, a: math.log(2) + _norm_logpdf(z) + _norm_logcdf(a * z),
    "gamma": lambda z, a: (a - 1) * np.log(z) - z - math.lgamma(a),
    "loggamma": lambda z, c: c * z - np.exp(z) - math.lgamma(c),
    "alpha": lambda z, a: _norm_logpdf(a - 1 / z) - 2 * np.log(z) - _norm_logcdf(a),
    "t": lambda z, df: (
        math.lgamma((df + 1) / 2)
        - math.lgamma(df / 2)
        - math.log(df * math.pi) / 2
        - (df + 1) / 2 * np.log(1 + z * z / df)
    ),
    "chi": lambda z, k: (
        (k - 1) * np.log(z) - z * z / 2 - (k / 2 - 1) * math.log(2) - math.lgamma(k / 2)
    ),
}


def log_density(
    family: str, shapes, loc: float, scale: float, x: np.ndarray
) -> np.ndarray:
    return _STANDARD_LOG_DENSITIES[family.removesuffix("_zero")](
        (x - loc) / scale, *shapes
    ) - math.log(scale)


def ks_distance(
    family: str, shapes, loc: float, scale: float, sample: np.ndarray
) -> float:
    """Return the Kolmogorov-Smirnov distance, computing the CDF by numerical integration."""
    values, counts = np.unique(sample.astype(float), return_counts=True)
    tail_grid = values[0] - np.ptp(values) * np.geomspace(1e-9, 1e7, 2_000)
    if family not in ("norm", "exponnorm", "skewnorm", "loggamma", "t"):
        support_grid = loc + (values[-1] - loc) * np.geomspace(1e-13, 1, 2_000)
        tail_grid = np.r_[support_grid, tail_grid[tail_grid > loc]]
    edges = np.union1d(
        values, np.r_[tail_grid, np.linspace(values[0], values[-1], 2_000)]
    )
    nodes, weights = np.polynomial.legendre.leggauss(8)
    half_widths = np.diff(edges)[:, None] / 2
    density = np.exp(
        log_density(
            family, shapes, loc, scale, edges[:-1, None] + half_widths * (nodes + 1)
        )
    )
    fitted_cdf = np.r_[0, np.cumsum((density * half_widths) @ weights)][
        np.searchsorted(edges, values)
    ]
    ecdf = np.cumsum(counts) / len(sample)
    return max(
        (ecdf - fitted_cdf).max(), (fitted_cdf - ecdf + counts / len(sample)).max()
    )


def max_lognormal_log_likelihood(sample: np.ndarray) -> float:
    """Return the maximum log-likelihood over a fine grid spanning the allowed ``loc`` values."""
    log_values = np.log(
        sample
        - sample.min()
        + np.geomspace(1, sample.min() + sample.max(), 1_500)[:, None]
    )
    mean_log_likelihoods = (
        -log_values.mean(axis=1)
        - np.log(2 * math.pi * math.e * log_values.var(axis=1)) / 2
    )
    return len(sample) * mean_log_likelihoods.max()


def max_power_lognormal_log_likelihood(sample: np.ndarray) -> float:
    """Return the maximum log-likelihood from a coarse-to-fine grid search over s and scale.

    ``loc`` is fixed at its upper bound.
    """
    log_values = np.log(sample - sample.min() + 1.0)

    def log_likelihood(log_s: float, log_scale: float) -> float:
        u = (log_values - log_scale) / math.exp(log_s)
        log_survival = _norm_logcdf(-u).sum()
        c = -len(log_values) / min(log_survival, -1e-300)
        return (math.log(c) - log_s - log_values + _norm_logpdf(u)).sum() + (
            c - 1
        ) * log_survival

    log_likelihoods = []
    for log_scale in (5, 10, 20, 50, 100, 200, 400, 700):
        log_s = 2.0
        for radius in (4, 1, 0.25, 0.06, 0.015, 0.004):
            log_s = max(
                log_s + np.linspace(-radius, radius, 9),
                key=lambda x: log_likelihood(x, log_scale),
            )
        log_likelihoods.append(log_likelihood(log_s, log_scale))
    return max(log_likelihoods)
