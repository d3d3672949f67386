"""Maximum-likelihood fitting of thirteen distribution families to ``ranks.value_counts`` output.

Three families have closed-form solutions. The rest are optimised together with Newton's method:
in each iteration, tasks evaluate the candidate parameters of all families on their partition of
the counts, and the partial results are summed. To minimise the number of passes, the optimizers
are warm-started from a fit to a coarse, fixed-size histogram.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, product, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    floor,
    inline,
    lit,
    log1p,
    sqrt,
    struct,
)

from deedworks.functions.densities import (
    Distribution,
    finalize_candidate,
    likelihood_sums,
)
from deedworks.operators.newton import NewtonOptimizer, run_optimizers
from deedworks.operators.ranks import weighted_mean
from deedworks.operators.skew import with_group_values
from deedworks.sources.scratch import literal_table

log = logging.getLogger(__name__)

CLOSED_FORM_FAMILIES = ("uniform", "norm", "expon")
LOWER_BOUNDED_FAMILIES = ("wald", "lognorm", "powerlognorm", "gamma", "alpha", "chi")
UNBOUNDED_FAMILIES = ("exponnorm", "skewnorm", "loggamma", "t")
ALL_FAMILIES = CLOSED_FORM_FAMILIES + LOWER_BOUNDED_FAMILIES + UNBOUNDED_FAMILIES
SIMPLE_FAMILIES = (*CLOSED_FORM_FAMILIES, "lognorm_zero")

FITS_SCHEMA = (
    "family string, shapes array<double>, loc double, scale double,"
    " n bigint, log_likelihood double, converged boolean"
)

COARSE_BINS = 256
# Maximum number of tasks per pass. Each task returns two values per candidate.
MAX_TASKS = 1_024
# Cap on the log of the scale, to keep the scale within the range of a double.
MAX_LOG_SCALE = 640

# A fit has converged if no 1% change to a single parameter improves the mean log-likelihood by
# more than the tolerance.
PROBE_FACTORS = (0.99, 1.01)
CONVERGENCE_TOLERANCE = 1e-4

# Shape bounds for each unbounded family, in its logarithmic search space. At these bounds a
# family is nearly identical to its limiting normal, half-normal or exponential distribution.
_SHAPE_LIMITS = {
    "exponnorm": (-4, 12),
    "skewnorm": (-12, 12),
    "loggamma": (-6, 16),
    "t": (-2, 10),
}
# Far beyond these bounds a skewed density has a sharp cutoff, best placed at the sample minimum
# or maximum. Smooth optimisation cannot reach that solution, so these shapes are tried separately.
_EXTREME_SHAPE = 18
_EXTREME_SHAPES_BY_FAMILY = {
    "exponnorm": (_EXTREME_SHAPE,),
    "skewnorm": (-_EXTREME_SHAPE, _EXTREME_SHAPE),
}


def _compute_moments(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute count, min, max, and the mean and population stddev of the values and their logs.

    Groups with fewer than two distinct values cannot be fitted and are omitted.
    """
    value, log_value = col("value"), F.log("value")
    group_stats = counts.groupBy(*keys).agg(
        F.sum("weight").alias("n"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
        weighted_mean(value).alias("mean"),
        weighted_mean(log_value).alias("log_mean"),
    )
    return (
        with_group_values(
            counts, group_stats.filter(col("minimum") < col("maximum")), keys
        )
        .groupBy(*group_stats.columns)
        .agg(
            sqrt(weighted_mean(F.pow(value - col("mean"), 2))).alias("deviation"),
            sqrt(weighted_mean(F.pow(log_value - col("log_mean"), 2))).alias(
                "log_deviation"
            ),
        )
    )


def fit_simple_families(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fit ``SIMPLE_FAMILIES`` in closed form to each group of positive values."""

    def build_fit(family: str, loc: Column, scale: Column, *shapes: str) -> Column:
        return struct(
            lit(family).alias("family"),
            array(*shapes).cast("array<double>").alias("shapes"),
            loc.cast("double").alias("loc"),
            scale.cast("double").alias("scale"),
        )

    minimum, mean = col("minimum"), col("mean")
    fits = array(
        build_fit("uniform", minimum, col("maximum") - minimum),
        build_fit("norm", mean, col("deviation")),
        build_fit("expon", minimum, mean - minimum),
        build_fit("lognorm_zero", lit(0), exp("log_mean"), "log_deviation"),
    )
    return _compute_moments(counts, keys).select(*keys, inline(fits))


def fit_families(
    counts: DataFrame, families: Sequence[str] = ALL_FAMILIES
) -> DataFrame:
    """Fit the shapes, location and scale of each family; ``counts`` should be materialized.

    The likelihood can diverge as the location approaches the sample minimum, so the location of
    ``LOWER_BOUNDED_FAMILIES`` is constrained to be at least 1 below it. Returns no rows if there
    are fewer than two distinct values.
    """
    return fit_families_from_summary(counts, summarise(counts), families)


def fit_families_from_summary(
    counts: DataFrame, sample: Row | None, families: Sequence[str] = ALL_FAMILIES
) -> DataFrame:
    """Fit families as in ``fit_families``, using a precomputed ``summarise`` result."""
    unknown = set(families) - set(ALL_FAMILIES)
    if unknown:
        raise ValueError(f"Unknown families: {', '.join(sorted(unknown))}")
    if sample is None:
        return literal_table(counts.sparkSession, [], FITS_SCHEMA)

    fits = [
        _fit_closed_form(name, sample)
        for name in families
        if name in CLOSED_FORM_FAMILIES
    ]
    fits += _fit_numerically(
        counts, sample, [name for name in families if name not in CLOSED_FORM_FAMILIES]
    )

    candidate_groups = [[fit, *_probes(fit, sample)] for fit in fits]
    sums = iter(_aggregate_likelihood_sums(counts, list(chain(*candidate_groups))))
    rows = []
    for group in candidate_groups:
        (fit, loglik), *probes = (
            finalize_candidate(candidate, next(sums), sample.n) for candidate in group
        )
        gains = [
            probe_loglik - loglik
            for _, probe_loglik in probes
            if math.isfinite(probe_loglik)
        ]
        rows.append(
            (
                *fit,
                sample.n,
                loglik,
                max(gains, default=0) <= CONVERGENCE_TOLERANCE * sample.n,
            )
        )
    return literal_table(counts.sparkSession, rows, FITS_SCHEMA)


def _aggregate_likelihood_sums(
    counts: DataFrame, candidates: Sequence[Distribution]
) -> np.ndarray:
    """Compute ``likelihood_sums`` over all counts in a single job without a shuffle."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(candidates), 2))
        for batch in batches:
            sums += likelihood_sums(
                candidates, *(column.to_numpy() for column in batch.columns)
            )
        yield pa.record_batch({"sum": sums.ravel()})

    partial_sums = (
        counts.select("value", "weight")
        .coalesce(MAX_TASKS)
        .mapInArrow(score_partition, "sum double")
    )
    return (
        partial_sums.toArrow()["sum"]
        .to_numpy()
        .reshape(-1, len(candidates), 2)
        .sum(axis=0)
    )


def _fit_closed_form(family: str, sample: Row) -> Distribution:
    loc, scale = {
        "uniform": (sample.minimum, sample.maximum - sample.minimum),
        "norm": (sample.mean, sample.deviation),
        "expon": (sample.minimum, sample.mean - sample.minimum),
    }[family]
    return Distribution(family, (), float(loc), float(scale))


def _probes(fit: Distribution, sample: Row) -> list[Distribution]:
    """Return the feasible single-parameter perturbations of a numerical fit."""
    if fit.family in CLOSED_FORM_FAMILIES:
        return []
    probes = []
    for factor in PROBE_FACTORS:
        probes.append(fit._replace(scale=fit.scale * factor))
        if fit.family in UNBOUNDED_FAMILIES or fit.loc * factor <= sample.minimum - 1:
            probes.append(fit._replace(loc=fit.loc * factor))
        if fit.shapes:
            # Only the power lognormal has two shapes, and its power is solved for directly.
            probes.append(
                fit._replace(shapes=(*fit.shapes[:-1], fit.shapes[-1] * factor))
            )
    return probes


def _fit_numerically(
    counts: DataFrame, sample: Row, families: Sequence[str]
) -> list[Distribution]:
    def to_distribution(family: str, point: np.ndarray) -> Distribution:
        builder = (
            _build_bounded_distribution
            if family in LOWER_BOUNDED_FAMILIES
            else _build_unbounded_distribution
        )
        return builder(family, sample, *point.tolist())

    def optimize(
        optimizers: Sequence[NewtonOptimizer],
        score: Callable[[list[Distribution]], np.ndarray],
    ) -> None:
        def objective(trials: list[tuple[str, np.ndarray]]) -> np.ndarray:
            candidates = list(starmap(to_distribution, trials))
            scored = zip(candidates, score(candidates), strict=True)
            return (
                np.array([finalize_candidate(*pair, sample.n)[1] for pair in scored])
                / sample.n
            )

        run_optimizers(optimizers, objective)

    coarse_optimizers = [
        opt for family in families for opt in _build_optimizers(family, sample)
    ]
    optimize(
        coarse_optimizers,
        lambda candidates: likelihood_sums(
            candidates, sample.bin_means, sample.bin_sizes
        ),
    )
    exact_optimizers = [
        max(
            (opt for opt in coarse_optimizers if opt.name == family),
            key=lambda opt: opt.height,
        ).resumed()
        for family in families
    ]
    optimize(
        exact_optimizers,
        lambda candidates: _aggregate_likelihood_sums(counts, candidates),
    )
    for opt in exact_optimizers:
        expected_limits = [(0, 0)] if opt.name in LOWER_BOUNDED_FAMILIES else []
        if set(opt.axes_at_limits()).difference(expected_limits):
            log.info(
                "The likelihood of %s only approaches a limit; its fit is near it",
                opt.name,
            )
    return [to_distribution(opt.name, opt.point) for opt in exact_optimizers]


def summarise(counts: DataFrame) -> Row | None:
    """Return the count, min, max, mean, standard deviation and a coarse histogram.

    Bins are narrowest near the minimum, which determines the location parameter. Returns None
    if there are fewer than two distinct values.
    """
    value = col("value")
    aggregates = F.sum("weight"), F.min(value), F.max(value), weighted_mean(value)
    n, minimum, maximum, mean = counts.agg(*aggregates).first()
    if minimum == maximum:
        return None
    offset = (value - minimum).cast("double")
    value_range = float(maximum - minimum)
    position = (offset / value_range + log1p(offset) / math.log1p(value_range)) / 2
    bins = counts.groupBy(floor(position * COARSE_BINS)).agg(
        weighted_mean(value), F.sum("weight"), weighted_mean(F.pow(value - mean, 2))
    )
    _, means, sizes, squared_deviations = np.array(sorted(bins.collect())).T
    return Row(
        n=n,
        minimum=minimum,
        maximum=maximum,
        mean=mean,
        deviation=math.sqrt((sizes * squared_deviations).sum() / n),
        bin_means=means,
        bin_sizes=sizes,
    )


def _build_optimizers(family: str, sample: Row) -> list[NewtonOptimizer]:
    """Build a family's optimizers with their initial points and bounds.

    Coordinates follow the parameters of the ``_build_*_distribution`` functions.
    """
    if family in UNBOUNDED_FAMILIES:
        bounds = [_SHAPE_LIMITS[family], (-50, 50), (-15, 5)]
        optimizers = [
            NewtonOptimizer(family, [(shape, 0, 0)], bounds) for shape in (-1, 1, 3)
        ]
        for extreme in _EXTREME_SHAPES_BY_FAMILY.get(family, ()):
            optimizers.append(
                NewtonOptimizer(
                    family, [(extreme, 0, 0)], [(extreme, extreme), (0, 0), (-15, 5)]
                )
            )
        return optimizers

    log_stddev = math.log(sample.deviation)
    centre = math.log((sample.mean - sample.minimum) / sample.deviation)
    other_bounds = [(centre - 15, centre + 5), (-15, 10)]
    other_starts = [(centre - 0.1, -0.3)]
    if family == "wald":
        other_bounds, other_starts = other_bounds[:1], [other_starts[0][:1]]
    elif family == "powerlognorm":
        other_bounds, other_starts = [*other_bounds, (-7, 12)], [
            (*other_starts[0], stretch) for stretch in (-1, 1)
        ]
    log_gaps = [max(log_stddev + shift, 0) for shift in (-4, -2.5, -1, 1)]
    # The likelihood often has local maxima at both the smallest allowed gap and a larger one.
    gap_searches = ((log_gaps, max(log_stddev, 0) + 7), ([0], 0))
    return [
        NewtonOptimizer(
            family,
            [(log_gap, *rest) for log_gap in starts],
            [(0, max_log_gap), *other_bounds],
        )
        for (starts, max_log_gap), rest in product(gap_searches, other_starts)
    ]


def _build_bounded_distribution(
    family: str,
    sample: Row,
    log_gap: float,
    log_centre: float,
    log_spread: float = 0.0,
    log_stretch: float = 0.0,
) -> Distribution:
    """Build a distribution from its gap below the minimum and its approximate centre and spread.

    Unlike the raw parameters, these are nearly independent, so fewer iterations are needed.
    """
    gap = math.exp(log_gap)
    centre_offset = gap + sample.deviation * math.exp(log_centre)
    ratio = sample.deviation * math.exp(log_spread) / centre_offset
    match family:
        case "wald":
            shapes, scale = (), centre_offset
        case "lognorm":
            shapes, scale = (ratio,), centre_offset
        case "gamma":
            shapes = (ratio**-2,)
            scale = centre_offset * ratio**2
        case "chi":
            shapes = (ratio**-2 / 2,)
            scale = centre_offset * ratio * math.sqrt(2)
        case "alpha":
            shapes = (1 / ratio,)
            scale = centre_offset * math.hypot(1 / ratio, 0.7)
        case _:
            # Increasing s and the scale together approaches the Weibull limit.
            width = min(ratio, MAX_LOG_SCALE)
            stretched = 1 / (math.exp(-2 * log_stretch) / width + 1 / MAX_LOG_SCALE)
            shapes = (None, math.sqrt(width * stretched))
            scale = centre_offset * math.exp(stretched - width)
    return Distribution(family, shapes, sample.minimum - gap, scale)


def _build_unbounded_distribution(
    family: str, sample: Row, shape_axis: float, centre: float, log_spread: float
) -> Distribution:
    """Build a distribution from its shape and its approximate centre and spread."""
    shape = math.sinh(shape_axis) if family == "skewnorm" else math.exp(shape_axis)
    match family:
        case "exponnorm":
            unit_centre = shape
            unit_spread = math.hypot(1, shape)
        case "skewnorm":
            unit_centre = math.tanh(shape_axis) * math.sqrt(2 / math.pi)
            unit_spread = math.sqrt(1 - unit_centre**2)
        case "loggamma":
            unit_centre = math.log(shape + 0.5) - 1 / shape
            unit_spread = math.sqrt(1 / (shape + 0.5) + shape**-2)
        case _:
            unit_centre, unit_spread = 0.0, 1 + 1 / shape
    scale = sample.deviation * math.exp(log_spread) / unit_spread
    if abs(shape_axis) > _EXTREME_SHAPE - 1:
        cutoff_margin = 5 * scale / shape if family == "skewnorm" else 5 * scale
        loc = (sample.minimum if shape > 0 else sample.maximum) - cutoff_margin
    else:
        loc = sample.mean + sample.deviation * centre - scale * unit_centre
    return Distribution(family, (shape,), loc, scale)
