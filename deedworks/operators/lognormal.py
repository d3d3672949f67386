"""Three-parameter lognormal fitting for any number of groups at once.

For a fixed location, the other two parameters follow from the mean and standard deviation of
``ln(value - loc)``. This reduces the fit to a one-dimensional search over the log of the gap
between the location and the minimum value. Each pass evaluates a few dozen gaps per group with
a regular aggregation and refines the grid around the best, so no group is ever collected into a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    flatten,
    get,
    greatest,
    lit,
    log,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
)

from deedworks.functions.densities import LOG_ROOT_TWO_PI
from deedworks.operators.ranks import weighted_mean
from deedworks.operators.skew import with_group_values
from deedworks.sources.scratch import materialize

INITIAL_GRID_STEPS = 32
REFINEMENT_ROUNDS = 3
REFINEMENT_FACTOR = 8
# Small groups can have a second local maximum at the smallest gap, so track two peaks.
MAX_PEAKS = 2

_GROUP_STAT_COLUMNS = ("n", "_minimum", "_mean")


def fit_lognormal(
    counts: DataFrame, keys: Sequence[str] = (), min_count: int = 2
) -> DataFrame:
    """Fit each group, returning ``n``, ``s``, ``loc``, ``scale`` and maximum ``log_likelihood``.

    The location is constrained to ``[-maximum, minimum - 1]`` for each group. Groups that are
    constant or smaller than ``min_count`` are omitted. ``counts`` should be materialized.
    """
    groups = counts.groupBy(*keys).agg(
        F.sum("weight").alias("n"),
        F.min("value").cast("double").alias("_minimum"),
        F.max("value").cast("double").alias("_maximum"),
        weighted_mean(col("value")).alias("_mean"),
    )
    groups = groups.filter(
        (col("n") >= min_count) & (col("_minimum") < col("_maximum"))
    )
    max_gap = greatest(col("_minimum") + col("_maximum"), lit(1.0))
    curves = _profile_likelihood(
        counts, groups, _geometric_grid(lit(1.0), max_gap, INITIAL_GRID_STEPS), keys
    )
    for _ in range(REFINEMENT_ROUNDS):
        curves = _profile_likelihood(
            counts, curves, _refine_around_peaks(col("_curve")), keys
        )

    best = array_max(transform("_curve", lambda p: struct(p["height"], p.alias("fit"))))
    return curves.select("*", best["fit"].alias("fit")).select(
        *keys,
        "n",
        "fit.s",
        (col("_minimum") - col("fit.gap")).alias("loc"),
        "fit.scale",
        (col("fit.height") * col("n")).alias("log_likelihood"),
    )


def _profile_likelihood(
    counts: DataFrame, groups: DataFrame, gaps: Column, keys: Sequence[str]
) -> DataFrame:
    """Compute each group's best fit at every gap, as a ``_curve`` array sorted by gap."""
    grids = materialize(groups.select(*keys, *_GROUP_STAT_COLUMNS, gaps.alias("_gaps")))
    exploded = with_group_values(counts, grids, keys).withColumn(
        "gap", explode("_gaps")
    )

    # Take logs relative to the mean to avoid catastrophic cancellation in the variance.
    shifted_mean = col("_mean") - col("_minimum") + col("gap")
    shifted_value = col("value") - col("_minimum") + col("gap")
    log_values = exploded.withColumn("_log", log(shifted_value / shifted_mean))
    mu = weighted_mean(col("_log"))
    mean_square = weighted_mean(col("_log") * col("_log"))
    fits = log_values.groupBy(*keys, *_GROUP_STAT_COLUMNS, "gap").agg(
        sqrt(mean_square - mu * mu).alias("s"), (shifted_mean * exp(mu)).alias("scale")
    )
    mean_loglik = -log(col("s") * col("scale")) - LOG_ROOT_TWO_PI - 0.5
    fit = struct("gap", mean_loglik.alias("height"), "s", "scale")
    return fits.groupBy(*keys, *_GROUP_STAT_COLUMNS).agg(
        sort_array(collect_list(fit)).alias("_curve")
    )


def _geometric_grid(low: Column, high: Column, steps: int) -> Column:
    """Return a geometrically spaced grid that includes both endpoints exactly."""
    points = transform(
        sequence(lit(0), lit(steps - 1)), lambda i: low * F.pow(high / low, i / steps)
    )
    return array_append(points, high)


def _refine_around_peaks(curve: Column) -> Column:
    """Return a finer grid of gaps on both sides of the curve's highest local maxima."""

    def with_neighbours(point: Column, index: Column) -> Column:
        left, right = (
            coalesce(get(curve, index + offset), point) for offset in (-1, 1)
        )
        return struct(
            point["height"],
            (point["height"] >= greatest(left["height"], right["height"])).alias(
                "is_peak"
            ),
            left["gap"].alias("low"),
            point["gap"],
            right["gap"].alias("high"),
        )

    def refine_grid(peak: Column) -> Column:
        lower_grid = _geometric_grid(peak["low"], peak["gap"], REFINEMENT_FACTOR)
        return concat(
            lower_grid, _geometric_grid(peak["gap"], peak["high"], REFINEMENT_FACTOR)
        )

    peaks = F.filter(transform(curve, with_neighbours), lambda point: point["is_peak"])
    top_peaks = F.slice(sort_array(peaks, asc=False), 1, MAX_PEAKS)
    return array_distinct(flatten(transform(top_peaks, refine_grid)))
