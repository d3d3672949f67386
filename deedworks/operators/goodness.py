"""Goodness of fit for value counts: exact Kolmogorov-Smirnov statistics and fitted curves."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    exp,
    from_json,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from deedworks.functions.densities import Distribution, log_density
from deedworks.functions.distributions import cdf
from deedworks.operators.histograms import bin_share, running_bin_share
from deedworks.operators.ranks import running_counts
from deedworks.operators.skew import spread, with_group_values
from deedworks.sources.scratch import literal_table


def ks_test(
    counts: DataFrame,
    fits: DataFrame,
    families: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the group size ``n``, KS statistic ``d`` and asymptotic ``p_value`` to each fit.

    ``d`` is the maximum distance between the fitted and empirical CDFs, evaluated at and just
    below every value so that ties are handled exactly. The p-value is optimistic when the fit
    was estimated from the same data; compare fits by ``d`` instead.
    """
    fit_cols = [column for column in fits.columns if column not in (*keys, "n")]
    fits = fits if keys else fits.coalesce(1)
    group_fits = fits.groupBy(*keys).agg(collect_list(struct(*fit_cols)).alias("_fits"))
    ranked = spread(running_counts(counts, keys))
    joined = with_group_values(ranked, group_fits, keys).select(
        *ranked.columns, inline("_fits")
    )
    return _compute_ks_statistics(
        joined.withColumnRenamed("total", "n"), [*keys, *fit_cols, "n"], families
    )


def ks_test_from_ranks(
    ranked: DataFrame, fits: DataFrame, families: Sequence[str]
) -> DataFrame:
    """Run the KS test in a single pass over the output of ``ranks.materialize_ranks``.

    ``fits`` must contain the total count as ``n``. See ``ks_test`` for the result columns.
    """
    # There is only one fit per family, so embed them as a literal to avoid a separate job.
    fits_json = ",".join(
        text for (text,) in fits.select(to_json(struct("*"))).collect()
    )
    exploded_fits = inline(from_json(lit(f"[{fits_json}]"), ArrayType(fits.schema)))
    return _compute_ks_statistics(
        ranked.select("*", exploded_fits), fits.columns, families
    )


def _compute_ks_statistics(
    df: DataFrame, fit_cols: Sequence[str], families: Sequence[str]
) -> DataFrame:
    """Compute ``d`` and ``p_value`` grouped by ``fit_cols``, given one row per fit and value."""
    cdf_distance = greatest(
        (col("below") + col("weight")) / col("n") - col("cdf"),
        col("cdf") - col("below") / col("n"),
    )
    return (
        df.withColumn("z", (col("value") - col("loc")) / col("scale"))
        .withColumn("cdf", cdf(col("z"), col("family"), col("shapes"), families))
        .groupBy(*fit_cols)
        .agg(F.max(cdf_distance).alias("d"))
        .withColumn("p_value", kolmogorov_tail(col("d") * sqrt("n")))
    )


def kolmogorov_tail(x: Column) -> Column:
    """Return the survival function of the limiting Kolmogorov distribution at ``x``."""
    series = aggregate(
        sequence(lit(1), lit(60)),
        lit(0.0),
        lambda acc, k: acc + F.pow(-1.0, k - 1) * exp(-2.0 * k * k * x * x),
    )
    # Below 0.15 the series converges slowly and the probability is 1 to double precision.
    return when(x < 0.15, 1.0).otherwise(least(2 * series, lit(1.0)))


def rank_fits(ks_results: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``fit_rank`` and ``is_best``, ranking each group's few fits by ``d``, then family."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy("d", "family"))
    return ks_results.withColumns({"fit_rank": rank, "is_best": rank == 1})


def fitted_curves(bins: DataFrame, fits: Sequence[Distribution]) -> DataFrame:
    """Evaluate one fit per family on a histogram, returning one row per ``family`` and bin.

    ``expected`` is the density at the midpoint times the bin width and the total count.
    The ``*_share`` columns are normalised to sum to 1 and the ``*_cdf`` columns are their
    cumulative sums.
    """
    rows = bins.collect()
    midpoints = np.array([row.mid for row in rows])
    curves = literal_table(
        bins.sparkSession,
        (
            (*row, fit.family, y)
            for fit in fits
            for row, y in zip(rows, log_density(fit, midpoints))
        ),
        f"{bins.schema.toDDL()}, family string, _log double",
    ).coalesce(1)
    keys, log_pdf = ["family"], col("_log")
    family_window = Window.partitionBy(*keys)
    count_scale = (col("hi") - col("lo")) * F.sum("observed").over(family_window)
    # Compute shares from densities relative to the maximum so they cannot all underflow.
    curves = curves.withColumn(
        "_relative", exp(log_pdf - F.max(log_pdf).over(family_window))
    )
    return curves.select(
        "family",
        *bins.columns,
        (exp(log_pdf) * count_scale).alias("expected"),
        bin_share("observed", keys).alias("observed_share"),
        bin_share("_relative", keys).alias("fitted_share"),
        running_bin_share("observed", keys).alias("observed_cdf"),
        running_bin_share("_relative", keys).alias("fitted_cdf"),
    )
