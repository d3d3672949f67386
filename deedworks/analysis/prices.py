"""Sale price distribution: sampling, trimming, histograms and fitted curves.

Sales are scanned once to build a frequency table of prices. All later steps run on that table,
which captures the full distribution at a small fraction of the size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    lit,
    log,
    min_by,
    pmod,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from deedworks.functions.densities import Distribution
from deedworks.operators import fitting, goodness
from deedworks.operators.correlation import has_variation
from deedworks.operators.histograms import histogram
from deedworks.operators.lognormal import fit_lognormal
from deedworks.operators.ranks import (
    medians,
    percentiles,
    materialize_ranks,
    value_counts,
)
from deedworks.operators.skew import spread, with_group_values
from deedworks.sources.scratch import materialize, materialize_if_large

TRIM_PCT = 99
DEFAULT_BINS = 250
_SAMPLE_BUCKETS = 1_000_000


def sample_sales(sales: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample sales by hashing the transaction ID, so the result is independent of partitioning."""
    bucket = pmod(xxhash64(lit(seed), "transaction_id"), lit(_SAMPLE_BUCKETS))
    return sales.filter(bucket < round(fraction * _SAMPLE_BUCKETS))


def trim_upper_tail(sales: DataFrame, pct: int = TRIM_PCT) -> DataFrame:
    """Return sales priced at or below the exact percentile, which is added as ``cutoff``."""
    cutoff = percentiles(value_counts(sales, "price"), [pct])
    cutoff = cutoff.select(
        col("percentile").alias("cutoff"), col("lower").alias("_highest")
    )
    sales_with_cutoff = with_group_values(sales, cutoff, [])
    return sales_with_cutoff.filter(col("price") <= col("_highest")).drop("_highest")


def max_price_after_trim(counts: DataFrame, pct: int = TRIM_PCT) -> Column:
    """Return the maximum price after trimming, as a literal to allow predicate pushdown."""
    cutoff_row = percentiles(counts, [pct]).first()
    return lit(cutoff_row.lower if cutoff_row else None).cast("bigint")


def trimmed_counts(
    sales: DataFrame, keys: Sequence[str] = (), pct: int = TRIM_PCT
) -> DataFrame:
    """Return materialized per-group counts of prices at or below the overall percentile.

    Without ``keys``, the result includes the cumulative count ``below`` and is trimmed on it alone.
    """
    if not keys:
        ranked, total = materialize_ranks(value_counts(sales, "price"))
        return ranked.filter(col("below") <= pct * (total - 1) // 100)
    counts = materialize(spread(value_counts(sales, "price", keys)))
    overall_counts = value_counts(counts, "value", weight="weight")
    return counts.filter(col("value") <= max_price_after_trim(overall_counts, pct))


def filter_positive_prices(counts: DataFrame) -> DataFrame:
    """Keep positive prices, whose log is defined, and drop the now-stale ``below`` column."""
    return counts.filter(col("value") > 0).drop("below")


def collect_distributions(fits: DataFrame) -> list[Distribution]:
    """Collect ungrouped fits to the driver as one ``Distribution`` per family."""
    return [
        Distribution(*row)
        for row in fits.select("family", "shapes", "loc", "scale").collect()
    ]


def rank_families(counts: DataFrame, fits: DataFrame) -> DataFrame:
    """Return the fits with their Kolmogorov-Smirnov statistic, p-value and rank, best first."""
    ranked = counts if "below" in counts.columns else materialize_ranks(counts)[0]
    ks_results = goodness.ks_test_from_ranks(ranked, fits, fitting.ALL_FAMILIES).select(
        "family", "shapes", "loc", "scale", "n", "converged", "d", "p_value"
    )
    return goodness.rank_fits(ks_results.coalesce(1)).orderBy("fit_rank")


def lognormal_frequencies(counts: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Fit a lognormal and return observed and expected counts per bin, with its parameters."""
    fit = fit_lognormal(counts).first()
    lognormal = Distribution("lognorm", [fit.s], fit.loc, fit.scale) if fit else None
    curves = _lognormal_curves(histogram(counts, bins, "right"), lognormal)
    return curves.withColumn(
        "log_likelihood", lit(fit and fit.log_likelihood).cast("double")
    )


def _lognormal_curves(binned: DataFrame, fit: Distribution | None) -> DataFrame:
    curves = goodness.fitted_curves(binned, [fit] if fit else [])
    values = (*fit.shapes, fit.loc, fit.scale) if fit else (None, None, None)
    parameters = zip(("s", "loc", "scale"), values, strict=True)
    return curves.withColumns(
        {name: lit(value).cast("double") for name, value in parameters}
    )


@dataclass(frozen=True)
class DistributionStudy:
    """Goodness-of-fit ``ranking`` of all families, and lognormal ``curves`` over the histogram."""

    ranking: DataFrame
    curves: DataFrame


def analyse_price_distribution(
    sales: DataFrame, bins: int = DEFAULT_BINS
) -> DistributionStudy:
    """Run binning, distribution fitting and goodness-of-fit tests on the same trimmed prices."""
    counts = trimmed_counts(sales)
    stats = fitting.summarise(counts)
    fits = fitting.fit_families_from_summary(counts, stats)
    lognormal = next(
        (fit for fit in collect_distributions(fits) if fit.family == "lognorm"), None
    )
    binned = histogram(
        counts, bins, "right", (stats.minimum, stats.maximum) if stats else None
    )
    return DistributionStudy(
        rank_families(counts, fits), _lognormal_curves(binned, lognormal)
    )


def skew_summary(sales: DataFrame, key: str = "property_type") -> DataFrame:
    """Compute the mode, median and mean price per ``key`` and overall.

    The key column must be non-null, because a null key identifies the overall row.
    """
    counts_by_key = value_counts(sales, "price", [key])
    rolled_up = counts_by_key.withColumn(key, explode(array(key, lit(None))))
    counts = materialize_if_large(value_counts(rolled_up, "value", [key], "weight"))
    mode_price = min_by("value", struct(-col("weight"), "value")).alias("mode_price")
    stats = with_group_values(
        medians(counts, [key]), counts.groupBy(key).agg(mode_price), [key]
    )
    is_right_skewed = (col("mode_price") < col("median")) & (
        col("median") < col("mean")
    )
    return stats.select(
        key,
        col("total").alias("sale_count"),
        "mode_price",
        col("median").alias("median_price"),
        col("mean").alias("avg_price"),
        is_right_skewed.alias("is_right_skewed"),
    )


def log_standardize(sales: DataFrame) -> DataFrame:
    """Add ``log_price`` and its ``z_score``; both are null for non-positive prices."""
    log_price = col("log_price")
    sales_with_log = sales.withColumn("log_price", when(col("price") > 0, log("price")))
    stddev = when(has_variation(log_price), stddev_pop(log_price))
    moments = sales_with_log.agg(
        avg(log_price).alias("_mean"), stddev.alias("_deviation")
    )
    z_score = try_divide(log_price - col("_mean"), "_deviation").alias("z_score")
    return with_group_values(sales_with_log, moments, []).select(
        *sales_with_log.columns, z_score
    )
