"""Price distribution reports. Trimmed prices are those at or below the 99th percentile."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when

from deedworks.analysis import prices
from deedworks.operators import fitting, goodness
from deedworks.operators.histograms import bin_share, histogram, running_bin_share
from deedworks.operators.lognormal import fit_lognormal
from deedworks.operators.ranks import percentiles, running_counts, value_counts
from deedworks.sources.inputs import Folders, Inputs
from deedworks.sources.scratch import create_scratch_dir
from deedworks.sources.tables import write_table

log = logging.getLogger(__name__)

MIN_P_VALUE = 1e-6
MIN_TOWN_SALES = 30


def sample_rows(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return a deterministic 10% sample of sales."""
    sales = Inputs(spark, data_dir).sales()
    return prices.sample_sales(sales).select(
        "transaction_id", "price", "date_of_transfer"
    )


def exact_percentile(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute exact percentiles 1 to 99 of all prices."""
    counts = value_counts(Inputs(spark, data_dir).sales(), "price")
    return percentiles(counts, range(1, 100)).select(
        "pct", col("percentile").alias("price")
    )


def cumulative_prices(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the sale count and cumulative sale count for each distinct price."""
    cumulative_counts = running_counts(
        value_counts(Inputs(spark, data_dir).sales(), "price")
    )
    return cumulative_counts.select(
        "value", "weight", col("below") + col("weight")
    ).toDF("price", "sale_count", "running_count")


def trim_upper_tail(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Drop sales priced above the 99th percentile, which would distort chart scales."""
    return prices.trim_upper_tail(
        Inputs(spark, data_dir).sales().select("transaction_id", "price")
    )


def histogram_left_closed(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count trimmed prices in 250 equal-width, left-closed bins, for plotting."""
    bins = histogram(
        prices.trimmed_counts(Inputs(spark, data_dir).sales()),
        prices.DEFAULT_BINS,
        "left",
    )
    return bins.select("bin", "lo", "hi", col("observed").alias("sale_count"))


def histogram_right_closed(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute counts and shares of trimmed prices in 250 right-closed bins, for fitting."""
    bins = histogram(
        prices.trimmed_counts(Inputs(spark, data_dir).sales()),
        prices.DEFAULT_BINS,
        "right",
    )
    share_columns = {
        "share": bin_share("observed"),
        "running_share": running_bin_share("observed"),
    }
    return bins.withColumns(share_columns).withColumnRenamed("observed", "sale_count")


def bin_geometry(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the midpoint and width of each price histogram bin."""
    bins = histogram_right_closed(spark, data_dir)
    return bins.select("bin", "mid", (col("hi") - col("lo")).alias("width"))


def bin_shares(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the share of trimmed prices in each bin."""
    return histogram_right_closed(spark, data_dir).select("bin", "sale_count", "share")


def fit_distributions(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Fit 13 distribution families to all trimmed prices by maximum likelihood."""
    return fitting.fit_families(prices.trimmed_counts(Inputs(spark, data_dir).sales()))


def rank_distributions(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Fit the 13 families to all trimmed prices and rank them by Kolmogorov-Smirnov distance."""
    counts = prices.trimmed_counts(Inputs(spark, data_dir).sales())
    return prices.rank_families(counts, fitting.fit_families(counts))


def ks_test(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Run KS tests of trimmed prices against four simple fitted distributions per property type."""
    group_keys = ["property_type"]
    counts = prices.filter_positive_prices(
        prices.trimmed_counts(Inputs(spark, data_dir).sales(), group_keys)
    )
    fits = fitting.fit_simple_families(counts, group_keys)
    ks_results = goodness.ks_test(counts, fits, fitting.SIMPLE_FAMILIES, group_keys)
    p_value = when(col("p_value") < MIN_P_VALUE, 0.0).otherwise(col("p_value"))
    return ks_results.select(*group_keys, "family", "n", "d", p_value.alias("p_value"))


def best_simple_fit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Select the best-fitting simple distribution per property type, breaking ties by name."""
    best_family = min_by("family", struct("d", "family")).alias("family")
    return (
        ks_test(spark, data_dir)
        .groupBy("property_type")
        .agg(best_family, F.min("d").alias("d"))
    )


def expected_frequencies(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return observed and expected bin counts for a lognormal fitted to all trimmed prices."""
    curves = prices.lognormal_frequencies(
        prices.trimmed_counts(Inputs(spark, data_dir).sales())
    )
    return curves.select(
        "bin", "mid", "observed", "expected", "s", "loc", "scale", "log_likelihood"
    )


def distribution_curves(
    spark: SparkSession,
    data_dir: Folders,
    families: Sequence[str] = fitting.ALL_FAMILIES,
) -> DataFrame:
    """Compare each family's expected counts and fitted CDF with the trimmed price histogram."""
    counts = prices.trimmed_counts(Inputs(spark, data_dir).sales())
    fits = fitting.fit_families(counts, families)
    bins = histogram(counts, prices.DEFAULT_BINS, "right")
    return (
        goodness.fitted_curves(bins, prices.collect_distributions(fits))
        .join(fits, "family")
        .select(
            *(
                "family",
                "bin",
                "mid",
                "observed",
                "expected",
                "observed_cdf",
                "fitted_cdf",
            ),
            *("shapes", "loc", "scale"),
        )
    )


def cdf_comparison(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare observed and fitted bin shares and CDFs for four simple distributions."""
    counts = prices.filter_positive_prices(
        prices.trimmed_counts(Inputs(spark, data_dir).sales())
    )
    fits = prices.collect_distributions(fitting.fit_simple_families(counts))
    return goodness.fitted_curves(
        histogram(counts, prices.DEFAULT_BINS, "right"), fits
    ).select(
        "family",
        "bin",
        "mid",
        "observed_share",
        "fitted_share",
        "observed_cdf",
        "fitted_cdf",
    )


def fit_lognormal_by_town(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Fit a three-parameter lognormal for each town with at least 30 positive trimmed prices."""
    counts = prices.filter_positive_prices(
        prices.trimmed_counts(Inputs(spark, data_dir).sales(), ["town_city"])
    )
    return fit_lognormal(
        counts.dropna(subset="town_city"), ["town_city"], MIN_TOWN_SALES
    )


def price_distribution(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Compare the histogram of a trimmed 10% sample with its fitted lognormal.

    All 13 families are fitted to the same sample. Their ranking is written to
    ``price_distribution_ranking`` and the best fit is logged.
    """
    analysis = prices.analyse_price_distribution(
        prices.sample_sales(Inputs(spark, data_dir).sales())
    )
    base_dir = output_dir or create_scratch_dir(spark)
    best_fit = (
        write_table(analysis.ranking, f"{base_dir}/price_distribution_ranking")
        .filter("is_best")
        .first()
    )
    if best_fit:
        log.info(
            "Best fit: %s (D = %.4f, p = %.3g)",
            best_fit.family,
            best_fit.d,
            best_fit.p_value,
        )
    return analysis.curves.select(
        *("bin", "lo", "hi", "observed", "expected", "observed_cdf", "fitted_cdf"),
        *("s", "loc", "scale"),
    )


def skew_summary(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Check prices for right skew (mode < median < mean), by property type and overall."""
    return prices.skew_summary(Inputs(spark, data_dir).sales())


def log_standardize(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Log-transform prices to reduce skew, then standardize them to z-scores for modelling."""
    scores = prices.log_standardize(Inputs(spark, data_dir).sales())
    return scores.select("transaction_id", "log_price", "z_score")
