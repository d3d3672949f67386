"""Tests for distribution fitting and goodness of fit against textbook formulas and known parameters."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from deedworks.analysis import prices as price_analysis
from deedworks.functions.densities import LOG_DENSITIES
from deedworks.functions.distributions import CDFS
from deedworks.operators import fitting, goodness
from deedworks.operators.lognormal import fit_lognormal
from deedworks.operators.ranks import value_counts
from deedworks.plans import prices
from deedworks.sources.inputs import Inputs
from deedworks.sources.scratch import literal_table, materialize
from deedworks.sources.tables import StoredTable
from tests import textbook
from tests.builders import single_column_df, rows

# Maps each distribution family to one of its special or limiting cases.
NESTED_FAMILIES = {
    "powerlognorm": "lognorm",
    "gamma": "expon",
    "t": "norm",
    "skewnorm": "norm",
    "exponnorm": "norm",
    "loggamma": "norm",
}


def make_value_counts(spark, sample):
    return materialize(
        value_counts(single_column_df(spark, sample.tolist(), "x bigint"), "x")
    )


def trimmed_sales(data_dir: str) -> pd.DataFrame:
    sales = pd.read_parquet(f"{data_dir}/price_paid.parquet")
    return sales[sales.price <= np.percentile(sales.price, 99)]


def log_likelihood(family: str, parameters, sample) -> float:
    *shapes, loc, scale = parameters
    with np.errstate(over="ignore"):
        return textbook.log_density(family, shapes, loc, scale, sample).sum()


def assert_valid_fits(fits, sample) -> None:
    """Assert that log-likelihoods are accurate, locally maximal and no worse than for nested families."""
    mean_log_likelihoods = {
        fit.family: fit.log_likelihood / len(sample) for fit in fits
    }
    assert sorted(mean_log_likelihoods) == sorted(fitting.ALL_FAMILIES)
    assert all(
        mean_log_likelihoods[general] >= mean_log_likelihoods[nested] - 1e-3
        for general, nested in NESTED_FAMILIES.items()
    )
    for fit in fits:
        parameters = np.array([*fit.shapes, fit.loc, fit.scale])
        assert fit.n == len(sample) and fit.converged
        assert log_likelihood(fit.family, parameters, sample) == pytest.approx(
            fit.log_likelihood, rel=1e-7
        )
        if fit.family in fitting.CLOSED_FORM_FAMILIES:
            continue
        max_loc = (
            sample.min() - 1
            if fit.family in fitting.LOWER_BOUNDED_FAMILIES
            else math.inf
        )
        assert fit.loc <= max_loc
        for delta in np.vstack(
            [np.eye(len(parameters)) * step for step in (-0.01, 0.01)]
        ):
            if (perturbed := parameters * (1 + delta))[-2] <= max_loc:
                gain = (
                    log_likelihood(fit.family, perturbed, sample) - fit.log_likelihood
                )
                assert gain <= 1e-4 * len(sample), fit


def assert_ks_distances_match(ks_results, sample) -> None:
    for fit in ks_results:
        expected = textbook.ks_distance(
            fit.family, fit.shapes, fit.loc, fit.scale, sample
        )
        assert fit.d == pytest.approx(expected, abs=1e-6), fit


def test_all_families_are_fitted_to_trimmed_prices(spark, small_dir):
    fits = prices.fit_distributions(spark, small_dir).collect()
    assert_valid_fits(fits, trimmed_sales(small_dir).price.to_numpy())


def test_families_are_ranked_by_ks_distance(spark, awkward_dir):
    ranked = prices.rank_distributions(spark, awkward_dir).collect()
    assert_ks_distances_match(ranked, trimmed_sales(awkward_dir).price.to_numpy())
    assert [fit.d for fit in ranked] == sorted(fit.d for fit in ranked)
    assert [(fit.fit_rank, fit.is_best) for fit in ranked] == [
        (i, i == 1) for i in range(1, 14)
    ]


NON_PRICE_DISTRIBUTIONS = {
    "left-skewed": lambda rng: 900_000 - rng.gamma(2, 50_000, 400),
    "symmetric": lambda rng: rng.normal(500_000, 1_000, 400),
    "flat": lambda rng: rng.uniform(1, 1_000, 400),
    "steep": lambda rng: 1 + rng.gamma(0.7, 100_000, 400),
    "one price in three": lambda rng: np.r_[
        rng.lognormal(12, 0.6, 400), [250_000] * 200
    ],
    "two humps": lambda rng: np.r_[
        rng.normal(1e5, 1e4, 200), rng.normal(6e5, 3e4, 200)
    ],
}


@pytest.mark.parametrize("shape", NON_PRICE_DISTRIBUTIONS)
def test_fits_are_valid_for_non_price_distributions(spark, shape):
    sample = (
        NON_PRICE_DISTRIBUTIONS[shape](np.random.default_rng(1)).round().astype(int)
    )
    counts_df = make_value_counts(spark, sample)
    fits_df = fitting.fit_families(counts_df)
    assert_valid_fits(fits_df.collect(), sample)
    assert_ks_distances_match(
        price_analysis.rank_families(counts_df, fits_df).collect(), sample
    )


@pytest.mark.parametrize("values", [[5, 9], [1, 2, 3, 4, 100], [7] * 50 + [8]])
def test_tiny_samples_give_finite_fits_and_distances(spark, values):
    counts_df = make_value_counts(spark, np.array(values))
    fits_df = fitting.fit_families(counts_df)
    assert [math.isfinite(fit.log_likelihood) for fit in fits_df.collect()] == [
        True
    ] * 13
    assert all(
        0 < fit.d <= 1
        for fit in price_analysis.rank_families(counts_df, fits_df).collect()
    )


def test_constant_prices_produce_no_fits(spark):
    counts_df = make_value_counts(spark, np.array([7, 7]))
    assert (
        fitting.fit_families(counts_df).isEmpty() and fit_lognormal(counts_df).isEmpty()
    )


@pytest.mark.parametrize(
    ("family", "shape", "draw"),
    [
        ("lognorm", 0.6, lambda rng, n: rng.lognormal(0, 0.6, n)),
        ("gamma", 3, lambda rng, n: rng.gamma(3, 1, n)),
        ("t", 4, lambda rng, n: rng.standard_t(4, n)),
        ("chi", 3, lambda rng, n: np.sqrt(rng.chisquare(3, n))),
        ("exponnorm", 2, lambda rng, n: rng.normal(0, 1, n) + rng.exponential(2, n)),
        ("loggamma", 0.8, lambda rng, n: np.log(rng.gamma(0.8, 1, n))),
    ],
)
def test_known_parameters_are_recovered(spark, family, shape, draw):
    sample = (
        (40_000 + 10_000 * draw(np.random.default_rng(2), 20_000)).round().astype(int)
    )
    fit = fitting.fit_families(make_value_counts(spark, sample), [family]).first()
    assert [*fit.shapes, fit.loc, fit.scale] == pytest.approx(
        [shape, 40_000, 10_000], rel=0.1
    )
    assert fit.log_likelihood >= log_likelihood(family, [shape, 40_000, 10_000], sample)


@pytest.mark.parametrize("family", ["exponnorm", "skewnorm"])
def test_skewed_fit_is_no_worse_than_grid_search(spark, family):
    sample = np.random.default_rng(4).lognormal(12, 0.8, 300).astype(int)
    fit = fitting.fit_families(make_value_counts(spark, sample), [family]).first()
    grid = product(
        [5, 10, 20, 40], range(20_000, 60_000, 8_000), np.geomspace(5_000, 400_000, 40)
    )
    assert fit.log_likelihood >= max(
        log_likelihood(family, parameters, sample) for parameters in grid
    )


def test_power_lognormal_converges_to_optimum_with_many_nominal_prices(spark, tiny_dir):
    sample = trimmed_sales(tiny_dir).price.to_numpy().copy()
    sample[::3] = 1
    fit = fitting.fit_families(
        make_value_counts(spark, sample), ["powerlognorm"]
    ).first()
    fitted_log_likelihood = log_likelihood(
        fit.family, [*fit.shapes, fit.loc, fit.scale], sample
    )
    assert (
        fitted_log_likelihood == pytest.approx(fit.log_likelihood, rel=1e-9)
        and fit.converged
    )
    assert fitted_log_likelihood >= textbook.max_power_lognormal_log_likelihood(
        sample
    ) - 1e-3 * len(sample)


def test_fit_at_numeric_bound_is_logged(spark, caplog):
    sample = np.random.default_rng(4).lognormal(12, 0.8, 300).astype(int)
    with caplog.at_level("INFO", "deedworks"):
        fitting.fit_families(make_value_counts(spark, sample), ["lognorm", "loggamma"])
    assert [record.args for record in caplog.records] == [("loggamma",)]


def test_normal_cdf_is_accurate_in_extreme_tail(spark):
    points = np.linspace(-37, 8, 451)
    expected = [math.erfc(-x / math.sqrt(2)) / 2 for x in points]
    actual_df = single_column_df(spark, points.tolist(), "z double").select(
        CDFS["norm"](col("z"))
    )
    np.testing.assert_allclose(np.ravel(actual_df.collect()), expected, rtol=1e-11)
    log_density_ratio = LOG_DENSITIES["skewnorm"](points, 1) - LOG_DENSITIES["norm"](
        points
    )
    np.testing.assert_allclose(np.exp(log_density_ratio) / 2, expected, rtol=1e-11)


def test_distribution_curves_match_reference_for_all_families(spark, tiny_dir):
    sample = trimmed_sales(tiny_dir).price.to_numpy()
    curves = prices.distribution_curves(spark, tiny_dir).toPandas().sort_values("bin")
    assert curves.family.value_counts().to_dict() == dict.fromkeys(
        fitting.ALL_FAMILIES, 250
    )
    for family, curve in curves.groupby("family"):
        shapes, loc, scale = curve[["shapes", "loc", "scale"]].iloc[0]
        density = np.exp(
            textbook.log_density(family, shapes, loc, scale, curve.mid.to_numpy())
        )
        expected = density * np.ptp(sample) / 250 * len(sample)
        np.testing.assert_allclose(curve.expected, expected, rtol=1e-6)
        np.testing.assert_allclose(
            curve.fitted_cdf, expected.cumsum() / expected.sum(), rtol=1e-6
        )
        assert curve.observed.sum() == len(sample)


def test_ks_distance_handles_ties(spark):
    counts_df = make_value_counts(spark, np.array([1, 1, 3, 3]))
    fit_df = literal_table(
        spark, [("uniform", [], 0.0, 4.0, 4, 0.0, True)], fitting.FITS_SCHEMA
    )
    assert goodness.ks_test(counts_df, fit_df, ["uniform"]).first().d == 0.25


def test_kolmogorov_tail_matches_published_critical_values(spark):
    points_df = single_column_df(
        spark, [0.0, 0.16, 0.82757, 1.35810, 1.62762], "x double"
    )
    p_values = [
        p for (p,) in points_df.select(goodness.kolmogorov_tail(col("x"))).collect()
    ]
    assert p_values == pytest.approx([1, 1, 0.5, 0.05, 0.01], abs=1e-5)


def test_ks_results_match_reference_for_simple_fits_per_property_type(
    spark, awkward_dir, either_size
):
    expected = {}
    for property_type, sales in (
        trimmed_sales(awkward_dir).query("price > 0").groupby("property_type")
    ):
        x, log_prices = sales.price.to_numpy(), np.log(sales.price.to_numpy())
        for family, *parameters in [
            ("uniform", [], x.min(), np.ptp(x)),
            ("norm", [], x.mean(), x.std()),
            ("expon", [], x.min(), x.mean() - x.min()),
            ("lognorm_zero", [log_prices.std()], 0, np.exp(log_prices.mean())),
        ]:
            d = textbook.ks_distance(family, *parameters, x)
            p = 2 * sum(
                (-1) ** (k - 1) * math.exp(-2 * k * k * len(x) * d * d)
                for k in range(1, 999)
            )
            expected[property_type, family] = (len(x), d, min(p, 1) if p >= 1e-6 else 0)
    actual = {row[:2]: row[2:] for row in prices.ks_test(spark, awkward_dir).collect()}
    assert actual == {
        key: pytest.approx(value, rel=1e-6) for key, value in expected.items()
    }
    for best_fit in prices.best_simple_fit(spark, awkward_dir).collect():
        distances = {
            family: value[1]
            for (property_type, family), value in expected.items()
            if property_type == best_fit[0]
        }
        assert best_fit.family == min(distances, key=distances.get)


def assert_best_lognormal(fit, sample) -> None:
    fitted_log_likelihood = log_likelihood(
        "lognorm", [fit.s, fit.loc, fit.scale], sample
    )
    assert -sample.max() <= fit.loc <= sample.min() - 1
    assert fitted_log_likelihood == pytest.approx(fit.log_likelihood, rel=1e-9)
    assert fitted_log_likelihood >= textbook.max_lognormal_log_likelihood(
        sample
    ) - 1e-7 * len(sample)


def test_lognormal_fit_maximises_likelihood_per_town(spark, small_dir, either_size):
    prices_by_town = (
        trimmed_sales(small_dir).query("price > 0").groupby("town_city").price
    )
    fits = {
        fit.town_city: fit
        for fit in prices.fit_lognormal_by_town(spark, small_dir).collect()
    }
    sample_sizes = {
        town: len(sample) for town, sample in prices_by_town if len(sample) >= 30
    }
    assert {town: fit.n for town, fit in fits.items()} == sample_sizes
    for town, fit in fits.items():
        assert_best_lognormal(fit, prices_by_town.get_group(town).to_numpy())


def test_lognormal_search_finds_optima_at_both_loc_bounds(spark):
    rng = np.random.default_rng(3)
    samples = {
        name: draw(rng).round().astype(int)
        for name, draw in NON_PRICE_DISTRIBUTIONS.items()
    }
    samples |= {f"few {i}": rng.lognormal(11, 1.5, 8).astype(int) for i in range(20)}
    samples_df = literal_table(
        spark, ((k, x) for k, xs in samples.items() for x in xs), "k string, x bigint"
    )
    fits = fit_lognormal(
        materialize(value_counts(samples_df, "x", ["k"])), ["k"]
    ).collect()
    for fit in fits:
        assert_best_lognormal(fit, samples[fit.k])
    assert any(fit.loc == samples[fit.k].min() - 1 for fit in fits)
    assert any(fit.loc == -samples[fit.k].max() for fit in fits)


def assert_lognormal_curve(curve: pd.DataFrame, sample: np.ndarray) -> None:
    bin_indices = np.maximum(-(-(sample - sample.min()) * 250 // np.ptp(sample)), 1)
    bin_width = np.ptp(sample) / 250
    midpoints = sample.min() + (np.arange(250) + 0.5) * bin_width
    s, loc, scale = curve[["s", "loc", "scale"]].iloc[0]
    density = np.exp(textbook.log_density("lognorm", [s], loc, scale, midpoints))
    assert (
        curve.observed.tolist() == np.bincount(bin_indices, minlength=251)[1:].tolist()
    )
    assert curve.expected.to_numpy() == pytest.approx(density * bin_width * len(sample))
    max_log_likelihood = textbook.max_lognormal_log_likelihood(sample)
    assert log_likelihood(
        "lognorm", [s, loc, scale], sample
    ) >= max_log_likelihood - 1e-7 * len(sample)


def test_expected_frequencies_match_best_lognormal_fit(spark, awkward_dir):
    curve = (
        prices.expected_frequencies(spark, awkward_dir).toPandas().sort_values("bin")
    )
    sample = trimmed_sales(awkward_dir).price.to_numpy()
    assert_lognormal_curve(curve, sample)
    assert_best_lognormal(next(curve.itertuples()), sample)


def test_price_distribution_uses_same_sample_for_curve_and_ranking(
    spark, small_dir, tmp_path
):
    untrimmed_sample = prices.sample_rows(spark, small_dir).toPandas().price.to_numpy()
    sample = untrimmed_sample[untrimmed_sample <= np.percentile(untrimmed_sample, 99)]
    curve = (
        prices.price_distribution(spark, small_dir, str(tmp_path))
        .toPandas()
        .sort_values("bin")
    )
    assert_lognormal_curve(curve, sample)
    np.testing.assert_allclose(
        curve.observed_cdf, curve.observed.cumsum() / curve.observed.sum()
    )
    np.testing.assert_allclose(
        curve.fitted_cdf, curve.expected.cumsum() / curve.expected.sum()
    )
    ranking = (
        StoredTable(spark, tmp_path / "price_distribution_ranking").read().collect()
    )
    assert [fit.n for fit in ranking] == [len(sample)] * 13
    assert_ks_distances_match(ranking, sample)


def test_sampling_is_unbiased_and_independent_of_partitioning(spark, small_dir):
    sales_df = Inputs(spark, small_dir).sales()
    sampled_ids = rows(prices.sample_rows(spark, small_dir), "transaction_id")
    assert sampled_ids == rows(
        price_analysis.sample_sales(sales_df.repartition(7)), "transaction_id"
    )
    sales_pdf = sales_df.toPandas()
    is_sampled = sales_pdf.transaction_id.isin([key for (key,) in sampled_ids])
    for group_key in (
        sales_pdf.town_city,
        sales_pdf.property_type,
        sales_pdf.price // 100_000,
        sales_pdf.price * 0,
    ):
        counts = is_sampled.groupby(group_key).agg(["size", "sum"])
        assert (
            abs(counts["sum"] - 0.1 * counts["size"])
            <= 1.5 * np.sqrt(counts["size"]) + 3
        ).all()
