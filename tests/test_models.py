"""Test regressions against dense least squares, and the richer models on held-out sales."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from deedworks.analysis import price_model, valuation
from deedworks.analysis.certificates import NUMERIC_FIELDS
from deedworks.analysis.price_index import repeat_sales_index
from deedworks.operators import regression
from deedworks.operators.selection import select_features
from deedworks.plans import models
from deedworks.plans.linkage_sql import SALES_WITH_CERTIFICATE
from deedworks.sources.scratch import literal_table, materialize
from deedworks.sources.tables import StoredTable
from tests import awkward_tables, builders
from tests.comparison import run_sql


def read_sales(data_dir: str) -> pd.DataFrame:
    sales = (
        pd.read_parquet(f"{data_dir}/price_paid.parquet")
        .set_index("transaction_id")
        .sort_index()
    )
    sales["area"] = sales.postcode.str.extract("^([A-Z]{1,2})[0-9]")
    sales["year"] = sales.date_of_transfer.dt.year
    sales["usable"] = sales.area.notna() & (
        sales.price <= np.percentile(sales.price, 99)
    )
    return sales


def dense_ols_predictions(
    training: pd.DataFrame, target: pd.Series, rows: pd.DataFrame
) -> pd.Series:
    """Fit OLS on one row per sale and predict `rows`, returning NaN for unseen category levels."""

    def build_design_matrix(sales: pd.DataFrame) -> np.ndarray:
        indicators = [
            sales[name] == x
            for name in price_model.CATEGORIES
            for x in training[name].unique()
        ]
        return np.column_stack([sales.year - 1995, *indicators]).astype(float)

    has_known_levels = rows.area.isin(training.area) & rows.property_type.isin(
        training.property_type
    )
    coefficients = np.linalg.lstsq(build_design_matrix(training), target)[0]
    return pd.Series(build_design_matrix(rows) @ coefficients, rows.index).where(
        has_known_levels
    )


def test_coefficients_reproduce_dense_least_squares(spark, awkward_dir):
    usable = read_sales(awkward_dir).query("usable")
    expected = dense_ols_predictions(usable, usable.price, usable)
    report = models.price_model(spark, awkward_dir).toPandas()
    coefficients = report.set_index(["term", "level"]).coefficient
    predicted = coefficients["intercept", ""] + coefficients["year", ""] * (
        usable.year - 1995
    )
    for name in price_model.CATEGORIES:
        assert sorted(coefficients[name].index) == sorted(usable[name].unique())
        assert coefficients[name, usable[name].min()] == 0
        predicted += usable[name].map(coefficients[name])
    np.testing.assert_allclose(predicted, expected, rtol=1e-8)
    assert set(report.train_count) == {len(usable)}
    expected_r_squared = 1 - ((expected - usable.price) ** 2).mean() / usable.price.var(
        ddof=0
    )
    np.testing.assert_allclose(report.r_squared, expected_r_squared, rtol=1e-9)


def test_saved_model_scores_existing_and_new_sales(spark, awkward_dir, tmp_path):
    sales = read_sales(awkward_dir)
    usable = sales.query("usable")
    scores = models.price_model_scores(spark, awkward_dir, str(tmp_path)).toPandas()
    scores = scores.set_index("transaction_id").sort_index()
    assert scores.in_training.equals(sales.usable)
    expected = dense_ols_predictions(usable, usable.price, sales)
    np.testing.assert_allclose(scores.predicted_price, expected, rtol=1e-8)

    model = price_model.load(spark, tmp_path / "saved_price_model")
    known_area = {"postcode": usable.postcode.iloc[0]}
    new_sales = builders.sales(
        spark, known_area, {**known_area, "property_type": "?"}, {"postcode": None}
    )
    is_unscored = [
        sale.predicted_price is None
        for sale in price_model.score(new_sales, model).collect()
    ]
    assert is_unscored == [False, True, True]


def test_drift_trains_on_earlier_years_only(spark, awkward_dir):
    usable = read_sales(awkward_dir).query("usable")
    expected = {}
    for year, test_df in usable.query("year >= 2000").groupby("year"):
        train_df = usable[usable.year < year]
        errors = (
            dense_ols_predictions(train_df, train_df.price, test_df) - test_df.price
        ).dropna()
        variance = test_df.price[errors.index].var(ddof=0)
        mse = (errors**2).mean()
        r_squared = 1 - mse / variance if variance else None
        expected[year] = pytest.approx(
            (len(train_df), len(errors), errors.mean(), mse**0.5, r_squared)
        )
    actual = models.price_model_drift(spark, awkward_dir).collect()
    assert {row.year: row[1:] for row in actual} == expected


def test_fit_handles_collinear_terms_and_constant_prices(spark):
    sales = builders.sales(spark, {}, {}, {"postcode": "Z1 1ZZ", "property_type": "F"})
    training = price_model.TrainingData.of(price_model.with_training_flag(sales))
    scores = price_model.score(sales, training.fit()[0]).collect()
    assert [sale.predicted_price for sale in scores] == pytest.approx([100] * 3)
    assert {
        row.r_squared for row in price_model.coefficient_report(training).collect()
    } == {None}


def test_absorbed_group_effects_match_one_hot_encoding(spark):
    rng = np.random.default_rng(0)
    towns = rng.integers(30, size=300)
    x = rng.normal(size=300)
    names = [f"town {town}" if town else None for town in towns]
    y = x + np.sin(towns) + rng.normal(size=300)
    pandas_df = pd.DataFrame({"town": names, "x": x, "y": y, "fold": towns * x > 3})
    df = spark.createDataFrame(pandas_df)
    numeric_design = regression.DesignSpec(["x"], {})
    one_hot_design = regression.DesignSpec(
        ["x"], regression.collect_levels(df, ["town"])
    )
    args = df, numeric_design, "y", col("fold")
    absorbed = regression.absorb_group_effects(
        *args, regression.cross_products(*args), "town", 2.0
    )
    dense = regression.Folds.of(
        regression.cross_products(df, one_hot_design, "y", col("fold"))
    )

    def fit_and_evaluate(folds: regression.Folds):
        for training, testing in [(folds.whole, None), *folds.splits]:
            regularized = regression.with_ridge(training, 2.0)
            coefficients = regression.least_squares(
                regularized, range(len(training) - 1)
            )
            yield from coefficients[:2]
            if testing is not None:
                yield regression.residual_sum_of_squares(testing, coefficients)

    assert list(fit_and_evaluate(absorbed)) == pytest.approx(
        list(fit_and_evaluate(dense))
    )


@pytest.fixture(scope="module")
def many_towns(spark):
    """Build a table of 150 frequent, similarly priced towns and 2,100 rare, high- or low-priced ones."""
    towns = [n % 150 for n in range(1_500)] + [150 + n // 4 for n in range(8_400)]
    factors = np.random.default_rng(0).lognormal(0, 0.02, len(towns))
    factors *= [1 if town < 150 else (0.5, 2)[town % 2] for town in towns]
    sales = (
        {"paon": str(n), "price": int(1e5 * factor)} for n, factor in enumerate(factors)
    )
    certificates = (
        {"address1": f"{n} High Street", "post_town": str(town)}
        for n, town in enumerate(towns)
    )
    tables = builders.sales(spark, *sales), builders.certificates(spark, *certificates)
    return materialize(valuation.build_modelling_table(*map(materialize, tables)))


def test_feature_selection_detects_rare_town_effects(spark, many_towns):
    numeric_ddl = ", ".join(f"{name} double" for name in valuation.LOCATION_NUMBERS)
    empty_locations = literal_table(
        spark, [], f"postcode string, region_code string, {numeric_ddl}"
    )
    best = valuation.evaluate_features(many_towns, empty_locations).first()
    assert (best.feature, best.is_selected) == (
        "post_town",
        True,
    ) and best.combined_gain > 0.8


def test_predictions_use_rare_town_effects(many_towns):
    actual = valuation.predict_held_out(
        many_towns, col("certificate_id") % 4 == 0
    ).toPandas()
    # With three training sales per town, a ridge penalty of 3 shrinks the town effect by half.
    expected = np.sqrt(actual.price * 1e5)
    assert len(actual) == 2_475
    np.testing.assert_allclose(actual.predicted_price, expected, rtol=0.06)


def test_repeat_sales_index_is_null_for_years_disconnected_from_base_year(spark):
    sales = [("1", 100, 2000), ("1", 110, 2001), ("2", 400, 2020), ("2", 440, 2021)]
    sales += [("3", 200, 2002), ("3", 300, 2022), ("4", 100, 2001), ("4", 300, 2022)]
    records = (
        {"paon": n, "price": p, "date_of_transfer": date(y, 6, 1)} for n, p, y in sales
    )
    index = (
        repeat_sales_index(builders.sales(spark, *records)).drop("pair_count").collect()
    )
    expected = {2000: 100, 2001: 110, 2002: 220, 2020: None, 2021: None, 2022: 330}
    assert dict(index) == pytest.approx(expected)


def test_repeat_sales_index_tracks_market_regardless_of_property_mix(
    spark, either_size
):
    market_index = {2000: 100, 2001: 120, 2002: 90, 2003: 150}
    years_by_size = {
        1: [2000, 2001],
        50: [2001, 2002, 2002],
        7: [2000, 2003],
        900: [2002, 2003],
        3: [2001],
    }
    records = [
        {
            "paon": str(size),
            "price": size * market_index[year],
            "date_of_transfer": date(year, 6, 1),
        }
        for size, years in years_by_size.items()
        for year in years
    ]
    price_outlier = {"paon": "3", "price": 45_000, "date_of_transfer": date(2003, 1, 1)}
    index = repeat_sales_index(builders.sales(spark, *records, price_outlier))
    assert builders.rows(index) == [
        (year, 2, pytest.approx(level)) for year, level in market_index.items()
    ]


def collect_valuations(spark, data_dir: str, output_dir=None) -> pd.DataFrame:
    predictions = models.price_model_with_certificates(spark, data_dir, output_dir)
    return predictions.toPandas().set_index("transaction_id").sort_index()


def test_certificate_model_beats_baseline_on_held_out_sales(spark, small_dir, tmp_path):
    linked = run_sql(
        small_dir, f"FROM {SALES_WITH_CERTIFICATE} WHERE certificate_id IS NOT NULL"
    )
    sales = read_sales(small_dir).loc[sorted(linked["transaction_id"].to_pylist())]
    sales["area"] = sales.area.fillna("")
    is_held_out = sales.date_of_transfer.dt.day % 5 == 0
    train_df = sales[~is_held_out]
    test_df = sales[is_held_out]
    baseline_errors = dense_ols_predictions(
        train_df, np.log(train_df.price), test_df
    ) - np.log(test_df.price)

    actual = collect_valuations(spark, small_dir, str(tmp_path))
    errors = np.log(actual.predicted_price / actual.price)
    assert actual.index.equals(test_df.index)
    assert errors.abs().median() <= 0.75 * baseline_errors.abs().median()
    accuracy = StoredTable(spark, tmp_path / "valuation_accuracy").read()
    r_squared = dict(builders.rows(accuracy, "model", "r_squared"))
    expected_r_squared = 1 - (errors**2).mean() / np.log(actual.price).var(ddof=0)
    assert (
        r_squared["baseline"]
        < r_squared["with_certificates"]
        == pytest.approx(expected_r_squared)
    )
    median_errors = dict(builders.rows(accuracy, "model", "median_log_error"))
    assert median_errors["with_certificates"] == pytest.approx(
        errors.abs().median(), abs=1e-4
    )
    assert median_errors["baseline"] == pytest.approx(
        baseline_errors.abs().median(), abs=1e-4
    )
    assert r_squared["baseline"] == pytest.approx(
        1 - (baseline_errors**2).mean() / np.log(test_df.price).var(ddof=0)
    )


def test_predictions_are_finite_and_do_not_leak_held_out_prices(
    spark, awkward_dir, tmp_path
):
    update_sql = (
        "UPDATE price_paid SET price = price * 7 WHERE day(date_of_transfer) % 5 = 0"
    )
    before = collect_valuations(spark, awkward_dir).predicted_price
    after = collect_valuations(
        spark, awkward_tables.write(awkward_dir, tmp_path, update_sql)
    ).predicted_price
    assert len(before) and np.isfinite(before).all() and (before > 0).all()
    np.testing.assert_allclose(before, after, rtol=1e-8)


def test_feature_selection_keeps_suppressor_variable(spark):
    signal, disturbance, noise, error = np.random.default_rng(1).normal(size=(4, 6_000))
    features = {
        "blurred": signal + 3 * disturbance,
        "disturbance": disturbance,
        "noise": noise,
    }
    pandas_df = pd.DataFrame(
        {**features, "y": signal + 0.3 * error, "fold": np.arange(6_000) % 3}
    )
    design = regression.DesignSpec(list(features), {})
    folds = regression.cross_products(
        spark.createDataFrame(pandas_df), design, "y", col("fold")
    )
    candidates = {name: design.positions([name]) for name in features}
    results = {
        r.feature: r
        for r in select_features(regression.Folds.of(folds), [0], candidates)
    }
    assert [name for name in features if results[name].is_selected] == [
        "blurred",
        "disturbance",
    ]
    assert [name for name in features if results[name].needs_company] == ["disturbance"]
    assert results["disturbance"].combined_gain > 0.7


def test_certificate_feature_selection_picks_location_and_size(spark, small_dir):
    results = models.certificate_feature_selection(spark, small_dir).toPandas()
    selected = results[results.is_selected]
    assert results.feature.is_unique and results.feature_rank.is_monotonic_increasing
    assert set(results.source) == {"certificate", "location", "interaction"}
    assert selected.feature.iloc[0] == "post_town"
    # Emissions are floor area times consumption, so either feature can represent property size.
    assert {"total_floor_area", "co2_emissions_current"} & set(selected.feature)
    numeric_results = results.set_index("feature").loc[list(NUMERIC_FIELDS)]
    assert numeric_results.alone_gain.idxmax() == "total_floor_area"
    assert numeric_results[~numeric_results.is_selected].combined_gain.max() < 0.001
    assert len(selected) < len(results) / 4
