"""Price modelling and feature screening reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth

from deedworks.analysis import certificates, price_index, valuation
from deedworks.analysis import price_model as linear
from deedworks.analysis.amenities import add_amenity_features
from deedworks.analysis.comparables import value_by_comparables
from deedworks.plans.scope import DEFAULT_SCOPE, Scope
from deedworks.sources.inputs import Folders, Inputs
from deedworks.sources.scratch import releasing_working_tables, create_scratch_dir
from deedworks.sources.tables import write_table

log = logging.getLogger(__name__)


def _prepare_training(spark: SparkSession, data_dir: Folders) -> linear.TrainingData:
    return linear.TrainingData.of(
        linear.with_training_flag(Inputs(spark, data_dir).sales())
    )


def model_predictors(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each sale's linear model features: years since 1995, postcode area and type."""
    predictors = linear.with_predictors(Inputs(spark, data_dir).sales())
    return predictors.select("transaction_id", "year", *linear.CATEGORIES)


def price_model(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Regress price on year, postcode area and type, and return the coefficients and R squared."""
    return linear.coefficient_report(_prepare_training(spark, data_dir))


def price_model_scores(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Train and save the linear price model, then score every sale with the saved model."""
    model_path = f"{output_dir or create_scratch_dir(spark)}/saved_price_model"
    sales = linear.with_training_flag(Inputs(spark, data_dir).sales())
    model, _ = linear.TrainingData.of(sales).fit()
    linear.save(spark, model, model_path)
    scores = linear.score(sales, linear.load(spark, model_path))
    return scores.select("transaction_id", "price", "in_training", "predicted_price")


def price_model_drift(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Backtest each year with a model trained on earlier years, to detect market shifts."""
    return linear.evaluate_drift(
        _prepare_training(spark, data_dir), scope.first_test_year
    )


def repeat_sales_index(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute a yearly repeat-sales price index, to show changes that a linear trend misses."""
    return price_index.repeat_sales_index(Inputs(spark, data_dir).sales())


def comparable_sales_valuation(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Value each sale from the ten nearest same-type sales within 3 km in the prior 365 days."""
    inputs = Inputs(spark, data_dir)
    return value_by_comparables(inputs.sales(), inputs.postcodes())


def price_per_square_metre(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the median price per square metre by year and energy rating."""
    inputs = Inputs(spark, data_dir)
    return certificates.price_per_square_metre(inputs.sales(), inputs.certificates())


def certificate_numeric_screen(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the correlation of each numeric certificate feature with sale price."""
    inputs = Inputs(spark, data_dir)
    return certificates.screen_numeric_features(inputs.sales(), inputs.certificates())


def certificate_category_screen(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the share of log-price variance explained by each categorical certificate feature."""
    inputs = Inputs(spark, data_dir)
    return certificates.screen_categorical_features(
        inputs.sales(), inputs.certificates()
    )


@releasing_working_tables()
def price_model_with_certificates(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Predict prices for sales on every fifth day of the month, training on the other days.

    The model adds size and energy features to date, location and type. Held-out accuracy for
    both the model and the baseline is written to ``valuation_accuracy`` and logged.
    """
    inputs = Inputs(spark, data_dir)
    base_dir = output_dir or create_scratch_dir(spark)
    modelling_table = valuation.build_modelling_table(
        inputs.sales(), inputs.certificates()
    )
    is_held_out = dayofmonth("date_of_transfer") % 5 == 0
    predictions = write_table(
        valuation.predict_held_out(modelling_table, is_held_out),
        f"{base_dir}/valuations",
    )
    accuracy = write_table(
        valuation.held_out_accuracy(predictions), f"{base_dir}/valuation_accuracy"
    )
    for row in accuracy.collect():
        log.info("Held-out R squared of ln(price), %s: %s", row.model, row.r_squared)
    return predictions.drop("baseline_price")


@releasing_working_tables()
def certificate_feature_selection(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Evaluate certificate and location features as price predictors, individually and jointly.

    ``alone_gain`` and ``combined_gain`` are the held-out R squared that a feature adds by itself
    and with the other selected features. ``needs_company`` flags a selected feature that appears
    predictive only in combination with others.
    """
    inputs = Inputs(spark, data_dir)
    return valuation.evaluate_features(
        valuation.build_modelling_table(inputs.sales(), inputs.certificates()),
        add_amenity_features(inputs.postcodes(), inputs.table("amenities")),
    )
