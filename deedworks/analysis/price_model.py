"""Linear regression of price on year, postcode area and property type.

Sales in the same (year, area, type) cell have identical predictors, so the model is fitted and
evaluated exactly from each cell's count, mean and variance, computed in a single aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    sqrt,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from deedworks.analysis.prices import max_price_after_trim
from deedworks.functions.text import postcode_area
from deedworks.operators import regression
from deedworks.operators.ranks import value_counts, weighted_mean
from deedworks.operators.regression import INTERCEPT, DesignSpec, LinearModel
from deedworks.sources.scratch import literal_table, materialize
from deedworks.sources.tables import StoredTable, write_table

BASE_YEAR = 1995
CATEGORIES = ("area", "property_type")


def with_predictors(sales: DataFrame) -> DataFrame:
    """Add ``year``, as an offset from ``BASE_YEAR``, and the postcode ``area``."""
    year_offset = F.year("date_of_transfer") - BASE_YEAR
    return sales.withColumns({"year": year_offset, "area": postcode_area("postcode")})


def with_training_flag(sales: DataFrame) -> DataFrame:
    """Add predictors and ``in_training`` (non-null area, price at most the 99th percentile)."""
    within_cutoff = col("price") <= max_price_after_trim(value_counts(sales, "price"))
    return with_predictors(sales).withColumn(
        "in_training", col("area").isNotNull() & within_cutoff
    )


@dataclass(frozen=True)
class TrainingData:
    """Per-cell statistics of the training set and their cross-product matrices by year."""

    cells: DataFrame
    design: DesignSpec
    products: dict[int, np.ndarray]

    @classmethod
    def of(cls, flagged_sales: DataFrame) -> TrainingData:
        """Build training data by aggregating the output of ``with_training_flag``."""
        cells = flagged_sales.filter("in_training").groupBy("year", *CATEGORIES)
        cells = materialize(
            cells.agg(
                count("*").alias("weight"),
                avg("price").alias("mean"),
                var_pop("price").alias("variance"),
                F.min("price").alias("lowest"),
                F.max("price").alias("highest"),
            )
        )
        design = DesignSpec(["year"], regression.collect_levels(cells, CATEGORIES))
        products_by_year = regression.cross_products(
            cells, design, "mean", col("year"), "weight"
        )
        return cls(cells, design, products_by_year)

    def fit(self, before_year: int | None = None) -> tuple[LinearModel, int]:
        """Fit the model and return it with the number of training sales.

        If ``before_year`` is given, only earlier calendar years are used. Only levels seen in
        training get a coefficient; the first in each category is the reference level, fixed at 0.
        """
        yearly_products = [
            products
            for year, products in self.products.items()
            if before_year is None or year + BASE_YEAR < before_year
        ]
        if not yearly_products:
            return LinearModel({}), 0
        products = sum(yearly_products)
        free_indices, ref_indices = self.design.positions([INTERCEPT, "year"]), []
        for category in CATEGORIES:
            ref, *others = (
                i for i in self.design.positions([category]) if products[i, i] > 0
            )
            free_indices += others
            ref_indices.append(ref)
        solution = regression.least_squares(products, free_indices)
        coefficients = {
            self.design.terms[i]: float(solution[i])
            for i in sorted(free_indices + ref_indices)
        }
        return LinearModel(coefficients), round(products[0, 0])


def _error_metrics(predicted: Column) -> list[Column]:
    """Return aggregate expressions that compute sale-level error metrics from cell statistics."""
    mean, variance = col("mean"), col("variance")
    mse = weighted_mean(F.pow(predicted - mean, 2) + variance)
    price_variance = weighted_mean(mean * mean + variance) - F.pow(
        weighted_mean(mean), 2
    )
    prices_vary = F.min("lowest") < F.max("highest")
    return [
        F.sum("weight").alias("sale_count"),
        weighted_mean(predicted - mean).alias("mean_error"),
        sqrt(mse).alias("rmse"),
        when(prices_vary, 1 - try_divide(mse, price_variance)).alias("r_squared"),
    ]


def coefficient_report(training: TrainingData) -> DataFrame:
    """Fit the model and return one row per coefficient, with ``train_count`` and ``r_squared``."""
    model, train_count = training.fit()
    r_squared = (
        training.cells.agg(*_error_metrics(model.predict()))
        .select("r_squared")
        .scalar()
    )
    return (
        model.to_table(training.cells.sparkSession)
        .fillna({"level": ""})
        .withColumns(
            {"train_count": lit(train_count).cast("bigint"), "r_squared": r_squared}
        )
    )


def evaluate_drift(training: TrainingData, first_test_year: int) -> DataFrame:
    """Backtest each year with a model trained on all earlier years, excluding unseen levels."""
    model_rows = []
    for year in sorted(training.products):
        if year + BASE_YEAR < first_test_year:
            continue
        model, train_count = training.fit(before_year=year + BASE_YEAR)
        if train_count:
            trend = (
                model.coefficients[INTERCEPT, None]
                + model.coefficients["year", None] * year
            )
            model_rows.append(
                (year, train_count, trend, *map(model.effects, CATEGORIES))
            )
    models_by_year = literal_table(
        training.cells.sparkSession,
        model_rows,
        "year int, train_count bigint, trend double,"
        " areas map<string, double>, types map<string, double>",
    )
    effects = try_element_at("areas", "area") + try_element_at("types", "property_type")
    return (
        training.cells.join(models_by_year, "year")
        .withColumn("predicted", col("trend") + effects)
        .dropna(subset="predicted")
        .groupBy((col("year") + BASE_YEAR).alias("year"), "train_count")
        .agg(*_error_metrics(col("predicted")))
        .withColumnRenamed("sale_count", "test_count")
    )


def save(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Write a model as a table of its terms, levels and coefficients."""
    write_table(model.to_table(spark).coalesce(1), path)


def load(spark: SparkSession, path: str) -> LinearModel:
    return LinearModel.from_table(StoredTable(spark, path).read())


def score(sales: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``predicted_price``, which is null for an area or type not seen in training."""
    return with_predictors(sales).withColumn("predicted_price", model.predict())
