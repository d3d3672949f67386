"""Price models that extend date, area and type with certificate and location features."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    pmod,
    rint,
    stddev_pop,
    struct,
    substring_index,
    try_divide,
    var_pop,
    when,
    xxhash64,
    year,
)

from deedworks.analysis.certificates import (
    CATEGORICAL_FIELDS,
    NUMERIC_FIELDS,
    join_sales_to_certificates,
    is_finite,
)
from deedworks.analysis.price_model import with_predictors
from deedworks.operators import regression, selection
from deedworks.operators.ranks import medians, value_counts
from deedworks.operators.regression import INTERCEPT, DesignSpec, Folds, LinearModel
from deedworks.operators.skew import lookup_join
from deedworks.sources.scratch import literal_table, materialize, materialize_if_large

LOCATION_NUMBERS = (
    "easting",
    "northing",
    "supermarket_distance",
    "school_count",
    "avg_school_rating",
)
LOCATION_CATEGORIES = ("area", "region_code")
# Town is free text, so it is not one-hot encoded. The other categorical fields use code lists.
TOWN = "post_town"
CODED_FIELDS = tuple(name for name in CATEGORICAL_FIELDS if name != TOWN)

# Values more than this many standard deviations from the mean are treated as data entry errors.
MAX_FEATURE_Z_SCORE = 5
MAX_PRICE_Z_SCORE = 3
RIDGE_PENALTY = 3.0
# District effects average residuals clipped to this limit, shrunk to zero by the prior count.
ERROR_LIMIT = 0.5
SHRINKAGE_PRIOR_COUNT = 2
N_FOLDS = 3


def build_modelling_table(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """Join sales with a positive price to certificates, adding predictors and ``log_price``."""
    fields = NUMERIC_FIELDS + CATEGORICAL_FIELDS
    joined = join_sales_to_certificates(
        sales.filter(col("price") > 0), certificates, fields
    )
    sale_year = year("date_of_transfer").cast("string")
    return with_predictors(joined).withColumns(
        {"sale_year": sale_year, "log_price": log("price")}
    )


def _standardize_features(
    df: DataFrame, train_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Convert numeric fields to z-scores on an asinh scale, using statistics from ``train_df``.

    Missing values and outliers are set to 0 and flagged in ``<field>_unknown``. ``log_price`` is
    winsorized so that a few nominal sale prices cannot dominate the fit.
    """
    scaled = {name: when(is_finite(col(name)), asinh(name)) for name in fields}
    moments = (
        struct(avg(x), stddev_pop(x)) for x in (col("log_price"), *scaled.values())
    )
    (mean, stddev), *stats = (
        (m or 0.0, sd or 1.0) for m, sd in train_df.agg(*moments).first()
    )
    columns = {
        "log_price": mean + _clamp(col("log_price") - mean, MAX_PRICE_Z_SCORE * stddev)
    }
    for name, (mean, stddev) in zip(fields, stats, strict=True):
        z_score = (scaled[name] - mean) / stddev
        is_valid = F.abs(z_score) <= MAX_FEATURE_Z_SCORE
        columns[name] = when(is_valid, z_score).otherwise(0.0)
        columns[f"{name}_unknown"] = when(is_valid, 0.0).otherwise(1.0)
    return df.withColumns(columns)


def _feature_and_flag_names(fields: Sequence[str]) -> list[str]:
    return [column for name in fields for column in (name, f"{name}_unknown")]


def predict_held_out(table: DataFrame, is_held_out: Column) -> DataFrame:
    """Fit on the training split and return ``predicted_price`` for the held-out rows.

    ``table`` is the output of ``build_modelling_table``. The model is a ridge regression of
    ln(price) on all features, followed by an adjustment per postcode district. Town and district
    effects are kept in DataFrames because of their high cardinality. ``baseline_price`` comes from
    ordinary least squares of the unclipped ln(price) on year, area and type. Held-out rows are
    never used for fitting.
    """
    district = substring_index("postcode", " ", 1)
    df = materialize(
        table.withColumns({"is_held_out": is_held_out, "district": district})
    )
    is_train = ~col("is_held_out")
    categorical_cols = ["sale_year", "area", "sale_type", "old_new", *CODED_FIELDS]
    levels = regression.collect_levels(df.filter(is_train), categorical_cols)

    baseline_design = DesignSpec(
        ["year"], {name: levels[name] for name in ("area", "sale_type")}
    )
    products = regression.cross_products(
        df.filter(is_train), baseline_design, "log_price", lit(0)
    )
    baseline_pred = _predict_log_price(baseline_design, products.get(0), 0.0).alias(
        "baseline"
    )

    df = _standardize_features(df, df.filter(is_train), NUMERIC_FIELDS)
    design = DesignSpec(["year", *_feature_and_flag_names(NUMERIC_FIELDS)], levels)
    fit_args = df.filter(is_train), design, "log_price", lit(0)
    products = regression.cross_products(*fit_args)
    town_adjusted = (
        regression.absorb_group_effects(*fit_args, products, TOWN, RIDGE_PENALTY).whole
        if products
        else None
    )
    full_pred = _predict_log_price(design, town_adjusted, RIDGE_PENALTY).alias("full")

    sale_cols = ("transaction_id", "certificate_id", "price")
    df = df.select(
        *sale_cols,
        "is_held_out",
        TOWN,
        "district",
        "log_price",
        full_pred,
        baseline_pred,
    )
    residual = col("log_price") - col("full")
    df = _add_group_effects(df, TOWN, residual, RIDGE_PENALTY)
    df = _add_group_effects(
        df, "district", _clamp(residual, ERROR_LIMIT), SHRINKAGE_PRIOR_COUNT
    )
    return df.filter(~is_train).select(
        *sale_cols,
        _log_to_price(col("full")).alias("predicted_price"),
        _log_to_price(col("baseline")).alias("baseline_price"),
    )


def _add_group_effects(
    df: DataFrame, group_col: str, residual: Column, prior_count: float
) -> DataFrame:
    """Add each group's mean training residual, shrunk towards zero, to the ``full`` prediction."""
    df = materialize(df)
    effect = (F.sum(residual) / (count("*") + prior_count)).alias("effect")
    effects = materialize(df.filter(~col("is_held_out")).groupBy(group_col).agg(effect))
    adjusted = col("full") + coalesce("effect", lit(0.0))
    return (
        lookup_join(df, effects, [group_col])
        .withColumn("full", adjusted)
        .drop("effect")
    )


def _predict_log_price(
    design: DesignSpec, products: np.ndarray | None, penalty: float
) -> Column:
    if products is None:
        return lit(0.0)
    term_indices = range(len(design.terms))
    coefs = regression.least_squares(
        regression.with_ridge(products, penalty), term_indices
    )
    return LinearModel(dict(zip(design.terms, coefs.tolist(), strict=True))).predict(
        unseen=0.0
    )


def _clamp(value: Column, limit: float) -> Column:
    return least(greatest(value, lit(-limit)), lit(limit))


def _log_to_price(log_price: Column) -> Column:
    """Exponentiate a log price, clamping it so the result is always finite and positive."""
    return exp(_clamp(log_price, 50.0))


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute each model's R-squared on ln(price) and median absolute log error (to 4 decimals)."""
    renamed = predictions.withColumnsRenamed(
        {"predicted_price": "with_certificates", "baseline_price": "baseline"}
    )
    long_df = renamed.unpivot(
        "price", ["with_certificates", "baseline"], "model", "guess"
    )
    error = log(col("guess") / col("price"))
    r_squared = 1 - try_divide(avg(error * error), var_pop(log("price")))
    median_errors = medians(
        value_counts(long_df, rint(F.abs(error) * 1e4) / 1e4, ["model"]), ["model"]
    )
    return (
        long_df.groupBy("model")
        .agg(count("*").alias("test_count"), r_squared.alias("r_squared"))
        .join(
            median_errors.select("model", col("median").alias("median_log_error")),
            "model",
        )
    )


def evaluate_features(table: DataFrame, locations: DataFrame) -> DataFrame:
    """Evaluate each feature and pairwise numeric interaction, individually and in combination.

    ``table`` is the output of ``build_modelling_table``; ``locations`` holds amenity features per
    postcode. Sale year and type are control variables. Folds are assigned by address to prevent
    leakage between sales of the same property. All candidate models share two passes over the data.
    """
    numeric_cols = NUMERIC_FIELDS + LOCATION_NUMBERS
    categorical_cols = CATEGORICAL_FIELDS + LOCATION_CATEGORIES
    controls = ("sale_year", "sale_type")
    joined = lookup_join(
        materialize_if_large(table), materialize_if_large(locations), ["postcode"]
    )
    fold = pmod(xxhash64("postcode", "address_key"), lit(N_FOLDS)).alias("fold")
    df = materialize(
        joined.select(fold, "log_price", *controls, *numeric_cols, *categorical_cols)
    )

    levels = regression.collect_levels(
        df, controls + CODED_FIELDS + LOCATION_CATEGORIES
    )
    interactions = {
        f"{a} x {b}": col(a) * col(b) for a, b in combinations(numeric_cols, 2)
    }
    design = DesignSpec([*_feature_and_flag_names(numeric_cols), *interactions], levels)
    standardized = _standardize_features(df, df, numeric_cols).withColumns(interactions)
    fit_args = standardized, design, "log_price", col("fold")
    products = regression.cross_products(*fit_args)
    town_adjusted = regression.absorb_group_effects(
        *fit_args, products, TOWN, selection.RIDGE
    )

    sources = {
        **dict.fromkeys(NUMERIC_FIELDS + CATEGORICAL_FIELDS, "certificate"),
        **dict.fromkeys(LOCATION_NUMBERS + LOCATION_CATEGORIES, "location"),
        **dict.fromkeys(interactions, "interaction"),
    }
    results = selection.select_features(
        Folds.of(products),
        design.positions([INTERCEPT, *controls]),
        {
            name: design.positions(_feature_and_flag_names([name]))
            for name in sources
            if name != TOWN
        },
        (TOWN, town_adjusted),
    )
    return literal_table(
        table.sparkSession,
        (
            (rank, sources[result.feature], *result)
            for rank, result in enumerate(results, 1)
        ),
        "feature_rank int, source string, feature string, alone_gain double,"
        " combined_gain double, is_selected boolean, needs_company boolean",
    )
