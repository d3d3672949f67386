"""Univariate screening of energy certificate features against sale price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    try_divide,
    var_pop,
    when,
)

from deedworks.analysis.linkage import (
    select_keyed_sales,
    filter_since_first_inspection,
    with_certificate,
)
from deedworks.analysis.market import sale_year
from deedworks.operators.correlation import pearson, spearman
from deedworks.operators.ranks import medians, value_counts
from deedworks.sources.scratch import literal_table, materialize

NUMERIC_FIELDS = (
    "current_energy_efficiency",
    "potential_energy_efficiency",
    "energy_consumption_current",
    "co2_emissions_current",
    "heating_cost_current",
    "lighting_cost_current",
    "total_floor_area",
    "number_habitable_rooms",
    "number_heated_rooms",
    "floor_height",
)
CATEGORICAL_FIELDS = (
    "property_type",
    "built_form",
    "construction_age_band",
    "current_energy_rating",
    "potential_energy_rating",
    "floor_level",
    "mains_gas_flag",
    "main_fuel",
    "glazed_type",
    "walls_energy_eff",
    "roof_energy_eff",
    "post_town",
)


def is_finite(value: Column) -> Column:
    """Return false for positive or negative infinity and NaN, which Spark orders above infinity."""
    return F.abs(value.cast("double")) < float("inf")


def join_sales_to_certificates(
    sales: DataFrame, certificates: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Inner-join sales to certificate ``fields``, aliasing the sale's type as ``sale_type``."""
    sale_type = col("property_type").alias("sale_type")
    recent_sales = filter_since_first_inspection(sales, certificates)
    keyed_sales = select_keyed_sales(
        recent_sales,
        "transaction_id",
        "price",
        "date_of_transfer",
        sale_type,
        "old_new",
    )
    return with_certificate(keyed_sales, certificates, fields).dropna(
        subset="certificate_id"
    )


def price_per_square_metre(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """Compute the exact median price per square metre by sale year and energy rating."""
    area = col("total_floor_area")
    group_cols = ["year", "current_energy_rating"]
    matched_sales = join_sales_to_certificates(
        sales, certificates, ["current_energy_rating", "total_floor_area"]
    )
    valid_sales = matched_sales.filter(is_finite(area) & (area > 0)).select(
        "*", sale_year()
    )
    return medians(
        value_counts(valid_sales, col("price") / area, group_cols), group_cols
    ).select(
        *group_cols,
        col("total").alias("sale_count"),
        col("median").alias("median_price_per_m2"),
    )


def _include_all_features(features: Sequence[str], stats: DataFrame) -> DataFrame:
    """Return a row for every feature, including those with no observations."""
    feature_names = literal_table(stats.sparkSession, zip(features), "feature string")
    return feature_names.join(stats, "feature", "left")


def screen_numeric_features(
    sales: DataFrame, certificates: DataFrame, fields: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Compute each field's Pearson correlation with ln(price) and exact Spearman correlation."""
    matched_sales = join_sales_to_certificates(
        sales.filter(col("price") > 0), certificates, fields
    )
    wide = materialize(
        matched_sales.select("price", *(col(name).cast("double") for name in fields))
    )
    pairs = wide.unpivot("price", list(fields), "feature", "x").filter(
        is_finite(col("x"))
    )
    stats = pairs.groupBy("feature").agg(
        count("*").alias("pair_count"), pearson(col("x"), log("price")).alias("pearson")
    )
    stats = stats.join(spearman(pairs, ["feature"], "x", "price"), "feature")
    return _include_all_features(fields, stats).fillna({"pair_count": 0})


def screen_categorical_features(
    sales: DataFrame,
    certificates: DataFrame,
    fields: Sequence[str] = CATEGORICAL_FIELDS,
) -> DataFrame:
    """Compute the share of variance in ln(price) explained by each field (eta squared)."""
    matched_sales = join_sales_to_certificates(
        sales.filter(col("price") > 0), certificates, fields
    )
    level_stats = (
        matched_sales.withColumn("log_price", log("price"))
        .unpivot("log_price", list(fields), "feature", "level")
        .dropna(subset="level")
        .groupBy("feature", "level")
        .agg(
            count("*").alias("n"),
            avg("log_price").alias("mean"),
            var_pop("log_price").alias("variance"),
            F.min("log_price").alias("lowest"),
            F.max("log_price").alias("highest"),
        )
    )
    n, mean = col("n"), col("mean")
    ss_between = F.sum(n * mean * mean) - F.pow(F.sum(n * mean), 2) / F.sum(n)
    ss_between = when(count("*") > 1, greatest(ss_between, lit(0.0))).otherwise(0.0)
    eta_squared = try_divide(ss_between, ss_between + F.sum(n * col("variance")))
    stats = level_stats.groupBy("feature").agg(
        F.sum(n).alias("pair_count"),
        count("*").alias("level_count"),
        when(F.min("lowest") < F.max("highest"), eta_squared).alias("explained_share"),
    )
    return _include_all_features(fields, stats).fillna(
        {"pair_count": 0, "level_count": 0}
    )
