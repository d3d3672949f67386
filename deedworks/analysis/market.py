"""Sales aggregations by district, town and region."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    lit,
    try_divide,
    when,
    xxhash64,
    year,
)

from deedworks.analysis.geography import region_lookup, with_region
from deedworks.analysis.quality import ADDRESS_KEYS
from deedworks.functions.dates import in_years
from deedworks.operators.ranks import (
    medians,
    quantile_columns,
    running_counts,
    value_counts,
)
from deedworks.operators.skew import lookup_join
from deedworks.sources.scratch import materialize_if_large

QUARTILES = {"lower_quartile": 25, "median_price": 50, "upper_quartile": 75}
# 2^14 HyperLogLog registers give a standard error of 0.8% at 8 kB per sketch.
SKETCH_BITS = 14


def sale_year() -> Column:
    """Return the calendar year of the transfer date, aliased as ``year``."""
    return year("date_of_transfer").alias("year")


def filter_sold_since(sales: DataFrame, start_date: date) -> DataFrame:
    return sales.filter(col("date_of_transfer") >= lit(start_date))


def filter_by_year_range(
    sales: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    return sales.filter(in_years(col("date_of_transfer"), first_year, last_year))


def filter_by_town(
    sales: DataFrame, town: str, excluded_districts: Sequence[str] = ()
) -> DataFrame:
    """Return the sales in a post town, dropping null and excluded districts."""
    district = col("district")
    is_included = district.isNotNull() & ~district.isin(list(excluded_districts))
    return sales.filter((col("town_city") == town) & is_included)


def filter_new_build_flats(sales: DataFrame) -> DataFrame:
    return sales.filter((col("old_new") == "Y") & (col("property_type") == "F"))


def count_and_mean(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``sale_count`` and ``avg_price`` per group."""
    return sales.groupBy(*keys).agg(
        count("*").alias("sale_count"), avg("price").alias("avg_price")
    )


def price_summary(sales: DataFrame, *keys: str) -> DataFrame:
    """Compute ``sale_count``, ``avg_price`` and non-interpolated price quartiles per group."""
    summary = quantile_columns(value_counts(sales, "price", keys), QUARTILES, keys)
    return summary.withColumnsRenamed({"total": "sale_count", "mean": "avg_price"})


def count_by_region(
    sales: DataFrame, postcodes: DataFrame, regions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``sale_count`` by region and ``keys``; sales without a region form a null group.

    Sales are pre-aggregated by postcode so that high-volume postcodes do not skew the join.
    """
    return (
        sales.groupBy("postcode", *keys)
        .count()
        .join(region_lookup(postcodes, regions), "postcode", "left")
        .groupBy("region", *keys)
        .agg(F.sum("count").alias("sale_count"))
    )


def summarize_district_years(sales: DataFrame) -> DataFrame:
    """Compute count and mean price per town, district and year, with year-over-year ratios."""
    yearly_stats = count_and_mean(sales, "town_city", "district", sale_year())
    window = Window.partitionBy("town_city", "district").orderBy("year")
    is_consecutive_year = lag("year").over(window) == col("year") - 1

    def yoy_ratio(measure: str) -> Column:
        return when(is_consecutive_year, try_divide(measure, lag(measure).over(window)))

    return yearly_stats.withColumns(
        {"count_ratio": yoy_ratio("sale_count"), "price_ratio": yoy_ratio("avg_price")}
    )


def market_mix(sales: DataFrame, postcodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute sales share and exact new and existing home medians per region, year and type."""
    is_new = (col("old_new") == "Y").alias("is_new")
    facts = sales.select("postcode", sale_year(), "property_type", is_new, "price")
    keys = ["region", "year", "property_type"]
    counts = value_counts(
        with_region(facts, postcodes, regions), "price", [*keys, "is_new"]
    )
    type_stats = (
        medians(counts, [*keys, "is_new"])
        .groupBy(*keys)
        .agg(
            F.sum("total").alias("sale_count"),
            F.sum(when(col("is_new"), col("total")).otherwise(0)).alias(
                "new_build_count"
            ),
            F.max(when(col("is_new"), col("median"))).alias("new_median"),
            F.max(when(~col("is_new"), col("median"))).alias("old_median"),
        )
    )
    share = col("sale_count") / F.sum("sale_count").over(
        Window.partitionBy("region", "year")
    )
    return type_stats.withColumn("type_share", share).select(
        *keys, "sale_count", "new_build_count", "type_share", "new_median", "old_median"
    )


def town_price_ranks(sales: DataFrame) -> DataFrame:
    """Compute each sale's exact descending price rank and cumulative distribution in its town."""
    prices = sales.select("transaction_id", "town_city", "price").dropna(
        subset="town_city"
    )
    cumulative_count = col("below") + col("weight")
    ranks = running_counts(
        value_counts(prices, "price", ["town_city"]), ["town_city"]
    ).select(
        "town_city",
        col("value").alias("price"),
        (col("total") - cumulative_count + 1).alias("price_rank"),
        (cumulative_count / col("total")).alias("share_at_or_below"),
    )
    ranked = lookup_join(
        prices, materialize_if_large(ranks), ["town_city", "price"], "inner"
    )
    return ranked.select(*prices.columns, "price_rank", "share_at_or_below")


def region_quantiles(
    sales: DataFrame,
    postcodes: DataFrame,
    regions: DataFrame,
    pcts: Sequence[int] = (25, 50, 75, 99),
) -> DataFrame:
    """Compute discrete price percentiles by region and year, by region and overall in one scan."""
    enriched = with_region(
        sales.select("postcode", sale_year(), "price"), postcodes, regions
    )
    grain = col("grain")
    keys = ["grain", "region", "year"]
    rolled_up = (
        value_counts(enriched, "price", ["region", "year"])
        .withColumn("grain", explode(lit(["region_year", "region", "all"])))
        .withColumn("region", when(grain != "all", col("region")))
        .withColumn("year", when(grain == "region_year", col("year")))
    )
    counts = value_counts(rolled_up, "value", keys, "weight")
    quantiles = quantile_columns(counts, {f"p{pct}": pct for pct in pcts}, keys)
    return quantiles.withColumnRenamed("total", "sale_count").drop("mean")


def estimate_distinct_properties(sales: DataFrame) -> DataFrame:
    """Count sales and estimate distinct addresses per town and overall by merging HLL sketches."""
    sales_with_address = sales.dropna(subset=["postcode", "paon"])
    # xxhash64 skips nulls, so also hash a null indicator for each address column.
    address_hash = xxhash64(*ADDRESS_KEYS, *(isnull(key) for key in ADDRESS_KEYS))
    town_sketches = sales_with_address.groupBy("town_city").agg(
        count("*").alias("sales"),
        hll_sketch_agg(address_hash, SKETCH_BITS).alias("sketch"),
    )
    merged = town_sketches.rollup("town_city").agg(
        when(grouping("town_city") == 1, "all").otherwise("town").alias("grain"),
        F.sum("sales").alias("sale_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("property_count"),
    )
    return merged.select("grain", "town_city", "sale_count", "property_count")
