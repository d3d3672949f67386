"""Market reports by district, town and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedworks.analysis import market
from deedworks.plans.scope import DEFAULT_SCOPE, Scope
from deedworks.sources.inputs import Folders, Inputs

EXTRACT_COLUMNS = (
    "transaction_id",
    "price",
    "date_of_transfer",
    "town_city",
    "district",
)


def new_build_flat_sales(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Extract all sales of new-build flats."""
    return market.filter_new_build_flats(Inputs(spark, data_dir).sales()).select(
        *EXTRACT_COLUMNS
    )


def capital_sales(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Extract sales in ``scope.town`` (London by default), excluding misassigned districts."""
    sales = Inputs(spark, data_dir).sales().select(*EXTRACT_COLUMNS)
    return market.filter_by_town(sales, scope.town, scope.misfiled_districts)


def report_year_sales(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Extract sales in the report year (2023 by default)."""
    sales = Inputs(spark, data_dir).sales().select(*EXTRACT_COLUMNS)
    return market.filter_by_year_range(sales, scope.year, scope.year)


def recent_sales(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Extract sales on or after ``scope.since`` (the start of 2020 by default)."""
    sales = Inputs(spark, data_dir).sales().select(*EXTRACT_COLUMNS)
    return market.filter_sold_since(sales, scope.since)


def town_sales(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the sale count and mean price per town across all years."""
    return market.count_and_mean(Inputs(spark, data_dir).sales(), "town_city")


def region_sales(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count sales per region across all years, grouping unmatched sales under a null region."""
    inputs = Inputs(spark, data_dir)
    return market.count_by_region(inputs.sales(), inputs.postcodes(), inputs.regions())


def yearly_quartiles(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the sale count, mean price and price quartiles by year and property type."""
    sales = Inputs(spark, data_dir).sales().select("*", market.sale_year())
    return market.price_summary(sales, "year", "property_type")


def district_sales(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the sale count and mean price per district of ``scope.town`` in the report year."""
    sales = market.filter_by_year_range(
        capital_sales(spark, data_dir, scope), scope.year, scope.year
    )
    return market.count_and_mean(sales, "district").orderBy("district")


def new_builds_by_region(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count new-build flats sold in each region on or after ``scope.since``."""
    inputs = Inputs(spark, data_dir)
    flats = market.filter_new_build_flats(
        market.filter_sold_since(inputs.sales(), scope.since)
    )
    return market.count_by_region(flats, inputs.postcodes(), inputs.regions())


def district_year_sales(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute sale counts, mean prices and year-over-year changes by town, district and year."""
    return market.summarize_district_years(Inputs(spark, data_dir).sales())


def regional_market_mix(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Summarize sales by region, year and property type, with new-build count and median price."""
    inputs = Inputs(spark, data_dir)
    return market.market_mix(inputs.sales(), inputs.postcodes(), inputs.regions())


def town_price_ranks(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Rank sales by price within each town, to help identify local outliers."""
    return market.town_price_ranks(Inputs(spark, data_dir).sales())


def approx_region_quantiles(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate price quartiles and the 99th percentile by region and year, region, and overall."""
    inputs = Inputs(spark, data_dir)
    return market.region_quantiles(inputs.sales(), inputs.postcodes(), inputs.regions())


def approx_distinct_properties(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the number of distinct properties sold, per town and overall."""
    return market.estimate_distinct_properties(Inputs(spark, data_dir).sales())
