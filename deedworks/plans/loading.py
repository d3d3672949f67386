"""Reports that load, cast and enrich the inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from deedworks.analysis import economy, geography
from deedworks.analysis.weekly import sale_week
from deedworks.functions.dates import date_parts
from deedworks.functions.grid import has_point, point
from deedworks.plans.scope import DEFAULT_SCOPE, Scope
from deedworks.sources import deliveries, lookups
from deedworks.sources.inputs import Folders, Inputs
from deedworks.sources.scratch import create_scratch_dir
from deedworks.sources.tables import write_table


def rejected_lines(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each rejected input line with the first validation rule it fails."""
    return deliveries.get_rejected_lines(
        Inputs(spark, data_dir).table("price_paid_lines")
    )


def postcode_region_lookup(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the region code and name for every postcode, live or terminated."""
    inputs = Inputs(spark, data_dir)
    return geography.region_lookup(inputs.postcodes(), inputs.regions())


def region_sizes(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the postcodes in each named region, to identify regions that have none."""
    inputs = Inputs(spark, data_dir)
    counts_df = (
        inputs.postcodes()
        .groupBy("region_code")
        .agg(count("*").alias("postcode_count"))
    )
    return (
        inputs.regions()
        .join(counts_df, "region_code", "left")
        .fillna({"postcode_count": 0})
    )


def recent_policy_rates(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return policy rate changes since 2020 in date order, with a closing row for step charts."""
    changes_df = Inputs(spark, data_dir).rate_changes()
    rates_df = economy.add_closing_rate(changes_df, lit(scope.rates_until))
    return rates_df.filter(col("rate_date") >= lit(scope.since)).orderBy("rate_date")


def recent_inflation(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return monthly inflation rates since 2020 in date order."""
    inflation_df = Inputs(spark, data_dir).inflation()
    return inflation_df.filter(col("month_start") >= lit(scope.since)).orderBy(
        "month_start"
    )


def grid_tiles(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return map tiles with exact bounds and cell indexes, validated as distinct grid cells."""
    return lookups.validate_tiles(Inputs(spark, data_dir).tiles())


def sale_facts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return all sales without address lines, for analyses that should not access them."""
    sales_df = Inputs(spark, data_dir).sales()
    return sales_df.select(
        "transaction_id", "price", "date_of_transfer", "postcode", "property_type"
    )


def sales_by_date(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return ``sale_facts`` sorted by date, so that date filters can skip whole files."""
    return sale_facts(spark, data_dir).orderBy("date_of_transfer", "transaction_id")


def sale_days(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the date of each sale, which the source data stores as a midnight timestamp."""
    return Inputs(spark, data_dir).sales().select("transaction_id", "date_of_transfer")


def sale_date_parts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the calendar year, month and day of each sale."""
    return sale_days(spark, data_dir).withColumns(date_parts("date_of_transfer"))


def sale_weeks(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the week start date (Monday) of each sale."""
    return sale_days(spark, data_dir).select("*", sale_week())


def postcode_points(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the postcode directory's region codes and coordinates with readable column names."""
    return Inputs(spark, data_dir).postcodes()


def sale_regions(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the region of each sale, or null if its postcode does not map to a named region."""
    inputs = Inputs(spark, data_dir)
    sales_df = inputs.sales().select("transaction_id", "postcode")
    enriched_df = geography.with_region(sales_df, inputs.postcodes(), inputs.regions())
    return enriched_df.select(*sales_df.columns, "region")


def geocode_sales(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Add postcode coordinates to each sale, keeping sales that cannot be geocoded."""
    inputs = Inputs(spark, data_dir)
    sales_df = inputs.sales().select(
        "transaction_id", "date_of_transfer", "price", "postcode"
    )
    return geography.with_coordinates(sales_df, inputs.postcodes()).select(
        *("transaction_id", "date_of_transfer", "easting", "northing", "price"),
        has_point().alias("has_point"),
    )


def sale_points(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each sale's location as a WKT point for GIS tools, or null if a coordinate is missing."""
    wkt_point = point(col("easting"), col("northing")).alias("wkt")
    return geocode_sales(spark, data_dir).select("transaction_id", wkt_point)


def enriched_sales(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Enrich each sale with its region, week, policy rate and inflation, and write the result."""
    inputs = Inputs(spark, data_dir)
    date_col = "date_of_transfer"
    sales_df = inputs.sales().select(
        "transaction_id", "price", date_col, sale_week(), "postcode"
    )
    sales_df = geography.with_region(
        sales_df, inputs.postcodes(), inputs.regions()
    ).drop("postcode")
    sales_df = economy.with_policy_rate(sales_df, date_col, inputs.rate_changes())
    sales_df = economy.with_inflation(
        sales_df, date_col, inputs.inflation(), decimals=6
    )
    return write_table(
        sales_df, f"{output_dir or create_scratch_dir(spark)}/enriched_sales"
    )
