"""Data quality reports for the sales dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from deedworks.analysis import quality
from deedworks.plans.scope import DEFAULT_SCOPE, Scope
from deedworks.sources.inputs import Folders, Inputs

REVIEW_COLUMNS = (
    "transaction_id",
    "price",
    "date_of_transfer",
    "property_type",
    "street",
    "postcode",
)


def sales_without_postcode(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return sales with a null postcode so they can be corrected."""
    return quality.filter_null_postcodes(Inputs(spark, data_dir).sales())


def missing_postcode_count(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count sales with a null postcode."""
    return sales_without_postcode(spark, data_dir).agg(
        count("*").alias("missing_total")
    )


def latest_sales(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the five latest sales as a data freshness check."""
    return quality.get_latest_sales(
        Inputs(spark, data_dir).sales().select(*REVIEW_COLUMNS)
    )


def missing_postcode_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the five latest sales with a missing postcode and the total count of such sales."""
    return quality.audit_missing_postcodes(Inputs(spark, data_dir).sales())


def price_range(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the minimum and maximum price as a sanity check for invalid values."""
    return quality.price_range(Inputs(spark, data_dir).sales())


def dearest_sales(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return all sales at the maximum price."""
    return quality.get_max_price_sales(
        Inputs(spark, data_dir).sales().select(*REVIEW_COLUMNS)
    )


def dearest_sale_peers(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return all sales that share a postcode with a maximum-price sale."""
    sales = Inputs(spark, data_dir).sales().select(*REVIEW_COLUMNS)
    return quality.get_same_postcode_sales(sales, quality.get_max_price_sales(sales))


def extreme_price_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare maximum-price sales with others in the same postcode, to help identify errors."""
    return quality.audit_extreme_prices(
        Inputs(spark, data_dir).sales().select(*REVIEW_COLUMNS)
    )


def record_fields(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Unpivot each maximum-price sale into field/value rows for review."""
    fields = ("transaction_id", "price", "date_of_transfer", "postcode")
    return quality.unpivot_fields(
        dearest_sales(spark, data_dir), "transaction_id", fields
    )


def validate_postcodes(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Normalize each sale's postcode and classify it as missing, malformed or valid."""
    sales = Inputs(spark, data_dir).sales()
    return quality.with_postcode_status(sales.select("transaction_id", "postcode"))


def join_match_rate(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute match rates for the directory's two postcode formats, to choose the join key."""
    inputs = Inputs(spark, data_dir)
    return quality.match_rates(
        inputs.sales(), inputs.table("postcode_directory"), ["pcds", "pcd"]
    )


def unlisted_districts(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find districts recorded under ``scope.town`` that are not in the official borough list."""
    inputs = Inputs(spark, data_dir)
    town_sales = inputs.sales().filter(col("town_city") == scope.town)
    return quality.find_unmatched_districts(town_sales, inputs.table("boroughs"))


def reconcile_districts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return sales whose district conflicts with their postcode, with the corrected district."""
    inputs = Inputs(spark, data_dir)
    return quality.reconcile_districts(inputs.sales(), inputs.district_codes())


def column_profile(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count null, blank and distinct values in each sales column, to locate quality issues."""
    return quality.column_profile(Inputs(spark, data_dir).table("price_paid"))


def duplicate_sales_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find likely duplicate sales recorded under different transaction IDs."""
    return quality.find_duplicate_sales(Inputs(spark, data_dir).sales())


def postcode_price_outliers(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find sales priced at least ten times, or at most a tenth of, their postcode's median."""
    return quality.find_postcode_price_outliers(Inputs(spark, data_dir).sales())


def resale_price_jumps(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare each resale with the previous sale at its address and flag tenfold price jumps."""
    return quality.flag_resale_price_jumps(Inputs(spark, data_dir).sales()).drop(
        "date_of_transfer"
    )


def recover_missing_postcodes(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Infer missing postcodes from other sales of the same building."""
    inputs = Inputs(spark, data_dir)
    return quality.recover_postcodes(inputs.sales(), inputs.postcodes())


def sale_corrections(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each sale's best available postcode and any exclusion reason, based on the audits."""
    inputs = Inputs(spark, data_dir)
    corrected_sales = quality.with_corrections(inputs.sales(), inputs.postcodes())
    return corrected_sales.select(
        "transaction_id", "best_postcode", "postcode_source", "exclusion"
    )
