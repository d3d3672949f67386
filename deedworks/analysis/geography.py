"""Geocode sales by looking up each postcode's region and coordinates.

Postcodes are joined by exact string match, including withdrawn postcodes. Unmatched sales are
kept, with nulls in the added columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from deedworks.operators.skew import lookup_join


def region_lookup(postcodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Map every ``postcode`` to its ``region_code`` and ``region`` name (null if unknown)."""
    joined = lookup_join(
        postcodes.select("postcode", "region_code"), regions, ["region_code"]
    )
    return joined.select("region_code", "postcode", "region")


def with_region(
    sales: DataFrame, postcodes: DataFrame, regions: DataFrame
) -> DataFrame:
    """Add the name of each row's ``region``."""
    return lookup_join(
        sales, region_lookup(postcodes, regions).drop("region_code"), ["postcode"]
    )


def with_coordinates(sales: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Add each row's ``easting`` and ``northing``."""
    return lookup_join(
        sales, postcodes.select("postcode", "easting", "northing"), ["postcode"]
    )
