"""Postcode-level amenity features for a price model."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from deedworks.functions.grid import has_point
from deedworks.operators.nearby import (
    COORDINATE_COLUMNS,
    find_nearest_site,
    join_sites_within_radius,
)
from deedworks.operators.skew import lookup_join
from deedworks.sources.scratch import materialize_if_large


def add_amenity_features(
    postcodes: DataFrame, amenities: DataFrame, school_radius: int = 3_000
) -> DataFrame:
    """Add nearest-supermarket and nearby-school features to each postcode that has coordinates.

    Postcodes and amenities are grouped by coordinates, so each location is searched only once.
    """
    geocoded = postcodes.filter(has_point())
    points = materialize_if_large(geocoded.select(*COORDINATE_COLUMNS).distinct())

    def group_by_site(kind: str) -> GroupedData:
        return amenities.filter(has_point() & (col("kind") == kind)).groupBy(
            *COORDINATE_COLUMNS
        )

    supermarkets = group_by_site("supermarket").agg(
        F.min("amenity_id").alias("supermarket_id")
    )
    nearest = find_nearest_site(points, supermarkets, "supermarket_id")
    schools = group_by_site("school").agg(
        count("*").alias("schools"),
        count("rating").alias("rated"),
        F.sum("rating").alias("rating_total"),
    )
    school_stats = (
        join_sites_within_radius(points, schools, school_radius)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            F.sum("schools").alias("school_count"),
            try_divide(F.sum("rating_total"), F.sum("rated")).alias(
                "avg_school_rating"
            ),
        )
    )
    return lookup_join(
        geocoded,
        nearest.join(school_stats, list(COORDINATE_COLUMNS), "full"),
        COORDINATE_COLUMNS,
    ).select(
        *postcodes.columns,
        "supermarket_id",
        col("distance").alias("supermarket_distance"),
        coalesce("school_count", lit(0)).alias("school_count"),
        "avg_school_rating",
    )
