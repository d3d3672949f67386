"""Aggregate sale counts and prices by grid tile.

The spatial join is an equi-join on the cell index and runs once per postcode, not per sale.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    explode_outer,
    length,
    lit,
    log,
    try_divide,
    when,
)

from deedworks.analysis.geography import with_coordinates
from deedworks.analysis.market import sale_year
from deedworks.functions.grid import cell_index, has_point, touching_cells
from deedworks.operators.ranks import medians, value_counts
from deedworks.operators.skew import lookup_join
from deedworks.sources.scratch import materialize

Boundary = Literal["half_open", "closed"]
MEASURES = ("sale_count", "total_price")


def map_postcodes_to_tiles(
    postcodes: DataFrame, tiles: DataFrame, boundary: Boundary = "half_open"
) -> DataFrame:
    """Return each postcode with its coordinates and ``tile_name`` (null if no tile matches).

    With ``half_open`` boundaries, a point on a border is assigned to the tile east or north of it.
    With ``closed`` boundaries, it produces one row for every cell it touches.
    """
    if boundary not in ("half_open", "closed"):
        raise ValueError("boundary must be 'half_open' or 'closed'")
    cells = postcodes.select("postcode", "easting", "northing")
    for index_col, coord in (("ix", col("easting")), ("iy", col("northing"))):
        cell = (
            explode_outer(touching_cells(coord))
            if boundary == "closed"
            else cell_index(coord)
        )
        cells = cells.withColumn(index_col, cell)
    return lookup_join(cells, tiles.select("ix", "iy", "tile_name"), ["ix", "iy"]).drop(
        "ix", "iy"
    )


def with_tile(sales: DataFrame, tile_lookup: DataFrame) -> DataFrame:
    """Add coordinates and tile by joining to the ``map_postcodes_to_tiles`` output on postcode."""
    return lookup_join(sales, tile_lookup, ["postcode"])


def sum_measures(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``sale_count`` and ``total_price``, grouped by ``keys``."""
    return totals.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in MEASURES)
    )


def avg_price() -> Column:
    """Return the mean price per sale, ``total_price / sale_count``."""
    return try_divide("total_price", "sale_count").alias("avg_price")


def aggregate_by_tile(
    sales: DataFrame, tile_lookup: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sale count and total price by tile and ``keys``, keeping unmatched sales.

    Sales outside every tile have a null ``tile_name``; ``is_matched`` indicates whether their
    postcode was found in the postcode directory.
    """
    measures = sales.select(
        "postcode", *keys, lit(1).alias("sale_count"), col("price").alias("total_price")
    )
    lookup = tile_lookup.select("postcode", "tile_name", lit(True).alias("known"))
    if keys:
        measures = lookup_join(measures, lookup, ["postcode"])
    else:
        # Pre-aggregating by postcode alone shares a shuffle with the join and removes key skew.
        measures = sum_measures(measures, "postcode").join(lookup, "postcode", "left")
    return sum_measures(
        measures, "tile_name", col("known").isNotNull().alias("is_matched"), *keys
    )


def drop_null_tiles(totals: DataFrame) -> DataFrame:
    """Filter the ``aggregate_by_tile`` output to rows with a tile, and drop ``is_matched``."""
    return totals.filter(col("tile_name").isNotNull()).drop("is_matched")


def summarize_tile_coverage(totals: DataFrame) -> DataFrame:
    """Return a one-row summary of unmatched and off-map sales from ``aggregate_by_tile``."""

    def count_sales(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("sale_count"))), lit(0))

    total_count = count_sales(lit(True))
    unmatched_count = count_sales(~col("is_matched"))
    return totals.agg(
        total_count.alias("sale_count"),
        unmatched_count.alias("unmatched_sales"),
        count_sales(col("is_matched") & col("tile_name").isNull()).alias(
            "off_map_sales"
        ),
        try_divide(unmatched_count, total_count).alias("unmatched_share"),
    )


def yearly_partials(sales: DataFrame, tile_lookup: DataFrame) -> DataFrame:
    """Compute additive partial aggregates (sale count and total price) by tile and year."""
    return drop_null_tiles(
        aggregate_by_tile(sales.select("*", sale_year()), tile_lookup, ["year"])
    )


def combine_partials(partials: DataFrame, required_years: int = 0) -> DataFrame:
    """Merge yearly partials into tile totals and means; null with fewer than ``required_years``."""
    has_enough_years = F.count("*") >= required_years
    totals = partials.groupBy("tile_name").agg(
        F.count("*").cast("int").alias("year_count"),
        *(
            when(has_enough_years, F.sum(measure)).alias(measure)
            for measure in MEASURES
        ),
    )
    return totals.select("*", avg_price())


def join_to_grid(tile_measures: DataFrame, tiles: DataFrame) -> DataFrame:
    """Left-join measures to the tile geometries, leaving nulls for tiles without data."""
    return tiles.join(tile_measures, "tile_name", "left")


def adjusted_prices(sales: DataFrame, tile_lookup: DataFrame) -> DataFrame:
    """Compare each tile's mean price to the national mean for the same years and property types."""
    strata = ["year", "property_type"]
    facts = sales.select("postcode", "price", "property_type", sale_year())
    # Each stratum has one row per tile, so the window partition size is bounded by the grid.
    window = Window.partitionBy(*strata)
    benchmark = F.sum("total_price").over(window) / F.sum("sale_count").over(window)
    totals = aggregate_by_tile(facts, tile_lookup, strata).withColumn(
        "benchmark", benchmark
    )

    count = F.sum("sale_count")
    flats = when(col("property_type") == "F", col("sale_count"))
    means = (
        drop_null_tiles(totals)
        .groupBy("tile_name")
        .agg(
            count.alias("sale_count"),
            (F.sum(flats.otherwise(0)) / count).alias("flat_share"),
            (F.sum("total_price") / count).alias("avg_price"),
            (F.sum(col("benchmark") * col("sale_count")) / count).alias(
                "benchmark_price"
            ),
        )
    )
    return means.withColumn("price_ratio", try_divide("avg_price", "benchmark_price"))


def price_shift(
    sales: DataFrame, tile_lookup: DataFrame, cutoff_date: date
) -> DataFrame:
    """Compare tile median prices before and since a date, normalized by yearly national median."""
    is_since = (col("date_of_transfer") >= lit(cutoff_date)).alias("is_since")
    facts = sales.filter(col("price") > 0).select(
        "postcode", "price", sale_year(), is_since
    )
    keys = ["tile_name", "is_since"]
    counts = materialize(
        value_counts(with_tile(facts, tile_lookup), "price", [*keys, "year"])
    )

    national = materialize(
        medians(value_counts(counts, "value", ["year"], "weight"), ["year"])
    )
    tile_counts = counts.dropna(subset="tile_name").join(broadcast(national), "year")
    normalized_counts = value_counts(
        tile_counts, col("value") / col("median"), keys, "weight"
    )

    since_cutoff = col("is_since")
    count = col("total")
    median = col("median")
    price_levels = (
        medians(normalized_counts, keys)
        .groupBy("tile_name")
        .agg(
            F.sum(when(~since_cutoff, count).otherwise(0)).alias("count_before"),
            F.sum(when(since_cutoff, count).otherwise(0)).alias("count_since"),
            F.max(when(~since_cutoff, median)).alias("level_before"),
            F.max(when(since_cutoff, median)).alias("level_since"),
        )
    )
    return price_levels.withColumn("shift", col("level_since") / col("level_before"))


def shift_by_density(shifts: DataFrame) -> DataFrame:
    """Compute the geometric mean ``price_shift`` per ``count_before`` bucket (1, 2-3, 4-7, ...)."""
    bucket = (
        F.pow(2, length(F.bin("count_before")) - 1).cast("bigint").alias("fewest_sales")
    )
    return (
        shifts.dropna(subset="shift")
        .groupBy(bucket)
        .agg(
            F.count("*").alias("tile_count"),
            F.sum("count_since").alias("count_since"),
            exp(avg(log("shift"))).alias("mean_shift"),
        )
    )


def build_tile_pyramid(
    sales: DataFrame,
    postcodes: DataFrame,
    cell_sizes: Sequence[int] = (1_000, 10_000, 100_000),
) -> DataFrame:
    """Compute count, mean and exact median price per non-empty cell at each size in metres."""
    points = with_coordinates(sales.select("postcode", "price"), postcodes).filter(
        has_point()
    )
    size = col("cell_size")
    cells = points.withColumn("cell_size", explode(lit(list(cell_sizes)))).withColumns(
        {
            "ix": cell_index(col("easting"), size),
            "iy": cell_index(col("northing"), size),
        }
    )
    keys = ["cell_size", "ix", "iy"]
    return medians(value_counts(cells, "price", keys), keys).select(
        *keys,
        col("total").alias("sale_count"),
        col("mean").alias("avg_price"),
        col("median").alias("median_price"),
    )
