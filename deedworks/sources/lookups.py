"""Convert source lookups and time series into typed tables with standardized column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor
from pyspark.sql.types import StructType

from deedworks.errors import InputError
from deedworks.functions import grid
from deedworks.functions.dates import parse_month, parse_short_date
from deedworks.sources.headed_csv import read_csv_by_header
from deedworks.sources.schemas import INPUTS
from deedworks.sources.tables import write_table

# Source-to-internal column mapping. pcds matches the single-space postcode format used in sales.
POSTCODE_COLUMNS = {
    "pcds": "postcode",
    "rgn": "region_code",
    "oseast1m": "easting",
    "osnrth1m": "northing",
}


def postcodes(postcode_directory: DataFrame) -> DataFrame:
    """Return ``postcode``, ``region_code``, ``easting`` and ``northing`` for each directory row."""
    return postcode_directory.select(*POSTCODE_COLUMNS).withColumnsRenamed(
        POSTCODE_COLUMNS
    )


def regions(region_names: DataFrame) -> DataFrame:
    """Return the lookup from ``region_code`` to ``region``."""
    return region_names.select("rgn20cd", "rgn20nm").toDF("region_code", "region")


def rate_changes(policy_rates: DataFrame) -> DataFrame:
    """Return ``rate_date`` and ``rate`` per interest rate change, dropping unparseable dates."""
    parsed_df = policy_rates.select(
        parse_short_date("date_changed").alias("rate_date"), "rate"
    )
    return parsed_df.filter(col("rate_date").isNotNull())


def monthly_inflation(inflation_rates: DataFrame) -> DataFrame:
    """Return ``month_start`` and the inflation ``rate``, dropping unparseable months."""
    parsed_df = inflation_rates.select(
        parse_month("month_text").alias("month_start"), "rate"
    )
    return parsed_df.filter(col("month_start").isNotNull())


def tiles(grid_squares: DataFrame) -> DataFrame:
    """Return each tile with its exact bounds and the cell index used as the join key for points."""
    return grid_squares.withColumns(grid.polygon_bounds("wkt")).select(
        "tile_name",
        grid.cell_index(col("xmin")).alias("ix"),
        grid.cell_index(col("ymin")).alias("iy"),
        *("xmin", "ymin", "xmax", "ymax", "wkt"),
    )


def national_grid(
    spark: SparkSession, num_columns: int = 70, num_rows: int = 130
) -> DataFrame:
    """Generate named 10 km national grid squares, for use when no geometry file is available."""
    ix = col("id") % num_columns
    iy = floor(col("id") / num_columns)
    return spark.range(num_columns * num_rows).select(
        grid.national_tile_name(ix, iy).alias("tile_name"),
        grid.cell_to_wkt(ix, iy).alias("wkt"),
    )


def validate_tiles(tiles_df: DataFrame) -> DataFrame:
    """Return the tiles after checking that each exactly covers a unique cell, as cell joins require."""
    fills_cell = grid.polygon_area("wkt") == grid.TILE_SIZE**2
    for axis in "xy":
        cell_min = col(f"i{axis}") * grid.TILE_SIZE
        fills_cell &= (col(f"{axis}min") == cell_min) & (
            col(f"{axis}max") == cell_min + grid.TILE_SIZE
        )
    cells = tiles_df.groupBy("ix", "iy").agg(
        F.max("tile_name").alias("tile_name"),
        ((count("*") == 1) & (count_if(fills_cell) == 1)).alias("sound"),
    )
    invalid_cell = cells.filter(~col("sound")).first()
    if invalid_cell:
        raise InputError(
            f"Tile {invalid_cell.tile_name} is not a distinct 10 km square on the grid"
        )
    return tiles_df


def validate_unique_postcodes(lookup: DataFrame) -> DataFrame:
    """Return the lookup after checking for duplicate postcodes, which would fan out joins to sales."""
    duplicate = lookup.groupBy("postcode").count().filter(col("count") > 1).first()
    if duplicate:
        raise InputError(
            f"Postcode {duplicate.postcode!r} occurs {duplicate['count']} times"
        )
    return lookup


def load_postcodes(
    spark: SparkSession, path: str, table_path: str, multi_line: bool = False
) -> DataFrame:
    """Read the postcode directory CSV, then validate, write and return the lookup table."""
    schema = StructType(
        [INPUTS["postcode_directory"][name] for name in POSTCODE_COLUMNS]
    )
    lookup = postcodes(read_csv_by_header(spark, path, schema, multi_line))
    return write_table(validate_unique_postcodes(lookup), table_path)
