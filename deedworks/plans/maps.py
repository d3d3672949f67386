"""Geospatial reports on property sales."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from deedworks.analysis import tiles
from deedworks.analysis.amenities import add_amenity_features
from deedworks.analysis.market import filter_by_year_range
from deedworks.analysis.tile_store import MergedTotalsStore, YearlyPartialsStore
from deedworks.plans.scope import DEFAULT_SCOPE, Scope
from deedworks.sources.inputs import Folders, Inputs
from deedworks.sources.scratch import materialize, create_scratch_dir
from deedworks.sources.tables import write_table

log = logging.getLogger(__name__)


def _located(
    inputs: Inputs, scope: Scope, boundary: tiles.Boundary = "half_open"
) -> DataFrame:
    return tiles.map_postcodes_to_tiles(
        inputs.postcodes(), inputs.tiles(scope.national_grid), boundary
    )


def _sales_in_scope(inputs: Inputs, scope: Scope) -> DataFrame:
    return filter_by_year_range(inputs.sales(), scope.first_year, scope.last_year)


def _placement_totals(inputs: Inputs, scope: Scope) -> DataFrame:
    return tiles.aggregate_by_tile(
        _sales_in_scope(inputs, scope), _located(inputs, scope)
    )


def _yearly_partials(
    inputs: Inputs, scope: Scope, boundary: tiles.Boundary = "half_open"
) -> DataFrame:
    return tiles.yearly_partials(
        _sales_in_scope(inputs, scope), _located(inputs, scope, boundary)
    )


def assign_tiles(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Assign coordinates and a 10 km tile to each sale, keeping sales that match no tile."""
    inputs = Inputs(spark, data_dir)
    sales = inputs.sales().select("transaction_id", "postcode")
    return tiles.with_tile(sales, _located(inputs, scope)).drop("postcode")


def tile_heatmap(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return the sale count, mean price and WKT geometry of each 10 km tile.

    Sales with unmatched postcodes are counted in the same pass. The count is logged and written
    to ``heatmap_coverage``.
    """
    inputs = Inputs(spark, data_dir)
    totals = materialize(_placement_totals(inputs, scope))
    base_dir = output_dir or create_scratch_dir(spark)
    coverage = write_table(
        tiles.summarize_tile_coverage(totals), f"{base_dir}/heatmap_coverage"
    ).first()
    log.info(
        "%d of %d sales found no postcode match",
        coverage.unmatched_sales,
        coverage.sale_count,
    )
    grid_totals = tiles.join_to_grid(
        tiles.drop_null_tiles(totals), inputs.tiles(scope.national_grid)
    )
    return grid_totals.select("tile_name", "sale_count", tiles.avg_price(), "wkt")


def national_grid_heatmap(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build the heatmap for all 9,100 generated national grid tiles, including their bounds."""
    inputs = Inputs(spark, data_dir)
    scope = replace(scope, national_grid=True)
    totals = tiles.drop_null_tiles(_placement_totals(inputs, scope))
    return tiles.join_to_grid(totals, inputs.tiles(scope.national_grid)).select(
        "tile_name", "xmin", "ymin", "xmax", "ymax", "sale_count", tiles.avg_price()
    )


def heatmap_coverage(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count sales excluded from the heatmap by unmatched postcodes or off-grid coordinates."""
    inputs = Inputs(spark, data_dir)
    return tiles.summarize_tile_coverage(_placement_totals(inputs, scope))


def tile_heatmap_strict(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build the heatmap with sale counts and prices only for tiles with sales in every year.

    Boundaries are inclusive, so a sale on a shared edge counts towards both tiles.
    """
    inputs = Inputs(spark, data_dir)
    totals = tiles.combine_partials(
        _yearly_partials(inputs, scope, "closed"), len(scope.years)
    )
    grid_totals = tiles.join_to_grid(totals, inputs.tiles(scope.national_grid)).fillna(
        {"year_count": 0}
    )
    return grid_totals.select("tile_name", "year_count", "sale_count", "avg_price")


def tile_totals(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Combine yearly partial aggregates into totals and a mean price for each tile with sales."""
    return tiles.combine_partials(_yearly_partials(Inputs(spark, data_dir), scope))


def tile_bounds(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each tile's bounds and sale count, for plotting without a geometry library."""
    grid = Inputs(spark, data_dir).tiles(scope.national_grid)
    grid_totals = tiles.join_to_grid(tile_totals(spark, data_dir, scope), grid)
    return grid_totals.select("tile_name", "xmin", "ymin", "xmax", "ymax", "sale_count")


def tile_year_prices(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the mean price per tile and year, with the count and total needed for weighting."""
    return _yearly_partials(Inputs(spark, data_dir), scope).select(
        "*", tiles.avg_price()
    )


def tile_period_counts(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count each tile's sales before and since the cutoff year (2020 by default).

    ``sale_count`` treats a period with no sales as zero; ``count_if_both`` is null in that case.
    """
    is_recent = col("year") >= scope.since.year
    sale_count = col("sale_count")
    count_before = F.sum(when(~is_recent, sale_count))
    count_since = F.sum(when(is_recent, sale_count))
    return (
        _yearly_partials(Inputs(spark, data_dir), scope)
        .groupBy("tile_name")
        .agg(
            count_before.alias("count_before"),
            count_since.alias("count_since"),
            F.sum(sale_count).alias("sale_count"),
            (count_before + count_since).alias("count_if_both"),
        )
    )


def tile_year_partials(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write the sale count and total price per tile and year, overwriting only years in scope."""
    inputs = Inputs(spark, data_dir)
    store = YearlyPartialsStore(
        spark, f"{output_dir or create_scratch_dir(spark)}/tile_years"
    )
    store.compute(
        inputs.sales(), _located(inputs, scope), scope.first_year, scope.last_year
    )
    return store.read()


def merge_partials(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    years_per_run: int = 15,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Idempotently merge yearly partial aggregates into the stored totals, in batches of years."""
    partials = materialize(_yearly_partials(Inputs(spark, data_dir), scope))
    store = MergedTotalsStore(
        spark, f"{output_dir or create_scratch_dir(spark)}/merged_tile_totals"
    )
    for start_year in scope.years[::years_per_run]:
        store.merge(
            partials.filter(
                col("year").between(start_year, start_year + years_per_run - 1)
            )
        )
    return store.read()


def tile_adjusted_prices(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each tile's price level, adjusted for sale year and property type."""
    inputs = Inputs(spark, data_dir)
    return tiles.adjusted_prices(inputs.sales(), _located(inputs, scope))


def tile_price_shift(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each tile's price change relative to the national market since ``scope.since``."""
    inputs = Inputs(spark, data_dir)
    return tiles.price_shift(inputs.sales(), _located(inputs, scope), scope.since)


def price_shift_by_density(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the geometric mean price shift by sales density, to compare rural and urban tiles."""
    return tiles.shift_by_density(tile_price_shift(spark, data_dir, scope))


def grid_pyramid(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Aggregate sales on 1 km, 10 km and 100 km grids, for heatmaps at several zoom levels."""
    inputs = Inputs(spark, data_dir)
    return tiles.build_tile_pyramid(inputs.sales(), inputs.postcodes())


def nearest_amenities(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Build model features from each postcode's nearest supermarket and schools within 3 km."""
    inputs = Inputs(spark, data_dir)
    features = add_amenity_features(inputs.postcodes(), inputs.table("amenities"))
    return features.drop("region_code", "easting", "northing")
