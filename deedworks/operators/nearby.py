"""Exact planar neighbour searches implemented as equi-joins on grid cells.

Points and sites have integer ``easting`` and ``northing`` columns. Coordinate pairs must be
unique within each input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence, sqrt, struct

from deedworks.functions.grid import cell_index
from deedworks.operators.skew import lookup_join, pair_join
from deedworks.sources.scratch import materialize, materialize_if_large

COORDINATE_COLUMNS = ("easting", "northing")
CELL_COLUMNS = ("_cx", "_cy")
# Nested cell sizes in metres, from country scale down to neighbourhood scale.
SEARCH_CELL_SIZES = (131_072, 16_384, 1_024)


def _cell(size: int) -> dict[str, Column]:
    return {
        name: cell_index(col(axis), size)
        for name, axis in zip(CELL_COLUMNS, COORDINATE_COLUMNS, strict=True)
    }


def _rename_site_coordinates(sites: DataFrame) -> DataFrame:
    coordinates = {
        f"_site_{axis}": col(axis).cast("double") for axis in COORDINATE_COLUMNS
    }
    return sites.withColumns(coordinates).drop(*COORDINATE_COLUMNS)


def _squared_distance() -> Column:
    dx, dy = (col(axis) - col(f"_site_{axis}") for axis in COORDINATE_COLUMNS)
    return dx * dx + dy * dy


def join_sites_within_radius(
    points: DataFrame, sites: DataFrame, radius: int
) -> DataFrame:
    """Join each point to every site at most ``radius`` metres away, dropping site coordinates."""
    site_cells = sites
    for name, index in _cell(radius).items():
        site_cells = site_cells.withColumn(
            name, explode(sequence(index - 1, index + 1))
        )
    candidates = pair_join(
        points.withColumns(_cell(radius)),
        _rename_site_coordinates(site_cells),
        CELL_COLUMNS,
    )
    matches = candidates.filter(_squared_distance() <= radius * radius)
    return matches.drop(*CELL_COLUMNS, "_site_easting", "_site_northing")


def _prune_candidate_sites(candidates: DataFrame, size: int) -> DataFrame:
    """Keep only the candidate sites that could be nearest to some point in their cell.

    A site is pruned if its minimum distance to the cell exceeds another site's maximum distance
    to that cell.
    """
    min_dist_sq, max_dist_sq = lit(0.0), lit(0.0)
    for name, axis in zip(CELL_COLUMNS, COORDINATE_COLUMNS, strict=True):
        centre_offset = F.abs(col(f"_site_{axis}") - (col(name) + 0.5) * size)
        min_dist_sq += F.pow(greatest(centre_offset - size / 2, lit(0.0)), 2)
        max_dist_sq += F.pow(centre_offset + size / 2, 2)
    upper_bounds = candidates.groupBy(*CELL_COLUMNS).agg(
        F.min(max_dist_sq).alias("_reach")
    )
    joined = lookup_join(candidates, upper_bounds, CELL_COLUMNS, "inner")
    return materialize(joined.filter(min_dist_sq <= col("_reach")).drop("_reach"))


def find_nearest_site(points: DataFrame, sites: DataFrame, site_id: str) -> DataFrame:
    """Return each point with its nearest site's id and ``distance``, with no radius limit.

    Occupied cells are refined from coarse to fine, each inheriting only its parent's remaining
    candidates, so each point is compared with only a few sites in both dense and sparse areas.
    Ties are broken by the smallest id. Returns no rows if ``sites`` is empty.
    """
    finest_size = SEARCH_CELL_SIZES[-1]
    point_cells = points.select(*COORDINATE_COLUMNS).withColumns(_cell(finest_size))
    occupied_cells = materialize_if_large(point_cells.select(*CELL_COLUMNS).distinct())

    # Start from the four quadrants of the plane, with every site a candidate in each.
    parent_size = 2**31
    candidates = _rename_site_coordinates(sites.select(site_id, *COORDINATE_COLUMNS))
    for name in CELL_COLUMNS:
        candidates = candidates.withColumn(name, explode(lit([-1, 0])))
    for size in SEARCH_CELL_SIZES:
        child_cells = occupied_cells.select(
            *(
                cell_index(col(name), parent_size // finest_size).alias(name)
                for name in CELL_COLUMNS
            ),
            *(
                cell_index(col(name), size // finest_size).alias(f"_child{name}")
                for name in CELL_COLUMNS
            ),
        ).distinct()
        inherited = lookup_join(candidates, child_cells, CELL_COLUMNS, "inner").drop(
            *CELL_COLUMNS
        )
        inherited = inherited.withColumnsRenamed(
            {f"_child{name}": name for name in CELL_COLUMNS}
        )
        candidates, parent_size = _prune_candidate_sites(inherited, size), size

    nearest = (
        pair_join(point_cells, candidates, CELL_COLUMNS)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.min(struct(_squared_distance().alias("squared"), site_id)).alias("best"))
    )
    return nearest.select(
        *COORDINATE_COLUMNS, f"best.{site_id}", sqrt("best.squared").alias("distance")
    )
