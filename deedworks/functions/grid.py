"""Column expressions for planar points and square grid cells. Coordinates are in metres."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    ceil,
    floor,
    format_string,
    isnotnull,
    lit,
    regexp_extract_all,
    sequence,
    when,
    zip_with,
)

TILE_SIZE = 10_000

# National Grid squares are lettered in a 5x5 layout starting from the north-west, skipping I.
GRID_LETTERS = "ABCDEFGHJKLMNOPQRSTUVWXYZ"

_NUMBER = r"[-+]?[0-9.]+(?:[eE][-+]?[0-9]+)?"
_VERTEX = rf"({_NUMBER})\s+({_NUMBER})"


def has_point(
    easting: Column | str = "easting", northing: Column | str = "northing"
) -> Column:
    """Check that both coordinates are non-null."""
    return isnotnull(easting) & isnotnull(northing)


def point(easting: Column, northing: Column) -> Column:
    """Format coordinates as a WKT point; null if either coordinate is null."""
    return when(
        has_point(easting, northing), format_string("POINT (%d %d)", easting, northing)
    )


def cell_index(coordinate: Column, size: Column | int = TILE_SIZE) -> Column:
    """Return a coordinate's cell index; boundary values map to the cell to the east or north."""
    return floor(coordinate / size).cast("int")


def touching_cells(coordinate: Column, size: int = TILE_SIZE) -> Column:
    """Return the indices of the cells a coordinate touches: one, or two on a boundary."""
    return sequence(
        (ceil(coordinate / size) - 1).cast("int"), cell_index(coordinate, size)
    )


def _parse_vertices(wkt: Column | str) -> list[Column]:
    """Parse a WKT polygon's vertices into x and y arrays, rounded to the nearest metre."""
    matches = (regexp_extract_all(wkt, lit(_VERTEX), group) for group in (1, 2))
    return [
        coords.cast("array<decimal(12, 0)>").cast("array<int>") for coords in matches
    ]


def polygon_area(wkt: Column | str) -> Column:
    """Compute a WKT polygon's area in square metres, with vertices rounded to the nearest metre."""
    xs, ys = (coords.cast("array<double>") for coords in _parse_vertices(wkt))

    def map_edges(coords: Column, func: Callable[[Column, Column], Column]) -> Column:
        return zip_with(coords, F.slice(coords, 2, F.size(coords)), func)

    widths = map_edges(xs, lambda a, b: b - a)
    heights = map_edges(ys, lambda a, b: (a + b) / 2)
    areas = array_compact(
        zip_with(widths, heights, lambda width, height: width * height)
    )
    return F.abs(aggregate(areas, lit(0.0), lambda acc, area: acc + area))


def polygon_bounds(wkt: Column | str) -> dict[str, Column]:
    """Return a WKT polygon's ``xmin``, ``ymin``, ``xmax`` and ``ymax``, to the nearest metre."""
    xs, ys = _parse_vertices(wkt)
    return {
        "xmin": array_min(xs),
        "ymin": array_min(ys),
        "xmax": array_max(xs),
        "ymax": array_max(ys),
    }


def cell_to_wkt(ix: Column, iy: Column, size: int = TILE_SIZE) -> Column:
    """Format a grid cell as a WKT polygon."""
    template = "POLYGON ((%1$d %2$d, %1$d %4$d, %3$d %4$d, %3$d %2$d, %1$d %2$d))"
    return format_string(
        template, ix * size, iy * size, (ix + 1) * size, (iy + 1) * size
    )


def national_tile_name(ix: Column, iy: Column) -> Column:
    """Return a 10 km cell's National Grid reference: 500 km letter, 100 km letter, two digits."""

    def get_letter(east: Column, north: Column) -> Column:
        return lit(GRID_LETTERS).substr((4 - north) * 5 + east + 1, lit(1))

    # The coordinate origin is the south-west corner of the 500 km square S.
    major = get_letter(cell_index(ix, 50) + 2, cell_index(iy, 50) + 1)
    minor = get_letter(cell_index(ix, 10) % 5, cell_index(iy, 10) % 5)
    return format_string("%s%s%d%d", major, minor, ix % 10, iy % 10)
