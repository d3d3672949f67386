"""DuckDB SQL for the geospatial reports, matching points to tiles by bounding box."""

from deedworks.plans.loading_sql import GRID_TILES


def with_tiles(sales: str, upper_bound_op: str = "<") -> str:
    """Build a subquery that adds the year, coordinates and tile to each sale.

    ``upper_bound_op`` is the comparison operator for a tile's east and north edges.
    """
    return f"""(
        SELECT s.*, year(date_of_transfer)::INT AS year, easting, northing, tile_name
        FROM {sales} s LEFT JOIN (
            SELECT pcds, oseast1m AS easting, osnrth1m AS northing, tile_name
            FROM postcode_directory LEFT JOIN ({GRID_TILES})
              ON oseast1m >= xmin AND oseast1m {upper_bound_op} xmax
             AND osnrth1m >= ymin AND osnrth1m {upper_bound_op} ymax
        ) ON postcode = pcds
    )"""


_SALES_WITH_TILES = with_tiles("price_paid")
_TILED_SALES_IN_SCOPE = f"(SELECT * FROM {_SALES_WITH_TILES} WHERE year BETWEEN 1995 AND 2024 AND tile_name IS NOT NULL)"

ASSIGN_TILES = (
    f"SELECT transaction_id, easting, northing, tile_name FROM {_SALES_WITH_TILES}"
)

TILE_HEATMAP = f"""
SELECT tile_name, nullif(count(price), 0) AS sale_count, avg(price) AS avg_price, wkt
FROM grid_squares LEFT JOIN {_TILED_SALES_IN_SCOPE} USING (tile_name) GROUP BY ALL
"""

HEATMAP_COVERAGE = f"""
SELECT count(*) AS sale_count, count(*) - count(pcds) AS unmatched_sales,
       count(pcds) - count(tile_name) AS off_map_sales,
       unmatched_sales / nullif(sale_count, 0) AS unmatched_share
FROM {_SALES_WITH_TILES} LEFT JOIN postcode_directory ON postcode = pcds WHERE year BETWEEN 1995 AND 2024
"""

TILE_HEATMAP_STRICT = f"""
SELECT tile_name, count(DISTINCT year)::INT AS year_count,
       CASE WHEN year_count = 30 THEN count(*) END AS sale_count,
       CASE WHEN year_count = 30 THEN avg(price) END AS avg_price
FROM grid_squares LEFT JOIN (
    SELECT * FROM {with_tiles("price_paid", "<=")} WHERE year BETWEEN 1995 AND 2024
) USING (tile_name) GROUP BY tile_name
"""

TILE_TOTALS = f"""
SELECT tile_name, count(DISTINCT year)::INT AS year_count, count(*) AS sale_count,
       sum(price)::BIGINT AS total_price, avg(price) AS avg_price
FROM {_TILED_SALES_IN_SCOPE} GROUP BY ALL
"""

MERGE_PARTIALS = TILE_TOTALS

TILE_BOUNDS = f"""
SELECT tile_name, xmin, ymin, xmax, ymax, sale_count
FROM ({GRID_TILES}) LEFT JOIN ({TILE_TOTALS}) USING (tile_name)
"""

TILE_YEAR_PARTIALS = f"""
SELECT tile_name, year, count(*) AS sale_count, sum(price)::BIGINT AS total_price
FROM {_TILED_SALES_IN_SCOPE} GROUP BY ALL
"""

TILE_YEAR_PRICES = (
    f"SELECT *, total_price / sale_count AS avg_price FROM ({TILE_YEAR_PARTIALS})"
)

TILE_PERIOD_COUNTS = f"""
SELECT tile_name, nullif(count(*) FILTER (year < 2020), 0) AS count_before,
       nullif(count(*) FILTER (year >= 2020), 0) AS count_since,
       count(*) AS sale_count, count_before + count_since AS count_if_both
FROM {_TILED_SALES_IN_SCOPE} GROUP BY tile_name
"""

TILE_ADJUSTED_PRICES = f"""
SELECT tile_name, count(*) AS sale_count, avg((property_type = 'F')::INT) AS flat_share,
       avg(price) AS avg_price, avg(benchmark) AS benchmark_price,
       avg_price / nullif(benchmark_price, 0) AS price_ratio
FROM (SELECT *, avg(price) OVER (PARTITION BY year, property_type) AS benchmark FROM {_SALES_WITH_TILES})
WHERE tile_name IS NOT NULL GROUP BY tile_name
"""

TILE_PRICE_SHIFT = f"""
SELECT tile_name, count(*) FILTER (year < 2020) AS count_before,
       count(*) FILTER (year >= 2020) AS count_since,
       median(level) FILTER (year < 2020) AS level_before,
       median(level) FILTER (year >= 2020) AS level_since, level_since / level_before AS shift
FROM (
    SELECT *, price / median(price::DOUBLE) OVER (PARTITION BY year) AS level
    FROM {_SALES_WITH_TILES} WHERE price > 0
)
WHERE tile_name IS NOT NULL GROUP BY tile_name
"""

PRICE_SHIFT_BY_DENSITY = f"""
SELECT (2 ** floor(log2(count_before + 0.5)))::BIGINT AS fewest_sales, count(*) AS tile_count,
       sum(count_since)::BIGINT AS count_since, geomean(shift) AS mean_shift
FROM ({TILE_PRICE_SHIFT}) WHERE shift IS NOT NULL GROUP BY fewest_sales
"""

GRID_PYRAMID = f"""
SELECT cell_size, floor(easting / cell_size)::INT AS ix, floor(northing / cell_size)::INT AS iy,
       count(*) AS sale_count, avg(price) AS avg_price, median(price::DOUBLE) AS median_price
FROM (SELECT *, unnest([1000, 10000, 100000]) AS cell_size FROM {_SALES_WITH_TILES})
WHERE easting IS NOT NULL AND northing IS NOT NULL GROUP BY ALL
"""

NEAREST_AMENITIES = """
WITH distances AS (
    SELECT pcds AS postcode, amenity_id, kind, rating,
           sqrt((oseast1m::DOUBLE - easting) ** 2 + (osnrth1m::DOUBLE - northing) ** 2) AS distance
    FROM postcode_directory LEFT JOIN amenities
      ON kind IN ('school', 'supermarket') AND easting IS NOT NULL AND northing IS NOT NULL
    WHERE oseast1m IS NOT NULL AND osnrth1m IS NOT NULL
)
SELECT postcode,
       first(amenity_id ORDER BY distance, amenity_id) FILTER (kind = 'supermarket')
           AS supermarket_id,
       min(distance) FILTER (kind = 'supermarket') AS supermarket_distance,
       count(*) FILTER (kind = 'school' AND distance <= 3000) AS school_count,
       avg(rating) FILTER (kind = 'school' AND distance <= 3000) AS avg_school_rating
FROM distances GROUP BY postcode
"""

NATIONAL_GRID_HEATMAP = """
WITH squares AS (
    SELECT letters[(3 - iy // 50) * 5 + ix // 50 + 3]
               || letters[(4 - iy // 10 % 5) * 5 + ix // 10 % 5 + 1]
               || ix % 10 || iy % 10 AS tile_name,
           ix, iy, (10000 * ix)::INT AS xmin, (10000 * iy)::INT AS ymin
    FROM range(70) AS xs(ix), range(130) AS ys(iy), (SELECT 'ABCDEFGHJKLMNOPQRSTUVWXYZ' AS letters)
), sold AS (
    SELECT floor(oseast1m / 10000) AS ix, floor(osnrth1m / 10000) AS iy,
           count(*) AS sale_count, avg(price) AS avg_price
    FROM price_paid JOIN postcode_directory ON postcode = pcds
    WHERE year(date_of_transfer) BETWEEN 1995 AND 2024 GROUP BY ALL
)
SELECT tile_name, xmin, ymin, xmin + 10000 AS xmax, ymin + 10000 AS ymax, sale_count, avg_price
FROM squares LEFT JOIN sold USING (ix, iy)
"""
