"""Estimate each sale's value from the nearest recent sales of the same property type.

Sales are partitioned into spatiotemporal tiles. Each sale is a query (``_asks``) in its own tile
and is replicated as a candidate (``_offers``) to the few tiles within search range, so one shuffle
co-locates each query with all its candidates, regardless of market density. Nearest neighbours
are selected within each task, so pairs are never shuffled. Only the first ``count`` sales per
location, property type and day can ever be selected, so only those become candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    unix_date,
    when,
    xxhash64,
)

from deedworks.analysis.geography import with_coordinates
from deedworks.functions.grid import has_point
from deedworks.functions.neighbours import find_nearest_earlier
from deedworks.sources.scratch import materialize

COORDINATE_COLUMNS = ("easting", "northing")
TILE_KEYS = ("property_type", "_x", "_y", "_period")
BLOCK_KEYS = (*TILE_KEYS, "_asks_part", "_offers_part")
# The rank orders ids within a property type and day, and distinguishes otherwise identical rows.
SALE_COLUMNS = ("transaction_id", "price", "property_type", "day", "rank")
NEAREST_DDL = "array<struct<squared bigint, age int, rank int, price double>>"
# Tile width and duration as multiples of the search range. Larger tiles need less replication.
TILE_RADII, TILE_SPANS = 4, 2
# Tiles with more queries or candidates than this are split into parts by salting.
MOST_PER_PART = {"_asks": 250_000, "_offers": 1_000_000}
SALES_PER_TASK, SALES_PER_BATCH = 80_000, 10_000


def _rank_and_flag_sales(sales: DataFrame, count: int) -> DataFrame:
    """Rank sales and flag which are eligible as queries and as candidates."""
    id_window = Window.partitionBy("property_type", "day").orderBy("transaction_id")
    location_window = Window.partitionBy(
        "property_type", "day", *COORDINATE_COLUMNS, "_offers"
    ).orderBy("rank")
    return (
        sales.select(
            "transaction_id", "price", "property_type", "day", *COORDINATE_COLUMNS
        )
        .withColumns({axis: col(axis).cast("bigint") for axis in COORDINATE_COLUMNS})
        .withColumn("rank", row_number().over(id_window))
        .withColumn(
            "_asks", has_point() & isnotnull("property_type") & isnotnull("day")
        )
        .withColumn("_offers", col("_asks") & (col("price") > 0).eqNullSafe(True))
        .withColumn(
            "_offers", col("_offers") & (row_number().over(location_window) <= count)
        )
    )


def _tile_sizes(radius: int, days: int) -> tuple[int, int]:
    return max(TILE_RADII * radius, 1), TILE_SPANS * days


def _assign_tiles(sales: DataFrame, radius: int, days: int) -> DataFrame:
    """Assign each sale to its tile and replicate candidates to other tiles within search range."""
    width, duration = _tile_sizes(radius, days)
    for tile_col, axis, size, lower_margin, upper_margin in (
        ("_x", "easting", width, radius, radius),
        ("_y", "northing", width, radius, radius),
        ("_period", "day", duration, 0, days),
    ):
        first, own_tile, last = (
            floor((col(axis) + shift) / size)
            for shift in (-lower_margin, 0, upper_margin)
        )
        sales = sales.withColumn(tile_col, explode(sequence(first, last)))
        sales = sales.withColumn("_asks", col("_asks") & (col(tile_col) == own_tile))
    return sales.where(col("_asks") | col("_offers"))


def _assign_blocks(tiled: DataFrame) -> DataFrame:
    """Salt each tile into blocks, one per combination of query part and candidate part."""
    for role in MOST_PER_PART:
        num_parts = coalesce(f"{role}_parts", lit(1))
        part_col = f"{role}_part"
        salt = pmod(xxhash64(lit(role), "day", "rank"), num_parts)
        tiled = tiled.withColumn(part_col, explode(sequence(lit(0), num_parts - 1)))
        tiled = tiled.withColumn(role, col(role) & (col(part_col) == salt))
    return tiled.where(col("_asks") | col("_offers"))


def _find_nearest_in_blocks(
    blocks: DataFrame, num_partitions: int, radius: int, days: int, count: int
) -> DataFrame:
    """Return each query sale with the ``nearest`` candidates in its block.

    Each task reads all its blocks before emitting output. With one call per group, large input
    and output are in flight on the worker's socket at the same time, which can deadlock.
    """
    width, duration = _tile_sizes(radius, days)

    def search_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batch_iter)):
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        pdf = table.drop_columns("transaction_id").to_pandas(use_threads=False)
        queries = np.flatnonzero(pdf["_asks"])
        candidates = np.flatnonzero(pdf["_offers"])
        if not queries.size:
            return
        day, rank, price = (pdf[name].to_numpy() for name in ("day", "rank", "price"))
        candidates = candidates[np.lexsort((rank[candidates], -day[candidates]))]
        points = np.stack(
            [
                pdf.groupby(list(BLOCK_KEYS), sort=False).ngroup(),
                pdf["easting"] - pdf["_x"] * width,
                pdf["northing"] - pdf["_y"] * width,
                pdf["_period"] * duration - day,
            ]
        )
        points -= points.min(axis=1, keepdims=True)
        neighbours = find_nearest_earlier(
            points[:, queries], points[:, candidates], radius, days, count
        )

        splits = range(SALES_PER_BATCH, len(queries), SALES_PER_BATCH)
        for query_batch, matches in zip(
            np.split(queries, splits), np.split(neighbours, splits), strict=True
        ):
            match_counts = (matches >= 0).sum(axis=1)
            query_idx, match_idx = (
                np.repeat(query_batch, match_counts),
                candidates[matches[matches >= 0]],
            )
            squared_dist = sum(
                (axis[query_idx] - axis[match_idx]) ** 2 for axis in points[1:3]
            )
            comparables = pa.StructArray.from_arrays(
                [
                    squared_dist,
                    day[query_idx] - day[match_idx],
                    rank[match_idx],
                    price[match_idx].astype(float),
                ],
                ["squared", "age", "rank", "price"],
            )
            nearest = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(match_counts)), comparables
            )
            yield from table.select(SALE_COLUMNS).take(query_batch).append_column(
                "nearest", nearest
            ).to_batches()

    # Candidates break ties by rank, so their much longer ids can be left out of the shuffle.
    query_id = when(col("_asks"), col("transaction_id")).alias("transaction_id")
    projected = blocks.select(
        query_id,
        "price",
        "day",
        "rank",
        *COORDINATE_COLUMNS,
        *BLOCK_KEYS,
        *MOST_PER_PART,
    )
    schema = projected.select(
        *SALE_COLUMNS, lit(None).cast(NEAREST_DDL).alias("nearest")
    ).schema
    return projected.repartition(num_partitions, *BLOCK_KEYS).mapInArrow(
        search_partition, schema
    )


def _find_comparables(
    sales: DataFrame, radius: int, days: int, count: int
) -> DataFrame:
    """Find each sale's ``nearest``, merging partial results where candidates were salted."""
    tiled = _assign_tiles(sales, radius, days)
    part_counts = (
        ceil(count_if(role) / max_rows).alias(f"{role}_parts")
        for role, max_rows in MOST_PER_PART.items()
    )
    tile_parts = (
        tiled.groupBy(*TILE_KEYS)
        .agg(*part_counts)
        .replace(0, 1, ["_asks_parts", "_offers_parts"])
    )
    hot_tiles = materialize(
        tile_parts.where(greatest("_asks_parts", "_offers_parts") > 1)
    )
    blocks = _assign_blocks(tiled.join(broadcast(hot_tiles), list(TILE_KEYS), "left"))

    parallelism = sales.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(sales.count() // SALES_PER_TASK, parallelism)
    has_salted_candidates = col("_offers_parts") > 1
    complete, partial = (
        _find_nearest_in_blocks(
            blocks.where(condition), num_partitions, radius, days, count
        )
        for condition in (
            ~has_salted_candidates.eqNullSafe(True),
            has_salted_candidates,
        )
    )
    top_k = F.slice(sort_array(flatten(collect_list("nearest"))), 1, count)
    return complete.unionByName(
        partial.groupBy(*SALE_COLUMNS).agg(top_k.alias("nearest"))
    )


def _median(sorted_values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    lower, upper = (
        get(sorted_values, shiftright(F.size(sorted_values) - n, 1)) for n in (1, 0)
    )
    return (lower + upper) / 2


def value_by_comparables(
    sales: DataFrame,
    postcodes: DataFrame,
    radius: int = 3_000,
    days: int = 365,
    count: int = 10,
) -> DataFrame:
    """Return each sale with the median price of its comparables and its price-to-estimate ratio.

    Comparables are the ``count`` nearest sales of the same type with a positive price, within
    ``radius`` metres and the ``days`` before the sale date. Ties are broken by latest date, then
    smallest id. The estimate is null for sales with no coordinates or no comparables.
    """
    geocoded = with_coordinates(
        sales.withColumn("day", unix_date("date_of_transfer")), postcodes
    )
    flagged = materialize(_rank_and_flag_sales(geocoded, count))
    comparables = _find_comparables(flagged.where("_asks"), int(radius), days, count)
    ineligible = flagged.where(~col("_asks")).select(
        *SALE_COLUMNS, array().cast(NEAREST_DDL).alias("nearest")
    )
    with_prices = comparables.unionByName(ineligible).withColumn(
        "_prices", sort_array("nearest.price")
    )
    estimates = with_prices.select(
        "transaction_id",
        "price",
        F.size("_prices").cast("bigint").alias("comparable_count"),
        _median(col("_prices")).alias("estimated_price"),
    )
    return estimates.withColumn("price_ratio", col("price") / col("estimated_price"))
