"""Tests for valuation by comparable sales, using synthetic market data."""

import random
import re
from datetime import date, timedelta
from statistics import median

import pytest
from pyspark.sql import DataFrameWriter

from deedworks.analysis import comparables
from deedworks.sources.scratch import literal_table
from tests import builders
from tests.builders import rows

SHUFFLE_ROW_COUNT_PATTERN = re.compile(
    r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)"
)


def make_random_sales(size: int, locations: list[tuple], days: int) -> list[dict]:
    """Generate sales with random locations, dates around the Unix epoch and unordered IDs."""
    rng = random.Random(size)
    return [
        {
            "transaction_id": f"{rng.choice('aZé')}{n}",
            "postcode": str(rng.randrange(len(locations))),
            "date_of_transfer": date(1970, 1, 1)
            + timedelta(rng.randrange(days) - days // 2),
            "property_type": rng.choice("TTTF"),
            "price": rng.randrange(-50, 1_000),
        }
        for n in range(size)
    ]


def run_valuation(spark, sales: list[dict], locations: list[tuple], **limits):
    postcode_rows = ((str(n), *location) for n, location in enumerate(locations))
    postcodes_df = literal_table(
        spark, postcode_rows, "postcode string, easting int, northing int"
    )
    return comparables.value_by_comparables(
        builders.sales(spark, *sales), postcodes_df, **limits
    )


def brute_force_valuations(
    sales: list[dict], locations: list[tuple], radius=3_000, days=365, count=10
):
    def find_candidates(sale):
        for other in sales:
            sale_xy, other_xy = (
                locations[int(row["postcode"])] for row in (sale, other)
            )
            if (
                None in (*sale_xy, *other_xy)
                or other["property_type"] != sale["property_type"]
            ):
                continue
            squared_distance = (sale_xy[0] - other_xy[0]) ** 2 + (
                sale_xy[1] - other_xy[1]
            ) ** 2
            age_days = (sale["date_of_transfer"] - other["date_of_transfer"]).days
            if (
                squared_distance <= radius**2
                and 1 <= age_days <= days
                and other["price"] > 0
            ):
                yield squared_distance, age_days, other["transaction_id"], other[
                    "price"
                ]

    for sale in sales:
        prices = [candidate[-1] for candidate in sorted(find_candidates(sale))[:count]]
        estimate = (
            (median(prices), sale["price"] / median(prices)) if prices else (None, None)
        )
        yield sale["transaction_id"], sale["price"], len(prices), *estimate


def make_grid_points(step: int, extent: int) -> list[tuple]:
    """Generate a grid with many distance ties around the origin, where four tiles meet."""
    offsets = range(-extent, extent + 1, step)
    return [(x, y) for x in offsets for y in offsets]


# A sparse grid, a dense cluster, one hotspot, and null and extreme coordinates.
SKEWED_LOCATIONS = [
    *make_grid_points(3_000, 12_000),
    *make_grid_points(1, 4),
    *[(2, 2)] * 90,
    (None, 1),
    (2 * 10**9, -1),
]


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"count": 1},
        {"radius": 5, "days": 30, "count": 3},
        {"radius": 0},
        {"radius": 10**9, "days": 10**5, "count": 2},
    ],
)
def test_valuations_match_brute_force(spark, limits):
    sales = make_random_sales(1_500, SKEWED_LOCATIONS, 800)
    expected = sorted(brute_force_valuations(sales, SKEWED_LOCATIONS, **limits))
    assert rows(run_valuation(spark, sales, SKEWED_LOCATIONS, **limits)) == expected


@pytest.mark.parametrize("most", [(10**6, 10**6), (100, 10**6), (10**6, 40), (100, 40)])
def test_ties_break_by_smallest_id_regardless_of_skewed_tile_partitioning(
    spark, monkeypatch, most
):
    monkeypatch.setattr(
        comparables, "MOST_PER_PART", {"_asks": most[0], "_offers": most[1]}
    )
    sales = make_random_sales(1_200, SKEWED_LOCATIONS, 6)
    assert rows(run_valuation(spark, sales, SKEWED_LOCATIONS)) == sorted(
        brute_force_valuations(sales, SKEWED_LOCATIONS)
    )


@pytest.mark.parametrize("size", [2_000, 8_000])
def test_shuffle_volume_is_linear_regardless_of_sales_density(
    spark, capsys, monkeypatch, size
):
    shuffle_row_counts = []
    original_write = DataFrameWriter.parquet

    def record_shuffle_counts(df):
        df.collect()
        df.explain("formatted")
        shuffle_row_counts.extend(
            map(float, SHUFFLE_ROW_COUNT_PATTERN.findall(capsys.readouterr().out))
        )

    def instrumented_write(writer, *args, **kwargs):
        record_shuffle_counts(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", instrumented_write)
    locations = make_grid_points(500, 12_000)
    record_shuffle_counts(
        run_valuation(spark, make_random_sales(size, locations, 1_460), locations)
    )
    assert size <= sum(shuffle_row_counts) <= 6 * size
