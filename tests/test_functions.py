"""Tests for the date, postcode, address and grid cell functions."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from deedworks.functions import dates, grid, text
from deedworks.sources import lookups
from tests.builders import single_column_df


def assert_maps(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    df = single_column_df(spark, cases, f"x {data_type}")
    assert dict(df.select("x", column_fn(col("x"))).collect()) == cases


def test_two_digit_years_pivot_at_69(spark):
    cases = {
        "03 Aug 68": date(2068, 8, 3),
        "03 Aug 69": date(1969, 8, 3),
        "29 Feb 72": date(1972, 2, 29),
        "29 Feb 00": date(2000, 2, 29),
        "30 Feb 20": None,
        "03 Aug 2020": None,
        "": None,
    }
    assert_maps(spark, dates.parse_short_date, cases)


def test_parse_month_is_case_insensitive(spark):
    march = date(2021, 3, 1)
    cases = {"2021 MAR": march, "2021 mar": march, "2021 Q1": None, "2021": None}
    assert_maps(spark, dates.parse_month, cases)


def test_weeks_start_on_monday(spark):
    monday = date(2019, 12, 30)
    cases = {
        monday: monday,
        date(2020, 1, 5): monday,
        date(2020, 1, 6): date(2020, 1, 6),
    }
    assert_maps(spark, dates.week_start, cases, "date")


@pytest.mark.parametrize(
    ("postcode", "status", "tidy", "area"),
    [
        ("AB1 2CD", "valid", "AB1 2CD", "AB"),
        ("W1A 0AX", "valid", "W1A 0AX", "W"),
        ("ab12cd", "malformed", "AB1 2CD", None),
        ("AB1\u00a02CD", "malformed", "AB1 2CD", "AB"),
        ("AB1 2CD\n", "malformed", "AB1 2CD", "AB"),
        ("ABC1 2CD", "malformed", None, None),
        ("ß1 2CD", "malformed", None, None),
        ("AB1", "malformed", None, "AB"),
        ("\t", "malformed", None, None),
        ("  ", "missing", None, None),
        (None, "missing", None, None),
    ],
)
def test_postcode_validation_normalisation_and_area(
    spark, postcode, status, tidy, area
):
    assert_maps(spark, text.postcode_status, {postcode: status})
    assert_maps(spark, text.tidy_postcode, {postcode: tidy})
    assert_maps(spark, text.postcode_area, {postcode: area})


def test_address_keys_keep_only_ascii_letters_and_digits(spark):
    cases = {
        " Flat 2,  19a St. Mary's Rd ": "FLAT 2 19A ST MARY S RD",
        "Straße_1 café ٣": "STRA E 1 CAF",
        "--": "",
        None: "",
    }
    assert_maps(spark, text.address_key, cases)


def test_house_numbers_extracts_tokens_with_digits_in_order(spark):
    cases = {
        "FLAT 2 19A MILL RD": "2 19A",
        "UNIT B7 YARD 3": "B7 3",
        "THE MILL": "",
        "1HIGH": "1HIGH",
    }
    assert_maps(spark, text.house_numbers, cases)


def test_boundary_coordinate_belongs_to_next_cell_but_touches_both(spark):
    assert_maps(
        spark, grid.cell_index, {-1: -1, 0: 0, 9_999: 0, 10_000: 1, None: None}, "int"
    )
    assert_maps(
        spark, grid.touching_cells, {-1: [-1], 9_999: [0], 10_000: [0, 1]}, "int"
    )


def test_generated_national_grid_is_valid_and_uses_standard_tile_names(spark):
    tiles = lookups.validate_tiles(
        lookups.tiles(lookups.national_grid(spark))
    ).collect()
    corners = {tile.tile_name: (tile.xmin, tile.ymin) for tile in tiles}
    assert len(corners) == 70 * 130
    assert corners["SV00"] == (0, 0)
    assert corners["TQ38"] == (530_000, 180_000)
    assert corners["HP61"] == (460_000, 1_210_000)
