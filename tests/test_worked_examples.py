"""Boundary tests for reports, using small synthetic inputs and hand-calculated results."""

from datetime import date, timedelta

import pytest
from pytest import approx

from deedworks.plans.catalogue import discover_reports
from deedworks.plans.scope import Scope
from deedworks.sources.schemas import INPUTS
from deedworks.sources.scratch import literal_table
from tests import builders
from tests.builders import make_change, rows

MONDAY = date(2021, 3, 1)
WEST, EDGE, EAST = "AB1 2CD", "AB1 3CD", "EF3 4GH"
GEO_TABLES = {
    "postcode_directory": [
        (code, code, None, x, 5)
        for code, x in ((WEST, 9_999), (EDGE, 10_000), (EAST, 15_000))
    ],
    "grid_squares": [
        (name, f"POLYGON (({x} 0, {x} 10000, {x + 10000} 10000, {x + 10000} 0, {x} 0))")
        for name, x in (("W", 0), ("E", 10_000), ("far", 50_000))
    ],
}


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report on sales and extra inputs (DataFrames or row lists)."""

    def run(
        name: str, sales, scope: Scope | None = None, **extra_inputs
    ) -> list[tuple]:
        for table_name, data in {
            "price_paid": builders.sales(spark, *sales),
            **extra_inputs,
        }.items():
            if isinstance(data, list):
                data = literal_table(spark, data, INPUTS[table_name].toDDL())
            data.write.parquet(str(tmp_path / f"{table_name}.parquet"))
        return rows(
            discover_reports()[name](
                spark, tmp_path, **({"scope": scope} if scope else {})
            )
        )

    return run


def make_daily_sales(start: date, counts: dict[int, int]) -> list[dict]:
    """Build ``counts[n]`` sale records for each day offset ``n`` from ``start``."""
    return [
        {"date_of_transfer": start + timedelta(n)}
        for n in counts
        for _ in range(counts[n])
    ]


def make_sale(
    postcode: str | None, year: int, price: int, property_type: str = "T"
) -> dict:
    day = date(year, 1, 1)
    return {
        "postcode": postcode,
        "date_of_transfer": day,
        "price": price,
        "property_type": property_type,
    }


def test_spike_and_trough_thresholds_are_inclusive(report):
    counts = [10, 10, 15, 10, 14, 10, 10, 5, 10, 6, 10, 0, 10, 10, 10]
    actual = report(
        "weekly_spikes",
        make_daily_sales(MONDAY, {7 * w + 6: n for w, n in enumerate(counts)}),
    )
    labels = {15: "spike", 5: "trough", 0: "trough"}
    assert actual == [
        (MONDAY + timedelta(weeks=w), n, 10.0, labels.get(n, "normal"))
        for w, n in enumerate(counts)
    ]


def test_event_impact_uses_four_week_windows_before_and_after(report):
    sales = make_daily_sales(
        MONDAY, {-29: 16, -28: 1, -1: 1, 0: 3, 1: 1, 2: 2, 29: 4, 30: 8}
    )
    events = [("fair", MONDAY, MONDAY + timedelta(1)), ("old", date(1990, 1, 1), None)]
    assert report("event_impact", sales, calendar_events=events) == [
        ("fair", 2, 2, 4, 6, approx(28), 3.0),
        ("old", 1, 0, 0, 0, None, None),
    ]


def test_period_trends_include_weeks_starting_within_period(report):
    phases = [
        ("both ends", MONDAY, MONDAY + timedelta(14)),
        ("flat", MONDAY + timedelta(7), MONDAY + timedelta(20)),
        ("one week", MONDAY + timedelta(1), MONDAY + timedelta(13)),
    ]
    sales = make_daily_sales(MONDAY, {-1: 9, 0: 1, 7: 4, 20: 4, 21: 9})
    assert report("period_trends", sales, Scope(market_phases=phases)) == [
        ("both ends", 3, approx(1.5), approx(1.5), approx(0.75)),
        ("flat", 2, 0.0, 4.0, None),
        ("one week", 1, None, None, None),
    ]


def test_sales_are_correlated_with_lagged_monthly_indicators(report):
    sales = make_daily_sales(date(2020, 1, 1), {-1: 9, 0: 1, 31: 2, 60: 3})
    rates = [
        ("01 Jan 20", 3.0),
        ("01 Feb 20", 2.0),
        ("02 Feb 20", 1.0),
        ("02 Mar 20", 9.0),
    ]
    inflation = [("2019 DEC", 1.0), ("2020 JAN", 4.0), ("2020 FEB", 4.0)]
    actual = report(
        "macro_lag_correlation", sales, policy_rates=rates, inflation_rates=inflation
    )
    assert len(actual) == 26 and [row for row in actual if row[2]] == [
        ("inflation", 0, 2, None),
        ("inflation", 1, 3, approx(0.75**0.5)),
        ("inflation", 2, 2, approx(1)),
        ("inflation", 3, 1, None),
        ("policy_rate", 0, 3, approx(-1)),
        ("policy_rate", 1, 2, approx(-1)),
        ("policy_rate", 2, 1, None),
    ]


def test_strict_heatmap_counts_boundary_sales_in_both_tiles_and_requires_all_years(
    report,
):
    sales = [
        make_sale(EDGE, 2000, 10),
        make_sale(WEST, 2001, 30),
        make_sale(EAST, 2002, 99),
    ]
    actual = report(
        "tile_heatmap_strict",
        sales,
        Scope(first_year=2000, last_year=2001),
        **GEO_TABLES,
    )
    assert actual == [("E", 1, None, None), ("W", 2, 2, 20.0), ("far", 0, None, None)]


def test_price_shift_baseline_medians_include_sales_without_location(report):
    year_end_sale = {
        **make_sale(WEST, 2019, 100),
        "date_of_transfer": date(2019, 12, 31),
    }
    sales = [
        year_end_sale,
        make_sale(None, 2019, 300),
        make_sale(WEST, 2020, 600),
        make_sale(EDGE, 2020, 200),
    ]
    assert report(
        "tile_price_shift", [*sales, make_sale(WEST, 2020, 0)], **GEO_TABLES
    ) == [
        ("E", 0, 1, None, 0.5, None),
        ("W", 1, 1, 0.5, 1.5, 3.0),
    ]


def test_adjusted_prices_control_for_year_and_property_type(report):
    sales = [
        make_sale(WEST, 2000, 100, "F"),
        make_sale(None, 2000, 300, "F"),
        make_sale(WEST, 2001, 500, "F"),
    ]
    sales += [make_sale(WEST, 2000, 300), make_sale(EAST, 2005, 0)]
    assert report("tile_adjusted_prices", sales, **GEO_TABLES) == [
        ("E", 1, 0.0, 0.0, 0.0, None),
        ("W", 3, approx(2 / 3), 300.0, approx(1000 / 3), approx(0.9)),
    ]


def test_outliers_require_tenfold_deviation_and_at_least_five_sales(report):
    prices_by_postcode = {
        WEST: [10, 11, 100, 999, 1000],
        EAST: [1, 100, 100, 100, 0],
        " ": [1] + [100] * 5,
    }
    sales = [
        make_sale(postcode, 2000, price)
        for postcode, prices in prices_by_postcode.items()
        for price in prices
    ]
    assert report("postcode_price_outliers", sales) == [
        ("T0", WEST, 10, 5, 100.0, 0.1, "low"),
        ("T4", WEST, 1000, 5, 100.0, 10.0, "high"),
    ]


def test_duplicate_audit_is_null_safe_and_distinguishes_empty_strings(report):
    sales = [
        {},
        {"duration": "L"},
        {"saon": ""},
        {"price": 101},
        {"transaction_id": "A"},
    ]
    assert report("duplicate_sales_audit", sales) == [
        ("A", "A", 3, False),
        ("T0", "A", 3, True),
        ("T1", "A", 3, True),
    ]


def test_revisions_move_sales_between_weeks_and_omit_unchanged_weeks(spark, report):
    sales = make_daily_sales(MONDAY, {6: 2, 14: 1})
    changes_df = builders.changes(
        spark,
        make_change("T0", "C", 2, date_of_transfer=MONDAY + timedelta(7), price=5),
        make_change("T0", "D", 1),
        make_change("T1", "?", 1, price=1),
        make_change("T2", "C", 1, date_of_transfer=MONDAY + timedelta(20)),
    )
    assert report("weekly_revisions", sales, price_paid_changes=changes_df) == [
        (MONDAY, 2, 1, 200, 100),
        (MONDAY + timedelta(7), 0, 1, 0, 5),
    ]


def test_linkage_score_threshold_is_inclusive(spark, report):
    # "1 ELM ROAD" has ten characters, so scores are 90, 80, 60, 50 and none (house number mismatch).
    uprn_by_address = {
        "1 Elm Roax": 1,
        "1 Elm Roxx": None,
        "1 Elm Xxxx": 2,
        "1 Elx Xxxx": 3,
        "2 Elm Road": 4,
    }
    certificates_df = builders.certificates(
        spark,
        *(
            {"address1": address, "uprn": uprn}
            for address, uprn in uprn_by_address.items()
        ),
    )
    sales = [{"street": "ELM ROAD"}] * 2
    assert report(
        "linkage_threshold_sweep", sales, energy_certificates=certificates_df
    ) == [
        (60, 6, 2, 2),
        *((pct, 4, 2, 0) for pct in (65, 70, 75, 80)),
        *((pct, 2, 2, 0) for pct in (85, 90)),
        *((pct, 0, 0, 0) for pct in (95, 100)),
    ]


def run_screening_report(spark, report, name: str, **fields: list) -> list[tuple]:
    """Run a report on four properties with evenly spaced log prices; return rows for ``fields``."""
    sales = [{"paon": str(n), "price": 10**n} for n in range(4)]
    certificates = (
        {
            "address1": f"{n} High Street",
            **{field: values[n] for field, values in fields.items()},
        }
        for n in range(4)
    )
    report_rows = report(
        name, sales, energy_certificates=builders.certificates(spark, *certificates)
    )
    return [row for row in report_rows if row[0] in fields]


def test_numeric_screen_handles_tied_ranks_and_skips_infinities(spark, report):
    fields = {
        "floor_height": [2.0] * 4,
        "total_floor_area": [0.0, 6.0, 6.0, float("inf")],
    }
    fields["heating_cost_current"] = [1, 2, 3, 10]
    assert run_screening_report(
        spark, report, "certificate_numeric_screen", **fields
    ) == [
        ("floor_height", 4, None, None),
        ("heating_cost_current", 4, approx(14 / 250**0.5), approx(1)),
        ("total_floor_area", 3, approx(0.75**0.5), approx(0.75**0.5)),
    ]


def test_category_screen_counts_placeholders_and_skips_nulls(spark, report):
    fields = {
        "built_form": ["A", "A", "N/A", "N/A"],
        "main_fuel": ["gas", None, None, None],
    }
    fields["glazed_type"] = ["x", "X", "X", "x"]
    assert run_screening_report(
        spark, report, "certificate_category_screen", **fields
    ) == [
        ("built_form", 4, 2, approx(0.8)),
        ("glazed_type", 4, 2, approx(0)),
        ("main_fuel", 1, 1, None),
    ]


def test_corrections_normalize_and_impute_postcodes_and_flag_exclusions(report):
    sales = [{}, {}, {"price": 101}, {"price": 102}, {"price": 9_999}, {"price": 9_999}]
    sales += [
        {"postcode": "ab12cd"},
        {"postcode": None},
        {"postcode": None, "paon": "2"},
    ]
    assert report("sale_corrections", sales, **GEO_TABLES) == [
        ("T0", WEST, "as_written", None),
        ("T1", WEST, "as_written", "repeat"),
        ("T2", WEST, "as_written", None),
        ("T3", WEST, "as_written", None),
        ("T4", WEST, "as_written", "price_outlier"),
        ("T5", WEST, "as_written", "repeat"),
        ("T6", WEST, "tidied", None),
        ("T7", WEST, "recovered", None),
        ("T8", None, None, None),
    ]


def test_district_reconciliation_requires_majority_of_non_null_names(spark, report):
    directory_rows = [(WEST, "E1"), (EAST, "E2"), (EDGE, None)]
    directory_df = literal_table(spark, directory_rows, "pcds string, laua string")
    districts = {
        WEST: ["A", "A", "a", None],
        EAST: ["B", "C", None],
        EDGE: ["A", "A", "B"],
    }
    sales = [
        {"postcode": code, "district": name}
        for code in districts
        for name in districts[code]
    ]
    assert report("reconcile_districts", sales, postcode_directory=directory_df) == [
        ("T2", "a", "E1", "A", approx(2 / 3)),
        ("T3", None, "E1", "A", approx(2 / 3)),
    ]


def test_comparables_are_within_three_kilometres_and_preceding_year(report):
    points = {WEST: (0, 0), EDGE: (1_800, -2_400), EAST: (3_001, 0)}
    candidates = [
        (WEST, 0, 1),
        (WEST, 1, 20),
        (EDGE, 365, 60),
        (EDGE, 366, 1),
        (EAST, 1, 1),
    ]
    sales = [
        {
            "postcode": postcode,
            "date_of_transfer": MONDAY - timedelta(age_days),
            "price": price,
        }
        for postcode, age_days, price in [(WEST, 0, 100), *candidates, (WEST, 2, 0)]
    ]
    directory_rows = [
        (postcode, postcode, None, *point) for postcode, point in points.items()
    ]
    actual = report(
        "comparable_sales_valuation", sales, postcode_directory=directory_rows
    )
    assert actual[0] == ("T0", 100, 2, 40.0, 2.5) and actual[4] == (
        "T4",
        1,
        0,
        None,
        None,
    )
