"""Test the query plan properties that let reports scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from deedworks.plans.catalogue import discover_reports

REPORTS = discover_reports()
SALES_SCAN_PATTERN = re.compile(
    r"price_paid\.parquet\]\n(?:PushedFilters: (.*)\n)?ReadSchema: (.*)"
)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_executed_plan(df, capsys) -> str:
    """Execute `df` and return its final plan, where reused exchanges do not repeat their input."""
    df.collect()
    df.explain()
    return capsys.readouterr().out.rsplit("== Initial Plan ==", 1)[0]


@pytest.mark.parametrize(
    ("name", "filters", "column_count"),
    [
        (
            "district_sales",
            ["EqualTo(town_city,LONDON)", "GreaterThanOrEqual(date_of"],
            4,
        ),
        (
            "new_builds_by_region",
            ["EqualTo(old_new,Y)", "GreaterThanOrEqual(date_of"],
            4,
        ),
        ("year_end_weeks", ["GreaterThanOrEqual(date_of"], 2),
        ("weekly_markers", ["GreaterThanOrEqual(date_of"], 1),
        ("missing_postcode_count", ["IsNull(postcode)"], 1),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny_dir, capsys, name, filters, column_count
):
    ((pushed_filters, schema),) = SALES_SCAN_PATTERN.findall(
        get_query_plan(REPORTS[name](spark, tiny_dir), capsys)
    )
    assert all(expected in pushed_filters for expected in filters)
    assert schema.count(":") == column_count


@pytest.mark.parametrize(
    "name",
    [
        "exact_percentile",
        "weekly_sales",
        "approx_region_quantiles",
        "regional_market_mix",
        "grid_pyramid",
        "price_per_square_metre",
        "weekly_spikes",
        "ordinary_weeks",
        "column_profile",
        "tile_adjusted_prices",
        "weekly_revisions",
        "tile_heatmap",
        "tile_price_shift",
        "histogram_right_closed",
        "skew_summary",
        "ks_test",
        "link_sales_to_certificates",
    ],
)
def test_branching_report_scans_sales_once(
    spark, tiny_dir, as_large, capsys, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df, capsys))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    plans.append(get_executed_plan(REPORTS[name](spark, tiny_dir), capsys))
    assert (
        len(re.findall(r"FileScan parquet .*price_paid\.parquet", "".join(plans))) == 1
    )


def test_price_distribution_reuses_ranks_for_trimming_and_testing(spark, tiny_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "price study")
    try:
        REPORTS["price_distribution"](spark, tiny_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("price study")) <= 20
