"""Tests comparing quantile summaries and approximate distinct counts with exact results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from deedworks.analysis import market as market_analysis
from deedworks.analysis.market import QUARTILES, price_summary
from deedworks.plans import market, timeline
from deedworks.plans.loading_sql import SALES_WITH_REGION
from tests import builders
from tests.comparison import run_sql


def get_prices_by_group(
    input_dir: str, keys: str, clauses: str
) -> dict[tuple, np.ndarray]:
    sql = (
        f"SELECT {keys}, list(price ORDER BY price) FROM {SALES_WITH_REGION} {clauses}"
    )
    groups = (list(row.values()) for row in run_sql(input_dir, sql).to_pylist())
    return {tuple(group[:-1]): np.array(group[-1]) for group in groups}


def nearest_rank(prices: np.ndarray, pct: int) -> int:
    return prices[math.ceil(pct * len(prices) / 100) - 1]


def assert_summary(row, prices: np.ndarray) -> None:
    assert (row.sale_count, row.avg_price) == (
        len(prices),
        pytest.approx(prices.mean()),
    )
    for name, pct in QUARTILES.items():
        assert row[name] == nearest_rank(prices, pct)


def test_weekly_sales_and_preview_match_exact_summaries(spark, awkward_dir):
    prices_by_group = get_prices_by_group(
        awkward_dir,
        "date_trunc('week', date_of_transfer)::DATE",
        "WHERE year(date_of_transfer) >= 2020 GROUP BY ALL",
    )
    weeks = timeline.weekly_sales(spark, awkward_dir).collect()
    assert [(week.week_start,) for week in weeks] == sorted(prices_by_group)
    assert (weeks[0].year, weeks[0].month, weeks[0].day) == (2019, 12, 30)
    for week in weeks:
        assert_summary(week, prices_by_group[week.week_start,])
    assert timeline.weekly_preview(spark, awkward_dir).collect() == weeks[:10]


def test_yearly_quartiles(spark, small_dir):
    prices_by_group = get_prices_by_group(
        small_dir, "year(date_of_transfer), property_type", "GROUP BY ALL"
    )
    groups = market.yearly_quartiles(spark, small_dir).collect()
    assert len(groups) == len(prices_by_group)
    for group in groups:
        assert_summary(group, prices_by_group[group.year, group.property_type])


def test_quartiles_are_exact_for_high_cardinality_prices(spark):
    prices_df = spark.range(0, 600_000, numPartitions=16).select(
        F.hash("id").cast("bigint").alias("price")
    )
    assert_summary(
        price_summary(prices_df).first(), np.sort(prices_df.toArrow()["price"])
    )


def test_region_quantiles_at_each_rollup_level(spark, awkward_dir, either_size):
    prices_by_group = get_prices_by_group(
        awkward_dir,
        "['region_year', 'region', '', 'all'][grouping(region, year(date_of_transfer)) + 1],"
        " region, year(date_of_transfer)",
        "GROUP BY ROLLUP (region, year(date_of_transfer))",
    )
    groups = market.approx_region_quantiles(spark, awkward_dir).collect()
    assert {group[:3]: group.sale_count for group in groups} == {
        k: len(v) for k, v in prices_by_group.items()
    }
    for group in groups:
        for pct in (25, 50, 75, 99):
            assert group[f"p{pct}"] == nearest_rank(prices_by_group[group[:3]], pct)


def test_distinct_property_estimates_are_within_five_percent(spark, small_dir):
    sales_pdf = pd.read_parquet(f"{small_dir}/price_paid.parquet").dropna(
        subset=["postcode", "paon"]
    )
    sales_by_group = {
        ("town", None if pd.isna(t) else t): g
        for t, g in sales_pdf.groupby("town_city", dropna=False)
    }
    sales_by_group["all", None] = sales_pdf
    estimates = market.approx_distinct_properties(spark, small_dir).collect()
    assert {row[:2]: row.sale_count for row in estimates} == {
        k: len(v) for k, v in sales_by_group.items()
    }
    for row in estimates:
        exact_count = len(
            sales_by_group[row[:2]].drop_duplicates(
                ["postcode", "paon", "saon", "street"]
            )
        )
        assert abs(row.property_count - exact_count) <= max(2, 0.05 * exact_count)


def test_null_position_distinguishes_properties(spark):
    sales_df = builders.sales(
        spark,
        {"saon": "A", "street": None},
        {"saon": None, "street": "A"},
        {"saon": "", "street": "A"},
    )
    estimates_df = market_analysis.estimate_distinct_properties(sales_df)
    assert builders.rows(estimates_df, "property_count") == [(3,), (3,)]
