"""Test reports against their reference SQL on typical, edge-case and empty tables."""

import re
from contextlib import redirect_stdout
from importlib import import_module
from importlib.util import find_spec
from io import StringIO
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from deedworks.plans.catalogue import discover_reports
from deedworks.session import using_settings
from tests import awkward_tables
from tests.comparison import assert_matches_sql


def _get_reference_sql(report) -> str | None:
    module = f"{report.__module__}_sql"
    constant = report.__name__.upper()
    return getattr(import_module(module), constant, None) if find_spec(module) else None


REPORTS = discover_reports()
REPORTS_WITH_SQL = [
    name for name, report in REPORTS.items() if _get_reference_sql(report)
]
REPORTS_WITHOUT_SQL = [name for name in REPORTS if name not in REPORTS_WITH_SQL]


def check_report(spark, name: str, data_dir: str) -> None:
    """Assert the report matches its SQL and its result and write plans avoid expensive operators."""

    def with_explain(write):
        return lambda writer, *args, **kwargs: writer._df.explain() or write(
            writer, *args, **kwargs
        )

    patches = {
        method: with_explain(getattr(DataFrameWriter, method))
        for method in ("parquet", "saveAsTable")
    }
    with redirect_stdout(StringIO()) as plan, patch.multiple(
        DataFrameWriter, **patches
    ):
        result = REPORTS[name](spark, data_dir)
        result.explain()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan.getvalue()
    )
    assert_matches_sql(result, data_dir, _get_reference_sql(REPORTS[name]))


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_typical_tables(spark, small_dir, name):
    check_report(spark, name, small_dir)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_skewed_edge_case_tables_without_broadcasts_in_non_utc_time_zone(
    spark, awkward_dir, as_large, name
):
    with using_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        check_report(spark, name, awkward_dir)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_empty_tables(spark, empty_dir, name):
    check_report(spark, name, empty_dir)


@pytest.mark.parametrize(
    "name", [name for name in REPORTS_WITHOUT_SQL if name != "full_analysis_run"]
)
def test_reports_without_sql_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert REPORTS[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("sales_by_date", lambda row: row.date_of_transfer),
        ("district_sales", lambda row: row.district),
        (
            "missing_postcode_audit",
            lambda row: (-row.date_of_transfer.toordinal(), row[0]),
        ),
        ("latest_sales", lambda row: (-row.date_of_transfer.toordinal(), row[0])),
        ("recent_inflation", lambda row: row.month_start),
        ("recent_policy_rates", lambda row: row.rate_date),
        ("weekly_sales", lambda row: row.week_start),
    ],
)
def test_ordered_reports_return_sorted_rows(spark, small_dir, tmp_path, name, order):
    reorder_sql = (
        "CREATE OR REPLACE TABLE inflation_rates AS FROM inflation_rates ORDER BY rate"
    )
    actual = REPORTS[name](
        spark, awkward_tables.write(small_dir, tmp_path, reorder_sql)
    ).collect()
    sort_keys = list(map(order, actual))
    assert len(set(sort_keys)) > 1 and sort_keys == sorted(sort_keys)
