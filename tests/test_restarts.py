"""Test failure recovery and idempotency of batch jobs that persist their output."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from deedworks.analysis import tiles
from deedworks.analysis.register import RegisterStore
from deedworks.analysis.tile_store import MergedTotalsStore, YearlyPartialsStore
from deedworks.errors import InputError
from deedworks.plans import full_run, maps_sql, market_sql, quality_sql, timeline_sql
from deedworks.sources.deliveries import quarantine
from deedworks.sources.scratch import literal_table
from deedworks.sources.tables import StoredTable
from tests import awkward_tables
from tests.builders import make_change, changes, rows, sales
from tests.comparison import assert_matches_sql, connect
from tests.stops import InjectedFailure, stopping_before_write
from tests.work import counting_rows


def test_full_run_recomputes_only_incomplete_reports(spark, tiny_dir, tmp_path):
    with stopping_before_write("weekly_markers"), pytest.raises(InjectedFailure):
        full_run.full_analysis_run(spark, tiny_dir, str(tmp_path))
    Path(
        StoredTable(spark, tmp_path / "tile_heatmap").latest().path, "_SUCCESS"
    ).unlink()

    counts = dict(full_run.full_analysis_run(spark, tiny_dir, str(tmp_path)).collect())
    assert len(counts) == 11 and counts["price_distribution"] == 250
    assert (
        dict(full_run.full_analysis_run(spark, tiny_dir, str(tmp_path)).collect())
        == counts
    )
    assert all(
        len(StoredTable(spark, tmp_path / name).versions()) == 1 for name in counts
    )
    for name, sql in (
        ("tile_heatmap", maps_sql.TILE_HEATMAP),
        ("heatmap_coverage", maps_sql.HEATMAP_COVERAGE),
        ("weekly_markers", timeline_sql.WEEKLY_FLAGS),
        ("weekly_macro_context", timeline_sql.WEEKLY_MACRO_CONTEXT),
        ("weeks_with_events", timeline_sql.WEEKS_WITH_EVENTS),
        ("year_end_weeks", timeline_sql.YEAR_END_WEEKS),
    ):
        assert_matches_sql(StoredTable(spark, tmp_path / name).read(), tiny_dir, sql)


def test_full_run_supports_csv_only_inputs(spark, tiny_dir, tmp_path, tmp_path_factory):
    # CSV input cannot distinguish an empty string from null.
    nullify_sql = "UPDATE price_paid SET postcode = nullif(postcode, '')"
    source_dir = awkward_tables.write(
        tiny_dir, tmp_path_factory.mktemp("source"), nullify_sql
    )
    csv_projection = (
        "* REPLACE (strftime(date_of_transfer, '%Y-%m-%d %H:%M') AS date_of_transfer)"
    )
    with connect(source_dir) as connection:
        for name in full_run.REQUIRED_INPUTS:
            is_sales = name == "price_paid"
            table = connection.sql(
                f"SELECT {csv_projection if is_sales else '*'} FROM {name}"
            )
            table.write_csv(f"{tmp_path}/{name}.csv", header=not is_sales)
    output_dir = tmp_path / "out"
    assert full_run.full_analysis_run(spark, tmp_path, str(output_dir)).count() == 11
    assert quarantine(spark, output_dir / "loaded").isEmpty()
    for name, sql in (
        ("tile_heatmap", maps_sql.TILE_HEATMAP),
        ("missing_postcode_audit", quality_sql.MISSING_POSTCODE_AUDIT),
        ("district_sales", market_sql.DISTRICT_SALES),
        ("weeks_with_events", timeline_sql.WEEKS_WITH_EVENTS),
    ):
        assert_matches_sql(
            StoredTable(spark, output_dir / name).read(), source_dir, sql
        )


def test_full_run_validates_inputs_before_writing(spark, tiny_dir, tmp_path):
    output_dir = tmp_path / "out"
    incomplete_dir = tmp_path / "partial"
    awkward_tables.write(
        tiny_dir, tmp_path, "ALTER TABLE calendar_events DROP end_date"
    )
    with pytest.raises(InputError, match="end_date"):
        full_run.full_analysis_run(spark, tmp_path, str(output_dir))
    incomplete_dir.mkdir()
    shutil.copy(tmp_path / "price_paid.parquet", incomplete_dir)
    with pytest.raises(InputError, match="postcode_directory"):
        full_run.full_analysis_run(spark, incomplete_dir, str(output_dir))
    assert not output_dir.exists()


def test_recompute_overwrites_only_target_year_even_when_empty(spark, tmp_path):
    tile_lookup = literal_table(
        spark, [("AB1 2CD", "A")], "postcode string, tile_name string"
    )

    def make_sales(price: int, *years: int):
        return sales(
            spark, *({"price": price, "date_of_transfer": date(y, 6, 1)} for y in years)
        )

    partials = YearlyPartialsStore(spark, tmp_path)
    partials.compute(
        make_sales(900_000_000, 2000, 2000, 2000, 2001, 2002), tile_lookup, 2000, 2002
    )
    partials.compute(make_sales(5, 2000, 2001), tile_lookup, 2001, 2001)
    partials.compute(make_sales(5), tile_lookup, 2002, 2002)
    assert rows(partials.read()) == [("A", 2000, 3, 2_700_000_000), ("A", 2001, 1, 5)]


def test_merge_deduplicates_years_and_preserves_all_tiles(spark, tmp_path):
    partials = literal_table(
        spark,
        [("A", 1, 2, 300), ("B", 1, 1, 50), ("A", 2, 1, 600), ("C", 3, 1, 7)],
        "tile_name string, year int, sale_count bigint, total_price bigint",
    )
    for year_filter in ("year = 2", "year <= 2", "year >= 1", "year = 1"):
        MergedTotalsStore(spark, tmp_path).merge(
            partials.union(partials).filter(year_filter)
        )
    expected = [("A", 2, 3, 900, 300.0), ("B", 1, 1, 50, 50.0), ("C", 1, 1, 7, 7.0)]
    assert rows(MergedTotalsStore(spark, tmp_path).read()) == expected
    assert rows(tiles.combine_partials(partials)) == expected
    assert rows(
        tiles.combine_partials(partials, required_years=2), "tile_name", "sale_count"
    ) == [
        ("A", 3),
        ("B", None),
        ("C", None),
    ]


@pytest.mark.parametrize("stopped_at", ["set_aside", "sales", "applied_releases"])
def test_register_recovers_from_failure_at_any_write(spark, tmp_path, stopped_at):
    feed = changes(
        spark,
        make_change("T0", "C", 1, price=1, street=None),
        make_change("T1", "D", 1),
        make_change("T1", "A", 3, price=3),
        make_change("T2", "C", 1, price=1),
        make_change("T2", "D", 2),
        make_change("T3", "?", 2),
        make_change("new", "C", 2, price=2),
        make_change("new", "C", 2, price=2),
        make_change("unknown", "D", 2),
    )
    register = RegisterStore(spark, tmp_path)
    register.start(sales(spark, {}, {}, {}, {}))
    register.catch_up(feed.filter("month(release_date) = 2 OR transaction_id = 'T0'"))
    with stopping_before_write(stopped_at), pytest.raises(InjectedFailure):
        register.catch_up(feed, releases_per_run=1)
    assert [release.month for release in register.applied_releases()] == [1, 2]

    restarted = RegisterStore(spark, tmp_path)
    restarted.start(sales(spark))
    restarted.catch_up(feed, releases_per_run=1)
    assert [release.month for release in restarted.applied_releases()] == [1, 2, 3]
    restarted.catch_up(feed.union(feed).filter("month(release_date) < 3"))
    assert rows(restarted.set_aside(), "transaction_id") == [("T3",)]
    assert rows(
        restarted.sales(), "transaction_id", "price", "street", "release_date"
    ) == [
        ("T0", 1, None, date(2025, 1, 28)),
        ("T1", 3, "HIGH STREET", date(2025, 3, 28)),
        ("T3", 100, "HIGH STREET", None),
        ("new", 2, "HIGH STREET", date(2025, 2, 28)),
    ]


def test_register_applies_release_split_into_equal_sized_batches(spark, tmp_path):
    register = RegisterStore(spark, tmp_path)
    register.start(sales(spark, {}, {}, {}))
    first_change = make_change("T0", "C", 1, price=7)
    late_change = make_change("T1", "D", 1)
    for change in (first_change, late_change, first_change):
        RegisterStore(spark, tmp_path).catch_up(changes(spark, change))
    assert rows(register.sales(), "transaction_id", "price") == [("T0", 7), ("T2", 100)]
    assert register.applied_releases() == [date(2025, 1, 28)]
    assert rows(register.set_aside(), "transaction_id", "release_date") == []


def test_register_is_read_and_shuffled_once_per_run(spark, tmp_path, as_large):
    row_count, months = 2_000, (1, 2)
    feed = changes(
        spark,
        *(make_change(f"T{i}", "C", m, price=m) for i in range(30) for m in months),
    )
    register = RegisterStore(spark, tmp_path)
    with counting_rows(spark) as load_metrics:
        register.start(sales(spark, *[{}] * row_count))
    with counting_rows(spark) as merge_metrics:
        register.catch_up(feed, releases_per_run=1)
    assert (
        merge_metrics["read"] // row_count
        == merge_metrics["shuffled"] // row_count
        == len(months)
    )
    assert load_metrics["written"] == row_count and load_metrics["shuffled"] == 0
    assert rows(register.sales().groupBy("price").count()) == [
        (2, 30),
        (100, row_count - 30),
    ]
