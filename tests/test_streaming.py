"""Tests for streaming jobs with restarts, late and duplicate rows, and mid-batch failures."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from deedworks.analysis.register import KEY, RELEASE, STATUS, as_baseline_changes
from deedworks.operators.upserts import UpsertTable
from deedworks.sources.inputs import Inputs
from deedworks.sources.scratch import literal_table
from deedworks.sources.tables import write_table
from deedworks.streaming import jobs
from deedworks.streaming.changes import TileTotals
from deedworks.streaming.feeds import Inbox
from deedworks.streaming.ingest import DeliveryIngest
from tests.builders import make_change, changes, rows, sales
from tests.stops import stopping_after_write, stopping_before_write
from tests.work import counting_rows

WEST, EAST = "AB1 2CD", "EF3 4GH"


class StreamingJobHarness:
    """Manage a directory of lookup tables and an inbox, restarting the job for each delivery."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        (folder / "postcode_directory.csv").write_text(
            f"pcd,pcds,rgn,oseast1m,osnrth1m\nw,{WEST},R1,5,5\ne,{EAST},R2,10000,5\n"
        )
        (folder / "region_names.csv").write_text("rgn20cd,rgn20nm\nR1,West\n")
        squares = [
            (
                name,
                f"POLYGON (({x} 0, {x} 10000, {x + 10000} 10000, {x + 10000} 0, {x} 0))",
            )
            for name, x in (("W", 0), ("E", 10000))
        ]
        self.save(
            "grid_squares",
            literal_table(spark, squares, "tile_name string, wkt string"),
        )

    def save(self, name: str, df) -> None:
        df.write.parquet(f"{self.folder}/{name}.parquet")

    def deliver(self, df) -> None:
        df.coalesce(1).write.parquet(f"{self.folder}/inbox", "append")

    def run(self, job):
        source = Inbox(self.spark, self.folder / "inbox", files_per_batch=1)
        return job(Inputs(self.spark, self.folder), source, f"{self.folder}/job").wait()

    def run_until(self, job, injected_failure) -> None:
        with injected_failure, pytest.raises(StreamingQueryException):
            self.run(job)


@pytest.fixture
def site(spark, tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(spark, tmp_path)


def test_redelivered_sales_are_deduplicated_across_restarts(spark, site):
    # Synthetic data: the second delivery duplicates a sale with different quoting and reuses its ID.
    trailing_fields = ",AB1 2CD,T,N,F,1,,HIGH STREET,,TOWN,,,A,A\n"
    inbox = site.folder / "inbox"
    inbox.mkdir()
    (inbox / "1.csv").write_text(
        f"T1,100,1995-01-01 00:00{trailing_fields}" * 2 + "broken\n"
    )
    assert site.run(jobs.ingest_deliveries).count() == 1
    (inbox / "2.csv").write_text(
        f'"T1","0100","1995-01-01 09:30"{trailing_fields}T1,200,1995-01-01 00:00{trailing_fields}'
    )
    for _ in range(2):
        assert rows(site.run(jobs.ingest_deliveries), "price") == [(100,), (200,)]
    quarantine_df = DeliveryIngest(spark, f"{site.folder}/job").quarantine()
    assert rows(quarantine_df) == [("1.csv", "broken", "field_count")]


@pytest.mark.parametrize("stopping", [stopping_before_write, stopping_after_write])
def test_late_sales_are_counted_once_in_their_event_time_week(spark, site, stopping):
    days = date(2019, 12, 31), date(2020, 1, 1), date(2024, 6, 2)
    site.deliver(sales(spark, *({"date_of_transfer": day} for day in days)))
    site.run(jobs.weekly_sales)
    site.deliver(sales(spark, {"date_of_transfer": date(2020, 1, 5), "price": 300}))
    site.run_until(jobs.weekly_sales, stopping("weeks"))
    assert rows(site.run(jobs.weekly_sales)) == [
        (date(2019, 12, 30), 2, 400, 200.0),
        (date(2024, 5, 27), 1, 100, 100.0),
    ]


@pytest.mark.parametrize("stopping", [stopping_before_write, stopping_after_write])
def test_region_counts_are_idempotent_on_batch_replay(spark, site, stopping):
    new_flat = {"old_new": "Y", "property_type": "F"}
    site.deliver(sales(spark, new_flat, {}, {**new_flat, "postcode": None}))
    site.run(jobs.new_builds_by_region)
    site.deliver(sales(spark, new_flat, {**new_flat, "postcode": EAST}))
    site.run_until(jobs.new_builds_by_region, stopping("counts"))
    march = date(2021, 3, 1)
    assert rows(site.run(jobs.new_builds_by_region)) == [
        (None, march, 2),
        ("West", march, 2),
    ]


def test_older_release_does_not_overwrite_or_undelete_record(spark, site):
    site.deliver(
        changes(
            spark,
            make_change("a", "D", 2),
            make_change("b", "D", 2),
            make_change("c", "?", 2),
        )
    )
    site.run(jobs.latest_states)
    site.deliver(
        changes(
            spark, make_change("a", "C", 1), make_change("b", "A", 3, postcode=None)
        )
    )
    site.run_until(jobs.latest_states, stopping_after_write("states"))
    assert rows(
        site.run(jobs.latest_states), "transaction_id", "is_deleted", "postcode"
    ) == [
        ("a", True, WEST),
        ("b", False, None),
    ]


@pytest.mark.parametrize("table", ["totals", "contributions"])
def test_moved_and_deleted_sales_are_retracted_exactly_once(spark, site, table):
    site.save(
        "price_paid", sales(spark, {"price": 1}, {"price": 10}, {"postcode": None})
    )
    site.deliver(
        changes(
            spark,
            make_change("T0", "C", 2, price=2),
            make_change("new", "A", 1, price=4),
        )
    )
    assert rows(site.run(jobs.tile_totals)) == [("W", 3, 16, 16 / 3)]

    moved_sale = make_change("T0", "C", 3, postcode=EAST, price=3)
    site.deliver(
        changes(
            spark,
            moved_sale,
            moved_sale,
            make_change("T1", "D", 2),
            make_change("new", "D", 2),
        )
    )
    site.run_until(jobs.tile_totals, stopping_after_write(table))
    site.deliver(
        changes(
            spark,
            make_change("T1", "C", 1),
            make_change("T2", "C", 1, postcode=EAST),
            moved_sale,
        )
    )
    assert rows(site.run(jobs.tile_totals)) == [("E", 2, 103, 51.5)]


CONTRIBUTION_COLUMNS = KEY, RELEASE, STATUS, "postcode", "price"


@pytest.fixture
def totals(spark, tmp_path, as_large) -> TileTotals:
    postcode_tiles_df = literal_table(
        spark, [(WEST, "W"), (EAST, "E")], "postcode string, tile_name string"
    )
    return TileTotals(spark, tmp_path, postcode_tiles_df)


def apply(spark, totals: TileTotals, batch_id: int, *records: dict) -> None:
    totals.apply(changes(spark, *records).select(*CONTRIBUTION_COLUMNS), batch_id)


def test_batch_scans_baseline_sales_once_without_rewriting_them(spark, totals):
    num_sales = 2_000
    totals.seed(sales(spark, *[{}] * num_sales))
    apply(
        spark,
        totals,
        0,
        *(make_change(f"T{i}", "C", 2, postcode=EAST) for i in range(30)),
    )
    with counting_rows(spark) as counts:
        apply(spark, totals, 1, *(make_change(f"T{i}", "D", 1) for i in range(20, 80)))
    assert (counts["read"] // num_sales, counts["written"] // num_sales) == (1, 0)
    assert rows(totals.read(), "tile_name", "sale_count") == [
        ("E", 30),
        ("W", num_sales - 80),
    ]


def test_tile_totals_handle_duplicate_ids_nulls_and_empty_batch(spark, totals):
    totals.seed(sales(spark, {}, {KEY: "T0"}, {KEY: None, "price": 1}, {"price": None}))
    apply(spark, totals, 0)
    apply(
        spark,
        totals,
        1,
        make_change("T0", "C", 2, price=20),
        make_change(None, "A", 2, price=2),
    )
    assert rows(totals.read(), "sale_count", "total_price") == [(4, 23)]
    apply(spark, totals, 2, make_change("T0", "C", 1, price=40, release_date=None))
    apply(
        spark,
        totals,
        3,
        make_change("T0", "C", 1, postcode=EAST),
        make_change("T3", "D", 1),
    )
    assert rows(totals.read()) == [("E", 1, 100, 100.0), ("W", 2, 3, 1.5)]


def test_tile_totals_resume_from_single_contributions_table(spark, tmp_path, totals):
    contributions_df = as_baseline_changes(sales(spark, {}, {})).select(
        *CONTRIBUTION_COLUMNS
    )
    UpsertTable(spark, tmp_path / "contributions", KEY, RELEASE).replace(
        contributions_df
    )
    ddl = "tile_name string, sale_count bigint, total_price bigint"
    write_table(literal_table(spark, [("W", 2, 200)], ddl), tmp_path / "totals")
    totals.seed(sales(spark, {}, {}, {}))
    apply(
        spark, totals, 0, make_change("T0", "D", 1), make_change("T2", "A", 1, price=5)
    )
    assert rows(totals.read()) == [("W", 2, 105, 52.5)]
