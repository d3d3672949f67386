"""Tests for reading deliveries, CSV files with headers and input folders, and writing tables."""

import csv
import io
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import raise_error

from deedworks.errors import InputError
from deedworks.plans import loading, market
from deedworks.session import using_settings
from deedworks.sources import deliveries, files, lookups, scratch
from deedworks.sources.inputs import Inputs
from deedworks.sources.tables import StoredTable
from tests.builders import single_column_df, rows

# All CSV lines in this module, including the malformed ones, are synthetic test data.
TRAILING_FIELDS = ",AB1 2CD,T,N,F,007,,HIGH STREET,,TOWN,DISTRICT,COUNTY,A,A"
VALID_LINE = "T1,100,2021-03-09 00:00" + TRAILING_FIELDS
EXPECTED_REJECTION_REASONS = {
    VALID_LINE: None,
    '"T,""1""","999999999999999999","2020-02-29 23:59"' + TRAILING_FIELDS: None,
    "#T1,100,2021-03-09 00:00" + TRAILING_FIELDS + "\\": None,
    VALID_LINE[:-1] + '"' + '""x' * 50_000 + '"': None,
    "": "field_count",
    VALID_LINE + ",": "field_count",
    VALID_LINE[:-2]: "field_count",
    VALID_LINE[:-1] + '"A': "field_count",
    VALID_LINE + '"': "field_count",
    VALID_LINE[:-1] + '"A"x': "field_count",
    ",x,y" + TRAILING_FIELDS: "missing_id",
    '"",100,2021-03-09 00:00' + TRAILING_FIELDS: "missing_id",
    "id,price,date" + TRAILING_FIELDS: "bad_price",
    "T1, 100,2021-03-09 00:00" + TRAILING_FIELDS: "bad_price",
    "T1,-1,2021-03-09 00:00" + TRAILING_FIELDS: "bad_price",
    "T1,١٢,2021-03-09 00:00" + TRAILING_FIELDS: "bad_price",
    f"T1,{'9' * 19},2021-03-09 00:00" + TRAILING_FIELDS: "bad_price",
    "T1,100,2021-02-29 00:00" + TRAILING_FIELDS: "bad_date",
    "T1,100,2021-03-09 24:00" + TRAILING_FIELDS: "bad_date",
    "T1,100,2021-3-9 00:00" + TRAILING_FIELDS: "bad_date",
    "T1,100,2021-03-09" + TRAILING_FIELDS: "bad_date",
}


def test_each_line_is_parsed_or_rejected_by_first_failed_rule(spark):
    lines_df = single_column_df(spark, EXPECTED_REJECTION_REASONS, "line_text string")
    expected = {
        line: reason for line, reason in EXPECTED_REJECTION_REASONS.items() if reason
    }
    assert dict(deliveries.get_rejected_lines(lines_df).collect()) == expected
    ids = [sale.transaction_id for sale in deliveries.parse_sales(lines_df).collect()]
    assert sorted(ids) == ["#T1", 'T,"1"', "T1", "T1"]


FIELD_STRATEGY = st.text(
    st.sampled_from(list('aé"",,\\ \t#\'\0\ufeff\uffff\u2028😀')), max_size=5
)
RECORD_STRATEGY = st.tuples(
    FIELD_STRATEGY.filter(bool), st.lists(FIELD_STRATEGY, min_size=13, max_size=13)
)


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    st.lists(RECORD_STRATEGY, min_size=8, max_size=8),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_parse_sales_round_trips_arbitrary_text(spark, records, quoting):
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=quoting, lineterminator="\n")
    writer.writerows(
        [key, "12", "2021-03-09 10:30", *fields] for key, fields in records
    )
    lines_df = single_column_df(
        spark, buffer.getvalue().split("\n")[:-1], "line_text string"
    )
    expected = [
        (key, 12, date(2021, 3, 9), *(text or None for text in fields))
        for key, fields in records
    ]
    assert list(map(tuple, deliveries.parse_sales(lines_df).collect())) == expected


def test_load_deliveries_is_idempotent_and_output_is_valid_report_input(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    inbox.mkdir()
    (inbox / "a.csv").write_text(f"{VALID_LINE}\r\nbroken\r\n")
    (inbox / "b.csv").write_text(f"\n{VALID_LINE}")
    for _ in range(2):
        loaded_df = deliveries.load_deliveries(spark, inbox, output_dir)
        assert rows(loaded_df, "paon", "saon") == [("007", None)] * 2
        assert rows(deliveries.quarantine(spark, output_dir)) == [
            ("a.csv", "broken", "field_count"),
            ("b.csv", "", "field_count"),
        ]
    assert (
        rows(market.recent_sales(spark, output_dir), "date_of_transfer")
        == [(date(2021, 3, 9),)] * 2
    )
    assert market.report_year_sales(spark, output_dir).isEmpty()


def test_empty_delivery_loads_as_empty_tables(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    assert deliveries.load_deliveries(spark, tmp_path / "empty.csv", tmp_path).isEmpty()
    assert deliveries.quarantine(spark, tmp_path).isEmpty()
    assert market.recent_sales(spark, tmp_path).isEmpty()


def test_filtered_report_on_csv_skips_malformed_lines_with_control_characters(
    spark, tmp_path, caplog
):
    london_line = VALID_LINE.replace("2021", "2023").replace("TOWN", "LONDON")
    (tmp_path / "price_paid.csv").write_text(
        f"a\0,b\n{london_line}\0\n{london_line}\0,,\n"
    )
    assert rows(market.district_sales(spark, tmp_path)) == [("DISTRICT", 1, 100.0)]
    assert "2 broken lines" in caplog.text


def test_postcode_directory_is_read_by_column_name(spark, tmp_path):
    path = tmp_path / "directory.csv"
    path.write_text(
        'OSNRTH1M,extra.col,pcds,oseast1m,rgn\n0020,x,"AB1 2CD",10,R1\n,y, ab1 ,5,""\n'
    )
    assert rows(lookups.load_postcodes(spark, path, tmp_path / "table")) == [
        (" ab1 ", None, 5, None),
        ("AB1 2CD", "R1", 10, 20),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("pcd,rgn,oseast1m,osnrth1m\nA,R,1,2\n", "lacks the columns pcds"),
        ("pcds,rgn,oseast1m,osnrth1m\nA,R,1,2\nA,S,3,4\n", "occurs 2 times"),
    ],
)
def test_invalid_postcode_directory_raises_without_writing(
    spark, tmp_path, content, complaint
):
    (tmp_path / "directory.csv").write_text(content)
    with pytest.raises(InputError, match=complaint):
        lookups.load_postcodes(spark, tmp_path / "directory.csv", tmp_path / "table")
    assert not (tmp_path / "table").exists()


def test_reports_run_on_csv_files_in_published_format(spark, tmp_path):
    (tmp_path / "price_paid.csv").write_text(
        VALID_LINE.replace(",T,N,", ",F,Y,") + "\n"
    )
    (tmp_path / "postcode_directory.csv").write_text(
        "pcd,pcds,oseast1m,osnrth1m,rgn\nAB1 2CD,AB1 2CD,1,2,R1\n"
    )
    (tmp_path / "region_names.csv").write_text(
        "\ufeffRGN20CD,RGN20CDO,RGN20NM\nR1,A,North\n"
    )
    (tmp_path / "policy_rates.csv").write_text(
        "Date Changed,Rate\n03 Aug 23,5.25\n20 Jan 75,11\n"
    )
    (tmp_path / "inflation_rates.csv").write_text(
        "Date,Rate\n2019 DEC,1.4\n2020 JAN,-0.1\n"
    )
    assert rows(market.new_builds_by_region(spark, tmp_path)) == [("North", 1)]
    assert rows(loading.recent_inflation(spark, tmp_path)) == [(date(2020, 1, 1), -0.1)]
    assert loading.recent_policy_rates(spark, tmp_path).collect() == [
        (date(2023, 8, 3), 5.25, False),
        (date(2024, 7, 1), 5.25, True),
    ]
    with pytest.raises(InputError, match="grid_squares"):
        Inputs(spark, tmp_path).tiles()


SQUARE_WKT = "POLYGON ((-0.002 0, 0 9999.998, 10000.004 10000, 10000 0, -0.002 0))"


@pytest.mark.parametrize(
    "other",
    [
        SQUARE_WKT,
        "POLYGON ((20000 0, 20000 5000, 25000 5000, 25000 0, 20000 0))",
        "POLYGON ((25000 0, 25000 10000, 35000 10000, 35000 0, 25000 0))",
        "POLYGON ((20000 0, 20000 10000, 30000 10000, 20000 0))",
        "POLYGON EMPTY",
    ],
)
def test_tile_polygons_must_be_distinct_grid_squares(spark, other):
    squares_df = scratch.literal_table(
        spark, [("A", SQUARE_WKT), ("B", other)], "tile_name string, wkt string"
    )
    lookups.validate_tiles(lookups.tiles(squares_df.filter("tile_name = 'A'")))
    with pytest.raises(InputError, match="Tile B"):
        lookups.validate_tiles(lookups.tiles(squares_df))


def test_versioned_table_ignores_failed_writes(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        table.write(
            spark.range(9).select(raise_error("stopped").cast("int").alias("id"))
        )
    table.write(spark.range(5))
    Path(table.latest().path, "_SUCCESS").unlink()
    assert table.read().count() == 1
    assert table.write(spark.range(3)).count() == table.read().count() == 3


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = using_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    with allow_core_confs, using_settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        materialized_df = scratch.materialize(spark.range(3))
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    assert materialized_df.count() == 3


def test_cleanup_deletes_only_working_tables_created_in_block(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.releasing_working_tables():
        inner_files = scratch.materialize(outer_df).inputFiles()
        output_dir = scratch.create_scratch_dir(spark)
    assert not any(files.exists(spark, file) for file in inner_files)
    assert (
        files.exists(spark, output_dir) and scratch.materialize(outer_df).count() == 3
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
