"""Tests for the command-line interface."""

from datetime import date

from deedworks.cli import main
from deedworks.sources.tables import StoredTable
from tests.builders import rows, sales


def test_list_describes_reports_and_streams(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    assert "tile_heatmap " in listing and "ingest_deliveries " in listing


def test_report_writes_one_version_to_its_named_table(spark, tiny_dir, tmp_path):
    for name in ("district_sales", "enriched_sales"):
        assert main(["report", name, tiny_dir, "--output", str(tmp_path)]) == 0
        assert len(StoredTable(spark, tmp_path / name).versions()) == 1


def test_deliveries_are_ingested_in_batch_and_streaming_modes(spark, tmp_path, capsys):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    # One synthetic sale and one deliberately malformed line.
    (landing_dir / "a.csv").write_text(
        "T1,4321,2021-03-09 00:00" + ",x" * 13 + "\nbroken\n"
    )
    assert main(["load", str(landing_dir), str(tmp_path / "loaded")]) == 0
    assert "Loaded 1 sales and set 1 lines aside" in capsys.readouterr().out
    assert (
        main(
            [
                "stream",
                "ingest_deliveries",
                str(landing_dir),
                str(tmp_path / "streamed"),
            ]
        )
        == 0
    )
    assert "4321" in capsys.readouterr().out


def test_missing_input_is_reported_without_traceback(spark, tmp_path, capsys):
    assert main(["analyse", str(tmp_path), str(tmp_path / "out")]) == 1
    assert "price_paid" in capsys.readouterr().err


def test_report_filters_by_town_year_and_date(spark, tmp_path, capsys):
    sale_dates = (
        date(2018, 12, 31),
        date(2019, 1, 1),
        date(2019, 12, 31),
        date(2020, 1, 1),
    )
    sales_df = sales(
        spark,
        *({"date_of_transfer": day, "district": "THURROCK"} for day in sale_dates),
    )
    sales_df.write.parquet(str(tmp_path / "price_paid.parquet"))

    def run_report(name: str, *options: str):
        assert (
            main(["report", name, str(tmp_path), "--output", str(tmp_path), *options])
            == 0
        )
        return StoredTable(spark, tmp_path / name).read()

    assert rows(run_report("district_sales", "--town", "TOWN", "--year", "2019")) == [
        ("THURROCK", 2, 100)
    ]
    weekly_df = run_report("weekly_markers", "--since", "2019-01-01")
    assert rows(weekly_df, "week_start", "sale_count") == [
        (sale_dates[0], 1),
        (date(2019, 12, 30), 2),
    ]
    assert main(["report", "price_range", str(tmp_path), "--year", "2019"]) == 1
    assert "takes no scope" in capsys.readouterr().err


def test_families_option_selects_distribution_curves(spark, tiny_dir, tmp_path):
    command = ["report", "distribution_curves", tiny_dir, "--output", str(tmp_path)]
    assert main([*command, "--families", "gamma", "norm"]) == 0
    curves_df = StoredTable(spark, tmp_path / "distribution_curves").read()
    assert rows(curves_df.groupBy("family").count()) == [("gamma", 250), ("norm", 250)]


def test_national_grid_heatmap_runs_without_boundary_file_and_writes_coverage(
    spark, tmp_path
):
    sales(spark, {}, {"postcode": None}).write.parquet(
        str(tmp_path / "price_paid.parquet")
    )
    postcode_csv = "pcd,pcds,rgn,oseast1m,osnrth1m\nx,AB1 2CD,R1,440000,1209999\n"
    (tmp_path / "postcode_directory.csv").write_text(postcode_csv)
    command = ["report", "tile_heatmap", str(tmp_path), "--output", str(tmp_path)]
    assert main(command) == 1 and main([*command, "--national-grid"]) == 0
    heatmap_df = StoredTable(spark, tmp_path / "tile_heatmap").read()
    assert heatmap_df.count() == 9_100
    assert rows(heatmap_df.dropna(), "tile_name", "sale_count") == [("HP40", 1)]
    assert rows(StoredTable(spark, tmp_path / "heatmap_coverage").read()) == [
        (2, 1, 0, 0.5)
    ]
