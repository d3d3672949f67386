"""The whole standard analysis, from input files to saved reports."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from deedworks.plans import maps, market, prices, quality, timeline
from deedworks.plans.scope import DEFAULT_SCOPE, Scope
from deedworks.sources import lookups
from deedworks.sources.deliveries import LOADED_LINES, load_deliveries
from deedworks.sources.inputs import Folders, Inputs
from deedworks.sources.scratch import (
    literal_table,
    releasing_working_tables,
    create_scratch_dir,
)
from deedworks.sources.tables import StoredTable

log = logging.getLogger(__name__)

REQUIRED_INPUTS = (
    "price_paid",
    "postcode_directory",
    "region_names",
    "policy_rates",
    "inflation_rates",
    "grid_squares",
    "calendar_events",
)
# Reports run side by side, so that the small last stages of one do not idle the cluster.
CONCURRENT_REPORTS = 4

AUDITS = (quality.missing_postcode_audit, quality.extreme_price_audit)
SUMMARIES = (market.district_sales, market.new_builds_by_region)
WEEKLY_SERIES_REPORTS = (
    timeline.year_end_weeks,
    timeline.weekly_markers,
    timeline.weekly_macro_context,
    timeline.weeks_with_events,
)


def full_analysis_run(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Save the eleven standard reports, each in its own folder, and return their row counts.

    All inputs are checked before anything is written. A report that is already finished in
    ``output_dir`` is left alone, so a stopped run is resumed by starting it again.
    """
    inputs = Inputs(spark, data_dir)
    generated = ("grid_squares",) if scope.national_grid else ()
    inputs.require(*(name for name in REQUIRED_INPUTS if name not in generated))
    lookups.validate_tiles(inputs.tiles(scope.national_grid))
    lookups.validate_unique_postcodes(inputs.postcodes())
    folder = output_dir or create_scratch_dir(spark)
    data_dir = _with_parsed_sales(inputs, f"{folder}/loaded")

    @inheritable_thread_target(spark)
    @releasing_working_tables()
    def saved(report: Callable[..., DataFrame], **options) -> tuple[str, int]:
        table = StoredTable(spark, f"{folder}/{report.__name__}")
        if table.latest():
            log.info("Report %s is already finished", report.__name__)
            return report.__name__, table.read().count()
        return report.__name__, table.write(report(spark, data_dir, **options)).count()

    with ThreadPoolExecutor(CONCURRENT_REPORTS) as pool:
        weekly = pool.submit(saved, timeline.weekly_sales, scope=scope)
        runs = [
            weekly,
            pool.submit(saved, prices.price_distribution, output_dir=folder),
        ]
        runs.append(
            pool.submit(saved, maps.tile_heatmap, output_dir=folder, scope=scope)
        )
        runs += [pool.submit(saved, report) for report in AUDITS]
        runs += [pool.submit(saved, report, scope=scope) for report in SUMMARIES]
        weekly.result()
        options = {
            "series": StoredTable(spark, f"{folder}/weekly_sales").read(),
            "scope": scope,
        }
        runs += [
            pool.submit(saved, report, **options) for report in WEEKLY_SERIES_REPORTS
        ]
    return literal_table(
        spark, (run.result() for run in runs), "report string, row_count bigint"
    )


def _with_parsed_sales(inputs: Inputs, folder: str) -> Folders:
    """Parse sales that come as CSV once, with a quarantine, instead of once per report."""
    path = inputs.path("price_paid")
    if not path.endswith(".csv"):
        return inputs.folders
    if not StoredTable(inputs.spark, f"{folder}/{LOADED_LINES}").latest():
        load_deliveries(inputs.spark, path, folder)
    return (folder, *inputs.folders)
