"""Built-in streaming jobs, each reading from an input directory and writing to a table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deedworks.analysis import market, tiles
from deedworks.plans.scope import DEFAULT_SCOPE, Scope
from deedworks.sources.inputs import Inputs
from deedworks.streaming.changes import LatestStates, TileTotals
from deedworks.streaming.feeds import Inbox
from deedworks.streaming.ingest import DeliveryIngest
from deedworks.streaming.summaries import RegionalCounts, WeeklySales


@dataclass(frozen=True)
class RunningJob:
    """A job's started queries and a callable that reads its output table at any time."""

    queries: list[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for all queries and return the table. If one fails, stop the others and raise."""
        try:
            running = self.queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in self.queries:
                query.stop()
        return self.read()


def ingest_deliveries(inputs: Inputs, inbox: Inbox, folder: str) -> RunningJob:
    """Ingest CSV deliveries, deduplicating sales and quarantining malformed lines."""
    job = DeliveryIngest(inputs.spark, folder)
    return RunningJob(job.start(inbox.lines(), inbox.every), job.read)


def latest_states(inputs: Inputs, inbox: Inbox, folder: str) -> RunningJob:
    """Upsert each transaction's latest state from the change feed."""
    job = LatestStates(inputs.spark, folder, inbox.keep_versions)
    return RunningJob(job.start(inbox.changes(), inbox.every), job.read)


def weekly_sales(
    inputs: Inputs, inbox: Inbox, folder: str, scope: Scope = DEFAULT_SCOPE
) -> RunningJob:
    """Maintain weekly sale counts and mean prices since ``scope.since``, including late data."""
    job = WeeklySales(inputs.spark, folder, inbox.keep_versions)
    sales = market.filter_sold_since(inbox.sales(), scope.since)
    return RunningJob(job.start(sales, inbox.every), job.read)


def new_builds_by_region(
    inputs: Inputs, inbox: Inbox, folder: str, scope: Scope = DEFAULT_SCOPE
) -> RunningJob:
    """Maintain monthly counts of new-build flat sales per region since ``scope.since``."""
    lookups = inputs.postcodes(), inputs.regions()
    job = RegionalCounts(inputs.spark, folder, *lookups, inbox.keep_versions)
    flats = market.filter_new_build_flats(
        market.filter_sold_since(inbox.sales(), scope.since)
    )
    return RunningJob(job.start(flats, inbox.every), job.read)


def tile_totals(inputs: Inputs, inbox: Inbox, folder: str) -> RunningJob:
    """Incrementally update the register's heat-map totals from the change feed."""
    postcode_tiles = tiles.map_postcodes_to_tiles(inputs.postcodes(), inputs.tiles())
    job = TileTotals(inputs.spark, folder, postcode_tiles, inbox.keep_versions)
    job.seed(inputs.sales())
    return RunningJob(job.start(inbox.changes(), inbox.every), job.read)


JOBS = {
    job.__name__: job
    for job in (
        ingest_deliveries,
        latest_states,
        weekly_sales,
        new_builds_by_region,
        tile_totals,
    )
}
