"""File stream sources and shared helpers for running streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from deedworks.sources import schemas
from deedworks.sources.deliveries import to_lines
from deedworks.sources.inputs import truncate_transfer_date
from deedworks.sources.scratch import releasing_working_tables
from deedworks.sources.tables import StoredTable


@dataclass(frozen=True)
class Inbox:
    """An input directory with a per-batch file limit and a trigger interval (see ``start``).

    If ``keep_versions`` is set, a job retains only that many of the table versions it has written.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1_000
    every: str | None = None
    keep_versions: int | None = None

    def sales(self) -> DataFrame:
        """Read a stream of sales from Parquet files."""
        return truncate_transfer_date(
            self._reader().schema(schemas.SALES).parquet(str(self.folder))
        )

    def changes(self) -> DataFrame:
        """Read a stream of change records from Parquet files."""
        return truncate_transfer_date(
            self._reader().schema(schemas.CHANGES).parquet(str(self.folder))
        )

    def lines(self) -> DataFrame:
        """Read a stream of raw lines from headerless CSV deliveries."""
        return to_lines(self._reader().schema("value string").text(str(self.folder)))

    def _reader(self) -> DataStreamReader:
        return self.spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval such as ``"5 minutes"``, or ``availableNow`` if unset."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


@releasing_working_tables()
def update_once(
    table: StoredTable, batch_id: int, updated: Callable[[], DataFrame]
) -> None:
    """Write a new table version for a micro-batch, unless that batch is already committed.

    Spark replays at most the last batch, so checking the batch ID in the latest version's label
    is enough to make the write idempotent.
    """
    label = f"batch-{batch_id}"
    latest = table.latest()
    if latest is None or latest.label != label:
        table.write(updated(), label)
        table.retire()
