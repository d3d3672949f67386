"""Streaming aggregates updated as sales are registered.

A sale may be registered years after its transfer date, so there are no watermarks. State stays
small without them: one row per week, or per region and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from deedworks.analysis.market import count_by_region
from deedworks.analysis.tiles import avg_price
from deedworks.analysis.weekly import sale_week
from deedworks.functions.dates import month_start
from deedworks.sources.tables import StoredTable
from deedworks.streaming import feeds


class WeeklySales:
    """Maintains the weekly sale count, total price and mean price with a stateful aggregation."""

    def __init__(self, spark: SparkSession, folder: str, keep: int | None = None):
        self._checkpoint = f"{folder}/checkpoint"
        self._weeks = StoredTable(spark, f"{folder}/weeks", keep)

    def start(
        self, sales: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start consuming an optionally filtered stream from ``Inbox.sales``."""
        weekly_totals = sales.groupBy(sale_week()).agg(
            count("*").alias("sale_count"), F.sum("price").alias("total_price")
        )
        writer = weekly_totals.select("*", avg_price()).writeStream.outputMode(
            "complete"
        )
        return [
            feeds.start(
                writer.foreachBatch(self.publish), self._checkpoint, trigger_interval
            )
        ]

    def publish(self, weekly_totals: DataFrame, batch_id: int) -> None:
        """Write a full snapshot of the series; a replayed batch writes the same data again."""
        self._weeks.write(weekly_totals, f"batch-{batch_id}")
        self._weeks.retire()

    def read(self) -> DataFrame:
        return self._weeks.read()


class RegionalCounts:
    """Maintains sale counts per region and month of sale.

    Each micro-batch is aggregated by postcode before it is joined to the postcode directory. A
    stream-static join would be skewed, sending all sales for a hot postcode to one task.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        postcodes: DataFrame,
        regions: DataFrame,
        keep: int | None = None,
    ):
        self._checkpoint = f"{folder}/checkpoint"
        self._counts = StoredTable(spark, f"{folder}/counts", keep)
        self._lookups = postcodes, regions

    def start(
        self, sales: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start consuming an optionally filtered stream from ``Inbox.sales``."""
        sale_months = sales.select(
            "postcode", month_start("date_of_transfer").alias("month_start")
        )
        return [
            feeds.start(
                sale_months.writeStream.foreachBatch(self.add),
                self._checkpoint,
                trigger_interval,
            )
        ]

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the stored counts exactly once."""
        feeds.update_once(self._counts, batch_id, lambda: self._counts_with(batch_df))

    def _counts_with(self, batch_df: DataFrame) -> DataFrame:
        counts = count_by_region(batch_df, *self._lookups, ["month_start"])
        if self._counts.latest():
            counts = counts.unionByName(self.read())
        return counts.groupBy("region", "month_start").agg(
            F.sum("sale_count").alias("sale_count")
        )

    def read(self) -> DataFrame:
        return self._counts.read()
