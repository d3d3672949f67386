"""Tables updated from the change feed, whose releases may be duplicated or arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, lit, when
from pyspark.sql.streaming import StreamingQuery

from deedworks.analysis import tiles
from deedworks.analysis.register import (
    KEY,
    RELEASE,
    STATUS,
    as_baseline_changes,
    has_known_status,
    is_deletion,
)
from deedworks.operators.upserts import UpsertTable, EffectiveChanges
from deedworks.sources.scratch import materialize_if_large, releasing_working_tables
from deedworks.sources.tables import StoredTable
from deedworks.streaming import feeds


class LatestStates:
    """Maintains the latest state of each transaction, keeping deletions as tombstones."""

    def __init__(self, spark: SparkSession, folder: str, keep: int | None = None):
        self._checkpoint = f"{folder}/checkpoint"
        self._states = UpsertTable(spark, f"{folder}/states", KEY, RELEASE, keep)

    def start(
        self, changes: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start consuming the stream from ``Inbox.changes``."""
        states = changes.filter(has_known_status()).select(
            KEY,
            RELEASE,
            is_deletion().alias("is_deleted"),
            *("price", "date_of_transfer", "postcode", "property_type"),
        )
        writer = states.writeStream.foreachBatch(
            lambda batch_df, _: self._states.upsert(batch_df)
        )
        return [feeds.start(writer, self._checkpoint, trigger_interval)]

    def read(self) -> DataFrame:
        return self._states.read()


class TileTotals:
    """Maintains per-tile totals, retracting the old values of corrected, moved and deleted sales.

    Two narrow tables track each sale's contribution: an immutable baseline, and overrides for the
    sales that have changed. Each micro-batch first updates the totals exactly once, then upserts
    the overrides, which is idempotent. A replayed batch therefore either finds its totals already
    committed or still sees the contributions that the stored totals were computed from.
    """

    _CONTRIBUTION = (KEY, RELEASE, STATUS, "postcode", "price")
    _TOTALS_DDL = "tile_name string, sale_count bigint, total_price bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        postcode_tiles: DataFrame,
        keep: int | None = None,
    ):
        self._checkpoint = f"{folder}/checkpoint"
        self._totals = StoredTable(spark, f"{folder}/totals", keep)
        self._starting = UpsertTable(spark, f"{folder}/starting", KEY, RELEASE)
        self._contributions = UpsertTable(
            spark, f"{folder}/contributions", KEY, RELEASE, keep
        )
        self._located = materialize_if_large(
            postcode_tiles.select("postcode", "tile_name")
        )

    def seed(self, sales: DataFrame) -> None:
        """Initialize contributions and totals from the baseline register, unless they exist."""
        baseline = as_baseline_changes(sales).select(*self._CONTRIBUTION)
        if not self._starting.exists():
            # A contributions table written without a baseline table already covers every sale.
            self._starting.replace(
                baseline.limit(0) if self._contributions.exists() else baseline
            )
        if not self._contributions.exists():
            self._contributions.replace(baseline.limit(0), split=False)
        if not self._totals.latest():
            self._totals.write(
                tiles.drop_null_tiles(tiles.aggregate_by_tile(sales, self._located))
            )

    def start(
        self, changes: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start consuming the stream from ``Inbox.changes``. Call ``seed`` first."""
        writer = (
            changes.filter(has_known_status()).select(*self._CONTRIBUTION).writeStream
        )
        return [
            feeds.start(
                writer.foreachBatch(self.apply), self._checkpoint, trigger_interval
            )
        ]

    @releasing_working_tables()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply the changes in a micro-batch that are newer than the stored records."""
        effective_changes = self._contributions.newer(batch_df)
        feeds.update_once(
            self._totals, batch_id, lambda: self._totals_after(effective_changes)
        )
        self._contributions.accept(effective_changes)

    def _moves(self, changes: EffectiveChanges) -> DataFrame:
        """Return changes with ``sign`` 1, and the overrides or baseline rows they replace with -1."""
        overrides = self._contributions.lookup(changes.rows, changes.buckets)
        states = (
            changes.rows.withColumn("age", lit(0))
            .unionByName(overrides.withColumn("age", lit(1)))
            .unionByName(self._starting.lookup(changes.rows).withColumn("age", lit(2)))
            .withColumn(
                "place", dense_rank().over(Window.partitionBy(KEY).orderBy("age"))
            )
        )
        sign = when(col("place") == 1, 1).when(col("place") == 2, -1)
        return states.withColumn("sign", sign).dropna(subset="sign")

    def _totals_after(self, changes: EffectiveChanges) -> DataFrame:
        signed_rows = self._moves(changes).filter(~is_deletion())
        postcode_deltas = signed_rows.groupBy("postcode").agg(
            F.sum("sign").alias("sale_count"),
            F.sum(col("sign") * col("price")).alias("total_price"),
        )
        # With one row per postcode, a shuffle hash join needs less memory than a sort-merge join.
        postcode_tiles = self._located.dropna(subset="tile_name")
        joined = postcode_deltas.hint("shuffle_hash").join(postcode_tiles, "postcode")
        tile_deltas = joined.select("tile_name", *tiles.MEASURES)
        previous_totals = self._totals.read(self._TOTALS_DDL)
        totals = tiles.sum_measures(
            tile_deltas.unionByName(previous_totals), "tile_name"
        )
        return totals.filter(col("sale_count") > 0)

    def read(self) -> DataFrame:
        """Return ``tile_name``, ``sale_count``, ``total_price`` and ``avg_price`` per non-empty tile."""
        return self._totals.read(self._TOTALS_DDL).select("*", tiles.avg_price())
