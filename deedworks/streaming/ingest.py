"""Streaming ingestion of CSV deliveries."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, struct, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from deedworks.session import using_settings
from deedworks.sources import deliveries
from deedworks.streaming import feeds

# Deduplication state outgrows the heap, so keep it on disk in RocksDB with changelog checkpointing.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _deduplicate_within_batches(lines: DataFrame) -> DataFrame:
    """Drop duplicate lines within each Arrow batch.

    Streaming ``dropDuplicates`` does no map-side aggregation before its shuffle, so a heavily
    repeated line would otherwise skew a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"line_text": batch["line_text"].unique()})
            for batch in batches
        )

    return lines.select("line_text").mapInArrow(deduplicate, "line_text string")


class DeliveryIngest:
    """Appends deduplicated valid sales to ``sales`` and malformed lines to ``quarantine``.

    Duplicates can arrive at any time, so there is no watermark; the state store holds a 32-byte
    digest per sale instead of the full row. Spark's file sink makes both appends exactly-once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start consuming the stream from ``Inbox.lines``."""
        sales = deliveries.parse_sales(_deduplicate_within_batches(lines))
        digest = unhex(sha2(to_json(struct(*sales.columns)), 256))
        deduplicated = (
            sales.withColumn("digest", digest).dropDuplicates(["digest"]).drop("digest")
        )
        with using_settings(self.spark, ROCKSDB_STATE_SETTINGS):
            return [
                self._append(deduplicated, "sales", trigger_interval),
                self._append(
                    deliveries.get_rejected_lines(lines), "quarantine", trigger_interval
                ),
            ]

    def _append(
        self, df: DataFrame, table_name: str, trigger_interval: str | None
    ) -> StreamingQuery:
        writer = df.writeStream.format("parquet").option(
            "path", f"{self.folder}/{table_name}"
        )
        return feeds.start(
            writer, f"{self.folder}/checkpoints/{table_name}", trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the sales ingested so far."""
        return self.spark.read.parquet(f"{self.folder}/sales")

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their source delivery and rejection ``reason``."""
        return self.spark.read.parquet(f"{self.folder}/quarantine")
