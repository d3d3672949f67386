"""Upserts that keep the latest row per key and rewrite only the affected partitions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from deedworks.errors import InputError
from deedworks.operators.skew import choose_num_partitions
from deedworks.sources import files
from deedworks.sources.scratch import materialize, releasing_working_tables
from deedworks.sources.tables import FULL, StoredTable, TableVersion

# The partition column, a hash of the key.
BUCKET_COLUMN = "_bucket"
# Label for a version that contains only a subset of the buckets.
PARTIAL = "partial"


def latest_per_key(df: DataFrame, key: str, sequence: str) -> DataFrame:
    """Return the row with the highest ``sequence`` for each key, treating null as oldest.

    Uses an aggregate rather than a window so that hot keys are reduced before the shuffle.
    """
    payload = struct(*(column for column in df.columns if column != key))
    latest_df = df.groupBy(key).agg(max_by(payload, struct(sequence)).alias("_row"))
    return latest_df.select(key, "_row.*").select(*df.columns)


def _live_buckets_by_version(
    versions: dict[TableVersion, set[int]],
) -> dict[TableVersion, set[int]]:
    """Map each version still needed to its non-superseded buckets; input must be newest first."""
    live_buckets, seen = {}, set()
    for version, buckets in versions.items():
        if buckets - seen or version.label == FULL:
            live_buckets[version] = buckets - seen
        seen |= buckets
    return live_buckets


@dataclass(frozen=True)
class EffectiveChanges:
    """The changes that would insert or update rows in a table, and the buckets they affect."""

    rows: DataFrame
    buckets: set[int]


class UpsertTable:
    """A persisted table with one row per ``key``, where a higher ``sequence`` replaces a row.

    The table is hash-partitioned by key. An upsert writes the affected buckets as a new version,
    and each bucket is read from the newest version that contains it. Each upsert is a single
    write, and upserts are idempotent and order-independent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        sequence: str,
        keep: int | None = None,
    ):
        self.spark = spark
        self.key = key
        self.sequence = sequence
        self._table = StoredTable(spark, path, keep)
        # Stores the schema, since an empty partitioned version has no files to infer it from.
        self._heading = StoredTable(spark, f"{self._table.path}/columns")

    def exists(self) -> bool:
        return self._table.latest() is not None

    def replace(self, df: DataFrame, split: bool = True) -> None:
        """Overwrite the table with ``df``, which must have unique keys.

        If ``split`` is false, rows are written as is to one bucket, which the first upsert splits.
        This avoids a shuffle when that upsert would rewrite every bucket anyway.
        """
        if not self._heading.latest():
            self._columns = self._heading.write(df.limit(0)).schema
        if split:
            num_buckets = choose_num_partitions(df)
            self._write(
                self._in_order(self._in_buckets(df, num_buckets)), FULL, num_buckets
            )
        else:
            self._write(df.withColumn(BUCKET_COLUMN, lit(0)), FULL, 1)

    def read(self) -> DataFrame:
        """Return the current row for every key."""
        return self._read(self._versions())

    def lookup(self, keys_df: DataFrame, buckets: set[int] | None = None) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``; pass their ``buckets`` if known."""
        existing_df = self._read(
            self._versions(), self._touched(keys_df) if buckets is None else buckets
        )
        return existing_df.join(keys_df.select(self.key), self.key, "left_semi").select(
            *existing_df.columns
        )

    def newer(self, changes_df: DataFrame) -> EffectiveChanges:
        """Materialize the latest change per key, unless the stored row is at least as recent."""
        versions = self._versions()
        input_metrics = Observation()
        output_metrics = Observation()
        # Cast to string because some dates and timestamps do not round-trip through Python.
        min_expr = F.min(self.sequence).cast("string").alias("least")
        affected_buckets = self._touched(changes_df.observe(input_metrics, min_expr))
        min_sequence = lit(input_metrics.get["least"] if affected_buckets else None)
        min_sequence = min_sequence.cast(changes_df.schema[self.sequence].dataType)

        is_stale = (col("_key") == col(self.key)) & (col("_held") >= col(self.sequence))
        existing_df = self._read(versions, affected_buckets).select(
            self.key, self.sequence
        )
        # Rows older than every change cannot supersede one; the scan skips files with only such rows.
        existing_df = existing_df.toDF("_key", "_held").filter(
            col("_held") >= min_sequence
        )
        latest_df = latest_per_key(changes_df, self.key, self.sequence)
        buckets = collect_set(self._bucket(self._table.latest().buckets)).alias(
            "buckets"
        )
        effective_df = materialize(
            latest_df.join(existing_df, is_stale, "left_anti").observe(
                output_metrics, buckets
            )
        )
        return EffectiveChanges(effective_df, set(output_metrics.get["buckets"]))

    @releasing_working_tables()
    def upsert(self, changes_df: DataFrame) -> None:
        """Insert rows for new keys and update existing rows that have a newer change."""
        if self.exists():
            self.accept(self.newer(changes_df))
        else:
            self.replace(latest_per_key(changes_df, self.key, self.sequence))

    def accept(self, changes: EffectiveChanges) -> None:
        """Commit the result of ``newer``, for callers that need to inspect it first.

        Once the partial versions add up to a whole table, all buckets are rewritten. This compaction
        bounds the number of versions to scan and lets the bucket count scale with the table size.
        """
        versions = self._versions()
        affected_buckets = changes.buckets
        if not affected_buckets:
            return
        *partial_versions, full_version = versions
        should_compact = (
            len(affected_buckets) + sum(len(versions[v]) for v in partial_versions)
            >= full_version.buckets
        )
        existing_df = self._read(
            versions, None if should_compact else affected_buckets
        ).withColumn("_new", lit(0))
        union_df = existing_df.unionByName(changes.rows.withColumn("_new", lit(1)))
        label, num_buckets = (
            (FULL, choose_num_partitions(union_df))
            if should_compact
            else (PARTIAL, full_version.buckets)
        )
        # Include the bucket in the window partitioning so the merge and the write share one shuffle.
        rank = F.rank().over(
            Window.partitionBy(BUCKET_COLUMN, self.key).orderBy(desc("_new"))
        )
        merged_df = (
            self._in_buckets(union_df, num_buckets)
            .withColumn("_place", rank)
            .filter("_place = 1")
        )
        self._write(
            self._in_order(merged_df.drop("_new", "_place")), label, num_buckets
        )

    @cached_property
    def _columns(self) -> StructType:
        return self._heading.read().schema

    def _bucket(self, num_buckets: int) -> Column:
        # Cast to the stored key type, since equal keys of different types would hash differently.
        key = col(self.key).cast(self._columns[self.key].dataType)
        return pmod(xxhash64(key), lit(num_buckets)).cast("int")

    def _in_buckets(self, df: DataFrame, num_buckets: int) -> DataFrame:
        return df.withColumn(BUCKET_COLUMN, self._bucket(num_buckets)).repartitionById(
            num_buckets, BUCKET_COLUMN
        )

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(BUCKET_COLUMN, self.key)

    def _touched(self, keys_df: DataFrame) -> set[int]:
        """Return the IDs of the buckets that the given keys hash to."""
        bucket = self._bucket(self._table.latest().buckets)
        return {
            bucket_id for (bucket_id,) in keys_df.select(bucket).distinct().collect()
        }

    def _write(self, df: DataFrame, label: str, num_buckets: int) -> None:
        self._table.write(df, f"{label}.buckets-{num_buckets}", [BUCKET_COLUMN])
        self._table.retire(_live_buckets_by_version(self._versions()))

    def _versions(self) -> dict[TableVersion, set[int]]:
        """Map committed versions to their buckets, from the newest back to the last full version."""
        versions = {}
        for version in self._table.newest_first():
            names = files.list_folder(self.spark, version.path)
            if any(name.endswith(".parquet") for name in names):
                raise InputError(
                    f"{version.path} is not partitioned by key; use a new folder"
                )
            partition_specs = (name.partition("=") for name in names)
            versions[version] = {
                int(value)
                for column, _, value in partition_specs
                if column == BUCKET_COLUMN
            }
            if version.label == FULL:
                return versions
        raise FileNotFoundError(f"No finished table in {self._table.path}")

    def _read(
        self,
        versions: dict[TableVersion, set[int]],
        selected_buckets: set[int] | None = None,
    ) -> DataFrame:
        """Read the current rows from ``selected_buckets``, or from all buckets by default."""
        ddl = f"{self._columns.toDDL()}, {BUCKET_COLUMN} int"
        version_dfs = []
        for version, buckets in _live_buckets_by_version(versions).items():
            bucket_filter = col(BUCKET_COLUMN).isin(
                sorted(
                    buckets if selected_buckets is None else buckets & selected_buckets
                )
            )
            version_dfs.append(
                self.spark.read.load(version.path, "parquet", ddl).filter(bucket_filter)
            )
        return reduce(DataFrame.unionByName, version_dfs).drop(BUCKET_COLUMN)
