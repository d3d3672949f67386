"""Incremental updates to the sales register from monthly change data capture (CDC) releases.

Each change is a full record that adds (A), corrects (C) or deletes (D) a sale. The latest release
takes precedence for each sale. Deletes are stored as tombstones, so a late-arriving older release
cannot restore a deleted sale.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count_if, lit, when

from deedworks.analysis.weekly import sale_week
from deedworks.operators.upserts import UpsertTable, latest_per_key
from deedworks.sources.scratch import literal_table, materialize_if_large
from deedworks.sources.tables import StoredTable

KEY = "transaction_id"
RELEASE = "release_date"
RELEASES_DDL = f"{RELEASE} date"
STATUS = "record_status_monthly_file_only"


def has_known_status() -> Column:
    return coalesce(col(STATUS).isin("A", "C", "D"), lit(False))


def is_deletion() -> Column:
    """Match delete records, ignoring the status of baseline rows (null release date)."""
    return col(RELEASE).isNotNull() & (col(STATUS) == "D")


def as_baseline_changes(sales: DataFrame) -> DataFrame:
    """Convert sales to change records with a null release date, which precedes any release."""
    return sales.withColumn(RELEASE, lit(None).cast("date"))


class RegisterStore:
    """Persisted sales register, with a log of applied releases and a quarantine table.

    Each batch is merged in a single idempotent write, and its releases are logged as applied only
    afterwards, so a run interrupted at any point can safely be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._sales = UpsertTable(spark, f"{path}/sales", KEY, RELEASE)
        self._releases = StoredTable(spark, f"{path}/applied_releases")
        self._set_aside = StoredTable(spark, f"{path}/set_aside")

    def start(self, sales: DataFrame) -> None:
        """Write the baseline snapshot, unless the register already exists."""
        if not self._sales.exists():
            # Skip splitting, since a monthly release has IDs in every bucket.
            self._sales.replace(as_baseline_changes(sales), split=False)

    def applied_releases(self) -> list[date]:
        """Return the dates of merged releases, oldest first; informational only."""
        rows = (
            self._releases.read(RELEASES_DDL).collect()
            if self._releases.latest()
            else []
        )
        return sorted(release for (release,) in rows)

    def catch_up(self, changes: DataFrame, releases_per_run: int = 6) -> None:
        """Upsert all changes in release order, in atomic batches.

        Previously applied releases are merged again to pick up late-arriving rows.
        """
        release_is_valid = dict(
            changes.groupBy(RELEASE).agg(bool_and(has_known_status())).collect()
        )
        applied = set(self.applied_releases())
        incoming = sorted(release_is_valid)
        for start in range(0, len(incoming), releases_per_run):
            releases = incoming[start : start + releases_per_run]
            batch = changes.filter(col(RELEASE).isin(releases))
            if not all(release_is_valid[release] for release in releases):
                self._put_aside(batch.filter(~has_known_status()))
            self._sales.upsert(batch.filter(has_known_status()))
            applied.update(releases)
            release_log = literal_table(self.spark, zip(sorted(applied)), RELEASES_DDL)
            self._releases.write(release_log.coalesce(1))

    def _put_aside(self, invalid_changes: DataFrame) -> None:
        if self._set_aside.latest():
            invalid_changes = invalid_changes.unionByName(self.set_aside())
        self._set_aside.write(invalid_changes.distinct())

    def sales(self) -> DataFrame:
        """Return the current sales, each with the ``release_date`` of its last change, if any."""
        return self._sales.read().filter(~is_deletion())

    def set_aside(self) -> DataFrame:
        """Return the changes quarantined for having an unknown status."""
        return (
            self._set_aside.read()
            if self._set_aside.latest()
            else self._sales.read().limit(0)
        )


def weekly_revisions(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Return old and new sale counts and price totals for weeks where ``changes`` alter either."""
    valid = changes.filter(has_known_status()).select(
        KEY, RELEASE, STATUS, "price", sale_week()
    )
    latest_changes = materialize_if_large(latest_per_key(valid, KEY, RELEASE))
    # Scan the register once: every sale counts as old, and unchanged sales also count as new.
    existing = sales.join(latest_changes.select(KEY, RELEASE), KEY, "left").select(
        sale_week(), "price", lit(True).alias("old"), col(RELEASE).isNull().alias("new")
    )
    upserts = latest_changes.filter(~is_deletion()).select(
        "week_start", "price", lit(False).alias("old"), lit(True).alias("new")
    )
    snapshots = ("old", "new")
    weekly_totals = (
        existing.unionByName(upserts)
        .groupBy("week_start")
        .agg(
            *(count_if(snapshot).alias(f"{snapshot}_count") for snapshot in snapshots),
            *(
                F.sum(when(col(snapshot), col("price")).otherwise(0)).alias(
                    f"{snapshot}_total"
                )
                for snapshot in snapshots
            ),
        )
    )
    return weekly_totals.filter("old_count != new_count OR old_total != new_total")
