"""Versioned Parquet tables with atomic writes.

Each write goes to a new numbered directory and is committed once Spark adds its ``_SUCCESS``
marker. Nothing is overwritten, so readers of an older version are unaffected.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deedworks.sources import files

FULL = "full"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_VERSION_NAME_PATTERN = re.compile(r"v([0-9]+)\.([^.]+)(?:\.buckets-([0-9]+))?")


@dataclass(frozen=True, order=True)
class TableVersion:
    """Metadata for one write: its sequence number, label, path and bucket count."""

    number: int
    label: str
    path: str
    buckets: int


class StoredTable:
    """A directory of immutable table versions, of which the latest committed one is current.

    If ``keep`` is set, ``retire`` deletes all but the last ``keep`` versions written by this
    instance. Versions from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        if keep is not None and keep < 1:
            raise ValueError("At least one version must be kept")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._keep = keep
        self._written: list[str] = []

    def attempts(self) -> list[TableVersion]:
        """Return all versions, committed or not, oldest first, using one directory listing."""
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, files.list_folder(self.spark, self.path)
        )
        return sorted(
            TableVersion(int(m[1]), m[2], f"{self.path}/{m[0]}", int(m[3] or 0))
            for m in matches
            if m
        )

    def versions(self) -> list[TableVersion]:
        """Return the committed versions, oldest first."""
        return [version for version in self.attempts() if self._is_finished(version)]

    def newest_first(self) -> Iterator[TableVersion]:
        """Iterate over committed versions, newest first, checking success markers lazily."""
        return filter(self._is_finished, reversed(self.attempts()))

    def latest(self) -> TableVersion | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.newest_first(), None)

    def read(self, ddl: str | None = None) -> DataFrame:
        """Read the latest committed version, inferring the schema unless ``ddl`` is given."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"No finished table in {self.path}")
        return self.spark.read.load(version.path, "parquet", ddl)

    def write(
        self, df: DataFrame, label: str = FULL, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new version and return a DataFrame that reads it."""
        path = self._next_path(label)
        df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
            path, partitionBy=list(partition_by)
        )
        self._written.append(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def retire(self, protected_versions: Iterable[TableVersion] = ()) -> None:
        """Delete versions beyond the ``keep`` retention limit, except ``protected_versions``."""
        expired_paths = set(self._written[: -self._keep] if self._keep else ())
        for path in expired_paths - {version.path for version in protected_versions}:
            files.remove_folder(self.spark, path)
            self._written.remove(path)

    def _next_path(self, label: str) -> str:
        number = max((version.number for version in self.attempts()), default=0) + 1
        return f"{self.path}/v{number:06d}.{label}"

    def _is_finished(self, version: TableVersion) -> bool:
        return files.exists(self.spark, f"{version.path}/_SUCCESS")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new version of the table at ``path`` and read it back."""
    return StoredTable(df.sparkSession, path).write(df)
