"""Persisted per-tile aggregates that support incremental loads and backfills by year range."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    size,
    sort_array,
)

from deedworks.analysis import tiles
from deedworks.analysis.market import filter_by_year_range
from deedworks.sources.tables import StoredTable


class YearlyPartialsStore:
    """Per-tile totals partitioned by year, with last-write-wins semantics for each year."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path)

    def compute(
        self, sales: DataFrame, tile_lookup: DataFrame, first_year: int, last_year: int
    ) -> None:
        """Overwrite the inclusive year range in a single pass, even for years with no sales."""
        partials = tiles.yearly_partials(
            filter_by_year_range(sales, first_year, last_year), tile_lookup
        )
        self._table.write(
            partials.repartition(last_year - first_year + 1, "year"),
            f"{first_year}-{last_year}",
            ["year"],
        )

    def read(self) -> DataFrame:
        """Return ``tile_name``, ``year``, ``sale_count`` and ``total_price`` for stored years."""
        reader = self._table.spark.read.schema(
            "tile_name string, sale_count bigint, total_price bigint, year int"
        )
        dfs, seen_years = [], set()
        for version in reversed(self._table.versions()):
            first_year, last_year = map(int, version.label.split("-"))
            years = set(range(first_year, last_year + 1)) - seen_years
            if years:
                dfs.append(
                    reader.parquet(version.path).filter(col("year").isin(sorted(years)))
                )
                seen_years |= years
        if not dfs:
            raise FileNotFoundError(f"No finished table in {self._table.path}")
        return reduce(DataFrame.unionByName, dfs).select(
            "tile_name", "year", *tiles.MEASURES
        )


class MergedTotalsStore:
    """Per-tile totals across all years. Each row tracks its years to prevent double counting."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path)

    def merge(self, partials: DataFrame) -> None:
        """Atomically merge the partial aggregates for years not already in the table."""
        rows = partials.distinct().withColumn("years", array("year"))
        if self._table.latest():
            existing = self._table.read()
            merged_years = existing.select(explode("years").alias("year")).distinct()
            rows = (
                rows.join(merged_years, "year", "left_anti")
                .drop("year")
                .unionByName(existing)
            )
        self._table.write(
            rows.groupBy("tile_name").agg(
                sort_array(flatten(collect_list("years"))).alias("years"),
                *(F.sum(measure).alias(measure) for measure in tiles.MEASURES),
            )
        )

    def read(self) -> DataFrame:
        """Return ``year_count``, ``sale_count``, ``total_price`` and ``avg_price`` per tile."""
        year_count = size("years").alias("year_count")
        return self._table.read().select(
            "tile_name", year_count, *tiles.MEASURES, tiles.avg_price()
        )
