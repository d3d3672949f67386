"""Skew-resistant joins and window operations.

Hot keys are detected by sampling. Only their rows are salted, and only the matching rows on the
other side are replicated, so other keys add no overhead. Sampling affects how work is
partitioned, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType

from deedworks.sources import files
from deedworks.sources.scratch import is_large, literal_table, materialize

SAMPLE_FRACTION = 0.01
# A key is hot if its row count exceeds one slice (1 / SLICES_PER_PARTITION) of a shuffle partition.
SLICES_PER_PARTITION = 4
# Also caps the number of hot keys, which bounds the size of the broadcast table.
MAX_SLICES = 100_000
PARTITION_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class HotKeys:
    """Skewed values of the key columns; ``ways`` maps each key hash to its number of salts."""

    keys: dict[str, DataType]
    ways: dict[int, int] = field(default_factory=dict)
    rows_per_slice: float = math.inf

    def __bool__(self) -> bool:
        return bool(self.ways)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a DataFrame into rows with non-hot keys and rows with hot keys."""
        annotated_df = self._with_ways(df)
        is_hot = col("_ways") > 1
        return annotated_df.filter(~is_hot).drop("_ways"), annotated_df.filter(
            is_hot
        ).drop("_ways")

    def scatter(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row one of its key's salt values.

        The salt is derived from the row's content and partition ID, which are stable across task
        retries, unlike random values or row order. The partition ID distinguishes identical rows.
        """
        salt = pmod(xxhash64(*df.columns, spark_partition_id()), col("_ways"))
        return self._with_ways(df).withColumn(salt_col, salt.cast("int")).drop("_ways")

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        all_salts = explode(sequence(lit(0), col("_ways") - 1))
        return self._with_ways(df).withColumn(salt_col, all_salts).drop("_ways")

    def _with_ways(self, df: DataFrame) -> DataFrame:
        salt_counts_df = literal_table(
            df.sparkSession, self.ways.items(), "_hash bigint, _ways int"
        )
        joined_df = df.join(
            broadcast(salt_counts_df), _key_hash(self.keys) == col("_hash"), "left"
        )
        return joined_df.select(*df.columns, coalesce("_ways", lit(1)).alias("_ways"))


def _key_hash(key_types: Mapping[str, DataType]) -> Column:
    """Hash the key columns, casting first so both join sides match even if one has a wider type."""
    return xxhash64(
        *(col(key).try_cast(data_type) for key, data_type in key_types.items())
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str], *other_dfs: DataFrame) -> HotKeys:
    """Detect hot keys by sampling a DataFrame and any others shuffled with it.

    No keys are hot if all inputs are small. Sampling evaluates the inputs, so pass scans or
    materialized tables rather than expensive plans.
    """
    key_types = {key: df.schema[key].dataType for key in keys}
    if not any(map(is_large, (df, *other_dfs))):
        return HotKeys(key_types)
    num_slices = min(SLICES_PER_PARTITION * _shuffle_partitions(df), MAX_SLICES)
    key_hash = _key_hash(key_types).alias("hash")
    samples = (
        input_df.sample(SAMPLE_FRACTION, seed=1).select(key_hash)
        for input_df in (df, *other_dfs)
    )
    hashes_df = reduce(DataFrame.union, samples)
    top_counts = dict(
        hashes_df.rollup("hash")
        .count()
        .orderBy(desc("count"))
        .limit(num_slices + 1)
        .collect()
    )
    slice_size = max(top_counts.pop(None, 0) / num_slices, 1.0)
    salt_counts = {
        key: math.ceil(n / slice_size)
        for key, n in top_counts.items()
        if n > slice_size
    }
    return HotKeys(key_types, salt_counts, slice_size / SAMPLE_FRACTION)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, by ``keys`` if given, for compute-heavy work on small data."""
    return df.repartition(
        choose_num_partitions(df) * (SLICES_PER_PARTITION if keys else 1), *keys
    )


def choose_num_partitions(df: DataFrame) -> int:
    """Return one partition per core, or more for a large input, up to the shuffle partition count."""
    partitions_by_size = min(
        files.largest_input_bytes(df) // PARTITION_BYTES, _shuffle_partitions(df)
    )
    return max(partitions_by_size, df.sparkSession.sparkContext.defaultParallelism)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner or left-sided equi-join, optionally with null-safe key equality."""
    if not null_safe:
        return left.join(right, list(keys), how)
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a fact table to a lookup with few rows per key; ``how`` must be inner or left-sided.

    Spark broadcasts a lookup known to be under the broadcast threshold; a lookup derived from
    small tables is materialized so that its size is known. Above the threshold, a shuffle join
    is used and the ``hot`` keys of ``fact_df`` are salted. If not given, they are found by sampling.
    """
    if is_large(fact_df) and not files.fits_broadcast(lookup_df):
        if not is_large(lookup_df):
            lookup_df = materialize(lookup_df)
        if hot is None and is_large(lookup_df):
            hot = find_hot_keys(fact_df, keys)
    if not hot:
        return join_on(fact_df, lookup_df, keys, how, null_safe)
    salted_dfs = hot.scatter(fact_df, "_salt"), hot.replicate(lookup_df, "_salt")
    return join_on(*salted_dfs, [*keys, "_salt"], how, null_safe).drop("_salt")


def pair_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    keep_unmatched: bool = False,
    only_hot: HotKeys | None = None,
) -> DataFrame:
    """Perform a many-to-many equi-join that handles skew on either or both sides.

    If ``left`` cannot be skewed, pass the hot keys of ``right`` as ``only_hot`` to skip all sampling.
    """
    if only_hot is None:
        hot_left = None
        hot_right = find_hot_keys(right, keys)
    else:
        hot_left = HotKeys(only_hot.keys)
        hot_right = only_hot
    if not hot_right:
        return lookup_join(
            left, right, keys, "left" if keep_unmatched else "inner", hot=hot_left
        )
    salted_dfs = hot_right.replicate(left, "_part"), hot_right.scatter(right, "_part")
    matched_df = lookup_join(*salted_dfs, [*keys, "_part"], "inner", hot=hot_left).drop(
        "_part"
    )
    if not keep_unmatched:
        return matched_df
    unmatched_df = lookup_join(
        left, right.select(*keys).distinct(), keys, "left_anti", hot=hot_left
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def with_group_values(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its group's single summary row, dropping groups that have none.

    Null is a valid group key. If ``keys`` is empty, the whole table is one group and its summary
    is attached with a scalar subquery instead of a join.
    """
    if keys:
        return lookup_join(df, summary_df, keys, "inner", null_safe=True)
    summary = summary_df.select(struct(*summary_df.columns)).scalar()
    enriched_df = df.withColumn("_summary", summary).filter(col("_summary").isNotNull())
    return enriched_df.select(*df.columns, "_summary.*")
