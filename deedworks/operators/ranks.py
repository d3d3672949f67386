"""Exact ranks, percentiles and medians that never sort a large group in one task.

Rows are first aggregated to *counts*: one row per group and distinct ``value`` with its ``weight``.
Values are then assigned to narrow, ordered buckets (``_band``). A window over a group processes
only a bounded number of bucket totals, and a window over values processes only one bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    from_json,
    get,
    lit,
    log1p,
    median,
    signum,
    size,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from deedworks.operators.skew import find_hot_keys, join_on, choose_num_partitions
from deedworks.sources.scratch import materialize

# Each bucket is about 1.6% wide, so all 64-bit integers fit in 5,600 buckets.
BANDS_PER_LOG_UNIT = 64
# Fractional values rarely repeat, so counting barely reduces them. Their buckets are 0.025% wide.
FRACTION_BANDS_PER_LOG_UNIT = 4_096


def value_counts(
    df: DataFrame,
    value: Column | str,
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count rows, optionally weighted, per group and distinct non-null value."""
    value = col(value) if isinstance(value, str) else value
    total_weight = F.sum(weight) if weight else count("*")
    non_null_df = df.filter(value.isNotNull())
    return non_null_df.groupBy(*keys, value.alias("value")).agg(
        total_weight.alias("weight")
    )


def weighted_mean(value: Column) -> Column:
    """Return an aggregate expression for the mean of ``value``, weighted by ``weight``."""
    return F.sum(value.cast("double") * col("weight")) / F.sum("weight")


def _band(counts_df: DataFrame) -> Column:
    is_integral = isinstance(counts_df.schema["value"].dataType, IntegralType)
    signed_log = signum("value") * log1p(F.abs(col("value").cast("double")))
    return floor(
        signed_log
        * (BANDS_PER_LOG_UNIT if is_integral else FRACTION_BANDS_PER_LOG_UNIT)
    )


def _with_totals(buckets_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the cumulative weight ``below`` each bucket, and its group's ``total`` and ``mean``."""
    window = Window.partitionBy(*keys).orderBy("_band")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("weight").over(full_window)
    mean = F.sum("_sum").over(full_window) / total
    return buckets_df.withColumns(
        {"below": _preceding_weight(window), "total": total, "mean": mean}
    )


def _preceding_weight(window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("weight").over(running_window) - col("weight")


def _rank_counts(
    counts_df: DataFrame, keys: Sequence[str], predicate: Column
) -> DataFrame:
    """Add ``below``, ``total`` and ``mean`` to the counts and filter them by ``predicate``.

    The predicate also prunes whole buckets, treating each as one value with their combined weight.
    """
    # A struct key is null-safe, and lets the aggregation, join and window share one shuffle.
    bucket_key = struct(*keys, _band(counts_df).alias("_band")).alias("_cell")
    keyed_df = counts_df.select(bucket_key, "value", "weight").repartition("_cell")
    weighted_sum = F.sum(col("value").cast("double") * col("weight")).alias("_sum")
    buckets_df = keyed_df.groupBy("_cell").agg(
        F.sum("weight").alias("weight"), weighted_sum
    )
    pruned_df = _with_totals(buckets_df.select("*", "_cell.*"), keys).filter(predicate)
    rank_in_bucket = _preceding_weight(Window.partitionBy("_cell").orderBy("value"))
    return (
        keyed_df.join(pruned_df.select("_cell", "below", "total", "mean"), "_cell")
        .withColumn("below", col("below") + rank_in_bucket)
        .filter(predicate)
        .select("_cell.*", "value", "weight", "below", "total", "mean")
    )


def _covers_percentile(pct: Column) -> Column:
    """Check whether a row's rank range contains the floor or ceiling of a percentile's rank."""
    start = col("below")
    end = col("below") + col("weight")
    return (_scaled_percentile_rank(pct) > 100 * (start - 1)) & (
        _scaled_percentile_rank(pct) < 100 * end
    )


def _scaled_percentile_rank(pct: Column) -> Column:
    """Return a percentile's zero-based rank, multiplied by 100 to keep it an integer."""
    return pct * (col("total") - 1)


def running_counts(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the weight strictly ``below`` each value in its group, and the group's ``total``."""
    return _rank_counts(counts_df, keys, lit(True)).select(
        *keys, "value", "weight", "below", "total"
    )


def materialize_ranks(counts_df: DataFrame) -> tuple[DataFrame, int]:
    """Return materialized ungrouped counts with the weight ``below`` each, and the total weight.

    Rows are stored with their rank within their bucket. Only the bucket totals are collected, so
    the result can be read repeatedly without a join or a shuffle.
    """
    window = Window.partitionBy("_band").orderBy("value")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = materialize(
        counts_df.withColumn("_band", _band(counts_df))
        .repartition(choose_num_partitions(counts_df), "_band")
        .withColumns(
            {
                "_inside": _preceding_weight(window),
                "_total": F.sum("weight").over(full_window),
            }
        )
    )
    totals = dict(
        ranked_df.filter(col("_inside") == 0).select("_band", "_total").collect()
    )
    buckets = range(min(totals, default=0), max(totals, default=0) + 1)
    *offsets, total = accumulate(
        (totals.get(bucket, 0) for bucket in buckets), initial=0
    )
    index = (col("_band") - buckets.start).cast("int")
    below = get(from_json(lit(str(offsets)), "array<bigint>"), index) + col("_inside")
    return ranked_df.select("value", "weight", below.alias("below")), total


def percentiles(
    counts_df: DataFrame, pcts: Iterable[int], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles, one row per group and integer ``pct``.

    ``percentile`` is the interpolated value, ``lower`` the largest observed value at or below
    it, and ``nearest_rank`` the smallest with at least ``pct`` percent of the group at or below it.
    ``total`` and ``mean`` describe the group. Only buckets containing a requested rank are sorted.
    """
    pct = col("pct")
    covered_pcts = F.filter(lit(list(pcts)), _covers_percentile)
    lower = F.min("value").cast("double")
    upper = F.max("value").cast("double")
    interpolated = lower + (upper - lower) * (_scaled_percentile_rank(pct) % 100) / 100
    reaches_pct = 100 * (col("below") + col("weight")) >= pct * col("total")
    bounds_df = _rank_counts(counts_df, keys, size(covered_pcts) > 0)
    # A group has at most two rows per percentile left; callers may regroup them without a shuffle.
    return (
        (bounds_df.repartition(*keys) if keys else bounds_df)
        .withColumn("pct", explode(covered_pcts))
        .groupBy(*keys, "pct", "total")
        .agg(
            when(lower == upper, lower).otherwise(interpolated).alias("percentile"),
            F.min("value").alias("lower"),
            F.min(when(reaches_pct, col("value"))).alias("nearest_rank"),
            F.max("mean").alias("mean"),
        )
    )


def quantile_columns(
    counts_df: DataFrame, pcts: Mapping[str, int], keys: Sequence[str]
) -> DataFrame:
    """Return each group's ``total``, ``mean`` and named nearest-rank percentiles as columns.

    This replaces ``percentile_approx``, which merges a sketch from every input partition in one
    task per group and so scales poorly under skew. Counts of repeating values, such as prices,
    are smaller than those sketches, evenly distributed, and exact.
    """
    percentile_cols = (
        F.max(when(col("pct") == pct, col("nearest_rank"))).alias(name)
        for name, pct in pcts.items()
    )
    percentiles_df = percentiles(counts_df, pcts.values(), keys)
    return percentiles_df.groupBy(*keys, "total").agg(
        F.max("mean").alias("mean"), *percentile_cols
    )


def medians(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each group's exact ``median``, with its ``total`` weight and ``mean``."""
    p50_df = percentiles(counts_df, [50], keys)
    return p50_df.select(*keys, col("percentile").alias("median"), "total", "mean")


def with_group_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the exact ``median`` and the ``total`` count of its group's values to each row.

    Designed for many small groups, which need one shuffle. Hot keys are split off, and their
    medians are computed by bucket and broadcast back. The number of hot keys bounds the broadcast.
    """
    hot_keys = find_hot_keys(df, keys)
    regular_df, hot_df = hot_keys.split(df) if hot_keys else (df, None)
    window = Window.partitionBy(*keys)
    result_df = regular_df.withColumns(
        {
            "median": median(value_col).over(window),
            "total": count(value_col).over(window),
        }
    )
    if hot_df is None:
        return result_df
    medians_df = medians(value_counts(hot_df, value_col, keys), keys).drop("mean")
    hot_df = join_on(hot_df, broadcast(medians_df), keys, "left", null_safe=True)
    return result_df.unionByName(hot_df.fillna({"total": 0}))
