"""Skew-aware ordered lookups within a key: as-of join and lag."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from deedworks.operators.skew import HotKeys, find_hot_keys, join_on
from deedworks.sources.scratch import materialize


def asof_join(
    facts_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    fact_date_col: str,
    history_date_col: str,
    tiebreak_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join each fact to the latest history row for its key dated on or before the fact's date.

    The largest ``tiebreak_col`` wins within a day. Null keys and dates never match, and unmatched
    facts get nulls. To avoid join fan-out, both sides are unioned and sorted in one shuffle, and
    the last record is forward-filled. The history of a hot key is deduplicated to one row per
    day, so the rows replicated to each salt are bounded by the number of days. Unless
    ``hot_keys`` is given, both sides are read once more to sample for hot keys.
    """
    record = struct(*(column for column in history_df.columns if column not in keys))
    records_df = history_df.dropna(subset=history_date_col).select(
        *keys, col(history_date_col).alias("_day"), record.alias("_record")
    )
    probes_df = facts_df.withColumn("_day", col(fact_date_col))
    priority = col("_record")[tiebreak_col]
    partition_keys = list(keys)
    if hot_keys is None:
        hot_keys = find_hot_keys(probes_df, keys, records_df)
    if hot_keys:
        regular_df, hot_df = hot_keys.split(records_df)
        daily_df = hot_df.groupBy(*keys, "_day").agg(
            max_by("_record", priority).alias("_record")
        )
        records_df = regular_df.withColumn("_salt", lit(0)).unionByName(
            hot_keys.replicate(daily_df, "_salt")
        )
        probes_df = hot_keys.scatter(probes_df, "_salt")
        partition_keys.append("_salt")

    # Null keys are masked afterwards, because a filter would compute derived keys a second time.
    has_key = reduce(and_, map(isnotnull, keys))
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy("_day", "_is_fact", priority)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        probes_df.unionByName(records_df, allowMissingColumns=True)
        .withColumn("_is_fact", col("_record").isNull())
        .withColumn(
            "_match", when(has_key, last("_record", ignorenulls=True).over(window))
        )
        .filter("_is_fact")
        .select(*facts_df.columns, "_match.*")
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of the ``order_cols`` of the preceding row in the same group.

    ``order_cols`` must be unique within a group. Hot groups are range-partitioned into slices at
    sampled boundary rows. The first row of a slice directly follows its lower boundary, so the
    slices can be sorted independently without a merge step.
    """
    sort_key = struct(*order_cols)
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        group_window = Window.partitionBy(*keys).orderBy(*order_cols)
        return df.withColumn("previous", lag(sort_key).over(group_window))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_cols)
    previous = coalesce(lag(sort_key).over(slice_window), "_fence")
    return _with_slice(df, hot_keys, sort_key).select(
        *df.columns, previous.alias("previous")
    )


def _with_slice(df: DataFrame, hot_keys: HotKeys, sort_key: Column) -> DataFrame:
    """Add the count (``_slice``) and last (``_fence``) of the boundaries strictly before a row."""
    # Any choice of boundaries gives the same result, so their number can be capped for broadcast.
    max_bounds = 4 * sum(hot_keys.ways.values())
    sample_df = (
        hot_keys.split(df)[1]
        .sample(min(1.0, 2 / hot_keys.rows_per_slice), seed=2)
        .limit(max_bounds)
    )
    bounds_df = sample_df.groupBy(*hot_keys.keys).agg(
        sort_array(collect_list(sort_key)).alias("_fences")
    )
    sliced_df = join_on(
        df,
        broadcast(materialize(bounds_df)),
        list(hot_keys.keys),
        "left",
        null_safe=True,
    )

    slice_id = col("_slice")
    sliced_df = sliced_df.withColumns({"_position": sort_key, "_slice": lit(0)})
    for bit in reversed(range(max_bounds.bit_length())):
        candidate = slice_id + (1 << bit)
        is_before = get("_fences", candidate - 1) < col("_position")
        sliced_df = sliced_df.withColumn(
            "_slice", when(is_before, candidate).otherwise(slice_id)
        )
    return sliced_df.select(
        *df.columns, "_slice", get("_fences", slice_id - 1).alias("_fence")
    )
