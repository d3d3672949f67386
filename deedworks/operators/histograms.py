"""Equal-width histograms of integer value counts, using exact arithmetic for bin assignment."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from deedworks.operators.skew import with_group_values

# A value's bin number, before clamping to the valid range. Wide decimals prevent overflow.
_SCALED = "(cast(value AS decimal(20, 0)) - _min) * {bins}"
_BIN_RULES = {
    "left": f"({_SCALED}) div _range + 1",
    "right": f"({_SCALED} + _range - 1) div _range",
}


def _with_extent(counts: DataFrame, bounds: tuple[int, int] | None) -> DataFrame:
    minimum, maximum = map(lit, bounds) if bounds else (F.min("value"), F.max("value"))
    extent = minimum.alias("_min"), (maximum.cast("decimal(20, 0)") - minimum).alias(
        "_range"
    )
    if bounds:
        return counts.select("*", *extent)
    return with_group_values(counts, counts.agg(*extent), [])


def histogram(
    counts: DataFrame,
    bins: int,
    closed: Literal["left", "right"],
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Build a histogram with columns ``bin``, ``lo``, ``hi``, ``mid`` and ``observed``.

    ``closed`` selects the inclusive bin edge; the outer bins always include the minimum and
    maximum. Empty bins are kept, constant input falls entirely in bin 1, and empty input returns
    no rows. Pass a known minimum and maximum as ``bounds`` to avoid an extra scan.
    """
    if bins < 1 or closed not in _BIN_RULES:
        raise ValueError("A histogram needs at least one bin, closed 'left' or 'right'")
    unclamped = when(col("_range") > 0, expr(_BIN_RULES[closed].format(bins=bins)))
    bin_id = least(greatest(unclamped, lit(1)), lit(bins)).cast("int")
    # The minimum value's row also emits every bin with zero weight, so empty bins are included.
    all_bins = when(col("value") == col("_min"), sequence(lit(1), lit(bins)))
    bin_ids = concat(array(bin_id), coalesce(all_bins, array().cast("array<int>")))
    observed = F.sum(when(col("_nth") == 0, col("weight")).otherwise(0))

    def edge(offset: float) -> Column:
        return col("_min") + (col("bin") - offset) * col("_range").cast("double") / bins

    return (
        _with_extent(counts, bounds)
        .select("_min", "_range", "weight", posexplode(bin_ids).alias("_nth", "bin"))
        .groupBy("bin", "_min", "_range")
        .agg(observed.alias("observed"))
        .select(
            "bin",
            edge(1.0).alias("lo"),
            edge(0.0).alias("hi"),
            edge(0.5).alias("mid"),
            "observed",
        )
    )


def bin_share(column: str, keys: Sequence[str] = ()) -> Column:
    """Return each bin's fraction of the column total within its histogram."""
    return try_divide(
        column, F.sum(column).over(_bin_window(keys, Window.unboundedFollowing))
    )


def running_bin_share(column: str, keys: Sequence[str] = ()) -> Column:
    """Return the cumulative sum of a column within each histogram, normalised to end at 1."""
    return try_divide(
        F.sum(column).over(_bin_window(keys, Window.currentRow)),
        F.sum(column).over(_bin_window(keys, Window.unboundedFollowing)),
    )


def _bin_window(keys: Sequence[str], frame_end: int):
    """Return a window ordered by bin. Partition size is bounded by the number of bins."""
    return (
        Window.partitionBy(*keys)
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
