"""Correlations that return null instead of raising when either input is constant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from deedworks.operators.ranks import running_counts, value_counts
from deedworks.operators.skew import with_group_values
from deedworks.sources.scratch import materialize_if_large


def has_variation(x: Column) -> Column:
    """Return an aggregate that checks whether ``x`` is non-constant.

    Variance is unreliable here because rounding error can leave it above 0 for constant values.
    """
    return F.min(x) < F.max(x)


def pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation aggregate over rows where both inputs are non-null."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_variation(x) & has_variation(y), correlation)


def spearman(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Compute the exact rank correlation ``spearman`` of two non-null columns per group.

    Ties get their average rank. Ranks are computed on distinct values and joined to distinct
    value pairs, which avoids sorting a whole group in a single task.
    """
    pair_counts = materialize_if_large(
        df.groupBy(*keys, x, y).agg(count("*").alias("pairs"))
    )
    centred_rank = col("below") + (col("weight") - col("total")) / 2
    ranked = pair_counts
    for column, rank_col in ((x, "_x"), (y, "_y")):
        cumulative = running_counts(
            value_counts(pair_counts, column, keys, "pairs"), keys
        )
        ranks = cumulative.select(
            *keys, col("value").alias(column), centred_rank.alias(rank_col)
        )
        ranked = with_group_values(ranked, materialize_if_large(ranks), [*keys, column])

    def moment(a: str, b: str) -> Column:
        return F.sum(col(a) * col(b) * col("pairs"))

    correlation = try_divide(
        moment("_x", "_y"), sqrt(moment("_x", "_x") * moment("_y", "_y"))
    )
    return ranked.groupBy(*keys).agg(correlation.alias("spearman"))
