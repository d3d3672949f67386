"""Analyse sales against interest rates and inflation.

Interest rates are forward-filled until the next change; inflation is linearly interpolated
between month starts. Both series are expanded to daily rows, which turns range lookups into
equi-joins. The daily tables are bounded by the date range, so they can be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    max_by,
    sequence,
    when,
)

from deedworks.functions.dates import month_start
from deedworks.operators.correlation import pearson
from deedworks.sources.scratch import literal_table

INDICATORS = ("policy_rate", "inflation")


def add_closing_rate(rate_changes: DataFrame, closing_date: Column) -> DataFrame:
    """Append a row, flagged ``is_closing``, that carries the rate forward to ``closing_date``.

    No row is added if there is no earlier rate change or if a change falls on that date.
    """
    last_change = rate_changes.filter(col("rate_date") <= closing_date).agg(
        F.max("rate_date").alias("changed"), max_by("rate", "rate_date").alias("rate")
    )
    closing_row = last_change.filter(col("changed") < closing_date).select(
        closing_date.alias("rate_date"), "rate", lit(True).alias("is_closing")
    )
    return rate_changes.withColumn("is_closing", lit(False)).unionByName(closing_row)


def rate_periods(rate_changes: DataFrame) -> DataFrame:
    """Return each ``rate`` with ``valid_from`` and exclusive ``valid_to`` (null for the latest)."""
    return rate_changes.select(
        col("rate_date").alias("valid_from"),
        lead("rate_date").over(Window.orderBy("rate_date")).alias("valid_to"),
        "rate",
    )


def _explode_days(start_col: str, end_col: str) -> Column:
    """Explode ``[start_col, end_col)`` into daily rows; a null end yields only the start date."""
    return explode(sequence(start_col, coalesce(date_sub(end_col, 1), start_col)))


def with_rate_period(
    df: DataFrame, date_col: str, rate_changes: DataFrame
) -> DataFrame:
    """Add each date's ``policy_rate`` and its ``valid_from``; null before the first rate change."""
    daily_rates = rate_periods(rate_changes).select(
        _explode_days("valid_from", "valid_to").alias("_day"),
        "valid_from",
        col("rate").alias("policy_rate"),
    )
    max_date = rate_changes.agg(F.max("rate_date")).scalar()
    clamped = df.withColumn(
        "_day", when(col(date_col) > max_date, max_date).otherwise(col(date_col))
    )
    return clamped.join(broadcast(daily_rates), "_day", "left").drop("_day")


def with_policy_rate(
    df: DataFrame, date_col: str, rate_changes: DataFrame
) -> DataFrame:
    """Add the ``policy_rate`` in effect on each row's date."""
    return with_rate_period(df, date_col, rate_changes).drop("valid_from")


def with_inflation(
    df: DataFrame, date_col: str, monthly_rates: DataFrame, decimals: int | None = None
) -> DataFrame:
    """Add the interpolated ``inflation`` for each row's date; null outside the series."""
    window = Window.orderBy("month_start")
    days = monthly_rates.withColumns(
        {
            "next_start": lead("month_start").over(window),
            "next": lead("rate").over(window),
        }
    ).withColumn("_day", _explode_days("month_start", "next_start"))
    elapsed = datediff("_day", "month_start")
    delta = (
        (col("next") - col("rate")) * elapsed / datediff("next_start", "month_start")
    )
    rate = when(elapsed == 0, col("rate")).otherwise(col("rate") + delta)
    if decimals is not None:
        rate = F.round(rate, decimals)
    daily_rates = days.select("_day", rate.alias("inflation"))
    return df.join(broadcast(daily_rates), col(date_col) == col("_day"), "left").drop(
        "_day"
    )


def summarize_sales_by_rate_period(
    sales: DataFrame, rate_changes: DataFrame
) -> DataFrame:
    """Return the sale count and mean price for every rate period."""
    period_sales = with_rate_period(
        sales.select("date_of_transfer", "price"), "date_of_transfer", rate_changes
    )
    stats = period_sales.groupBy("valid_from").agg(
        count("*").alias("sale_count"), avg("price").alias("avg_price")
    )
    return (
        rate_periods(rate_changes)
        .join(stats, "valid_from", "left")
        .fillna({"sale_count": 0})
    )


def monthly_counts(sales: DataFrame) -> DataFrame:
    """Return ``month_start`` and ``sale_count`` for every month with sales."""
    month = month_start("date_of_transfer").alias("month_start")
    return sales.groupBy(month).agg(count("*").alias("sale_count"))


def lag_correlations(
    sales: DataFrame, rate_changes: DataFrame, inflation: DataFrame, max_lag: int = 12
) -> DataFrame:
    """Correlate monthly sale counts with each indicator lagged by 0 to ``max_lag`` months."""
    lagged = (
        monthly_counts(sales)
        .withColumn("lag_months", explode(sequence(lit(0), lit(max_lag))))
        .withColumn("month_start", add_months("month_start", -col("lag_months")))
        .join(inflation.withColumnRenamed("rate", "inflation"), "month_start", "left")
    )
    pairs = with_policy_rate(lagged, "month_start", rate_changes).unpivot(
        ["lag_months", "sale_count"], list(INDICATORS), "indicator", "value"
    )
    # Null placeholder rows keep (indicator, lag) combinations with no observations in the result.
    placeholders = literal_table(
        sales.sparkSession,
        ((indicator, lag) for indicator in INDICATORS for lag in range(max_lag + 1)),
        "indicator string, lag_months int",
    )
    return (
        pairs.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("indicator", "lag_months")
        .agg(
            count("value").alias("month_count"),
            pearson(col("sale_count"), col("value")).alias("correlation"),
        )
    )
