"""Weekly sales time series and derived analyses: year-end effects, spikes, trends and events.

Weeks start on Monday and belong to that Monday's calendar year. The size of the series and its
derived tables is bounded by the date range, regardless of the number of sales.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lit,
    median,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    sequence,
    try_divide,
    when,
    year,
)

from deedworks.analysis.market import count_and_mean, price_summary
from deedworks.functions.dates import date_parts, week_starts_between, week_start
from deedworks.operators.correlation import has_variation
from deedworks.sources.scratch import materialize_if_large


def sale_week() -> Column:
    """Truncate the transfer date to its ``week_start``."""
    return week_start("date_of_transfer").alias("week_start")


def weekly_series(sales: DataFrame, with_quartiles: bool = False) -> DataFrame:
    """Compute count and mean price for each week with sales, adding ``week_start`` date parts."""
    agg_func = price_summary if with_quartiles else count_and_mean
    weeks = agg_func(sales.select("price", sale_week()), "week_start")
    return weeks.withColumns(date_parts("week_start"))


def with_year_end_position(
    weeks: DataFrame, unfinished_years: Sequence[int] = ()
) -> DataFrame:
    """Add ``weeks_before_last``, a 0-based reverse index of weeks present in each complete year."""
    position = (
        row_number().over(Window.partitionBy("year").orderBy(desc("week_start"))) - 1
    )
    is_complete_year = ~col("year").isin(list(unfinished_years))
    return weeks.withColumn("weeks_before_last", when(is_complete_year, position))


def last_weeks(
    weeks: DataFrame, count: int, unfinished_years: Sequence[int] = ()
) -> DataFrame:
    """Return the last ``count`` weeks of each complete year."""
    return with_year_end_position(weeks, unfinished_years).filter(
        col("weeks_before_last") < count
    )


def with_markers(
    weeks: DataFrame, spike_weeks: Sequence[date], unfinished_years: Sequence[int] = ()
) -> DataFrame:
    """Flag the last and third-to-last weeks of each complete year, and the given spike weeks."""
    position = col("weeks_before_last")
    return with_year_end_position(weeks, unfinished_years).select(
        *weeks.columns,
        position.eqNullSafe(0).alias("is_last_week"),
        position.eqNullSafe(2).alias("is_last_but_two"),
        col("week_start").isin(list(spike_weeks)).alias("is_spike"),
    )


def year_end_effect(
    weeks: DataFrame, unfinished_years: Sequence[int] = ()
) -> DataFrame:
    """Compare sales in each complete year's last and third-to-last weeks to its weekly average."""

    def sale_count_at(position: int) -> Column:
        return F.max(when(col("weeks_before_last") == position, col("sale_count")))

    yearly_stats = (
        with_year_end_position(weeks, unfinished_years)
        .groupBy("year")
        .agg(
            F.count("*").alias("week_count"),
            avg("sale_count").alias("avg_weekly_sales"),
            sale_count_at(0).alias("last_week_sales"),
            sale_count_at(2).alias("last_but_two_sales"),
            (sale_count_at(0) / avg("sale_count")).alias("trough_ratio"),
            (sale_count_at(2) / avg("sale_count")).alias("rush_ratio"),
        )
    )
    return yearly_stats.filter(col("last_but_two_sales").isNotNull())


def detect_spikes(
    weeks: DataFrame,
    radius: int = 6,
    spike_ratio: float = 1.5,
    trough_ratio: float = 0.5,
) -> DataFrame:
    """Classify each week, including weeks with no sales, as a spike, trough or normal.

    The baseline is the median sale count of the ``radius`` weeks on either side.
    """
    weeks = materialize_if_large(weeks.select("week_start", "sale_count"))
    bounds = weeks.agg(
        F.min("week_start").alias("first"), F.max("week_start").alias("last")
    )
    date_spine = bounds.select(
        explode(week_starts_between("first", "last")).alias("week_start")
    )
    filled = date_spine.join(weeks, "week_start", "left").fillna(0)

    # Build the rolling window by replicating each week's count to itself and its neighbours.
    exploded = filled.withColumn("offset", explode(sequence(lit(-radius), lit(radius))))
    is_current_week = col("offset") == 0
    count = col("sale_count")
    baseline = col("baseline")
    target_week = date_add("week_start", col("offset") * 7).alias("week_start")
    with_baseline = exploded.groupBy(target_week).agg(
        F.max(when(is_current_week, count)).alias("sale_count"),
        median(when(~is_current_week, count)).alias("baseline"),
    )
    kind = (
        when((baseline > 0) & (count >= spike_ratio * baseline), "spike")
        .when((baseline > 0) & (count <= trough_ratio * baseline), "trough")
        .otherwise("normal")
    )
    return with_baseline.filter(count.isNotNull()).withColumn("kind", kind)


def period_trends(weeks: DataFrame, periods: DataFrame) -> DataFrame:
    """Fit a least-squares trend per ``period`` of weekly sales against weeks since its start.

    A period includes the weeks whose Monday falls between ``start_date`` and ``end_date``.
    """
    period_weeks = periods.withColumn(
        "monday", explode(week_starts_between("start_date", "end_date"))
    )
    in_period = (col("week_start") == col("monday")) & (
        col("monday") >= col("start_date")
    )
    x = datediff("week_start", "start_date") / 7
    y = col("sale_count")
    return (
        period_weeks.join(weeks, in_period, "left")
        .groupBy("period")
        .agg(
            F.count(y).alias("week_count"),
            regr_slope(y, x).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
            when(has_variation(y), regr_r2(y, x)).alias("r_squared"),
        )
    )


def event_last_day() -> Column:
    """Return an event's ``end_date``, falling back to ``start_date`` for single-day events."""
    return coalesce("end_date", "start_date")


def with_events(weeks: DataFrame, events: DataFrame) -> DataFrame:
    """Left-join weeks to overlapping events; weeks without an event get null event columns."""
    event_weeks = events.withColumn(
        "week_start", explode(week_starts_between("start_date", event_last_day()))
    )
    return weeks.join(event_weeks, "week_start", "left")


def event_impact(
    sales: DataFrame, events: DataFrame, margin_days: int = 28
) -> DataFrame:
    """Count sales before, during and after each event, and compare the daily sales rates."""
    sale_date = col("date_of_transfer")
    start_date = col("start_date")
    end_date = event_last_day()
    window_start = date_sub(start_date, margin_days)
    window_end = date_add(end_date, margin_days)
    daily_counts = sales.groupBy(sale_date).count().withColumn("year", year(sale_date))
    event_years = events.withColumn(
        "year", explode(sequence(year(window_start), year(window_end)))
    )

    def count_sales_between(start: Column, end: Column) -> Column:
        return F.sum(when(sale_date.between(start, end), col("count")).otherwise(0))

    event_days = datediff(end_date, start_date) + 1
    sales_before = count_sales_between(window_start, date_sub(start_date, 1))
    sales_during = count_sales_between(start_date, end_date)
    sales_after = count_sales_between(date_add(end_date, 1), window_end)
    return (
        event_years.join(daily_counts, "year", "left")
        .groupBy(*events.columns)
        .agg(
            event_days.alias("event_days"),
            sales_before.alias("sales_before"),
            sales_during.alias("sales_during"),
            sales_after.alias("sales_after"),
            try_divide(sales_during / event_days, sales_before / margin_days).alias(
                "during_ratio"
            ),
            try_divide(sales_after, sales_before).alias("after_ratio"),
        )
    )
