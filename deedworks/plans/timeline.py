"""Time series reports relating sales to year-end seasonality, interest rates, inflation and events.

Pass a precomputed ``weekly_sales`` result as ``series``, where supported, to avoid rereading sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from deedworks.analysis import economy, weekly
from deedworks.plans.market import recent_sales
from deedworks.plans.scope import DEFAULT_SCOPE, Scope
from deedworks.sources.inputs import Folders, Inputs
from deedworks.sources.scratch import literal_table

WEEKLY_COUNT_COLUMNS = ("week_start", "sale_count")


def _recent_weeks(
    spark: SparkSession,
    data_dir: Folders,
    scope: Scope,
    series: DataFrame | None = None,
) -> DataFrame:
    """Return ``series`` if provided, otherwise aggregate recent sales by week.

    Sales are filtered before aggregation, so the first week may be partial.
    """
    return (
        weekly.weekly_series(recent_sales(spark, data_dir, scope))
        if series is None
        else series
    )


def weekly_sales(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return weekly counts, mean prices and price quartiles since ``scope.since``, sorted by week."""
    weeks = weekly.weekly_series(
        recent_sales(spark, data_dir, scope), with_quartiles=True
    )
    return weeks.orderBy("week_start")


def weekly_preview(
    spark: SparkSession,
    data_dir: Folders,
    weeks: int = 10,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return the first ``weeks`` rows of ``weekly_sales``."""
    return weekly_sales(spark, data_dir, scope).limit(weeks)


def year_end_weeks(
    spark: SparkSession,
    data_dir: Folders,
    series: DataFrame | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return the last three weeks of each complete year since ``scope.since``."""
    weeks = _recent_weeks(spark, data_dir, scope, series)
    last_weeks = weekly.last_weeks(weeks, 3, scope.unfinished_years)
    return last_weeks.select(
        "year", "weeks_before_last", *WEEKLY_COUNT_COLUMNS, "avg_price"
    )


def holiday_fortnights(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the last two weeks of each complete year in the register."""
    weeks = weekly.weekly_series(Inputs(spark, data_dir).sales())
    return weekly.last_weeks(weeks, 2, scope.unfinished_years).select(
        "year", *WEEKLY_COUNT_COLUMNS
    )


def pre_holiday_weeks(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the third-to-last week of each complete year, when sales peak before the holidays."""
    weeks = weekly.weekly_series(Inputs(spark, data_dir).sales())
    ranked_weeks = weekly.with_year_end_position(weeks, scope.unfinished_years)
    return ranked_weeks.filter(col("weeks_before_last") == 2).select(
        "year", *WEEKLY_COUNT_COLUMNS, "avg_price"
    )


def ordinary_weeks(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the weeks since ``scope.since``, excluding year-end weeks, as a comparison baseline."""
    year_ends = year_end_weeks(spark, data_dir, scope=scope).select("week_start")
    return (
        _recent_weeks(spark, data_dir, scope).select("week_start").subtract(year_ends)
    )


def tax_deadline_weeks(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the sale count and mean price for each tax holiday deadline week."""
    weeks = _recent_weeks(spark, data_dir, scope).select(
        *WEEKLY_COUNT_COLUMNS, "avg_price"
    )
    return weeks.filter(col("week_start").isin(list(scope.tax_deadline_weeks)))


def weekly_markers(
    spark: SparkSession,
    data_dir: Folders,
    series: DataFrame | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return weekly counts with flags for holiday troughs, pre-holiday peaks and tax deadlines."""
    weeks = _recent_weeks(spark, data_dir, scope, series).select(
        *WEEKLY_COUNT_COLUMNS, "year"
    )
    return weekly.with_markers(
        weeks, scope.tax_deadline_weeks, scope.unfinished_years
    ).drop("year")


def weekly_macro_context(
    spark: SparkSession,
    data_dir: Folders,
    series: DataFrame | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return weekly counts since ``scope.since`` with each Monday's interest and inflation rates."""
    inputs = Inputs(spark, data_dir)
    weeks = _recent_weeks(spark, data_dir, scope, series).select(*WEEKLY_COUNT_COLUMNS)
    weeks = economy.with_policy_rate(weeks, "week_start", inputs.rate_changes())
    return economy.with_inflation(weeks, "week_start", inputs.inflation())


def sale_policy_rates(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the interest rate in effect on each sale's transfer date."""
    inputs = Inputs(spark, data_dir)
    sales = inputs.sales().select("transaction_id", "date_of_transfer")
    return economy.with_policy_rate(sales, "date_of_transfer", inputs.rate_changes())


def sale_inflation(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the inflation rate on each sale's transfer date, interpolated between months."""
    inputs = Inputs(spark, data_dir)
    sales = inputs.sales().select("transaction_id", "date_of_transfer")
    return economy.with_inflation(sales, "date_of_transfer", inputs.inflation())


def weekly_rate_age(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return weekly counts with the date of the latest rate change and the days elapsed since."""
    inputs = Inputs(spark, data_dir)
    weeks = weekly.weekly_series(inputs.sales()).select(*WEEKLY_COUNT_COLUMNS)
    return economy.with_rate_period(weeks, "week_start", inputs.rate_changes()).select(
        *WEEKLY_COUNT_COLUMNS,
        col("valid_from").alias("rate_date"),
        datediff("week_start", "valid_from").alias("days_since_change"),
    )


def monthly_inflation_context(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Join monthly sale counts to the published monthly inflation rates."""
    inputs = Inputs(spark, data_dir)
    inflation = inputs.inflation().withColumnRenamed("rate", "inflation")
    return economy.monthly_counts(inputs.sales()).join(inflation, "month_start", "left")


def rates_to_last_sale(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Extend the rate series to the latest sale date so that both series end on the same date."""
    inputs = Inputs(spark, data_dir)
    (last_sale_date,) = inputs.sales().agg(F.max("date_of_transfer")).first()
    return economy.add_closing_rate(
        inputs.rate_changes(), lit(last_sale_date).cast("date")
    )


def weeks_with_events(
    spark: SparkSession,
    data_dir: Folders,
    series: DataFrame | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Join weekly counts since ``scope.since`` to the calendar events that overlap each week."""
    weeks = _recent_weeks(spark, data_dir, scope, series)
    joined = weekly.with_events(weeks, Inputs(spark, data_dir).events())
    return joined.select("week_start", "label", "start_date", "end_date", "sale_count")


def event_calendar(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each calendar event with the number of sales in its date range."""
    inputs = Inputs(spark, data_dir)
    impact = weekly.event_impact(inputs.sales(), inputs.events())
    return impact.select("label", "start_date", "end_date", "sales_during")


def event_impact(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare the daily sales rate during each event with the four weeks before and after it."""
    inputs = Inputs(spark, data_dir)
    return weekly.event_impact(inputs.sales(), inputs.events()).drop(
        "start_date", "end_date"
    )


def period_trends(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Fit a linear trend to the weekly counts for each phase in ``scope.market_phases``."""
    phases = literal_table(
        spark, scope.market_phases, "period string, start_date date, end_date date"
    )
    return weekly.period_trends(_recent_weeks(spark, data_dir, scope), phases)


def year_end_effect(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Measure the pre-holiday peak and the holiday trough for each complete year."""
    weeks = weekly.weekly_series(Inputs(spark, data_dir).sales())
    return weekly.year_end_effect(weeks, scope.unfinished_years)


def weekly_spikes(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Detect spikes and troughs by comparing neighbouring weeks rather than using hard-coded dates."""
    return weekly.detect_spikes(weekly.weekly_series(Inputs(spark, data_dir).sales()))


def rate_period_sales(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the sale count and mean price for each interest rate period."""
    inputs = Inputs(spark, data_dir)
    return economy.summarize_sales_by_rate_period(inputs.sales(), inputs.rate_changes())


def macro_lag_correlation(
    spark: SparkSession, data_dir: Folders, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Correlate recent monthly sale counts with interest and inflation rates lagged 0-12 months."""
    inputs = Inputs(spark, data_dir)
    sales = recent_sales(spark, data_dir, scope)
    return economy.lag_correlations(sales, inputs.rate_changes(), inputs.inflation())
