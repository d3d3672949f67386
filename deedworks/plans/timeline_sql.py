"""DuckDB SQL queries for the sales time series reports."""

from deedworks.plans.loading_sql import (
    INFLATION,
    RATE_PERIODS,
    SALES,
    rates_with_closing_row,
    with_indicators,
)
from deedworks.plans.market_sql import PRICE_SUMMARY


def _weeks(first_year: int) -> str:
    return f"""(
        SELECT *, year(week_start)::INT AS year,
               CASE WHEN year <> 2024 THEN
                   (row_number() OVER (PARTITION BY year ORDER BY week_start DESC) - 1)::INT
               END AS weeks_before_last
        FROM (
            SELECT date_trunc('week', date_of_transfer)::DATE AS week_start,
                   count(*) AS sale_count, avg(price) AS avg_price
            FROM price_paid WHERE year(date_of_transfer) >= {first_year} GROUP BY ALL
        )
    )"""


_ALL_WEEKS = _weeks(1)
_RECENT_WEEKS = _weeks(2020)

WEEKLY_SALES = f"""
SELECT date_trunc('week', date_of_transfer)::DATE AS week_start, {PRICE_SUMMARY},
       year(week_start)::INT AS year, month(week_start)::INT AS month, day(week_start)::INT AS day
FROM price_paid WHERE year(date_of_transfer) >= 2020 GROUP BY week_start ORDER BY week_start
"""

WEEKLY_PREVIEW = f"{WEEKLY_SALES} LIMIT 10"

YEAR_END_WEEKS = f"""
SELECT year, weeks_before_last, week_start, sale_count, avg_price
FROM {_RECENT_WEEKS} WHERE weeks_before_last <= 2
"""

HOLIDAY_WEEKS = f"""
SELECT year, week_start, sale_count FROM {_ALL_WEEKS} WHERE weeks_before_last <= 1
"""

PRE_HOLIDAY_WEEKS = f"""
SELECT year, week_start, sale_count, avg_price FROM {_ALL_WEEKS} WHERE weeks_before_last = 2
"""

REGULAR_WEEKS = (
    f"SELECT week_start FROM {_RECENT_WEEKS} WHERE coalesce(weeks_before_last, 3) > 2"
)

TAX_DEADLINE_WEEKS = f"""
SELECT week_start, sale_count, avg_price FROM {_RECENT_WEEKS}
WHERE week_start IN ('2021-06-28', '2021-09-27')
"""

WEEKLY_FLAGS = f"""
SELECT week_start, sale_count, coalesce(weeks_before_last = 0, false) AS is_last_week,
       coalesce(weeks_before_last = 2, false) AS is_last_but_two,
       week_start IN ('2021-06-28', '2021-09-27') AS is_spike
FROM {_RECENT_WEEKS}
"""

WEEKLY_MACRO_CONTEXT = f"""
SELECT week_start, sale_count, policy_rate, inflation
FROM {with_indicators(_RECENT_WEEKS, "week_start")}
"""

SALE_POLICY_RATES = f"""
SELECT transaction_id, date_of_transfer, policy_rate
FROM {with_indicators(SALES, "date_of_transfer")}
"""

SALE_INFLATION = f"""
SELECT transaction_id, date_of_transfer, inflation FROM {with_indicators(SALES, "date_of_transfer")}
"""

WEEKLY_RATE_AGE = f"""
SELECT week_start, sale_count, rate_date, (week_start - rate_date)::INT AS days_since_change
FROM {with_indicators(_ALL_WEEKS, "week_start")}
"""

_MONTHS = """(
    SELECT date_trunc('month', date_of_transfer)::DATE AS month_start, count(*) AS sale_count
    FROM price_paid GROUP BY ALL
)"""

MONTHLY_INFLATION_CONTEXT = f"""
SELECT month_start, sale_count, rate AS inflation
FROM {_MONTHS} LEFT JOIN {INFLATION} USING (month_start)
"""

RATES_TO_LAST_SALE = rates_with_closing_row(
    "(SELECT max(date_of_transfer)::DATE FROM price_paid)"
)

WEEKS_WITH_EVENTS = f"""
SELECT week_start, label, start_date, end_date, sale_count
FROM {_RECENT_WEEKS} LEFT JOIN calendar_events
  ON start_date <= week_start + 6 AND coalesce(end_date, start_date) >= week_start
"""

_EVENT_SALES = f"""(
    SELECT label, start_date, end_date, (last_day - start_date + 1)::INT AS event_days,
           count(*) FILTER (date_of_transfer < start_date) AS sales_before,
           count(*) FILTER (date_of_transfer BETWEEN start_date AND last_day) AS sales_during,
           count(*) FILTER (date_of_transfer > last_day) AS sales_after
    FROM (SELECT *, coalesce(end_date, start_date) AS last_day FROM calendar_events)
    LEFT JOIN {SALES} ON date_of_transfer BETWEEN start_date - 28 AND last_day + 28
    GROUP BY ALL
)"""

EVENT_CALENDAR = f"SELECT label, start_date, end_date, sales_during FROM {_EVENT_SALES}"

EVENT_IMPACT = f"""
SELECT * EXCLUDE (start_date, end_date),
       (sales_during / event_days) / (nullif(sales_before, 0) / 28) AS during_ratio,
       sales_after / nullif(sales_before, 0) AS after_ratio
FROM {_EVENT_SALES}
"""

PERIOD_TRENDS = f"""
WITH periods(period, first_day, last_day) AS (VALUES
    ('slump', DATE '2020-01-01', DATE '2020-05-01'),
    ('recovery', DATE '2020-04-01', DATE '2021-04-08'),
    ('decline', DATE '2021-02-01', DATE '2024-07-01')
), points AS (
    SELECT period, sale_count AS y, (week_start - first_day) / 7 AS x
    FROM periods LEFT JOIN {_RECENT_WEEKS} ON week_start BETWEEN first_day AND last_day
)
SELECT period, count(y) AS week_count,
       CASE WHEN count(y) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(y) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
FROM points GROUP BY period
"""

YEAR_END_EFFECT = f"""
SELECT year, count(*) AS week_count, avg(sale_count) AS avg_weekly_sales,
       max(sale_count) FILTER (weeks_before_last = 0) AS last_week_sales,
       max(sale_count) FILTER (weeks_before_last = 2) AS last_but_two_sales,
       last_week_sales / avg_weekly_sales AS trough_ratio,
       last_but_two_sales / avg_weekly_sales AS rush_ratio
FROM {_ALL_WEEKS} WHERE year <> 2024 GROUP BY year HAVING count(*) >= 3
"""

WEEKLY_SPIKES = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
           AS week_start
    FROM {_ALL_WEEKS}
), filled AS (
    SELECT week_start, coalesce(sale_count, 0) AS sale_count
    FROM calendar LEFT JOIN {_ALL_WEEKS} USING (week_start)
), compared AS (
    SELECT *, median(sale_count::DOUBLE) OVER (
        ORDER BY week_start ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING EXCLUDE CURRENT ROW
    ) AS baseline
    FROM filled
)
SELECT *, CASE WHEN coalesce(baseline, 0) = 0 THEN 'normal'
               WHEN sale_count >= 1.5 * baseline THEN 'spike'
               WHEN sale_count <= 0.5 * baseline THEN 'trough' ELSE 'normal' END AS kind
FROM compared
"""

RATE_PERIOD_SALES = f"""
SELECT valid_from, valid_to, rate, count(price) AS sale_count, avg(price) AS avg_price
FROM {RATE_PERIODS} LEFT JOIN {SALES}
  ON date_of_transfer >= valid_from AND date_of_transfer < coalesce(valid_to, DATE '9999-12-31')
GROUP BY ALL
"""

MACRO_LAG_CORRELATION = f"""
WITH lags AS (
    SELECT indicator, unnest(range(13))::INT AS lag_months
    FROM (VALUES ('policy_rate'), ('inflation')) t(indicator)
), shifted AS (
    SELECT lags.*, sale_count, (month_start - to_months(lag_months))::DATE AS earlier
    FROM lags LEFT JOIN {_MONTHS} ON month_start >= '2020-01-01'
), pairs AS (
    SELECT s.*, CASE WHEN indicator = 'inflation' THEN i.rate ELSE policy_rate END AS value
    FROM {with_indicators("shifted", "earlier")} s LEFT JOIN {INFLATION} i ON month_start = earlier
)
SELECT indicator, lag_months, count(value) AS month_count,
       nullif(corr(sale_count, value), 'NaN') AS correlation
FROM pairs GROUP BY ALL
"""
