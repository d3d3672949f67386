"""DuckDB SQL for the market reports."""

from deedworks.plans.loading_sql import SALES, SALES_WITH_REGION

_EXTRACT = (
    f"SELECT transaction_id, price, date_of_transfer, town_city, district FROM {SALES}"
)

NEW_BUILD_FLAT_SALES = f"{_EXTRACT} WHERE old_new = 'Y' AND property_type = 'F'"

CAPITAL_SALES = f"""
{_EXTRACT} WHERE town_city = 'LONDON' AND district NOT IN
    ('CITY OF BRISTOL', 'EPPING FOREST', 'MALVERN HILLS', 'RHONDDA CYNON TAFF', 'THURROCK')
"""

REPORT_YEAR_SALES = f"{_EXTRACT} WHERE year(date_of_transfer) = 2023"

RECENT_SALES = f"{_EXTRACT} WHERE year(date_of_transfer) >= 2020"

TOWN_SALES = """
SELECT town_city, count(*) AS sale_count, avg(price) AS avg_price FROM price_paid GROUP BY ALL
"""

REGION_SALES = (
    f"SELECT region, count(*) AS sale_count FROM {SALES_WITH_REGION} GROUP BY ALL"
)

PRICE_SUMMARY = """
    count(*) AS sale_count, avg(price) AS avg_price, quantile_disc(price, 0.25) AS lower_quartile,
    quantile_disc(price, 0.5) AS median_price, quantile_disc(price, 0.75) AS upper_quartile
"""

YEARLY_QUARTILES = f"""
SELECT year(date_of_transfer)::INT AS year, property_type, {PRICE_SUMMARY}
FROM price_paid GROUP BY ALL
"""

DISTRICT_SALES = f"""
SELECT district, count(*) AS sale_count, avg(price) AS avg_price
FROM ({CAPITAL_SALES}) WHERE year(date_of_transfer) = 2023 GROUP BY ALL
"""

NEW_BUILDS_BY_REGION = f"""
SELECT region, count(*) AS sale_count FROM {SALES_WITH_REGION}
WHERE old_new = 'Y' AND property_type = 'F' AND year(date_of_transfer) >= 2020 GROUP BY ALL
"""

DISTRICT_YEAR_SALES = """
WITH years AS (
    SELECT town_city, district, year(date_of_transfer)::INT AS year,
           count(*) AS sale_count, avg(price) AS avg_price
    FROM price_paid GROUP BY ALL
)
SELECT a.*, a.sale_count / b.sale_count AS count_ratio,
       a.avg_price / nullif(b.avg_price, 0) AS price_ratio
FROM years a LEFT JOIN years b
  ON a.town_city IS NOT DISTINCT FROM b.town_city AND a.district IS NOT DISTINCT FROM b.district
 AND a.year = b.year + 1
"""

REGIONAL_MARKET_MIX = f"""
SELECT region, year, property_type, count(*) AS sale_count,
       count(*) FILTER (old_new = 'Y') AS new_build_count,
       count(*) / sum(count(*)) OVER (PARTITION BY region, year) AS type_share,
       median(price::DOUBLE) FILTER (old_new = 'Y') AS new_median,
       median(price::DOUBLE) FILTER (old_new <> 'Y') AS old_median
FROM (SELECT *, year(date_of_transfer)::INT AS year FROM {SALES_WITH_REGION})
GROUP BY region, year, property_type
"""

TOWN_PRICE_RANKS = """
SELECT transaction_id, town_city, price,
       rank() OVER (PARTITION BY town_city ORDER BY price DESC) AS price_rank,
       cume_dist() OVER (PARTITION BY town_city ORDER BY price) AS share_at_or_below
FROM price_paid WHERE town_city IS NOT NULL
"""
