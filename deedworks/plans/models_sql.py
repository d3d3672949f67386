"""DuckDB SQL for the modelling reports, except the regressions, which SQL cannot express."""

from deedworks.analysis.certificates import CATEGORICAL_FIELDS, NUMERIC_FIELDS
from deedworks.plans.linkage_sql import SALES_WITH_CERTIFICATE

_PRICED_SALES_CTE = f"WITH taken AS MATERIALIZED (SELECT * FROM {SALES_WITH_CERTIFICATE} WHERE price > 0)"

MODEL_PREDICTORS = """
SELECT transaction_id, (year(date_of_transfer) - 1995)::INT AS year,
       nullif(regexp_extract(postcode, '^([A-Z][A-Z]?)[0-9]', 1), '') AS area, property_type
FROM price_paid
"""

PRICE_PER_SQUARE_METRE = f"""
SELECT year(date_of_transfer)::INT AS year, current_energy_rating, count(*) AS sale_count,
       median(price / total_floor_area) AS median_price_per_m2
FROM {SALES_WITH_CERTIFICATE} WHERE isfinite(total_floor_area) AND total_floor_area > 0 GROUP BY ALL
"""

CERTIFICATE_NUMERIC_SCREEN = _PRICED_SALES_CTE + " UNION ALL ".join(f"""
    SELECT '{field}' AS feature, count(*) AS pair_count,
           nullif(corr({field}, ln(price)), 'NaN') AS pearson,
           nullif(corr(field_rank, price_rank), 'NaN') AS spearman
    FROM (
        SELECT {field}, price,
               rank() OVER (ORDER BY {field}) + count(*) OVER (ORDER BY {field}) AS field_rank,
               rank() OVER (ORDER BY price) + count(*) OVER (ORDER BY price) AS price_rank
        FROM taken WHERE isfinite({field}::DOUBLE)
    )
    """ for field in NUMERIC_FIELDS)

CERTIFICATE_CATEGORY_SCREEN = _PRICED_SALES_CTE + " UNION ALL ".join(f"""
    SELECT '{field}' AS feature, count(*) AS pair_count, count(DISTINCT {field}) AS level_count,
           CASE WHEN min(price) < max(price) THEN var_pop(level_mean) / var_pop(ln(price)) END
               AS explained_share
    FROM (
        SELECT {field}, price, avg(ln(price)) OVER (PARTITION BY {field}) AS level_mean
        FROM taken WHERE {field} IS NOT NULL
    )
    """ for field in CATEGORICAL_FIELDS)

COMPARABLE_SALES_VALUATION = """
WITH located AS (
    SELECT transaction_id, price, property_type, date_of_transfer::DATE AS day,
           oseast1m::DOUBLE AS x, osnrth1m::DOUBLE AS y
    FROM price_paid LEFT JOIN postcode_directory ON postcode = pcds
), comparables AS (
    SELECT s.transaction_id, c.price AS paid, (s.x - c.x) ** 2 + (s.y - c.y) ** 2 AS squared
    FROM located s JOIN located c
      ON s.property_type = c.property_type AND c.day BETWEEN s.day - 365 AND s.day - 1
    WHERE c.price > 0 AND squared <= 3000 ** 2
    QUALIFY row_number() OVER (
        PARTITION BY s.transaction_id ORDER BY squared, c.day DESC, c.transaction_id) <= 10
)
SELECT transaction_id, price, count(paid) AS comparable_count, median(paid) AS estimated_price,
       price / median(paid) AS price_ratio
FROM located LEFT JOIN comparables USING (transaction_id) GROUP BY transaction_id, price
"""
