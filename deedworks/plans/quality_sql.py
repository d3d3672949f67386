"""DuckDB SQL queries for the data quality reports."""

from deedworks.plans.loading_sql import SALES
from deedworks.sources.schemas import SALES_COLUMNS

_REVIEW_COLUMNS = (
    "transaction_id, price, date_of_transfer, property_type, street, postcode"
)

SALES_WITHOUT_POSTCODE = f"SELECT * FROM {SALES} WHERE postcode IS NULL"

MISSING_POSTCODE_COUNT = (
    "SELECT count(*) AS missing_total FROM price_paid WHERE postcode IS NULL"
)

LATEST_SALES = f"""
SELECT {_REVIEW_COLUMNS} FROM {SALES} ORDER BY date_of_transfer DESC, transaction_id LIMIT 5
"""

MISSING_POSTCODE_AUDIT = f"""
SELECT *, count(*) OVER () AS missing_total FROM {SALES} WHERE postcode IS NULL
ORDER BY date_of_transfer DESC, transaction_id LIMIT 5
"""

PRICE_RANGE = "SELECT min(price) AS min_price, max(price) AS max_price FROM price_paid"

DEAREST_SALES = (
    f"SELECT {_REVIEW_COLUMNS} FROM {SALES} QUALIFY price = max(price) OVER ()"
)

DEAREST_SALE_PEERS = f"""
SELECT {_REVIEW_COLUMNS} FROM {SALES} WHERE postcode IN (SELECT postcode FROM ({DEAREST_SALES}))
"""

EXTREME_PRICE_AUDIT = f"""
SELECT *, price = max(price) OVER () AS is_max,
       (SELECT min(price) FROM price_paid) AS min_price, max(price) OVER () AS max_price
FROM (({DEAREST_SALES}) UNION ({DEAREST_SALE_PEERS}))
"""

RECORD_FIELDS = f"""
SELECT transaction_id,
       unnest(['transaction_id', 'price', 'date_of_transfer', 'postcode']) AS field,
       unnest([transaction_id, price::VARCHAR, date_of_transfer::VARCHAR, postcode]) AS value
FROM ({DEAREST_SALES})
"""

VALIDATE_POSTCODES = """
WITH squeezed AS (
    SELECT *, '[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}' AS form,
           upper(regexp_replace(postcode, '[^A-Za-z0-9]', '', 'g')) AS letters,
           letters[:-4] || ' ' || letters[-3:] AS tidy
    FROM price_paid
)
SELECT transaction_id, postcode,
       CASE WHEN coalesce(replace(postcode, ' ', ''), '') = '' THEN 'missing'
            WHEN regexp_full_match(postcode, form) THEN 'valid' ELSE 'malformed' END AS status,
       CASE WHEN regexp_full_match(tidy, form) THEN tidy END AS tidy_postcode
FROM squeezed
"""

JOIN_MATCH_RATE = " UNION ALL ".join(f"""
    SELECT '{key}' AS key_column, count(*) AS sale_count,
           count(*) FILTER (postcode IN (SELECT {key} FROM postcode_directory)) AS matched,
           count(*) FILTER (NOT coalesce(postcode IN (SELECT {key} FROM postcode_directory), false))
               AS unmatched,
           count(*) - count(postcode) AS null_postcodes,
           avg(coalesce(postcode IN (SELECT {key} FROM postcode_directory), false)::INT)
               AS match_rate
    FROM price_paid
    """ for key in ("pcds", "pcd"))

UNLISTED_DISTRICTS = f"""
SELECT district, count(*) AS sale_count,
       min(date_of_transfer) AS first_sale, max(date_of_transfer) AS last_sale
FROM {SALES} ANTI JOIN boroughs
  ON translate(district, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
   = translate(borough, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE town_city = 'LONDON' GROUP BY district
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER (replace({name}::VARCHAR, ' ', '') = '') AS blank_count,
           count(DISTINCT {name}) AS distinct_count,
           max(length({name}::VARCHAR)) FILTER (typeof({name}) = 'VARCHAR')::INT AS max_length
    FROM price_paid
    """ for name in SALES_COLUMNS)

DUPLICATE_SALES_AUDIT = f"""
SELECT transaction_id, min(transaction_id) OVER same AS first_id,
       count(*) OVER same AS group_size, transaction_id <> first_id AS is_extra
FROM {SALES}
WINDOW same AS (PARTITION BY price, date_of_transfer, postcode, paon, saon, street, town_city)
QUALIFY group_size > 1
"""

POSTCODE_PRICE_OUTLIERS = """
SELECT *, price / median_price AS price_ratio,
       CASE WHEN price > median_price THEN 'high' ELSE 'low' END AS direction
FROM (
    SELECT transaction_id, postcode, price, count(*) OVER (PARTITION BY postcode) AS peer_count,
           median(price::DOUBLE) OVER (PARTITION BY postcode) AS median_price
    FROM price_paid WHERE price > 0 AND replace(postcode, ' ', '') <> ''
)
WHERE peer_count >= 5 AND (price >= 10 * median_price OR 10 * price <= median_price)
"""

RESALE_PRICE_JUMPS = f"""
SELECT transaction_id, lag(transaction_id) OVER home AS previous_id,
       (date_of_transfer - lag(date_of_transfer) OVER home)::INT AS days_between,
       price / lag(price) OVER home AS price_ratio,
       price >= 10 * lag(price) OVER home OR lag(price) OVER home >= 10 * price AS is_suspect
FROM {SALES} WHERE price > 0 AND postcode IS NOT NULL AND paon IS NOT NULL
WINDOW home AS (PARTITION BY postcode, paon, saon, street ORDER BY date_of_transfer, transaction_id)
QUALIFY previous_id IS NOT NULL
"""

RECOVER_MISSING_POSTCODES = """
WITH donors AS (
    SELECT DISTINCT paon, street, town_city, pcds
    FROM price_paid JOIN postcode_directory ON postcode = pcds
)
SELECT transaction_id, count(pcds) AS candidate_count,
       CASE WHEN count(pcds) = 1 THEN min(pcds) END AS proposed_postcode
FROM price_paid LEFT JOIN donors USING (paon, street, town_city)
WHERE postcode IS NULL GROUP BY transaction_id
"""

SALE_CORRECTIONS = f"""
SELECT transaction_id, coalesce(tidy_postcode, proposed_postcode) AS best_postcode,
       CASE WHEN status = 'valid' THEN 'as_written' WHEN tidy_postcode IS NOT NULL THEN 'tidied'
            WHEN proposed_postcode IS NOT NULL THEN 'recovered' END AS postcode_source,
       CASE WHEN is_extra THEN 'repeat' WHEN direction IS NOT NULL THEN 'price_outlier' END
           AS exclusion
FROM ({VALIDATE_POSTCODES})
LEFT JOIN ({RECOVER_MISSING_POSTCODES}) USING (transaction_id)
LEFT JOIN ({DUPLICATE_SALES_AUDIT}) USING (transaction_id)
LEFT JOIN ({POSTCODE_PRICE_OUTLIERS}) USING (transaction_id)
"""

RECONCILE_DISTRICTS = """
WITH coded AS (
    SELECT transaction_id, district, laua AS district_code
    FROM price_paid JOIN postcode_directory ON postcode = pcds WHERE laua IS NOT NULL
), shares AS (
    SELECT district_code, district AS expected_district,
           count(*) / sum(count(*)) OVER (PARTITION BY district_code) AS support
    FROM coded WHERE district IS NOT NULL GROUP BY district_code, district
)
SELECT transaction_id, district, district_code, expected_district, support
FROM coded JOIN shares USING (district_code)
WHERE support > 0.5 AND district IS DISTINCT FROM expected_district
"""
