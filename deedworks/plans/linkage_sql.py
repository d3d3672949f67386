"""DuckDB reference SQL for the linkage reports, comparing sales and certificates directly."""


def _with_address_key(table: str, address_cols: str) -> str:
    return f"""(
        SELECT *, upper(trim(regexp_replace(concat_ws(' ', {address_cols}), '[^A-Za-z0-9]+', ' ', 'g')))
                      AS address_key,
               [w FOR w IN string_split(address_key, ' ') IF regexp_matches(w, '[0-9]')] AS numbers
        FROM {table}
    )"""


_SALES = _with_address_key("price_paid", "saon, paon, street")
_CERTIFICATES = _with_address_key(
    "(SELECT DISTINCT * FROM energy_certificates)", "address1, address2, address3"
)
_ADDRESS_JOIN_CONDITION = (
    "s.postcode = c.postcode AND s.address_key = c.address_key AND c.address_key <> ''"
)

_SCORED_PAIRS = f"""(
    SELECT transaction_id, certificate_id, uprn,
           greatest(length(s.address_key), length(c.address_key)) AS longer,
           longer - levenshtein(s.address_key, c.address_key) AS kept,
           kept / longer AS score, 100 * kept // longer AS pct
    FROM {_SALES} s JOIN {_CERTIFICATES} c USING (postcode, numbers)
    WHERE s.address_key <> '' AND c.address_key <> ''
)"""

_ANCHORS = f"""(
    SELECT transaction_id, uprn, score AS anchor_score FROM {_SCORED_PAIRS}
    WHERE pct >= 90 AND uprn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY score DESC, uprn DESC) = 1
)"""

SALES_WITH_CERTIFICATE = f"""(
    SELECT transaction_id, price, date_of_transfer, c.*
    FROM {_SALES} s LEFT JOIN {_CERTIFICATES} c
      ON {_ADDRESS_JOIN_CONDITION} AND inspection_date <= date_of_transfer
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY inspection_date DESC, certificate_id DESC) = 1
)"""

ADDRESS_EXACT_JOIN = f"""
SELECT transaction_id, certificate_id, s.address_key
FROM {_SALES} s LEFT JOIN {_CERTIFICATES} c ON {_ADDRESS_JOIN_CONDITION}
"""

ADDRESS_FUZZY_JOIN = f"""
SELECT transaction_id, certificate_id, score
FROM price_paid LEFT JOIN (SELECT * FROM {_SCORED_PAIRS} WHERE pct >= 80) USING (transaction_id)
"""

ASOF_CERTIFICATE = f"""
SELECT transaction_id, certificate_id, inspection_date, current_energy_rating, total_floor_area
FROM {SALES_WITH_CERTIFICATE}
"""

PROPAGATE_PROPERTY_ID = f"""
SELECT transaction_id, certificate_id, uprn, anchor_score
FROM price_paid LEFT JOIN {_ANCHORS} USING (transaction_id) LEFT JOIN {_CERTIFICATES} USING (uprn)
"""

LINK_SALES_TO_CERTIFICATES = f"""
WITH candidates AS (
    SELECT transaction_id, certificate_id, if(pct = 100, 'exact', 'fuzzy') AS link_method
    FROM {_SCORED_PAIRS} WHERE pct >= 80
    UNION ALL
    SELECT transaction_id, certificate_id, 'uprn' FROM {_ANCHORS} JOIN {_CERTIFICATES} USING (uprn)
), chosen AS (
    SELECT transaction_id, certificate_id, inspection_date, link_method
    FROM candidates JOIN price_paid USING (transaction_id)
    JOIN {_CERTIFICATES} USING (certificate_id)
    WHERE inspection_date <= date_of_transfer
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY inspection_date DESC, certificate_id DESC, link_method
    ) = 1
)
SELECT transaction_id, certificate_id, inspection_date, link_method
FROM price_paid LEFT JOIN chosen USING (transaction_id)
"""

LINKAGE_MATCH_RATES = f"""
WITH flags AS (
    SELECT transaction_id, year(date_of_transfer)::INT AS year, s.postcode,
           count(certificate_id) > 0 AS addressed,
           bool_or((c.property_type IN ('Flat', 'Maisonette')) = (s.property_type = 'F')) AS typed,
           bool_or(inspection_date <= date_of_transfer) AS dated
    FROM {_SALES} s LEFT JOIN {_CERTIFICATES} c ON {_ADDRESS_JOIN_CONDITION} GROUP BY ALL
)
SELECT year, count(*) AS sale_count,
       count(*) FILTER (postcode IN (SELECT postcode FROM energy_certificates)) AS postcode_matches,
       count(*) FILTER (addressed) AS address_matches, count(*) FILTER (typed) AS typed_matches,
       count(*) FILTER (dated) AS dated_matches, dated_matches / sale_count AS match_rate
FROM flags GROUP BY year
"""

LINKAGE_THRESHOLD_SWEEP = f"""
WITH per_sale AS (
    SELECT threshold_pct, transaction_id, count(certificate_id) AS pairs,
           count(DISTINCT uprn) AS properties
    FROM range(60, 101, 5) t(threshold_pct) LEFT JOIN {_SCORED_PAIRS} ON pct >= threshold_pct GROUP BY ALL
)
SELECT threshold_pct::INT AS threshold_pct, sum(pairs)::BIGINT AS pair_count,
       count(transaction_id) AS matched_sales, count(*) FILTER (properties > 1) AS ambiguous_sales
FROM per_sale GROUP BY ALL
"""

PROPERTY_CLUSTERS = f"""
WITH RECURSIVE ties AS (
    SELECT certificate_id, uprn, unnest([
        'c' || certificate_id, 'u' || uprn, 'a' || nullif(address_key, '') || '|' || postcode
    ]) AS tie
    FROM {_CERTIFICATES}
), steps AS (
    SELECT DISTINCT a.tie AS here, b.tie AS there FROM ties a JOIN ties b USING (certificate_id)
    WHERE a.tie NOT LIKE 'c%' AND b.tie NOT LIKE 'c%'
), reach(tie, origin) AS (
    SELECT tie, min(certificate_id) FROM ties WHERE tie IS NOT NULL GROUP BY tie
    UNION
    SELECT there, origin FROM reach JOIN steps ON tie = here
)
SELECT certificate_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       count(DISTINCT uprn) OVER (PARTITION BY cluster_id) AS uprn_count
FROM (SELECT certificate_id, uprn, min(origin) AS cluster_id FROM ties JOIN reach USING (tie)
      GROUP BY ALL)
"""
