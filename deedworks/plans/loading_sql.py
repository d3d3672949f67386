"""DuckDB reference SQL for the loading reports, plus fragments shared with other reports."""

SALES = (
    "(SELECT * REPLACE (date_of_transfer::DATE AS date_of_transfer) FROM price_paid)"
)

SALES_WITH_REGION = f"""(
    SELECT s.*, rgn20nm AS region
    FROM {SALES} s
    LEFT JOIN postcode_directory ON postcode = pcds
    LEFT JOIN region_names ON rgn = rgn20cd
)"""

RATE_CHANGES = """(
    SELECT try_strptime(date_changed, '%d %b %y')::DATE AS rate_date, rate
    FROM policy_rates WHERE rate_date IS NOT NULL
)"""

RATE_PERIODS = f"""(
    SELECT rate_date AS valid_from, lead(rate_date) OVER (ORDER BY rate_date) AS valid_to, rate
    FROM {RATE_CHANGES}
)"""

INFLATION = """(
    SELECT try_strptime(month_text, '%Y %b')::DATE AS month_start, rate
    FROM inflation_rates WHERE month_start IS NOT NULL
)"""


def with_indicators(table: str, date_col: str) -> str:
    """Build SQL that adds the policy rate, its effective date and inflation as of ``date_col``."""
    return f"""(
        SELECT t.*, r.rate_date, r.rate AS policy_rate,
               CASE WHEN a.month_start = b.month_start THEN a.rate
                    ELSE a.rate + (b.rate - a.rate) * ({date_col} - a.month_start)
                                  / (b.month_start - a.month_start) END AS inflation
        FROM {table} t
        ASOF LEFT JOIN {RATE_CHANGES} r ON {date_col} >= r.rate_date
        ASOF LEFT JOIN {INFLATION} a ON {date_col} >= a.month_start
        ASOF LEFT JOIN {INFLATION} b ON {date_col} <= b.month_start
    )"""


VALIDATED_LINES = r"""(
    WITH split AS (
        SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
        FROM price_paid_lines
    ), unquoted AS (
        SELECT *, [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
                   FOR x IN raw] AS f
        FROM split
    )
    SELECT *, CASE
        WHEN len(raw) <> 16 OR array_to_string(raw, ',') <> line_text THEN 'field_count'
        WHEN f[1] IS NULL THEN 'missing_id'
        WHEN NOT regexp_full_match(coalesce(f[2], ''), '[0-9]{1,18}') THEN 'bad_price'
        WHEN NOT regexp_full_match(coalesce(f[3], ''), '\d{4}-\d\d-\d\d \d\d:\d\d')
             OR try_strptime(f[3], '%Y-%m-%d %H:%M') IS NULL THEN 'bad_date' END AS reason
    FROM unquoted
)"""

REJECTED_LINES = f"""
SELECT line_id, file_name, line_text, reason FROM {VALIDATED_LINES} WHERE reason IS NOT NULL
"""

POSTCODE_REGION_LOOKUP = """
SELECT rgn AS region_code, pcds AS postcode, rgn20nm AS region
FROM postcode_directory LEFT JOIN region_names ON rgn = rgn20cd
"""

REGION_SIZES = """
SELECT rgn20cd AS region_code, rgn20nm AS region, count(pcds) AS postcode_count
FROM region_names LEFT JOIN postcode_directory ON rgn = rgn20cd GROUP BY ALL
"""


def rates_with_closing_row(closing_date: str) -> str:
    """Build SQL that selects all rate changes plus a closing row at ``closing_date``."""
    return f"""
    SELECT rate_date, rate, false AS is_closing FROM {RATE_CHANGES}
    UNION ALL
    SELECT {closing_date}, rate, true FROM {RATE_PERIODS}
    WHERE valid_from < {closing_date} AND (valid_to IS NULL OR valid_to > {closing_date})
    """


RECENT_POLICY_RATES = f"""
SELECT * FROM ({rates_with_closing_row("DATE '2024-07-01'")}) WHERE rate_date >= '2020-01-01'
"""

RECENT_INFLATION = f"SELECT * FROM {INFLATION} WHERE month_start >= '2020-01-01'"

GRID_TILES = """
WITH corners AS (
    SELECT tile_name, wkt, unnest(regexp_extract_all(wkt, '[-0-9.]+ [-0-9.]+')) AS corner
    FROM grid_squares
), points AS (
    SELECT *, round(split_part(corner, ' ', 1)::DOUBLE)::INT AS x,
              round(split_part(corner, ' ', 2)::DOUBLE)::INT AS y
    FROM corners
)
SELECT tile_name, floor(min(x) / 10000)::INT AS ix, floor(min(y) / 10000)::INT AS iy,
       min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax, wkt
FROM points GROUP BY tile_name, wkt
"""

SALE_FACTS = f"SELECT transaction_id, price, date_of_transfer, postcode, property_type FROM {SALES}"

SALES_BY_DATE = f"{SALE_FACTS} ORDER BY date_of_transfer, transaction_id"

SALE_DAYS = f"SELECT transaction_id, date_of_transfer FROM {SALES}"

SALE_DATE_PARTS = f"""
SELECT *, year(date_of_transfer)::INT AS year, month(date_of_transfer)::INT AS month,
       day(date_of_transfer)::INT AS day
FROM ({SALE_DAYS})
"""

SALE_WEEKS = f"""
SELECT *, date_trunc('week', date_of_transfer)::DATE AS week_start FROM ({SALE_DAYS})
"""

POSTCODE_POINTS = """
SELECT pcds AS postcode, rgn AS region_code, oseast1m AS easting, osnrth1m AS northing
FROM postcode_directory
"""

SALE_REGIONS = f"SELECT transaction_id, postcode, region FROM {SALES_WITH_REGION}"

GEOCODE_SALES = f"""
SELECT transaction_id, date_of_transfer, oseast1m AS easting, osnrth1m AS northing, price,
       oseast1m IS NOT NULL AND osnrth1m IS NOT NULL AS has_point
FROM {SALES} LEFT JOIN postcode_directory ON postcode = pcds
"""

SALE_POINTS = f"""
SELECT transaction_id, 'POINT (' || easting || ' ' || northing || ')' AS wkt FROM ({GEOCODE_SALES})
"""

ENRICHED_SALES = f"""
SELECT transaction_id, price, date_of_transfer,
       date_trunc('week', date_of_transfer)::DATE AS week_start,
       region, policy_rate, round(inflation, 6) AS inflation
FROM {with_indicators(SALES_WITH_REGION, "date_of_transfer")}
"""
