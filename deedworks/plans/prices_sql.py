"""DuckDB SQL for the price distribution reports that can be expressed in SQL."""

_ADJACENT_PRICES = """(
    SELECT row_number() OVER by_price - 1 AS i, count(*) OVER () AS n,
           price AS lower, coalesce(lead(price) OVER by_price, price) AS upper
    FROM price_paid WINDOW by_price AS (ORDER BY price)
)"""

MAX_RETAINED_PRICE = (
    f"(SELECT lower FROM {_ADJACENT_PRICES} WHERE i = 99 * (n - 1) // 100)"
)

EXACT_PERCENTILE = f"""
SELECT pct::INT AS pct, lower + (upper - lower) * (pct * (n - 1) % 100) / 100 AS price
FROM range(1, 100) t(pct) JOIN {_ADJACENT_PRICES} ON i = pct * (n - 1) // 100
"""

CUMULATIVE_PRICES = """
SELECT price, count(*) AS sale_count, sum(count(*)) OVER (ORDER BY price)::BIGINT AS running_count
FROM price_paid GROUP BY price
"""

TRIM_UPPER_TAIL = f"""
SELECT transaction_id, price, (SELECT quantile_cont(price, 0.99) FROM price_paid) AS cutoff
FROM price_paid WHERE price <= {MAX_RETAINED_PRICE}
"""

_TRIMMED_PRICES = f"(SELECT price FROM price_paid WHERE price <= {MAX_RETAINED_PRICE})"
_POSITIVE_PRICES = f"(SELECT price FROM {_TRIMMED_PRICES} WHERE price > 0)"


def _histogram(prices: str, bin_expr: str) -> str:
    return f"""(
        WITH extent AS (
            SELECT min(price) AS low, max(price) - low AS span FROM {prices} HAVING count(*) > 0
        ), binned AS (
            SELECT CASE WHEN span = 0 THEN 1 ELSE least(greatest({bin_expr}, 1), 250) END AS bin
            FROM {prices}, extent
        )
        SELECT b::INT AS bin, low + (b - 1) * span / 250 AS lo, low + b * span / 250 AS hi,
               (SELECT count(*) FROM binned WHERE binned.bin = b) AS sale_count
        FROM (SELECT *, unnest(range(1, 251)) AS b FROM extent)
    )"""


def _right_closed_histogram(prices: str) -> str:
    return f"""
    SELECT bin, lo, hi, (lo + hi) / 2 AS mid, sale_count,
           sale_count / sum(sale_count) OVER () AS share,
           sum(sale_count) OVER (ORDER BY bin) / sum(sale_count) OVER () AS running_share
    FROM {_histogram(prices, "((price - low) * 250 + span - 1) // span")}
    """


HISTOGRAM_LEFT_CLOSED = (
    f"SELECT * FROM {_histogram(_TRIMMED_PRICES, '(price - low) * 250 // span + 1')}"
)

HISTOGRAM_RIGHT_CLOSED = _right_closed_histogram(_TRIMMED_PRICES)

BIN_GEOMETRY = f"SELECT bin, mid, hi - lo AS width FROM ({HISTOGRAM_RIGHT_CLOSED})"

BIN_SHARES = f"SELECT bin, sale_count, share FROM ({HISTOGRAM_RIGHT_CLOSED})"

CDF_COMPARISON = f"""
WITH moments AS (
    SELECT min(price) AS low, avg(price) AS mean, stddev_pop(price) AS sd,
           avg(ln(price)) AS log_mean, stddev_pop(ln(price)) AS log_sd,
           unnest(['uniform', 'norm', 'expon', 'lognorm_zero']) AS family
    FROM {_POSITIVE_PRICES} HAVING min(price) < max(price)
), curves AS (
    SELECT *, CASE family WHEN 'uniform' THEN 1
                          WHEN 'norm' THEN exp(-pow((mid - mean) / sd, 2) / 2)
                          WHEN 'expon' THEN exp(-(mid - low) / (mean - low))
                          ELSE exp(-pow((ln(mid) - log_mean) / log_sd, 2) / 2) / mid END AS density
    FROM ({_right_closed_histogram(_POSITIVE_PRICES)}), moments
)
SELECT family, bin, mid, share AS observed_share,
       density / sum(density) OVER (PARTITION BY family) AS fitted_share,
       running_share AS observed_cdf,
       sum(density) OVER (PARTITION BY family ORDER BY bin)
           / sum(density) OVER (PARTITION BY family) AS fitted_cdf
FROM curves
"""

SKEW_SUMMARY = """
WITH doubled AS (
    SELECT *, count(*) OVER (PARTITION BY property_type, price) AS repeats
    FROM (SELECT unnest([property_type, NULL]) AS property_type, price FROM price_paid)
)
SELECT property_type, count(*) AS sale_count,
       first(price ORDER BY repeats DESC, price) AS mode_price,
       median(price::DOUBLE) AS median_price, avg(price) AS avg_price,
       mode_price < median_price AND median_price < avg_price AS is_right_skewed
FROM doubled GROUP BY property_type
"""

LOG_STANDARDIZE = """
SELECT *, (log_price - avg(log_price) OVER ()) / nullif(stddev_pop(log_price) OVER (), 0) AS z_score
FROM (SELECT transaction_id, CASE WHEN price > 0 THEN ln(price) END AS log_price FROM price_paid)
"""
