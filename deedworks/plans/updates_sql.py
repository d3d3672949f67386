"""DuckDB SQL queries for the monthly update reports."""

LATEST_CHANGES = """(
    SELECT * FROM price_paid_changes WHERE record_status_monthly_file_only IN ('A', 'C', 'D')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY release_date DESC) = 1
)"""

APPLY_MONTHLY_CHANGES = f"""
SELECT * REPLACE (date_of_transfer::DATE AS date_of_transfer) FROM (
    SELECT *, NULL::DATE AS release_date
    FROM price_paid ANTI JOIN {LATEST_CHANGES} USING (transaction_id)
    UNION ALL
    SELECT * FROM {LATEST_CHANGES} WHERE record_status_monthly_file_only <> 'D'
)
"""


def _weeks(source: str, prefix: str) -> str:
    return f"""(
        SELECT date_trunc('week', date_of_transfer)::DATE AS week_start,
               count(*) AS {prefix}_n, sum(price)::BIGINT AS {prefix}_sum
        FROM {source} GROUP BY ALL
    )"""


WEEKLY_REVISIONS = f"""
SELECT week_start, coalesce(old_n, 0) AS old_count, coalesce(new_n, 0) AS new_count,
       coalesce(old_sum, 0) AS old_total, coalesce(new_sum, 0) AS new_total
FROM {_weeks("price_paid", "old")}
FULL JOIN {_weeks(f"({APPLY_MONTHLY_CHANGES})", "new")} USING (week_start)
WHERE old_count <> new_count OR old_total <> new_total
"""
