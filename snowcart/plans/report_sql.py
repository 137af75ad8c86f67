"""Reference SQL (DuckDB dialect) that other statements share: the current sales and the calendar."""

# Sales: the latest copy of each sell_id (NULL totals lowest).
SALES_CTE = """
sales AS (
    SELECT sell_id, sell_date, product_id, client_id, store_id, quantity, total_price, loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY sell_id
            ORDER BY loaded_at DESC, quantity DESC, total_price DESC NULLS LAST,
                     sell_date DESC, product_id DESC, client_id DESC, store_id DESC
        ) AS rn
        FROM fact_sells
    ) WHERE rn = 1
)"""

CALENDAR_CTE = """
calendar AS (
    SELECT CAST(d AS DATE) AS calendar_date
    FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
)"""
