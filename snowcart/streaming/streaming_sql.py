"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

After the whole feed has streamed through, each job's result must equal a
batch query over the raw tables; these constants state those queries.
"""

from snowcart.plans.load_sql import PRODUCT_CATALOG_UPSERT, SALES_DEDUPE_LATEST

SALES_STREAM_INGEST = SALES_DEDUPE_LATEST

STREAMING_PRODUCT_UPDATES_UPSERT = PRODUCT_CATALOG_UPSERT

STREAMING_DAILY_REVENUE = """
WITH raw AS (SELECT DISTINCT * FROM fact_sells),
flag AS (SELECT *, loaded_at < CAST(sell_date + INTERVAL 8 DAY AS TIMESTAMPTZ) AS on_time FROM raw),
win AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY sell_id ORDER BY loaded_at DESC, quantity DESC, total_price DESC NULLS LAST) AS rn
        FROM flag WHERE on_time
    ) WHERE rn = 1
),
days AS (
    SELECT sell_date, COUNT(*) AS n, SUM(quantity) AS units, COALESCE(SUM(total_price), 0) AS revenue
    FROM win GROUP BY 1
),
late AS (SELECT sell_date, COUNT(*) AS late_rows FROM flag WHERE NOT on_time GROUP BY 1)
SELECT COALESCE(d.sell_date, l.sell_date) AS sell_date,
       CAST(COALESCE(d.n, 0) AS BIGINT) AS sales_count,
       CAST(COALESCE(d.units, 0) AS BIGINT) AS units,
       CAST(COALESCE(d.revenue, 0) AS DECIMAL(38,2)) AS revenue,
       CAST(COALESCE(l.late_rows, 0) AS BIGINT) AS late_rows
FROM days d FULL JOIN late l ON d.sell_date = l.sell_date
"""

STREAMING_STORE_HOURLY_ARRIVALS = """
SELECT store_id, date_trunc('hour', loaded_at) AS window_start,
       date_trunc('hour', loaded_at) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS rows_arrived, COUNT(DISTINCT sell_id) AS distinct_sales,
       CAST(SUM(quantity) AS BIGINT) AS units
FROM fact_sells GROUP BY 1, 2, 3
"""
