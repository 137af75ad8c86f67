"""Reference SQL (DuckDB dialect) for the trend and client analytics.

Each constant states one query literally over the raw tables, registered as
views under their own names; the tests compare the Spark plans with it.
"""

from snowcart.plans.report_sql import CALENDAR_CTE, SALES_CTE

_SPAN = "s.sell_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'"

STORE_DAILY_VOLUME = f"""
WITH {SALES_CTE}
SELECT store_id, sell_date, COUNT(*) AS sales_count, CAST(SUM(quantity) AS BIGINT) AS units
FROM sales GROUP BY 1, 2
"""

SALES_BY_WEEKDAY = f"""
WITH {SALES_CTE}, {CALENDAR_CTE},
days AS (SELECT isodow(calendar_date) AS weekday, COUNT(*) AS n FROM calendar GROUP BY 1)
SELECT CAST(isodow(s.sell_date) AS INTEGER) AS weekday, COUNT(*) AS sales_count,
       CAST(SUM(s.quantity) AS BIGINT) AS units, CAST(SUM(s.total_price) AS DECIMAL(38,2)) AS revenue,
       SUM(s.quantity) / ANY_VALUE(d.n) AS units_per_day
FROM sales s JOIN days d ON isodow(s.sell_date) = d.weekday
WHERE {_SPAN}
GROUP BY 1
"""

MONTHLY_REVENUE_TREND = f"""
WITH {SALES_CTE}, {CALENDAR_CTE},
months AS (SELECT DISTINCT year(calendar_date) AS y, month(calendar_date) AS m FROM calendar),
agg AS (
    SELECT year(s.sell_date) AS y, month(s.sell_date) AS m, COUNT(*) AS n,
           SUM(s.quantity) AS units, SUM(s.total_price) AS revenue
    FROM sales s WHERE {_SPAN} GROUP BY 1, 2
),
f AS (
    SELECT months.y, months.m, COALESCE(n, 0) AS n, COALESCE(units, 0) AS units,
           CAST(COALESCE(revenue, 0) AS DECIMAL(38,2)) AS revenue
    FROM months LEFT JOIN agg USING (y, m)
)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, CAST(n AS BIGINT) AS sales_count,
       CAST(units AS BIGINT) AS units, revenue,
       CASE WHEN lag(revenue) OVER w IS NULL OR lag(revenue) OVER w = 0 THEN NULL
            ELSE (CAST(revenue AS DOUBLE) - CAST(lag(revenue) OVER w AS DOUBLE)) * 100
                 / CAST(lag(revenue) OVER w AS DOUBLE) END AS revenue_change_pct
FROM f WINDOW w AS (ORDER BY y, m)
"""

QUARTER_OVER_QUARTER_GROWTH = f"""
WITH {SALES_CTE}, {CALENDAR_CTE},
qs AS (SELECT DISTINCT year(calendar_date) AS y, quarter(calendar_date) AS q FROM calendar),
agg AS (
    SELECT year(s.sell_date) AS y, quarter(s.sell_date) AS q, COUNT(*) AS n, SUM(s.total_price) AS revenue
    FROM sales s WHERE {_SPAN} GROUP BY 1, 2
),
f AS (
    SELECT qs.y, qs.q, COALESCE(n, 0) AS n, CAST(COALESCE(revenue, 0) AS DECIMAL(38,2)) AS revenue
    FROM qs LEFT JOIN agg USING (y, q)
)
SELECT CAST(y AS INTEGER) AS year, CAST(q AS INTEGER) AS quarter, CAST(n AS BIGINT) AS total_orders, revenue,
       lag(revenue) OVER w AS previous_revenue,
       CASE WHEN lag(revenue) OVER w IS NULL OR lag(revenue) OVER w = 0 THEN NULL
            ELSE (CAST(revenue AS DOUBLE) - CAST(lag(revenue) OVER w AS DOUBLE)) * 100
                 / CAST(lag(revenue) OVER w AS DOUBLE) END AS growth_pct
FROM f WINDOW w AS (ORDER BY y, q)
"""

DAILY_UNITS_MOVING_AVERAGE = f"""
WITH {SALES_CTE}, {CALENDAR_CTE},
d AS (SELECT sell_date, SUM(quantity) AS units FROM sales GROUP BY 1),
f AS (SELECT c.calendar_date, CAST(COALESCE(d.units, 0) AS BIGINT) AS units
      FROM calendar c LEFT JOIN d ON c.calendar_date = d.sell_date)
SELECT calendar_date, units,
       AVG(units) OVER (ORDER BY calendar_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS units_7d_avg
FROM f
"""

PRODUCT_PEAK_QUARTER = f"""
WITH {SALES_CTE},
q AS (
    SELECT p.product_name,
           SUM(CASE WHEN quarter(s.sell_date) = 1 THEN s.quantity ELSE 0 END) AS q1,
           SUM(CASE WHEN quarter(s.sell_date) = 2 THEN s.quantity ELSE 0 END) AS q2,
           SUM(CASE WHEN quarter(s.sell_date) = 3 THEN s.quantity ELSE 0 END) AS q3,
           SUM(CASE WHEN quarter(s.sell_date) = 4 THEN s.quantity ELSE 0 END) AS q4
    FROM sales s JOIN dim_products p ON s.product_id = p.product_id
    WHERE {_SPAN} GROUP BY 1
),
u AS (
    SELECT product_name, unnest([1, 2, 3, 4]) AS qtr, unnest([q1, q2, q3, q4]) AS units,
           q1 + q2 + q3 + q4 AS total
    FROM q
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY units DESC, qtr) AS rn FROM u)
SELECT product_name AS product, CAST(qtr AS INTEGER) AS peak_quarter, CAST(units AS BIGINT) AS peak_units,
       CAST(total AS BIGINT) AS annual_total
FROM ranked WHERE rn = 1
"""

PROTOCOL_SHARE_BY_QUARTER = f"""
WITH {SALES_CTE},
g AS (
    SELECT year(s.sell_date) AS y, quarter(s.sell_date) AS q, pr.protocol_name,
           SUM(s.quantity) AS units, COUNT(*) AS n
    FROM sales s
    JOIN dim_products p ON s.product_id = p.product_id
    JOIN dim_protocols pr ON p.protocol_id = pr.protocol_id
    WHERE {_SPAN}
    GROUP BY 1, 2, 3
)
SELECT CAST(y AS INTEGER) AS year, CAST(q AS INTEGER) AS quarter, protocol_name, CAST(units AS BIGINT) AS units,
       CAST(n AS BIGINT) AS total_sells,
       CASE WHEN SUM(units) OVER (PARTITION BY y, q) = 0 THEN NULL
            ELSE units / SUM(units) OVER (PARTITION BY y, q) END AS unit_share
FROM g
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH {SALES_CTE},
u AS (
    SELECT cat.category_name, p.product_id, p.product_name, CAST(SUM(s.quantity) AS BIGINT) AS units
    FROM sales s
    JOIN dim_products p ON s.product_id = p.product_id
    JOIN dim_categories cat ON p.category_id = cat.category_id
    GROUP BY 1, 2, 3
),
r AS (SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY units DESC, product_id) AS rk FROM u)
SELECT category_name, CAST(rk AS INTEGER) AS rank, product_id, product_name, units FROM r WHERE rk <= 5
"""

TOP_CLIENTS_BY_SPEND = f"""
WITH {SALES_CTE},
c AS (
    SELECT cl.client_id, cl.client_name, COUNT(*) AS purchase_count,
           CAST(SUM(s.total_price) AS DECIMAL(38,2)) AS total_spend
    FROM sales s JOIN dim_clients cl ON s.client_id = cl.client_id
    GROUP BY 1, 2 HAVING SUM(s.total_price) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, client_id) AS INTEGER) AS rank,
       client_id, client_name, purchase_count, total_spend
FROM c ORDER BY total_spend DESC, client_id LIMIT 100
"""

CLIENT_PURCHASE_SUMMARY = f"""
WITH {SALES_CTE}
SELECT cl.client_id, cl.client_name, MIN(s.sell_date) AS first_purchase, MAX(s.sell_date) AS last_purchase,
       COUNT(*) AS purchase_count, CAST(SUM(s.quantity) AS BIGINT) AS units,
       CAST(SUM(s.total_price) AS DECIMAL(38,2)) AS total_spend,
       COUNT(DISTINCT s.product_id) AS distinct_products,
       CAST(DATE '2025-12-31' - MAX(s.sell_date) AS INTEGER) AS days_since_last
FROM sales s JOIN dim_clients cl ON s.client_id = cl.client_id
GROUP BY 1, 2
"""

CLIENT_FIRST_PURCHASE_COHORTS = f"""
WITH {SALES_CTE},
act AS (
    SELECT DISTINCT client_id, year(sell_date) * 12 + month(sell_date) - 1 AS m
    FROM sales s WHERE {_SPAN}
),
first AS (SELECT client_id, MIN(m) AS cohort FROM act GROUP BY 1),
sizes AS (SELECT cohort, COUNT(*) AS n FROM first GROUP BY 1),
grid AS (
    SELECT cohort, n, o.month_offset
    FROM sizes, LATERAL (SELECT unnest(range(0, 2025 * 12 + 11 - cohort + 1)) AS month_offset) o
),
cnt AS (
    SELECT f.cohort, a.m - f.cohort AS month_offset, COUNT(*) AS active
    FROM act a JOIN first f USING (client_id) GROUP BY 1, 2
)
SELECT printf('%04d-%02d', CAST(g.cohort // 12 AS INTEGER), CAST(g.cohort % 12 + 1 AS INTEGER)) AS cohort_month,
       CAST(g.month_offset AS INTEGER) AS month_offset, CAST(g.n AS BIGINT) AS cohort_size,
       CAST(COALESCE(c.active, 0) AS BIGINT) AS active_clients
FROM grid g LEFT JOIN cnt c ON g.cohort = c.cohort AND g.month_offset = c.month_offset
"""

REPEAT_PURCHASE_INTERVAL = f"""
WITH {SALES_CTE},
d AS (SELECT DISTINCT client_id, sell_date FROM sales),
g AS (SELECT client_id, sell_date, sell_date - lag(sell_date) OVER (PARTITION BY client_id ORDER BY sell_date) AS gap
      FROM d)
SELECT client_id, COUNT(*) AS purchase_days,
       CAST(MAX(sell_date) - MIN(sell_date) AS DOUBLE) / (COUNT(*) - 1) AS mean_gap_days,
       CAST(MAX(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY 1 HAVING COUNT(*) >= 2
"""

PRODUCT_CO_PURCHASE_PAIRS = f"""
WITH {SALES_CTE},
b AS (SELECT DISTINCT client_id, sell_date, product_id FROM sales)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS baskets
FROM b x JOIN b y ON x.client_id = y.client_id AND x.sell_date = y.sell_date AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 3
"""

SALES_LATE_ARRIVALS = f"""
WITH {SALES_CTE},
d AS (SELECT store_id, quantity, epoch(loaded_at) - epoch(CAST(sell_date AS TIMESTAMPTZ)) AS delay FROM sales)
SELECT store_id,
       CASE WHEN delay < 2 * 86400 THEN 'under_2d' WHEN delay < 7 * 86400 THEN '2_to_7d'
            WHEN delay < 30 * 86400 THEN '7_to_30d' ELSE '30d_plus' END AS delay_band,
       COUNT(*) AS sales_count, CAST(SUM(quantity) AS BIGINT) AS units
FROM d GROUP BY 1, 2
"""

CLIENT_EMAIL_COLLISIONS = """
SELECT lower(trim(email)) AS email_key, COUNT(*) AS client_count, list(client_id ORDER BY client_id) AS client_ids
FROM dim_clients WHERE email IS NOT NULL AND trim(email) <> ''
GROUP BY 1 HAVING COUNT(*) >= 2
"""

PRODUCT_NEVER_SOLD = """
SELECT p.product_id, p.product_name, p.category_id, p.unit_price FROM dim_products p
WHERE NOT EXISTS (SELECT 1 FROM fact_sells s WHERE s.product_id = p.product_id)
"""

STORE_YEAR_OVER_YEAR = f"""
WITH {SALES_CTE},
g AS (
    SELECT store_id, CAST(year(sell_date) AS INTEGER) AS year, COUNT(*) AS sales_count,
           CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(total_price) AS DECIMAL(38,2)) AS revenue
    FROM sales s WHERE {_SPAN} GROUP BY 1, 2
)
SELECT g.store_id, g.year, g.sales_count, g.units, g.revenue, p.revenue AS previous_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE (CAST(g.revenue AS DOUBLE) - CAST(p.revenue AS DOUBLE)) * 100 / CAST(p.revenue AS DOUBLE) END
           AS growth_pct
FROM g LEFT JOIN g p ON p.store_id = g.store_id AND p.year = g.year - 1
"""

BASKET_SIZE_DISTRIBUTION = f"""
WITH {SALES_CTE},
b AS (
    SELECT client_id, sell_date, COUNT(DISTINCT product_id) AS products, SUM(quantity) AS units,
           SUM(total_price) AS revenue
    FROM sales GROUP BY 1, 2
)
SELECT CAST(products AS BIGINT) AS distinct_products, COUNT(*) AS baskets, CAST(SUM(units) AS BIGINT) AS units,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(CASE WHEN COUNT(revenue) = 0 THEN NULL ELSE
         CAST((CASE WHEN SUM(revenue) < 0 THEN -1 ELSE 1 END)
              * ((2 * abs(CAST(SUM(revenue) * 100 AS HUGEINT)) + COUNT(revenue)) // (2 * COUNT(revenue)))
              AS DECIMAL(38,0)) / 100 END AS DECIMAL(38,2)) AS avg_basket_revenue
FROM b GROUP BY 1
"""

STORE_WEEKDAY_PROFILE = f"""
WITH {SALES_CTE},
g AS (
    SELECT store_id, CAST(isodow(sell_date) AS INTEGER) AS weekday, CAST(SUM(quantity) AS BIGINT) AS units
    FROM sales s WHERE {_SPAN} GROUP BY 1, 2
),
t AS (
    SELECT *, SUM(units) OVER (PARTITION BY store_id) AS st, SUM(units) OVER (PARTITION BY weekday) AS dt,
           SUM(units) OVER () AS ch
    FROM g
)
SELECT store_id, weekday, units,
       CASE WHEN st <> 0 THEN units / st END AS store_share,
       CASE WHEN ch <> 0 THEN dt / ch END AS chain_share,
       CASE WHEN st <> 0 THEN units / st END - CASE WHEN ch <> 0 THEN dt / ch END AS share_gap
FROM t
"""

# The top products by sales; the sketch-free summary the job uses is exact.
APPROX_TOP_PRODUCTS = f"""
WITH {SALES_CTE}
SELECT product_id, COUNT(*) AS est_sales FROM sales GROUP BY 1 ORDER BY est_sales DESC, product_id LIMIT 20
"""
