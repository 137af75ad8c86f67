"""DuckDB SQL over the raw tables that states what some upkeep and price jobs return."""

from snowcart.plans.load_sql import PRODUCT_HISTORY_SCD2, SALES_DEDUPE_LATEST

CLIENT_SIGNUP_IMPORT = """
WITH asked AS (SELECT DISTINCT * FROM client_signups),
free AS (SELECT * FROM asked a WHERE email IS NULL OR NOT EXISTS (SELECT 1 FROM dim_clients c WHERE c.email = a.email)),
accepted AS (
    SELECT * FROM free WHERE client_name IS NOT NULL
    QUALIFY email IS NULL OR row_number() OVER (PARTITION BY email ORDER BY signup_id) = 1
),
places AS (
    SELECT city_name, region_name, country_name, min(city_id) AS city_id
    FROM dim_cities JOIN dim_regions USING (region_id) JOIN dim_countries USING (country_id)
    GROUP BY ALL HAVING count(*) = 1
)
SELECT client_id, client_name, email, city_id, NULL::BIGINT AS signup_id FROM dim_clients
UNION ALL
SELECT (SELECT max(client_id) FROM dim_clients) + row_number() OVER (ORDER BY signup_id), client_name, email, city_id, signup_id
FROM accepted LEFT JOIN places USING (city_name, region_name, country_name)
"""

CATEGORY_MARGIN = f"""
WITH sales AS ({SALES_DEDUPE_LATEST}),
costed AS (
    SELECT category_name, s.total_price, s.quantity,
        (SELECT unit_cost FROM product_costs k
         WHERE k.product_id = s.product_id AND k.valid_from <= s.sell_date AND unit_cost IS NOT NULL
         ORDER BY valid_from DESC, cost_id DESC LIMIT 1) AS unit_cost
    FROM sales s JOIN dim_products USING (product_id) JOIN dim_categories USING (category_id)
),
sums AS (
    SELECT category_name, count(*) FILTER (unit_cost IS NOT NULL AND total_price IS NOT NULL) AS costed_sales, count(*) AS n,
        coalesce(sum(total_price) FILTER (unit_cost IS NOT NULL), 0) AS income,
        coalesce(sum(quantity * unit_cost) FILTER (total_price IS NOT NULL), 0) AS cost
    FROM costed GROUP BY category_name
)
SELECT category_name, costed_sales, n - costed_sales, income, cost, income - cost,
    CASE WHEN income <> 0 THEN (income - cost)::DOUBLE * 100 / income::DOUBLE END
FROM sums ORDER BY income - cost DESC, category_name
"""

STORE_TRADING_HOURS = f"""
WITH sales AS ({SALES_DEDUPE_LATEST}),
days AS (SELECT isodow(d) AS weekday, count(*) AS n FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d) GROUP BY 1),
timed AS (
    SELECT store_id, isodow(sell_date) AS weekday, quantity,
        CASE WHEN sold_minute BETWEEN 0 AND 1439 THEN sold_minute // 60 END AS trading_hour
    FROM sales LEFT JOIN sale_times USING (sell_id) WHERE sell_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
)
SELECT store_id, weekday, trading_hour, count(*), sum(quantity), count(*) / any_value(n)::DOUBLE
FROM timed JOIN days USING (weekday) GROUP BY store_id, weekday, trading_hour
"""

CATEGORY_CANNIBALISATION = f"""
WITH sales AS ({SALES_DEDUPE_LATEST}),
history AS ({PRODUCT_HISTORY_SCD2}),
cuts AS (
    SELECT product_id, h.version, h.valid_from::DATE AS cut_date, p.category_id, o.unit_price AS old_price, h.unit_price AS new_price
    FROM history h JOIN history o USING (product_id) JOIN dim_products p USING (product_id)
    WHERE o.version = h.version - 1 AND h.unit_price < o.unit_price
),
daily AS (SELECT product_id, category_id, sell_date, sum(quantity) AS units FROM sales JOIN dim_products USING (product_id) GROUP BY ALL),
near AS (
    SELECT c.product_id, c.version, d.product_id = c.product_id AS own, d.sell_date >= c.cut_date AS later, d.units
    FROM cuts c JOIN daily d ON d.category_id = c.category_id AND d.sell_date >= c.cut_date - 28 AND d.sell_date < c.cut_date + 28
),
sums AS (
    SELECT product_id, version, coalesce(sum(units) FILTER (own AND NOT later), 0) AS ob, coalesce(sum(units) FILTER (own AND later), 0) AS oa,
        coalesce(sum(units) FILTER (NOT own AND NOT later), 0) AS tb, coalesce(sum(units) FILTER (NOT own AND later), 0) AS ta
    FROM near GROUP BY product_id, version
)
SELECT c.*, coalesce(ob, 0), coalesce(oa, 0), coalesce(tb, 0), coalesce(ta, 0), coalesce(ta - tb, 0), coalesce(ta - tb + oa - ob, 0),
    cut_date - 28 >= DATE '2023-01-01' AND cut_date + 27 <= DATE '2025-12-31'
FROM cuts c LEFT JOIN sums USING (product_id, version)
"""
