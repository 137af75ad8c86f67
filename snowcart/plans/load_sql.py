"""Reference SQL (DuckDB dialect) for the catalogue and load steps.

Each constant states the rows a step returns, over the raw tables registered
as views under their own names; the tests compare the Spark jobs with it.
"""

from snowcart.plans.report_sql import SALES_CTE

SALES_DEDUPE_LATEST = f"WITH {SALES_CTE} SELECT * FROM sales"

SALES_REPRICE_FROM_CATALOG = f"""
WITH {SALES_CTE}
SELECT s.sell_id, s.product_id, s.quantity, p.unit_price,
       CAST(s.quantity * p.unit_price AS DECIMAL(38,2)) AS total_price
FROM sales s LEFT JOIN dim_products p ON s.product_id = p.product_id
"""

STALE_TOTAL_AUDIT = f"""
WITH {SALES_CTE}
SELECT s.sell_id, s.product_id, s.quantity, p.unit_price, s.total_price,
       CAST(s.quantity * p.unit_price AS DECIMAL(38,2)) AS expected_total,
       CAST(s.quantity * p.unit_price - s.total_price AS DECIMAL(38,2)) AS difference
FROM sales s JOIN dim_products p ON s.product_id = p.product_id
WHERE p.unit_price IS NOT NULL
  AND (s.total_price IS NULL OR s.total_price <> s.quantity * p.unit_price)
"""

_SALE_REASONS = f"""
WITH {SALES_CTE},
flagged AS (
    SELECT s.*, p.unit_price,
        list_filter([
            CASE WHEN s.sell_date IS NULL OR s.sell_date < DATE '2023-01-01'
                      OR s.sell_date > DATE '2025-12-31' THEN 'date_outside_calendar' END,
            CASE WHEN p.product_id IS NULL THEN 'unknown_product' END,
            CASE WHEN NOT EXISTS (SELECT 1 FROM dim_clients c WHERE c.client_id = s.client_id)
                 THEN 'unknown_client' END,
            CASE WHEN NOT EXISTS (SELECT 1 FROM dim_stores st WHERE st.store_id = s.store_id)
                 THEN 'unknown_store' END,
            CASE WHEN s.quantity IS NULL OR s.quantity <= 0 THEN 'quantity_not_positive' END,
            CASE WHEN p.product_id IS NOT NULL AND (p.unit_price IS NULL OR p.unit_price <= 0)
                 THEN 'product_price_invalid' END
        ], lambda x: x IS NOT NULL) AS reasons
    FROM sales s LEFT JOIN dim_products p ON s.product_id = p.product_id
)"""

SALES_QUARANTINE = f"""
{_SALE_REASONS}
SELECT sell_id, sell_date, product_id, client_id, store_id, quantity, total_price, loaded_at, reasons
FROM flagged WHERE len(reasons) > 0
"""

WAREHOUSE_FULL_RELOAD = f"""
{_SALE_REASONS}
SELECT sell_id, sell_date, product_id, client_id, store_id, quantity,
       CAST(quantity * unit_price AS DECIMAL(38,2)) AS total_price
FROM flagged WHERE len(reasons) = 0
"""

SALES_INCREMENTAL_APPEND = SALES_DEDUPE_LATEST

SALES_DATE_CLUSTERED_WRITE = f"""
WITH {SALES_CTE} SELECT *, CAST(year(sell_date) AS INTEGER) AS sell_year FROM sales
"""

PRODUCT_REPRICE_BY_NAME = """
SELECT product_id, product_name, category_id, protocol_id,
       CASE WHEN product_name = 'Aurora Home Hub S' THEN CAST(47.50 AS DECIMAL(18,2)) ELSE unit_price END
           AS unit_price
FROM dim_products
"""

COUNTRY_DELETE_WHERE = """
SELECT * FROM dim_countries
WHERE country_name IS DISTINCT FROM (
    SELECT country_name FROM dim_countries c
    WHERE NOT EXISTS (SELECT 1 FROM dim_regions r WHERE r.country_id = c.country_id)
    ORDER BY country_id LIMIT 1
) OR country_name IS NULL
"""

# Valid changes: one per update_id, positive price, known parents, known or no product.
_CHANGES = """
changes AS (
    SELECT DISTINCT ON (update_id) * FROM product_updates ORDER BY update_id
),
valid AS (
    SELECT c.* FROM changes c
    WHERE c.unit_price > 0
      AND EXISTS (SELECT 1 FROM dim_categories k WHERE k.category_id = c.category_id)
      AND EXISTS (SELECT 1 FROM dim_protocols r WHERE r.protocol_id = c.protocol_id)
      AND (c.product_id IS NULL OR EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = c.product_id))
)"""

PRODUCT_CATALOG_UPSERT = f"""
WITH {_CHANGES},
winners AS (
    SELECT * FROM (
        SELECT v.*, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, update_id DESC) AS rn
        FROM valid v WHERE product_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT p.product_id,
       COALESCE(w.product_name, p.product_name) AS product_name,
       CASE WHEN w.update_id IS NULL THEN p.category_id ELSE w.category_id END AS category_id,
       CASE WHEN w.update_id IS NULL THEN p.protocol_id ELSE w.protocol_id END AS protocol_id,
       CASE WHEN w.update_id IS NULL THEN p.unit_price ELSE w.unit_price END AS unit_price,
       w.update_id AS last_update_id
FROM dim_products p LEFT JOIN winners w ON p.product_id = w.product_id
UNION ALL
SELECT (SELECT COALESCE(MAX(product_id), 0) FROM dim_products)
           + row_number() OVER (ORDER BY update_id) AS product_id,
       product_name, category_id, protocol_id, unit_price, update_id AS last_update_id
FROM valid WHERE product_id IS NULL
"""

PRODUCT_HISTORY_SCD2 = f"""
WITH {_CHANGES},
versions AS (
    SELECT product_id, 0 AS version, product_name, category_id, protocol_id, unit_price,
           CAST(NULL AS TIMESTAMPTZ) AS valid_from
    FROM dim_products
    UNION ALL
    SELECT product_id,
           CAST(row_number() OVER (PARTITION BY product_id ORDER BY updated_at, update_id) AS INTEGER),
           product_name, category_id, protocol_id, unit_price, updated_at
    FROM valid WHERE product_id IS NOT NULL
)
SELECT product_id, CAST(version AS INTEGER) AS version, product_name, category_id, protocol_id, unit_price,
       valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY version) AS valid_to,
       lead(version) OVER (PARTITION BY product_id ORDER BY version) IS NULL AS is_current
FROM versions
"""

SALES_PRICED_AS_OF_DATE = f"""
WITH {_CHANGES},
{SALES_CTE},
versions AS (
    SELECT product_id, 0 AS version, unit_price, TIMESTAMPTZ '0001-01-01 00:00:00+00' AS valid_from FROM dim_products
    UNION ALL
    SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY updated_at, update_id) AS INTEGER),
           unit_price, updated_at
    FROM valid WHERE product_id IS NOT NULL
),
priced AS (
    SELECT s.*, (
        SELECT v.unit_price FROM versions v
        WHERE v.product_id = s.product_id AND v.valid_from <= CAST(s.sell_date AS TIMESTAMPTZ)
        ORDER BY v.valid_from DESC, v.version DESC LIMIT 1
    ) AS list_price
    FROM sales s
)
SELECT sell_id, sell_date, product_id, quantity, total_price, list_price,
       CAST(quantity * list_price AS DECIMAL(38,2)) AS total_at_list_price,
       CAST(total_price - quantity * list_price AS DECIMAL(38,2)) AS difference
FROM priced
"""
