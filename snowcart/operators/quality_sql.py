"""Reference SQL (DuckDB dialect) for the data-quality checks.

Each constant states one check over the raw tables, registered as views
under their table names; the tests compare the Spark checks with it.
"""

CALENDAR_CTE = """
dim_calendar AS (
    SELECT CAST(d AS DATE) AS calendar_date, day(d) AS day, month(d) AS month, year(d) AS year
    FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
)"""

_REQUIRED = [
    ("dim_countries", "country_name"),
    ("dim_regions", "region_name"),
    ("dim_regions", "country_id"),
    ("dim_cities", "city_name"),
    ("dim_cities", "region_id"),
    ("dim_categories", "category_name"),
    ("dim_protocols", "protocol_name"),
    ("dim_products", "product_name"),
    ("dim_products", "category_id"),
    ("dim_products", "protocol_id"),
    ("dim_products", "unit_price"),
    ("dim_clients", "client_name"),
    ("dim_stores", "city_id"),
    ("fact_sells", "sell_date"),
    ("fact_sells", "product_id"),
    ("fact_sells", "client_id"),
    ("fact_sells", "store_id"),
    ("fact_sells", "quantity"),
    ("fact_sells", "total_price"),
    ("dim_calendar", "day"),
    ("dim_calendar", "month"),
    ("dim_calendar", "year"),
]

CHECK_NOT_NULL = f"WITH {CALENDAR_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {t}"
    for t, c in _REQUIRED
)

_KEYS = [
    ("dim_countries", "country_id"),
    ("dim_regions", "region_id"),
    ("dim_cities", "city_id"),
    ("dim_categories", "category_id"),
    ("dim_protocols", "protocol_id"),
    ("dim_products", "product_id"),
    ("dim_clients", "client_id"),
    ("dim_stores", "store_id"),
    ("fact_sells", "sell_id"),
]

CHECK_PRIMARY_KEY = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS row_count "
    f"FROM {t} GROUP BY {k} HAVING COUNT(*) > 1 OR {k} IS NULL"
    for t, k in _KEYS
)

_UNIQUE = [
    ("dim_countries", "country_name"),
    ("dim_categories", "category_name"),
    ("dim_protocols", "protocol_name"),
    ("dim_clients", "email"),
]

CHECK_UNIQUE = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, CAST(COUNT(*) AS BIGINT) AS row_count "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1"
    for t, c in _UNIQUE
)

_FKS = [
    ("dim_regions", "region_id", "country_id", "dim_countries", "country_id"),
    ("dim_cities", "city_id", "region_id", "dim_regions", "region_id"),
    ("dim_products", "product_id", "category_id", "dim_categories", "category_id"),
    ("dim_products", "product_id", "protocol_id", "dim_protocols", "protocol_id"),
    ("dim_clients", "client_id", "city_id", "dim_cities", "city_id"),
    ("dim_stores", "store_id", "city_id", "dim_cities", "city_id"),
    ("fact_sells", "sell_id", "sell_date", "dim_calendar", "calendar_date"),
    ("fact_sells", "sell_id", "product_id", "dim_products", "product_id"),
    ("fact_sells", "sell_id", "client_id", "dim_clients", "client_id"),
    ("fact_sells", "sell_id", "store_id", "dim_stores", "store_id"),
]


def _fk_value(col: str) -> str:
    return f"strftime(c.{col}, '%Y-%m-%d')" if col == "sell_date" else f"CAST(c.{col} AS VARCHAR)"


CHECK_FOREIGN_KEY = f"WITH {CALENDAR_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{child}.{col}' AS fk_name, CAST(c.{key} AS BIGINT) AS child_key, "
    f"{_fk_value(col)} AS missing_value, CAST(COUNT(*) AS BIGINT) AS row_count "
    f"FROM {child} c LEFT JOIN {parent} p ON c.{col} = p.{pk} "
    f"WHERE c.{col} IS NOT NULL AND p.{pk} IS NULL GROUP BY 1, 2, 3"
    for child, key, col, parent, pk in _FKS
)

CHECK_PREDICATE = """
SELECT 'unit_price_positive' AS rule_name, product_id AS row_key,
       CAST(unit_price AS DECIMAL(38,2)) AS bad_value, CAST(COUNT(*) AS BIGINT) AS row_count
FROM dim_products WHERE unit_price <= 0 GROUP BY 1, 2, 3
UNION ALL
SELECT 'quantity_positive', sell_id, CAST(quantity AS DECIMAL(38,2)), CAST(COUNT(*) AS BIGINT)
FROM fact_sells WHERE quantity <= 0 GROUP BY 1, 2, 3
"""

CHECK_DELETE_ALLOWED = """
SELECT c.category_id, c.category_name, CAST(COUNT(*) AS BIGINT) AS child_rows
FROM dim_categories c JOIN dim_products p ON p.category_id = c.category_id
GROUP BY c.category_id, c.category_name
"""

_AUDIT_PARTS = (
    [
        f"SELECT '{t}.{c}:not_null' AS constraint_name, 'not_null' AS kind, '{t}' AS table_name, "
        f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {t}"
        for t, c in _REQUIRED
    ]
    + [
        f"SELECT '{t}.{k}:primary_key', 'primary_key', '{t}', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM "
        f"(SELECT {k}, COUNT(*) AS n FROM {t} GROUP BY {k} HAVING COUNT(*) > 1 OR {k} IS NULL)"
        for t, k in _KEYS + [("dim_calendar", "calendar_date")]
    ]
    + [
        f"SELECT '{t}.{c}:unique', 'unique', '{t}', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM "
        f"(SELECT {c}, COUNT(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1)"
        for t, c in _UNIQUE
    ]
    + [
        f"SELECT '{child}.{col}:foreign_key', 'foreign_key', '{child}', CAST(COUNT(*) AS BIGINT) "
        f"FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {parent} p WHERE p.{pk} = c.{col})"
        for child, _key, col, parent, pk in _FKS
    ]
    + [
        "SELECT 'dim_products.unit_price:check', 'check', 'dim_products', "
        "CAST(COUNT(*) AS BIGINT) FROM dim_products WHERE unit_price <= 0",
        "SELECT 'fact_sells.quantity:check', 'check', 'fact_sells', "
        "CAST(COUNT(*) AS BIGINT) FROM fact_sells WHERE quantity <= 0",
    ]
)

CONSTRAINT_AUDIT_ALL = f"WITH {CALENDAR_CTE}\n" + "\nUNION ALL\n".join(_AUDIT_PARTS)
