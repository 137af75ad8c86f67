"""Declared schema of the sales warehouse.

The warehouse is a snowflake: one fact table of sales around product,
client, store and calendar dimensions, with a country > region > city
geography shared by stores and clients.  Parquet cannot enforce keys or
value rules, so the rules are kept here as data and checked by the jobs in
``snowcart.operators.quality``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
# Sums and derived amounts are widened so that no total can overflow.
MONEY_SUM = T.DecimalType(38, 2)

# Trading span of the warehouse; the calendar dimension covers exactly this.
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)


def _fields(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


LONG = T.LongType()
STR = T.StringType()
INT = T.IntegerType()

SCHEMAS: dict[str, T.StructType] = {
    "dim_countries": _fields(("country_id", LONG), ("country_name", STR)),
    "dim_regions": _fields(("region_id", LONG), ("region_name", STR), ("country_id", LONG)),
    "dim_cities": _fields(("city_id", LONG), ("city_name", STR), ("region_id", LONG)),
    "dim_categories": _fields(("category_id", LONG), ("category_name", STR)),
    "dim_protocols": _fields(("protocol_id", LONG), ("protocol_name", STR)),
    "dim_products": _fields(
        ("product_id", LONG),
        ("product_name", STR),
        ("category_id", LONG),
        ("protocol_id", LONG),
        ("unit_price", MONEY),
    ),
    "dim_clients": _fields(
        ("client_id", LONG), ("client_name", STR), ("email", STR), ("city_id", LONG)
    ),
    "dim_stores": _fields(("store_id", LONG), ("city_id", LONG)),
    "dim_calendar": _fields(
        ("calendar_date", T.DateType()),
        ("day", INT),
        ("month", INT),
        ("year", INT),
        ("quarter", INT),
    ),
    "fact_sells": _fields(
        ("sell_id", LONG),
        ("sell_date", T.DateType()),
        ("product_id", LONG),
        ("client_id", LONG),
        ("store_id", LONG),
        ("quantity", LONG),
        ("total_price", MONEY),
        ("loaded_at", T.TimestampType()),
    ),
    "product_updates": _fields(
        ("update_id", LONG),
        ("product_id", LONG),
        ("product_name", STR),
        ("category_id", LONG),
        ("protocol_id", LONG),
        ("unit_price", MONEY),
        ("updated_at", T.TimestampType()),
    ),
    "product_costs": _fields(
        ("cost_id", LONG), ("product_id", LONG), ("valid_from", T.DateType()), ("unit_cost", MONEY)
    ),
    "sale_times": _fields(("sell_id", LONG), ("sold_minute", LONG)),
    "client_signups": _fields(
        ("signup_id", LONG),
        ("client_name", STR),
        ("email", STR),
        ("city_name", STR),
        ("region_name", STR),
        ("country_name", STR),
    ),
}

# The nine tables a load receives; the calendar is built, never received.
RAW_TABLES = (
    "dim_countries",
    "dim_regions",
    "dim_cities",
    "dim_categories",
    "dim_protocols",
    "dim_products",
    "dim_clients",
    "dim_stores",
    "fact_sells",
)

# Parent tables first, so a load or a delete can follow this order.
LOAD_ORDER = (
    "dim_countries",
    "dim_regions",
    "dim_cities",
    "dim_categories",
    "dim_protocols",
    "dim_products",
    "dim_clients",
    "dim_stores",
    "dim_calendar",
    "fact_sells",
)


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}"


PRIMARY_KEYS: dict[str, str] = {
    "dim_countries": "country_id",
    "dim_regions": "region_id",
    "dim_cities": "city_id",
    "dim_categories": "category_id",
    "dim_protocols": "protocol_id",
    "dim_products": "product_id",
    "dim_clients": "client_id",
    "dim_stores": "store_id",
    "dim_calendar": "calendar_date",
    "fact_sells": "sell_id",
}

# Columns declared NOT NULL, apart from the primary keys.
REQUIRED_COLUMNS: tuple[tuple[str, str], ...] = (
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
)

UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("dim_countries", "country_name"),
    ("dim_categories", "category_name"),
    ("dim_protocols", "protocol_name"),
    ("dim_clients", "email"),
)

FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("dim_regions", "country_id", "dim_countries", "country_id"),
    ForeignKey("dim_cities", "region_id", "dim_regions", "region_id"),
    ForeignKey("dim_products", "category_id", "dim_categories", "category_id"),
    ForeignKey("dim_products", "protocol_id", "dim_protocols", "protocol_id"),
    ForeignKey("dim_clients", "city_id", "dim_cities", "city_id"),
    ForeignKey("dim_stores", "city_id", "dim_cities", "city_id"),
    ForeignKey("fact_sells", "sell_date", "dim_calendar", "calendar_date"),
    ForeignKey("fact_sells", "product_id", "dim_products", "product_id"),
    ForeignKey("fact_sells", "client_id", "dim_clients", "client_id"),
    ForeignKey("fact_sells", "store_id", "dim_stores", "store_id"),
)


@dataclass(frozen=True)
class ValueRule:
    name: str
    table: str
    column: str
    key: str


# CHECK rules: the column must be above zero; NULL passes.
VALUE_RULES: tuple[ValueRule, ...] = (
    ValueRule("unit_price_positive", "dim_products", "unit_price", "product_id"),
    ValueRule("quantity_positive", "fact_sells", "quantity", "sell_id"),
)
