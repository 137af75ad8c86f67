"""Table generators: the calendar, seed dimensions and synthetic sales.

Rows are produced on executors from ``spark.range`` or ``sequence``; random
draws are a seeded hash of the row id, so the output does not depend on the
number of partitions or on which executor computes a row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snowcart.functions.dates import quarter_of_month
from snowcart.operators.transforms import generated_column
from snowcart.schema import SCHEMAS


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def date_series(spark: SparkSession, start: dt.date | str, end: dt.date | str, name: str = "d") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    s, e = _as_date(start), _as_date(end)
    if e < s:
        raise ValueError(f"calendar end {e} is before its start {s}")
    days = (e - s).days + 1
    # spark.range spreads the days over partitions; no single-row explode.
    return spark.range(days).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias(name))


def generate_calendar(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """The calendar dimension: date, day, month, year and the derived quarter."""
    d = F.col("calendar_date")
    cal = date_series(spark, start, end, "calendar_date").select(
        d,
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
    )
    return generated_column(cal, "quarter", quarter_of_month(F.col("month"))).select(
        [F.col(f.name).cast(f.dataType) for f in SCHEMAS["dim_calendar"].fields]
    )


def random_integer(seed: int, column: str, row_id: Column, n: int) -> Column:
    """A repeatable uniform draw in 0..n-1 for each row.

    The first 15 hex digits of ``md5('<seed>:<column>:<row id>')`` read as a
    number, modulo ``n``; the column name keeps draws of different columns
    independent.
    """
    key = F.concat(F.lit(f"{seed}:{column}:"), row_id.cast("string"))
    return (F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long") % n).cast("long")


def generate_clients(spark: SparkSession, n: int = 50, cities: int = 5, seed: int = 42) -> DataFrame:
    """Clients 1..n named 'Cliente <i>' with email 'user<i>@example.com'.

    The home city is a uniform draw from 1..``cities``; every tenth client has none.
    """
    i = F.col("id")
    return spark.range(1, n + 1).select(
        i.alias("client_id"),
        F.concat(F.lit("Cliente "), i.cast("string")).alias("client_name"),
        F.concat(F.lit("user"), i.cast("string"), F.lit("@example.com")).alias("email"),
        F.when(i % 10 == 0, F.lit(None)).otherwise(random_integer(seed, "city_id", i, cities) + 1).alias("city_id"),
    )


def generate_sales(
    spark: SparkSession,
    n: int = 500,
    start: dt.date | str = "2025-01-01",
    days: int = 364,
    products: int = 7,
    clients: int = 50,
    stores: int = 5,
    max_quantity: int = 5,
    seed: int = 42,
) -> DataFrame:
    """``n`` unpriced sales with independent uniform date, product, client, store and quantity.

    Day offsets run 0..days-1 from ``start``; ``total_price`` is 0 until the
    sales are priced from the catalogue.
    """
    i = F.col("id")
    s = _as_date(start)
    return spark.range(1, n + 1).select(
        i.alias("sell_id"),
        F.date_add(F.lit(s), random_integer(seed, "sell_date", i, days).cast("int")).alias("sell_date"),
        (random_integer(seed, "product_id", i, products) + 1).alias("product_id"),
        (random_integer(seed, "client_id", i, clients) + 1).alias("client_id"),
        (random_integer(seed, "store_id", i, stores) + 1).alias("store_id"),
        (random_integer(seed, "quantity", i, max_quantity) + 1).alias("quantity"),
        F.lit(0).cast("decimal(18,2)").alias("total_price"),
    )


# The sample store's literal seed rows, in insertion order (ids follow from it).
SEED_COUNTRIES = ["United Kingdom", "Germany", "USA", "Japan", "Spain", "France"]
SEED_REGIONS = [("Greater London", 1), ("Berlin", 2), ("New York", 3), ("Kanto", 4), ("Catalonia", 5)]
SEED_CITIES = [("London", 1), ("Berlin", 2), ("New York City", 3), ("Tokyo", 4), ("Barcelona", 5)]
SEED_CATEGORIES = ["Sensor", "Actuador", "Hub"]
SEED_PROTOCOLS = ["Zigbee", "WiFi", "Matter", "Thread"]
SEED_STORE_CITIES = [1, 2, 3, 4, 5]
SEED_PRODUCTS = [
    ("Smart Thermostat Pro", 2, 3, "199.99"),
    ("Motion Sensor Eco", 1, 1, "25.50"),
    ("IoT Home Gateway v2", 3, 4, "89.00"),
    ("Smart Bulb Multi-color", 2, 2, "15.00"),
    ("Water Leak Detector", 1, 1, "30.00"),
    ("Smart Plug Matter", 2, 3, "45.00"),
    ("Humidity Sensor Plus", 1, 1, "19.99"),
]
# Corrections the load applies after seeding.
SEED_DELETED_COUNTRY = "France"
SEED_CITY_RENAME = ("New York City", "NYC")
SEED_PRODUCT_REPRICE = ("Smart Thermostat Pro", "189.99")


def seed_dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    """The seven fixed dimensions of the sample store, after its delete and two corrections."""
    from snowcart.operators.transforms import delete_where, update_where

    def numbered(name: str, rows: list[tuple]) -> DataFrame:
        fields = SCHEMAS[name].fields
        data = [(i + 1, *r) for i, r in enumerate(rows)]
        return spark.createDataFrame(data, SCHEMAS[name]).select([F.col(f.name) for f in fields])

    countries = numbered("dim_countries", [(c,) for c in SEED_COUNTRIES])
    countries = delete_where(countries, F.col("country_name") == SEED_DELETED_COUNTRY)
    cities = numbered("dim_cities", SEED_CITIES)
    cities = update_where(cities, F.col("city_name") == SEED_CITY_RENAME[0], {"city_name": F.lit(SEED_CITY_RENAME[1])})
    products = spark.createDataFrame(
        [(i + 1, n, c, p, Decimal(price)) for i, (n, c, p, price) in enumerate(SEED_PRODUCTS)], SCHEMAS["dim_products"]
    )
    name, price = SEED_PRODUCT_REPRICE
    products = update_where(products, F.col("product_name") == name, {"unit_price": F.lit(Decimal(price))})
    return {
        "dim_countries": countries,
        "dim_regions": numbered("dim_regions", SEED_REGIONS),
        "dim_cities": cities,
        "dim_categories": numbered("dim_categories", [(c,) for c in SEED_CATEGORIES]),
        "dim_protocols": numbered("dim_protocols", [(p,) for p in SEED_PROTOCOLS]),
        "dim_stores": numbered("dim_stores", [(c,) for c in SEED_STORE_CITIES]),
        "dim_products": products,
    }


def sample_tables(spark: SparkSession, clients: int = 50, sales: int = 500, seed: int = 42) -> dict[str, DataFrame]:
    """The sample store's full load: seed dimensions, clients, and sales priced from the catalogue.

    Sales fall in 2025 (offsets 0..363, so none on 31 December) and are
    loaded on their sale day; ``total_price`` is quantity times the corrected
    list price.
    """
    tables = seed_dimensions(spark)
    tables["dim_clients"] = generate_clients(spark, clients, cities=5, seed=seed)
    raw = generate_sales(spark, sales, seed=seed)
    prices = tables["dim_products"].select("product_id", "unit_price")
    priced = raw.drop("total_price").join(prices, "product_id", "left").withColumn(
        "total_price", (F.col("quantity") * F.col("unit_price")).cast("decimal(18,2)")
    )
    tables["fact_sells"] = priced.select(
        "sell_id", "sell_date", "product_id", "client_id", "store_id", "quantity", "total_price",
        F.col("sell_date").cast("timestamp").alias("loaded_at"),
    )
    return tables
