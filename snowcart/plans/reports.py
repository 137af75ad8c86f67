"""The warehouse's standing reports and its two saved views.

Every report reads ``wh.sales``: the feed reduced to one current row per
sale.  Where a report groups sales by a dimension attribute, the sales are
first aggregated on the foreign key (partial aggregation on each executor,
then one shuffle of at most one row per key and partition) and only the
small aggregate is joined to the dimension chain.  A join of the full fact
table to a growing dimension would shuffle every sale and put the one hot
product or client on a single task; the aggregate-first plan has no skew.

Ties in every ordered report are broken by the grouping key, ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snowcart.functions.dates import day_month_year
from snowcart.functions.money import money_sum, percent_text, rounded_mean, share_hundredths
from snowcart.schema import MONEY_SUM
from snowcart.sources.tables import replace_view
from snowcart.warehouse import Warehouse

GLOBAL_PERFORMANCE_VIEW = "global_performance_summary"
CLIENT_SALES_VIEW = "client_sales_search"


# --- shared dimension chains -------------------------------------------------


def store_geography(wh: Warehouse) -> DataFrame:
    """store_id -> city, region and country, inner joins (a broken link drops the store)."""
    cities = wh.dim("dim_cities", "city_id", "city_name", "region_id")
    regions = wh.dim("dim_regions", "region_id", "region_name", "country_id")
    countries = wh.dim("dim_countries", "country_id", "country_name")
    stores = wh.dim("dim_stores", "store_id", "city_id")
    return stores.join(cities, "city_id").join(regions, "region_id").join(countries, "country_id")


def client_geography(wh: Warehouse) -> DataFrame:
    """client_id -> home city, region and country, inner joins."""
    cities = wh.dim("dim_cities", "city_id", "region_id")
    regions = wh.dim("dim_regions", "region_id", "country_id")
    countries = wh.dim("dim_countries", "country_id")
    clients = wh.dim("dim_clients", "client_id", "city_id")
    chain = clients.join(cities, "city_id").join(regions, "region_id").join(countries, "country_id")
    return chain.select("client_id", F.col("country_id").alias("home_country_id"))


def product_protocol(wh: Warehouse) -> DataFrame:
    """product_id -> product_name, unit_price, protocol_name (inner join)."""
    protocols = wh.dim("dim_protocols", "protocol_id", "protocol_name")
    products = wh.dim("dim_products", "product_id", "product_name", "unit_price", "protocol_id")
    return products.join(protocols, "protocol_id").drop("protocol_id")


def product_category(wh: Warehouse) -> DataFrame:
    """product_id -> product_name, category_id, category_name (inner join)."""
    categories = wh.dim("dim_categories", "category_id", "category_name")
    products = wh.dim("dim_products", "product_id", "product_name", "category_id")
    return products.join(categories, "category_id")


def sales_by(wh: Warehouse, *keys: str, sales: DataFrame | None = None) -> DataFrame:
    """Per-key measures of the sales: n_sales, units, revenue, n_priced."""
    s = wh.sales if sales is None else sales
    return s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("quantity").alias("units"),
        F.sum("total_price").alias("revenue"),
        F.count("total_price").alias("n_priced"),
    )


def rollup_measures() -> list:
    """Re-aggregate the measures of ``sales_by`` after a join."""
    return [
        F.sum("n_sales").alias("n_sales"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("n_priced").alias("n_priced"),
    ]


# --- the reports -------------------------------------------------------------


def daily_sales_volume(wh: Warehouse) -> DataFrame:
    """Units sold per day with sales, printed as dd/MM/yyyy and 'N units', by date."""
    daily = wh.sales.groupBy("sell_date").agg(F.sum("quantity").alias("units"))
    return daily.orderBy("sell_date").select(
        day_month_year(F.col("sell_date")).alias("formatted_date"),
        F.concat(F.col("units").cast("string"), F.lit(" units")).alias("total_daily_sales"),
    )


def best_selling_product(wh: Warehouse, k: int = 1) -> DataFrame:
    """The ``k`` product names with the most units; products sharing a name merge."""
    per_product = wh.sales.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    names = wh.dim("dim_products", "product_id", "product_name")
    by_name = per_product.join(names, "product_id").groupBy("product_name").agg(
        F.sum("units").cast("long").alias("units_sold")
    )
    return by_name.orderBy(F.desc("units_sold"), F.asc("product_name")).limit(k)


def protocol_demand(wh: Warehouse) -> DataFrame:
    """Number of sales (rows, not units) per device protocol, most first."""
    per_product = wh.sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    protocols = wh.dim("dim_protocols", "protocol_id", "protocol_name")
    products = wh.dim("dim_products", "product_id", "protocol_id")
    out = (
        per_product.join(products, "product_id")
        .join(protocols, "protocol_id")
        .groupBy("protocol_name")
        .agg(F.sum("n").cast("long").alias("total_sells"))
    )
    return out.orderBy(F.desc("total_sells"), F.asc("protocol_name"))


def clients_missing_city(wh: Warehouse) -> DataFrame:
    """Clients whose city is NULL or resolves to no city row; city_name is always NULL."""
    cities = wh.dim("dim_cities", "city_id")
    # left_anti keeps NULL keys, which never match: exactly the clients without a city.
    ghosts = wh["dim_clients"].join(cities, "city_id", "left_anti")
    return ghosts.select("client_name", "email", F.lit(None).cast("string").alias("city_name"))


def quarterly_seasonality(wh: Warehouse) -> DataFrame:
    """Units per product name in each calendar quarter (years pooled), zero-filled."""
    q = F.quarter("sell_date")
    per_product = wh.sales_in_calendar().groupBy("product_id").agg(
        *[F.sum(F.when(q == i, F.col("quantity")).otherwise(0)).alias(f"q{i}") for i in range(1, 5)]
    )
    names = wh.dim("dim_products", "product_id", "product_name")
    by_name = per_product.join(names, "product_id").groupBy("product_name").agg(
        *[F.sum(f"q{i}").alias(f"q{i}") for i in range(1, 5)]
    )
    labels = ["q1_jan_mar", "q2_apr_jun", "q3_jul_sep", "q4_oct_dec"]
    out = by_name.select(
        F.col("product_name").alias("product"),
        *[F.col(f"q{i + 1}").cast("long").alias(labels[i]) for i in range(4)],
        (F.col("q1") + F.col("q2") + F.col("q3") + F.col("q4")).cast("long").alias("annual_total"),
    )
    return out.orderBy(F.desc("annual_total"), F.asc("product"))


def premium_products(wh: Warehouse) -> DataFrame:
    """Units and revenue of products priced strictly above the catalogue's mean price.

    The mean is over every product with a price, sold or not; the comparison
    ``price * n > sum`` is exact, with no rounded mean in between.
    """
    products = wh["dim_products"]
    price_sum = products.select(F.sum("unit_price")).scalar()
    price_n = products.select(F.count("unit_price")).scalar()
    premium = products.where(F.col("unit_price") * price_n > price_sum).select(
        "product_id", "product_name", "unit_price"
    )
    per_product = wh.sales.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue")
    )
    out = premium.join(per_product, "product_id")
    return out.orderBy(F.desc("revenue"), F.asc("product_id")).select(
        "product_name",
        "unit_price",
        F.col("units").cast("long").alias("total_units_sold"),
        F.round("revenue", 2).cast(MONEY_SUM).alias("total_revenue_generated"),
    )


def quarterly_trend(wh: Warehouse) -> DataFrame:
    """Number of sales and exact revenue per year and quarter of the calendar."""
    d = F.col("sell_date")
    return (
        wh.sales_in_calendar()
        .groupBy(F.year(d).cast("int").alias("year"), F.quarter(d).cast("int").alias("quarter"))
        .agg(F.count(F.lit(1)).alias("total_orders"), money_sum("total_price").alias("quarterly_revenue"))
    )


def _market_share(grouped: DataFrame, revenue: str) -> DataFrame:
    """Add the percentage of all revenue as text; the total is over the small aggregate."""
    total = grouped.withColumn("_total", F.sum(revenue).over(Window.partitionBy()))
    return total.withColumn(
        "percentage_of_global_sales", percent_text(share_hundredths(revenue, "_total"))
    ).drop("_total")


def country_market_share(wh: Warehouse) -> DataFrame:
    """Revenue per store country with its share of all revenue, largest first."""
    per_store = wh.sales.groupBy("store_id").agg(F.sum("total_price").alias("revenue"))
    by_country = (
        per_store.join(store_geography(wh), "store_id")
        .groupBy("country_name")
        .agg(money_sum("revenue").alias("total_revenue"))
    )
    out = _market_share(by_country, "total_revenue")
    return out.orderBy(F.desc("total_revenue"), F.asc("country_name"))


def repeat_client_ticket(wh: Warehouse, min_purchases: int = 2) -> DataFrame:
    """Purchase count and mean ticket of clients with at least ``min_purchases`` sales."""
    per_client = sales_by(wh, "client_id").where(F.col("n_sales") >= min_purchases)
    clients = wh.dim("dim_clients", "client_id", "client_name")
    out = per_client.join(clients, "client_id").select(
        "client_id",
        "client_name",
        F.col("n_sales").alias("purchase_count"),
        rounded_mean("revenue", "n_priced").alias("avg_customer_ticket"),
    )
    return out.orderBy(F.desc_nulls_last("avg_customer_ticket"), F.asc("client_id")).drop("client_id")


def category_revenue(wh: Warehouse) -> DataFrame:
    """Units and exact revenue per product category, largest revenue first."""
    per_product = wh.sales.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue")
    )
    out = (
        per_product.join(product_category(wh), "product_id")
        .groupBy("category_name")
        .agg(F.sum("units").cast("long").alias("units_sold"), money_sum("revenue").alias("total_income"))
    )
    return out.orderBy(F.desc("total_income"), F.asc("category_name"))


def global_performance_summary(wh: Warehouse, register: bool = True) -> DataFrame:
    """Saved view: count, units, revenue and mean ticket per store country and category."""
    per_pair = sales_by(wh, "store_id", "product_id")
    stores = store_geography(wh).select("store_id", "country_name")
    products = product_category(wh).select("product_id", "category_name")
    out = (
        per_pair.join(stores, "store_id")
        .join(products, "product_id")
        .groupBy(F.col("country_name").alias("country"), F.col("category_name").alias("category"))
        .agg(*rollup_measures())
        .select(
            "country",
            "category",
            F.col("n_sales").cast("long").alias("sales_count"),
            F.col("units").cast("long").alias("total_units"),
            F.round("revenue", 2).cast(MONEY_SUM).alias("total_revenue"),
            rounded_mean("revenue", "n_priced").alias("avg_ticket"),
        )
    )
    return replace_view(out, GLOBAL_PERFORMANCE_VIEW) if register else out


def client_sales_search(wh: Warehouse, register: bool = True) -> DataFrame:
    """Saved view: one denormalised row per sale (client, product, paid, date, store city, technology)."""
    # Sales meet each table by itself, whose stored size tells Spark that it is small enough to broadcast.
    # Clients, the largest, come first: a shuffle for them then carries no names.
    out = (
        wh.sales.select("client_id", "product_id", "store_id", "quantity", "total_price", "sell_date")
        .join(wh.dim("dim_clients", "client_id", "client_name", "email"), "client_id")
        .join(wh.dim("dim_products", "product_id", "product_name", "unit_price", "protocol_id"), "product_id")
        .join(wh.dim("dim_protocols", "protocol_id", "protocol_name"), "protocol_id")
        .join(wh.dim("dim_stores", "store_id", "city_id"), "store_id")
        .join(wh.dim("dim_cities", "city_id", "city_name"), "city_id")
        .select(
            F.col("client_name").alias("client"),
            F.col("email").alias("contact"),
            F.col("product_name").alias("product"),
            "unit_price",
            "quantity",
            F.col("total_price").alias("total_paid"),
            F.col("sell_date").alias("date"),
            F.col("city_name").alias("store_city"),
            F.col("protocol_name").alias("technology"),
        )
    )
    return replace_view(out, CLIENT_SALES_VIEW) if register else out


def client_purchase_history(wh: Warehouse, client_name: str) -> DataFrame:
    """Every purchase of the clients named exactly ``client_name``: rows of the search view.

    The view is registered as usual, but the rows are computed from the few
    sales that concern those clients: a sale qualifies only if its current
    copy names one of them, so only sale ids with at least one such copy
    need reducing.  Those ids are found with a semi join against the matching
    clients (the name filter reaches the client scan), and the reduction then
    shuffles their copies only, never the whole feed.
    """
    view = client_sales_search(wh)
    if wh.sales_reduced:
        return view.where(F.col("client") == F.lit(client_name))
    named = wh["dim_clients"].where(F.col("client_name") == F.lit(client_name)).select("client_id")
    fact = wh["fact_sells"]
    touched = fact.join(named, "client_id", "left_semi").select("sell_id").distinct()
    subset = wh.with_table("fact_sells", fact.join(touched, "sell_id", "left_semi"))
    view = client_sales_search(subset, register=False)
    return view.where(F.col("client") == F.lit(client_name))
