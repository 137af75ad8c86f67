"""Revenue by the store geography: market shares by region and city, a
country/region/city rollup, cross-border buying, store ranks and protocol
adoption per country.

Sales are always aggregated on ``store_id`` (or ``store_id`` and one other
key) before the geography chain is joined, so the joins see one row per
store, never one per sale, and the busiest store costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snowcart.functions.money import money_sum, percent_text, share_decimal, share_hundredths
from snowcart.operators.transforms import running_sum_within_groups
from snowcart.plans.reports import client_geography, product_protocol, sales_by, store_geography
from snowcart.warehouse import Warehouse


def _store_revenue(wh: Warehouse) -> DataFrame:
    return sales_by(wh, "store_id").join(store_geography(wh), "store_id")


def region_market_share(wh: Warehouse) -> DataFrame:
    """Revenue per store region (told apart by id) with its share of all revenue as text."""
    by_region = _store_revenue(wh).groupBy("region_id", "region_name", "country_name").agg(
        money_sum("revenue").alias("total_revenue")
    )
    total = by_region.withColumn("_total", F.sum("total_revenue").over(Window.partitionBy()))
    out = total.select(
        "region_id",
        "region_name",
        "country_name",
        "total_revenue",
        percent_text(share_hundredths("total_revenue", "_total")).alias("percentage_of_global_sales"),
    )
    return out.orderBy(F.desc("total_revenue"), F.asc("region_id"))


def city_market_share(wh: Warehouse) -> DataFrame:
    """Revenue per store city with its share of its own country's revenue."""
    by_city = _store_revenue(wh).groupBy("city_id", "city_name", "country_id", "country_name").agg(
        money_sum("revenue").alias("total_revenue")
    )
    total = by_city.withColumn("_total", F.sum("total_revenue").over(Window.partitionBy("country_id")))
    return total.select(
        "city_id",
        "city_name",
        "country_name",
        "total_revenue",
        share_decimal("total_revenue", "_total").alias("share_of_country"),
    )


def geography_revenue_rollup(wh: Warehouse) -> DataFrame:
    """Units, revenue and sales at city, region and country level plus a grand total."""
    per_store = _store_revenue(wh)
    rolled = per_store.rollup("country_id", "region_id", "city_id").agg(
        F.sum("n_sales").cast("long").alias("sales_count"),
        F.sum("units").cast("long").alias("units"),
        money_sum("revenue").alias("revenue"),
        F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, "city")
        .when(F.col("_g") == 1, "region")
        .when(F.col("_g") == 3, "country")
        .otherwise("all")
    )
    return rolled.select(
        level.alias("level"), "country_id", "region_id", "city_id", "sales_count", "units", "revenue"
    )


def cross_border_purchases(wh: Warehouse) -> DataFrame:
    """Sales by the client's home country and the store's country."""
    per_pair = sales_by(wh, "client_id", "store_id")
    stores = store_geography(wh).select("store_id", F.col("country_id").alias("store_country_id"))
    out = (
        per_pair.join(client_geography(wh), "client_id")
        .join(stores, "store_id")
        .groupBy("home_country_id", "store_country_id")
        .agg(
            F.sum("n_sales").cast("long").alias("sales_count"),
            F.sum("units").cast("long").alias("units"),
            money_sum("revenue").alias("revenue"),
        )
    )
    return out.select(
        "home_country_id",
        "store_country_id",
        (F.col("home_country_id") != F.col("store_country_id")).alias("is_cross_border"),
        "sales_count",
        "units",
        "revenue",
    )


def store_revenue_rank(wh: Warehouse) -> DataFrame:
    """Each store's units and revenue with its revenue rank inside its country (1, 1, 3).

    The rank is one plus the number of stores of the country with more
    revenue (NULL revenue last).  It is computed on the distinct revenue
    values of each country with a range-partitioned running count, so a
    country with most of the stores is not ranked on one task.
    """
    cities = wh.dim("dim_cities", "city_id", "region_id")
    regions = wh.dim("dim_regions", "region_id", "country_id")
    stores = wh.dim("dim_stores", "store_id", "city_id").join(cities, "city_id").join(regions, "region_id")
    per_store = sales_by(wh, "store_id").join(stores.select("store_id", "country_id"), "store_id").select(
        "store_id",
        "country_id",
        F.col("units").cast("long").alias("units"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
    )
    values = per_store.groupBy("country_id", "revenue").agg(F.count(F.lit(1)).alias("_stores"))
    ahead = running_sum_within_groups(
        values, "country_id", [F.col("revenue").desc_nulls_last()], "_stores", "_ahead"
    ).select(
        F.col("country_id").alias("_cid"), F.col("revenue").alias("_rev"), (F.col("_ahead") + 1).cast("int").alias("revenue_rank")
    )
    on = (F.col("country_id") == F.col("_cid")) & F.col("revenue").eqNullSafe(F.col("_rev"))
    return per_store.join(ahead, on).select("store_id", "country_id", "units", "revenue", "revenue_rank")


def protocol_adoption_by_country(wh: Warehouse) -> DataFrame:
    """Sales and units per protocol in each store country, with the protocol's unit share."""
    per_pair = sales_by(wh, "store_id", "product_id")
    products = product_protocol(wh).select("product_id", "protocol_name")
    stores = store_geography(wh).select("store_id", "country_name")
    out = (
        per_pair.join(products, "product_id")
        .join(stores, "store_id")
        .groupBy("country_name", "protocol_name")
        .agg(F.sum("n_sales").cast("long").alias("total_sells"), F.sum("units").cast("long").alias("units"))
    )
    country_units = F.sum("units").over(Window.partitionBy("country_name"))
    return out.select(
        "country_name",
        "protocol_name",
        "total_sells",
        "units",
        F.when(country_units == 0, F.lit(None)).otherwise(F.col("units") / country_units).cast("double").alias(
            "unit_share"
        ),
    )
