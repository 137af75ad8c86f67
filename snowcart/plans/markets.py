"""Where clients live, where they buy and which technology they depend on.

Sales are summed per client and store, or per client and product, before any
dimension is joined, so a busy store or product costs no more than another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snowcart.plans.reports import sales_by
from snowcart.schema import MONEY_SUM
from snowcart.warehouse import Warehouse


def _or_zero(**kinds) -> list[Column]:
    return [F.coalesce(name, F.lit(0)).cast(kind).alias(name) for name, kind in kinds.items()]


def city_demand_coverage(wh: Warehouse) -> DataFrame:
    """What the residents of each city spend anywhere, beside what its own stores take.

    Cities without stores and buying residents are left out; a broken link to the
    country leaves its name NULL.
    """
    homes = wh.dim("dim_clients", "client_id", F.col("city_id").alias("home"))
    shops = wh.dim("dim_stores", "store_id", F.col("city_id").alias("place"))
    sales = sales_by(wh, "client_id", "store_id").join(homes, "client_id", "left").join(shops, "store_id", "left")
    demand = sales.groupBy(F.col("home").alias("city_id")).agg(
        F.count_distinct("client_id").alias("buying_residents"),
        F.sum("revenue").alias("resident_spend"),
        F.sum(F.when(F.col("home") == F.col("place"), F.col("revenue"))).alias("local_spend"),
    )
    supply = sales.groupBy(F.col("place").alias("city_id")).agg(F.sum("revenue").alias("store_revenue"))
    stores = shops.groupBy(F.col("place").alias("city_id")).agg(F.count(F.lit(1)).alias("stores"))
    regions = wh.dim("dim_regions", "region_id", "country_id")
    countries = wh.dim("dim_countries", "country_id", "country_name")
    cities = wh.dim("dim_cities", "city_id", "city_name", "region_id")
    cities = cities.join(regions, "region_id", "left").join(countries, "country_id", "left")
    for part in (stores, demand, supply):
        cities = cities.join(part, "city_id", "left")
    money = dict.fromkeys(("resident_spend", "local_spend", "store_revenue"), MONEY_SUM)
    return cities.where("stores is not null or buying_residents is not null").select(
        "city_id", "city_name", "country_name", *_or_zero(stores="long", buying_residents="long", **money)
    )


def protocol_sunset_impact(wh: Warehouse) -> DataFrame:
    """Clients and revenue of each protocol, and the part of clients who bought no other."""
    protocols = wh.dim("dim_protocols", "protocol_id", "protocol_name")
    uses = wh.dim("dim_products", "product_id", "protocol_id").join(protocols.select("protocol_id"), "protocol_id")
    bought = sales_by(wh, "client_id", "product_id").join(uses, "product_id")
    bought = bought.groupBy("client_id", "protocol_id").agg(F.sum("revenue").alias("spent"))
    # A client has one row per protocol here, so the window stays small.
    bought = bought.withColumn("alone", F.count(F.lit(1)).over(Window.partitionBy("client_id")) == 1)
    sums = bought.groupBy("protocol_id").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count_if("alone").alias("dependent_clients"),
        F.sum("spent").alias("revenue"),
        F.sum(F.when(F.col("alone"), F.col("spent"))).alias("dependent_revenue"),
    )
    products = uses.groupBy("protocol_id").agg(F.count(F.lit(1)).alias("products"))
    counts = dict.fromkeys(("products", "clients", "dependent_clients"), "long")
    return protocols.join(products, "protocol_id", "left").join(sums, "protocol_id", "left").select(
        "protocol_id", "protocol_name", *_or_zero(**counts, revenue=MONEY_SUM, dependent_revenue=MONEY_SUM)
    )


def home_city_proposals(wh: Warehouse) -> DataFrame:
    """A home city for each client whose own is missing or unknown: the one where they buy most often.

    Ties go to the city of the latest purchase, then to the smaller id.  Clients
    without a purchase in a known city get none.
    """
    cities = wh.dim("dim_cities", "city_id")
    lost = wh.dim("dim_clients", "client_id", "city_id").join(cities, "city_id", "left_anti")
    visits = wh.sales.groupBy("client_id", "store_id").agg(F.count(F.lit(1)).alias("n"), F.max("sell_date").alias("last"))
    visits = visits.join(lost.select("client_id"), "client_id", "left_semi")
    placed = visits.join(wh.dim("dim_stores", "store_id", "city_id").join(cities, "city_id"), "store_id")
    by_city = placed.groupBy("client_id", "city_id").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    best = F.max(F.struct("n", "last", (-F.col("city_id")).alias("place")))
    found = by_city.groupBy("client_id").agg(F.sum("n").alias("purchases"), best.alias("best"))
    return lost.join(found, "client_id", "left").select(
        "client_id",
        F.col("city_id").alias("old_city_id"),
        (-F.col("best.place")).alias("new_city_id"),
        F.coalesce("best.n", F.lit(0)).cast("long").alias("purchases_there"),
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
    )


def with_home_cities(clients: DataFrame, proposals: DataFrame) -> DataFrame:
    """``clients`` with the proposed cities filled in and marked by ``city_inferred``."""
    new = proposals.where("new_city_id is not null").select("client_id", "new_city_id")
    city = F.coalesce("new_city_id", "city_id")
    inferred = F.col("new_city_id").isNotNull()
    return clients.join(new, "client_id", "left").withColumns({"city_id": city, "city_inferred": inferred}).drop("new_city_id")
