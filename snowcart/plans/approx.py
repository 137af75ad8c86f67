"""Approximate summaries built from mergeable sketches.

The sketches are computed per key on the executors and merged, so the cost
is one pass over the sales and the shuffle carries sketches, not rows:

* distinct buying clients per store and month from HyperLogLog sketches;
* ticket quantiles per category from KLL sketches built per product and
  merged per category, so the fact table is never joined to the catalogue;
* the top products by number of sales from per-product counts, which the
  partial aggregation already reduces to one row per product and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowcart.functions.dates import year_month
from snowcart.plans.reports import product_category
from snowcart.warehouse import Warehouse

# HLL precision: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# KLL accuracy parameter: normalised rank error well under 0.5%.
KLL_K = 4000


def approx_distinct_clients_per_store_month(wh: Warehouse) -> DataFrame:
    """Estimated distinct buying clients per store and month of the calendar."""
    s = wh.sales_in_calendar()
    sketches = s.groupBy("store_id", year_month(F.col("sell_date")).alias("year_month")).agg(
        F.hll_sketch_agg("client_id", HLL_LG_K).alias("_hll")
    )
    return sketches.select("store_id", "year_month", F.hll_sketch_estimate("_hll").cast("double").alias("est_clients"))


def approx_ticket_quantiles(wh: Warehouse) -> DataFrame:
    """Approximate median and 90th percentile of the amount per sale in each category."""
    priced = wh.sales.where(F.col("total_price").isNotNull())
    per_product = priced.groupBy("product_id").agg(
        F.kll_sketch_agg_double(F.col("total_price").cast("double"), KLL_K).alias("_kll"),
        F.count(F.lit(1)).alias("_n"),
    )
    cats = product_category(wh).select("product_id", "category_name")
    merged = per_product.join(cats, "product_id").groupBy("category_name").agg(
        F.kll_merge_agg_double("_kll", KLL_K).alias("_kll"), F.sum("_n").alias("n_tickets")
    )
    return merged.select(
        "category_name",
        F.col("n_tickets").cast("long"),
        F.kll_sketch_get_quantile_double("_kll", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("_kll", F.lit(0.9)).alias("p90"),
    )


def approx_top_products(wh: Warehouse, k: int = 20) -> DataFrame:
    """The k products with the most sales and their sale counts."""
    counts = wh.sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_sales"))
    return counts.orderBy(F.desc("est_sales"), F.asc("product_id")).limit(k)
