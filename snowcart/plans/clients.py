"""Client and product analytics: top-k rankings, per-client summaries,
monthly retention cohorts, purchase intervals and co-purchase pairs.

Rankings use ``row_number`` filtered to k; Spark plans that as a partial
group limit on each executor before the shuffle, so a category with millions
of products ships at most k candidates per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snowcart.functions.money import money_sum, rounded_mean
from snowcart.plans.reports import product_category
from snowcart.warehouse import Warehouse


def top_products_per_category(wh: Warehouse, k: int = 5) -> DataFrame:
    """The k products with the most units in every category (ties by product id)."""
    per_product = wh.sales.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("units"))
    ranked = per_product.join(product_category(wh), "product_id")
    w = Window.partitionBy("category_name").orderBy(F.desc("units"), F.asc("product_id"))
    top = ranked.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.select("category_name", "rank", "product_id", "product_name", "units")


def top_clients_by_spend(wh: Warehouse, k: int = 100) -> DataFrame:
    """The k clients with the highest total spend, with their purchase counts."""
    per_client = wh.sales.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("purchase_count"), money_sum("total_price").alias("total_spend")
    )
    clients = wh.dim("dim_clients", "client_id", "client_name")
    ranked = per_client.where(F.col("total_spend").isNotNull()).join(clients, "client_id")
    order = [F.desc("total_spend"), F.asc("client_id")]
    top = ranked.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "client_id",
        "client_name",
        "purchase_count",
        "total_spend",
    )


def client_purchase_summary(wh: Warehouse, as_of: dt.date | None = None) -> DataFrame:
    """One line per buying client: first and last purchase, counts, units, spend, products."""
    ref = as_of or wh.calendar_end
    per_client = wh.sales.groupBy("client_id").agg(
        F.min("sell_date").alias("first_purchase"),
        F.max("sell_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum("quantity").cast("long").alias("units"),
        money_sum("total_price").alias("total_spend"),
        F.countDistinct("product_id").alias("distinct_products"),
    )
    clients = wh.dim("dim_clients", "client_id", "client_name")
    out = per_client.join(clients, "client_id")
    return out.select(
        "client_id",
        "client_name",
        "first_purchase",
        "last_purchase",
        "purchase_count",
        "units",
        "total_spend",
        "distinct_products",
        F.datediff(F.lit(ref), F.col("last_purchase")).cast("int").alias("days_since_last"),
    )


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d) - 1


def client_first_purchase_cohorts(wh: Warehouse) -> DataFrame:
    """Clients by month of first purchase, and how many buy in each later month."""
    last = wh.calendar_end.year * 12 + wh.calendar_end.month - 1
    active = wh.sales_in_calendar().select("client_id", _month_index(F.col("sell_date")).alias("m")).distinct()
    first = active.groupBy("client_id").agg(F.min("m").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(first, "client_id")
        .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_clients"))
    )
    grid = sizes.select(
        "cohort", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("cohort"))).alias("month_offset")
    )
    out = grid.join(counts, ["cohort", "month_offset"], "left")
    cohort_month = F.format_string("%04d-%02d", (F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12) + 1)
    return out.select(
        cohort_month.alias("cohort_month"),
        F.col("month_offset").cast("int"),
        F.col("cohort_size").cast("long"),
        F.coalesce("active_clients", F.lit(0)).cast("long").alias("active_clients"),
    )


def repeat_purchase_interval(wh: Warehouse) -> DataFrame:
    """Per client with two or more purchase days: the mean and largest gap in days.

    The window runs over a client's distinct purchase days, which are bounded
    by the number of calendar days however many sales the client has.
    """
    days = wh.sales.select("client_id", "sell_date").distinct()
    w = Window.partitionBy("client_id").orderBy("sell_date")
    gaps = days.withColumn("_gap", F.datediff("sell_date", F.lag("sell_date").over(w)))
    out = gaps.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("sell_date").alias("_first"),
        F.max("sell_date").alias("_last"),
        F.max("_gap").alias("max_gap_days"),
    )
    return out.where(F.col("purchase_days") >= 2).select(
        "client_id",
        "purchase_days",
        (F.datediff("_last", "_first") / (F.col("purchase_days") - 1)).cast("double").alias("mean_gap_days"),
        F.col("max_gap_days").cast("int"),
    )


def product_co_purchase_pairs(wh: Warehouse, min_baskets: int = 3) -> DataFrame:
    """Unordered product pairs bought by one client on one day in at least ``min_baskets`` baskets.

    Exact pruning first: a product in fewer than ``min_baskets`` baskets can
    be in no qualifying pair, and a basket left with one product yields no
    pair.  The self-join on the basket key then emits each co-purchase once
    (product_a < product_b); adaptive execution splits a skewed basket key
    over several tasks, and the pair counts are combined partially.
    """
    items = wh.sales.select("client_id", "sell_date", "product_id").distinct()
    frequent = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_b")).where(F.col("_b") >= min_baskets)
    items = items.join(frequent.select("product_id"), "product_id", "left_semi")
    sizes = items.groupBy("client_id", "sell_date").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") >= 2)
    items = items.join(sizes.select("client_id", "sell_date"), ["client_id", "sell_date"], "left_semi")
    a = items.select("client_id", "sell_date", F.col("product_id").alias("product_a"))
    b = items.select("client_id", "sell_date", F.col("product_id").alias("product_b"))
    pairs = a.join(b, ["client_id", "sell_date"]).where(F.col("product_a") < F.col("product_b"))
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    return counts.where(F.col("baskets") >= min_baskets)


def basket_size_distribution(wh: Warehouse) -> DataFrame:
    """Baskets (one client on one day) by their number of distinct products.

    Per size: baskets, units, revenue and the mean basket revenue, rounded
    half away from zero to cents.  Two aggregations: per basket, then per size.
    """
    baskets = wh.sales.groupBy("client_id", "sell_date").agg(
        F.countDistinct("product_id").alias("products"),
        F.sum("quantity").alias("units"),
        F.sum("total_price").alias("revenue"),
    )
    per_size = baskets.groupBy("products").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count("revenue").alias("_priced"),
    )
    return per_size.select(
        F.col("products").cast("long").alias("distinct_products"),
        "baskets",
        "units",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        rounded_mean("revenue", "_priced").alias("avg_basket_revenue"),
    )


# Segment of a client from its recency (r) and frequency (f) scores, 1 to 5; first match wins.
RFM_SEGMENTS = (
    ("champions", lambda r, f: (r >= 4) & (f >= 4)),
    ("loyal", lambda r, f: f >= 4),
    ("promising", lambda r, f: (r >= 4) & (f <= 2)),
    ("at_risk", lambda r, f: (r <= 2) & (f >= 3)),
    ("hibernating", lambda r, f: (r <= 2) & (f <= 2)),
)
RFM_OTHERWISE = "needs_attention"


def _score(value: F.Column, cuts: list, higher_is_better: bool = True) -> F.Column:
    """1..5: one plus the number of the four cut points below the value."""
    below = sum((F.when(value > F.lit(c), 1).otherwise(0) for c in cuts), F.lit(1))
    return (below if higher_is_better else F.lit(6) - below).cast("int")


def client_rfm_segments(wh: Warehouse, as_of: dt.date | None = None) -> DataFrame:
    """Recency, frequency and monetary quintile scores per buying client, and a segment.

    The quintile cut points come from one approximate-percentile aggregate
    over the clients (mergeable summaries, no global sort); the twelve cut
    values are read back as one row and each client is scored against them
    in a projection.
    """
    ref = as_of or wh.calendar_end
    per = wh.sales.groupBy("client_id").agg(
        F.max("sell_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(38,2)").alias("monetary"),
    )
    per = per.join(wh.dim("dim_clients", "client_id"), "client_id", "left_semi").withColumn(
        "recency_days", F.datediff(F.lit(ref), F.col("_last"))
    )
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = per.agg(
        F.percentile_approx("recency_days", probs).alias("r"),
        F.percentile_approx("frequency", probs).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), probs).alias("m"),
    ).first()
    if cuts is None or cuts["r"] is None:
        cuts = {"r": [0] * 4, "f": [0] * 4, "m": [0.0] * 4}
    r = _score(F.col("recency_days"), cuts["r"], higher_is_better=False)
    f = _score(F.col("frequency"), cuts["f"])
    m = _score(F.col("monetary").cast("double"), cuts["m"])
    scored = per.select(
        "client_id", "recency_days", "frequency", "monetary",
        r.alias("r_score"), f.alias("f_score"), m.alias("m_score"),
    )
    segment = F.lit(RFM_OTHERWISE)
    for name, rule in reversed(RFM_SEGMENTS):
        segment = F.when(rule(F.col("r_score"), F.col("f_score")), F.lit(name)).otherwise(segment)
    return scored.withColumn("segment", segment)
