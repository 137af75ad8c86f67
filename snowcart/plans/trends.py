"""Sales over time: per store and day, by weekday, by month and quarter with
the change from the period before, a trailing seven-day average, each
product name's peak quarter and protocol shares per quarter.

Periods without sales are filled from the calendar, which is a fixed-size
table (one row per day of the span), so the window functions that compare
neighbouring periods run over at most a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snowcart.functions.money import money_sum
from snowcart.plans.reports import product_protocol
from snowcart.schema import MONEY_SUM
from snowcart.warehouse import Warehouse


def store_daily_volume(wh: Warehouse) -> DataFrame:
    """Sales and units per store and day with sales (every sale used as it is)."""
    return wh.sales.groupBy("store_id", "sell_date").agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("quantity").cast("long").alias("units")
    )


def _iso_weekday(d) -> F.Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(d) + 1).cast("int")


def sales_by_weekday(wh: Warehouse) -> DataFrame:
    """Sales, units and revenue per weekday, with units per calendar day of that weekday."""
    days = wh["dim_calendar"].groupBy(_iso_weekday(F.col("calendar_date")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("_days")
    )
    per_day = wh.sales_in_calendar().groupBy(_iso_weekday(F.col("sell_date")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("quantity").cast("long").alias("units"),
        money_sum("total_price").alias("revenue"),
    )
    return per_day.join(F.broadcast(days), "weekday").select(
        "weekday", "sales_count", "units", "revenue", (F.col("units") / F.col("_days")).alias("units_per_day")
    )


def _change_pct(cur: str, prev: str) -> F.Column:
    c, p = F.col(cur).cast("double"), F.col(prev).cast("double")
    return F.when(F.col(prev).isNull() | (F.col(prev) == 0), F.lit(None)).otherwise((c - p) * 100.0 / p)


def monthly_revenue_trend(wh: Warehouse) -> DataFrame:
    """Every month of the span with sales, units, revenue and the change from the month before."""
    months = wh["dim_calendar"].select("year", "month").distinct()
    d = F.col("sell_date")
    sums = wh.sales_in_calendar().groupBy(
        F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("quantity").alias("units"),
        F.sum("total_price").alias("revenue"),
    )
    filled = F.broadcast(months).join(sums, ["year", "month"], "left").select(
        "year",
        "month",
        F.coalesce("sales_count", F.lit(0)).cast("long").alias("sales_count"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )
    w = Window.orderBy("year", "month")
    prev = filled.withColumn("_prev", F.lag("revenue").over(w))
    return prev.select(
        "year", "month", "sales_count", "units", "revenue", _change_pct("revenue", "_prev").alias("revenue_change_pct")
    )


def quarter_over_quarter_growth(wh: Warehouse) -> DataFrame:
    """Every quarter of the span with its revenue beside the previous quarter's."""
    quarters = wh["dim_calendar"].select("year", "quarter").distinct()
    d = F.col("sell_date")
    sums = wh.sales_in_calendar().groupBy(
        F.year(d).cast("int").alias("year"), F.quarter(d).cast("int").alias("quarter")
    ).agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_price").alias("revenue"))
    filled = F.broadcast(quarters).join(sums, ["year", "quarter"], "left").select(
        "year",
        "quarter",
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )
    w = Window.orderBy("year", "quarter")
    prev = filled.withColumn("previous_revenue", F.lag("revenue").over(w).cast(MONEY_SUM))
    return prev.select(
        "year",
        "quarter",
        "total_orders",
        "revenue",
        "previous_revenue",
        _change_pct("revenue", "previous_revenue").alias("growth_pct"),
    )


def daily_units_moving_average(wh: Warehouse) -> DataFrame:
    """Units on every calendar day and their trailing seven-day mean (days in the span only)."""
    daily = wh.sales_in_calendar().groupBy(F.col("sell_date").alias("calendar_date")).agg(
        F.sum("quantity").alias("units")
    )
    days = wh["dim_calendar"].select("calendar_date")
    filled = days.join(daily, "calendar_date", "left").select(
        "calendar_date", F.coalesce("units", F.lit(0)).cast("long").alias("units")
    )
    w = Window.orderBy("calendar_date").rowsBetween(-6, 0)
    return filled.select("calendar_date", "units", F.avg("units").over(w).cast("double").alias("units_7d_avg"))


def quarter_units_by_name(wh: Warehouse) -> DataFrame:
    """Units per product name in each quarter of the year (years pooled): q1..q4."""
    q = F.quarter("sell_date")
    per_product = wh.sales_in_calendar().groupBy("product_id").agg(
        *[F.sum(F.when(q == i, F.col("quantity")).otherwise(0)).alias(f"q{i}") for i in range(1, 5)]
    )
    names = wh.dim("dim_products", "product_id", "product_name")
    return per_product.join(names, "product_id").groupBy("product_name").agg(
        *[F.sum(f"q{i}").cast("long").alias(f"q{i}") for i in range(1, 5)]
    )


def product_peak_quarter(wh: Warehouse) -> DataFrame:
    """Each product name's quarter with the most units (ties to the earliest)."""
    by_name = quarter_units_by_name(wh)
    qs = [F.col(f"q{i}") for i in range(1, 5)]
    peak = F.greatest(*qs)
    quarter = F.when(qs[0] == peak, 1).when(qs[1] == peak, 2).when(qs[2] == peak, 3).otherwise(4)
    return by_name.select(
        F.col("product_name").alias("product"),
        quarter.cast("int").alias("peak_quarter"),
        peak.cast("long").alias("peak_units"),
        (qs[0] + qs[1] + qs[2] + qs[3]).cast("long").alias("annual_total"),
    )


def protocol_share_by_quarter(wh: Warehouse) -> DataFrame:
    """Units and sales per protocol in each year and quarter, with the share of the quarter's units."""
    d = F.col("sell_date")
    per_product = wh.sales_in_calendar().groupBy(
        F.year(d).cast("int").alias("year"), F.quarter(d).cast("int").alias("quarter"), "product_id"
    ).agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("n"))
    protocols = product_protocol(wh).select("product_id", "protocol_name")
    out = (
        per_product.join(protocols, "product_id")
        .groupBy("year", "quarter", "protocol_name")
        .agg(F.sum("units").cast("long").alias("units"), F.sum("n").cast("long").alias("total_sells"))
    )
    q_units = F.sum("units").over(Window.partitionBy("year", "quarter"))
    return out.select(
        "year",
        "quarter",
        "protocol_name",
        "units",
        "total_sells",
        F.when(q_units == 0, F.lit(None)).otherwise(F.col("units") / q_units).cast("double").alias("unit_share"),
    )


def sales_late_arrivals(wh: Warehouse) -> DataFrame:
    """Sales and units per store and delay band (how late sales reach the warehouse).

    The delay runs from the sale day at 00:00 UTC to arrival; the bands are
    below 2 days (negative included), 2 to 7, 7 to 30 and 30 days or more,
    lower bounds inclusive.
    """
    delay = F.col("loaded_at").cast("long") - F.col("sell_date").cast("timestamp").cast("long")
    day = 86400
    band = (
        F.when(delay < 2 * day, "under_2d")
        .when(delay < 7 * day, "2_to_7d")
        .when(delay < 30 * day, "7_to_30d")
        .otherwise("30d_plus")
    )
    return wh.sales.groupBy("store_id", band.alias("delay_band")).agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("quantity").cast("long").alias("units")
    )


def store_year_over_year(wh: Warehouse) -> DataFrame:
    """Per store and calendar year: sales, units and revenue beside the year before.

    The previous year is found by an equi-join on (store, year - 1) of the
    per-store-year aggregate, which has at most a few rows per store.
    """
    d = F.col("sell_date")
    per = wh.sales_in_calendar().groupBy("store_id", F.year(d).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("quantity").cast("long").alias("units"),
        money_sum("total_price").alias("revenue"),
    )
    prev = per.select("store_id", (F.col("year") + 1).alias("year"), F.col("revenue").alias("previous_revenue"))
    out = per.join(prev, ["store_id", "year"], "left")
    return out.select(
        "store_id",
        "year",
        "sales_count",
        "units",
        "revenue",
        "previous_revenue",
        _change_pct("revenue", "previous_revenue").alias("growth_pct"),
    )


def store_weekday_profile(wh: Warehouse) -> DataFrame:
    """Each store's share of its units per weekday beside the chain's share.

    One aggregation per (store, weekday) of the sales in the calendar.  A
    store's total is a window over its own seven rows; the chain's shares
    come from a seven-row aggregate per weekday joined back, so no window
    spans all stores.
    """
    per = wh.sales_in_calendar().groupBy("store_id", _iso_weekday(F.col("sell_date")).alias("weekday")).agg(
        F.sum("quantity").cast("long").alias("units")
    )
    days = per.groupBy("weekday").agg(F.sum("units").alias("_day"))
    days = days.select("weekday", "_day", F.sum("_day").over(Window.partitionBy()).alias("_chain"))
    with_totals = per.withColumn("_store", F.sum("units").over(Window.partitionBy("store_id"))).join(
        F.broadcast(days), "weekday"
    )
    store_share = F.when(F.col("_store") != 0, F.col("units") / F.col("_store"))
    chain_share = F.when(F.col("_chain") != 0, F.col("_day") / F.col("_chain"))
    return with_totals.select(
        "store_id",
        "weekday",
        "units",
        store_share.cast("double").alias("store_share"),
        chain_share.cast("double").alias("chain_share"),
        (store_share - chain_share).cast("double").alias("share_gap"),
    )


def store_trading_hours(wh: Warehouse) -> DataFrame:
    """Sales and units per store, weekday and hour on the shop's clock; the hour is NULL where the till gave none."""
    minute = F.col("sold_minute")
    hour = F.when(minute.between(0, 1439), F.floor(minute / 60).cast("int"))
    weekday = (F.weekday("sell_date") + 1).cast("int")
    times = wh["sale_times"].select("sell_id", hour.alias("trading_hour"))
    sold = wh.sales_in_calendar().join(times, "sell_id", "left")
    sold = sold.groupBy("store_id", weekday.alias("weekday"), "trading_hour").agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("quantity").cast("long").alias("units")
    )
    days = wh["dim_calendar"].groupBy((F.weekday("calendar_date") + 1).cast("int").alias("weekday")).agg(F.count(F.lit(1)).alias("_days"))
    per_day = F.col("sales_count").cast("double") / F.col("_days")
    return sold.join(days, "weekday").select("store_id", "weekday", "trading_hour", "sales_count", "units", per_day.alias("sales_per_day"))
