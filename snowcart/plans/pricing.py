"""How units sold respond to catalogue price changes.

A price change is a version in the product history whose list price differs
from the version before.  For each change, units sold per day in the window
before it are compared with the window after it (both clipped to the
calendar), giving the change in units and the implied price elasticity; the
per-change rows are summarised per category.

Each change is expanded into the days of its two windows and joined to the
daily units on (product, day), an equi-join whose size grows with the number
of changes times the window length, never with a product's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snowcart.operators.transforms import carry_forward, running_sum_within_groups
from snowcart.plans.catalog import product_history
from snowcart.schema import MONEY_SUM
from snowcart.session import new_run_dir
from snowcart.warehouse import Warehouse

WINDOW_DAYS = 28


def price_changes(wh: Warehouse) -> DataFrame:
    """Versions whose list price differs from the previous version of the product."""
    hist = product_history(wh)
    prev = hist.select(
        "product_id", (F.col("version") + 1).alias("version"), F.col("unit_price").alias("old_price")
    )
    j = hist.join(prev, ["product_id", "version"]).where(
        F.col("unit_price").isNotNull() & F.col("old_price").isNotNull() & (F.col("unit_price") != F.col("old_price"))
    )
    return j.select(
        "product_id",
        "update_id",
        "category_id",
        F.col("valid_from").alias("changed_at"),
        F.to_date("valid_from").alias("change_date"),
        "old_price",
        F.col("unit_price").alias("new_price"),
    )


def price_change_impact(wh: Warehouse, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Per price change: units per day before and after, their change and the elasticity."""
    changes = price_changes(wh)
    lo, hi = F.lit(wh.calendar_start), F.lit(wh.calendar_end)
    days = changes.select(
        "update_id",
        "product_id",
        "change_date",
        F.explode(F.sequence(F.lit(-window_days), F.lit(window_days - 1))).alias("_off"),
    ).select("update_id", "product_id", F.date_add("change_date", F.col("_off")).alias("day"), (F.col("_off") >= 0).alias("_after"))
    days = days.where(F.col("day").between(lo, hi))
    daily = wh.sales_in_calendar().groupBy("product_id", F.col("sell_date").alias("day")).agg(F.sum("quantity").alias("u"))
    joined = days.join(daily, ["product_id", "day"], "left")
    per = joined.groupBy("update_id").agg(
        F.sum(F.when(~F.col("_after"), F.coalesce("u", F.lit(0)))).alias("_ub"),
        F.count(F.when(~F.col("_after"), 1)).alias("_db"),
        F.sum(F.when(F.col("_after"), F.coalesce("u", F.lit(0)))).alias("_ua"),
        F.count(F.when(F.col("_after"), 1)).alias("_da"),
    )
    out = changes.join(per, "update_id")
    before = F.try_divide(F.col("_ub").cast("double"), F.col("_db").cast("double"))
    after = F.try_divide(F.col("_ua").cast("double"), F.col("_da").cast("double"))
    old = F.col("old_price").cast("double")
    price_pct = F.when(old > 0, (F.col("new_price").cast("double") - old) * 100.0 / old)
    units_pct = F.when(before > 0, (after - before) * 100.0 / before)
    cats = wh.dim("dim_categories", "category_id", "category_name")
    res = out.join(cats, "category_id", "left").select(
        "product_id",
        "category_name",
        "update_id",
        "changed_at",
        "old_price",
        "new_price",
        price_pct.alias("price_change_pct"),
        before.cast("double").alias("units_per_day_before"),
        after.cast("double").alias("units_per_day_after"),
        units_pct.cast("double").alias("units_change_pct"),
        F.when(price_pct != 0, units_pct / price_pct).cast("double").alias("elasticity"),
    )
    return res


def category_price_response(impact: DataFrame) -> DataFrame:
    """Per category: number of changes and the median elasticity."""
    return impact.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("price_changes"), F.median("elasticity").alias("median_elasticity")
    )



def sales_priced_as_of_date(wh: Warehouse) -> DataFrame:
    """Every sale beside the list price in force at 00:00 UTC of its sale day.

    The price comes from the product history (version 0 counts since the
    beginning; of two versions starting at one instant the later counts).
    First one row per product and sale day is priced: the days and the
    versions of a product are merged in time order and the latest version is
    carried forward (split over tasks for a much-changed product); then the
    sales are joined to that table on (product, day).  Sales of products
    without a catalogue row keep a NULL list price.
    """
    hist = product_history(wh).select("product_id", "version", "valid_from", "unit_price")
    days = wh.sales.select("product_id", "sell_date").distinct()
    # Versions sort before the day rows of the same instant, and by version among themselves.
    points = days.select(
        "product_id",
        F.col("sell_date").cast("timestamp").alias("t"),
        F.lit(1).alias("kind"),
        F.lit(0).alias("seq"),
        F.lit(None).cast("struct<price:decimal(18,2)>").alias("v"),
    ).unionByName(
        hist.select(
            "product_id",
            F.coalesce("valid_from", F.lit("0001-01-01 00:00:00").cast("timestamp")).alias("t"),
            F.lit(0).alias("kind"),
            F.col("version").alias("seq"),
            F.struct(F.col("unit_price").alias("price")).alias("v"),
        )
    )
    priced = carry_forward(points, "product_id", ["t", "kind", "seq"], "v", "_in_force")
    daily = priced.where(F.col("kind") == 1).select(
        "product_id", F.to_date("t").alias("sell_date"), F.col("_in_force.price").alias("list_price")
    )
    s = wh.sales.select("sell_id", "sell_date", "product_id", "quantity", "total_price")
    out = s.join(daily, ["product_id", "sell_date"], "left")
    at_list = (F.col("quantity") * F.col("list_price")).cast("decimal(38,2)")
    return out.select(
        "sell_id",
        "sell_date",
        "product_id",
        "quantity",
        "total_price",
        "list_price",
        at_list.alias("total_at_list_price"),
        (F.col("total_price") - at_list).cast("decimal(38,2)").alias("difference"),
    )


def category_margin(wh: Warehouse) -> DataFrame:
    """Income, cost and margin per category, each sale at the unit cost in force on its day.

    Sales are summed per product and day first, so even the product with the
    most sales brings one row a day to the look-up of its costs.
    """
    costs = wh["product_costs"].where(F.col("unit_cost").isNotNull())
    costs = costs.groupBy("product_id", "valid_from").agg(F.max_by("unit_cost", "cost_id").alias("unit_cost"))
    following = Window.partitionBy("product_id").orderBy("valid_from")
    costs = costs.withColumn("valid_to", F.lead("valid_from").over(following))
    priced = F.col("total_price").isNotNull()
    days = wh.sales.groupBy("product_id", "sell_date").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(priced).alias("priced"),
        F.sum("total_price").alias("income"),
        F.sum(F.when(priced, F.col("quantity"))).alias("units"),
    )
    in_force = (
        (days["product_id"] == costs["product_id"])
        & (costs["valid_from"] <= days["sell_date"])
        & (costs["valid_to"].isNull() | (days["sell_date"] < costs["valid_to"]))
    )
    days = days.join(costs, in_force, "left").drop(costs["product_id"])
    names = wh.dim("dim_products", "product_id", "category_id").join(wh["dim_categories"], "category_id")
    known = F.col("unit_cost").isNotNull()
    out = days.join(names, "product_id").groupBy("category_name").agg(
        F.sum(F.when(known, F.col("priced")).otherwise(0)).alias("costed_sales"),
        F.sum("sales").alias("_sales"),
        F.coalesce(F.sum(F.when(known, F.col("income"))), F.lit(0)).cast(MONEY_SUM).alias("total_income"),
        F.coalesce(F.sum(F.col("units") * F.col("unit_cost")), F.lit(0)).cast(MONEY_SUM).alias("total_cost"),
    )
    margin = (F.col("total_income") - F.col("total_cost")).cast(MONEY_SUM)
    share = F.try_divide(margin.cast("double") * 100, F.col("total_income").cast("double"))
    out = out.select(
        "category_name",
        "costed_sales",
        (F.col("_sales") - F.col("costed_sales")).alias("uncosted_sales"),
        "total_income",
        "total_cost",
        margin.alias("margin"),
        share.alias("margin_pct"),
    )
    return out.orderBy(F.desc("margin"), "category_name")


def _units_before(sales: DataFrame, points: DataFrame, group: str) -> DataFrame:
    """``points(group, product_id, version, day)`` with ``units``: those of the group sold before ``day``."""
    daily = sales.groupBy(group, "sell_date").agg(F.sum("quantity").alias("weight"))
    nobody = [F.lit(None).cast("long").alias("_product"), F.lit(None).cast("int").alias("_version")]
    daily = daily.select(F.col(group).alias("_group"), F.col("sell_date").alias("day"), *nobody, "weight")
    asker = [F.col("product_id").alias("_product"), F.col("version").alias("_version")]
    asked = points.select(F.col(group).alias("_group"), "day", *asker, F.lit(0).cast("long").alias("weight"))
    # On one day the look-ups come first, so they don't count that day's sales.
    order = [F.col("day"), F.col("_product").asc_nulls_last(), F.col("_version")]
    summed = running_sum_within_groups(asked.unionByName(daily), "_group", order, "weight", "units")
    return summed.where("_product is not null").select(F.col("_product").alias("product_id"), F.col("_version").alias("version"), "day", "units")


def category_cannibalisation(wh: Warehouse, days: int = 28) -> DataFrame:
    """Units of a product and of its category's others in the weeks before and after each of its price cuts.

    A window's units are the difference of two running sums of daily units, so
    its length costs nothing, and a cut isn't joined to the days around it.
    """
    history = product_history(wh).select("product_id", "version", "unit_price", "valid_from")
    before = history.select("product_id", (F.col("version") + 1).alias("version"), F.col("unit_price").alias("old_price"))
    category = wh.dim("dim_products", "product_id", "category_id")
    cuts = history.join(before, ["product_id", "version"]).where("unit_price < old_price").join(category, "product_id")
    path = new_run_dir(wh.spark, "price-cuts")
    cuts.select(
        "product_id", "version", F.to_date("valid_from").alias("cut_date"), "category_id", "old_price", F.col("unit_price").alias("new_price")
    ).write.parquet(path)
    cuts = wh.spark.read.parquet(path)

    edges = F.explode(F.array(*[F.date_add("cut_date", n) for n in (-days, 0, days)])).alias("day")
    points = cuts.select("product_id", "category_id", "version", edges)
    units = wh.sales.select("product_id", "sell_date", "quantity").join(category, "product_id")

    def windows(group: str, name: str) -> DataFrame:
        found = _units_before(units, points, group).join(cuts.select("product_id", "version", "cut_date"), ["product_id", "version"])
        at = [F.sum(F.when(F.datediff("day", "cut_date") == n, F.col("units"))) for n in (-days, 0, days)]
        return found.groupBy("product_id", "version").agg((at[1] - at[0]).alias(f"{name}_before"), (at[2] - at[1]).alias(f"{name}_after"))

    key = ["product_id", "version"]
    both = cuts.join(windows("product_id", "own"), key).join(windows("category_id", "all"), key)
    both = both.withColumn("others_before", F.col("all_before") - F.col("own_before")).withColumn("others_after", F.col("all_after") - F.col("own_after"))
    inside = (F.date_add("cut_date", -days) >= F.lit(wh.calendar_start)) & (F.date_add("cut_date", days - 1) <= F.lit(wh.calendar_end))
    return both.select(
        *cuts.columns,
        "own_before",
        "own_after",
        "others_before",
        "others_after",
        (F.col("others_after") - F.col("others_before")).alias("others_change"),
        (F.col("all_after") - F.col("all_before")).alias("category_change"),
        inside.alias("windows_complete"),
    )
