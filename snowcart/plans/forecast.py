"""Daily demand forecast per product category.

The model is a robust seasonal forecast with drift, fitted with DataFrame
aggregations.  A day is predicted by the median of the same weekday in the
three weeks around it one and two years earlier (14 values), each scaled by
the category's year-over-year growth (once for last year, twice for the year
before), measured on the last year of training.  The median ignores the rare
bulk orders that a plain "same day last year" forecast copies into the
future, which is what the absolute error punishes, and the growth factor
removes the bias when sales grow from year to year.

Everything is keyed by (category, day): the history is one row per category
and calendar day, so the work does not grow with the number of sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowcart.plans.reports import product_category
from snowcart.warehouse import Warehouse

SEASON_DAYS = 364  # 52 weeks: the same weekday one year earlier
NEIGHBOUR_WEEKS = (-3, -2, -1, 0, 1, 2, 3)
YEARS_BACK = (1, 2)


def _days(start: dt.date, end: dt.date) -> F.Column:
    """Every day from ``start`` to ``end`` as rows (a generator, one row per day)."""
    return F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))


def daily_category_units(wh: Warehouse) -> DataFrame:
    """Units and number of sales per category and calendar day, 0 on days without sales."""
    per_product = wh.sales_in_calendar().groupBy("product_id", "sell_date").agg(
        F.sum("quantity").alias("u"), F.count(F.lit(1)).alias("n")
    )
    cats = product_category(wh).select("product_id", "category_name")
    daily = per_product.join(cats, "product_id").groupBy("category_name", F.col("sell_date").alias("day")).agg(
        F.sum("u").alias("units"), F.sum("n").alias("sales")
    )
    names = daily.select("category_name").distinct()
    grid = names.select("category_name", _days(wh.calendar_start, wh.calendar_end).alias("day"))
    return grid.join(daily, ["category_name", "day"], "left").select(
        "category_name",
        "day",
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
    )


def fit(daily: DataFrame, train_end: dt.date) -> DataFrame:
    """Per category: the growth factor of the last training year over the one before."""
    last = F.col("day").between(F.lit(train_end - dt.timedelta(days=SEASON_DAYS - 1)), F.lit(train_end))
    before = F.col("day").between(
        F.lit(train_end - dt.timedelta(days=2 * SEASON_DAYS - 1)), F.lit(train_end - dt.timedelta(days=SEASON_DAYS))
    )
    train = daily.where(F.col("day") <= F.lit(train_end))
    sums = train.groupBy("category_name").agg(
        F.sum(F.when(last, F.col("units")).otherwise(0)).alias("recent"),
        F.sum(F.when(before, F.col("units")).otherwise(0)).alias("previous"),
        F.sum("sales").alias("trained_sales"),
    )
    growth = F.when(F.col("previous") > 0, F.col("recent") / F.col("previous")).otherwise(F.lit(1.0))
    return sums.where(F.col("trained_sales") > 0).select("category_name", growth.cast("double").alias("growth"))


def predict(daily: DataFrame, model: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Forecast every category of ``model`` for each day from ``start`` to ``end``."""
    grid = model.select("category_name", "growth", _days(start, end).alias("day"))
    past = daily.select("category_name", F.col("day").alias("_src"), F.col("units").alias("_u"))
    offsets = F.array(
        *[F.struct(F.lit(y).alias("y"), F.lit(SEASON_DAYS * y - 7 * k).alias("back")) for y in YEARS_BACK for k in NEIGHBOUR_WEEKS]
    )
    src = grid.select("category_name", "day", "growth", F.explode(offsets).alias("_o")).select(
        "category_name", "day", "growth", F.col("_o.y").alias("_y"), F.date_sub("day", F.col("_o.back")).alias("_src")
    )
    scaled = src.join(past, ["category_name", "_src"]).select(
        "category_name", "day", (F.col("_u") * F.pow(F.col("growth"), F.col("_y"))).alias("_v")
    )
    base = scaled.groupBy("category_name", "day").agg(F.median("_v").alias("_base"))
    out = grid.join(base, ["category_name", "day"], "left")
    pred = F.greatest(F.lit(0.0), F.coalesce(F.col("_base"), F.lit(0.0)))
    actual = daily.select("category_name", "day", F.col("units").alias("actual_units"))
    return out.join(actual, ["category_name", "day"], "left").select(
        "category_name",
        F.col("day").alias("forecast_date"),
        pred.cast("double").alias("predicted_units"),
        F.coalesce("actual_units", F.lit(0)).cast("long").alias("actual_units"),
    )


def category_demand_forecast(
    wh: Warehouse, train_end: dt.date = dt.date(2025, 9, 30), horizon_end: dt.date | None = None
) -> tuple[DataFrame, DataFrame]:
    """(model, forecasts): fit on days up to ``train_end``, predict the days after it."""
    daily = daily_category_units(wh)
    model = fit(daily, train_end)
    end = horizon_end or wh.calendar_end
    return model, predict(daily, model, train_end + dt.timedelta(days=1), end)
