"""Client churn risk for the last quarter of the span.

Clients active in the first nine months of the final year are scored for
the risk of not buying in its last quarter, from sales before the cut-off.

The model is the gamma-Poisson (negative binomial) purchase model: each
client buys at an unknown rate, rates vary across clients as a gamma
distribution whose shape and rate are fitted by maximum likelihood on the
purchase counts of the training clients (all but the held-out fifth, ids
divisible by five).  A client's churn probability is the posterior chance of
no purchase in the horizon,

    P(no purchase | n purchases in T days) = ((b + T) / (b + T + h)) ** (a + n),

so frequent buyers get low risk and the estimate shrinks towards the
population for clients with little history.  Sales peak late in the year
and grow from year to year, so the horizon h is counted in days of average
intensity: the same weeks one year earlier, scaled by the yearly growth.  Fitting is one aggregation over
the clients; scoring is a projection, so both scale with the clients.
Purchase frequency is the signal that carries over to unseen clients here:
richer feature sets (recency, tenure, spend) scored worse on held-out
clients with logistic regression.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from snowcart.functions.money import rounded_mean
from snowcart.operators.transforms import running_sum_within_groups
from snowcart.plans.catalog import product_history
from snowcart.warehouse import Warehouse


def churn_frame(wh: Warehouse, cutoff: dt.date = dt.date(2025, 10, 1), year_start: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """One row per client active between ``year_start`` and ``cutoff``.

    ``purchases_before``: sales before the cut-off; ``label``: 1 when the
    client has no sale from the cut-off to the end of the span.
    """
    d = F.col("sell_date")
    before = d < F.lit(cutoff)
    after = (d >= F.lit(cutoff)) & (d <= F.lit(wh.calendar_end))
    per_client = wh.sales.groupBy("client_id").agg(
        F.count(F.when(before & (d >= F.lit(year_start)), 1)).alias("sales_year"),
        F.count(F.when(before, 1)).alias("purchases_before"),
        F.count(F.when(after, 1)).alias("sales_after"),
    )
    per_client = per_client.join(wh.dim("dim_clients", "client_id"), "client_id", "left_semi")
    return per_client.where(F.col("sales_year") > 0).select(
        "client_id",
        "purchases_before",
        F.when(F.col("sales_after") == 0, 1).otherwise(0).cast("int").alias("label"),
    )


def held_out(df: DataFrame) -> DataFrame:
    return df.where(F.col("client_id") % 5 == 0)


def _nbd_log_likelihood(hist: list[tuple[int, int]], shape: float, t: float, mean: float) -> float:
    rate = shape * t / mean
    base = shape * math.log(rate / (rate + t)) - math.lgamma(shape)
    tail = math.log(t / (rate + t))
    return sum(c * (math.lgamma(shape + k) + base + k * tail) for k, c in hist)


def seasonal_horizon(wh: Warehouse, cutoff: dt.date, horizon_days: int, exposure_days: int) -> float:
    """The horizon in days of average purchase intensity.

    The same weeks one year before the cut-off, as a share of all purchases
    in the exposure, scaled by the growth of the last year over the one
    before; purchases of training clients before the cut-off only.
    """
    d = F.col("sell_date")
    year = dt.timedelta(days=365)
    start = wh.calendar_start
    per_client = wh.sales.where(F.col("client_id") % 5 != 0).groupBy("client_id").agg(
        F.count(F.when((d >= F.lit(start)) & (d < F.lit(cutoff)), 1)).alias("all"),
        F.count(F.when((d >= F.lit(cutoff - year)) & (d < F.lit(cutoff - year + dt.timedelta(days=horizon_days))), 1)).alias("season"),
        F.count(F.when((d >= F.lit(cutoff - year)) & (d < F.lit(cutoff)), 1)).alias("last"),
        F.count(F.when((d >= F.lit(cutoff - 2 * year)) & (d < F.lit(cutoff - year)), 1)).alias("before"),
    )
    known = per_client.join(wh.dim("dim_clients", "client_id"), "client_id", "left_semi")
    r = known.agg(*[F.sum(c).alias(c) for c in ("all", "season", "last", "before")]).first()
    if not r["all"] or not r["season"]:
        return float(horizon_days)
    growth = r["last"] / r["before"] if r["before"] else 1.0
    return exposure_days * r["season"] / r["all"] * growth


def fit(frame: DataFrame, exposure_days: float, horizon_days: float) -> DataFrame:
    """The fitted model as a one-row table: gamma ``shape`` and ``rate`` and the horizon.

    The shape is the maximum-likelihood value on a log grid, with the rate
    matching the mean count; the likelihood is evaluated on the histogram of
    purchase counts, one small row per distinct count.
    """
    train = frame.where(F.col("client_id") % 5 != 0)
    hist = [(int(r["k"]), int(r["c"])) for r in train.groupBy(F.col("purchases_before").alias("k")).agg(F.count(F.lit(1)).alias("c")).collect()]
    n = sum(c for _, c in hist)
    mean = sum(k * c for k, c in hist) / n if n else 0.0
    t = float(exposure_days)
    if mean <= 0:
        shape, rate = 1.0, 1.0
    else:
        grid = [math.exp(math.log(0.02) + i * (math.log(200.0) - math.log(0.02)) / 99) for i in range(100)]
        shape = max(grid, key=lambda a: _nbd_log_likelihood(hist, a, t, mean))
        rate = shape * t / mean
    spark = frame.sparkSession
    return spark.createDataFrame(
        [Row(shape=shape, rate=rate, exposure_days=t, horizon_days=float(horizon_days), mean=mean, clients=n)]
    )


def score(model: DataFrame, frame: DataFrame) -> DataFrame:
    """client_id, churn_probability and label for every scored client."""
    m = model.first()
    ratio = (m["rate"] + m["exposure_days"]) / (m["rate"] + m["exposure_days"] + m["horizon_days"])
    p = F.pow(F.lit(ratio), F.lit(m["shape"]) + F.col("purchases_before"))
    return frame.select("client_id", p.cast("double").alias("churn_probability"), "label")


def client_churn_prediction(
    wh: Warehouse, cutoff: dt.date = dt.date(2025, 10, 1), year_start: dt.date = dt.date(2025, 1, 1)
) -> tuple[DataFrame, DataFrame]:
    """(model, scores) for the quarter after ``cutoff``."""
    frame = churn_frame(wh, cutoff, year_start)
    exposure = (cutoff - wh.calendar_start).days
    horizon = seasonal_horizon(wh, cutoff, (wh.calendar_end - cutoff).days + 1, exposure)
    model = fit(frame, exposure, horizon)
    return model, score(model, frame)


def client_lifetime_value(wh: Warehouse, horizon_days: int = 365) -> tuple[DataFrame, DataFrame]:
    """(model, values): expected purchases and spend per buying client over the next year.

    The gamma-Poisson model is fitted on the purchase counts over the whole
    span (on the same four fifths of the clients as the churn model); a
    client's expected purchases are (shape + n) / (rate + T) per day, times
    the horizon scaled by the last year's growth, and the expected spend
    multiplies them by the client's mean ticket.
    """
    per = wh.sales.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("purchases_before"),
        F.sum("total_price").alias("_spend"),
        F.count("total_price").alias("_priced"),
    )
    per = per.join(wh.dim("dim_clients", "client_id"), "client_id", "left_semi")
    exposure = (wh.calendar_end - wh.calendar_start).days + 1
    d = F.col("sell_date")
    year = dt.timedelta(days=365)
    end = wh.calendar_end + dt.timedelta(days=1)
    g = wh.sales.agg(
        F.count(F.when((d >= F.lit(end - year)) & (d < F.lit(end)), 1)).alias("last"),
        F.count(F.when((d >= F.lit(end - 2 * year)) & (d < F.lit(end - year)), 1)).alias("before"),
    ).first()
    growth = g["last"] / g["before"] if g["before"] else 1.0
    model = fit(per, exposure, horizon_days * growth)
    m = model.first()
    per_day = (F.lit(m["shape"]) + F.col("purchases_before")) / F.lit(m["rate"] + m["exposure_days"])
    values = per.select(
        "client_id",
        F.col("purchases_before").alias("purchases"),
        rounded_mean("_spend", "_priced").alias("mean_ticket"),
        (per_day * F.lit(m["horizon_days"])).cast("double").alias("expected_purchases"),
    )
    spend = F.col("expected_purchases") * F.col("mean_ticket").cast("double")
    return model, values.withColumn("expected_spend", spend.cast("double"))


def winback_candidates(wh: Warehouse, scores: DataFrame, cutoff: dt.date = dt.date(2025, 10, 1)) -> DataFrame:
    """The tenth of the scored clients most at risk, with each product they bought that has a newer version.

    Equal scores share a rank.  Clients are counted per score, and running sums
    over the scores give the ranks, so no task sorts all clients.
    """
    counts = scores.groupBy("churn_probability").agg(F.count(F.lit(1)).alias("n")).withColumn("_all", F.lit(1))
    ahead = running_sum_within_groups(counts, "_all", [F.desc("churn_probability")], "n", "ahead")
    risky = ahead.where(F.col("ahead") * 10 < scores.count()).select("churn_probability", (F.col("ahead") + 1).alias("risk_rank"))
    clients = scores.join(risky, "churn_probability").select("client_id", "churn_probability", "risk_rank")
    bought = wh.sales.where(F.col("sell_date") < F.lit(cutoff)).join(clients, "client_id", "left_semi")
    bought = bought.groupBy("client_id", "product_id").agg(F.max("sell_date").alias("last_bought"))
    versions = product_history(wh).where(F.to_date("valid_from") < F.lit(cutoff))
    newest = versions.groupBy("product_id").agg(
        F.max_by(F.struct("version", "product_name", "unit_price", "valid_from"), "version").alias("newest")
    )
    found = bought.join(newest, "product_id").where(F.to_date("newest.valid_from") > F.col("last_bought"))
    return found.join(clients, "client_id").select(
        "client_id", "product_id", "churn_probability", F.col("risk_rank").cast("long"), "last_bought", "newest.*"
    )
