"""Model-based queries: held-out quality bars and exact structural properties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from snowcart import jobs
from snowcart.plans import churn, forecast, pricing
from snowcart.plans.report_sql import SALES_CTE
from snowcart.warehouse import Warehouse
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_seasonal_naive(spark, folder):
    wh = Warehouse.open(spark, data_dir(folder))
    _, fc = forecast.category_demand_forecast(wh)
    daily = forecast.daily_category_units(wh)
    naive = daily.select("category_name", F.date_add("day", 364).alias("forecast_date"), F.col("units").alias("naive"))
    r = (
        fc.join(naive, ["category_name", "forecast_date"], "left")
        .agg(
            F.sum(F.abs(F.col("predicted_units") - F.col("actual_units"))).alias("ours"),
            F.sum(F.abs(F.coalesce("naive", F.lit(0)) - F.col("actual_units"))).alias("naive"),
            F.min("predicted_units").alias("lowest"),
            F.count(F.lit(1)).alias("n"),
        )
        .first()
    )
    assert r["lowest"] >= 0
    assert r["ours"] <= r["naive"]
    cats = fc.select("category_name").distinct().count()
    assert r["n"] == cats * 92


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_churn_auc_not_below_frequency_ranking(spark, folder):
    wh = Warehouse.open(spark, data_dir(folder))
    _, scores = churn.client_churn_prediction(wh)
    frame = churn.churn_frame(wh)
    ho = churn.held_out(scores.join(frame.select("client_id", "purchases_before"), "client_id"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="label", metricName="areaUnderROC")
    model_auc = ev.evaluate(ho.select(F.col("churn_probability").alias("s"), "label"))
    base_auc = ev.evaluate(ho.select((-F.col("purchases_before").cast("double")).alias("s"), "label"))
    assert model_auc >= base_auc - 0.01
    bounds = scores.agg(F.min("churn_probability"), F.max("churn_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_churn_scores_exactly_the_active_clients(spark):
    root = data_dir("sf0.01")
    got = {r["client_id"]: r["label"] for r in jobs.client_churn_prediction(spark, root).collect()}
    want = dict(
        duck_for(root)
        .execute(
            f"""WITH {SALES_CTE}
            SELECT s.client_id,
                   CASE WHEN COUNT(*) FILTER (WHERE sell_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31') = 0
                        THEN 1 ELSE 0 END
            FROM sales s JOIN dim_clients c ON s.client_id = c.client_id
            GROUP BY 1
            HAVING COUNT(*) FILTER (WHERE sell_date BETWEEN DATE '2025-01-01' AND DATE '2025-09-30') > 0"""
        )
        .fetchall()
    )
    assert got == want


def test_recommendations_are_new_products(spark):
    root = data_dir("sf0.01")
    recs = jobs.product_recommendation(spark, root)
    wh = Warehouse.open(spark, root)
    bought = wh.sales.select("client_id", "product_id").distinct()
    assert recs.join(bought, ["client_id", "product_id"]).count() == 0
    per = recs.groupBy("client_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top"))
    assert per.where((F.col("n") > 10) | (F.col("n") != F.col("top"))).count() == 0
    products = wh["dim_products"].count()
    bought_n = bought.groupBy("client_id").agg(F.count(F.lit(1)).alias("b"))
    short = per.join(bought_n, "client_id").where((F.col("n") < 10) & (F.col("n") + F.col("b") < products))
    assert short.count() == 0


def test_demand_profiles_are_shares(spark):
    root = data_dir("sf0.01")
    out = jobs.product_demand_clustering(spark, root)
    q = sum(F.col(f"q{i}_share") for i in range(1, 5))
    w = sum(F.col(f"wd{i}_share") for i in range(1, 8))
    assert out.where((F.abs(q - 1) > 1e-9) | (F.abs(w - 1) > 1e-9)).count() == 0
    assert out.select("cluster").distinct().count() <= 4


def test_price_impact_matches_brute_force(spark):
    root = data_dir("sf0.01")
    wh = Warehouse.open(spark, root, extra=("product_updates",))
    impact = {r["update_id"]: r for r in pricing.price_change_impact(wh).collect()}
    assert impact
    daily = {}
    for r in wh.sales_in_calendar().groupBy("product_id", "sell_date").agg(F.sum("quantity").alias("u")).collect():
        daily[(r["product_id"], r["sell_date"])] = r["u"]
    for uid, r in list(impact.items())[:25]:
        d0 = r["changed_at"].date()
        before = [d0 + dt.timedelta(days=k) for k in range(-28, 0)]
        after = [d0 + dt.timedelta(days=k) for k in range(0, 28)]
        span = (dt.date(2023, 1, 1), dt.date(2025, 12, 31))
        before = [d for d in before if span[0] <= d <= span[1]]
        after = [d for d in after if span[0] <= d <= span[1]]
        if before:
            assert r["units_per_day_before"] == pytest.approx(sum(daily.get((r["product_id"], d), 0) for d in before) / len(before))
        if after:
            assert r["units_per_day_after"] == pytest.approx(sum(daily.get((r["product_id"], d), 0) for d in after) / len(after))
        assert r["new_price"] != r["old_price"]


def test_rfm_scores_follow_the_values(spark):
    root = data_dir("sf0.01")
    out = jobs.client_rfm_segments(spark, root).collect()
    exact = dict(
        (r[0], (r[1], r[2], r[3]))
        for r in duck_for(root)
        .execute(
            f"""WITH {SALES_CTE}
            SELECT s.client_id, DATE '2025-12-31' - MAX(sell_date), COUNT(*), COALESCE(SUM(total_price), 0)
            FROM sales s JOIN dim_clients c ON s.client_id = c.client_id GROUP BY 1"""
        )
        .fetchall()
    )
    assert {r["client_id"] for r in out} == set(exact)
    for r in out:
        assert (r["recency_days"], r["frequency"], r["monetary"]) == exact[r["client_id"]]
        assert all(1 <= r[c] <= 5 for c in ("r_score", "f_score", "m_score"))
    by_f = sorted(out, key=lambda r: r["frequency"])
    assert all(a["f_score"] <= b["f_score"] for a, b in zip(by_f, by_f[1:]))
    by_r = sorted(out, key=lambda r: r["recency_days"])
    assert all(a["r_score"] >= b["r_score"] for a, b in zip(by_r, by_r[1:]))
    top = [r for r in out if r["f_score"] == 5]
    assert 0.1 * len(out) <= len(top) <= 0.3 * len(out)
    assert {r["segment"] for r in out} <= {"champions", "loyal", "promising", "at_risk", "hibernating", "needs_attention"}


def test_lifetime_value_grows_with_history(spark):
    root = data_dir("sf0.01")
    rows = jobs.client_lifetime_value(spark, root).collect()
    exact = dict(
        duck_for(root)
        .execute(f"WITH {SALES_CTE} SELECT s.client_id, COUNT(*) FROM sales s JOIN dim_clients c USING (client_id) GROUP BY 1")
        .fetchall()
    )
    assert {r["client_id"]: r["purchases"] for r in rows} == exact
    by_n = sorted(rows, key=lambda r: r["purchases"])
    assert all(a["expected_purchases"] <= b["expected_purchases"] for a, b in zip(by_n, by_n[1:]))
    for r in rows:
        assert r["expected_purchases"] > 0
        if r["mean_ticket"] is not None:
            assert r["expected_spend"] == pytest.approx(r["expected_purchases"] * float(r["mean_ticket"]))
    total_next = sum(r["expected_purchases"] for r in rows)
    assert 0.5 * sum(exact.values()) / 3 < total_next < 3 * sum(exact.values())


def test_churn_is_calibrated_on_held_out_clients(spark):
    _, scores = churn.client_churn_prediction(Warehouse.open(spark, data_dir("sf0.01")))
    r = churn.held_out(scores).agg(F.avg("churn_probability").alias("p"), F.avg("label").alias("y")).first()
    assert abs(r["p"] - r["y"]) < 0.02
