"""The nightly refresh, client records and price jobs."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from snowcart import jobs
from snowcart.plans import load, people, refresh, upkeep_sql
from snowcart.plans.catalog import product_catalog_upsert
from snowcart.sources.tables import drop_view
from snowcart.warehouse import Warehouse
from tests.conftest import assert_same, data_dir, duck_for, duck_rows, rows_of


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["client_signup_import", "category_margin", "store_trading_hours", "category_cannibalisation"])
def test_jobs_match_their_sql(spark, name, scale):
    folder = data_dir(scale)
    want = duck_rows(duck_for(folder), getattr(upkeep_sql, name.upper()))
    assert want
    assert_same(rows_of(getattr(jobs, name)(spark, folder)), want, ordered=name == "category_margin")


@pytest.fixture(scope="module")
def raw(spark):
    return Warehouse.open(spark, data_dir("sf0.001"), extra=("product_updates",))


def _reloaded(spark, wh):
    """The facts and the quarantine of a full reload with the prices of the merged catalogue."""
    prices = product_catalog_upsert(wh)[0].select("product_id", F.col("unit_price").alias("_new"))
    products = wh["dim_products"].join(prices, "product_id").withColumn("unit_price", F.col("_new")).drop("_new")
    where = load.full_reload(wh.with_table("dim_products", products), tempfile.mkdtemp(prefix="run-reload-"))
    quarantine = spark.read.parquet(f"{where}/sales_quarantine.parquet")
    return rows_of(load.open_snapshot(spark, where)["fact_sells"]), rows_of(quarantine.select("sell_id", "reasons"))


@pytest.mark.parametrize("split", ["by arrival", "by chance"])
def test_daily_refresh_equals_a_reload(spark, raw, split):
    base = tempfile.mkdtemp(prefix="run-refresh-")
    sales, updates = raw["fact_sells"], raw["product_updates"]
    parts = {
        "by arrival": (F.col("loaded_at") < F.lit(dt.datetime(2025, 1, 1)), F.col("updated_at") < F.lit(dt.datetime(2024, 6, 1))),
        "by chance": (F.xxhash64("sell_id", "quantity", "loaded_at") % 2 == 0, F.col("update_id") % 3 == 0),
    }[split]
    first = raw.with_table("fact_sells", sales.where(parts[0])).with_table("product_updates", updates.where(parts[1]))
    rest = raw.with_table("fact_sells", sales.where(~parts[0])).with_table("product_updates", updates.where(~parts[1]))
    refresh.daily_refresh(first, base)
    published = load.Snapshots(spark, base).current()
    with pytest.raises(RuntimeError):
        refresh.daily_refresh(rest, base, stop_before_publish=True)
    assert load.Snapshots(spark, base).current() == published
    facts, quarantine = _reloaded(spark, raw)
    for feeds in (rest, raw):  # the second run holds nothing new
        where = refresh.daily_refresh(feeds, base)
        assert_same(rows_of(load.open_published(spark, base)["fact_sells"]), facts, ordered=False)
        found = spark.read.parquet(f"{where}/sales_quarantine.parquet").select("sell_id", "reasons")
        assert_same(rows_of(found), quarantine, ordered=False)
    catalogue = rows_of(product_catalog_upsert(raw)[0].drop("last_update_id"))
    assert_same(rows_of(load.open_published(spark, base)["dim_products"]), catalogue, ordered=False)


def test_signups_import_once(spark):
    wh = Warehouse.open(spark, data_dir("odd"), extra=("client_signups",))
    clients, refused = people.import_signups(wh, wh["client_signups"])
    clients = clients.checkpoint()
    again, refused_again = people.import_signups(wh.with_table("dim_clients", clients), wh["client_signups"])
    assert_same(rows_of(again), rows_of(clients), ordered=False)
    assert_same(rows_of(refused_again), rows_of(refused), ordered=False)
    asked = wh["client_signups"].select("signup_id").distinct().count()
    assert asked == clients.where("signup_id is not null").count() + refused.count()


def test_merged_clients_keep_every_record_and_sale(spark):
    # Made-up people: three records of one person, one of another, and a sale of nobody known.
    clients = [(3, "Ana", " A@x.org", None), (1, "ana", " ", None), (2, "Ana B", None, 7), (9, "Bo", "b@x.org", 7)]
    sales = [(1, 3, "5.00"), (2, 2, None), (3, 9, "1.50"), (4, 77, "2.00")]
    frames = {
        "dim_clients": spark.createDataFrame(clients, "client_id long, client_name string, email string, city_id long"),
        "fact_sells": spark.createDataFrame(sales, "sell_id long, client_id long, total_price string").withColumn(
            "total_price", F.col("total_price").cast("decimal(18,2)")
        ),
    }
    wh = Warehouse.from_frames(spark, frames, sales_reduced=True)
    entities = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (9, 9)], "client_id long, entity_id long")
    merged, moved = people.merge_clients(wh, entities)
    found = [(*r[:6], str(r[6])) for r in merged.orderBy("client_id").collect()]
    assert found == [(1, "ana", " A@x.org", 7, 3, 2, "5.00"), (9, "Bo", "b@x.org", 7, 1, 1, "1.50")]
    assert {r.sell_id: r.client_id for r in moved.collect()} == {1: 1, 2: 1, 3: 9, 4: 77}


def test_erased_person_leaves_no_trace_in_the_clients(spark):
    clients = spark.createDataFrame(
        [(1, "Ana", " A@X.org ", 5), (2, "Ana", None, 5), (3, "Bo", "b@x.org", None)],
        "client_id long, client_name string, email string, city_id long",
    )
    assert [tuple(r) for r in people.erase_person(clients, "a@x.ORG").orderBy("client_id").collect()] == [
        (1, "", None, None, True), (2, "Ana", None, 5, False), (3, "Bo", "b@x.org", None, False)
    ]
    assert people.erase_person(clients, "nobody").where("erased").count() == 0


def test_winback_clients_are_those_most_at_risk(spark):
    folder = data_dir("sf0.01")
    rows = jobs.client_winback_candidates(spark, folder).collect()
    scores = {r.client_id: r.churn_probability for r in jobs.client_churn_prediction(spark, folder).collect()}
    history = {}
    for r in jobs.product_history_scd2(spark, folder).where("valid_from < '2025-10-01'").collect():
        history[r.product_id] = max(history.get(r.product_id, (0,)), (r.version, r.product_name, r.unit_price, r.valid_from))
    last = {}
    for r in jobs.sales_dedupe_latest(spark, folder).where("sell_date < '2025-10-01'").select("client_id", "product_id", "sell_date").collect():
        last[r[:2]] = max(last.get(r[:2], r[2]), r[2])
    ordered = sorted(scores.values(), reverse=True)
    rank = {s: i for i, s in reversed(list(enumerate(ordered, 1)))}
    want = {
        (c, p, scores[c], rank[scores[c]], day, *history[p])
        for (c, p), day in last.items()
        if c in scores and (rank[scores[c]] - 1) * 10 < len(scores) and p in history and history[p][3].date() > day
    }
    assert want and {tuple(r) for r in rows} == want


def test_load_and_report_sums_what_was_published(spark):
    base = tempfile.mkdtemp(prefix="run-suite-")
    for view in ("client_sales_search", "global_performance_summary"):
        spark.catalog.dropTempView(view)
    found = {r.report_name: r for r in jobs.warehouse_load_and_report(spark, data_dir("sf0.001"), target=base).collect()}
    total = load.open_published(spark, base)["fact_sells"].agg(F.sum("total_price")).first()[0]
    assert len(found) == 13 and found["quarterly_trend"].revenue == total
    assert all(r.revenue is None or r.revenue <= total for r in found.values())
    other = spark.newSession()
    for view in ("client_sales_search", "global_performance_summary"):
        assert other.table(view).count() == found[view].row_count
        drop_view(spark, view)
        assert not other.catalog.tableExists(view)
