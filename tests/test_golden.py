"""A six-sale hand-made warehouse that pins ordering, ties, rounding and name traps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snowcart.plans import reports
from snowcart.schema import SCHEMAS
from snowcart.sources.tables import conform
from snowcart.warehouse import Warehouse

D = Decimal

# Made-up fixture rows; names and emails are invented for the test.
ROWS = {
    "dim_countries": [(1, "Alpha"), (2, "Beta"), (3, "Gamma")],
    "dim_regions": [(1, "North", 1), (2, "South", 2), (3, "East", 3)],
    "dim_cities": [(1, "Ayr", 1), (2, "Bree", 2), (3, "Cork", 3)],
    "dim_categories": [(1, "Sensor"), (2, "Hub"), (3, "Unused")],
    "dim_protocols": [(1, "Zigbee"), (2, "WiFi"), (3, "Thread")],
    "dim_stores": [(1, 1), (2, 2), (3, 3)],
    "dim_products": [
        (1, "Probe", 1, 1, D("10.00")),
        (2, "Probe", 1, 2, D("20.01")),  # same name as product 1
        (3, "Bridge", 2, 2, D("50.00")),  # exactly the mean price
        (4, "Panel", 2, 2, D("70.00")),
        (5, "Vault", 2, 3, D("99.99")),  # never sold, but counts in the mean
    ],
    "dim_clients": [
        (1, "Sam", "sam@example.com", 2),
        (2, "Sam", None, 1),  # same name as client 1
        (3, "Kim", None, None),
        (4, "Lee", "lee@example.com", None),
    ],
}
SALES = [
    (1, "2024-02-29", 1, 1, 1, 2, "20.00"),
    (2, "2025-03-31", 2, 1, 1, 1, "20.01"),
    (3, "2025-04-01", 3, 2, 2, 3, "150.00"),
    (4, "2025-04-01", 4, 2, 1, 1, "70.00"),
    (5, "2025-09-30", 4, 3, 2, 1, "70.00"),
    (6, "2025-12-31", 4, 2, 1, 1, "70.00"),
]


def fact_rows(sales=SALES, total=None):
    out = []
    for sid, day, pid, cid, st, q, price in sales:
        d = dt.date.fromisoformat(day)
        loaded = dt.datetime.combine(d, dt.time(6, 0))
        out.append((sid, d, pid, cid, st, q, D(total if total is not None else price), loaded))
    return out


def make_wh(spark, sales=SALES, total=None) -> Warehouse:
    frames = {n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in ROWS.items()}
    frames["fact_sells"] = spark.createDataFrame(fact_rows(sales, total), SCHEMAS["fact_sells"])
    # A replayed copy and an older resend of sale 3 must change nothing.
    replay = frames["fact_sells"].where(F.col("sell_id") == 3)
    older = replay.withColumn("quantity", F.lit(9).cast("long")).withColumn(
        "loaded_at", F.col("loaded_at") - F.expr("INTERVAL 1 HOUR")
    )
    frames["fact_sells"] = conform(frames["fact_sells"].unionByName(replay).unionByName(older), "fact_sells")
    return Warehouse.from_frames(spark, frames)


@pytest.fixture(scope="module")
def wh(spark):
    return make_wh(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_daily_volume_in_date_order(wh):
    assert rows(reports.daily_sales_volume(wh)) == [
        ("29/02/2024", "2 units"),
        ("31/03/2025", "1 units"),
        ("01/04/2025", "4 units"),
        ("30/09/2025", "1 units"),
        ("31/12/2025", "1 units"),
    ]


def test_best_seller_tie_goes_to_smallest_name(wh):
    assert rows(reports.best_selling_product(wh)) == [("Bridge", 3)]


def test_protocol_demand_counts_sales(wh):
    assert rows(reports.protocol_demand(wh)) == [("WiFi", 5), ("Zigbee", 1)]


def test_clients_missing_city(wh):
    assert sorted(rows(reports.clients_missing_city(wh))) == [
        ("Kim", None, None),
        ("Lee", "lee@example.com", None),
    ]


def test_seasonality_merges_names_and_years(wh):
    assert rows(reports.quarterly_seasonality(wh)) == [
        ("Bridge", 0, 3, 0, 0, 3),
        ("Panel", 0, 1, 1, 1, 3),
        ("Probe", 3, 0, 0, 0, 3),
    ]


def test_premium_is_strictly_above_mean(wh):
    assert rows(reports.premium_products(wh)) == [("Panel", D("70.00"), 3, D("210.00"))]


def test_quarterly_trend(wh):
    assert sorted(rows(reports.quarterly_trend(wh))) == [
        (2024, 1, 1, D("20.00")),
        (2025, 1, 1, D("20.01")),
        (2025, 2, 2, D("220.00")),
        (2025, 3, 1, D("70.00")),
        (2025, 4, 1, D("70.00")),
    ]


def test_market_share_text(wh):
    assert rows(reports.country_market_share(wh)) == [
        ("Beta", D("220.00"), "55.0%"),
        ("Alpha", D("180.01"), "45.0%"),
    ]


def test_repeat_ticket_rounds_half_up(wh):
    assert rows(reports.repeat_client_ticket(wh)) == [("Sam", 3, D("96.67")), ("Sam", 2, D("20.01"))]


def test_category_revenue(wh):
    assert rows(reports.category_revenue(wh)) == [("Hub", 6, D("360.00")), ("Sensor", 3, D("40.01"))]


def test_global_summary_view(wh, spark):
    reports.global_performance_summary(wh)
    got = sorted(rows(spark.table("global_performance_summary")))
    assert got == [
        ("Alpha", "Hub", 2, 2, D("140.00"), D("70.00")),
        ("Alpha", "Sensor", 2, 3, D("40.01"), D("20.01")),
        ("Beta", "Hub", 2, 4, D("220.00"), D("110.00")),
    ]


def test_sales_search_and_history(wh):
    assert reports.client_sales_search(wh).count() == 6
    assert rows(reports.client_purchase_history(wh, "Kim")) == [
        ("Kim", None, "Panel", D("70.00"), 1, D("70.00"), dt.date(2025, 9, 30), "Bree", "WiFi")
    ]
    assert reports.client_purchase_history(wh, "Sam").count() == 5
    assert reports.client_purchase_history(wh, "sam").count() == 0


def test_no_sales_leaves_only_missing_city(spark):
    empty = make_wh(spark, sales=[])
    assert reports.clients_missing_city(empty).count() == 2
    for report in (
        reports.daily_sales_volume,
        reports.best_selling_product,
        reports.protocol_demand,
        reports.quarterly_seasonality,
        reports.premium_products,
        reports.quarterly_trend,
        reports.country_market_share,
        reports.repeat_client_ticket,
        reports.category_revenue,
    ):
        assert report(empty).count() == 0


def test_zero_totals_give_null_share(spark):
    zero = make_wh(spark, total="0.00")
    assert [r["percentage_of_global_sales"] for r in reports.country_market_share(zero).collect()] == [None, None]
