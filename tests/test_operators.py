"""Table transforms, key numbering and generators; results must not depend on partitioning."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snowcart.operators.generate import generate_calendar, random_integer, sample_tables, seed_dimensions
from snowcart.operators.transforms import (
    assign_surrogate_keys,
    delete_where,
    number_rows,
    number_within_groups,
    update_from_lookup,
    update_where,
)
from snowcart.plans import reports
from snowcart.schema import SCHEMAS
from snowcart.warehouse import Warehouse
from tests.conftest import data_dir, rows_of


def test_delete_keeps_rows_where_predicate_is_null(spark):
    df = spark.createDataFrame([(1, "France"), (2, None), (3, "Spain")], "id long, name string")
    out = delete_where(df, F.col("name") == "France")
    assert sorted(r["id"] for r in out.collect()) == [2, 3]


def test_update_where_sets_only_matching_rows(spark):
    df = spark.createDataFrame([(1, "New York City"), (2, "Berlin"), (3, None)], "id long, city string")
    out = update_where(df, F.col("city") == "New York City", {"city": F.lit("NYC")})
    assert sorted(rows_of(out)) == sorted(rows_of(spark.createDataFrame([(1, "NYC"), (2, "Berlin"), (3, None)], df.schema)))


def test_update_from_lookup_gives_null_on_miss(spark):
    sales = spark.createDataFrame([(1, 7, 2), (2, 8, 3)], "sell_id long, product_id long, quantity long")
    prices = spark.createDataFrame([(7, Decimal("1.50"))], "product_id long, unit_price decimal(18,2)")
    out = update_from_lookup(sales, prices, "product_id", {"total_price": F.col("quantity") * F.col("unit_price")})
    got = {r["sell_id"]: r["total_price"] for r in out.collect()}
    assert got == {1: Decimal("3.00"), 2: None}


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_surrogate_keys_are_consecutive_in_order(spark, parts):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500 * 3 + 11).alias("update_id")).repartition(parts)
    out = assign_surrogate_keys(df, "new_id", ["update_id"], start_after=100)
    got = sorted((r["update_id"], r["new_id"]) for r in out.collect())
    assert [k for _, k in got] == list(range(101, 601))


def test_number_rows_independent_of_partition_count(spark):
    base = spark.range(0, 1000).select((F.col("id") * 37 % 1000).alias("k"))
    a = {r["k"]: r["_seq"] for r in number_rows(base.repartition(2), ["k"], partitions=3).collect()}
    b = {r["k"]: r["_seq"] for r in number_rows(base.repartition(9), ["k"], partitions=11).collect()}
    assert a == b == {k: k + 1 for k in range(1000)}


def test_numbering_within_a_hot_group(spark):
    # One group holds most rows, as a much-changed product does.
    rows = [(1, i) for i in range(900)] + [(g, i) for g in range(2, 12) for i in range(10)]
    df = spark.createDataFrame(rows, "g long, t long").repartition(5)
    out = number_within_groups(df, "g", ["t"])
    got = {(r["g"], r["t"]): r["_seq"] for r in out.collect()}
    assert all(got[(g, t)] == t + 1 for g, t in rows)


def test_calendar_quarters_and_span(spark):
    cal = generate_calendar(spark, "2025-01-01", "2025-12-31")
    sizes = {r["quarter"]: r["n"] for r in cal.groupBy("quarter").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sizes == {1: 90, 2: 91, 3: 92, 4: 92}
    assert [(f.name, f.dataType) for f in cal.schema] == [(f.name, f.dataType) for f in SCHEMAS["dim_calendar"]]
    with pytest.raises(ValueError):
        generate_calendar(spark, "2025-12-31", "2025-01-01")


def test_random_draws_repeat_and_stay_in_range(spark):
    ids = spark.range(1, 2001)
    a = ids.select(random_integer(42, "x", F.col("id"), 7).alias("v"))
    b = ids.repartition(13).select(random_integer(42, "x", F.col("id"), 7).alias("v"))
    assert sorted(rows_of(a)) == sorted(rows_of(b))
    counts = {r["v"]: r["count"] for r in a.groupBy("v").count().collect()}
    assert set(counts) == set(range(7)) and min(counts.values()) > 200


def generated_warehouse(spark) -> Warehouse:
    """The sample store: seeded dimensions, 50 generated clients, 500 priced sales."""
    return Warehouse.from_frames(
        spark, sample_tables(spark), calendar_start=dt.date(2025, 1, 1), calendar_end=dt.date(2025, 12, 31)
    )


def test_seed_dimensions_apply_corrections(spark):
    seed = seed_dimensions(spark)
    assert [r["country_name"] for r in seed["dim_countries"].orderBy("country_id").collect()] == [
        "United Kingdom", "Germany", "USA", "Japan", "Spain"
    ]
    assert seed["dim_cities"].where("city_id = 3").first()["city_name"] == "NYC"
    assert seed["dim_products"].where("product_id = 1").first()["unit_price"] == Decimal("189.99")
    mean = seed["dim_products"].agg(F.avg("unit_price")).first()[0]
    assert round(float(mean), 2) == 59.21


def test_generated_warehouse_invariants(spark):
    wh = generated_warehouse(spark)
    missing = sorted(r["email"] for r in reports.clients_missing_city(wh).collect())
    assert missing == sorted(f"user{i}@example.com" for i in (10, 20, 30, 40, 50))
    assert {r["product_name"] for r in reports.premium_products(wh).collect()} <= {
        "Smart Thermostat Pro",
        "IoT Home Gateway v2",
    }
    assert sum(r["total_sells"] for r in reports.protocol_demand(wh).collect()) == 500
    units = wh.sales.agg(F.sum("quantity")).first()[0]
    seasonal = reports.quarterly_seasonality(wh).collect()
    assert sum(r["annual_total"] for r in seasonal) == units
    assert all(r["q1_jan_mar"] + r["q2_apr_jun"] + r["q3_jul_sep"] + r["q4_oct_dec"] == r["annual_total"] for r in seasonal)
    revenue = wh.sales.agg(F.sum("total_price")).first()[0]
    assert sum(r["total_income"] for r in reports.category_revenue(wh).collect()) == revenue
    shares = reports.country_market_share(wh).collect()
    assert abs(sum(float(r["percentage_of_global_sales"].rstrip("%")) for r in shares) - 100) <= 0.005 * len(shares)
    assert reports.client_sales_search(wh, register=False).count() == 500
    dates = wh.sales.agg(F.min("sell_date"), F.max("sell_date")).first()
    assert dates[0] >= dt.date(2025, 1, 1) and dates[1] <= dt.date(2025, 12, 30)


@pytest.mark.parametrize(
    "report",
    ["country_market_share", "repeat_client_ticket", "global_performance_summary", "quarterly_seasonality"],
)
def test_reports_do_not_depend_on_partition_count(spark, report):
    wh = Warehouse.open(spark, data_dir("sf0.01"))
    fn = getattr(reports, report)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = rows_of(fn(wh) if report != "global_performance_summary" else fn(wh, register=False))
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    wh2 = Warehouse.open(spark, data_dir("sf0.01"))
    b = rows_of(fn(wh2) if report != "global_performance_summary" else fn(wh2, register=False))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a, key=repr) == sorted(b, key=repr)


def test_catalog_tables_register_and_drop(spark):
    from snowcart.sources.tables import drop_tables, insert_values, read_table, register_tables, truncate_table

    root = tempfile.mkdtemp(prefix="run-catalog-")
    names = register_tables(spark, root, ["dim_countries", "dim_regions"])
    insert_values(spark, root, "dim_countries", ["country_id", "country_name"], [(1, "Alpha"), (2, "Beta")])
    spark.catalog.refreshTable("dim_countries")
    assert spark.table("dim_countries").count() == 2
    truncate_table(spark, root, "dim_countries")
    assert read_table(spark, root, "dim_countries").count() == 0
    drop_tables(spark, names)
    assert not spark.catalog.tableExists("dim_countries")
    assert read_table(spark, root, "dim_regions").count() == 0


def test_carry_forward_across_a_hot_group(spark):
    from snowcart.operators.transforms import carry_forward

    # One group holds most rows; values appear every 50 rows, the first after row 10.
    rows = [(1, i, (i if i % 50 == 10 else None)) for i in range(1000)] + [(2, i, None) for i in range(5)]
    df = spark.createDataFrame(rows, "g long, t long, v long").repartition(4)
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    got = {(r["g"], r["t"]): r["out"] for r in carry_forward(df, "g", ["t"], "v", "out").collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    last = None
    for g, t, v in rows:
        if g == 1:
            last = v if v is not None else last
            assert got[(g, t)] == last
        else:
            assert got[(g, t)] is None


def test_running_sum_within_a_hot_group(spark):
    from snowcart.operators.transforms import running_sum_within_groups

    # One group holds most rows; weights vary.
    rows = [(1, i, i % 3 + 1) for i in range(800)] + [(g, i, 2) for g in range(2, 6) for i in range(20)]
    df = spark.createDataFrame(rows, "g long, t long, w long").repartition(3)
    got = {(r["g"], r["t"]): r["ahead"] for r in running_sum_within_groups(df, "g", [F.col("t").desc()], "w", "ahead").collect()}
    for g, t, _ in rows:
        assert got[(g, t)] == sum(w for g2, t2, w in rows if g2 == g and t2 > t)


def test_inserts_assign_ids_and_refuse_bad_rows(spark):
    from snowcart.sources.tables import create_tables, insert_select, insert_values, read_table

    root = tempfile.mkdtemp(prefix="run-inserts-")
    create_tables(spark, root)
    insert_values(spark, root, "dim_countries", ["country_id", "country_name"], [(7, "Alpha")])
    insert_values(spark, root, "dim_countries", ["country_name"], [("Gamma",), ("Beta",)])
    insert_select(spark.createDataFrame([("Zeta",), ("Eta",)], "country_name string"), root, "dim_countries")
    rows = {r["country_id"]: r["country_name"] for r in read_table(spark, root, "dim_countries").collect()}
    assert rows == {7: "Alpha", 8: "Gamma", 9: "Beta", 10: "Eta", 11: "Zeta"}
    columns = ["product_name", "category_id", "protocol_id", "unit_price"]
    for bad in (("Lamp", 1, 1, Decimal("0.00")), (None, 1, 1, Decimal("5.00")), ("Lamp", None, 1, Decimal("5.00"))):
        with pytest.raises(Exception, match="must"):
            insert_values(spark, root, "dim_products", columns, [("Plug", 1, 1, Decimal("5.00")), bad])
    assert read_table(spark, root, "dim_products").count() == 0


def test_inserts_refuse_repeated_keys_and_broken_references(spark):
    from snowcart.sources.tables import RefusedInsert, create_tables, insert_values, read_table

    root = tempfile.mkdtemp(prefix="run-refused-")
    create_tables(spark, root)
    insert_values(spark, root, "dim_countries", ["country_id", "country_name"], [(1, "Alpha"), (2, "Beta")])
    refused = [
        ("dim_countries", ["country_id", "country_name"], [(3, "Gamma"), (2, "Delta")]),
        ("dim_countries", ["country_id", "country_name"], [(3, "Gamma"), (3, "Delta")]),
        ("dim_countries", ["country_name"], [("Gamma",), ("Alpha",)]),
        ("dim_regions", ["region_name", "country_id"], [("North", 1), ("South", 9)]),
    ]
    for table, columns, rows in refused:
        with pytest.raises(RefusedInsert):
            insert_values(spark, root, table, columns, rows)
    assert read_table(spark, root, "dim_countries").count() == 2 and read_table(spark, root, "dim_regions").count() == 0
    insert_values(spark, root, "dim_regions", ["region_name", "country_id"], [("North", 1), ("North", 2)])
    days = [(dt.date(2024, m, 1), 1, m, 2024) for m in (3, 4, 12)]
    insert_values(spark, root, "dim_calendar", ["calendar_date", "day", "month", "year"], days)
    assert sorted(r.quarter for r in read_table(spark, root, "dim_calendar").collect()) == [1, 2, 4]
