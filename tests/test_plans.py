"""Physical plans: pushdown, pruning, and no Python in the query path."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import tempfile

import pytest

from snowcart import jobs
from snowcart.plans import load, reports
from snowcart.warehouse import Warehouse
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_history_filter_reaches_client_scan(spark):
    wh = Warehouse.open(spark, data_dir("sf0.01"))
    plan = plan_of(reports.client_purchase_history(wh, "Ana"))
    scans = [block for block in plan.split("\n\n") if "dim_clients.parquet" in block]
    assert any("EqualTo(client_name,Ana)" in b for b in scans), scans


def test_market_share_reads_only_needed_sales_columns(spark):
    wh = Warehouse.open(spark, data_dir("sf0.01"))
    plan = plan_of(reports.country_market_share(wh))
    block = next(b for b in plan.split("\n\n") if "fact_sells.parquet" in b)
    schema = next(line for line in block.splitlines() if line.startswith("ReadSchema"))
    for unused in ("product_id", "client_id", "sell_date"):
        assert unused not in schema, schema


def test_date_range_read_prunes_years(spark):
    wh = Warehouse.open(spark, data_dir("sf0.01"))
    path = f"{tempfile.mkdtemp(prefix='run-clustered-')}/fact_sells"
    load.date_clustered_write(wh.sales, path)
    df = load.read_sales_between(spark, path, dt.date(2024, 3, 1), dt.date(2024, 5, 31))
    plan = plan_of(df)
    block = next(b for b in plan.split("\n\n") if "PartitionFilters" in b)
    filters = next(line for line in block.splitlines() if line.startswith("PartitionFilters"))
    assert "sell_year" in filters and ">= 2024" in filters and "<= 2024" in filters, filters
    want = wh.sales.where("sell_date between '2024-03-01' and '2024-05-31'").count()
    assert df.count() == want


@pytest.mark.parametrize(
    "name",
    [
        "country_market_share",
        "global_performance_summary",
        "client_sales_search",
        "sales_quarantine",
        "approx_ticket_quantiles",
        "product_co_purchase_pairs",
        "top_products_per_category",
    ],
)
def test_no_python_in_plan(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_k_per_category_limits_before_shuffle(spark):
    plan = plan_of(jobs.top_products_per_category(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_checked_sales_are_shuffled_once(spark):
    wh = Warehouse.open(spark, data_dir("sf0.01"))
    plan = plan_of(load.classify_sales(wh))
    dealt = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    assert len(dealt) == 1 and "sell_id" in dealt[0], dealt


def test_search_view_never_shuffles_sales_with_names(spark):
    wh = load.open_snapshot(spark, load.full_reload(Warehouse.open(spark, data_dir("sf0.01")), tempfile.mkdtemp(prefix="run-search-")))
    plan = plan_of(reports.client_sales_search(wh, register=False))
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
