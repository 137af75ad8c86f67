"""Trend and client analytics against their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from snowcart import jobs
from snowcart.plans import analytics_sql
from tests.conftest import assert_same, data_dir, duck_for, duck_rows, rows_of

NAMES = [
    "store_daily_volume",
    "sales_by_weekday",
    "monthly_revenue_trend",
    "quarter_over_quarter_growth",
    "daily_units_moving_average",
    "product_peak_quarter",
    "protocol_share_by_quarter",
    "top_products_per_category",
    "top_clients_by_spend",
    "client_purchase_summary",
    "client_first_purchase_cohorts",
    "repeat_purchase_interval",
    "product_co_purchase_pairs",
    "store_year_over_year",
    "basket_size_distribution",
    "store_weekday_profile",
    "approx_top_products",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_analytics_match_reference_sql(spark, name, folder):
    root = data_dir(folder)
    got = rows_of(getattr(jobs, name)(spark, root))
    want = duck_rows(duck_for(root), getattr(analytics_sql, name.upper()))
    assert_same(got, want, ordered=False)
