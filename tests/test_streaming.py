"""Streaming jobs: the final result after the whole feed equals the batch definition."""

from __future__ import annotations

import pytest

from snowcart import jobs
from snowcart.plans import analytics_sql
from snowcart.streaming import streaming_sql
from tests.conftest import assert_same, data_dir, duck_for, duck_rows, rows_of

CASES = {
    "sales_stream_ingest": (jobs.sales_stream_ingest, streaming_sql.SALES_STREAM_INGEST),
    "streaming_daily_revenue": (jobs.streaming_daily_revenue, streaming_sql.STREAMING_DAILY_REVENUE),
    "streaming_store_hourly_arrivals": (
        jobs.streaming_store_hourly_arrivals,
        streaming_sql.STREAMING_STORE_HOURLY_ARRIVALS,
    ),
    "streaming_product_updates_upsert": (
        jobs.streaming_product_updates_upsert,
        streaming_sql.STREAMING_PRODUCT_UPDATES_UPSERT,
    ),
    "sales_late_arrivals": (jobs.sales_late_arrivals, analytics_sql.SALES_LATE_ARRIVALS),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_result_matches_batch_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    got = rows_of(job(spark, root))
    want = duck_rows(duck_for(root), sql)
    assert_same(got, want, ordered=False)
