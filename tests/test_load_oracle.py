"""Catalogue and load steps against their reference SQL in DuckDB, on clean and odd tables."""

from __future__ import annotations

import pytest

from snowcart import jobs
from snowcart.plans import load_sql
from tests.conftest import assert_same, data_dir, duck_for, duck_rows, rows_of

CASES = {
    "sales_dedupe_latest": (jobs.sales_dedupe_latest, load_sql.SALES_DEDUPE_LATEST),
    "sales_reprice_from_catalog": (jobs.sales_reprice_from_catalog, load_sql.SALES_REPRICE_FROM_CATALOG),
    "stale_total_audit": (jobs.stale_total_audit, load_sql.STALE_TOTAL_AUDIT),
    "sales_quarantine": (jobs.sales_quarantine, load_sql.SALES_QUARANTINE),
    "warehouse_full_reload": (jobs.warehouse_full_reload, load_sql.WAREHOUSE_FULL_RELOAD),
    "sales_incremental_append": (jobs.sales_incremental_append, load_sql.SALES_INCREMENTAL_APPEND),
    "sales_date_clustered_write": (jobs.sales_date_clustered_write, load_sql.SALES_DATE_CLUSTERED_WRITE),
    "product_reprice_by_name": (jobs.product_reprice_by_name, load_sql.PRODUCT_REPRICE_BY_NAME),
    "country_delete_where": (jobs.country_delete_where, load_sql.COUNTRY_DELETE_WHERE),
    "product_catalog_upsert": (jobs.product_catalog_upsert, load_sql.PRODUCT_CATALOG_UPSERT),
    "product_history_scd2": (jobs.product_history_scd2, load_sql.PRODUCT_HISTORY_SCD2),
    "sales_priced_as_of_date": (jobs.sales_priced_as_of_date, load_sql.SALES_PRICED_AS_OF_DATE),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_step_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    got = rows_of(job(spark, root))
    want = duck_rows(duck_for(root), sql)
    assert_same(got, want, ordered=False)
