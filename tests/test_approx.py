"""Approximate summaries checked against exact answers computed in DuckDB."""

from __future__ import annotations

import math

import pytest

from snowcart import jobs
from snowcart.plans.report_sql import SALES_CTE
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_clients_within_tolerance(spark, folder):
    root = data_dir(folder)
    exact = dict(
        ((s, m), n)
        for s, m, n in duck_for(root).execute(
            f"""WITH {SALES_CTE}
            SELECT store_id, strftime(sell_date, '%Y-%m'), COUNT(DISTINCT client_id) FROM sales
            WHERE sell_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' GROUP BY 1, 2"""
        ).fetchall()
    )
    got = {(r["store_id"], r["year_month"]): r["est_clients"] for r in jobs.approx_distinct_clients_per_store_month(spark, root).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        allowed = 5 if n < 100 else 0.05 * n
        assert abs(got[key] - n) <= allowed, (key, got[key], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ticket_quantiles_within_rank_tolerance(spark, folder):
    root = data_dir(folder)
    con = duck_for(root)
    rows = con.execute(
        f"""WITH {SALES_CTE}
        SELECT cat.category_name, list(CAST(s.total_price AS DOUBLE) ORDER BY s.total_price)
        FROM sales s JOIN dim_products p ON s.product_id = p.product_id
        JOIN dim_categories cat ON p.category_id = cat.category_id
        WHERE s.total_price IS NOT NULL GROUP BY 1"""
    ).fetchall()
    values = dict(rows)
    got = {r["category_name"]: r for r in jobs.approx_ticket_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for cat, vals in values.items():
        n = len(vals)
        assert got[cat]["n_tickets"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo = max(1, math.floor(q * n - 0.01 * n))
            hi = min(n, math.ceil(q * n + 0.01 * n))
            window = set(vals[lo - 1 : hi])
            assert got[cat][col] in window, (cat, col, got[cat][col])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_products_within_tolerance(spark, folder):
    root = data_dir(folder)
    counts = dict(
        duck_for(root).execute(f"WITH {SALES_CTE} SELECT product_id, COUNT(*) FROM sales GROUP BY 1").fetchall()
    )
    total = sum(counts.values())
    got = {r["product_id"]: r["est_sales"] for r in jobs.approx_top_products(spark, root).collect()}
    assert len(got) == min(20, len(counts))
    for pid, est in got.items():
        assert abs(est - counts[pid]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    for pid, n in counts.items():
        if n > twentieth + 0.002 * total:
            assert pid in got
