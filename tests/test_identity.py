"""Client identity: email collisions against SQL, entities against a union-find."""

from __future__ import annotations

import re

import pytest

from snowcart import jobs
from snowcart.plans import analytics_sql
from snowcart.plans.identity import resolve_entities
from snowcart.warehouse import Warehouse
from tests.conftest import assert_same, data_dir, duck_for, duck_rows, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["client_email_collisions", "product_never_sold"])
def test_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    got = rows_of(getattr(jobs, name)(spark, root))
    want = duck_rows(duck_for(root), getattr(analytics_sql, name.upper()))
    assert_same(got, want, ordered=False)


def union_find_entities(clients):
    parent = {c[0]: c[0] for c in clients}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    seen = {}
    for cid, name, email, city in clients:
        keys = []
        if email is not None and email.strip():
            keys.append(("e", email.strip().lower()))
        if city is not None and name is not None:
            keys.append(("n", city, re.sub(r"\s+", " ", name.strip()).lower()))
        for k in keys:
            if k in seen:
                union(cid, seen[k])
            else:
                seen[k] = cid
    roots = {c[0]: find(c[0]) for c in clients}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {cid: (r, sizes[r]) for cid, r in roots.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_entities_equal_union_find(spark, folder):
    wh = Warehouse.open(spark, data_dir(folder))
    clients = [tuple(r) for r in wh["dim_clients"].select("client_id", "client_name", "email", "city_id").collect()]
    want = union_find_entities(clients)
    got = {r["client_id"]: (r["entity_id"], r["entity_size"]) for r in resolve_entities(wh).collect()}
    assert got == want


def test_chain_of_links_resolves_transitively(spark):
    # Made-up client records: 1-2 share an email, 2-3 share a name in one city, 3-4 share an email.
    rows = [
        (1, "Ann", "a@x.example", 7),
        (2, "Bo  Li", " A@x.example", 8),
        (3, "bo li", "c@x.example", 8),
        (4, "Cy", "C@X.example ", None),
        (5, "Cy", None, None),
        (6, "Bo Li", "", 9),
    ]
    df = spark.createDataFrame(rows, "client_id long, client_name string, email string, city_id long")
    wh = Warehouse.from_frames(spark, {"dim_clients": df})
    got = {r["client_id"]: (r["entity_id"], r["entity_size"]) for r in resolve_entities(wh).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1)}


def test_long_chain_settles(spark):
    # Made-up records: client i shares an email with i + 1 (even i) or a name and city with it (odd i).
    n = 300
    rows = []
    for i in range(1, n + 1):
        email = f"c{(i + 1) // 2}@x.example" if i % 2 == 0 or i == 1 else f"c{i // 2 + 1}@x.example"
        rows.append((i, f"name{i // 2}", email, 1))
    df = spark.createDataFrame(rows, "client_id long, client_name string, email string, city_id long")
    wh = Warehouse.from_frames(spark, {"dim_clients": df})
    got = {r["client_id"]: (r["entity_id"], r["entity_size"]) for r in resolve_entities(wh).collect()}
    want = union_find_entities(rows)
    assert got == want
