"""City demand, dependence on protocols and inferred home cities against plain loops."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from snowcart import jobs
from snowcart.plans import markets
from snowcart.warehouse import Warehouse
from tests.test_plain_counts import folder, store  # fixtures


def test_city_demand(spark, folder, store):
    want = {}
    buyers = {s["client_id"] for s in store.sales}
    for city_id, city in store.cities.items():
        region = store.regions.get(city["region_id"]) or {}
        country = store.countries.get(region.get("country_id")) or {}
        stores = {k for k, s in store.stores.items() if s["city_id"] == city_id}
        people = {k for k, c in store.clients.items() if c["city_id"] == city_id} & buyers
        if stores or people:
            total = lambda keep: sum(s["total_price"] or 0 for s in store.sales if keep(s))
            want[city_id] = (
                city["city_name"], country.get("country_name"), len(stores), len(people),
                total(lambda s: s["client_id"] in people),
                total(lambda s: s["client_id"] in people and s["store_id"] in stores),
                total(lambda s: s["store_id"] in stores),
            )
    rows = jobs.city_demand_coverage(spark, folder).collect()
    assert len(rows) == len(want) and {r[0]: tuple(r[1:]) for r in rows} == want


def test_dependence_on_protocols(spark, folder, store):
    used, spent = defaultdict(set), defaultdict(int)
    for s in store.sales:
        protocol = (store.products.get(s["product_id"]) or {}).get("protocol_id")
        if protocol in store.protocols:
            used[s["client_id"]].add(protocol)
            spent[s["client_id"], protocol] += s["total_price"] or 0
    rows = jobs.protocol_sunset_impact(spark, folder).collect()
    assert len(rows) == len(store.protocols)
    for r in rows:
        clients = {c for c, ps in used.items() if r.protocol_id in ps}
        alone = {c for c in clients if len(used[c]) == 1}
        money = [sum(spent[c, r.protocol_id] for c in group) for group in (clients, alone)]
        products = sum(p["protocol_id"] == r.protocol_id for p in store.products.values())
        assert tuple(r)[2:] == (products, len(clients), len(alone), *money)


def test_home_cities_are_inferred(spark, folder, store):
    visits = defaultdict(lambda: defaultdict(list))
    for s in store.sales:
        city = (store.stores.get(s["store_id"]) or {}).get("city_id")
        if city in store.cities:
            visits[s["client_id"]][city].append(s["sell_date"])
    want = {}
    for client, c in store.clients.items():
        if c["city_id"] not in store.cities:
            n, _, place = max(((len(d), max(d), -city) for city, d in visits[client].items()), default=(0, None, None))
            want[client] = (c["city_id"], place and -place, n, sum(map(len, visits[client].values())))
    proposals = jobs.client_home_city_repair(spark, folder)
    rows = proposals.collect()
    assert len(rows) == len(want) and {r[0]: tuple(r[1:]) for r in rows} == want
    clients = Warehouse.open(spark, folder)["dim_clients"]
    repaired = markets.with_home_cities(clients, proposals)
    known = repaired.where("not city_inferred").drop("city_inferred").select(clients.columns)
    assert known.exceptAll(clients).count() == 0 and repaired.count() == clients.count()
    assert repaired.where(F.col("city_inferred")).count() == sum(v[1] is not None for v in want.values())
