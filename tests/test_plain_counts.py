"""Reports over stored tables against sums kept in plain dictionaries."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from snowcart import jobs
from tests.conftest import data_dir


class Store:
    """The stored tables as dictionaries by id, and the current copy of each sale."""

    def __init__(self, folder: str):
        def by_id(name):
            rows = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
            return {next(iter(r.values())): r for r in rows}

        names = ("products", "categories", "protocols", "stores", "clients", "cities", "regions", "countries")
        self.__dict__.update({n: by_id(f"dim_{n}") for n in names})
        current = {}
        for r in pq.read_table(os.path.join(folder, "fact_sells.parquet")).to_pylist():
            total = r["total_price"]
            order = (r["loaded_at"], r["quantity"], total is not None, total or 0)
            if r["sell_id"] not in current or order > current[r["sell_id"]][0]:
                current[r["sell_id"]] = (order, r)
        self.sales = [r for _, r in current.values()]

    def place(self, holder):
        """(country, region, city) rows of a shop or client, or None where a link is broken."""
        city = self.cities.get(holder and holder["city_id"])
        region = self.regions.get(city and city["region_id"])
        country = self.countries.get(region and region["country_id"])
        return (country, region, city) if country else None

    def sums(self, group):
        """Sales, units and revenue (None without any amount) per group; sales without one drop out."""
        count, units, revenue = Counter(), Counter(), defaultdict(lambda: None)
        for sale in self.sales:
            for key in group(sale):
                count[key] += 1
                units[key] += sale["quantity"]
                if sale["total_price"] is not None:
                    revenue[key] = (revenue[key] or 0) + sale["total_price"]
        return {key: (count[key], units[key], revenue[key]) for key in count}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def store(folder):
    return Store(folder)


def found(frame, *columns):
    return sorted(map(tuple, frame.select(*columns).collect()), key=repr)


def test_geography(spark, folder, store):
    def levels(sale):
        if place := store.place(store.stores.get(sale["store_id"])):
            country, region, city = (next(iter(p.values())) for p in place)
            yield from (("city", country, region, city), ("region", country, region, None), ("country", country, None, None))
            yield ("all", None, None, None)

    sums = store.sums(levels)
    columns = ("level", "country_id", "region_id", "city_id", "sales_count", "units", "revenue")
    assert found(jobs.geography_revenue_rollup(spark, folder), *columns) == sorted(((*k, *v) for k, v in sums.items()), key=repr)
    regions = sorted(((k[2], v[2]) for k, v in sums.items() if k[0] == "region"), key=repr)
    assert found(jobs.region_market_share(spark, folder), "region_id", "total_revenue") == regions
    cities = {k[3]: (v[2], sums[("country", k[1], None, None)][2]) for k, v in sums.items() if k[0] == "city"}
    shares = {r.city_id: r for r in jobs.city_market_share(spark, folder).collect()}
    assert shares.keys() == cities.keys()
    for city, (revenue, whole) in cities.items():
        assert shares[city].total_revenue == revenue
        if revenue is not None and whole:
            assert float(shares[city].share_of_country) == pytest.approx(float(revenue / whole) * 100, abs=0.006)


def test_borders_ranks_and_protocols(spark, folder, store):
    def country(holder):
        place = store.place(holder)
        return place and place[0]["country_id"]

    def crossing(sale):
        home, shop = country(store.clients.get(sale["client_id"])), country(store.stores.get(sale["store_id"]))
        return [(home, shop, home != shop)] if home and shop else []

    columns = ("home_country_id", "store_country_id", "is_cross_border", "sales_count", "units", "revenue")
    want = sorted(((*k, *v) for k, v in store.sums(crossing).items()), key=repr)
    assert found(jobs.cross_border_purchases(spark, folder), *columns) == want

    ranks = jobs.store_revenue_rank(spark, folder).where("revenue is not null").collect()
    for r in ranks:
        assert r.revenue_rank == 1 + sum(o.country_id == r.country_id and o.revenue > r.revenue for o in ranks)

    def protocol(sale):
        product, place = store.products.get(sale["product_id"]), store.place(store.stores.get(sale["store_id"]))
        radio = store.protocols.get(product and product["protocol_id"])
        return [(place[0]["country_name"], radio["protocol_name"])] if radio and place else []

    want = sorted(((*k, v[1]) for k, v in store.sums(protocol).items()), key=repr)
    assert found(jobs.protocol_adoption_by_country(spark, folder), "country_name", "protocol_name", "units") == want


def test_standing_reports(spark, folder, store):
    def category(sale):
        product = store.products.get(sale["product_id"])
        row = store.categories.get(product and product["category_id"])
        return [row["category_name"]] if row else []

    income = {r.category_name: r.total_income for r in jobs.category_revenue(spark, folder).collect()}
    assert income == {k: v[2] for k, v in store.sums(category).items()}

    def country(sale):
        place = store.place(store.stores.get(sale["store_id"]))
        return [place[0]["country_name"]] if place else []

    revenue = {r.country_name: r.total_revenue for r in jobs.country_market_share(spark, folder).collect()}
    assert revenue == {k: v[2] for k, v in store.sums(country).items()}
    missing = {c["client_id"] for c in store.clients.values() if c["city_id"] not in store.cities}
    assert jobs.clients_missing_city(spark, folder).count() == len(missing)
