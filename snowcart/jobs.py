"""Job entry points: each takes a session and the folder of raw tables.

A job opens the warehouse stored under ``root`` (one Parquet file or folder
per table, named ``<table>.parquet``), runs one report, check or load step
with its default parameters and returns the result as a DataFrame.  Jobs that
write put their output in a fresh folder under the session's shared folder
(``spark.checkpoint.dir``).  Those with a ``target`` can keep theirs in a lasting
folder instead: a later call with the same target continues or replaces it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowcart.operators import quality
from snowcart.plans import (
    approx,
    catalog,
    churn,
    clients,
    forecast,
    geography,
    identity,
    load,
    markets,
    people,
    pricing,
    recommend,
    refresh,
    reports,
    segments,
    trends,
)
from snowcart.streaming import feeds
from snowcart.session import new_run_dir
from snowcart.warehouse import Warehouse


def _wh(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> Warehouse:
    return Warehouse.open(spark, root, extra=extra)


# --- standing reports --------------------------------------------------------


def daily_sales_volume(spark: SparkSession, root: str) -> DataFrame:
    """Units per day with sales, as text, in date order."""
    return reports.daily_sales_volume(_wh(spark, root))


def best_selling_product(spark: SparkSession, root: str) -> DataFrame:
    """The product name with the most units sold."""
    return reports.best_selling_product(_wh(spark, root), k=1)


def protocol_demand(spark: SparkSession, root: str) -> DataFrame:
    """Number of sales per device protocol."""
    return reports.protocol_demand(_wh(spark, root))


def clients_missing_city(spark: SparkSession, root: str) -> DataFrame:
    """Clients whose home city is missing or broken."""
    return reports.clients_missing_city(_wh(spark, root))


def quarterly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Units per product name and calendar quarter."""
    return reports.quarterly_seasonality(_wh(spark, root))


def premium_products(spark: SparkSession, root: str) -> DataFrame:
    """Products priced above the catalogue mean, with units and revenue."""
    return reports.premium_products(_wh(spark, root))


def quarterly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Sales and revenue per year and quarter."""
    return reports.quarterly_trend(_wh(spark, root))


def country_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and share of revenue per store country."""
    return reports.country_market_share(_wh(spark, root))


def repeat_client_ticket(spark: SparkSession, root: str) -> DataFrame:
    """Purchase count and mean ticket of repeat clients."""
    return reports.repeat_client_ticket(_wh(spark, root), min_purchases=2)


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per product category."""
    return reports.category_revenue(_wh(spark, root))


def global_performance_summary(spark: SparkSession, root: str) -> DataFrame:
    """The country-by-category summary view, registered and read back by name."""
    return reports.global_performance_summary(_wh(spark, root))


def client_sales_search(spark: SparkSession, root: str) -> DataFrame:
    """The denormalised sales search view, registered and read back by name."""
    return reports.client_sales_search(_wh(spark, root))


def client_purchase_history(spark: SparkSession, root: str, client_id: int = 2) -> DataFrame:
    """Purchases of every client sharing the name of client ``client_id``."""
    wh = _wh(spark, root)
    row = wh["dim_clients"].where(F.col("client_id") == client_id).select("client_name").first()
    name = row["client_name"] if row else None
    return reports.client_purchase_history(wh, name)


# --- data-quality checks -----------------------------------------------------


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the warehouse's 22 required columns."""
    return quality.check_not_null(_wh(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or missing primary key values of the nine raw tables."""
    return quality.check_primary_key(_wh(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values in the four unique columns."""
    return quality.check_unique(_wh(spark, root))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Unresolved references for the ten declared foreign keys."""
    return quality.check_foreign_key(_wh(spark, root))


def check_predicate(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a non-positive list price or quantity."""
    return quality.check_predicate(_wh(spark, root))


def check_delete_allowed(spark: SparkSession, root: str) -> DataFrame:
    """Categories that products still reference, were every category deleted."""
    return quality.check_delete_allowed(_wh(spark, root), category_ids=None)


def constraint_audit_all(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of all 48 declared rules."""
    return quality.constraint_audit(_wh(spark, root))


# --- catalogue and load steps (these write; results are read back) ------------


def sales_dedupe_latest(spark: SparkSession, root: str) -> DataFrame:
    """The sales feed reduced to one current row per sell_id."""
    return _wh(spark, root).sales


def sales_reprice_from_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact table repriced from the current catalogue; return its key columns."""
    wh = _wh(spark, root)
    out = new_run_dir(spark, "sales_reprice_from_catalog")
    catalog.reprice_sales(wh.sales, wh["dim_products"]).write.parquet(f"{out}/fact_sells.parquet")
    back = spark.read.parquet(f"{out}/fact_sells.parquet")
    return back.select("sell_id", "product_id", "quantity", "unit_price", "total_price")


def stale_total_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose stored total differs from quantity times today's list price."""
    return catalog.stale_totals(_wh(spark, root))


def product_catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the change feed into the catalogue; write it and the rejected changes."""
    wh = _wh(spark, root, extra=("product_updates",))
    merged, rejected = catalog.product_catalog_upsert(wh)
    out = new_run_dir(spark, "product_catalog_upsert")
    merged.write.parquet(f"{out}/dim_products.parquet")
    rejected.write.parquet(f"{out}/product_updates_rejected.parquet")
    return spark.read.parquet(f"{out}/dim_products.parquet")


def product_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Write every product version with its validity interval; return the history."""
    wh = _wh(spark, root, extra=("product_updates",))
    out = new_run_dir(spark, "product_history_scd2")
    catalog.product_history(wh).write.parquet(f"{out}/product_history.parquet")
    return spark.read.parquet(f"{out}/product_history.parquet").drop("update_id")


def product_reprice_by_name(
    spark: SparkSession, root: str, name: str = "Aurora Home Hub S", price: str = "47.50"
) -> DataFrame:
    """Set a new list price on every product with exactly this name; write the catalogue."""
    wh = _wh(spark, root)
    fixed = catalog.reprice_by_name(wh["dim_products"], name, price)
    out = new_run_dir(spark, "product_reprice_by_name")
    fixed.write.parquet(f"{out}/dim_products.parquet")
    return spark.read.parquet(f"{out}/dim_products.parquet")


def country_delete_where(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Delete the countries with exactly this name (by default the one no region uses)."""
    wh = _wh(spark, root)
    countries, regions = wh["dim_countries"], wh["dim_regions"]
    if name is None:
        unused = countries.join(regions.select("country_id"), "country_id", "left_anti")
        row = unused.orderBy("country_id").select("country_name").first()
        name = row["country_name"] if row else None
    reduced = catalog.delete_countries_by_name(countries, regions, name)
    out = new_run_dir(spark, "country_delete_where")
    reduced.write.parquet(f"{out}/dim_countries.parquet")
    return spark.read.parquet(f"{out}/dim_countries.parquet")


def sales_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write every rejected sale with all its reasons; return the quarantine."""
    out = new_run_dir(spark, "sales_quarantine")
    load.sales_quarantine(_wh(spark, root)).write.parquet(f"{out}/sales_quarantine.parquet")
    return spark.read.parquet(f"{out}/sales_quarantine.parquet")


def warehouse_full_reload(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild, check and publish a new snapshot under ``target``; return its fact table."""
    base = target or new_run_dir(spark, "warehouse")
    loc = load.full_reload(_wh(spark, root), base)
    return load.open_snapshot(spark, loc)["fact_sells"]


def sales_incremental_append(
    spark: SparkSession, root: str, batch_days: int = 90, target: str | None = None
) -> DataFrame:
    """Apply what arrived after the last run in arrival-time batches; return the fact table."""
    table = load.sales_target(spark, target or new_run_dir(spark, "sales_incremental_append"))
    load.incremental_append(_wh(spark, root)["fact_sells"], table, dt.timedelta(days=batch_days))
    return table.current()


def sales_date_clustered_write(spark: SparkSession, root: str) -> DataFrame:
    """Write sales partitioned by year and sorted by date; return what reads back."""
    path = f"{new_run_dir(spark, 'sales_date_clustered_write')}/fact_sells"
    load.date_clustered_write(_wh(spark, root).sales, path)
    return load.read_date_clustered(spark, path)


def report_suite_refresh(
    spark: SparkSession, root: str, target: str | None = None, published: str | None = None
) -> DataFrame:
    """Run and write all standing reports and both views; return their row counts.

    With ``published``, the target of ``warehouse_full_reload``, they run on the
    snapshot last published there instead of the raw tables in ``root``.
    """
    wh = load.open_published(spark, published) if published else _wh(spark, root)
    row = wh["dim_clients"].where(F.col("client_id") == 2).select("client_name").first()
    return load.refresh_reports(wh, target or new_run_dir(spark, "reports"), row["client_name"] if row else None)


# --- geography, trends and client analytics ----------------------------------


def region_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and share of revenue per store region."""
    return geography.region_market_share(_wh(spark, root))


def city_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per store city and its share of its country."""
    return geography.city_market_share(_wh(spark, root))


def geography_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue at city, region, country and grand-total level."""
    return geography.geography_revenue_rollup(_wh(spark, root))


def cross_border_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Sales by client home country and store country."""
    return geography.cross_border_purchases(_wh(spark, root))


def store_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    """Store revenue with its rank inside its country."""
    return geography.store_revenue_rank(_wh(spark, root))


def protocol_adoption_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Units per protocol in each store country with its share."""
    return geography.protocol_adoption_by_country(_wh(spark, root))


def store_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Sales and units per store per day."""
    return trends.store_daily_volume(_wh(spark, root))


def sales_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Sales, units and revenue by day of the week."""
    return trends.sales_by_weekday(_wh(spark, root))


def monthly_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Every month's revenue with the change from the month before."""
    return trends.monthly_revenue_trend(_wh(spark, root))


def quarter_over_quarter_growth(spark: SparkSession, root: str) -> DataFrame:
    """Every quarter's revenue beside the previous quarter's."""
    return trends.quarter_over_quarter_growth(_wh(spark, root))


def daily_units_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Units per calendar day with a trailing seven-day mean."""
    return trends.daily_units_moving_average(_wh(spark, root))


def product_peak_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Each product name's quarter with the most units."""
    return trends.product_peak_quarter(_wh(spark, root))


def protocol_share_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Units per protocol in each quarter with its share."""
    return trends.protocol_share_by_quarter(_wh(spark, root))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The five best-selling products of every category."""
    return clients.top_products_per_category(_wh(spark, root), k=5)


def top_clients_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """The hundred clients who spent most."""
    return clients.top_clients_by_spend(_wh(spark, root), k=100)


def client_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary line per buying client."""
    return clients.client_purchase_summary(_wh(spark, root))


def client_first_purchase_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention of clients grouped by first purchase month."""
    return clients.client_first_purchase_cohorts(_wh(spark, root))


def repeat_purchase_interval(spark: SparkSession, root: str) -> DataFrame:
    """Mean and largest gap between a client's purchase days."""
    return clients.repeat_purchase_interval(_wh(spark, root))


def product_co_purchase_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together by one client on one day, at least three times."""
    return clients.product_co_purchase_pairs(_wh(spark, root), min_baskets=3)


def approx_distinct_clients_per_store_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying clients per store and month."""
    return approx.approx_distinct_clients_per_store_month(_wh(spark, root))


def approx_ticket_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile ticket per category."""
    return approx.approx_ticket_quantiles(_wh(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The twenty products with the most sales."""
    return approx.approx_top_products(_wh(spark, root), k=20)


# --- streaming ----------------------------------------------------------------


def sales_stream_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the sales feed into the fact table, upserting by sell_id; return it."""
    run = target or new_run_dir(spark, "sales_stream_ingest")
    feed = feeds.read_feed(spark, root, "fact_sells", lasting=target is not None)
    facts = load.sales_target(spark, f"{run}/fact_sells")
    feeds.ingest_sales(feed, facts, f"{run}/_checkpoint")
    return facts.current()


def streaming_daily_revenue(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the sales feed into running per-day revenue with a seven-day allowance."""
    run = target or new_run_dir(spark, "streaming_daily_revenue")
    job = feeds.DailyRevenue(spark, f"{run}/state")
    feeds.run_batches(feeds.read_feed(spark, root, "fact_sells", lasting=target is not None), job.apply, f"{run}/_checkpoint")
    job.publish()
    return job.result().drop("finished")


def streaming_store_hourly_arrivals(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the sales feed into arrivals per store and hour of arrival."""
    run = target or new_run_dir(spark, "streaming_store_hourly_arrivals")
    feed = feeds.read_feed(spark, root, "fact_sells", lasting=target is not None)
    table = feeds.hourly_arrivals(feed, f"{run}/arrivals", f"{run}/_checkpoint")
    return feeds.arrivals_by_store_hour(table)


def streaming_product_updates_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the catalogue change feed into the product table; return the catalogue."""
    run = target or new_run_dir(spark, "streaming_product_updates_upsert")
    job = feeds.CatalogStream(_wh(spark, root), f"{run}/state")
    feeds.run_batches(feeds.read_feed(spark, root, "product_updates", lasting=target is not None), job.apply, f"{run}/_checkpoint")
    return job.catalog()


def sales_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Sales per store and delay band between sale day and arrival."""
    return trends.sales_late_arrivals(_wh(spark, root))


# --- clients and catalogue hygiene --------------------------------------------


def client_email_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Groups of clients sharing an email once case and surrounding spaces are ignored."""
    return identity.client_email_collisions(_wh(spark, root))


def client_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the client-to-entity map (linked by email or name and city)."""
    out = new_run_dir(spark, "client_identity_resolution")
    identity.resolve_entities(_wh(spark, root)).write.parquet(f"{out}/client_entities.parquet")
    return spark.read.parquet(f"{out}/client_entities.parquet")


def product_never_sold(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue products without a single sale."""
    return catalog.products_never_sold(_wh(spark, root))


# --- models -------------------------------------------------------------------


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Fit on days to 2025-09-30, forecast the last quarter per category; save both."""
    out = new_run_dir(spark, "category_demand_forecast")
    model, forecasts = forecast.category_demand_forecast(_wh(spark, root))
    model.write.parquet(f"{out}/model.parquet")
    forecasts.write.parquet(f"{out}/forecasts.parquet")
    return spark.read.parquet(f"{out}/forecasts.parquet")


def client_churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Score active clients' risk of not buying in the last quarter; save model and scores."""
    out = new_run_dir(spark, "client_churn_prediction")
    model, scores = churn.client_churn_prediction(_wh(spark, root))
    model.write.parquet(f"{out}/model.parquet")
    scores.write.parquet(f"{out}/scores.parquet")
    return spark.read.parquet(f"{out}/scores.parquet")


def product_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """Ten never-bought products per client from implicit matrix factorisation."""
    out = new_run_dir(spark, "product_recommendation")
    model, recs = recommend.product_recommendation(_wh(spark, root), k=10)
    model.write().save(f"{out}/model")
    recs.write.parquet(f"{out}/recommendations.parquet")
    return spark.read.parquet(f"{out}/recommendations.parquet")


def product_demand_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Products grouped by quarter and weekday demand shape; save the model."""
    out = new_run_dir(spark, "product_demand_clustering")
    model, products = segments.product_demand_clustering(_wh(spark, root), k=4)
    model.write().save(f"{out}/model")
    products.write.parquet(f"{out}/product_clusters.parquet")
    return spark.read.parquet(f"{out}/product_clusters.parquet")


def price_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """Units per day before and after each catalogue price change, with elasticity.

    Writes the per-change rows and their summary per category; returns the former.
    """
    out = new_run_dir(spark, "price_change_impact")
    impact = pricing.price_change_impact(_wh(spark, root, extra=("product_updates",)))
    impact.write.parquet(f"{out}/price_change_impact.parquet")
    back = spark.read.parquet(f"{out}/price_change_impact.parquet")
    pricing.category_price_response(back).write.parquet(f"{out}/category_price_response.parquet")
    return back


def store_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Per store and year: revenue beside the year before."""
    return trends.store_year_over_year(_wh(spark, root))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Baskets by number of distinct products, with units and revenue."""
    return clients.basket_size_distribution(_wh(spark, root))


def client_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores and a segment per buying client."""
    return clients.client_rfm_segments(_wh(spark, root))


def sales_priced_as_of_date(spark: SparkSession, root: str) -> DataFrame:
    """Every sale beside the list price in force on its sale day."""
    return pricing.sales_priced_as_of_date(_wh(spark, root, extra=("product_updates",)))


def store_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each store's weekday share of units beside the chain's."""
    return trends.store_weekday_profile(_wh(spark, root))


def client_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Expected purchases and spend per buying client over the next year; saves the model."""
    out = new_run_dir(spark, "client_lifetime_value")
    model, values = churn.client_lifetime_value(_wh(spark, root))
    model.write.parquet(f"{out}/model.parquet")
    values.write.parquet(f"{out}/client_values.parquet")
    return spark.read.parquet(f"{out}/client_values.parquet")


# --- upkeep of the published warehouse and its clients --------------------------


def warehouse_daily_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Take new sales and catalogue changes into the warehouse published under ``target``; return its fact table."""
    base = target or new_run_dir(spark, "warehouse_daily_refresh")
    refresh.daily_refresh(_wh(spark, root, extra=("product_updates",)), base)
    return load.open_published(spark, base)["fact_sells"]


def warehouse_load_and_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Reload the warehouse and run every report on it; return each report's rows and revenue."""
    return load.load_and_report(_wh(spark, root), target or new_run_dir(spark, "warehouse_load_and_report"))


def client_signup_import(spark: SparkSession, root: str) -> DataFrame:
    """Write the client table with accepted sign-ups added, and the refused ones; return the clients."""
    wh = _wh(spark, root, extra=("client_signups",))
    clients, refused = people.import_signups(wh, wh["client_signups"])
    out = new_run_dir(spark, "client_signup_import")
    clients.write.parquet(f"{out}/dim_clients.parquet")
    refused.write.parquet(f"{out}/client_signups_refused.parquet")
    return spark.read.parquet(f"{out}/dim_clients.parquet")


def client_records_merge(spark: SparkSession, root: str) -> DataFrame:
    """Write one client per person, the sales moved to it and the map of old ids; return the clients."""
    wh, out = _wh(spark, root), new_run_dir(spark, "client_records_merge")
    identity.resolve_entities(wh).write.parquet(f"{out}/client_map.parquet")
    clients, sales = people.merge_clients(wh, spark.read.parquet(f"{out}/client_map.parquet"))
    clients.write.parquet(f"{out}/dim_clients.parquet")
    sales.write.parquet(f"{out}/fact_sells.parquet")
    return spark.read.parquet(f"{out}/dim_clients.parquet")


def client_data_erasure(spark: SparkSession, root: str, email: str | None = None) -> DataFrame:
    """Write the client table without the person registered with ``email`` (by default the first that has one)."""
    wh, out = _wh(spark, root), new_run_dir(spark, "client_data_erasure")
    if email is None:
        first = wh["dim_clients"].where(identity.email_key(F.col("email")).isNotNull()).orderBy("client_id").first()
        email = first["email"] if first else ""
    people.erase_person(wh["dim_clients"], email).write.parquet(f"{out}/dim_clients.parquet")
    return spark.read.parquet(f"{out}/dim_clients.parquet")


def category_cannibalisation(spark: SparkSession, root: str) -> DataFrame:
    """Units of a category's other products before and after each price cut."""
    return pricing.category_cannibalisation(_wh(spark, root, extra=("product_updates",)))


def category_margin(spark: SparkSession, root: str) -> DataFrame:
    """Income, purchase cost and margin per category."""
    return pricing.category_margin(_wh(spark, root, extra=("product_costs",)))


def client_winback_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Clients at high churn risk with the newer versions of what they bought."""
    out = new_run_dir(spark, "client_winback_candidates")
    wh = _wh(spark, root, extra=("product_updates",))
    churn.client_churn_prediction(wh)[1].write.parquet(f"{out}/scores.parquet")
    return churn.winback_candidates(wh, spark.read.parquet(f"{out}/scores.parquet"))


def store_trading_hours(spark: SparkSession, root: str) -> DataFrame:
    """Sales and units per store, weekday and trading hour."""
    return trends.store_trading_hours(_wh(spark, root, extra=("sale_times",)))


# --- markets -------------------------------------------------------------------


def city_demand_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Spending of each city's residents beside the revenue of its stores."""
    return markets.city_demand_coverage(_wh(spark, root))


def protocol_sunset_impact(spark: SparkSession, root: str) -> DataFrame:
    """Clients and revenue that depend on each device protocol alone."""
    return markets.protocol_sunset_impact(_wh(spark, root))


def client_home_city_repair(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the client table with inferred home cities to a new folder under ``target``; return the proposals."""
    wh, out = _wh(spark, root), f"{target or new_run_dir(spark, 'client_home_city_repair')}/{uuid.uuid4().hex}"
    markets.home_city_proposals(wh).write.parquet(f"{out}/proposals")
    proposals = spark.read.parquet(f"{out}/proposals")
    markets.with_home_cities(wh["dim_clients"], proposals).write.parquet(f"{out}/dim_clients.parquet")
    return proposals
