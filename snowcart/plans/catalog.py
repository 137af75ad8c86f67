"""Catalogue maintenance: merge the product change feed, keep product history,
correct prices by name, delete countries safely, and audit or recompute sale
totals from the current list prices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowcart.operators.transforms import (
    assign_surrogate_keys,
    delete_where,
    number_within_groups,
    update_from_lookup,
    update_where,
)
from snowcart.schema import MONEY_SUM
from snowcart.session import new_run_dir
from snowcart.warehouse import Warehouse

PRODUCT_ATTRS = ("product_name", "category_id", "protocol_id", "unit_price")

# Reasons a catalogue change is rejected, in the order they are reported.
CHANGE_REASONS = ("price_invalid", "unknown_category", "unknown_protocol", "unknown_product")


def _reason_list(flags: list[tuple[str, Column]]) -> Column:
    """The names of the true flags, in the given order, as array<string>."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in flags])
    return F.filter(arr, lambda x: x.isNotNull())


def classify_changes(wh: Warehouse, updates: DataFrame | None = None) -> DataFrame:
    """The change feed with copies removed and a ``reasons`` array (empty when valid).

    A change is rejected when its price is NULL or not above zero, its
    category or protocol does not exist, or it names a product id that is not
    in the catalogue.  Parents are checked against their distinct ids, so the
    feed is never shuffled on a hot product.
    """
    feed = wh["product_updates"] if updates is None else updates
    feed = feed.dropDuplicates(["update_id"])
    cats = wh.dim("dim_categories", "category_id").withColumn("_cat", F.lit(True))
    prots = wh.dim("dim_protocols", "protocol_id").withColumn("_prot", F.lit(True))
    prods = wh.dim("dim_products", "product_id").distinct().withColumn("_prod", F.lit(True))
    j = feed.join(cats, "category_id", "left").join(prots, "protocol_id", "left").join(prods, "product_id", "left")
    flags = {
        "price_invalid": F.col("unit_price").isNull() | (F.col("unit_price") <= 0),
        "unknown_category": F.col("_cat").isNull(),
        "unknown_protocol": F.col("_prot").isNull(),
        "unknown_product": F.col("product_id").isNotNull() & F.col("_prod").isNull(),
    }
    reasons = _reason_list([(name, flags[name]) for name in CHANGE_REASONS])
    return j.withColumn("reasons", reasons).select(*feed.columns, "reasons")


def latest_valid_changes(changes: DataFrame) -> DataFrame:
    """Per existing product, the valid change with the latest (updated_at, update_id).

    ``max_by`` aggregates partially on each executor, so a product changed
    very often never gathers all its changes on one task.
    """
    valid = changes.where((F.size("reasons") == 0) & F.col("product_id").isNotNull())
    image = F.struct(*[F.col(c) for c in PRODUCT_ATTRS], F.col("update_id"))
    order = F.struct(F.col("updated_at"), F.col("update_id"))
    win = valid.groupBy("product_id").agg(F.max_by(image, order).alias("_w"))
    return win.select("product_id", *[F.col(f"_w.{c}").alias(c) for c in PRODUCT_ATTRS], F.col("_w.update_id").alias("last_update_id"))


def merge_catalog(products: DataFrame, winners: DataFrame, new_changes: DataFrame) -> DataFrame:
    """Apply winning changes to ``products`` and append numbered new products.

    New products take ids after the current maximum id, in update_id order.
    """
    w = winners.select("product_id", *[F.col(c).alias(f"_n_{c}") for c in PRODUCT_ATTRS], "last_update_id")
    hit = F.col("last_update_id").isNotNull()
    existing = products.join(w, "product_id", "left").select(
        "product_id",
        *[F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) for c in PRODUCT_ATTRS],
        "last_update_id",
    )
    start = products.select(F.coalesce(F.max("product_id"), F.lit(0))).scalar()
    added = assign_surrogate_keys(
        new_changes.select(*PRODUCT_ATTRS, "update_id"), "product_id", ["update_id"], start_after=start
    ).select("product_id", *PRODUCT_ATTRS, F.col("update_id").alias("last_update_id"))
    return existing.unionByName(added)


def product_catalog_upsert(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Merge the change feed into the catalogue; returns (catalogue, rejected changes)."""
    changes = classify_changes(wh)
    winners = latest_valid_changes(changes)
    new = changes.where((F.size("reasons") == 0) & F.col("product_id").isNull())
    catalog = merge_catalog(wh["dim_products"], winners, new)
    rejected = changes.where(F.size("reasons") > 0)
    return catalog, rejected


def _valid_existing_changes(wh: Warehouse, changes: DataFrame) -> DataFrame:
    valid = changes.where((F.size("reasons") == 0) & F.col("product_id").isNotNull())
    return valid.join(wh["dim_products"].select("product_id"), "product_id", "left_semi").select(
        "product_id", *PRODUCT_ATTRS, "updated_at", "update_id"
    )


def _link_versions(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Number the changes after each product's version 0 and close every interval.

    Versions are numbered with a range-partitioned sequence, so a product
    changed very often is spread over several tasks, and each version finds
    its successor by an equi-join on (product, version).
    """
    numbered = number_within_groups(changes, "product_id", ["updated_at", "update_id"]).select(
        "product_id",
        F.col("_seq").cast("int").alias("version"),
        *PRODUCT_ATTRS,
        F.col("updated_at").alias("valid_from"),
        "update_id",
    )
    versions = base.unionByName(numbered)
    nxt = versions.select(
        "product_id",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
        F.lit(True).alias("_has_next"),
    )
    out = versions.join(nxt, ["product_id", "version"], "left")
    return out.select(
        "product_id",
        "version",
        *PRODUCT_ATTRS,
        "valid_from",
        "valid_to",
        F.col("_has_next").isNull().alias("is_current"),
        "update_id",
    )


def product_history(wh: Warehouse, changes: DataFrame | None = None) -> DataFrame:
    """Every version of each catalogue product with its validity interval (SCD type 2).

    Version 0 is the catalogue row, valid since the beginning; each valid
    change of an existing product is the next version in (updated_at,
    update_id) order.  ``update_id`` names the change behind each version.
    """
    ch = classify_changes(wh) if changes is None else changes
    base = wh["dim_products"].select(
        "product_id",
        F.lit(0).alias("version"),
        *PRODUCT_ATTRS,
        F.lit(None).cast("timestamp").alias("valid_from"),
        F.lit(None).cast("long").alias("update_id"),
    )
    return _link_versions(base, _valid_existing_changes(wh, ch))


def append_history(wh: Warehouse, history: DataFrame, new_updates: DataFrame) -> DataFrame:
    """Extend a stored history with a later batch of the change feed.

    Only products named by valid new changes are rebuilt, from their stored
    versions plus the new changes (a change already in the history counts
    once, a late change takes its place in time); the others are kept as
    they are.  The result equals ``product_history`` over the whole feed.
    """
    new = _valid_existing_changes(wh, classify_changes(wh, new_updates))
    new = new.join(history.select("update_id").where(F.col("update_id").isNotNull()), "update_id", "left_anti")
    touched = new.select("product_id").distinct()
    keep = history.join(touched, "product_id", "left_anti")
    mine = history.join(touched, "product_id", "left_semi")
    base = mine.where(F.col("version") == 0).select(
        "product_id", "version", *PRODUCT_ATTRS, "valid_from", "update_id"
    )
    old = mine.where(F.col("version") > 0).select(
        "product_id", *PRODUCT_ATTRS, F.col("valid_from").alias("updated_at"), "update_id"
    )
    rebuilt = _link_versions(base, old.unionByName(new))
    return keep.unionByName(rebuilt)


def reprice_by_name(products: DataFrame, name: str, price) -> DataFrame:
    """Set ``unit_price`` to ``price`` on every product named exactly ``name``.

    Raises ``ValueError`` when the price is NULL or not above zero.
    """
    if price is None or float(price) <= 0:
        raise ValueError(f"new list price must be above zero, got {price!r}")
    return update_where(
        products, F.col("product_name") == F.lit(name), {"unit_price": F.lit(str(price)).cast("decimal(18,2)")}
    )


class ReferencedRowsError(RuntimeError):
    """A delete was refused because child rows still refer to the rows.

    ``path`` is a Parquet table of all ids that are still referenced.
    """

    def __init__(self, table: str, count: int, path: str):
        super().__init__(f"cannot delete from {table}: {count} ids are still referenced, listed in {path}")
        self.count = count
        self.path = path


def delete_countries_by_name(countries: DataFrame, regions: DataFrame, name: str) -> DataFrame:
    """``countries`` without the rows named exactly ``name``.

    Raises ``ReferencedRowsError``, which names a table of the ids, when a
    region still refers to a country that would be removed; a NULL comparison
    keeps the row.
    """
    match = F.col("country_name") == F.lit(name)
    doomed = countries.where(F.coalesce(match, F.lit(False))).select("country_id")
    used = doomed.join(regions.select("country_id").distinct(), "country_id", "left_semi")
    if used.take(1):
        path = new_run_dir(countries.sparkSession, "refused-delete")
        used.write.parquet(path)
        raise ReferencedRowsError("dim_countries", countries.sparkSession.read.parquet(path).count(), path)
    return delete_where(countries, match)


def stale_totals(wh: Warehouse) -> DataFrame:
    """Sales whose stored total is NULL or differs from quantity times today's list price."""
    prices = wh.dim("dim_products", "product_id", "unit_price").where(F.col("unit_price").isNotNull())
    s = wh.sales.select("sell_id", "product_id", "quantity", "total_price").join(prices, "product_id")
    expected = (F.col("quantity") * F.col("unit_price")).cast(MONEY_SUM)
    out = s.withColumn("expected_total", expected).where(
        F.col("total_price").isNull() | (F.col("total_price") != F.col("expected_total"))
    )
    return out.select(
        "sell_id",
        "product_id",
        "quantity",
        "unit_price",
        "total_price",
        "expected_total",
        (F.col("expected_total") - F.col("total_price")).cast(MONEY_SUM).alias("difference"),
    )


def reprice_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every sale with ``total_price`` recomputed as quantity times the current list price.

    Adds ``unit_price``; both are NULL when the product or its price is missing.
    """
    total = (F.col("quantity") * F.col("unit_price")).cast(MONEY_SUM)
    prices = products.select("product_id", "unit_price")
    return update_from_lookup(sales, prices, "product_id", {"total_price": total, "unit_price": F.col("unit_price")})


def products_never_sold(wh: Warehouse) -> DataFrame:
    """Catalogue products whose id appears in no row of the raw sales feed."""
    sold = wh["fact_sells"].where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return wh["dim_products"].join(sold, "product_id", "left_anti").select(
        "product_id", "product_name", "category_id", "unit_price"
    )
