"""The nightly refresh: a published warehouse kept current from what is new.

A run compares the feeds with what earlier runs have taken.  Only these sales are
checked and priced again: new ones and newer copies, sales of products whose
price has changed, and sales in quarantine, whose fault may be mended.  All others
are carried over as they are.  What has been taken lies in the snapshot itself, so
a run that stops before it publishes leaves no trace and is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowcart.operators.dedupe import SALE_PREFERENCE
from snowcart.plans.catalog import classify_changes, latest_valid_changes, merge_catalog
from snowcart.plans.load import Snapshots, classify_sales, date_clustered_write, open_snapshot, published_sales
from snowcart.schema import RAW_TABLES, SCHEMAS
from snowcart.sources.tables import conform, read_table, table_path
from snowcart.warehouse import Warehouse


def _stored(wh: Warehouse, location: str | None, name: str, like: str) -> DataFrame:
    """A table of the last snapshot, or an empty one before the first run."""
    if location is None:
        return wh.spark.createDataFrame([], SCHEMAS[like])
    return wh.spark.read.schema(SCHEMAS[like]).parquet(table_path(location, name))


def _newer_copies(arrived: DataFrame, taken: DataFrame) -> DataFrame:
    """Sales that weren't taken before, or of which a copy has arrived that wins over the taken one."""
    before = taken.select("sell_id", F.struct(*SALE_PREFERENCE).alias("_before"))
    wins = F.col("_before").isNull() | (F.struct(*SALE_PREFERENCE) > F.col("_before"))
    return arrived.join(before, "sell_id", "left").where(wins).drop("_before")


def daily_refresh(wh: Warehouse, base: str, stop_before_publish: bool = False) -> str:
    """Take what is new in ``fact_sells`` and ``product_updates`` into a new snapshot under ``base``.

    The feeds may hold all rows so far or only the latest; rows taken before
    change nothing.  The other tables are those of today.  Returns the snapshot's location.
    """
    spark, snapshots = wh.spark, Snapshots(wh.spark, base)
    here = snapshots.new_location()
    last = snapshots.current()

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(table_path(here, name))
        return spark.read.schema(rows.schema).parquet(table_path(here, name))

    # The catalogue, from the changes taken so far and the new ones.
    changes = _stored(wh, last, "changes_taken", "product_updates").unionByName(conform(wh["product_updates"], "product_updates"))
    changes = written(changes.dropDuplicates(["update_id"]), "changes_taken")
    judged = classify_changes(wh, changes)
    added = judged.where((F.size("reasons") == 0) & F.col("product_id").isNull())
    catalogue = written(merge_catalog(wh["dim_products"], latest_valid_changes(judged), added), "dim_products")
    given = catalogue.join(wh["dim_products"].select("product_id"), "product_id", "left_semi")

    taken = _stored(wh, last, "sales_taken", "fact_sells")
    newer = written(_newer_copies(wh.sales, taken), "sales_new")
    kept = taken.join(newer, "sell_id", "left_anti")
    again = newer
    if last is not None:
        prices = read_table(spark, last, "dim_products").select("product_id", F.col("unit_price").alias("_old"), F.lit(True).alias("_was"))
        changed = given.join(prices, "product_id", "left").where(F.col("_was").isNull() | ~F.col("unit_price").eqNullSafe(F.col("_old")))
        waiting = spark.read.parquet(table_path(last, "sales_quarantine")).select("sell_id")
        repriced = kept.join(changed.select("product_id"), "product_id", "left_semi")
        again = newer.unionByName(repriced).unionByName(kept.join(waiting, "sell_id", "left_semi")).dropDuplicates(["sell_id"])

    tables = {name: wh[name] for name in RAW_TABLES} | {"fact_sells": again, "dim_products": given}
    checked = Warehouse.from_frames(
        spark, tables, calendar_start=wh.calendar_start, calendar_end=wh.calendar_end, sales_reduced=True
    )
    checked = written(classify_sales(checked), "sales_checked")
    facts = published_sales(checked)
    if last is not None:
        facts = facts.unionByName(open_snapshot(spark, last)["fact_sells"].join(checked, "sell_id", "left_anti"))
    date_clustered_write(facts, table_path(here, "fact_sells"))
    written(checked.where(F.size("reasons") > 0).drop("unit_price"), "sales_quarantine")
    written(kept.unionByName(newer), "sales_taken")
    for name in (*RAW_TABLES, "dim_calendar"):
        if name not in ("fact_sells", "dim_products"):
            written(conform(wh[name], name), name)
    if stop_before_publish:
        raise RuntimeError("refresh stopped before publishing")
    snapshots.publish(here)
    return here
