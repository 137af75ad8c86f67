"""Structured Streaming jobs over the warehouse's two feeds: sales as they
arrive, and the catalogue change feed.

Every job reads its feed as a file stream with the declared schema and a
checkpoint in the shared folder, and applies each micro-batch with
``foreachBatch``, which appends it to tables that only grow (``GrowingTable``).
A micro-batch that is replayed after a restart holds the same rows under the
same batch id, and readers count these once, so restarts neither lose nor double
rows.  A batch costs the same however much has been stored before it.  The jobs use ``availableNow`` triggers: they drain what has arrived and stop,
which is how a scheduled incremental job runs; a continuous deployment uses
a processing-time trigger instead.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowcart.operators.dedupe import SALE_PREFERENCE, latest_per_key
from snowcart.plans.catalog import PRODUCT_ATTRS, classify_changes, merge_catalog
from snowcart.schema import MONEY_SUM, SCHEMAS
from snowcart.sources.growing import GrowingTable, Note
from snowcart.sources.tables import table_path
from snowcart.warehouse import Warehouse


def read_feed(
    spark: SparkSession,
    folder: str,
    table: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    lasting: bool = False,
) -> DataFrame:
    """A stream of ``table`` in ``folder``, with its declared schema.

    A table stored as a folder is streamed file by file, and each delivery adds
    a file.  With ``pattern``, the deliveries lie in ``folder`` itself.  A stream
    remembers files by their names and never reads one again, so rows added to a
    table of one single file would be missed: a ``lasting`` stream refuses it.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if pattern:
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    # A missing table fails here; a stream would wait for it in silence.
    stored = spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table)).inputFiles()
    if [file.rsplit("/", 1)[-1] for file in stored] != [f"{table}.parquet"]:
        return reader.parquet(table_path(folder, table))
    if lasting:
        raise ValueError(f"{table} is one file, in which a lasting stream would miss added rows: store it as a folder of deliveries")
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def run_batches(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Drive ``stream`` through ``apply`` micro-batch by micro-batch until the feed is drained."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- sales feed -> fact table -------------------------------------------------


def ingest_sales(stream: DataFrame, target: GrowingTable, checkpoint: str) -> None:
    """Upsert every micro-batch of the sales feed into ``target`` by sell_id."""
    run_batches(stream, lambda batch, batch_id: target.append(batch, str(batch_id)), checkpoint)


# --- running revenue per sale day ---------------------------------------------

ALLOWANCE_DAYS = 7


def _on_time(allowance_days: int) -> F.Column:
    deadline = F.date_add(F.col("sell_date"), allowance_days + 1).cast("timestamp")
    return F.col("loaded_at") < deadline


def _day_totals(winners: DataFrame) -> DataFrame:
    return winners.groupBy("sell_date").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("quantity").cast("long").alias("units"),
        F.coalesce(F.sum("total_price"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )


class DailyRevenue:
    """Running totals per sale day under ``root``, from rows that arrive within the allowance.

    Arriving rows are marked as on time or late and stored; the stream itself keeps
    no state, whatever the age or order of the rows.  ``publish`` writes the totals
    of all days to a results table, in which ``finished`` marks the days whose
    allowance has passed.  Only an on-time row that arrives out of order can still
    change those.
    """

    def __init__(self, spark: SparkSession, root: str, allowance_days: int = ALLOWANCE_DAYS):
        self.spark, self.root, self.allowance_days = spark, root, allowance_days
        schema = T.StructType([*SCHEMAS["fact_sells"].fields, T.StructField("late", T.BooleanType())])
        self.arrived = GrowingTable(spark, f"{root}/arrived", schema)
        self.published = Note(spark, f"{root}/published")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.arrived.append(batch.withColumn("late", ~_on_time(self.allowance_days)), str(batch_id))

    def _totals(self) -> DataFrame:
        """One row per day with a counted sale or a late row."""
        rows = self.arrived.rows().drop("batch")
        days = _day_totals(latest_per_key(rows.where("not late"), "sell_id", SALE_PREFERENCE))
        late = rows.where("late").distinct().groupBy("sell_date").agg(F.count(F.lit(1)).alias("late_rows"))
        numbers = {"sales_count": "long", "units": "long", "revenue": MONEY_SUM, "late_rows": "long"}
        return days.join(late, "sell_date", "full").select(
            "sell_date", *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in numbers.items()]
        )

    def publish(self) -> None:
        """Write the totals over everything that has arrived, then point readers at them."""
        last = self.arrived.rows().agg(F.max("loaded_at")).first()[0]
        ends = F.date_add("sell_date", self.allowance_days + 1).cast("timestamp")
        path = f"{self.root}/days/{uuid.uuid4().hex}"
        self._totals().withColumn("finished", ends <= F.lit(last).cast("timestamp")).write.parquet(path)
        self.published.write(path)

    def result(self) -> DataFrame:
        """The totals last published, with ``finished``."""
        return self.spark.read.parquet(self.published.read())


# --- feed monitor: arrivals per store and hour -------------------------------

ARRIVALS = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("sell_id", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("units", T.LongType()),
    ]
)


SALE_HOUR = ("store_id", "window_start", "window_end", "sell_id")
#: Rows that one task groups by sale, on average.  Nearly every sale is a group of its own, which takes memory.
TASK_ROWS = 200_000


def _by_sale(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out by sale and hour, to more tasks the more rows there are."""
    return rows.repartition(max(1, math.ceil(rows.count() / TASK_ROWS)), *SALE_HOUR)


def hourly_arrivals(stream: DataFrame, root: str, checkpoint: str) -> GrowingTable:
    """Count arriving rows per store, tumbling hour of ``loaded_at`` and sale.

    Each micro-batch is aggregated on its own and its partial counts are
    appended under its batch id; the counts add up, so the result is exact
    whatever the order and lateness of the arrivals, and no window state has to
    be kept waiting for late rows.
    """
    table = GrowingTable(stream.sparkSession, root, ARRIVALS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        hour = F.window("loaded_at", "1 hour")
        rows = batch.select(
            "store_id", hour.start.alias("window_start"), hour.end.alias("window_end"), "sell_id", "quantity"
        )
        partial = _by_sale(rows).groupBy(*SALE_HOUR).agg(F.count(F.lit(1)).alias("rows"), F.sum("quantity").alias("units"))
        table.append(partial, str(batch_id))

    run_batches(stream, apply, checkpoint)
    return table


def arrivals_by_store_hour(table: GrowingTable) -> DataFrame:
    """Rows arrived, distinct sales and units per store and hour of arrival."""
    # A batch that was stored twice counts once; both steps share one shuffle on the sale.
    once = _by_sale(table.rows()).dropDuplicates([*SALE_HOUR, "batch"])
    per_sale = once.groupBy(*SALE_HOUR).agg(F.sum("rows").alias("rows"), F.sum("units").alias("units"))
    return per_sale.groupBy("store_id", "window_start", "window_end").agg(
        F.sum("rows").cast("long").alias("rows_arrived"),
        F.count(F.lit(1)).alias("distinct_sales"),
        F.sum("units").cast("long").alias("units"),
    )


# --- catalogue change feed -> product table ----------------------------------

CHANGE = SCHEMAS["product_updates"]
WINNER = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        *[f for f in CHANGE.fields if f.name in PRODUCT_ATTRS],
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("last_update_id", T.LongType()),
    ]
)
REJECTED = T.StructType(CHANGE.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))])


class CatalogStream:
    """State of the continuous catalogue merge under ``root``.

    ``winners`` keeps, per existing product, the valid change with the latest
    (updated_at, update_id), so a late older change can not overwrite a newer
    one; ``added`` keeps valid new-product changes, numbered when the
    catalogue is read; ``rejected`` is the quarantine with reasons.
    """

    def __init__(self, wh: Warehouse, root: str):
        spark = wh.spark
        self.wh = wh
        self.winners = GrowingTable(
            spark, f"{root}/winners", WINNER, key="product_id", preference=("updated_at", "last_update_id")
        )
        self.added = GrowingTable(spark, f"{root}/added", CHANGE, key="update_id", preference=("updated_at",))
        self.rejected = GrowingTable(spark, f"{root}/rejected", REJECTED, key="update_id", preference=("updated_at",))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        bid = str(batch_id)
        changes = classify_changes(self.wh, batch)
        valid = changes.where(F.size("reasons") == 0)
        self.rejected.append(changes.where(F.size("reasons") > 0), bid)
        self.added.append(valid.where(F.col("product_id").isNull()).drop("reasons"), bid)
        winners = valid.where(F.col("product_id").isNotNull()).select(
            "product_id", *PRODUCT_ATTRS, "updated_at", F.col("update_id").alias("last_update_id")
        )
        self.winners.append(winners, bid)

    def catalog(self) -> DataFrame:
        winners = self.winners.current().drop("updated_at")
        return merge_catalog(self.wh["dim_products"], winners, self.added.current())
