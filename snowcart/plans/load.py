"""Loading the warehouse: quarantine, the checked full reload, incremental
appends by arrival time, the date-clustered fact layout and the refresh of
the finished report tables.

Writes never touch a folder that readers use.  Each run writes a fresh
snapshot folder and only then notes where the current one lies, so a failed or
stopped run leaves the previous snapshot readable and can simply be rerun.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowcart.operators import quality
from snowcart.operators.dedupe import SALE_PREFERENCE
from snowcart.plans import reports
from snowcart.schema import MONEY_SUM, RAW_TABLES, SCHEMAS
from snowcart.session import new_run_dir
from snowcart.sources.growing import GrowingTable, Note
from snowcart.sources.tables import conform, publish_view, read_table, table_path
from snowcart.warehouse import Warehouse

# Reasons a sale is set aside, in the order they are reported.
SALE_REASONS = (
    "date_outside_calendar",
    "unknown_product",
    "unknown_client",
    "unknown_store",
    "quantity_not_positive",
    "product_price_invalid",
)

PUBLISHED_FACT = T.StructType(
    [f for f in SCHEMAS["fact_sells"].fields if f.name not in ("total_price", "loaded_at")]
    + [T.StructField("total_price", MONEY_SUM)]
)


def _missing_ids(wh: Warehouse, col: str, parent: str) -> DataFrame:
    """Distinct non-NULL ``col`` values of the sales feed that ``parent`` lacks, flagged.

    They are stored, so that Spark knows how few they are before it plans a join.
    """
    ids = wh["fact_sells"].where(F.col(col).isNotNull()).select(col).distinct()
    missing = ids.join(wh.dim(parent, col), col, "left_anti")
    path = new_run_dir(wh.spark, "missing-ids")
    missing.write.parquet(path)
    return wh.spark.read.schema(missing.schema).parquet(path).withColumn(f"_no_{col}", F.lit(True))


def classify_sales(wh: Warehouse) -> DataFrame:
    """Sales with ``reasons`` (empty when publishable) and the product's ``unit_price``.

    Unknown clients and stores are found among the distinct ids of the feed
    first and joined back as small sets, so the sales are shuffled only once,
    when they are reduced, and never on their skewed client and store keys.  The
    product lookup that the repricing needs anyway also tells unknown products
    and invalid prices apart.
    """
    sales = wh.sales
    products = wh.dim("dim_products", "product_id", "unit_price").withColumn("_known", F.lit(True))
    no_client = _missing_ids(wh, "client_id", "dim_clients")
    no_store = _missing_ids(wh, "store_id", "dim_stores")
    j = (
        sales.join(products, "product_id", "left")
        .join(no_client, "client_id", "left")
        .join(no_store, "store_id", "left")
    )
    in_span = F.col("sell_date").between(F.lit(wh.calendar_start), F.lit(wh.calendar_end))
    flags = {
        "date_outside_calendar": ~F.coalesce(in_span, F.lit(False)),
        "unknown_product": F.col("_known").isNull(),
        "unknown_client": F.col("client_id").isNull() | F.col("_no_client_id").isNotNull(),
        "unknown_store": F.col("store_id").isNull() | F.col("_no_store_id").isNotNull(),
        "quantity_not_positive": ~F.coalesce(F.col("quantity") > 0, F.lit(False)),
        "product_price_invalid": F.col("_known").isNotNull() & ~F.coalesce(F.col("unit_price") > 0, F.lit(False)),
    }
    reasons = F.filter(F.array(*[F.when(flags[n], F.lit(n)) for n in SALE_REASONS]), lambda x: x.isNotNull())
    return j.withColumn("reasons", reasons).select(*sales.columns, "unit_price", "reasons")


def sales_quarantine(wh: Warehouse) -> DataFrame:
    """Every sale the load rejects, unchanged, with the list of its reasons."""
    c = classify_sales(wh)
    return c.where(F.size("reasons") > 0).drop("unit_price")


def published_sales(classified: DataFrame) -> DataFrame:
    """Publishable sales, repriced as quantity times the current list price."""
    ok = classified.where(F.size("reasons") == 0)
    return ok.select(
        "sell_id",
        "sell_date",
        "product_id",
        "client_id",
        "store_id",
        "quantity",
        (F.col("quantity") * F.col("unit_price")).cast(MONEY_SUM).alias("total_price"),
    )


def date_clustered_write(df: DataFrame, path: str, date_col: str = "sell_date", partitions: int | None = None) -> None:
    """Write ``df`` partitioned by the year of ``date_col`` and sorted by date in each file.

    Range partitioning on the date gives each task one contiguous date range,
    so each year folder gets few files and a date-range read opens only the
    years (and, through Parquet min/max statistics, the row groups) it spans.
    The sale's id splits a busy date over several tasks and files.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = df.withColumn("sell_year", F.year(date_col).cast("int"))
    (
        out.repartitionByRange(n, date_col, *[c for c in ("sell_id",) if c in df.columns])
        .sortWithinPartitions(date_col)
        .write.mode("errorifexists")
        .partitionBy("sell_year")
        .parquet(path)
    )


def read_date_clustered(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# --- snapshots ---------------------------------------------------------------


class Snapshots:
    """Warehouse snapshots under ``base`` and the note of which one is published."""

    def __init__(self, spark: SparkSession, base: str):
        self.base = base.rstrip("/")
        self.published = Note(spark, f"{self.base}/published")

    def new_location(self) -> str:
        return f"{self.base}/snapshots/{uuid.uuid4().hex}"

    def publish(self, location: str) -> None:
        self.published.write(location)

    def current(self) -> str | None:
        """Location of the last published snapshot, or None."""
        return self.published.read()


def full_reload(
    wh: Warehouse, base: str, strict: bool = False, fail_before_publish: bool = False
) -> str:
    """Rebuild the warehouse from raw tables into a new snapshot and publish it.

    Builds the calendar, reduces and reprices sales, writes the published
    tables, the quarantine and the constraint audit of the new snapshot, and
    only then points readers at it.  Returns the snapshot location.
    ``strict`` refuses to publish when the audit finds any violation.
    """
    spark = wh.spark
    snaps = Snapshots(spark, base)
    loc = snaps.new_location()
    # Written once to the shared folder: both the published table and the
    # quarantine are cut from it without reducing sales twice.
    path = new_run_dir(spark, "classified-sales")
    classify_sales(wh).write.parquet(path)
    classified = spark.read.parquet(path)
    writes: list[Callable[[], None]] = [
        (lambda n=name: conform(wh[n], n).write.parquet(table_path(loc, n))) for name in RAW_TABLES if name != "fact_sells"
    ]
    writes.append(lambda: wh["dim_calendar"].write.parquet(table_path(loc, "dim_calendar")))
    writes.append(lambda: date_clustered_write(published_sales(classified), table_path(loc, "fact_sells")))
    writes.append(
        lambda: classified.where(F.size("reasons") > 0)
        .drop("unit_price")
        .write.parquet(table_path(loc, "sales_quarantine"))
    )
    # Independent writes run side by side; any failure stops the reload before publishing.
    with ThreadPoolExecutor(max_workers=4) as pool:
        for fut in [pool.submit(w) for w in writes]:
            fut.result()
    snapshot = open_snapshot(spark, loc)
    audit = quality.constraint_audit(snapshot)
    audit.write.parquet(table_path(loc, "constraint_audit"))
    if strict:
        quality.enforce(spark.read.parquet(table_path(loc, "constraint_audit")))
    if fail_before_publish:
        raise RuntimeError("reload stopped before publishing")
    snaps.publish(loc)
    return loc


def open_snapshot(spark: SparkSession, location: str) -> Warehouse:
    """A warehouse over a snapshot written by ``full_reload``, for every report and check.

    Its sales are reduced and repriced, so no report shuffles them by ``sell_id`` again.
    """
    tables = {n: read_table(spark, location, n) for n in RAW_TABLES if n != "fact_sells"}
    tables["dim_calendar"] = read_table(spark, location, "dim_calendar")
    fact = spark.read.parquet(table_path(location, "fact_sells")).drop("sell_year")
    tables["fact_sells"] = fact.select(*[f.name for f in PUBLISHED_FACT.fields])
    return Warehouse.from_frames(spark, tables, sales_reduced=True)


def open_published(spark: SparkSession, base: str) -> Warehouse:
    """A warehouse over the snapshot last published under ``base``."""
    location = Snapshots(spark, base).current()
    if location is None:
        raise FileNotFoundError(f"no published snapshot under {base}")
    return open_snapshot(spark, location)


# --- incremental append by arrival time ---------------------------------------


def sales_target(spark: SparkSession, root: str) -> GrowingTable:
    """The fact table kept current by sell_id (latest copy wins)."""
    return GrowingTable(spark, root, SCHEMAS["fact_sells"], key="sell_id", preference=SALE_PREFERENCE)


def incremental_append(
    feed: DataFrame, target: GrowingTable, batch: dt.timedelta = dt.timedelta(days=1), max_batches: int | None = None
) -> int:
    """Add what arrived after the high-water mark to ``target``, stored by batches of ``loaded_at``.

    The feed is read once for all batches that are due, or the first
    ``max_batches`` of them.  Batches cover ``(mark, mark + batch]`` and so on; the
    last one ends at the last arrival.  The mark moves only when they are stored, so
    a run that stops is repeated from the old mark, and rows stored twice count once.
    Marks are UTC microseconds.  Returns the number of batches.
    """
    arrived = F.unix_micros("loaded_at")
    first, last = feed.agg(F.min(arrived), F.max(arrived)).first()
    progress = Note(target.spark, f"{target.path}/_progress")
    mark = progress.read()
    low = int(mark) if mark else (first or 0) - 1
    if last is None or last <= low:
        return 0
    step = batch // dt.timedelta(microseconds=1)
    due = -((low - last) // step)
    due = due if max_batches is None else min(due, max_batches)
    high = min(low + due * step, last)
    after, upto = F.timestamp_micros(F.lit(low)), F.timestamp_micros(F.lit(high))
    rows = feed.where((F.col("loaded_at") > after) & (F.col("loaded_at") <= upto))
    begin = F.lit(low) + F.floor((arrived - low - 1) / step) * step
    # Rebalancing gives a small batch one file and splits a large one.
    rows = rows.withColumn("batch", begin).hint("rebalance", "batch")
    target.append(rows, F.col("batch"))
    progress.write(str(high))
    return due


# --- finished report tables ---------------------------------------------------

REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "daily_sales_volume": reports.daily_sales_volume,
    "best_selling_product": reports.best_selling_product,
    "protocol_demand": reports.protocol_demand,
    "clients_missing_city": reports.clients_missing_city,
    "quarterly_seasonality": reports.quarterly_seasonality,
    "premium_products": reports.premium_products,
    "quarterly_trend": reports.quarterly_trend,
    "country_market_share": reports.country_market_share,
    "repeat_client_ticket": reports.repeat_client_ticket,
    "category_revenue": reports.category_revenue,
    "global_performance_summary": reports.global_performance_summary,
    "client_sales_search": reports.client_sales_search,
}


class ReportRefreshError(RuntimeError):
    """Some reports failed; their earlier tables were left in place."""


def refresh_reports(wh: Warehouse, out_root: str, history_client: str | None, parallel: int = 4) -> DataFrame:
    """Run every report and both views, writing each result as its own table.

    The sales are reduced once for all reports.  Reports run concurrently (Spark
    schedules the jobs of several threads side by side); each result is
    written to a fresh folder, which is noted as current only once
    complete, so dashboards never see a partial table.  Returns
    (report_name, row_count); raises ``ReportRefreshError`` after the others
    are written when any report fails.
    """
    spark = wh.spark
    wh.materialise_sales()
    jobs: dict[str, Callable[[], DataFrame]] = {n: (lambda f=f: f(wh)) for n, f in REPORTS.items()}
    jobs["client_purchase_history"] = lambda: reports.client_purchase_history(wh, history_client)

    def run(name: str) -> tuple[str, int]:
        path = f"{out_root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
        jobs[name]().write.parquet(path)
        _report_note(spark, out_root, name).write(path)
        return name, spark.read.parquet(path).count()

    counts, failed = {}, []
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {pool.submit(run, name): name for name in jobs}
        for fut, name in futures.items():
            try:
                counts[name] = fut.result()[1]
            except Exception as exc:  # a failed report keeps its previous table
                failed.append(f"{name}: {type(exc).__name__}: {exc}")
    if failed:
        raise ReportRefreshError("; ".join(failed))
    schema = T.StructType([T.StructField("report_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame([(n, counts[n]) for n in jobs], schema)


def _report_note(spark: SparkSession, out_root: str, name: str) -> Note:
    return Note(spark, f"{out_root.rstrip('/')}/{name}/published")


def report_path(spark: SparkSession, out_root: str, name: str) -> str:
    """Where the last complete result of report ``name`` lies."""
    path = _report_note(spark, out_root, name).read()
    if path is None:
        raise FileNotFoundError(f"no finished result for {name}")
    return path


def report_table(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """The last complete result of report ``name``."""
    return spark.read.parquet(report_path(spark, out_root, name))


def read_sales_between(spark: SparkSession, path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Sales of a date-clustered folder dated from ``start`` to ``end``.

    The year predicate prunes the year folders; the date predicate is pushed
    to the Parquet reader, which skips row groups by their min/max dates.
    """
    df = spark.read.parquet(path)
    years = F.col("sell_year").between(start.year, end.year)
    return df.where(years & F.col("sell_date").between(F.lit(start), F.lit(end)))


#: The column of each report that adds up to revenue.
REPORT_REVENUE = {
    "premium_products": "total_revenue_generated",
    "quarterly_trend": "quarterly_revenue",
    "country_market_share": "total_revenue",
    "global_performance_summary": "total_revenue",
    "category_revenue": "total_income",
    "client_sales_search": "total_paid",
    "client_purchase_history": "total_paid",
}


def load_and_report(wh: Warehouse, base: str) -> DataFrame:
    """Reload the warehouse, run every report on the published snapshot and sum up each result.

    A failed load raises before any report runs, and earlier results stay.
    """
    full_reload(wh, base)
    published = open_published(wh.spark, base)
    client = published["dim_clients"].where("client_id = 2").select("client_name").first()
    counts = refresh_reports(published, f"{base}/reports", client["client_name"] if client else None)
    for view in ("global_performance_summary", "client_sales_search"):
        publish_view(wh.spark, view, report_path(wh.spark, f"{base}/reports", view))
    totals = []
    for name in [*REPORTS, "client_purchase_history"]:
        revenue = F.sum(REPORT_REVENUE[name]) if name in REPORT_REVENUE else F.lit(None)
        found = report_table(wh.spark, f"{base}/reports", name).agg(revenue.cast(MONEY_SUM).alias("revenue"))
        totals.append(found.select(F.lit(name).alias("report_name"), "revenue"))
    return counts.join(reduce(DataFrame.unionByName, totals), "report_name")
