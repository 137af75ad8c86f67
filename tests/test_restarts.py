"""Incremental and streaming jobs over several batches, with stops and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from snowcart import jobs
from snowcart.plans import load, load_sql
from snowcart.schema import SCHEMAS
from snowcart.sources.tables import read_table
from snowcart.streaming import feeds, streaming_sql
from snowcart.warehouse import Warehouse
from tests.conftest import assert_same, data_dir, duck_for, duck_rows, rows_of


def split_feed(table: str, order: str, parts: int) -> str:
    """Copy ``table`` of sf0.01 into ``parts`` files in arrival order, in a fresh folder."""
    src = pq.read_table(os.path.join(data_dir("sf0.01"), f"{table}.parquet"))
    src = src.take(pc.sort_indices(src, sort_keys=[(order, "ascending")]))
    folder = tempfile.mkdtemp(prefix="run-feed-")
    step = -(-src.num_rows // parts)
    for i in range(parts):
        pq.write_table(src.slice(i * step, step), os.path.join(folder, f"{table}-{i}.parquet"))
    return folder


def hide(folder: str, table: str, keep: int) -> str:
    """A second folder holding only the first ``keep`` files (hard links, no copies)."""
    first = tempfile.mkdtemp(prefix="run-feed-part-")
    for name in sorted(os.listdir(folder))[:keep]:
        os.link(os.path.join(folder, name), os.path.join(first, name))
    return first


@pytest.fixture(scope="module")
def duck():
    return duck_for(data_dir("sf0.01"))


def test_incremental_append_resumes_after_stops(spark, duck):
    feed = read_table(spark, data_dir("sf0.01"), "fact_sells")
    root = tempfile.mkdtemp(prefix="run-incr-")
    target = load.sales_target(spark, root)
    assert load.incremental_append(feed, target, dt.timedelta(days=45), max_batches=5) == 5
    # A stop in the middle of a batch: some of its rows are stored, but the mark has not moved.
    ahead = feed.where(F.col("loaded_at") > target.current().agg(F.max("loaded_at")).first()[0])
    target.append(ahead.limit(100), "stopped")
    resumed = load.sales_target(spark, root)
    load.incremental_append(feed, resumed, dt.timedelta(days=45))
    assert_same(rows_of(resumed.current()), duck_rows(duck, load_sql.SALES_DEDUPE_LATEST), ordered=False)
    again = load.sales_target(spark, root)
    assert load.incremental_append(feed, again, dt.timedelta(days=45)) == 0


def test_stream_ingest_restarts_from_checkpoint(spark, duck):
    folder = split_feed("fact_sells", "loaded_at", 5)
    first = hide(folder, "fact_sells", 3)
    run = tempfile.mkdtemp(prefix="run-stream-")
    target = load.sales_target(spark, f"{run}/target")
    check = f"{run}/checkpoint"
    stream = feeds.read_feed(spark, first, "fact_sells", pattern="fact_sells-*.parquet", max_files_per_trigger=1)
    feeds.ingest_sales(stream, target, check)
    for name in sorted(os.listdir(folder))[3:]:
        os.link(os.path.join(folder, name), os.path.join(first, name))
    stream = feeds.read_feed(spark, first, "fact_sells", pattern="fact_sells-*.parquet", max_files_per_trigger=1)
    feeds.ingest_sales(stream, load.sales_target(spark, f"{run}/target"), check)
    final = load.sales_target(spark, f"{run}/target").current()
    assert_same(rows_of(final), duck_rows(duck, streaming_sql.SALES_STREAM_INGEST), ordered=False)


def test_daily_revenue_over_many_batches(spark, duck):
    folder = split_feed("fact_sells", "loaded_at", 6)
    run = tempfile.mkdtemp(prefix="run-daily-")
    job = feeds.DailyRevenue(spark, f"{run}/state")
    stream = feeds.read_feed(spark, folder, "fact_sells", pattern="fact_sells-*.parquet", max_files_per_trigger=1)
    feeds.run_batches(stream, job.apply, f"{run}/checkpoint")
    job.publish()
    assert_same(rows_of(job.result().drop("finished")), duck_rows(duck, streaming_sql.STREAMING_DAILY_REVENUE), ordered=False)
    # The stream keeps no state; days are finished once the last arrival is past their allowance.
    assert not os.path.exists(f"{run}/checkpoint/state")
    last = read_table(spark, data_dir("sf0.01"), "fact_sells").agg(F.max("loaded_at")).first()[0]
    for day in job.result().collect():
        assert day["finished"] == (dt.datetime.combine(day["sell_date"], dt.time()) + dt.timedelta(days=8) <= last)
    # A batch that is applied again after a stop changes nothing.
    before = rows_of(job.result())
    job.apply(spark.read.schema(SCHEMAS["fact_sells"]).parquet(f"{folder}/fact_sells-2.parquet"), 2)
    job.publish()
    assert_same(rows_of(job.result()), before, ordered=False)


def test_daily_revenue_exact_when_files_arrive_out_of_order(spark, duck):
    folder = split_feed("fact_sells", "loaded_at", 6)
    # Rename-free reordering: link the files under names that sort in reverse arrival order.
    shuffled = tempfile.mkdtemp(prefix="run-feed-rev-")
    names = sorted(os.listdir(folder))
    for i, name in enumerate(reversed(names)):
        os.link(os.path.join(folder, name), os.path.join(shuffled, f"fact_sells-{i}.parquet"))
    run = tempfile.mkdtemp(prefix="run-daily-rev-")
    job = feeds.DailyRevenue(spark, f"{run}/state")
    stream = feeds.read_feed(spark, shuffled, "fact_sells", pattern="fact_sells-*.parquet", max_files_per_trigger=1)
    feeds.run_batches(stream, job.apply, f"{run}/checkpoint")
    job.publish()
    assert_same(rows_of(job.result().drop("finished")), duck_rows(duck, streaming_sql.STREAMING_DAILY_REVENUE), ordered=False)


def test_hourly_arrivals_exact_in_reverse_order(spark, duck):
    folder = split_feed("fact_sells", "loaded_at", 5)
    shuffled = tempfile.mkdtemp(prefix="run-feed-rev-")
    for i, name in enumerate(reversed(sorted(os.listdir(folder)))):
        os.link(os.path.join(folder, name), os.path.join(shuffled, f"fact_sells-{i}.parquet"))
    run = tempfile.mkdtemp(prefix="run-hourly-")
    stream = feeds.read_feed(spark, shuffled, "fact_sells", pattern="fact_sells-*.parquet", max_files_per_trigger=1)
    table = feeds.hourly_arrivals(stream, f"{run}/arrivals", f"{run}/checkpoint")
    # A stop after a batch was stored, but before the stream noted it, stores the batch again.
    table.append(table.rows().where("batch = '2'"), "2")
    got = rows_of(feeds.arrivals_by_store_hour(table))
    assert_same(got, duck_rows(duck, streaming_sql.STREAMING_STORE_HOURLY_ARRIVALS), ordered=False)


def test_catalog_stream_over_many_batches(spark, duck):
    folder = split_feed("product_updates", "update_id", 4)
    run = tempfile.mkdtemp(prefix="run-cat-")
    wh = Warehouse.open(spark, data_dir("sf0.01"))
    job = feeds.CatalogStream(wh, f"{run}/state")
    stream = feeds.read_feed(spark, folder, "product_updates", pattern="product_updates-*.parquet", max_files_per_trigger=1)
    feeds.run_batches(stream, job.apply, f"{run}/checkpoint")
    assert_same(rows_of(job.catalog()), duck_rows(duck, streaming_sql.STREAMING_PRODUCT_UPDATES_UPSERT), ordered=False)


def test_failed_reload_keeps_previous_snapshot(spark):
    wh = Warehouse.open(spark, data_dir("sf0.001"))
    base = tempfile.mkdtemp(prefix="run-reload-")
    first = load.full_reload(wh, base)
    with pytest.raises(RuntimeError):
        load.full_reload(wh, base, fail_before_publish=True)
    assert load.Snapshots(spark, base).current() == first
    snap = load.open_snapshot(spark, first)
    assert snap["fact_sells"].count() > 0
    assert set(snap["fact_sells"].columns) == {f.name for f in load.PUBLISHED_FACT.fields}
    assert snap["dim_calendar"].count() == 1096
    second = load.full_reload(wh, base)
    assert load.Snapshots(spark, base).current() == second != first


def test_strict_reload_refuses_violations(spark):
    wh = Warehouse.open(spark, data_dir("sf0.01"))
    base = tempfile.mkdtemp(prefix="run-strict-")
    from snowcart.operators.quality import ConstraintViolation

    with pytest.raises(ConstraintViolation):
        load.full_reload(wh, base, strict=True)
    assert load.Snapshots(spark, base).current() is None


def test_declared_schema_rejects_drifted_file(spark):
    folder = tempfile.mkdtemp(prefix="run-drift-")
    # A made-up stores file whose city id arrives as text.
    spark.createDataFrame([(1, "x")], "store_id long, city_id string").write.parquet(f"{folder}/dim_stores.parquet")
    with pytest.raises(Exception):
        read_table(spark, folder, "dim_stores").collect()
    assert SCHEMAS["dim_stores"]["city_id"].dataType.typeName() == "long"


def test_history_append_equals_full_rebuild(spark):
    from snowcart.plans import catalog

    wh = Warehouse.open(spark, data_dir("sf0.01"), extra=("product_updates",))
    feed = wh["product_updates"]
    full = catalog.product_history(wh)
    cut = feed.agg(F.percentile_approx("update_id", 0.5)).first()[0]
    early = feed.where(F.col("update_id") <= cut)
    late = feed.where(F.col("update_id") > cut)
    first = catalog.product_history(wh, catalog.classify_changes(wh, early)).checkpoint()
    appended = catalog.append_history(wh, first, late)
    assert_same(rows_of(appended), rows_of(full), ordered=False)
    # Appending a batch again changes nothing.
    again = catalog.append_history(wh, appended.checkpoint(), late)
    assert_same(rows_of(again), rows_of(full), ordered=False)


def test_report_refresh_commits_each_result(spark):
    wh = Warehouse.open(spark, data_dir("sf0.001"))
    out = tempfile.mkdtemp(prefix="run-reports-")
    name = wh["dim_clients"].where("client_id = 2").first()["client_name"]
    counts = {r["report_name"]: r["row_count"] for r in load.refresh_reports(wh, out, name).collect()}
    assert len(counts) == 13
    for report, n in counts.items():
        assert load.report_table(spark, out, report).count() == n
    first = load.report_table(spark, out, "country_market_share").inputFiles()
    load.refresh_reports(Warehouse.open(spark, data_dir("sf0.001")), out, name)
    assert load.report_table(spark, out, "country_market_share").inputFiles() != first


def test_reports_run_on_the_published_snapshot(spark):
    target = tempfile.mkdtemp(prefix="run-published-")
    jobs.warehouse_full_reload(spark, data_dir("sf0.001"), target=target)
    jobs.warehouse_full_reload(spark, data_dir("sf0.001"), target=target)
    wh = load.open_published(spark, target)
    # The same sales as an unreduced feed, in which each has an arrival time.
    feed = wh["fact_sells"].withColumn("loaded_at", F.lit(dt.datetime(2026, 1, 1)))
    unreduced = Warehouse.from_frames(spark, wh.tables | {"fact_sells": feed})
    for name, report in load.REPORTS.items():
        found = report(wh)
        assert "hashpartitioning(sell_id" not in found._jdf.queryExecution().executedPlan().toString()
        assert_same(rows_of(found), rows_of(report(unreduced)), ordered=False)
    out = tempfile.mkdtemp(prefix="run-suite-")
    for _ in range(2):
        counts = jobs.report_suite_refresh(spark, data_dir("sf0.001"), target=out, published=target).collect()
        assert {r["report_name"]: load.report_table(spark, out, r["report_name"]).count() for r in counts} == dict(counts)


def test_jobs_continue_in_a_lasting_target(spark):
    folder = data_dir("sf0.001")
    feed = tempfile.mkdtemp(prefix="run-growing-")
    for name in os.listdir(folder):
        if name.startswith("dim_"):
            os.symlink(os.path.join(folder, name), os.path.join(feed, name))
    rows = pq.read_table(os.path.join(folder, "fact_sells.parquet"))
    rows = rows.take(pc.sort_indices(rows, sort_keys=[("loaded_at", "ascending")]))
    appended, streamed = tempfile.mkdtemp(prefix="run-append-"), tempfile.mkdtemp(prefix="run-ingest-")
    want = rows_of(jobs.sales_dedupe_latest(spark, folder))
    for n in (rows.num_rows // 3, rows.num_rows):
        pq.write_table(rows.slice(0, n), os.path.join(feed, "fact_sells.parquet"))
        got = jobs.sales_incremental_append(spark, feed, batch_days=200, target=appended)
    assert_same(rows_of(got), want, ordered=False)
    with pytest.raises(ValueError):  # rows added to a single file would be missed
        jobs.sales_stream_ingest(spark, feed, target=streamed)
    deliveries = tempfile.mkdtemp(prefix="run-deliveries-")
    os.mkdir(os.path.join(deliveries, "fact_sells.parquet"))
    half = rows.num_rows // 2
    for n, part in enumerate((rows.slice(0, half), rows.slice(half), None)):
        if part is not None:
            pq.write_table(part, os.path.join(deliveries, "fact_sells.parquet", f"delivery-{n}.parquet"))
        got = jobs.sales_stream_ingest(spark, deliveries, target=streamed)
        assert got.count() == len({*rows["sell_id"].slice(0, half if n == 0 else rows.num_rows).to_pylist()})
    assert_same(rows_of(got), want, ordered=False)
    assert load.sales_target(spark, f"{streamed}/fact_sells").rows().select("batch").distinct().count() == 2


def test_streams_read_tables_stored_as_folders(spark):
    folder, stored = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-folders-")
    for name in os.listdir(folder):
        if name.startswith("dim_"):
            os.symlink(os.path.join(folder, name), os.path.join(stored, name))
    for name in ("fact_sells", "product_updates"):
        read_table(spark, folder, name).repartition(3).write.parquet(os.path.join(stored, f"{name}.parquet"))
    for job in (jobs.streaming_daily_revenue, jobs.streaming_product_updates_upsert):
        assert_same(rows_of(job(spark, stored)), rows_of(job(spark, folder)), ordered=False)
    with pytest.raises(AnalysisException):
        jobs.sales_stream_ingest(spark, tempfile.mkdtemp(prefix="run-empty-"))


def test_more_arrivals_are_counted_by_more_tasks(spark, duck, monkeypatch):
    folder = split_feed("fact_sells", "loaded_at", 1)
    run = tempfile.mkdtemp(prefix="run-hourly-tasks-")
    monkeypatch.setattr(feeds, "TASK_ROWS", 500)
    table = feeds.hourly_arrivals(feeds.read_feed(spark, folder, "fact_sells", pattern="*.parquet"), f"{run}/arrivals", f"{run}/checkpoint")
    rows = spark.read.parquet(folder).count()
    assert len(table.rows().inputFiles()) > rows / 500 * 0.9
    got = rows_of(feeds.arrivals_by_store_hour(table))
    assert_same(got, duck_rows(duck, streaming_sql.STREAMING_STORE_HOURLY_ARRIVALS), ordered=False)
