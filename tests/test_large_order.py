"""Ordered numbering, running values and appends on inputs that Spark samples when it ranges them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from snowcart.operators import transforms as X
from snowcart.plans import load
from snowcart.plans.catalog import ReferencedRowsError, delete_countries_by_name
from snowcart.session import new_run_dir
from snowcart.warehouse import Warehouse

N = 120_000


@pytest.fixture(scope="module")
def rows(spark):
    """A hot group with half of the rows, and a text column that is only carried along."""
    return spark.range(N).select(
        F.pmod(F.xxhash64("id"), F.lit(1 << 40)).alias("k"),
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 50).alias("g"),
        F.when(F.col("id") % 7 == 0, F.col("id")).alias("v"),
        F.lit(1).alias("w"),
        F.repeat(F.lit("x"), 40).alias("carried"),
    )


def _written(spark, df, name):
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def test_numbers_are_consecutive(spark, rows):
    out = _written(spark, X.number_rows(rows, ["k"]), "numbered")
    assert out.agg(F.min("_seq"), F.max("_seq"), F.count_distinct("_seq"), F.count("carried")).first()[:] == (1, N, N, N)


def test_groups_are_numbered_without_gaps(spark, rows):
    out = _written(spark, X.number_within_groups(rows, "g", ["k"]), "grouped")
    expected = F.row_number().over(Window.partitionBy("g").orderBy("k"))
    assert out.count() == N
    assert out.withColumn("e", expected).where("e != _seq").count() == 0


def test_running_values_match_a_plain_window(spark, rows):
    before = Window.partitionBy("g").orderBy("k")
    sums = _written(spark, X.running_sum_within_groups(rows, "g", [F.col("k")], "w", "ahead"), "sums")
    assert sums.count() == N
    assert sums.withColumn("e", F.row_number().over(before) - 1).where("e != ahead").count() == 0
    last = _written(spark, X.carry_forward(rows, "g", ["k"], "v", "last"), "carried")
    assert last.count() == N
    assert last.withColumn("e", F.last("v", True).over(before)).where("not (e <=> last)").count() == 0


@pytest.mark.parametrize("days", [7, 90, 400])
def test_later_arrivals_are_appended(spark, sf001, days):
    wh = Warehouse.open(spark, sf001)
    feed = wh["fact_sells"]
    target = load.sales_target(spark, new_run_dir(spark, "append"))
    early = feed.where(F.col("loaded_at") < F.lit(dt.datetime(2025, 9, 1)))
    load.incremental_append(early, target, dt.timedelta(days=max(days, 60)))
    load.incremental_append(feed, target, dt.timedelta(days=max(days, 30)))
    columns = ["sell_id", "quantity", "total_price"]
    got, expected = target.current().select(columns), wh.sales.select(columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_refused_delete_lists_every_id(spark):
    countries = spark.range(1500).select(F.col("id").alias("country_id"), F.lit("Twin").alias("country_name"))
    regions = spark.range(1500).select(F.col("id").alias("region_id"), F.col("id").alias("country_id"))
    with pytest.raises(ReferencedRowsError) as refused:
        delete_countries_by_name(countries, regions, "Twin")
    assert refused.value.count == 1500 == spark.read.parquet(refused.value.path).distinct().count()


def test_busy_date_has_several_files(spark):
    busy = spark.range(50_000).select(
        F.col("id").alias("sell_id"), F.when(F.col("id") % 10 > 0, F.lit("2024-11-29")).otherwise("2024-03-01").cast("date").alias("sell_date")
    )
    path = new_run_dir(spark, "clustered")
    load.date_clustered_write(busy, path, partitions=8)
    out = load.read_sales_between(spark, path, dt.date(2024, 11, 29), dt.date(2024, 11, 29))
    assert out.count() == 45_000 and out.select(F.input_file_name()).distinct().count() > 3
