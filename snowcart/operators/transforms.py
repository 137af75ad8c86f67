"""Table transforms: delete, update, lookup update, key assignment, generated columns.

Parquet files are immutable, so each transform returns a new DataFrame that
a caller writes to a new location; nothing is changed in place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snowcart.session import new_run_dir


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove the rows where ``predicate`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on the rows where ``predicate`` is true, in one projection."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns(
        {c: F.when(hit, v.cast(df.schema[c].dataType)).otherwise(F.col(c)) for c, v in assignments.items()}
    )


def update_from_lookup(
    df: DataFrame, lookup: DataFrame, on: str, assignments: Mapping[str, Column]
) -> DataFrame:
    """Recompute columns from a lookup table joined on ``on``; a miss gives NULL.

    ``lookup`` must hold at most one row per key, as a correlated lookup does.
    """
    joined = df.join(lookup, on, "left")
    out = joined.withColumns(dict(assignments))
    return out.select(*df.columns, *[c for c in assignments if c not in df.columns])


def generated_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Derive and store column ``name`` at write time."""
    return df.withColumn(name, expr)


def _in_pieces(df: DataFrame, order_by: Sequence[str | Column], partitions: int | None = None) -> DataFrame:
    """``df`` in range partitions of ``order_by``, with the partition ``_pid`` and position ``_pos`` of each row.

    Spark samples the rows to choose range boundaries, and may choose others
    when it plans the same repartitioning again.  The rows are therefore
    written once to the shared folder, so that everything derived from them
    agrees on which piece a row belongs to.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    # monotonically_increasing_id is (partition index << 33) + position in partition.
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.col("_pid").cast("long") * F.lit(1 << 33)
    )
    path = new_run_dir(spark, "ordered-pieces")
    ranged.write.parquet(path)
    return spark.read.schema(ranged.schema).parquet(path)


def number_rows(df: DataFrame, order_by: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``_seq``: 1, 2, 3, ... in ``order_by`` order, without one global task.

    Rows are range-partitioned on the order, numbered inside each partition,
    and shifted by the running count of the partitions before; only that
    small table of per-partition counts is combined in one place.  The
    order must be unique for the numbering to be repeatable.
    """
    ranged = _in_pieces(df, order_by, partitions)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn("_seq", F.col("_offset") + F.col("_pos") + 1).drop("_pid", "_pos", "_offset")


def assign_surrogate_keys(
    df: DataFrame, id_col: str, order_by: Sequence[str], start_after: Column | int = 0
) -> DataFrame:
    """Give rows consecutive ids after ``start_after``, in ``order_by`` order.

    ``start_after`` is usually the current maximum id of the target table.
    """
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    numbered = number_rows(df, order_by)
    return numbered.withColumn(id_col, (base + F.col("_seq")).cast("long")).drop("_seq")


def number_within_groups(df: DataFrame, group: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``_seq`` (1, 2, ...) within each ``group`` in ``order_by`` order.

    A hot group is split over several range partitions instead of being
    sorted on one task: rows are numbered inside each (partition, group)
    piece and shifted by the sizes of the same group's pieces in earlier
    partitions.  ``(group, *order_by)`` must be unique.
    """
    ranged = _in_pieces(df, [group, *order_by])
    pieces = ranged.groupBy("_pid", group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        "_pid", group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = ranged.join(pieces, ["_pid", group])
    return numbered.withColumn("_seq", F.col("_offset") + F.col("_pos") - F.col("_first") + 1).drop(
        "_pid", "_pos", "_first", "_offset"
    )


def carry_forward(df: DataFrame, group: str, order_by: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before each row, within its group.

    The as-of step of an as-of join, without gathering a group on one task:
    rows are range-partitioned on (group, order), the last value is carried
    forward inside each (partition, group) piece, and a piece that starts
    without one takes the last value of the same group's earlier pieces,
    found on the small table of one row per piece.  ``(group, *order_by)``
    must be unique.
    """
    ranged = _in_pieces(df, [group, *order_by])
    inside = Window.partitionBy("_pid", group).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.last(value, ignorenulls=True).over(inside))
    pieces = local.groupBy("_pid", group).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order_by))).alias("_tail"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("_pid", group, F.last("_tail", ignorenulls=True).over(before).alias("_carried"))
    joined = local.join(pieces, ["_pid", group], "left")
    return joined.withColumn(out, F.coalesce("_local", "_carried")).drop("_pid", "_pos", "_local", "_carried")


def running_sum_within_groups(
    df: DataFrame, group: str, order_by: Sequence[Column], weight: str, out: str
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the rows of the same group strictly before each row.

    Like ``number_within_groups``, a hot group is split over range
    partitions: sums run inside each (partition, group) piece and are shifted
    by the totals of the same group's earlier pieces.  The order must be
    unique within a group.
    """
    ranged = _in_pieces(df, [F.col(group), *order_by])
    inside = Window.partitionBy("_pid", group).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    pieces = local.groupBy("_pid", group).agg(F.sum(weight).alias("_piece"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("_pid", group, F.coalesce(F.sum("_piece").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(pieces, ["_pid", group])
    return joined.withColumn(out, F.col("_local") + F.col("_offset")).drop("_pid", "_pos", "_local", "_offset")
