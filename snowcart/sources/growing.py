"""Plain Parquet tables that only grow, and notes of what is current.

A table that a feed keeps current gets each batch appended under a partition
named by the batch; nothing is rewritten or removed.  A run that stops while it
writes is repeated and appends its batch again.  That is harmless, because readers
take one row per key, the preferred one, or each distinct row once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowcart.operators.dedupe import latest_per_key

NOTE = T.StructType([T.StructField("number", T.LongType()), T.StructField("value", T.StringType())])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise  # an unreadable table is not an empty one
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class GrowingTable:
    """The table under ``path``; with a ``key``, the row preferred by ``preference`` stands for it."""

    spark: SparkSession
    path: str
    schema: T.StructType
    key: str | None = None
    preference: Sequence[str] = ()

    def append(self, rows: DataFrame, batch: str | Column) -> None:
        """Add ``rows``, all of one batch or each of the batch that a column names."""
        name = F.lit(batch) if isinstance(batch, str) else batch
        columns = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        rows.select(*columns, name.cast("string").alias("batch")).write.mode("append").partitionBy("batch").parquet(self.path)

    def rows(self) -> DataFrame:
        """All rows appended so far, with their ``batch``; a repeated batch may show rows twice."""
        return _read_or_empty(self.spark, self.path, T.StructType([*self.schema.fields, T.StructField("batch", T.StringType())]))

    def current(self) -> DataFrame:
        """One row per key, or the distinct rows of a table without one."""
        rows = self.rows().drop("batch")
        return latest_per_key(rows, self.key, self.preference) if self.key else rows.distinct()


@dataclass(frozen=True)
class Note:
    """A value that readers look up, such as where the current snapshot lies or how far a feed was read.

    Each change appends one row, and the last one counts.  One writer at a time.
    """

    spark: SparkSession
    path: str

    def _last(self):
        return _read_or_empty(self.spark, self.path, NOTE).agg(F.max("number"), F.max_by("value", "number")).first()

    def read(self) -> str | None:
        return self._last()[1]

    def write(self, value: str) -> None:
        row = ((self._last()[0] or 0) + 1, value)
        self.spark.createDataFrame([row], NOTE).coalesce(1).write.mode("append").parquet(self.path)
