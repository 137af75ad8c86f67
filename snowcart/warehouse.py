"""The ``Warehouse``: one handle on the ten tables of a snapshot.

Reports take a ``Warehouse`` instead of loose paths, so the same report runs
over raw input, a published snapshot, or tables built in memory by a test.
The calendar is not a stored input; it is built from the trading span.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowcart.schema import CALENDAR_END, CALENDAR_START, RAW_TABLES
from snowcart.session import new_run_dir
from snowcart.sources.tables import read_table

@dataclass
class Warehouse:
    spark: SparkSession
    tables: dict[str, DataFrame]
    calendar_start: dt.date = CALENDAR_START
    calendar_end: dt.date = CALENDAR_END
    #: Whether ``fact_sells`` already holds one current row per sale, as a published snapshot does.
    sales_reduced: bool = False
    _sales: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, root: str, extra: tuple[str, ...] = (), **kw) -> Warehouse:
        """Read the raw tables (and any ``extra`` ones) stored under ``root``."""
        names = tuple(RAW_TABLES) + tuple(extra)
        return cls(spark, {n: read_table(spark, root, n) for n in names}, **kw)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame], **kw) -> Warehouse:
        return cls(spark, dict(frames), **kw)

    def __getitem__(self, name: str) -> DataFrame:
        if name == "dim_calendar" and name not in self.tables:
            from snowcart.operators.generate import generate_calendar

            self.tables[name] = generate_calendar(self.spark, self.calendar_start, self.calendar_end)
        return self.tables[name]

    def with_table(self, name: str, df: DataFrame) -> Warehouse:
        """A copy of this warehouse with one table replaced."""
        tables = dict(self.tables)
        tables[name] = df
        reduced = self.sales_reduced and name != "fact_sells"
        return Warehouse(self.spark, tables, self.calendar_start, self.calendar_end, reduced)

    def dim(self, name: str, *columns: str) -> DataFrame:
        """A dimension projected to ``columns``.

        No broadcast hint is given: Spark broadcasts a join side only when
        its size is checked to be under ``spark.sql.autoBroadcastJoinThreshold``
        (from file statistics when planning, from the actual shuffle output
        under adaptive execution) and uses a sort-merge join otherwise, so a
        dimension that grows with the business falls back on its own.
        """
        df = self[name]
        return df.select(*columns) if columns else df

    @property
    def sales(self) -> DataFrame:
        """The sales feed reduced to one current row per ``sell_id``."""
        if self.sales_reduced:
            return self["fact_sells"]
        if self._sales is None:
            from snowcart.operators.dedupe import latest_per_sale

            self._sales = latest_per_sale(self["fact_sells"])
        return self._sales

    def materialise_sales(self) -> Warehouse:
        """Reduce the sales once and keep the result as Parquet in the shared folder.

        For jobs that run many reports over one feed: each report then reads
        the columns it needs of the reduced table instead of repeating the
        shuffle.  A snapshot's sales are reduced already.
        """
        if not self.sales_reduced:
            path = new_run_dir(self.spark, "reduced-sales")
            self.sales.write.parquet(path)
            self._sales = self.spark.read.parquet(path)
        return self

    def sales_in_calendar(self) -> DataFrame:
        """Sales dated inside the calendar span (the calendar join, as a range filter)."""
        return self.sales.where(
            F.col("sell_date").between(F.lit(self.calendar_start), F.lit(self.calendar_end))
        )
