"""Date helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quarter_of_month(month: Column) -> Column:
    """Quarter from a month number: up to 3 is 1, up to 6 is 2, up to 9 is 3, else 4."""
    return (
        F.when(month <= 3, F.lit(1))
        .when(month <= 6, F.lit(2))
        .when(month <= 9, F.lit(3))
        .otherwise(F.lit(4))
        .cast("int")
    )


def day_month_year(d: Column) -> Column:
    """A date printed as zero-padded dd/MM/yyyy."""
    return F.date_format(d, "dd/MM/yyyy")


def year_month(d: Column) -> Column:
    """A date's month as 'yyyy-MM'."""
    return F.date_format(d, "yyyy-MM")
