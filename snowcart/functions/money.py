"""Exact money arithmetic for reports.

Amounts are ``DECIMAL(18,2)``; sums are widened to ``DECIMAL(38,2)``.  Means
and shares are rounded half away from zero from exact integer cents with an
integral division, never from an already rounded decimal quotient, so a true
0.004999... can not turn into 0.01 by double rounding, at any row count.

The helpers that divide take column *names* of already aggregated values and
build SQL expressions, because Spark's exact integral division (``div``) is
reached through SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snowcart.schema import MONEY_SUM


def money_sum(col: str | Column) -> Column:
    """Exact sum of the non-NULL amounts, NULL when there are none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(MONEY_SUM)


def _cents_sql(name: str) -> str:
    return f"CAST(`{name}` * 100 AS DECIMAL(38,0))"


def half_up_quotient_sql(num: str, den: str) -> str:
    """SQL for ``num / den`` rounded half away from zero to a whole number.

    ``num`` and ``den`` are SQL expressions with integer values.  NULL when
    ``den`` is 0 or NULL.
    """
    a = f"CAST(abs({num}) AS DECIMAL(38,0))"
    b = f"CAST(abs({den}) AS DECIMAL(38,0))"
    q = f"(({a} * 2 + {b}) div ({b} * 2))"
    return (
        f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
        f"WHEN (({num}) < 0) <> (({den}) < 0) THEN -{q} ELSE {q} END"
    )


def rounded_mean(sum_col: str, count_col: str) -> Column:
    """Mean from a sum and a count column, half away from zero to cents.

    NULL when the count is 0 (every amount was NULL).
    """
    q = half_up_quotient_sql(_cents_sql(sum_col), f"`{count_col}`")
    return F.expr(f"CAST(CAST({q} AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))")


def share_hundredths(part_col: str, total_col: str) -> Column:
    """``part * 100 / total`` in hundredths of a percent, half away from zero.

    A long; NULL when the total is 0 or NULL.
    """
    num = f"({_cents_sql(part_col)} * 10000)"
    return F.expr(half_up_quotient_sql(num, _cents_sql(total_col))).cast("long")


def share_decimal(part_col: str, total_col: str) -> Column:
    """The share of ``part`` in ``total`` in percent, two places, as DECIMAL(9,2)."""
    return (share_hundredths(part_col, total_col).cast("decimal(20,0)") / 100).cast("decimal(9,2)")


def percent_text(hundredths: Column) -> Column:
    """Print a share held in hundredths of a percent as the shortest decimal.

    At least one fractional digit and a '%' sign: 2000 -> '20.0%',
    1953 -> '19.53%', -40 -> '-0.4%'.  NULL stays NULL.
    """
    h = hundredths.cast("long")
    a = F.abs(h)
    frac = a % 100
    frac_text = F.when(frac % 10 == 0, (frac / 10).cast("long").cast("string")).otherwise(
        F.lpad(frac.cast("string"), 2, "0")
    )
    sign = F.when(h < 0, F.lit("-")).otherwise(F.lit(""))
    whole = F.floor(a / 100).cast("string")
    text = F.concat(sign, whole, F.lit("."), frac_text, F.lit("%"))
    return F.when(h.isNull(), F.lit(None).cast("string")).otherwise(text)
