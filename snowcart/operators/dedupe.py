"""Reduce the raw sales feed to one current row per sale.

The feed replays rows exactly and resends some sales later with another
quantity and total.  The current row of a sale is the one loaded last; ties
on ``loaded_at`` go to the larger quantity, then the larger total, with a
NULL total lowest.  Exact replays are therefore harmless: they tie on every
column and collapse to one row.

The reduction is one shuffle on ``sell_id`` (which is never skewed: a sale has
only a handful of copies) followed by a per-key sort, so it scales with the
feed and never gathers a group on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order of preference among the copies of one sale: first listed wins.
SALE_PREFERENCE = ("loaded_at", "quantity", "total_price")


def preference_order(columns: Sequence[str] = SALE_PREFERENCE) -> list[Column]:
    """Descending sort keys with NULL lowest, matching the winner rule."""
    return [F.col(c).desc_nulls_last() for c in columns]


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], preference: Sequence[str], tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Keep, per ``key``, the row that sorts first under ``preference``.

    ``tiebreak`` adds further descending keys so the kept row is
    deterministic even when two different rows tie on ``preference``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = preference_order(tuple(preference) + tuple(tiebreak))
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_sale(fact_sells: DataFrame) -> DataFrame:
    """One row per ``sell_id``: the winner among its copies (see module doc).

    Copies that tie on all three preference columns are exact replays in the
    feed, so no further tiebreak is needed; leaving it out lets each report
    read only the columns it uses.
    """
    return latest_per_key(fact_sells, "sell_id", SALE_PREFERENCE)
