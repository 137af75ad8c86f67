"""Names for helper columns that leave the columns of an input alone."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_names(frame: DataFrame, *names: str) -> list[str]:
    """Each name with as many underscores in front as it takes to differ from all columns, in any case."""
    taken = {c.lower() for c in frame.columns}
    found = []
    for name in names:
        while name in taken:
            name = f"_{name}"
        found.append(name)
    return found
