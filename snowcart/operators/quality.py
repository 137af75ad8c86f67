"""Data-quality checks for the warehouse's declared rules.

Parquet stores no keys or CHECK clauses, so each declared rule is a job that
returns its violations: NOT NULL columns, primary keys, unique columns,
foreign keys, value rules and delete guards.  ``constraint_audit`` runs all
48 rules at once and is the gate a load passes before it publishes.

All checks count raw rows, repeats included.  Each is a handful of
aggregations and anti joins; none gathers a table on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowcart.schema import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    RAW_TABLES,
    REQUIRED_COLUMNS,
    UNIQUE_COLUMNS,
    VALUE_RULES,
    ForeignKey,
)
from snowcart.warehouse import Warehouse


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- single rules ------------------------------------------------------------


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: (table_name, column_name, null_count), from one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_count").select(
        F.lit(table).alias("table_name"), "column_name", F.col("null_count").cast("long")
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, and NULL keys: (key_value, row_count)."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where((F.col("row_count") > 1) | F.col("key_value").isNull())


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by two or more rows, compared byte for byte: (value, row_count)."""
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return counts.where(F.col("row_count") > 1)


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` matches no parent ``pk``.

    The distinct referenced values are checked against the parent first, so
    the full child table is never shuffled on its (possibly skewed) foreign
    key; only the few missing values are joined back to the child rows.
    """
    used = child.where(F.col(fk).isNotNull()).select(F.col(fk).alias("_v")).distinct()
    keys = parent.select(F.col(pk).alias("_v"))
    missing = used.join(keys, "_v", "left_anti")
    return child.join(missing, child[fk] == missing["_v"], "left_semi")


def failing_rule(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is not above zero; NULL passes."""
    return df.where(F.col(column) <= 0)


def referenced_parents(
    parent: DataFrame, pk: str, child: DataFrame, fk: str, to_delete: Column
) -> DataFrame:
    """Parent rows selected for deletion that some child row still references.

    Adds ``child_rows``, the number of referring child rows.  An empty result
    means the delete is allowed.
    """
    refs = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias(pk)).agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    return parent.where(F.coalesce(to_delete, F.lit(False))).join(refs, pk)


# --- the warehouse's declared rules ------------------------------------------


def check_not_null(wh: Warehouse) -> DataFrame:
    """NULL counts of the 22 required columns (calendar parts included)."""
    by_table: dict[str, list[str]] = {}
    for table, column in REQUIRED_COLUMNS:
        by_table.setdefault(table, []).append(column)
    return _union([null_counts(wh[t], t, cols) for t, cols in by_table.items()])


def check_primary_key(wh: Warehouse, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Repeated or NULL primary key values of each table: (table_name, key_value, row_count)."""
    frames = [
        duplicate_keys(wh[t], PRIMARY_KEYS[t]).select(
            F.lit(t).alias("table_name"), F.col("key_value").cast("long"), "row_count"
        )
        for t in tables
    ]
    return _union(frames)


def check_unique(wh: Warehouse) -> DataFrame:
    """Values repeated in the four unique columns: (table_name, column_name, value, row_count)."""
    frames = [
        repeated_values(wh[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "row_count"
        )
        for t, c in UNIQUE_COLUMNS
    ]
    return _union(frames)


def check_foreign_key(wh: Warehouse, keys: Sequence[ForeignKey] = FOREIGN_KEYS) -> DataFrame:
    """Unresolved references: (fk_name, child_key, missing_value, row_count)."""
    frames = []
    for fk in keys:
        child = wh[fk.child]
        child_key = PRIMARY_KEYS[fk.child]
        bad = orphans(child, fk.column, wh[fk.parent], fk.parent_column)
        value = F.col(fk.column)
        text = F.date_format(value, "yyyy-MM-dd") if fk.column == "sell_date" else value.cast("string")
        frames.append(
            bad.groupBy(F.col(child_key).cast("long").alias("child_key"), text.alias("missing_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(fk.name).alias("fk_name"), "child_key", "missing_value", "row_count")
        )
    return _union(frames)


def check_predicate(wh: Warehouse) -> DataFrame:
    """Rows breaking the value rules: (rule_name, row_key, bad_value, row_count)."""
    frames = [
        failing_rule(wh[r.table], r.column)
        .groupBy(F.col(r.key).alias("row_key"), F.col(r.column).cast("decimal(38,2)").alias("bad_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(r.name).alias("rule_name"), "row_key", "bad_value", "row_count")
        for r in VALUE_RULES
    ]
    return _union(frames)


def check_delete_allowed(wh: Warehouse, category_ids: Sequence[int] | None = None) -> DataFrame:
    """Categories chosen for deletion that products still reference.

    ``category_ids`` defaults to every category; unknown ids are ignored.
    """
    cats = wh["dim_categories"]
    chosen = F.lit(True) if category_ids is None else F.col("category_id").isin(list(category_ids))
    out = referenced_parents(cats, "category_id", wh["dim_products"], "category_id", chosen)
    return out.select("category_id", "category_name", F.col("child_rows").cast("long"))


def constraint_audit(wh: Warehouse) -> DataFrame:
    """All 48 declared rules with their violation counts, zeros included.

    (constraint_name '<table>.<column>:<kind>', kind, table_name, violations)
    """

    def row(table: str, column: str, kind: str, violations: Column) -> list[Column]:
        return [
            F.lit(f"{table}.{column}:{kind}").alias("constraint_name"),
            F.lit(kind).alias("kind"),
            F.lit(table).alias("table_name"),
            F.coalesce(violations, F.lit(0)).cast("long").alias("violations"),
        ]

    frames: list[DataFrame] = []
    # NOT NULL and value rules of one table are counted together in one scan.
    per_table: dict[str, list[tuple[str, str, Column]]] = {}
    for table, column in REQUIRED_COLUMNS:
        per_table.setdefault(table, []).append((column, "not_null", F.col(column).isNull()))
    for rule in VALUE_RULES:
        per_table.setdefault(rule.table, []).append((rule.column, "check", F.col(rule.column) <= 0))
    for table, rules in per_table.items():
        counts = wh[table].agg(*[F.count_if(cond).alias(f"{col}:{kind}") for col, kind, cond in rules])
        frames.append(
            counts.unpivot([], [f"{c}:{k}" for c, k, _ in rules], "rule", "violations").select(
                F.concat(F.lit(f"{table}."), F.col("rule")).alias("constraint_name"),
                F.element_at(F.split(F.col("rule"), ":"), 2).alias("kind"),
                F.lit(table).alias("table_name"),
                F.col("violations").cast("long"),
            )
        )
    for table, key in PRIMARY_KEYS.items():
        d = duplicate_keys(wh[table], key).agg(F.sum("row_count").alias("v"))
        frames.append(d.select(row(table, key, "primary_key", F.col("v"))))
    for table, column in UNIQUE_COLUMNS:
        d = repeated_values(wh[table], column).agg(F.sum("row_count").alias("v"))
        frames.append(d.select(row(table, column, "unique", F.col("v"))))
    for fk in FOREIGN_KEYS:
        # Counted per value first, so that no child row is shuffled to find its parent.
        used = wh[fk.child].where(F.col(fk.column).isNotNull()).groupBy(F.col(fk.column).alias("_v"))
        keys = wh[fk.parent].select(F.col(fk.parent_column).alias("_v"))
        d = used.agg(F.count(F.lit(1)).alias("n")).join(keys, "_v", "left_anti").agg(F.sum("n").alias("v"))
        frames.append(d.select(row(fk.child, fk.column, "foreign_key", F.col("v"))))
    return _union(frames)


class ConstraintViolation(RuntimeError):
    """Raised by a strict load when a declared rule is broken."""


def enforce(audit: DataFrame) -> None:
    """Raise ``ConstraintViolation`` listing every rule with violations."""
    broken = audit.where(F.col("violations") > 0).select("constraint_name", "violations").collect()
    if broken:
        detail = ", ".join(f"{r['constraint_name']}={r['violations']}" for r in broken)
        raise ConstraintViolation(f"{len(broken)} rules broken: {detail}")
