"""Typed reads and writes of the warehouse tables.

Every table is read with its declared ``StructType`` rather than an inferred
one, so a file with a drifted column type fails at the scan instead of
deep inside a report, and Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowcart.operators.transforms import assign_surrogate_keys
from snowcart.schema import FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS, SCHEMAS, UNIQUE_COLUMNS, VALUE_RULES
from snowcart.session import new_run_dir


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast and order ``df``'s columns to the declared schema of ``name``."""
    schema = SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, root: str, name: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as table ``name`` under ``root``; returns the path."""
    path = table_path(root, name)
    df.write.mode(mode).parquet(path)
    return path


def create_tables(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> dict[str, str]:
    """Create the empty typed tables that do not exist yet under ``root``."""
    created = {}
    for name in names or SCHEMAS:
        path = table_path(root, name)
        if not _exists(spark, path):
            spark.createDataFrame([], SCHEMAS[name]).write.parquet(path)
        created[name] = path
    return created


def insert_values(
    spark: SparkSession, root: str, name: str, columns: Sequence[str], rows: Sequence[Sequence]
) -> None:
    """Append literal rows for the named columns, as ``insert_select`` does.

    An omitted id continues after the table's largest one, in the order of the rows.
    """
    key = PRIMARY_KEYS.get(name)
    if _has_id(name) and key not in columns:
        top = _largest_id(spark, root, name)
        columns, rows = [key, *columns], [(top + i, *r) for i, r in enumerate(rows, 1)]
    by_name = {f.name: f for f in SCHEMAS[name].fields}
    df = spark.createDataFrame([tuple(r) for r in rows], T.StructType([by_name[c] for c in columns]))
    insert_select(df, root, name)


def insert_select(df: DataFrame, root: str, name: str) -> None:
    """Append a query result to table ``name``.

    An omitted id continues after the table's largest one, the calendar's quarter
    follows from its month, and other missing columns become NULL.  The insert is
    refused, and no row added, if a required column is NULL, a value isn't above
    zero where it must be, a key or unique value is repeated or taken, or a
    reference matches no stored row.  Only the new rows and the keys they touch
    are compared, never whole tables with each other.
    """
    spark = df.sparkSession
    if _has_id(name) and PRIMARY_KEYS[name] not in df.columns:
        top = _largest_id(spark, root, name)
        df = assign_surrogate_keys(df, PRIMARY_KEYS[name], df.columns, start_after=top)
    if name == "dim_calendar" and "quarter" not in df.columns:
        df = df.withColumn("quarter", F.ceil(F.col("month") / 3))
    present = set(df.columns)
    required = {column for table, column in REQUIRED_COLUMNS if table == name} | {PRIMARY_KEYS.get(name)}
    positive = {rule.column for rule in VALUE_RULES if rule.table == name}
    checked = []
    for field in SCHEMAS[name].fields:
        value = (F.col(field.name) if field.name in present else F.lit(None)).cast(field.dataType)
        if field.name in positive:
            value = F.when(value <= 0, _refuse(f"{name}.{field.name} must be above zero", field)).otherwise(value)
        if field.name in required:
            value = F.coalesce(value, _refuse(f"{name}.{field.name} must not be NULL", field))
        checked.append(value.alias(field.name))
    # Written aside first, so that the checks and the table see the same rows.
    staged = new_run_dir(spark, f"insert-{name}")
    df.select(checked).write.parquet(staged)
    rows = spark.read.schema(SCHEMAS[name]).parquet(staged)
    _refuse_conflicts(rows, root, name)
    rows.write.mode("append").parquet(table_path(root, name))


class RefusedInsert(ValueError):
    """New rows repeat a key or unique value, or refer to a row that isn't there."""


def _refuse_conflicts(rows: DataFrame, root: str, name: str) -> None:
    """Raise ``RefusedInsert`` if ``rows`` clash with each other or with the stored tables."""
    spark = rows.sparkSession
    single = [PRIMARY_KEYS[name]] if name in PRIMARY_KEYS else []
    for column in single + [column for table, column in UNIQUE_COLUMNS if table == name]:
        new = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        taken = new.join(read_table(spark, root, name).select(column), column, "left_semi")
        if clash := new.where("n > 1").unionByName(taken).take(1):
            raise RefusedInsert(f"{name}.{column} {clash[0][0]!r} is repeated or taken")
    for key in FOREIGN_KEYS:
        if key.child == name:
            used = rows.where(F.col(key.column).isNotNull()).select(F.col(key.column).alias(key.parent_column)).distinct()
            parents = read_table(spark, root, key.parent).select(key.parent_column)
            if missing := used.join(parents, key.parent_column, "left_anti").take(1):
                raise RefusedInsert(f"{key.name} {missing[0][0]!r} is not in {key.parent}")


def _refuse(message: str, field: T.StructField) -> Column:
    return F.raise_error(F.lit(message)).cast(field.dataType)


def _has_id(name: str) -> bool:
    """Whether the table's key is a number that inserts may leave out."""
    return name in PRIMARY_KEYS and isinstance(SCHEMAS[name][PRIMARY_KEYS[name]].dataType, T.LongType)


def _largest_id(spark: SparkSession, root: str, name: str) -> int:
    return read_table(spark, root, name).agg(F.max(PRIMARY_KEYS[name])).first()[0] or 0


def truncate_table(spark: SparkSession, root: str, name: str) -> None:
    """Replace table ``name`` with an empty table of the same schema."""
    spark.createDataFrame([], SCHEMAS[name]).write.mode("overwrite").parquet(table_path(root, name))


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def register_tables(spark: SparkSession, root: str, names: Iterable[str] | None = None, database: str | None = None) -> list[str]:
    """Register the tables under ``root`` in the session catalog, creating empty ones if absent.

    The tables are external (``LOCATION``), so dropping them later removes
    the catalog entry and never the data.
    """
    create_tables(spark, root, names)
    out = []
    for name in names or SCHEMAS:
        full = f"{database}.{name}" if database else name
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({cols}) USING parquet LOCATION '{table_path(root, name)}'")
        out.append(full)
    return out


def drop_tables(spark: SparkSession, names: Iterable[str] | None = None, database: str | None = None) -> None:
    """Drop the catalog entries of the tables, children before parents."""
    from snowcart.schema import LOAD_ORDER

    wanted = set(names or SCHEMAS)
    for name in reversed(LOAD_ORDER + tuple(n for n in SCHEMAS if n not in LOAD_ORDER)):
        if name in wanted:
            full = f"{database}.{name}" if database else name
            spark.sql(f"DROP TABLE IF EXISTS {full}")


def replace_view(df: DataFrame, name: str) -> DataFrame:
    """Define (or redefine) view ``name`` as ``df`` and return it read back by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_view(spark: SparkSession, name: str, path: str) -> None:
    """Define (or redefine) the catalogue view ``name`` over the Parquet table at ``path``.

    Unlike ``replace_view``, it is seen by every session of the catalogue and
    outlives this one where the catalogue does.  Readers switch in one step.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")


def drop_view(spark: SparkSession, name: str) -> None:
    """Remove a catalogue view if it exists; its table stays, and so does a session's own view of that name."""
    full = name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
    spark.sql(f"DROP VIEW IF EXISTS {full}")
