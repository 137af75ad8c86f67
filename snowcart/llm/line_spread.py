"""Line deduplication by how many distinct sites show a line.

Navigation labels, notices and slogans turn up on many sites; honest lines
turn up on one or two.  Every line hash gets a HyperLogLog sketch of the sites
it was seen on.  Sketches merge by aggregation, so a line that half of all
documents hold still costs one row per task.  Where a sketch can't tell on
which side of the limit a line lies, its sites are counted exactly.

Widespread lines go from every text but two kinds, which are left whole for
near-duplicate removal to keep one of each: texts that have no other lines, and
copies.  The lines of an article that many sites carry are widespread through
its copies alone, and would be lost from all of them.  So texts with a large
part in widespread lines are compared with each other; those whose near copies
lie on as many sites as make a line boilerplate are copies.

Defined results: lines are compared without white space at their ends; lines
without a word are neither counted nor removed.  A null site counts as one
site of its own.  A null text stays null and an empty one empty.  Repeated rows
are treated alike and add no site.  All other columns stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from snowcart.llm.columns import unused_names
from snowcart.llm.near_duplicates import near_duplicate_groups
from snowcart.session import new_run_dir


@dataclass(frozen=True)
class SpreadRules:
    """``min_sites``: sites from which on a line is boilerplate."""

    min_sites: int = 10
    #: Share of a text's characters in widespread lines above which it may be a copy and is compared.
    copy_share: float = 0.35
    sketch_bits: int = 10
    #: Widespread lines that are sent to every task, at 8 bytes each.
    most_shared: int = 4_000_000

    @property
    def doubt(self) -> int:
        """Sites around the limit within which a sketch isn't trusted (four standard errors)."""
        return max(1, round(4 * 0.83 / 2 ** (self.sketch_bits / 2) * self.min_sites))


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\x0B\f\r"))


def _line_hashes(text: Column) -> Column:
    """Hash of each trimmed line in order, null for lines without a word."""
    return F.transform(F.split(text, "\n"), lambda x: F.when(_trimmed(x) != "", F.xxhash64(_trimmed(x))))


def _text_key(text: str) -> Column:
    return F.struct(F.xxhash64(text).alias("hash"), F.length(text).alias("size"))


def _site(site: str) -> Column:
    return F.coalesce(F.col(site).cast("string"), F.lit("\x00"))


def widespread_lines(docs: DataFrame, text: str, site: str, rules: SpreadRules = SpreadRules()) -> DataFrame:
    """(line, sites) of the line hashes seen on ``min_sites`` sites or more."""
    seen = docs.select(
        F.xxhash64(_site(site)).alias("site"),
        F.explode(F.array_distinct(_line_hashes(F.col(text)))).alias("line"),
    ).where("line is not null")
    sketched = seen.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(rules.sketch_bits)).alias("sketch"))
    spread = sketched.select("line", F.hll_sketch_estimate("sketch").alias("sites")).where(
        F.col("sites") >= rules.min_sites - rules.doubt
    )
    clear = spread.where(F.col("sites") > rules.min_sites + rules.doubt)
    unsure = spread.where(F.col("sites") <= rules.min_sites + rules.doubt).select("line")
    exact = seen.join(unsure, "line", "left_semi").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("sites"))
    return clear.unionByName(exact.where(F.col("sites") >= rules.min_sites))


def _among(known: np.ndarray, lines: pd.Series) -> pd.Series:
    """For each row's line hashes, which of them are in the sorted array ``known``."""
    flat = np.concatenate([*lines, np.zeros(0, dtype=np.int64)]).astype(np.int64)
    hits = np.zeros(len(flat), dtype=bool)
    if len(known):
        hits = known[np.minimum(np.searchsorted(known, flat), len(known) - 1)] == flat
    ends = np.cumsum([len(x) for x in lines])
    return pd.Series(np.split(hits, ends[:-1]) if len(ends) else [], index=lines.index, dtype=object)


def _marked(docs: DataFrame, text: str, wide: DataFrame, key: str, mask: str, rules: SpreadRules) -> DataFrame:
    """``docs`` with the text's ``key`` and, for each of its lines, whether it is widespread (``mask``).

    Up to ``most_shared`` widespread lines are sent to every task, and texts stay
    where they are.  More than that are joined to the texts that hold them.
    """
    spark = docs.sparkSession
    hashes = F.transform(_line_hashes(F.coalesce(text, F.lit(""))), lambda x: F.coalesce(x, F.lit(0).cast("long")))
    keyed = docs.withColumn(key, _text_key(text))
    if wide.count() <= rules.most_shared:
        shared = spark.sparkContext.broadcast(np.sort(wide.toArrow()["line"].to_numpy()))

        @pandas_udf("array<boolean>")
        def among_all(lines: pd.Series) -> pd.Series:
            return _among(shared.value, lines)

        return keyed.withColumn(mask, among_all(hashes))

    @pandas_udf("array<boolean>")
    def among_own(lines: pd.Series, own: pd.Series) -> pd.Series:
        parts = [_among(np.sort(x), lines.iloc[i : i + 1]) for i, x in enumerate(own)]
        return pd.concat(parts) if parts else lines

    held = docs.select(_text_key(text).alias(key), F.explode(F.array_distinct(_line_hashes(F.col(text)))).alias("line"))
    held = held.join(wide, "line").groupBy(key).agg(F.collect_set("line").alias(mask))
    own = F.coalesce(F.col(mask), F.array().cast("array<long>"))
    return keyed.join(held, key, "left").withColumn(mask, among_own(hashes, own))


def _copies(marked: DataFrame, text: str, site: str, key: str, mask: str, rules: SpreadRules, run: str) -> DataFrame:
    """Keys of the texts whose near copies lie on ``min_sites`` sites or more."""
    chars = F.zip_with(F.split(text, "\n"), mask, lambda x, wide: F.when(wide, F.length(x) + 1).otherwise(0))
    n_wide = F.aggregate(chars, F.lit(0), lambda total, x: total + x)
    rows = marked.where(n_wide > rules.copy_share * F.length(text))
    rows = rows.select(F.col(key).alias("key"), F.col(text).alias("text"), _site(site).alias("site"))
    rows.write.parquet(f"{run}/doubtful")
    rows = marked.sparkSession.read.parquet(f"{run}/doubtful")
    groups = near_duplicate_groups(rows.dropDuplicates(["key"]), key="key")
    groups = groups.select(F.col("doc_id").alias("key"), F.col("component_id").alias("group"))
    sites = rows.select("key", "site").distinct().join(groups, "key").select("group", "site").distinct()
    spread = sites.groupBy("group").agg(F.count(F.lit(1)).alias("sites")).where(F.col("sites") >= rules.min_sites)
    return groups.join(spread, "group", "left_semi").select("key")


def remove_widespread_lines(
    docs: DataFrame, text: str = "text", site: str = "source", rules: SpreadRules = SpreadRules(), into: str = "lines"
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``.

    The struct column ``into`` holds ``n_lines``, ``n_widespread``,
    ``n_removed`` and ``is_copy``, which is true for texts left whole.
    """
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "line-spread")
    key, mask, copied, own = unused_names(docs, "text_key", "widespread", "copied", "own_lines")
    widespread_lines(docs, text, site, rules).select("line").write.parquet(f"{run}/widespread")
    marked = _marked(docs, text, spark.read.schema("line long").parquet(f"{run}/widespread"), key, mask, rules)
    _copies(marked, text, site, key, mask, rules, run).write.parquet(f"{run}/copies")
    copies = spark.read.parquet(f"{run}/copies").select(F.col("key").alias(key), F.lit(True).alias(copied))

    lines = F.split(F.col(text), "\n")
    joined = marked.join(copies, key, "left")
    joined = joined.withColumn(own, F.array_join(F.filter(lines, lambda x, at: ~F.get(mask, at)), "\n"))
    n_wide = F.coalesce(F.size(F.filter(mask, lambda wide: wide)), F.lit(0))
    n_wide = F.when(F.col(text).isNull(), 0).otherwise(n_wide)
    is_copy = (n_wide > 0) & (F.col(copied).isNotNull() | ~F.col(own).rlike(r"[^ \t\x0B\f\r\n]"))
    removed = (n_wide > 0) & ~is_copy
    report = F.struct(
        F.when(F.col(text).isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        n_wide.alias("n_widespread"),
        F.when(removed, n_wide).otherwise(0).alias("n_removed"),
        is_copy.alias("is_copy"),
    )
    return joined.select(
        *[F.when(removed, F.col(own)).otherwise(F.col(c)).alias(c) if c == text else F.col(c) for c in docs.columns],
        report.alias(into),
    )
