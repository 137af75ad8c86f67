"""Mix a corpus to target weights with a budget that flows down a tree.

The token budget of the whole mix is shared out by weight from the root to
domains, languages and sources.  A branch can't take more than its texts give
in the allowed number of epochs.  What it leaves over goes to its siblings by
their weights; only what all of them together can't take goes up to the
branches next to their parent.

Each source then shuffles its texts anew for every epoch, by a seeded hash, and
gives the first ones until its budget is spent: whole epochs, then a prefix of
the next one.  The text that reaches the budget is the last one taken.

Defined results: a null in a level is a branch named by an empty string.  A
branch without a weight of its own gets ``default_weight``; a weight of zero
takes nothing.  Texts without tokens are taken with the whole epochs only.
Repeated rows count as rows of their own.  An empty table gives an empty one.
Other columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snowcart.llm.columns import unused_names
from snowcart.session import new_run_dir

#: Levels of the tree from the root down; the last one holds the texts.
LEVELS = ("domain", "language", "source")
#: Slices of an epoch's order in which tokens are summed before single texts are ranked.
SLICES = 4096


@dataclass(frozen=True)
class Mix:
    """Target weights by the names on the way down, such as ``("web",)`` or ``("web", "en")``.

    ``budget_share`` is the size of the mix as a share of all tokens.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0
    budget_share: float = 0.5
    max_epochs: int = 4
    seed: int = 1


def token_count(text: Column) -> Column:
    """White-space separated words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def _share_out(branches: DataFrame, parent: list[str]) -> DataFrame:
    """Give each of ``branches(budget, weight, capacity)`` its part of the parent's budget.

    Branches are filled in the order in which they would run full; the others
    share what is left by weight.
    """
    siblings = Window.partitionBy(*parent)
    ratio = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight"))
    filling = siblings.orderBy(F.col("_ratio").asc_nulls_last(), LEVELS[len(parent) - 1])
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    shared = (
        branches.withColumn("_ratio", ratio)
        .withColumn("_full", F.coalesce(F.sum(F.when(F.col("weight") > 0, F.col("capacity"))).over(earlier), F.lit(0)))
        .withColumn("_weights", F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    )
    # What a unit of weight gets.  The first branch that doesn't run full sets it for those after it.
    level = F.greatest(F.lit(0.0), F.col("budget") - F.col("_full")) / F.col("_weights")
    shared = shared.withColumn("_level", F.when(F.col("weight") > 0, level))
    runs_full = F.col("_level") >= F.col("_ratio")
    shared = shared.withColumn("_last", F.max(F.when(~runs_full, F.col("_level"))).over(siblings))
    given = F.when(F.col("weight") <= 0, 0.0).when(runs_full, F.col("capacity")).otherwise(F.col("_last") * F.col("weight"))
    return shared.withColumn("budget", F.least(given, F.col("capacity")).cast("double")).drop("_ratio", "_full", "_weights", "_level", "_last")


def branch_budgets(leaves: DataFrame, mix: Mix) -> DataFrame:
    """Budget of each source in ``leaves(domain, language, source, tokens)``."""
    weights = [(*path, *[None] * (len(LEVELS) - len(path)), float(w)) for path, w in mix.weights.items()]
    given = leaves.sparkSession.createDataFrame(weights, ", ".join(f"{x} string" for x in LEVELS) + ", weight double")
    sized = leaves.withColumn("capacity", (F.col("tokens") * mix.max_epochs).cast("double"))
    above = leaves.agg((F.coalesce(F.sum("tokens"), F.lit(0)) * mix.budget_share).alias("budget")).withColumn("_root", F.lit(0))
    own = {}
    for depth, level in enumerate(LEVELS, 1):
        names = [*LEVELS[:depth]]
        rows = given.where(F.col(level).isNotNull())
        for lower in LEVELS[depth:]:
            rows = rows.where(F.col(lower).isNull())
        own[level] = rows.select(*names, "weight")
        # What lies below a weight of 0 can't be used, so it gives its parents no capacity either.
        sized = sized.join(own[level], names, "left").fillna(mix.default_weight, ["weight"])
        sized = sized.withColumn("capacity", F.when(F.col("weight") > 0, F.col("capacity")).otherwise(0.0)).drop("weight")
    path: list[str] = ["_root"]
    for depth, level in enumerate(LEVELS, 1):
        names = [*LEVELS[:depth]]
        branches = sized.withColumn("_root", F.lit(0)).groupBy("_root", *names).agg(F.sum("capacity").alias("capacity"))
        branches = branches.join(own[level], names, "left").fillna(mix.default_weight, ["weight"])
        above = _share_out(branches.join(above.select(*path, "budget"), path), path).drop("weight", "capacity")
        path.append(level)
    return above.drop("_root")


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], tokens: Column, mix: Mix = Mix(), into: str = "mix") -> DataFrame:
    """The rows taken into the mix, once for each epoch that takes them.

    ``levels`` says how to read each of ``LEVELS`` from a row.  The struct
    column ``into`` holds the levels, ``tokens`` and ``epoch`` (from 1).
    """
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "mix")
    columns = [F.coalesce(levels[x].cast("string"), F.lit("")).alias(x) for x in LEVELS]
    row = F.xxhash64(*docs.columns)
    docs.select(*columns, tokens.alias("tokens"), row.alias("row")).write.parquet(f"{run}/sizes")
    sizes = spark.read.schema(", ".join(f"{x} string" for x in LEVELS) + ", tokens long, row long").parquet(f"{run}/sizes")
    leaves = sizes.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    budgets = branch_budgets(leaves, mix).join(leaves.withColumnRenamed("tokens", "supply"), [*LEVELS])
    whole = F.when(F.col("supply") > 0, F.floor(F.col("budget") / F.col("supply"))).otherwise(0).cast("int")
    budgets = budgets.select(*LEVELS, whole.alias("whole"), (F.col("budget") - whole * F.col("supply")).alias("rest"))
    budgets.write.parquet(f"{run}/budgets")
    budgets = spark.read.schema(", ".join(f"{x} string" for x in LEVELS) + ", whole int, rest double").parquet(f"{run}/budgets")

    # Only the last epoch is partial.  Sums by slice of its order show in which slice the budget ends.
    place = F.xxhash64("row", F.col("whole"), F.lit(mix.seed))
    part = F.pmod(F.shiftright(place, 40), F.lit(SLICES)).cast("int")
    ordered = sizes.join(budgets, [*LEVELS]).where("rest > 0").select(*LEVELS, "tokens", "rest", place.alias("place"), part.alias("part"))
    slices = ordered.groupBy(*LEVELS, "part").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    upto = Window.partitionBy(*LEVELS).orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = slices.withColumn("upto", F.sum("tokens").over(upto)).where("upto >= rest and upto - tokens < rest")
    last = last.select(*LEVELS, "part", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("left"))
    within = Window.partitionBy(*LEVELS).orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = ordered.join(last, [*LEVELS, "part"]).withColumn("upto", F.sum("tokens").over(within))
    ends = ends.where("upto - tokens < left").groupBy(*LEVELS, "part").agg(F.max("place").alias("last_place"))
    plan = budgets.join(ends.withColumnRenamed("part", "last_part"), [*LEVELS], "left")

    named = docs.withColumn(into, F.struct(*columns, tokens.alias("tokens"), row.alias("row")))
    leaf, planned, nth = unused_names(named, "leaf", "plan", "epoch")
    plan = plan.select(F.struct(*LEVELS).alias(leaf), F.struct("whole", "last_part", "last_place").alias(planned))
    joined = named.join(plan, F.struct(*[F.col(into)[x].alias(x) for x in LEVELS]) == F.col(leaf))
    whole = F.col(planned)["whole"]
    place = F.xxhash64(F.col(into)["row"], whole, F.lit(mix.seed))
    part = F.pmod(F.shiftright(place, 40), F.lit(SLICES)).cast("int")
    in_prefix = (part < F.col(planned)["last_part"]) | ((part == F.col(planned)["last_part"]) & (place <= F.col(planned)["last_place"]))
    times = whole + F.when(in_prefix, 1).otherwise(0)
    taken = joined.withColumn(nth, F.explode(F.when(times > 0, F.sequence(F.lit(1), times)).otherwise(F.array().cast("array<int>"))))
    return taken.select(
        *[c for c in docs.columns if c != into],
        F.struct(*[F.col(into)[x].alias(x) for x in (*LEVELS, "tokens")], F.col(nth).alias("epoch")).alias(into),
    )
