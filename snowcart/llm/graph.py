"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowcart.session import new_run_dir


class UnionFind:
    """Disjoint sets over 0..n-1 whose root is the smallest member."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(self, x: int, y: int) -> None:
        x, y = self.find(x), self.find(y)
        self.parent[max(x, y)] = min(x, y)


def _forest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edges of each batch replaced by one edge from every node to its set's smallest node."""
    for frame in frames:
        nodes, ends = np.unique(frame[["a", "b"]].to_numpy(), return_inverse=True)
        ends = ends.reshape(-1, 2)
        sets = UnionFind(len(nodes))
        for x, y in ends.tolist():
            sets.union(x, y)
        roots = np.array([sets.find(x) for x in range(len(nodes))], dtype=np.int64)
        far = roots != np.arange(len(nodes))
        yield pd.DataFrame({"a": nodes[far], "b": nodes[roots[far]]})


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``edges(a long, b long)``; the component is its smallest node.

    Each task first joins what it can by union-find on its own edges.  Rounds
    of star contraction then finish the work: every node hands its neighbours
    to the smallest of them.  A round is a grouped minimum and a join, so a
    node with any number of neighbours is split over tasks.  Rounds grow with
    the logarithm of a component's size, and each one is written to the shared
    folder, so a lost executor repeats one round at most.
    """
    spark, run = edges.sparkSession, new_run_dir(edges.sparkSession, "components")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{run}/{name}")
        return spark.read.schema("a long, b long").parquet(f"{run}/{name}")

    def to_smallest(frame: DataFrame, both_ways: bool) -> DataFrame:
        links = frame.unionByName(frame.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else frame
        least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        joined = links.join(least, "a")
        moved = joined.where(F.col("b") > F.col("a")) if both_ways else joined.where(F.col("b") != F.col("m"))
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not both_ways:
            moved = moved.unionByName(least.select("a", F.col("m").alias("b")))
        return moved.where("a != b").distinct()

    clean = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, before = stored(clean.mapInPandas(_forest, "a long, b long").distinct(), "round-0"), None
    for step in range(1, max_rounds + 1):
        # Settled when every node has one edge and no root has an edge of its own.
        multi = current.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(1)
        chained = current.join(current.select(F.col("b").alias("a")).distinct(), "a", "left_semi").limit(1)
        if not multi.select("a").unionByName(chained.select("a")).take(1):
            break
        current = stored(to_smallest(to_smallest(current, True), False), f"round-{step}")
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
