"""Near-duplicate groups of texts: SuperMinHash signatures, banding, verification, union-find.

1. Every text becomes the set of its five-word shingles and a SuperMinHash
   signature of that set.  Texts with equal sets share a fingerprint and go on
   as one.
2. Bands of the signature are bucket keys.  Fingerprints that are linked
   through buckets form a neighbourhood, which holds every link of its members.
3. Each neighbourhood is verified on the full sets.  One that is too large for
   a task is cut into pieces, and each pair of pieces is a task of its own, so
   no link between pieces is lost.  Union-find keeps one edge per linked text.
4. Connected components of the verified edges are the groups.

Two texts of just the threshold similarity miss each other in every band with
a chance below ``miss``; no candidate found is ever dropped.

Defined results: a null or empty text, or one without words, has no shingles
and is a group of its own.  A text of fewer words than a shingle is one
shingle.  A null id can't name a group: such a row takes part, and its group is
named by the others; with only null ids the name is null and all are kept.
Repeated rows fall into one group, and rows that repeat the id of the kept one
are kept with it.  Other columns of the input are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from snowcart.llm import words as W
from snowcart.llm.graph import UnionFind, connected_components
from snowcart.session import new_run_dir, small_batches


@dataclass(frozen=True)
class Similarity:
    """What counts as a near copy, and how surely it is found."""

    percent: int = 80
    shingle_words: int = 5
    rows_per_band: int = 7
    miss: float = 1e-6
    #: The most texts, and bytes of text, on one side of a verification task.
    piece_texts: int = 1024
    piece_bytes: int = 16 << 20
    #: The most linked texts (of 16 bytes each) that are sent to every task to find their rows.
    broadcast_texts: int = 2_000_000

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss) / math.log1p(-((self.percent / 100) ** self.rows_per_band)))


def shingles(data: bytes | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles of a text."""
    words = W.lowered_word_hashes(data or b"")
    if not len(words):
        return words
    size = min(size, len(words))
    return np.unique(W.mix(W.window_hashes(words, (size,))[size]))


def superminhash(elements: np.ndarray, length: int) -> np.ndarray:
    """SuperMinHash signature of a set of 64-bit hashes.

    Each element walks through its own random permutation of the places.  At
    step j it offers j plus a random fraction to its j-th place, and a place
    keeps the least offer.  Once every place holds an offer below j, later
    steps can't change anything and the walk stops.
    """
    least = np.full(length, np.iinfo(np.uint64).max, dtype=np.uint64)
    for begin in range(0, len(elements), 4096):
        seeds = elements[begin : begin + 4096]
        rows = np.arange(len(seeds))
        order = np.tile(np.arange(length, dtype=np.int32), (len(seeds), 1))
        for j in range(length):
            if j > least.max() >> np.uint64(32):
                break
            drawn = W.mix(seeds + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
            swap = j + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(length - j) >> np.uint64(32)).astype(np.int64)
            place = order[rows, swap]
            order[rows, swap] = order[:, j]
            np.minimum.at(least, place, (drawn >> np.uint64(32)) | np.uint64(j << 32))
    return least


def _profile(text: Column, how: Similarity) -> Column:
    """Struct of shingle count, fingerprint of the shingle set and one bucket key per band."""
    bands, rows, size = how.bands, how.rows_per_band, how.shingle_words
    salt = W.mix(np.arange(1, bands + 1, dtype=np.uint64))

    def profile(data: bytes | None) -> tuple:
        elements = shingles(data, size)
        if not len(elements):
            return 0, None, None
        signature = superminhash(elements, bands * rows).reshape(bands, rows)
        keys = W.mix(W.window_hashes(W.mix(signature).ravel(), (rows,))[rows][::rows] + salt)
        total = W.mix(np.add.reduce(W.mix(elements + np.uint64(0x51ED2701)), keepdims=True) + np.uint64(len(elements)))
        return len(elements), int(total.view(np.int64)[0]), keys.view(np.int64)

    @pandas_udf("n_shingles long, node long, buckets array<long>")
    def profiles(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([profile(t) for t in texts], columns=["n_shingles", "node", "buckets"])
        return out.astype({"node": "Int64"})

    return profiles.asNondeterministic()(text.cast("binary"))


def _linked(sets: list[np.ndarray], percent: Fraction) -> Iterator[tuple[int, int]]:
    """Edges that join all sets linked with each other, by a search outwards from each set in turn."""
    if len(sets) < 2:
        return
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    offsets = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    own = np.zeros(ids.max() + 1, dtype=np.int32)
    waiting = np.ones(len(sets), dtype=bool)
    for first in range(len(sets)):
        if not waiting[first]:
            continue
        waiting[first], queue = False, [first]
        while queue:
            at = queue.pop()
            mine = ids[offsets[at] : offsets[at] + sizes[at]]
            own[mine] = 1
            common = np.add.reduceat(own[ids], offsets)
            own[mine] = 0
            union = sizes + sizes[at] - common
            found = np.flatnonzero(waiting & (percent.denominator * common >= percent.numerator * union))
            waiting[found] = False
            for other in found.tolist():
                queue.append(other)
                yield first, other


def _verify(how: Similarity):
    """A mapInPandas function over rows sorted by task; it holds one task's texts at a time."""
    percent = Fraction(how.percent, 100)

    def edges(nodes: list[int], texts: list[bytes]) -> pd.DataFrame:
        found = [(nodes[x], nodes[y]) for x, y in _linked([shingles(t, how.shingle_words) for t in texts], percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, nodes, texts = None, [], []
        for frame in frames:
            for key, node, text in zip(frame["task"], frame["node"], frame["text"]):
                if key != task:
                    if len(nodes) > 1:
                        yield edges(nodes, texts)
                    task, nodes, texts = key, [], []
                nodes.append(node)
                texts.append(text)
        if len(nodes) > 1:
            yield edges(nodes, texts)

    return verify


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", how: Similarity = Similarity()
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    ``component_id`` is the smallest id in the row's group, ``kept`` is true
    for the row that bears it.
    """
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "near-duplicates")
    source = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    profiled = source.withColumn("p", _profile(F.col("text"), how)).select("doc_id", "text", "p.*")
    with small_batches(spark):
        profiled.write.parquet(f"{run}/profiles")
    profiles = spark.read.schema(
        f"doc_id {docs.schema[key].dataType.simpleString()}, text binary, n_shingles long, node long, buckets array<long>"
    ).parquet(f"{run}/profiles")

    # A node's buckets don't depend on the row, so any row of it will do.
    slots = profiles.where("node is not null").select("node", F.explode("buckets").alias("bucket"))
    centre = slots.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("top")).where("a < top")
    near = slots.join(centre.select("bucket", "a"), "bucket").select("a", F.col("node").alias("b"))
    hoods = connected_components(near.where("a != b").distinct())

    # Few enough, they go to the texts; else the texts are shuffled to them.
    hoods = F.broadcast(hoods) if hoods.count() <= how.broadcast_texts else hoods
    texts = profiles.join(hoods, "node").groupBy("node", "component").agg(F.first("text").alias("text"))
    texts.write.parquet(f"{run}/texts")
    texts = spark.read.schema("node long, component long, text binary").parquet(f"{run}/texts")
    sizes = texts.groupBy("component").agg(
        F.ceil(
            F.greatest(
                F.count(F.lit(1)) / F.lit(how.piece_texts), F.sum(F.length("text")) / F.lit(how.piece_bytes)
            )
        ).cast("int").alias("pieces")
    )
    cut = texts.join(sizes, "component").withColumn("piece", F.pmod(F.xxhash64("node"), "pieces").cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("pieces") - 1), lambda x: (x != F.col("piece")) | (F.col("pieces") == 1))
    tasks = cut.withColumn("other", F.explode(others)).select(
        F.xxhash64("component", F.least("piece", "other"), F.greatest("piece", "other")).alias("task"), "node", "text"
    )
    verified = tasks.repartition("task").sortWithinPartitions("task").mapInPandas(_verify(how), "a long, b long")
    with small_batches(spark):
        groups = connected_components(verified)

    named = profiles.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    named = named.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_node = named.join(ids, "component").select("node", "component_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return profiles.select("doc_id", "n_shingles", "node").join(by_node, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
