"""Exact top-k inner-product search with a three-phase uniform threshold.

A vector's dimensions are cut into slices, each of which ranks the candidates
by its own part of the score.  Queries and candidates are packed into blocks.

1. *Gather.*  For every query, each block takes the best entries of each
   slice's list and adds up their whole scores.  The k-th highest of these over
   all blocks is a cutoff that the true top k can't fall below.
2. *Collect.*  With the cutoff sent back, each block collects every entry that
   reaches an equal share of it in at least one slice.  A score at or above the
   cutoff needs such a slice, so the collected entries are sufficient.
3. *Resolve.*  The remaining parts of the collected entries are added, and
   scores at or above the cutoff are ranked.

Scores are integers, computed in double precision where sums stay exact.

Defined results: vectors that are null, empty, of another length than the
first dimension count ``dims``, or hold null or non-finite components take no
part; nor do null ids.  A query is never its own candidate, nor is a row that
repeats its id.  Rows that repeat a candidate's id each count.  Equal scores
rank by the smaller id.  With fewer than k candidates all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snowcart.session import new_run_dir

#: Vectors in a block, and the slices that their dimensions are cut into.
BLOCK, SLICES = 2048, 4


def _packed(vectors: DataFrame, label: str, blocks: int) -> DataFrame:
    """Vectors in blocks: an array of ids and one of all components, in the same order."""
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    rows = vectors.groupBy(block.alias(label)).agg(F.sort_array(F.collect_list(F.struct("id", "v"))).alias("r"))
    return rows.select(label, F.col("r.id").alias(f"{label}_ids"), F.flatten("r.v").alias(f"{label}_vectors"))


def _parts(row, dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of both blocks and the score part of each slice, with a vector's own id ruled out."""
    q_ids, c_ids = np.asarray(row.q_ids), np.asarray(row.c_ids)
    q = np.asarray(row.q_vectors, dtype=np.float64).reshape(-1, dims)
    c = np.asarray(row.c_vectors, dtype=np.float64).reshape(-1, dims)
    cuts = [slice(*x) for x in np.linspace(0, dims, min(SLICES, dims) + 1).astype(int).repeat(2)[1:-1].reshape(-1, 2)]
    parts = np.stack([q[:, s] @ c[:, s].T for s in cuts])
    parts[:, q_ids[:, None] == c_ids[None, :]] = -np.inf
    return q_ids, c_ids, parts


def _gather(dims: int, k: int):
    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                q_ids, c_ids, parts = _parts(row, dims)
                best = min(k, len(c_ids))
                listed = np.zeros(parts.shape[1:], dtype=bool)
                for part in parts:
                    np.put_along_axis(listed, np.argpartition(-part, best - 1, axis=1)[:, :best], True, axis=1)
                scores = np.sort(np.where(listed, parts.sum(axis=0), -np.inf), axis=1)[:, -best:]
                at, col = np.nonzero(np.isfinite(scores))
                yield pd.DataFrame({"query_id": q_ids[at], "score": scores[at, col].astype(np.int64)})

    return gather


def _resolve(dims: int):
    def resolve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                q_ids, c_ids, parts = _parts(row, dims)
                cutoffs = dict(zip(row.cut_ids, row.cut_scores))
                cutoff = np.array([cutoffs.get(q, -np.inf) for q in q_ids.tolist()])[:, None]
                at, col = np.nonzero((len(parts) * parts >= cutoff).any(axis=0) & np.isfinite(parts[0]))
                score = parts[:, at, col].sum(axis=0)
                top = score >= cutoff[at, 0]
                yield pd.DataFrame(
                    {"query_id": q_ids[at[top]], "vec_id": c_ids[col[top]], "score": score[top].astype(np.int64)}
                )

    return resolve


def exact_top_k(vectors: DataFrame, key: str, vector: Column, is_query: Column, dims: int, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best candidates of each query among all other rows.

    ``vector`` is an array of whole numbers small enough for a score to stay
    below 2^53, ``is_query`` marks the rows to search for.
    """
    spark, run = vectors.sparkSession, new_run_dir(vectors.sparkSession, "top-k")
    valid = vectors.select(F.col(key).cast("long").alias("id"), vector.alias("v"), is_query.alias("asked")).where(
        F.col("id").isNotNull() & (F.size("v") == dims) & F.forall("v", lambda x: x.isNotNull())
    )
    valid = valid.withColumn("v", F.col("v").cast("array<int>"))
    n, asked = valid.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    blocks, query_blocks = -(-n // BLOCK) or 1, -(-asked // BLOCK) or 1
    candidates = _packed(valid.select("id", "v"), "c", blocks)
    queries = _packed(valid.where("asked").select("id", "v").distinct(), "q", query_blocks)

    # Every block of candidates goes to every block of queries, as whole blocks.
    spread = candidates.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    spread.join(queries, "q").repartition(max(1, blocks * query_blocks), "q", "c").write.parquet(f"{run}/pairs")
    pairs = spark.read.parquet(f"{run}/pairs")

    gathered = pairs.mapInPandas(_gather(dims, k), "query_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"))
    kth = gathered.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k)
    cutoffs = kth.groupBy("query_id").agg(F.min("score").alias("score"), F.max("place").alias("found"))
    # With fewer than k entries in sight there is no cutoff, and every candidate counts.
    cutoffs = cutoffs.where(F.col("found") == k).groupBy(
        F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int").alias("q")
    ).agg(F.collect_list("query_id").alias("cut_ids"), F.collect_list("score").alias("cut_scores"))
    told = pairs.join(cutoffs, "q", "left").withColumns(
        {c: F.coalesce(c, F.array().cast("array<long>")) for c in ("cut_ids", "cut_scores")}
    )
    found = told.mapInPandas(_resolve(dims), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
