"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector over hashed byte n-grams, scaled to length one.
Training groups each language's vectors into a few clusters, since one language
is written in several styles, and keeps their centroids.  A text gets the
language of the centroid with the highest cosine.  It is marked as rejected if
it lies further from that centroid than nearly all of the cluster's own texts.

The model is fitted on at most ``sample`` texts of each language, those with
the smallest hash; predictions read every text whole.

Defined results: a text that is null or has no letter is ``und`` with score 0.
Without any labelled text every row is ``und``.  Labels that are null, texts
that are null or have no letter are not learned from.  Equal cosines go to the
language that sorts first.  All columns of the input stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

UNKNOWN = "und"
#: Hash buckets of n-grams, and the n-gram lengths in bytes.
WIDTH, LENGTHS = 4096, (1, 2, 3, 4)
_BLOCK = 1 << 20

# Lower-case ASCII letters and all bytes of other letters; the rest is space.
_FOLD = np.full(256, 0x20, dtype=np.uint8)
_FOLD[0x80:] = np.arange(0x80, 0x100)
_FOLD[ord("a") : ord("z") + 1] = _FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def gram_counts(text: bytes) -> np.ndarray:
    """How often each n-gram bucket occurs in the letters and word ends of a text."""
    counts = np.zeros(WIDTH, dtype=np.int64)
    for at in range(0, len(text), _BLOCK):  # blocks bound the memory that a very long text takes
        letters = _FOLD[np.frombuffer(text[max(0, at - max(LENGTHS) + 1) : at + _BLOCK], dtype=np.uint8)]
        letters = np.concatenate(([0x20], letters, [0x20])) if not at else letters
        letters = letters[np.concatenate(([True], (letters[1:] != 0x20) | (letters[:-1] != 0x20)))].astype(np.uint32)
        gram = np.zeros(len(letters) + 1, dtype=np.uint32)
        for n in range(1, max(LENGTHS) + 1):
            gram = (gram[:-1] * np.uint32(0x01000193)) ^ letters[n - 1 :] if n <= len(letters) else gram[:0]
            if n in LENGTHS:
                bucket = (gram * np.uint32(0x9E3779B1)) >> np.uint32(20)
                counts += np.bincount(bucket, minlength=WIDTH)
    return counts


def _vectors(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    rows = np.stack([np.sqrt(gram_counts(t)) for t in texts]).astype(np.float32) * weights
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _clusters(rows: np.ndarray, n: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: centroids, and the cosine that 99.5 % of a cluster's texts reach."""
    # Start from texts grouped by how typical they are, so that no start is a lone outlier.
    typical = np.argsort(rows @ rows.mean(axis=0), kind="stable")
    centres = np.stack([rows[part].sum(axis=0) for part in np.array_split(typical, min(n, len(rows)))])
    for _ in range(rounds):
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
        nearest = np.argmax(rows @ centres.T, axis=1)
        centres = np.stack([rows[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
    centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    cosines = rows @ centres.T
    nearest = np.argmax(cosines, axis=1)
    used = np.unique(nearest)
    return centres[used], np.array([np.quantile(cosines[nearest == k, k], 0.005) for k in used])


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one row each), the language and the least accepted cosine of each, and n-gram weights."""

    languages: list[str]
    centroids: np.ndarray
    accepted: np.ndarray
    weights: np.ndarray


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit_languages(labelled: DataFrame, text: str, lang: str, sample: int = 1000, clusters: int = 4) -> LanguageModel:
    """Learn ``clusters`` centroids for each language from at most ``sample`` of its texts.

    Only centroids and n-gram weights reach the driver: a few kilobytes for
    each language.
    """
    source = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    source = source.where(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    # Choose by hash first, so that texts outside the sample aren't shuffled or sorted.
    order = Window.partitionBy("lang").orderBy("h")
    picked = source.select("lang", F.xxhash64("text").alias("h")).distinct()
    picked = picked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample).select("lang", "h")
    chosen = source.withColumn("h", F.xxhash64("text")).join(F.broadcast(picked), ["lang", "h"], "left_semi")
    texts = chosen.dropDuplicates(["lang", "h"]).select("lang", F.col("text").cast("binary").alias("text"))

    def presence(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = np.zeros(WIDTH, dtype=np.int64), 0
        for frame in frames:
            for t in frame["text"]:
                seen += gram_counts(t) > 0
                n += 1
        yield pd.DataFrame({"bucket": np.arange(-1, WIDTH), "n": np.concatenate(([n], seen))})

    found = texts.mapInPandas(presence, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    seen = found.set_index("bucket")["n"].reindex(range(-1, WIDTH), fill_value=0).to_numpy()
    weights = (np.log((1 + seen[0]) / (1 + seen[1:])) + 1).astype(np.float32)

    def centre(group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.sort_values("text")["text"].tolist()
        centres, accepted = _clusters(_vectors(ordered, weights), clusters)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": list(centres), "accepted": accepted})

    model = texts.groupBy("lang").applyInPandas(centre, "lang string, centre array<float>, accepted double").toPandas()
    model = model.sort_values("lang", kind="stable")
    centroids = np.stack(model["centre"].tolist()) if len(model) else np.zeros((0, WIDTH), dtype=np.float32)
    return LanguageModel(model["lang"].tolist(), centroids, model["accepted"].to_numpy(dtype=float), weights)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into``: ``lang``, ``score`` (cosine, 0 to 1) and ``rejected``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("lang string, score double, rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        m = shared.value
        out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "rejected": True}, index=texts.index)
        known = np.flatnonzero(texts.notna()) if len(m.languages) else []
        for part in np.array_split(known, -(-len(known) // 512) or 1):
            if len(part):
                cosines = _vectors([texts.iloc[i] for i in part], m.weights) @ m.centroids.T
                best = np.argmax(cosines, axis=1)
                score = cosines[np.arange(len(part)), best]
                out.iloc[part, 0] = np.array(m.languages, dtype=object)[best]
                out.iloc[part, 1] = np.clip(score, 0, 1).astype(float)
                out.iloc[part, 2] = score < m.accepted[best]
        return out

    lettered = F.when(_has_letter(F.col(text)), F.col(text).cast("binary"))
    return docs.withColumn(into, nearest.asNondeterministic()(lettered))
