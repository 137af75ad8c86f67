"""Spelling variants: frequent words that differ by one letter, grouped under the common form.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  To find them without comparing all pairs, each word chooses two
pivots: letter pairs that don't overlap and that few other words hold.  One edit
can't touch both, and all letters on one side of the spared pivot stay as they
are.  So a word looks only among words that hold the left pivot with the same
beginning, or the right one with the same ending.

Not every letter pair is indexed.  All pairs are put in one order, rarest first,
and a word's gram prefix holds its first three.  Of two near words, the one whose
prefix ends earlier has its pivots in the other's prefix, so prefixes suffice.

Defined results: a null text has no words.  Repeated rows count again.  An empty
table gives an empty one.  Words without a near one are their own root.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowcart.session import new_run_dir, small_batches

#: Buckets in which letter pairs are counted, and words that a task holds before it passes them on.
_BUCKETS, _HELD = 1 << 16, 200_000


@dataclass(frozen=True)
class SpellingRules:
    """Which words take part (with 4 letters at least), and how much more frequent a common form is."""

    min_length: int = 6
    min_count: int = 5
    times_as_frequent: int = 5


def _bucket(gram: str) -> int:
    return crc32(gram.encode()) % _BUCKETS


def frequent_words(docs: DataFrame, text: str = "text", rules: SpellingRules = SpellingRules()) -> DataFrame:
    """(word, n) of the runs of Latin letters that are long and frequent enough, with A-Z lower-cased."""

    # Runs that are too short aren't even taken out of the text.
    long_runs = f"[A-Za-zÀ-ÿ]{{{max(rules.min_length, 1)},}}"

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        find = re.compile(long_runs).findall
        for frame in frames:
            for content in frame["text"]:
                # Bytes have only A-Z lower-cased.
                held.update(find(content.lower().decode()))
                if len(held) > _HELD:
                    yield listed(held)
                    held.clear()
        yield listed(held)

    def listed(counts: Counter[str]) -> pd.DataFrame:
        return pd.DataFrame(counts.items(), columns=["word", "n"]).astype({"word": object, "n": np.int64})

    texts = docs.where(F.col(text).isNotNull()).select(F.col(text).cast("binary").alias("text"))
    counts = texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= rules.min_count)


def _gram_counts(words: DataFrame) -> np.ndarray:
    """How many of the words' letter pairs fall in each bucket."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for frame in frames:
            for word in frame["word"]:
                found.update(map("".join, zip(word, word[1:])))
        total = np.zeros(_BUCKETS, dtype=np.int64)
        for gram, n in found.items():
            total[_bucket(gram)] += n
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    found = words.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_BUCKETS, dtype=np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def gram_prefix(word: str, rarity: dict[str, int]) -> list[int]:
    """Places of the letter pairs up to the third in the common order, in that order."""
    order = sorted((rarity[word[i : i + 2]], word[i : i + 2], i) for i in range(len(word) - 1))
    last = order[2][:2]
    return [i for count, gram, i in order if (count, gram) <= last]


def choose_pivots(word: str, places: list[int], rarity: dict[str, int]) -> tuple[int, int]:
    """The two places, not overlapping, that are likely to meet the fewest other words.

    Going from left to right, the best left pivot so far is kept and joined with
    each right pivot.  Each letter beyond a pivot that must be equal too makes
    chance meetings about four times as rare.
    """
    costs = [(i, rarity[word[i : i + 2]]) for i in sorted(places)]
    best, chosen = math.inf, (0, 0)
    for right, count in costs:
        left = min(((n / 4**i, i) for i, n in costs if i <= right - 2), default=None)
        if left:
            total = left[0] + count / 4 ** (len(word) - 2 - right)
            if total < best:
                best, chosen = total, (left[1], right)
    return chosen


def odd_letters(word: str) -> int:
    """A bit for each letter that the word holds an odd number of times; one edit changes two bits at most."""
    bits = 0
    for letter in word:
        bits ^= 1 << ord(letter) % 63
    return bits


def _index(counts: Broadcast):
    """Lists each word under the sides of its prefix pairs, and its pivots under those it looks for."""

    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rarity = _Rarity(counts.value)
        for frame in frames:
            rows = []
            for word, n in zip(frame["word"], frame["n"]):
                size, letters, places = len(word), odd_letters(word), gram_prefix(word, rarity)
                for i in places:
                    rows.append((False, f"{size}<{word[: i + 2]}", word, letters, n))
                    rows.append((False, f"{size}>{word[i:]}", word, letters, n))
                left, right = choose_pivots(word, places[:3], rarity)
                for other in (size - 1, size, size + 1):
                    rows.append((True, f"{other}<{word[: left + 2]}", word, letters, n))
                    rows.append((True, f"{other}>{word[right:]}", word, letters, n))
            yield pd.DataFrame(rows, columns=["seeks", "side", "word", "letters", "n"])

    return listed


class _Rarity(dict):
    """Counts of letter pairs, looked up in their buckets once."""

    def __init__(self, counts: np.ndarray):
        super().__init__()
        self.counts = counts

    def __missing__(self, gram: str) -> int:
        self[gram] = int(self.counts[_bucket(gram)])
        return self[gram]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for each two of ``words(word, n)`` that one edit tells apart, both ways round."""
    spark, run = words.sparkSession, new_run_dir(words.sparkSession, "near-words")
    counts = spark.sparkContext.broadcast(_gram_counts(words))
    schema = "seeks boolean, side string, word string, letters long, n long"
    words.mapInPandas(_index(counts), schema).withColumn("side", F.xxhash64("side")).write.partitionBy("seeks").parquet(run)
    listed = spark.read.schema("side long, word string, letters long, n long, seeks boolean").parquet(run)
    seeking = listed.where("seeks").select(
        "side", F.col("word").alias("near"), F.col("letters").alias("near_letters"), F.col("n").alias("near_n")
    )
    met = listed.where("not seeks").drop("seeks").join(seeking, "side")
    # Most words that meet differ in many letters, which is told much faster than their distance.
    similar = F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2
    met = met.where(similar & (F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    met = met.select("word", "n", "near", "near_n")
    turned = met.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return met.unionByName(turned).distinct()


def spelling_forms(words: DataFrame, rules: SpellingRules = SpellingRules()) -> DataFrame:
    """Each of ``words(word, n)`` with its common form: (word, form, root, n, n_near, form_n).

    ``form`` is the most frequent near word, if it is enough more frequent than
    the word itself, and ``root`` the last word that forms lead to.
    """
    spark, run = words.sparkSession, new_run_dir(words.sparkSession, "spelling")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{run}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{run}/{name}")

    # The words may still have to be counted, from whole texts.
    with small_batches(spark):
        words = stored(words.select("word", "n"), "words")
    found = near_words(words).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    form_n = -F.col("best.order")
    enough = form_n >= rules.times_as_frequent * F.col("n")
    found = found.select("word", "n_near", F.when(enough, F.col("best.near")).alias("form"), F.when(enough, form_n).alias("form_n"))
    found = stored(found, "near")

    # Each step to a form multiplies the count, which bounds the steps; every round doubles those taken.
    most = words.agg(F.max("n")).first()[0] or 1
    steps = math.log(most) / math.log(max(rules.times_as_frequent, 2)) + 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for k in range(math.ceil(math.log2(steps)) + 1):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"roots-{k}")
    whole = words.join(found, "word", "left").join(roots, "word", "left")
    n_near = F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")
    return whole.select("word", "form", F.coalesce("root", "word").alias("root"), "n", n_near, "form_n")
