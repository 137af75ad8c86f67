"""Phrases whose words keep each other's company, mined best-first.

A phrase of two to five words is scored at its weakest cut: how much more often
its two parts stand together than chance would have it.  No part is rarer than
the phrase, so a phrase scores at most ``1000 * n / f`` for the count ``f`` of
any part, its first and last word above all.  That bound orders the search.
Phrases with a rare word at one end are grown first; the frontier then widens to
more common words, until what is left can't reach a language's lowest place.

Each widening takes two passes over the words.  The first counts pairs, the
second grows the frequent pairs into longer phrases.  Tasks leave out words and
pairs known to be too rare; they look them up in tables of fixed size, whatever
the corpus, which may let a rare one through but never drop a frequent one.
Counts that decide are exact.  Words and phrases are told apart by 64-bit hashes.

Defined results: a null text is empty; a null language is ``und``.  Repeated rows
count again.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snowcart.llm import words as W
from snowcart.session import new_run_dir, small_batches

UNKNOWN = "und"
_STEP = np.uint64(0xD1B54A32D192ED03)
_CUTS = np.zeros(256, dtype=bool)
_CUTS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = _CUTS.copy()
_GAPS[[0x20, 0x09]] = True
#: Bytes of text that a task counts together, which bounds its memory.
_BLOCK = 1 << 22


@dataclass(frozen=True)
class PhraseRules:
    """What counts as a phrase, and how many each language gives."""

    min_count: int = 100
    max_words: int = 5
    best: int = 2000
    #: Each widening of the frontier takes in words so many times as common.
    widening: int = 256
    #: Size of the look-up tables: 2 to this power bytes.
    table_bits: int = 23


class _Block:
    """The words of some texts: their hashes with a 0 after each piece, and the ``rows`` they stand in."""

    def __init__(self, batch: pa.RecordBatch, first: int, last: int, limits: np.ndarray, data: memoryview):
        self.text = bytes(data[limits[first] : limits[last]]).lower()
        self.langs = batch["lang"].slice(first, last - first)
        bounds = limits[first : last + 1] - limits[first]
        raw = np.frombuffer(self.text, dtype=np.uint8)
        # Texts lie side by side in memory, so a word also ends where its text does.
        inside = np.concatenate(([False], ~_GAPS[raw], [False]))
        cut = np.zeros(len(raw) + 1, dtype=bool)
        cut[bounds] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        rows = np.searchsorted(bounds[1:], starts, side="right")
        piece = np.cumsum(_CUTS[raw], dtype=np.int32)[starts] + rows
        at = np.arange(len(starts)) + np.cumsum(np.diff(piece, prepend=piece[:1]) > 0)
        kinds = (np.uint64, np.int32, np.int32, np.int32)
        self.words, self.rows, self.starts, self.ends = (np.zeros(at[-1] + 2 if len(at) else 1, dtype=k) for k in kinds)
        seeds = batch["seed"].slice(first, last - first).to_numpy().view(np.uint64) | np.uint64(1)
        self.words[at] = W.hashes(raw, starts, ends) * seeds[rows]
        self.rows[at], self.starts[at], self.ends[at] = rows, starts, ends

    def lang_at(self, at: np.ndarray) -> pa.Array:
        return self.langs.take(pa.array(self.rows[at]))

    def phrase_at(self, at: int, size: int) -> str:
        spans = zip(self.starts[at : at + size], self.ends[at : at + size])
        return b" ".join(self.text[start:end] for start, end in spans).decode()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    """Each batch's texts in blocks of bounded size; a longer text makes its own."""
    for batch in batches:
        texts = batch["text"]
        _, offsets, data = texts.buffers()
        limits = np.frombuffer(offsets, dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(limits, limits[first] + _BLOCK, side="right")) - 1)
            yield _Block(batch, first, last, limits, memoryview(data or b""))
            first = last


def _slot(grams: np.ndarray, bits: int) -> np.ndarray:
    return (grams >> np.uint64(64 - bits)).astype(np.int64)


def _slot_table(rows: DataFrame, value: Column, bits: int) -> np.ndarray:
    """The smallest ``value`` (1 to 255) among the ``gram``s of each slot, 0 where there is none."""
    slot = F.shiftrightunsigned("gram", 64 - bits).cast("int").alias("slot")
    found = rows.select(slot, value.cast("short").alias("value")).groupBy("slot").agg(F.min("value").alias("value")).toArrow()
    table = np.zeros(1 << bits, dtype=np.uint8)
    table[found["slot"].to_numpy()] = found["value"].to_numpy()
    return table


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def _rolled(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The rolling hash of ``size`` words from each of the places ``at``."""
    out = words[at]
    for k in range(1, size):
        out = out * _STEP + words[at + k]
    return out


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        at = np.flatnonzero(block.words)
        grams, first, n = np.unique(block.words[at], return_index=True, return_counts=True)
        yield pa.record_batch({"lang": block.lang_at(at[first]), "gram": _signed(grams), "n": n})


def _pair_counter(bands: Broadcast, band: int, bits: int):
    """Counts the pairs whose rarer word belongs to ``band``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            words = block.words
            of_word = np.where(words != 0, bands.value[_slot(words, bits)], 0)
            at = np.flatnonzero(np.minimum(of_word[:-1], of_word[1:]) == band)
            grams, n = np.unique(_rolled(words, at, 2), return_counts=True)
            yield pa.record_batch({"gram": _signed(grams), "n": n})

    return count


def _phrase_counter(bands: Broadcast, pairs: Broadcast, band: int, rules: PhraseRules):
    """Counts phrases whose rarer end belongs to ``band`` and that hold no rare word or pair.

    ``head`` and ``tail`` are the phrase without its last and its first word.
    The smallest and the largest hash of the words before it (``left``) and
    after it (``right``) tell whether that neighbour is always the same.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            words = block.words
            of_word = np.where(words != 0, bands.value[_slot(words, rules.table_bits)], 0)
            rarer = np.minimum(of_word[:-1], of_word[1:])
            known = pairs.value[_slot(words[:-1] * _STEP + words[1:], rules.table_bits)] > 0
            # Two words beyond the frontier may be a frequent pair that isn't counted yet.
            pair_fits = (rarer > band) | ((rarer > 0) & known)
            fits = np.ones(len(words), dtype=bool)
            for size in range(2, rules.max_words + 1):
                fits = fits[:-1] & pair_fits[size - 2 :]
                at = np.flatnonzero(fits & (np.minimum(of_word[: len(fits)], of_word[size - 1 :]) == band))
                if not len(at):
                    continue
                gram = _rolled(words, at, size)
                order = np.argsort(gram)
                at, gram = at[order], gram[order]
                first = np.flatnonzero(np.concatenate(([True], gram[1:] != gram[:-1])))
                # Each block ends with a 0, so the word before the first one reads as 0 too.
                left, right, one = _signed(words[at - 1]), _signed(words[at + size]), at[first]
                columns = {
                    "lang": block.lang_at(one),
                    "size": np.full(len(one), size, dtype=np.int32),
                    "gram": _signed(gram[first]),
                    "head": _signed(_rolled(words, one, size - 1)),
                    "tail": _signed(_rolled(words, one + 1, size - 1)),
                    "n": np.diff(first, append=len(at)),
                    "left0": np.minimum.reduceat(left, first),
                    "left1": np.maximum.reduceat(left, first),
                    "right0": np.minimum.reduceat(right, first),
                    "right1": np.maximum.reduceat(right, first),
                }
                yield pa.record_batch(columns)

    return count


def _grown(texts: DataFrame, bands: Broadcast, pairs: Broadcast, band: int, rules: PhraseRules) -> DataFrame:
    """Frequent phrases of a band: (lang, size, gram, head, tail, a, within).

    ``within`` is true if each occurrence stands in one and the same longer
    phrase, which is then as frequent and takes its place.
    """
    schema = "lang string, size int, gram long, head long, tail long, n long, left0 long, left1 long, right0 long, right1 long"
    found = texts.mapInArrow(_phrase_counter(bands, pairs, band, rules), schema)
    found = found.groupBy("lang", "size", "gram").agg(
        F.min("head").alias("head"),
        F.min("tail").alias("tail"),
        F.sum("n").alias("a"),
        *[F.min(c).alias(c) for c in ("left0", "right0")],
        *[F.max(c).alias(c) for c in ("left1", "right1")],
    )
    same = [(F.col(f"{side}0") == F.col(f"{side}1")) & (F.col(f"{side}0") != 0) for side in ("left", "right")]
    within = (F.col("size") < rules.max_words) & (same[0] | same[1])
    return found.where(F.col("a") >= rules.min_count).select("lang", "size", "gram", "head", "tail", "a", within.alias("within"))


def _scored(phrases: DataFrame, words: DataFrame, totals: DataFrame, rules: PhraseRules) -> DataFrame:
    """Phrases that no longer one replaces, with the parts and the score of their weakest cut.

    ``lefts`` and ``rights`` hold the counts of both parts for every cut.  Those
    of a phrase come from its head's and its tail's.  They are null while a part
    lies beyond the frontier, and so is such a phrase's score.
    """
    none = F.array().cast("array<long>")
    shorter = words.select("lang", "gram", "a", none.alias("lefts"), none.alias("rights"))
    levels = []
    for size in range(2, rules.max_words + 1):
        head = shorter.select("lang", F.col("gram").alias("head"), F.concat("lefts", F.array("a")).alias("lefts"))
        tail = shorter.select("lang", F.col("gram").alias("tail"), F.concat(F.array("a"), "rights").alias("rights"))
        shorter = phrases.where(F.col("size") == size).join(head, ["lang", "head"], "left").join(tail, ["lang", "tail"], "left")
        levels.append(shorter)
    whole = reduce(DataFrame.unionByName, levels).where("not within and lefts is not null and rights is not null")

    def cut(left: Column, at: Column) -> Column:
        right = F.get("rights", at)
        score = F.call_function("div", _wide(1000 * F.col("a")) * _wide(F.col("n")), _wide(left) * _wide(right))
        return F.struct(score.alias("score"), at.alias("at"), left.alias("l"), right.alias("r"))

    weakest = F.array_min(F.transform("lefts", cut))
    found = whole.join(totals.select("lang", "n"), "lang").withColumn("weakest", weakest)
    return found.select("lang", "gram", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def _wide(count: Column) -> Column:
    """A count as a decimal, whose products have up to 38 digits and stay exact."""
    return count.cast("decimal(19,0)")


def _leading(rows: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each language with their ``rank``, chosen in parts so that no task sorts a whole language."""
    part = Window.partitionBy("lang", F.pmod("gram", F.lit(64))).orderBy(*order)
    few = rows.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= n)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return few.withColumn("rank", place).where(F.col("rank") <= n)


def _speller(wanted: Broadcast, rules: PhraseRules):
    """Writes out the phrases whose hash may be a wanted one."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            whole = block.words != 0
            for size in range(2, rules.max_words + 1):
                whole = whole[:-1] & (block.words[size - 1 :] != 0)
                at = np.flatnonzero(whole)
                gram = _rolled(block.words, at, size)
                hit = wanted.value[_slot(gram, rules.table_bits)] > 0
                gram, first = np.unique(gram[hit], return_index=True)
                phrases = [block.phrase_at(i, size) for i in at[hit][first].tolist()]
                yield pa.record_batch({"gram": _signed(gram), "phrase": pa.array(phrases, pa.string())})

    return spell


def best_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", rules: PhraseRules = PhraseRules()) -> DataFrame:
    """The ``rules.best`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    ``a`` is the phrase's count, ``l`` and ``r`` are those of its parts and ``n``
    is the number of the language's words.  ``score`` is ``1000 * a * n / (l * r)``,
    rounded down, at the cut where it is lowest.  Ties go to the more frequent
    phrase, then to the one that sorts first.
    """
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "phrases")
    share = spark.sparkContext.broadcast

    def stored(rows: DataFrame, name: str) -> DataFrame:
        with small_batches(spark):
            rows.write.parquet(f"{run}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{run}/{name}")

    language = F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN))
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    texts = docs.select(language.alias("lang"), F.xxhash64(language).alias("seed"), content.alias("text"))
    counts = texts.mapInArrow(_count_words, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("a"))
    counts = stored(counts, "words")
    words = counts.where(F.col("a") >= rules.min_count)
    totals = stored(counts.groupBy("lang").agg(F.sum("a").alias("n"), F.max("a").alias("top")), "languages")

    most = words.agg(F.max("a")).first()[0] or 0
    limits = [rules.min_count * rules.widening]
    while limits[-1] < most:
        limits.append(limits[-1] * rules.widening)
    band_of = reduce(lambda total, limit: total + (F.col("a") > limit).cast("int"), limits, F.lit(1))
    bands = share(_slot_table(words, band_of, rules.table_bits))
    known = np.zeros(1 << rules.table_bits, dtype=np.uint8)
    paths, unsettled = [], texts
    for band, limit in enumerate(limits, 1):
        pairs = unsettled.mapInArrow(_pair_counter(bands, band, rules.table_bits), "gram long, n long")
        pairs = pairs.groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= rules.min_count)
        with small_batches(spark):
            known = np.maximum(known, _slot_table(pairs, F.lit(1), rules.table_bits))
        grown = stored(_grown(unsettled, bands, share(known), band, rules), f"grown-{band}")
        paths.append(f"{run}/grown-{band}")
        scored = stored(_scored(spark.read.schema(grown.schema).parquet(*paths), words, totals, rules), f"scored-{band}")
        # All that isn't grown yet has a word beyond the limit at one end.
        bound = F.floor(_wide(1000 * F.col("n")) / (limit + 1))
        above = scored.where(F.col("score") > bound).groupBy("lang").agg(F.count(F.lit(1)).alias("above"))
        unready = (F.col("top") > limit) & (F.coalesce("above", F.lit(0)) < rules.best)
        pending = stored(totals.join(above, "lang", "left").where(unready).select("lang"), f"unsettled-{band}")
        if not pending.take(1):
            break
        unsettled = texts.join(pending, "lang", "left_semi")

    # Phrases level with the last place are all spelled out, since their letters decide.
    by_score = [F.desc("score"), F.desc("a")]
    last = _leading(scored, by_score, rules.best).groupBy("lang").agg(F.min(F.struct("score", "a")).alias("last"))
    finalists = stored(scored.join(last, "lang").where(F.struct("score", "a") >= F.col("last")).drop("last"), "finalists")
    wanted = share(_slot_table(finalists, F.lit(1), rules.table_bits))
    spelled = texts.mapInArrow(_speller(wanted, rules), "gram long, phrase string")
    spelled = stored(spelled.groupBy("gram").agg(F.min("phrase").alias("phrase")), "spelled")
    ranked = _leading(finalists.join(spelled, "gram"), [*by_score, F.asc("phrase")], rules.best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
