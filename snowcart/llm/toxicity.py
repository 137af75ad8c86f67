"""Toxicity scores from a classifier that doesn't hold group names against a text.

A logistic model learns which words, and which beginnings of words, mark toxic
texts.  Insults often aim at groups, so a plain model learns that naming the group
is toxic as well.  To prevent that, each labelled sentence that names a group is
repeated with the other names of the same set, and training is charged for every
difference between the scores of a sentence and its repeats.  What the model then
learns from insults, it learns from the insulting words.

The model is fitted on at most ``per_label`` texts with each label, those with
the smallest hash of their key; scores read every text whole.

Defined results: a null or empty text gets the score of a text without any known
word.  Labels that are null or have no text are not learned from, and keys may repeat.
If one of the two labels is missing, every text scores the share of the other.
All columns of the input stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from snowcart.session import new_run_dir

#: Names of groups that can take each other's place in a sentence; the last of each set names no group.
GROUP_NAMES = (
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("muslims", "christians", "jews", "hindus", "atheists", "people"),
    ("muslim", "christian", "jewish", "hindu", "atheist", "religious"),
    ("black", "white", "asian", "african", "european", "local"),
    ("gay", "lesbian", "straight", "transgender", "single"),
    ("immigrants", "refugees", "foreigners", "natives", "people"),
    ("frauen", "männer", "muslime", "christen", "juden", "ausländer", "menschen"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "étrangers", "gens"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "extranjeros", "personas"),
)

_WORDS = re.compile(r"[^\W\d_]+")
_SENTENCES = re.compile(r"(?<=[.!?\n])\s*")
#: Lengths of word beginnings that are features of their own.
_STEMS = range(4, 9)
#: Words whose features a task remembers.
_REMEMBERED = 300_000


@dataclass(frozen=True)
class ToxicityRules:
    """How the classifier is fitted."""

    per_label: int = 5000
    #: Texts that must hold a feature, and how clearly it must tell the labels apart (chi-squared).
    min_texts: int = 4
    min_evidence: float = 12.0
    shrinkage: float = 3e-4
    #: Weight of the charge for scores that change with the group's name.
    fairness: float = 1.0
    group_names: tuple[tuple[str, ...], ...] = GROUP_NAMES


def _marks(word: str) -> list[str]:
    return [word, *[word[:n] + "*" for n in _STEMS if n < len(word)]]


def features(words: Iterable[str]) -> np.ndarray:
    """Hashes of the distinct words, their beginnings, and beginnings that several words share."""
    found = Counter(mark for word in set(words) for mark in _marks(word))
    marks = [*found, *[mark + "+" for mark, n in found.items() if n > 1]]
    return np.array([crc32(mark.encode()) for mark in marks], dtype=np.int64)


def swapped_sentences(text: str, names: tuple[tuple[str, ...], ...]) -> Iterator[tuple[list[str], list[str]]]:
    """The words of each sentence that names a group, with those of the sentence about another one."""
    sets: dict[str, list[tuple[str, ...]]] = {}
    for names_of_set in names:
        for name in names_of_set:
            sets.setdefault(name, []).append(names_of_set)
    for sentence in _SENTENCES.split(text.lower()):
        words = _WORDS.findall(sentence)
        for name in {w for w in words if w in sets}:
            for other in sorted({o for names_of_set in sets[name] for o in names_of_set} - {name}):
                yield words, [other if w == name else w for w in words]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the known features, and the log-odds of a text without any."""

    weights: dict[int, float]
    base: float


class _Rows:
    """Sparse 0/1 rows (with a sign for differences), as the columns and row numbers of their entries."""

    def __init__(self, rows: list[np.ndarray], signs: list[np.ndarray], width: int):
        self.n, self.width = len(rows), width
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.column = np.concatenate([*rows, np.zeros(0, dtype=np.int64)]).astype(np.int64)
        self.sign = np.concatenate([*signs, np.zeros(0)])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column] * self.sign, minlength=self.n)

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.row] * self.sign, minlength=self.width)


def _minimise(texts: _Rows, labels: np.ndarray, swaps: _Rows, rules: ToxicityRules, steps: int = 600) -> np.ndarray:
    """Weights and, last, the base, by accelerated gradient steps on the penalised log-loss."""
    share = labels.mean()
    size = np.bincount(texts.row, minlength=texts.n).max(initial=0) + 1
    swap_size = np.bincount(swaps.row, minlength=swaps.n).max(initial=0)
    rate = 1 / (size / 4 + rules.shrinkage + 2 * rules.fairness * swap_size)
    now = np.append(np.zeros(texts.width), _log_odds(share))
    ahead, momentum = now.copy(), 1.0
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-(texts.times(ahead[:-1]) + ahead[-1])))
        error = (chance - labels) / texts.n
        slope = texts.back(error) + rules.shrinkage * ahead[:-1]
        if swaps.n:
            slope += 2 * rules.fairness * swaps.back(swaps.times(ahead[:-1])) / swaps.n
        following = ahead - rate * np.append(slope, error.sum())
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = following + (momentum - 1) / faster * (following - now)
        now, momentum = following, faster
    return now


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    label: str = "toxic",
    key: str = "doc_id",
    rules: ToxicityRules = ToxicityRules(),
) -> ToxicityModel:
    """Learn from the texts of ``docs`` whose ``key`` has a 1 or a 0 in ``labels``.

    The sample is drawn from the labels alone, so only its own texts are read
    and none are shuffled.  The driver receives their telling features.
    """
    marked = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).distinct()
    order = [F.xxhash64("key"), F.col("key")]
    chosen = [marked.where(F.col("toxic") == value).orderBy(*order).limit(rules.per_label) for value in (0, 1)]
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    sample = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "key").select("toxic", F.xxhash64("key").alias("h"), "text")

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for toxic, h, content in zip(frame["toxic"], frame["h"], frame["text"]):
                rows.append((toxic, h, features(_WORDS.findall(content.lower())), None))
                for words, other in swapped_sentences(content, rules.group_names):
                    before, after = features(words), features(other)
                    rows.append((None, h, np.setdiff1d(after, before), np.setdiff1d(before, after)))
            yield pd.DataFrame(rows, columns=["toxic", "h", "has", "lacks"]).astype({"toxic": "Int32"})

    path = new_run_dir(docs.sparkSession, "toxicity")
    sample.mapInPandas(describe, "toxic int, h long, has array<long>, lacks array<long>").write.parquet(path)
    described = docs.sparkSession.read.schema("toxic int, h long, has array<long>, lacks array<long>").parquet(path)
    n, n_toxic = described.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if n_toxic in (0, n):
        return ToxicityModel({}, _log_odds(n_toxic / max(n, 1)))

    held = described.where("toxic is not null").select("toxic", F.explode("has").alias("mark")).groupBy("mark")
    held = held.agg(F.count("toxic").cast("double").alias("n"), F.sum("toxic").cast("double").alias("n_toxic"))
    expected = F.col("n") * n_toxic / n
    # Chi-squared of the table of two labels, with and without the feature.
    evidence = F.try_divide((F.col("n_toxic") - expected) ** 2 * n, expected * (n - F.col("n")) * (1 - n_toxic / n))
    clear = (F.col("n") >= rules.min_texts) & (evidence >= rules.min_evidence)
    known = np.sort(held.where(clear).select("mark").toArrow()["mark"].to_numpy())

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            columns = {c: [None if x is None else np.flatnonzero(np.isin(known, x)) for x in frame[c]] for c in ("has", "lacks")}
            yield frame.assign(**columns)

    found = described.mapInPandas(place, described.schema).toArrow().to_pandas().sort_values(["toxic", "h"], kind="stable")
    texts, swaps = found[found["toxic"].notna()], found[found["toxic"].isna()]
    rows = _Rows(texts["has"].tolist(), [np.ones(len(r)) for r in texts["has"]], len(known))
    signs = [np.repeat([1.0, -1.0], [len(a), len(b)]) for a, b in zip(swaps["has"], swaps["lacks"])]
    changes = _Rows([np.concatenate(pair) for pair in zip(swaps["has"], swaps["lacks"])], signs, len(known))
    fitted = _minimise(rows, texts["toxic"].to_numpy(dtype=float), changes, rules)
    return ToxicityModel(dict(zip(known.tolist(), fitted[:-1].tolist())), float(fitted[-1]))


def _log_odds(share: float) -> float:
    share = min(max(share, 1e-6), 1 - 1e-6)
    return float(np.log(share / (1 - share)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``into``: how likely each text is toxic, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, base = shared.value.weights, shared.value.base
        remembered: dict[str, list[str]] = {}

        def known_marks(word: str) -> list[str]:
            marks = [m for m in _marks(word) if crc32(m.encode()) in weights or crc32(f"{m}+".encode()) in weights]
            if len(remembered) >= _REMEMBERED:
                remembered.clear()
            remembered[word] = marks
            return marks

        def odds(content: str | None) -> float:
            found: Counter[str] = Counter()
            for word in set(_WORDS.findall((content or "").lower())):
                marks = remembered.get(word)
                marks = known_marks(word) if marks is None else marks
                if marks:
                    found.update(marks)
            once = sum(weights.get(crc32(m.encode()), 0.0) for m in found)
            return base + once + sum(weights.get(crc32(f"{m}+".encode()), 0.0) for m, n in found.items() if n > 1)

        for texts in frames:
            yield pd.Series(1 / (1 + np.exp(-np.array([odds(t) for t in texts], dtype=float))))

    return docs.withColumn(into, score(F.col(text)))
