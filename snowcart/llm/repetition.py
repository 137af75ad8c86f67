"""Quality rules on repetition: how much of a text lies in repeated passages.

Each text is measured where it lies, by rolling hashes of word windows of
several lengths: which share of its characters falls inside windows, or lines,
that the text has said before.  Nothing is shuffled.

Defined results: a null or empty text has no words and fails; a text of any
length is measured whole; rows are judged one by one, so repeated rows get the
same verdict and an empty table gives an empty one.  All columns of the input
stay; the signals come in one struct column whose name the caller chooses.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from snowcart.llm import words as W

BASE_WINDOW = 8
_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_chars double, dup_window_chars array<double>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Limits that a text has to keep.

    ``window_limits``: for a number of words, the largest share of characters
    that may lie in windows of that length which occur twice or more.  Longer
    windows have lower limits, since short phrases repeat in honest prose.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    window_limits: tuple[tuple[int, float], ...] = ((3, 0.60), (5, 0.45), (12, 0.35))
    max_dup_line_chars: float = 0.35
    max_symbols_per_word: float = 0.10


def _covered(repeats: np.ndarray, window: int, n_words: int) -> np.ndarray:
    """True for the words that lie in a marked window."""
    depth = np.zeros(n_words + 1, dtype=np.int64)
    at = np.flatnonzero(repeats)
    depth[at] += 1
    depth[at + window] -= 1
    return np.cumsum(depth[:-1]) > 0


def _measure(data: bytes | None, lengths: tuple[int, ...]) -> tuple:
    if not data:
        return 0, 0, 0, 0, 0, 0.0, [0.0] * len(lengths)
    raw, starts, ends = W.spans(data)
    if not len(starts):
        return 0, 0, int(_SYMBOLS[raw].sum()), 0, 0, 0.0, [0.0] * len(lengths)
    points = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))  # code points before each byte
    chars = points[ends] - points[starts]
    total = int(chars.sum())

    windows = W.window_hashes(W.hashes(raw, starts, ends), tuple({*lengths, BASE_WINDOW}))
    inside = {n: _covered(W.repeated(h), n, len(starts)) for n, h in windows.items()}

    breaks = np.flatnonzero(raw == 0x0A)
    begin, end = np.concatenate(([0], breaks + 1)), np.concatenate((breaks, [len(raw)]))
    first_word = np.searchsorted(starts, begin)
    last_word = np.searchsorted(starts, end)
    worded = last_word > first_word
    _, first_seen = np.unique(W.hashes(raw, begin, end)[worded], return_index=True)
    again = np.ones(int(worded.sum()), dtype=bool)
    again[first_seen] = False
    before = np.concatenate(([0], np.cumsum(chars)))
    line_chars = (before[last_word] - before[first_word])[worded]

    return (
        len(starts), total, int(_SYMBOLS[raw].sum()), int(again.sum()), int(inside[BASE_WINDOW].sum()),
        float(line_chars[again].sum() / total), [float(chars[inside[n]].sum() / total) for n in lengths],
    )


def repetition_signals(text: Column, lengths: tuple[int, ...]) -> Column:
    """Struct of counts and covered shares for each text; ``lengths`` are window lengths in words."""

    @pandas_udf(_SCHEMA)
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_measure(t, lengths) for t in texts], columns=[c.split()[0] for c in _SCHEMA.split(", ")])

    # Marked so that Spark doesn't compute it anew for each filter that reads a field.
    return measure.asNondeterministic()(text.cast("binary"))


def judge_repetition(
    docs: DataFrame, text: str = "text", rules: RepetitionRules = RepetitionRules(), into: str = "quality"
) -> DataFrame:
    """``docs`` with a struct column ``into``: the signals, ``base_failed`` and ``kept``."""
    measured = docs.withColumn(into, repetition_signals(F.col(text), tuple(n for n, _ in rules.window_limits)))
    signal = F.col(into)
    failed = (signal["n_words"] < rules.min_words) | (
        100 * signal["n_repeat_words"] > rules.max_repeat_percent * signal["n_words"]
    )
    passed = (signal["dup_line_chars"] <= rules.max_dup_line_chars) & (
        signal["n_symbols"] <= rules.max_symbols_per_word * signal["n_words"]
    )
    for k, (_, limit) in enumerate(rules.window_limits):
        passed &= signal["dup_window_chars"][k] <= limit
    return measured.withColumn(into, signal.withField("base_failed", failed).withField("kept", ~failed & passed))
