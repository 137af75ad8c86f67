"""Repetition rules, line spread, near duplicates and language identification."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from snowcart.llm.graph import connected_components
from snowcart.llm.language import fit_languages, identify_languages
from snowcart.llm.line_spread import SpreadRules, remove_widespread_lines, widespread_lines
from snowcart.llm.near_duplicates import Similarity, near_duplicate_groups, superminhash
from snowcart.llm.repetition import judge_repetition

ODD = [None, "", " \n\t ", "word", "a b\x0bc", "é" * 5000, "one\none\none two", "#$ | <b>"]


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_repetition_counts_match_plain_counting(spark, prose):
    loop = prose(12)
    texts = [*ODD, prose(300), " ".join([loop] * 9), prose(80) + "\n" + loop + "\n" + prose(60) + "\n" + loop, prose(40_000)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, quality string")
    rows = judge_repetition(docs, into="q").orderBy("doc_id").collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(r.q[n] for n in names) for r in rows] == [_counts(t) for t in texts]
    assert [r.q.kept for r in rows[-4:]] == [True, False, True, True]
    assert not any(r.q.kept for r in rows[: len(ODD)])
    assert rows[0].quality == "kept"
    assert judge_repetition(docs.limit(0)).count() == 0


def test_repeated_words_are_caught_by_short_windows(spark, prose):
    stutter = " ".join(" ".join([w] * 5) for w in prose(60).split())
    row = judge_repetition(spark.createDataFrame([(stutter,)], "text string")).first().quality
    assert not row.base_failed and not row.kept


def test_widespread_lines_go_and_copies_stay(spark, prose):
    notice, copy = prose(9), "\n".join(prose(30) for _ in range(4))
    rows = [(i, f"site{i % 12}", prose(60) + "\n" + notice + " \n" + prose(40)) for i in range(24)]
    rows += [(100 + i, f"site{i}", copy) for i in range(12)] + [(200, None, None), (201, "site1", ""), (202, None, notice)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = {r.doc_id: r for r in remove_widespread_lines(docs).collect()}
    assert len(out) == len(rows)
    for i, _, text in rows[:24]:
        assert out[i].text == "\n".join(x for x in text.split("\n") if x.strip() != notice)
        assert out[i].lines.n_removed == 1
    assert all(out[100 + i].text == copy and out[100 + i].lines.is_copy for i in range(12))
    assert out[200].text is None and out[201].text == "" and out[202].text == notice
    assert remove_widespread_lines(docs.limit(0)).count() == 0


def test_a_long_shared_passage_goes_from_every_article(spark, prose):
    passage, article, shared = prose(60), prose(70), "\n".join(prose(40) for _ in range(4))
    rows = [(i, f"site{i % 12}", prose(70) + "\n" + passage) for i in range(24)]
    rows += [(100 + i, f"site{i}", article + "\n" + passage) for i in range(2)]
    # An article on many sites, each with a last line of its own, would lose all that it says.
    rows += [(200 + i, f"site{i}", shared + "\n" + prose(5)) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = {r.doc_id: r for r in remove_widespread_lines(docs).collect()}
    for i, _, text in rows:
        assert out[i].text == (text if i >= 200 else text.split("\n")[0])
        assert out[i].lines.is_copy == (i >= 200)


def test_spread_is_exact_near_the_limit(spark):
    rows = [(f"line {n}", f"site{s}") for n in range(1, 40) for s in range(n) for _ in range(2)]
    found = widespread_lines(spark.createDataFrame(rows, "text string, source string"), "text", "source", SpreadRules(min_sites=20))
    assert found.count() == 20


def _groups(texts, percent):
    sets = []
    for t in texts:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", (t or "").lower()) if x]
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                root[i] = root[j] = min(root[i], root[j])
    return root, [len(s) for s in sets]


def test_near_duplicates_match_comparing_all(spark, prose):
    rng = np.random.default_rng(5)
    texts = [None, "", " ", "one", "ONE", "two words", prose(5000)]
    for _ in range(6):
        words = prose(120).split()
        for _ in range(7):
            texts.append(" ".join(words))
            words[rng.integers(len(words))] = "changed"
    root, sizes = _groups(texts, 85)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    # Small pieces, so that groups are verified over several tasks as well.
    for how in (Similarity(85), Similarity(85, piece_texts=3), Similarity(85, broadcast_texts=0)):
        rows = near_duplicate_groups(docs, how=how).orderBy("doc_id").collect()
        assert [r.component_id for r in rows] == root
        assert [r.n_shingles for r in rows] == sizes
        assert [r.kept for r in rows] == [i == x for i, x in enumerate(root)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicates_with_null_and_repeated_ids(spark, prose):
    text = prose(50)
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (None, prose(50))], "doc_id long, text string")
    found = Counter((r.doc_id, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect())
    assert found == {(None, 7, False): 1, (7, 7, True): 2, (None, None, True): 1}


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(150):
        a = rng.integers(0, 1 << 63, 300).astype(np.uint64)
        b = np.concatenate((a[60:], rng.integers(0, 1 << 63, 60).astype(np.uint64)))
        errors.append((superminhash(a, 128) == superminhash(b, 128)).mean() - 240 / 360)
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < (2 / 3 * 1 / 3 / 128) ** 0.5


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(50)] + [(5, 5), (300, 301), (301, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {i: 0 for i in range(41)} | {200 + i: 100 for i in range(50)} | {100: 100, 300: 300, 301: 300}
    assert found == expected


def test_languages_are_told_apart_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(docs.where(~held), "text", "lang")
    out = identify_languages(docs.where(held), model)
    right, n, low, high = out.agg(
        F.count_if(F.col("language.lang") == F.col("lang")), F.count("lang"), F.min("language.score"), F.max("language.score")
    ).first()
    assert right >= 0.97 * n and 0 <= low <= high <= 1
    odd = spark.createDataFrame([(None,), ("",), ("12 %% 7",), ("the " * 90_000,)], "text string")
    assert [r.language.lang for r in identify_languages(odd, model).collect()] == ["und"] * 3 + ["en"]
    nothing = fit_languages(docs.limit(0), "text", "lang")
    assert identify_languages(odd, nothing).where("language.lang = 'und'").count() == 4
