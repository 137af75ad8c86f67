"""Spelling variants, phrases and toxicity against plain versions; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from snowcart.llm.collocations import PhraseRules, best_phrases
from snowcart.llm.spelling import SpellingRules, frequent_words, odd_letters, spelling_forms
from snowcart.llm.toxicity import ToxicityRules, fit_toxicity, score_toxicity

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def _one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if a == b or len(long) - len(short) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[at + (len(short) == len(long)) :] == long[at + 1 :]


def _plain_forms(texts, rules):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    counts = {w: n for w, n in counts.items() if len(w) >= rules.min_length and n >= rules.min_count}
    near = {w: [x for x in counts if _one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: x for w, x in best.items() if counts[x] >= rules.times_as_frequent * counts[w]}
    out = []
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, counts[w], len(near[w]), counts[form[w]] if w in form else None))
    return sorted(out)


@pytest.mark.parametrize("alphabet", ["ab", "abcdeé", "aaaab"])
def test_spelling_forms_match_comparing_all_pairs(spark, alphabet):
    rng = random.Random(3)
    words = ["".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(250)]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(250)], k=400)) for _ in range(6)]
    texts += [None, "", "ABAB-abab÷abab", "x" * 3000, texts[0]]
    rules = SpellingRules(min_length=4, min_count=2, times_as_frequent=2)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert sorted(map(tuple, spelling_forms(frequent_words(docs, rules=rules), rules).collect())) == _plain_forms(texts, rules)
    assert spelling_forms(frequent_words(docs.limit(0))).count() == 0


def _plain_phrases(rows, rules):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, rules.max_words + 1):
                found[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if a >= rules.min_count and len(p) > 1}
        inside = {
            p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and a >= counts[p[i:j]]
        }
        places = []
        for p, a in frequent.items():
            if p not in inside:
                cuts = [(1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                places.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(places)[: rules.best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("best, widening", [(30, 2), (2000, 3), (7, 50)])
def test_phrases_match_counting_them_all(spark, best, widening):
    rng = random.Random(best)
    words = ["the", "of", "É", "q1", "Zig", "zag", *"abcdefghijkl"]
    weights = [200 / (i + 1) for i in range(len(words))]

    def text(n):
        parts = rng.choices([*words, "zig zag zog", "one two three four five six"], weights=[*weights, 9, 5], k=n)
        return "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for p in parts)

    rows = [(rng.choice(["en", "de", None]), text(60)) for _ in range(50)]
    rows += [("en", None), ("fr", ""), ("en", " .\n"), rows[0], ("es", "a b. a b, a b a b"), ("de", text(5000))]
    rules = PhraseRules(min_count=4, best=best, widening=widening, table_bits=12)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, rank int")
    assert sorted(map(tuple, best_phrases(docs, rules=rules).collect())) == _plain_phrases(rows, rules)


def test_phrases_of_an_empty_table(spark):
    assert best_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def _labelled(spark, prose):
    """Made-up texts: insults mark the toxic ones, which also name one group far more often."""
    rng, rows = random.Random(5), []
    for i in range(600):
        toxic = i % 3 == 0
        group = "women" if rng.random() < (0.7 if toxic else 0.1) else rng.choice(["men", "people", "girls"])
        insult = rng.choice(["idiotic", "worthless", "pathetic"]) if toxic else rng.choice(["kind", "busy", "quiet"])
        rows.append((i, f"{prose(25)}. The {group} here are {insult}. {prose(10)}.", int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_group_names_alone_are_not_toxic(spark, prose):
    rows = _labelled(spark, prose)
    learned, held_out = rows.where("doc_id % 5 != 0"), rows.where("doc_id % 5 = 0")
    fair, plain = fit_toxicity(learned, learned), fit_toxicity(rows, learned, rules=ToxicityRules(fairness=0.0))
    scored = score_toxicity(held_out, fair).collect()
    assert all((r.toxicity >= 0.5) == (r.toxic == 1) for r in scored)

    neutral = spark.createDataFrame([("The women here are on time.",), ("The people here are on time.",)], "text string")
    gap = {}
    for name, model in (("fair", fair), ("plain", plain)):
        women, people = (r.toxicity for r in score_toxicity(neutral, model).collect())
        gap[name] = women - people
    assert gap["plain"] > 0.02 and abs(gap["fair"]) < gap["plain"] / 4


def test_toxicity_of_odd_rows(spark, prose):
    rows = _labelled(spark, prose)
    odd = rows.limit(3).withColumn("toxic", F.lit(None).cast("int")).unionByName(rows).unionByName(rows.limit(5))
    odd = odd.unionByName(spark.createDataFrame([(None, None, 1), (9, "", 0)], rows.schema))
    model = fit_toxicity(odd, odd)
    texts = [None, "", " \n", "worthless", "idiotic pathetic " + prose(20_000)]
    scores = [r.toxicity for r in score_toxicity(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()]
    assert scores[0] == scores[1] == scores[2] < 0.5 < min(scores[3:])
    nothing = fit_toxicity(rows, rows.limit(0))
    assert all(r.toxicity < 0.01 for r in score_toxicity(rows.limit(4), nothing).collect())
    assert score_toxicity(rows.limit(0), model).count() == 0


def test_whole_texts_are_passed_on_in_small_batches(spark):
    def sizes(frames):
        for frame in frames:
            yield frame.assign(word="batches", n=len(frame))[["word", "n"]].head(1)

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    words = spark.range(3000, numPartitions=1).mapInPandas(sizes, "word string, n long")
    assert {r["n"] for r in spelling_forms(words).collect()} == {1000}
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_phrases_are_counted_and_spelled_in_small_batches(spark):
    def texts(frames):
        for frame in frames:
            yield frame.assign(text=f"size{len(frame)} rows", lang="en")[["text", "lang"]]

    docs = spark.range(3000, numPartitions=1).mapInPandas(texts, "text string, lang string")
    assert [(r["phrase"], r["a"]) for r in best_phrases(docs).collect()] == [("size1000 rows", 3000)]


def test_one_edit_changes_at_most_two_odd_letters():
    word = "élaborate"
    edited = {word[:i] + new + word[i + cut :] for i in range(len(word)) for new in ("", "e", "z", "ÿ") for cut in (0, 1)}
    assert max((odd_letters(word) ^ odd_letters(x)).bit_count() for x in edited) == 2
    assert (odd_letters(word) ^ odd_letters("elaborating")).bit_count() > 2
    assert 0 <= odd_letters("".join(map(chr, range(0xC0, 0x100)))) < 1 << 63
