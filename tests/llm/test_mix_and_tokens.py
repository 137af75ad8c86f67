"""Mixing to target weights, sampled segmentation and the corpus pipeline."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snowcart.llm.mixing import Mix, branch_budgets, mix_sources
from snowcart.llm.segmentation import Vocabulary, decode_pieces, sample_segmentations, segment_texts


def levels():
    return {"domain": F.col("d"), "language": F.col("l"), "source": F.col("s")}


def test_shortage_goes_to_siblings_first(spark):
    leaves = [("web", "en", "a", 10), ("web", "en", "b", 1000), ("web", "de", "c", 1000), ("books", "en", "d", 1000)]
    frame = spark.createDataFrame(leaves, "domain string, language string, source string, tokens long")
    mix = Mix(budget_share=800 / 3010, max_epochs=1)
    got = {r.source: round(r.budget) for r in branch_budgets(frame, mix).collect()}
    assert got == {"a": 10, "b": 190, "c": 200, "d": 400}
    small = frame.where("source != 'b'")  # now the language runs short, and then the domain
    got = {r.source: round(r.budget) for r in branch_budgets(small, Mix(budget_share=1800 / 2010, max_epochs=1)).collect()}
    assert got == {"a": 10, "c": 890, "d": 900}
    weighted = Mix({("web",): 3.0, ("web", "de"): 0.0}, budget_share=400 / 3010, max_epochs=1)
    got = {r.source: round(r.budget) for r in branch_budgets(frame, weighted).collect()}
    assert got == {"a": 10, "b": 290, "c": 0, "d": 100}


def test_epochs_and_prefix_meet_the_budget(spark):
    rows = [(i, "web", "en", "a" if i < 300 else None, 5 + i % 7) for i in range(3000)]
    docs = spark.createDataFrame(rows, "id long, d string, l string, s string, n long").withColumn("mix", F.lit("old"))
    out = mix_sources(docs, levels(), F.col("n"), Mix(budget_share=0.5, max_epochs=3)).select("id", "n", "mix.*").collect()
    total = sum(r[4] for r in rows)
    supply = sum(r[4] for r in rows if r[3])
    tokens = Counter()
    for r in out:
        tokens[r.source] += r.n
    assert 0 <= tokens["a"] - min(total / 4, 3 * supply) < 12
    assert 0 <= tokens["a"] + tokens[""] - total / 2 < 24
    epochs = Counter((r.id, r.epoch) for r in out)
    assert max(epochs.values()) == 1
    again = mix_sources(docs.repartition(5), levels(), F.col("n"), Mix(budget_share=0.5, max_epochs=3)).select("id", "mix.epoch").collect()
    assert Counter((r.id, r.epoch) for r in again) == epochs
    assert mix_sources(docs.limit(0), levels(), F.col("n")).count() == 0


@pytest.fixture(scope="module")
def vocabulary(model_file):
    with open(model_file, "rb") as f:
        return Vocabulary(f.read())


def test_samples_follow_their_probabilities(vocabulary):
    n = 20_000
    drawn = segment_texts(["then"] * n, np.arange(n), 3, vocabulary).to_pylist()
    drawn = [[(tuple(s["pieces"]), s["log_prob"], s["log_inclusion"]) for s in row] for row in drawn]
    p = {s[0]: math.exp(s[1]) for row in drawn for s in row}
    assert abs(sum(p.values()) - 1) < 1e-3
    assert all(len({s[0] for s in row}) == 3 for row in drawn)
    pairs = Counter((row[0][0], row[1][0]) for row in drawn)
    for (a, b), times in pairs.most_common(3):
        q = p[a] * p[b] / (1 - p[a])
        assert abs(times / n - q) < 5 * (q * (1 - q) / n) ** 0.5
    # Weighting samples by their inverse inclusion probability estimates the total without bias.
    assert abs(np.mean([sum(math.exp(s[1] - s[2]) for s in row) for row in drawn]) - 1) < 0.02


def test_texts_come_back_exactly(spark, model_file, prose):
    texts = [None, "", " ", "  two  spaces ", "a\n\nb\tc\r", "日本 \U0001f600 ▁mark", "x" * 3000, prose(30_000)]
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in enumerate([*texts, "tie", "tie"])], "doc_id long, text string, samples double")
    out = sample_segmentations(docs, "text", "doc_id", model_file, k=3)
    one = out.withColumn("sample", F.explode_outer("samples"))
    back = one.select("doc_id", "text", "sample.pieces", decode_pieces(spark, F.col("sample.pieces"), model_file).alias("back"))
    rows = back.collect()
    assert all(r.back == r.text for r in rows)
    assert len({(r.doc_id, tuple(r.pieces or ())) for r in rows}) == len(rows)
    assert {r.doc_id: len(r.samples or ()) for r in out.select("doc_id", "samples").collect() if r.doc_id > 2}[7] == 3
    first = {r.doc_id: r.samples for r in out.collect()}
    assert first == {r.doc_id: r.samples for r in sample_segmentations(docs.repartition(4), "text", "doc_id", model_file, k=3).collect()}
    assert sample_segmentations(docs.limit(0), "text", "doc_id", model_file).count() == 0


def test_large_batches_are_decoded_in_parts(vocabulary):
    texts = ["a b " * 500] * 1000
    pieces = segment_texts(texts, np.arange(len(texts)), 1, vocabulary).values.field("pieces")
    usual = pa.default_memory_pool()
    pool = pa.proxy_memory_pool(usual)
    pa.set_memory_pool(pool)
    try:
        assert vocabulary.decode(pieces).to_pylist() == texts
    finally:
        pa.set_memory_pool(usual)
    assert pool.max_memory() < 4 * sum(map(len, texts))


def test_stages_take_odd_documents(spark, prose):
    text = prose(90)
    rows = [(1, text, "en", "src0", 9), (2, text, "en", "src1", 9), (2, text, "en", "src1", 9), (None, text + " end", None, None, None)]
    rows += [(10 + i, prose(60 + i), "en", f"src{i}", 400) for i in range(20)] + [(40, None, "en", "src1", 0), (41, "", None, "src1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for frame in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, frame, "")
            assert out.columns == docs.columns, name
    kept = corpus_pipeline.drop_near_copies(spark, corpus_pipeline.drop_poor_texts(spark, docs, ""), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, *range(10, 30)]


def test_pipeline_ends_in_tokens(spark, sf001):
    out = corpus_pipeline.run(spark, sf001)
    n, some = out.agg(F.count(F.lit(1)), F.min(F.size("samples"))).first()
    assert n > 500 and some >= 1
