"""Inputs that once lost rows, text or columns; all texts are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snowcart.llm import jobs
from snowcart.llm.html_text import main_text
from snowcart.llm.line_spread import SpreadRules, remove_widespread_lines
from snowcart.llm.mixing import Mix, branch_budgets, mix_sources
from snowcart.llm.url_templates import filter_urls

PARAGRAPH = "The garden is open to all who want to see the old trees and the pond behind the house in spring."


@pytest.mark.parametrize("name", ["page no-sidebar", "layout-with-sidebar", "post comments-open", "page"])
@pytest.mark.parametrize("anchor", ['<a id="top"/>', "<a name=top>", ""])
def test_anchors_and_layout_names_keep_the_article(name, anchor):
    page = f'<div class="{name}">{anchor}<p>{PARAGRAPH}</p></div><div class="site-footer sidebar"><p>{PARAGRAPH}</p></div>'
    assert main_text(page) == PARAGRAPH


def test_one_longer_vector_that_takes_no_part(spark, tmp_path):
    rows = [(i, [float(i % 7), 1.0]) for i in range(40)]
    table = spark.createDataFrame([*rows, (99, [1.0, None, 2.0]), (100, None)], "vec_id long, embedding array<float>")
    table.write.parquet(f"{tmp_path}/with-null/embeddings.parquet")
    assert jobs.nearest_vectors(spark, f"{tmp_path}/with-null").count() == 2 * 20
    table.unionByName(table.limit(1).withColumn("embedding", F.array(F.lit(1.0).cast("float")))).write.parquet(
        f"{tmp_path}/uneven/embeddings.parquet"
    )
    with pytest.raises(ValueError):
        jobs.nearest_vectors(spark, f"{tmp_path}/uneven")


def test_a_branch_without_weight_leaves_its_budget_to_siblings(spark):
    leaves = [("a", "x", "s1", 400), ("a", "y", "s2", 400), ("b", "x", "s3", 800)]
    frame = spark.createDataFrame(leaves, "domain string, language string, source string, tokens long")
    mix = Mix(weights={("a", "y"): 0.0}, budget_share=0.5, max_epochs=1)
    budgets = {r.source: r.budget for r in branch_budgets(frame, mix).collect()}
    assert budgets["s2"] == 0 and sum(budgets.values()) == pytest.approx(800)


def test_columns_with_helper_names_come_through(spark, prose):
    names = ["_key", "text_key", "widespread", "copied", "_url", "address", "by_template", "_plan", "plan", "leaf", "epoch", "LINE"]
    rows = [(i, f"s{i % 12}", f"{prose(30)}\nshared notice here\n{prose(5)}", f"http://h.org/{i}") for i in range(24)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, url string")
    docs = docs.withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names})
    levels = {"domain": F.lit("d"), "language": F.lit("l"), "source": F.col("source")}
    found = [
        remove_widespread_lines(docs, into="report"),
        filter_urls(docs, "url", []),
        mix_sources(docs, levels, F.length("text").cast("long"), Mix(weights={}, budget_share=1.0, max_epochs=1)),
    ]
    for frame in found:
        kept = frame.select("doc_id", *names).collect()
        assert len(kept) == len(rows)
        assert all(r[n] == f"{n}{r.doc_id}" for r in kept for n in names)


def test_lines_go_the_same_way_with_and_without_sending_them_to_tasks(spark, prose):
    notices, article = [prose(6) for _ in range(5)], "\n".join(prose(20) for _ in range(5))
    rows = [(i, f"s{i % 15}", "\n".join([prose(20), notices[i % 5], prose(9), "", notices[0]])) for i in range(60)]
    rows += [(100 + i, f"s{i}", article) for i in range(12)] + [(200, None, None), (201, "s1", ""), (202, "s2", notices[0])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sent, joined = (remove_widespread_lines(docs, rules=SpreadRules(most_shared=n)).orderBy("doc_id").collect() for n in (10**6, 0))
    assert sent == joined
    for row, (_, _, text) in zip(sent[:60], rows):
        assert row.text == "\n".join(x for x in text.split("\n") if x != notices[0])
    assert all(r.text == article for r in sent[60:72])
