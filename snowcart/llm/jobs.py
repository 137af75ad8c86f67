"""Corpus jobs over stored tables: each takes (spark, folder) and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding, label) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowcart.llm.collocations import best_phrases
from snowcart.llm.html_text import extract_main_text
from snowcart.llm.language import fit_languages, identify_languages
from snowcart.llm.line_spread import remove_widespread_lines
from snowcart.llm.mixing import Mix, mix_sources, token_count
from snowcart.llm.near_duplicates import Similarity, near_duplicate_groups
from snowcart.llm.repetition import judge_repetition
from snowcart.llm.segmentation import decode_pieces, sample_segmentations
from snowcart.llm.topk import exact_top_k
from snowcart.llm.toxicity import fit_toxicity, score_toxicity
from snowcart.llm.url_templates import Rule, filter_urls
from snowcart.llm.warc import page_payloads, read_archives, write_archives
from snowcart.session import new_run_dir

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
#: The general crawl gives a third of the mix; English half of each domain.
CORPUS_MIX = Mix(weights={("crawl",): 1.0, ("sites",): 2.0, ("crawl", "en"): 3.0, ("sites", "en"): 3.0})


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def corpus_levels() -> dict:
    """How a document's place in the mixing tree is read: one source is the general crawl."""
    return {
        "domain": F.when(F.col("source") == "src0", "crawl").otherwise("sites"),
        "language": F.col("lang"),
        "source": F.col("source"),
    }


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the rules on length and repetition, with their counts."""
    judged = judge_repetition(_table(spark, folder, "documents").select("doc_id", "text"))
    q = F.col("quality")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = ["base_failed", "kept", "dup_line_chars", "dup_window_chars"]
    return judged.select("doc_id", *[q[c].alias(c) for c in counts + verdicts])


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return remove_widespread_lines(docs).select("doc_id", "source", "lines.*", "text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.when(finite, F.transform("embedding", lambda x: F.floor(64 * F.when(finite, x).cast("double"))))
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    least, dims = vectors.where(finite).agg(F.min(F.size("embedding")), F.max(F.size("embedding"))).first()
    if least != dims:
        raise ValueError(f"vectors have {least} to {dims} components; a search needs equal lengths")
    return exact_top_k(vectors, "vec_id", whole, F.col("vec_id") % 20 == 0, dims or 1, k=20)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives and read back, with size and digest of each payload."""
    path = new_run_dir(spark, "archives")
    write_archives(_table(spark, folder, "pages"), path, "page_id", "url", "html")
    found = page_payloads(read_archives(spark, path)).withColumnRenamed("id", "page_id")
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_languages(docs.where(~held_out), "text", "lang")
    found = identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    found = found.withColumn("lang_pred", F.col("language.lang"))
    return found.select("doc_id", "held_out", "lang_pred", "language.score", "language.rejected")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page address by rules, or else by the templates of its host."""
    found = filter_urls(_table(spark, folder, "pages").select("page_id", "url"), "url", URL_RULES)
    fields = [F.col("url_filter")[c].alias(c) for c in ("host", "path", "rule", "verdict", "template", "blocked_share")]
    return found.select("page_id", *fields)


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn to the target weights, once for each epoch that takes them."""
    docs = _table(spark, folder, "documents")
    return mix_sources(docs, corpus_levels(), token_count(F.col("text")), CORPUS_MIX).select("doc_id", "mix.*")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their shingles."""
    return near_duplicate_groups(_table(spark, folder, "documents"), how=Similarity(percent=85))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled tokenizations of every document, and whether each decodes to its text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    sampled = sample_segmentations(docs, "text", "doc_id", tokenizer_file(), k=2)
    pieces = [F.get("samples", F.lit(i))["pieces"] for i in range(2)]
    same = [F.col("text").eqNullSafe(decode_pieces(spark, p, tokenizer_file())) | p.isNull() for p in pieces]
    return sampled.select("doc_id", "samples", (same[0] & same[1]).alias("decodes"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words most keep each other's company."""
    return best_phrases(_table(spark, folder, "documents").select("text", "lang"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model, into="score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
