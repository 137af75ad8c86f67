"""From raw documents to sampled token sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowcart.llm import jobs
from snowcart.llm.columns import unused_names
from snowcart.llm.line_spread import remove_widespread_lines
from snowcart.llm.mixing import mix_sources, token_count
from snowcart.llm.near_duplicates import near_duplicate_groups
from snowcart.llm.repetition import judge_repetition
from snowcart.llm.segmentation import sample_segmentations
from snowcart.session import new_run_dir

#: Most of the corpus is wanted, and no text twice after duplicates have gone.
FINAL_MIX = replace(jobs.CORPUS_MIX, budget_share=0.8, max_epochs=1)


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that are too short or repeat themselves."""
    return judge_repetition(docs, into="_quality").where("_quality.kept").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that many sites share; ``n_chars`` follows the text."""
    cleaned = remove_widespread_lines(docs, into="_lines")
    changed = F.col("_lines.n_removed") > 0
    n_chars = F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    # Rows may share an id or have none, so the content is part of the key.
    key = F.struct(F.coalesce(F.col("doc_id"), F.lit((1 << 63) - 1)).alias("id"), F.xxhash64(*docs.columns).alias("row"))
    (name,) = unused_names(docs, "row_key")
    keyed = docs.withColumn(name, key)
    kept = near_duplicate_groups(keyed, key=name).where("kept").select(F.col("doc_id").alias(name)).distinct()
    return keyed.join(kept, name, "left_semi").dropDuplicates([name]).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that domains, languages and sources have their target weights."""
    mixed = mix_sources(docs, jobs.corpus_levels(), token_count(F.col("text")), FINAL_MIX, into="_mix")
    return mixed.select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two distinct sampled tokenizations of each document."""
    sampled = sample_segmentations(docs, "text", "doc_id", jobs.tokenizer_file())
    return sampled.select("doc_id", "source", "lang", "samples")


STAGES = [
    ("quality rules", drop_poor_texts),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_to_weights),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    base = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/stage-{k}")
        docs = spark.read.parquet(f"{base}/stage-{k}")
    return docs
