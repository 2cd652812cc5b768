"""Prepare a training corpus from the documents under a root folder.

The stages, in order, reject poor documents, keep one document of each group
of near-duplicates, remove documents that hold benchmark passages, mix the
sources to their target weights and write the result as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import decontamination, mixing, near_duplicates, quality, queries
from daybook.llm.storage import saved

#: Words whose token ids a worker remembers; it also holds what the other stages left in its memory.
REMEMBERED = 100_000


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.withColumn("_quality", model.profile(F.col("text"))).where(model.keeps(F.col("_quality"))).drop("_quality")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Rows that share an id, or have none, can't be told apart: all stay if one of them does.
    """
    groups = saved(near_duplicates.near_duplicates(docs), "groups")
    kept = groups.where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    hits = decontamination.find_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), into="_hits")
    return hits.where(F.size("_hits.hit_at") == 0).drop("_hits")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix uses them: not at all, once, or repeated."""
    used, _ = mixing.with_uses(docs, F.array("source"), into="_uses")
    return used.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_uses")))).drop("_uses", "_copy")


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the corpus, reported per document."""
    return queries.written_tokens(docs, REMEMBERED)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", clean_of_benchmark),
    ("source mix", mixed),
    ("token files", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
