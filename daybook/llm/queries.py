"""Corpus operators applied to the tables under a root folder.

Each function takes ``(spark, root)``; ``root`` holds documents.parquet,
benchmark.parquet, labels.parquet and pages.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import decontamination, domain_scores, main_text, mixing, near_duplicates, packing, quality, secrets, source_terms, token_files
from daybook.llm.labelled import good_ids
from daybook.llm.storage import saved
from daybook.session import run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark."""
    return decontamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def domain_similarity(spark: SparkSession, root: str) -> DataFrame:
    """How much each document reads like those labelled good: doc_id, n_tokens and score."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return domain_scores.domain_scores(docs, good_ids(_table(spark, root, "labels")))


def token_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token ids and report each from the files."""
    return written_tokens(_table(spark, root, "documents"))


def written_tokens(docs: DataFrame, remembered: int = token_files.MAX_REMEMBERED) -> DataFrame:
    path = run_folder(docs.sparkSession, "tokens")
    token_files.write_token_chunks(docs, path, tokenizer_path(), remembered=remembered)
    return token_files.read_token_documents(docs.sparkSession.read.schema(token_files.CHUNK).parquet(path))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the target mix takes from each document."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "source")
    used, targets = mixing.with_uses(docs, F.array("source"))
    size = mixing.n_words(F.col("text"))
    goals = targets.select(F.col("source").alias("name"), F.col("size").alias("source_size"), "target")
    aimed = used.join(goals, F.col("source").eqNullSafe(F.col("name")))
    return aimed.select("doc_id", size.alias("size"), "source_size", "target", (size * F.col("uses")).alias("taken"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Article text of each page."""
    pages = _table(spark, root, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Figures and verdict of the quality rules for each document."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, _table(spark, root, "labels"))
    judged = docs.select("doc_id", model.profile(F.col("text")).alias("p"))
    return judged.select("doc_id", "p.*", model.keeps(F.col("p")).alias("kept"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document, by kind and place."""
    found = secrets.find_secrets(_table(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    kinds = [count(k).alias(f"n_{p[0]}") for k, p in enumerate(secrets.PATTERNS)]
    every = F.array_sort(F.concat("known", "random"))
    return found.select("doc_id", *kinds, F.sha2(secrets.span_text(F.col("known")), 256).alias("base_sha256"), secrets.span_text(every).alias("spans"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in the training sequences, with a checksum of its token ids."""
    packed = packing.pack_documents(_table(spark, root, "documents"), tokenizer_path())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart, and by which terms."""
    return source_terms.source_divergence(_table(spark, root, "documents"))
