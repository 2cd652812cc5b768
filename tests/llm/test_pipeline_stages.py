"""Stages of the corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string"


def _text(rng, n=60):
    return " ".join(f"w{rng.randrange(10_000)}" for _ in range(n))


@pytest.fixture()
def tables(spark, scratch):
    """Forty different documents, and the tables of labels and benchmark items beside them."""
    rng = random.Random(4)
    texts = [_text(rng) for _ in range(40)]
    spark.createDataFrame([(i, 1, 0) for i in range(0, 40, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", " ".join(texts[7].split()[20:35]))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, texts


def _stage(spark, name, rows, root):
    docs = spark.createDataFrame(rows, DOCS)
    out = dict(pipeline.STAGES)[name](spark, docs, root)
    assert out.columns == docs.columns
    assert dict(pipeline.STAGES)[name](spark, docs.limit(0), root).count() == 0
    return sorted((r.doc_id is None, r.doc_id) for r in out.collect())


def _ids(*ids):
    return sorted((i is None, i) for i in ids)


def test_short_and_repeating_documents_are_rejected(spark, tables):
    root, texts = tables
    rows = [(i, t, "en", "a") for i, t in enumerate(texts)] + [(40, "too short", "en", "a"), (41, "again and again it says so " * 20, "en", "a"), (42, None, None, None)]
    assert _stage(spark, "quality rules", rows, root) == _ids(*range(40))


def test_one_document_of_each_group_stays(spark, tables):
    root, texts = tables
    near = texts[3].replace(texts[3].split()[-1], "other")
    rows = [(i, t, "en", "a") for i, t in enumerate(texts)] + [(50, texts[0], "en", "b"), (51, near, "en", "b"), (None, _text(random.Random(5)), "en", "b"), (52, None, "en", "b")]
    assert _stage(spark, "near-duplicates", rows, root) == _ids(*range(40), 52, None)


def test_documents_with_benchmark_passages_go(spark, tables):
    root, texts = tables
    rows = [(i, t, "en", "a") for i, t in enumerate(texts)] + [(40, None, "en", "a")]
    assert _stage(spark, "benchmark decontamination", rows, root) == _ids(*(i for i in range(41) if i != 7))


def test_documents_are_repeated_as_the_mix_says(spark, tables):
    root, texts = tables
    rows = [(i, t, "en", "a" if i < 30 else "b") for i, t in enumerate(texts)]  # 2,400 words, of which b is to give 1,600
    got = [i for _, i in _stage(spark, "source mix", rows, root)]
    assert len(got) == pytest.approx(40, abs=2)
    assert sum(i >= 30 for i in got) == pytest.approx(1600 / 60, abs=1)
    assert max(got.count(i) for i in got) <= 3
