"""A bounded, repeatable sample of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that models are fitted on; the sample is held by the driver.
MAX_LABELLED = 50_000


def _usable(labels: DataFrame) -> DataFrame:
    """Rows (doc_id, good) of the labels that have an id and any label."""
    good = (F.coalesce("quality", F.lit(1)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return labels.where("doc_id IS NOT NULL AND (quality IS NOT NULL OR toxic IS NOT NULL)").select(F.col("doc_id").cast("long").alias("doc_id"), good.alias("good"))


def good_ids(labels: DataFrame) -> DataFrame:
    """The doc_id of every document that is labelled good and never bad, once."""
    return _usable(labels).groupBy("doc_id").agg(F.bool_and("good").alias("good")).where("good").select("doc_id")


def labelled_sample(labels: DataFrame, limit: int = MAX_LABELLED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted ids of good documents to learn from, good ones held out, and bad ones.

    Good means quality 1 and not toxic; bad means quality 0 or toxic.  The
    ``limit`` rows with the smallest id hash are used, and the hash also picks
    the held-out half, so reruns agree.  Rows without an id or any label are
    no use and are passed over.
    """
    rows = (
        _usable(labels)
        .select("doc_id", F.xxhash64("doc_id").alias("h"), "good")
        .orderBy("h", "doc_id", "good")
        .limit(limit)
        .collect()
    )
    good = {r.doc_id: r.h for r in rows if r.good}
    bad = {r.doc_id for r in rows if not r.good}
    learn = [i for i, h in good.items() if h % 2 == 0 and i not in bad]
    held = [i for i, h in good.items() if h % 2 and i not in bad]
    return tuple(np.array(sorted(x), dtype=np.int64) for x in (learn, held, bad))


def member(ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which ``values`` occur in the sorted array ``ids``."""
    if not len(ids):
        return np.zeros(len(values), dtype=bool)
    return ids[np.minimum(np.searchsorted(ids, values), len(ids) - 1)] == values
