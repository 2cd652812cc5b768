"""Quality rules: hashed n-gram likelihood ratio of good text against the corpus.

Two multinomials over hashed n-grams are estimated, one from documents labelled
good and one from the whole corpus.  A document has two scores, each the sum of
log ratios divided by a power of the number of words: one of the characters
that open its words, which also judges words never seen before, and one of its
whole words and word pairs.  A document that is below the threshold of either,
fitted on held-out labels, is rejected, as are documents that fail fixed rules
on length and repetition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.labelled import MAX_LABELLED, labelled_sample, member
from daybook.llm.storage import saved
from daybook.llm.words import BASE, mixed, word_bounds, word_hashes
from daybook.session import bounded_batches

#: Hash buckets of openings, and of whole words and of word pairs; the model is one number for each.
BUCKET_BITS, WORD_BITS = 16, 18
OPENINGS = 1 << BUCKET_BITS
BUCKETS = OPENINGS + (2 << WORD_BITS)
#: Bytes at the start of a word that make its opening n-gram; word stems tell more than whole rare words.
OPENING = 4
#: Pseudo-counts that draw the ratio of a rare bucket towards zero; most whole words are rare.
SMOOTHING, WORD_SMOOTHING = 0.3, 3.0
#: N-grams that a task holds before it adds them up.
HELD = 1 << 19
#: A score is the summed log ratio over words ** LENGTH_POWER.
LENGTH_POWER = 0.5
REPEAT_WINDOW = 8
#: Least share of good held-out documents that the threshold keeps.
LEAST_KEPT = 0.98

_SYMBOLS = b"#*$%&|<>"
#: White space and UTF-8 continuation bytes: what is left after deleting them is one byte per character of a word.
_NOT_WORD_CHARS = b"\x20\x09\x0a\x0b\x0c\x0d" + bytes(range(0x80, 0xC0))

FIGURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"
PROFILE = f"{FIGURES}, score double"
_BOTH_SCORES = f"{FIGURES}, opening_score double, word_score double"


def ngram_buckets(a: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Bucket of each word's opening, where a shorter word is its own, then of each word and of each pair; ``words`` are their hashes."""
    opening = np.zeros(len(starts), np.uint64)
    for k in range(OPENING):
        at = np.minimum(starts + k, ends - 1)
        opening = (opening << np.uint64(8)) | np.where(starts + k < ends, a[at], 0).astype(np.uint64)
    bucket = lambda x, bits, first: (mixed(x) >> np.uint64(64 - bits)).astype(np.int64) + first
    pairs = words[1:] * BASE + words[:-1]
    return np.concatenate([bucket(opening + np.uint64(1), BUCKET_BITS, 0), bucket(words, WORD_BITS, OPENINGS), bucket(pairs, WORD_BITS, OPENINGS + (1 << WORD_BITS))])


def repeated_words(text: bytes, h: np.ndarray, size: int = REPEAT_WINDOW) -> int:
    """Words inside a ``size``-word window whose words occur again elsewhere in the text."""
    n = len(h) - size + 1
    if n < 2:
        return 0
    keys = np.zeros(n, np.uint64)
    for k in range(size):
        keys = keys * np.uint64(0x100000001B3) + h[k : k + n]
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    words, seen = text.split(), {}
    for i in np.flatnonzero(twice).tolist():  # equal hashes are only candidates
        w = tuple(words[i : i + size])
        seen[w] = seen.get(w, 0) + 1
    covered = np.zeros(len(h) + 1, np.int64)
    for i in np.flatnonzero(twice).tolist():
        if seen[tuple(words[i : i + size])] > 1:
            covered[i] += 1
            covered[i + size] -= 1
    return int((np.cumsum(covered) > 0).sum())


def profile_text(text: bytes | None, ratios: np.ndarray) -> tuple:
    """The figures of one text, its opening score and its word score."""
    text = text or b""
    bounds = word_bounds(text)
    n = len(bounds[1])
    lines = [x for x in text.split(b"\n") if x.strip()]
    words = word_hashes(*bounds)
    repeated = repeated_words(text, words)
    found = ratios[ngram_buckets(*bounds, words)]
    return (
        n,
        len(text.translate(None, _NOT_WORD_CHARS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        n < 20 or 100 * repeated > 30 * n,
        float(found[:n].sum() / max(n, 1) ** LENGTH_POWER),
        float(found[n:].sum() / max(n, 1) ** LENGTH_POWER),
    )


@dataclass
class QualityModel:
    """Log ratio per bucket, shared with the executors, and the least score of a document that is kept.

    The score is the opening score or, if that is less, the word score moved by
    ``shift``, so that one threshold serves both.
    """

    ratios: Broadcast
    threshold: float
    shift: float = math.inf

    def both_scores(self, text: Column) -> Column:
        """Struct of the figures, opening_score and word_score."""
        shared = self.ratios

        @F.pandas_udf(_BOTH_SCORES)
        def profiled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            names = [x.split()[0] for x in _BOTH_SCORES.split(", ")]
            for texts in batches:
                yield pd.DataFrame([profile_text(t, shared.value) for t in texts], columns=names)

        return profiled(text.cast("binary"))

    def profile(self, text: Column) -> Column:
        """Struct of :data:`PROFILE` for a text column; null reads as empty."""
        shared, shift = self.ratios, self.shift

        @F.pandas_udf(PROFILE)
        def profiled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            names = [x.split()[0] for x in PROFILE.split(", ")]
            for texts in batches:
                rows = [profile_text(t, shared.value) for t in texts]
                yield pd.DataFrame([(*r[:-2], min(r[-2], r[-1] + shift)) for r in rows], columns=names)

        return profiled(text.cast("binary"))

    def keeps(self, profile: Column) -> Column:
        return ~profile["base_failed"] & (profile["score"] >= self.threshold)


def _counts(docs: DataFrame, learn: np.ndarray) -> DataFrame:
    """Occurrences of each bucket in the corpus and in the documents ``learn``."""
    ids = docs.sparkSession.sparkContext.broadcast(learn)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = np.zeros((2, BUCKETS), np.int64), ([], [])

        def add() -> None:
            for k in (0, 1):
                if held[k]:
                    total[k] += np.bincount(np.concatenate(held[k]), minlength=BUCKETS)
                held[k].clear()

        n = 0
        for batch in batches:
            good = member(ids.value, batch.column(0).to_numpy(zero_copy_only=False))
            for text, is_good in zip(batch.column(1), good, strict=True):
                bounds = word_bounds(text.as_py())
                got = ngram_buckets(*bounds, word_hashes(*bounds))
                held[0].append(got)
                if is_good:
                    held[1].append(got)
                n += len(got)
                if n >= HELD:
                    add()
                    n = 0
        add()
        at = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[0][at]), pa.array(total[1][at])], ["bucket", "n_all", "n_good"])

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(count, "bucket long, n_all long, n_good long").groupBy("bucket").agg(F.sum("n_all").alias("n_all"), F.sum("n_good").alias("n_good"))


def best_threshold(good: np.ndarray, bad: np.ndarray, least: float = LEAST_KEPT) -> float:
    """The cut that rejects most bad documents for the good ones it loses, which are at most 1 - ``least``.

    Ties go to the lowest cut; without documents of both kinds nothing is cut.
    """
    if not len(good) or not len(bad):
        return -math.inf
    cuts = np.unique(np.concatenate([good, bad]))
    cuts = np.concatenate([[cuts[0]], (cuts[1:] + cuts[:-1]) / 2])
    kept = 1 - np.searchsorted(np.sort(good), cuts) / len(good)
    rejected = np.searchsorted(np.sort(bad), cuts) / len(bad)
    return float(cuts[np.argmax(np.where(kept >= least, kept + rejected, 0))])


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit ratios on all of ``docs`` and the threshold on held-out ``labels``.

    ``docs`` has doc_id and text, ``labels`` doc_id, quality and toxic.  At
    most ``max_labelled`` labelled documents are used.  An empty corpus or one
    without good labels gives ratios of zero, and then only the fixed rules
    reject documents.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    learn, held, bad = labelled_sample(labels, max_labelled)
    total = np.zeros((2, BUCKETS))
    table = _counts(docs, learn).toArrow()  # at most BUCKETS rows
    total[:, table["bucket"].to_numpy()] = table["n_all"].to_numpy(), table["n_good"].to_numpy()
    ratios = np.zeros(BUCKETS, np.float32)
    for part, smoothing in ((slice(0, OPENINGS), SMOOTHING), (slice(OPENINGS, BUCKETS), WORD_SMOOTHING)):
        every, good = total[:, part]
        ratios[part] = np.log((good + smoothing) / (every * (good.sum() / max(every.sum(), 1)) + smoothing))
    model = QualityModel(spark.sparkContext.broadcast(ratios), -math.inf)
    if len(held) and len(bad) and total[1].any():
        sample = spark.createDataFrame(pd.DataFrame({"doc_id": np.concatenate([held, bad]), "good": [True] * len(held) + [False] * len(bad)}))
        scores = model.both_scores(F.col("text")).alias("p")
        texts = saved(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "labelled")  # else every document is scored before the join
        rows = texts.select("good", scores).where("NOT p.base_failed").select("good", "p.opening_score", "p.word_score").toPandas()
        model.threshold = best_threshold(rows.opening_score[rows.good].to_numpy(), rows.opening_score[~rows.good].to_numpy())
        left = rows[rows.opening_score >= model.threshold]
        if left.good.any() and not left.good.all():
            # what the first threshold loses of the good documents, the second can't lose again
            cut = best_threshold(left.word_score[left.good].to_numpy(), left.word_score[~left.good].to_numpy(), LEAST_KEPT * rows.good.sum() / left.good.sum())
            if cut > left.word_score.min():
                model.shift = model.threshold - cut
    return model
