"""Passages in which the same words come round again and again.

A run is a stretch of consecutive words with smallest period ``q`` -- words
``q`` apart are identical -- that no neighbouring word extends, and that holds
at least four rounds and six words.  Words are separated by ASCII white space.

Runs are found with a dictionary of basic factors: every stretch of 1, 2, 4,
8, ... words gets a number that equal stretches share, made of the numbers of
its two halves.  For stretches of ``size`` words, the next occurrence of a
stretch starts ``q`` words later all through a run of period ``q``, for the
smallest ``size >= q``; neighbouring stretches with the same distance thus
form a progression that is the run.  Stretches that occur once are dropped
before the next size, so ordinary text costs two or three sorts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Least rounds and words of a run.
ROUNDS, WORDS = 4, 6
#: Words looked at together; a longer document is looked at alone.
BLOCK_WORDS = 1 << 17

FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def find_runs(words: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of the runs in a sequence of word numbers.

    ``documents`` gives the document of each word; no run crosses from one to
    the next.  Runs come in order of their start, then period.
    """
    at = np.arange(len(words))
    key, size, found = (documents.astype(np.int64) << 32) | words, 1, []
    while len(at):
        order = np.argsort(key, kind="stable")
        ranked, key = at[order], key[order]
        same = key[1:] == key[:-1]
        after = ranked[1:] - ranked[:-1]
        near = same & (after <= size) & (2 * after > size)
        if near.any():
            first, period = ranked[:-1][near], after[near]
            order = np.argsort(first)
            first, period = first[order], period[order]
            cuts = np.flatnonzero((np.diff(first) != 1) | (np.diff(period) != 0)) + 1
            starts, ends = np.r_[0, cuts], np.r_[cuts, len(first)] - 1
            period = period[starts]
            found.append((first[starts], first[ends] - first[starts] + period + size, period))
        number = np.full(len(words) + size, -1, np.int64)
        number[ranked] = np.where(np.r_[False, same] | np.r_[same, False], np.r_[0, np.cumsum(~same)], -1) if len(at) > 1 else -1
        at = np.flatnonzero((number[: len(words)] >= 0) & (number[size:] >= 0))
        at = at[documents[at] == documents[np.minimum(at + size, len(words) - 1)]]
        key = number[at] * len(words) + number[at + size]
        size *= 2
    start, length, period = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in range(3))
    long_enough = length >= np.maximum(WORDS, ROUNDS * period)
    start, length, period = start[long_enough], length[long_enough], period[long_enough]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _in_block(texts: list[list[bytes]]) -> list[tuple[list[dict], str]]:
    """Runs and collapsed text of several documents, given as lists of words."""
    numbers: dict[bytes, int] = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in t), np.int64)
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.r_[0, np.cumsum(sizes)]
    start, length, period = find_runs(words, np.repeat(np.arange(len(texts)), sizes))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    of_text = np.searchsorted(start, begins)
    out = []
    for k, text in enumerate(texts):
        a, b = of_text[k], of_text[k + 1]
        if a < b:
            text = [text[i] for i in np.flatnonzero(kept[begins[k] : begins[k + 1]])]
        runs = [{"start": s, "length": n, "period": q} for s, n, q in zip((start[a:b] - begins[k]).tolist(), length[a:b].tolist(), period[a:b].tolist(), strict=True)]
        out.append((runs, b" ".join(text).decode()))
    return out


def repeated_runs(text: Column) -> Column:
    """Struct of the ``runs`` of a text and the text without them.

    ``runs`` are in order of start, then period, starts counted in words from
    0.  ``collapsed`` has the words of the text, separated by single spaces,
    less those that any run contains after its first round.  A null or empty
    text has no runs and collapses to the empty text.
    """

    @F.pandas_udf(FOUND)
    def runs(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, block, size = [], [], 0
            for t in batch:
                block.append(t.encode().split() if t else [])
                size += len(block[-1])
                if size >= BLOCK_WORDS:
                    out += _in_block(block)
                    block, size = [], 0
            yield pd.DataFrame(out + _in_block(block), columns=["runs", "collapsed"])

    return runs(text)


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs of each document in brief.

    ``docs`` has doc_id and text.  Returns doc_id, n_runs, the start, length,
    period and thousandths of rounds of the longest run (of equal ones the
    first, then that of the smallest period; null without runs), and SHA-256
    sums of the list of runs and of the collapsed text.
    """
    found = docs.select("doc_id", repeated_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.less div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
