"""Documents packed into training sequences of a fixed number of tokens.

A document longer than a sequence is cut into whole sequences after a first
piece that takes the rest.  The pieces are packed by their lengths alone: one
table with the number of pieces of each length, which never exceeds the
capacity in rows, is enough to plan every sequence.  Pieces of over a third of
the capacity go at most two to a sequence, the longest first and each with the
longest other that fits; shorter ones then go, longest first, where they leave
the smallest gap.  The plan says which of the pieces of a length, by their
rank, go where, and Spark looks each piece up in it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.storage import saved
from daybook.llm.token_files import END_ID, encoder

CAPACITY = 2048

PIECE = "doc_id long, piece int, start long, length long, ids binary, part int, nth long"


@dataclass
class Plan:
    """Where the pieces of each length go.

    A rule (length, rank, sequence, per_sequence, offset) holds from the
    piece of that rank on, up to the next rule: ``per_sequence`` pieces side
    by side from ``offset`` in each sequence, beginning with ``sequence``.
    """

    capacity: int
    rules: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0
    placed: dict[int, int] = field(default_factory=dict)
    gaps: list[tuple[int, int, int]] = field(default_factory=list)  # gap, first sequence, how many, by gap

    def _place(self, length: int, n: int, sequence: int, per_sequence: int, offset: int) -> None:
        rank = self.placed.get(length, 0)
        self.rules.append((length, rank, sequence, per_sequence, offset))
        self.placed[length] = rank + n

    def _leave(self, gap: int, sequence: int, n: int) -> None:
        if gap and n:
            insort(self.gaps, (gap, sequence, n))

    def open(self, n: int, *lengths: int) -> None:
        """``n`` new sequences that begin with pieces of these lengths."""
        at = 0
        for length in lengths:
            self._place(length, n, self.sequences, 1, at)
            at += length
        self._leave(self.capacity - at, self.sequences, n)
        self.sequences += n

    def fill(self, length: int, n: int) -> None:
        """Put ``n`` pieces where they leave the smallest gap, then into new sequences."""
        while n:
            k = bisect_left(self.gaps, (length,))
            if k == len(self.gaps):
                new = -(-n // (self.capacity // length))
                self._leave(self.capacity, self.sequences, new)
                self.sequences += new
                continue
            gap, first, room = self.gaps.pop(k)
            each = gap // length
            full, rest = min(room, n // each), 0
            if full < room:
                rest = min(n - full * each, each)
            self._place(length, full * each + rest, first, each, self.capacity - gap)
            self._leave(gap - each * length, first, full)
            self._leave(gap - rest * length, first + full, 1 if rest else 0)
            self._leave(gap, first + full + (rest > 0), room - full - (rest > 0))
            n -= full * each + rest


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Plan sequences for ``counts`` pieces of each length."""
    plan, left = Plan(capacity), dict(sorted(counts.items(), reverse=True))
    large = [n for n in left if 3 * n > capacity]
    for a in large:
        for b in large:
            if b <= a and a + b <= capacity and left[a] and left[b]:
                n = left[a] // 2 if a == b else min(left[a], left[b])
                if n:
                    plan.open(n, a, b)
                    left[a] -= n
                    left[b] -= n
        if left[a]:
            plan.open(left[a], a)
            left[a] = 0
    for n, count in left.items():
        if count:
            plan.fill(n, count)
    return plan


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every text, closed by id 0, in pieces of at most ``capacity``.

    ``docs`` has doc_id and text; a null text is empty.  ``nth`` counts the
    pieces of one length within their ``part`` of the input.
    """
    size = 4 * capacity

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(tokenizer).encode, TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids, at = encode(text.as_py()) + END_ID.to_bytes(4, "little"), 0
                end = len(ids) % size or size
                for piece in range(-(-len(ids) // size)):
                    n = (end - at) // 4
                    rows.append((doc, piece, at // 4, n, ids[at:end], part, int(seen[n])))
                    seen[n] += 1
                    at, end = end, end + size
            columns = list(zip(*rows, strict=True)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
    names = ["doc_id", "piece", "start", "length", "ids", "part", "nth"]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pieces, PIECE)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``capacity``.

    ``docs`` has doc_id and text; other columns are left out, and every row is
    a document of its own, also with a null or repeated id.  Returns a row per
    piece: doc_id, piece, start (ids of the document before it), length, ids
    (little-endian unsigned 32-bit integers), sequence_id and offset.
    """
    pieces = saved(token_pieces(docs, tokenizer, capacity), "pieces")
    counts = saved(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    plan = plan_sequences({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)  # at most a row per length
    rules = np.array(sorted(plan.rules) or np.zeros((0, 5)), np.int64)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        n, at = length.to_numpy(), rank.to_numpy()
        rule = np.zeros(len(n), np.int64)
        for size in np.unique(n):
            first, end = np.searchsorted(rules[:, 0], [size, size + 1])
            here = n == size
            rule[here] = first + np.searchsorted(rules[first:end, 1], at[here], side="right") - 1
        _, begins, sequence, each, offset = rules[rule].T
        return pd.DataFrame({"sequence_id": sequence + (at - begins) // each, "offset": offset + (at - begins) % each * n})

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(earlier, ["part", "length"]).withColumn("place", place("length", F.col("nth") + F.col("earlier")))
    return ranked.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")
