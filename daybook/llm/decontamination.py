"""Benchmark decontamination by Wu-Manber search for many word patterns.

Every run of ``WINDOW`` consecutive words of a benchmark text is a pattern; a
shorter text is one pattern.  The search looks at the last words of the place
where a pattern could end: a shift table tells how far it may jump when those
words end no pattern, otherwise the patterns with the same ending are compared
word by word.  Words are the letters, so a jump skips whole words.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.session import bounded_batches

#: Consecutive words that make a pattern.
WINDOW = 10
#: Words of the block that the shift table is keyed by.
BLOCK = 2
#: Benchmark text that one pass searches for; more text is searched in further passes.
PASS_BYTES = 8 << 20

HITS = "n_words long, hit_at array<int>, items array<string>"

_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


def benchmark_words(text: bytes | None) -> list[bytes]:
    """Words of a text: runs of ASCII letters and digits, lower-cased, and of all non-ASCII characters."""
    return (text or b"").translate(_WORD_BYTES).split()


class WordPatterns:
    """Shift and suffix tables for the patterns of some texts, all of one length or all of them whole texts.

    A pattern is known by the place of its first word among the words of all
    texts, which are kept once.  The tables take about 15 times the texts' bytes,
    and twice that while they are built.
    """

    def __init__(self, texts: list[tuple[str | None, list[bytes]]]):
        known: dict[bytes, bytes] = {}
        self.words: list[bytes] = []
        self.items: list[str | None] = []
        self.starts: list[int] = []
        for item, words in texts:
            self.items.append(item)
            self.starts.append(len(self.words))
            self.words.extend(known.setdefault(w, w) for w in words)
        self.shortest = min([WINDOW, *(len(words) for _, words in texts)])
        self.block = min(BLOCK, self.shortest)
        self.jump = self.shortest - self.block + 1
        #: For each block how far the search may jump or, if the first ``shortest`` words of patterns end with it, their places.
        self.table: dict[tuple[bytes, ...], int | list[int]] = {}
        #: Items of the texts that repeat the pattern of a place.
        self.repeated: dict[int, set[str | None]] = {}
        seen: dict[int, int] = {}
        for (item, words), begin in zip(texts, self.starts, strict=True):
            for start in range(max(len(words) - WINDOW, 0) + 1):
                place, pattern = begin + start, words[start : start + WINDOW]
                first = seen.setdefault(hash(tuple(pattern)), place)
                if first != place and self._pattern(first) == pattern:
                    self.repeated.setdefault(first, set()).add(item)
                    continue
                last = tuple(pattern[self.shortest - self.block : self.shortest])
                if isinstance(places := self.table.get(last), list):
                    places.append(place)
                else:
                    self.table[last] = [place]
                # blocks inside later patterns of a text end one of its earlier patterns or are in its first
                for end in range(self.block, self.shortest) if start == 0 else ():
                    key = tuple(pattern[end - self.block : end])
                    if not isinstance(step := self.table.get(key, self.jump), list):
                        self.table[key] = min(step, self.shortest - end)

    def _text(self, place: int) -> int:
        return bisect_right(self.starts, place) - 1

    def _pattern(self, place: int) -> list[bytes]:
        text = self._text(place) + 1
        return self.words[place : min(place + WINDOW, self.starts[text] if text < len(self.starts) else len(self.words))]

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str | None]]]:
        """Start, length and items of every occurrence in ``words``."""
        at, block, size, jump = self.shortest, self.block, len(words), self.jump
        get, known = self.table.get, self.words
        while at <= size:
            found = get(tuple(words[at - block : at]), jump)
            if found.__class__ is int:
                at += found
                continue
            start = at - self.shortest
            for place in found:
                if known[place] != words[start]:
                    continue
                pattern = self._pattern(place)
                if words[start : start + len(pattern)] == pattern:
                    yield start, len(pattern), {self.items[self._text(place)]} | self.repeated.get(place, set())
            at += 1


def compile_patterns(rows: list[tuple[str | None, bytes | None]]) -> list[WordPatterns]:
    """Tables for the windows of (item id, text) rows; short texts get tables of their own, so that they don't shorten the jumps of the rest."""
    texts = [(item, benchmark_words(text)) for item, text in rows]
    full = [t for t in texts if len(t[1]) >= WINDOW]
    short = [t for t in texts if 0 < len(t[1]) < WINDOW]
    return [WordPatterns(x) for x in (full, short) if x]


def _passes(benchmark: DataFrame, item: str, text: str, most: int) -> Iterator[list[tuple[str | None, bytes | None]]]:
    """Benchmark rows in groups of about ``most`` bytes, read one partition at a time."""
    rows, held = [], 0
    for r in benchmark.select(F.col(item).cast("string"), F.col(text).cast("binary")).toLocalIterator():
        rows.append((r[0], bytes(r[1]) if r[1] is not None else None))
        held += len(r[1] or b"")
        if held >= most:
            yield rows
            rows, held = [], 0
    if rows:
        yield rows


def _search(text: Column, tables: list[WordPatterns], df: DataFrame) -> Column:
    shared = df.sparkSession.sparkContext.broadcast(tables)

    @F.pandas_udf(HITS)
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for t in texts:
                words = benchmark_words(t)
                hit, items = set(), set()
                for table in shared.value:
                    for start, size, found in table.find(words):
                        hit.update(range(start, start + size))
                        items |= found
                out.append((len(words), sorted(hit), sorted(i for i in items if i is not None)))
            yield pd.DataFrame(out, columns=["n_words", "hit_at", "items"])

    return searched(text.cast("binary"))


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", into: str = "hits", pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """``docs`` with a struct ``into``: n_words, positions of hit words, and the items found.

    Null and empty texts have no words and no hits.  Equal texts of several
    items report every item; an item without an id marks words but is not
    listed.  A benchmark larger than ``pass_bytes`` is searched in several
    passes over the documents, each with tables of bounded size.  An empty
    benchmark hits nothing.
    """
    bounded_batches(docs.sparkSession)
    found = None
    for rows in _passes(benchmark, item, "text", pass_bytes):
        if not (tables := compile_patterns(rows)):
            continue
        new = _search(F.col(text), tables, docs)
        if found is None:
            docs, found = docs.withColumn(into, new), True
            continue
        # cut after each pass, so that a task holds the tables of one pass
        docs = docs.checkpoint().withColumn("_more", new)
        both = lambda f: F.array_sort(F.array_union(F.col(into)[f], F.col("_more")[f])).alias(f)
        docs = docs.withColumn(into, F.struct(F.col(into)["n_words"].alias("n_words"), both("hit_at"), both("items"))).drop("_more")
    if found is None:
        docs = docs.withColumn(into, _search(F.col(text), [], docs))
    return docs


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, hit words, items found and their digest."""
    hits = find_benchmark(docs.select("doc_id", "text"), benchmark)
    n_hit = F.size("hits.hit_at").cast("long")
    return hits.select(
        "doc_id",
        F.col("hits.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hits.items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
