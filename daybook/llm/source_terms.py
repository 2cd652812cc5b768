"""How the words of each source differ from those of its language.

Every task counts the terms of its documents in blocks, so that a term is one
row for all documents of a language in a block.  One shuffle by term then
finds the terms in enough documents, and only those are counted by source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.storage import saved
from daybook.operators.ranking import top_per_group

#: Documents of a language that a term must occur in.
MIN_DOCS = 10
#: Terms listed for each source.
TOP_TERMS = 10
#: Text counted together in a block; the last batch of documents may exceed it.
BLOCK_BYTES = 32 << 20
#: Cells (terms times sources) of the tables that two sources are compared in.
CELLS = 1 << 22

#: Lower case for A to Z, and a space for the rest of ASCII, which separates terms.
TERM_BYTES = bytes(b if b >= 0x80 else ord(chr(b).lower() if chr(b).isalpha() else " ") for b in range(256))

#: Counted terms that a task hands on at once.
ROWS = 1 << 16
COUNTS = "lang string, term string, docs long, n long, sources array<string>, times array<long>"


def _starts(key: np.ndarray) -> np.ndarray:
    """Where each value of sorted numbers, from 0, begins."""
    return np.flatnonzero(np.diff(key, prepend=-1))


def _summed(key: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Distinct keys in order, and the sums of their values."""
    order = np.argsort(key)
    key = key[order]
    starts = _starts(key)
    return [key[starts], *[np.add.reduceat(v[order], starts) if len(starts) else v for v in values]]


def _codes(column: pa.DictionaryArray) -> tuple[np.ndarray, int]:
    """Numbers of a column's values and the bits that they take."""
    return column.indices.to_numpy().astype(np.int64), len(column.dictionary).bit_length()


def _batch_counts(docs: pa.RecordBatch) -> pa.Table:
    """Documents and occurrences of each term by language and source."""
    (lang, _), (source, s) = _codes(langs := docs.column(0).dictionary_encode()), _codes(sources := docs.column(1).dictionary_encode())
    _, bounds, data = (text := docs.column(2)).buffers()
    letters = pa.py_buffer(bytes(data or b"").translate(TERM_BYTES))
    split = pc.ascii_split_whitespace(pa.Array.from_buffers(text.type, len(text), [None, bounds, letters], offset=text.offset))
    term, t = _codes(terms := split.flatten().dictionary_encode())
    found = np.sort(np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy()) << t | term)
    first = _starts(found)  # of a term in a document
    doc, term = found[first] >> t, found[first] & (1 << t) - 1
    key, held, n = _summed((lang[doc] << s | source[doc]) << t | term, np.ones(len(doc), np.int64), np.diff(first, append=len(found)))
    numbers = key >> s + t, key >> t & (1 << s) - 1, key & (1 << t) - 1
    coded = [pa.DictionaryArray.from_arrays(pa.array(k, pa.int32()), c.dictionary) for k, c in zip(numbers, (langs, sources, terms))]
    return pa.table([*coded, held, n], ["lang", "source", "term", "docs", "n"])


def _block_counts(batches: list[pa.Table]) -> pa.Table:
    """Add up the counts of several batches, with one row for a term of a language."""
    counted = pa.concat_tables(batches).unify_dictionaries().combine_chunks()
    langs, sources, terms = (counted[c].combine_chunks() for c in ("lang", "source", "term"))
    (lang, _), (source, s), (term, t) = map(_codes, (langs, sources, terms))
    key, held, n = _summed((lang << t | term) << s | source, counted["docs"].to_numpy(), counted["n"].to_numpy())
    rows = _starts(key >> s)
    of, ends = key[rows] >> s, pa.array(np.append(rows, len(key)), pa.int32())
    total = lambda x: np.add.reduceat(x, rows) if len(rows) else x
    by_source = sources.dictionary.take(pa.array(key & (1 << s) - 1)), pa.array(n)
    columns = [langs.dictionary.take(pa.array(of >> t)), terms.dictionary.take(pa.array(of & (1 << t) - 1)), total(held), total(n)]
    counted = pa.table([*columns, *[pa.ListArray.from_arrays(ends, x) for x in by_source]], ["lang", "term", "docs", "n", "sources", "times"])
    return counted.filter(pc.not_equal(counted["term"], ""))  # found where a text begins or ends with a separator


def term_counts(docs: DataFrame) -> DataFrame:
    """Documents (``docs``) and occurrences (``n``) of each term by language, and its ``times`` in each of its ``sources``.

    ``docs`` has lang, source and text; null reads as ''.  Every row is a
    document of its own.  A term has a row for each block of documents that
    holds it, to be added up.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(_batch_counts(batch))
            size += batch.nbytes
            if size >= BLOCK_BYTES:
                yield from _block_counts(held).to_batches(ROWS)
                held, size = [], 0
        if held:
            yield from _block_counts(held).to_batches(ROWS)

    return docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]).mapInArrow(blocks, COUNTS)


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term among ``total`` occurrences of ``terms`` terms, in billionths, plus 1."""
    exact = lambda c: c.cast("decimal(19,0)")
    return 1 + F.call_function("div", exact(n + 2) * F.lit(10**9).cast("decimal(10,0)"), exact(total + 2 * terms))


def divergence(p: Column, q: Column) -> Column:
    """How far two shares are apart: the squared difference over the sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compared(key: tuple, groups: pa.Table, counts: pa.Table) -> pa.Table:
    """Divergences between all sources of a language, summed over some of its terms."""
    sources = {s: k for k, s in enumerate(groups["source"].to_pylist())}
    terms = counts["term"].combine_chunks().dictionary_encode()
    n = np.full((len(sources), len(terms.dictionary)), 2, np.int64)
    n[[sources[s] for s in counts["source"].to_pylist()], terms.indices.to_numpy()] += counts["n"].to_numpy()
    total = (groups["total"].to_numpy() + 2 * groups["terms"].to_numpy())[:, None]
    p = np.ones_like(n)
    for digits in (10**6, 10**3, 1):  # a long division by thousands, since a billion times n may not fit
        p += digits * (1000 * n // total)
        n = 1000 * n % total
    rows = [(k, i, int(((p[k] - p[i]) ** 2 // (p[k] + p[i])).sum())) for k in range(len(p)) for i in range(k)]
    a, b, value = (np.array([r[k] for r in rows], np.int64) for k in range(3))
    names = groups["source"].combine_chunks()
    both = [names.take(pa.array(np.r_[x, y])) for x, y in ((a, b), (b, a))]
    return pa.table([pa.array([key[0].as_py()] * 2 * len(a), pa.string()), *both, pa.array(np.r_[value, value])], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far the sources of each language are from each other, and by which terms.

    ``docs`` has lang, source and text; null reads as '' and every row is a
    document of its own.  A language keeps the terms of at least ``min_docs``
    of its documents.  Returns rows (lang, source, part, item, value, rank):

    * part ``pair``: for each other source of the language, the divergence of
      the two summed over all terms kept -- 0 where there are none;
    * part ``term``: the ``top_terms`` terms that set the source most apart
      from its language, among those more frequent in it.
    """
    term = Window.partitionBy("term", "lang")
    counts = term_counts(docs).withColumn("docs", F.sum("docs").over(term)).withColumn("lang_n", F.sum("n").over(term))
    kept = counts.where(F.col("docs") >= min_docs).select("lang", "term", "lang_n", F.explode(F.arrays_zip("sources", "times")).alias("s"))
    by_source = kept.groupBy("lang", "term", "lang_n", F.col("s.sources").alias("source")).agg(F.sum("s.times").alias("n"))
    by_source = saved(by_source.select("lang", "source", "term", "lang_n", "n"), "source-terms")

    langs = by_source.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = by_source.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    every = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct()
    groups = every.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    groups = saved(groups, "sources")

    shares = by_source.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), share(F.col("n"), F.col("total"), F.col("terms")).alias("p"), share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")
    )
    apart = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", divergence(F.col("p"), F.col("q")).alias("value"))
    order = [F.col("value").desc(), F.col("item")]
    listed = top_per_group(apart, ["lang", "source", "part"], order, top_terms, "rank")

    parts = groups.groupBy("lang").agg(F.ceil(F.max("terms") * F.count("*") / CELLS).alias("parts"))
    dealt = by_source.join(parts, "lang").select(F.col("lang").alias("of"), F.pmod(F.xxhash64("term"), "parts").alias("dealt"), "source", "term", "n")
    in_parts = groups.join(parts, "lang").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).where("parts > 0")
    compared = in_parts.groupBy("lang", "part").cogroup(dealt.groupBy("of", "dealt")).applyInArrow(_compared, "lang string, source string, item string, value long")
    other = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(other, "lang").where("source <> item")
    summed = pairs.join(compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), ["lang", "source", "item"], "left").na.fill(0, ["value"])
    ranked = top_per_group(summed.select("lang", "source", F.lit("pair").alias("part"), "item", "value"), ["lang", "source", "part"], order, 2**31 - 1, "rank")
    return ranked.unionByName(listed).select("lang", "source", "part", "item", "value", F.col("rank").cast("int").alias("rank"))
