"""Secrets in texts: known forms, and strings that look random.

Known forms are found by pattern.  Other long strings go through a battery of
randomness tests over the alphabet of their encoding: even use of the alphabet
(chi-squared), number of runs of characters of one kind, and correlation of
neighbours.  Each test asks how unlikely its value is for an ordinary string of
the same length -- a path, or a name made of several words -- so short strings,
which prove little, need a better result; the false discoveries among all
candidates are then held to a fixed rate.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.storage import saved

#: Kind, pattern, and the group whose length counts with its least length.  A
#: short assignment still uses up its text; runs of a key's or a number's
#: characters can't hold a longer one, so their pattern asks for the length.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: What a text must hold for a pattern to find anything; saves looking closer.
HINTS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""",
    "access": r"AKIA[A-Z0-9]{14}",
    "hex": r"[0-9a-f]{16}",
}
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Expected share of ordinary strings among those reported as random.
FALSE_DISCOVERIES = 0.01

#: Encodings in order of preference: pattern of the whole string, symbols in order of their value, and how many in a row are of one kind.
ENCODINGS = (
    (r"[0-9]+", "0123456789", 5),
    (r"[0-9a-f]+", "0123456789abcdef", 8),
    (r"[0-9A-F]+", "0123456789ABCDEF", 8),
    (r"[A-Z2-7]+=*", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 16),
    (r".+", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_", 26),
)
#: Mean of each figure over ordinary strings, and its spread at length 1: measured on 8,000 strings of source code and 16,000 names and paths made of words.
EXCESS, RUN_ENDS, CORRELATION = (2.2, 4.5), (0.27, 0.34), (0.16, 0.7)
#: Weight of the correlation, which says least.
CORRELATION_WEIGHT = 0.3

SPAN = "array<struct<start:int,kind:int,end:int,text:string>>"


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """Spans of all matches, from the lengths of the matches and of what lies between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pieces = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("match"))
    start = lambda acc, p: (acc["at"] + F.char_length(p["gap"])).cast("int")
    end = lambda acc, p: (start(acc, p) + F.char_length(p["match"])).cast("int")
    span = lambda acc, p: F.struct(start(acc, p).alias("start"), F.lit(kind).alias("kind"), end(acc, p).alias("end"), p["match"].alias("text"))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    add = lambda acc, p: F.struct(end(acc, p).alias("at"), F.concat(acc["spans"], F.array(span(acc, p))).alias("spans"))
    return F.aggregate(pieces, zero, add, lambda acc: acc["spans"])


def _long_enough(pattern: str, group: int, least: int) -> Callable[[Column], Column]:
    return lambda span: F.char_length(F.regexp_extract(span["text"], pattern, group)) >= least


def known_secrets(text: Column) -> Column:
    """Spans (start, kind, end, text) of the known forms, by start and then kind; null has none."""
    text, kinds = F.coalesce(text, F.lit("")), []
    for k, (kind, pattern, group, least) in enumerate(PATTERNS):
        spans = F.filter(_matches(text, pattern, k), _long_enough(pattern, group, least))
        kinds.append(F.when(text.rlike(HINTS[kind]), spans).otherwise(F.array().cast(SPAN)))
    return F.array_sort(F.concat(*kinds))


def _unlikely(z: Column) -> Column:
    """Upper tail of the normal distribution, by a logistic approximation."""
    return 1 / (1 + F.exp(F.greatest(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(600.0)), F.lit(-600.0))))


def randomness(value: Column) -> Column:
    """Chance that ordinary text of this length looks as random as ``value``."""
    alphabet, kind = F.lit(ENCODINGS[-1][1]), F.lit(ENCODINGS[-1][2])
    for pattern, symbols, of_kind in reversed(ENCODINGS[:-1]):
        fits = value.rlike(f"^{pattern}$")
        alphabet, kind = F.when(fits, F.lit(symbols)).otherwise(alphabet), F.when(fits, F.lit(of_kind)).otherwise(kind)
    body = F.regexp_replace(value, "=+$", "")
    n, k = F.char_length(body).cast("double"), F.char_length(alphabet).cast("double")
    codes = F.transform(F.split(body, ""), lambda c: (F.instr(alphabet, c) - 1).cast("double"))
    codes = F.filter(codes, lambda c: c >= 0)

    squares = F.aggregate(
        F.array_distinct(F.split(body, "")), F.lit(0.0), lambda a, c: a + F.pow(n - F.char_length(F.replace(body, c, F.lit(""))), F.lit(2.0))
    )
    uneven = (squares * k / n - n - (k - 1)) / n

    mean = F.aggregate(codes, F.lit(0.0), lambda a, c: a + c) / n
    pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    of_kind = lambda c: F.least(F.floor(c / kind), F.lit(2))
    changes = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + F.when(of_kind(p["a"]) != of_kind(p["b"]), 1.0).otherwise(0.0)) / (n - 1)

    spread = F.aggregate(codes, F.lit(0.0), lambda s, c: s + (c - mean) * (c - mean))
    product = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - mean) * (p["b"] - mean))
    serial = F.when(spread > 0, F.abs(product / spread)).otherwise(1.0)

    beyond = lambda x, ordinary: (x - ordinary[0]) * F.sqrt(n) / ordinary[1]
    total = beyond(changes, RUN_ENDS) - beyond(uneven, EXCESS) - CORRELATION_WEIGHT * beyond(serial, CORRELATION)
    return _unlikely(total / F.sqrt(F.lit(2 + CORRELATION_WEIGHT**2)))


def _discoveries(tested: DataFrame, rate: float) -> DataFrame:
    """Rows of ``tested`` whose chance ``p`` passes the Benjamini-Hochberg rule over all rows.

    Chances are counted in steps of a tenth of a decade, so ranking them takes
    a table of a few hundred rows at most.
    """
    step = F.least(F.floor(-10 * F.log10("p")), F.lit(300)).cast("int")
    ranks = tested.groupBy(step.alias("step")).agg(F.count("*").alias("n"))
    ranks = ranks.select("step", F.sum("n").over(Window.orderBy(F.desc("step"))).alias("rank"), F.sum("n").over(Window.partitionBy()).alias("of"))
    least = ranks.where(F.pow(F.lit(10.0), -F.col("step") / 10) <= rate * F.col("rank") / F.col("of")).agg(F.min("step")).first()[0]
    return tested.where(F.lit(False) if least is None else step >= least)


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Spans of secrets in each document (doc_id, text).

    Returns doc_id, ``known`` and ``random``: arrays of (start, kind, end,
    text) in characters, the end exclusive.  Random strings that overlap a
    known form are left to it.  Null and empty texts have none; repeated rows
    each get their own result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    strings = F.when(text.rlike(CANDIDATE), _matches(text, CANDIDATE, len(PATTERNS))).otherwise(F.array().cast(SPAN))
    overlap = lambda c: F.exists("known", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))
    looked = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), known_secrets(F.col("text")).alias("known"), strings.alias("strings"))
    looked = saved(looked, "secrets")  # what follows must not run the patterns again
    tested = looked.select("row", F.explode(F.filter("strings", lambda c: ~overlap(c))).alias("span")).withColumn("p", randomness(F.col("span.text")))
    random = _discoveries(saved(tested, "tested"), rate).groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("random"))
    return looked.join(random, "row", "left").select("doc_id", "known", F.coalesce("random", F.array().cast(SPAN)).alias("random"))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    kinds = F.array(*[F.lit(p[0]) for p in PATTERNS], F.lit(RANDOM))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))
