"""Repeated runs, packed sequences and source divergence against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm import packing, source_terms
from daybook.llm.repeated_runs import BLOCK_WORDS, repeated_runs, run_digests

DOCS = "doc_id long, lang string, source string, text string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


# --- repeated runs ----------------------------------------------------------


def _runs(w):
    """Every run, by comparing words at every distance."""
    out = []
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            smaller = any(all(w[x] == w[x + p] for x in range(i, j + q - p)) for p in range(1, q))
            if j - i + q >= max(6, 4 * q) and not smaller:
                out.append((i, j - i + q, q))
            i = max(j, i + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(spark):
    rng, texts = random.Random(1), []
    for _ in range(400):
        words = []
        for _ in range(rng.randrange(5)):
            unit = [f"{rng.randrange(rng.choice([1, 2, 3, 50]))}" for _ in range(rng.randrange(1, 9))]
            words += unit * rng.choice([1, 1, 3, 4, 5, 9]) + unit[: rng.randrange(len(unit) + 1)]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    texts += [None, "", " \t", "one", "é é é é é é", "a b " * 7, "again and " * 60_000, texts[0], texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit("clash"))
    got = {r.doc_id: r.found for r in docs.select("doc_id", repeated_runs(F.col("text")).alias("found")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words) if len(words) < 1000 else [(0, 120_000, 2)]
        again = {x for s, n, q in runs for x in range(s + q, s + n)}
        assert [tuple(r) for r in got[i].runs] == runs, text
        assert got[i].collapsed == " ".join(w for x, w in enumerate(words) if x not in again)
    brief = {r.doc_id: r for r in run_digests(docs).collect()}
    assert brief[len(texts) - 3][1:6] == (1, 0, 120_000, 2, 60_000_000) and brief[400].start is None
    assert run_digests(docs.limit(0)).count() == 0


def test_runs_where_the_last_document_of_a_batch_fills_a_block(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "again and " * (BLOCK_WORDS // 2))], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (r.n_runs, r.length) for r in run_digests(docs).collect()}
    assert got == {1: (0, None), 2: (1, BLOCK_WORDS)}


# --- packing ----------------------------------------------------------------


def test_plan_fills_sequences_without_gaps():
    rng = random.Random(2)
    for _ in range(300):
        capacity = rng.choice([1, 3, 7, 20, 64])
        counts = {n: rng.randrange(1, rng.choice([2, 5, 60])) for n in rng.sample(range(1, capacity + 1), rng.randrange(capacity + 1))}
        plan, filled = packing.plan_sequences(counts, capacity), defaultdict(list)
        for n, count in counts.items():
            rules = sorted(r for r in plan.rules if r[0] == n)
            for rank in range(count):
                _, begins, sequence, each, offset = [r for r in rules if r[1] <= rank][-1]
                filled[sequence + (rank - begins) // each].append((offset + (rank - begins) % each * n, n))
        assert set(filled) == set(range(plan.sequences))
        for places in filled.values():
            ends = np.cumsum([n for _, n in sorted(places)])
            assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_large_pieces_pair_at_most_twice_and_small_ones_fill_the_gaps():
    plan = packing.plan_sequences({60: 5, 50: 4, 40: 3, 34: 2, 10: 4, 6: 2}, 100)
    assert plan.sequences == 8  # 3 x 60+40, 2 x 60+34+6, 2 x 50+50, and the tens
    assert packing.plan_sequences({2048: 10**12}).rules == [(2048, 0, 0, 1, 0)]


@pytest.mark.parametrize("capacity", [7, 2048])
def test_packed_documents_hold_all_tokens(spark, capacity):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, rng = Tokenizer.from_file(path), random.Random(3)
    texts = [" ".join(f"word{rng.randrange(99)}" for _ in range(rng.randrange(40))) for _ in range(60)] + [None, "", "<|endoftext|> a", "long text " * 9000, "x", "x"]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("length", F.lit("clash")).repartition(5)
    got, want, places = defaultdict(list), Counter(), defaultdict(list)
    for r in packing.pack_documents(docs, path, capacity).collect():
        got[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for doc, text in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        want.update((doc, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for rows in got.values() for r in rows) == want
    for found in places.values():
        ends = np.cumsum([n for _, n in sorted(found)])
        assert [o for o, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert packing.pack_documents(docs.limit(0), path).count() == 0


# --- source divergence ------------------------------------------------------


def _divergence(rows, min_docs, top):
    occurs, held, lower = defaultdict(Counter), defaultdict(Counter), str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    for _, lang, source, text in rows:
        terms = [t.translate(lower) for t in TERM.findall(text or "")]
        occurs[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    apart, out = lambda p, q: (p - q) ** 2 // (p + q), []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        counts = {s: c for (other, s), c in occurs.items() if other == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        p, q = {s: share(c) for s, c in counts.items()}, share(sum(counts.values(), Counter()))
        for s in counts:
            pairs = [(o, sum(apart(p[s][t], p[o][t]) for t in kept)) for o in counts if o != s]
            terms = [(t, apart(p[s][t], q[t])) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, *x, k) for k, x in enumerate(items[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("block,cells", [(source_terms.BLOCK_BYTES, source_terms.CELLS), (200, 30)])
def test_divergence_equals_brute_force(spark, monkeypatch, block, cells):
    monkeypatch.setattr(source_terms, "BLOCK_BYTES", block)
    monkeypatch.setattr(source_terms, "CELLS", cells)
    rng = random.Random(4)
    pieces = ["Foo", "foo,", "foo-FOO", "bar", "Bär", "BÄR", "the", "x1y", "12", "a b", "😀", "q"]
    rows = [(i, rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None]), " ".join(rng.choices(pieces, k=rng.randrange(9)))) for i in range(150)]
    rows += [(200, "fr", "a", "seul"), (201, "fr", "z", None), (202, "en", "a", "the " * 50_000), (203, "en", "quiet", "12 34"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, DOCS).withColumn("terms", F.lit("clash")).repartition(3)
    got = source_terms.source_divergence(docs, min_docs=4, top_terms=3)
    assert sorted(map(tuple, got.collect())) == _divergence(rows, 4, 3)
    assert source_terms.source_divergence(docs.limit(0)).count() == 0


def test_a_block_has_one_row_for_a_term_of_a_language(spark):
    rows = [(i, ["en", "de"][i % 2], f"s{i % 3}", "One two, two " + "é" * (i % 4)) for i in range(60)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # several batches make one block
    try:
        found = source_terms.term_counts(spark.createDataFrame(rows, DOCS).repartition(1)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len({(r.lang, r.term) for r in found}) == 7
    counts = {(r.lang, r.term): (r.docs, r.n, dict(zip(r.sources, r.times))) for r in found}
    assert counts["en", "two"] == (30, 60, {"s0": 20, "s1": 20, "s2": 20})
    assert counts["de", "é"] == (15, 15, {"s0": 5, "s1": 5, "s2": 5}) and ("en", "é") not in counts
