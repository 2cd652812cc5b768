"""Corpus operators against brute force, exact round trips and odd rows.

All texts, pages, credentials and chats here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm import decontamination, domain_scores, main_text, mixing, near_duplicates, quality, secrets, token_files, tool_calls, web_archive
from daybook.llm.components import components

DOCS = "doc_id long, text string"


def _words(rng, n, size=40):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


# --- benchmark decontamination ---------------------------------------------


def _hits(text, items):
    words, hit, found = decontamination.benchmark_words(text.encode()), set(), set()
    for item, passage in items:
        p = decontamination.benchmark_words(passage.encode())
        size = min(10, len(p))
        for i in range(len(p) - size + 1 if p else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == p[i : i + size]:
                    hit |= set(range(at, at + size))
                    found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("pass_bytes", [decontamination.PASS_BYTES, 60])
def test_decontamination_equals_brute_force(spark, pass_bytes):
    rng = random.Random(1)
    items = [("1", " ".join(_words(rng, 14, 3))), ("10", "Café, au LAIT!"), ("2", "w1"), ("3", ""), ("4", " ".join(_words(rng, 10, 3)))]
    texts = [" ".join(_words(rng, n, 3)) for n in (0, 1, 9, 10, 60, 300)] + ["a café au-lait b", items[0][1].upper(), "x" * 50_000, None, texts_twice := "w1 w1", texts_twice]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], DOCS).withColumn("hits", F.lit("clash"))
    benchmark = spark.createDataFrame([*items, ("5", None)], "item_id string, text string")
    got = decontamination.find_benchmark(docs, benchmark, into="found", pass_bytes=pass_bytes).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.found.n_words, len(r.found.hit_at), r.found["items"]) == _hits(r.text or "", items), r.doc_id
    assert decontamination.find_benchmark(docs.limit(0), benchmark, into="found").count() == 0
    assert decontamination.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


# --- near-duplicates --------------------------------------------------------


def _components(texts):
    sets = {i: frozenset(near_duplicates.shingle_set((t or "").encode()).tolist()) for i, t in texts}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in sets:
        for j in sets:
            shared = len(sets[i] & sets[j])
            if j < i and shared and 100 * shared >= 75 * (len(sets[i]) + len(sets[j]) - shared):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in sets}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    base, texts = _words(rng, 120, 5000), []
    for n in range(70):  # copies with ever more changed words, some beyond the threshold
        copy = list(base)
        for _ in range(n // 12):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    texts += [" ".join(_words(rng, 80, 5000)) for _ in range(15)] + ["one two", "One  two", "three", "", None, " \n", texts[0].upper(), "long " * 30_000]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, DOCS).withColumn("key", F.lit("clash"))
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == _components(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    # nodes of five classes are dealt into parts, and branch where that makes more than three
    want = _components(rows)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, node_size=5).collect()} == want
    small = near_duplicates.near_duplicates(docs, node_size=5, many=3, depth=2).collect()
    assert all(want[r.component_id] == want[r.doc_id] for r in small)
    assert sum(r.component_id != want[r.doc_id] for r in small) <= 5
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_no_link_is_lost_in_a_large_group(spark, monkeypatch):
    """Pairs of copies in a group whose other members are alike, but just under the threshold."""
    rng, rows = random.Random(7), []
    common = _words(rng, 480, 10**6)
    for pair in range(300):
        own = _words(rng, 18, 10**9)
        for _ in range(2):
            rows.append((len(rows), " ".join(common + own + _words(rng, 66, 10**9))))
    monkeypatch.setattr(near_duplicates, "SHINGLES", 20_000)
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), node_size=32).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(600)}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.key: r.root for r in got.collect()} == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}


# --- mixing -----------------------------------------------------------------


def test_flow_fills_overlapping_quotas_evenly():
    patterns = [(frozenset("a"), 100), (frozenset("ab"), 50), (frozenset("b"), 10)]
    assert mixing.route(patterns, {"a": 60, "b": 90}) == [60, 80, 10]
    assert mixing.route(patterns, {"a": 250, "b": 100}) == [230, 100, 20]
    assert mixing.route([(frozenset("a"), 10)], {"a": 100}) == [30]


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(_words(rng, rng.randrange(400))), rng.choice(["a", "a", "a", "é", "b", None])) for i in range(900)]
    rows += [(900, None, "a"), (901, "", "empty"), (902, "x " * 5000, "a"), (3, rows[3][1], rows[3][2])]
    docs = spark.createDataFrame(rows, DOCS + ", source string").withColumn("step", F.lit("clash"))
    used, planned = mixing.with_uses(docs, F.array("source"))
    targets = {r.source: r.target for r in planned.collect()}
    got = used.withColumn("size", mixing.n_words(F.col("text"))).select("doc_id", "source", "size", "uses").collect()
    assert len(got) == len(rows) and max(r.uses for r in got) <= 3
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in got))
    for source, target in targets.items():
        assert sum(r.size * r.uses for r in got if r.source == source) == pytest.approx(target, rel=0.03, abs=1)
    again = mixing.with_uses(docs, F.array("source"))[0].select("doc_id", "uses").collect()
    assert sorted(map(tuple, again)) == sorted((r.doc_id, r.uses) for r in got)
    assert mixing.with_uses(docs.limit(0), F.array("source"))[0].count() == 0


def _shares(sizes, weights, repeats=3):
    """Targets found by handing out the words again until no source has too many."""
    left, total, out = {s for s in sizes if sizes[s]}, sum(sizes.values()), dict.fromkeys(sizes, 0)
    while left:
        weight = sum(weights[s] for s in left)
        full = {s for s in left if total * weights[s] / weight > repeats * sizes[s]}
        if not full:
            return out | {s: total * weights[s] / weight for s in left}
        out |= {s: repeats * sizes[s] for s in full}
        total -= sum(repeats * sizes[s] for s in full)
        left -= full
    return out


def test_any_number_of_sources_is_mixed(spark):
    sizes = {f"s{i:05}": (i * 7919) % 97 ** (1 + i % 2) for i in range(20_000)} | {None: 5}
    docs = spark.createDataFrame([(i, "x " * min(n, 300), s) for i, (s, n) in enumerate(sizes.items())], DOCS + ", source string")
    sizes = {s: min(n, 300) for s, n in sizes.items()}
    want = _shares(sizes, {s: 1 + i % 3 for i, s in enumerate(sizes)})
    used, planned = mixing.with_uses(docs, F.array("source"))
    assert {r.source: r.target for r in planned.collect()} == pytest.approx(want)
    # each source is one document, so its uses are those nearest to the target
    for r in used.select("source", "uses").collect():
        assert not sizes[r.source] or abs(r.uses * sizes[r.source] - want[r.source]) <= sizes[r.source] / 2 + 1


def test_overlapping_sources_share_their_documents(spark):
    rows = [(i, "x " * 10, [["a"], ["a", "b"], ["b"], ["c"], [None, "c"], [], None][i % 7]) for i in range(7_000)]
    docs = spark.createDataFrame(rows, DOCS + ", sources array<string>")
    used, planned = mixing.with_uses(docs, F.col("sources"), {"a": 1, "b": 3, "c": 1})
    targets = {r.source: r.target for r in planned.collect()}
    assert targets == {"a": 14_000, "b": 42_000, "c": 14_000, None: 0}  # 70,000 words, those of two sources counted for both
    got = Counter()
    for r in used.select("sources", "uses").collect():
        got[tuple(r.sources or [])] += 10 * r.uses
    assert got[()] == 0
    assert got["a",] + got["a", "b"] + got["b",] == pytest.approx(56_000, rel=0.03)
    assert got["c",] + got[None, "c"] == pytest.approx(14_000, rel=0.03)


# --- token files ------------------------------------------------------------


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = ["It's a test. 'Quoted'.", "a  b \n c ", " lead", None, "", "<|endoftext|>", "漢字。 x́ ½.", "word, " * 3000, "tail ", "same", "same"]
    rows = [(10 * (len(texts) - i), t) for i, t in enumerate(texts)] + [(None, "no id"), (10, "same")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("shard", F.lit("clash"))
    token_files.write_token_chunks(docs, f"{scratch}/tokens", path, chunk_ids=64)
    got = token_files.read_token_documents(spark.read.parquet(f"{scratch}/tokens")).orderBy("start").collect()
    at, want = 0, []
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], np.uint32)
        want.append((doc, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert [tuple(r) for r in got] == want
    token_files.write_token_chunks(docs.limit(0), f"{scratch}/none", path)
    assert token_files.read_token_documents(spark.read.schema(token_files.CHUNK).parquet(f"{scratch}/none")).count() == 0


def test_bit_planes_round_trip():
    for ids in (np.zeros(0, np.uint32), np.zeros(9, np.uint32), np.arange(1001, dtype=np.uint32) * 4_000_037):
        assert (token_files.unpack_planes(token_files.pack_planes(ids), len(ids)) == ids).all()


# --- quality and domain scores ----------------------------------------------


def _labelled_corpus(spark):
    rng = random.Random(4)
    good = lambda: " ".join(f"{rng.choice(['river', 'stone', 'cloud', 'field'])}{rng.randrange(500)}" for _ in range(80))
    rows = [(i, good() if i % 4 else good() + " vilesome vilely" * 4) for i in range(800)]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(600)]
    odd = [(None, good()), (900, None), (901, ""), (902, "few words"), (903, "again and again we say the same thing " * 20)]
    return spark.createDataFrame(rows + odd, DOCS), spark.createDataFrame([*labels, (None, 1, 0), (5000, None, None)], "doc_id long, quality int, toxic int")


def test_quality_separates_held_out_documents(spark):
    docs, labels = _labelled_corpus(spark)
    model = quality.fit_quality(docs, labels)
    judged = docs.select("doc_id", model.profile(F.col("text")).alias("p")).select("doc_id", "p.*", model.keeps(F.col("p")).alias("kept")).collect()
    unlabelled = [r for r in judged if r.doc_id is not None and 600 <= r.doc_id < 800]
    assert np.mean([r.kept == (r.doc_id % 4 > 0) for r in unlabelled]) > 0.9
    by_id = {r.doc_id: r for r in judged}
    assert not any(by_id[i].kept for i in (900, 901, 902, 903)) and by_id[900].n_words == 0 and by_id[903].n_repeat_words == 160
    nothing = quality.fit_quality(docs.limit(0), labels.limit(0))
    assert docs.select(nothing.keeps(nothing.profile(F.col("text"))).alias("k")).where("k").count() == 801


def test_quality_knows_bad_words_that_begin_like_good_ones(spark):
    docs, labels = _labelled_corpus(spark)
    docs = docs.withColumn("text", F.replace("text", F.lit(" vilesome vilely"), F.lit(" riverfoul stonefoul cloudfoul fieldfoul")))
    model = quality.fit_quality(docs, labels)
    kept = docs.where("doc_id BETWEEN 600 AND 799").select("doc_id", model.keeps(model.profile(F.col("text"))).alias("kept")).collect()
    assert np.mean([r.kept == (r.doc_id % 4 > 0) for r in kept]) > 0.9


def test_domain_scores_prefer_the_target(spark):
    rows = [(i, " ".join(["red green blue", "one two three"][i % 2].split() * 9)) for i in range(60)] + [(None, "red"), (70, None), (71, "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in domain_scores.domain_scores(docs, spark.range(0, 30, 2).toDF("doc_id"), 64).collect()}
    assert len(got) == len(rows)
    assert all(got[i].score < 0 < got[i + 1].score for i in range(30, 60, 2))
    assert got[70].n_tokens == 0 and got[71].score is None


def _domain_scores(texts, target):
    words = [[None, *t.lower().split()] for t in texts]
    every, ours = ([p for i in which for p in zip(words[i], words[i][1:])] for which in (range(len(texts)), target))
    scale, size = len(ours) / len(every), len({w for _, w in every})

    def logp(pairs, scale):
        pair, context, single = Counter(pairs), Counter(v for v, _ in pairs), Counter(w for _, w in pairs)
        return lambda v, w: math.log((scale * pair[v, w] + 20 * (scale * single[w] + 1) / (len(ours) + size)) / (scale * context[v] + 20))

    corpus, domain = logp(every, scale), logp(ours, 1)
    return [np.mean([corpus(v, w) - domain(v, w) for v, w in zip(d, d[1:])]) for d in words]


@pytest.mark.parametrize("size", [2, 5, 500])
def test_domain_scores_know_every_word(spark, monkeypatch, size):
    monkeypatch.setattr(domain_scores, "SENT_IDS", 0 if size == 5 else 100)  # joined or sent
    rng = random.Random(6)
    texts = [" ".join(_words(rng, rng.randrange(1, 60), 5 + 10 * (i % 9))) for i in range(80)] + ["Only here", "only HERE twice"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = {r.doc_id: r.score for r in domain_scores.domain_scores(docs, spark.range(0, 80, 3).toDF("doc_id"), size).collect()}
    want = _domain_scores(texts, range(0, 80, 3))
    assert [got[i] for i in range(len(texts))] == pytest.approx(want, abs=1e-5)


# --- pages ------------------------------------------------------------------


def test_main_text_leaves_furniture_out():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body class="has-sidebar"><nav><a href=1>Home</a></nav>
    <div class="cookie-notice">We use cookies to make this page better for you.</div>
    <article><header><h1>A &amp; B</h1></header><p>First <b>bold</b>\n  text</p><p>Ok.</p><!-- <p>no</p> --><form><input value="x">Mail</form>
    <p>Open paragraph<p>Last &#233;</article><aside>More to read</aside><section id="comments"><p>A reader says a lot of things here.</p></section>
    <footer>&copy; us</footer></body></html>"""
    tree = main_text.block_classifier()
    assert main_text.extract(page, tree) == "A & B\nFirst bold text\nOk.\nOpen paragraph\nLast é"
    assert [main_text.extract(p, tree) for p in (None, "", "<", "<p", "<!--", "<script>x")] == ["", "", main_text.extract("<", tree), "", "", ""]


@pytest.mark.parametrize(
    "start",
    [
        "<html><head><title>T</title><meta charset=utf-8><body>",
        "<head><title>T</title><style>p {}</style>",
        '<body><svg class="icon"/>',
        "<body><div><svg><path d='M0'/></div>",
        "<body><object data=x>",
        "<body><button>",
    ],
)
def test_text_after_an_element_without_closing_tag(start):
    page = start + "<article><p>The first paragraph of it.</p><p>And one more.</p><svg><text>no</text></svg><button>no</button></article>"
    assert main_text.extract(page, main_text.block_classifier()) == "The first paragraph of it.\nAnd one more."


@pytest.mark.parametrize(
    ("page", "want"),
    [
        ('<article class="post tag-cookies"><h1>Baking</h1><p>We bake today.</p></article>', "Baking\nWe bake today."),
        ('<div class="post category-search"><h1>Finding</h1><p>We look for it.</p></div>', "Finding\nWe look for it."),
        ('<form action="/"><nav><a href=1>Home</a></nav><article><h1>A</h1><p>In a form around the page.</p></article></form>', "A\nIn a form around the page."),
        ("<article><p>One.</p><p><a href=1>The whole paragraph is a link</a></p><p>Two.</p></article>", "One.\nThe whole paragraph is a link\nTwo."),
        ('<article><div class="entry-header"><h1>Title</h1></div><p>Text.</p></article>', "Title\nText."),
        ("<article><p>Before <img src=x> after.</p></article>", "Before after."),
        ("<article><p>Text.</p><form><p>Your mail</p></form></article>", "Text."),
        ('<article><p>Text.</p><div class="comment-list"><p>I think so too.</p></div></article>', "Text."),
    ],
)
def test_articles_are_kept_whole(page, want):
    assert main_text.extract(page, main_text.block_classifier()) == want


@pytest.mark.parametrize("element", ["<svg>", "<button>", "<noscript>", "<svg></svg>", "<svg><foreignobject>", "<object><p>"])
def test_long_pages_take_linear_time(element):
    began = time.process_time()
    main_text.text_blocks(element * (500_000 // len(element)))
    assert time.process_time() - began < 5


def test_derived_records_stay_linked(spark, scratch):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: 1\r\n\r\n<p>Hello</p><p>you</p>"
    rows = [("<urn:uuid:1>", "http://a.example", "2023-04-03T00:00:00Z", bytearray(http)), (None, None, None, None)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, http binary").withColumn("type", F.lit("clash"))
    records = web_archive.derived_records(responses)
    got = {r.type: r for r in records.where("refers_to IS NOT NULL").collect()}
    meta, text = got["metadata"], got["conversion"]
    assert text.block == "Hello\nyou" and text.refers_to == meta.refers_to == "<urn:uuid:1>" and text.concurrent_to == meta.record_id
    assert "source-header-x-a: 1\r\n" in meta.block and text.source_digest == web_archive.digest(b"<p>Hello</p><p>you</p>")
    assert records.count() == 4
    web_archive.write_warc(records, f"{scratch}/warc")
    assert sum("WARC/1.0" in r.value for r in spark.read.option("lineSep", "\r\n\r\n").text(f"{scratch}/warc").collect()) == 4


# --- secrets ----------------------------------------------------------------


def _known(text):
    kinds = (("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12), ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16))
    found = [(m.start(), k, m.end(), kind) for k, (kind, p, g, n) in enumerate(kinds) for m in re.finditer(p, text) if len(m[g]) >= n]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_secret_spans_equal_the_patterns(spark):
    rng = random.Random(5)
    pieces = ["Password: ", "token=", 'api_key = "', "secret=", "0123456789abcdef", "deadbeefcafe0123456", "AKIA", "ABCDEFGHIJ1234567", "é", " ", "x", "\n", "漢😀"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(25))) for _ in range(200)] + ["", None, "abc " * 20_000]
    random_key = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=64))
    texts += [f"see {random_key} there", "thisisjustoneverylongordinarywordwithoutanything"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("row", F.lit("clash"))
    got = secrets.find_secrets(docs).select("doc_id", secrets.span_text(F.col("known")).alias("known"), secrets.span_text(F.col("random")).alias("random")).collect()
    assert {r.doc_id: r.known for r in got} == {i: _known(t or "") for i, t in enumerate(texts)}
    found = {r.doc_id: r.random for r in got}
    assert found[len(texts) - 2] == "random:4:68" and found[len(texts) - 1] == ""
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_ordinary_names_are_not_taken_for_keys(spark):
    """Paths and names of several words, among made-up random keys of 32 characters."""
    rng = random.Random(8)
    words = re.findall(r"[a-z]{3,9}", " ".join(m.__doc__ or "" for m in (random, re, os, math, np)).lower())
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    ordinary = []
    for join in ("/{}".format, "-{}".format, lambda w: w.capitalize(), "_{}".format):
        for _ in range(450):
            name = rng.choice(words)
            while len(name) < 20 + rng.randrange(20):
                name += join(rng.choice(words))
            ordinary.append(name)
    keys = ["".join(rng.choices(symbols, k=32)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(ordinary + keys)), DOCS)
    found = {r.doc_id for r in secrets.find_secrets(docs).where(F.size("random") > 0).select("doc_id").collect()}
    assert sum(i >= len(ordinary) for i in found) >= 0.98 * len(keys)
    assert sum(i < len(ordinary) for i in found) <= 0.02 * len(found)


# --- tool calls -------------------------------------------------------------


def test_tool_calls_are_linked_checked_and_ordered(spark):
    calls = [
        (1, 0, "b", "add", '{"y": 2, "x": 1}', ["a"]),  # logged before what it needs
        (1, 2, "a", "add", '{"x": 1}', []),
        (1, 3, "c", "add", '{"x": "1", "y": 2, "z": 3}', []),
        (1, 4, "d", "add", "[1]", []),
        (1, 5, "e", "sub", "{}", []),
        (1, 6, "f", "add", '{"x": 1, "y": 1}', []),
        (1, 7, None, "add", None, None),
        (1, 8, "g", "add", '{"x": 1, "x": 2, "y": 1}', []),
        (2, 0, "p", "add", '{"x": 1, "y": 1}', ["q"]),  # two calls that need each other
        (2, 1, "q", "add", '{"x": 1, "y": 1}', ["p"]),
    ]
    results = [(1, 9, i, f"r{i}") for i in "abcdeg"] + [(1, 10, "a", "late"), (1, 11, "z", "lost"), (2, 5, "p", "1"), (2, 6, "q", "2")]
    schemas = [("add", "x", "integer", True), ("add", "y", "number", True), ("add", "x", "integer", True), ("add", "x", "string", None), ("add", None, "string", True), (None, "x", "string", True)]
    tables = (
        spark.createDataFrame(calls, "conv_id long, position long, call_id string, name string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, position long, call_id string, content string"),
        spark.createDataFrame(schemas, "name string, parameter string, type string, required boolean"),
    )
    got = tool_calls.link_tool_calls(*tables).orderBy("conv_id", "at", "after").collect()
    status = {(r.conv_id, r.call_id): (r.status, r.errors) for r in got}
    assert status == {
        (1, "a"): ("bad_arguments", ["missing y"]), (1, "b"): ("ok", []), (1, "c"): ("bad_arguments", ["unknown z", "mistyped x"]), (1, "d"): ("bad_json", []),
        (1, "e"): ("unknown_tool", []), (1, "f"): ("no_result", []), (1, None): ("no_result", []), (1, "g"): ("bad_json", []), (1, "z"): ("no_call", []),
        (2, "p"): ("unordered", []), (2, "q"): ("unordered", []),
    }
    assert tool_calls.link_tool_calls(*[t.limit(0) for t in tables]).count() == 0
    order = [r.call_id for r in got if r.conv_id == 1]
    assert order.index("a") < order.index("b") < order.index("c")
    assert next(r.record for r in got if r.call_id == "b") == '{"arguments":{"x":1,"y":2},"id":"b","name":"add","result":"rb"}'


def test_circles_and_long_chains_concern_only_their_own_calls(spark):
    rows = [(1, i, f"c{i}", [f"c{(i - 1) % 30}"]) for i in range(30)]  # a circle
    rows += [(1, 30, "behind", ["c3"]), (1, 31, "apart", ["later"]), (1, 32, "later", [])]
    rows += [(2, 25 - i, f"c{i}", [f"c{i - 1}"] if i else ["absent"]) for i in range(26)]  # a chain logged backwards
    got = tool_calls.ordering(spark.createDataFrame(rows, "conv_id long, position long, call_id string, needs array<string>")).collect()
    assert {(r.conv_id, r.call_id) for r in got if not r.settled} == {(1, f"c{i}") for i in range(30)} | {(1, "behind")}
    place = {(r.conv_id, r.call_id): (r["at"], r.after) for r in got}
    assert len(got) == len(rows) and place[1, "later"] < place[1, "apart"]
    assert all(place[2, f"c{i}"] < place[2, f"c{i + 1}"] for i in range(25))


def _in_order(rows):
    """Place and settled calls of one conversation, each call placed once all it needs are; made-up rows without repeats."""
    at = {c: p for _, p, c, _ in rows}
    needs = {c: {n for n in need if n in at} for _, _, c, need in rows}
    place, ready = {}, True
    while ready:
        ready = [c for c in at if c not in place and needs[c] <= place.keys()]
        place |= {c: max([(at[c], 0)] + [(place[n][0], place[n][1] + 1) for n in needs[c]]) for c in ready}
    return {c: (*place.get(c, (p, 0)), c in place) for c, p in at.items()}


def test_order_equals_placing_one_call_at_a_time(spark):
    rng, chats = random.Random(8), []
    for conv in range(60):
        n = rng.randrange(2, 30)
        at, reach = rng.sample(range(n), n), rng.choice([1, 2, n])
        back = lambda i: rng.randrange(max(0, i - reach), i) if i and rng.random() < 0.98 else rng.randrange(n)  # a few needs close circles
        chats.append([(conv, at[i], f"c{i}", [f"c{back(i)}" for _ in range(rng.choice([0, 1, 1, 2, 3]))]) for i in range(n)])
    rows = [r for chat in chats for r in chat]
    got = tool_calls.ordering(spark.createDataFrame(rows, "conv_id long, position long, call_id string, needs array<string>")).collect()
    want = {(chat[0][0], c): p for chat in chats for c, p in _in_order(chat).items()}
    assert {(r.conv_id, r.call_id): (r["at"], r.after, r.settled) for r in got} == want
    assert any(not settled for *_, settled in want.values())


def test_calls_that_wait_for_several_are_placed(spark):
    needs = {"g": "ef", "e": "cd", "f": "cd", "c": "ab", "d": "ab", "a": "", "b": ""}
    rows = [(1, i, c, list(n)) for i, (c, n) in enumerate(needs.items())]
    got = tool_calls.ordering(spark.createDataFrame(rows, "conv_id long, position long, call_id string, needs array<string>")).collect()
    assert {r.call_id: (r["at"], r.after, r.settled) for r in got} == _in_order(rows)
    assert all(r.settled for r in got)


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds, once = [], tool_calls._nearer
    monkeypatch.setattr(tool_calls, "_nearer", lambda state: rounds.append(1) or once(state))
    rows = [(1, 1000 - i, f"c{i}", [f"c{i - 1}"]) for i in range(1000)]
    got = tool_calls.ordering(spark.createDataFrame(rows, "conv_id long, position long, call_id string, needs array<string>")).collect()
    assert {r.call_id: (r["at"], r.after) for r in got} == {f"c{i}": (1000, i) for i in range(1000)}
    assert len(rounds) <= 12
