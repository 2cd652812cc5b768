"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its five-word shingles.  Documents with equal sets
are one class; the join looks for classes whose sets overlap enough.

In each of ``TREES`` independent trees a class follows the branches that its
smallest hashed shingles choose: the root branches on one minwise token, and a
node with more than ``NODE`` classes branches again, on one further minwise
token or, for every third node, on two.  Two sets of similarity s take the same
branch with probability s, so with 4/3 branches on average sets below the
threshold part quickly, similar ones stay together in some branch, and even a
group of like sets hardly grows.

Nodes are compared exhaustively: first by their minwise signatures, then, for
what may be similar, on the full sets.  Branching can part two similar sets for
good, so it is left to nodes of over ``MANY`` times ``NODE`` classes; smaller ones
are dealt into parts, and every two parts are compared in a task of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.components import components
from daybook.llm.storage import saved
from daybook.llm.words import BASE, mixed, word_bounds, word_hashes

SHINGLE = 5
#: Least similarity of a link in percent: shared shingles of all shingles of both.
PERCENT = 75
#: A link at the threshold is missed by all trees with probability 1 in a million at the roots, and 1 in 1,000 after two more branchings.
TREES = 10
#: Most classes of a part, and most shingles; a task holds two parts.
NODE, SHINGLES = 2048, 1 << 23
#: Parts up to which a node is compared whole.
MANY = 16
#: Branchings after the root; nodes that are still large then are compared whole as well.
DEPTH = 6
SIGNATURE = 64
#: Signatures that agree in fewer places (4.6 standard deviations below the threshold) are no candidates.
AGREE = SIGNATURE // 2

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_SEEDS = np.random.default_rng(7).integers(1, 1 << 32, (2, SIGNATURE), dtype=np.uint32) | np.uint32(1)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    ASCII letters count as lower case and white space separates words.  A text
    of fewer than five words is one shingle; one without words has none.
    """
    words = word_hashes(*word_bounds((text or b"").translate(_LOWER)))
    if not len(words):
        return words
    size = min(SHINGLE, len(words))
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        shingles = shingles * BASE + words[k : k + len(shingles)]
    return np.unique(mixed(shingles))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash of the set under each of ``SIGNATURE`` hash functions."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SIGNATURE, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), 4096):
        part = (x[None, i : i + 4096] ^ _SEEDS[0][:, None]) * _SEEDS[1][:, None]
        np.minimum(least, (part ^ (part >> np.uint32(15))).min(axis=1), out=least)
    return least


def set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketched(text: Column) -> Column:
    """Struct of set size, set key and signature; the last two are null for a text without words."""

    @F.pandas_udf("n_shingles long, key binary, signature binary")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = map(shingle_set, texts)
            rows = [(len(s), set_key(s), signature(s).tobytes()) if len(s) else (0, None, None) for s in sets]
            yield pd.DataFrame(rows, columns=["n_shingles", "key", "signature"])

    return sketch(text)


def _branches(rows: DataFrame, roots: int = 0) -> DataFrame:
    """Nodes that each class enters: the ``roots`` trees' first ones, or children of its column ``node``."""

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            signatures = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(n, SIGNATURE)
            node = np.arange(roots, dtype=np.uint64)[None, :].repeat(n, 0) if roots else None
            if node is None:
                parent = batch.column(2).to_numpy().view(np.uint64)
                node = np.stack([mixed(parent + np.uint64(child)) for child in (1, 2)], 1)
                second = parent % np.uint64(3) == 0
            at = (node % np.uint64(SIGNATURE)).astype(np.int64)
            chosen = np.take_along_axis(signatures, at, 1).astype(np.uint64)
            to = mixed(mixed(node * BASE + np.uint64(1)) + chosen).view(np.int64)
            used = np.ones(to.shape, bool)
            if not roots:
                used[:, 1] = second
            keys = batch.column(0).take(pa.array(np.nonzero(used)[0]))
            yield pa.RecordBatch.from_arrays([pa.array(to[used]), keys], ["node", "key"])

    return rows.mapInArrow(branch, "node long, key binary")


def _in_groups(rows: DataFrame, group: str, work: Callable[[list[bytes], list[bytes]], list[tuple[bytes, bytes]]]) -> DataFrame:
    """Edges (a, b) that ``work`` finds in each group of (group, key, content) rows.

    Rows arrive sorted by group, so that a task holds one group at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, keys, held, found = None, [], [], []

        def flush() -> pa.RecordBatch:
            a, b = zip(*found, strict=True) if found else ((), ())
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])

        for batch in batches:
            for g, key, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if g != now:
                    if len(keys) > 1:
                        found += work(keys, held)
                    now, keys, held = g, [], []
                keys.append(key)
                held.append(content)
            yield flush()
        if len(keys) > 1:
            found += work(keys, held)
        yield flush()

    return rows.repartition(group).sortWithinPartitions(group).mapInArrow(run, "a binary, b binary")


def _stars(keys: list[bytes], linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[bytes, bytes]]:
    """A spanning star for each set of connected items; ``linked(i, rest)`` tells which of ``rest`` item i is linked with."""
    rest, edges = np.arange(len(keys)), []
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        queue = [first]
        while queue and len(rest):
            hit = linked(queue.pop(), rest)
            queue += rest[hit].tolist()
            edges += [(keys[first], keys[j]) for j in rest[hit]]
            rest = rest[~hit]
    return edges


def likely_links(keys: list[bytes], signatures: list[bytes]) -> list[tuple[bytes, bytes]]:
    s = np.frombuffer(b"".join(signatures), np.uint32).reshape(len(keys), SIGNATURE)
    return _stars(keys, lambda i, rest: (s[rest] == s[i]).sum(1) >= AGREE)


def exact_links(keys: list[bytes], texts: list[bytes]) -> list[tuple[bytes, bytes]]:
    """Links confirmed on full sets; texts that don't belong to their key, as when a document id repeats, are passed over."""
    sets = {}
    for key, text in zip(keys, texts, strict=True):
        if key not in sets and set_key(s := shingle_set(text)) == key:
            sets[key] = s
    keys, parts = list(sets), list(sets.values())
    if len(keys) < 2:
        return []
    sizes = np.array([len(p) for p in parts])
    joined = np.unique(np.concatenate(parts), return_inverse=True)[1]
    parts = np.split(joined, np.cumsum(sizes)[:-1])
    held: dict[str, np.ndarray] = {}

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        if held.get("rest") is None or len(held["rest"]) != len(rest):
            held.update(rest=rest, ids=np.concatenate([parts[j] for j in rest]), at=np.concatenate([[0], np.cumsum(sizes[rest])[:-1]]))
        mark = np.zeros(joined.max() + 1, np.int64)
        mark[parts[i]] = 1
        shared = np.add.reduceat(mark[held["ids"]], held["at"])
        return 100 * shared >= PERCENT * (sizes[i] + sizes[rest] - shared)

    return _stars(keys, linked)


def _dealt(rows: DataFrame, parts: Column) -> DataFrame:
    """Deal the classes of each (node, key) into ``parts`` parts; each two parts of a node become a node."""
    dealt = rows.select("node", "key", parts.cast("long").alias("parts")).withColumn("own", F.pmod(F.xxhash64("key", "node"), "parts"))
    other = F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    pairs = dealt.withColumn("other", F.explode(other)).where("parts = 1 OR own <> other")
    return pairs.select(F.when(F.col("parts") == 1, F.col("node")).otherwise(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other"))).alias("node"), "key")


def _small_nodes(classes: DataFrame, node_size: int, many: int, depth: int) -> DataFrame:
    """(node, key) rows of all nodes to compare, after branching the largest and dealing out large ones."""
    rows, leaves = saved(_branches(classes.select("key", "signature"), TREES), "nodes"), []
    parts = F.ceil(F.col("n") / node_size)
    for level in range(depth + 1):
        sizes = rows.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        rows = saved(rows.join(sizes, "node"), "nodes")
        last = F.lit(level == depth)
        leaves.append(_dealt(rows.where(last | (parts <= many)), parts))
        large = rows.where(~last & (parts > many))
        if large.isEmpty():
            break
        rows = saved(_branches(large.join(classes, "key").select("key", "signature", "node")), "nodes")
    out = leaves[0]
    for more in leaves[1:]:
        out = out.unionByName(more)
    return out.distinct() if len(leaves) > 1 else out


def near_duplicates(docs: DataFrame, node_size: int = NODE, many: int = MANY, depth: int = DEPTH) -> DataFrame:
    """Component of each document (doc_id, text) under links of at least 75 percent similarity.

    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id that links lead to) and kept (it is that document).
    Documents without words are linked with nothing.  Rows that repeat a
    doc_id share its component if they share the text; a null doc_id is never
    the smallest unless a component has no other, and then it is kept.
    """
    sketch = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).select("doc_id", _sketched(F.col("text")).alias("s")).select("doc_id", "s.*"), "sketches")
    named = sketch.where("key IS NOT NULL")
    first = saved(named.groupBy("key").agg(F.min("doc_id").alias("first_id")), "classes")
    classes = saved(
        named.join(first.where("first_id IS NOT NULL"), "key").where("doc_id = first_id").select("key", "signature", "n_shingles", "first_id").dropDuplicates(["key"]), "classes"
    )

    nodes = saved(_small_nodes(classes, node_size, many, depth), "nodes")
    likely = components(_in_groups(nodes.join(classes, "key").select("node", "key", "signature"), "node", likely_links))

    # families of classes that may be similar: small ones are compared whole, large ones node by node
    sizes = likely.groupBy("root").agg(F.count("*").alias("n"))
    families = saved(likely.join(sizes, "root"), "families")
    whole = families.where(F.col("n") <= node_size).select(F.xxhash64("root").alias("node"), "key")
    split = nodes.join(families.where(F.col("n") > node_size), "key").select(F.xxhash64("node", "root").alias("node"), "key")
    groups = saved(whole.unionByName(split).join(classes.select("key", "n_shingles", F.col("first_id").alias("doc_id")), "key"), "groups")
    heavy = groups.groupBy("node").agg(F.ceil(F.sum("n_shingles") / SHINGLES).alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    groups = _dealt(groups.join(heavy, "node", "left"), parts).withColumnRenamed("node", "group").join(groups.select("key", "doc_id").distinct(), "key")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    links = components(_in_groups(texts.join(groups, "doc_id").select("group", "key", "text"), "group", exact_links))

    roots = saved(first.join(links, "key", "left").select("key", "first_id", F.coalesce("root", "key").alias("root")), "roots")
    smallest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = roots.join(smallest, "root").select("key", "component_id")
    out = sketch.join(found, "key", "left")
    component = F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
