"""Language-model scores by cross-entropy difference.

Two bigram models share one vocabulary, every word of the corpus, and one
smoothing: one of a target domain, one of the whole corpus, its counts scaled
to the target's size so that both are equally sure of themselves.  A document's
score is the mean over its tokens of the target model's loss minus the
background's; the lower it is, the more the document reads like the target.

Pairs of two frequent words are counted in a square table that every task
holds.  All other tokens have a rare word; they are dealt out by it, so that
whoever gets a word sees all its pairs, counts them and returns their part of
each document's sum.  What is frequent decides only who counts a pair: the
scores are the same for any size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.storage import saved
from daybook.llm.words import mixed, word_bounds, word_hashes

#: Side of the table of frequent words, which bounds what is broadcast; no rarer word can fill a task.
FREQUENT = 2048
RARE, START = 0, 1
#: Weight of the unigram model in each bigram estimate, in words.
BACKOFF = 20.0
#: Tokens and documents that a task holds before it deals them out, and tokens of one share.
CHUNK_TOKENS, CHUNK_DOCS, SHARE_TOKENS = 1 << 20, 1 << 16, 1 << 20
LEAST_SHARES = 256
#: Target documents up to which their ids are sent to every task; more are joined.
SENT_IDS = 2_000_000

#: A token with a rare word: its document in the chunk, the other word of the pair with the flags below, and the rare word.
TOKEN = np.dtype([("doc", "<u2"), ("other", "<u4"), ("word", "<u8")])
IN_TARGET, FOLLOWED, BEFORE_FREQUENT = 1, 2, 4
PART = np.dtype([("doc", "<u2"), ("sum", "<f4")])
DOCUMENT = np.dtype([("known", "?"), ("doc_id", "<i8"), ("n_tokens", "<i8"), ("sum", "<f8")])


def _hashes(text: bytes | None) -> np.ndarray:
    """Hashes of a text's lower-cased words."""
    return word_hashes(*word_bounds((text or b"").decode(errors="replace").lower().encode()))


def frequent_words(docs: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """Sorted hashes of the corpus's ``size`` - 2 most frequent words, and the number of all distinct words."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
    counts = saved(words.groupBy("word").count(), "words")
    top = counts.orderBy(F.desc("count"), "word").limit(size - 2).collect()
    return np.unique(_hashes(" ".join(r.word for r in top).encode())), counts.count()


def _ids(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Row of each word in the table of frequent words."""
    if not len(frequent):
        return np.full(len(words), RARE)
    at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    return np.where(frequent[at] == words, at + 2, RARE)


def _previous(values: np.ndarray, lengths: np.ndarray, start: int) -> np.ndarray:
    """The value before each one in its document, ``start`` before the first."""
    out = np.roll(values, 1)
    out[(np.cumsum(lengths) - lengths)[lengths > 0]] = start
    return out


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, target flags, lengths and word hashes of documents (doc_id, text, in_target), some at a time."""
    ids, flags, words, n = [], [], [], 0
    for batch in batches:
        for doc, text, flag in zip(*batch.columns, strict=True):
            ids.append(doc.as_py())
            flags.append(flag.as_py())
            words.append(_hashes(text.as_py()))
            n += len(words[-1])
            if n >= CHUNK_TOKENS or len(ids) == CHUNK_DOCS:
                yield ids, np.array(flags), np.array([len(w) for w in words]), np.concatenate(words)
                ids, flags, words, n = [], [], [], 0
    if ids:
        yield ids, np.array(flags), np.array([len(w) for w in words]), np.concatenate(words)


def _counts(texts: DataFrame, frequent: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of frequent words in the whole corpus and in the target; all rare words share a row and a column."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, flags, lengths, words in _chunks(batches):
            ids = _ids(words, shared.value)
            cell, at = np.unique(_previous(ids, lengths, START) * size + ids, return_inverse=True)
            n, in_target = np.bincount(at, minlength=len(cell)), np.bincount(at[np.repeat(flags, lengths)], minlength=len(cell))
            yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(n), pa.array(in_target)], ["cell", "n", "n_target"])

    sums = texts.mapInArrow(count, "cell int, n long, n_target long").groupBy("cell").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target"))
    corpus, domain = np.zeros(size * size), np.zeros(size * size)
    table = sums.toArrow()  # at most size * size rows
    at = table["cell"].to_numpy()
    corpus[at], domain[at] = table["n"].to_numpy(), table["n_target"].to_numpy()
    return corpus.reshape(size, size), domain.reshape(size, size)


class Smoothing:
    """Terms of the score; counts are of the corpus and of the target."""

    def __init__(self, n_corpus: float, n_target: float, n_words: int) -> None:
        self.scale, self.total = n_target / max(n_corpus, 1), n_target + n_words

    def pair(self, corpus: np.ndarray, target: np.ndarray, word_corpus: np.ndarray, word_target: np.ndarray) -> np.ndarray:
        """Part of a token that depends on its pair, backing off to the word's frequency."""
        single = lambda n: BACKOFF * (n + 1) / self.total
        return np.log(self.scale * corpus + single(self.scale * word_corpus)) - np.log(target + single(word_target))

    def context(self, corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Part that depends on how often the word before it is followed by any."""
        return np.log(target + BACKOFF) - np.log(self.scale * corpus + BACKOFF)


def _sums_of_share(tokens: np.ndarray, chunk: np.ndarray, smoothing: Smoothing, singles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (chunk * CHUNK_DOCS + document) and their sums over ``tokens``, which are all those of their rare words."""
    other, target = tokens["other"], (tokens["other"] & IN_TARGET) > 0
    own, followed = (other & BEFORE_FREQUENT) == 0, (other & FOLLOWED) > 0
    word = np.unique(tokens["word"], return_inverse=True)[1]
    pair = np.unique((word.astype(np.uint64) << np.uint64(32)) | (other & ~np.uint32(IN_TARGET | FOLLOWED)), return_inverse=True)[1]
    n = lambda keys, which: np.bincount(keys[which], minlength=keys.max() + 1)[keys]
    everything = np.ones(len(tokens), bool)
    frequent = np.where(own, 0, other >> 3)
    of_word = [np.where(own, n(word, own & which), singles[k][frequent]) for k, which in enumerate((everything, target))]
    value = smoothing.pair(n(pair, everything), n(pair, target), *of_word)
    value += np.where(own & followed, smoothing.context(n(word, own & followed), n(word, own & followed & target)), 0)
    place, at = np.unique(chunk * CHUNK_DOCS + tokens["doc"], return_inverse=True)
    return place, np.bincount(at, value)


def _flagged(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Ids, texts and whether each document is in the target; texts are read in place unless the target is very large."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    ids = saved(target.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(True).alias("in_target")), "target")
    few = ids.count() <= SENT_IDS
    flagged = texts.join(F.broadcast(ids) if few else ids, "doc_id", "left").withColumn("in_target", F.coalesce("in_target", F.lit(False)))
    return flagged if few else saved(flagged, "flagged")


def domain_scores(docs: DataFrame, target: DataFrame, size: int = FREQUENT) -> DataFrame:
    """Rows (doc_id, n_tokens, score) for each row of ``docs``, for models fitted on all of them.

    ``target`` holds each doc_id of the target domain once.  A text without
    words has no score; without target documents every score is 0.
    """
    texts = _flagged(docs, target)
    frequent, n_words = frequent_words(docs, size)
    corpus, domain = _counts(texts, frequent, size)
    smoothing = Smoothing(corpus.sum(), domain.sum(), max(n_words, 1))
    singles = np.stack([corpus.sum(0), domain.sum(0)])
    context = smoothing.context(corpus.sum(1), domain.sum(1))
    known = smoothing.pair(corpus, domain, *singles) + context[:, None]
    known[:, RARE], known[RARE] = context, 0
    shares = max(LEAST_SHARES, int(corpus.sum()) // SHARE_TOKENS)
    shared = docs.sparkSession.sparkContext.broadcast((frequent, known.astype(np.float32).ravel(), singles))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, known, _ = shared.value
        for k, (doc_ids, flags, lengths, words) in enumerate(_chunks(batches)):
            chunk = (TaskContext.get().partitionId() << 32) + k
            ids, doc = _ids(words, frequent), np.repeat(np.arange(len(lengths)), lengths)
            before, word_before = _previous(ids, lengths, START), _previous(words, lengths, START)
            whole = np.zeros(len(lengths), DOCUMENT)
            whole["known"], whole["doc_id"] = [i is not None for i in doc_ids], [i or 0 for i in doc_ids]
            whole["n_tokens"], whole["sum"] = lengths, np.bincount(doc, known[before * size + ids], len(lengths))

            rare = np.flatnonzero((ids == RARE) | (before == RARE))
            own = ids[rare] == RARE
            last = np.zeros(len(words), bool)
            last[(np.cumsum(lengths) - 1)[lengths > 0]] = True
            tokens = np.zeros(len(rare), TOKEN)
            tokens["doc"], tokens["word"] = doc[rare], np.where(own, words[rare], word_before[rare])
            tokens["other"] = np.where(own, mixed(word_before[rare]) >> np.uint64(35), ids[rare].astype(np.uint64)) << np.uint64(3)
            tokens["other"] |= (flags[doc[rare]] * IN_TARGET + ~last[rare] * FOLLOWED + ~own * BEFORE_FREQUENT).astype(np.uint32)
            share = (mixed(tokens["word"]) % np.uint64(shares)).astype(np.int64)
            order = np.argsort(share, kind="stable")
            used, starts = np.unique(share[order], return_index=True)
            parts = [p.tobytes() for p in np.split(tokens[order], starts[1:])] if len(used) else []
            to = np.concatenate([used, [-1 - chunk]])
            yield pa.RecordBatch.from_arrays([pa.array(to), pa.array(np.full(len(to), chunk)), pa.array([*parts, whole.tobytes()], pa.binary())], ["share", "chunk", "data"])

    def count(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:  # documents, on their way to their sums
            return rows.select(["share", "chunk", "data"])
        parts = [np.frombuffer(d.as_py(), TOKEN) for d in rows["data"]]
        place, sums = _sums_of_share(np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts]), smoothing, shared.value[2])
        out = np.zeros(len(place), PART)
        out["doc"], out["sum"] = place % CHUNK_DOCS, sums
        ends = np.searchsorted(place // CHUNK_DOCS, np.arange(1, len(parts)))
        return pa.table({"share": rows["share"], "chunk": rows["chunk"], "data": pa.array([p.tobytes() for p in np.split(out, ends)], pa.binary())})

    def gather(rows: pa.Table) -> pa.Table:
        whole, parts = None, []
        for share, data in zip(rows["share"].to_pylist(), rows["data"], strict=True):
            if share < 0:
                whole = np.frombuffer(data.as_py(), DOCUMENT)
            else:
                parts.append(np.frombuffer(data.as_py(), PART))
        part = np.concatenate(parts) if parts else np.zeros(0, PART)
        n = whole["n_tokens"]
        score = (whole["sum"] + np.bincount(part["doc"], part["sum"], len(whole))) / np.maximum(n, 1)
        return pa.table({"doc_id": pa.array(whole["doc_id"], mask=~whole["known"]), "n_tokens": pa.array(n), "score": pa.array(score, mask=n == 0)})

    schema = "share long, chunk long, data binary"
    return texts.mapInArrow(deal, schema).groupBy("share").applyInArrow(count, schema).groupBy("chunk").applyInArrow(gather, "doc_id long, n_tokens long, score double")
