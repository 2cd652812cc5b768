"""Token ids in bit-plane-shuffled, zstandard-compressed chunks.

Documents are encoded in ascending id order and their ids cut into chunks of a
fixed size.  A chunk is transposed into bit planes -- the lowest bit of all its
ids, then the next bit, ... -- and each plane is compressed on its own, so the
high bits, which hardly change, take almost no room.

A dataset is a folder of Parquet files with one row per chunk and the chunk
index beside the planes: shard, number of the chunk, ids in it, and the
documents that end in it with the position of their ends.  Shards follow each
other in id order.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import bounded_batches

#: Ids in a chunk; a multiple of 8.
CHUNK_IDS = 1 << 16
END_ID = 0
#: Words whose ids a worker remembers before it starts afresh.
MAX_REMEMBERED = 1_000_000

CHUNK = "shard int, chunk int, n_ids int, doc_ids array<bigint>, doc_ends array<int>, planes array<binary>"

_SPACES_MEET = re.compile(r" (?:\s|\Z)|\s ")
_TAIL = re.compile(r"[!#$%&()*,./:;?|-]{1,4}\Z")


def pack_planes(ids: np.ndarray, level: int = 3) -> list[bytes]:
    """Bit planes of ``ids``, each compressed, lowest bit first; planes above the highest set bit are left out."""
    padded = np.zeros(-(-len(ids) // 8) * 8, np.uint32)
    padded[: len(ids)] = ids
    pack = zstandard.ZstdCompressor(level=level).compress
    top = int(padded.max(initial=0)).bit_length()
    return [pack(np.packbits(((padded >> np.uint32(k)) & np.uint32(1)).astype(np.uint8)).tobytes()) for k in range(top)]


def unpack_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that :func:`pack_planes` was given."""
    ids = np.zeros(n_ids, np.uint32)
    for k, plane in enumerate(planes):
        bits = np.unpackbits(np.frombuffer(zstandard.ZstdDecompressor().decompress(plane), np.uint8), count=n_ids)
        ids |= bits.astype(np.uint32) << np.uint32(k)
    return ids


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer never joins a word with what precedes the space before
    it, so the ids of a text are those of its words, each with its space.
    Where a space meets other white space, or the name of a special token
    occurs, that does not hold, and the text is encoded whole.
    """

    def __init__(self, path: str, remembered: int = MAX_REMEMBERED):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([_SPACES_MEET.pattern, *special]))
        #: Token ids that start with a space, as only the first one of a word does.
        self.opens = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Remember words; one that ends in punctuation is made of its stem and the punctuation."""
        tails = {w: m for w in words if (m := _TAIL.search(w)) and m.start() and w[m.start() - 1].isalnum()}
        stems = {w: w[: m.start()] for w, m in tails.items()}
        new = [w for w in (words - stems.keys()) | set(stems.values()) if w not in self.known]
        if new:
            ids = np.frombuffer(self._ids([" " + " ".join(new)])[0], np.uint32)
            cuts = [*np.flatnonzero(self.opens[ids]).tolist(), len(ids)]
            raw = ids.tobytes()
            self.known.update((w, raw[4 * i : 4 * j]) for w, i, j in zip(new, cuts, cuts[1:], strict=False))
        for w, m in tails.items():
            if m[0] not in self.tails:
                self.tails[m[0]] = self._ids([m[0]])[0]
            self.known[w] = self.known[stems[w]] + self.tails[m[0]]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if self.whole.search(text):
            return self._ids([text])[0]
        first, *words = text.split(" ")
        if not words:
            return self._ids([first])[0]
        if new := set(words).difference(self.known):
            if len(self.known) > self.remembered:
                self.known.clear()
                self.tails.clear()
                new = set(words)
            self._learn(new)
        return self._ids([first])[0] + b"".join(map(self.known.__getitem__, words))


_ENCODERS: dict[tuple[str, int], WordEncoder] = {}


def encoder(path: str, remembered: int = MAX_REMEMBERED) -> WordEncoder:
    """One encoder per Python worker, so that tasks share what it remembers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if (path, remembered) not in _ENCODERS:
        _ENCODERS[path, remembered] = WordEncoder(path, remembered)
    return _ENCODERS[path, remembered]


def write_token_chunks(docs: DataFrame, path: str, tokenizer: str, chunk_ids: int = CHUNK_IDS, remembered: int = MAX_REMEMBERED) -> None:
    """Write the ids of every text to the folder ``path``.

    ``docs`` has doc_id and text.  Each document ends with id 0; a null or
    empty text is that id alone.  Documents are in ascending doc_id order,
    null first; rows with the same id are in order of their text.  A worker
    remembers the ids of up to ``remembered`` words: fewer take less memory and more time.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, n = encoder(tokenizer, remembered).encode, TaskContext.get().partitionId(), 0
        held, docs_here, ends_here = bytearray(), [], []

        def row(size: int) -> pa.RecordBatch:
            here = sum(e <= size for e in ends_here)
            planes = pack_planes(np.frombuffer(bytes(held[: 4 * size]), np.uint32))
            out = pa.RecordBatch.from_pylist(
                [{"shard": shard, "chunk": n, "n_ids": size, "doc_ids": docs_here[:here], "doc_ends": ends_here[:here], "planes": planes}], schema=arrow
            )
            del held[: 4 * size], docs_here[:here], ends_here[:here]
            ends_here[:] = [e - size for e in ends_here]
            return out

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held += encode(text.as_py()) + END_ID.to_bytes(4, "little")
                docs_here.append(doc)
                ends_here.append(len(held) // 4)
                while len(held) >= 4 * chunk_ids:
                    yield row(chunk_ids)
                    n += 1
        if held:
            yield row(len(held) // 4)

    arrow = pa.schema(
        [("shard", pa.int32()), ("chunk", pa.int32()), ("n_ids", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int32())), ("planes", pa.list_(pa.binary()))]
    )
    bounded_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_order.mapInArrow(chunks, CHUNK).write.option("compression", "uncompressed").parquet(path)


def read_token_documents(chunks: DataFrame) -> DataFrame:
    """Documents of a folder that :func:`write_token_chunks` wrote, read with Spark.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (checksum of its ids as little-endian unsigned 32-bit integers).
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, at, size, crc = None, 0, 0, 0
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                if r["shard"] != shard:
                    shard, at, size, crc = r["shard"], 0, 0, 0
                ids, done = unpack_planes(r["planes"], r["n_ids"]), 0
                for doc, end in zip(r["doc_ids"], r["doc_ends"], strict=True):
                    crc, size = zlib.crc32(ids[done:end], crc), size + end - done
                    out.append((doc, shard, at, size, crc))
                    at, size, crc, done = at + size, 0, 0, end
                crc, size = zlib.crc32(ids[done:], crc), size + len(ids) - done
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "shard", "start", "n_tokens", "ids_crc32"])

    sizes = {r.shard: r.n for r in chunks.groupBy("shard").agg(F.sum("n_ids").alias("n")).collect()}  # one row per file written
    before, total = [], 0
    for shard in sorted(sizes):
        before.append((shard, total))
        total += sizes[shard]
    offsets = chunks.sparkSession.createDataFrame(before or [(0, 0)], "shard int, before long")
    rows = chunks.repartition("shard").sortWithinPartitions("shard", "chunk").mapInArrow(documents, "doc_id long, shard int, start long, n_tokens long, ids_crc32 long")
    return rows.join(F.broadcast(offsets), "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
