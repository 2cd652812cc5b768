"""Derived WARC records of archived web responses.

Every response gives a metadata record, which keeps the headers and digest of
its source, and a conversion record with the page's plain text.  Both refer to
the response by its id and name each other, so the three stay linked when they
are stored apart.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.main_text import text_blocks

RECORD = (
    "type string, record_id string, refers_to string, concurrent_to string, target_uri string, date string, "
    "content_type string, source_digest string, block_digest string, block string"
)
RECORD_END = "\r\n\r\n"


def digest(data: bytes) -> str:
    """SHA-1 in base 32, the usual form of WARC digests."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def parse_response(http: bytes | None) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers by lower-case name, and body of an HTTP response; without headers all of it is the body."""
    head, gap, body = (http or b"").partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        return "", {}, http or b""
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: dict[str, str] = {}
    for name, colon, value in (x.partition(":") for x in lines):
        if colon:
            key = name.strip().lower()
            headers[key] = f"{headers[key]}, {value.strip()}" if key in headers else value.strip()
    return status, headers, body


def page_source(headers: dict[str, str], body: bytes) -> str:
    """Decoded body; damaged compression or text is read as far as it goes."""
    if headers.get("content-encoding", "").lower() in ("gzip", "x-gzip"):
        try:
            body = gzip.decompress(body)
        except (OSError, EOFError, zlib.error):
            body = zlib.decompressobj(31).decompress(body) if body[:2] == b"\x1f\x8b" else body
    charset = re.search(r"charset=\"?([\w.:-]+)", headers.get("content-type", ""), re.I)
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derive(record_id: str | None, uri: str | None, date: str | None, http: bytes | None) -> list[tuple]:
    """The metadata and the conversion record of one response, as :data:`RECORD`."""
    status, headers, body = parse_response(http)
    source = digest(body)
    name = lambda kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {uri} {date} {source} {kind}')}>"
    fields = {"source-status": status, "source-payload-digest": source} | {f"source-header-{k}": v for k, v in headers.items()}
    metadata = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    text = "\n".join(b.text() for b in text_blocks(page_source(headers, body)))
    made = (("metadata", "application/warc-fields", metadata), ("conversion", "text/plain; charset=utf-8", text))
    other = {"metadata": "conversion", "conversion": "metadata"}
    return [(kind, name(kind), record_id, name(other[kind]), uri, date, form, source, digest(block.encode()), block) for kind, form, block in made]


def derived_records(responses: DataFrame) -> DataFrame:
    """Two records per response (record_id, target_uri, date, http).

    ``http`` is the archived response with its headers.  A null or empty
    response gives records with empty text; null ids and addresses stay null.
    Equal responses give equal records.
    """

    @F.pandas_udf(f"array<struct<{', '.join(f.replace(' ', ': ') for f in RECORD.split(', '))}>>")
    def derived(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        names = [f.split()[0] for f in RECORD.split(", ")]
        for columns in batches:
            yield pd.Series([[dict(zip(names, r, strict=True)) for r in derive(*row)] for row in zip(*columns, strict=True)], dtype=object)

    text = lambda c: F.col(c).cast("string")
    return responses.select(F.explode(derived(text("record_id"), text("target_uri"), text("date"), F.col("http").cast("binary"))).alias("r")).select("r.*")


def warc_record(record: DataFrame) -> Column:
    """A row of :func:`derived_records` in WARC form, without the record's end."""
    c = record.__getitem__
    headers = (
        ("WARC-Type", c("type")), ("WARC-Record-ID", c("record_id")), ("WARC-Refers-To", c("refers_to")), ("WARC-Concurrent-To", c("concurrent_to")),
        ("WARC-Target-URI", c("target_uri")), ("WARC-Date", c("date")), ("WARC-Block-Digest", c("block_digest")), ("Content-Type", c("content_type")),
        ("Content-Length", F.octet_length(c("block")).cast("string")),
    )
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers]  # null where the value is
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.0"), *lines), F.lit("\r\n\r\n"), c("block"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files, one per partition."""
    lines = records.select(warc_record(records).alias("value"))
    lines.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)
