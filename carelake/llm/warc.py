"""Derived web-archive records: metadata and plain text of archived responses.

Each response record of a crawl yields a ``metadata`` record (status, source headers,
digests, title, links) and, if it holds text, a ``conversion`` record with the plain text.
Both point to the response through ``WARC-Refers-To``.
"""

from __future__ import annotations

import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from carelake.llm.rows import limit_batches

DERIVED_SCHEMA = ("record_id string, warc_type string, refers_to string, target_uri string, warc_date string, "
                  "source_digest string, block_digest string, text string, record binary")

_DROPPED = re.compile(r"<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|nav|header|footer|title|blockquote|pre)\b[^>]*>", re.I)
_TAG = re.compile(r"<[!/?a-zA-Z][^>]*>")
_TITLE = re.compile(r"<title[^>]*>(.*?)</title\s*>", re.S | re.I)
_LINK = re.compile(r"<a\s[^>]*?href\s*=\s*[\"']?([^\"'\s>]+)", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def read_headers(text: str) -> tuple[str, dict[str, str]]:
    """First line and the fields (names lower-cased, repeated ones joined) of a header block."""
    first, *rest = text.replace("\r\n", "\n").split("\n")
    fields: dict[str, str] = {}
    name = None
    for line in rest:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            fields[name] = f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
    return first, fields


def plain_text(page: str) -> str:
    """Visible text of an HTML page, one line for each block element."""
    page = _TAG.sub(" ", _BREAK.sub("\n", _DROPPED.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def join_chunks(body: bytes) -> bytes:
    """Body of a message sent in chunks; one that isn't in chunks (crawlers often join them) stays as it is."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n").match(body, at):
        n = int(size[1], 16)
        if not n:
            return b"".join(parts)
        parts.append(body[size.end():size.end() + n])
        at = size.end() + n + 2
        if at >= len(body):  # cut off
            return b"".join(parts)
    return body


def unpack(body: bytes, coding: str) -> bytes:
    """Undo the gzip or deflate coding of a body, as far as it is intact; others stay as they are."""
    for name in reversed([x.strip().lower() for x in coding.split(",")]):
        if name not in ("gzip", "x-gzip", "deflate"):
            continue
        parts, rest = [], body
        while rest:
            stream = zlib.decompressobj(-15 if name == "deflate" and rest[0] & 15 != 8 else 47)
            try:
                parts.append(stream.decompress(rest))
            except zlib.error:
                break
            rest = stream.unused_data
        body = b"".join(parts) or body
    return body


def digest(block: bytes) -> str:
    return "sha256:" + hashlib.sha256(block).hexdigest()


def _record(kind: str, refers_to: str, source: dict[str, str], content_type: str, block: bytes) -> dict:
    """A derived record; its identifier depends only on its source and kind."""
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
    own = digest(block)
    fields = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", refers_to),
              ("WARC-Target-URI", source.get("warc-target-uri")), ("WARC-Date", source.get("warc-date")),
              ("WARC-Block-Digest", own), ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v) + "\r\n"
    return {"record_id": record_id, "warc_type": kind, "refers_to": refers_to,
            "target_uri": source.get("warc-target-uri"), "warc_date": source.get("warc-date"),
            "source_digest": source.get("warc-payload-digest") or source.get("warc-block-digest"),
            "block_digest": own, "text": block.decode(), "record": head.encode() + block + b"\r\n\r\n"}


def derive(record: bytes | None) -> Iterator[dict]:
    """Metadata and conversion records of one serialised response record."""
    head, _, block = (record or b"").partition(b"\r\n\r\n")
    _, source = read_headers(head.decode("utf-8", "replace"))
    if source.get("warc-type") != "response" or "warc-record-id" not in source:
        return
    if source.get("content-length", "").isdigit():
        block = block[:int(source["content-length"])]
    http, _, body = block.partition(b"\r\n\r\n")
    status, fields = read_headers(http.decode("utf-8", "replace"))
    kind = fields.get("content-type", "")
    charset = _CHARSET.search(kind)
    content = join_chunks(body) if "chunked" in fields.get("transfer-encoding", "").lower() else body
    content = unpack(content, fields.get("content-encoding", ""))
    try:
        page = content.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = content.decode("utf-8", "replace")
    is_html = "html" in kind.lower()
    title = _TITLE.search(page) if is_html else None
    about = [("http-status", status), *((f"http-header-{k}", v) for k, v in fields.items()),
             ("source-payload-digest", source.get("warc-payload-digest")),
             ("source-block-digest", source.get("warc-block-digest")), ("payload-digest", digest(body)),
             ("title", " ".join(html.unescape(title[1]).split()) if title else None),
             *(("outlink", html.unescape(x)) for x in (_LINK.findall(page) if is_html else []))]
    refers_to = source["warc-record-id"]
    yield _record("metadata", refers_to, source, "application/warc-fields",
                  "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in about if v).encode())
    if is_html or kind.lower().startswith("text/") or not kind:
        yield _record("conversion", refers_to, source, "text/plain; charset=utf-8",
                      (plain_text(page) if is_html else page).encode())


def derive_records(responses: DataFrame, record_col: str = "record") -> DataFrame:
    """Derived records of a column of serialised WARC records.

    Every response record gives one ``metadata`` row and, unless its content type is not
    text, one ``conversion`` row. Bodies sent in chunks or compressed are decoded first; digests are those of the stored body. ``record`` is the serialised derived record, ready to be
    concatenated into an archive; ``text`` is its content. NULL, empty and other records
    give no rows. Repeated records give repeated rows. Other columns are ignored.
    """
    limit_batches(responses)
    names = [field.split()[0] for field in DERIVED_SCHEMA.split(", ")]
    types = [pa.string()] * (len(names) - 1) + [pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = [row for record in batch.column(0)[first:first + 256] for row in derive(record.as_py())]
                yield pa.RecordBatch.from_arrays([pa.array([row[n] for row in rows], t)
                                                  for n, t in zip(names, types, strict=True)], names)

    return responses.select(record_col).mapInArrow(run, DERIVED_SCHEMA)
