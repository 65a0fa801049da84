"""Derived archive records: metadata and plain text for each captured web response.

For a response record two records are made that refer to it: ``metadata`` with what the HTTP
headers and the page say about it, and ``conversion`` with the page's text.  Both carry the
response's address, date and payload digest, so each can be traced back and checked.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RECORD = ("record_id string, type string, refers_to string, target_uri string, date string, content_type string, "
          "payload_digest string, block_digest string, source_payload_digest string, block binary")
#: A quoted attribute value may hold a ">"; where the quote never ends, the first ">" ends the tag.
TAG = re.compile(r"""<(/?)([A-Za-z][A-Za-z0-9]*)(?:(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+>|[^>]*>)|<[!?][^>]*>""")
UNSEEN = {"script", "style", "template", "noscript", "title"}
BLOCKS = set("""address article aside blockquote br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hr li main nav ol option p pre section table td th tr ul body html""".split())
TITLE = re.compile(r"(?is)<title[^>]*>(.*?)</title\s*>")
HTML, META = re.compile(r"(?i)<html[^>]*"), re.compile(r"(?i)<meta[^>]*")
LANGUAGE = re.compile(r"""(?i)\slang\s*=\s*["']?([A-Za-z-]+)""")
CHARSET = re.compile(r"(?i)charset\s*=\s*[\"']?([\w.:-]+)")
CHUNK = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")


def digest(data: bytes) -> str:
    """SHA-1 as archives write it: in base 32 after the name."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_text(page: str) -> str:
    """Visible text of an HTML page, a line for each block, white space collapsed."""
    page = " ".join(page.split())
    parts, at, end = [], 0, page.rfind(">") + 1
    comments_end = page.rfind("-->")
    while match := TAG.search(page, at, end):
        start, stop = match.span()
        parts.append(page[at:start])
        at = stop
        if name := match[2]:
            name = name.lower()
            if name in BLOCKS:
                parts.append("\n")
            elif name in UNSEEN and not match[1]:
                close = re.compile(rf"(?i)</{name}").search(page, at)
                at = close.start() if close else len(page)
        elif page.startswith("<!--", start):
            at = page.find("-->", start + 4) + 3 if start + 4 <= comments_end else len(page)
    parts.append(page[at:])
    lines = (" ".join(line.split()) for line in html.unescape("".join(parts)).split("\n"))
    return "\n".join(line for line in lines if line)


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers (names in lower case, in their order, repeats too) and payload of an HTTP response."""
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(k.strip().lower(), v.strip()) for k, _, v in (line.partition(":") for line in lines)], payload


def unchunked(data: bytes) -> bytes:
    """The joined chunks of a chunked transfer; data that is not chunked stays as it is."""
    parts, at = [], 0
    while match := CHUNK.match(data, at):
        at = match.end() + int(match[1], 16)
        if at == match.end():
            return b"".join(parts)
        parts.append(data[match.end() : at])
        at += 2
    return b"".join(parts) if parts and at >= len(data) else data


def inflated(data: bytes) -> bytes:
    """Unpacked gzip or deflate data, up to where it breaks off; data that is not packed stays as it is."""
    parts, stream = [], zlib.decompressobj(47)  # a gzip or zlib header
    try:
        for low in range(0, len(data), 4096):
            piece = data[low : low + 4096]
            while piece:
                parts.append(stream.decompress(piece))
                piece = stream.unused_data
                if stream.eof:
                    stream = zlib.decompressobj(47)
    except zlib.error:
        if not any(parts):
            try:
                return zlib.decompress(data, -15)  # deflate without a header
            except zlib.error:
                return data
    return b"".join(parts)


def header(headers: list[tuple[str, str]], name: str) -> str:
    """The values of all headers of a name, joined as HTTP joins them."""
    return ", ".join(value for key, value in headers if key == name)


def decoded(payload: bytes, headers: list[tuple[str, str]]) -> bytes:
    """The payload without the encodings that the headers name; archives may have undone them already."""
    named = f"{header(headers, 'content-encoding')},{header(headers, 'transfer-encoding')}".lower()
    for encoding in reversed([e.strip() for e in named.split(",")]):
        if encoding == "chunked":
            payload = unchunked(payload)
        elif encoding in ("gzip", "x-gzip", "deflate"):
            payload = inflated(payload)
    return payload


def in_tag(tag: re.Pattern, attribute: re.Pattern, page: str) -> re.Match | None:
    """The first match of ``attribute`` inside a ``tag``, anywhere in the page."""
    return next((found for t in tag.finditer(page) if (found := attribute.search(t[0]))), None)


def derive(record_id: str, target_uri: str | None, date: str | None, block: bytes) -> list[dict]:
    """The metadata and the conversion record of one response."""
    status, headers, stored = split_response(block)
    payload = decoded(stored, headers)
    content_type = header(headers, "content-type")
    charset = (CHARSET.search(content_type) or CHARSET.search(payload[:1024].decode("latin-1"))
               or in_tag(META, CHARSET, payload.decode("latin-1")))
    try:
        page = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = payload.decode("utf-8", "replace")
    is_page = "html" in content_type.lower() or not content_type
    text = (page_text(page) if is_page else page).encode("utf-8", "replace")
    title, language = TITLE.search(page), in_tag(HTML, LANGUAGE, page)
    fields = [("http-status", status), *((f"http-header-{k}", v) for k, v in headers),
              ("title", " ".join(html.unescape(title[1]).split()) if title else ""),
              ("language", language[1].lower() if language else "")]
    about = "".join(f"{k}: {v}\r\n" for k, v in fields if v).encode("utf-8", "replace")
    source = digest(stored)
    return [{
        "record_id": f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{record_id} {kind}')}>", "type": kind, "refers_to": record_id,
        "target_uri": target_uri, "date": date, "content_type": media, "payload_digest": own, "block_digest": own,
        "source_payload_digest": source, "block": data,
    } for kind, media, data, own in (("metadata", "application/warc-fields", about, digest(about)),
                                     ("conversion", "text/plain", text, digest(text)))]


def derived_records(responses: DataFrame) -> DataFrame:
    """Two records for each response (record_id, target_uri, date: string, block: binary, the HTTP response).

    A response without block has an empty payload and still gets both; a null record_id gives
    a null refers_to; repeated rows give repeated records with equal ids.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                rows = batch.slice(low, 256).to_pylist()
                yield pa.RecordBatch.from_pylist([record for r in rows for record in derive(
                    r["record_id"], r["target_uri"], r["date"], r["block"] or b"")], schema=schema)

    return responses.select("record_id", "target_uri", "date", "block").mapInArrow(scan, RECORD)


def record_bytes(record: dict) -> bytes:
    """A derived record in the WARC 1.1 format."""
    fields = [("WARC-Type", "type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
              ("WARC-Target-URI", "target_uri"), ("WARC-Date", "date"), ("WARC-Block-Digest", "block_digest"),
              ("WARC-Payload-Digest", "payload_digest"), ("WARC-Source-Payload-Digest", "source_payload_digest"),
              ("Content-Type", "content_type")]
    head = "".join(f"{name}: {record[key]}\r\n" for name, key in fields if record[key] is not None)
    block = record["block"]
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
