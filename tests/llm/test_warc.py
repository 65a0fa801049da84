"""Derived archive records: links, digests, text and the written form."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib

from carelake.llm.warc import derive, derived_records, digest, page_text, record_bytes

HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nServer: made up\r\n\r\n"
PAGE = ("<html lang=de><title>A &amp; B</title><style>p{}</style><!-- <p>no</p> --><body><p>One <b>tw</b>o<br>"
        "caf\xe9 &lt;3<script>var x='<p>';</script></body></html>").encode("latin-1")


def test_records_refer_to_their_response_and_can_be_checked(spark):
    rows = [("<r1>", "http://a.example/", "2024-05-01T00:00:00Z", HEAD + PAGE, 1), (None, None, None, None, 2),
            ("<r3>", "http://b.example/x.txt", None, b"HTTP/1.1 404 No\r\ncontent-type: text/plain\r\n\r\nno <b> here", 3)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary, type int")
    found = [r.asDict() for r in derived_records(responses).collect()]
    assert len(found) == 6 and len({r["record_id"] for r in found}) == 6
    about, text = (next(r for r in found if r["refers_to"] == "<r1>" and r["type"] == t) for t in ("metadata", "conversion"))
    assert bytes(text["block"]).decode() == "One two\ncafé <3"
    assert b"http-header-server: made up\r\n" in about["block"] and b"title: A & B\r\nlanguage: de\r\n" in about["block"]
    source = "sha1:" + base64.b32encode(hashlib.sha1(PAGE).digest()).decode()
    assert about["source_payload_digest"] == text["source_payload_digest"] == source
    assert bytes(next(r["block"] for r in found if r["refers_to"] == "<r3>" and r["type"] == "conversion")) == b"no <b> here"
    assert derived_records(responses.limit(0)).count() == 0

    head, _, rest = record_bytes(text).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    assert fields["WARC-Refers-To"] == "<r1>" and fields["WARC-Type"] == "conversion" and rest[len(block):] == b"\r\n\r\n"
    assert fields["WARC-Block-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def test_broken_pages_end():
    assert page_text("<p>a<!-- open <p>b") == "a"
    assert page_text("a<script>b") == "a"
    assert page_text("a < b > c") == "a < b > c"
    assert page_text("") == ""
    assert page_text("<" * 50_000 + "<!--" * 20_000).startswith("<")


def test_language_and_charset_are_found_after_a_long_comment():
    page = f"<!-- {'x' * 9000} --><html class=a lang='fr'><meta charset=latin-1><p>caf\xe9".encode("latin-1")
    about, text = derive("<r>", None, None, b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page)
    assert b"language: fr\r\n" in about["block"] and text["block"].decode() == "café"


def test_encoded_payloads_are_decoded():
    page = b"<html><p>" + b"some text " * 2000 + b"</html>"
    packed, raw = gzip.compress(page), zlib.compressobj(wbits=-15)
    chunked = b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in (packed[:30], packed[30:])) + b"0\r\n\r\n"
    for named, payload in (("Content-Encoding: gzip", packed), ("Content-Encoding: deflate", zlib.compress(page)),
                           ("Content-Encoding: deflate", raw.compress(page) + raw.flush()), ("Content-Encoding: gzip", page),
                           ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunked), ("Transfer-Encoding: chunked", page)):
        _, text = derive("<r>", None, None, f"HTTP/1.1 200 OK\r\n{named}\r\n\r\n".encode() + payload)
        assert text["block"].decode() == ("some text " * 2000).strip(), named
        assert text["source_payload_digest"] == digest(payload)


def test_repeated_headers_stay_in_order():
    head = b"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nContent-Type: text/plain\r\nSet-Cookie: b=2\r\n\r\n"  # made up
    about, _ = derive("<r>", None, None, head + b"x")
    assert [line for line in about["block"].split(b"\r\n") if b"cookie" in line] == [
        b"http-header-set-cookie: a=1", b"http-header-set-cookie: b=2"]


def test_attribute_values_are_read_whole():
    assert page_text("""<p title="a > b">one</p><a href='x>y' id=z>two</a>""") == "one\ntwo"
    assert page_text("<p title=it's>one</p> 'two'") == "one\n'two'"
    assert page_text('<p title="open>one</p>') == "one"
    assert page_text("<a b='" * 30_000 + ">x").endswith("x")
