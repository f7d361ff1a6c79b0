"""Serialize and parse WARC 1.1 (ISO 28500) records."""

import hashlib
import string
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Standard profile URI for a revisit whose payload matches an earlier response.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_REQUEST, _RESPONSE, _METADATA = range(3)


class Page(NamedTuple):
    """A page to archive. `capture` and `original` are 32-digit hex capture ids."""

    capture: str
    page_id: int | None
    url: str | None
    payload: bytes
    digest: str
    original: str | None
    original_url: str | None


class Record(NamedTuple):
    """A parsed WARC record. For HTTP messages, the payload is the body after `http_head`."""

    record_id: str
    record_type: str
    url: str | None
    date: str | None
    concurrent_to: list[str]
    refers_to: str | None
    http_head: str | None
    fields: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def serialize_capture(page: Page, date: str) -> list[bytes]:
    """Serialize a page as request, response (or revisit) and metadata records."""
    url = _escape_header_url(page.url)
    common = f"WARC-Date: {date}\r\nWARC-Target-URI: {url}\r\n"
    concurrent = {"WARC-Concurrent-To": _record_id(page.capture, _RESPONSE)}

    def build_record(
        role: int, kind: str, mime_type: str, headers: Mapping, block: bytes
    ) -> bytes:
        extra = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
        head = (
            f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {_record_id(page.capture, role)}\r\n"
            f"{common}{extra}Content-Type: {mime_type}\r\nContent-Length: {len(block)}\r\n\r\n"
        )
        return b"".join([head.encode(), block, b"\r\n\r\n"])

    host, _, path = url.partition("#")[0].partition("://")[2].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    response = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page.payload)}\r\n\r\n"
    ).encode()
    warc_headers = {"WARC-Payload-Digest": f"sha256:{page.digest}"}
    if page.original in (None, page.capture):
        kind, response = "response", response + page.payload
    else:
        kind = "revisit"
        warc_headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        warc_headers["WARC-Refers-To"] = _record_id(page.original, _RESPONSE)
        warc_headers["WARC-Refers-To-Target-URI"] = _escape_header_url(
            page.original_url
        )
    fields = b"" if page.page_id is None else f"page-id: {page.page_id}\r\n".encode()
    return [
        build_record(
            _REQUEST,
            "request",
            "application/http; msgtype=request",
            concurrent,
            request,
        ),
        build_record(
            _RESPONSE,
            kind,
            "application/http; msgtype=response",
            warc_headers,
            response,
        ),
        build_record(
            _METADATA, "metadata", "application/warc-fields", concurrent, fields
        ),
    ]


def parse_records(stream: BinaryIO, include_payloads: bool) -> Iterator[Record]:
    """Yield records from an uncompressed archive. Raise `ValueError` on a malformed record."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("Expected the start of a record")
        header_pairs = _read_headers(stream)
        headers = dict(header_pairs)
        length = headers.get("content-length", "")
        if not (
            length.isdecimal()
            and "warc-record-id" in headers
            and "warc-type" in headers
        ):
            raise ValueError("A record lacks its id, type or length")
        payload = stream.read(int(length))
        if len(payload) < int(length):
            raise ValueError("The last record is cut off")

        mime_type = headers.get("content-type", "").lower()
        http_head = None
        fields = None
        if mime_type.startswith("application/http"):
            http_head, payload = _split_message(payload)
        elif mime_type.startswith("application/warc-fields"):
            fields = payload.decode(errors="replace")
        yield Record(
            headers["warc-record-id"],
            headers["warc-type"].lower(),
            headers.get("warc-target-uri", "").strip("<>") or None,
            headers.get("warc-date"),
            [value for name, value in header_pairs if name == "warc-concurrent-to"],
            headers.get("warc-refers-to"),
            http_head,
            fields,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            payload if include_payloads else None,
        )


def _read_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    header_pairs = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and header_pairs:
            name, value = header_pairs.pop()
            value = f"{value} {line.strip()}"
        else:
            name, _, value = line.partition(":")
        header_pairs.append((name.lower(), value.strip()))
    return header_pairs


def _split_message(message: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into head and body. Some servers end lines with LF instead of CRLF."""
    head, _, body = message.partition(b"\r\n\r\n")
    if b"\n\n" in head:
        head, _, body = message.partition(b"\n\n")
    return head.decode("latin-1"), body


def _record_id(capture: str, role: int) -> str:
    """Build a deterministic UUIDv8, so a revisit can derive the id of its original response."""
    prefix = f"{capture[:8]}-{capture[8:12]}-8{capture[12:15]}-8{capture[15:18]}-{capture[18:29]}"
    return f"<urn:uuid:{prefix}{role}>"


def _escape_header_url(url: str | None) -> str:
    """Percent-encode whitespace and non-ASCII characters so the URL cannot terminate a header."""
    return quote(url or "about:blank", safe=string.punctuation)
