"""Serialize and parse individual WARC records, and locate record boundaries in gzipped archives."""

from __future__ import annotations

import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# WARC 1.1 profile URI for revisit records with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INFLATE_BYTES = 64 * 1024
_BLANK_LINE = b"\r\n\r\n"
# Some web servers terminate header lines with LF instead of CRLF.
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")


class WarcRecord(NamedTuple):
    """A parsed WARC record. Missing fields are ``None``, as is the ``payload`` of a revisit record."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def format_record(page: dict, record_type: str, date: str) -> bytes:
    """Serialize a page as a WARC record. ``record_type`` is either "response" or "revisit"."""
    digest = page["payload_digest"]
    is_revisit = record_type == "revisit"
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (page["payload"] or b"")
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["refers_to"], digest) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", headers) + block + _BLANK_LINE


def parse_record(record: bytes) -> WarcRecord:
    """Parse a WARC 1.0 or 1.1 record. The payload is the raw body for HTTP messages, otherwise the whole block.

    Uses the declared digest, falling back to the payload's SHA-256. Only SHA-256 digests omit the algorithm prefix.
    """
    headers, body = _parse_message(record)
    record_type = headers.get("warc-type")
    length = _parse_int_header(headers, "content-length")
    if (
        record_type is None
        or length is None
        or len(body) < length
        or body[length:].strip()
    ):
        raise ValueError(
            "Every gzip member of a web archive must hold exactly one whole record."
        )
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _parse_message(body[:length]) if is_http else ({}, body[:length])
    )
    digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
    metadata = (
        _parse_int_header(headers, "page-id"),
        headers.get("warc-target-uri"),
        record_type,
        _parse_int_header(headers, "refers-to-page-id"),
    )
    if record_type == "revisit":
        return WarcRecord(
            *metadata,
            _parse_int_header(http_headers, "content-length"),
            digest or None,
            None,
        )
    actual_digest = hashlib.sha256(payload).hexdigest()
    # Crawlers differ on whether the digest of a chunked body includes the framing.
    if (
        len(digest) == len(actual_digest)
        and digest.lower() != actual_digest
        and "transfer-encoding" not in http_headers
    ):
        raise ValueError(
            f"The payload of record {headers.get('warc-record-id')} does not match its digest."
        )
    return WarcRecord(*metadata, len(payload), digest or actual_digest, payload)


def iter_gzip_members(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each gzip member, holding one in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(INFLATE_BYTES):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or file.read(INFLATE_BYTES)):
                raise ValueError(
                    f"The web archive ends inside the record at offset {offset}."
                )
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body."""
    separator = _HEADER_END_PATTERN.search(message)
    lines = (
        line.partition(":")
        for line in message[: separator.start()]
        .decode(errors="replace")
        .split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, message[
        separator.end() :
    ]


def _parse_int_header(headers: dict[str, str], name: str) -> int | None:
    value = headers.get(name, "")
    return (
        int(value)
        if re.fullmatch("-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
        else None
    )
