"""Encode and decode WARC 1.1 response and revisit records, with one gzip member per record."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PAGE_URN = "urn:tastemill:page:"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WINDOW = 31
_READ_BYTES = 1 << 15


def encode(page: dict, record_name: str) -> bytes:
    """Encode a page as a gzipped response, or as a payload-free revisit if it has an ``original``.

    ``record_name`` must be unique. Originals use their payload digest instead, so that revisits can
    derive the record ID they refer to.
    """
    payload = page["payload"]
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    name = page["digest"].hex() if page["is_original"] else record_name
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(page, name),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": _format_digest(page["digest"]),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(original, page["digest"].hex()),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": original["date"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _format_header("WARC/1.1", fields) + block + _BLANK_LINE,
        compresslevel=6,
        mtime=0,
    )


def decode(record: bytes) -> dict | None:
    """Parse a response or revisit record. Return None for other types; raise if it is corrupt."""
    fields, body = _parse_header(record)
    if (kind := fields["warc-type"]) not in ("response", "revisit"):
        return None
    content_length = int(fields["content-length"])
    http_headers, payload = _parse_header(body[:content_length])
    digest = hashlib.sha1(payload).digest()
    expected_digest = base64.b32decode(
        fields["warc-payload-digest"].removeprefix("sha1:")
    )
    if (
        body[content_length:] != _BLANK_LINE
        or kind == "response"
        and digest != expected_digest
    ):
        raise ValueError(f"record {fields['warc-record-id']} is damaged")
    return {
        "page_id": _parse_page_id(fields["warc-record-id"]),
        "url": fields["warc-target-uri"],
        "date": fields["warc-date"],
        "record_type": kind,
        "payload_bytes": (
            len(payload)
            if kind == "response"
            else int(http_headers.get("content-length", 0))
        ),
        "payload_digest": expected_digest.hex(),
        "refers_to": _parse_page_id(fields.get("warc-refers-to", "")),
        "payload": payload if kind == "response" else None,
    }


def iter_gzip_members(source: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or source.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        parts = [decompressor.decompress(buffer)]
        length = len(buffer)
        while not decompressor.eof:
            if not (buffer := source.read(_READ_BYTES)):
                raise ValueError(f"the archive ends within the record at byte {offset}")
            parts.append(decompressor.decompress(buffer))
            length += len(buffer)
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), b"".join(parts)
        offset += length - len(buffer)


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}, body


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _format_record_id(page: dict, name: str) -> str:
    return f"<{_PAGE_URN}{'' if page['page_id'] is None else page['page_id']}:{name}>"


def _parse_page_id(record_id: str) -> int | None:
    match = re.match(rf"<{_PAGE_URN}(-?\d+):", record_id)
    return int(match[1]) if match else None


def _target_uri(page: dict) -> str:
    """Return the page URL, escaping spaces and control characters to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
