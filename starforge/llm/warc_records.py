"""Serialize pages as WARC 1.1 records and parse records from a stream."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# Profile URI defined by the WARC standard for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    fields = {
        "WARC-Record-ID": _record_id(name, date),
        "Content-Type": "application/warc-fields",
    }
    block = b"software: starforge\r\nformat: WARC File Format 1.1\r\n"
    return _build_record("warcinfo", date, fields, block)


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record with the page's `payload`, or a revisit if it has an `original`.

    `copy` is the 1-based row number among rows with the same `page_id` and payload.
    """
    payload = page["payload"]
    original = page["original"]
    digest = _digest(payload)
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    fields = {
        "WARC-Record-ID": _record_id(page["page_id"], page["copy"], digest, date),
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original is None:
        return _build_record("response", date, fields, http_header + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["page_id"], 1, digest, date),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _build_record("revisit", date, fields, http_header)


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield responses and revisits from an uncompressed stream. Raises ValueError if corrupt."""
    while version := stream.readline():
        if version.rstrip() != _VERSION.encode():
            raise ValueError(f"A record begins with {version[:20]!r}")
        fields = _parse_header_fields(
            list(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        )
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(4) != _BLANK_LINE
            or _digest(block) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(f"The record {fields['WARC-Record-ID']} is damaged")
        if fields["WARC-Type"] in ("response", "revisit"):
            yield _parse_page(fields, block)


def _parse_page(fields: Mapping[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(_BLANK_LINE)
    is_response = fields["WARC-Type"] == "response"
    if is_response and _digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} doesn't match its digest"
        )
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(
            _parse_header_fields(http_header.split(b"\r\n")[1:])["Content-Length"]
        ),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }


def _build_record(record_type: str, date: str, fields: Mapping, block: bytes) -> bytes:
    integrity_fields = {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = _format_header(
        _VERSION,
        {"WARC-Type": record_type, "WARC-Date": date, **fields, **integrity_fields},
    )
    return header + block + _BLANK_LINE


def _format_header(first_line: str, fields: Mapping) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Make a URL header-safe by percent-encoding whitespace, control and non-ASCII characters."""
    return quote(url, safe=string.punctuation) if url else "about:blank"
