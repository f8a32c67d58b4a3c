"""Serialize and parse WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

# Standard profile URI for a revisit whose payload is identical to another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"


def compute_digest(*parts: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, prefixed with `sha1:`."""
    return (
        "sha1:"
        + base64.b32encode(
            hashlib.sha1(b"".join(parts), usedforsecurity=False).digest()
        ).decode()
    )


def build_warcinfo_record(file_name: str, date: str, compression_level: int) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers,
        b"software: granary\r\nformat: WARC File Format 1.1\r\n",
        compression_level,
    )


def build_page_record(
    page: dict,
    original: dict | None,
    occurrence: int,
    date: str,
    compression_level: int,
) -> bytes:
    """Build a response record with the page's `payload`, or a revisit record if `original` is given.

    Both `page` and `original` must have a `page_id` and a `url`.
    """
    payload = page["payload"]
    digest = compute_digest(page["payload"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page["page_id"], digest, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "WARC-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, original["page_id"], digest, 0),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    return _build_gzip_member(
        headers,
        http_headers + _BLANK_LINE + (b"" if original else payload),
        compression_level,
    )


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"


def _target_uri(page: dict) -> str:
    return (
        quote(page["url"], safe=string.punctuation)
        if page["url"]
        else f"urn:page:{page['page_id']}"
    )


def _build_gzip_member(
    headers: dict[str, object], block: bytes, compression_level: int
) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [f"{name}: {value}" for name, value in headers.items() if value is not None]
    )
    return gzip.compress(
        b"".join([_VERSION, header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        mtime=0,
    )


def read_pages(compressed: BinaryIO) -> Iterator[dict]:
    """The responses and revisits of an archive. A record that is cut or does not match its digests is a ValueError."""
    with gzip.open(compressed) as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"expected a WARC record, found {version[:40]!r}")
            fields = (
                line.decode().partition(":")
                for line in iter(lambda: stream.readline().rstrip(), b"")
            )
            headers = {name.lower(): value.strip() for name, _, value in fields}
            block = stream.read(int(headers["content-length"]))
            if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
                raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
            _verify_digest(headers, "warc-block-digest", block)
            if headers["warc-type"] in ("response", "revisit"):
                yield _parse_page(headers, block)


def _verify_digest(headers: dict[str, str], name: str, content: bytes) -> None:
    if headers.get(name, "").startswith("sha1:") and headers[name] != compute_digest(
        content
    ):
        raise ValueError(
            f"record {headers.get('warc-record-id')} does not match its {name}"
        )


def _parse_page(headers: dict[str, str], block: bytes) -> dict:
    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    payload = (
        block.partition(_BLANK_LINE)[2] if headers["warc-type"] == "response" else None
    )
    if payload is not None:
        _verify_digest(headers, "warc-payload-digest", payload)
    return {
        "page_id": get_int_header("warc-page-id"),
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "payload": payload,
        "payload_bytes": (
            get_int_header("warc-payload-length") if payload is None else len(payload)
        ),
        "payload_digest": headers.get("warc-payload-digest"),
        "refers_to": get_int_header("warc-refers-to-page-id"),
        "refers_to_record": headers.get("warc-refers-to"),
    }
