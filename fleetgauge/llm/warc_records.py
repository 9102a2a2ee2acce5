"""Serialise and parse WARC 1.1 records (ISO 28500)."""

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in upper-case base32."""
    return b32encode(hashlib.sha1(data).digest()).decode()


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    fields = {
        "WARC-Record-ID": _record_id(name, date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialise_record(
        "warcinfo", fields, b"software: fleetgauge\r\nformat: WARC File Format 1.1\r\n"
    )


def page_record(page: Mapping, date: str) -> bytes:
    """Build a response record or, if the page has an ``original``, a revisit record with only the HTTP header."""
    payload = page["payload"]
    original = page["original"]
    payload_digest = digest(payload)
    header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Record-ID": _record_id(page["page_id"], payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original is None:
        return _serialise_record("response", fields, header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["page_id"], payload_digest, date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _serialise_record("revisit", fields | revisit_fields, header)


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield pages from a decompressed WARC stream. Raises ``ValueError`` on a truncated record or digest mismatch."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or fields["WARC-Block-Digest"] != f"sha1:{digest(block)}"
        ):
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        if fields["WARC-Type"] != "warcinfo":
            yield _parse_page(fields, block)


def _parse_page(fields: Mapping[str, str], block: bytes) -> dict:
    header, _, payload = block.partition(_BLANK_LINE)
    is_revisit = fields["WARC-Type"] == "revisit"
    payload_digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not is_revisit and digest(payload) != payload_digest:
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": int(fields["Page-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["Refers-To-Page-ID"]) if is_revisit else None,
        "payload_bytes": (
            int(header.rpartition(b"Content-Length: ")[2])
            if is_revisit
            else len(payload)
        ),
        "payload_digest": payload_digest,
        "payload": None if is_revisit else payload,
    }


def _serialise_record(warc_type: str, fields: Mapping, block: bytes) -> bytes:
    fields = {
        "WARC-Type": warc_type,
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _record_id(*parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"


def _target_uri(page: Mapping) -> str:
    return (
        _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), page["url"])
        or f"urn:page:{page['page_id']}"
    )
