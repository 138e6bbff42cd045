"""Build and parse WARC 1.1 records, each compressed as a separate gzip member to allow random access."""

import base64
import string
import uuid
import zlib
from collections.abc import Mapping
from urllib.parse import quote

COMPRESSION_LEVEL = 3

_GZIP_WBITS = 31
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_HEADER_TERMINATOR = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
    }
    fields |= {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _build_record(
        fields, b"software: telegrid\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record with the page's ``payload``, or a revisit record without it if ``refers_to`` is set."""
    digest = page["payload_digest"]
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(date, page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if page["refers_to"] is not None:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                date, page["refers_to"], page["referred_url"], digest
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(page["referred_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    return _build_record(
        fields,
        _HTTP_HEADER_TEMPLATE.format(page["payload_bytes"]).encode() + page["payload"],
    )


def parse_record(member: bytes) -> dict:
    """Parse a record into ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` and ``payload``."""
    header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_HEADER_TERMINATOR)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": (
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload_digest": base64.b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        "payload": body[
            body.index(_HEADER_TERMINATOR)
            + len(_HEADER_TERMINATOR) : int(fields["Content-Length"])
        ],
    }


def _build_record(fields: Mapping, block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join([header, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]),
        COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters so that the URL is safe in a header."""
    return quote(url, safe=string.punctuation) if url else _PLACEHOLDER_URL
