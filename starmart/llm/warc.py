"""Parse and serialise WARC 1.1 web archive records (ISO 28500:2017)."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from starmart.llm.arc import CorruptArchiveError, read_up_to

HTTP_RESPONSE = "application/http;msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HEADER_TERMINATOR = re.compile(rb"\n\r?\n")


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format: `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (with the terminating blank line) and payload. Non-HTTP data is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = (
        match.end() if (match := _HEADER_TERMINATOR.search(block)) else len(block)
    )
    return block[:header_end], block[header_end:]


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, omitting headers set to None and adding the block's length and digest."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, b"\r\n\r\n"])


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (with lowercase names) and block, validating lengths and base32 SHA-1 block digests."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {line[:20]!r}")
        headers = _read_headers(stream)
        length = headers.get("content-length", "")
        expected_digest = headers.get("warc-block-digest", "")
        if not length.isdigit() or len(block := read_up_to(stream, int(length))) < int(
            length
        ):
            raise CorruptArchiveError(
                f"record {headers.get('warc-record-id')} lacks its declared length"
            )
        if re.fullmatch(
            "sha1:[A-Z2-7]{32}", expected_digest
        ) and expected_digest != digest(block):
            raise CorruptArchiveError(
                f"record {headers.get('warc-record-id')} does not match its digest"
            )
        yield headers, block


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().rstrip().decode(errors="replace"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.lstrip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.lstrip(" \t")
    return headers
