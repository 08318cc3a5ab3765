"""Reader for legacy ARC web archives, versions 1 and 2 (Burner and Kahle, "Arc File Format", 1996).

Each record starts with a space-delimited header line whose last field is the content length in bytes.
The first record is a version block, which determines the header fields of the remaining records.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

# Header field names by ARC version.
HEADER_FIELDS = {
    1: ("url", "ip_address", "date", "content_type", "length"),
    2: (
        "url",
        "ip_address",
        "date",
        "content_type",
        "result_code",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}

_VERSION_BLOCK_PREFIX = b"filedesc:"
_MAX_HEADER_BYTES = 1 << 24
_READ_CHUNK_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when an archive's framing is invalid, so the remaining records cannot be read reliably."""


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record with its `offset` in the uncompressed file. `truncated` is set if the file ends mid-record."""

    offset: int
    url: str
    ip_address: str | None
    date: datetime
    content_type: str | None
    content: bytes
    truncated: bool

    @property
    def is_version_block(self) -> bool:
        return self.url.startswith(_VERSION_BLOCK_PREFIX.decode())


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records from one or more concatenated archives, using only declared lengths to find record boundaries."""
    version, position = None, 0
    while line := stream.readline(_MAX_HEADER_BYTES):
        offset, position = position, position + len(line)
        if line.isspace():
            continue
        declared_length = line.rsplit(None, 1)[-1]
        if not declared_length.isdigit():
            raise CorruptArchiveError(f"no record starts at byte {offset}")
        content = read_up_to(stream, int(declared_length))
        position += len(content)
        if line.startswith(_VERSION_BLOCK_PREFIX):
            version = {b"1": 1, b"2": 2}.get(content.partition(b" ")[0])
        if version is None:
            raise CorruptArchiveError(
                f"no block of a known version stands before byte {position}"
            )
        yield _parse_record(offset, line, HEADER_FIELDS[version], content)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes or until EOF, in chunks so that a corrupt length cannot cause a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_record(
    offset: int, header_line: bytes, field_names: tuple[str, ...], content: bytes
) -> ArcRecord:
    # Split from the right because some crawlers left unescaped spaces in URLs.
    values = (
        header_line.rstrip().decode(errors="replace").rsplit(" ", len(field_names) - 1)
    )
    if len(values) < len(field_names):
        raise CorruptArchiveError(
            f"the header at byte {offset} has {len(values)} fields, not {len(field_names)}"
        )
    fields = dict(zip(field_names, values))
    try:
        # Some crawlers omitted the seconds, and others added fractional seconds.
        date = datetime.strptime(fields["date"].ljust(14, "0")[:14], "%Y%m%d%H%M%S")
    except ValueError:
        raise CorruptArchiveError(
            f"the header at byte {offset} has no valid date"
        ) from None
    return ArcRecord(
        offset=offset,
        url=fields["url"].replace(" ", "%20").replace("\r", "%0D"),
        ip_address=(
            None if fields["ip_address"] in ("-", "0.0.0.0") else fields["ip_address"]
        ),
        date=date,
        content_type=(
            None
            if fields["content_type"] in ("-", "no-type")
            else fields["content_type"]
        ),
        content=content,
        truncated=len(content) < int(fields["length"]),
    )
