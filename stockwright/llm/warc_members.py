"""Locate the gzip members of a WARC file, starting from an arbitrary byte offset."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/"
_RECORD_HEADER_PATTERN = re.compile(rb"WARC/\d+\.\d+\r\n(.*?)\r\n\r\n", re.DOTALL)
_RECORD_END_PATTERN = re.compile(rb"[\r\n]*")
# Deflate copies incompressible data verbatim, in blocks of up to this many bytes.
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 2**20
_INFLATE_BYTES = 2**14


class GzipMember(NamedTuple):
    """A byte range and its (headers, block) records. Empty ``records`` marks a corrupt range."""

    start: int
    end: int
    records: list[tuple[dict[str, str], bytes]]


def iter_members_in_range(
    file: pa.NativeFile, start: int, end: int
) -> Iterator[GzipMember]:
    """Yield the members that start in ``start``..``end`` and any corrupt range following each."""
    reader = _BufferedArchiveReader(file)
    member = reader.sure_member(start, end)
    if start == 0 and (member is None or member.start > 0):
        next_member = member or reader.next_member(end, reader.size)
        yield GzipMember(0, next_member.start if next_member else reader.size, [])
    while member and member.start < end:
        next_member = reader.next_member(member.end, reader.size)
        if member.start >= start:
            yield member
            if (
                next_start := next_member.start if next_member else reader.size
            ) > member.end:
                yield GzipMember(member.end, next_start, [])
        member = next_member


class _BufferedArchiveReader:
    """Random-access reader for gzip members, backed by a single buffer."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.size = file.size()
        self._file = file
        self._buffer = b""
        self._buffer_start = 0

    def sure_member(self, start: int, end: int) -> GzipMember | None:
        """Find a top-level member from which a scan reaches every member starting in the range.

        A nested archive is stored verbatim inside its enclosing member, so its members also
        decode. However, a contiguous chain of nested members cannot exceed one stored block. If a
        chain is that short, search backwards until reaching a longer one or the start of the file.
        """
        search_start = start
        lookback = 2 * _MAX_STORED_BLOCK_BYTES
        while (
            (member := self.next_member(search_start, end))
            and search_start
            and not self._chains(member)
        ):
            search_start = max(start - lookback, 0)
            lookback = 2 * lookback
        return member

    def next_member(self, start: int, end: int) -> GzipMember | None:
        """Return the first gzip member that starts in the range and decodes to WARC records."""
        while start < min(end, self.size):
            magic_offset = self._read(
                start, _INFLATE_BYTES + len(_GZIP_MAGIC) - 1
            ).find(_GZIP_MAGIC)
            if magic_offset < 0:
                start += _INFLATE_BYTES
            elif start + magic_offset < end and (
                member := self._member_at(start + magic_offset)
            ):
                return member
            else:
                start += magic_offset + 1
        return None

    def _chains(self, first: GzipMember) -> bool:
        member = first
        while (
            member
            and member.end < self.size
            and member.end - first.start <= _MAX_STORED_BLOCK_BYTES
        ):
            member = self._member_at(member.end)
        return member is not None

    def _member_at(self, start: int) -> GzipMember | None:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        content = bytearray()
        position = start
        while not decompressor.eof:
            chunk = self._read(position, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
            position += len(chunk)
        records = _parse_records(bytes(content))
        return (
            GzipMember(start, position - len(decompressor.unused_data), records)
            if records
            else None
        )

    def _read(self, start: int, num_bytes: int) -> bytes:
        num_bytes = max(min(num_bytes, self.size - start), 0)
        if not 0 <= start - self._buffer_start <= len(self._buffer) - num_bytes:
            self._buffer, self._buffer_start = (
                self._file.read_at(_READ_BYTES, start),
                start,
            )
        return self._buffer[
            start - self._buffer_start : start - self._buffer_start + num_bytes
        ]


def _parse_records(content: bytes) -> list[tuple[dict[str, str], bytes]]:
    """Return (headers, block) per record, or an empty list if any is malformed or truncated."""
    records, position = [], 0
    while position < len(content):
        if not (header_match := _RECORD_HEADER_PATTERN.match(content, position)):
            return []
        lines = re.sub(
            r"\r\n[ \t]+", " ", header_match[1].decode(errors="replace")
        ).split("\r\n")
        fields = (line.partition(":") for line in lines)
        headers = {
            name.strip().lower(): value.strip(" \t") for name, _, value in fields
        }
        content_length = headers.get("content-length", "")
        if "warc-type" not in headers or not re.fullmatch(
            r"[0-9]{1,18}", content_length
        ):
            return []
        if (block_end := header_match.end() + int(content_length)) > len(content):
            return []
        records.append((headers, content[header_match.end() : block_end]))
        position = _RECORD_END_PATTERN.match(content, block_end).end()
    return records
