"""Locate and hash the records of a WARC file, tolerating arbitrary corruption.

A valid record is delimited by its ``Content-Length`` or, in a ``.gz`` file, by its gzip member, so payload content is
never mistaken for a record. A corrupt record extends to the next verified record start, so every byte belongs to
exactly one record. Digests are computed over the bytes as stored.
"""

import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

_CHUNK_BYTES = 1 << 12
_DECOMPRESSED_CHUNK_BYTES = 1 << 16
_READ_AHEAD_BYTES = 1 << 20
# Longer than any start marker or extracted field name, so that neither is missed at a chunk boundary.
_OVERLAP_BYTES = 32

# A gzip member header: magic, deflate and flags.
_GZIP_MEMBER_START = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]")
# A version line followed by the start of a header field.
_PLAIN_RECORD_START = re.compile(rb"WARC/\d\.\d{1,2}\r\n[A-Za-z][\w:-]{2}")
_BLANK_LINE = b"\r\n\r\n"
_FIELD_NAME = re.compile(
    rb"\r\n(WARC-Record-ID|WARC-Target-URI|Content-Length):", re.IGNORECASE
)
_FIELD = re.compile(_FIELD_NAME.pattern + rb"[ \t]*([^\r\n]*)(?=\r\n)", re.IGNORECASE)


class Record(NamedTuple):
    """Metadata of a WARC record. The id and URI are None if missing from the header, which can be of any length."""

    start: int
    length: int
    digest: bytes
    record_id: str | None
    target_uri: str | None


def records(
    file: pa.NativeFile,
    start: int,
    stop: int,
    compressed: bool,
    entry_offset: int | None = 0,
) -> Iterator[Record]:
    """Yield the records that start in ``[start, stop)``, scanning forward from the record at ``entry_offset``.

    Record content is streamed rather than loaded whole. If ``entry_offset`` is None, the scan begins at the first
    record found in the range. This is speculative, since a payload may contain complete records of another archive.
    The guess is confirmed if the records before the range end at that offset.
    """
    reader = _ArchiveReader(file, compressed)
    offset = reader.next_start(start, stop) if entry_offset is None else entry_offset
    while offset < min(stop, reader.size):
        fields, end = reader.sound_record(offset)
        end = end or reader.next_start(offset + 1, reader.size)
        if offset >= start:
            digest = hashlib.sha256()
            deque(map(digest.update, reader.pieces(offset, end)), maxlen=0)
            yield Record(
                offset,
                end - offset,
                digest.digest(),
                *map(fields.get, [b"warc-record-id", b"warc-target-uri"]),
            )
        offset = end


class _ArchiveReader:
    def __init__(self, file: pa.NativeFile, compressed: bool):
        self.size = file.size()
        self._file, self._compressed = file, compressed
        self._held, self._held_from = b"", 0

    def read(self, offset: int, length: int) -> bytes:
        if (
            not self._held_from
            <= offset
            <= min(offset + length, self.size)
            <= self._held_from + len(self._held)
        ):
            self._held_from = min(offset, self.size)
            self._held = self._file.read_at(
                max(length, _READ_AHEAD_BYTES), self._held_from
            )
        return self._held[offset - self._held_from : offset - self._held_from + length]

    def pieces(self, start: int, stop: int) -> Iterator[bytes]:
        return (
            self.read(offset, min(_CHUNK_BYTES, stop - offset))
            for offset in range(start, stop, _CHUNK_BYTES)
        )

    def sound_record(self, offset: int) -> tuple[dict[bytes, str], int | None]:
        """Return the header fields and end offset of the record at ``offset``. The end is None if it is corrupt."""
        if self._compressed:
            member = _GzipMember(self.pieces(offset, self.size))
            fields, _ = _parse_header(content := member.content())
            deque(content, maxlen=0)
            return fields, member.length and offset + member.length

        fields, header_length = _parse_header(self.pieces(offset, self.size))
        length_match = re.fullmatch(
            r"[0-9]{1,18}", fields.get(b"content-length", "").strip()
        )
        if not (
            length_match
            and header_length
            and _PLAIN_RECORD_START.match(self.read(offset, _OVERLAP_BYTES))
        ):
            return fields, None
        trailer = offset + header_length + int(length_match[0])
        return fields, (
            trailer + len(_BLANK_LINE)
            if self.read(trailer, len(_BLANK_LINE)) == _BLANK_LINE
            else None
        )

    def next_start(self, start: int, stop: int) -> int:
        """Return the offset of the first verified record start in ``[start, stop)``, or ``stop`` if there is none."""
        marker = _GZIP_MEMBER_START if self._compressed else _PLAIN_RECORD_START
        for offset in range(start, min(stop, self.size), _DECOMPRESSED_CHUNK_BYTES):
            for match in marker.finditer(
                self.read(offset, _DECOMPRESSED_CHUNK_BYTES + _OVERLAP_BYTES)
            ):
                if offset + match.start() < stop and self._starts_record(
                    offset + match.start()
                ):
                    return offset + match.start()
        return stop

    def _starts_record(self, offset: int) -> bool:
        if not self._compressed:
            return self.sound_record(offset)[1] is not None
        # Check only the prefix, so that two consecutive corrupt members are reported as separate records.
        prefix = b""
        for decompressed in _GzipMember(self.pieces(offset, self.size)).content(
            _OVERLAP_BYTES
        ):
            if len(prefix := prefix + decompressed) >= _OVERLAP_BYTES:
                break
        return bool(_PLAIN_RECORD_START.match(prefix))


class _GzipMember:
    """A gzip member at the start of a byte stream. ``length`` is set once it has fully decompressed without error."""

    def __init__(self, chunks: Iterator[bytes]):
        self.length: int | None = None
        self._pieces = chunks

    def content(self, chunk_size: int = _DECOMPRESSED_CHUNK_BYTES) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        bytes_read = 0
        try:
            for chunk in self._pieces:
                bytes_read += len(chunk)
                while not decompressor.eof and (
                    decompressed := decompressor.decompress(chunk, chunk_size)
                ):
                    yield decompressed
                    chunk = decompressor.unconsumed_tail
                if decompressor.eof:
                    self.length = bytes_read - len(decompressor.unused_data)
                    return
        except zlib.error:
            return


def _parse_header(chunks: Iterator[bytes]) -> tuple[dict[bytes, str], int | None]:
    """Return the relevant fields before the first blank line, and the header length in bytes including that line.

    Other lines are not buffered, since corruption can make them arbitrarily long.
    """
    fields, partial_line, bytes_read = {}, b"", 0
    for chunk in chunks:
        bytes_read += len(chunk)
        header, blank_line, rest = (partial_line + chunk).partition(_BLANK_LINE)
        fields |= {
            name.lower(): value.decode(errors="replace")
            for name, value in _FIELD.findall(header + blank_line)
        }
        if blank_line:
            return fields, bytes_read - len(rest)
        last_line = header[max(header.rfind(b"\r\n"), 0) :]
        partial_line = (
            last_line if _FIELD_NAME.match(last_line) else last_line[-_OVERLAP_BYTES:]
        )
    return fields, None
