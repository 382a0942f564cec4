"""Read and write the records of a single WARC file (ISO 28500).

Each record is written as a separate gzip member, with its compressed length in the gzip extra field ``sl``. This lets
a reader skip a record by decompressing only its headers and seeking to the next member. In an uncompressed file the
reader seeks past the block; in a gzip file without ``sl`` it must decompress the block and discard it.

Files with one member per record are splittable by byte range, with or without ``sl``.
"""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header: deflate, no timestamp, and one 8-byte extra field named "sl".
_SIZED_MEMBER_HEADER = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + b"\x0c\0" + b"sl\x08\0"
_UINT32_PAIR_FORMAT = "<II"
_HEADER_BYTES = 1024
_SEARCH_BYTES = 2**16
# Maximum size of a stored (uncompressed) deflate block.
_STORED_BLOCK_BYTES = 2**16 - 1


class WarcRecord:
    """A record with parsed WARC headers. The block is read lazily and is only readable until the reader advances."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.headers = _parse_headers(iter(stream.readline, b""))
        if not self.headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        self.unread = int(self.headers["content-length"])

    @cached_property
    def http(self) -> tuple[int | None, dict[str, str]]:
        """The HTTP status and headers, or ``(None, {})`` if the block is not an HTTP message."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, {}
        lines = iter(self._block_line, b"")
        version, status, *_ = *next(lines, b"").split(), b"", b""
        is_response = (
            version.startswith(b"HTTP/") and status.isdigit() and len(status) == 3
        )
        return int(status) if is_response else None, _parse_headers(lines)

    @cached_property
    def payload(self) -> bytes:
        """The raw bytes of the block after any HTTP headers."""
        _ = self.http
        payload = self._stream.read(self.unread)
        if len(payload) < self.unread:
            raise ValueError("a record is cut off")
        self.unread = 0
        return payload

    def _block_line(self) -> bytes:
        line = self._stream.readline(self.unread)
        self.unread -= len(line)
        return line


def encode_record(
    headers: Iterable[tuple[str, str | None]], block: bytes, level: int
) -> bytes:
    """Encode a record as a gzip member, omitting headers set to ``None`` and computing ``Content-Length``."""
    lines = [
        f"{name}: {value}"
        for name, value in headers
        if value is not None and name.lower() != "content-length"
    ]
    if any("\n" in line or "\r" in line for line in lines):
        raise ValueError("a WARC header can't contain a line break")
    record = (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )
    body = zlib.compress(record, level, -zlib.MAX_WBITS) + struct.pack(
        _UINT32_PAIR_FORMAT, zlib.crc32(record), len(record)
    )
    length = (
        len(_SIZED_MEMBER_HEADER) + struct.calcsize(_UINT32_PAIR_FORMAT) + len(body)
    )
    return (
        _SIZED_MEMBER_HEADER
        + struct.pack(_UINT32_PAIR_FORMAT, length, len(record))
        + body
    )


def read_records(
    file: BinaryIO, range_start: int = 0, range_end: int | None = None
) -> Iterator[WarcRecord]:
    """Yield the records whose gzip members start in the byte range ``[range_start, range_end)``.

    The file must be buffered and seekable. Adjacent ranges yield each record exactly once. If the file is
    uncompressed or a single gzip member, the first range yields all of its records.
    """
    size = file.seek(0, io.SEEK_END)
    range_end = size if range_end is None else min(range_end, size)
    offset = _find_next_member(file, range_start, range_end) if range_start else 0
    stop = _find_next_member(file, range_end, size) if offset < range_end else offset
    while offset < stop:
        file.seek(offset)
        header = file.read(
            len(_SIZED_MEMBER_HEADER) + struct.calcsize(_UINT32_PAIR_FORMAT)
        )
        file.seek(offset)
        if not header.startswith(_SIZED_MEMBER_HEADER):
            yield from _iter_records(
                gzip.open(_BoundedReader(file, stop))
                if header.startswith(_GZIP_MAGIC)
                else file
            )
            return
        length = int.from_bytes(header[len(_SIZED_MEMBER_HEADER) :][:4], "little")
        if not len(header) < length <= stop - offset:
            raise ValueError("a record is cut off")
        member = io.BufferedReader(_GzipMemberReader(file), _HEADER_BYTES)
        if _seek_next_record(member):
            record = WarcRecord(member)
            yield record
            if not record.unread:
                member.raw.verify()
        offset += length


def _find_next_member(file: BinaryIO, start: int, end: int) -> int:
    """Return the offset of the first record's gzip member in ``[start, end)``, or ``end`` if there is none."""
    file.seek(0)
    if start < end and file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC:
        for offset in range(start, end, _SEARCH_BYTES):
            file.seek(offset)
            for match in re.finditer(
                _GZIP_MAGIC, file.read(min(_SEARCH_BYTES, end - offset) + 1)
            ):
                if _is_record_boundary(file, offset + match.start()):
                    return offset + match.start()
    return end


def _is_record_boundary(file: BinaryIO, start: int) -> bool:
    """Check that valid members run from ``start`` to EOF, or for longer than one stored deflate block.

    Reading that far rules out false positives from an archive nested inside a payload.
    """
    file.seek(start)
    try:
        while file.tell() - start <= _STORED_BLOCK_BYTES and file.read(1):
            file.seek(-1, io.SEEK_CUR)
            member = io.BufferedReader(_GzipMemberReader(file), _HEADER_BYTES)
            if not _seek_next_record(member):
                return False
            member.raw.verify()
    except (ValueError, zlib.error):
        return False
    return True


def _iter_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    while _seek_next_record(stream):
        record = WarcRecord(stream)
        yield record
        stream.seek(record.unread, io.SEEK_CUR)
        if stream.readline(2) not in (b"\r\n", b"\n"):
            raise ValueError("a record is cut off, or longer than its Content-Length")


def _seek_next_record(stream: BinaryIO) -> bool:
    """Advance past the next WARC version line. Return ``False`` at the end of the stream."""
    line = next(
        (
            line
            for line in iter(lambda: stream.readline(_HEADER_BYTES), b"")
            if line.strip()
        ),
        None,
    )
    if line is not None and not line.startswith(b"WARC/"):
        raise ValueError(f"a record can't start with {line[:20]!r}")
    return line is not None


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse headers up to a blank line, lowercasing names and joining folded lines. Duplicates keep the last value."""
    headers, name = {}, None
    for raw_line in lines:
        line = raw_line.decode(errors="replace").rstrip("\r\n")
        if not line:
            break
        if line[0] in " \t" and name is not None:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip(" \t")
    return headers


class _BoundedReader(io.RawIOBase):
    """Reads a file from its current position up to the offset ``stop``."""

    def __init__(self, file: BinaryIO, stop: int) -> None:
        self._file, self._stop = file, stop

    def read(self, size: int) -> bytes:
        return self._file.read(min(size, self._stop - self._file.tell()))


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses the gzip member at a file's current position."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(len(buffer))
            data = self._inflater.decompress(compressed, len(buffer))
            if not compressed:
                break
        buffer[: len(data)] = data
        return len(data)

    def verify(self) -> None:
        """Decompress the remaining data to verify the checksum, leaving the file at the end of the member."""
        while self.read(io.DEFAULT_BUFFER_SIZE):
            pass
        if not self._inflater.eof:
            raise ValueError("a record is cut off")
        self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
