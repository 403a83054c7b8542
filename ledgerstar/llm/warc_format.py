"""Encode and decode WARC records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
# The zlib wbits value for a deflate stream with a gzip header and trailer.
GZIP_WBITS = 31
# Maximum size of a stored (uncompressed) deflate block. An archive nested in a payload cannot
# appear verbatim for more than this many consecutive bytes.
MAX_STORED_BLOCK_BYTES = 65_535
INITIAL_READ_BYTES = 4096
MAX_READ_BYTES = 1 << 20

_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive contains bytes that do not form a valid record."""


class Record(NamedTuple):
    """A WARC record with lowercase header names and its byte range in the file."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as one gzip member, omitting headers whose value is ``None``."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    raw_headers = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        raw_headers + _BLANK_LINE + block + _BLANK_LINE, level, GZIP_WBITS
    )


def records_in_range(file: BufferedFile, start: int, end: int) -> Iterator[Record]:
    """Yield every record that starts in ``[start, end)``, reading past ``end`` to finish the last.

    Raises :class:`CorruptArchiveError` on a corrupt record. This includes one close enough after
    ``end`` to stop the next split from finding its first record, so nothing is silently skipped.
    """
    offset = 0 if start == 0 else _find_first_record(file, start, end)
    if offset is None:
        return
    while offset < min(end, file.size()):
        record = _read_record(file, offset)
        yield record
        offset = record.end
    _validate_record_chain(file, offset)


def _find_first_record(file: BufferedFile, start: int, end: int) -> int | None:
    """Find the first record's offset by scanning for the gzip magic, skipping false positives."""
    for chunk_start in range(start, min(end, file.size()), MAX_READ_BYTES):
        data = file.read_at(
            min(MAX_READ_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1, chunk_start
        )
        magic_index = -1
        while (magic_index := data.find(GZIP_MAGIC, magic_index + 1)) >= 0:
            try:
                _validate_record_chain(file, chunk_start + magic_index)
            except CorruptArchiveError:
                continue
            return chunk_start + magic_index
    return None


def _validate_record_chain(file: BufferedFile, offset: int) -> None:
    """Validate enough consecutive records to rule out an archive nested in a payload."""
    stop_offset = min(offset + MAX_STORED_BLOCK_BYTES + 1, file.size())
    while offset < stop_offset:
        offset = _read_record(file, offset).end


def _read_record(file: BufferedFile, start: int) -> Record:
    content, end = _inflate(file, start)
    raw_headers, _, body = content.partition(_BLANK_LINE)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = headers.get("content-length", "")
    if (
        "warc-type" not in headers
        or not length.isdecimal()
        or body[int(length) :] != _BLANK_LINE
    ):
        raise CorruptArchiveError(
            f"The member at byte {start} is not exactly one record"
        )
    return Record(start, end, headers, body[: int(length)])


def _inflate(file: BufferedFile, start: int) -> tuple[bytes, int]:
    """Decompress one gzip member, verify its checksum, and return its content and end offset."""
    inflater = zlib.decompressobj(GZIP_WBITS)
    content = bytearray()
    offset = start
    size = INITIAL_READ_BYTES
    while not inflater.eof:
        data = file.read_at(size, offset)
        try:
            content += inflater.decompress(data)
        except zlib.error as error:
            raise CorruptArchiveError(
                f"No intact gzip member starts at byte {start}"
            ) from error
        if not data or not b"WARC/".startswith(content[:5]):
            raise CorruptArchiveError(f"No whole record starts at byte {start}")
        offset = offset + len(data)
        size = min(2 * size, MAX_READ_BYTES)
    return bytes(content), offset - len(inflater.unused_data)


class BufferedFile:
    """A read-ahead buffer that turns many small reads into a few large ones for object stores."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._start, self._data = 0, b""

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._size

    def read_at(self, length: int, offset: int) -> bytes:
        """Read ``length`` bytes at ``offset``, or fewer at the end of the file."""
        end = min(offset + length, self._size)
        if offset < self._start or end > self._start + len(self._data):
            self._start = offset
            self._data = self._file.read_at(max(length, 4 * MAX_READ_BYTES), offset)
        return self._data[offset - self._start : end - self._start]
