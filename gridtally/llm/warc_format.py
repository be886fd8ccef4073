"""Encode and parse WARC (ISO 28500) records. Plain and gzip files are read headers first, so blocks can be skipped."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from io import SEEK_CUR, SEEK_SET, BufferedReader, RawIOBase
from typing import BinaryIO

_LINE_END = b"\r\n"
_RECORD_END = _LINE_END * 2
_RECORD_START = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with the "sl" extra field written by wget, which holds the member's compressed and uncompressed sizes.
_SIZED_HEADER = "<4s6xH2sHII"
_HEADER_BYTES = struct.calcsize(_SIZED_HEADER)
_SIZED_FIELDS = (_GZIP_MAGIC + b"\x08\x04", 12, b"sl", 8)
_COMPRESSION_LEVEL = 3
_INPUT_BYTES = 2**13
_PEEK_BYTES = 2**9
_SKIP_BYTES = 2**20
_MAX_LINE_BYTES = 2**24


def compress_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Compress a record into its own gzip member, omitting null headers and percent-encoding line breaks in values."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    lines = ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    header_bytes = _LINE_END.join(
        line.replace("\r", "%0D").replace("\n", "%0A").encode() for line in lines
    )
    record = b"".join([header_bytes, _RECORD_END, block, _RECORD_END])
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    body = zlib.compress(record, _COMPRESSION_LEVEL, -zlib.MAX_WBITS) + trailer
    return (
        struct.pack(
            _SIZED_HEADER, *_SIZED_FIELDS, _HEADER_BYTES + len(body), len(record)
        )
        + body
    )


def read_records(
    file: BufferedReader,
    header_filter: Callable[[dict[str, str]], bool],
    with_blocks: bool = True,
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield ``(headers, block)`` for each record that matches ``header_filter``, with lowercase header names.

    Other blocks are skipped by seeking when their stored size is known, and otherwise decompressed in chunks and
    discarded. Raises ``ValueError`` if the file is corrupt.
    """
    stream = (
        _GzipStream(file)
        if file.peek(2).startswith(_GZIP_MAGIC)
        else _PlainStream(file)
    )
    while (headers := _read_headers(stream)) is not None:
        size = int(headers["content-length"])
        is_match = header_filter(headers)
        block = stream.read(size) if is_match and with_blocks else stream.skip(size)
        if is_match:
            yield headers, block


def open_record_range(
    file: BinaryIO, file_size: int, start: int, end: int
) -> BufferedReader:
    """Open the records that start in the byte range ``[start, end)`` as a standalone archive.

    Adjacent ranges resolve to the same boundary, so each record belongs to exactly one range. A false boundary can
    only occur inside a nested archive stored as a payload. Reading the preceding range then fails on a truncated record.
    """
    aligned_start = _find_next_record_offset(file, start, end) if start else 0
    aligned_end = (
        _find_next_record_offset(file, end, file_size)
        if aligned_start < end < file_size
        else end
    )
    file.seek(aligned_start)
    return BufferedReader(_BoundedReader(file, aligned_end), _SKIP_BYTES)


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head (start line and headers) and raw body."""
    head, _, body = block.partition(_RECORD_END)
    return head.decode("latin-1"), body


def _find_next_record_offset(file: BinaryIO, start: int, end: int) -> int:
    """Return the offset of the first record (or its gzip member) in ``[start, end)``, or ``end`` if there is none."""
    file.seek(0)
    is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    prefix, marker = (b"", _GZIP_MAGIC) if is_gzip else (_RECORD_END, _RECORD_START)
    for offset in range(max(start - len(prefix), 0), end, _SKIP_BYTES):
        file.seek(offset)
        data = file.read(_SKIP_BYTES + _INPUT_BYTES)
        match_index = -1
        while (
            0
            <= (match_index := data.find(prefix + marker, match_index + 1))
            < _SKIP_BYTES
        ):
            if not is_gzip or _is_gzip_record_start(
                data[match_index : match_index + _INPUT_BYTES]
            ):
                return min(offset + match_index + len(prefix), end)
    return end


def _is_gzip_record_start(data: bytes) -> bool:
    try:
        return (
            zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(data, len(_RECORD_START))
            == _RECORD_START
        )
    except zlib.error:
        return False


def _read_headers(stream: _PlainStream | _GzipStream) -> dict[str, str] | None:
    while (line := stream.readline()).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {line[:20]!r}")
    headers, name = {}, None
    while (line := stream.readline()).rstrip(_LINE_END):
        text = line.decode(errors="replace").rstrip("\r\n")
        if text[0] in " \t" and name:
            headers[name] += " " + text.strip(" \t")
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not line or not headers.get("content-length", "").isdecimal():
        raise ValueError("a record's headers are cut off or give no length")
    return headers


class _BoundedReader(RawIOBase):
    """File wrapper that reports EOF at byte offset ``end``."""

    def __init__(self, file: BinaryIO, end: int) -> None:
        self._file, self._end = file, end

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        read_size = min(len(buffer), self._end - self._file.tell())
        data = self._file.read(read_size) if read_size > 0 else b""
        buffer[: len(data)] = data
        return len(data)


class _PlainStream:
    def __init__(self, file: BufferedReader) -> None:
        self._file = file

    def readline(self) -> bytes:
        return self._file.readline(_MAX_LINE_BYTES)

    def read(self, size: int) -> bytes:
        if len(data := self._file.read(size)) < size:
            raise ValueError("a record is cut off")
        return data

    def skip(self, size: int) -> None:
        if size:
            self._file.seek(size - 1, SEEK_CUR)
            self.read(1)


class _GzipStream:
    """Stream that lazily decompresses concatenated gzip members."""

    def __init__(self, file: BufferedReader) -> None:
        self._file = file
        self._input, self._output = b"", bytearray()
        self._inflater = None
        self._member_end = self._member_left = -1

    def readline(self) -> bytes:
        while (newline_index := self._output.find(b"\n")) < 0 and len(
            self._output
        ) < _MAX_LINE_BYTES:
            if not self._inflate(max(_PEEK_BYTES, len(self._output))):
                break
        return self.read(newline_index + 1 or len(self._output))

    def read(self, size: int) -> bytes:
        while len(self._output) < size:
            if not self._inflate(size - len(self._output)):
                raise ValueError("a record is cut off")
        data = bytes(self._output[:size])
        del self._output[:size]
        return data

    def skip(self, size: int) -> None:
        if self._member_left > 0 and len(
            self._output
        ) + self._member_left == size + len(_RECORD_END):
            self._file.seek(self._member_end - 1)
            if not self._file.read(1):
                raise ValueError("a record is cut off")
            self._input, self._output, self._inflater, self._member_left = (
                b"",
                bytearray(),
                None,
                -1,
            )
        else:
            for skipped_bytes in range(0, size, _SKIP_BYTES):
                self.read(min(size - skipped_bytes, _SKIP_BYTES))

    def _inflate(self, max_bytes: int) -> bool:
        """Append up to ``max_bytes`` decompressed bytes to the output buffer. Return False at EOF."""
        if len(self._input) < _HEADER_BYTES:
            self._input += self._file.read(_INPUT_BYTES)
        if self._inflater is None:
            if not self._input:
                return False
            self._open_member()
        elif not self._input:
            raise ValueError("a gzip member is cut off")
        try:
            data = self._inflater.decompress(self._input, max_bytes)
        except zlib.error as error:
            raise ValueError(f"a gzip member is damaged: {error}") from error
        self._output += data
        self._member_left -= len(data)
        if self._inflater.eof:
            self._input, self._inflater = self._inflater.unused_data, None
        else:
            self._input = self._inflater.unconsumed_tail
        return True

    def _open_member(self) -> None:
        *fields, compressed_size, uncompressed_size = struct.unpack_from(
            _SIZED_HEADER, self._input.ljust(_HEADER_BYTES)
        )
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._member_end = self._file.tell() - len(self._input) + compressed_size
        self._member_left = uncompressed_size if tuple(fields) == _SIZED_FIELDS else -1
