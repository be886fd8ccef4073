"""Decodes the transfer and content encodings of archived HTTP message bodies."""

from __future__ import annotations

import re
import zlib

# Guard against decompression bombs: a body can expand 1000x, so any that would exceed this size is left compressed.
MAX_INFLATED_BYTES = 64 * 2**20

_ENCODING_HEADER_PATTERN = re.compile(
    r"^(content|transfer)-encoding:(.*)$", re.MULTILINE
)
_CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\A|\r\n)([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n"
)
# The zlib wbits values to try for each encoding. Servers send "deflate" both with and without the zlib wrapper.
_ZLIB_WBITS_BY_ENCODING = {
    "gzip": (16 + zlib.MAX_WBITS,),
    "x-gzip": (16 + zlib.MAX_WBITS,),
    "deflate": (zlib.MAX_WBITS, -zlib.MAX_WBITS),
}


def decode_body(headers: str, body: bytes) -> bytes:
    """Decode the chunked, gzip and deflate encodings declared in ``headers``.

    Unsupported encodings are skipped. So are those that fail to decode, since crawlers often store an already decoded
    or truncated body with its original headers.
    """
    encodings = {"content": [], "transfer": []}
    for kind, header_value in _ENCODING_HEADER_PATTERN.findall(headers.lower()):
        encodings[kind] += header_value.replace(",", " ").split()
    for encoding in reversed(encodings["content"] + encodings["transfer"]):
        body = (
            _decode_chunked(body)
            if encoding == "chunked"
            else _decompress(body, encoding)
        )
    return body


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while offset < len(body) and (header := _CHUNK_HEADER_PATTERN.match(body, offset)):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        offset = header.end() + size
        chunks.append(body[header.end() : offset])
    return body


def _decompress(body: bytes, encoding: str) -> bytes:
    for wbits in _ZLIB_WBITS_BY_ENCODING.get(encoding, ()):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(body, MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof and not decompressor.unused_data.strip():
            return content
    return body
