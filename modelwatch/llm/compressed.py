"""Detect and decompress compressed streams embedded at any offset in binary data."""

from __future__ import annotations

import bz2
import lzma
import re
import struct
import zlib
from collections.abc import Callable, Iterable
from contextlib import suppress
from functools import partial

import zstandard

# Magic bytes for gzip, zlib, bzip2, xz and Zstandard, plus the header of a deflated ZIP member, which ends with
# the lengths of its file name and extra field. Raw deflate has no header, so it is only tried at offset 0.
MAGIC = re.compile(
    rb"(?P<zlib>\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])|(?P<xz>\xfd7zXZ\x00)"
    rb"|(?P<zstandard>\x28\xb5\x2f\xfd)|PK\x03\x04.{4}\x08\x00.{16}(?P<zip>.{4})|\A(?P<headerless>)(?=.)",
    re.DOTALL,
)

_DEFLATE = partial(zlib.decompressobj, -zlib.MAX_WBITS)
_DECOMPRESSORS = {
    "zlib": partial(zlib.decompressobj, 32 + zlib.MAX_WBITS),
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
    "zip": _DEFLATE,
}
_STEP_BYTES = 1024


def unpack(match: re.Match, limit: int) -> tuple[bytes, int]:
    """Decompress the stream at a ``MAGIC`` match, returning up to ``limit`` bytes and the stream's end offset.

    A false positive match returns empty content. A truncated or corrupt stream returns as much as its
    format allows to be recovered before the error.
    """
    data = memoryview(match.string)
    codec = match.lastgroup
    start = match.start()
    if codec == "headerless":
        return _decompress_raw_deflate(data, limit), len(data)
    if codec == "zstandard":
        return _decompress_zstd(data[start:], limit), len(data)
    if codec == "zip":
        start = match.end() + sum(struct.unpack("<HH", match["zip"]))

    decompress = partial(_decompress_stream, _DECOMPRESSORS[codec], data, limit, start)
    content, end, failed = decompress(
        range(start + _STEP_BYTES, len(data) + _STEP_BYTES, _STEP_BYTES)
    )
    if failed:
        # A failed chunk produces no output, so retry it one byte at a time.
        content, end, _ = decompress(range(end, end + _STEP_BYTES))
    return content, end


def _decompress_stream(
    opener: Callable, data: memoryview, limit: int, start: int, stops: Iterable[int]
) -> tuple[bytes, int, bool]:
    """Feed a new decompressor chunks ending at ``stops``. Return the content, offset reached and a failure flag."""
    decompressor, content = opener(), bytearray()
    for stop in stops:
        try:
            content += decompressor.decompress(data[start:stop], limit - len(content))
        except (zlib.error, OSError, lzma.LZMAError):
            return bytes(content), start, True
        if len(content) == limit:
            return bytes(content), len(data), False
        start = min(stop, len(data)) - len(decompressor.unused_data)
        if decompressor.eof:
            break
    return bytes(content), start, False


def _decompress_raw_deflate(data: memoryview, limit: int) -> bytes:
    """Decompress raw deflate, requiring the stream to end exactly where ``data`` does or reach the output cap.

    This limits false positives, since most byte sequences look like the start of a deflate stream.
    """
    decompressor = _DEFLATE()
    try:
        content = decompressor.decompress(data, max(limit, _STEP_BYTES))
    except zlib.error:
        return b""
    limit_reached = len(content) == max(limit, _STEP_BYTES)
    return (
        content[:limit]
        if limit_reached or (decompressor.eof and not decompressor.unused_data)
        else b""
    )


def _decompress_zstd(data: memoryview, limit: int) -> bytes:
    reader = zstandard.ZstdDecompressor().stream_reader(data)
    content = bytearray()
    with suppress(zstandard.ZstdError):
        while chunk := reader.read(min(_STEP_BYTES, limit - len(content))):
            content += chunk
    return bytes(content)
