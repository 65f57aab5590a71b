"""Detect credentials in text, including under nested URL, Unicode, base64 and compressed encodings.

Each text is scanned breadth-first using a queue of decoded layers. Every layer is matched against the rules and
then passed to each decoder. Decoded output is enqueued with a mapping from its offsets to its parent's, until
no new layers are produced. Content already seen at the same source span indicates a cycle and is skipped.

Scanning is a narrow transformation and requires no shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import re
import sys
import unicodedata
from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from modelwatch.functions.columns import as_column
from modelwatch.llm.compressed import MAGIC, unpack
from modelwatch.llm.texts import apply_in_slices, sanitize_text


class SecretRule(NamedTuple):
    """Detection rule: flags leftmost matches of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: re.Pattern
    group: int = 0
    min_length: int = 0


class Finding(NamedTuple):
    """A detected secret, with its code point span in the original text and its encodings, outermost first."""

    kind: str
    start: int
    end: int
    encodings: list[str]


_ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = (
    SecretRule(
        "assign",
        re.compile(_ASSIGNMENT, re.IGNORECASE | re.ASCII),
        group=2,
        min_length=6,
    ),
    SecretRule("access", re.compile(r"AKIA[A-Z0-9]{16,}")),
    SecretRule("hex", re.compile(r"[0-9a-f][0-9a-f]{23,}")),
)
OVERSIZED = "oversized"
MAX_DECOMPRESSED_BYTES = 32 * 1024**2
MASK = "[REDACTED]"

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "encodings": pa.list_(pa.string()),
        }
    )
)


def find_secrets(
    text: Column | str,
    rules: Sequence[SecretRule] = RULES,
    inflated_bytes: int = MAX_DECOMPRESSED_BYTES,
) -> Column:
    """Return secrets as an array of (``kind``, ``start``, ``end``, ``encodings``), sorted by start, then rule.

    Offsets are code points in the original text, and ``end`` is exclusive. Plaintext secrets have no encodings.
    A secret inside compressed data spans the entire compressed payload. Null or empty text yields an empty
    array. Each text is scanned independently of other rows and columns, so duplicates get identical results.

    Nesting depth is unlimited, and corrupt compressed data is read up to the point of corruption. If a text's
    compressed data expands beyond ``inflated_bytes``, the unread data is reported as kind ``oversized``, so
    a decompression bomb is never treated as clean.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(value, rules, inflated_bytes) for value in texts.to_pylist()],
            _FINDINGS_TYPE,
        )

    fields = "kind: string, start: long, end: long, encodings: array<string>"
    return apply_in_slices(scan_batch, sanitize_text(text), f"array<struct<{fields}>>")


def mask_secrets(
    text: Column | str,
    rules: Sequence[SecretRule] = RULES,
    inflated_bytes: int = MAX_DECOMPRESSED_BYTES,
    mask: str = MASK,
) -> Column:
    """Replace each span detected by ``find_secrets`` with ``mask``, merging overlapping spans and preserving nulls."""

    def redact(original: str) -> str:
        parts, cursor = [], 0
        for finding in scan_text(original, rules, inflated_bytes):
            if finding.start >= cursor:
                parts += [original[cursor : finding.start], mask]
            cursor = max(cursor, finding.end)
        return "".join([*parts, original[cursor:]])

    result = apply_in_slices(
        lambda texts: pa.array(map(redact, texts.to_pylist()), pa.string()),
        sanitize_text(text),
        "string",
    )
    return F.when(as_column(text).isNotNull(), result)


class _DecodedLayer(NamedTuple):
    """Decoded text, with one character per byte for binary data. ``in_parent`` maps a span to the parent layer."""

    text: str
    parent: _DecodedLayer | None = None
    in_parent: Callable[[int, int], tuple[int, int, list[str]]] | None = None

    def trace(self, start: int, end: int) -> tuple[int, int, list[str]]:
        layer, encodings = self, []
        while layer.parent:
            start, end, layer_encodings = layer.in_parent(start, end)
            encodings.extend(reversed(layer_encodings))
            layer = layer.parent
        return start, end, encodings[::-1]

    def child(
        self,
        text: str,
        to_parent_span: Callable[[int, int], tuple[int, int, list[str]]],
    ) -> _DecodedLayer:
        return _DecodedLayer(text, self._replace(text=""), to_parent_span)


def scan_text(
    text: str,
    rules: Sequence[SecretRule] = RULES,
    inflated_bytes: int = MAX_DECOMPRESSED_BYTES,
) -> list[Finding]:
    """Scan a single text, reporting each secret once, at the outermost layer where it matches."""
    findings: dict[tuple[int, int, int], Finding] = {}
    coverage: dict[str, bytearray] = defaultdict(lambda: bytearray(len(text)))

    def add_finding(
        rule_index: int, kind: str, layer: _DecodedLayer, start: int, end: int
    ) -> None:
        start, end, encodings = layer.trace(start, end)
        if coverage[kind].find(0, start, end) >= 0:
            coverage[kind][start:end] = b"\1" * (end - start)
            findings[start, rule_index, end] = Finding(kind, start, end, encodings)

    queue = deque([_DecodedLayer(text)])
    visited = set()
    while queue:
        layer = queue.popleft()
        for rule_index, rule in enumerate(rules):
            for match in rule.pattern.finditer(layer.text):
                if len(match[rule.group]) >= rule.min_length:
                    add_finding(rule_index, rule.kind, layer, *match.span())
        queue.extend(_unescape_layer(layer))
        queue.extend(_decode_base64_runs(layer))
        # The decoders above shrink their input, so only decompression needs cycle detection.
        for magic in MAGIC.finditer(
            layer.text.encode("latin-1", "replace") if layer.parent else b""
        ):
            start, (content, end) = magic.start(), unpack(magic, inflated_bytes + 1)
            if (
                not content
                or (
                    layer_key := (
                        hashlib.sha256(content).digest(),
                        layer.trace(start, end)[:2],
                    )
                )
                in visited
            ):
                continue
            visited.add(layer_key)
            if len(content) > inflated_bytes:
                add_finding(len(rules), OVERSIZED, layer, start, end)
            inflated_bytes = max(0, inflated_bytes - len(content))
            queue.append(_decompressed_layer(layer, content, start, end))
    return [findings[sort_key] for sort_key in sorted(findings)]


# Matches percent escapes; form-encoded spaces (plus signs) before an escaped colon, equals sign or quote;
# \u, \U and \x escapes; numeric character references; escaped quotes and slashes; full-width and zero-width
# characters, as code points or raw UTF-8 bytes; and UTF-16 null bytes.
_ESCAPE = re.compile(
    r"%(?:25)*(?P<url>[0-9A-Fa-f]{2})"
    r"|(?<!\+)(?P<spaces>\++)(?=%(?:3[ADad]|2[27]))"
    r"|\\(?P<hex>u[0-9A-Fa-f]{4}|u\{[0-9A-Fa-f]{1,6}\}|U[0-9A-Fa-f]{8}|x[0-9A-Fa-f]{2})"
    r"|&#(?:(?P<decimal>[0-9]{1,7})|(?P<reference>[xX][0-9A-Fa-f]{1,6}));"
    r"""|(?<!\\)\\+(?P<quoted>["'/])"""
    r"|(?P<disguised>[\uff01-\uff5e\u200b-\u200d\u2060\ufeff\x00]\x00*)"
    r"|(?P<bytes>\xef[\xbc\xbd][\x80-\xbf]|\xe2\x80[\x8b-\x8d])"
)
_ESCAPE_PREFILTER = re.compile(
    r"[%\\&\uff01-\uff5e\u200b-\u200d\u2060\ufeff\x00\xbc\xbd\x80]"
)


def _unescape_layer(layer: _DecodedLayer) -> Iterator[_DecodedLayer]:
    """Decode one level of escapes across the whole layer, so partially escaped secrets are matched in context."""
    if not _ESCAPE_PREFILTER.search(layer.text):
        return
    # Per escape: its span in this layer, its encoding and its end offset in the child. Index 0 is an empty sentinel.
    starts, ends, is_url, decoded_ends = (array("q", [0]) for _ in range(4))

    def decode_and_record(escape: re.Match) -> str:
        replacement = _decode_escape(escape)
        decoded_ends.append(
            decoded_ends[-1] + escape.start() - ends[-1] + len(replacement)
        )
        starts.append(escape.start())
        ends.append(escape.end())
        is_url.append(escape.lastgroup in ("url", "spaces"))
        return replacement

    def get_source_span(offset: int) -> tuple[int, int]:
        next_index = bisect_right(decoded_ends, offset)
        start = ends[next_index - 1] + offset - decoded_ends[next_index - 1]
        return start, (
            ends[next_index]
            if start in starts[next_index : next_index + 1]
            else start + 1
        )

    def to_parent_span(start: int, end: int) -> tuple[int, int, list[str]]:
        start = get_source_span(start)[0]
        end = get_source_span(end - 1)[1]
        url_flags = is_url[bisect_left(starts, start, 1) : bisect_left(starts, end, 1)]
        return start, end, sorted({"url" if flag else "unicode" for flag in url_flags})

    decoded = _ESCAPE.sub(decode_and_record, layer.text)
    if len(starts) > 1:
        yield layer.child(decoded, to_parent_span)


def _decode_escape(escape: re.Match) -> str:
    escape_type = escape.lastgroup
    value = escape[escape.lastgroup]
    if escape_type == "quoted":
        return value
    if escape_type == "spaces":
        return " "
    if escape_type == "bytes":
        return value.encode("latin-1").decode()
    if escape_type == "disguised":
        return unicodedata.normalize("NFKC", value[0]) if value[0].isprintable() else ""
    return chr(
        min(
            int(value.strip("uUxX{}"), 10 if escape_type == "decimal" else 16),
            sys.maxunicode,
        )
    )


# Standard or URL-safe base64, optionally line-wrapped. The shortest secret encodes to 16 characters.
_BASE64 = re.compile(
    r"[\w+/-][\w+/-]{15,}(?:(?<=[\w+/-]{16})\r?\n[\w+/-]+)*={0,2}", re.ASCII
)
_BASE64_LINE = re.compile(r"[^\r\n=]+")


def _decode_base64_runs(layer: _DecodedLayer) -> Iterator[_DecodedLayer]:
    """Decode each base64 run at all four alignments, since the match may include an unrelated prefix."""
    for run in _BASE64.finditer(layer.text):
        lines = list(_BASE64_LINE.finditer(layer.text, *run.span()))
        encoded = "".join(line[0] for line in lines)
        line_starts = [line.start() for line in lines]
        chars_before = list(
            accumulate((len(line[0]) for line in lines[:-1]), initial=0)
        )
        for alignment in range(4):
            yield _base64_layer(
                layer, encoded, alignment, chars_before, line_starts, run.end()
            )


def _base64_layer(
    layer: _DecodedLayer,
    encoded: str,
    alignment: int,
    before: list[int],
    line_starts: list[int],
    run_end: int,
) -> _DecodedLayer:
    """Decode a base64 run into a child layer, skipping the first ``alignment`` characters.

    For each line of the run, ``before`` holds the number of preceding base64 characters and ``line_starts``
    holds its offset in ``layer``.
    """
    size = (len(encoded) - alignment) * 3 // 4
    content = base64.urlsafe_b64decode(
        encoded[alignment:] + "A" * ((alignment - len(encoded)) % 4)
    )[:size]

    def to_parent_offset(char_index: int) -> int:
        line_index = bisect_right(before, alignment + char_index) - 1
        return line_starts[line_index] + alignment + char_index - before[line_index]

    def to_parent_span(start: int, end: int) -> tuple[int, int, list[str]]:
        return (
            to_parent_offset(start * 4 // 3),
            run_end if end == size else to_parent_offset((end * 4 - 1) // 3) + 1,
            ["base64"],
        )

    return layer.child(content.decode("latin-1"), to_parent_span)


def _decompressed_layer(
    layer: _DecodedLayer, content: bytes, start: int, end: int
) -> _DecodedLayer:
    return layer.child(
        content.decode("latin-1"), lambda *_: (start, end, ["compressed"])
    )
