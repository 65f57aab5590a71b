"""Tests for the secret scan. All credentials in this file are fake and grant no access."""

import base64
import bz2
import gzip
import hashlib
import io
import lzma
import random
import re
import zipfile
import zlib
from itertools import product
from urllib.parse import quote, quote_plus

import pytest
import zstandard

from modelwatch.llm import jobs, secret_scan
from modelwatch.llm.secret_scan import find_secrets, mask_secrets, scan_text
from tests.llm.corpus import (
    collect_multiset,
    generate_words,
    read_document_texts,
    table,
    with_conflicting_columns,
)

SECRET = "password=made-up-1"
ACCESS_KEY = "AKIA" + "MADEUP23" * 2
ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "base64": lambda text: base64.b64encode(text.encode()).decode(),
}


def find_reference_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = (
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for _, _, span in sorted(matches)]


@pytest.mark.parametrize(
    "layers",
    [layers for depth in (1, 2, 3) for layers in product(ENCODERS, repeat=depth)],
)
def test_decodes_nested_encodings_and_reports_original_offsets(layers):
    encoded = SECRET
    for encoding in reversed(layers):
        encoded = ENCODERS[encoding](encoded)
    assert scan_text(f"😀 é {encoded} end") == [
        ("assign", 4, 4 + len(encoded), list(layers))
    ]


@pytest.mark.parametrize(
    "compress",
    [gzip.compress, zlib.compress, bz2.compress, lzma.compress, zstandard.compress],
)
def test_compressed_secret_span_covers_entire_blob(compress):
    blob = base64.urlsafe_b64encode(
        compress(f"{'filler ' * 30}{ACCESS_KEY}{' filler' * 30}".encode())
    ).decode()
    assert scan_text(f"data: {blob}.") == [
        ("access", 6, 6 + len(blob), ["base64", "compressed"])
    ]


@pytest.mark.parametrize(
    "disguised",
    [
        quote(SECRET),
        "pass\N{ZERO WIDTH SPACE}word=made-up-1",
        "".join(chr(ord(char) + 0xFEE0) for char in SECRET),
        "&#112;assword&#x3d;made-up-1",
        'password\\": \\"made-up-1',
    ],
)
def test_reports_exact_spans_for_partially_escaped_secrets(disguised):
    assert [finding[:3] for finding in scan_text(f"100%20 {disguised} %41")] == [
        ("assign", 7, 7 + len(disguised))
    ]


def test_nesting_has_no_depth_limit():
    nested = "password%" + "25" * 2000 + "3Dmade-up-1"
    # The escapes form a long run of hexadecimal digits, so they also match the hex rule.
    assert [finding[:3] for finding in scan_text(nested)] == [
        ("assign", 0, len(nested)),
        ("hex", 9, 4010),
    ]
    nested = "password&" + "#38;" * 2000 + "#61;made-up-1"
    assert scan_text(nested) == [("assign", 0, len(nested), ["unicode"] * 2001)]


def test_decodes_line_wrapped_prefixed_and_utf16_base64():
    line_wrapped = base64.encodebytes(
        f"{'x ' * 25}{SECRET}{' x' * 60}".encode()
    ).decode()
    assert scan_text(line_wrapped) == [("assign", 66, 92, ["base64"])]
    assert scan_text("v2_" + ENCODERS["base64"](SECRET)) == [
        ("assign", 3, 27, ["base64"])
    ]
    assert [
        finding.encodings
        for finding in scan_text(base64.b64encode(SECRET.encode("utf-16-le")).decode())
    ] == [["base64", "unicode"]]


def test_reports_plaintext_secret_once_and_ignores_benign_encodings():
    assert scan_text(f"a%20b {SECRET}") == [("assign", 6, 24, [])]
    corrupt_blob = base64.b64encode(
        gzip.compress(b"nothing to see here")[:12] + b"\xff" * 20
    ).decode()
    assert (
        scan_text(
            f"{ENCODERS['base64']('nothing to see here')} 100% \\U99999999 {corrupt_blob} internationalisations"
        )
        == []
    )


def test_decodes_plus_as_space_in_form_encoded_text():
    form_encoded = quote_plus('password = "made-up-1')
    assert scan_text(form_encoded) == [("assign", 0, len(form_encoded), ["url"])]
    assert scan_text("100%20 token+=counter") == []


def test_decompresses_zip_members_and_raw_deflate():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        zip_file.writestr("readme", "nothing to see here")
        zip_file.writestr("conf/app.env", SECRET)
    ((kind, start, end, encodings),) = scan_text(
        text := base64.b64encode(buffer.getvalue()).decode()
    )
    assert (kind, encodings) == (
        "assign",
        ["base64", "compressed"],
    ) and 0 < start < end < len(text)
    raw_deflate = base64.b64encode(zlib.compress(SECRET.encode(), wbits=-15)).decode()
    assert scan_text(raw_deflate) == [
        ("assign", 0, len(raw_deflate), ["base64", "compressed"])
    ]


@pytest.mark.parametrize(
    "compress", [gzip.compress, zlib.compress, bz2.compress, lzma.compress]
)
@pytest.mark.parametrize("words", [0, 5000])
def test_detects_secret_in_stream_with_corrupt_trailer(compress, words):
    # Deliberately corrupt the trailer of the compressed stream.
    corrupted = bytearray(
        compress(
            " ".join([*generate_words(words, 1), SECRET, "and so on " * 30]).encode()
        )
    )
    corrupted[-3] ^= 0xFF
    assert [
        finding[::3] for finding in scan_text(base64.b64encode(corrupted).decode())
    ] == [("assign", ["base64", "compressed"])]


def test_random_bytes_produce_no_false_positives():
    rng = random.Random(0)
    assert (
        scan_text(
            " ".join(
                base64.b64encode(rng.randbytes(12 + n % 90)).decode()
                for n in range(10_000)
            )
        )
        == []
    )


def test_reports_decompression_bomb_as_oversized():
    gzip_bomb = base64.b64encode(gzip.compress(b" " * 10**6)).decode()
    assert [
        finding[:3] for finding in scan_text(gzip_bomb, inflated_bytes=10**4)
    ] == [("oversized", 0, len(gzip_bomb))]
    assert scan_text(gzip_bomb) == []


def test_scan_terminates_when_data_decompresses_to_itself(monkeypatch):
    monkeypatch.setattr(
        secret_scan,
        "unpack",
        lambda magic_match, limit: (magic_match.string, len(magic_match.string)),
    )
    assert (
        scan_text(
            base64.b64encode(gzip.compress(b"stands in for a quine", mtime=0)).decode()
        )
        == []
    )


def test_masking_redacts_all_secrets_and_preserves_other_text(spark):
    long_text = "filler " * 400_000
    texts = [
        None,
        "",
        "clean",
        f'a token = "{"ab" * 20}" b',
        f"{long_text}{quote(SECRET)} {ACCESS_KEY}.",
        "clean",
    ]
    docs_df = with_conflicting_columns(table(spark, [(None, text) for text in texts]))
    masked_df = docs_df.select(mask_secrets("text").alias("text"))
    expected = [
        None,
        "",
        "clean",
        'a [REDACTED]" b',
        f"{long_text}[REDACTED] [REDACTED].",
        "clean",
    ]
    assert [row.text for row in masked_df.collect()] == expected
    assert [row[0] for row in masked_df.select(find_secrets("text")).collect()] == [
        []
    ] * len(texts)
    assert (
        table(spark, []).select(find_secrets("text"), mask_secrets("text")).collect()
        == []
    )


def test_job_matches_reference_regexes(spark, medium_data, data):
    edge_case_texts = [
        None,
        "",
        f"😀{ACCESS_KEY} {ACCESS_KEY[:-1]}",
        "token:token:abcdef",
        f"API_KEY':  '{'0' * 24} {'f' * 23}",
    ]
    rows = [
        *read_document_texts(medium_data),
        *enumerate(edge_case_texts, 10**6),
        (None, "\N{LATIN SMALL LETTER LONG S}ecret=abcdef"),
    ]
    table(spark, rows).write.parquet(f"{data}/documents.parquet")

    def build_expected_row(doc_id, text):
        spans = ",".join(find_reference_spans(text))
        counts = (spans.count(kind) for kind in ("assign", "access", "hex"))
        return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans, 0

    assert collect_multiset(jobs.scan_secrets(spark, data)) == {
        build_expected_row(*row): 1 for row in rows
    }
