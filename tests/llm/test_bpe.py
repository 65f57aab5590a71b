"""Tests for the BPE codec, using tiktoken and Hugging Face tokenizers as references."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelwatch.llm import jobs
from modelwatch.llm.bpe import BytePairCodec
from tests.llm.corpus import (
    collect_multiset,
    build_huggingface_encoder,
    build_tiktoken_encoder,
    read_document_texts,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"'stdm' \n\t\xa0\x85\x1c\0é1²!a中😀",
    "re",
    "ve",
    "ll",
    "  ",
    "\N{IDEOGRAPHIC SPACE}",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=20,
)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_ranks(
        jobs.resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")
    )


@pytest.fixture(scope="module", params=["ranks", "json"])
def with_library(request, codec):
    if request.param == "ranks":
        return codec, build_tiktoken_encoder()
    return (
        BytePairCodec.from_tokenizer_json(
            jobs.resolve_vocabulary_path("byte_bpe_50k.json")
        ),
        build_huggingface_encoder(),
    )


def assert_matches_reference_encoder(codec, reference_encode, texts):
    encoded = codec.encode_batch(pa.array(texts))
    assert [
        np.frombuffer(token_ids, "<u4").tolist() for token_ids in encoded.to_pylist()
    ] == list(map(reference_encode, texts))
    assert codec.decode_batch(encoded).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_pretokenization_edge_cases_match_reference(with_library, texts):
    assert_matches_reference_encoder(*with_library, texts)


def test_varied_pretoken_lengths_and_merge_ties_match_reference(with_library):
    rng = random.Random(0)
    lengths = [*range(1, 70), 128, 129, 511, 512, 513, 6000]
    texts = [
        text
        for n in lengths
        for text in ("a" * n, " " * n, "".join(rng.choices("thein", k=n)))
    ]
    assert_matches_reference_encoder(*with_library, texts)


def test_supports_custom_split_pattern():
    pattern = r"\p{N}{1,3}|[^\p{N}\s]+|\s"
    codec = BytePairCodec.from_ranks(
        jobs.resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken"), pattern
    )
    assert_matches_reference_encoder(
        codec, build_tiktoken_encoder(pattern), ["1234567 isn't  much", "", "ñandú"]
    )


def test_rejects_unsupported_tokenizers_and_unknown_token_ids(codec):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.from_tokenizer_json(
            jobs.resolve_vocabulary_path("word_bpe_49k.json")
        )
    with pytest.raises(IndexError):
        codec.decode_batch(pa.array([(10**6).to_bytes(4, "little")]))


def test_edge_case_rows_round_trip(spark, codec):
    rows = [
        (1, None),
        (2, ""),
        (None, "it's"),
        (3, "same"),
        (3, "same"),
        (4, "a very long text " * 200_000),
        (5, "x"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    result_rows = (
        docs_df.select("text", codec.encode("text").alias("ids"))
        .withColumn("back", codec.decode("ids"))
        .collect()
    )
    reference_encode = build_tiktoken_encoder()
    assert len(result_rows) == len(rows)
    for text, token_ids, decoded in result_rows:
        assert (
            np.frombuffer(token_ids, "<u4").tolist() == reference_encode(text or "")
            and decoded == (text or "").encode()
        )
    assert table(spark, []).select(codec.decode(codec.encode("text"))).collect() == []


def test_job_digests_match_reference(spark, small_data):
    def build_expected_row(doc_id, text):
        token_ids = np.array(reference_encode(text), "<u4")
        return (
            doc_id,
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    reference_encode = build_tiktoken_encoder()
    assert collect_multiset(jobs.encode_and_decode(spark, small_data)) == {
        build_expected_row(*row): 1 for row in read_document_texts(small_data)
    }
