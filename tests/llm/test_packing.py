"""Tests for sequence packing, using sequential bin packing and the Hugging Face tokenizer as references."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from modelwatch.llm import jobs
from modelwatch.llm.bpe import BytePairCodec
from modelwatch.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_packs,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    build_huggingface_encoder,
    read_document_texts,
    table,
    with_conflicting_columns,
)


def pack_sequentially(lengths, sequence_length):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        if pack_sizes and min(pack_sizes) + length <= sequence_length:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    return sorted(pack_sizes)


def assert_valid_packing(rows, packed_df, sequence_length):
    """Assert that each token is in exactly one chunk and sequences have no gaps. Return token counts per sequence."""
    reference_encode = build_huggingface_encoder()
    expected = Counter()
    token_counts = defaultdict(int)
    for doc_id, text in rows:
        token_ids = np.array([*reference_encode(text or ""), 0], "<u4")
        for start in range(0, len(token_ids), sequence_length):
            chunk = token_ids[start : start + sequence_length]
            expected[doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids)] += 1
    assert (
        collect_multiset(
            packed_df, "doc_id", "start", "length", "ids_crc32", "doc_tokens"
        )
        == expected
    )
    for chunk in packed_df.orderBy("sequence_id", "offset").collect():
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
    assert (
        list(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= sequence_length
    )
    return list(token_counts.values())


@pytest.mark.parametrize("seed", range(20))
def test_histogram_plan_matches_sequential_packing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 33), rng.randint(1, 12)), k=300)
    token_counts = Counter()
    for step in plan_packs(Counter(lengths), 32):
        for chunk_index in range(step.count):
            token_counts[
                step.first_sequence + chunk_index // step.per_pack
            ] += step.length
    assert sorted(token_counts.values()) == pack_sequentially(lengths, 32)


def test_plan_size_does_not_grow_with_corpus_size():
    assert (
        len(plan_packs({length: 10**9 + length for length in range(1, 1025)}, 1024))
        < 10_000
    )


def test_packs_edge_case_rows_without_losing_tokens(spark, either_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "a b"),
        (3, "a b"),
        (4, " a" * 15),
        (5, " a" * 16),
    ]
    rows += [(6, "<|endoftext|>"), (7, "a long text " * 3000)]
    assert_valid_packing(
        rows,
        jobs.build_packing_layout(with_conflicting_columns(table(spark, rows)), 16),
        16,
    )


def test_job_achieves_high_packing_efficiency(spark, medium_data):
    token_counts = assert_valid_packing(
        read_document_texts(medium_data), jobs.pack_documents(spark, medium_data), 1024
    )
    assert sum(token_counts) / (1024 * len(token_counts)) > 0.98


def test_layout_is_independent_of_partitioning_and_column_names(spark):
    chunks_df = with_conflicting_columns(
        spark.range(200).selectExpr("id", "id % 7 + 1 AS length", "'stale' AS offset")
    )
    packed_df = pack_chunks(chunks_df, 8)
    assert collect_multiset(packed_df) == collect_multiset(
        pack_chunks(chunks_df.repartition(3), 8)
    )
    assert_conflicting_columns_preserved(packed_df)


def test_assembled_sequences_contain_chunks_and_padding(spark):
    codec = BytePairCodec.from_tokenizer_json(
        jobs.resolve_vocabulary_path("byte_bpe_50k.json")
    )
    reference_encode = build_huggingface_encoder()
    chunks_df = tokenize_and_chunk(
        table(spark, [(1, "one two three"), (2, "four")]), codec, sequence_length=8
    )
    (sequence,) = assemble_sequences(
        pack_chunks(chunks_df, 8), 8, padding_id=50256
    ).collect()
    token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
    assert token_ids == [
        *reference_encode("one two three"),
        0,
        *reference_encode("four"),
        0,
        50256,
        50256,
    ]
    assert sequence.lengths == [4, 2]


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    assert jobs.build_packing_layout(table(spark, [])).count() == 0
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(table(spark, [(0,), (9,), (None,), (8,)], "length long"), 8)
