"""Pack tokenized documents into training sequences using shortest-pack-first histogram packing (SPFHP).

Each document is split into full-length chunks and one remainder. The packing plan is built from the histogram of
chunk lengths alone, so its cost depends on the sequence length rather than the corpus size. Lengths are placed
longest first, each into the currently shortest packs, many packs at a time. Chunks of the same length are then
ranked, and each looks up its sequence and offset in the plan by rank.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelwatch.functions.columns import quoted
from modelwatch.llm.bpe import ID_BYTES, BytePairCodec
from modelwatch.llm.texts import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    segment_ids,
    segment_positions,
    slice_by_bytes,
    sanitize_text,
)
from modelwatch.operators.ordering import add_row_index
from modelwatch.runtime import records_to_dataframe, materialize, scratch_tables

SEQUENCE_LENGTH = 1024


class Placement(NamedTuple):
    """Assignment of ``count`` equal-length chunks from ``first_rank`` to consecutive sequences, ``per_pack`` each."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_pack: int
    offset: int


class _PackingPattern(NamedTuple):
    """A group of ``count`` consecutive sequences with the same chunk lengths, each holding ``used`` tokens."""

    used: int
    first_sequence: int
    count: int


def tokenize_and_chunk(
    docs_df: DataFrame,
    codec: BytePairCodec,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Return one row per chunk: the document id, ``start``, ``length``, ``doc_tokens`` and token ``ids`` as bytes.

    Each text is tokenized in full and followed by ``eos_id``, so a null or empty text yields one token. Every row
    is treated as a document, including duplicates and rows with a null id. Other columns are ignored.
    """
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            token_ids = pc.binary_join_element_wise(
                codec.encode_batch(rows["text"]), eos_bytes, b""
            )
            data, doc_byte_offsets = flatten_bytes(token_ids)
            token_counts = np.diff(doc_byte_offsets) // ID_BYTES
            doc_chunk_offsets = lengths_to_offsets(-(-token_counts // sequence_length))
            doc_indices = segment_ids(doc_chunk_offsets)
            starts = segment_positions(doc_chunk_offsets) * sequence_length
            chunk_byte_offsets = np.append(
                doc_byte_offsets[doc_indices] + starts * ID_BYTES, len(data)
            )
            yield pa.record_batch(
                {
                    "id": rows["id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(chunk_byte_offsets) // ID_BYTES,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": unflatten_bytes(data, chunk_byte_offsets).cast(pa.binary()),
                }
            )

    texts_df = docs_df.select(
        F.col(quoted(id_column)).alias("id"),
        sanitize_text(quoted(text_column)).alias("text"),
    )
    schema = f"id {texts_df.schema['id'].dataType.simpleString()}, start long, length long, doc_tokens long, ids binary"
    return texts_df.mapInArrow(chunk_batches, schema).withColumnRenamed("id", id_column)


def pack_chunks(
    chunks_df: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, overwriting existing columns with those names.

    Sequences are numbered from 0 and filled without gaps. Chunks of the same length are ranked by row hash, which
    mixes the corpus and is deterministic under any partitioning; duplicate rows are each placed separately. Raises
    ``ValueError`` if a length is null or outside 1 to ``sequence_length``. Empty input produces empty output.
    """
    spark = chunks_df.sparkSession
    with scratch_tables(spark) as store:
        rows_df = chunks_df.select("length", F.struct("*").alias("piece"))
        rows_df = store(rows_df.withColumn("row", F.monotonically_increasing_id()))
        valid_length = F.when(
            F.col("length").between(1, sequence_length), F.col("length")
        )
        histogram = dict(rows_df.groupBy(valid_length).count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces have no length between 1 and {sequence_length}"
            )
        plan_records = (
            placement._asdict() for placement in plan_packs(histogram, sequence_length)
        )
        plan_df = records_to_dataframe(
            spark, plan_records, ", ".join(f"{name} long" for name in Placement._fields)
        )

        ranked_df = add_row_index(
            rows_df.withColumn("lot", F.xxhash64(F.to_json("piece"))),
            ["length"],
            ["lot", "row"],
            "rank",
        )
        placed_df = ranked_df.join(F.broadcast(plan_df), "length").filter(
            "rank >= first_rank AND rank < first_rank + count"
        )
        passthrough_columns = [
            F.col("piece")[name].alias(name)
            for name in chunks_df.drop("sequence_id", "offset").columns
        ]
        return materialize(
            placed_df.select(
                *passthrough_columns,
                F.expr("first_sequence + (rank - first_rank) div per_pack").alias(
                    "sequence_id"
                ),
                F.expr("offset + (rank - first_rank) % per_pack * length").alias(
                    "offset"
                ),
            )
        )


def plan_packs(histogram: Mapping[int, int], sequence_length: int) -> list[Placement]:
    """Build a packing plan from a histogram of chunk lengths.

    Each length adds at most three patterns and each placement adds a chunk to a pattern, so the plan has fewer
    than ``3 * sequence_length**2`` entries; a few thousand is typical.
    """
    placements: list[Placement] = []
    patterns: list[_PackingPattern] = []
    num_sequences = 0
    for length, num_chunks in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < num_chunks:
            if patterns and patterns[0].used + length <= sequence_length:
                used, first_sequence, available = heapq.heappop(patterns)
                per_pack = 1
                num_packs = min(available, num_chunks - num_placed)
                if num_packs < available:
                    heapq.heappush(
                        patterns,
                        _PackingPattern(
                            used, first_sequence + num_packs, available - num_packs
                        ),
                    )
            else:
                # A new pack remains the shortest with free capacity, so fill it with as many of these chunks as fit.
                per_pack = min(sequence_length // length, num_chunks - num_placed)
                used = 0
                first_sequence = num_sequences
                num_packs = (num_chunks - num_placed) // per_pack
                num_sequences += num_packs
            placements.append(
                Placement(
                    length,
                    num_placed,
                    num_packs * per_pack,
                    first_sequence,
                    per_pack,
                    used,
                )
            )
            heapq.heappush(
                patterns,
                _PackingPattern(used + per_pack * length, first_sequence, num_packs),
            )
            num_placed += num_packs * per_pack
    return placements


def assemble_sequences(
    packed_df: DataFrame, sequence_length: int = SEQUENCE_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, padded token ``ids`` as bytes, and chunk ``lengths``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded_ids = F.rpad(
        token_ids,
        sequence_length * ID_BYTES,
        F.lit(padding_id.to_bytes(ID_BYTES, "little")),
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_chunks)
    return sequences_df.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )
