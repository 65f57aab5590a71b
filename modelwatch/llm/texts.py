"""Vectorized text utilities that operate on flat byte arrays to avoid per-word Python overhead."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from modelwatch.functions.columns import as_column

LETTER, NUMBER, OTHER, SPACE = range(4)

_CHARACTER_KINDS = regex.compile(r"(\p{L})|(\p{N})|(\S)|(\s)")
_SLICE_BYTES = 2 * 1024**2
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already sets a batch size.

    By default, the JVM and Python each hold several copies of a batch of up to 64 MB and retain that memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _SLICE_BYTES)


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array], column: Column, result_type: str
) -> Column:
    """Apply ``func`` to a string or binary column as an Arrow UDF, in slices of about 2 MB.

    Values are never split, so a task's working memory scales with the slice size or its largest value.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_bytes(batch):
                yield func(batch[batch_slice])

    return F.arrow_udf(apply, result_type)(column)


def slice_by_bytes(values: pa.Array) -> list[slice]:
    """Return consecutive slices that each cover about 2 MB of ``values``."""
    return slice_by_offsets(flatten_bytes(values)[1], _SLICE_BYTES)


def slice_by_offsets(offsets: np.ndarray, slice_size: int) -> list[slice]:
    """Return consecutive slices of segments whose start offsets fall in the same range of ``slice_size``."""
    slice_starts = np.flatnonzero(np.diff(offsets[:-1] // slice_size, prepend=-1))
    return [
        slice(*bounds)
        for bounds in pairwise([*slice_starts.tolist(), len(offsets) - 1])
    ]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, from 0 to the total length."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array, inverting ``flatten_bytes``. Offsets count elements of ``data``, not bytes."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def concat_segments(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the values in each segment delimited by ``offsets``."""
    data, byte_offsets = flatten_bytes(values)
    return unflatten_bytes(data, byte_offsets[offsets])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def _classify_code_points(code_points: Iterable[int]) -> bytes:
    return bytes(
        _CHARACTER_KINDS.match(chr(code_point)).lastindex - 1
        for code_point in code_points
    )


_ONE_BYTE_KINDS = _classify_code_points(range(256))


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with its character's class: ``LETTER``, ``NUMBER``, ``SPACE`` or ``OTHER``."""
    byte_classes = np.frombuffer(bytearray(data).translate(_ONE_BYTE_KINDS), np.uint8)
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    code_points = pa.array(
        np.frombuffer(data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), "<u4")
    ).dictionary_encode()
    char_classes = np.frombuffer(
        _classify_code_points(code_points.dictionary.to_pylist()), np.uint8
    )[code_points.indices.to_numpy()]
    byte_classes[non_ascii_idx] = char_classes[
        np.cumsum(is_char_start(data[non_ascii_idx])) - 1
    ]
    return byte_classes


class TokenizedTexts(NamedTuple):
    """Flattened tokens for a batch of texts. Text ``i`` has the tokens from ``bounds[i]`` to ``bounds[i + 1]``."""

    vocabulary: pa.Array  # distinct lowercase tokens
    codes: np.ndarray  # vocabulary index of each token
    bounds: np.ndarray
    starts: np.ndarray  # byte offsets into the flattened texts
    ends: np.ndarray


def split_words(texts: pa.Array, *, with_punctuation: bool) -> TokenizedTexts:
    """Tokenize texts into alphanumeric runs, or non-whitespace runs if ``with_punctuation`` is set."""
    data, offsets = flatten_bytes(texts)
    in_token = classify_bytes(data) <= (OTHER if with_punctuation else NUMBER)
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = in_token[1:] & in_token[:-1]
    continues_token[offsets] = False
    starts = np.flatnonzero(in_token & ~continues_token[:-1])
    ends = np.flatnonzero(in_token & ~continues_token[1:]) + 1
    tokens = unflatten_bytes(
        data[in_token], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    lowercase_tokens = pc.utf8_lower(
        tokens.dictionary.cast(pa.large_string())
    ).dictionary_encode()
    codes = lowercase_tokens.indices.to_numpy()[tokens.indices.to_numpy()]
    return TokenizedTexts(
        lowercase_tokens.dictionary,
        codes,
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function for 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value that is deterministic across processes."""
    data, offsets = flatten_bytes(values)
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(splitmix64(segment_positions(offsets) << 8 | data)),
        ]
    )
    return splitmix64(np.diff(prefix_sums[offsets]))


def distinct_per_segment(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the codes within each segment, returning them with the updated offsets."""
    packed_keys = np.sort(segment_ids(offsets) << 32 | codes)
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
    return packed_keys & 0xFFFFFFFF, np.searchsorted(
        packed_keys, np.arange(len(offsets)) << 32
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
