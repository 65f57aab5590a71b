"""Vectorized byte-level byte-pair encoding (BPE) and decoding.

Texts are pre-tokenized into pieces, and each distinct piece in a batch is encoded once. Pieces are bucketed by
length into padded matrices, one piece per row. Each iteration drops finished rows, merges the leftmost
lowest-rank pair in each remaining row, compacts the matrix by one column, and looks up the ranks of each row's
two new pairs in a hash table.

Token ids are stored as one binary value per text, four little-endian bytes each, the format training jobs read.
Encoding runs within each partition and requires no shuffle.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from modelwatch.functions.columns import as_column
from modelwatch.llm.texts import (
    SPACE,
    is_char_start,
    lengths_to_offsets,
    apply_in_slices,
    classify_bytes,
    unflatten_bytes,
    flatten_bytes,
    concat_segments,
    sanitize_text,
)

ID_BYTES = 4
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_MATRIX_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)
_PADDING = -1
_NO_RANK = np.iinfo(np.int32).max


class BytePairCodec:
    """BPE tokenizer holding a vocabulary and merge rules. It is a few megabytes and is sent to the executors once."""

    def __init__(
        self,
        vocab: Mapping[bytes, int],
        merges: Sequence[tuple[int, int, int, int]],
        *,
        whole_pieces: bool,
        pattern: str = SPLIT_PATTERN,
    ):
        """Build the lookup tables from ``vocab`` and ``merges``, given as (left id, right id, rank, merged id).

        With ``whole_pieces``, a piece found in the vocabulary is encoded directly as one token.
        """
        id_to_token = {token_id: token for token, token_id in vocab.items()}
        left, right, ranks, merged_ids = np.array(merges, np.int32).reshape(-1, 4).T
        self._tokens = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)], pa.large_binary()
        )
        self._byte_ids = np.array(
            [vocab[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = _PairRankTable(left, right, ranks)
        self._merged = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self._merged[ranks] = merged_ids
        self._whole_pieces = whole_pieces
        self._pattern = pattern

    @classmethod
    def from_ranks(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a ``.tiktoken`` file. Two tokens whose concatenation is also a token merge at that token's rank."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        vocab = {base64.b64decode(token): int(rank) for token, rank in lines}
        merges = [
            (vocab[token[:split_pos]], vocab[token[split_pos:]], rank, rank)
            for token, rank in vocab.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in vocab and token[split_pos:] in vocab
        ]
        return cls(vocab, merges, whole_pieces=True, pattern=pattern)

    @classmethod
    def from_tokenizer_json(cls, path: str) -> BytePairCodec:
        """Load a Hugging Face ``tokenizers`` byte-level BPE file. Raise ``ValueError`` for other tokenizer types."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tok = config.get("pre_tokenizer") or {}
        is_plain = (
            pre_tok.get("use_regex", True)
            and not pre_tok.get("add_prefix_space")
            and not config["normalizer"]
        )
        if (
            pre_tok.get("type") != "ByteLevel"
            or not is_plain
            or model.get("end_of_word_suffix")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # This format maps printable, non-space bytes to Latin-1 and the rest to code points starting at U+0100.
        remapped_bytes = [
            byte for byte in range(256) if not chr(byte).isprintable() or byte == 32
        ]
        byte_decoder = dict(enumerate(remapped_bytes, 256))
        ids = model["vocab"]
        vocab = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in ids.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (ids[left], ids[right], rank, ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        ]
        return cls(vocab, merges, whole_pieces=model.get("ignore_merges", False))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as binary-packed token ids.

        Null or empty text produces no ids, and special tokens are treated as ordinary text. Each text is encoded
        independently of other rows and columns, so duplicates get the same ids.
        """
        return apply_in_slices(self.encode_batch, sanitize_text(text), "binary")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null decodes to empty bytes; an out-of-vocabulary id raises an error."""
        return apply_in_slices(
            self.decode_batch, F.coalesce(as_column(ids), F.lit(b"")), "binary"
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        pieces, offsets = _pretokenize(texts, self._pattern)
        unique = pieces.dictionary_encode()
        return concat_segments(
            self._encode_pieces(unique.dictionary).take(unique.indices), offsets
        ).cast(pa.binary())

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(ids)
        tokens = self._tokens.take(data.view("<u4"))
        if tokens.null_count:
            raise IndexError("an id is missing from the vocabulary")
        return concat_segments(tokens, offsets // ID_BYTES).cast(pa.binary())

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode all pieces in one flat array, then remove the padding left by merges."""
        data, offsets = flatten_bytes(pieces)
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        buckets = np.searchsorted(_MATRIX_WIDTHS, lengths)
        if self._whole_pieces:
            piece_ids = pc.index_in(pieces, self._tokens).fill_null(_PADDING).to_numpy()
            in_vocab = piece_ids != _PADDING
            ids[np.repeat(in_vocab, lengths)] = _PADDING
            ids[offsets[:-1][in_vocab]], buckets[in_vocab] = piece_ids[in_vocab], -1
        for bucket, width in enumerate(_MATRIX_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            columns = np.arange(width + 1)
            valid_mask = columns < lengths[rows, None]
            flat_indices = (offsets[rows, None] + columns)[valid_mask]
            matrix = np.full(valid_mask.shape, _PADDING, np.int32)
            matrix[valid_mask] = ids[flat_indices]
            ids[flat_indices] = self._merge_rows(matrix)[valid_mask]
        for row in np.flatnonzero(buckets == len(_MATRIX_WIDTHS)):
            self._merge_long_row(ids[offsets[row] : offsets[row + 1]])
        is_token = ids != _PADDING
        return unflatten_bytes(
            ids[is_token].astype("<u4"), lengths_to_offsets(is_token)[offsets]
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply all possible merges to each row. The last column must be padding, a sentinel for both row ends."""
        result, rows = np.full_like(ids, _PADDING), np.arange(len(ids))
        ranks = self._pairs.of(ids.ravel(), np.roll(ids, -1).ravel()).reshape(ids.shape)
        while len(rows):
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(rows)), pos]
            active = min_rank != _NO_RANK
            result[rows[~active], : ids.shape[1]] = ids[~active]
            ids, ranks, rows, pos, min_rank = (
                arr.compress(active, axis=0)
                for arr in (ids, ranks, rows, pos, min_rank)
            )

            shift_mask = np.arange(ids.shape[1] - 1) > pos[:, None]
            ids, ranks = (
                np.where(shift_mask, arr[:, 1:], arr[:, :-1]) for arr in (ids, ranks)
            )
            row_indices = np.arange(len(rows))
            merged_ids = self._merged[min_rank]
            ids[row_indices, pos] = merged_ids
            ranks[row_indices, pos] = self._pairs.of(
                merged_ids, ids[row_indices, pos + 1]
            )
            ranks[row_indices, pos - 1] = self._pairs.of(
                ids[row_indices, pos - 1], merged_ids
            )
        return result

    def _merge_long_row(self, row: np.ndarray) -> None:
        """Apply merges to a long piece in place, using a heap to avoid the quadratic cost of matrix compaction."""
        ids = [*row.tolist(), _PADDING]
        prev_pos = list(range(-1, len(row)))
        next_pos = list(range(1, len(row) + 2))
        ranks = [*self._pairs.of(row[:-1], row[1:]).tolist(), _NO_RANK, _NO_RANK]
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_RANK)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos], ranks[removed_pos] = (
                int(self._merged[rank]),
                _PADDING,
                _NO_RANK,
            )
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                ranks[left] = self._pairs.of_one(ids[left], ids[right])
                if ranks[left] != _NO_RANK:
                    heapq.heappush(heap, (ranks[left], left))
        row[:] = ids[:-1]


class _PairRankTable:
    """Hash table from token id pairs to merge ranks, with linear probing and a load factor of at most 0.25."""

    _FREE = np.iinfo(np.int64).min
    _FACTOR = 0x61C8864680B583EB

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self._bits = (4 * len(ranks) + 1).bit_length()
        keys = self._keys_of(left, right)
        order = np.argsort(self._homes(keys), kind="stable")
        # Keys are inserted in hash order, so each takes its hash slot or the slot right after the previous key.
        indices = np.arange(len(keys))
        slots = np.maximum.accumulate(self._homes(keys)[order] - indices) + indices
        self._keys = np.full(max(2**self._bits, slots.max(initial=0) + 2), self._FREE)
        self._ranks = np.full(len(self._keys), _NO_RANK, np.int32)
        self._keys[slots], self._ranks[slots] = keys[order], ranks[order]

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._keys_of(left, right)
        slots = self._homes(keys)
        slot_keys = self._keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys != self._FREE))
        while len(probing):
            slots[probing] += 1
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys != self._FREE)]
        return self._ranks[slots]

    def of_one(self, left: int, right: int) -> int:
        key = (left << 32) + right
        slot = self._homes(key)
        while self._keys.item(slot) not in (key, self._FREE):
            slot += 1
        return self._ranks.item(slot)

    @staticmethod
    def _keys_of(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) + right

    def _homes(self, keys):
        return (keys * self._FACTOR >> 64 - self._bits) & (2**self._bits - 1)


def _pretokenize(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all pattern matches and the offsets that delimit each text's matches."""
    if pattern != SPLIT_PATTERN:
        matches_per_text = [
            [match[0] for match in regex.finditer(pattern, text)]
            for text in texts.to_pylist()
        ]
        matches = pa.array(matches_per_text, pa.large_list(pa.large_string()))
        return matches.values.cast(pa.large_binary()), matches.offsets.to_numpy()
    data, offsets = flatten_bytes(texts)
    split_offsets = np.flatnonzero(_default_split_mask(data, offsets))
    return unflatten_bytes(data, split_offsets), np.searchsorted(split_offsets, offsets)


def _default_split_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, including the end offset, where ``SPLIT_PATTERN`` splits.

    This is many times faster than running the regex.
    """
    char_classes = classify_bytes(data)
    is_text_boundary, split_mask = np.zeros((2, len(data) + 1), bool)
    is_text_boundary[offsets] = True
    split_mask[1:-1] = char_classes[1:] != char_classes[:-1]

    # The last whitespace character before a word is its own piece, except a plain space, which prefixes the word.
    last_space = np.flatnonzero(
        (char_classes == SPACE) & split_mask[1:] & ~is_text_boundary[1:]
    )
    split_mask[last_space[data[last_space] == ord(" ")] + 1] = False
    while not (is_lead_byte := is_char_start(data[last_space])).all():
        last_space -= ~is_lead_byte
    split_mask[last_space] = True
    split_mask |= is_text_boundary

    apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
    for suffix in _CONTRACTIONS:
        pos = apostrophes
        for step, letter in enumerate(suffix, 1):
            pos = pos[~is_text_boundary[pos + step]]
            pos = pos[data[pos + step] == letter]
        split_mask[pos + 1], split_mask[pos + 1 + len(suffix)] = False, True
    return split_mask
