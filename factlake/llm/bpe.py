"""Byte-level BPE tokenizer for a given rank table, with merges vectorized in NumPy."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factlake.errors import InvalidInputError
from factlake.llm.arrays import sizes_to_offsets, ranges
from factlake.llm.pieces import SPLIT_PATTERN, PreTokenizer

# Pieces are bucketed by byte length and padded to the smallest width that fits.
BUCKET_WIDTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 512)

_NO_MERGE = np.iinfo(np.int32).max
_PADDING = _NO_MERGE - 1


class PairTable:
    """An open-addressing hash table mapping a pair of token ids to the merged token id."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = (4 * len(merged) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_MERGE, np.int32)
        keys, slots = self._first_slots(left, right)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._next(slots[~inserted])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged id (also its rank), or ``_NO_MERGE`` if there is none."""
        keys, slots = self._first_slots(left.ravel(), right.ravel())
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(pending):
            slots[pending] = self._next(slots[pending])
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
        return self._ranks[slots].reshape(left.shape)

    def _first_slots(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return keys, (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) % len(self._keys)


class Tokenizer:
    """A BPE tokenizer in which a token's id is its rank. Lower ranks are merged first."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InvalidInputError(
                "a byte-level vocabulary needs a token for every byte"
            )
        self._ranks = dict(ranks)
        self._splitter = PreTokenizer(pattern)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairTable(
            [
                (ranks[token[:split]], ranks[token[split:]], rank)
                for token, rank in ranks.items()
                for split in range(1, len(token))
                if token[:split] in ranks and token[split:] in ranks
            ]
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary()
        )

    @classmethod
    def parse(cls, content: str, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Parse the contents of a ``.tiktoken`` file: one base64 token and its rank per line."""
        lines = (line.split() for line in content.splitlines() if line.strip())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        pieces = self._splitter.split(texts)
        encoded = pa.array(
            list(chain.from_iterable(pieces)), pa.string()
        ).dictionary_encode()
        ids, starts, sizes = self._encode_pieces(
            encoded.dictionary.cast(pa.binary()).to_pylist()
        )
        indices = encoded.indices.to_numpy()
        text_offsets = sizes_to_offsets(sizes[indices])[
            sizes_to_offsets(np.array(list(map(len, pieces)), np.int64))
        ]
        return ids[ranges(starts[indices], sizes[indices])], np.diff(text_offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        unknown_id = len(self._tokens) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def _encode_pieces(
        self, pieces: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a buffer of token ids, with each piece's start offset and token count.

        The buffer starts with one id per byte, and each piece is merged in place. A piece that
        is in the vocabulary maps directly to its token, even if merges would not produce it.
        """
        lengths = np.array(list(map(len, pieces)), np.int64)
        starts = sizes_to_offsets(lengths)[:-1]
        sizes = lengths.copy()
        ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        vocab_ids = np.array([self._ranks.get(piece, -1) for piece in pieces], np.int32)
        ids[starts[vocab_ids >= 0]], sizes[vocab_ids >= 0] = (
            vocab_ids[vocab_ids >= 0],
            1,
        )

        buckets = np.where(vocab_ids >= 0, -1, np.searchsorted(BUCKET_WIDTHS, lengths))
        for bucket, width in enumerate(BUCKET_WIDTHS):
            indices = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(indices), width), _PADDING, np.int32)
            token_mask = np.arange(width) < lengths[indices, None]
            matrix[token_mask] = ids[ranges(starts[indices], lengths[indices])]
            merged = self._merge_rows(matrix)
            sizes[indices] = (merged != _PADDING).sum(axis=1)
            ids[ranges(starts[indices], sizes[indices])] = merged[merged != _PADDING]
        for index in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            merged = self._merge_long_piece(pieces[index])
            sizes[index] = len(merged)
            ids[starts[index] : starts[index] + len(merged)] = merged
        return ids, starts, sizes

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Apply BPE to all rows, merging each row's leftmost lowest-rank pair per iteration.

        Each iteration drops the rows with no mergeable pair and shrinks the matrix by one column.
        ``ranks[r, c]`` is the rank of tokens ``c`` and ``c + 1``, recomputed only next to a merge.
        """
        result = np.full_like(tokens, _PADDING)
        pending = np.arange(len(tokens))
        tokens = np.pad(tokens, ((0, 0), (1, 1)), constant_values=_PADDING)
        ranks = self._pairs.ranks(tokens[:, :-1], tokens[:, 1:])
        while len(pending):
            cols = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(cols)), cols]
            can_merge = merged != _NO_MERGE
            result[pending[~can_merge], : tokens.shape[1] - 2] = tokens[
                ~can_merge, 1:-1
            ]
            pending, cols, merged = (
                pending[can_merge],
                cols[can_merge],
                merged[can_merge],
            )
            tokens, ranks = (
                _delete_per_row(matrix[can_merge], cols) for matrix in (tokens, ranks)
            )
            rows = np.arange(len(cols))
            tokens[rows, cols] = merged
            ranks[rows, cols - 1] = self._pairs.ranks(tokens[rows, cols - 1], merged)
            ranks[rows, cols] = self._pairs.ranks(merged, tokens[rows, cols + 1])
        return result

    def _merge_long_piece(self, piece: bytes) -> list[int]:
        """Merge in the same order as ``_merge_rows``, using a heap to avoid quadratic time."""
        size = len(piece)
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int, middle: int, end: int) -> None:
            if start >= 0 and end <= size and piece[start:end] in self._ranks:
                heapq.heappush(
                    heap, (self._ranks[piece[start:end]], start, middle, end)
                )

        for start in range(size):
            push_candidate(start, start + 1, start + 2)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], starts[end], ends[middle] = end, start, 0
                push_candidate(starts[start], start, end)
                push_candidate(start, end, ends[end])
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(ends[:size])
            if end
        ]


def _delete_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the matrix with the element at ``columns[i]`` removed from each row ``i``."""
    is_before = np.arange(matrix.shape[1] - 1) < columns[:, None]
    return np.where(is_before, matrix[:, :-1], matrix[:, 1:])
