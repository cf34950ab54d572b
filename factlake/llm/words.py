"""Vectorised word tokenisation and hashing, using flat arrays to avoid per-word Python loops."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np

from factlake.llm.arrays import sizes_to_offsets, sizes_to_segment_ids

LETTER, MARK, DIGIT, CAPITAL = 1, 2, 4, 8

_KIND_OF_CATEGORY = {"L": LETTER, "M": MARK, "N": DIGIT}
_CODE_POINT_LIMIT = 0x40000

# An odd base is invertible modulo 2**64; the inverse shifts a polynomial hash back to position zero.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


class Words:
    """A batch of texts tokenised into case-insensitive runs of letters, marks and digits.

    ``points`` holds the lower-cased code points of all texts, with a space on each side of every
    text. Word ``i`` is ``points[starts[i]:ends[i]]`` and belongs to text ``rows[i]``; text ``r``
    has ``counts[r]`` words and starts at offset ``origins[r]``.
    """

    def __init__(
        self, texts: Sequence[str], kind_mask: int = LETTER | MARK | DIGIT
    ) -> None:
        kinds, lower_case = _character_tables()
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.points = lower_case.take(code_points)
        self.kinds = kinds.take(code_points)
        is_word_char = (self.kinds & kind_mask) > 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.origins = (
            sizes_to_offsets(np.array([len(text) + 1 for text in texts], np.int64)) + 1
        )
        self.counts = np.diff(np.searchsorted(self.starts, self.origins))
        self.rows = sizes_to_segment_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash_between(self.starts, self.ends)

    def hash_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each given span of ``points``, in constant time per span."""
        prefix_sums, inverse_powers = self._polynomial
        return mix_hash(
            (prefix_sums[ends - 1] - prefix_sums[starts - 1] * (starts > 0))
            * inverse_powers[starts]
        )

    def count_in_words(self, kind_mask: int) -> np.ndarray:
        """Count the characters matching ``kind_mask`` in each word."""
        prefix_counts = np.cumsum((self.kinds & kind_mask) > 0, dtype=np.int32)
        return prefix_counts[self.ends - 1] - prefix_counts[self.starts - 1]

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word's index and the hash of every word n-gram within a single text."""
        count = max(len(self.rows) - n + 1, 0)
        hashes = self.hashes[:count]
        for offset in range(1, n):
            hashes = (
                hashes * np.uint64(_HASH_BASE) + self.hashes[offset : offset + count]
            )
        start_indices = np.flatnonzero(self.rows[:count] == self.rows[n - 1 :])
        return start_indices, mix_hash(hashes[start_indices])

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        terms = _powers(_HASH_BASE, len(self.points))
        terms *= self.points
        return np.cumsum(terms, out=terms), _powers(
            _INVERSE_HASH_BASE, len(self.points)
        )


def mix_hash(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash integers uniformly over 64 bits using a salted SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64((salt + 1) * _HASH_BASE % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def hashes_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to a bucket index in a table of ``2 ** bits`` entries."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    return np.cumprod(factors, out=factors)


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables mapping each code point to its kind flags and its lower-case form."""
    kinds = np.zeros(sys.maxunicode + 1, np.uint8)
    lower_case = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    chars = [chr(code_point) for code_point in range(_CODE_POINT_LIMIT)]
    kinds[: len(chars)] = [
        _KIND_OF_CATEGORY.get(unicodedata.category(c)[0], 0) for c in chars
    ]
    lower_case[: len(chars)] = [ord(c.lower()[0]) for c in chars]
    kinds[lower_case != np.arange(len(kinds))] |= CAPITAL
    return kinds, lower_case
