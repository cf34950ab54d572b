"""Pre-tokenization: split texts into the pre-tokens that byte-level BPE encodes independently."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from factlake.errors import InvalidInputError

# Pre-tokenization pattern for GPT-2-style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A code point that no version of Unicode will ever assign.
_UNASSIGNED = "\U0010ffff"


class PreTokenizer:
    """Splits text into regex matches, using Arrow's Unicode tables for letters and numbers.

    ``regex`` adopts new Unicode versions before tokenizer libraries do. Characters that only
    ``regex`` recognizes are treated as unassigned, so upgrading it does not change token ids.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN) -> None:
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise InvalidInputError("the split pattern must not have capturing groups")
        self._newer = _build_unicode_mismatch_class()

    def split(self, texts: Sequence[str]) -> list[list[str]]:
        mismatch_flags = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), self._newer
        )
        return [
            self._split_masked(text) if has_mismatch else self._pattern.findall(text)
            for text, has_mismatch in zip(
                texts, mismatch_flags.to_pylist(), strict=True
            )
        ]

    def _split_masked(self, text: str) -> list[str]:
        masked = regex.sub(self._newer, _UNASSIGNED, text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


@cache
def _build_unicode_mismatch_class() -> str:
    """Build a character class of the letters and numbers recognized by ``regex`` but not Arrow."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    regex_alnum = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    is_arrow_alnum = pc.or_(
        pc.utf8_is_alpha(regex_alnum), pc.utf8_is_numeric(regex_alnum)
    )
    mismatches = np.array(
        [
            *map(ord, regex_alnum.filter(pc.invert(is_arrow_alnum)).to_pylist()),
            ord(_UNASSIGNED),
        ]
    )
    runs = np.split(mismatches, np.flatnonzero(np.diff(mismatches) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"
