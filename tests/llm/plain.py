"""Pure-Python reference implementations of the operators, written for clarity rather than speed."""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from functools import cache
from pathlib import Path

import regex
import tiktoken
import xxhash

from factlake.llm.pieces import SPLIT_PATTERN
from factlake.llm.tokens import DEFAULT_RANK_FILE

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def shingles(words: list[str], n: int) -> list[tuple[str, ...]]:
    return word_ngrams(words, min(n, len(words))) if words else []


def simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles(WORD_PATTERN.findall(lowercased), 3)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    """Map each key to its component's smallest key; edges have Hamming distance <= ``radius``."""
    component_ids: dict[int, int] = {}
    for start in sorted(fingerprints):
        frontier = [] if start in component_ids else [start]
        component_ids.setdefault(start, start)
        while frontier:
            value = fingerprints[frontier.pop()]
            for key in fingerprints.keys() - component_ids.keys():
                if ((value ^ fingerprints[key]) % (1 << 64)).bit_count() <= radius:
                    component_ids[key] = start
                    frontier.append(key)
    return component_ids


def containment(item: str | None, document: str | None, n: int = 5) -> float:
    item_words, doc_words = (
        regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
        for text in (item, document)
    )
    if not item_words:
        return 0.0
    item_shingles, doc_shingles = (
        set(shingles(words, min(n, len(item_words))))
        for words in (item_words, doc_words)
    )
    return len(item_shingles & doc_shingles) / len(item_shingles)


def base_counts(text: str | None) -> dict[str, int]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngram_counts = Counter(word_ngrams(words, 3))
    repeat_starts = [
        i for i, ngram in enumerate(word_ngrams(words, 3)) if ngram_counts[ngram] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
    }


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_valid_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def default_encoding() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_text().splitlines()
    )
    return build_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}
    )
