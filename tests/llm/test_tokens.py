"""Tests that encoding matches tiktoken and decoding restores the original bytes."""

import sys
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factlake.errors import InvalidInputError, MissingInputError
from factlake.llm.bpe import BUCKET_WIDTHS, Tokenizer
from factlake.llm.tokens import decode, encode, load_tokenizer
from tests.llm import plain
from tests.llm.corpora import (
    with_extra_columns,
    documents,
    has_clutter,
    generate_text,
    records,
    create_dataframe,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def assert_matches_encoding(tokenizer, encoding, texts):
    token_ids, counts = tokenizer.encode(texts)
    ids_per_text = [
        part.tolist() for part in np.split(token_ids, np.cumsum(counts)[:-1])
    ]
    assert ids_per_text == [encoding.encode_ordinary(text) for text in texts]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(st.characters(exclude_categories=["Cs"])), min_size=1, max_size=5)
)
def test_encoding_matches_tiktoken_on_arbitrary_text(tokenizer, texts):
    assert_matches_encoding(tokenizer, plain.default_encoding(), texts)


def test_pretokenization_matches_tiktoken_across_code_points():
    # These tokens merge only within a piece, exposing the class of the character before the suffix.
    boundary_tokens = [
        bytes([byte]) + suffix
        for suffix in (b"a", b"1", b"!")
        for byte in range(128, 192)
    ]
    ranks = BYTE_RANKS | {
        token: rank for rank, token in enumerate(boundary_tokens, 256)
    }
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    samples = [
        f"{character}a{character}1{character}!" for character in map(chr, code_points)
    ]
    texts = [
        "".join(samples[start : start + 256]) for start in range(0, len(samples), 256)
    ]
    assert_matches_encoding(
        Tokenizer(ranks), plain.build_tiktoken_encoding(ranks), texts
    )


def test_encodes_pieces_at_bucket_boundaries_and_above_max_width(tokenizer):
    sizes = [width + delta for width in BUCKET_WIDTHS for delta in (-1, 0, 1)] + [
        20_000
    ]
    letters = "".join(filter(str.isalpha, generate_text(1, 4000)))
    texts = [
        text[:size]
        for size in sizes
        for text in (letters, "a" * size, " " * size, "=" * size)
    ]
    assert_matches_encoding(tokenizer, plain.default_encoding(), texts)


@pytest.mark.parametrize("seed", range(5))
def test_handles_merge_ties_and_unreachable_tokens_in_random_vocabularies(seed):
    rng = Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)
    )
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    texts = ["".join(rng.choices("ab", k=size)) for size in [*range(40), 700] * 5]
    assert_matches_encoding(
        Tokenizer(ranks), plain.build_tiktoken_encoding(ranks), texts
    )


def test_edge_case_rows_round_trip(spark, tokenizer):
    special_text = "It's <|endoftext|> \x00\x1c\r\n 😀 世界"
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 200_000)),
        (4, special_text),
        (4, special_text),
        (None, " "),
    ]
    df = with_extra_columns(create_dataframe(spark, rows), "token_ids", "decoded")
    result = records(decode(encode(df, tokenizer), tokenizer))
    texts = [text or "" for _, text in rows]
    assert [
        row["token_ids"] for row in result
    ] == plain.default_encoding().encode_ordinary_batch(texts)
    assert [row["decoded"].decode() for row in result] == texts
    assert all(map(has_clutter, result))
    assert records(decode(encode(documents(spark, []), tokenizer), tokenizer)) == []


def test_invalid_token_ids_decode_to_null(spark):
    token_id_lists = [[104, 195], None, [104, None], [104, 256], [9999], [-1], []]
    df = create_dataframe(
        spark, list(enumerate(token_id_lists)), "doc_id long, token_ids array<int>"
    )
    decoded = [row["decoded"] for row in records(decode(df, Tokenizer(BYTE_RANKS)))]
    assert decoded == [b"h\xc3", None, None, None, None, None, b""]


def test_rejects_missing_or_invalid_vocabulary_and_pattern(tmp_path):
    with pytest.raises(MissingInputError, match="TOKENIZER_DIR"):
        load_tokenizer(tmp_path / "none.tiktoken")
    with pytest.raises(InvalidInputError, match="every byte"):
        Tokenizer({b"a": 0})
    with pytest.raises(InvalidInputError, match="capturing"):
        Tokenizer(BYTE_RANKS, r"(\w)+")
