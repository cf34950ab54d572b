"""Tests for language identification on unseen text and segmentation of mixed-language text."""

from itertools import pairwise, product

import numpy as np
import pytest

from factlake.llm.language import fit_language_model, identify_languages
from factlake.llm.scripts import SCRIPTS
from factlake.llm.viterbi import viterbi_decode
from tests.llm.corpora import (
    SYLLABLES,
    with_extra_columns,
    documents,
    has_clutter,
    generate_text,
    records,
    create_dataframe,
)

SCHEMA = "doc_id long, text string, lang string"
LANGUAGES = list(SYLLABLES) * 30


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 60, language), language)
        for i, language in enumerate(LANGUAGES)
    ]
    edge_cases = [
        rows[0],
        (100, None, "zz"),
        (101, "", "aa"),
        (102, "unknown", None),
        (None, "kalo", "aa"),
    ]
    return fit_language_model(
        with_extra_columns(create_dataframe(spark, rows + edge_cases, SCHEMA), "lot"),
        examples_per_language=20,
    )


def get_language_spans(row):
    return [tuple(span.values()) for span in row["language_spans"]]


def test_viterbi_path_score_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = rng.integers(0, 7, 60)
    scores = -rng.integers(0, 5, (lengths.sum(), 3)).astype(np.float32)
    offsets = np.cumsum(lengths)[:-1]

    def score_path(emissions, path):
        return sum(s[label] for s, label in zip(emissions, path)) - 2 * sum(
            a != b for a, b in pairwise(path)
        )

    for emissions, path in zip(
        np.split(scores, offsets), np.split(viterbi_decode(scores, lengths, 2), offsets)
    ):
        assert score_path(emissions, path) == max(
            score_path(emissions, p) for p in product(range(3), repeat=len(emissions))
        )


def test_identifies_language_of_short_unseen_texts(spark, model):
    texts = [
        generate_text(1000 + i, 3, language) for i, language in enumerate(LANGUAGES)
    ]
    results = records(identify_languages(documents(spark, texts), model))
    assert [row["language"] for row in results] == LANGUAGES
    assert all(0.9 < row["language_score"] <= 1 for row in results)


def test_segments_foreign_passage_but_not_single_loanword(spark, model):
    prefix = f"😀 {generate_text(1, 20)}"
    passage = generate_text(2, 10, "bb")
    suffix = generate_text(3, 20)
    texts = [
        f"{prefix} {passage} {suffix}",
        f"{prefix} schungkeit {suffix}",
        f"{prefix} кало {suffix}",
    ]
    mixed_row, loanword_row, other_script_row = records(
        identify_languages(documents(spark, texts), model)
    )
    passage_start = len(prefix) + 1
    suffix_start = len(prefix) + len(passage) + 2
    assert get_language_spans(mixed_row) == [
        (2, passage_start - 2, "aa"),
        (passage_start, suffix_start - 2, "bb"),
        (suffix_start, len(texts[0]) - 1, "aa"),
    ]
    assert mixed_row["language"] == "aa" and 0.6 < mixed_row["language_score"] < 0.9
    assert len(get_language_spans(loanword_row)) == 1
    assert [span[2] for span in get_language_spans(other_script_row)] == [
        "aa",
        "cc",
        "aa",
    ]


def test_script_restricts_candidate_languages(model):
    assert model.languages == ("aa", "bb", "cc")
    candidate_masks = {
        script: row.tolist()
        for script, row in zip(SCRIPTS, model.written_in, strict=True)
    }
    assert candidate_masks["Latin"] == [True, True, False]
    assert candidate_masks["Cyrillic"] == [False, False, True]
    assert candidate_masks["Thai"] == [True, True, True]


def test_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "12 ?! ́",
        generate_text(1, 60_000, "bb"),
        "kalo" * 50_000,
        "世界",
    ]
    rows = [*enumerate(texts), (6, "кало"), (6, "кало"), (None, "кало")]
    results = records(
        identify_languages(
            with_extra_columns(create_dataframe(spark, rows), "language"), model
        )
    )
    for row in results[:3]:
        assert (row["language"], row["language_score"], get_language_spans(row)) == (
            "und",
            0,
            [],
        )
    assert [row["language"] for row in results[3:5] + results[6:]] == [
        "bb",
        "aa",
        "cc",
        "cc",
        "cc",
    ]
    assert results[5]["language"] in model.languages
    assert all(map(has_clutter, results))
    assert records(identify_languages(documents(spark, []), model)) == []


def test_model_trained_on_empty_data_returns_undetermined(spark):
    empty_model = fit_language_model(create_dataframe(spark, [], SCHEMA))
    assert (
        records(identify_languages(documents(spark, ["kalo"]), empty_model))[0][
            "language"
        ]
        == "und"
    )


def test_training_and_inference_tolerate_invalid_utf8(spark):
    # The texts are intentionally corrupted with invalid UTF-8 bytes.
    rows = [
        (doc_id, generate_text(doc_id, 200, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"])
    ]
    docs_df = create_dataframe(spark, rows, "doc_id long, text string, lang string")
    corrupted_df = docs_df.selectExpr(
        "doc_id", "string(binary(text) || X'FFC3') AS text", "lang"
    )
    result_df = identify_languages(corrupted_df, fit_language_model(corrupted_df)).drop(
        "text"
    )
    assert [row["language"] for row in records(result_df)] == ["aa", "bb"]
