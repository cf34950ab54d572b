"""Tests for fuzzy license matching, template disambiguation and exact match offsets."""

from random import Random

import numpy as np
import pytest

from factlake.errors import InvalidArgumentError
from factlake.llm.alignment import GAP, MATCH, MISMATCH, align_banded
from factlake.llm.license_templates import TEMPLATES, Template
from factlake.llm.licenses import LicenseScanner, scan_licenses, winnow
from factlake.llm.queries import license_matches
from tests.llm.corpora import (
    with_extra_columns,
    documents,
    has_clutter,
    generate_text,
    records,
    create_dataframe,
)

(MIT_TEXT,) = (t.text for t in TEMPLATES if (t.license, t.form) == ("MIT", "text"))
MIT_WORDS = MIT_TEXT.replace("and/or", "and or").split()
LICENSE_NOTICE = "Released under the MIT License"
SCANNER = LicenseScanner(TEMPLATES, min_coverage=0.8, band=16)


def scan(text):
    return SCANNER([text])["licenses"][0]


def test_each_template_matches_only_itself():
    prefix = f"😀 {generate_text(1)}\n"
    for template in TEMPLATES:
        (match,) = scan(f"{prefix}{template.text.upper()}\n{generate_text(2)}")
        assert (match["license"], match["form"]) == (template.license, template.form)
        assert match["coverage"] == 1
        assert match["start"] == len(prefix)
        assert match["end"] == len(prefix) + len(template.text.rstrip("./"))


def test_coverage_is_fraction_of_template_words_matched():
    words = MIT_TEXT.replace("and/or", "and or").split()
    substituted = ["other" if i % 20 == 10 else word for i, word in enumerate(words)]
    edited = (
        substituted[:40]
        + generate_text(3, 12).split()
        + substituted[40:91]
        + substituted[99:]
    )
    (match,) = scan("\n# ".join(edited))
    assert match["coverage"] == (len(words) - substituted.count("other") - 8) / len(
        words
    )
    assert scan(" ".join(words[:100])) == []


def mit_text_with_insertions(positions, insertion):
    return " ".join(
        f"{insertion} {w}" if n in positions else w for n, w in enumerate(MIT_WORDS)
    )


@pytest.mark.parametrize("inserted", [17, 40, 3000])
@pytest.mark.parametrize("places", [[80], [20], range(20, 150, 20)])
def test_merges_partial_matches_across_long_insertions(places, inserted):
    text = mit_text_with_insertions(places, generate_text(3, inserted))
    (match,) = scan(text)
    assert (match["license"], match["coverage"]) == ("MIT", 1)
    assert (match["start"], match["end"]) == (0, len(text) - 1)


def test_merging_keeps_copies_separate_and_reports_matches_inside_gaps():
    copies = [
        mit_text_with_insertions([position], generate_text(position, 60))
        for position in (80, 60, 100)
    ]
    assert [match["coverage"] for match in scan(" ".join(copies))] == [1, 1, 1]
    matches = scan(
        mit_text_with_insertions(
            [80], f"{generate_text(3)} All rights reserved. {generate_text(4)}"
        )
    )
    assert [match["form"] for match in matches] == ["text", "statement"]
    assert scan(f"Released under the {generate_text(3)} the MIT License") == []


def test_reports_best_coverage_below_threshold(spark, tmp_path):
    texts = [" ".join(MIT_WORDS[:100]), MIT_TEXT, generate_text(1)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = records(license_matches(spark, str(tmp_path)))
    actual = [(row["n_matches"], row["best_coverage"]) for row in result]
    assert actual == [(0, 100 / len(MIT_WORDS)), (1, 1), (0, 0)]


def test_statement_match_requires_license_name():
    assert (
        scan("Released under the Zlib License. Licensed under the Apache License, 1.1")
        == []
    )
    (match,) = scan("Published under the MIT License")
    assert (match["license"], match["coverage"]) == ("MIT", 0.8)


def test_reports_every_occurrence():
    line = f"{LICENSE_NOTICE}.\n"
    assert [match["start"] for match in scan(line * 300)] == [
        n * len(line) for n in range(300)
    ]
    assert [match["coverage"] for match in scan(f"{MIT_TEXT} " * 3)] == [1, 1, 1]


def test_winnowing_selects_a_fingerprint_in_every_window():
    assert winnow(np.array([7, 3, 3, 9, 8, 9, 1]), 3).tolist() == [2, 4, 6]
    assert np.diff(winnow(np.random.default_rng(1).integers(0, 50, 500), 4)).max() <= 4


def test_wide_band_matches_full_smith_waterman_score():
    rng = Random(1)
    for _ in range(100):
        pattern, text = rng.choices(range(4), k=9), rng.choices(range(4), k=14)
        scores = np.zeros((10, 15), int)
        for i, j in np.ndindex(9, 14):
            diagonal = scores[i, j] + (MATCH if pattern[i] == text[j] else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
        score, pairs = align_banded(pattern, text, -9, 14)
        assert score == scores.max()
        assert all(pattern[i] == text[j] for i, j in pairs)
    assert align_banded([1, 2], [0, 0, 0, 1, 2], -1, 1) == (0, [])


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_text} {LICENSE_NOTICE}"),
        (4, LICENSE_NOTICE),
        (4, LICENSE_NOTICE),
    ]
    result = records(
        scan_licenses(
            with_extra_columns(
                create_dataframe(spark, [*rows, (None, LICENSE_NOTICE)]), "licenses"
            )
        )
    )
    starts = [[match["start"] for match in row["licenses"]] for row in result]
    assert starts == [[], [], [len(long_text) + 1], [0], [0], [0]]
    assert all(map(has_clutter, result))
    assert records(scan_licenses(documents(spark, []))) == []


def test_rejects_template_shorter_than_three_words():
    with pytest.raises(InvalidArgumentError, match="too short"):
        LicenseScanner([Template("X", "statement", "Free software")], 0.8, 16)
