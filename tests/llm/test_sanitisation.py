"""Tests for PII span detection and term redaction based on corpus-level disclosure scores.

All names, addresses and numbers are synthetic test data.
"""

from math import log
from random import Random

import pytest
from pyspark.sql import functions as F

from factlake.llm.identifiers import (
    DIRECT_IDENTIFIERS,
    find_mentions,
    make_keyword_detector,
)
from factlake.llm.sanitisation import SanitisationPolicy, find_revealing_terms, sanitise
from tests.llm import plain
from tests.llm.corpora import (
    with_extra_columns,
    documents,
    has_clutter,
    generate_text,
    records,
    create_dataframe,
)

CARD_NUMBER = "4111 1111-1111 1111"
FRAGMENTS = (
    *(
        "a@b.c",
        "_d",
        "@",
        ".",
        "-",
        "+",
        " ",
        "(",
        ")",
        "\n",
        "é",
        "😀",
        "x",
        "7",
        "00",
        "٣",
    ),
    *(
        "1.2.3.4",
        "255",
        "256.",
        "+1 (555) 010-9999",
        CARD_NUMBER,
        "4111111111111112",
        "9" * 12,
    ),
)


def test_identifier_spans_match_reference_patterns(spark):
    rng = Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(1500)]
    mentions = find_mentions(F.col("text"), DIRECT_IDENTIFIERS)
    result = records(documents(spark, texts).withColumn("mentions", mentions))
    spans = [
        [(m["kind"], m["start"], m["end"]) for m in row["mentions"]] for row in result
    ]
    assert spans == [plain.find_pii_spans(text) for text in texts]
    assert {span[0] for row in spans for span in row} == set(plain.PII_PATTERNS)


def test_handles_edge_case_rows(spark):
    repetitive_text = f"{'a' * 200_000} {'1' * 200_000} {'1-' * 100_000} @"
    cases = {
        None: None,
        "": "",
        "😀 jo@example.com﻿, 10.0.0.1": "😀 [EMAIL]﻿, [IP]",
        "1.2.3.4@example.com+1 555 010 9999": "[EMAIL][PHONE]",
        f"{repetitive_text} {CARD_NUMBER}": f"{repetitive_text} [CARD]",
        f"a@{'b.' * 50_000}c": "[EMAIL]",
        "".join(f"user{n}@example.com, " for n in range(2000)): "[EMAIL], " * 2000,
    }
    rows = [
        *enumerate(cases),
        (9, CARD_NUMBER),
        (9, CARD_NUMBER),
        (9, "same id"),
        (None, CARD_NUMBER),
    ]
    result = records(
        sanitise(
            with_extra_columns(create_dataframe(spark, rows), "spans", "sanitised_text")
        )
    )
    assert len(result) == len(rows)
    expected = cases | {CARD_NUMBER: "[CARD]", "same id": "same id"}
    assert all(row["sanitised_text"] == expected[row["text"]] for row in result)
    assert all(map(has_clutter, result))


def test_handles_empty_input(spark):
    assert records(sanitise(documents(spark, []))) == []


@pytest.fixture(scope="module")
def corpus(spark):
    """Corpus where "Zyxa" and "Marlow" occur only with one email; only "Marlow" has a common prefix."""
    pii_texts = [
        f"Note {n}: the Zyxa of Marlow has jo@example.com, says zyxa." for n in range(4)
    ]
    duplicate_texts = ["The quill has al@example.com"] * 5
    clean_texts = [
        f"Note {n}: the market of the town has wares, says {n}." for n in range(90)
    ]
    return documents(spark, [*pii_texts, *duplicate_texts, *clean_texts])


def test_disclosure_is_mutual_information_over_information_content(corpus):
    rows_by_term = {
        row.term: row
        for row in find_revealing_terms(
            corpus, SanitisationPolicy(max_disclosure=0.01)
        ).collect()
    }
    assert rows_by_term["zyxa"].disclosure == rows_by_term["marlow"].disclosure == 1
    assert rows_by_term["says"].disclosure == pytest.approx(
        log((4 / 94) / (4 / 100)) / -log(4 / 100)
    )
    assert "quill" not in rows_by_term


def test_generalises_revealing_terms_when_safe_and_redacts_otherwise(corpus):
    result = records(sanitise(corpus))
    expected = "Note 0: the [REDACTED] of mar* has [EMAIL], says [REDACTED]."
    assert result[0]["sanitised_text"] == expected
    spans = [(span["kind"], span["start"], span["end"]) for span in result[0]["spans"]]
    assert spans == [
        ("email", 31, 45),
        ("term", 12, 16),
        ("term", 20, 26),
        ("term", 52, 56),
    ]
    assert result[4]["sanitised_text"] == "The quill has [EMAIL]"
    assert all(row["sanitised_text"] == row["text"] for row in result[9:])


def test_redacts_terms_that_reveal_custom_keywords_at_any_distance(spark):
    filler = generate_text(1, 20)
    pii_texts = [f"Faraway {filler} case {n} of Blue Fever, on curol" for n in range(3)]
    clean_texts = [f"{filler} case {n} of blue feverfew, on it" for n in range(20)]
    policy = SanitisationPolicy(
        detectors=[make_keyword_detector("illness", ["blue fever"])]
    )
    result = records(sanitise(documents(spark, pii_texts + clean_texts), policy))
    assert (
        result[0]["sanitised_text"]
        == f"[REDACTED] {filler} case 0 of [ILLNESS], on [REDACTED]"
    )
    assert not any(row["spans"] for row in result[3:])


def test_redacts_leading_name_that_reveals_signature_email(spark):
    body = generate_text(1, 400)
    pii_texts = [f"Zyxa writes {n}. {body} zyxa@example.com" for n in range(3)]
    clean_texts = [f"Someone writes {n}. {body}" for n in range(20)]
    result = records(
        sanitise(
            documents(spark, pii_texts + clean_texts),
            SanitisationPolicy(max_disclosure=1),
        )
    )
    assert result[0]["sanitised_text"] == f"[REDACTED] writes 0. {body} [EMAIL]"
    assert [span["kind"] for span in result[0]["spans"]] == ["email", "term"]


def test_pruned_search_matches_brute_force(spark):
    rng = Random(1)
    name_probs = {"ann": 0.05, "bob": 0.15, "cyd": 0.4}
    texts = []
    for _ in range(150):
        sampled_names = [
            name for name, prob in name_probs.items() if rng.random() < prob
        ]
        correlated_terms = [
            f"{name[0]}{rng.randrange(4)}"
            for name in [*sampled_names, rng.choice("abcxyz")]
        ]
        texts.append(
            " ".join(
                [*correlated_terms, f"w{rng.randrange(30)}", "." * 300, *sampled_names]
            )
        )
    texts += texts[:20]
    texts_by_term = {
        w: [t for t in texts if w in t.split()] for w in " ".join(texts).split()
    }
    expected = {}
    for name in name_probs:
        for term, term_texts in texts_by_term.items():
            cooccurrences = [text for text in term_texts if text in texts_by_term[name]]
            if len(set(cooccurrences)) >= 3:
                prior = len(texts_by_term[name]) / (len(texts) + 1)
                disclosure = 1 - log(len(cooccurrences) / len(term_texts)) / log(prior)
                expected[term] = max(disclosure, expected.get(term, 0))
    policy = SanitisationPolicy(
        detectors=[make_keyword_detector("person", name_probs)], max_disclosure=0.5
    )
    result = find_revealing_terms(documents(spark, texts), policy).collect()
    assert len(result) > len(name_probs)
    assert {row.term: row.disclosure for row in result} == pytest.approx(
        {term: disclosure for term, disclosure in expected.items() if disclosure >= 0.5}
    )


def test_pools_rare_entities_by_kind(spark):
    pii_texts = [f"Note {n} from Zyxa: user{n}@example.com" for n in range(3)]
    clean_texts = [f"Note {n} from the town" for n in range(20)]
    result = records(
        sanitise(documents(spark, [*pii_texts, "Note 4 from 192.0.2.77", *clean_texts]))
    )
    assert [row["sanitised_text"] for row in result] == [
        *(f"Note {n} from [REDACTED]: [EMAIL]" for n in range(3)),
        "Note 4 from [IP]",
        *clean_texts,
    ]
