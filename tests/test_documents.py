"""Tests for document validation, quarantine and flattening.

The documents are synthetic, and many are intentionally malformed.
"""

import json
from datetime import date

import pytest

from factlake import InputTables
from factlake.errors import InvalidInputError
from factlake.plans.audit.reconcile import LOAD_REQUESTS, request_missing_filings
from factlake.plans.documents import flatten
from factlake.plans.documents.quarantine import (
    get_quarantine_table,
    validate_payload_tables,
)
from factlake.sources import feeds
from factlake.sources.large_documents import parse_large_documents
from tests.support import (
    assert_same_rows,
    make_directory_body,
    fact,
    make_facts_body,
    frame,
    payload,
    to_sorted_tuples,
)

VALID_FACTS_BODY = make_facts_body(1, {})


def reasons(spark, feed, bodies):
    """Return the validation error for each body, or None if it is valid.

    Also assert that the large-document parser agrees on which bodies are invalid.
    """
    payloads_df = frame(
        spark, feed.source_table, [payload(n, body) for n, body in enumerate(bodies)]
    )
    errors_by_id = dict(
        to_sorted_tuples(feeds.validate(payloads_df, [feed]), "payload_id", "reason")
    )
    large_parser_rows = to_sorted_tuples(
        parse_large_documents(payloads_df.dropna(), feed.shape), "payload_id", "reason"
    )
    assert all(
        (reason is None) == (errors_by_id[payload_id] is None)
        for payload_id, reason in large_parser_rows
    )
    return list(errors_by_id.values())


def make_profile_body(**overrides):
    return json.dumps({"cik": "1", "name": "Acme", **overrides})


def test_accepts_supported_format_variations(spark):
    bodies = [
        f"\n {VALID_FACTS_BODY}\r\n",
        make_facts_body("0000000001", {"val": "-1.5e3", "fy": "2020"}),
        make_facts_body(
            2**63 - 1, {"fy": None, "fp": None, "end": None, "unknown": [None]}
        ),
        make_facts_body(1, {"end": "2024-02-29", "accn": "", "form": "line\nbreak é"}),
        make_facts_body(1),
        make_facts_body(1.0, {"fy": 2021.0}, {"fy": "2021.0"}),
        '{"facts": {}, "entityName": "", "cik": 1, "CIK": "other"}',
    ]
    assert reasons(spark, feeds.FACTS_FEED, bodies) == [None] * len(bodies)


def test_rejects_body_that_is_not_a_single_json_object(spark):
    suffixes = ["x", ",", "]", ",1]", VALID_FACTS_BODY, f",{VALID_FACTS_BODY}"]
    bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        "<html>",
        VALID_FACTS_BODY[:-1],
        f"[{VALID_FACTS_BODY}]",
        VALID_FACTS_BODY.replace('"', "'"),
    ]
    assert all(
        reasons(
            spark,
            feeds.FACTS_FEED,
            bodies + [VALID_FACTS_BODY + suffix for suffix in suffixes],
        )
    )


def test_rejects_document_with_invalid_value_and_reports_json_path(spark):
    invalid_fields = [
        ("val", None),
        ("val", True),
        ("val", "NaN"),
        ("val", "1e999"),
        ("val", "1d"),
        ("accn", 7),
        ("fp", ["FY"]),
        ("fy", 2020.5),
        ("fy", 2**31),
        ("end", "2023-02-29"),
        ("end", "2023-2-1"),
        ("end", "2023-02-01T00:00"),
        ("filed", 20230201),
    ]
    bodies = [make_facts_body(1, {}, {key: value}) for key, value in invalid_fields]
    error_paths = [
        reason.split(":")[0] for reason in reasons(spark, feeds.FACTS_FEED, bodies)
    ]
    assert error_paths == [f"$.facts.*.*.units.*[].{key}" for key, _ in invalid_fields]


def test_arrays_and_objects_are_optional_but_not_nullable(spark):
    valid = [make_profile_body(), make_profile_body(tickers=[], filings={}, sic=None)]
    invalid = [
        make_profile_body(tickers=None),
        make_profile_body(tickers="ACME"),
        make_profile_body(tickers=[None]),
        make_profile_body(filings={"recent": None}),
        make_profile_body(filings={"recent": {"filingDate": ["soon"]}}),
        make_profile_body(cik=1),
    ]
    errors = reasons(spark, feeds.PROFILE_FEED, valid + invalid)
    assert [reason is None for reason in errors] == [True] * len(valid) + [False] * len(
        invalid
    )


def test_flattening_facts_casts_types_and_preserves_duplicates(spark):
    entry = {"val": "12.5", "fy": "2020", "end": "2020-12-31", "fp": ""}
    payloads_df = frame(
        spark, "facts_payloads", [payload(1, make_facts_body("007", entry, entry))]
    )
    facts_df = flatten.fact_rows(feeds.documents(payloads_df, feeds.FACTS_FEED))
    assert to_sorted_tuples(
        facts_df, "cik", "value", "fy", "fp", "start_date", "end_date"
    ) == 2 * [(7, 12.5, 2020, "", None, date(2020, 12, 31))]


def test_validates_and_flattens_documents_exceeding_default_parser_limits(spark):
    long_tag = "T" * 60_000
    nested_array = "[" * 1100 + "]" * 1100
    bodies = [
        make_facts_body(1, {"fy": "2021.0", "end": "2021-12-31"}, tag=long_tag),
        make_facts_body(2, {"unknown": "x" * 25_000_000}),
        make_facts_body(3, {"unknown": None}).replace("null", nested_array),
        make_facts_body(4, {"val": "n/a"}, tag=long_tag),
        make_facts_body(5, {}, tag=long_tag)[:-1],
    ]
    errors = reasons(spark, feeds.FACTS_FEED, bodies)
    assert errors[:3] == [None] * 3
    assert (
        errors[3].endswith("val: expected a finite number")
        and errors[4] == "not one JSON value"
    )

    payloads_df = frame(
        spark, "facts_payloads", [payload(n, body) for n, body in enumerate(bodies)]
    )
    expected = [
        (1, long_tag, 2021, date(2021, 12, 31)),
        (2, "Sales", None, None),
        (3, "Sales", None, None),
    ]
    with feeds.parsed_once(payloads_df, feeds.FACTS_FEED) as parsed_df:
        for documents_df in (
            feeds.select_valid_documents(parsed_df),
            feeds.documents(payloads_df, feeds.FACTS_FEED),
        ):
            assert (
                to_sorted_tuples(
                    flatten.fact_rows(documents_df), "cik", "raw_tag", "fy", "end_date"
                )
                == expected
            )


@pytest.mark.parametrize(
    ("feed", "to_rows"),
    [
        (feeds.FACTS_FEED, flatten.fact_rows),
        (feeds.PROFILE_FEED, flatten.filing_rows),
        (feeds.FRAME_FEED, flatten.frame_rows),
    ],
)
def test_both_parsers_return_same_rows_for_edge_cases(spark, odd_dir, feed, to_rows):
    payloads_df = (
        InputTables(spark, odd_dir)[feed.source_table].filter(feed.owns_row()).dropna()
    )
    python_parsed_df = feeds.select_valid_documents(
        parse_large_documents(payloads_df, feed.shape)
    )
    assert_same_rows(
        to_rows(python_parsed_df), to_rows(feeds.documents(payloads_df, feed))
    )


def test_large_directory_page_preserves_optional_fields(spark):
    body = make_directory_body(
        (1, "A"), exchange="North", lot_size=100, **{"k" * 60_000: 1}
    )
    pages_df = feeds.documents(
        frame(spark, "ticker_payloads", [payload(1, body)]), feeds.DIRECTORY_FEED
    )
    optional_fields_df = flatten.flatten_directory(pages_df).selectExpr(
        "string(exchange)", "int(lot_size)"
    )
    assert to_sorted_tuples(optional_fields_df) == [("North", 100)]


@pytest.fixture
def payloads(spark):
    return {
        "facts_payloads": frame(
            spark, "facts_payloads", [payload(1, VALID_FACTS_BODY), payload(2, "{")]
        )
    }


def test_quarantine_is_idempotent(warehouse, payloads):
    validate_payload_tables(warehouse, payloads)
    validate_payload_tables(warehouse, payloads)
    quarantined_df = warehouse.read(get_quarantine_table("facts_payloads"))
    assert to_sorted_tuples(quarantined_df, "payload_id", "body", "reason") == [
        (2, "{", "not one JSON value")
    ]
    assert warehouse.latest().version == 1


def test_strict_mode_fails_and_publishes_nothing(warehouse, payloads):
    with pytest.raises(InvalidInputError, match="document 2 of facts_payloads"):
        validate_payload_tables(warehouse, payloads, strict=True)
    assert warehouse.latest().version == 0


def test_requests_each_missing_filing_once(spark, warehouse):
    def make_submission(payload_id, *accessions):
        return payload(
            payload_id,
            make_profile_body(filings={"recent": {"accessionNumber": accessions}}),
        )

    ingested_df = frame(spark, "company_facts", [fact(cik=9, accn="old")])
    first_batch = [make_submission(1, "old", "new", "new")]
    for batch in (first_batch, [*first_batch, make_submission(2, "new", "newer")]):
        payloads_df = frame(spark, "submission_payloads", batch)
        assert request_missing_filings(warehouse, payloads_df, ingested_df) == 1
    assert to_sorted_tuples(warehouse.read(LOAD_REQUESTS), "accession_number") == [
        ("new",),
        ("newer",),
    ]
