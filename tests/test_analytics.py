"""Tests for behavior of the concept, history and price jobs not covered by row comparisons."""

from pathlib import Path

import pytest

from factlake.errors import InvalidInputError
from factlake.plans.concepts import draft
from factlake.plans.market import queries as market
from factlake.plans.marts.metrics import CONCEPTS
from tests.support import (
    CONCEPT_MAP,
    append_input_file,
    fact,
    frame,
    profile,
    to_sorted_tuples,
)


def test_load_draft_splits_valid_and_rejected_lines_and_logs_missing_header(
    spark, warehouse, caplog
):
    lines = ['Sales,us-gaap,revenue,+1,"a, ""b"""', "Loss,us-gaap,net_income,minus,"]
    rows = [
        {"line_no": line_no, "line_text": text} for line_no, text in enumerate(lines, 1)
    ]
    draft.load_draft(warehouse, frame(spark, "concept_map_draft", rows))
    proposed = to_sorted_tuples(warehouse.read(draft.PROPOSED_MAP))
    assert proposed == [("Sales", "us-gaap", "revenue", 1, 'a, "b"')]
    assert to_sorted_tuples(warehouse.read(draft.REJECTED_LINES)) == [
        (2, "bad_sign", lines[1])
    ]
    assert "does not start with the header" in caplog.text


def test_default_concept_map_is_valid_and_covers_all_concepts(spark):
    path = (
        Path(__file__).parents[1] / "factlake" / "sources" / "default_concept_map.csv"
    )
    concepts = to_sorted_tuples(
        draft.read_concept_map(spark, str(path)), "standard_concept"
    )
    assert {concept for (concept,) in concepts} == set(CONCEPTS)


def test_read_concept_map_raises_on_invalid_line(spark, tmp_path):
    path = tmp_path / "map.csv"
    path.write_text(
        f"{draft.HEADER}\r\nSales,us-gaap,revenue,1,\r\nOdd,us-gaap,ebitda,1,\r\n"
    )
    with pytest.raises(InvalidInputError, match="line 3: unknown_concept"):
        draft.read_concept_map(spark, str(path))


def test_prices_are_optional(spark, tmp_path):
    tables = {
        "company_facts": [fact()],
        "submissions": [profile()],
        "concept_map": CONCEPT_MAP,
    }
    for name, rows in tables.items():
        append_input_file(tmp_path, name, rows)
    enriched_df = market.price_enrichment(spark, str(tmp_path))
    assert to_sorted_tuples(enriched_df, "value", "ticker", "close_price") == [
        (100.0, "ACME", None)
    ]
