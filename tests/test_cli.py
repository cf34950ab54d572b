"""End-to-end CLI tests, from fetched documents to screening results."""

import json

import pytest

from factlake.cli import FAILED, REFUSED, SUCCESS, main
from tests.support import (
    CONCEPT_MAP,
    make_directory_body,
    fact,
    make_facts_body,
    payload,
    write_tables,
)


@pytest.fixture
def inputs(spark, tmp_path):
    annual_fact = {"val": 4711, "fy": 2024, "fp": "FY", "filed": "2025-02-01"}
    data_dir = write_tables(
        tmp_path / "in",
        ticker_payloads=[payload(1, make_directory_body((1, "ACME"), (2, "APEX")))],
        submission_payloads=[
            payload(1, json.dumps({"cik": "1", "name": "Acme Tools"}))
        ],
        facts_payloads=[payload(1, make_facts_body(1, annual_fact))],
        company_facts=[fact(cik=3)],
        concept_map=CONCEPT_MAP,
    )
    return ["--input", data_dir]


@pytest.fixture
def store(warehouse):
    return ["--warehouse", warehouse.root]


def test_marts_are_queryable_after_full_run(inputs, store, capsys):
    assert main(["screen", *store]) == FAILED
    assert "marts are not built" in capsys.readouterr().err

    assert main(["run", *inputs, *store, "--tickers", "acme"]) == SUCCESS
    statement = "SELECT value FROM marts_fct_financials"
    for command in (["screen", "--year", "2024"], ["series", "1"], ["sql", statement]):
        capsys.readouterr()
        assert main([*command, *store]) == SUCCESS
        assert "4711.0" in capsys.readouterr().out


def test_seed_reports_all_unknown_tickers(inputs, store, capsys):
    assert main(["seed", *inputs, *store, "--tickers", "nope,ACME,gone"]) == REFUSED
    assert "unknown tickers: NOPE, GONE" in capsys.readouterr().out


def test_error_level_data_test_failure_sets_exit_code(inputs, store, capsys):
    assert main(["transform", *inputs, *store]) == REFUSED
    assert "relationships" in capsys.readouterr().out


def test_query_writes_parquet_and_fails_on_existing_output_or_unknown_name(
    spark, inputs, tmp_path
):
    output_path = str(tmp_path / "out")
    assert (
        main(["query", "facts_normalized", *inputs, "--output", output_path]) == SUCCESS
    )
    assert spark.read.parquet(output_path).count() == 1
    assert (
        main(["query", "facts_normalized", *inputs, "--output", output_path]) == FAILED
    )
    assert main(["query", "no_such_query", *inputs]) == FAILED


def test_screen_works_with_only_json_files_as_input(spark, store, tmp_path, capsys):
    (tmp_path / "json").mkdir()
    assert main(["load", str(tmp_path / "json"), *store]) == FAILED
    assert "nothing to load" in capsys.readouterr().err

    facts = [
        {"val": 4711, "fy": year, "fp": "FY", "accn": str(year)}
        for year in range(1900, 2020)
    ]
    (tmp_path / "json" / "facts.json").write_text(
        make_facts_body(1, *facts, tag="Revenues")
    )
    (tmp_path / "json" / "profile.json").write_text('{"cik": "1", "name": "Acme"}')
    assert main(["load", str(tmp_path / "json"), *store]) == SUCCESS
    assert main(["transform", *store]) == SUCCESS
    capsys.readouterr()
    assert main(["screen", "--limit", "110", *store]) == SUCCESS
    assert sum("Acme" in line for line in capsys.readouterr().out.splitlines()) == 110


def test_ingest_fails_without_accepted_universe_request(inputs, store, capsys):
    assert main(["seed", *inputs, *store, "--tickers", "TYPO"]) == REFUSED
    assert main(["ingest", *inputs, *store]) == FAILED
    assert "universe is missing" in capsys.readouterr().err


def test_lookup_uses_default_concept_map(spark, capsys):
    assert main(["lookup", "ProfitLoss"]) == SUCCESS
    assert "net_income" in capsys.readouterr().out
