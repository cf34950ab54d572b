"""Tests for ingestion jobs across multiple runs: cursors, reruns, interruptions and restarts."""

import json
from datetime import datetime
from hashlib import sha1
from pathlib import Path

import pytest
from factlake.plans.documents.quarantine import get_quarantine_table
from factlake.plans.ingest import universe
from factlake.plans.ingest.importing import replay_archive
from factlake.plans.ingest.versions import get_latest_facts
from factlake.sources.archive import read_archive, save_archive
from tests.support import (
    make_directory_body,
    fact,
    make_facts_body,
    frame,
    payload,
    stop,
    to_sorted_tuples,
)


def test_fact_id_treats_nulls_and_cik_zero_as_empty(spark):
    facts_df = frame(spark, "company_facts", [fact(cik=0, start_date=None)])
    hash_input = b"|us-gaap|Sales|USD|annual-2020||2020-12-31|FY|"
    assert to_sorted_tuples(get_latest_facts(facts_df), "fact_id") == [
        (sha1(hash_input).hexdigest(),)
    ]


def test_universe_request_is_written_in_order_or_fully_rejected(spark, warehouse):
    raw_tickers = [" b,\tA,,b ", "A,zz,yy,ZZ"]
    requests = [
        {"request_id": request_id, "tickers": text}
        for request_id, text in enumerate(raw_tickers)
    ]
    directory_payload = payload(1, make_directory_body((1, "a"), (12345678901, "B")))
    universe.seed_universe(
        warehouse,
        frame(spark, "universe_requests", requests),
        frame(spark, "ticker_payloads", [directory_payload]),
    )
    files = Path(warehouse.folder(universe.UNIVERSES)).rglob("part-*")
    (record,) = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    padded_ciks = [issuer["cik_padded"] for issuer in record["issuers"]]
    assert padded_ciks == ["12345678901", "0000000001", "12345678901"]
    assert to_sorted_tuples(warehouse.read(universe.REJECTED_REQUESTS)) == [
        (1, "unknown tickers: ZZ, YY")
    ]


def test_archive_round_trip_preserves_payloads(spark, tmp_path, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    folder = str(tmp_path / "an archive 100%")
    fetched_at = datetime(2026, 3, 8, 2, 30, 0, 1)
    rows = [
        payload(-1, '{\r\n "é": "😀"\n}\n', fetched_at=fetched_at),
        payload(2, "<html>"),
    ]
    payloads_df = frame(
        spark, "ticker_payloads", [*rows, payload(3, None), payload(4, "")]
    )
    assert save_archive({"ticker_payloads": payloads_df}, folder) == 3
    restored_df = read_archive(spark, folder, ["ticker_payloads"])["ticker_payloads"]
    assert to_sorted_tuples(restored_df) == to_sorted_tuples(payloads_df.dropna())


def test_replay_quarantines_unreadable_files_and_is_idempotent(warehouse, tmp_path):
    run_dir = tmp_path / "archive" / "facts_payloads" / "20260101T000000"
    run_dir.mkdir(parents=True)
    (run_dir / "1.json").write_text(
        json.dumps(json.loads(make_facts_body(1, {})), indent=2)
    )
    # Deliberately invalid UTF-8.
    (run_dir / "2.json").write_bytes(b'{"cik": "\xff\xfe"}')
    (run_dir / "3.json").touch()
    assert (
        replay_archive(warehouse, str(tmp_path / "archive"))["bronze.company_facts"]
        == 1
    )
    assert not any(replay_archive(warehouse, str(tmp_path / "archive")).values())
    assert warehouse.latest().version == 1
    assert to_sorted_tuples(
        warehouse.read(get_quarantine_table("facts_payloads")), "payload_id"
    ) == [(2,), (3,)]
