"""Tests for importing folders of synthetic files, some of them deliberately malformed."""

import json

import pytest

from factlake.errors import MissingInputError
from factlake.plans.ingest import importing
from tests.support import make_directory_body, make_facts_body, to_sorted_tuples


def create_folder_with_files(path, files):
    for name, content in files.items():
        (path / name).parent.mkdir(parents=True, exist_ok=True)
        (path / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(path)


def test_import_reports_every_file_and_is_idempotent(warehouse, tmp_path):
    files = {
        "CIK0000000001.json": make_facts_body(1, {}, {}, {"accn": "b"}),
        "_more/deep 100%/facts.gz": make_facts_body("01", {"val": 2}),
        "profile": json.dumps({"cik": "001", "name": "Acme"}),
        "unnumbered.json": json.dumps({"cik": "n/a", "name": "Acme"}),
        "tickers.json": make_directory_body((1, "A"), (2, "B")),
        ".hidden": b"\xff\xfe",
        "empty.json": "",
        "notes.txt": "remember the milk",
    }
    folder = create_folder_with_files(tmp_path / "in", files)
    imported = importing.import_folder(warehouse, folder)
    file_report = to_sorted_tuples(
        imported.files, "file_name", "kind", "cik", "read_rows", "stored_rows"
    )
    assert file_report == [
        (".hidden", "rejected", None, 0, 0),
        ("CIK0000000001.json", "facts", 1, 3, 1),
        ("_more/deep 100%/facts.gz", "facts", 1, 1, 1),
        ("empty.json", "rejected", None, 0, 0),
        ("notes.txt", "rejected", None, 0, 0),
        ("profile", "submissions", 1, 1, 1),
        ("tickers.json", "directory", None, 2, 2),
        ("unnumbered.json", "submissions", None, 1, 0),
    ]
    assert list(imported.landed.values()) == [2, 1, 2]
    reasons = dict(
        to_sorted_tuples(
            warehouse.read(importing.REJECTED_FILES), "file_name", "reason"
        )
    )
    assert (reasons[".hidden"], reasons["empty.json"]) == ("not UTF-8 text", "empty")
    assert "as facts: not one JSON value" in reasons["notes.txt"]

    assert not any(importing.replay_archive(warehouse, folder).values())
    assert warehouse.latest().version == 1


def test_unrecognized_archive_file_is_quarantined(warehouse, tmp_path):
    files = {
        "ticker_payloads/20260101T000000/1.json": make_directory_body((1, "A")),
        "settings.json": "{}",
    }
    row_counts = importing.replay_archive(
        warehouse, create_folder_with_files(tmp_path / "in", files)
    )
    assert row_counts["bronze.ticker_map"] == 1
    assert to_sorted_tuples(warehouse.read(importing.REJECTED_FILES), "file_name") == [
        ("settings.json",)
    ]


def test_empty_or_missing_folder_raises_missing_input_error(warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    with pytest.raises(MissingInputError, match="nothing to load"):
        importing.replay_archive(warehouse, str(tmp_path / "in"))
    with pytest.raises(MissingInputError, match="not found"):
        importing.import_folder(warehouse, str(tmp_path / "nowhere"))
