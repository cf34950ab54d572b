"""Check report queries on the sample corpus against reference results and held-out labels."""

import re
import zlib
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from factlake.definitions import load_definition
from factlake.llm import queries
from tests.llm import plain
from tests.llm.corpora import records
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def run(spark, folder):
    """Return a function that runs a query and joins each row to its document and labels."""
    documents = (
        pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    labels = {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
    }

    def run_query(query):
        rows = records(query(spark, folder))
        assert [row["doc_id"] for row in rows] == [
            document["doc_id"] for document in documents
        ]
        return [
            doc | labels.get(doc["doc_id"], {}) | row
            for doc, row in zip(documents, rows)
        ]

    return run_query


def digest(text):
    return sha256(text.encode()).hexdigest()


def held_out(rows, n_folds, fold):
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % n_folds == fold
        )
    return [row for row in rows if row["held_out"]]


def compute_accuracy(rows, prediction_col, label_col):
    is_correct = [
        row[prediction_col] == row[label_col] for row in rows if label_col in row
    ]
    return sum(is_correct) / len(is_correct)


@pytest.mark.parametrize("query", [queries.archive_round_trip, queries.benchmark_leaks])
def test_query_matches_reference_sql(spark, folder, query):
    actual = query(spark, folder)
    expected = run_sql(folder, load_definition(query.__name__))
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def test_license_matches(run):
    rows = run(queries.license_matches)
    expected = [
        row for row in rows if re.search("Licen[sc]e|rights reserved", row["text"])
    ]
    assert expected and expected == [row for row in rows if row["n_matches"]]


def test_token_round_trip(run):
    for row in run(queries.token_round_trip):
        token_ids = plain.default_encoding().encode_ordinary(row["text"])
        assert row["n_tokens"] == len(token_ids)
        assert row["ids_sha256"] == digest(",".join(map(str, token_ids)))
        assert row["decoded_sha256"] == digest(row["text"])


def test_near_duplicate_groups(run):
    rows = run(queries.near_duplicate_groups)
    assert all(
        row["fingerprint"] == f"{plain.simhash(row['text']):016x}" for row in rows
    )
    expected = plain.connected_components(
        {row["doc_id"]: int(row["fingerprint"], 16) for row in rows}, 3
    )
    assert {row["doc_id"]: row["component_id"] for row in rows} == expected


def test_personal_data(run):
    for row in run(queries.personal_data):
        spans = plain.find_pii_spans(row["text"])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row["base_sha256"] == digest(serialised_spans)
        assert row["spans"].split(",term:")[0] == serialised_spans
        assert all(
            row[f"n_{kind}"] == serialised_spans.count(kind)
            for kind in plain.PII_PATTERNS
        )


def test_quality_verdicts(run):
    rows = run(queries.quality_verdicts)
    assert all(plain.base_counts(row["text"]).items() <= row.items() for row in rows)
    assert (
        compute_accuracy(
            [row for row in rows if not row["base_failed"]], "kept", "quality"
        )
        > 0.98
    )


def test_quality_grades(run):
    assert (
        compute_accuracy(
            held_out(run(queries.quality_grades), 5, 0), "selected", "quality"
        )
        > 0.95
    )


def test_toxicity_scores(run):
    rows = held_out(run(queries.toxicity_scores), 5, 0)
    assert (
        compute_accuracy(
            [row for row in rows if row.get("toxic") == 0], "predicted", "toxic"
        )
        > 0.95
    )
    assert (
        compute_accuracy(
            [row for row in rows if row.get("toxic") == 1], "predicted", "toxic"
        )
        >= 0.5
    )


def test_language_predictions(run):
    assert (
        compute_accuracy(
            held_out(run(queries.language_predictions), 3, 1), "lang_pred", "lang"
        )
        > 0.98
    )
