"""Tests that streams match batch results across arrival orders, batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from factlake import InputTables, Warehouse
from factlake.errors import ConfigurationError
from factlake.streaming import monitors, queries
from tests.support import (
    append_input_file,
    fact,
    payload,
    stop,
    to_sorted_tuples,
    write_tables,
)


def stop_after_batch(publish, warehouse, draft):
    publish(warehouse, draft)
    if any("batch" in draft.progress(job) for job in draft.entries):
        stop()


def test_filing_alerts_are_emitted_exactly_once_despite_failure_before_commit(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_stream():
        monitors.filing_alert_stream(InputTables(spark, str(tmp_path))).drain(warehouse)

    append_input_file(tmp_path, "company_facts", [fact(accn="a"), fact(accn="a")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "_publish", stop)
        run_stream()
    append_input_file(
        tmp_path,
        "company_facts",
        [fact(accn="a"), fact(accn="a", cik=2), fact(accn="b")],
    )
    run_stream()
    alerts = to_sorted_tuples(warehouse.read(monitors.FILING_ALERTS), "cik", "accn")
    assert alerts == [(1, "a"), (1, "b"), (2, "a")]


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "company_facts.parquet").mkdir()
    assert queries.stream_new_filing_alerts(spark, str(tmp_path)).isEmpty()


def test_missing_checkpoint_raises_instead_of_restarting(spark, warehouse, tmp_path):
    job = monitors.arrival_stream(InputTables(spark, write_tables(tmp_path)))
    with warehouse.publishing() as draft:
        draft.remember(job.name, batch=4)
    with pytest.raises(ConfigurationError, match="cannot resume"):
        job.drain(warehouse)
