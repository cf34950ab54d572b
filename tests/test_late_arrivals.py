"""Tests that late, incremental or duplicate loads give the same result as a single full load."""

import pyarrow.parquet as pq
import pytest
from factlake.errors import MissingInputError
from factlake.plans.ingest import universe
from tests.support import (
    make_directory_body,
    frame,
    payload,
    stop,
    to_sorted_tuples,
)

DIRECTORY_PAGE = payload(1, make_directory_body((1, "ACME"), (2, "APEX")))


def seed(spark, warehouse, tickers):
    requests_df = frame(
        spark, "universe_requests", [{"request_id": 0, "tickers": tickers}]
    )
    universe.seed_universe(
        warehouse, requests_df, frame(spark, "ticker_payloads", [DIRECTORY_PAGE])
    )


def test_rejected_request_leaves_universe_unchanged(spark, warehouse):
    seed(spark, warehouse, "TYPO")
    with pytest.raises(MissingInputError, match="no request"):
        universe.require_issuers(warehouse.latest())
    seed(spark, warehouse, "ACME,APEX")
    seed(spark, warehouse, "TYPO")
    assert to_sorted_tuples(universe.get_universe_ciks(warehouse.latest())) == [
        (1,),
        (2,),
    ]
