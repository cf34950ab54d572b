"""Tests that batch queries with exact results match their SQL definitions."""

import pytest

from factlake.cli import discover_queries
from tests.support import assert_matches_definition

QUERIES = discover_queries()


def test_payload_validation_matches_definition_on_edge_cases(spark, odd_dir):
    validation_df = QUERIES["validate_payloads"](spark, odd_dir)
    assert_matches_definition(validation_df.drop("reason"), "payload_validity", odd_dir)
    assert validation_df.filter("valid != (reason IS NULL) OR reason = ''").isEmpty()
