"""Quarantine invalid documents with their body and failure reason so they can be refetched."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.errors import InvalidInputError
from factlake.operators.joins import union_all
from factlake.runtime.together import run_concurrently
from factlake.sources.feeds import (
    FEEDS_BY_TABLE,
    Feed,
    parsed_once,
    select_valid_documents,
    validate,
)
from factlake.sources.merges import insert_if_absent
from factlake.sources.warehouse import Draft, Table, Warehouse


def get_quarantine_table(source_table: str) -> Table:
    """Return the table that stores a payload table's invalid documents."""
    return Table("quarantine", source_table, key=("payload_id",))


def quarantine_invalid_rows(
    draft: Draft, source_table: str, validated: DataFrame, strict: bool = False
) -> int:
    """Idempotently quarantine rows with a ``reason``. In strict mode, raise if there are any."""
    invalid = validated.filter("reason IS NOT NULL")
    if strict and (example := invalid.select("payload_id", "reason").first()):
        raise InvalidInputError(
            f"document {example.payload_id} of {source_table} is invalid: {example.reason}"
        )
    quarantine_rows = invalid.select("payload_id", "fetched_at", "reason", "body")
    return insert_if_absent(draft, get_quarantine_table(source_table), quarantine_rows)


@contextmanager
def accepted(
    draft: Draft, payloads: DataFrame, feed: Feed, strict: bool = False
) -> Iterator[DataFrame]:
    """Parse a feed once, quarantine its invalid documents and yield the valid ones."""
    with parsed_once(payloads, feed) as parsed:
        quarantine_invalid_rows(draft, feed.source_table, parsed, strict)
        yield select_valid_documents(parsed)


def validate_payload_tables(
    warehouse: Warehouse, payload_tables: Mapping[str, DataFrame], strict: bool = False
) -> DataFrame:
    """Return a validation result per document in the given tables; quarantine the invalid ones."""

    def validate_table(draft: Draft, name: str) -> DataFrame:
        validated = validate(payload_tables[name], FEEDS_BY_TABLE[name])
        quarantine_invalid_rows(draft, name, validated, strict)
        is_valid = F.isnull("reason").alias("valid")
        return validated.select(
            F.lit(name).alias("source_table"), "payload_id", is_valid, "reason"
        )

    with warehouse.publishing() as draft:
        actions = [partial(validate_table, draft, name) for name in payload_tables]
        return union_all(run_concurrently(warehouse.spark, *actions))


def find_failing_issuers(payload_tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each payload table, find the issuers whose latest runs fetched no valid document.

    Fetches are pre-aggregated by run, so an issuer's window partition has one row per run.
    """
    issuer_key = ("source_table", "request_cik")
    fetches = union_all(
        validate(payloads, FEEDS_BY_TABLE[name]).withColumn("source_table", F.lit(name))
        for name, payloads in payload_tables.items()
    )
    last_valid_sql = f"max(if(any_valid, fetched_at, NULL)) OVER (PARTITION BY {', '.join(issuer_key)})"
    return (
        fetches.groupBy(*issuer_key, "fetched_at")
        .agg(F.expr("any(reason IS NULL) AS any_valid"), F.expr("count(*) AS fetches"))
        .selectExpr("*", f"{last_valid_sql} AS last_valid_at")
        .filter("last_valid_at IS NULL OR fetched_at > last_valid_at")
        .groupBy(*issuer_key, "last_valid_at")
        .agg(
            F.sum("fetches").alias("failed_fetches"),
            F.max("fetched_at").alias("last_failed_at"),
        )
    )
