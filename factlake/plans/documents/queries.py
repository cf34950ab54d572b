"""Document queries. Each reads from a folder of input tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from factlake.plans.documents import flatten
from factlake.plans.documents.catalog import describe_tags
from factlake.plans.documents.quarantine import (
    accepted,
    find_failing_issuers,
    validate_payload_tables,
)
from factlake.sources import feeds
from factlake.sources.tables import InputTables
from factlake.sources.warehouse import Table, Warehouse


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each fetched document against its feed's schema and report any failure reason."""
    tables = InputTables(spark, data_dir)
    payloads = {name: tables[name] for name in feeds.FEEDS_BY_TABLE}
    return validate_payload_tables(Warehouse.temporary(spark), payloads)


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issuers to refetch because all of their latest documents were invalid."""
    tables = InputTables(spark, data_dir)
    return find_failing_issuers(
        {n: tables[n] for n in ("facts_payloads", "submission_payloads")}
    )


def flatten_company_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid fact documents to one row per reported value."""
    payloads = InputTables(spark, data_dir)["facts_payloads"]
    return flatten.fact_rows(feeds.documents(payloads, feeds.FACTS_FEED))


def flatten_company_concept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten concept documents (one tag's history for one issuer) into fact rows."""
    return _flatten_and_store_feed(
        spark, data_dir, feeds.CONCEPT_FEED, flatten.concept_rows, "concept_facts"
    )


def flatten_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten frame documents (one tag for one calendar period) into issuer entries."""
    return _flatten_and_store_feed(
        spark, data_dir, feeds.FRAME_FEED, flatten.frame_rows, "frame_entries"
    )


def recent_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a filing index from the parallel arrays in the issuer profiles."""
    return _flatten_and_store_feed(
        spark, data_dir, feeds.PROFILE_FEED, flatten.filing_rows, "filing_index"
    )


def tag_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every tag in the fetched documents with its usual label, description and units."""
    payloads = InputTables(spark, data_dir)["facts_payloads"]
    return describe_tags(feeds.documents(payloads, feeds.FACTS_FEED))


def _flatten_and_store_feed(
    spark: SparkSession,
    data_dir: str,
    feed: feeds.Feed,
    flatten_fn: Callable[[DataFrame], DataFrame],
    table_name: str,
) -> DataFrame:
    """Store a feed's rows and quarantine its invalid documents, parsing each only once."""
    payloads = InputTables(spark, data_dir)[feed.source_table]
    table = Table("documents", table_name)
    with Warehouse.temporary(spark).publishing() as draft, accepted(
        draft, payloads, feed
    ) as valid:
        draft.replace(table, flatten_fn(valid))
    return draft.read(table)
