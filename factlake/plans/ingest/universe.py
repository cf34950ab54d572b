"""Manage the universe: the set of issuers requested by ticker and in scope for ingestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factlake.errors import MissingInputError
from factlake.functions.keys import pad_cik
from factlake.functions.text import split_comma_separated
from factlake.operators.joins import lookup_join
from factlake.operators.ranking import first_per_group
from factlake.plans.documents.quarantine import accepted
from factlake.plans.ingest.directory import newest_entries
from factlake.runtime.scratch import materialize
from factlake.runtime.together import run_concurrently
from factlake.sources.feeds import DIRECTORY_FEED
from factlake.sources.warehouse import Release, Table, Warehouse

UNIVERSES = Table("universe", "accepted", file_format="json")
REJECTED_REQUESTS = Table("universe", "refused", file_format="json")


def resolve_requests(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Look up tickers case-insensitively, accepting a request only if all of its tickers resolve.

    Each request arrives as a single row, so its items always fit in one task when regrouped.
    """
    listings = first_per_group(
        directory.withColumn("ticker", F.upper("ticker")),
        ["ticker"],
        ["entry_no DESC", "cik DESC", "title DESC"],
    )
    items = F.posexplode(split_comma_separated("tickers")).alias("position", "item")
    requested = requests.select("request_id", items).withColumn(
        "ticker", F.upper("item")
    )
    return lookup_join(requested, listings, ["ticker"], "left").select(
        "request_id",
        "position",
        "ticker",
        "cik",
        pad_cik(F.col("cik")).alias("cik_padded"),
        "title",
        F.expr("every(cik IS NOT NULL) OVER (PARTITION BY request_id) AS accepted"),
    )


def build_rejection_messages(resolved: DataFrame) -> DataFrame:
    """Build one ``message`` per rejected request, listing its unknown tickers."""
    unknown_tickers = F.array_join(
        F.array_distinct(_collect_in_request_order("ticker")), ", "
    )
    message = F.concat(F.lit("unknown tickers: "), unknown_tickers).alias("message")
    return resolved.filter("cik IS NULL").groupBy("request_id").agg(message)


def seed_universe(
    warehouse: Warehouse, requests: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Resolve requests against the fetched directory, publish the results and return the rows.

    Each accepted request is upserted by id as one JSON line, with its issuers in request order.
    Each rejected request produces one message listing all of its unknown tickers and leaves the
    stored universes unchanged.
    """
    with warehouse.publishing() as draft, accepted(
        draft, payloads, DIRECTORY_FEED
    ) as pages:
        resolved = materialize(resolve_requests(requests, newest_entries(pages)))
        issuers = _collect_in_request_order(
            "struct(ticker, cik, cik_padded, title)"
        ).alias("issuers")
        universes = resolved.filter("accepted").groupBy("request_id").agg(issuers)
        if draft.has(UNIVERSES):
            unchanged = draft.read(UNIVERSES).join(universes, "request_id", "left_anti")
            universes = universes.unionByName(unchanged)
        run_concurrently(
            warehouse.spark,
            lambda: draft.replace(UNIVERSES, universes),
            lambda: draft.replace(
                REJECTED_REQUESTS, build_rejection_messages(resolved)
            ),
        )
    return resolved


def get_universe_ciks(release: Release) -> DataFrame:
    """Return the distinct CIKs across all accepted requests."""
    if not release.has(UNIVERSES):
        raise MissingInputError("the universe is missing; seed it before ingesting")
    return release.read(UNIVERSES).selectExpr("explode(issuers.cik) AS cik").distinct()


def require_issuers(release: Release) -> None:
    """Raise if no request was ever accepted, since ingestion would silently load no issuers."""
    if get_universe_ciks(release).isEmpty():
        raise MissingInputError(
            "the universe is missing: no request for tickers was accepted"
        )


def _collect_in_request_order(item_sql: str) -> Column:
    """Aggregate a request's items into an array ordered by position."""
    return F.expr(
        f"sort_array(collect_list(struct(position, {item_sql} AS item))).item"
    )
