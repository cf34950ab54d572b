"""Reconciliation of source filings and frames against the landed facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.operators.joins import join_null_safe
from factlake.operators.ranking import first_per_group
from factlake.plans.documents.flatten import filing_rows
from factlake.plans.ingest.versions import get_current_facts_for_keys
from factlake.runtime.scratch import materialize
from factlake.sources.feeds import PROFILE_FEED, documents
from factlake.sources.merges import insert_if_absent
from factlake.sources.warehouse import Table, Warehouse

LOAD_REQUESTS = Table("control", "load_requests", key=("accession_number",))

_FACT_JOIN_KEYS = [
    "cik",
    "taxonomy",
    "raw_tag",
    "unit",
    "accn",
    "start_date",
    "end_date",
]


def find_missing_filings(filings: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the earliest listing of each filing that has no landed facts under any issuer."""
    listings = filings.filter("accession_number IS NOT NULL")
    earliest = first_per_group(
        listings, ["accession_number"], ["fetched_at", "payload_id", "position"]
    )
    landed = facts.selectExpr("accn AS accession_number").distinct()
    return earliest.join(landed, "accession_number", "left_anti").selectExpr(
        "accession_number", "cik", "form", "filing_date", "fetched_at AS first_seen_at"
    )


def request_missing_filings(
    warehouse: Warehouse, payloads: DataFrame, facts: DataFrame
) -> int:
    """Insert a load request for each missing filing without one, and return the number inserted."""
    missing_filings = find_missing_filings(
        filing_rows(documents(payloads, PROFILE_FEED)), facts
    )
    with warehouse.publishing() as draft:
        return insert_if_absent(draft, LOAD_REQUESTS, missing_filings)


def reconcile_frames(frames: DataFrame, facts: DataFrame) -> DataFrame:
    """Classify each distinct frame entry as missing, equal or different in the landed facts.

    The joins use one row per landed fact key and one row per key and value, which avoids fan-out.
    """
    entries = materialize(frames.select(*_FACT_JOIN_KEYS, "frame", "value").distinct())
    current_facts = get_current_facts_for_keys(
        facts, entries.select(_FACT_JOIN_KEYS).distinct()
    )
    landed_values = materialize(
        current_facts.select(*_FACT_JOIN_KEYS, "value").distinct()
    )
    max_values = landed_values.groupBy(_FACT_JOIN_KEYS).agg(
        F.max("value").alias("greatest_value")
    )
    value_lookup = landed_values.withColumn("is_equal", F.lit(True))

    joined = join_null_safe(entries, max_values, _FACT_JOIN_KEYS, "left")
    return join_null_safe(
        joined, value_lookup, [*_FACT_JOIN_KEYS, "value"], "left"
    ).selectExpr(
        "taxonomy",
        "raw_tag",
        "unit",
        "frame",
        "cik",
        "accn",
        "start_date",
        "end_date",
        "value AS frame_value",
        "if(is_equal, value, greatest_value) AS landed_value",
        """CASE WHEN is_equal THEN 'equal'
                WHEN greatest_value IS NULL THEN 'missing'
                ELSE 'different' END AS status""",
    )
