"""Streaming jobs that monitor filing arrivals.

Weekly counts are small enough for Spark's state store. Per-filing state is unbounded and a filing's
rows can arrive arbitrarily late, so that state is kept in a keyed table instead of executor memory.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.operators.joins import union_all
from factlake.plans.documents.flatten import fact_rows, filing_rows
from factlake.sources.feeds import (
    FACTS_FEED,
    PROFILE_FEED,
    parsed_once,
    select_valid_documents,
)
from factlake.sources.merges import Batch, merge, read_stored_versions
from factlake.sources.tables import InputTables
from factlake.sources.warehouse import Draft, Table
from factlake.streaming.runner import StreamJob

FILING_REGISTER = Table("monitoring", "filing_register", key=("cik", "accn"), buckets=8)
FILING_ALERTS = Table("monitoring", "filing_alerts")
FILING_MATCHES = Table("monitoring", "filing_matches", key=("cik", "accn"), buckets=8)
ARRIVALS = Table("monitoring", "arrivals")

# For each column of the keyed tables, the aggregate function that merges its partial results.
_REGISTER_AGGREGATES = {
    "first_loaded_at": "min",
    "last_loaded_at": "max",
    "landed_rows": "sum",
    "filed": "max",
    "form": "max",
}
_MATCH_AGGREGATES = {"listed_at": "min", "facts_at": "min"}


def filing_alert_stream(
    tables: InputTables, files_per_batch: int | None = None
) -> StreamJob:
    """Maintain the filing register and append one alert per filing when it is first seen."""
    events_df = tables.stream("company_facts", files_per_batch).selectExpr(
        "cik",
        "accn",
        "loaded_at AS first_loaded_at",
        "loaded_at AS last_loaded_at",
        "1L AS landed_rows",
        "filed",
        "form",
    )

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        merged_batch = _merge_aggregates(
            draft, FILING_REGISTER, batch_df, _REGISTER_AGGREGATES
        )
        new_df = merged_batch.rows
        if draft.origin.has(FILING_REGISTER):
            existing_df = read_stored_versions(
                draft.origin, FILING_REGISTER, merged_batch
            )
            new_df = new_df.join(existing_df, ["cik", "accn"], "left_anti")
        draft.append(
            FILING_ALERTS,
            new_df.select("cik", "accn", "form", "filed", "first_loaded_at"),
        )

    return StreamJob("filing_alert_stream", events_df, apply_batch)


def arrival_stream(
    tables: InputTables, files_per_batch: int | None = None, late_after_days: int = 45
) -> StreamJob:
    """Count total and late-arriving facts by filing week and form."""
    facts_df = tables.stream("company_facts", files_per_batch)
    delay_days = F.expr("datediff(date(loaded_at), filed)")
    counts_df = facts_df.groupBy(
        F.expr("date_sub(filed, weekday(filed)) AS week_start"), "form"
    ).agg(
        F.count("*").alias("landed_rows"),
        F.count_if(delay_days > late_after_days).alias("late_rows"),
        F.max(delay_days).alias("max_delay_days"),
    )
    return StreamJob(
        "arrival_stream",
        counts_df,
        lambda draft, df: draft.replace(ARRIVALS, df),
        "complete",
    )


def filing_match_stream(
    tables: InputTables, files_per_batch: int | None = None
) -> StreamJob:
    """Reconcile listed filings with received facts, regardless of which feed arrives first."""
    payloads_df = union_all(
        tables.stream(name, files_per_batch).withColumn("is_profile", F.lit(is_profile))
        for name, is_profile in (
            ("submission_payloads", True),
            ("facts_payloads", False),
        )
    )
    status_expr = """CASE WHEN facts_at IS NULL THEN 'listed_only'
                     WHEN listed_at IS NULL THEN 'facts_only'
                     ELSE 'matched' END AS status"""

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        with (
            parsed_once(batch_df.filter("is_profile"), PROFILE_FEED) as profiles_df,
            parsed_once(batch_df.filter("NOT is_profile"), FACTS_FEED) as facts_df,
        ):
            listed_df = filing_rows(select_valid_documents(profiles_df)).selectExpr(
                "cik", "accession_number AS accn", "fetched_at AS listed_at"
            )
            received_df = fact_rows(select_valid_documents(facts_df)).selectExpr(
                "cik", "accn", "fetched_at facts_at"
            )
            events_df = listed_df.dropna().unionByName(
                received_df, allowMissingColumns=True
            )
            _merge_aggregates(
                draft, FILING_MATCHES, events_df, _MATCH_AGGREGATES, status_expr
            )

    return StreamJob("filing_match_stream", payloads_df, apply_batch)


def _merge_aggregates(
    draft: Draft,
    table: Table,
    df: DataFrame,
    agg_funcs: Mapping[str, str],
    *derived_exprs: str,
) -> Batch:
    """Merge ``df`` into the table's per-key aggregates and recompute the derived SQL columns."""

    def aggregate(partials_df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.expr(f"{func}({name}) AS {name}") for name, func in agg_funcs.items()
        ]
        return (
            partials_df.groupBy(*table.key)
            .agg(*agg_exprs)
            .selectExpr("*", *derived_exprs)
        )

    return merge(
        draft, table, aggregate(df), lambda new, old: aggregate(new.unionByName(old))
    )
