"""Checks for issuer data that is stale relative to the current ticker directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.operators.joins import lookup_join
from factlake.plans.ingest.versions import get_current_facts, get_latest_snapshot
from factlake.plans.marts.models import ANNUAL_FILTER

# One year plus a one-quarter grace period for late filings.
MAX_DAYS_BETWEEN_ANNUAL_FILINGS = 456


def find_ticker_mismatches(
    dim_company: DataFrame, ticker_directory: DataFrame
) -> DataFrame:
    """Find companies whose (cik, ticker) pair is not in the ticker directory.

    Their prices would be wrong or missing. ``listed_cik`` is the lowest CIK with that ticker in
    the directory, or null if the ticker is not listed.
    """
    company_tickers = dim_company.selectExpr(
        "cik", "upper(ticker) AS ticker", "name"
    ).dropna(subset="ticker")
    listed_tickers = ticker_directory.select("cik", "ticker").distinct()
    cik_by_ticker = listed_tickers.groupBy("ticker").agg(
        F.min("cik").alias("listed_cik")
    )
    unmatched = company_tickers.join(listed_tickers, ["cik", "ticker"], "left_anti")
    return lookup_join(unmatched, cik_by_ticker, ["ticker"], "left")


def find_overdue_issuers(
    facts: DataFrame,
    ticker_map: DataFrame,
    max_days: int = MAX_DAYS_BETWEEN_ANNUAL_FILINGS,
) -> DataFrame:
    """Find listed issuers with no annual filing within ``max_days`` of the latest ticker snapshot."""
    listed_issuers = (
        get_latest_snapshot(ticker_map)
        .selectExpr("cik", "date(loaded_at) AS listed_on")
        .distinct()
    )
    annual_facts = get_current_facts(facts, ANNUAL_FILTER)
    latest_filings = annual_facts.groupBy("cik").agg(
        F.max("filed").alias("last_annual_filed")
    )
    return (
        listed_issuers.join(latest_filings, "cik", "left")
        .withColumn("days_since", F.datediff("listed_on", "last_annual_filed"))
        .filter(F.isnull("days_since") | (F.col("days_since") > max_days))
    )
