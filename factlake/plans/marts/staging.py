"""Staging: the landed tables with one version per key, under the names that the marts use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.functions.keys import fact_id
from factlake.functions.text import first_item
from factlake.plans.ingest.versions import (
    FACT_COLUMNS,
    PROFILE_CONTENT,
    get_current_facts,
    get_latest_snapshot,
    get_latest_profiles,
)

# The fact columns that staging renames.
STAGED_NAMES = {
    "fy": "fiscal_year",
    "fp": "fiscal_period",
    "accn": "accession_number",
    "start_date": "period_start",
    "end_date": "period_end",
    "filed": "filed_date",
}


def to_staged_columns(facts: DataFrame) -> DataFrame:
    """Current facts with their id and renamed columns. An id that nobody reads is not computed."""
    identified = (
        facts if "fact_id" in facts.columns else facts.withColumn("fact_id", fact_id())
    )
    return identified.withColumnsRenamed(STAGED_NAMES)


def stage_facts(facts: DataFrame) -> DataFrame:
    """The current version of every fact, unfiltered."""
    columns = [STAGED_NAMES.get(name, name) for name in FACT_COLUMNS]
    return to_staged_columns(get_current_facts(facts)).select("fact_id", *columns)


def stage_profiles(submissions: DataFrame) -> DataFrame:
    """The latest profile of each issuer, with its primary ticker and exchange."""
    return get_latest_profiles(submissions).select(
        "cik",
        F.col("name").alias("company_name"),
        first_item("tickers").alias("primary_ticker"),
        first_item("exchanges").alias("primary_exchange"),
        *[name for name in PROFILE_CONTENT if name != "name"],
    )


def stage_directory(ticker_map: DataFrame) -> DataFrame:
    """The current directory with upper-case tickers. Repeats stay for the tests to find."""
    current = get_latest_snapshot(ticker_map)
    return current.selectExpr(
        "cik", "upper(ticker) AS ticker", "title AS company_title"
    )
