"""Deduplicate loaded facts and profiles to their latest version.

The landing tables are append-only, so a row may reappear, unchanged or corrected. The latest load
wins. The remaining columns break ties, so results do not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.functions.keys import (
    IS_AMBIGUOUS_KEY_SQL,
    FILING_BUCKET_SQL,
    FACT_GROUPING_KEYS,
    parse_cik,
    fact_id,
    fact_key_hash_exprs,
)
from factlake.operators.joins import join_null_safe
from factlake.operators.ranking import first_per_group
from factlake.operators.sieves import build_bloom_filter, with_may_match

FACT_COLUMNS = (
    "cik",
    "taxonomy",
    "raw_tag",
    "unit",
    "value",
    "fy",
    "fp",
    "form",
    "frame",
    "accn",
    "start_date",
    "end_date",
    "filed",
    "loaded_at",
)
# Columns that a later version of a fact may correct, in tie-break order.
FACT_CONTENT = ("filed", "value", "fy", "form")
# Columns that can differ between versions with the same id, due to null vs. empty values or an
# embedded separator.
_TIEBREAK_COLUMNS = ("fp", "frame", "taxonomy", "raw_tag", "unit")
FACT_PRECEDENCE = tuple(
    f"{name} DESC" for name in ("loaded_at", *FACT_CONTENT, *_TIEBREAK_COLUMNS)
)
# Columns that are mostly constant within a filing. Keeping them adjacent improves compression.
FILING_COLUMNS = (
    "cik",
    "fy",
    "filed",
    "loaded_at",
    "accn",
    "taxonomy",
    "fp",
    "form",
    "unit",
)

PROFILE_CONTENT = (
    "name",
    "tickers",
    "exchanges",
    "sic",
    "sic_description",
    "state_of_incorporation",
    "fiscal_year_end",
)
PROFILE_PRECEDENCE = tuple(f"{name} DESC" for name in ("loaded_at", *PROFILE_CONTENT))


def with_fact_id(facts: DataFrame) -> DataFrame:
    """Project loaded or fetched facts to the bronze schema, with ``fact_id`` first."""
    renamed = facts.withColumnRenamed("fetched_at", "loaded_at")
    return renamed.select(fact_id().alias("fact_id"), *FACT_COLUMNS)


def repartition_by_filing(facts: DataFrame) -> DataFrame:
    """Repartition facts by filing, which also co-locates all versions of a fact.

    Filings are small even for large issuers, and their similar rows compress to a fraction of the
    size they take when partitioned by id. ``fact_id`` is dropped because it does not compress.
    """
    filing_cols = [name for name in FILING_COLUMNS if name in facts.columns]
    other_cols = [
        name for name in facts.columns if name not in (*filing_cols, "fact_id")
    ]
    return facts.select(*filing_cols, *other_cols).repartition(
        F.expr(FILING_BUCKET_SQL)
    )


def deduplicate_fact_versions(facts: DataFrame) -> DataFrame:
    """Return the latest version of each fact, preserving the input columns."""
    latest = first_per_group(
        repartition_by_filing(facts), FACT_GROUPING_KEYS, FACT_PRECEDENCE
    )
    return latest.withColumn("fact_id", fact_id()).select(facts.columns)


def get_latest_facts(facts: DataFrame) -> DataFrame:
    """Return the latest version of each fact, keyed by ``fact_id``."""
    return deduplicate_fact_versions(with_fact_id(facts))


def get_current_facts(facts: DataFrame, predicate: str = "true") -> DataFrame:
    """Return the latest fact versions that satisfy ``predicate``, for callers that need no id.

    ``predicate`` is a SQL condition on key columns, such as the tag, unit or period. It is applied
    before the shuffle, except to the rare rows whose versions may differ in those columns. Rows
    with a ``fact_id`` come from a keyed table and are already deduplicated. Without a predicate,
    filings are complete, so the shuffle partitions by filing.
    """
    if "fact_id" in facts.columns:
        return facts.filter(predicate)
    if predicate == "true":
        return deduplicate_fact_versions(facts)
    candidates = facts.filter(f"({predicate}) OR {IS_AMBIGUOUS_KEY_SQL}")
    return first_per_group(candidates, fact_key_hash_exprs(), FACT_PRECEDENCE).filter(
        predicate
    )


def get_current_facts_for_keys(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Return current facts with a null-safe match in ``keys`` (distinct rows of fact key columns).

    A Bloom filter is applied first to avoid shuffling all facts if ``keys`` is too big to broadcast.
    """
    cast_exprs = (f"cast({key} AS {dict(facts.dtypes)[key]})" for key in keys.columns)
    key_hash = f"xxhash64({', '.join(cast_exprs)})"
    flagged = with_may_match(facts, build_bloom_filter(keys, key_hash), key_hash)
    candidates = flagged.filter(f"may_match OR {IS_AMBIGUOUS_KEY_SQL}").drop(
        "may_match"
    )
    joined = join_null_safe(
        candidates, keys.withColumn("is_listed", F.lit(True)), keys.columns, "left"
    )
    return get_current_facts(joined, "is_listed").drop("is_listed")


def with_numeric_cik(submissions: DataFrame) -> DataFrame:
    """Parse ``cik`` as a number and drop profile rows where it is null or invalid."""
    return submissions.withColumn("cik", parse_cik("cik")).filter("cik IS NOT NULL")


def get_latest_profiles(submissions: DataFrame) -> DataFrame:
    """Return the latest profile for each issuer, with a numeric ``cik``."""
    return first_per_group(with_numeric_cik(submissions), ["cik"], PROFILE_PRECEDENCE)


def get_latest_snapshot(df: DataFrame, timestamp_col: str = "loaded_at") -> DataFrame:
    """Return the rows of the latest load, for tables where each load is a full snapshot."""
    return df.filter(F.col(timestamp_col) == df.agg(F.max(timestamp_col)).scalar())
