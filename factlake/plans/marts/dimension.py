"""The company dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from factlake.functions.keys import surrogate_key
from factlake.functions.text import first_item

COMPANY_ATTRIBUTES = ("ticker", "name", "sic", "industry", "fiscal_year_end", "state")

# Sentinel start date for each issuer's first version, so no fact predates its dimension row.
MIN_VALID_FROM = "DATE'1900-01-01'"


def with_company_attributes(profiles: DataFrame) -> DataFrame:
    """Derive the company dimension's attribute columns from profile rows."""
    return profiles.withColumn("ticker", first_item("tickers")).withColumnsRenamed(
        {"sic_description": "industry", "state_of_incorporation": "state"}
    )


def to_scd2_rows(versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows from attributes with ``valid_from`` and an exclusive or null ``valid_to``."""
    return versions.withColumn(
        "company_key", surrogate_key("cik", "valid_from")
    ).selectExpr(
        "company_key",
        "cik",
        *COMPANY_ATTRIBUTES,
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def build_company_dimension(profiles: DataFrame) -> DataFrame:
    """Build one open-ended dimension row per issuer from its latest profile."""
    open_ended = with_company_attributes(profiles).selectExpr(
        "*", f"{MIN_VALID_FROM} AS valid_from", "cast(NULL AS date) AS valid_to"
    )
    return to_scd2_rows(open_ended)


def with_company(df: DataFrame, dimension: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` from the issuer's current dimension row; unmatched issuers get nulls."""
    return df.join(
        dimension.filter("is_current").select("cik", *columns), "cik", "left"
    )
